"""A Merkle tree over a dataset: one digest for all rows, and for each row a proof that it belongs to them."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.ordering import numbered, small
from lakeledger.llm.shared import cut

_STEP = "struct<before string, after string>"
_NODE = ("tree", "place", "nodes", "digest")


def leaf_digest(*values: Column | str) -> Column:
    """SHA-256 of a row's values: ``-`` for null, else the length in bytes, a colon and the value as text."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def fold(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` and the digests beside its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all digests of a path, from the leaf up and each level from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), ""), 256)


def _beside(level: DataFrame, arity: int) -> DataFrame:
    """Every node joined with its siblings: their digests, concatenated, as ``before`` and ``after``.

    Each node is sent to the places of its siblings, its own shifted round within the run
    (for two children a run, the place with its last bit flipped), and an equijoin on the place meets them.
    """
    slot, shift = F.pmod("place", F.lit(arity)), F.sequence(F.lit(1), F.lit(arity - 1))
    places = F.transform(shift, lambda k: F.col("place") - slot + F.pmod(slot + k, F.lit(arity)))
    sent = level.select("tree", F.explode(F.filter(places, lambda p: p < F.col("nodes"))).alias("to"), F.struct("place", "digest").alias("node"))
    met = sent.groupBy("tree", F.col("to").alias("place")).agg(F.array_sort(F.collect_list("node")).alias("siblings"))
    joined = level.join(met, ["tree", "place"], "left")

    def digests(chosen) -> Column:
        return F.coalesce(F.array_join(F.transform(F.filter("siblings", chosen), lambda s: s["digest"]), ""), F.lit(""))

    sides = {"before": digests(lambda s: s["place"] < F.col("place")), "after": digests(lambda s: s["place"] > F.col("place"))}
    return joined.withColumns(sides).drop("siblings")


def climb(leaves: DataFrame, arity: int) -> tuple[DataFrame, DataFrame]:
    """Build trees from the bottom up; every run of ``arity`` nodes has one parent.

    ``leaves`` has ``tree``, ``place`` (from 0 in each tree), ``nodes`` (leaves of the tree), ``digest`` and any other
    columns. Returns the leaves with the ``path`` to the top of their tree, and the top digest of each ``tree``.
    Each level is a table written to the checkpoint folder; their number grows with the logarithm of the largest tree.
    """
    most = leaves.agg(F.max("nodes")).first()[0] or 0
    levels, tops, level = [], [], leaves
    while True:
        tops.append(level.where("nodes = 1").select("tree", "digest"))
        if most <= 1:
            break
        joined = cut(_beside(level.where("nodes > 1"), arity))
        levels.append(joined)
        level = joined.where(F.pmod("place", F.lit(arity)) == 0).select(  # the first of a run speaks for it
            "tree", F.floor(F.col("place") / arity).alias("place"), F.ceil(F.col("nodes") / arity).alias("nodes"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"))
        most = -(-most // arity)
    paths = None
    for joined in reversed(levels):
        own = F.array(F.struct("before", "after")).cast(f"array<{_STEP}>")
        if paths is None:
            paths = joined.withColumn("path", own)
        else:
            above = paths.select("tree", F.col("place").alias("parent"), F.col("path").alias("above"))
            met = joined.withColumn("parent", F.floor(F.col("place") / arity)).join(above, ["tree", "parent"], "left")
            paths = met.withColumn("path", F.concat(own, F.coalesce("above", F.array().cast(f"array<{_STEP}>")))).drop("parent", "above")
        paths = paths.drop("before", "after")
    alone = leaves.where("nodes = 1").withColumn("path", F.array().cast(f"array<{_STEP}>"))
    return (alone if paths is None else alone.unionByName(paths)), reduce(DataFrame.union, tops)


def manifest(docs: DataFrame, values: Sequence[str], group: str = "lang", order: str = "doc_id", arity: int = 8,
             keep: Sequence[str] = ()) -> DataFrame:
    """The Merkle tree of ``docs``: a row for each of them, with its leaf and its way to the root.

    A leaf is the digest of the columns ``values``. Each value of ``group`` has a subtree
    with leaves by ``order``, and the tree above joins the subtrees by value, null first. A
    tree with one node is that node. Returns ``order``, the columns ``keep``, ``leaf``, ``subroot``, ``root`` and
    ``path``, an array from the leaf up of the digests ``before`` and ``after`` it on each level.

    A change to any row changes the root; ``fold`` shows whether a row as received leads to it.
    No group is sorted or hashed in one task. Nulls are values like any other. Rows that tie in ``order`` follow
    their leaves, so repeated rows count each and the root stays the same. No rows give no rows.
    """
    rows = docs.select(F.col(group).alias("group"), F.col(order).alias("key"), leaf_digest(*values).alias("digest"), F.struct(F.lit(0), *keep).alias("kept"))
    rows = numbered(rows, ["group", "key", "digest"])
    groups = numbered(rows.groupBy("group").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("nodes")), ["group"], "tree")
    count = groups.count()
    member = F.col("group").eqNullSafe(F.col("of"))
    leaves = rows.join(small(groups.withColumnRenamed("group", "of")), member).select(
        "tree", (F.col("position") - F.col("first")).alias("place"), "nodes", "digest", "key", "kept")
    paths, subroots = climb(leaves, arity)
    above = cut(subroots).select(F.lit(0).alias("tree"), F.col("tree").alias("place"), F.lit(count).alias("nodes"), "digest")
    above, top = climb(above, arity)
    root = top.first()
    above = above.select(F.col("place").alias("tree"), F.col("digest").alias("subroot"), F.col("path").alias("above"))
    return paths.join(small(above), "tree").select(
        F.col("key").alias(order), *[F.col("kept")[c].alias(c) for c in keep], F.col("digest").alias("leaf"), "subroot",
        F.lit(root and root.digest).cast("string").alias("root"), F.concat("path", "above").alias("path"))
