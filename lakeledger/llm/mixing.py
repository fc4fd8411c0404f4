"""Mix documents of several sources to target weights, spread evenly over output shards."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.shared import cut, texts, words


def sized(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``source`` and ``size``, the number of words (null text: 0)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, column in texts(batches):
            sizes = pa.array([len(words(t)) for t in column], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("source"), sizes], ["doc_id", "source", "size"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), "text")
    return rows.mapInArrow(run, "doc_id long, source string, size long")


def _with_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``sized``, each with its document's columns in the struct ``document``."""

    def count(column: pa.Array) -> pa.Array:
        return pa.array([len(words(t)) for t in column.cast(pa.binary()).to_pylist()], pa.int64())

    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
        F.arrow_udf(count, "long")("text").alias("size"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def targets(sizes: Sequence[int], weights: Sequence[float], total: float, repeats: float) -> list[float]:
    """Share ``total`` by weight, none above ``repeats`` times its size; the excess goes to the others by weight."""
    out, left = [0.0] * len(sizes), float(total)
    order = sorted((k for k in range(len(sizes)) if sizes[k] and weights[k] > 0), key=lambda k: repeats * sizes[k] / weights[k])
    weight = math.fsum(weights[k] for k in order)
    for k in order:
        out[k] = min(repeats * sizes[k], left * weights[k] / weight)
        left -= out[k]
        weight -= weights[k]
    return out


def split_blocks(blocks: Sequence[int], shards: int, seed: int) -> np.ndarray:
    """How many blocks of each source every shard gets: a row for each shard; columns add up to ``blocks``.

    The shards are halved again and again. At each split the half to the left
    draws its blocks from the node's without replacement, so every shard's
    composition is a multivariate hypergeometric draw and no block is lost.
    """
    out = np.zeros((shards, len(blocks)), dtype=np.int64)

    def split(counts: np.ndarray, low: int, high: int) -> None:
        if high - low == 1:
            out[low] = counts
            return
        middle = (low + high) // 2
        draw = int(counts.sum()) * (middle - low) // (high - low)
        left = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(counts, draw, method="marginals")
        split(left, low, middle)
        split(counts - left, middle, high)

    split(np.asarray(blocks, dtype=np.int64), 0, shards)
    return out


def mix_sources(
    docs: DataFrame, weigh: Callable[[list[str | None]], Sequence[float]], repeats: int = 3, shards: int = 64,
    blocks: int = 4096, seed: int = 7, most_sources: int = 100_000, documents: bool = False,
) -> DataFrame:
    """Decide how many words of every document (``doc_id``, ``source``, ``text``) a mix takes, and where they go.

    ``weigh`` gives the weights of the sources, which it gets by code point
    with null last. The mix has as many words as the input; no source is taken
    more than ``repeats`` times over. Returns ``doc_id``, ``source``, ``size``,
    ``source_size``, ``target`` (words for the source) and ``draws``, an array with
    one element for each copy: ``shard``, ``place`` (its order within the
    shard) and ``words`` (how many of its first words are taken). With
    ``documents``, the struct ``document`` holds the columns of ``docs`` too.

    Documents are dealt by hash into ``blocks`` blocks a source. A target is
    met by whole passes over the source and some blocks of one more pass; the
    last document taken is cut to make the sum exact. Blocks go to shards as a
    splitting tree says. All choices follow from ``seed`` and the ids: reruns agree.

    The driver holds a row for each source, at most ``most_sources`` (else an
    error). Only sums of blocks and the documents of one block a source are sorted.

    Null and empty texts have size 0 and draw no words. A null ``doc_id`` is an id like
    any other; rows that repeat an id count each for themselves.
    """
    spark = docs.sparkSession
    rows = cut(sized(docs))
    totals = rows.groupBy("source").agg(F.sum("size").alias("size")).limit(most_sources + 1).collect()
    if len(totals) > most_sources:
        raise ValueError(f"more than {most_sources} sources")
    totals.sort(key=lambda r: (r.source is None, r.source or ""))
    sizes = [r["size"] for r in totals]
    wanted = targets(sizes, weigh([r.source for r in totals]), sum(sizes), repeats)
    passes = [min(int(t // s), repeats) if s else 0 for t, s in zip(wanted, sizes)]
    rest = [round(t) - p * s for t, p, s in zip(wanted, passes, sizes)]
    plan = spark.createDataFrame(
        [(k, r.source, r["size"], float(t), p, max(0, x)) for k, (r, t, p, x) in enumerate(zip(totals, wanted, passes, rest))],
        "k int, source string, source_size long, target double, passes int, rest long")
    more = ["document"] if documents else []

    def place(rows: DataFrame, *others: str) -> DataFrame:
        return (
            rows.alias("d").join(F.broadcast(plan).alias("p"), F.col("d.source").eqNullSafe(F.col("p.source")))
            .select("doc_id", "d.source", "size", "source_size", "target", "passes", "rest", "k", F.xxhash64(F.lit(seed), "doc_id").alias("order"), *others)
            .withColumn("block", F.pmod("order", F.lit(blocks)).cast("int"))
        )

    placed = place(rows)
    before = F.sum("words").over(Window.partitionBy("k").orderBy("block")) - F.col("words")
    edges = (
        placed.where("rest > 0").groupBy("k", "rest", "block").agg(F.sum("size").alias("words"))
        .withColumn("before", before).where("before < rest and rest <= before + words")
        .select("k", "block", (F.col("rest") - F.col("before")).alias("room")).collect()  # one row a source
    )
    edge = {r.k: (r.block, r.room) for r in edges}
    edge = [edge.get(k, (-1, 0)) for k in range(len(totals))]
    drawn = [p * blocks + e + 1 for p, (e, _) in zip(passes, edge)]
    quotas = split_blocks(drawn, shards, seed)
    steps = [next(a for a in range(max(1, int(n * 0.618)), 2 * n + 2) if math.gcd(a, n) == 1) if n else 1 for n in drawn]
    shares = spark.createDataFrame(
        [(k, e, room, n, a, np.cumsum(quotas[:, k]).tolist()) for k, ((e, room), n, a) in enumerate(zip(edge, drawn, steps))],
        "k int, edge int, room long, drawn long, step long, bounds array<long>")
    placed = (place(_with_documents(docs), *more) if documents else placed).join(F.broadcast(shares), "k")
    last = placed.where("block = edge")
    earlier = F.sum("size").over(Window.partitionBy("k").orderBy("order", "doc_id").rowsBetween(Window.unboundedPreceding, -1))
    last = last.withColumn("extra", F.greatest(F.lit(0), F.least("size", F.col("room") - F.coalesce(earlier, F.lit(0)))))
    others = placed.where("block != edge").withColumn("extra", F.when(F.col("block") < F.col("edge"), F.col("size")).otherwise(0))

    def draw(turn):
        block = F.pmod((turn * blocks + F.col("block")) * F.col("step"), F.col("drawn"))
        return F.struct(
            F.size(F.filter("bounds", lambda b: b <= block)).alias("shard"),
            F.xxhash64(F.lit(seed), turn, "doc_id").alias("place"),
            F.when(turn < F.col("passes"), F.col("size")).otherwise(F.col("extra")).cast("long").alias("words"),
        )

    # The tree's quotas decide: a block that no shard draws is not in the mix.
    draws = F.filter(F.transform(F.sequence(F.lit(0), F.col("passes")), draw), lambda d: (d["words"] > 0) & (d["shard"] < shards))
    return last.unionByName(others).select("doc_id", "source", "size", "source_size", "target", draws.alias("draws"), *more)
