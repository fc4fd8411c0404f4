"""Drop lines that several documents share, keeping them in the first document that holds them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.shared import ascii_lower

_BLANKS = " \t\n\x0b\f\r"


def line_key(line: Column) -> Column:
    """What two lines are compared by: no blanks at either end, A-Z in lower case."""
    return ascii_lower(F.btrim(line, F.lit(_BLANKS)))


def dedup_lines(docs: DataFrame, min_length: int = 10, min_documents: int = 2) -> DataFrame:
    """Remove repeated lines from ``docs`` (``doc_id``, ``text``, anything else).

    A line goes if its key has at least ``min_length`` characters and occurs in
    at least ``min_documents`` documents; the smallest ``doc_id`` holding it
    keeps all its copies. The rest of the text stays as it is, in order.

    Lines are exploded, hashed to 128 bits and counted once per document. A
    line in every document is reduced to one row per task before it is counted,
    and the texts themselves are shuffled once, to meet the positions they lose.

    All columns are returned, with the shortened ``text`` and the new columns
    ``n_lines`` (before) and ``n_dropped``, which replace columns of those
    names. A null text counts as one empty line and becomes empty. Rows with a null ``doc_id``
    keep all lines. Rows repeating both ``doc_id`` and text are treated alike.
    """
    source = docs.select(
        F.col("doc_id"),
        F.xxhash64("text").alias("version"),
        F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"),
        F.struct(*[F.col(f"`{c}`") for c in docs.columns if c.lower() != "text"]).alias("row"),
    )
    keys = (
        source.where(F.col("doc_id").isNotNull())
        .select("doc_id", "version", F.posexplode("lines").alias("pos", "line"))
        .select("doc_id", "version", "pos", line_key(F.col("line")).alias("key"))
        .where(F.length("key") >= min_length)
        .select("doc_id", "version", "pos", F.xxhash64("key").alias("h1"), F.xxhash64(F.lit(1), "key").alias("h2"))
    )
    shared = (
        keys.select("h1", "h2", "doc_id").distinct()
        .groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("keeper"))
        .where(F.col("documents") >= min_documents)
        .select("h1", "h2", "keeper")
    )
    dropped = (
        keys.join(shared, ["h1", "h2"]).where(F.col("doc_id") != F.col("keeper"))
        .groupBy("doc_id", "version").agg(F.collect_set("pos").alias("dropped"))
    )
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("dropped"))
    joined = source.join(dropped, ["doc_id", "version"], "left")
    shortened = joined.select(
        "row",
        F.when(F.col("dropped").isNull(), F.array_join("lines", "\n"))
        .otherwise(F.array_join(F.transform(kept, lambda p: F.get("lines", p)), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"),
    )
    others = [c for c in docs.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
    at = [c.lower() for c in docs.columns].index("text")
    columns = [F.col("row").getField(c).alias(c) for c in others]
    columns.insert(sum(c in others for c in docs.columns[:at]), F.col("text"))
    return shortened.select(*columns, "n_lines", "n_dropped")
