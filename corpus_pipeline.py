"""From raw documents to a training mix: drop, clean, deduplicate, decontaminate, mix.

Every stage takes (spark, docs, folder) and returns documents with the columns
it was given; the last one adds ``drawn``, which says where each copy belongs. ``folder`` holds the
tables ``documents``, ``labels`` and ``benchmark``.

Stages work on any columns beside ``doc_id``, ``text`` and ``source``, whatever their names. A null text counts as an
empty one, and only the line stage makes it so. Rows without a ``doc_id`` are judged by their text
alone and are nobody's copy. Rows that repeat an id stay or go together. No rows give no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger import session
from lakeledger.llm import decontamination, jobs, line_dedup, mixing, simhash, toxicity
from lakeledger.llm.shared import table


def _packed(docs: DataFrame, *used: str) -> DataFrame:
    """The columns that an operator uses, and all of them out of its way in ``document``."""
    return docs.select(*used, F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))


def _unpacked(docs: DataFrame, columns: list[str], text: Column | None = None, *more: Column) -> DataFrame:
    """The columns as they were, but for a new ``text``, with which ``n_chars``, where there is one, is kept in step."""
    new = {} if text is None else {"text": text, "n_chars": F.length(text).cast("long")}
    return docs.select(*[new.get(c, F.col("document").getField(c)).alias(c) for c in columns], *more)


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents more likely toxic than not."""
    model = jobs.toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return _unpacked(toxicity.score_texts(_packed(docs, "text"), model).where("score < 0.5"), docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep a line that several documents share only in the first of them."""
    return _unpacked(line_dedup.dedup_lines(_packed(docs, "doc_id", "text"), min_length=10, min_documents=2), docs.columns, F.col("text"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near duplicates."""
    groups = simhash.near_duplicates(docs, shingle=3, radius=2)
    return docs.join(groups.where("doc_id != component_id").select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that contain items of the benchmark."""
    leaks = decontamination.contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents by their sources' weights, as often as drawn, each copy in its place.

    Documents are taken whole. The one at the edge of its source's target is taken if at least half of it
    was due. Adds the struct ``drawn`` (with underscores if the name is taken): ``shard``, ``part`` (a piece of a shard,
    sorted in one task) and ``place``. Empty documents have nothing to mix and are left out.
    """
    mixed = mixing.mix_sources(docs, jobs.alternating_weights, repeats=3, documents=True)
    copies = mixed.select("document", "size", F.explode("draws").alias("draw")).where(2 * F.col("draw.words") >= F.col("size"))
    name = "drawn"
    while name.lower() in [c.lower() for c in docs.columns]:
        name += "_"
    place = F.col("draw.place")
    drawn = F.struct(F.col("draw.shard").alias("shard"), F.pmod(place, F.lit(64)).alias("part"), place.alias("place"))
    copies = _unpacked(copies, docs.columns, None, drawn.alias(name))
    return copies.repartition(F.col(name).shard, F.col(name).part).sortWithinPartitions(name)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_shared_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written before the next one reads it."""
    docs, store = table(spark, folder, "documents"), session.run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{store}/{k}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
