"""Jobs over a folder of tables, one function of (spark, folder) for each text operator."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger import session
from lakeledger.llm import (
    decontamination, extraction, lexical_search, line_dedup, mixing, nearest, personal_data, sharding, simhash, substring_dedup, toxicity, warc)
from lakeledger.llm.shared import table


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in passages seen before, and a digest of the rest."""
    found = substring_dedup.remove_repeats(table(spark, folder, "documents"), window=20)
    return found.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many lines other documents hold already, and a digest of the rest."""
    found = line_dedup.dedup_lines(table(spark, folder, "documents").select("doc_id", "text"), min_length=10, min_documents=2)
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its SimHash and the group of near duplicates it belongs to."""
    return simhash.near_duplicates(table(spark, folder, "documents"), shingle=3, radius=2)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that contain benchmark items, with the item and how much of it they hold."""
    return decontamination.contaminated(table(spark, folder, "documents"), spark.read.parquet(f"{folder}/benchmark.parquet"))


def alternating_weights(sources: list[str | None]) -> list[int]:
    """Weights 1, 2, 3, 1, 2, 3 and so on."""
    return [k % 3 + 1 for k in range(len(sources))]


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words a mix of all sources takes, repeats included."""
    mixed = mixing.mix_sources(table(spark, folder, "documents"), alternating_weights, repeats=3)
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda total, d: total + d["words"])
    return mixed.select("doc_id", "size", "source_size", "target", taken.alias("taken"), F.transform("draws", lambda d: d["shard"]).alias("shards"))


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files and report every record as read back."""
    archives = warc.write_archives(table(spark, folder, "pages"), session.run_folder(spark, "warc"))
    records = warc.read_archives(archives, payloads=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every web page."""
    return extraction.extract_text(table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all embeddings."""
    return nearest.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model learned from the labels of all but every fifth document."""
    return toxicity.fit(docs, labels.where(toxicity.fold(F.col("doc_id")) != 0))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how toxic it is, and whether it was kept out of training."""
    docs = table(spark, folder, "documents")
    scores = toxicity.score_texts(docs, toxicity_model(docs, spark.read.parquet(f"{folder}/labels.parquet")))
    held_out = F.coalesce(toxicity.fold(F.col("doc_id")) == 0, F.lit(False))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, counts and places of personal data; the digest covers the exact rules' finds."""
    docs = table(spark, folder, "documents")
    found = personal_data.personal_data(docs, personal_data.learn(docs))
    rules = F.filter("found", lambda s: s["rule"])

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(rules, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(joined(rules), 256).alias("base_sha256"), joined(F.col("found")).alias("spans"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return lexical_search.rank_documents(table(spark, folder, "documents"), spark.read.parquet(f"{folder}/benchmark.parquet"), k=20)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 24 shards holds each document, and where it would be with one more."""
    dealt = sharding.assign_shards(table(spark, folder, "documents"), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
