"""Deal documents into shards by jump consistent hashing, so that new shards move as few of them as possible."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.llm.ordering import numbered


def jump(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key.

    A key leaps from shard to shard, each leap as far as a random sequence of
    its own says, and stays where the next would leave the range. More shards
    only make the last leap possible: a key stays or moves to a new shard.
    """
    keys = keys.astype(np.uint64)
    shard, ahead = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
    moving = np.arange(len(keys))
    while len(moving):
        shard[moving] = ahead[moving]
        keys[moving] = keys[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        leap = (1 << 31) / ((keys[moving] >> np.uint64(33)).astype(np.float64) + 1)
        ahead[moving] = ((shard[moving] + 1) * leap).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """The shard of ``key``, of any type; null is a key like any other."""
    if shards < 1:
        raise ValueError("there must be a shard")

    def deal(hashes: pa.Array) -> pa.Array:
        return pa.array(jump(hashes.to_numpy(zero_copy_only=False), shards), pa.int32())

    return F.arrow_udf(deal, "int")(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int, grown: int | None = None) -> DataFrame:
    """Each row of ``docs`` (``doc_id``, ``text``) with its shard and its place there.

    Returns ``doc_id``, ``size`` (bytes of the text and of an 8-byte length before
    it), ``text_crc32``, ``shard``, ``slot`` (from 0 without gaps, by ``doc_id``)
    and ``grown_shard``, where the row would be with ``grown`` shards (by default one more).

    Only ``doc_id`` and the number of shards decide, so a shard can be written
    again on its own. Rows with the same id, or with none, share a shard. A null text
    is an empty one. Other columns are left out.
    """
    body = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(body) + F.lit(8)).cast("long").alias("size"), F.crc32(body.cast("binary")).alias("text_crc32"))
    dealt = rows.withColumns({"shard": shard_of(F.col("doc_id"), shards), "grown_shard": shard_of(F.col("doc_id"), grown or shards + 1)})
    placed = numbered(dealt, ["shard", "doc_id", "text_crc32", "size"])
    first = placed.groupBy("shard").agg(F.min("position").alias("first"))  # at most one row a shard
    return placed.join(F.broadcast(first), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot"), "grown_shard")
