"""Deterministic first-wins and last-wins row selection per key.

Both are ``row_number() over (partition by key order by ...) = 1``. Spark
plans the ``= 1`` filter as a group limit on both sides of the shuffle: each
map task keeps only its best row per key before exchanging, so a hot key
(for instance the one group that all NULL ids form, or a key holding a
third of the rows) reaches its reducer as at most one row per map task,
and never lands whole in one task. The sorts run in generated code.

``order`` must be a total order on the rows that matter: ties are broken by
the raw column values, so only identical rows can tie, and they are
interchangeable.

``first_of_mostly_single`` gives the rows of ``first_per_key`` for large tables
in which most keys come once: only rows whose key may come again are shuffled and sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANK = "_dedup_rank"
# Size of the bitmaps that mark keys: at most 16 MB, however many keys there are.
FILTER_BITS = 1 << 27


def _pick(df: DataFrame, key: Column, order: Sequence[Column]) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn(RANK, F.row_number().over(w)).where(F.col(RANK) == 1).drop(RANK)


def first_per_key(df: DataFrame, key: Column, order: Sequence[Column]) -> DataFrame:
    """The smallest row by ``order`` (NULL first) for each value of ``key``; NULL keys form one group."""
    return _pick(df, key, [c.asc_nulls_first() for c in order])


def last_per_key(df: DataFrame, key: Column, order: Sequence[Column]) -> DataFrame:
    """The largest row by ``order`` (NULL first) for each value of ``key``; NULL keys form one group."""
    return _pick(df, key, [c.desc_nulls_last() for c in order])


def split_by_hashes(df: DataFrame, key: Column, hashes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows of ``df`` whose key is surely not among some keys, and all others, without a shuffle of ``df``.

    ``hashes`` has the ``xxhash64`` of those keys as its only column. They are marked in bitmaps
    that every task gets; the second part also holds the few rows that only share a bit with a marked key.
    """
    def place(value: Column) -> Column:
        return F.pmod(value, F.lit(FILTER_BITS))

    marked = place(F.col(hashes.columns[0]))
    marks = hashes.select(F.bitmap_bucket_number(marked).alias("_bucket"), F.bitmap_bit_position(marked).alias("bit"))
    marks = marks.repartition("_bucket").groupBy("_bucket").agg(F.bitmap_construct_agg("bit").alias("_bits"))
    own = place(F.xxhash64(key))
    bit = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substr("_bits", (F.shiftright(bit, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    rows = df.join(F.broadcast(marks), F.bitmap_bucket_number(own) == F.col("_bucket"), "left")
    return rows.where(~found).select(*df.columns), rows.where(found).select(*df.columns)


def split_repeated(df: DataFrame, key: Column, among: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rows whose key comes once, and all others, with every row of a repeated key among them.

    Only hashes of the keys are shuffled. A few rows of single keys may be among the others. ``df``
    is read once more for each part, so it should be a stored table. With ``among``, a stored table whose only
    column has some of the keys, each once, rows with any other key are left out.
    """
    hashes = df.select(F.xxhash64(key).alias("hash"), F.lit(1).alias("row"), F.lit(None).cast("int").alias("wanted"))
    if among is None:
        unclear = hashes.groupBy("hash").agg(F.count("row").alias("n")).where("n > 1")
        return split_by_hashes(df, key, unclear.select("hash"))
    name = among.columns[0]
    hashes = hashes.union(among.select(F.xxhash64(name), F.lit(None).cast("int"), F.lit(1)))
    counts = hashes.groupBy("hash").agg(F.count("row").alias("n"), F.count("wanted").alias("wanted"))
    unclear = counts.where("n > 1 or wanted = 0").select("hash")
    single, others = split_by_hashes(df, key, unclear)
    wanted = split_by_hashes(among, F.col(name), unclear)[1].select(F.col(name).alias("_wanted"))
    return single, others.join(wanted, key.eqNullSafe(F.col("_wanted")), "left_semi")


def first_of_mostly_single(df: DataFrame, key: Column, order: Sequence[Column], among: DataFrame | None = None) -> DataFrame:
    """The rows of ``first_per_key``, or those with a key ``among`` some; rows whose key comes once are neither shuffled nor sorted."""
    single, repeated = split_repeated(df, key, among)
    return single.unionByName(first_per_key(repeated, key, order))


def upsert_latest(target: DataFrame, changes: DataFrame, key: str, order: Sequence[str]) -> DataFrame:
    """The target table after applying ``changes``: per key, the row largest by ``order`` wins.

    Both sides carry the ``order`` columns, so a replayed or late change that
    sorts before the stored row loses, and applying the same changes twice
    gives the same table. No history is kept and nothing is deleted.
    """
    merged = target.unionByName(changes)
    return last_per_key(merged, F.col(key), [F.col(c) for c in order])
