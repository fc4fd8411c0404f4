"""Layered table storage: one database per layer, Parquet tables under one root.

Writes are idempotent by construction: a table is either replaced as a whole
or receives a batch into its own ``_batch=<id>`` folder, which a replay of
the same batch overwrites instead of duplicating.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakeledger.operators.dedup import last_per_key
from lakeledger.session import stored

LAYERS = ("bronze", "silver", "gold")
BATCH = "_batch"
BUCKET = "_bucket"


def data_state(spark: SparkSession, paths: Sequence[str]) -> int:
    """A number that changes when the data files of any of the Parquet tables do: names, sizes or times."""
    files = None
    for path in paths:
        found = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
        files = found if files is None else files.union(found)
    return files.agg(F.coalesce(F.bit_xor(F.xxhash64(*files.columns)), F.lit(0))).first()[0]


class TableStore:
    """Tables of a bronze/silver/gold layout rooted at ``root``.

    ``prefix`` names the environment; databases are ``<prefix>bronze`` and
    so on, each located at ``<root>/<layer>``.
    """

    def __init__(self, spark: SparkSession, root: str, prefix: str = ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def create_layers(self) -> None:
        """Create the bronze, silver and gold namespaces if they are missing."""
        for layer in LAYERS:
            location = os.path.join(self.root, layer)
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{location}'")

    def path(self, layer: str, name: str) -> str:
        return os.path.join(self.root, layer, name)

    def exists(self, layer: str, name: str) -> bool:
        try:
            self.spark.read.parquet(self.path(layer, name)).schema
            return True
        except AnalysisException:
            return False

    def _reader(self, layer: str):
        # Only bronze widens its schema over time; merging schemas reads every
        # file footer, so the other layers skip it.
        return self.spark.read.option("mergeSchema", "true" if layer == "bronze" else "false")

    def read(self, layer: str, name: str) -> DataFrame:
        df = self._reader(layer).parquet(self.path(layer, name))
        return df.drop(BATCH) if BATCH in df.columns else df

    def read_batches(self, layer: str, name: str) -> DataFrame:
        """The table with its batch id column."""
        return self._reader(layer).parquet(self.path(layer, name))

    def read_batch(self, layer: str, name: str, batch_id: int) -> DataFrame:
        """One batch folder of a table, without the batch id column."""
        return self.spark.read.parquet(os.path.join(self.path(layer, name), f"{BATCH}={batch_id}"))

    def overwrite(self, df: DataFrame, layer: str, name: str, partition_by: Sequence[str] = ()) -> None:
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, name), compression="zstd")
        if partition_by and not self.exists(layer, name):  # no rows, hence no partition: keep the schema
            df.limit(0).write.mode("overwrite").parquet(self.path(layer, name))

    def write_batch(self, df: DataFrame, layer: str, name: str, batch_id: int,
                    partition_by: Sequence[str] = ()) -> None:
        """Write one batch into its own folder; writing the same batch again replaces it."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(os.path.join(self.path(layer, name), f"{BATCH}={batch_id}"), compression="zstd")

    def upsert(self, changes: DataFrame, layer: str, name: str, key: str, order: str, buckets: int = 64) -> None:
        """Put ``changes`` into the table by ``key``; of a key's rows, stored or new, the one largest by ``order`` stays.

        The table lies in hash buckets of the key. Only buckets that get a
        change are read and written again; the files of all others stay as they
        are. Applying the same changes again, also after a stop midway, gives the same table.
        """
        bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")
        changes = stored(last_per_key(changes, F.col(key), [F.col(order)]).withColumn(BUCKET, bucket))
        touched = [r[0] for r in changes.select(BUCKET).distinct().collect()]  # at most one row a bucket
        if not touched:
            return
        if self.exists(layer, name):
            kept = self.spark.read.parquet(self.path(layer, name)).where(F.col(BUCKET).isin(touched))
            changes = stored(last_per_key(kept.unionByName(changes), F.col(key), [F.col(order)]))
        writer = changes.repartition(BUCKET).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy(BUCKET).parquet(self.path(layer, name))

    def record_state(self, layer: str, name: str, state: int) -> None:
        """Note that ``name`` is complete for inputs in ``state``."""
        self.overwrite(self.spark.createDataFrame([(state,)], "state long").coalesce(1), layer, f"_state_{name}")

    def in_state(self, layer: str, name: str, state: int) -> bool:
        log = f"_state_{name}"
        return self.exists(layer, log) and not self.read(layer, log).where(F.col("state") == state).isEmpty()

    def published(self, layer: str, name: str, state: int, write: Callable[[str], None]) -> str:
        """The folder of the dataset as built from inputs in ``state``; ``write`` fills a new one if there is none.

        A folder counts once its name is recorded, which happens last. Nothing is
        ever replaced, so readers of an earlier version are not disturbed, and
        a stopped write leaves the dataset as it was.
        """
        log = f"_published_{name}"
        if self.exists(layer, log):
            known = self.spark.read.parquet(self.path(layer, log)).where(F.col("state") == state).first()
            if known:
                return known.folder
        folder = os.path.join(self.path(layer, name), uuid.uuid4().hex[:12])
        write(folder)
        record = self.spark.createDataFrame([(state, folder)], "state long, folder string")
        record.coalesce(1).write.mode("append").parquet(self.path(layer, log))
        return folder

    def publish(self, df: DataFrame, layer: str, name: str, state: int, partition_by: Sequence[str] = ()) -> DataFrame:
        """Store ``df``, unless it is stored for this ``state`` of its inputs, and return it as stored."""
        def write(folder: str) -> None:
            if partition_by:
                df.hint("rebalance", *partition_by).write.partitionBy(*partition_by).parquet(folder, compression="zstd")
            else:
                df.write.parquet(folder, compression="zstd")

        return self.spark.read.schema(df.schema).parquet(self.published(layer, name, state, write)).select(*df.columns)

    def register(self, layer: str, name: str, comment: str | None = None) -> None:
        """Expose a stored table in its layer's database (an external table over its folder).

        A name that exists already is left as it is, whatever it points at.
        """
        full = f"`{self.database(layer)}`.`{name}`"
        qualified = f"{self.database(layer)}.{name}"
        if self.spark.catalog.tableExists(qualified):
            self._recover(full)
            return
        kwargs = {"description": comment} if comment else {}
        self.spark.catalog.createTable(full, path=self.path(layer, name), source="parquet", **kwargs)
        self._recover(full)

    def _recover(self, full: str) -> None:
        """Make partitions written since known to the catalog."""
        try:
            self.spark.sql(f"ALTER TABLE {full} RECOVER PARTITIONS")
        except AnalysisException:
            pass
