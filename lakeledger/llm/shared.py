"""Helpers the text operators share: words, materialized steps and row packing."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger import session

# Texts handed to Python at a time. Arrow batches are cut by rows, so this also
# bounds their memory when every text is long.
ROWS_PER_BATCH = 2000


def words(text: bytes | None) -> list[bytes]:
    """The words of a UTF-8 text: runs of anything but space, tab, line feed, vertical tab, form feed and return."""
    return text.split() if text else []


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the Parquet tables of a folder, with batches sized for long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def cut(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder, so that a lost executor costs no recomputation."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(session.workspace(df.sparkSession))
    return df.checkpoint()


def texts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list[bytes | None]]]:
    """Each Arrow batch with its texts as UTF-8 bytes."""
    for batch in batches:
        if batch.num_rows:
            yield batch, batch.column(column).cast(pa.binary()).to_pylist()


def longs(batch: pa.RecordBatch, column: str) -> np.ndarray:
    return batch.column(column).to_numpy(zero_copy_only=False)


def ascii_lower(column):
    """Lower-case A-Z only."""
    return F.translate(column, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
