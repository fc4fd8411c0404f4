"""Session-level helpers: the job clock, the shared working folder and recommended settings."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

# The clock ("now") every job uses unless the caller passes another one.
DEFAULT_CLOCK = datetime(2026, 1, 1, 0, 0, 0, tzinfo=timezone.utc)

# Settings the jobs are designed for: adaptive execution re-plans joins from
# runtime sizes (so broadcasts happen only when a side is measured small),
# coalesces small shuffle partitions and splits skewed ones, e.g. the
# settlement account's transactions. Results do not depend on the session
# time zone, so it is not set here.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
}


def configure(spark: SparkSession, shuffle_partitions: int | None = None) -> None:
    """Apply the recommended runtime settings; optionally size the shuffle.

    ``shuffle_partitions`` should be about the shuffled bytes of the largest
    stage divided by 128-256 MB; adaptive execution coalesces the rest.
    """
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    if shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions))


def as_utc(clock: datetime | None) -> datetime:
    """Return ``clock`` as an aware UTC datetime, defaulting to ``DEFAULT_CLOCK``."""
    if clock is None:
        return DEFAULT_CLOCK
    if clock.tzinfo is None:
        return clock.replace(tzinfo=timezone.utc)
    return clock.astimezone(timezone.utc)


def workspace(spark: SparkSession) -> str:
    """Shared folder for written tables and streaming checkpoints.

    It is the cluster's ``spark.checkpoint.dir``. Only a local session that
    does not name one gets a fresh local folder, registered as its checkpoint
    directory; on a cluster, where every machine would write to its own disk,
    that is an error.
    """
    conf_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not conf_dir:
        conf_dir = spark.sparkContext.getCheckpointDir()
    if not conf_dir:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        conf_dir = tempfile.mkdtemp(prefix="lakeledger-")
        spark.sparkContext.setCheckpointDir(conf_dir)
    return conf_dir.rstrip("/")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder: computed once, and not again after an executor is lost."""
    context = df.sparkSession.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(workspace(df.sparkSession))
    return df.checkpoint()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the workspace for one job run."""
    return os.path.join(workspace(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")


def store_folder(spark: SparkSession, name: str, source: str) -> str:
    """The lasting folder under the workspace for tables built from the folder ``source``."""
    return os.path.join(workspace(spark), "tables", f"{name}-{hashlib.sha256(source.encode()).hexdigest()[:12]}")
