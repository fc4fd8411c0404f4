"""Row numbers over whole tables and large groups, without sending either to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.llm.shared import cut

# A side of a join with at most this many short rows is broadcast.
FEW_ROWS = 10_000
_PART = 33  # monotonically_increasing_id holds the task's number above this bit


def numbered(rows: DataFrame, order: Sequence[Column | str], name: str = "position") -> DataFrame:
    """``rows`` with their place, from 0, in ascending ``order`` (nulls first) as the column ``name``.

    Rows are dealt by ranges and numbered within each; then every range starts
    where the one before ends. Rows that tie come in any order, but the
    result is written to the checkpoint folder, so it stays as it is.
    """
    placed = cut(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn(name, F.monotonically_increasing_id()))
    part = F.shiftright(name, _PART)
    ranges = placed.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows"))  # one row for each task that wrote
    starts = ranges.select("_part", (F.sum("_rows").over(Window.orderBy("_part")) - F.col("_rows")).alias("_start"))
    within = F.col(name).bitwiseAND((1 << _PART) - 1)
    return placed.join(F.broadcast(starts), part == F.col("_part")).withColumn(name, F.col("_start") + within).drop("_part", "_start")


def small(rows: DataFrame, most: int = FEW_ROWS) -> DataFrame:
    """``rows``, to be broadcast if there are at most ``most`` of them; else Spark joins them as it sees fit."""
    return F.broadcast(rows) if rows.limit(most + 1).count() <= most else rows
