"""Grouped measures: one aggregate pass with partial (map-side) aggregation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(df: DataFrame, measure: str, by: Sequence[str] = (), prefix: str = "transaction_value") -> DataFrame:
    """Sum, mean, maximum and minimum of ``measure``; without ``by`` an empty input gives one NULL row."""
    m = F.col(measure)
    aggs = [
        F.sum(m).alias(f"total_{prefix}"),
        F.avg(m).alias(f"avg_{prefix}"),
        F.max(m).alias(f"max_{prefix}"),
        F.min(m).alias(f"min_{prefix}"),
    ]
    return df.groupBy(*by).agg(*aggs)


def bucket_sums(
    df: DataFrame, key: Sequence[str], measure: str, buckets: Mapping[str, Column]
) -> DataFrame:
    """Per key, the sum of ``measure`` over rows matching each bucket; an empty bucket is 0.0."""
    m = F.col(measure)
    aggs = [F.sum(F.when(cond, m).otherwise(F.lit(0.0))).alias(name) for name, cond in buckets.items()]
    return df.groupBy(*key).agg(*aggs)


def side_by_side(*rows: DataFrame) -> DataFrame:
    """Combine one-row aggregates with disjoint columns into one row, without a join."""
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), rows)
    return merged.agg(*[F.max(c).alias(c) for c in merged.columns])
