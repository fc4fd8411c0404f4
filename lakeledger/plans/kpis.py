"""The four headline KPIs over the transaction fact.

Double arithmetic throughout: a NaN amount makes sums and means NaN and is
the largest value for ``max``; an infinite amount carries into its sums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.aggregates import bucket_sums, summarize
from lakeledger.plans.specs import INFLOW_TYPES, OUTFLOW_TYPES, TRANSFER_TYPES


def successful(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("is_successful") == 1)


def total_transaction_value(fact: DataFrame) -> DataFrame:
    """Sum, mean, maximum and minimum of successful amounts; no rows gives one NULL row."""
    return summarize(successful(fact), "amount")


def total_transaction_count(fact: DataFrame) -> DataFrame:
    """Successful transactions with a transaction id (a NULL id is not counted)."""
    return successful(fact).agg(F.count("transaction_id").alias("total_successful_transaction"))


def flow_buckets():
    t = F.col("transaction_type")
    return {
        "total_inflow": t.isin(*INFLOW_TYPES),
        "total_outflow": t.isin(*OUTFLOW_TYPES),
        "total_transfer": t.isin(*TRANSFER_TYPES),
    }


def account_outflow_inflow(fact: DataFrame) -> DataFrame:
    """Per account, money in, out and transferred over all statuses."""
    return bucket_sums(fact, ["account_id"], "amount", flow_buckets())


def transaction_by_month(fact: DataFrame) -> DataFrame:
    """Per month number (years merged, all statuses): count of ids and amount measures."""
    m = F.col("amount")
    return fact.groupBy("transaction_month").agg(
        F.count("transaction_id").alias("total_transaction"),
        F.sum(m).alias("total_transaction_value"),
        F.avg(m).alias("avg_transaction_value"),
        F.max(m).alias("max_transaction_value"),
        F.min(m).alias("min_transaction_value"),
    )


# ---- the same KPIs kept up to date: partial aggregates of new fact rows are merged into those stored ----------
SINCE = "since"


def month_parts(fact: DataFrame, time: str) -> DataFrame:
    """Mergeable measures by month number and success; ``since`` is the earliest ``time`` of their rows."""
    m = F.col("amount")
    return fact.groupBy("transaction_month", "is_successful").agg(
        F.count("transaction_id").alias("ids"), F.count(m).alias("amounts"), F.sum(m).alias("total"),
        F.max(m).alias("highest"), F.min(m).alias("lowest"), F.min(time).alias(SINCE))


def merge_months(parts: DataFrame, by: tuple[str, ...] = ("transaction_month", "is_successful")) -> DataFrame:
    sums = [F.sum(c).alias(c) for c in ("ids", "amounts", "total")]
    return parts.groupBy(*by).agg(*sums, F.max("highest").alias("highest"), F.min("lowest").alias("lowest"), F.min(SINCE).alias(SINCE))


def flow_parts(fact: DataFrame, time: str) -> DataFrame:
    """Mergeable sums per account; ``since`` is the earliest ``time`` of their rows."""
    sums = [F.sum(F.when(cond, F.col("amount")).otherwise(F.lit(0.0))).alias(name) for name, cond in flow_buckets().items()]
    return fact.groupBy("account_id").agg(*sums, F.min(time).alias(SINCE))


def merge_flows(parts: DataFrame) -> DataFrame:
    return parts.groupBy("account_id").agg(*[F.sum(c).alias(c) for c in flow_buckets()], F.min(SINCE).alias(SINCE))


def from_parts(months: DataFrame, flows: DataFrame) -> dict[str, DataFrame]:
    """The four KPIs from merged parts, by table name."""
    def value(prefix: str) -> list:
        mean = (F.col("total") / F.nullif("amounts", F.lit(0))).alias(f"avg_{prefix}")
        return [F.col("total").alias(f"total_{prefix}"), mean, F.col("highest").alias(f"max_{prefix}"), F.col("lowest").alias(f"min_{prefix}")]

    whole = merge_months(successful(months), by=())
    return {
        "kpi_total_transaction_value": whole.select(*value("transaction_value")),
        "kpi_total_transaction_count": whole.select(F.coalesce("ids", F.lit(0)).alias("total_successful_transaction")),
        "kpi_account_outflow_inflow": flows.drop(SINCE),
        "kpi_transaction_by_month": merge_months(months, by=("transaction_month",)).select(
            "transaction_month", F.col("ids").alias("total_transaction"), *value("transaction_value")),
    }
