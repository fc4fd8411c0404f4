"""What happens on each account: statements with running balances, and unusual transactions.

One account may hold a large share of all transactions. Both reports therefore
work on pieces of an account, one for each day, and carry over from day to day
only each day's totals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lakeledger.plans.model import BankModel
from lakeledger.plans.specs import INFLOW_TYPES, OUTFLOW_TYPES
from lakeledger.session import stored

DAY = 86_400_000_000  # microseconds


def completed_by_day(m: BankModel) -> DataFrame:
    """Completed transactions of finite amount with ``at``, their time in microseconds, and its ``day``."""
    amount, at = F.col("amount"), F.unix_micros("transaction_timestamp")
    finite = ~F.isnan(amount) & (F.abs(amount) < F.lit(float("inf")))
    rows = m.fact().where((F.col("is_successful") == 1) & finite)
    day = ((at - F.pmod(at, F.lit(DAY))) / DAY).cast("long")
    return stored(rows.select(
        "account_id", "transaction_id", "transaction_timestamp", "transaction_type", "amount", at.alias("at"), day.alias("day")))


def account_statement(m: BankModel) -> DataFrame:
    """Per account, completed transactions in time order, each with the balance it leaves.

    Accounts start from 0.0; a transfer moves nothing, as its direction is unknown.
    """
    kind, amount = F.col("transaction_type"), F.col("amount")
    movement = F.when(kind.isin(*INFLOW_TYPES), amount).when(kind.isin(*OUTFLOW_TYPES), -amount).otherwise(F.lit(0.0))
    rows = completed_by_day(m).withColumn("movement", movement)
    earlier = Window.partitionBy("account_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("account_id", "day").agg(F.count(F.lit(1)).alias("n"), F.sum("movement").alias("moved")).select(
        "account_id", "day",
        F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("entries_before"),
        F.coalesce(F.sum("moved").over(earlier), F.lit(0.0)).alias("balance_before"))
    in_day = Window.partitionBy("account_id", "day").orderBy("at", F.col("transaction_id").asc_nulls_first())
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = rows.withColumns({"entry": F.row_number().over(in_day), "moved": F.sum("movement").over(so_far)})
    return rows.join(days, ["account_id", "day"]).select(
        "account_id", (F.col("entries_before") + F.col("entry")).alias("entry_no"),
        "transaction_id", "transaction_timestamp", "transaction_type", "movement",
        F.round(F.col("balance_before") + F.col("moved"), 2).alias("balance"))


def account_monthly_balances(m: BankModel) -> DataFrame:
    """Per account and month up to the clock, what its end-of-day balances were.

    A balance holds from the day of its entry to the day before the next one with entries, so
    months are put together from such stretches, not from single days. The months of
    an account have no gaps; in its first, days before the first entry do not count.
    """
    now = int(m.clock.timestamp() * 1_000_000)
    end = F.date_from_unix_date(F.lit(-(-now // DAY)))  # the first day that has not begun
    at = F.unix_micros("transaction_timestamp")
    day = F.date_from_unix_date(((at - F.pmod(at, F.lit(DAY))) / DAY).cast("int")).alias("day")
    entries = account_statement(m).where(at < now)
    days = entries.groupBy("account_id", day).agg(F.max_by("balance", "entry_no").alias("balance"))
    until = F.coalesce(F.lead("day").over(Window.partitionBy("account_id").orderBy("day")), end)
    months = F.sequence(F.trunc("day", "month"), F.trunc(F.date_sub("until", 1), "month"), F.expr("interval 1 month"))
    parts = days.withColumn("until", until).withColumn("month", F.explode(months))
    first, last = F.greatest("day", "month"), F.least("until", F.add_months("month", 1))
    parts = parts.select("account_id", "month", "balance", first.alias("day"), F.datediff(last, first).alias("days"))
    found = parts.groupBy("account_id", "month").agg(
        (F.sum(F.col("balance") * F.col("days")) / F.sum("days")).alias("mean"), F.min("balance").alias("lowest_balance"),
        F.max("balance").alias("highest"), F.max_by("balance", "day").alias("closing_balance"),
        F.sum(F.when(F.col("balance") < 0, F.col("days")).otherwise(0)).cast("int").alias("overdrawn_days"))
    unchanged = F.col("lowest_balance") == F.col("highest")  # then the mean is that balance to the last digit
    return found.select(
        "account_id", "month", F.when(unchanged, F.col("lowest_balance")).otherwise(F.col("mean")).alias("average_balance"),
        "lowest_balance", "closing_balance", "overdrawn_days")


def _moments(column: str, over: WindowSpec | None = None) -> Column:
    """Count, mean and sum of squared distances from the mean; NULLs do not count."""
    n, mean, spread = F.count(column), F.avg(column), F.var_pop(column)
    if over is not None:
        n, mean, spread = n.over(over), mean.over(over), spread.over(over)
    return F.struct(n.alias("n"), F.coalesce(mean, F.lit(0.0)).alias("mean"), F.coalesce(spread * n, F.lit(0.0)).alias("m2"))


def _merged(df: DataFrame, parts: str, name: str) -> DataFrame:
    """Add ``name``, the moments of all rows behind the array ``parts`` of moments, without losing digits."""
    zero = F.lit(0.0)
    df = df.withColumn("_n", F.aggregate(parts, F.lit(0).cast("long"), lambda total, p: total + p["n"]))
    df = df.withColumn("_mean", F.aggregate(parts, zero, lambda total, p: total + p["n"] * p["mean"]) / F.greatest("_n", F.lit(1)))
    spread = F.aggregate(parts, zero, lambda total, p: total + p["m2"] + p["n"] * (p["mean"] - F.col("_mean")) * (p["mean"] - F.col("_mean")))
    merged = F.struct(F.col("_n").alias("n"), F.col("_mean").alias("mean"), spread.alias("m2"))
    return df.withColumn(name, merged).drop("_n", "_mean", parts)


def unusual_transactions(m: BankModel, days: int = 90, min_history: int = 10, deviations: float = 3) -> DataFrame:
    """Completed transactions far above what their account moved in the ``days`` days before.

    A transaction is listed if its account has at least ``min_history``
    earlier ones within that time and its amount is more than ``deviations``
    standard deviations above their mean. The history is put together from three
    parts: earlier rows of the same day, whole days between, and the rows of the
    first day that are recent enough. No part needs more than a day's rows of an
    account in one place, and each row is visited a fixed number of times.
    """
    rows = completed_by_day(m)
    piece = Window.partitionBy("account_id", "day")
    between = Window.partitionBy("account_id").orderBy("day").rangeBetween(1 - days, -1)
    whole = rows.groupBy("account_id", "day").agg(_moments("amount").alias("total"))
    whole = _merged(whole.withColumn("_parts", F.collect_list("total").over(between)), "_parts", "whole_days").drop("total")
    same_day = _moments("amount", piece.orderBy("at").rangeBetween(Window.unboundedPreceding, -1))
    asking = rows.withColumn("same_day", same_day).select(
        "account_id", (F.col("day") - days).alias("day"), (F.col("at") - days * DAY).alias("at"), F.lit(None).cast("double").alias("past"),
        F.struct("transaction_id", "transaction_timestamp", "amount", "same_day").alias("row"))
    past = rows.select("account_id", "day", "at", F.col("amount").alias("past"))
    first_day = _moments("past", piece.orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, Window.currentRow))
    both = past.unionByName(asking, allowMissingColumns=True).withColumn("first_day", first_day).where("row is not null")
    found = both.select("account_id", (F.col("day") + days).alias("day"), "row.*", "first_day").join(whole, ["account_id", "day"])
    found = _merged(found.withColumn("_parts", F.array("same_day", "whole_days", "first_day")), "_parts", "history")
    deviation = F.sqrt(F.col("history.m2") / F.greatest(F.col("history.n") - 1, F.lit(1)))
    return found.select(
        "transaction_id", "account_id", "transaction_timestamp", "amount",
        F.col("history.n").alias("history_count"), F.col("history.mean").alias("history_mean"), deviation.alias("history_stddev"),
    ).where((F.col("history_count") >= min_history) & (F.col("amount") > F.col("history_mean") + deviations * F.col("history_stddev")))
