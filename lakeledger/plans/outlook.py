"""Turnover as earlier month-end reports stated it, and a forecast of accounts that fall quiet."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.parse import utc_instant
from lakeledger.operators.dedup import last_per_key
from lakeledger.operators.quality import VERDICT
from lakeledger.plans.model import BankModel
from lakeledger.plans.specs import FEEDS

DAY = 86_400_000_000  # microseconds


def _day(at: Column) -> Column:
    """The UTC date of a time in microseconds."""
    return F.date_from_unix_date(((at - F.pmod(at, F.lit(DAY))) / DAY).cast("int"))


def monthly_restatements(m: BankModel, first_report: date = date(2023, 2, 1)) -> DataFrame:
    """Each month's completed turnover as stated by every report made on the first of a month since.

    A report takes the last valid delivery of each transaction that had landed by then; of those without
    an id, only the very first one. A delivery thus counts from one report until
    another that replaces it. Deliveries are summed by month and span, and only these few sums are spread over the
    reports, so no total comes from subtracting.
    """
    spec = FEEDS["transactions"]
    landed = F.unix_micros(utc_instant(F.col("file_modified_at"), m.landed("transactions").schema["file_modified_at"].dataType))
    month = F.trunc(_day(landed - 1), "month")  # landing at the very time of a report is in time for it
    end = F.lit(m.clock_date.replace(day=1))
    amount = F.col("amount")
    counts = (F.col("transaction_status") == "Completed") & ~F.isnan(amount) & (F.abs(amount) < F.lit(float("inf")))

    def stated_from(rows: DataFrame) -> DataFrame:
        return m.deliveries("transactions", rows).where(F.col(VERDICT)).select(
            F.col(spec.key).alias("id"), "_order", F.greatest(F.add_months(month, 1), F.lit(first_report)).alias("since"),
            F.trunc("transaction_date", "month").alias("transaction_month"), F.when(counts, amount).alias("value")).where(F.col("since") <= end)

    known = stated_from(m.landed("transactions")).groupBy("transaction_month").agg(F.min("since").alias("since"))

    # What was delivered once counts from then on; only the other deliveries are put in order.
    single, rows = (stated_from(part) for part in m.landed_again("transactions"))
    each = last_per_key(rows.where("id is not null"), F.struct("id", "since"), [F.col("_order")])
    each = each.withColumn("until", F.lead("since").over(Window.partitionBy("id").orderBy("since")))
    nameless = rows.where("id is null").orderBy("_order").limit(1)
    lasting = nameless.unionByName(single).withColumn("until", F.lit(None).cast("date"))
    spans = each.unionByName(lasting).drop("_order").groupBy("transaction_month", "since", "until").agg(F.count("value").alias("n"), F.sum("value").alias("value"))

    def reports(until: Column) -> Column:
        return F.explode(F.sequence(F.col("since"), until, F.expr("interval 1 month"))).alias("report")

    stated = spans.select("transaction_month", reports(F.coalesce(F.add_months("until", -1), end)), "n", "value")
    none = known.select("transaction_month", reports(end), F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("value"))
    totals = stated.unionByName(none).groupBy("report", "transaction_month").agg(
        F.sum("n").alias("transaction_count"), F.round(F.sum("value"), 2).alias("total_value"))
    before = F.lag("total_value", 1, 0.0).over(Window.partitionBy("transaction_month").orderBy("report"))
    return totals.select(
        F.timestamp_micros(F.unix_date("report").cast("long") * DAY).alias("reported_at"), "transaction_month",
        "transaction_count", "total_value", F.round(F.col("total_value") - before, 2).alias("value_change"))


# How strongly a rare case leans on what is known of wider ones: as if it had been seen this often with their share.
PRIOR = 20
# Earlier dates from which the forecast learns, each one period before the next.
LESSONS = 4


def quiet_account_forecast(fact: DataFrame, as_of: datetime = datetime(2025, 10, 3, tzinfo=timezone.utc), days: int = 90) -> DataFrame:
    """For each account, how likely it has no transaction in the ``days`` days from ``as_of``.

    Learned from what accounts did after earlier dates: the share that fell quiet among accounts
    with as many transactions in the last period, in the last four, and as long since the latest. Rare cases lean on wider
    ones. Only transactions before ``as_of`` are read. All that is learned are counts, so the same tables give the same rows.
    """
    now, period = int(as_of.timestamp() * 1_000_000), days * DAY
    ago = (F.lit(now - 1) - F.unix_micros("transaction_timestamp"))
    past = fact.where(ago >= 0).select("account_id", ((ago - F.pmod(ago, F.lit(period))) / period).cast("int").alias("period"), ago.alias("ago"))
    past = past.groupBy("account_id", "period").agg(F.count(F.lit(1)).alias("n"), F.min("ago").alias("ago"))

    # Seen from the end of period p, which is p periods ago, period p - 1 shows what happened next.
    age = F.col("period") - F.col("lesson")
    seen = past.select("*", F.explode(F.sequence(F.lit(0), F.least(F.col("period") + 1, F.lit(LESSONS)))).alias("lesson"))
    seen = seen.groupBy("account_id", "lesson").agg(
        F.coalesce(F.sum(F.when(age == 0, F.col("n"))), F.lit(0)).alias("recent"),
        F.coalesce(F.sum(F.when(age.between(0, 3), F.col("n"))), F.lit(0)).alias("year"),
        F.min(F.when(age >= 0, F.col("ago"))).alias("ago"),
        F.max((age == -1).cast("int")).alias("active")).where("ago is not null")
    since = (F.col("ago") - F.col("lesson") * F.lit(period)) / period

    def size(n: Column) -> Column:  # 0, 1, 2, 3, then by powers of the square root of two
        return F.when(n <= 3, n).otherwise(F.floor(2 * F.log2(n))).cast("int")

    seen = seen.select("account_id", "lesson", "ago", (1 - F.col("active")).alias("quiet"),
                       size(F.col("year")).alias("year"), size(F.col("recent")).alias("recent"), F.least(F.floor(since * 6), F.lit(24)).alias("since"))

    lessons = seen.where("lesson > 0").groupBy("year", "recent", "since").agg(F.count(F.lit(1)).alias("n"), F.sum("quiet").alias("quiet"))
    share = (F.sum("quiet") + 1) / (F.sum("n") + 2)
    found = seen.where("lesson = 0").withColumn("chance", lessons.agg(F.coalesce(share, F.lit(0.5))).scalar())
    for case in (["year"], ["year", "recent"], ["year", "recent", "since"]):
        known = lessons.groupBy(*case).agg(F.sum("n").alias("known"), F.sum("quiet").alias("fell_quiet"))
        n, quiet = F.coalesce("known", F.lit(0)), F.coalesce("fell_quiet", F.lit(0))
        found = found.join(known, case, "left").withColumn("chance", (quiet + PRIOR * F.col("chance")) / (n + PRIOR)).drop("known", "fell_quiet")
    return found.select("account_id", F.timestamp_micros(F.lit(now - 1) - F.col("ago")).alias("last_transaction_at"), F.col("chance").alias("quiet_probability"))
