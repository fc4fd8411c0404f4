"""Business reports over the dimensions and the transaction fact.

Every report aggregates the fact before it meets a dimension. Reports per
account also aggregate before the account check, so an account that
holds a large share of all transactions (the settlement account) reaches the
shuffle as one row per map task, and the join as one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.operators.aggregates import bucket_sums, side_by_side
from lakeledger.plans.kpis import flow_buckets
from lakeledger.plans.specs import INFLOW_TYPES, OUTFLOW_TYPES
from lakeledger.plans.model import PARENT, BankModel


def _success() -> Column:
    return F.col("is_successful") == 1


def _successful_sum(measure: str = "amount") -> Column:
    return F.sum(F.when(_success(), F.col(measure)))


def daily_transaction_totals(m: BankModel) -> DataFrame:
    return m.fact().groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transaction_rows"),
        F.sum("is_successful").cast("long").alias("successful_rows"),
        F.sum("is_failed").cast("long").alias("failed_rows"),
        _successful_sum().alias("successful_value"),
    )


def monthly_value_by_year_currency(m: BankModel) -> DataFrame:
    return m.fact().groupBy("transaction_year", "transaction_month", "currency").agg(
        F.count(F.lit(1)).alias("transaction_rows"),
        F.sum("amount").alias("total_value"),
        _successful_sum().alias("successful_value"),
    )


def branch_transaction_summary(m: BankModel) -> DataFrame:
    per_branch = m.fact().groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("transaction_rows"),
        F.sum("is_successful").cast("long").alias("successful_rows"),
        F.sum("is_failed").cast("long").alias("failed_rows"),
        _successful_sum().alias("successful_value"),
    )
    branches = m.dim_branch().select("branch_id", "branch_name", "city", "region")
    joined = branches.join(per_branch, "branch_id", "left")
    return joined.select(
        "branch_id", "branch_name", "city", "region",
        *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in ("transaction_rows", "successful_rows", "failed_rows")],
        "successful_value",
    )


def region_monthly_value(m: BankModel) -> DataFrame:
    per_branch = (
        m.fact().where(_success())
        .groupBy("branch_id", "transaction_year", "transaction_month")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("amount").alias("v"))
    )
    regions = m.dim_branch().select("branch_id", "region")
    return (
        per_branch.join(regions, "branch_id", "left")
        .groupBy("region", "transaction_year", "transaction_month")
        .agg(F.sum("n").cast("long").alias("successful_rows"), F.sum("v").alias("successful_value"))
    )


def channel_status_summary(m: BankModel) -> DataFrame:
    s = F.col("transaction_status")
    out = m.fact().groupBy("transaction_channel").agg(
        F.count(F.lit(1)).alias("transaction_rows"),
        F.count_if(s == "Completed").alias("completed_rows"),
        F.count_if(s == "Failed").alias("failed_rows"),
        F.count_if(s == "Reversed").alias("reversed_rows"),
    )
    return out.withColumn("failure_rate", F.col("failed_rows") / F.col("transaction_rows"))


def merchant_category_summary(m: BankModel) -> DataFrame:
    payments = m.fact().where(F.col("transaction_type") == "Payment")
    return payments.groupBy("merchant_category").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.countDistinct("merchant_name").alias("distinct_merchants"),
        _successful_sum().alias("successful_value"),
        F.avg(F.when(_success(), F.col("amount"))).alias("avg_successful_amount"),
    )


def hourly_weekday_profile(m: BankModel) -> DataFrame:
    return m.fact().groupBy("transaction_day_of_week", "transaction_hour").agg(
        F.count(F.lit(1)).alias("transaction_rows"),
        _successful_sum().alias("successful_value"),
    )


# Relative standard deviation of the distinct-count sketches (HyperLogLog++).
# At 1% a 5% error bound is five standard deviations away.
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_accounts_by_month(m: BankModel) -> DataFrame:
    return m.fact().groupBy("transaction_year", "transaction_month").agg(
        F.approx_count_distinct("account_id", DISTINCT_RSD).cast("double").alias("active_accounts_estimate")
    )


def approx_amount_quantiles_by_type(m: BankModel) -> DataFrame:
    a = F.col("amount")
    rows = m.fact().where(_success() & ~F.isnan(a) & (F.abs(a) < F.lit(float("inf"))))
    q = F.percentile_approx(a, [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return rows.groupBy("transaction_type").agg(F.count(F.lit(1)).alias("successful_rows"), q.alias("q")).select(
        "transaction_type", "successful_rows",
        F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"),
    )


def approx_distinct_merchants_by_branch(m: BankModel) -> DataFrame:
    rows = m.fact().where((F.col("transaction_type") == "Payment") & F.col("merchant_name").isNotNull())
    return rows.groupBy("branch_id").agg(
        F.approx_count_distinct("merchant_name", DISTINCT_RSD).cast("double").alias("merchant_estimate")
    )


def approx_top_merchants(m: BankModel, k: int = 20) -> DataFrame:
    """The ``k`` merchants with most successful payments.

    One pass: a hash aggregate of (merchant, count) combined map-side, so
    the shuffle carries at most one row per merchant and map task, then a
    per-partition top-k merged on the driver side of the plan
    (``TakeOrderedAndProject``); the whole fact is never sorted. The
    counts are exact, which is within any approximation bound.
    """
    rows = m.fact().where(
        (F.col("transaction_type") == "Payment") & _success() & F.col("merchant_name").isNotNull()
    )
    counts = rows.groupBy("merchant_name").agg(F.count(F.lit(1)).alias("approx_count"))
    return counts.orderBy(F.desc("approx_count"), F.asc("merchant_name")).limit(k)


def customer_account_summary(m: BankModel) -> DataFrame:
    amount = F.col("amount")
    per_account = m.fact_before_accounts().groupBy("account_id").agg(
        F.count(F.lit(1)).alias("transaction_rows"),
        *[F.sum(F.when(cond, amount).otherwise(F.lit(0.0))).alias(name) for name, cond in flow_buckets().items()],
    )
    accounts = m.dim_account().select("account_id", "customer_id", "is_active")
    per_customer = (
        accounts.join(per_account, "account_id", "left")
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("accounts"),
            F.count_if(F.col("is_active")).alias("active_accounts"),
            F.sum("transaction_rows").alias("transaction_rows"),
            F.sum("total_inflow").alias("total_inflow"),
            F.sum("total_outflow").alias("total_outflow"),
            F.sum("total_transfer").alias("total_transfer"),
        )
    )
    customers = m.clean("customers").select("customer_id")
    out = customers.join(per_customer, "customer_id", "left")
    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)
    return out.select(
        "customer_id",
        *[F.coalesce(F.col(c), zero_l).cast("long").alias(c) for c in ("accounts", "active_accounts", "transaction_rows")],
        *[F.coalesce(F.col(c), zero_d).alias(c) for c in ("total_inflow", "total_outflow", "total_transfer")],
    )


def account_type_summary(m: BankModel) -> DataFrame:
    accounts = m.dim_account().groupBy("account_type").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(F.col("is_active")).alias("active_accounts"),
        F.avg("interest_rate").alias("avg_interest_rate"),
    )
    txns = m.fact().groupBy("account_type").agg(
        F.count(F.lit(1)).alias("transaction_rows"), _successful_sum().alias("successful_value")
    )
    out = accounts.join(txns, "account_type", "left")
    return out.select(
        "account_type", "accounts", "active_accounts", "avg_interest_rate",
        F.coalesce(F.col("transaction_rows"), F.lit(0).cast("long")).alias("transaction_rows"),
        "successful_value",
    )


def branch_account_portfolio(m: BankModel) -> DataFrame:
    s = F.col("account_status")
    per_branch = m.dim_account().groupBy("branch_id").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.count_if(s == "Active").alias("active_accounts"),
        F.count_if(s == "Dormant").alias("dormant_accounts"),
        F.count_if(s == "Closed").alias("closed_accounts"),
        F.countDistinct("customer_id").alias("distinct_customers"),
        F.avg("interest_rate").alias("avg_interest_rate"),
    )
    out = m.dim_branch().select("branch_id").join(per_branch, "branch_id", "left")
    counts = ("accounts", "active_accounts", "dormant_accounts", "closed_accounts", "distinct_customers")
    return out.select(
        "branch_id", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c) for c in counts], "avg_interest_rate"
    )


def account_date_conflicts(m: BankModel) -> DataFrame:
    """Transactions dated outside their account's open period.

    The account's status and dates arrive with the reference check, so the
    fact is not joined to the account dimension a second time.
    """
    t = m.clean_transactions_with_account()
    d = F.col("transaction_date")
    opening, closing = F.col(f"{PARENT}opening_date"), F.col(f"{PARENT}closing_date")
    conflict = F.when(d < opening, F.lit("before_opening")).when(closing.isNotNull() & (d > closing), F.lit("after_closing"))
    return (
        t.withColumn("conflict", conflict)
        .where(F.col("conflict").isNotNull())
        .select(
            "transaction_id", "account_id",
            F.col(f"{PARENT}account_status").alias("account_status"),
            opening.alias("opening_date"), closing.alias("closing_date"),
            "transaction_date", "transaction_status", "amount", "conflict",
        )
    )


def successful_flow_by_account(m: BankModel) -> DataFrame:
    flows = bucket_sums(m.fact_before_accounts().where(_success()), ["account_id"], "amount", flow_buckets())
    return m.of_clean_accounts(flows).withColumn("net_flow", F.col("total_inflow") - F.col("total_outflow"))


def dormant_account_activity(m: BankModel) -> DataFrame:
    t = m.clean_transactions_with_account()
    status = F.col(f"{PARENT}account_status")
    return (
        t.where(status.isin("Dormant", "Closed"))
        .groupBy("account_id")
        .agg(
            F.first(status).alias("account_status"),
            F.first(F.col(f"{PARENT}closing_date")).alias("closing_date"),
            F.count(F.lit(1)).alias("transaction_rows"),
            F.count_if(F.col("transaction_status") == "Completed").alias("successful_rows"),
            F.max("transaction_date").alias("last_transaction_date"),
        )
    )


def currency_mix(m: BankModel) -> DataFrame:
    return m.fact().groupBy("currency").agg(
        F.count(F.lit(1)).alias("transaction_rows"),
        F.countDistinct("account_id").alias("distinct_accounts"),
        _successful_sum().alias("successful_value"),
    )


def kpi_reconciliation(m: BankModel) -> DataFrame:
    """Fact, account buckets and monthly totals, side by side in one row."""
    fact = m.fact()
    buckets = m.kpi_account_outflow_inflow()
    months = m.kpi_transaction_by_month()
    return side_by_side(
        fact.agg(F.sum("amount").alias("fact_total"), F.count(F.lit(1)).alias("fact_rows")),
        buckets.agg(F.sum(F.col("total_inflow") + F.col("total_outflow") + F.col("total_transfer")).alias("bucket_total")),
        months.agg(
            F.sum("total_transaction_value").alias("month_total"),
            F.sum("total_transaction").cast("long").alias("counted_rows"),
        ),
    ).select("fact_total", "bucket_total", "month_total", "fact_rows", "counted_rows")


def nonfinite_amounts(m: BankModel) -> DataFrame:
    a = F.col("amount")
    return m.clean("transactions").where(F.isnan(a) | (a == F.lit(float("inf")))).select(
        "transaction_id", "account_id", "transaction_status", "amount"
    )


def finite_amount_kpis(m: BankModel) -> DataFrame:
    """Headline KPIs from a fact whose amount rule also rejects NaN and infinite amounts."""
    fact = m.variant(finite_amounts=True).fact().where(_success())
    a = F.col("amount")
    return fact.agg(
        F.count("transaction_id").alias("total_successful_transaction"),
        F.sum(a).alias("total_transaction_value"),
        F.avg(a).alias("avg_transaction_value"),
        F.max(a).alias("max_transaction_value"),
        F.min(a).alias("min_transaction_value"),
    )


def customer_dim_for_reader(m: BankModel, reader: str, group: str = "DATA ENGINEER") -> DataFrame:
    """The customer dimension as ``reader`` sees it: clear for members of ``group``, masked otherwise."""
    members = m.group_members.where((F.col("user_name") == reader) & (F.col("group_name") == group))
    privileged = members.limit(1).count() > 0
    return m.dim_customer(privileged)


def monthly_account_net_flow(m: BankModel) -> DataFrame:
    """Per account and calendar month, completed money in and out and the net of the two."""
    t = F.col("transaction_type")
    a = F.col("amount")
    flows = m.fact_before_accounts().where(_success()).groupBy("account_id", "transaction_year", "transaction_month").agg(
        F.count(F.lit(1)).alias("successful_rows"),
        F.sum(F.when(t.isin(*INFLOW_TYPES), a).otherwise(F.lit(0.0))).alias("total_inflow"),
        F.sum(F.when(t.isin(*OUTFLOW_TYPES), a).otherwise(F.lit(0.0))).alias("total_outflow"),
    )
    return m.of_clean_accounts(flows).withColumn("net_flow", F.col("total_inflow") - F.col("total_outflow"))


def kyc_level_mix(m: BankModel) -> DataFrame:
    """Clean customers per KYC level (trimmed, upper-cased; NULL when no file carried it), with account holders."""
    level = F.upper(F.trim(F.col("kyc_level")))
    holders = m.clean("accounts").select(F.col("customer_id").alias("_holder")).distinct()
    customers = m.clean("customers").withColumn("kyc", level)
    joined = customers.join(holders, F.col("customer_id") == F.col("_holder"), "left")
    return joined.groupBy(F.col("kyc").alias("kyc_level")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count("_holder").alias("account_holders"),
    )
