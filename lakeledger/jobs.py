"""One job per published dataset or report, each a function of (spark, folder).

``folder`` holds the landed feeds and the manifest as ``<name>.parquet``:
``customer_feed``, ``branch_feed``, ``account_feed``, ``txn_feed``,
``feed_files`` and ``group_members``.

Each feed's judged rows, and the silver, gold and KPI datasets, are stored under the
workspace; as long as the landed files and the rules stay the same, later calls and all
reports read what is there. Reports are DataFrames that run when the caller acts on them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.plans import accounts, amended, analytics, audits, customers, kpis, outlook
from lakeledger.plans.specs import FEEDS
from lakeledger.plans.stored import StoredModel, inputs_state
from lakeledger.session import store_folder
from lakeledger.sources.tables import TableStore, data_state

# The reader used by ``customer_dim_for_reader`` when none is given.
DEFAULT_READER = "user002@corp.test"


def _model(spark: SparkSession, folder: str) -> StoredModel:
    return StoredModel.over(spark, folder, TableStore(spark, store_folder(spark, "published", folder)))


# ---- silver ---------------------------------------------------------------------------------
def _silver(spark: SparkSession, folder: str, feed: str) -> tuple[DataFrame, DataFrame]:
    """Write a feed's clean and quarantined rows from the same judged rows."""
    m = _model(spark, folder)
    return m.published("silver", f"silver_{feed}", m.clean(feed)), m.published("silver", f"silver_{feed}_quarantine", m.quarantine(feed))


def silver_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "customers")[0]


def silver_customers_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "customers")[1]


def silver_branches(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "branches")[0]


def silver_branches_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "branches")[1]


def silver_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "accounts")[0]


def silver_accounts_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "accounts")[1]


def silver_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "transactions")[0]


def silver_transactions_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    return _silver(spark, folder, "transactions")[1]


def customer_latest_upsert(spark: SparkSession, folder: str) -> DataFrame:
    return customers.keep_latest(_model(spark, folder), TableStore(spark, store_folder(spark, "customers", folder)))


# ---- gold -----------------------------------------------------------------------------------
def gold_dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return m.published("gold", "gold_dim_customer", m.dim_customer())


def customer_dim_for_reader(spark: SparkSession, folder: str, reader: str = DEFAULT_READER) -> DataFrame:
    return analytics.customer_dim_for_reader(_model(spark, folder), reader)


def gold_dim_branch(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return m.published("gold", "gold_dim_branch", m.dim_branch())


def gold_dim_account(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return m.published("gold", "gold_dim_account", m.dim_account())


def _fact(m: StoredModel) -> DataFrame:
    return m.published("gold", "gold_fact_transactions", m.fact(), partition_by=("transaction_date",))


def gold_fact_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _fact(_model(spark, folder))


def _kpi(spark: SparkSession, folder: str, name: str, measure: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """A KPI of the stored fact."""
    m = _model(spark, folder)
    return m.published("gold", name, measure(_fact(m)))


def kpi_total_transaction_value(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi(spark, folder, "kpi_total_transaction_value", kpis.total_transaction_value)


def kpi_total_transaction_count(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi(spark, folder, "kpi_total_transaction_count", kpis.total_transaction_count)


def kpi_account_outflow_inflow(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi(spark, folder, "kpi_account_outflow_inflow", kpis.account_outflow_inflow)


def kpi_transaction_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return _kpi(spark, folder, "kpi_transaction_by_month", kpis.transaction_by_month)


# ---- reports on the fact and dimensions -----------------------------------------------------
def daily_transaction_totals(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.daily_transaction_totals(_model(spark, folder))


def monthly_value_by_year_currency(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_value_by_year_currency(_model(spark, folder))


def branch_transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.branch_transaction_summary(_model(spark, folder))


def region_monthly_value(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.region_monthly_value(_model(spark, folder))


def channel_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.channel_status_summary(_model(spark, folder))


def merchant_category_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.merchant_category_summary(_model(spark, folder))


def hourly_weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.hourly_weekday_profile(_model(spark, folder))


def approx_distinct_accounts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_accounts_by_month(_model(spark, folder))


def approx_amount_quantiles_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_amount_quantiles_by_type(_model(spark, folder))


def approx_distinct_merchants_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_distinct_merchants_by_branch(_model(spark, folder))


def approx_top_merchants(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.approx_top_merchants(_model(spark, folder))


def customer_account_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.customer_account_summary(_model(spark, folder))


def account_type_summary(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.account_type_summary(_model(spark, folder))


def branch_account_portfolio(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.branch_account_portfolio(_model(spark, folder))


def account_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.account_date_conflicts(_model(spark, folder))


def successful_flow_by_account(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.successful_flow_by_account(_model(spark, folder))


def dormant_account_activity(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.dormant_account_activity(_model(spark, folder))


def currency_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.currency_mix(_model(spark, folder))


def kpi_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.kpi_reconciliation(_model(spark, folder))


def nonfinite_amounts(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.nonfinite_amounts(_model(spark, folder))


def finite_amount_kpis(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.finite_amount_kpis(_model(spark, folder))


# ---- data-quality reports -------------------------------------------------------------------
def quarantine_reason_summary(spark: SparkSession, folder: str) -> DataFrame:
    return audits.quarantine_reason_summary(_model(spark, folder))


def rule_failure_counts(spark: SparkSession, folder: str) -> DataFrame:
    return audits.rule_failure_counts(_model(spark, folder))


def feed_row_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    return audits.feed_row_reconciliation(_model(spark, folder))


def file_ingestion_audit(spark: SparkSession, folder: str) -> DataFrame:
    return audits.file_ingestion_audit(_model(spark, folder))


def null_verdict_lost_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.null_verdict_lost_rows(_model(spark, folder))


def referential_orphans(spark: SparkSession, folder: str) -> DataFrame:
    return audits.referential_orphans(_model(spark, folder))


def padded_key_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    return audits.padded_key_mismatches(_model(spark, folder))


def blocked_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return audits.blocked_corrections(_model(spark, folder))


def blocked_customer_updates(spark: SparkSession, folder: str) -> DataFrame:
    return audits.blocked_customer_updates(_model(spark, folder))


def account_status_changes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.account_status_changes(_model(spark, folder))


def transaction_corrections(spark: SparkSession, folder: str) -> DataFrame:
    return audits.transaction_corrections(_model(spark, folder))


def exact_duplicate_rows(spark: SparkSession, folder: str) -> DataFrame:
    return audits.exact_duplicate_rows(_model(spark, folder))


def late_arriving_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return audits.late_arriving_transactions(_model(spark, folder))


def schema_discovery(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return m.published("bronze", "schema_discovery", audits.schema_discovery(m))


def header_drift_files(spark: SparkSession, folder: str) -> DataFrame:
    return audits.header_drift_files(_model(spark, folder))


# ---- landing and the scheduled refresh ------------------------------------------------------
def _land(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    import os

    from lakeledger.plans import bronze

    store = TableStore(spark, store_folder(spark, "bronze", folder))
    store.create_layers()
    manifest = spark.read.parquet(os.path.join(folder, "feed_files.parquet"))
    bronze.ingest_stream(spark, store, folder, feed, manifest, os.path.join(store.root, "_checkpoints"))
    return store.read("bronze", bronze.bronze_name(feed))


def bronze_customers(spark: SparkSession, folder: str) -> DataFrame:
    return _land(spark, folder, "customers")


def bronze_branches(spark: SparkSession, folder: str) -> DataFrame:
    return _land(spark, folder, "branches")


def bronze_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return _land(spark, folder, "accounts")


def bronze_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return _land(spark, folder, "transactions")


def daily_refresh(spark: SparkSession, folder: str) -> DataFrame:
    from lakeledger.plans import refresh

    return refresh.run(spark, folder, TableStore(spark, store_folder(spark, "refresh", folder)))


# ---- incremental daily runs -----------------------------------------------------------------
# In the restart scenario, the first run from then on that takes transactions stops between the clean and quarantine writes.
STOP_FROM = "2024-07-01T10:08:35+00:00"


def _daily_runs(spark: SparkSession, folder: str, stop_from: str | None = None):
    """The daily runs over the landed files, kept for all jobs that report on them; new files only add runs."""
    import os
    from datetime import datetime, timezone

    from lakeledger.streaming.daily_runs import DailyRuns

    landed = {f: spark.read.parquet(os.path.join(folder, f"{s.table}.parquet")) for f, s in FEEDS.items()}
    manifest = spark.read.parquet(os.path.join(folder, "feed_files.parquet"))
    store = TableStore(spark, store_folder(spark, "stopped_daily_runs" if stop_from else "daily_runs", folder))
    runs = DailyRuns(spark, landed, manifest, store)
    state = inputs_state(spark, folder)
    if not store.in_state("bronze", "daily_runs", state):
        if stop_from:
            late = runs.files.where((F.col("feed") == "transactions") & (F.col("_run") >= F.lit(stop_from).cast("timestamp")))
            stop = late.agg(F.unix_seconds(F.min("_run"))).first()[0]
            runs.stop_after_clean = {datetime.fromtimestamp(stop, tz=timezone.utc)} if stop else set()
        runs.run_all()
        store.record_state("bronze", "daily_runs", state)
    return runs


def incremental_accounts_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _daily_runs(spark, folder).outcomes("accounts")


def incremental_transactions_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _daily_runs(spark, folder).outcomes("transactions")


def incremental_fact_daily_runs(spark: SparkSession, folder: str) -> DataFrame:
    return _daily_runs(spark, folder).fact()


def incremental_refresh_runs(spark: SparkSession, folder: str) -> DataFrame:
    """What each daily run added to each of the twenty tables."""
    return _daily_runs(spark, folder).report()


def refresh_restart_after_stop(spark: SparkSession, folder: str) -> DataFrame:
    return _daily_runs(spark, folder, stop_from=STOP_FROM).final_tables("transactions")


def quarantine_recheck(spark: SparkSession, folder: str) -> DataFrame:
    from lakeledger.streaming import daily_runs

    return daily_runs.quarantine_recheck(_daily_runs(spark, folder))


def quarantine_review_release(spark: SparkSession, folder: str) -> DataFrame:
    from lakeledger.plans import review

    decisions = spark.read.parquet(f"{folder.rstrip('/')}/review_decisions.parquet")
    return review.release_decided(_model(spark, folder), decisions)


# ---- further reports ------------------------------------------------------------------------
def monthly_account_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.monthly_account_net_flow(_model(spark, folder))


def kyc_level_mix(spark: SparkSession, folder: str) -> DataFrame:
    return analytics.kyc_level_mix(_model(spark, folder))


def quarantine_by_landing_month(spark: SparkSession, folder: str) -> DataFrame:
    return audits.quarantine_by_landing_month(_model(spark, folder))


def account_statement(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_statement(_model(spark, folder))


def unusual_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.unusual_transactions(_model(spark, folder))


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    m = _model(spark, folder)
    return m.published("silver", "customer_history", customers.customer_history(m))


def fact_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    return customers.fact_customer_as_of(_model(spark, folder).fact(), customer_history(spark, folder))


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    return customers.customer_retention_cohorts(_model(spark, folder))


def account_monthly_balances(spark: SparkSession, folder: str) -> DataFrame:
    return accounts.account_monthly_balances(_model(spark, folder))


def same_person_customers(spark: SparkSession, folder: str) -> DataFrame:
    return customers.same_person_customers(_model(spark, folder))


def monthly_restatements(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.monthly_restatements(_model(spark, folder))


def quiet_account_forecast(spark: SparkSession, folder: str) -> DataFrame:
    return outlook.quiet_account_forecast(_fact(_model(spark, folder)))


# ---- later decisions ------------------------------------------------------------------------
def refresh_after_review(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the reviewers' decisions to all tables, in a store of their own; returns the released records."""
    path = f"{folder.rstrip('/')}/review_decisions.parquet"
    base, store = _model(spark, folder), TableStore(spark, store_folder(spark, "reviewed", folder))
    reviewed = amended.ReviewedModel(base, spark.read.parquet(path), store, base.state ^ data_state(spark, [path]))
    reviewed.publish_all()
    return reviewed.released()


def withdraw_landing_file(spark: SparkSession, folder: str, file_name: str | None = None) -> DataFrame:
    """Take a landing file out of all tables, in a store of their own; returns the records that changed.

    By default it is the second account file to land.
    """
    base = _model(spark, folder)
    file_name = file_name or amended.second_file(base.landed("accounts"))
    store = TableStore(spark, store_folder(spark, "withdrawn", f"{folder} {file_name}"))
    left = amended.WithdrawnModel(base, file_name, store, base.state)
    left.publish_all()
    return left.report
