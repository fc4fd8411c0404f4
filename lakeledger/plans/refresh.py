"""The scheduled end-to-end refresh: bronze, silver, gold and KPIs in dependency order.

Order: land all feeds into bronze; build customers and branches, then
accounts against the stored clean parents, then transactions against the
stored clean accounts; then dimensions, the fact and the KPIs. Each feed's
staging rows (deduplicated, cleaned, flagged) are written once and both the
clean and the quarantine table are filtered from that stored copy, which
also cuts the lineage so a lost executor never recomputes a whole layer.

Re-running with no new landing files changes no table: the run stops after
finding nothing new to land and the last refresh complete, which is the last
thing a refresh records. A stopped run restarted recomputes from the
same bronze rows with the same deterministic plan and gives the same tables.
"""

from __future__ import annotations

import os
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeledger.plans import bronze, gold, kpis
from lakeledger.plans.model import PARENT, BankModel
from lakeledger.plans.specs import FEED_ORDER, FEEDS
from lakeledger.operators.quality import VERDICT
from lakeledger.session import run_folder
from lakeledger.sources.tables import TableStore

DATASETS = (
    ("bronze", "bronze_customers"), ("bronze", "bronze_branches"),
    ("bronze", "bronze_accounts"), ("bronze", "bronze_transactions"),
    ("silver", "silver_customers"), ("silver", "silver_customers_quarantine"),
    ("silver", "silver_branches"), ("silver", "silver_branches_quarantine"),
    ("silver", "silver_accounts"), ("silver", "silver_accounts_quarantine"),
    ("silver", "silver_transactions"), ("silver", "silver_transactions_quarantine"),
    ("gold", "gold_dim_customer"), ("gold", "gold_dim_branch"), ("gold", "gold_dim_account"),
    ("gold", "gold_fact_transactions"),
    ("gold", "kpi_total_transaction_value"), ("gold", "kpi_total_transaction_count"),
    ("gold", "kpi_account_outflow_inflow"), ("gold", "kpi_transaction_by_month"),
)


# What each published table holds, stored as the table's comment.
COMMENTS = {
    "bronze_customers": "Every landed customer CSV line once, unchanged, with file lineage",
    "bronze_branches": "Every landed branch CSV line once, unchanged, with file lineage",
    "bronze_accounts": "Every landed account CSV line once, unchanged, with file lineage",
    "bronze_transactions": "Every landed transaction CSV line once, unchanged, with file lineage",
    "silver_customers": "Clean customers, first delivery per customer_id",
    "silver_customers_quarantine": "Rejected customers with rule flags and first failing reason, for manual review",
    "silver_branches": "Clean branches, first delivery per branch_id",
    "silver_branches_quarantine": "Rejected branches with rule flags and first failing reason, for manual review",
    "silver_accounts": "Clean accounts whose customer and branch are clean, first delivery per account_id",
    "silver_accounts_quarantine": "Rejected accounts with rule flags and first failing reason, for manual review",
    "silver_transactions": "Clean transactions whose account is clean, first delivery per transaction_id",
    "silver_transactions_quarantine": "Rejected transactions with rule flags and first failing reason, for manual review",
    "gold_dim_customer": "Customer dimension with full name and masked email and phone",
    "gold_dim_branch": "Branch dimension with days since opening",
    "gold_dim_account": "Account dimension with active flag and account age in days",
    "gold_fact_transactions": "Clean transactions with account keys, calendar parts and success indicators, by transaction_date",
    "kpi_total_transaction_value": "Total, mean, largest and smallest successful transaction amount",
    "kpi_total_transaction_count": "Number of successful transactions with a transaction id",
    "kpi_account_outflow_inflow": "Per account, money in, out and transferred over all statuses",
    "kpi_transaction_by_month": "Per month number, transaction count and amount measures over all years and statuses",
}


def bronze_as_landed(df: DataFrame) -> DataFrame:
    """Bronze rows in the landed-line form the silver steps read."""
    return df.drop("file_path", "ingestion_date").withColumnRenamed("update_date", "file_modified_at")


def files_to_land(store: TableStore, manifest: DataFrame) -> int:
    """Number of manifest files that bronze does not hold yet."""
    pending = manifest.select("feed", "file_name")
    for feed in FEED_ORDER:
        seen = bronze.loaded_files(store, feed)
        if seen is not None:
            pending = pending.join(seen, "file_name", "left_anti")
    return pending.count()


_STATE = "_refresh_state"


def record_state(store: TableStore, complete: bool) -> None:
    store.overwrite(store.spark.createDataFrame([(complete,)], "complete boolean"), "gold", _STATE)


def is_complete(store: TableStore) -> bool:
    """Whether the last refresh wrote all its tables."""
    return store.exists("gold", _STATE) and store.read("gold", _STATE).where("complete").count() > 0


def write_fact(store: TableStore, fact: DataFrame) -> None:
    """Store the fact partitioned by transaction date.

    The ``rebalance`` hint shuffles rows by date and lets adaptive execution
    size the write tasks: a heavy date is split over several tasks (files of
    about ``spark.sql.adaptive.advisoryPartitionSizeInBytes``) and light dates
    share one, so neither huge nor tiny files are written.
    """
    store.overwrite(fact.hint("rebalance", "transaction_date"), "gold", "gold_fact_transactions",
                    partition_by=("transaction_date",))


def dataset_sizes(store: TableStore) -> DataFrame:
    counts = [
        store.read(layer, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("dataset"), "row_count"
        )
        for layer, name in DATASETS
    ]
    return reduce(lambda a, b: a.unionByName(b), counts)


def run(spark: SparkSession, folder: str, store: TableStore | None = None, clock: datetime | None = None) -> DataFrame:
    """Refresh every table from the landed feeds in ``folder``; returns each dataset's size."""
    store = store or TableStore(spark, run_folder(spark, "refresh"))
    store.create_layers()
    checkpoints = os.path.join(store.root, "_checkpoints")
    manifest = spark.read.parquet(os.path.join(folder, "feed_files.parquet"))
    groups = spark.read.parquet(os.path.join(folder, "group_members.parquet"))

    if is_complete(store) and files_to_land(store, manifest) == 0:
        return dataset_sizes(store)
    record_state(store, complete=False)

    for feed in FEED_ORDER:
        bronze.ingest_stream(spark, store, folder, feed, manifest, checkpoints)

    landed = {f: bronze_as_landed(store.read("bronze", bronze.bronze_name(f))) for f in FEED_ORDER}
    model = BankModel.from_tables(spark, landed, manifest, groups, clock=clock)

    parents: dict[str, DataFrame] = {}
    for feed in FEED_ORDER:
        staged_name = f"_staged_{feed}"
        store.overwrite(model.judge(feed, model.survivors(feed), parents), "silver", staged_name)
        staged = store.read("silver", staged_name)
        store.overwrite(model.clean_of(feed, staged), "silver", f"silver_{feed}")
        store.overwrite(model.quarantine_of(feed, staged), "silver", f"silver_{feed}_quarantine")
        parents[feed] = store.read("silver", f"silver_{feed}")

    store.overwrite(gold.dim_customer(parents["customers"]), "gold", "gold_dim_customer")
    store.overwrite(gold.dim_branch(parents["branches"], model.clock_date), "gold", "gold_dim_branch")
    store.overwrite(gold.dim_account(parents["accounts"], model.clock_date), "gold", "gold_dim_account")
    clean_txns = store.read("silver", "_staged_transactions").where(F.col(VERDICT))
    write_fact(store, gold.fact_transactions(clean_txns, PARENT))

    # The KPIs read the same rows from the stored, unpartitioned verdicts (through the
    # fact projection), which saves listing every date folder of the fact again.
    fact = gold.fact_transactions(clean_txns, PARENT)
    store.overwrite(kpis.total_transaction_value(fact), "gold", "kpi_total_transaction_value")
    store.overwrite(kpis.total_transaction_count(fact), "gold", "kpi_total_transaction_count")
    store.overwrite(kpis.account_outflow_inflow(fact), "gold", "kpi_account_outflow_inflow")
    store.overwrite(kpis.transaction_by_month(fact), "gold", "kpi_transaction_by_month")
    for layer, name in DATASETS:
        store.register(layer, name, COMMENTS[name])
    record_state(store, complete=True)
    return dataset_sizes(store)
