"""Daily runs on Structured Streaming: equal to the one-plan replay, restart-safe, exactly once."""

import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener

import feeds
from lakeledger.plans import refresh
from lakeledger.plans.model import BankModel
from lakeledger.plans.specs import FEEDS
from lakeledger.sources.tables import TableStore
from lakeledger.streaming.daily_runs import DailyRuns
from lakeledger.streaming.replay import Replay


def runs_for(spark, folder, **kwargs):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    store.create_layers()
    landed = {f: spark.read.parquet(os.path.join(folder, f"{s.table}.parquet")) for f, s in FEEDS.items()}
    manifest = spark.read.parquet(os.path.join(folder, "feed_files.parquet"))
    runs = DailyRuns(spark, landed, manifest, store, **kwargs)
    runs.run_all()
    return runs


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def runs(spark, folder):
    return runs_for(spark, folder)


def test_streaming_runs_equal_replay(spark, folder, runs):
    replay = Replay(BankModel.from_folder(spark, folder))
    for feed in ("accounts", "transactions"):
        got, want = runs.outcomes(feed), replay.outcomes(feed)
        assert got.count() == want.count()
        assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_fact_holds_each_clean_transaction_once(runs):
    fact = runs.fact()
    clean = runs.outcomes("transactions").where(F.col("outcome") == "clean")
    assert fact.count() == clean.count()
    assert fact.select("transaction_id").exceptAll(clean.select("transaction_id")).count() == 0


def test_fact_of_a_day_is_one_file_however_many_tasks_read_it(spark, tmp_path):
    """Twelve accounts with a transaction on each of two days, judged into several files."""
    accounts = feeds.rows("accounts", *[{"account_id": f"A{k}"} for k in range(12)])
    days = [{"transaction_date": f"2024-03-0{d}", "transaction_timestamp": f"2024-03-0{d} 10:00:00"} for d in (1, 2)]
    transactions = feeds.rows("transactions", *[
        {"transaction_id": f"T{k}-{d}", "account_id": f"A{k}", **day} for k in range(12) for d, day in enumerate(days)])
    m = feeds.model(spark, accounts=accounts, transactions=transactions)
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.files.openCostInBytes": "1g"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        runs = DailyRuns(spark, {f: m.landed(f) for f in FEEDS}, m.manifest, TableStore(spark, str(tmp_path)))
        runs.run_all()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(set(runs.verdicts("transactions").inputFiles())) > 2
    assert runs.fact().count() == 24 and len(runs.fact().inputFiles()) == 2


def test_a_later_run_takes_each_new_key_through_the_state_once(spark, tmp_path):
    """On the second day, one transaction comes again and two are new, one of them twice."""
    day2 = {"file_name": "transactions_2.csv", "file_modified_at": feeds.T0 + timedelta(days=1)}
    transactions = feeds.rows("transactions", {}, {"transaction_id": None}, {"amount": "5.00", **day2}, {"transaction_id": None, **day2},
                              {"transaction_id": "T2", "amount": "7.00", **day2}, {"transaction_id": "T2", "amount": "6.00", **day2},
                              {"transaction_id": "T3", **day2})
    m = feeds.model(spark, transactions=transactions)
    updated = []

    class Progress(StreamingQueryListener):
        def onQueryStarted(self, event):
            pass

        def onQueryProgress(self, event):
            updated.extend(s.numRowsUpdated for s in event.progress.stateOperators)

        def onQueryTerminated(self, event):
            updated.append("end")

    runs = DailyRuns(spark, {f: m.landed(f) for f in FEEDS}, m.manifest, TableStore(spark, str(tmp_path)))
    runs.advance(datetime(2024, 1, 1, 23, tzinfo=timezone.utc))
    listener = Progress()
    spark.streams.addListener(listener)
    try:
        runs.advance()
        for _ in range(100):  # events arrive a little later
            if updated.count("end") >= 5:
                break
            time.sleep(0.1)
    finally:
        spark.streams.removeListener(listener)
    assert sum(n for n in updated if n != "end") == 2
    amounts = {r.transaction_id: r.amount for r in runs.verdicts("transactions").select("transaction_id", "amount").collect()}
    assert amounts == {"T1": 100.0, None: 100.0, "T2": 6.0, "T3": 100.0} and runs.verdicts("transactions").count() == 4


def test_restart_after_stop_lands_each_key_once(spark, folder, runs):
    times = runs.run_times()
    with_txns = runs.files.where(F.col("feed") == "transactions").select(F.unix_seconds("_run").alias("s")).distinct()
    txn_runs = sorted(datetime.fromtimestamp(r.s, tz=timezone.utc) for r in with_txns.collect())
    stop = txn_runs[1]
    assert stop in times
    restarted = runs_for(spark, folder, stop_after_clean=[stop])
    assert restarted.interrupted == [stop]
    assert restarted.stopped == [] and restarted.run_time == times[-1]
    final = restarted.final_tables("transactions")
    assert final.groupBy("transaction_id").count().where("count > 1").count() == 0
    normal = runs.outcomes("transactions").select("transaction_id")
    assert final.select("transaction_id").exceptAll(normal).count() == 0
    assert normal.exceptAll(final.select("transaction_id")).count() == 0


def test_refresh_twice_changes_nothing(spark, folder):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    first = {r.dataset: r.row_count for r in refresh.run(spark, folder, store).collect()}
    assert len(first) == 20
    fact_files = sorted(os.listdir(store.path("gold", "gold_fact_transactions")))
    second = {r.dataset: r.row_count for r in refresh.run(spark, folder, store).collect()}
    assert first == second
    assert sorted(os.listdir(store.path("gold", "gold_fact_transactions"))) == fact_files
    assert spark.catalog.databaseExists("bronze") and spark.catalog.databaseExists("gold")
    kpi = spark.sql("SELECT * FROM gold.kpi_total_transaction_value").collect()
    assert len(kpi) == 1
    reasons = spark.sql(
        "SELECT quarantine_reason, count(*) AS n FROM silver.silver_transactions_quarantine GROUP BY quarantine_reason"
    ).collect()
    assert sum(r.n for r in reasons) == first["silver_transactions_quarantine"]
    days = spark.sql("SELECT count(DISTINCT transaction_date) FROM gold.gold_fact_transactions").first()[0]
    assert days > 1


def test_layers_per_environment(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"), prefix="dev_")
    store.create_layers()
    store.create_layers()
    assert all(spark.catalog.databaseExists(f"dev_{layer}") for layer in ("bronze", "silver", "gold"))


def test_refresh_stopped_midway_and_restarted_gives_same_tables(spark, folder, monkeypatch):
    from lakeledger.plans import gold

    reference = {r.dataset: r.row_count for r in refresh.run(spark, folder, TableStore(
        spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))).collect()}
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    original = gold.dim_account

    def stop(*args, **kwargs):
        raise RuntimeError("stopped after the silver layer")

    monkeypatch.setattr(gold, "dim_account", stop)
    with pytest.raises(RuntimeError):
        refresh.run(spark, folder, store)
    monkeypatch.setattr(gold, "dim_account", original)
    restarted = {r.dataset: r.row_count for r in refresh.run(spark, folder, store).collect()}
    assert restarted == reference


def stored_rows(store):
    """Every row of every dataset but the times of loading and judging."""
    out = {}
    for layer, name in refresh.DATASETS:
        df = store.read(layer, name)
        columns = sorted(c for c in df.columns if c not in ("ingestion_date", "quarantine_timestamp", "dim_updated_at", "fact_loaded_at"))
        out[name] = sorted(map(repr, df.select(*columns).collect()))
    return out


def test_second_refresh_stopped_after_landing_and_restarted_equals_an_unbroken_one(spark, folder, monkeypatch):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    grown = f"{root}/feeds"
    store, unbroken = TableStore(spark, f"{root}/a", "late_a_"), TableStore(spark, f"{root}/b", "late_b_")

    def deliver(until, grown=grown):
        for name in ("customer_feed", "branch_feed", "account_feed", "txn_feed"):
            rows = spark.read.parquet(f"{folder}/{name}.parquet")
            rows.where(F.col("file_modified_at") < until).write.mode("append").parquet(f"{grown}/{name}.parquet/until={until}")
        files = spark.read.parquet(f"{folder}/feed_files.parquet").where(F.col("modified_at") < until)
        files.write.mode("overwrite").parquet(f"{grown}/feed_files.parquet")
        spark.read.parquet(f"{folder}/group_members.parquet").write.mode("overwrite").parquet(f"{grown}/group_members.parquet")

    deliver("2023-02-01")  # few files, and no clean transaction need be among them
    refresh.run(spark, grown, store)
    deliver("2024-07-10")
    deliver("2024-07-10", f"{root}/whole")

    def stop(*args):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh, "bronze_as_landed", stop)
        with pytest.raises(RuntimeError):
            refresh.run(spark, grown, store)
    refresh.run(spark, grown, store)
    refresh.run(spark, f"{root}/whole", unbroken)
    assert stored_rows(store) == stored_rows(unbroken)
