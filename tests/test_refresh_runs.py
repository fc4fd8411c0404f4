"""The daily refresh run by run: what each run adds, and that it touches nothing else."""

import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from feeds import frame, rows
from lakeledger.plans import kpis
from lakeledger.plans.refresh import DATASETS
from lakeledger.plans.specs import FEEDS
from lakeledger.sources.tables import TableStore
from lakeledger.streaming.daily_runs import DailyRuns

DAY = datetime(2024, 3, 1, 8)


@pytest.fixture(scope="module", autouse=True)
def few_tasks(spark):
    """Streams keep their state in as many files as there are partitions; these rows need one."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def delivered(feed, day, *overrides):
    """Made-up rows of one landing file that arrives ``day`` days after the first."""
    return rows(feed, *[{"file_name": f"{feed}_{day}.csv", "file_modified_at": DAY + timedelta(days=day)} | o for o in overrides])


FILES = {
    0: {"customers": delivered("customers", 0, {}, {"customer_id": "C2", "email": "wrong"}), "branches": delivered("branches", 0, {}),
        "accounts": delivered("accounts", 0, {}, {"account_id": "A3", "customer_id": "C3"}),
        "transactions": delivered("transactions", 0, {}, {"transaction_id": "T2", "amount": "7", "transaction_type": "fee"}, {"transaction_id": "T3", "account_id": "A3"})},
    1: {"customers": delivered("customers", 1, {"customer_id": "C3"}, {"first_name": "again"}),
        "transactions": delivered("transactions", 1, {"amount": "999"}, {"transaction_id": "T4", "transaction_date": "2024-02-09", "amount": "5"}, {"transaction_id": None})},
    2: {"accounts": delivered("accounts", 2, {"account_id": "A4", "customer_id": "C3"}, {"account_id": "A3", "customer_id": "C3"}),
        "transactions": delivered("transactions", 2, {"transaction_id": "T5", "account_id": "A4", "transaction_status": "failed"}, {"transaction_id": None})},
}


def runner(spark, days, root):
    """A new runner over the files of ``days`` and the tables under ``root``."""
    landed = {f: frame(spark, f, [r for d in days for r in FILES[d].get(f, [])]) for f in FEEDS}
    names = [(r["file_name"], f"/landing/{r['file_name']}") for d in days for rs in FILES[d].values() for r in rs[:1]]
    return DailyRuns(spark, landed, spark.createDataFrame(names, "file_name string, file_path string"), TableStore(spark, root))


def folder():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def contents(runs):
    """All rows of all tables but the times of loading and judging."""
    skipped = ("ingestion_date", "quarantine_timestamp", "dim_updated_at", "fact_loaded_at")
    tables = {name: runs.store.read(layer, name) for layer, name in DATASETS}
    return {name: sorted(map(repr, df.select(sorted(set(df.columns) - set(skipped))).collect())) for name, df in tables.items()}


def stored_files(store):
    found = {}
    for layer in ("bronze", "silver", "gold"):
        for path, _, names in os.walk(f"{store.root}/{layer}"):
            found |= {f"{path}/{n}": os.stat(f"{path}/{n}").st_mtime_ns for n in names if n.endswith(".parquet") and "kpi" not in path}
    return found


@pytest.fixture(scope="module")
def daily(spark):
    """Three runs, each with the files of its day."""
    root, files = folder(), []
    for day in range(3):
        runs = runner(spark, range(day + 1), root)
        runs.run_all()
        files.append(stored_files(runs.store))
    return runs, files


def test_runs_add_what_their_files_bring(daily):
    report = {}
    for r in daily[0].report().collect():
        report.setdefault(r.dataset, {})[r.run_at.day] = (r.rows_added, r.row_count)
    assert set(report) == {name for _, name in DATASETS} and all(set(days) == {1, 2, 3} for days in report.values())
    expected = {
        "bronze_customers": [2, 2, 0], "silver_customers": [1, 1, 0], "silver_customers_quarantine": [1, 0, 0], "gold_dim_customer": [1, 1, 0],
        "silver_branches": [1, 0, 0], "silver_accounts": [1, 0, 1], "silver_accounts_quarantine": [1, 0, 0],
        "silver_transactions": [2, 2, 1], "silver_transactions_quarantine": [1, 0, 0], "gold_fact_transactions": [2, 2, 1],
        "kpi_total_transaction_value": [1, 0, 0], "kpi_account_outflow_inflow": [1, 0, 1], "kpi_transaction_by_month": [1, 1, 0],
    }
    for name, added in expected.items():
        assert [report[name][d] for d in (1, 2, 3)] == [(n, sum(added[:k + 1])) for k, n in enumerate(added)], name


def test_new_files_change_no_stored_file(daily):
    first, second, third = daily[1]
    assert first.items() < second.items() < third.items()
    assert not [f for f in set(third) - set(second) if "customers" in f or "branches" in f]


def test_merged_kpis_equal_those_of_the_whole_fact(daily):
    runs = daily[0]
    for name in ("total_transaction_value", "total_transaction_count", "account_outflow_inflow", "transaction_by_month"):
        expected = getattr(kpis, name)(runs.fact())
        got = runs.store.read("gold", f"kpi_{name}").select(expected.columns)
        assert sorted(got.collect()) == sorted(expected.collect()), name


def test_a_call_without_new_files_changes_nothing(spark, daily):
    before = stored_files(daily[0].store), contents(daily[0])
    runner(spark, range(3), daily[0].store.root).run_all()
    assert (stored_files(daily[0].store), contents(daily[0])) == before


def test_an_old_file_that_arrives_late_belongs_to_the_next_run(spark):
    root = folder()
    runner(spark, [1], root)._take(None)
    late = runner(spark, [0, 1], root)
    late._take(None)
    assert {r.file_name: r.judged_at.day for r in late.taken().collect() if "_0" in r.file_name} == {f"{feed}_0.csv": 3 for feed in FEEDS}


def test_runs_due_together_and_stopped_twice_end_as_one_by_one(spark, daily, monkeypatch):
    root = folder()
    for step in ("_validate", "_update_kpis"):
        def stop(*args):
            raise RuntimeError("stopped")

        with monkeypatch.context() as patch:
            patch.setattr(DailyRuns, step, stop)
            with pytest.raises(RuntimeError):
                runner(spark, range(3), root).run_all()
    runs = runner(spark, range(3), root)
    runs.run_all()
    assert contents(runs) == contents(daily[0])
    assert sorted(runs.report().collect()) == sorted(daily[0].report().collect())


def test_counts_follow_from_the_landed_keys(spark, data_root):
    landed = {f: spark.read.parquet(f"{data_root}/odd/{s.table}.parquet") for f, s in FEEDS.items()}
    runs = DailyRuns(spark, landed, spark.read.parquet(f"{data_root}/odd/feed_files.parquet"), TableStore(spark, folder()))
    runs.run_all()
    report = runs.report()
    assert report.groupBy("run_at").count().where("count != 20").isEmpty()
    last = {r.dataset: r.row_count for r in report.where(F.col("run_at") == report.agg(F.max("run_at")).first()[0]).collect()}
    assert last == {name: runs.store.read(layer, name).count() for layer, name in DATASETS}
    for feed in FEEDS:
        assert last[f"bronze_{feed}"] == landed[feed].count()
        assert last[f"silver_{feed}"] + last[f"silver_{feed}_quarantine"] == runs.model.survivors(feed).count()
    assert last["gold_fact_transactions"] == last["silver_transactions"]
