"""Laws that hold between layers on the given tables."""

import math
import os

import pytest
from pyspark.sql import functions as F

from lakeledger.plans import analytics, audits
from lakeledger.plans.model import BankModel
from lakeledger.plans.specs import FEED_ORDER, FEEDS


@pytest.fixture(scope="module")
def m(spark, data_root):
    return BankModel.from_folder(spark, os.path.join(data_root, "odd"))


def test_clean_plus_quarantine_is_deduplicated_input(m):
    for feed in FEED_ORDER:
        key = FEEDS[feed].key
        clean = m.clean(feed).select(key)
        q = m.quarantine(feed).select(key)
        survivors = m.survivors(feed).select(key)
        assert clean.count() + q.count() == survivors.count()
        assert clean.unionByName(q).exceptAll(survivors).count() == 0
        assert clean.groupBy(key).count().where("count > 1").count() == 0


def test_clean_foreign_keys_resolve(m):
    accounts = m.clean("accounts")
    assert accounts.join(m.clean("customers"), "customer_id", "left_anti").count() == 0
    assert accounts.join(m.clean("branches"), "branch_id", "left_anti").count() == 0
    assert m.clean("transactions").join(accounts, "account_id", "left_anti").count() == 0


def test_fact_rows_equal_clean_transactions(m):
    assert m.fact().count() == m.clean("transactions").count()


def test_reconciliation_agrees(m):
    r = analytics.kpi_reconciliation(m).first()
    assert r.counted_rows <= r.fact_rows
    finite = analytics.kpi_reconciliation(m.variant(finite_amounts=True)).first()
    assert math.isclose(finite.fact_total, finite.bucket_total, rel_tol=1e-9)
    assert math.isclose(finite.fact_total, finite.month_total, rel_tol=1e-9)


def test_row_reconciliation_law(m):
    for r in audits.feed_row_reconciliation(m).collect():
        assert r.clean_rows + r.quarantined_rows == r.deduplicated_rows <= r.raw_rows


def test_rule_failures_cover_every_rule(m):
    got = audits.rule_failure_counts(m).collect()
    assert len(got) == 19
    assert {(r.feed, r.rule) for r in got} == {(f, flag) for f in FEED_ORDER for flag in FEEDS[f].flags}


def test_approximate_reports_within_bounds(m):
    fact = m.fact()
    exact = {(r.transaction_year, r.transaction_month): r.n for r in
             fact.groupBy("transaction_year", "transaction_month").agg(F.countDistinct("account_id").alias("n")).collect()}
    est = {(r.transaction_year, r.transaction_month): r.active_accounts_estimate
           for r in analytics.approx_distinct_accounts_by_month(m).collect()}
    assert est.keys() == exact.keys()
    assert all(abs(est[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    ok = fact.where((F.col("is_successful") == 1) & ~F.isnan("amount") & (F.abs("amount") < float("inf")))
    for r in analytics.approx_amount_quantiles_by_type(m).collect():
        amounts = sorted(x.amount for x in ok.where(F.col("transaction_type") == r.transaction_type).collect())
        n = len(amounts)
        assert n == r.successful_rows
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = amounts.index(v) + 1
            hi = n - amounts[::-1].index(v)
            target = math.ceil(q * n)
            assert lo - 0.01 * n <= target + 0.01 * n and hi >= target - 0.01 * n
    top = analytics.approx_top_merchants(m).collect()
    assert len(top) <= 20 and [r.approx_count for r in top] == sorted((r.approx_count for r in top), reverse=True)


def test_results_do_not_depend_on_session_time_zone(spark, data_root):
    from lakeledger import jobs

    folder = os.path.join(data_root, "sf0.001")
    names = ("hourly_weekday_profile", "late_arriving_transactions", "quarantine_by_landing_month")
    computed = {n: getattr(jobs, n) for n in names}
    computed["silver_transactions"] = lambda spark, folder: BankModel.from_folder(spark, folder).clean("transactions")
    utc = {n: sorted(map(tuple, job(spark, folder).collect()), key=str) for n, job in computed.items()}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        for n, job in computed.items():
            rows = job(spark, folder).collect()
            assert sorted(map(tuple, rows), key=str) == utc[n], n
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_fact_reports_do_not_scan_free_text(spark, data_root):
    import contextlib
    import io

    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        BankModel.from_folder(spark, os.path.join(data_root, "sf0.001")).kpi_total_transaction_value().explain()
    scans = [line for line in out.getvalue().splitlines() if "txn_feed" in line]
    assert scans and all("narration" not in line for line in scans)


def test_accounts_are_summed_before_they_are_checked(m):
    """With no broadcast, the join with the clean accounts comes after the sums of each account."""
    import contextlib
    import io

    m.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for report in (m.kpi_account_outflow_inflow(), analytics.successful_flow_by_account(m), analytics.monthly_account_net_flow(m)):
            out = io.StringIO()
            with contextlib.redirect_stdout(out):
                report.explain()
            plan = out.getvalue().splitlines()
            depth = {word: min(len(line.split(word)[0]) for line in plan if word in line) for word in ("SortMergeJoin", "HashAggregate")}
            assert depth["SortMergeJoin"] < depth["HashAggregate"]
    finally:
        m.spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_stored_datasets_follow_the_landed_files(spark, data_root):
    import shutil
    import tempfile

    from lakeledger import jobs

    source, folder = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for name in ("customer_feed", "branch_feed", "account_feed", "feed_files", "group_members"):
        shutil.copyfile(f"{source}/{name}.parquet", f"{folder}/{name}.parquet")
    landed = spark.read.parquet(f"{source}/txn_feed.parquet")
    early = F.col("file_modified_at") < "2025-01-01"
    landed.where(early).write.parquet(f"{folder}/txn_feed.parquet")
    first, again = jobs.gold_fact_transactions(spark, folder), jobs.gold_fact_transactions(spark, folder)
    before = first.count()
    assert before > 0 and sorted(first.inputFiles()) == sorted(again.inputFiles())
    landed.where(~early).write.mode("append").parquet(f"{folder}/txn_feed.parquet")
    assert jobs.gold_fact_transactions(spark, folder).count() == BankModel.from_folder(spark, source).fact().count() > before
    assert first.count() == before  # readers of the earlier version are not disturbed
