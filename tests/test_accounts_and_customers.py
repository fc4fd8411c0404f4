"""Statements, unusual transactions, customer versions and cohorts on small made-up feeds and on the odd tables."""

import os
import statistics
import tempfile
from datetime import datetime, timedelta

import pytest

import feeds
from lakeledger.plans import accounts, analytics, audits, customers
from lakeledger.plans.model import BankModel
from lakeledger.sources.tables import TableStore


def at(moment):
    return {"transaction_timestamp": f"{moment:%Y-%m-%d %H:%M:%S}", "transaction_date": f"{moment:%Y-%m-%d}"}


@pytest.fixture(scope="module")
def odd(spark, data_root):
    return BankModel.from_folder(spark, os.path.join(data_root, "odd"))


def test_statement_runs_in_time_order_over_days(spark):
    day = datetime(2024, 3, 1, 10)
    m = feeds.model(spark, transactions=feeds.rows(
        "transactions",
        {"transaction_id": "T3", "amount": "5.25", "transaction_type": "fee", **at(day + timedelta(days=1))},
        {"transaction_id": "T2", "amount": "30", "transaction_type": "transfer", **at(day)},
        {"transaction_id": "T1", "amount": "100", **at(day)},
        {"transaction_id": "T4", "amount": "NaN", **at(day)},
        {"transaction_id": "T5", "amount": "7", "transaction_status": "failed", **at(day)},
        {"transaction_id": None, "amount": "1", **at(day)},
    ))
    got = sorted(accounts.account_statement(m).select("entry_no", "transaction_id", "movement", "balance").collect())
    assert [tuple(r) for r in got] == [(1, None, 1.0, 1.0), (2, "T1", 100.0, 101.0), (3, "T2", 0.0, 101.0), (4, "T3", -5.25, 95.75)]


def test_last_balance_is_net_flow(odd):
    last = {}
    for r in accounts.account_statement(odd.variant(finite_amounts=True)).orderBy("entry_no").collect():
        last[r.account_id] = (r.entry_no, r.balance)
    flows = {r.account_id: r.net_flow for r in analytics.successful_flow_by_account(odd.variant(finite_amounts=True)).collect()}
    assert last.keys() == flows.keys()
    assert all(abs(last[a][1] - flows[a]) < 0.0051 for a in flows)


def unusual_by_hand(rows, days, min_history, deviations):
    out = {}
    for r in rows:
        past = [p.amount for p in rows if p.account_id == r.account_id
                and r.transaction_timestamp - timedelta(days=days) <= p.transaction_timestamp < r.transaction_timestamp]
        if len(past) >= max(min_history, 2) and r.amount > statistics.mean(past) + deviations * statistics.stdev(past):
            out[r.transaction_id] = (len(past), statistics.mean(past), statistics.stdev(past))
    return out


@pytest.mark.parametrize("days", [1, 2, 5])
def test_unusual_transactions_equal_a_plain_search(spark, days):
    start = datetime(2024, 3, 1, 0, 0, 0)
    made = [
        {"transaction_id": f"T{k}", "amount": str(900 if k % 37 == 0 else 100 + k * 7 % 13), **at(start + timedelta(hours=4 * (k - k % 3 // 2)))}
        for k in range(150)
    ]
    m = feeds.model(spark, transactions=feeds.rows("transactions", *made))
    want = unusual_by_hand(m.fact().collect(), days, 4, 3)
    got = {r.transaction_id: tuple(r)[4:] for r in accounts.unusual_transactions(m, days, 4, 3).collect()}
    assert want and got.keys() == want.keys()
    assert all(got[k] == pytest.approx(want[k], rel=1e-9) for k in want)


def test_customer_versions_and_facts_as_of(spark):
    t = [datetime(2024, 1, 1) + timedelta(days=30 * k) for k in range(5)]
    delivered = [
        {"address": "Old Road", "file_modified_at": t[0], "file_name": "a.csv"},
        {"address": "Old Road", "updated_at": "2024-02-02 00:00:00", "file_modified_at": t[1], "file_name": "b.csv"},
        {"address": "Brief Lane", "file_modified_at": t[2], "file_name": "c.csv"},
        {"address": "New Road", "file_modified_at": t[2], "file_name": "d.csv"},
        {"address": "Nowhere", "email": "none", "file_modified_at": t[3], "file_name": "e.csv"},
        {"address": "Old Road", "file_modified_at": t[4], "file_name": "f.csv"},
    ]
    moments = {"T0": t[0] - timedelta(days=9), "T1": t[2] - timedelta(seconds=1), "T2": t[2], "T3": t[4]}
    m = feeds.model(
        spark, customers=feeds.rows("customers", *delivered),
        transactions=feeds.rows("transactions", *[{"transaction_id": k, **at(v)} for k, v in moments.items()]))
    history = customers.customer_history(m)
    got = [(r.version, r.address, r.valid_from, r.valid_to, r.is_current) for r in history.orderBy("version").collect()]
    assert got == [(1, "Old Road", t[0], t[2], False), (2, "New Road", t[2], t[4], False), (3, "Old Road", t[4], None, True)]
    facts = customers.fact_customer_as_of(m.fact(), history).collect()
    assert sorted((r.transaction_id, r.customer_version) for r in facts) == [("T0", 1), ("T1", 1), ("T2", 2), ("T3", 3)]


def test_facts_are_not_sorted_to_find_their_customer(spark, capsys):
    fact = spark.createDataFrame([("T1", "C1", datetime(2024, 3, 1), 5.0)], "transaction_id string, customer_id string, transaction_timestamp timestamp, amount double")
    history = spark.createDataFrame(
        [("C1", 1, "Old Road", "high", datetime(2024, 1, 1), None)],
        "customer_id string, version int, address string, kyc_level string, valid_from timestamp, valid_to timestamp")
    found = customers.fact_customer_as_of(fact, history)
    found.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Sort " not in plan
    assert [(r.transaction_id, r.customer_version) for r in found.collect()] == [("T1", 1)]


def test_current_versions_are_the_latest_customers(odd):
    history = customers.customer_history(odd)
    latest = audits.customer_latest_upsert(odd)
    current = history.where("is_current").select(*latest.columns)
    assert current.exceptAll(latest).isEmpty() and latest.exceptAll(current).isEmpty()
    facts = customers.fact_customer_as_of(odd.fact(), history)
    assert facts.count() == odd.fact().count() and facts.where("customer_version is null").isEmpty()


def test_cohorts(spark):
    people = [{"customer_id": c, "file_name": f"{c}.csv"} for c in ("C1", "C2")]
    owned = [{"account_id": "A1", "customer_id": "C1"}, {"account_id": "A2", "customer_id": "C2"}, {"account_id": "A3", "customer_id": "C2"}]
    moves = [("A1", datetime(2023, 12, 5)), ("A2", datetime(2023, 12, 31)), ("A3", datetime(2024, 2, 1)), ("A2", datetime(2024, 2, 9))]
    m = feeds.model(
        spark, customers=feeds.rows("customers", *people), accounts=feeds.rows("accounts", *owned),
        transactions=feeds.rows("transactions", *[{"transaction_id": f"T{k}", "account_id": a, **at(t)} for k, (a, t) in enumerate(moves)]))
    got = sorted(tuple(r)[1:] for r in customers.customer_retention_cohorts(m).collect())
    assert got == [(0, 2, 2, 1.0), (2, 2, 1, 0.5)]


def test_latest_customers_are_put_into_their_buckets(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    many = feeds.rows("customers", *[{"customer_id": f"C{k}"} for k in range(40)])
    moved = feeds.rows("customers", {"customer_id": "C7", "address": "New Road", "file_name": "b.csv", "file_modified_at": datetime(2024, 5, 1)},
                       {"customer_id": "C8", "email": "invalid", "file_name": "b.csv", "file_modified_at": datetime(2024, 5, 1)})
    late = feeds.rows("customers", {"customer_id": "C7", "address": "Old Road", "file_name": "0.csv", "file_modified_at": datetime(2020, 1, 1)})

    def apply(rows):
        m = feeds.model(spark, customers=rows)
        got, expected = customers.keep_latest(m, store), audits.customer_latest_upsert(m)
        assert sorted(map(repr, got.collect())) == sorted(map(repr, expected.collect()))
        return set(got.inputFiles())

    first = apply(many)
    second = apply(many + moved)
    assert len(first) > 20 and len(first - second) == len(second - first) == 1
    assert apply(many + moved) == second
    apply(many + moved + late)
