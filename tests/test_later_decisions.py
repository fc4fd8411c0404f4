"""Reviews and withdrawn files on made-up rows, and against a whole rebuild on the odd tables."""

import os

import pytest
from pyspark.sql import functions as F

import feeds
from lakeledger.plans.amended import ReviewedModel, WithdrawnModel, second_file
from lakeledger.plans.model import BankModel
from lakeledger.plans.specs import FEED_ORDER, FEEDS
from lakeledger.plans.stored import StoredModel
from lakeledger.sources.tables import TableStore

DECISIONS = ("decision_id long, feed string, record_id string, decision string, "
             "corrections array<struct<column_name: string, new_value: string>>, reviewer string, decided_at timestamp")


@pytest.fixture(scope="module")
def odd_folder(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="module")
def odd(spark, odd_folder, tmp_path_factory):
    return StoredModel.over(spark, odd_folder, TableStore(spark, str(tmp_path_factory.mktemp("odd"))))


def reviewed(spark, base, decisions, folder):
    rows = [(k, feed, record, what, fixes, "reader@corp.test", feeds.T0) for k, (feed, record, what, fixes) in enumerate(decisions)]
    return ReviewedModel(base, spark.createDataFrame(rows, DECISIONS), TableStore(spark, str(folder)), 1)


def test_review_frees_children(spark, tmp_path):
    base = feeds.model(
        spark,
        customers=feeds.rows("customers", {"email": "no address"}, {"customer_id": "C2", "email": "no address"}, {"customer_id": "C3", "email": None}),
        accounts=feeds.rows("accounts", {}, {"account_id": "A2", "customer_id": "C2"}, {"account_id": "A3", "customer_id": "C3"}),
        transactions=feeds.rows("transactions", {}, {"transaction_id": None}, {"transaction_id": "T2", "account_id": "A2"},
                                {"transaction_id": "T3", "amount": "abc"}, {"transaction_id": "T4", "account_id": "nowhere"}))
    after = reviewed(spark, base, [
        ("customers", "C1", "reject", None),
        ("customers", "C1", "correct", [("email", "typing error"), ("email", " Asha@Example.com "), ("customer_id", "C9"), ("shoe_size", "9")]),
        ("customers", "C2", "approve", None),
        ("customers", "C2", "reject", None),
        ("customers", "C3", "correct", None),
        ("transactions", "T3", "correct", [("amount", " 12.50 ")]),
        ("transactions", "T4", "approve", None),
        ("transactions", "T2 ", "approve", None),
    ], tmp_path)
    after.publish_all()
    assert {tuple(r) for r in after.released().collect()} == {
        ("customers", "C1", "corrected"), ("accounts", "A1", "parent"), ("transactions", "T1", "parent"),
        ("transactions", None, "parent"), ("transactions", "T3", "corrected"), ("transactions", "T4", "approved")}
    assert [(r.customer_id, r.email) for r in after.clean("customers").collect()] == [("C1", "asha@example.com")]
    assert {(r.transaction_id, r.amount, r.customer_id) for r in after.fact().collect()} == {
        ("T1", 100.0, "C1"), (None, 100.0, "C1"), ("T3", 12.5, "C1"), ("T4", 100.0, None)}
    held = {r.customer_id: r.quarantine_reason for r in after.quarantine("customers").collect()}
    assert held == {"C2": "Invalid email format", "C3": "Invalid email format"}


def test_review_keeps_every_row_once_and_clean_rows_as_they_were(spark, odd, odd_folder, tmp_path):
    decisions = spark.read.parquet(os.path.join(odd_folder, "review_decisions.parquet"))
    after = ReviewedModel(odd, decisions, TableStore(spark, str(tmp_path)), 1)
    for feed in FEED_ORDER:
        rows = after.staged(feed)
        assert rows.count() == odd.staged(feed).count() == rows.select(FEEDS[feed].key).distinct().count()
        assert odd.clean(feed).exceptAll(after.clean(feed)).isEmpty()
    assert after.released().count() > 0


def test_only_rows_that_a_review_can_free_are_judged_again(spark, tmp_path):
    base = feeds.model(
        spark,
        customers=feeds.rows("customers", {"email": "no address"}, {"customer_id": "C2", "email": "no address"}),
        accounts=feeds.rows("accounts", {}, {"account_id": "A2", "customer_id": "C2"}, {"account_id": "A3", "customer_id": "nobody"}))
    after = reviewed(spark, base, [("customers", "C1", "approve", None), ("accounts", "A3", "reject", None)], tmp_path)
    parts = after.split_held("accounts", base.staged("accounts").where("not is_valid_record"))
    assert [[r.account_id for r in part.collect()] for part in parts] == [["A2"], ["A3"], ["A1"]]
    assert {r.account_id: r.released for r in after.staged("accounts").collect()} == {"A1": "parent", "A2": None, "A3": None}


def test_withdrawn_file_leaves_what_a_rebuild_without_it_gives(spark, odd, tmp_path):
    for number, name in enumerate([second_file(odd.landed("accounts")), second_file(odd.landed("customers"))]):
        left = WithdrawnModel(odd, name, TableStore(spark, str(tmp_path / str(number))), 1)
        without = BankModel(spark, {t: df.where(F.col("file_name") != name) if "file_name" in df.columns else df for t, df in odd.tables.items()})
        changed = 0
        for feed in FEED_ORDER:
            key, columns = FEEDS[feed].key, [*FEEDS[feed].clean_columns, "is_valid_record", "quarantine_reason"]
            rebuilt = without.staged(feed).select(columns)
            assert left.staged(feed).count() == rebuilt.count()
            assert left.staged(feed).select(columns).exceptAll(rebuilt).isEmpty()
            before = {r[key]: r for r in odd.staged(feed).select(columns).collect()}
            after = {r[key]: r for r in rebuilt.collect()}
            changed += sum(repr(before[k]) != repr(after.get(k)) for k in before)
        assert left.report.count() == changed


def test_withdrawing_no_file_or_an_unknown_one_changes_nothing(spark, tmp_path):
    base = feeds.model(spark)
    for name in (None, "never landed.csv"):
        left = WithdrawnModel(base, name, TableStore(spark, str(tmp_path / str(name))), 1)
        assert left.report.isEmpty()
        assert left.fact().count() == 1


def test_rows_a_withdrawn_file_can_change_are_told_apart(spark, tmp_path):
    customers = feeds.rows("customers", {}, {"customer_id": "C2", "file_name": "bad.csv"}, {"customer_id": None, "file_name": "bad.csv"})
    left = WithdrawnModel(feeds.model(spark, customers=customers), "bad.csv", TableStore(spark, str(tmp_path)), 1)
    rows = spark.createDataFrame([("C1",), ("C1",), ("C2",), ("C3",), (None,)], "customer_id string")
    same, changed = left.split_touched("customers", rows, F.col("customer_id"))
    assert sorted(r[0] for r in same.collect()) == ["C1", "C1", "C3"]
    assert {r[0] for r in changed.collect()} == {"C2", None} and changed.count() == 2


def test_later_delivery_takes_the_place_of_a_withdrawn_one(spark, tmp_path):
    customers = feeds.rows("customers", {"file_name": "bad.csv", "first_name": "wrong"},
                           {"file_name": "later.csv", "file_modified_at": feeds.T0.replace(day=2)}, {"customer_id": "C2", "file_name": "bad.csv"})
    accounts = feeds.rows("accounts", {}, {"account_id": "A2", "customer_id": "C2"})
    left = WithdrawnModel(feeds.model(spark, customers=customers, accounts=accounts), "bad.csv", TableStore(spark, str(tmp_path)), 1)
    left.publish_all()
    assert {tuple(r) for r in left.report.collect()} == {
        ("customers", "C1", "clean", "clean"), ("customers", "C2", "clean", "gone"), ("accounts", "A2", "clean", "quarantined")}
    assert [r.first_name for r in left.clean("customers").collect()] == ["Asha"]
