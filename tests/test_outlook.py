"""Monthly balances, shared contacts, restated turnover and the forecast, against plain versions."""

import os
from collections import defaultdict
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

import feeds
from lakeledger.plans import accounts, customers, outlook
from lakeledger.plans.model import BankModel
from lakeledger.plans.stored import StoredModel
from lakeledger.session import stored
from lakeledger.sources.tables import TableStore


@pytest.fixture(scope="module")
def odd(spark, data_root, tmp_path_factory):
    return StoredModel.over(spark, os.path.join(data_root, "odd"), TableStore(spark, str(tmp_path_factory.mktemp("odd"))))


def test_monthly_balances_equal_a_walk_over_all_days(odd):
    clock, ends = date(2026, 1, 1), defaultdict(dict)
    at = F.date_format("transaction_timestamp", "yyyy-MM-dd").alias("day")
    for r in accounts.account_statement(odd).select("account_id", "entry_no", "balance", at).orderBy("entry_no").collect():
        if r.day < str(clock):
            ends[r.account_id][date.fromisoformat(r.day)] = r.balance
    expected = {}
    for account, balances in ends.items():
        day, months = min(balances), defaultdict(list)
        while day < clock:
            balance = balances.get(day, None if day == min(balances) else balance)
            months[day.replace(day=1)].append(balance)
            day += timedelta(days=1)
        for month, b in months.items():
            expected[account, month] = (pytest.approx(sum(b) / len(b)), min(b), b[-1], sum(x < 0 for x in b))
    got = {(r.account_id, r.month): tuple(r)[2:] for r in accounts.account_monthly_balances(odd).collect()}
    assert got == expected


def test_shared_contacts_join_customers(spark):
    one = {"email": "one@example.com", "phone": None}
    m = feeds.model(spark, customers=feeds.rows(
        "customers",
        {"customer_id": "C5", **one}, {"customer_id": "C4", "email": " ONE@example.com", "phone": "+91 98123-45678"},
        {"customer_id": "C3", "email": "three@example.com", "phone": "9812345678"}, {"customer_id": "C3", "email": "new@example.com", "phone": "123"},
        {"customer_id": "C9", "email": "new@example.com", "phone": "123"}, {"customer_id": "C7", "email": "seven@example.com", "phone": "123"},
        {"customer_id": " C7", "email": "other@example.com", "phone": None}, {"customer_id": "C1", "first_name": None, **one}))
    got = {tuple(r) for r in customers.same_person_customers(m).collect()}
    assert got == {(c, "C3", 4) for c in ("C3", "C4", "C5", "C9")} | {("C7", " C7", 2), (" C7", " C7", 2)}


def test_restatements_equal_each_report_made_anew(odd):
    rows = odd.deliveries("transactions").where("is_valid_record").orderBy("_order").select(
        "transaction_id", "transaction_status", "amount", "transaction_date", F.date_format("file_modified_at", "yyyy-MM-dd HH:mm:ss.SSSSSS").alias("at")).collect()
    expected, before = {}, defaultdict(float)
    for k in range(1, 37):
        report, taken, known = datetime(2023 + k // 12, k % 12 + 1, 1), {}, set()
        for r in rows:
            if r["at"] <= f"{report:%Y-%m-%d %H:%M:%S.%f}":
                known.add(r.transaction_date.replace(day=1))
                if r.transaction_id is not None or None not in taken:
                    taken[r.transaction_id] = r
        for month in known:
            counted = [r.amount for r in taken.values() if r.transaction_date.replace(day=1) == month
                       and r.transaction_status == "Completed" and abs(r.amount) < float("inf")]
            total = sum(counted)
            expected[report, month] = (len(counted), pytest.approx(total, abs=0.006), pytest.approx(total - before[month], abs=0.011))
            before[month] = total
    got = {(datetime.fromisoformat(r["at"]), r.transaction_month): tuple(r)[2:5] for r in outlook.monthly_restatements(odd).withColumn(
        "at", F.date_format("reported_at", "yyyy-MM-dd")).collect()}
    assert got == expected


def forecast_error(fact, as_of):
    """Mean squared error of the forecast, and that of the share that was quiet before ``as_of``."""
    at = F.unix_seconds("transaction_timestamp") - int(as_of.timestamp())
    days = 90 * 86_400
    seen = fact.groupBy("account_id").agg(F.max(((at >= 0) & (at < days)).cast("int")).alias("after"), F.max(((at < 0) & (at >= -days)).cast("int")).alias("before"))
    rows = outlook.quiet_account_forecast(fact, as_of).join(seen, "account_id").collect()
    share = sum(1 - r.before for r in rows) / len(rows)
    return (sum((r.quiet_probability - 1 + r.after) ** 2 for r in rows) / len(rows), sum((share - 1 + r.after) ** 2 for r in rows) / len(rows))


def test_forecast_beats_the_past_share(spark, data_root):
    fact = stored(BankModel.from_folder(spark, os.path.join(data_root, "sf0.01")).fact().select("account_id", "transaction_timestamp"))
    for as_of in (datetime(2025, 10, 3, tzinfo=timezone.utc), datetime(2025, 4, 1, tzinfo=timezone.utc)):
        model, constant = forecast_error(fact, as_of)
        assert model < constant


def test_forecast_ignores_what_comes_later(spark):
    as_of = datetime(2025, 10, 3, tzinfo=timezone.utc)
    past = [("A", as_of - timedelta(days=d)) for d in (1, 100, 400)] + [("B", as_of - timedelta(days=300))]
    later = [("B", as_of), ("C", as_of + timedelta(days=3))]
    schema = "account_id string, transaction_timestamp timestamp"
    got = [sorted(map(tuple, outlook.quiet_account_forecast(spark.createDataFrame(rows, schema), as_of).collect())) for rows in (past, past + later)]
    assert got[0] == got[1] and [r[0] for r in got[0]] == ["A", "B"]
    alone = outlook.quiet_account_forecast(spark.createDataFrame(past[:1], schema), as_of).collect()
    assert [r.quiet_probability for r in alone] == [0.5]
    assert outlook.quiet_account_forecast(spark.createDataFrame([], schema), as_of).isEmpty()
