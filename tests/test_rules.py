"""Edge rows: each case changes an otherwise valid row."""

from datetime import datetime

from pyspark.sql import functions as F

from feeds import model, rows
from lakeledger.plans import analytics, audits


def by_key(df, key):
    return {r[key]: r for r in df.collect()}


def test_customer_cleaning_and_rules(spark):
    m = model(spark, customers=rows(
        "customers",
        {"customer_id": "C1", "first_name": " o'NEIL "},
        {"customer_id": "C2", "email": "no-at-sign", "first_name": " "},
        {"customer_id": "C3", "date_of_birth": "1900-01-01"},
        {"customer_id": "C4", "date_of_birth": None},
        {"customer_id": "C5", "date_of_birth": "2024-02-30"},
        {"customer_id": "C6", "date_of_birth": "1899-12-31"},
        {"customer_id": "", "first_name": "x"},
    ))
    clean = by_key(m.clean("customers"), "customer_id")
    assert clean["C1"].first_name == "O'neil" and clean["C1"].email == "asha.rao@example.com"
    assert clean["C5"].date_of_birth is None and {"C3", "C4", "C5"} <= set(clean)
    q = by_key(m.quarantine("customers"), "customer_id")
    assert q["C2"].quarantine_reason == "Invalid email format"
    assert q["C2"].is_valid_email is False and q["C2"].is_valid_name is False
    assert q["C6"].quarantine_reason == "Invalid date of birth"
    assert q[""].quarantine_reason == "Invalid or missing customer_id"
    assert set(clean).isdisjoint(q)


def test_padded_parent_key_never_matches(spark):
    m = model(
        spark,
        customers=rows("customers", {"customer_id": " C1"}),
        accounts=rows("accounts", {"customer_id": " C1"}),
    )
    assert [r.customer_id for r in m.clean("customers").collect()] == [" C1"]
    q = m.quarantine("accounts").collect()
    assert len(q) == 1 and q[0].quarantine_reason == "Customer ID not found in customers table"
    pad = audits.padded_key_mismatches(m).collect()
    assert [(r.feed, r.stored_id, r.stranded_accounts) for r in pad] == [("customers", " C1", 1)]


def test_branch_type_and_channel_are_exact(spark):
    m = model(
        spark,
        branches=rows("branches", {"branch_id": "B1"}, {"branch_id": "B2", "branch_type": " Metro"}),
        transactions=rows("transactions", {"transaction_id": "T1"}, {"transaction_id": "T2", "transaction_channel": "atm"}),
    )
    assert by_key(m.quarantine("branches"), "branch_id")["B2"].quarantine_reason == "Invalid branch type"
    assert by_key(m.quarantine("transactions"), "transaction_id")["T2"].quarantine_reason == "Invalid transaction channel"


def test_null_membership_values_are_quarantined(spark):
    m = model(
        spark,
        accounts=rows("accounts", {"account_id": "A1"}, {"account_id": "A2", "account_type": None},
                      {"account_id": "A3", "account_status": None}),
        transactions=rows("transactions", {"transaction_id": "T1"}, {"transaction_id": "T2", "transaction_type": None},
                          {"transaction_id": "T3", "transaction_status": None}, {"transaction_id": "T4", "transaction_channel": None}),
    )
    assert set(by_key(m.quarantine("accounts"), "account_id")) == {"A2", "A3"}
    assert set(by_key(m.quarantine("transactions"), "transaction_id")) == {"T2", "T3", "T4"}
    lost = {(r.feed, r.record_id): r.unknown_rules for r in audits.null_verdict_lost_rows(m).collect()}
    assert lost == {
        ("accounts", "A2"): "is_valid_account_type", ("accounts", "A3"): "is_valid_account_status",
        ("transactions", "T2"): "is_valid_transaction_type", ("transactions", "T3"): "is_valid_transaction_status",
        ("transactions", "T4"): "is_valid_channel",
    }


def test_account_dates_ages_and_activity(spark):
    m = model(spark, accounts=rows(
        "accounts",
        {"account_id": "A1"},
        {"account_id": "A2", "account_status": "closed", "closing_date": "2020-01-01"},
        {"account_id": "A3", "account_status": "dormant"},
        {"account_id": "A4", "account_status": "closed"},
        {"account_id": "A5", "closing_date": "2021-01-01"},
        {"account_id": "A6", "closing_date": "2019-01-01", "account_status": "closed"},
        {"account_id": "A7", "opening_date": "2999-01-01"},
    ))
    dim = by_key(m.dim_account(), "account_id")
    assert dim["A1"].is_active and dim["A1"].account_age_days == (datetime(2026, 1, 1) - datetime(2020, 1, 1)).days
    assert dim["A2"].account_age_days == 0 and not dim["A2"].is_active
    assert dim["A3"].account_age_days is None and dim["A3"].is_active is False
    q = by_key(m.quarantine("accounts"), "account_id")
    assert q["A4"].quarantine_reason == "Account status and closing date mismatch"
    assert q["A5"].quarantine_reason == "Account status and closing date mismatch"
    assert q["A6"].quarantine_reason == "Invalid account dates (opening/closing date)"
    assert q["A7"].quarantine_reason == "Invalid account dates (opening/closing date)"


def test_amounts_and_kpis(spark):
    m = model(spark, transactions=rows(
        "transactions",
        {"transaction_id": "T0", "amount": "0"},
        {"transaction_id": "T1", "amount": "-5"},
        {"transaction_id": "T2", "amount": "1,000"},
        {"transaction_id": "T3", "amount": "1e3"},
        {"transaction_id": None, "amount": "50.00"},
        {"transaction_id": "T5", "transaction_status": "reversed", "amount": "7.00"},
        {"transaction_id": "T6", "transaction_type": "withdrawal", "amount": "20.00"},
    ))
    assert {r.transaction_id for r in m.quarantine("transactions").collect()} == {"T0", "T1", "T2"}
    value = m.kpi_total_transaction_value().first()
    assert value.total_transaction_value == 1070.0 and value.max_transaction_value == 1000.0
    assert m.kpi_total_transaction_count().first()[0] == 2
    flows = m.kpi_account_outflow_inflow().first()
    assert (flows.total_inflow, flows.total_outflow, flows.total_transfer) == (1057.0, 20.0, 0.0)
    month = m.kpi_transaction_by_month().first()
    assert month.total_transaction == 3 and month.total_transaction_value == 1077.0
    fact = by_key(m.fact(), "transaction_id")
    assert (fact["T5"].is_successful, fact["T5"].is_failed) == (0, 0)
    assert fact["T3"].customer_id == "C1" and fact["T3"].branch_id == "B1" and fact["T3"].account_type == "Savings"
    assert fact["T3"].transaction_day_of_week == 6 and fact["T3"].transaction_hour == 10


def test_nan_amount_passes_and_poisons_sums(spark):
    m = model(spark, transactions=rows("transactions", {"transaction_id": "T1", "amount": "NaN"}, {"transaction_id": "T2"}))
    v = m.kpi_total_transaction_value().first()
    assert v.total_transaction_value != v.total_transaction_value and v.max_transaction_value != v.max_transaction_value
    assert v.min_transaction_value == 100.0
    assert [r.transaction_id for r in analytics.nonfinite_amounts(m).collect()] == ["T1"]
    finite = analytics.finite_amount_kpis(m).first()
    assert finite.total_successful_transaction == 1 and finite.total_transaction_value == 100.0


def test_no_successful_transactions(spark):
    m = model(spark, transactions=rows("transactions", {"transaction_status": "failed"}))
    assert m.kpi_total_transaction_value().collect()[0].total_transaction_value is None
    assert m.kpi_total_transaction_count().first()[0] == 0


def test_first_delivery_wins_and_blocks_its_correction(spark):
    later = datetime(2024, 2, 1)
    m = model(spark, customers=rows(
        "customers",
        {"customer_id": "C1"},
        {"customer_id": "C1", "email": "new@example.com", "file_name": "customers_2.csv", "file_modified_at": later},
        {"customer_id": "C2", "email": "broken"},
        {"customer_id": "C2", "file_name": "customers_2.csv", "file_modified_at": later},
    ))
    clean = by_key(m.clean("customers"), "customer_id")
    assert clean["C1"].email == "asha.rao@example.com" and "C2" not in clean
    latest = by_key(audits.customer_latest_upsert(m), "customer_id")
    assert latest["C1"].email == "new@example.com" and latest["C2"].email == "asha.rao@example.com"
    blocked = {(r.feed, r.record_id): r.passing_file for r in audits.blocked_corrections(m).collect()}
    assert blocked == {("customers", "C2"): "customers_2.csv"}
    upd = audits.blocked_customer_updates(m).collect()
    assert [(r.customer_id, r.changed_columns, r.latest_file) for r in upd] == [("C1", "email", "customers_2.csv")]


def test_reader_masking(spark):
    m = model(spark, customers=rows("customers", {"email": "a@b.co", "phone": "123"}))
    masked = analytics.customer_dim_for_reader(m, "someone@corp.test").first()
    assert (masked.email, masked.phone, masked.full_name) == ("a@***@b.co", "******123", "Asha Rao")
    clear = analytics.customer_dim_for_reader(m, "reader@corp.test").first()
    assert (clear.email, clear.phone) == ("a@b.co", "123")


def test_review_release_of_corrected_key(spark):
    from lakeledger.plans import review

    later = datetime(2024, 2, 1)
    m = model(spark, customers=rows(
        "customers",
        {"customer_id": "C1"},
        {"customer_id": "C2", "email": "broken"},
        {"customer_id": "C2", "email": "fixed@example.com", "file_name": "customers_2.csv", "file_modified_at": later},
    ))
    out = [r for r in review.quarantine_review_release(m).collect() if r.feed == "customers"]
    assert [(r.record_id, r.released_from_file, r.quarantine_reason) for r in out] == [
        ("C2", "customers_2.csv", "Invalid email format")
    ]
    assert '"email":"fixed@example.com"' in out[0].released_row
    approve = spark.createDataFrame([("C2", "approve")], "record_id string, decision string")
    approved = review.release(m.quarantine("customers"), m.clean("customers"), approve, "customers").collect()
    assert [(r.customer_id, r.email) for r in approved] == [("C2", "broken")]


def test_three_valued_verdict_drops_unknown_rows(spark):
    m = model(spark, accounts=rows("accounts", {"account_id": "A1"}, {"account_id": "A2", "account_type": None}),
              null_verdict="unknown")
    assert [r.account_id for r in m.clean("accounts").collect()] == ["A1"]
    assert m.quarantine("accounts").count() == 0


def test_latest_customer_table_takes_updates(spark):
    later = datetime(2024, 2, 1)
    recs = rows(
        "customers",
        {"customer_id": "C1"},
        {"customer_id": "C1", "email": "new@example.com", "file_name": "customers_2.csv", "file_modified_at": later},
        {"customer_id": "C1", "email": "broken", "file_name": "customers_3.csv", "file_modified_at": later},
    )
    latest = model(spark, customers=recs, keep_customers="latest")
    assert [r.email for r in latest.clean("customers").collect()] == ["new@example.com"]
    assert latest.clean("accounts").count() == 1


def test_upsert_is_idempotent_and_late_changes_lose(spark):
    from lakeledger.operators.dedup import upsert_latest

    target = spark.createDataFrame([("K", 2, "new")], "k string, seq int, v string")
    late = spark.createDataFrame([("K", 1, "old"), ("J", 1, "j")], "k string, seq int, v string")
    once = upsert_latest(target, late, "k", ["seq"])
    twice = upsert_latest(once, late, "k", ["seq"])
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == [("J", 1, "j"), ("K", 2, "new")]


def test_reviewers_decisions_release_rows_and_their_children(spark):
    from lakeledger.plans import review

    m = model(
        spark,
        customers=rows("customers", {"customer_id": "C1", "email": "broken"}, {"customer_id": "C2", "email": "broken"},
                       {"customer_id": "C3", "email": "broken"}, {"customer_id": "C4", "email": "broken"}, {"customer_id": "C5"}),
        accounts=rows("accounts", {"account_id": " A1", "customer_id": "C1"}, {"account_id": "A2", "customer_id": "C3"}))
    at = datetime(2024, 5, 1)
    decisions = spark.createDataFrame([
        (1, "customers", "C1", "reject", None, "r", at), (2, "customers", "C1", "correct", [("email", " Now@Example.com ")], "r", at),
        (3, "customers", "C2", "approve", None, "r", at), (4, "customers", "C3", "correct", [("email", "still broken")], "r", at),
        (5, "customers", "C4", "approve", None, "r", at), (6, "customers", "C4", "reject", None, "r", at),
        (7, "customers", "C5", "approve", None, "r", at), (8, "accounts", "A1", "correct", [], "r", at), (9, "accounts", "A2", "correct", [], "r", at),
    ], "decision_id long, feed string, record_id string, decision string, corrections array<struct<column_name: string, new_value: string>>, "
       "reviewer string, decided_at timestamp")
    out = {(r.feed, r.record_id): r for r in review.release_decided(m, decisions).collect()}
    assert set(out) == {("customers", "C1"), ("customers", "C2"), ("accounts", "A1")}
    assert '"email":"now@example.com"' in out["customers", "C1"].released_row
    assert out["customers", "C2"].quarantine_reason == "Invalid email format"
