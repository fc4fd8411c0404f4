"""Small landed feeds built by the tests (all values made up for the tests)."""

from __future__ import annotations

from datetime import datetime

from lakeledger.plans.model import BankModel
from lakeledger.plans.specs import FEEDS

T0 = datetime(2024, 1, 1, 8, 0, 0)

DEFAULTS = {
    "customers": {
        "customer_id": "C1", "first_name": "asha", "last_name": "RAO", "email": " Asha.Rao@Example.COM ",
        "phone": "+919812345678", "address": " 1 Main Street ", "date_of_birth": "1980-05-17",
        "updated_at": "2024-01-01 00:00:00", "kyc_level": None,
    },
    "branches": {
        "branch_id": "B1", "branch_name": "central", "city": "PUNE", "state": "mh", "region": "west",
        "branch_type": "Metro", "branch_status": "ACTIVE", "opening_date": "2001-02-03",
    },
    "accounts": {
        "account_id": " A1", "customer_id": "C1", "branch_id": "B1", "account_type": "savings",
        "account_status": "active", "currency": " inr", "account_tier": "GOLD", "opening_date": "2020-01-01",
        "closing_date": None, "interest_rate": "4.25",
    },
    "transactions": {
        "transaction_id": "T1", "account_id": "A1", "transaction_type": "deposit", "transaction_channel": "Mobile",
        "transaction_status": "completed", "currency": "inr", "merchant_name": None, "merchant_category": None,
        "reference_number": "RF000000000001", "amount": "100.00", "transaction_date": "2024-03-01",
        "transaction_timestamp": "2024-03-01 10:00:00", "created_at": "2024-03-01 10:00:00", "narration": None,
    },
}


def rows(feed: str, *overrides: dict) -> list[dict]:
    out = []
    for i, o in enumerate(overrides):
        r = dict(DEFAULTS[feed])
        r["file_name"] = f"{feed}_1.csv"
        r["file_modified_at"] = T0
        r.update(o)
        out.append(r)
    return out


def frame(spark, feed: str, records: list[dict]):
    spec = FEEDS[feed]
    cols = list(spec.raw_columns) + ["file_name", "file_modified_at"]
    schema = ", ".join(f"{c} string" for c in spec.raw_columns) + ", file_name string, file_modified_at timestamp"
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in records], schema)


def model(spark, customers=None, branches=None, accounts=None, transactions=None, **kwargs) -> BankModel:
    given = {"customers": customers, "branches": branches, "accounts": accounts, "transactions": transactions}
    landed = {f: frame(spark, f, recs if recs is not None else rows(f, {})) for f, recs in given.items()}
    files = sorted({(r["file_name"], f, r["file_modified_at"]) for f, recs in given.items() for r in (recs or rows(f, {}))})
    manifest = spark.createDataFrame(
        [(n, f, f"/landing/{f}/{n}", ",".join(FEEDS[f].raw_columns), t) for n, f, t in files],
        "file_name string, feed string, file_path string, header string, modified_at timestamp",
    )
    groups = spark.createDataFrame([("reader@corp.test", "DATA ENGINEER")], "user_name string, group_name string")
    return BankModel.from_tables(spark, landed, manifest, groups, **kwargs)
