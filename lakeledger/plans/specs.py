"""The four landed feeds of the banking model: columns, cleaning and rules.

Each feed is a specification over one shared validation path
(``lakeledger.plans.model``). Values below must match the bank's published
rules exactly; they are stated once here.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeledger.operators.quality import Rule

# Valid value sets (case and spaces matter).
BRANCH_TYPES = ("Metro", "Semi-Urban", "Urban", "Rural")
ACCOUNT_TYPES = ("Savings", "Current", "Salary", "Business")
ACCOUNT_STATUSES = ("Active", "Dormant", "Closed")
TRANSACTION_TYPES = ("Payment", "Deposit", "Transfer", "Withdrawal", "Fee", "Interest Credit")
TRANSACTION_STATUSES = ("Completed", "Failed", "Reversed")
CHANNELS = ("Mobile", "Internet Banking", "Branch", "ATM", "System")

# Accepted e-mail addresses.
EMAIL_PATTERN = r"^[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}$"

# Earliest accepted birth and branch opening date.
EARLIEST_DATE = date(1900, 1, 1)

# Transaction types that move money into, out of, or between accounts.
INFLOW_TYPES = ("Deposit", "Interest Credit")
OUTFLOW_TYPES = ("Withdrawal", "Payment", "Fee")
TRANSFER_TYPES = ("Transfer",)

LINEAGE = ("file_name", "file_path", "ingestion_date", "update_date")


@dataclass(frozen=True)
class FeedSpec:
    name: str
    table: str
    key: str
    raw_columns: tuple[str, ...]
    styles: dict[str, str]
    clean_columns: tuple[str, ...]
    flags: tuple[str, ...]
    parents: tuple[str, ...] = field(default_factory=tuple)

    def style(self, column: str) -> str:
        return self.styles.get(column, "none")


CUSTOMERS = FeedSpec(
    name="customers",
    table="customer_feed",
    key="customer_id",
    raw_columns=(
        "customer_id", "first_name", "last_name", "email", "phone", "address",
        "date_of_birth", "updated_at", "kyc_level",
    ),
    styles={
        "first_name": "title", "last_name": "title", "email": "lower",
        "phone": "trim", "address": "trim", "date_of_birth": "date",
    },
    clean_columns=(
        "customer_id", "first_name", "last_name", "email", "phone", "address",
        "date_of_birth", "kyc_level",
    ),
    flags=("is_valid_customer_id", "is_valid_email", "is_valid_name", "is_valid_date"),
)

BRANCHES = FeedSpec(
    name="branches",
    table="branch_feed",
    key="branch_id",
    raw_columns=(
        "branch_id", "branch_name", "city", "state", "region", "branch_type",
        "branch_status", "opening_date",
    ),
    styles={
        "branch_name": "title", "city": "title", "state": "title", "region": "title",
        "branch_status": "title", "opening_date": "date",
    },
    clean_columns=(
        "branch_id", "branch_name", "city", "state", "region", "branch_type",
        "branch_status", "opening_date",
    ),
    flags=("is_valid_branch_id", "is_valid_branch_type", "is_valid_date"),
)

ACCOUNTS = FeedSpec(
    name="accounts",
    table="account_feed",
    key="account_id",
    raw_columns=(
        "account_id", "customer_id", "branch_id", "account_type", "account_status",
        "currency", "account_tier", "opening_date", "closing_date", "interest_rate",
    ),
    styles={
        "account_id": "trim", "customer_id": "trim", "branch_id": "trim",
        "account_type": "title", "account_status": "title", "currency": "upper",
        "account_tier": "title", "opening_date": "date", "closing_date": "date",
        "interest_rate": "double",
    },
    clean_columns=(
        "account_id", "customer_id", "branch_id", "account_type", "account_status",
        "currency", "account_tier", "opening_date", "closing_date", "interest_rate",
    ),
    flags=(
        "is_valid_customer", "is_valid_branch", "is_valid_account_type",
        "is_valid_account_status", "is_valid_dates", "is_valid_status_date",
    ),
    parents=("customers", "branches"),
)

TRANSACTIONS = FeedSpec(
    name="transactions",
    table="txn_feed",
    key="transaction_id",
    raw_columns=(
        "transaction_id", "account_id", "transaction_type", "transaction_channel",
        "transaction_status", "currency", "merchant_name", "merchant_category",
        "reference_number", "amount", "transaction_date", "transaction_timestamp",
        "created_at", "narration",
    ),
    styles={
        "transaction_id": "trim", "account_id": "trim", "transaction_channel": "trim",
        "merchant_name": "trim", "reference_number": "trim",
        "transaction_type": "title", "transaction_status": "title",
        "merchant_category": "title", "currency": "upper", "amount": "double",
        "transaction_date": "date", "transaction_timestamp": "timestamp",
        "created_at": "timestamp",
    },
    clean_columns=(
        "transaction_id", "account_id", "transaction_type", "transaction_channel",
        "transaction_status", "currency", "merchant_name", "merchant_category",
        "reference_number", "amount", "transaction_date", "transaction_timestamp",
        "created_at", "narration",
    ),
    flags=(
        "is_valid_account", "is_valid_transaction_type", "is_valid_transaction_status",
        "is_valid_channel", "is_valid_amount", "is_valid_dates",
    ),
    parents=("accounts",),
)

FEEDS = {f.name: f for f in (CUSTOMERS, BRANCHES, ACCOUNTS, TRANSACTIONS)}
# Parents are validated before their children.
FEED_ORDER = ("customers", "branches", "accounts", "transactions")


def _text_present(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


def _within(d: Column, clock_date: date) -> Column:
    return d.isNull() | ((d >= F.lit(EARLIEST_DATE)) & (d <= F.lit(clock_date)))


def customer_rules(clock_date: date) -> list[Rule]:
    c = F.col
    return [
        Rule("is_valid_customer_id", _text_present(c("customer_id")), "Invalid or missing customer_id"),
        Rule("is_valid_email", c("email").isNotNull() & c("email").rlike(EMAIL_PATTERN), "Invalid email format"),
        Rule("is_valid_name", _text_present(c("first_name")) & _text_present(c("last_name")), "Missing or invalid name"),
        Rule("is_valid_date", _within(c("date_of_birth"), clock_date), "Invalid date of birth"),
    ]


def branch_rules(clock_date: date) -> list[Rule]:
    c = F.col
    return [
        Rule("is_valid_branch_id", _text_present(c("branch_id")), "Invalid or missing branch_id"),
        Rule("is_valid_branch_type", c("branch_type").isNotNull() & c("branch_type").isin(*BRANCH_TYPES), "Invalid branch type"),
        Rule("is_valid_date", _within(c("opening_date"), clock_date), "Invalid opening date"),
    ]


def account_rules(clock_date: date, finite_amounts: bool = False) -> list[Rule]:
    c = F.col
    opening, closing, status = c("opening_date"), c("closing_date"), c("account_status")
    status_date = (
        F.when(status == F.lit("Closed"), closing.isNotNull())
        .when(status == F.lit("Active"), closing.isNull())
        .otherwise(F.lit(True))
    )
    return [
        Rule("is_valid_customer", c("is_valid_customer"), "Customer ID not found in customers table"),
        Rule("is_valid_branch", c("is_valid_branch"), "Branch ID not found in branches table"),
        Rule("is_valid_account_type", c("account_type").isin(*ACCOUNT_TYPES), "Invalid account type"),
        Rule("is_valid_account_status", status.isin(*ACCOUNT_STATUSES), "Invalid account status"),
        Rule(
            "is_valid_dates",
            opening.isNotNull() & (opening <= F.lit(clock_date)) & (closing.isNull() | (closing >= opening)),
            "Invalid account dates (opening/closing date)",
        ),
        Rule("is_valid_status_date", status_date, "Account status and closing date mismatch"),
    ]


def transaction_rules(clock_date: date, finite_amounts: bool = False) -> list[Rule]:
    c = F.col
    amount = c("amount")
    amount_ok = amount.isNotNull() & (amount > F.lit(0.0))
    if finite_amounts:
        amount_ok = amount_ok & ~F.isnan(amount) & (amount < F.lit(float("inf")))
    return [
        Rule("is_valid_account", c("is_valid_account"), "Account ID not found in accounts table"),
        Rule("is_valid_transaction_type", c("transaction_type").isin(*TRANSACTION_TYPES), "Invalid transaction type"),
        Rule("is_valid_transaction_status", c("transaction_status").isin(*TRANSACTION_STATUSES), "Invalid transaction status"),
        Rule("is_valid_channel", c("transaction_channel").isin(*CHANNELS), "Invalid transaction channel"),
        Rule("is_valid_amount", amount_ok, "Invalid or missing amount"),
        Rule(
            "is_valid_dates",
            c("transaction_date").isNotNull()
            & (c("transaction_date") <= F.lit(clock_date))
            & c("transaction_timestamp").isNotNull(),
            "Invalid transaction dates",
        ),
    ]


def rules_for(feed: str, clock_date: date, finite_amounts: bool = False) -> list[Rule]:
    if feed == "customers":
        return customer_rules(clock_date)
    if feed == "branches":
        return branch_rules(clock_date)
    if feed == "accounts":
        return account_rules(clock_date)
    return transaction_rules(clock_date, finite_amounts)
