"""Dimensions and the transaction fact, projected from clean silver rows."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.masking import mask_email, mask_phone, reveal_for
from lakeledger.functions.parse import utc_hour

FACT_COLUMNS = (
    "transaction_id", "account_id", "customer_id", "branch_id", "transaction_type",
    "transaction_channel", "transaction_status", "merchant_name", "merchant_category",
    "reference_number", "amount", "currency", "transaction_date", "transaction_timestamp",
    "transaction_year", "transaction_quarter", "transaction_month", "transaction_day_of_week",
    "transaction_hour", "account_type", "is_successful", "is_failed", "fact_loaded_at",
)


def dim_customer(customers: DataFrame, privileged: bool | Column = False) -> DataFrame:
    """Full name, and email and phone masked unless the reader is privileged."""
    email, phone = F.col("email"), F.col("phone")
    return customers.select(
        "customer_id",
        F.concat_ws(" ", F.col("first_name"), F.col("last_name")).alias("full_name"),
        reveal_for(privileged, email, mask_email(email)).alias("email"),
        reveal_for(privileged, phone, mask_phone(phone)).alias("phone"),
        "address",
        "date_of_birth",
        F.current_timestamp().alias("dim_updated_at"),
    )


def dim_branch(branches: DataFrame, clock_date: date) -> DataFrame:
    return branches.select(
        "branch_id", "branch_name", "city", "state", "region", "branch_type", "branch_status",
        "opening_date",
        F.datediff(F.lit(clock_date), F.col("opening_date")).cast("int").alias("days_since_opening"),
        F.current_timestamp().alias("dim_updated_at"),
    )


def dim_account(accounts: DataFrame, clock_date: date) -> DataFrame:
    active = F.col("account_status") == F.lit("Active")
    age = F.when(active, F.datediff(F.lit(clock_date), F.col("opening_date"))).otherwise(
        F.datediff(F.col("closing_date"), F.col("opening_date"))
    )
    return accounts.select(
        "account_id", "customer_id", "branch_id", "account_type", "account_status",
        "opening_date", "closing_date", "currency", "account_tier", "interest_rate",
        age.cast("int").alias("account_age_days"),
        F.coalesce(active, F.lit(False)).alias("is_active"),
        F.current_timestamp().alias("dim_updated_at"),
    )


def fact_transactions(transactions: DataFrame, parent_prefix: str = "_parent_") -> DataFrame:
    """One row per clean transaction with its account's keys, calendar parts and indicators.

    ``transactions`` carries ``<prefix>customer_id``, ``<prefix>branch_id`` and
    ``<prefix>account_type`` from the reference check against clean accounts,
    so the fact needs no second join.
    """
    d, status = F.col("transaction_date"), F.col("transaction_status")
    return transactions.select(
        "transaction_id", "account_id",
        F.col(f"{parent_prefix}customer_id").alias("customer_id"),
        F.col(f"{parent_prefix}branch_id").alias("branch_id"),
        "transaction_type", "transaction_channel", "transaction_status", "merchant_name",
        "merchant_category", "reference_number", "amount", "currency", "transaction_date",
        "transaction_timestamp",
        F.year(d).alias("transaction_year"),
        F.quarter(d).alias("transaction_quarter"),
        F.month(d).alias("transaction_month"),
        F.dayofweek(d).alias("transaction_day_of_week"),
        utc_hour(F.col("transaction_timestamp")).alias("transaction_hour"),
        F.col(f"{parent_prefix}account_type").alias("account_type"),
        F.when(status == F.lit("Completed"), 1).otherwise(0).alias("is_successful"),
        F.when(status == F.lit("Failed"), 1).otherwise(0).alias("is_failed"),
        F.current_timestamp().alias("fact_loaded_at"),
    )
