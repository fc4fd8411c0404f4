"""Customers over time: the versions of their details, and how long they stay active."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.parse import utc_instant
from lakeledger.operators.components import connected_components
from lakeledger.operators.dedup import last_per_key
from lakeledger.operators.lookup import join_files
from lakeledger.operators.quality import VERDICT
from lakeledger.plans.model import BankModel
from lakeledger.plans.specs import FEEDS
from lakeledger.session import stored
from lakeledger.sources.tables import BATCH, TableStore

ATTRIBUTES = ("first_name", "last_name", "email", "phone", "address", "date_of_birth", "kyc_level")


def customer_history(m: BankModel) -> DataFrame:
    """Every version of each customer's valid details with the period it held.

    Deliveries apply in landing order; of those that landed at the same time
    only the last counts. A delivery equal to the one before it in every column of
    the customer table starts no version; a return to earlier values does.
    Customers without a valid delivery have no history.
    """
    key = "customer_id"
    valid = m.deliveries("customers").where(F.col(VERDICT))
    landed = utc_instant(F.col("file_modified_at"), valid.schema["file_modified_at"].dataType)
    valid = valid.withColumn("valid_from", landed)
    applied = last_per_key(valid, F.struct(key, "valid_from"), [F.col("_order")])
    in_time = Window.partitionBy(key).orderBy("valid_from")
    details = F.struct(*[c for c in FEEDS["customers"].clean_columns if c != key])
    compared = applied.withColumn("_details", details).withColumn("_before", F.lag("_details").over(in_time))
    versions = compared.where(F.col("_before").isNull() | ~F.col("_details").eqNullSafe(F.col("_before")))
    return versions.select(
        key, F.row_number().over(in_time).alias("version"), *ATTRIBUTES, "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"),
    ).withColumn("is_current", F.col("valid_to").isNull())


def fact_customer_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Each fact row with the version of its customer in force at the transaction's time.

    A transaction before the first version takes the first. The join is on the
    customer, so adaptive execution can split a customer with very many
    transactions; the periods leave one version for each row. The versions are hashed
    per partition, so the transactions are not sorted.
    """
    versions = history.select(
        F.col("customer_id").alias("_customer"), F.col("version").alias("customer_version"), "address", "kyc_level",
        F.when(F.col("version") > 1, F.col("valid_from")).alias("_from"), F.col("valid_to").alias("_to"))
    at = F.col("transaction_timestamp")
    holds = [
        F.col("customer_id") == F.col("_customer"),
        F.col("_from").isNull() | (F.col("_from") <= at),
        F.col("_to").isNull() | (at < F.col("_to")),
    ]
    return fact.join(versions.hint("shuffle_hash"), reduce(lambda a, b: a & b, holds), "left").select(
        "transaction_id", "customer_id", "transaction_timestamp", "amount", "customer_version", "address", "kyc_level")


def customer_retention_cohorts(m: BankModel) -> DataFrame:
    """Per month in which customers first completed a transaction, how many were active in each later month."""
    month = F.trunc("transaction_date", "month").alias("month")
    active = m.fact().where(F.col("is_successful") == 1).select("customer_id", month).distinct()
    active = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = active.groupBy("cohort_month", since.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    first = F.when(F.col("months_since") == 0, F.col("active_customers"))
    size = F.max(first).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_size", size).select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention_rate"))


def same_person_customers(m: BankModel) -> DataFrame:
    """Customer ids that shared an e-mail address or phone at any time, directly or through others.

    Valid deliveries count, also those that a later one replaced. Phones are compared by their
    last ten digits; ids that differ only in surrounding spaces belong together too. Each id is linked to the
    smallest one with the same contact, so a contact of very many customers costs one link for each of them.
    """
    valid = m.deliveries("customers").where(F.col(VERDICT))
    digits = F.regexp_replace("phone", "[^0-9]", "")
    contacts = {"email": F.col("email"), "phone": F.when(F.length(digits) >= 10, F.right(digits, F.lit(10))), "id": F.trim("customer_id")}
    contacts = F.array(*[F.struct(F.lit(kind).alias("kind"), value.alias("value")) for kind, value in contacts.items()])
    held = stored(valid.select("customer_id", F.explode(contacts).alias("contact")).where("contact.value is not null").distinct())
    first = held.groupBy("contact").agg(F.min("customer_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    found = connected_components(held.join(first, "contact").select("customer_id", "first"))
    sizes = found.groupBy("root").agg((F.count(F.lit(1)) + 1).alias("group_size"))
    members = found.unionByName(sizes.select(F.col("root").alias("node"), "root"))
    return members.join(sizes, "root").select(F.col("node").alias("customer_id"), F.col("root").alias("group_id"), "group_size")


LATEST = "silver_customers_latest"


def keep_latest(m: BankModel, store: TableStore) -> DataFrame:
    """The stored table of each customer's last valid delivery, after the landing files it has not seen are put into it by key."""
    spec, log = FEEDS["customers"], f"_applied_{LATEST}"
    landed = m.landed("customers")
    files = landed.select("file_name").distinct()
    seen = store.read_batches("silver", log) if store.exists("silver", log) else None
    files = stored(files if seen is None else files.join(seen, "file_name", "left_anti"))
    if not files.isEmpty():
        rows = join_files(landed, files, "left_semi")
        new = BankModel(m.spark, m.tables | {spec.table: rows}, clock=m.clock).deliveries("customers")
        changes = new.where(F.col(VERDICT)).select(*spec.clean_columns, "_order")
        store.upsert(changes, "silver", LATEST, key="customer_id", order="_order")
        step = 0 if seen is None else seen.agg(F.max(BATCH)).first()[0] + 1
        store.write_batch(files.coalesce(1), "silver", log, step)
    if not store.exists("silver", LATEST):
        return m.latest_customers().select(*spec.clean_columns).limit(0)
    return store.read("silver", LATEST).select(*spec.clean_columns)
