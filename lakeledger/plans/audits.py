"""Data-quality reports: what the feeds deliver and what validation does with it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeledger.functions.parse import strict_date, utc_instant, utc_wallclock
from lakeledger.functions.text import split_header
from lakeledger.operators.aggregates import side_by_side
from lakeledger.operators.dedup import last_per_key, split_repeated
from lakeledger.operators.quality import REASON, VERDICT
from lakeledger.plans.model import BankModel, clean_columns, clean_key, file_order
from lakeledger.plans.specs import FEED_ORDER, FEEDS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _order_struct(feed: str) -> Column:
    return F.struct(*file_order(FEEDS[feed]))


# ---- validation outcomes ---------------------------------------------------------------


def quarantine_reason_summary(m: BankModel) -> DataFrame:
    frames = [
        m.staged(f).where(~F.col(VERDICT)).groupBy(F.lit(f).alias("feed"), F.col(REASON).alias("quarantine_reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
        for f in FEED_ORDER
    ]
    return _union(frames)


def rule_failure_counts(m: BankModel) -> DataFrame:
    frames = []
    for f in FEED_ORDER:
        flags = FEEDS[f].flags
        totals = m.staged(f).agg(
            F.count(F.lit(1)).alias("checked_rows"),
            *[F.count_if(~F.coalesce(F.col(c), F.lit(False))).alias(c) for c in flags],
        )
        long = totals.unpivot(["checked_rows"], list(flags), "rule", "failed_rows")
        frames.append(long.select(F.lit(f).alias("feed"), "rule", F.col("failed_rows").cast("long"), "checked_rows"))
    return _union(frames)


def feed_row_reconciliation(m: BankModel) -> DataFrame:
    frames = []
    for f in FEED_ORDER:
        raw = m.landed(f).agg(F.count(F.lit(1)).alias("raw_rows"))
        staged = m.staged(f).agg(
            F.count(F.lit(1)).alias("deduplicated_rows"),
            F.count_if(F.col(VERDICT)).alias("clean_rows"),
            F.count_if(~F.col(VERDICT)).alias("quarantined_rows"),
        )
        both = side_by_side(raw, staged)
        frames.append(both.select(F.lit(f).alias("feed"), "raw_rows", "deduplicated_rows", "clean_rows", "quarantined_rows"))
    return _union(frames)


def file_ingestion_audit(m: BankModel) -> DataFrame:
    raw = _union([m.landed(f).select("file_name") for f in FEED_ORDER]).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("raw_rows")
    )
    kept = _union([m.staged(f).select("file_name", VERDICT) for f in FEED_ORDER]).groupBy("file_name").agg(
        F.count_if(F.col(VERDICT)).alias("clean_rows"),
        F.count_if(~F.col(VERDICT)).alias("quarantined_rows"),
    )
    files = m.manifest.select("file_name", "feed", "modified_at")
    ntz = files.schema["modified_at"].dataType
    out = files.join(raw, "file_name", "left").join(kept, "file_name", "left")
    zero = F.lit(0).cast("long")
    raw_rows, clean_rows, q_rows = (F.coalesce(F.col(c), zero) for c in ("raw_rows", "clean_rows", "quarantined_rows"))
    return out.select(
        "file_name", "feed", utc_instant(F.col("modified_at"), ntz).alias("modified_at"),
        raw_rows.alias("raw_rows"), clean_rows.alias("clean_rows"), q_rows.alias("quarantined_rows"),
        (raw_rows - clean_rows - q_rows).alias("dropped_repeats"),
    )


def null_verdict_lost_rows(m: BankModel) -> DataFrame:
    """Deduplicated rows that no rule rejects but some rule cannot decide (a NULL result)."""
    frames = []
    for f in ("accounts", "transactions"):
        spec = FEEDS[f]
        judged = m.judge(f, m.survivors(f), null_verdict="unknown")
        flags = [F.col(c) for c in spec.flags]
        none_false = reduce(lambda a, b: a & b, [F.coalesce(c, F.lit(True)) for c in flags])
        some_null = reduce(lambda a, b: a | b, [c.isNull() for c in flags])
        unknown = F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in spec.flags])
        frames.append(
            judged.where(none_false & some_null).select(
                F.lit(f).alias("feed"), F.col(spec.key).alias("record_id"), unknown.alias("unknown_rules")
            )
        )
    return _union(frames)


def referential_orphans(m: BankModel) -> DataFrame:
    relations = [
        ("accounts.customer_id", "accounts", "customer_id", "is_valid_customer", "customers"),
        ("accounts.branch_id", "accounts", "branch_id", "is_valid_branch", "branches"),
        ("transactions.account_id", "transactions", "account_id", "is_valid_account", "accounts"),
    ]
    frames = []
    for name, child, fk, flag, parent in relations:
        staged = m.staged(child)
        totals = staged.agg(
            F.count(F.lit(1)).alias("child_rows"), F.count_if(~F.col(flag)).alias("orphan_rows")
        )
        orphan_keys = staged.where(~F.col(flag) & F.col(fk).isNotNull()).select(F.col(fk).alias("k")).distinct()
        parent_ids = m.landed(parent).select(F.trim(F.col(FEEDS[parent].key)).alias("k")).distinct()
        seen = parent_ids.withColumn("_arrived", F.lit(True))
        keys = orphan_keys.join(seen, "k", "left").agg(
            F.count(F.lit(1)).alias("orphan_keys"),
            F.count_if(F.col("_arrived").isNotNull()).alias("rejected_parent_keys"),
        )
        both = side_by_side(totals, keys)
        frames.append(
            both.select(
                F.lit(name).alias("relation"), "child_rows", "orphan_rows", "orphan_keys", "rejected_parent_keys",
                (F.col("orphan_keys") - F.col("rejected_parent_keys")).alias("never_arrived_keys"),
            )
        )
    return _union(frames)


def padded_key_mismatches(m: BankModel) -> DataFrame:
    frames = []
    accounts = m.staged("accounts")
    for feed, fk, flag in (("customers", "customer_id", "is_valid_customer"), ("branches", "branch_id", "is_valid_branch")):
        key = FEEDS[feed].key
        padded = m.clean(feed).where(F.col(key) != F.trim(F.col(key))).select(F.col(key).alias("stored_id"))
        stranded = (
            accounts.where(~F.col(flag) & F.col(fk).isNotNull())
            .groupBy(F.col(fk).alias("_t")).agg(F.count(F.lit(1)).alias("n"))
        )
        out = padded.join(stranded, F.trim(F.col("stored_id")) == F.col("_t"), "left")
        frames.append(
            out.select(
                F.lit(feed).alias("feed"), "stored_id",
                F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("stranded_accounts"),
            )
        )
    return _union(frames)


# ---- every delivery of a key ----------------------------------------------------------------


def judged_deliveries(m: BankModel, feed: str) -> DataFrame:
    """Every landed row of a feed, cleaned and judged on its own against the clean parents."""
    return m.deliveries(feed)


def blocked_corrections(m: BankModel) -> DataFrame:
    """Only keys delivered again can have a later row that passes, so all others are left out first."""
    frames = []
    for f in FEED_ORDER:
        spec = FEEDS[f]
        judged = m.deliveries(f, m.landed_again(f)[1]).where(F.col(spec.key).isNotNull())
        order = F.col("_order")
        per_key = judged.groupBy(spec.key).agg(
            F.min_by(F.struct(F.col(VERDICT).alias("v"), F.col(REASON).alias("r")), order).alias("first"),
            F.min_by(F.col("file_name"), F.when(F.col(VERDICT), order)).alias("passing_file"),
        )
        frames.append(
            per_key.where(~F.col("first.v") & F.col("passing_file").isNotNull()).select(
                F.lit(f).alias("feed"), F.col(spec.key).alias("record_id"),
                F.col("first.r").alias("first_reason"), "passing_file",
            )
        )
    return _union(frames)


def account_status_changes(m: BankModel) -> DataFrame:
    judged = judged_deliveries(m, "accounts").where(F.col("account_id").isNotNull())
    order = F.col("_order")
    per_key = judged.groupBy("account_id").agg(
        F.min_by(F.struct(F.col(VERDICT).alias("v"), F.col("account_status").alias("s")), order).alias("first"),
        F.max_by(
            F.struct(F.col("account_status").alias("s"), F.col("closing_date").alias("c"), F.col("file_name").alias("f")),
            F.when(F.col(VERDICT), order),
        ).alias("latest"),
    )
    changed = F.col("first.v") & F.col("latest").isNotNull() & ~F.col("first.s").eqNullSafe(F.col("latest.s"))
    return per_key.where(changed).select(
        "account_id",
        F.col("first.s").alias("first_status"),
        F.col("latest.s").alias("latest_status"),
        F.col("latest.c").alias("latest_closing_date"),
        F.col("latest.f").alias("latest_file"),
    )


def transaction_corrections(m: BankModel) -> DataFrame:
    """Only keys delivered again can have a second version, so all others are left out first."""
    spec = FEEDS["transactions"]
    rows = clean_columns(m.landed_again("transactions")[1].withColumn("_order", _order_struct("transactions")), spec)
    rows = rows.where(F.col("transaction_id").isNotNull())
    content = F.struct(*[F.col(c) for c in spec.raw_columns])
    version = F.struct(F.col("file_name").alias("f"), F.col("transaction_status").alias("s"), F.col("amount").alias("a"))
    per_key = rows.groupBy("transaction_id").agg(
        F.countDistinct(content).alias("versions"),
        F.min_by(version, F.col("_order")).alias("first"),
        F.max_by(version, F.col("_order")).alias("last"),
    )
    return per_key.where(F.col("versions") >= 2).select(
        "transaction_id", "versions",
        F.col("first.f").alias("first_file"), F.col("first.s").alias("first_status"), F.col("first.a").alias("first_amount"),
        F.col("last.f").alias("last_file"), F.col("last.s").alias("last_status"), F.col("last.a").alias("last_amount"),
    )


def customer_latest_rows(m: BankModel) -> DataFrame:
    """Last valid delivery per customer in file order (file name kept for reporting)."""
    return m.latest_customers()


def customer_latest_upsert(m: BankModel) -> DataFrame:
    return customer_latest_rows(m).select(*FEEDS["customers"].clean_columns)


COMPARED_CUSTOMER_COLUMNS = ("first_name", "last_name", "email", "phone", "address", "date_of_birth", "kyc_level")


def blocked_customer_updates(m: BankModel) -> DataFrame:
    first = m.staged("customers").where(F.col(VERDICT)).select(
        "customer_id", *[F.col(c).alias(f"a_{c}") for c in COMPARED_CUSTOMER_COLUMNS], F.col("file_name").alias("first_file")
    )
    latest = customer_latest_rows(m).select(
        "customer_id", *[F.col(c).alias(f"b_{c}") for c in COMPARED_CUSTOMER_COLUMNS], F.col("file_name").alias("latest_file")
    )
    both = first.join(latest, "customer_id")
    changed = F.concat_ws(
        ",", *[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in COMPARED_CUSTOMER_COLUMNS]
    )
    return both.withColumn("changed_columns", changed).where(F.col("changed_columns") != "").select(
        "customer_id", "changed_columns", "first_file", "latest_file"
    )


# ---- raw deliveries -----------------------------------------------------------------------


def exact_duplicate_rows(m: BankModel) -> DataFrame:
    """Only rows whose content may come again are grouped by it; each of the others counts as one."""
    frames = []
    for f in FEED_ORDER:
        spec = FEEDS[f]
        single, repeated = split_repeated(m.landed(f), F.struct(*spec.raw_columns))
        pairs = repeated.groupBy(*spec.raw_columns, "file_name").agg(F.count(F.lit(1)).alias("n"))
        per_content = pairs.groupBy(*spec.raw_columns).agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("files")).select("n", "files")
        one = F.lit(1).cast("long")
        per_content = per_content.unionByName(single.select(one.alias("n"), one.alias("files")))
        totals = per_content.agg(
            F.sum("n").alias("raw_rows"), F.count(F.lit(1)).alias("distinct_content"), F.sum("files").alias("pairs")
        )
        frames.append(
            totals.select(
                F.lit(f).alias("feed"),
                F.coalesce(F.col("raw_rows"), F.lit(0)).cast("long").alias("raw_rows"),
                "distinct_content",
                F.coalesce(F.col("raw_rows") - F.col("pairs"), F.lit(0)).cast("long").alias("repeats_same_file"),
                F.coalesce(F.col("pairs") - F.col("distinct_content"), F.lit(0)).cast("long").alias("redelivered"),
            )
        )
    return _union(frames)


def late_arriving_transactions(m: BankModel, min_delay_days: int = 2) -> DataFrame:
    t = m.landed("transactions")
    tdate = strict_date(F.trim(F.col("transaction_date")))
    landing = F.to_date(utc_wallclock(F.col("file_modified_at"), t.schema["file_modified_at"].dataType))
    out = t.select(
        F.trim(F.col("transaction_id")).alias("transaction_id"),
        F.trim(F.col("account_id")).alias("account_id"),
        tdate.alias("transaction_date"),
        "file_name",
        landing.alias("landing_date"),
    ).withColumn("delay_days", F.datediff(F.col("landing_date"), F.col("transaction_date")))
    return out.where(F.col("delay_days") >= F.lit(min_delay_days))


# ---- landing-file headers -------------------------------------------------------------------


def _files(manifest: DataFrame) -> DataFrame:
    return manifest.select(
        "feed", "file_name", "modified_at", split_header(F.col("header")).alias("names"),
        F.struct("modified_at", "file_name").alias("_order"),
    )


def schema_discovery_of(manifest: DataFrame) -> DataFrame:
    """The column set each feed has learned from its headers, in order of first appearance.

    The first file's header gives positions 1..n; each later file (by
    modification time, then name) appends the names it brings that are not
    known yet, in its header order.
    """
    files = _files(manifest)
    cols = files.select("feed", "file_name", "_order", F.posexplode("names").alias("pos", "column_name"))
    per_col = cols.groupBy("feed", "column_name").agg(
        F.min_by(F.struct("file_name", "pos"), F.col("_order")).alias("first"),
        F.min(F.col("_order")).alias("_first_order"),
        F.countDistinct("file_name").alias("files_with_column"),
    )
    w = Window.partitionBy("feed").orderBy("_first_order", "first.pos")
    return per_col.select(
        "feed", "column_name",
        F.row_number().over(w).cast("int").alias("position"),
        F.col("first.file_name").alias("first_file"),
        "files_with_column",
    )


def schema_discovery(m: BankModel) -> DataFrame:
    return schema_discovery_of(m.manifest)


def header_drift_files(m: BankModel) -> DataFrame:
    files = _files(m.manifest)
    base = files.groupBy(F.col("feed").alias("_feed")).agg(F.min_by("names", "_order").alias("base"))
    joined = files.join(base, F.col("feed") == F.col("_feed"))
    names, base_names = F.col("names"), F.col("base")
    added = F.filter(names, lambda n: ~F.array_contains(base_names, n))
    missing = F.filter(base_names, lambda n: ~F.array_contains(names, n))
    shared_file = F.filter(names, lambda n: F.array_contains(base_names, n))
    shared_base = F.filter(base_names, lambda n: F.array_contains(names, n))
    ntz = files.schema["modified_at"].dataType
    return joined.where(names != base_names).select(
        "file_name", "feed", utc_instant(F.col("modified_at"), ntz).alias("modified_at"),
        F.array_join(added, ",").alias("added_columns"),
        F.array_join(missing, ",").alias("missing_columns"),
        (shared_file != shared_base).alias("reordered"),
    )


def quarantine_by_landing_month(m: BankModel) -> DataFrame:
    """Quarantined rows per feed, month the file landed (UTC) and reason: the data-quality trend."""
    frames = []
    for f in FEED_ORDER:
        q = m.staged(f).where(~F.col(VERDICT))
        landed = utc_wallclock(F.col("file_modified_at"), q.schema["file_modified_at"].dataType)
        frames.append(
            q.groupBy(
                F.lit(f).alias("feed"),
                F.year(landed).alias("landing_year"),
                F.month(landed).alias("landing_month"),
                F.col(REASON).alias("quarantine_reason"),
            ).agg(F.count(F.lit(1)).alias("rows"))
        )
    return _union(frames)
