"""Releasing reviewed quarantine rows back into the clean tables.

A review decision names a quarantined key and either approves its stored
row as it is or points to a corrected row. ``release`` turns decisions
into clean-table rows; ``corrections_from_deliveries`` derives decisions
from the data itself: a key whose first row was quarantined and that was
later delivered again in a form passing every rule is taken as corrected
by that delivery (the earliest such). Released rows are appended to the
clean table by key; a key already clean is never released twice.

``release_decided`` applies the decisions that reviewers recorded.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeledger.operators.dedup import first_per_key, last_per_key, split_by_hashes
from lakeledger.operators.quality import REASON, VERDICT
from lakeledger.plans.audits import judged_deliveries
from lakeledger.plans.model import BankModel, clean_columns, clean_key, file_order
from lakeledger.plans.specs import FEED_ORDER, FEEDS


def corrections_from_deliveries(m: BankModel, feed: str) -> DataFrame:
    """Decisions ``(record_id, decision, corrected_row)`` from later passing deliveries."""
    spec = FEEDS[feed]
    judged = judged_deliveries(m, feed).where(F.col(spec.key).isNotNull())
    row = F.struct(*[F.col(c) for c in spec.clean_columns], F.col("file_name"))
    per_key = judged.groupBy(spec.key).agg(
        F.min_by(F.struct(F.col(VERDICT).alias("v"), F.col(REASON).alias("r")), F.col("_order")).alias("first"),
        F.min_by(row, F.when(F.col(VERDICT), F.col("_order"))).alias("corrected_row"),
    )
    return per_key.where(~F.col("first.v") & F.col("corrected_row").isNotNull()).select(
        F.col(spec.key).alias("record_id"),
        F.lit("correct").alias("decision"),
        F.col("first.r").alias("quarantine_reason"),
        "corrected_row",
    )


def release(quarantine: DataFrame, clean: DataFrame, decisions: DataFrame, feed: str) -> DataFrame:
    """Clean-table rows for reviewed keys: approved rows as stored, corrected rows as given.

    ``decisions`` has ``record_id``, ``decision`` ('approve' or 'correct') and, for
    corrections, ``corrected_row`` (a struct of the clean columns). Keys already clean
    are left out, so applying the same decisions twice adds nothing.
    """
    spec = FEEDS[feed]
    cols = list(spec.clean_columns)
    approved = quarantine.join(
        decisions.where(F.col("decision") == "approve").select(F.col("record_id").alias(spec.key)), spec.key, "left_semi"
    ).select(*cols)
    released = approved
    if "corrected_row" in decisions.columns and isinstance(decisions.schema["corrected_row"].dataType, StructType):
        corrected = decisions.where(F.col("decision") == "correct").select(
            *[F.col(f"corrected_row.{c}").alias(c) for c in cols]
        )
        released = approved.unionByName(corrected)
    known = clean.select(F.col(spec.key).alias("_clean_key"))
    return released.join(known, F.col(spec.key).eqNullSafe(F.col("_clean_key")), "left_anti")


def quarantine_review_release(m: BankModel) -> DataFrame:
    """Per feed, the quarantined keys released by a correction, with the released clean row."""
    frames = []
    for feed in FEED_ORDER:
        spec = FEEDS[feed]
        decisions = corrections_from_deliveries(m, feed)
        rows = release(m.quarantine(feed), m.clean(feed), decisions, feed)
        manifest = decisions.select(
            F.col("record_id").alias("_record_id"), "decision", "quarantine_reason",
            F.col("corrected_row.file_name").alias("released_from_file"),
        )
        frames.append(
            manifest.join(rows, F.col("_record_id") == F.col(spec.key)).withColumnRenamed("_record_id", "record_id").select(
                F.lit(feed).alias("feed"), "record_id", "decision", "quarantine_reason", "released_from_file",
                F.to_json(F.struct(*[F.col(c) for c in spec.clean_columns])).alias("released_row"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), frames)


def release_decided(m: BankModel, decisions: DataFrame) -> DataFrame:
    """Quarantined rows that reviewers' ``decisions`` let into the clean tables.

    ``decisions`` has ``decision_id``, ``feed``, ``record_id``, ``decision``
    (approve, correct or reject), ``corrections`` (column name and new raw
    text), ``reviewer`` and ``decided_at``; a record's last decision counts. An
    approved row is released as it is. A corrected row is cleaned and judged
    again, and released only if it passes every rule now. Customers and branches
    released here count as parents of accounts, and those as parents of transactions.
    """
    parents: dict[str, DataFrame] = {}
    frames = []
    for feed in FEED_ORDER:
        spec = FEEDS[feed]
        decided = last_per_key(decisions.where(F.col("feed") == feed), F.col("record_id"), [F.col("decided_at"), F.col("decision_id")])
        decided = decided.where("decision in ('approve', 'correct')").select("record_id", "decision", "corrections", "reviewer", "decided_at")
        held = m.staged(feed).where(~F.col(VERDICT)).select(F.trim(spec.key).alias("record_id"), F.col(REASON).alias("_held_for"))
        record = F.trim(clean_key(spec))
        landed = split_by_hashes(m.landed(feed), record, decided.select(F.xxhash64("record_id").alias("hash")))[1]
        rows = first_per_key(landed, clean_key(spec), file_order(spec)).withColumn("record_id", record)
        rows = rows.join(decided.join(held.dropDuplicates(["record_id"]), "record_id"), "record_id")

        def corrected(column: str):
            given = F.filter("corrections", lambda c: c["column_name"] == column)
            return F.when(F.size(given) > 0, F.element_at(given, -1)["new_value"]).otherwise(F.col(column)).alias(column)

        others = [c for c in rows.columns if c not in spec.raw_columns]
        judged = m.judge(feed, clean_columns(rows.select(*[corrected(c) for c in spec.raw_columns], *others), spec), parents)
        clean = m.clean(feed)
        known = clean.select(F.col(spec.key).alias("_clean_key"))
        released = judged.where(F.col(VERDICT) | (F.col("decision") == "approve")).join(
            known, F.col(spec.key).eqNullSafe(F.col("_clean_key")), "left_anti")
        released = first_per_key(released, F.col(spec.key), [F.col("decided_at"), F.col("record_id")])
        parents[feed] = clean.unionByName(released.select(*spec.clean_columns))
        frames.append(released.select(
            F.lit(feed).alias("feed"), "record_id", "decision", F.col("_held_for").alias("quarantine_reason"), "reviewer", "decided_at",
            F.to_json(F.struct(*spec.clean_columns)).alias("released_row")))
    return reduce(lambda a, b: a.unionByName(b), frames)
