"""The bank after a later decision: reviewed rows released, or a landing file withdrawn.

Both models start from the stored judged rows of another one and judge again only what the
decision can change. Their tables are their own; those they start from stay as they are.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.text import apply_style
from lakeledger.operators.dedup import first_per_key, last_per_key, split_by_hashes
from lakeledger.operators.quality import REASON, VERDICT
from lakeledger.plans import bronze
from lakeledger.plans.model import LANDED, BankModel, clean_columns, clean_key, file_order
from lakeledger.plans.specs import FEED_ORDER, FEEDS
from lakeledger.plans.stored import StoredModel
from lakeledger.session import stored
from lakeledger.sources.tables import TableStore

RELEASED = "released"


class ReviewedModel(StoredModel):
    """The bank with the reviewers' decisions applied to its quarantined rows.

    A record's last decision counts. An approved row becomes clean as it is; a corrected
    one if it passes the rules with the values entered; one without a decision
    if its parent is clean by now. All others stay in quarantine, unchanged, and clean rows never change.
    Only rows that a decision or a released parent may free are judged and stored again; the others are read from ``base``.
    """

    def __init__(self, base: BankModel, decisions: DataFrame, store: TableStore, state: int):
        super().__init__(base.spark, base.tables, clock=base.clock)
        self.base, self.decisions, self.store, self.state = base, decisions, store, state

    def staged(self, feed: str, upto: str | None = None) -> DataFrame:
        if (feed, None) not in self._staged:
            before = self.base.staged(feed)
            held, decided, freed = self.split_held(feed, before.where(~F.col(VERDICT)))
            again = self.store.publish(self._reviewed(feed, decided, freed), "silver", f"reviewed_{feed}", self.state)
            # With the verdict as a constant, whoever reads only clean or only quarantined rows skips the other part.
            as_before = [rows.withColumns({VERDICT: F.lit(verdict), RELEASED: F.lit(None).cast("string")})
                         for rows, verdict in ((before.where(F.col(VERDICT)), True), (held, False))]
            self._staged[(feed, None)] = reduce(DataFrame.unionByName, [*as_before, again])
        return self._staged[(feed, None)]

    def split_held(self, feed: str, held: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Quarantined rows that stay as they are, those with a decision, and others with a released parent.

        No row is shuffled for it. The second and third part may hold a few rows that belong to the first.
        """
        spec = FEEDS[feed]
        records = self.decisions.where(F.col("feed") == feed)
        held, decided = split_by_hashes(held, F.col(spec.key), records.select(F.xxhash64("record_id").alias("hash")))
        freed = held.limit(0)
        for parent in spec.parents:
            key = FEEDS[parent].key
            released = self.staged(parent).where(F.col(RELEASED).isNotNull())
            held, children = split_by_hashes(held, F.col(key), released.select(F.xxhash64(key).alias("hash")))
            freed = freed.unionByName(children)
        return held, decided, freed

    def _reviewed(self, feed: str, held: DataFrame, undecided: DataFrame) -> DataFrame:
        """Quarantined rows after review, with those surely ``undecided``; ``released`` says how a row became clean."""
        spec = FEEDS[feed]
        columns, landed = held.columns, [*spec.raw_columns, *LANDED]
        found = [c for c in columns if c not in landed]
        decided = last_per_key(self.decisions.where(F.col("feed") == feed), F.col("record_id"), [F.col("decided_at"), F.col("decision_id")])
        decided = decided.select(F.col("record_id").alias("_decided"), F.col("decision").alias("_decision"), "corrections")
        held, undecided = (rows.select(*landed, F.struct(*found).alias("_found")) for rows in (held, undecided))
        rows = held.join(decided, F.col(spec.key) == F.col("_decided"), "left").unionByName(undecided, allowMissingColumns=True)
        decision = F.col("_decision")
        rows = rows.withColumn("_uncorrected", F.when(decision == "correct", F.struct(*spec.raw_columns)))

        def corrected(column: str) -> Column:
            entries = F.filter("corrections", lambda c: c["column_name"] == column)
            entered = apply_style(spec.style(column), F.element_at(entries, -1)["new_value"])
            return F.when((decision == "correct") & (F.size(entries) > 0), entered).otherwise(F.col(column))

        rows = rows.withColumns({c: corrected(c) for c in spec.raw_columns if c != spec.key})
        judged = self.judge(feed, rows, {p: self.clean(p) for p in spec.parents})
        how = F.when(decision == "approve", "approved").when(
            F.col(VERDICT), F.when(decision == "correct", "corrected").when(F.col("_decided").isNull(), "parent"))
        passed = {VERDICT: F.lit(True), REASON: F.lit(None).cast("string")}
        stays = how.isNull()
        values = {c: F.when(stays & (decision == "correct"), F.col("_uncorrected")[c]).otherwise(F.col(c)) for c in spec.raw_columns}
        values |= {c: F.when(stays, F.col("_found")[c]).otherwise(passed.get(c, F.col(c))) for c in found}
        return judged.select(*[values.get(c, F.col(c)).alias(c) for c in columns], how.alias(RELEASED))

    def released(self) -> DataFrame:
        """One row for each record that left quarantine."""
        rows = [self.staged(feed).where(F.col(RELEASED).isNotNull()).select(
            F.lit(feed).alias("feed"), F.col(FEEDS[feed].key).alias("record_id"), F.col(RELEASED).alias("how")) for feed in FEED_ORDER]
        return reduce(DataFrame.unionByName, rows)


class WithdrawnModel(StoredModel):
    """The bank as if one landing file had never arrived.

    Only keys that the file delivered, and children of records that change with them, are
    judged again. The file stays out when later files are added. ``None`` withdraws nothing.
    """

    def __init__(self, base: BankModel, file_name: str | None, store: TableStore, state: int):
        self.of_file = F.col("file_name").eqNullSafe(F.lit(file_name))
        tables = {name: t.where(~self.of_file) if "file_name" in t.columns else t for name, t in base.tables.items()}
        super().__init__(base.spark, tables, clock=base.clock)
        self.base, self.store, self.state = base, store, state
        self._touched: dict[str, DataFrame] = {}

    def touched(self, feed: str) -> DataFrame:
        """The keys whose outcome may change, as ``_key``."""
        if feed not in self._touched:
            spec = FEEDS[feed]
            keys = self.base.landed(feed).where(self.of_file).select(clean_key(spec).alias("_key"))
            for parent in spec.parents:
                changed = stored(self.changes(parent).select(F.col("record_id").alias("_changed")))
                of_parent = F.col(FEEDS[parent].key)
                children = split_by_hashes(self.base.staged(feed), of_parent, changed.select(F.xxhash64("_changed").alias("hash")))[1]
                keys = keys.union(children.join(changed, of_parent == F.col("_changed"), "left_semi").select(spec.key))
            self._touched[feed] = stored(keys.distinct())
        return self._touched[feed]

    def split_touched(self, feed: str, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Rows whose key stays as it was, and rows whose outcome may change; most of the first are not shuffled."""
        keys, same = self.touched(feed), key.eqNullSafe(F.col("_key"))
        others, likely = split_by_hashes(rows, key, keys.select(F.xxhash64("_key").alias("hash")))
        return others.unionByName(likely.join(keys, same, "left_anti")), likely.join(keys, same, "left_semi")

    def staged(self, feed: str, upto: str | None = None) -> DataFrame:
        if (feed, None) not in self._staged:
            spec = FEEDS[feed]
            left = self.split_touched(feed, self.landed(feed), clean_key(spec))[1]
            left = clean_columns(first_per_key(left, clean_key(spec), file_order(spec)), spec)
            again = self.judge(feed, left, {p: self.clean(p) for p in spec.parents})
            same = self.split_touched(feed, self.base.staged(feed), F.col(spec.key))[0]
            self._staged[(feed, None)] = self.store.publish(same.unionByName(again), "silver", f"judged_{feed}", self.state)
        return self._staged[(feed, None)]

    def changes(self, feed: str) -> DataFrame:
        """Records whose outcome, reason or clean values differ from before: clean, quarantined or gone."""
        spec = FEEDS[feed]
        outcome = F.when(F.col(VERDICT), "clean").otherwise("quarantined")
        record = F.struct(outcome.alias("outcome"), REASON, *spec.clean_columns)

        def side(judged: DataFrame, name: str) -> DataFrame:
            rows = self.split_touched(feed, judged, F.col(spec.key))[1]
            return rows.select(F.col(spec.key).alias("record_id"), record.alias(name))

        both = side(self.base.staged(feed), "before").unionByName(side(self.staged(feed), "after"), allowMissingColumns=True)
        both = both.groupBy("record_id").agg(F.max("before").alias("before"), F.max("after").alias("after"))
        return both.where(~F.col("before").eqNullSafe(F.col("after"))).select(
            F.lit(feed).alias("feed"), "record_id", F.col("before.outcome").alias("before"),
            F.coalesce(F.col("after.outcome"), F.lit("gone")).alias("after"))

    @cached_property
    def report(self) -> DataFrame:
        """All changed records, as stored."""
        return self.published("silver", "changed_records", reduce(DataFrame.unionByName, [self.changes(feed) for feed in FEED_ORDER]))

    def publish_all(self) -> None:
        """The raw tables lose the file's rows too."""
        for feed in FEED_ORDER:
            rows = bronze.bronze_rows(self.landed(feed), self.manifest, list(FEEDS[feed].raw_columns))
            self.published("bronze", bronze.bronze_name(feed), rows)
        super().publish_all()


def second_file(landed: DataFrame) -> str | None:
    """The name of the second file of a feed to land, if there is one."""
    files = landed.groupBy("file_name").agg(F.min("file_modified_at").alias("at")).orderBy("at", "file_name").take(2)
    return files[1].file_name if len(files) == 2 else None
