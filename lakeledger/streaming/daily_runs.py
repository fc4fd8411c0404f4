"""The daily refresh, run by run, on Structured Streaming.

A run happens every day at 10:08:35 UTC (and once more at the clock's time); it takes every landing file modified at or before its time that no
earlier run took. ``advance`` carries out all runs that are due, in dependency order (customers, branches, accounts, transactions):

1. the new files are given their runs, which is written down first, and
   appended to bronze in their own batch folder;
2. a streaming query over the bronze folder (``trigger(availableNow)``,
   checkpointed) hands the new bronze rows to ``foreachBatch``;
3. keys judged by an earlier batch are dropped (the dedup state is the
   stream's), the first row of each new key in file order is kept, the reference rules
   look at the parents that are clean as of the row's run, and the rules decide;
4. the verdicts, the clean rows, the quarantined rows and the dimension rows are
   written as batch folders of their tables. A batch that fails half-way is replayed
   by Spark with the same id and the same files, and its writes replace
   the partial ones, so every key lands exactly once;
5. clean transactions are appended to the fact by a second streaming query into
   Spark's Parquet file sink, whose commit log makes the append exactly-once;
   their partial aggregates are merged into the stored KPIs.

Only new files are read, and only tables they touch are written to. As rows carry their
run, several runs that are due together cost no more than one, and end as
they would one by one. ``report`` tells what each run added.

A verdict is never revisited: an account whose customer lands later stays
quarantined (``quarantine_recheck`` lists such rows).
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from datetime import datetime, time, timedelta, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, TimestampNTZType, TimestampType
from pyspark.errors import StreamingQueryException

from lakeledger.operators.dedup import first_of_mostly_single
from lakeledger.operators.lookup import join_files
from lakeledger.operators.quality import REASON, VERDICT
from lakeledger.plans import bronze, gold, kpis
from lakeledger.plans.refresh import DATASETS, bronze_as_landed
from lakeledger.plans.model import PARENT, BankModel, clean_columns, clean_key, file_order
from lakeledger.plans.specs import FEED_ORDER, FEEDS
from lakeledger.session import as_utc
from lakeledger.sources.tables import BATCH, TableStore

# The daily schedule: from the first run on, one run per day at this UTC time, and a final one at the clock's time.
RUN_TIME = time(10, 8, 35)
FIRST_RUN = datetime(2023, 1, 1, 10, 8, 35, tzinfo=timezone.utc)

JUDGED_AT = "judged_at"
KEY = "_key"
DAY = 86_400
# Which run took which file, and which merged KPI parts count.
_TAKEN, _MERGED = "_taken_files", "_kpi_versions"
# The dimension that a feed's clean rows go to.
_DIMENSIONS = {
    "customers": ("gold_dim_customer", lambda rows, clock_date: gold.dim_customer(rows)),
    "branches": ("gold_dim_branch", gold.dim_branch),
    "accounts": ("gold_dim_account", gold.dim_account),
}


def _epoch(dt: datetime) -> int:
    return int(dt.timestamp())


def run_slot(modified_at: Column, clock: datetime | None = None) -> Column:
    """The run that takes a file modified at ``modified_at`` (an instant); NULL after the final run, at ``clock``."""
    final = F.lit(_epoch(as_utc(clock)))
    secs = F.ceil(F.unix_micros(modified_at) / 1_000_000)  # a file from within the run's second is too late for it
    offset = RUN_TIME.hour * 3600 + RUN_TIME.minute * 60 + RUN_TIME.second
    day_run = secs - F.pmod(secs, F.lit(DAY)) + F.lit(offset)
    slot = F.when(secs <= day_run, day_run).otherwise(day_run + F.lit(DAY))
    slot = F.greatest(slot, F.lit(_epoch(FIRST_RUN)))
    return F.timestamp_seconds(F.when(secs <= final, F.least(slot, final)))


def _instant(df: DataFrame, column: str) -> Column:
    from lakeledger.functions.parse import utc_instant

    return utc_instant(F.col(column), df.schema[column].dataType)


def bronze_schema(feed: str) -> StructType:
    spec = FEEDS[feed]
    fields = [StructField(c, StringType()) for c in spec.raw_columns]
    fields += [
        StructField("file_name", StringType()), StructField("file_path", StringType()),
        StructField("ingestion_date", TimestampType()), StructField("update_date", TimestampType()),
        StructField(BATCH, StringType()),
    ]
    return StructType(fields)


class DailyRuns:
    """Run-by-run validation of landed feeds into a ``TableStore``.

    ``landed`` maps feed names to landed-line DataFrames (one row per CSV
    line with ``file_name`` and ``file_modified_at``); the run that takes a
    file follows from the file's own modification time. ``manifest`` gives
    each landing file's path for the lineage columns. A runner over the tables
    of an earlier one goes on where that stopped.

    ``stop_after_clean`` names runs that break off between writing clean and
    quarantined transactions, to rehearse a restart.
    """

    def __init__(self, spark: SparkSession, landed: dict[str, DataFrame], manifest: DataFrame,
                 store: TableStore, clock: datetime | None = None, stop_after_clean: Iterable[datetime] = ()):
        self.spark = spark
        self.landed = landed
        self.manifest = manifest
        self.clock = as_utc(clock)
        self.files = self._landing_files(landed)
        self.store = store
        self.model = BankModel.from_tables(spark, landed, manifest, clock=clock)
        self.checkpoints = os.path.join(store.root, "_checkpoints")
        self.stop_after_clean = {t.astimezone(timezone.utc) for t in stop_after_clean}
        self._written: set[tuple[str, str]] = set()
        self.run_time: datetime | None = None
        self.stopped: list[datetime] = []
        self.interrupted: list[datetime] = []

    # ---- schedule --------------------------------------------------------------------------
    def _landing_files(self, landed: dict[str, DataFrame]) -> DataFrame:
        """Each landing file of each feed with the run that takes it, from the landed rows themselves."""
        frames = []
        for feed, df in landed.items():
            files = df.groupBy("file_name").agg(F.min("file_modified_at").alias("file_modified_at"))
            frames.append(files.select(
                F.lit(feed).alias("feed"), "file_name", _instant(files, "file_modified_at").alias("modified_at"),
                run_slot(_instant(files, "file_modified_at"), self.clock).alias("_run"),
            ))
        return reduce(DataFrame.unionByName, frames)

    def run_times(self) -> list[datetime]:
        """Runs that take at least one file (a run without new files changes nothing)."""
        slots = self.files.where(F.col("_run").isNotNull()).select(F.unix_seconds("_run").alias("s")).distinct()
        return [datetime.fromtimestamp(r.s, tz=timezone.utc) for r in slots.orderBy("s").collect()]

    def taken(self) -> DataFrame | None:
        """The files that runs have taken so far: ``feed``, ``file_name``, ``modified_at`` and ``judged_at``, the run."""
        return self.store.read_batches("bronze", _TAKEN) if self._exists("bronze", _TAKEN) else None

    def _take(self, until: datetime | None) -> None:
        """Give the new files their runs and write that down, before anything is done with them."""
        new, earlier = self.files.where(F.col("_run").isNotNull()), self.taken()
        if until:
            new = new.where(F.col("_run") <= F.timestamp_seconds(F.lit(_epoch(until))))
        step, run = 0, F.col("_run")
        if earlier is not None:
            new = new.join(earlier.select("feed", "file_name"), ["feed", "file_name"], "left_anti")
            last = earlier.agg(F.max(BATCH).alias("step"), F.unix_seconds(F.max(JUDGED_AT)).alias("run")).first()
            step = last.step + 1
            # A file older than the last run, but not seen by it, is for the run after that one.
            after = F.timestamp_seconds(F.lit(last.run + 1))
            run = F.coalesce(run_slot(F.greatest("modified_at", after), self.clock), run)
        new = new.select("feed", "file_name", "modified_at", run.alias(JUDGED_AT))
        if not new.isEmpty():
            self.store.write_batch(new.coalesce(1), "bronze", _TAKEN, step)

    # ---- steps -----------------------------------------------------------------------------
    def run_all(self) -> None:
        """Carry out all runs that are due."""
        for stop in sorted(self.stop_after_clean):
            self.advance(stop - timedelta(seconds=1))
            self.advance(stop)
        self.advance()

    def advance(self, until: datetime | None = None) -> None:
        """Carry out the runs due ``until`` then, and finish what an earlier call left undone."""
        self._take(until)
        taken = self.taken()
        if taken is None:
            return
        self.run_time = datetime.fromtimestamp(taken.agg(F.unix_seconds(F.max(JUDGED_AT))).first()[0], tz=timezone.utc)
        for feed in FEED_ORDER:
            self._land(feed, taken)
            if self._exists("bronze", bronze.bronze_name(feed)):
                self._validate(feed)
        if not self.stopped:
            self._append_fact()
            self._update_kpis()

    def _land(self, feed: str, taken: DataFrame) -> None:
        """Append the lines of the files taken and not landed yet; their earliest time is a filter that the scan can use."""
        files, seen = taken.where(F.col("feed") == feed), bronze.loaded_files(self.store, feed)
        files = files if seen is None else files.join(seen, "file_name", "left_anti")
        due = files.agg(F.max(BATCH).alias("step"), F.unix_seconds(F.min("modified_at")).alias("since")).first()
        if due.step is None:
            return
        landed = self.landed[feed]
        kind = landed.schema["file_modified_at"].dataType
        since = F.timestamp_seconds(F.lit(due.since))
        if isinstance(kind, TimestampNTZType):
            since = F.lit(f"{datetime.fromtimestamp(due.since, tz=timezone.utc):%Y-%m-%d %H:%M:%S}").cast(kind)
        rows = join_files(landed.where(F.col("file_modified_at") >= since), files.select("file_name"), "left_semi")
        bronze.append_new_files(self.store, feed, rows, self.manifest, list(FEEDS[feed].raw_columns), due.step)

    def _validate(self, feed: str) -> None:
        """One checkpointed trigger of the feed's stream: new keys first, then judge and route them.

        ``dropDuplicates`` on the cleaned key keeps the dedup state in the
        streaming state store, so a run touches only the state of its own keys
        (use the RocksDB state store provider for large key sets) instead of
        joining against every key ever judged.
        """
        spec = FEEDS[feed]
        bronze_path = self.store.path("bronze", bronze.bronze_name(feed))
        source = self.spark.readStream.schema(bronze_schema(feed)).parquet(bronze_path)
        new_keys = source.select(clean_key(spec).alias(KEY), F.col(BATCH).cast("long").alias(BATCH)).dropDuplicates([KEY])
        query = (
            new_keys.writeStream.foreachBatch(lambda keys, batch_id: self._judge_batch(feed, keys, batch_id))
            .option("checkpointLocation", os.path.join(self.checkpoints, f"silver_{feed}"))
            .trigger(availableNow=True)
            .start()
        )
        try:
            query.awaitTermination()
            if feed == "transactions":
                self.stopped.clear()
        except StreamingQueryException:
            if self.run_time not in self.stop_after_clean:
                raise
            self.stopped.append(self.run_time)
            self.interrupted.append(self.run_time)

    def _exists(self, layer: str, name: str) -> bool:
        if (layer, name) not in self._written and self.store.exists(layer, name):
            self._written.add((layer, name))
        return (layer, name) in self._written

    @staticmethod
    def _referenced(parent: str, table: DataFrame, children: DataFrame) -> DataFrame:
        """Only the parent rows a batch can match: a semi-join on the batch's foreign keys.

        A day's batch references few parents compared with the whole parent
        table; with adaptive execution the batch's key set is broadcast when it
        is measured small, so the parent table is filtered as it is scanned
        instead of being shuffled whole every run.
        """
        key = FEEDS[parent].key
        wanted = children.select(F.col(key).alias("_wanted")).where(F.col("_wanted").isNotNull()).distinct()
        return table.join(wanted, F.col(key) == F.col("_wanted"), "left_semi")

    def verdicts(self, feed: str) -> DataFrame | None:
        name = f"_verdicts_{feed}"
        return self.store.read("silver", name) if self._exists("silver", name) else None

    def _parents(self, feed: str) -> dict[str, DataFrame]:
        """Clean parents with the runs that found them so (empty before a parent's first run)."""
        parents = {}
        for p in FEEDS[feed].parents:
            judged = self.verdicts(p)
            if judged is None:
                judged = self.model.staged(p).withColumn(JUDGED_AT, F.lit(None).cast("timestamp")).limit(0)
            parents[p] = judged.where(F.col(VERDICT)).select(*FEEDS[p].clean_columns, JUDGED_AT)
        return parents

    def _judge_batch(self, feed: str, keys: DataFrame, batch_id: int) -> None:
        """Judge the rows of keys first seen in this micro-batch and write them to their tables."""
        spec = FEEDS[feed]
        # Written once: every further look at the stream's own rows would take them through its state again.
        self.store.write_batch(keys.withColumnRenamed(BATCH, "bronze_batch"), "silver", f"_new_keys_{feed}", batch_id)
        keys = self.store.read_batch("silver", f"_new_keys_{feed}", batch_id)
        newest = keys.agg(F.max("bronze_batch")).first()[0]
        if newest is None:
            return
        log, stored_batches = f"_judged_{feed}", self.store.read_batches("bronze", bronze.bronze_name(feed))
        rows = stored_batches.withColumn(BATCH, F.col(BATCH).cast("long"))
        all_new = batch_id == 0 and rows.where(F.col(BATCH) != F.lit(newest)).isEmpty()
        if self._exists("silver", log):  # bronze batches that earlier micro-batches have dealt with
            done = self.store.read_batches("silver", log).where(F.col(BATCH) < F.lit(batch_id)).agg(F.max("bronze_batch")).first()[0]
            rows = rows if done is None else rows.where(F.col(BATCH) > F.lit(done))
        fresh = bronze_as_landed(rows.drop(BATCH))
        first = first_of_mostly_single(fresh, clean_key(spec), file_order(spec), among=None if all_new else keys.select(KEY))
        survivors = clean_columns(first, spec)
        runs = self.taken().where(F.col("feed") == feed).select("file_name", JUDGED_AT)
        survivors = join_files(survivors, runs)
        parents = {p: self._referenced(p, table, clean_columns(fresh, spec)) for p, table in self._parents(feed).items()}
        name = f"_verdicts_{feed}"
        self.store.write_batch(self.model.judge(feed, survivors, parents, as_of=JUDGED_AT), "silver", name, batch_id)
        self._written.add(("silver", name))
        stored = self.store.read_batch("silver", name, batch_id)
        clean = self.model.clean_of(feed, stored)
        self.store.write_batch(clean, "silver", f"silver_{feed}", batch_id)
        if feed == "transactions" and self.run_time in self.stop_after_clean and self.run_time not in self.stopped:
            raise RuntimeError(f"run {self.run_time} stopped between the clean and quarantine writes")
        self.store.write_batch(self.model.quarantine_of(feed, stored), "silver", f"silver_{feed}_quarantine", batch_id)
        if feed in _DIMENSIONS:
            table, rows_of = _DIMENSIONS[feed]
            self.store.write_batch(rows_of(clean, self.model.clock_date), "gold", table, batch_id)
        outcomes = stored.groupBy(JUDGED_AT, VERDICT).agg(F.count(F.lit(1)).alias("row_count"), F.lit(newest).alias("bronze_batch"))
        self.store.write_batch(outcomes.coalesce(1), "silver", log, batch_id)

    def _append_fact(self) -> None:
        name = "_verdicts_transactions"
        if not self._exists("silver", name):
            return
        schema = self.store.read_batches("silver", name).schema
        source = self.spark.readStream.schema(schema).parquet(self.store.path("silver", name))
        # Dealt by date, a task sorts few rows and writes few files.
        fact = gold.fact_transactions(source.where(F.col(VERDICT)).hint("rebalance", "transaction_date"), PARENT)
        query = (
            fact.writeStream.format("parquet").option("compression", "zstd")
            .option("checkpointLocation", os.path.join(self.checkpoints, "gold_fact_transactions"))
            .partitionBy("transaction_date")
            .trigger(availableNow=True)
            .start(self.store.path("gold", "gold_fact_transactions"))
        )
        query.awaitTermination()

    def _kpi_version(self) -> tuple[int, int] | None:
        """Which version of the merged KPI parts counts, and the last batch of transactions in it."""
        if not self.store.exists("gold", _MERGED):
            return None
        last = self.store.read_batches("gold", _MERGED).agg(F.max(F.struct("version", "batch")).alias("last")).first().last
        return last.version, last.batch

    def _kpi_parts(self, version: int) -> tuple[DataFrame, DataFrame]:
        """Two folders take turns, so that the version before stays whole while the next is written."""
        months, flows = (self.store.path("gold", f"_{name}_{version % 2}") for name in ("kpi_months", "kpi_flows"))
        return self.spark.read.parquet(months), self.spark.read.parquet(flows)

    def _update_kpis(self) -> None:
        """Merge the new fact rows' partial aggregates into those stored, and publish the KPIs from them."""
        last, name = self._kpi_version(), "_verdicts_transactions"
        version = last[0] + 1 if last else 0
        if self._exists("silver", name):
            judged = self.store.read_batches("silver", name)
            newest = judged.agg(F.max(BATCH)).first()[0]
            judged = judged.where(F.col(BATCH) > F.lit(last[1])) if last else judged
        else:
            newest, judged = -1, self.model.staged("transactions").withColumn(JUDGED_AT, F.lit(None).cast("timestamp")).limit(0)
        if last and newest == last[1]:
            return
        new = judged.where(F.col(VERDICT)).select("*", F.month("transaction_date").alias("transaction_month"),
                                                  (F.col("transaction_status") == "Completed").cast("int").alias("is_successful"))
        months, flows = kpis.month_parts(new, JUDGED_AT), kpis.flow_parts(new, JUDGED_AT)
        if last:
            old = self._kpi_parts(last[0])
            months, flows = kpis.merge_months(months.unionByName(old[0])), kpis.merge_flows(flows.unionByName(old[1]))
        self.store.overwrite(months.coalesce(1), "gold", f"_kpi_months_{version % 2}")
        self.store.overwrite(flows, "gold", f"_kpi_flows_{version % 2}")
        for table, rows in kpis.from_parts(*self._kpi_parts(version)).items():
            self.store.overwrite(rows, "gold", table)
        record = self.spark.createDataFrame([(version, newest)], "version int, batch int")
        self.store.write_batch(record.coalesce(1), "gold", _MERGED, version)

    # ---- results ---------------------------------------------------------------------------
    def outcomes(self, feed: str) -> DataFrame:
        spec = FEEDS[feed]
        v = self.verdicts(feed)
        outcome = F.when(F.col(VERDICT), F.lit("clean")).otherwise(F.lit("quarantined"))
        return v.select(spec.key, outcome.alias("outcome"), REASON, JUDGED_AT)

    def fact(self) -> DataFrame:
        """The appended fact, columns in their published order (the partition column is read last)."""
        stored = self.spark.read.parquet(self.store.path("gold", "gold_fact_transactions"))
        return stored.select(*gold.FACT_COLUMNS)

    def report(self) -> DataFrame:
        """For each run that landed rows and each dataset: ``row_count`` after the run and ``rows_added`` by it."""
        taken, added = self.taken(), []
        if taken is None:
            return self.spark.createDataFrame([], "run_at timestamp, dataset string, rows_added long, row_count long")
        run = F.col(JUDGED_AT).alias("run_at")
        for feed in FEED_ORDER:
            sizes = bronze.file_sizes(self.store, feed)
            if sizes is not None:
                landed = taken.where(F.col("feed") == feed).join(sizes, "file_name")
                added.append(landed.select(run, F.array(F.lit(bronze.bronze_name(feed))).alias("datasets"), "row_count"))
            if self._exists("silver", f"_judged_{feed}"):
                clean = [f"silver_{feed}", _DIMENSIONS[feed][0] if feed in _DIMENSIONS else "gold_fact_transactions"]
                datasets = F.when(F.col(VERDICT), F.array(*map(F.lit, clean))).otherwise(F.array(F.lit(f"silver_{feed}_quarantine")))
                added.append(self.store.read("silver", f"_judged_{feed}").select(run, datasets.alias("datasets"), "row_count"))
        runs = taken.select(run).distinct()
        months, flows = self._kpi_parts(self._kpi_version()[0])
        months = kpis.merge_months(months, by=("transaction_month",))
        for rows, table in ((months, "kpi_transaction_by_month"), (flows, "kpi_account_outflow_inflow")):
            added.append(rows.select(F.col(kpis.SINCE).alias("run_at"), F.array(F.lit(table)).alias("datasets"), F.lit(1).alias("row_count")))
        totals = F.array(F.lit("kpi_total_transaction_value"), F.lit("kpi_total_transaction_count"))
        added.append(runs.agg(F.min("run_at").alias("run_at")).select("run_at", totals.alias("datasets"), F.lit(1).alias("row_count")))
        sums = reduce(DataFrame.unionByName, added).select("run_at", F.explode("datasets").alias("dataset"), "row_count")
        sums = sums.groupBy("run_at", "dataset").agg(F.sum("row_count").alias("rows_added"))
        every = runs.select("run_at", F.explode(F.array(*[F.lit(name) for _, name in DATASETS])).alias("dataset"))
        rows = every.join(sums, ["run_at", "dataset"], "left").withColumn("rows_added", F.coalesce("rows_added", F.lit(0)))
        so_far = Window.partitionBy("dataset").orderBy("run_at")  # a row for each run
        return rows.withColumn("row_count", F.sum("rows_added").over(so_far))

    def final_tables(self, feed: str) -> DataFrame:
        """Key, outcome and reason from the union of the final clean and quarantine tables."""
        spec = FEEDS[feed]
        clean = self.store.read("silver", f"silver_{feed}").select(
            spec.key, F.lit("clean").alias("outcome"), F.lit(None).cast("string").alias(REASON)
        )
        rejected = self.store.read("silver", f"silver_{feed}_quarantine").select(
            spec.key, F.lit("quarantined").alias("outcome"), REASON
        )
        return clean.unionByName(rejected)


def quarantine_recheck(runs: DailyRuns) -> DataFrame:
    """Rows quarantined only for a missing parent whose parent is clean after the final run."""
    customers = runs.store.read("silver", "silver_customers").select(F.col("customer_id").alias("_c"))
    branches = runs.store.read("silver", "silver_branches").select(F.col("branch_id").alias("_b"))
    accounts = runs.store.read("silver", "silver_accounts").select(F.col("account_id").alias("_a"))
    acc = runs.verdicts("accounts")
    others = ("is_valid_account_type", "is_valid_account_status", "is_valid_dates", "is_valid_status_date")
    acc_ok = ~F.col(VERDICT)
    for flag in others:
        acc_ok = acc_ok & F.col(flag)
    acc = (
        acc.where(acc_ok)
        .join(customers, F.col("customer_id") == F.col("_c"), "left_semi")
        .join(branches, F.col("branch_id") == F.col("_b"), "left_semi")
        .select(F.lit("accounts").alias("feed"), F.col("account_id").alias("record_id"), JUDGED_AT)
    )
    txn = runs.verdicts("transactions")
    t_others = ("is_valid_transaction_type", "is_valid_transaction_status", "is_valid_channel",
                "is_valid_amount", "is_valid_dates")
    t_ok = ~F.col(VERDICT)
    for flag in t_others:
        t_ok = t_ok & F.col(flag)
    txn = (
        txn.where(t_ok)
        .join(accounts, F.col("account_id") == F.col("_a"), "left_semi")
        .select(F.lit("transactions").alias("feed"), F.col("transaction_id").alias("record_id"), JUDGED_AT)
    )
    return acc.unionByName(txn)
