"""The banking model as one lazily composed Spark plan.

``BankModel`` reads the landed feeds (one row per landed CSV line, with the
landing file's name and modification time) and the landing-file manifest,
and exposes every layer as a DataFrame: the deduplicated, cleaned and
flagged staging rows of each feed, the clean and quarantine tables, the
dimensions, the fact and the KPIs. Nothing is computed until an action
runs, so a report that needs only the fact reads only the columns it uses.

Per feed the plan is: first row per cleaned key in file order (one
partially aggregated shuffle) -> cleaning (projection) -> reference checks
against the clean parents (left joins on unique keys) -> rule flags,
verdict and reason (projection). Clean and quarantine rows are two
filters of that same deterministic plan, so a key lands in exactly one of
them even when the plan is recomputed after an executor is lost.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from lakeledger.functions.parse import utc_instant
from lakeledger.functions.text import apply_style
from lakeledger.operators.dedup import first_of_mostly_single, last_per_key, split_repeated
from lakeledger.operators.lookup import flag_reference, join_files
from lakeledger.operators.quality import REASON, VERDICT, evaluate_rules
from lakeledger.plans import gold, kpis
from lakeledger.plans.specs import FEEDS, FeedSpec, rules_for
from lakeledger.session import as_utc

MANIFEST = "feed_files"
GROUPS = "group_members"
LANDED = ("file_name", "file_modified_at")
PARENT = "_parent_"
# The last transaction column the rules and the fact read; the fact's dedup
# order stops there, so fact reports never scan created_at or narration.
FACT_LAST_COLUMN = "transaction_timestamp"
# Clean-account columns that the account check brings to each transaction, so
# the fact and the account-level reports need no second join.
ACCOUNT_CARRY = ("customer_id", "branch_id", "account_type", "account_status", "opening_date", "closing_date")


def file_order(spec: FeedSpec, upto: str | None = None) -> list[Column]:
    """Landing order of raw rows: file time, file name, then the raw values (NULL first).

    With ``upto``, the raw values after that column are left out of the
    order. Rows tied on everything up to it are identical in those columns,
    so a consumer that reads no later column sees the same first row, and
    Spark does not have to scan the later columns.
    """
    raw = list(spec.raw_columns)
    if upto is not None:
        raw = raw[: raw.index(upto) + 1]
    return [F.col("file_modified_at"), F.col("file_name"), *[F.col(c) for c in raw]]


def clean_key(spec: FeedSpec) -> Column:
    return apply_style(spec.style(spec.key), F.col(spec.key))


def align_feed(df: DataFrame, spec: FeedSpec) -> DataFrame:
    """Feed columns in table order; a column no landed file carried yet reads NULL."""
    present = set(df.columns)
    cols = [
        F.col(c) if c in present else F.lit(None).cast(StringType()).alias(c)
        for c in spec.raw_columns
    ]
    return df.select(*cols, *LANDED)


def clean_columns(df: DataFrame, spec: FeedSpec) -> DataFrame:
    styled = {c: apply_style(spec.style(c), F.col(c)) for c in spec.raw_columns if spec.style(c) != "none"}
    return df.withColumns(styled)


class BankModel:
    """All layers of the bank's tables over one set of landed feeds.

    ``tables`` maps table names (``customer_feed``, ``branch_feed``,
    ``account_feed``, ``txn_feed``, ``feed_files``, ``group_members``) to
    DataFrames; ``from_folder`` reads them as ``<folder>/<name>.parquet``.
    ``clock`` is the job's "now" (UTC). ``finite_amounts`` makes the amount
    rule also reject NaN and infinite amounts. ``null_verdict="unknown"``
    keeps rule results that are NULL as unknown, so such rows reach neither
    the clean nor the quarantine table (plain three-valued logic); the
    default fails them. ``keep_customers="latest"`` makes the customer table
    hold each customer's last valid delivery instead of its first row.
    """

    def __init__(
        self,
        spark: SparkSession,
        tables: dict[str, DataFrame],
        clock: datetime | None = None,
        finite_amounts: bool = False,
        null_verdict: str = "fail",
        keep_customers: str = "first",
    ):
        if keep_customers not in ("first", "latest"):
            raise ValueError("keep_customers must be 'first' or 'latest'")
        self.spark = spark
        self.tables = tables
        self.clock = as_utc(clock)
        self.clock_date = self.clock.date()
        self.finite_amounts = finite_amounts
        self.null_verdict = null_verdict
        self.keep_customers = keep_customers
        self._staged: dict[tuple[str, str | None], DataFrame] = {}

    @classmethod
    def from_tables(cls, spark: SparkSession, landed: dict[str, DataFrame], manifest: DataFrame,
                    groups: DataFrame | None = None, **kwargs) -> "BankModel":
        """A model over landed feeds keyed by feed name (``customers`` ...)."""
        tables = {FEEDS[f].table: df for f, df in landed.items()}
        tables[MANIFEST] = manifest
        if groups is not None:
            tables[GROUPS] = groups
        return cls(spark, tables, **kwargs)

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, **kwargs) -> "BankModel":
        folder = folder.rstrip("/")
        names = [s.table for s in FEEDS.values()] + [MANIFEST, GROUPS]
        tables = {n: spark.read.parquet(f"{folder}/{n}.parquet") for n in names}
        return cls(spark, tables, **kwargs)

    def variant(self, **kwargs) -> "BankModel":
        args = {
            "clock": self.clock, "finite_amounts": self.finite_amounts,
            "null_verdict": self.null_verdict, "keep_customers": self.keep_customers, **kwargs,
        }
        return BankModel(self.spark, self.tables, **args)

    # ---- inputs -------------------------------------------------------------------
    def landed(self, feed: str) -> DataFrame:
        spec = FEEDS[feed]
        return align_feed(self.tables[spec.table], spec)

    @property
    def manifest(self) -> DataFrame:
        return self.tables[MANIFEST]

    @property
    def group_members(self) -> DataFrame:
        return self.tables[GROUPS]

    # ---- silver -------------------------------------------------------------------
    def survivors(self, feed: str, upto: str | None = None) -> DataFrame:
        """First landed row per cleaned key, cleaned; all NULL keys are one key."""
        spec = FEEDS[feed]
        first = first_of_mostly_single(self.landed(feed), clean_key(spec), file_order(spec, upto))
        return clean_columns(first, spec)

    def with_references(self, feed: str, rows: DataFrame, parents: dict[str, DataFrame] | None = None,
                        as_of: str | None = None) -> DataFrame:
        """Add the reference flags of a child feed against clean parents, by their times if ``as_of`` names those."""
        parents = parents or {}

        def parent(name: str) -> DataFrame:
            return parents[name] if name in parents else self.clean(name)

        if feed == "accounts":
            rows = flag_reference(rows, F.col("customer_id"), parent("customers"), "customer_id", "is_valid_customer", as_of=as_of)
            rows = flag_reference(rows, F.col("branch_id"), parent("branches"), "branch_id", "is_valid_branch", as_of=as_of)
        elif feed == "transactions":
            # Hashed per partition, accounts of any number fit, and the transactions are not sorted for the join.
            accounts = parent("accounts").hint("shuffle_hash")
            rows = flag_reference(
                rows, F.col("account_id"), accounts, "account_id", "is_valid_account",
                carry=ACCOUNT_CARRY, prefix=PARENT, as_of=as_of,
            )
        return rows

    def rules(self, feed: str):
        return rules_for(feed, self.clock_date, self.finite_amounts)

    def judge(self, feed: str, rows: DataFrame, parents: dict[str, DataFrame] | None = None,
              null_verdict: str | None = None, as_of: str | None = None) -> DataFrame:
        """Reference checks, rule flags, verdict and reason for cleaned rows."""
        verdict = null_verdict or self.null_verdict
        return evaluate_rules(self.with_references(feed, rows, parents, as_of), self.rules(feed), verdict)

    def staged(self, feed: str, upto: str | None = None) -> DataFrame:
        if (feed, upto) not in self._staged:
            self._staged[(feed, upto)] = self.judge(feed, self.survivors(feed, upto))
        return self._staged[(feed, upto)]

    def deliveries(self, feed: str, landed: DataFrame | None = None) -> DataFrame:
        """Every landed row, or those given, cleaned and judged on its own, with its landing order in ``_order``."""
        spec = FEEDS[feed]
        rows = (self.landed(feed) if landed is None else landed).withColumn("_order", F.struct(*file_order(spec)))
        return self.judge(feed, clean_columns(rows, spec))

    def landed_again(self, feed: str) -> tuple[DataFrame, DataFrame]:
        """Landed rows whose key was delivered once, and those whose key may have been delivered again."""
        return split_repeated(self.landed(feed), clean_key(FEEDS[feed]))

    def latest_customers(self) -> DataFrame:
        """Each customer's last valid delivery in landing order (an upsert of all deliveries)."""
        valid = self.deliveries("customers").where(F.col(VERDICT))
        return last_per_key(valid, F.col("customer_id"), [F.col("_order")]).drop("_order")

    def clean(self, feed: str) -> DataFrame:
        if feed == "customers" and self.keep_customers == "latest":
            return self.latest_customers().select(*FEEDS[feed].clean_columns)
        return self.clean_of(feed, self.staged(feed))

    @staticmethod
    def clean_of(feed: str, staged: DataFrame) -> DataFrame:
        """Rows of a staged feed that pass every rule, without flags or lineage."""
        return staged.where(F.col(VERDICT)).select(*FEEDS[feed].clean_columns)

    def with_lineage(self, rows: DataFrame) -> DataFrame:
        """Lineage columns: file name and path, load time and file modification time."""
        paths = self.manifest.select("file_name", "file_path")
        ntz = rows.schema["file_modified_at"].dataType
        return join_files(rows, paths, "left").withColumns(
            {
                "ingestion_date": F.current_timestamp(),
                "update_date": utc_instant(F.col("file_modified_at"), ntz),
            }
        )

    def quarantine(self, feed: str) -> DataFrame:
        return self.quarantine_of(feed, self.staged(feed))

    def quarantine_of(self, feed: str, staged: DataFrame) -> DataFrame:
        """Rejected rows of a staged feed with lineage, flags, reason and write time."""
        spec = FEEDS[feed]
        rejected = self.with_lineage(staged.where(~F.col(VERDICT)))
        return rejected.select(
            *spec.raw_columns, "file_name", "file_path", "ingestion_date", "update_date",
            *spec.flags, VERDICT, REASON, F.current_timestamp().alias("quarantine_timestamp"),
        )

    # ---- gold -----------------------------------------------------------------------
    def dim_customer(self, privileged: bool | Column = False) -> DataFrame:
        return gold.dim_customer(self.clean("customers"), privileged)

    def dim_branch(self) -> DataFrame:
        return gold.dim_branch(self.clean("branches"), self.clock_date)

    def dim_account(self) -> DataFrame:
        return gold.dim_account(self.clean("accounts"), self.clock_date)

    def clean_transactions_with_account(self) -> DataFrame:
        """Clean transactions with their account's keys, type, status and dates.

        The same rows as the clean transaction table; ``created_at`` and
        ``narration`` are not needed downstream and are not read.
        """
        return self.staged("transactions", upto=FACT_LAST_COLUMN).where(F.col(VERDICT))

    def fact(self) -> DataFrame:
        return gold.fact_transactions(self.clean_transactions_with_account(), PARENT)

    def fact_before_accounts(self) -> DataFrame:
        """Fact rows that pass every rule but the account check, without the account's own columns.

        Sums per account start here and keep only clean accounts afterwards
        (``of_clean_accounts``): an account with very many transactions then
        reaches that join as one row.
        """
        rules = [r for r in self.rules("transactions") if r.flag != "is_valid_account"]
        rows = evaluate_rules(self.survivors("transactions", upto=FACT_LAST_COLUMN), rules, self.null_verdict)
        own = ("customer_id", "branch_id", "account_type")
        rows = rows.where(F.col(VERDICT)).withColumns({f"{PARENT}{c}": F.lit(None).cast("string") for c in own})
        return gold.fact_transactions(rows, PARENT).drop(*own)

    def of_clean_accounts(self, per_account: DataFrame) -> DataFrame:
        """The rows whose ``account_id`` is a clean account."""
        return per_account.join(self.clean("accounts").select("account_id"), "account_id")

    # ---- KPIs -----------------------------------------------------------------------
    def kpi_total_transaction_value(self) -> DataFrame:
        return kpis.total_transaction_value(self.fact())

    def kpi_total_transaction_count(self) -> DataFrame:
        return kpis.total_transaction_count(self.fact())

    def kpi_account_outflow_inflow(self) -> DataFrame:
        return self.of_clean_accounts(kpis.account_outflow_inflow(self.fact_before_accounts()))

    def kpi_transaction_by_month(self) -> DataFrame:
        return kpis.transaction_by_month(self.fact())
