"""The banking model over stored results: every feed is judged once, and all tables and reports read what was found."""

from __future__ import annotations

import zlib
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from lakeledger.plans import kpis
from lakeledger.plans.gold import FACT_COLUMNS
from lakeledger.plans.model import GROUPS, MANIFEST, BankModel
from lakeledger.plans.specs import FEED_ORDER, FEEDS
from lakeledger.sources.tables import TableStore, data_state


def definitions_state() -> int:
    """A number that changes with the code that says what the datasets hold."""
    state = 0
    for part in ("functions", "operators", "plans"):
        for file in sorted(files(f"lakeledger.{part}").iterdir(), key=lambda f: f.name):
            if file.name.endswith(".py"):
                state = zlib.crc32(file.read_bytes(), state)
    return state


def inputs_state(spark: SparkSession, folder: str) -> int:
    """A number that changes with the landed files or with the definitions."""
    tables = [*[s.table for s in FEEDS.values()], MANIFEST, GROUPS]
    return data_state(spark, [f"{folder.rstrip('/')}/{t}.parquet" for t in tables]) ^ definitions_state()


class StoredModel(BankModel):
    """A ``BankModel`` whose judged rows are written to ``store`` when first asked for.

    Accounts are judged against the stored customers and branches, and
    transactions against the stored accounts. Clean and quarantined rows, dimensions, the fact and
    all reports on them start from the stored rows, for as long as the landed files stay the same.
    """

    store: TableStore
    state: int

    @classmethod
    def over(cls, spark: SparkSession, folder: str, store: TableStore) -> StoredModel:
        model = cls.from_folder(spark, folder)
        model.store, model.state = store, inputs_state(spark, folder)
        return model

    def staged(self, feed: str, upto: str | None = None) -> DataFrame:
        if (feed, None) not in self._staged:
            parents = {p: self.clean(p) for p in FEEDS[feed].parents}
            judged = self.judge(feed, self.survivors(feed), parents)
            self._staged[(feed, None)] = self.store.publish(judged, "silver", f"judged_{feed}", self.state)
        return self._staged[(feed, None)]

    def fact_before_accounts(self) -> DataFrame:
        """The stored rows have passed the account check already."""
        return self.fact().select(*[c for c in FACT_COLUMNS if c not in ("customer_id", "branch_id", "account_type")])

    def of_clean_accounts(self, per_account: DataFrame) -> DataFrame:
        return per_account

    def published(self, layer: str, name: str, rows: DataFrame, partition_by: tuple[str, ...] = ()) -> DataFrame:
        """``rows`` as a stored dataset."""
        return self.store.publish(rows, layer, name, self.state, partition_by)

    def publish_all(self) -> None:
        """Bring every silver, gold and KPI dataset up to date; after a stop, go on with those that are missing."""
        for feed in FEED_ORDER:
            self.published("silver", f"silver_{feed}", self.clean(feed))
            self.published("silver", f"silver_{feed}_quarantine", self.quarantine(feed))
        self.published("gold", "gold_dim_customer", self.dim_customer())
        self.published("gold", "gold_dim_branch", self.dim_branch())
        self.published("gold", "gold_dim_account", self.dim_account())
        fact = self.published("gold", "gold_fact_transactions", self.fact(), partition_by=("transaction_date",))
        self.published("gold", "kpi_total_transaction_value", kpis.total_transaction_value(fact))
        self.published("gold", "kpi_total_transaction_count", kpis.total_transaction_count(fact))
        self.published("gold", "kpi_account_outflow_inflow", kpis.account_outflow_inflow(fact))
        self.published("gold", "kpi_transaction_by_month", kpis.transaction_by_month(fact))
