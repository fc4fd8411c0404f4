"""The outcome of all daily runs, computed as one batch plan.

Replaying history run by run costs one streaming trigger per run. Because
runs take files in modification order and a verdict is never revisited,
the same outcomes follow from a single plan: each key's first row (in file
order) is judged by the run that took its file, and a reference passes when
the parent key is clean and was judged by the same run or an earlier one
(an as-of condition on the join). This is how a backfill of verdicts over
years of landed files is computed, and it checks the streaming runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeledger.functions.parse import utc_instant
from lakeledger.operators.quality import REASON, VERDICT, evaluate_rules
from lakeledger.plans.model import BankModel
from lakeledger.plans.specs import FEED_ORDER, FEEDS
from lakeledger.streaming.daily_runs import JUDGED_AT, run_slot


class Replay:
    def __init__(self, model: BankModel):
        self.model = model
        self._verdicts: dict[str, DataFrame] = {}

    def _survivors(self, feed: str) -> DataFrame:
        s = self.model.survivors(feed)
        run = run_slot(utc_instant(F.col("file_modified_at"), s.schema["file_modified_at"].dataType), self.model.clock)
        return s.withColumn(JUDGED_AT, run).where(F.col(JUDGED_AT).isNotNull())

    def _clean_by_run(self, feed: str) -> DataFrame:
        key = FEEDS[feed].key
        v = self.verdicts(feed).where(F.col(VERDICT))
        return v.select(F.col(key).alias("_pk"), F.col(JUDGED_AT).alias("_pk_run"))

    def _reference(self, rows: DataFrame, fk: str, parent: str, flag: str) -> DataFrame:
        p = self._clean_by_run(parent)
        cond = (F.col(fk) == F.col("_pk")) & (F.col("_pk_run") <= F.col(JUDGED_AT))
        joined = rows.join(p, cond, "left")
        return joined.withColumn(flag, F.col("_pk").isNotNull()).drop("_pk", "_pk_run")

    def verdicts(self, feed: str) -> DataFrame:
        if feed not in self._verdicts:
            rows = self._survivors(feed)
            if feed == "accounts":
                rows = self._reference(rows, "customer_id", "customers", "is_valid_customer")
                rows = self._reference(rows, "branch_id", "branches", "is_valid_branch")
            elif feed == "transactions":
                rows = self._reference(rows, "account_id", "accounts", "is_valid_account")
            self._verdicts[feed] = evaluate_rules(rows, self.model.rules(feed))
        return self._verdicts[feed]

    def outcomes(self, feed: str) -> DataFrame:
        key = FEEDS[feed].key
        outcome = F.when(F.col(VERDICT), F.lit("clean")).otherwise(F.lit("quarantined"))
        return self.verdicts(feed).select(key, outcome.alias("outcome"), REASON, JUDGED_AT)


__all__ = ["Replay", "FEED_ORDER"]
