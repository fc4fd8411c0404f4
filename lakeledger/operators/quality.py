"""Rule-based validation with quarantine.

A rule is data: a flag name, a boolean ``Column`` and the message reported
when it is the first rule a row fails. ``evaluate_rules`` adds one flag per
rule, ``is_valid_record`` and ``quarantine_reason`` in a single projection,
so Catalyst keeps the whole check inside one whole-stage-codegen span.

Three-valued logic: a rule whose check is NULL (for instance a membership
test on a NULL value) fails by default, so no row can be neither clean nor
quarantined. ``null_verdict="unknown"`` keeps NULL results instead, which
is what a plain three-valued ``AND`` would do.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "quarantine_reason"
VERDICT = "is_valid_record"


@dataclass(frozen=True)
class Rule:
    flag: str
    check: Column
    message: str


def evaluate_rules(df: DataFrame, rules: Sequence[Rule], null_verdict: str = "fail") -> DataFrame:
    """Add the rule flags, the verdict and the first failing rule's message."""
    if null_verdict not in ("fail", "unknown"):
        raise ValueError("null_verdict must be 'fail' or 'unknown'")
    if null_verdict == "fail":
        flags = {r.flag: F.coalesce(r.check, F.lit(False)) for r in rules}
    else:
        flags = {r.flag: r.check for r in rules}
    flagged = df.withColumns(flags)
    verdict = reduce(lambda a, b: a & b, [F.col(r.flag) for r in rules])
    reason = None
    for r in rules:
        cond = ~F.col(r.flag)
        reason = F.when(cond, F.lit(r.message)) if reason is None else reason.when(cond, F.lit(r.message))
    return flagged.withColumns({VERDICT: verdict, REASON: reason.otherwise(F.lit(None).cast("string"))})


def split_verdict(flagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows whose verdict is TRUE, and rows whose verdict is FALSE."""
    return flagged.where(F.col(VERDICT)), flagged.where(~F.col(VERDICT))


def count_failures(flagged: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """One row: for each rule, the rows where it is FALSE or NULL, and all rows."""
    aggs = [F.count_if(~F.coalesce(F.col(r.flag), F.lit(False))).alias(r.flag) for r in rules]
    return flagged.agg(F.count(F.lit(1)).alias("_checked"), *aggs)
