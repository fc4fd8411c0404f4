"""DataFrame -> DataFrame building blocks shared by every feed."""

from lakeledger.operators.aggregates import bucket_sums, summarize
from lakeledger.operators.dedup import first_per_key, last_per_key
from lakeledger.operators.lookup import enrich, flag_reference
from lakeledger.operators.quality import Rule, evaluate_rules, split_verdict

__all__ = [
    "Rule",
    "bucket_sums",
    "enrich",
    "evaluate_rules",
    "first_per_key",
    "flag_reference",
    "last_per_key",
    "split_verdict",
    "summarize",
]
