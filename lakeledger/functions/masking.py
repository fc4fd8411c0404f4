"""Masking of personal data in published dimensions.

Formats: an email keeps its first two characters, then ``***@`` and
everything after its first ``@`` (``a@b.co`` -> ``a@***@b.co``); a phone
becomes six asterisks and its last four characters (``123`` ->
``******123``). NULL stays NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mask_email(c: Column) -> Column:
    at = F.instr(c, "@")
    domain = F.when(at > 0, F.substr(c, at + F.lit(1))).otherwise(F.lit(""))
    return F.concat(F.substring(c, 1, 2), F.lit("***@"), domain)


def mask_phone(c: Column) -> Column:
    return F.concat(F.lit("******"), F.substring(c, -4, 4))


def reveal_for(privileged: Column | bool, clear: Column, masked: Column) -> Column:
    """Clear values for a privileged reader, masked ones for everyone else."""
    flag = privileged if isinstance(privileged, Column) else F.lit(bool(privileged))
    return F.when(flag, clear).otherwise(masked)
