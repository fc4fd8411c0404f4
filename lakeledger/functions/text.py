"""Text cleaning styles.

Every style trims spaces first (tabs and other characters are kept, as
Spark's ``trim`` does). ``title`` upper-cases the first letter of each
space-separated word and lower-cases the rest, so ``" o'NEIL "`` becomes
``O'neil`` and ``semi-URBAN`` becomes ``Semi-urban``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeledger.functions.parse import strict_date, to_double, utc_timestamp

STYLES: dict[str, Callable[[Column], Column]] = {
    "none": lambda c: c,
    "trim": F.trim,
    "title": lambda c: F.initcap(F.trim(c)),
    "lower": lambda c: F.lower(F.trim(c)),
    "upper": lambda c: F.upper(F.trim(c)),
    "date": strict_date,
    "double": to_double,
    "timestamp": utc_timestamp,
}


def apply_style(style: str, column: str | Column) -> Column:
    """Apply a named cleaning style to a column."""
    c = F.col(column) if isinstance(column, str) else column
    return STYLES[style](c)


def split_header(header: str | Column) -> Column:
    """A CSV header line as an array of column names, compared exactly."""
    c = F.col(header) if isinstance(header, str) else header
    return F.split(c, ",", -1)
