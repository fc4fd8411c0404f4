"""Strict, session-independent parsing of raw text.

Unparseable text becomes NULL whatever ``spark.sql.ansi.enabled`` says, and
timestamps are UTC instants whatever the session time zone is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def strict_date(c: Column) -> Column:
    """``yyyy-MM-dd`` only: padded text, one-digit parts and impossible dates give NULL."""
    return F.try_to_date(c, "yyyy-MM-dd")


def to_double(c: Column) -> Column:
    """Text as a double; exponents, ``NaN`` and ``Infinity`` parse, ``1,000.00`` does not."""
    return c.try_cast("double")


def utc_timestamp(c: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` read as UTC, or ISO-8601 with an offset (``T`` and ``+05:30``), perhaps with fractions of a second."""
    plain = F.try_to_timestamp(F.concat(c, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    iso = F.try_to_timestamp(c, F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    return F.coalesce(plain, iso)


def utc_instant(c: Column, data_type=None) -> Column:
    """A wall-clock UTC timestamp without zone as an instant (``timestamp``)."""
    if isinstance(data_type, TimestampNTZType):
        # Counted from its parts: a cast would take the session zone, where an hour may repeat or be missing.
        seconds = F.unix_date(c.cast("date")).cast("long") * 86_400 + F.hour(c) * 3_600 + F.minute(c) * 60
        return F.timestamp_micros(seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long"))
    return c.cast("timestamp")


def utc_wallclock(c: Column, data_type=None) -> Column:
    """The UTC wall clock of a timestamp as ``timestamp_ntz``, for calendar parts in UTC."""
    if isinstance(data_type, TimestampNTZType):
        return c
    micros = F.unix_micros(c.cast("timestamp"))
    seconds = (F.pmod(micros, F.lit(86_400_000_000)).cast("decimal(18,0)") / 1_000_000).cast("decimal(18,6)")
    days = F.floor(micros / 86_400_000_000).cast("int")
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(days=days, secs=seconds)


def utc_hour(ts: Column) -> Column:
    """Hour of day 0-23 of an instant in UTC, independent of the session time zone."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")
