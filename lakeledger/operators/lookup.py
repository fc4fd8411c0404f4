"""Reference checks and enrichment against a parent table.

Both are left equi-joins that keep every child row exactly once, provided
the parent key is unique (clean tables are, by construction). No broadcast
is forced: with adaptive execution Spark broadcasts the parent only when
its measured size is under ``spark.sql.autoBroadcastJoinThreshold`` and
otherwise shuffles both sides, splitting skewed child keys.

Tables with one row for each landing file are the exception (``join_files``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag_reference(
    child: DataFrame,
    fk: Column,
    parent: DataFrame,
    pk: str,
    flag: str,
    carry: Sequence[str] = (),
    prefix: str = "_parent_",
    as_of: str | None = None,
) -> DataFrame:
    """Add ``flag``: TRUE when ``fk`` equals a parent key; a NULL ``fk`` gives FALSE.

    ``carry`` names parent columns to bring along (as ``prefix + name``), so
    a later enrichment needs no second join. With ``as_of``, a time column
    that both sides hold, only parents no later than the child count.
    """
    key, since = f"{prefix}{pk}", f"{prefix}since"
    times = [F.col(as_of).alias(since)] if as_of else []
    right = parent.select(F.col(pk).alias(key), *[F.col(c).alias(f"{prefix}{c}") for c in carry], *times)
    match = (fk == F.col(key)) & (F.col(since) <= F.col(as_of)) if as_of else fk == F.col(key)
    joined = child.join(right, match, "left")
    return joined.withColumn(flag, F.col(key).isNotNull()).drop(key, since)


def join_files(lines: DataFrame, files: DataFrame, how: str = "inner") -> DataFrame:
    """Join landed lines with a table of landing files by ``file_name``.

    A file holds many lines, so the files always go to every task, however many there
    are: otherwise every line would be shuffled, and a large file would land in one task.
    """
    return lines.join(F.broadcast(files), "file_name", how)


def enrich(facts: DataFrame, dim: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Add dimension columns by key; unmatched facts get NULLs."""
    return facts.join(dim.select(key, *columns), key, "left")
