"""Reading a landing folder of CSV files as a stream, binding columns by header name.

Spark's CSV source binds fields to a schema by position, so a file whose
header lists the columns in another order, or adds one, would silently
shift values. Here every line is read positionally into an array of
strings (a stream over the folder, so each new file is read once), the
file's header from the landing-file manifest is attached by file name (a
stream-static join), the header line itself is dropped, and each wanted
column takes the value at the position its name has in that file's
header; a column the file lacks is NULL. Lineage comes from the file
source's ``_metadata`` column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeledger.functions.text import split_header
from lakeledger.operators.lookup import join_files

VALUES = "_values"
NAMES = "_names"


def positional_schema(width: int) -> StructType:
    return StructType([StructField(f"_c{i}", StringType()) for i in range(width)])


def header_width(manifest: DataFrame) -> int:
    """The number of fields in the longest header, so that no field is cut off."""
    return max(1, manifest.agg(F.max(F.size(split_header(F.col("header"))))).first()[0] or 1)


def read_csv_lines(spark: SparkSession, folder: str | list[str], width: int, stream: bool = True,
                   glob: str = "*.csv") -> DataFrame:
    """Every CSV line of the folder as ``_values`` (array of ``width`` strings) with file lineage."""
    reader = spark.readStream if stream else spark.read
    df = (
        reader.schema(positional_schema(width))
        .option("header", "false")
        .option("mode", "PERMISSIVE")
        .option("pathGlobFilter", glob)
        .csv(folder)
    )
    return df.select(
        F.array(*[F.col(f"_c{i}") for i in range(width)]).alias(VALUES),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_modification_time").alias("update_date"),
    )


def value_of(column: str) -> Column:
    """The value under ``column`` in this line's file header, NULL when the file lacks it."""
    pos = F.array_position(F.col(NAMES), F.lit(column)).cast("int")
    return F.when(pos > 0, F.element_at(F.col(VALUES), F.greatest(pos, F.lit(1))))


def bind_by_header(lines: DataFrame, manifest: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Named columns from positional lines, using each file's header from the manifest."""
    headers = manifest.select("file_name", split_header(F.col("header")).alias(NAMES))
    joined = join_files(lines, headers)
    width = F.size(F.col(NAMES))
    is_header = F.slice(F.col(VALUES), 1, width) == F.col(NAMES)
    return joined.where(~is_header).select(
        *[value_of(c).alias(c) for c in columns],
        "file_name", "file_path",
        F.current_timestamp().alias("ingestion_date"),
        "update_date",
    )

