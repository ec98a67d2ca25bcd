"""Sinks: CSV, Parquet and JSON-lines writers, and a typed CSV reader.

CSV is written so that a read-back returns every value unchanged: cells keep
leading and trailing white space, quotes are escaped by doubling, an empty
string stays distinct from null, and timestamps keep microseconds and offset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.sources.tables import require_columns

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "dateFormat": "yyyy-MM-dd",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write with a header, replacing earlier output; parent folders are created."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


# An unquoted empty cell is null and a quoted one ("") the empty string.  The
# reader marks unquoted empty cells with this token, which never occurs in
# feed text, so the two stay apart after the read.
_READ_NULL_TOKEN = "\u0000"


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header; every column is text, named by the header."""
    try:
        return spark.read.options(
            **CSV_OPTIONS, multiLine="true", inferSchema="false", nullValue=_READ_NULL_TOKEN
        ).csv(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(path) from exc
        raise


def read_csv_typed(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV by header name and cast each declared column to its type."""
    df = read_csv_text(spark, path)
    require_columns(df, [f.name for f in schema.fields], path)
    cols = []
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.TimestampType):
            c = F.to_timestamp(c, CSV_OPTIONS["timestampFormat"])
        elif not isinstance(f.dataType, T.StringType):
            c = c.cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write Parquet, replacing earlier output."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Save one document per line from a string column, replacing earlier output."""
    df.select(F.col(column).alias("value")).write.mode("overwrite").text(path)
