"""Versioned Parquet folders with a commit log, for jobs that update a table.

A job writes version N of each of its tables to ``<root>/<table>/v=N`` and
then appends N to ``<root>/_commits``.  Readers use the greatest committed
version, so a run that stops before its commit leaves the previous version in
force, and rerunning it rewrites version N from the same inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _commits(root: str) -> str:
    return f"{root.rstrip('/')}/_commits"


def latest_version(spark: SparkSession, root: str) -> int | None:
    try:
        row = spark.read.parquet(_commits(root)).agg(F.max("version")).first()
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc):
            return None
        raise
    return None if row[0] is None else int(row[0])


def version_path(root: str, table: str, version: int) -> str:
    return f"{root.rstrip('/')}/{table}/v={version:08d}"


def write_version(df: DataFrame, root: str, table: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(root, table, version))


def commit(spark: SparkSession, root: str, version: int) -> None:
    spark.createDataFrame([(int(version),)], "version int").write.mode("append").parquet(_commits(root))


def read_version(spark: SparkSession, root: str, table: str, version: int) -> DataFrame:
    return spark.read.parquet(version_path(root, table, version))
