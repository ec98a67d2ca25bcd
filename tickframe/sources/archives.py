"""Monthly candle archives: one compressed CSV file for each pair, interval and month.

The files have no header.  Their columns are the twelve slots of a kline
response, with times in epoch microseconds; pair, interval and month stand in
the path alone.  So a reader that asks for some of them opens no other file.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.plans.candles import CANDLE_COLUMNS
from tickframe.session import ensure_utc

SLOTS = ["open_time", "open", "high", "low", "close", "volume", "close_time", "quote_asset_volume", "number_of_trades",
         "taker_buy_base_asset_volume", "taker_buy_quote_asset_volume", "ignored"]
TIMES = ("open_time", "close_time")
# An empty folder name would come back as null, so pairs have this before them.
MARK = "_"


def write_archives(clean: DataFrame, folder: str) -> None:
    """Add clean candles to an archive folder; months that have a file already get one more."""
    month = F.trunc("open_time", "month").alias("archive_month")
    cells = [F.unix_micros(c).alias(c) if c in TIMES else F.lit("0").alias(c) if c == "ignored" else F.col(c).cast("string")
             for c in SLOTS]
    rows = clean.select(*cells, F.concat(F.lit(MARK), "symbol").alias("pair"), "interval", month)
    parts = ["pair", "interval", "archive_month"]
    # Neighbouring files come from one task, so a finished write moves most pairs as whole folders.
    rows.repartitionByRange(*parts).sortWithinPartitions(*parts, "open_time").write.mode("append").partitionBy(*parts).option(
        "compression", "gzip").csv(folder)


def read_archives(spark: SparkSession, folder: str, symbols: Sequence[str] | None = None, intervals: Sequence[str] | None = None,
                  first_month: dt.date | None = None, last_month: dt.date | None = None) -> DataFrame:
    """The candles of an archive folder, with ``archive_month``, the first day of their file's month.

    Each argument narrows the files that are opened; a month is any of its days.
    """
    ensure_utc(spark)
    schema = ", ".join(f"`{c}` {'long' if c in TIMES else 'string'}" for c in SLOTS)
    try:
        rows = spark.read.schema(f"{schema}, pair string, interval string, archive_month date").csv(folder)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc):
            raise FileNotFoundError(folder) from exc
        raise
    if symbols is not None:
        rows = rows.where(F.col("pair").isin([MARK + s for s in symbols]))
    if intervals is not None:
        rows = rows.where(F.col("interval").isin(list(intervals)))
    if first_month is not None:
        rows = rows.where(F.col("archive_month") >= F.lit(first_month.replace(day=1)))
    if last_month is not None:
        rows = rows.where(F.col("archive_month") <= F.lit(last_month))
    cells = {c: F.timestamp_micros(c) if c in TIMES else F.col(c).cast("double") for c in SLOTS[:-1]}
    cells |= {"symbol": F.substring("pair", len(MARK) + 1, 1 << 30), "interval": F.col("interval")}
    return rows.select(*[cells[c].alias(c) for c in CANDLE_COLUMNS], "archive_month")
