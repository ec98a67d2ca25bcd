"""Candle streams over raw kline lines.

``stream_clean_candles``
    each micro-batch parses lines, keeps closed and complete ones, reduces
    them to the greatest line id per bar key, and appends those winners to a
    changelog.  The clean table is the greatest line id per key across the
    changelog, after the candle rules: a later invalid version removes a bar,
    and a line older than the stored version never replaces it.
``latest close``
    after each batch, the series it touched get their latest clean bar
    recomputed from the clean table and upserted into a keyed table.
``late lines``
    a keyed streaming aggregation per series of line counts and delays.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.parsing import clean_symbol, parse_utc_timestamp, strip_text
from tickframe.operators.dedupe import keep_last
from tickframe.plans import candles as C
from tickframe.session import new_work_path
from tickframe.streaming.common import (
    BATCH,
    NO_CUTOFF,
    append_batch,
    foreach_batch_to,
    raw_file_schema,
    read_changelog,
    read_stream,
    run_to_end,
    table_glob,
)

_TS, _D, _S, _L = T.TimestampType(), T.DoubleType(), T.StringType(), T.LongType()
BAR_SCHEMA = T.StructType(
    [T.StructField(c, _TS if c in ("open_time", "close_time") else _S if c in ("symbol", "interval") else _D)
     for c in C.CANDLE_COLUMNS]
    + [T.StructField("line_id", _L), T.StructField("fetched_at", _TS)]
)
LATEST_SCHEMA = T.StructType(
    [
        T.StructField("symbol", _S),
        T.StructField("interval", _S),
        T.StructField("last_open_time", _TS),
        T.StructField("last_close", _D),
        T.StructField("updated_line_id", _L),
    ]
)


def clean_table(spark: SparkSession, bars_path: str, series: DataFrame | None = None,
                columns: Sequence[str] | None = None) -> DataFrame:
    """Clean candles (with line_id) from the bar changelog: latest line per key, valid only.

    With ``series`` only those series are taken, and with ``columns`` only those
    beside the keys and the line id, before anything is shuffled.
    """
    log = read_changelog(spark, bars_path, BAR_SCHEMA)
    if series is not None:
        log = log.join(series, C.SERIES_KEYS, "left_semi")
    log = log.select(*C.BAR_KEYS, "line_id", *columns, C.valid_candle().alias("_valid")) if columns else log
    bars = keep_last(log.drop(BATCH), C.BAR_KEYS, "line_id")
    return bars.filter("_valid").drop("_valid") if columns else bars.filter(C.valid_candle())


def latest_close_table(spark: SparkSession, latest_path: str) -> DataFrame:
    """Latest clean bar per series: the most recent batch's row for each series."""
    log = read_changelog(spark, latest_path, LATEST_SCHEMA)
    return keep_last(log, C.SERIES_KEYS, [BATCH]).filter(F.col("last_open_time").isNotNull()).drop(BATCH)


def last_versions(batch: DataFrame, as_of=NO_CUTOFF) -> DataFrame:
    """The last closed and complete line of each bar in a batch of raw lines."""
    lines = C.parse_kline_lines(batch).select(*BAR_SCHEMA.fieldNames())
    return keep_last(lines, C.BAR_KEYS, "line_id", where=C.closed_filter(as_of) & C.complete_filter())


def merge_lines(batch: DataFrame, batch_id: int, bars_path: str, latest_path: str | None = None, as_of=NO_CUTOFF) -> None:
    """Merge one micro-batch of raw lines into the bar changelog (and latest closes)."""
    spark = batch.sparkSession
    append_batch(last_versions(batch, as_of), bars_path, batch_id)
    if latest_path is None:
        return
    written = read_changelog(spark, bars_path, BAR_SCHEMA).filter(F.col(BATCH) == batch_id)
    touched = written.select(*C.SERIES_KEYS).distinct()
    clean = clean_table(spark, bars_path, touched, ["close"])
    last = clean.groupBy(*C.SERIES_KEYS).agg(
        F.max_by(F.struct("open_time", "close", "line_id"), "open_time").alias("_l")
    )
    upd = touched.join(last, C.SERIES_KEYS, "left").select(
        *C.SERIES_KEYS,
        F.col("_l.open_time").alias("last_open_time"),
        F.col("_l.close").alias("last_close"),
        F.col("_l.line_id").alias("updated_line_id"),
    )
    append_batch(upd, latest_path, batch_id)


def start_clean_candles(spark: SparkSession, source: DataFrame, work: str, as_of=NO_CUTOFF, with_latest: bool = True):
    """Run the cleaning stream from ``source`` (raw lines) into tables under ``work``."""
    bars, latest = f"{work}/bars", f"{work}/latest_close"
    handler = foreach_batch_to(
        lambda b, i: merge_lines(b, i, bars, latest if with_latest else None, as_of)
    )
    run_to_end(source.writeStream.foreachBatch(handler), f"{work}/_checkpoint")
    return bars, latest


def stream_clean_candles(spark: SparkSession, data_dir: str, as_of=NO_CUTOFF) -> DataFrame:
    """Stream raw lines into the clean candle table; returns the table after all input."""
    work = new_work_path(spark, "stream-clean-candles")
    src = read_stream(spark, table_glob(data_dir, "kline_rows"), raw_file_schema(spark, data_dir, "kline_rows"))
    bars, _ = start_clean_candles(spark, src, work, as_of, with_latest=False)
    return clean_table(spark, bars).select(*C.CANDLE_COLUMNS)


def stream_latest_close(spark: SparkSession, data_dir: str, as_of=NO_CUTOFF) -> DataFrame:
    """Latest clean close per series, maintained as lines stream in."""
    work = new_work_path(spark, "stream-latest-close")
    src = read_stream(spark, table_glob(data_dir, "kline_rows"), raw_file_schema(spark, data_dir, "kline_rows"))
    _, latest = start_clean_candles(spark, src, work, as_of, with_latest=True)
    return latest_close_table(spark, latest)


def late_line_counts(lines: DataFrame, late_after: int = 86400) -> DataFrame:
    """Per series: lines with parseable symbol, interval and close time, late lines
    (saved more than ``late_after`` seconds after close) and the worst delay."""
    typed = lines.select(
        clean_symbol("symbol").alias("symbol"),
        strip_text("interval").alias("interval"),
        parse_utc_timestamp("close_time").alias("close_time"),
        F.col("fetched_at").cast("timestamp").alias("fetched_at"),
    ).filter(F.col("symbol").isNotNull() & F.col("interval").isNotNull() & F.col("close_time").isNotNull())
    delay_us = F.unix_micros("fetched_at") - F.unix_micros("close_time")
    return typed.groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(delay_us > F.lit(int(late_after) * 1_000_000)).cast("long").alias("late_lines"),
        F.max((delay_us / F.lit(1_000_000)).cast("long")).alias("max_delay_seconds"),
    )


def stream_late_lines(spark: SparkSession, data_dir: str, late_after: int = 86400) -> DataFrame:
    """Keyed streaming counts of late lines per series; returns the final counts."""
    work = new_work_path(spark, "stream-late-lines")
    src = read_stream(spark, table_glob(data_dir, "kline_rows"), raw_file_schema(spark, data_dir, "kline_rows"))
    agg = late_line_counts(src, late_after)
    out = f"{work}/counts"
    writer = agg.writeStream.outputMode("update").foreachBatch(foreach_batch_to(lambda b, i: append_batch(b, out, i)))
    run_to_end(writer, f"{work}/_checkpoint")
    schema = T.StructType(
        [T.StructField("symbol", _S), T.StructField("interval", _S), T.StructField("lines", _L),
         T.StructField("late_lines", _L), T.StructField("max_delay_seconds", _L)]
    )
    return keep_last(read_changelog(spark, out, schema), C.SERIES_KEYS, [BATCH]).drop(BATCH)
