"""Drop repeated raw candle lines from a stream within an event-time horizon.

Two lines repeat when their thirteen text columns match (nulls equal).  Each
micro-batch is reduced to its distinct lines, and those that an earlier batch
stored within the horizon are left out.  A stored batch is replaced when it is
replayed after a restart, so nothing is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.session import new_work_path
from tickframe.sources.tables import KLINE_TEXT_COLUMNS
from tickframe.streaming.common import (
    BATCH,
    append_batch,
    foreach_batch_to,
    raw_file_schema,
    read_changelog,
    read_stream,
    run_to_end,
    table_glob,
)

OUTPUT_COLUMNS = ["line_id", "symbol", "interval", "open_time", "close", "volume"]
STORED = T.StructType(
    [T.StructField(c, T.StringType()) for c in KLINE_TEXT_COLUMNS]
    + [T.StructField("line_id", T.LongType()), T.StructField("fetched_at", T.TimestampType())]
)


def store_new_lines(batch: DataFrame, batch_id: int, path: str, horizon: str = "1 day") -> None:
    """Store the lines of a batch whose text no earlier batch stored within ``horizon``."""
    lines = batch.groupBy(*KLINE_TEXT_COLUMNS).agg(
        F.min("line_id").alias("line_id"), F.max("fetched_at").cast("timestamp").alias("fetched_at")
    )
    oldest = batch.agg(F.min("fetched_at").cast("timestamp")).first()[0]
    if oldest is None:
        return
    since = F.lit(oldest) - F.expr(f"interval {horizon}")
    seen = read_changelog(batch.sparkSession, path, STORED)
    seen = seen.filter((F.col(BATCH) < batch_id) & (F.col("fetched_at") >= since)).alias("seen")
    same = F.abs(F.unix_micros("new.fetched_at") - F.unix_micros("seen.fetched_at")) <= F.unix_micros(
        F.timestamp_seconds(F.lit(0)) + F.expr(f"interval {horizon}"))
    for c in KLINE_TEXT_COLUMNS:
        same &= F.col(f"new.{c}").eqNullSafe(F.col(f"seen.{c}"))
    append_batch(lines.alias("new").join(seen, same, "left_anti"), path, batch_id)


def stream_dedupe_lines(spark: SparkSession, data_dir: str, horizon: str = "1 day") -> DataFrame:
    """Deduplicated line stream over the whole table; returns the stored lines."""
    work = new_work_path(spark, "stream-dedupe")
    sink = f"{work}/lines"
    src = read_stream(spark, table_glob(data_dir, "kline_rows"), raw_file_schema(spark, data_dir, "kline_rows"))
    store = foreach_batch_to(lambda batch, batch_id: store_new_lines(batch, batch_id, sink, horizon))
    run_to_end(src.writeStream.foreachBatch(store), f"{work}/_checkpoint")
    return read_changelog(spark, sink, STORED).select(*OUTPUT_COLUMNS)
