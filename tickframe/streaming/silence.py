"""Report candle series whose bars have stopped coming, once each, while lines stream in.

The first stream cleans lines as ``stream_clean_candles`` does and notes, for
every series a batch touches, its last clean bar and the time the feed has
reached: the greatest close time of any clean bar.  The second keeps the last
bar of each series as state with a timer.  The timer is due when the feed has
moved on by more than the patience, and a new bar sets it anew.  Time is that
of the bars, so neither batches nor late files change what is silent in the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickframe.operators.dedupe import keep_last
from tickframe.operators.intervals import interval_seconds
from tickframe.plans.candles import SERIES_KEYS
from tickframe.session import new_work_path, shared_dir
from tickframe.streaming.candles import BAR_SCHEMA, clean_table, merge_lines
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

WATCHED = ["1s", "1m", "1h", "4h", "1d"]
HEARD = T.StructType([T.StructField(c, T.StringType()) for c in SERIES_KEYS] + [
    T.StructField(c, T.TimestampType()) for c in ("last_open_time", "last_close_time", "latest", "now", "clock")])
# Rows as old as the watermark count as late, so it stays this far behind the clock, and timers are due as much earlier.
DELAY_MS = 60_000
# Times in microseconds, which stay comparable in a state.
REPORT = "symbol string, interval string, opened long, closed long, silent boolean, event long"
STATE = "batch long, opened long, closed long, silent boolean, event long"
STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def longest_wait(patience: float) -> Column:
    """Seconds without a bar after which a series is silent."""
    return interval_seconds("interval") * F.lit(float(patience))


def note_last_bars(batch: DataFrame, batch_id: int, work: str) -> None:
    """Merge a batch of lines into the bars, and note the last bar of each series it touches."""
    spark, bars, heard = batch.sparkSession, f"{work}/bars", f"{work}/heard"
    merge_lines(batch, batch_id, bars)
    written = read_changelog(spark, bars, BAR_SCHEMA).where(F.col(BATCH) == batch_id)
    touched = written.select(*SERIES_KEYS).distinct()
    last = clean_table(spark, bars, touched, ["close_time"]).groupBy(*SERIES_KEYS).agg(
        F.max_by(F.struct("open_time", "close_time"), "open_time").alias("last"), F.max("close_time").alias("latest"))
    shared_dir(spark)
    # One row a series, read twice below; stored, the bars are read once.
    found = touched.join(last, SERIES_KEYS, "left").select(
        *SERIES_KEYS, F.col("last.open_time").alias("last_open_time"), F.col("last.close_time").alias("last_close_time"), "latest",
    ).checkpoint()
    earlier = read_changelog(spark, heard, HEARD).where(F.col(BATCH) < batch_id)
    others = keep_last(earlier, SERIES_KEYS, BATCH).join(touched, SERIES_KEYS, "left_anti")
    now = F.lit(found.select("latest").unionByName(others.select("latest")).agg(F.max("latest")).first()[0]).cast("timestamp")
    before = F.lit(earlier.agg(F.max("clock")).first()[0]).cast("timestamp")
    # The latest bar can turn out to be invalid; the stream's clock never goes back for that.
    append_batch(found.withColumns({"now": now, "clock": F.greatest(now, before)}), heard, batch_id)


def report(key: Any, opened: int | None, closed: int | None, silent: bool, event: int) -> Row:
    return Row(symbol=key[0], interval=key[1], opened=opened, closed=closed, silent=silent, event=event)


class SilenceWatch(StatefulProcessor):
    """One series' last bar, and a timer for the moment its silence is too long."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("last_bar", STATE)

    def handleInputRows(self, key: Any, rows: Iterator[Row], timerValues: Any) -> Iterator[Row]:
        new = max(rows, key=lambda r: r[BATCH])
        batch, opened, closed, silent, event = self.state.get() if self.state.exists() else (-1, None, None, False, 0)
        if new[BATCH] <= batch:
            return
        if (new.opened, new.closed) != (opened, closed):
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            if new.due is not None:
                self.handle.registerTimer(new.due)
            if silent:
                event += 1
                yield report(key, new.opened, new.closed, False, event)
            silent = False
        self.state.update((new[BATCH], new.opened, new.closed, silent, event))

    def handleExpiredTimer(self, key: Any, timerValues: Any, expiredTimerInfo: Any) -> Iterator[Row]:
        batch, opened, closed, _, event = self.state.get()
        self.state.update((batch, opened, closed, True, event + 1))
        yield report(key, opened, closed, True, event + 1)

    def close(self) -> None:
        pass


def watch_silence(spark: SparkSession, lines: DataFrame, work: str, patience: float = 3) -> DataFrame:
    """Take up all lines that have arrived and return the series silent now.

    Run it again with the same ``work`` folder to go on.  ``{work}/reports``
    holds one row for each time a series fell silent or spoke again.
    """
    note = foreach_batch_to(lambda batch, batch_id: note_last_bars(batch, batch_id, work))
    run_to_end(lines.writeStream.foreachBatch(note), f"{work}/_checkpoint_bars")

    schema = T.StructType([*HEARD.fields, T.StructField(BATCH, T.LongType())])
    heard = read_stream(spark, f"{work}/heard", schema).withWatermark("clock", f"{DELAY_MS} milliseconds")
    due = F.unix_millis("last_close_time") + (longest_wait(patience) * 1000).cast("long") + 1 - DELAY_MS
    heard = heard.where(F.col("interval").isin(WATCHED)).withColumns({
        "due": due, "opened": F.unix_micros("last_open_time"), "closed": F.unix_micros("last_close_time")})
    reports = heard.groupBy(*SERIES_KEYS).transformWithState(SilenceWatch(), REPORT, "Append", "EventTime")
    before = spark.conf.get(STORE)
    spark.conf.set(STORE, ROCKSDB)  # the only store with timers
    try:
        run_to_end(reports.writeStream.outputMode("append").format("parquet").option("path", f"{work}/reports"),
                   f"{work}/_checkpoint_reports")
    finally:
        spark.conf.set(STORE, before)
    return silent_series(spark, work, patience)


def silent_series(spark: SparkSession, work: str, patience: float = 3) -> DataFrame:
    """The series that are silent, by their last report, and for how long."""
    now = read_changelog(spark, f"{work}/heard", HEARD).agg(F.max_by("now", BATCH)).first()[0]
    last = keep_last(spark.read.schema(REPORT).parquet(f"{work}/reports"), SERIES_KEYS, "event").where("silent")
    silence = (F.unix_micros(F.lit(now).cast("timestamp")) - F.col("closed")) / 1_000_000
    return last.where(silence > longest_wait(patience)).select(
        *SERIES_KEYS, F.timestamp_micros("opened").alias("last_open_time"), F.timestamp_micros("closed").alias("last_close_time"),
        F.floor(silence).cast("long").alias("silent_seconds"))


def stream_silent_series(spark: SparkSession, data_dir: str, patience: float = 3) -> DataFrame:
    """Series whose last bar closed more than ``patience`` intervals before the latest of all."""
    lines = read_stream(spark, table_glob(data_dir, "kline_rows"), raw_file_schema(spark, data_dir, "kline_rows"))
    return watch_silence(spark, lines, new_work_path(spark, "silent-series"), patience)
