"""Event-time streams over clean 1-second bars: minute candles and capture sessions.

Both are stateful aggregations with a watermark on ``open_time``: a window or
session is emitted once, after the watermark passes it, and its state is
checkpointed for restarts.  A source that has ended can be closed with an
end-of-input marker, a row whose time lies past every real bar: it moves the
watermark so every remaining window is emitted, and is itself dropped.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.plans import candles as C
from tickframe.streaming.common import read_stream, run_to_end

# open_time of the end-of-input marker row.
END_OF_INPUT = dt.datetime(9999, 12, 31)
MARKER_SYMBOL = "__end_of_input__"


def end_of_input_marker(spark: SparkSession, schema) -> DataFrame:
    """One row that closes a finished stream of clean bars."""
    row = {f.name: None for f in schema.fields}
    row.update(symbol=MARKER_SYMBOL, interval="1s", open_time=END_OF_INPUT)
    return spark.createDataFrame([tuple(row[f.name] for f in schema.fields)], schema)


def _bars(stream: DataFrame, watermark: str) -> DataFrame:
    s = stream.withWatermark("open_time", watermark)
    # By time, not symbol: a filter on other columns moves below the watermark,
    # which the marker then never advances.
    return s.filter((F.col("interval") == "1s") & (F.col("open_time") < F.lit(END_OF_INPUT)))


def minute_bars(stream: DataFrame, watermark: str = "10 minutes") -> DataFrame:
    """1-minute candles per symbol from 1-second bars, in tumbling event-time windows."""
    g = _bars(stream, watermark).groupBy("symbol", F.window("open_time", "1 minute").alias("w"))
    return g.agg(
        F.min_by("open", "open_time").alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", "open_time").alias("close"),
        F.sum("volume").alias("volume"),
        F.sum("number_of_trades").alias("number_of_trades"),
        F.count(F.lit(1)).alias("bars"),
    ).select("symbol", F.col("w.start").alias("minute"), "open", "high", "low", "close", "volume",
             "number_of_trades", "bars")


def capture_sessions(stream: DataFrame, gap_seconds: int = 60, watermark: str = "10 minutes") -> DataFrame:
    """Sessions of 1-second bars per symbol; a gap above ``gap_seconds`` starts a new one."""
    g = _bars(stream, watermark).groupBy("symbol", F.session_window("open_time", f"{int(gap_seconds)} seconds"))
    return g.agg(
        F.min("open_time").alias("session_start"),
        F.max("open_time").alias("session_end"),
        F.count(F.lit(1)).alias("bars"),
        F.sum("volume").alias("volume"),
        F.try_divide(F.sum("quote_asset_volume"), F.sum("volume")).alias("vwap"),
    ).select("symbol", "session_start", "session_end", "bars", "volume", "vwap")


def run_append(spark: SparkSession, result: DataFrame, sink: str, checkpoint: str) -> DataFrame:
    """Run an append-mode aggregation to a Parquet sink and read the sink back."""
    writer = result.writeStream.outputMode("append").format("parquet").option("path", sink)
    run_to_end(writer, checkpoint)
    return spark.read.schema(result.schema).parquet(sink)


def run_minute_bars(spark: SparkSession, source: str, work: str, watermark: str = "10 minutes") -> DataFrame:
    """Minute bars from a folder receiving clean candle files; returns all emitted bars."""
    schema = clean_bar_schema()
    out = minute_bars(read_stream(spark, source, schema), watermark)
    return run_append(spark, out, f"{work}/minute_bars", f"{work}/_checkpoint")


def run_capture_sessions(spark: SparkSession, source: str, work: str, gap_seconds: int = 60,
                         watermark: str = "10 minutes") -> DataFrame:
    schema = clean_bar_schema()
    # Bars of a session merge within each task before the shuffle, so the hot
    # pair sends a few sessions to its one task instead of every bar.
    spark.conf.set("spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition", "true")
    out = capture_sessions(read_stream(spark, source, schema), gap_seconds, watermark)
    return run_append(spark, out, f"{work}/sessions", f"{work}/_checkpoint")


def clean_bar_schema():
    """Schema of clean candle files."""
    from pyspark.sql import types as T

    return T.StructType(
        [
            T.StructField(
                c,
                T.TimestampType() if c in ("open_time", "close_time")
                else T.StringType() if c in ("symbol", "interval") else T.DoubleType(),
            )
            for c in C.CANDLE_COLUMNS
        ]
    )
