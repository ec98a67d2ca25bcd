"""Trades beside candles: price moves since the last bar, bars of equal volume, and trades within candle gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.functions.arithmetic import is_finite
from tickframe.operators.intervals import interval_seconds
from tickframe.operators.joins import asof_join, interval_join
from tickframe.operators.threshold import number_pieces, running_sum
from tickframe.plans.candles import candle_gaps
from tickframe.plans.trades import clean_trades
from tickframe.session import shared_dir

# Quantities count in whole units of this size.
UNITS = 100_000_000
# Busy hours hold too many trades for one task.
TRADE_BLOCK_SECONDS = 300
GAP_INTERVALS = ["1s", "1m", "1h", "4h", "1d"]


def timed_trades(lines: DataFrame) -> DataFrame:
    """Clean trades with their time as a timestamp."""
    return clean_trades(lines).select("symbol", "trade_id", F.timestamp_millis("trade_time").alias("trade_time"),
                                      "price", "quantity")


def trade_price_moves(lines: DataFrame, clean: DataFrame, max_age: int = 60) -> DataFrame:
    """Every trade with the last 1-second candle that had closed before it, and the price's move since.

    A candle closed more than ``max_age`` seconds before, or in the trade's own
    millisecond, doesn't count; a trade without one keeps its row.
    """
    seconds = clean.where((F.col("interval") == "1s") & is_finite("close")).select(
        "symbol", "open_time", "close_time", "close")
    found = asof_join(timed_trades(lines), seconds, ["symbol"], "trade_time", "close_time", max_age, ["open_time"],
                      block=TRADE_BLOCK_SECONDS)
    return found.select(
        "symbol", "trade_id", "trade_time", "price", "quantity", F.col("match.open_time").alias("candle_open_time"),
        F.col("match.close").alias("candle_close"), (F.col("price") / F.col("match.close") - 1).alias("price_move"))


def volume_bars(lines: DataFrame, bar_volume: float = 10) -> DataFrame:
    """Bars that each end with the trade that brings their volume to ``bar_volume``.

    Trades follow trade_time, then trade_id.  Quantities count in whole units
    of 0.00000001, rounded half up.  What a trade brings beyond ``bar_volume``
    stays in its bar.  Only a pair's last bar can be incomplete.
    """
    size = round(bar_volume * UNITS)
    if size < 1:
        raise ValueError("bar_volume must be at least 0.00000001")
    shared_dir(lines.sparkSession)
    # A quantity past the bar's volume ends the bar whatever its size.
    exact = F.col("quantity").try_cast("decimal(28,8)")
    units = F.when(F.col("quantity") >= bar_volume, F.lit(size)).otherwise((exact * UNITS).cast("long"))
    trades = timed_trades(lines).select("*", exact.alias("_exact"), F.least(units, F.lit(size)).alias("_units")).checkpoint()
    summed = running_sum(trades, "symbol", "trade_time", ["trade_id"], "_units", "_before").checkpoint()
    numbered = number_pieces(summed, "symbol", "_before", size, "bar_no")
    order = F.struct("trade_time", "trade_id")
    volume = F.when(F.count("_exact") == F.count(F.lit(1)), F.sum("_exact").cast("double")).otherwise(F.sum("quantity"))
    return numbered.groupBy("symbol", "bar_no").agg(
        F.min("trade_time").alias("start_time"), F.max("trade_time").alias("end_time"),
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), volume.alias("volume"),
        F.sum(F.col("price") * F.col("quantity")).alias("quote_asset_volume"),
        F.count(F.lit(1)).alias("number_of_trades"), (F.sum("_units") >= size).alias("complete"))


def trades_in_candle_gaps(lines: DataFrame, clean: DataFrame) -> DataFrame:
    """What was traded in each gap between two bars of a candle series.

    A gap begins where the next bar should have and ends, exclusive, with the
    bar that follows.  Gaps without trades have no row.
    """
    series = clean.where(F.col("interval").isin(GAP_INTERVALS))
    start = F.timestamp_micros(F.unix_micros("prev_open_time") + interval_seconds("interval") * 1_000_000)
    gaps = candle_gaps(series).select("symbol", "interval", start.alias("gap_start"), F.col("open_time").alias("gap_end"))
    held = interval_join(timed_trades(lines), gaps, ["symbol"], "trade_time", "gap_start", "gap_end")
    return held.groupBy("symbol", "interval", "gap_start", "gap_end").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("quantity").alias("volume"),
        F.sum(F.col("price") * F.col("quantity")).alias("quote_volume"),
        F.min("price").alias("low"), F.max("price").alias("high")
    ).select("symbol", "interval", "gap_start", "gap_end", "trades", "volume", "quote_volume", "low", "high")
