"""Decode saved kline responses: one JSON array of 12-slot arrays per file.

Slots, in order: open time (epoch ms), open, high, low, close, volume, close
time (epoch ms), quote asset volume, number of trades, taker buy base volume,
taker buy quote volume, and an unused twelfth slot that is dropped.  The
response does not name its pair, so the caller supplies symbol and interval
per document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.parsing import clean_symbol, parse_number, strip_text

# Slot names of a kline array, in response order (the twelfth is unused).
KLINE_SLOTS = [
    "open_time",
    "open",
    "high",
    "low",
    "close",
    "volume",
    "close_time",
    "quote_asset_volume",
    "number_of_trades",
    "taker_buy_base_asset_volume",
    "taker_buy_quote_asset_volume",
    "ignore",
]
KLINE_ARRAY_SCHEMA = T.ArrayType(T.ArrayType(T.StringType()))
# Epoch milliseconds accepted as instants: years 0001 to 9999.
_MS_MIN, _MS_MAX = -62135596800000, 253402300799999


def epoch_ms_timestamp(c: Column) -> Column:
    """Integer epoch-milliseconds text to a UTC timestamp; null when out of range."""
    ms = F.coalesce(strip_text(c).try_cast("long"), strip_text(c).try_cast("double").try_cast("long"))
    return F.when(ms.between(_MS_MIN, _MS_MAX), F.timestamp_millis(ms))


def decode_klines(docs: DataFrame) -> DataFrame:
    """One typed candle per inner array of each document.

    ``docs`` has ``feed_file``, ``symbol``, ``interval`` and ``payload`` (the
    JSON text).  Output keeps ``feed_file`` and the 0-based position ``pos``.
    """
    arr = F.from_json(F.col("payload"), KLINE_ARRAY_SCHEMA)
    rows = docs.select(
        "feed_file",
        clean_symbol("symbol").alias("symbol"),
        strip_text("interval").alias("interval"),
        F.posexplode(arr).alias("pos", "k"),
    )

    def slot(name: str) -> Column:
        return F.get(F.col("k"), KLINE_SLOTS.index(name))

    return rows.select(
        epoch_ms_timestamp(slot("open_time")).alias("open_time"),
        *[parse_number(slot(c)).alias(c) for c in ["open", "high", "low", "close", "volume"]],
        epoch_ms_timestamp(slot("close_time")).alias("close_time"),
        *[
            parse_number(slot(c)).alias(c)
            for c in [
                "quote_asset_volume",
                "number_of_trades",
                "taker_buy_base_asset_volume",
                "taker_buy_quote_asset_volume",
            ]
        ],
        "symbol",
        "interval",
        "feed_file",
        F.col("pos").cast("int"),
    )
