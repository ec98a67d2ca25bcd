"""Incremental candle features: append newly arrived lines to stored features.

Each run writes a version that holds only the series its new lines touch:
``bars`` (the winning line of every bar key, before the candle rules, so a later
invalid version can still remove a bar), their ``features``, and the names of
these ``series``.  A series is read from the last version that touched it, so
the rows of all others are neither read nor written again.  ``waiting`` holds the
lines whose bar had not closed at the cutoff; a later run with a later cutoff
takes them up.  The result equals a full recomputation over all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.operators.dedupe import keep_last
from tickframe.plans import candles as C
from tickframe.session import shared_dir
from tickframe.sources import versioned as V

INCREMENTAL_COLUMNS = ["symbol", "interval", "open_time", "close", "ema_72d", "volatility_72d", "target_return_next_1d"]


def update_features(spark: SparkSession, raw_new: DataFrame, store: str, as_of=None) -> int:
    """Merge new raw lines into the store and commit a new version; returns it."""
    current = V.latest_version(spark, store)
    lines = C.parse_kline_lines(raw_new)
    if current is not None:
        lines = lines.unionByName(V.read_version(spark, store, "waiting", current))
    bars = keep_last(lines, C.BAR_KEYS, "line_id", where=C.closed_filter(as_of) & C.complete_filter())
    shared_dir(spark)
    touched = bars.select(*C.SERIES_KEYS).distinct().checkpoint()
    version = 0 if current is None else current + 1
    if current is not None:
        earlier = _stored(spark, store, "bars", current).join(touched, C.SERIES_KEYS, "left_semi")
        bars = keep_last(earlier.unionByName(bars), C.BAR_KEYS, "line_id")
    V.write_version(bars, store, "bars", version)
    bars = V.read_version(spark, store, "bars", version)
    V.write_version(C.candle_features(C.clean_candle_lines_from_bars(bars)), store, "features", version)
    V.write_version(touched, store, "series", version)
    V.write_version(lines.filter(~F.coalesce(C.closed_filter(as_of), F.lit(False))), store, "waiting", version)
    V.commit(spark, store, version)
    return version


def _stored(spark: SparkSession, store: str, table: str, version: int) -> DataFrame:
    """The rows of every series as the last version that touched it left them."""
    def committed(name: str) -> DataFrame:
        return spark.read.parquet(f"{store.rstrip('/')}/{name}").filter(F.col("v") <= version)

    latest = committed("series").groupBy(*C.SERIES_KEYS).agg(F.max("v").alias("v"))
    return committed(table).join(latest, [*C.SERIES_KEYS, "v"], "left_semi").drop("v")


def read_features(spark: SparkSession, store: str) -> DataFrame:
    v = V.latest_version(spark, store)
    if v is None:
        raise RuntimeError(f"no committed feature table in {store}")
    return _stored(spark, store, "features", v)


def incremental_features(spark: SparkSession, raw: DataFrame, store: str, cut: int, as_of=None) -> DataFrame:
    """Two runs: lines up to ``cut``, then the rest; returns the final stored table."""
    update_features(spark, raw.filter(F.col("line_id") <= cut), store, as_of)
    update_features(spark, raw.filter(F.col("line_id") > cut), store, as_of)
    return read_features(spark, store).select(*INCREMENTAL_COLUMNS)
