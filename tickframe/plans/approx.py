"""Approximate summaries with bounded memory per task.

Quantiles use Spark's mergeable quantile sketch (``percentile_approx``) and
distinct counts use HyperLogLog++ (``approx_count_distinct``); both aggregate
partially on each task before the shuffle, so a hot series never gathers raw
values in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.session import shared_dir

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]
# Sketch accuracy: rank error at most n / accuracy, i.e. 0.01% of a series.
ACCURACY = 10_000


def return_quantiles(features: DataFrame) -> DataFrame:
    """Quartiles and 1%/99% tails of return_1d per (symbol, interval)."""
    q = F.percentile_approx("return_1d", QUANTILES, ACCURACY)
    g = features.groupBy("symbol", "interval").agg(F.count("return_1d").alias("rows"), q.alias("_q"))
    return g.select(
        "symbol", "interval", "rows",
        *[F.col("_q")[i].alias(name) for i, name in enumerate(["q01", "q25", "q50", "q75", "q99"])],
    )


def active_pairs_per_day(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct pairs with a clean bar on each UTC day."""
    return clean.groupBy(F.to_date("open_time").alias("date")).agg(
        F.approx_count_distinct("symbol", rsd).cast("long").alias("pairs")
    )


def heavy_pairs(clean: DataFrame, share: float = 0.02) -> DataFrame:
    """Pairs holding at least ``share`` of all quote volume.

    Per-pair sums are a partial hash aggregate.  They are stored, one row a
    pair, and give the total as well, so the candles are read once.
    """
    shared_dir(clean.sparkSession)
    per = clean.groupBy("symbol").agg(F.sum("quote_asset_volume").alias("quote_volume")).checkpoint()
    total = per.agg(F.sum("quote_volume")).first()[0] or 0.0
    return per.filter(F.col("quote_volume") >= F.lit(float(share) * float(total)))


def volatility_median_by_interval(features: DataFrame) -> DataFrame:
    """Median volatility_24d over all series of each bar interval."""
    return features.groupBy("interval").agg(
        F.count("volatility_24d").alias("rows"),
        F.percentile_approx("volatility_24d", 0.5, ACCURACY).alias("median_volatility_24d"),
    )
