"""How much was traded: stored daily summaries that answer any period, and volume with subtotals."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickframe.functions.arithmetic import is_finite
from tickframe.plans.candles import PRICE_COLUMNS

# A day's ranges are kept as this many of their values, evenly spread by rank, each of
# which stands for as many bars.  Put together, days are as exact as one day: ranks are
# off by about one in POINTS.  The sketch of the pairs is within about 2%.
POINTS, PAIR_SKETCH = 1000, 14
ACCURACY = 10_000
SUMMARY = "interval string, bars long, pairs binary, ranges array<double>, date date"

SUBTOTALED = ["symbol", "interval", "month"]
GROUPINGS = ["symbol,interval,month", "symbol,interval", "interval,month", "interval"]


def save_daily_summaries(clean: DataFrame, store: str) -> None:
    """Save one summary for each interval and UTC day: bars, a sketch of the pairs and the spread of the bars' ranges.

    Replaces the days that occur in ``clean``, which must hold all their bars,
    and leaves all other days as they are.
    """
    finite = F.lit(True)
    for c in PRICE_COLUMNS:
        finite &= is_finite(c)
    spread = (F.col("high") - F.col("low")) / F.col("close")
    days = clean.where(finite).groupBy("interval", F.to_date("open_time").alias("date")).agg(
        F.count(F.lit(1)).alias("bars"), F.hll_sketch_agg("symbol", PAIR_SKETCH).alias("pairs"),
        F.percentile_approx(spread, [(i + 0.5) / POINTS for i in range(POINTS)], ACCURACY).alias("ranges"))
    days.repartition("date").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("date").parquet(store)


def period_activity(spark: SparkSession, store: str, periods: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """Bars, pairs, and median and 99% quantile of the bars' ranges for each interval and period.

    Reads the stored summaries alone.  ``periods`` gives first and last dates,
    which may overlap; the default is every calendar month.  A pair that is
    active on many days counts once.
    """
    try:
        days = spark.read.schema(SUMMARY).parquet(store)
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" not in str(exc):
            raise
        days = spark.createDataFrame([], SUMMARY)
    if periods is None:
        days = days.select("*", F.trunc("date", "month").alias("first_date"), F.last_day("date").alias("last_date"))
    else:
        asked = spark.createDataFrame(list(dict.fromkeys(periods)), "first_date date, last_date date")
        days = days.join(F.broadcast(asked), F.col("date").between(F.col("first_date"), F.col("last_date")))
    period = ["interval", "first_date", "last_date"]
    counts = days.groupBy(*period).agg(
        F.sum("bars").alias("bars"), F.hll_sketch_estimate(F.hll_union_agg("pairs")).alias("pairs"))
    points = days.select(*period, F.explode("ranges").alias("range"), (F.col("bars") / POINTS).alias("weight"))
    of = Window.partitionBy(*period)
    ranked = points.select("*", F.sum("weight").over(of.orderBy("range").rowsBetween(Window.unboundedPreceding, 0)).alias("rank"),
                           F.sum("weight").over(of).alias("all"))
    # The last point is the greatest, whatever the sums' rounding.
    quantile = lambda p: F.coalesce(F.min(F.when(F.col("rank") >= p * F.col("all"), F.col("range"))), F.max("range"))
    found = ranked.groupBy(*period).agg(quantile(0.5).alias("range_q50"), quantile(0.99).alias("range_q99"))
    return counts.join(found, period)


def volume_subtotals(clean: DataFrame, groupings: Sequence[str] = GROUPINGS) -> DataFrame:
    """Pairs, bars and quote volume for each of ``groupings``, in one table.

    ``grouping`` tells a subtotal from a null or empty key.  Every grouping
    must hold the interval, since a pair's bars of different intervals cover
    the same trades.  Candles are added up once; all groupings start from
    those sums.
    """
    names = {}
    for name in groupings:
        columns = name.split(",")
        if "interval" not in columns or not set(columns) <= set(SUBTOTALED):
            raise ValueError(f"a grouping holds interval and perhaps symbol and month, not {name!r}")
        names[sum(1 << i for i, c in enumerate(reversed(SUBTOTALED)) if c not in columns)] = name
    month = F.trunc("open_time", "month").alias("month")
    parts = clean.groupBy("symbol", "interval", month).agg(
        F.count(F.lit(1)).alias("bars"), F.sum("quote_asset_volume").alias("quote_volume"))
    sets = [[F.col(c) for c in name.split(",")] for name in names.values()]
    found = parts.withColumn("pair", F.col("symbol")).groupingSets(sets, *map(F.col, SUBTOTALED)).agg(
        F.grouping_id().alias("_id"), F.count_distinct("pair").alias("pairs"),
        F.sum("bars").alias("bars"), F.sum("quote_volume").alias("quote_volume"))
    named = F.create_map(*[F.lit(x) for pair in names.items() for x in pair])
    return found.select(named[F.col("_id").cast("int")].alias("grouping"), *SUBTOTALED, "pairs", "bars", "quote_volume")


VOLUME_SUBTOTALS_SQL = """
    SELECT CASE grouping(symbol) * 2 + grouping(month)
             WHEN 0 THEN 'symbol,interval,month' WHEN 1 THEN 'symbol,interval'
             WHEN 2 THEN 'interval,month' ELSE 'interval' END AS grouping,
           symbol, interval, month, count(DISTINCT pair) AS pairs, count(*) AS bars, sum(quote_asset_volume) AS quote_volume
    FROM (SELECT *, symbol AS pair, CAST(date_trunc('month', open_time) AS DATE) AS month FROM clean_candles)
    GROUP BY GROUPING SETS ((symbol, interval, month), (symbol, interval), (interval, month), (interval))
"""
