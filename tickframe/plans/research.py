"""What daily candle features are worth: a trend rule's returns and rank correlations."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.plans.candles import FEATURE_COLUMNS

RANKED = FEATURE_COLUMNS[FEATURE_COLUMNS.index("return_1d"):FEATURE_COLUMNS.index("target_close_next_1d")]
TARGET = "target_return_next_1d"
# Fewer pairs than this give no meaningful order.
LEAST_PAIRS = 3


def trend_backtest(daily: DataFrame) -> DataFrame:
    """Hold a pair while its short moving average is above its long one, against always holding.

    Takes daily feature rows; a pair has one a day, so a window holds few rows.
    Products of returns are sums of logarithms.
    """
    order = Window.partitionBy("symbol").orderBy("open_time")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    held = F.col("ema_12d") > F.col("ema_72d")
    rows = daily.select("symbol", "open_time", held.alias("held"), F.log1p(TARGET).alias("hold"))
    rows = rows.withColumn("gain", F.when(F.col("held"), F.col("hold")).otherwise(0.0))
    rows = rows.select("*", F.lag("held", 1, False).over(order).alias("held_before"),
                       F.sum("gain").over(so_far).alias("total"))
    rows = rows.withColumn("peak", F.greatest(F.max("total").over(so_far), F.lit(0.0)))
    return rows.groupBy("symbol").agg(
        F.min("open_time").alias("first_time"),
        F.max("open_time").alias("last_time"),
        F.count(F.lit(1)).alias("bars"),
        F.count_if("held").alias("bars_held"),
        F.count_if(F.col("held") != F.col("held_before")).alias("switches"),
        F.expm1(F.sum("gain")).alias("strategy_return"),
        F.expm1(F.sum("hold")).alias("hold_return"),
        F.max(-F.expm1(F.col("total") - F.col("peak"))).alias("max_drawdown"),
    )


def feature_rank_ic(daily: DataFrame) -> DataFrame:
    """How well each feature orders a day's pairs by their next return.

    Per feature, the mean and deviation over dates of the rank correlation with
    the next-day return.  Equal values share their mean rank; a date on which
    either side has one value only, or with under three pairs, is left out.
    """
    long = daily.select(F.to_date("open_time").alias("date"), F.col(TARGET).alias("target"), F.explode(
        F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).alias("value")) for c in RANKED])).alias("f"))
    long = long.select("date", "target", "f.*")

    def mean_rank(c: str) -> F.Column:
        day = Window.partitionBy("feature", "date")
        ties = F.count(F.lit(1)).over(Window.partitionBy("feature", "date", c))
        return F.rank().over(day.orderBy(c)) + (ties - 1) / 2

    ranks = long.select("feature", "date", mean_rank("value").alias("x"), mean_rank("target").alias("y"))
    days = ranks.groupBy("feature", "date").agg(
        F.count(F.lit(1)).alias("pairs"), F.covar_pop("x", "y").alias("xy"),
        (F.stddev_pop("x") * F.stddev_pop("y")).alias("scale"),
    ).filter((F.col("pairs") >= LEAST_PAIRS) & (F.col("scale") > 0))
    ic = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.col("xy") / F.col("scale")))
    found = days.select("feature", ic.alias("ic")).groupBy("feature").agg(
        F.count("ic").alias("dates"), F.avg("ic").alias("mean_ic"), F.stddev_samp("ic").alias("std_ic"))
    names = daily.sparkSession.createDataFrame([(c,) for c in RANKED], "feature string")
    return names.join(found, "feature", "left").select(
        "feature", F.coalesce("dates", F.lit(0)).cast("long").alias("dates"), "mean_ic", "std_ic")
