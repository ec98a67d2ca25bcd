"""Prices that stand out, and pairs that no other beats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.arithmetic import is_finite
from tickframe.operators.sliding import add_centred_medians
from tickframe.plans.candles import SERIES_KEYS

# Median distance to standard deviation, for normally distributed values.
NORMAL_SCALE = 1.4826
MEASURES = "symbol string, mean_return double, volatility double, max_drawdown double"


def price_outliers(clean: DataFrame, half_width: int = 72, threshold: float = 3) -> DataFrame:
    """Bars whose close lies far from the median of the closes just before and after them.

    Far is more than ``threshold`` * 1.4826 times those closes' median distance
    to their median.  Windows count up to ``half_width`` rows on each side.
    Where over half the closes are equal, any other close is far.
    """
    rows = clean.where(is_finite("close")).select(*SERIES_KEYS, "open_time", "close")
    rows = add_centred_medians(rows, SERIES_KEYS, "open_time", "close", half_width, "median_close", "mad")
    return rows.where(F.abs(F.col("close") - F.col("median_close")) > threshold * NORMAL_SCALE * F.col("mad"))


def pair_measures(clean: DataFrame) -> DataFrame:
    """Mean and deviation of daily log returns and the deepest fall of each pair with three daily closes or more.

    A pair has one daily bar a day, so a window holds few rows.
    """
    order = Window.partitionBy("symbol").orderBy("open_time")
    rows = clean.where((F.col("interval") == "1d") & is_finite("close"))
    rows = rows.select("symbol", "close", F.log(F.col("close") / F.lag("close").over(order)).alias("gain"),
                       F.max("close").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("peak"))
    return rows.groupBy("symbol").agg(
        F.avg("gain").alias("mean_return"), F.stddev_samp("gain").alias("volatility"),
        F.max((F.col("peak") - F.col("close")) / F.col("peak")).alias("max_drawdown"), F.count(F.lit(1)).alias("_n")
    ).where("_n >= 3").drop("_n")


def unbeaten(costs: np.ndarray) -> np.ndarray:
    """Which rows no other row beats: at most as high everywhere and lower somewhere."""
    order = np.lexsort(costs.T[::-1])
    costs, kept = costs[order], []
    for i, row in enumerate(costs):  # a row can only be beaten by an earlier one
        rivals = costs[kept]
        if not ((rivals <= row).all(axis=1) & (rivals < row).any(axis=1)).any():
            kept.append(i)
    return np.sort(order[kept])


def undominated_pairs(clean: DataFrame) -> DataFrame:
    """Pairs that no other beats on mean return, volatility and drawdown at once.

    One pair beats another if it is at least as good in all three and better in
    one, so pairs equal in all three stay together.  Each task keeps the
    unbeaten of its own pairs, which are few, and these meet in one task.
    """
    def best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
            costs = [-table["mean_return"].to_numpy(), table["volatility"].to_numpy(), table["max_drawdown"].to_numpy()]
            held = table.take(unbeaten(np.column_stack(costs)))
        yield from held.to_batches() if held is not None else ()

    return pair_measures(clean).mapInArrow(best, MEASURES).repartition(1).mapInArrow(best, MEASURES)
