"""Jobs on candle features carry only what they need, on made-up bars."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.plans import candles as C
from tickframe.plans.feature_blocks import moving_average


def bars(spark, rows: int):
    n = F.col("id").cast("double")
    price = 100 + 10 * F.sin(n)
    return spark.range(rows).select(
        F.lit("A").alias("symbol"), F.lit("1h").alias("interval"), F.timestamp_seconds(F.col("id") * 3600).alias("open_time"),
        F.timestamp_seconds(F.col("id") * 3600 + 3599).alias("close_time"), price.alias("open"), (price + 2).alias("high"),
        (price - 2).alias("low"), F.when(F.col("id") == 150, float("inf")).otherwise(price + 1).alias("close"),
        *[(5 + F.cos(n * k)).alias(c) for k, c in enumerate(C.VOLUME_COLUMNS, 1)])


def test_chosen_columns_keep_the_rows(spark):
    clean = bars(spark, 400)
    everything = C.finite_features(C.feature_frame(clean)).dropna()
    chosen = ["open_time", "close", "return_1d"]
    narrow = C.candle_features(clean, columns=chosen)
    assert narrow.columns == chosen
    rows = sorted(map(tuple, narrow.collect()))
    assert rows == sorted(map(tuple, everything.select(chosen).collect()))
    assert 0 < len(rows) < 400 - 73


@pytest.mark.parametrize("span", [1, 12, 72])
def test_moving_average_follows_its_recurrence(span):
    x = np.random.default_rng(3).random(5000) + 1
    x[[0, 7, 8, 4000]] = np.nan, np.inf, np.nan, np.nan
    kept, state, expected = (span - 1) / (span + 1), math.nan, []
    for value in x:
        if math.isfinite(value):
            state = value if math.isnan(state) else kept * state + (1 - kept) * value
        expected.append(state)
    np.testing.assert_allclose(moving_average(x, span), expected, rtol=1e-13)
