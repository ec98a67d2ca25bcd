"""Windows pooled from short ones equal windows over all their rows (made-up series)."""

from __future__ import annotations

import math
import re
import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tickframe.operators.windows import PART_ROWS, is_full, window_any, window_deviation, with_parts
from tickframe.plans import candles
from tickframe.plans.candles import CANDLE_COLUMNS, feature_frame


def test_pooled_windows_equal_whole_ones(spark):
    # Large values that differ little, a missing one, an infinite one and a flat end.
    values = [1e6 + (i * 37 % 101) / 7 for i in range(300)] + [5.1] * 100
    values[150], values[20] = None, float("inf")
    df = spark.createDataFrame(list(enumerate(values)), "i int, x double").withColumn("k", F.lit(1))
    parts = with_parts(df, Window.partitionBy("k").orderBy("i"), 72, ["x"], ["x"], {"big": F.col("x") > 1e9})
    for n in (12, 24, 72):
        got = parts.select("i", is_full("x", n), window_deviation("x", n), window_any("big", n)).orderBy("i").collect()
        for i, full, deviation, big in got:
            rows = values[max(0, i - n + 1):i + 1]
            assert big == (float("inf") in rows)
            assert full == (len(rows) == n and None not in rows)
            if not full:
                assert deviation is None
            elif not big:
                assert deviation == pytest.approx(statistics.stdev(rows), rel=1e-9)
    with pytest.raises(ValueError):
        window_deviation("x", 13)


def test_only_plain_averages_take_long_frames(spark):
    kinds = {"symbol": "string", "interval": "string", "open_time": "timestamp", "close_time": "timestamp"}
    clean = spark.createDataFrame([], ", ".join(f"`{c}` {kinds.get(c, 'double')}" for c in CANDLE_COLUMNS))
    plan = feature_frame(clean, with_flags=True)._jdf.queryExecution().optimizedPlan().toString()
    frames = re.findall(r"(\w+)\([^()]*\) windowspecdefinition\([^()]*specifiedwindowframe\(RowFrame, -(\d+), currentrow", plan)
    assert {name for name, rows in frames if int(rows) >= PART_ROWS} == set()


def test_features_are_whole_at_the_edges_of_blocks(spark, monkeypatch):
    monkeypatch.setattr(candles, "FEATURE_BLOCK_ROWS", 1)  # blocks become as short as the overlaps allow
    # A made-up series with a long run of infinite closes, which the averages skip.
    closes = [100.0 + (i * 37 % 101) / 7 for i in range(14_000)]
    closes[5_000:5_300] = [float("inf")] * 300
    rows = [(i, x) for i, x in enumerate(closes)]
    bars = spark.createDataFrame(rows, "i long, close double").withColumns(
        {c: F.lit(1.0) + F.col("i") % 5 for c in CANDLE_COLUMNS if c in candles.NUMBER_COLUMNS and c != "close"}
        | {"symbol": F.lit("AUSDT"), "interval": F.lit("1s"), "open_time": F.timestamp_seconds("i"),
           "close_time": F.timestamp_seconds(F.col("i") + 1)})
    got = feature_frame(bars).select(F.unix_seconds("open_time"), "ema_72d", "sma_72d", "return_30d",
                                     "volatility_72d", "target_close_next_1d").collect()
    assert sorted(r[0] for r in got) == list(range(len(closes)))
    averages, state = [], closes[0]
    for x in closes:
        state = state if x == float("inf") else state * 71 / 73 + x * 2 / 73
        averages.append(state)
    for i, ema, sma, change, volatility, following in got:
        window = closes[max(0, i - 72):i + 1]
        assert ema == pytest.approx(averages[i], rel=1e-12)
        if i >= 72 and float("inf") not in window:
            assert sma == pytest.approx(statistics.fmean(window[1:]), rel=1e-12)
            assert change == pytest.approx(closes[i] / closes[i - 30] - 1, rel=1e-9)
            if i % 50 == 0:
                logs = [math.log(b / a) for a, b in zip(window, window[1:])]
                assert volatility == pytest.approx(statistics.stdev(logs), rel=1e-9)
        if i + 1 < len(closes) and closes[i + 1] != float("inf"):
            assert following == closes[i + 1]
        else:
            assert following is None
