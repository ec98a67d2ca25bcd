"""Approximate summaries and repeated market days on built rows (all values are made up)."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest

from tickframe.plans.approx import active_pairs_per_day, heavy_pairs, return_quantiles, volatility_median_by_interval
from tickframe.plans.market import market_features

DAY = dt.date(2025, 1, 1)


def test_quantiles_lie_within_the_promised_rank(spark):
    rng = random.Random(1)
    values = {("A", "1s"): [rng.gauss(0, 1) for _ in range(20_000)], ("B", "1d"): [1.0, 2.0, 3.0, None]}
    rows = [(*key, v, v) for key, series in values.items() for v in series]
    features = spark.createDataFrame(rows, "symbol string, interval string, return_1d double, volatility_24d double")
    got = {r.symbol: r for r in return_quantiles(features).collect()}
    ordered = np.sort(values["A", "1s"])
    for q, found in zip((0.01, 0.25, 0.5, 0.75, 0.99), tuple(got["A"])[3:]):
        assert abs(np.searchsorted(ordered, found) / len(ordered) - q) <= 2e-4
    assert (got["B"].rows, got["B"].q50) == (3, 2.0)
    medians = {r.interval: r for r in volatility_median_by_interval(features).collect()}
    assert (medians["1d"].rows, medians["1d"].median_volatility_24d) == (3, 2.0)


def test_active_and_heavy_pairs(spark):
    rows = [(f"S{s}", dt.datetime(2025, 1, 1 + d, h), 100.0 if s == 0 else 1.0)
            for s in range(300) for d in range(2) for h in (0, 23) if s % 2 or d]
    clean = spark.createDataFrame(rows, "symbol string, open_time timestamp, quote_asset_volume double")
    pairs = {r.date: r.pairs for r in active_pairs_per_day(clean).collect()}
    assert pairs == {DAY: pytest.approx(150, rel=0.03), DAY + dt.timedelta(days=1): pytest.approx(300, rel=0.03)}
    assert [tuple(r) for r in heavy_pairs(clean).collect()] == [("S0", 200.0)]
    assert heavy_pairs(clean.limit(0)).count() == 0


def test_last_row_of_a_repeated_market_day_counts(spark):
    day = lambda d: DAY + dt.timedelta(days=d)
    rows = [(1, "a ", "x", day(0), 1.0, 10.0, 5.0), (2, "A", "x", day(1), 1.0, 99.0, 5.0), (3, "a", "x", day(1), 2.0, 20.0, 10.0),
            (4, "A", "x", day(1), None, 30.0, 10.0), (5, "A", "x", day(2), 2.0, 30.0, 10.0), (6, "A", "x", day(2), -1.0, 40.0, 10.0)]
    market = spark.createDataFrame(rows, "line long, symbol string, coingecko_id string, date date, coingecko_price_usd double, "
                                   "coingecko_market_cap_usd double, coingecko_total_volume_usd double")
    # Day 1: the incomplete last row is passed over. Day 2: its last row is invalid, so the day goes.
    assert [tuple(r) for r in market_features(market, order=["line"]).collect()] == [
        ("A", "x", day(1), 20.0, 1.0, 10.0, 1.0, 0.5, 10.0)]
