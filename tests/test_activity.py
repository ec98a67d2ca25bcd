"""Summaries, subtotals, medians and unbeaten pairs against plain loops, on made-up candles."""

from __future__ import annotations

import datetime as dt
import math
import random
from statistics import fmean, median, stdev

import duckdb
import pytest
from conftest import assert_same_rows

from tickframe.operators.sliding import medians_around
from tickframe.plans import activity
from tickframe.plans.candles import CANDLE_COLUMNS
from tickframe.plans.pairs import price_outliers, undominated_pairs

KINDS = {"symbol": "string", "interval": "string", "open_time": "timestamp", "close_time": "timestamp"}
SCHEMA = ", ".join(f"`{c}` {KINDS.get(c, 'double')}" for c in CANDLE_COLUMNS)


def candle(symbol: str, interval: str, day: int, close: float, spread: float = 0.0) -> tuple:
    time = dt.datetime(2025, 1, 30) + dt.timedelta(days=day)
    row = dict.fromkeys(CANDLE_COLUMNS, close) | {
        "symbol": symbol, "interval": interval, "open_time": time, "close_time": time + dt.timedelta(hours=23),
        "high": close + spread, "low": close}
    return tuple(row[c] for c in CANDLE_COLUMNS)


def test_any_period_from_daily_summaries(spark, scratch):
    rng = random.Random(1)
    rows = [(f"P{s}", "1d", day, 1.0, rng.choice([0.5, rng.random()])) for s in range(300) for day in range(40) if rng.random() < 0.6]
    saved = lambda part: activity.save_daily_summaries(spark.createDataFrame([candle(*r) for r in part], SCHEMA), f"{scratch}/days")
    assert activity.period_activity(spark, f"{scratch}/days").count() == 0
    saved([r for r in rows if r[2] < 30])
    before = activity.period_activity(spark, f"{scratch}/days", [(dt.date(2025, 1, 30), dt.date(2025, 2, 9))]).collect()
    saved([r for r in rows if r[2] >= 30] + [("P0", "1d", 39, float("inf"))])
    day = lambda d: dt.date(2025, 1, 30) + dt.timedelta(days=d)
    assert activity.period_activity(spark, f"{scratch}/days", [(day(0), day(10))]).collect() == before
    months = {(r.first_date, r.last_date): r for r in activity.period_activity(spark, f"{scratch}/days").collect()}
    assert sorted(months) == [(dt.date(2025, m, 1), dt.date(2025, m, n)) for m, n in ((1, 31), (2, 28), (3, 31))]
    for (first, last), r in months.items():
        own = [x for x in rows if first <= day(x[2]) <= last]
        ranges = sorted(x[4] for x in own)
        assert r.bars == len(own) and abs(r.pairs - len({x[0] for x in own})) <= 0.05 * r.pairs
        for p, value in ((0.5, r.range_q50), (0.99, r.range_q99)):
            ranks = [i for i, v in enumerate(ranges, 1) if math.isclose(v, value, abs_tol=1e-12)]
            assert min(abs(i - math.ceil(p * len(own))) for i in ranks) <= max(1, 0.01 * len(own))


def test_subtotals_in_one_table(spark):
    rng = random.Random(2)
    rows = [candle(rng.choice(["A", "B", ""]), rng.choice(["1d", "1h"]), day, 2.0 + day) for day in range(90)]
    clean = spark.createDataFrame(rows, SCHEMA)
    con = duckdb.connect()
    con.register("clean_candles", clean.toPandas())
    assert_same_rows(activity.volume_subtotals(clean).collect(), con.execute(activity.VOLUME_SUBTOTALS_SQL).fetchall())
    assert {r.grouping for r in activity.volume_subtotals(clean, ["interval"]).collect()} == {"interval"}
    assert activity.volume_subtotals(clean.limit(0)).count() == 0
    for wrong in ("symbol", "interval,day"):
        with pytest.raises(ValueError):
            activity.volume_subtotals(clean, [wrong])


def around(values, half_width):
    for i in range(len(values)):
        window = values[max(0, i - half_width) : i + half_width + 1]
        yield median(window), median(abs(v - median(window)) for v in window)


def test_medians_slide(spark):
    rng = random.Random(3)
    for n, half_width in ((0, 3), (1, 3), (2, 1), (50, 0), (400, 7), (400, 500)):
        values = [rng.choice([1.0, 2.0, rng.random()]) for _ in range(n)]
        found = list(zip(*(c.tolist() for c in medians_around(values, half_width))))
        assert found == [pytest.approx(x, abs=1e-12) for x in around(values, half_width)]


def test_closes_far_from_their_neighbours(spark, monkeypatch):
    monkeypatch.setattr("tickframe.operators.sliding.BLOCK_ROWS", 64)
    rng = random.Random(4)
    closes = {"A": [100 + rng.gauss(0, 1) + 40 * (rng.random() < 0.02) for _ in range(500)], "B": [5.0] * 300, "C": [5.0] * 99 + [5.5]}
    clean = spark.createDataFrame([candle(s, "1d", i, c) for s, own in closes.items() for i, c in enumerate(own)]
                                  + [candle("B", "1d", 400, float("inf"))], SCHEMA)
    found = {(r.symbol, r.close, r.median_close, r.mad) for r in price_outliers(clean, half_width=20).collect()}
    expected = {(s, c, *m) for s, own in closes.items() for c, m in zip(own, around(own, 20)) if abs(c - m[0]) > 3 * 1.4826 * m[1]}
    assert len(found) == len(expected) > 5 and ("C", 5.5, 5.0, 0.0) in found
    assert sorted(found) == [pytest.approx(x) if isinstance(x, float) else tuple(pytest.approx(v) if isinstance(v, float) else v for v in x) for x in sorted(expected)]
    assert price_outliers(clean.limit(0)).count() == 0


def test_pairs_that_no_other_beats(spark):
    rng = random.Random(5)
    closes = {f"P{i}": [rng.lognormvariate(0, 0.1 + i / 100) for _ in range(rng.choice([2, 3, 4, 6]))] for i in range(80)}
    closes |= {"Q": closes["P7"], "up": [1.0, 2.0, 4.0]}
    clean = spark.createDataFrame([candle(s, "1d", i, c) for s, own in closes.items() for i, c in enumerate(own)]
                                  + [candle("P1", "1h", 0, 9.0)], SCHEMA).repartition(5)
    costs = {}
    for s, own in closes.items():
        if len(own) > 2:
            gains = [math.log(b / a) for a, b in zip(own, own[1:])]
            costs[s] = (-fmean(gains), stdev(gains), max((max(own[: i + 1]) - c) / max(own[: i + 1]) for i, c in enumerate(own)))
    beats = lambda a, b: a != b and all(x <= y for x, y in zip(a, b))
    assert {r.symbol for r in undominated_pairs(clean).collect()} == {
        s for s, own in costs.items() if not any(beats(other, own) for other in costs.values())}
    assert undominated_pairs(clean.limit(0)).count() == 0
