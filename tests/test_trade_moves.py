"""As-of and interval joins and volume bars against plain loops, on made-up trades."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tickframe.operators.joins import asof_join, interval_join
from tickframe.plans.candles import CANDLE_COLUMNS
from tickframe.plans.trade_moves import trade_price_moves, trades_in_candle_gaps, volume_bars

TRADES = "line_id long, symbol string, trade_id long, trade_time long, price string, quantity string, buyer_is_maker boolean"
START = 1_700_000_040_000


def at(seconds: float) -> dt.datetime:
    return dt.datetime(2025, 3, 1) + dt.timedelta(seconds=seconds)


def test_last_row_before(spark):
    rng = random.Random(1)
    time = lambda: None if rng.random() < 0.03 else at(rng.randrange(0, 9000, 5))
    key = lambda: rng.choice(["a", "a", "a", "b", None])
    left = [(i, key(), time()) for i in range(400)]
    right = [(i, key(), time(), rng.randrange(50)) for i in range(150)]
    lefts = spark.createDataFrame(left, "id long, k string, t timestamp")
    rights = spark.createDataFrame(right, "no long, k string, t timestamp, tie long")
    for age in (0, 60, 1000, 8000):
        found = {r.id: r.match and (r.match.t, r.match.tie) for r in
                 asof_join(lefts, rights, ["k"], "t", "t", age, ["tie"], block=300).collect()}
        assert len(found) == 400
        for i, k, t in left:
            fits = [(u, tie) for _, j, u, tie in right if k and j == k and t and u and u < t and (t - u).total_seconds() <= age]
            assert found[i] == max(fits, default=None)
    assert asof_join(lefts, rights.limit(0), ["k"], "t", "t", 60).where("match is null").count() == 400
    assert asof_join(lefts.limit(0), rights, ["k"], "t", "t", 60).count() == 0


def test_each_interval_that_holds_a_point(spark):
    rng = random.Random(2)
    points = [(i, rng.choice("ab"), at(rng.randrange(0, 9000, 10))) for i in range(200)]
    spans = [(i, rng.choice("ab"), at(a := rng.randrange(0, 9000, 10)), at(a + rng.choice([-10, 0, 10, 300, 8000]))) for i in range(60)]
    found = interval_join(spark.createDataFrame(points, "id long, k string, t timestamp"),
                          spark.createDataFrame(spans, "no long, k string, a timestamp, b timestamp"),
                          ["k"], "t", "a", "b", bucket=100)
    assert sorted((r.id, r.no) for r in found.collect()) == sorted(
        (i, n) for i, k, t in points for n, j, a, b in spans if j == k and a <= t < b)


def candle(symbol: str, interval: str, seconds: float, length: float, close: float) -> tuple:
    row = dict.fromkeys(CANDLE_COLUMNS, close) | {
        "symbol": symbol, "interval": interval, "open_time": at(seconds),
        "close_time": at(seconds + length) - dt.timedelta(milliseconds=1)}
    return tuple(row[c] for c in CANDLE_COLUMNS)


def candles(spark, rows):
    kinds = {"symbol": "string", "interval": "string", "open_time": "timestamp", "close_time": "timestamp"}
    return spark.createDataFrame(rows, ", ".join(f"`{c}` {kinds.get(c, 'double')}" for c in CANDLE_COLUMNS))


def trade(i: int, millis: int, price: float, quantity: str = "1") -> tuple:
    start = int(at(0).replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    return i, "AB", i, start + millis, str(price), quantity, True


def test_move_since_the_last_closed_candle(spark):
    saved = candles(spark, [candle("AB", "1s", 0, 1, 100.0), candle("AB", "1s", 1, 1, float("inf")), candle("AB", "1m", 0, 1, 7.0)])
    rows = [trade(1, 999, 110), trade(2, 1000, 110), trade(3, 60_999, 90), trade(4, 61_000, 90)]
    found = trade_price_moves(spark.createDataFrame(rows, TRADES), saved).orderBy("trade_id").collect()
    assert [r.candle_close for r in found] == [None, 100, 100, None]
    assert [r.price_move and round(r.price_move, 9) for r in found] == [None, 0.1, -0.1, None]


def test_trades_within_gaps(spark):
    saved = candles(spark, [candle("AB", "1s", s, 1, 5.0) for s in (0, 3, 4)] + [candle("AB", "1m", s, 60, 5.0) for s in (-120, 0, 60)])
    rows = [trade(1, 999, 1), trade(2, 1000, 2, "0.5"), trade(3, 2999, 4), trade(4, 3000, 8), trade(5, -1, 16)]
    found = {(r.interval, r.gap_start): tuple(r)[3:] for r in trades_in_candle_gaps(spark.createDataFrame(rows, TRADES), saved).collect()}
    assert found == {("1s", at(1)): (at(3), 2, 1.5, 5.0, 2.0, 4.0), ("1m", at(-60)): (at(0), 1, 1.0, 16.0, 16.0, 16.0)}
    assert trades_in_candle_gaps(spark.createDataFrame([], TRADES), saved).count() == 0


@pytest.mark.parametrize("size", [10, 0.25, 5000])
def test_bars_of_equal_volume(spark, size):
    rng = random.Random(3)
    rows = []
    for i in range(6000):
        quantity = rng.choice(["0.1", "0.003", "2.5", "11", "0.000000004", "0.000000005", "0.33333333", "1e300" if i % 3000 == 7 else "0.2"])
        rows.append((i, "AB" if i % 20 else "CD", i, START + rng.randrange(20_000) * 1000, str(1 + i % 7), quantity, True))
    found = {(r.symbol, r.bar_no): r for r in volume_bars(spark.createDataFrame([*rows, rows[5]], TRADES), size).collect()}
    units = lambda q: int(float(q) * 1e8 + 0.5)
    for symbol in ("AB", "CD"):
        number, held, total = 1, [], 0
        own = sorted((t, i, float(p), q) for i, s, _, t, p, q, _ in rows if s == symbol)
        for k, (t, i, price, quantity) in enumerate(own):
            held.append((t, price, quantity))
            total += units(quantity)
            if total >= size * 10**8 or k == len(own) - 1:
                r = found.pop((symbol, number))
                prices = [p for _, p, _ in held]
                assert (r.open, r.high, r.low, r.close) == (prices[0], max(prices), min(prices), prices[-1])
                assert (r.number_of_trades, r.complete) == (len(held), total >= size * 10**8)
                assert r.volume == pytest.approx(total / 1e8, abs=1e-8)
                assert r.quote_asset_volume == pytest.approx(sum(p * float(q) for _, p, q in held))
                assert r.end_time - r.start_time == dt.timedelta(milliseconds=held[-1][0] - held[0][0])
                number, held, total = number + 1, [], 0
    assert not found


def test_no_trades_no_bars(spark):
    none = spark.createDataFrame([], TRADES)
    assert volume_bars(none).count() == 0
    with pytest.raises(ValueError):
        volume_bars(none, 0)
