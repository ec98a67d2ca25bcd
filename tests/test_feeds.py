"""Market, sentiment and macro payload cleaning and features on small
made-up documents (all values are invented for the tests)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from tickframe.plans import market as M
from tickframe.plans import sentiment as S
from tickframe.sources import payloads as P
from tickframe.sources.tables import SCHEMAS

DAY_MS = 86_400_000
T0 = int(dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc).timestamp() * 1000)


def market_frame(spark, docs):
    rows = [(i + 1, dt.datetime(2025, 4, 1), f"m{i}.json", d if isinstance(d, str) else json.dumps(d))
            for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, SCHEMAS["market_payloads"])


def pair(cid, prices, caps, vols):
    return {"coingecko_id": cid, "data": {"prices": prices, "market_caps": caps, "total_volumes": vols}}


def test_market_clean_rejects_and_keeps_last(spark):
    d = [T0 + k * DAY_MS for k in range(4)]
    doc1 = {"btcusdt": pair("bitcoin", [[d[0], 10], [d[1], 11], [d[2], 12]],
                             [[d[0], 100], [d[1], 110], [d[2] + 1, 120]],
                             [[d[0], 5], [d[1], 6], [d[2], 7]])}
    # later document restates day 1; a second key naming the same pair comes later still
    doc2 = {"BTCUSDT": pair("bitcoin", [[d[1], 21]], [[d[1], 210]], [[d[1], 60]]),
            " btcusdt ": pair(" bitcoin ", [[d[1], 31], [d[3], -1]], [[d[1], 310], [d[3], 5]],
                              [[d[1], 70], [d[3], 1]])}
    missing_metric = {"ETHUSDT": {"coingecko_id": "ethereum", "data": {"prices": [[d[0], 1]],
                                                                      "market_caps": [[d[0], 1]]}}}
    docs = [doc1, doc2, missing_metric, '{"cut off": [1, 2', {}]
    out = M.clean_market_chart(market_frame(spark, docs), "2025-03-04").orderBy("date").collect()
    assert [(r.symbol, r.coingecko_id, r.date.day, r.coingecko_price_usd) for r in out] == [
        ("BTCUSDT", "bitcoin", 1, 10.0), ("BTCUSDT", "bitcoin", 2, 31.0)]
    docs_state = {r.payload_id: r.reason for r in P.market_documents(market_frame(spark, docs)).collect()}
    assert docs_state[1] is None and docs_state[2] is None
    assert all(docs_state[k] is not None for k in (3, 4, 5))


def test_market_features_drop_first_and_after_zero_volume(spark):
    rows = [("SOLUSDT", "solana", dt.date(2025, 3, 1) + dt.timedelta(days=k), 2.0 + k, 100.0 + k, v)
            for k, v in enumerate([5.0, 6.0, 0.0, 8.0, 9.0])]
    market = spark.createDataFrame(rows, "symbol string, coingecko_id string, date date, "
                                         "coingecko_price_usd double, coingecko_market_cap_usd double, "
                                         "coingecko_total_volume_usd double")
    out = M.market_features(market).orderBy("date").collect()
    assert [r.date.day for r in out] == [2, 3, 5]
    r = out[0]
    assert r.market_cap_change_1d == pytest.approx(101 / 100 - 1)
    assert r.volume_to_market_cap == pytest.approx(6 / 101)
    assert r.estimated_circulating_supply == pytest.approx(101 / 3)


def sentiment_frame(spark, docs):
    rows = [(i + 1, dt.datetime(2025, 4, 1), d if isinstance(d, str) else json.dumps(d))
            for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, SCHEMAS["sentiment_payloads"])


def rec(day, value, label):
    ts = int(dt.datetime(2025, 3, day, tzinfo=dt.timezone.utc).timestamp())
    return {"value": value, "value_classification": label, "timestamp": str(ts)}


def test_sentiment_clean(spark):
    doc1 = {"name": "x", "data": [rec(3, "40", "Fear"), rec(2, "10", " Extreme Fear "), rec(1, "101", "Greed")]}
    doc2 = {"name": "x", "data": [rec(3, "60", "fear"), rec(2, "31.5", "Fear"), rec(4, "n/a", "Fear")]}
    out = S.clean_sentiment(sentiment_frame(spark, [doc1, doc2, {}, '{"data": ['])).orderBy("date").collect()
    assert [(r.date.day, r.fear_greed_value, r.fear_greed_classification) for r in out] == [
        (2, 31.5, "Fear"), (3, 40.0, "Fear")]


def daily(spark, values):
    rows = [(float(v) if v is not None else None, dt.date(2025, 1, 1) + dt.timedelta(days=k), "Fear")
            for k, v in enumerate(values) if v != "skip"]
    return spark.createDataFrame(rows, "fear_greed_value double, date date, fear_greed_classification string")


def test_sentiment_features_gap_bands_and_windows(spark):
    values = [24, 25, 44, 45, 55, 56, 74, 75, 100, 0, "skip"] + [50] * 25
    out = S.sentiment_series_features(daily(spark, values)).orderBy("date").collect()
    assert len(out) == len(values)
    flags = [(r.is_extreme_fear, r.is_fear, r.is_neutral, r.is_greed, r.is_extreme_greed) for r in out[:10]]
    assert flags == [(1, 0, 0, 0, 0), (0, 1, 0, 0, 0), (0, 1, 0, 0, 0), (0, 0, 1, 0, 0), (0, 0, 1, 0, 0),
                     (0, 0, 0, 1, 0), (0, 0, 0, 1, 0), (0, 0, 0, 0, 1), (0, 0, 0, 0, 1), (1, 0, 0, 0, 0)]
    gap = out[10]
    assert gap.fear_greed_value is None and gap.is_fear is None and gap.fear_greed_sma_3 is None
    assert out[2].fear_greed_sma_3 == pytest.approx((24 + 25 + 44) / 3)
    assert out[1].fear_greed_sma_3 is None
    assert out[11].fear_greed_change_1d is None
    assert out[12].fear_greed_change_1d == 0.0
    assert out[13].fear_greed_sma_3 == 50.0
    assert out[3].normalized_fear_greed == pytest.approx(-0.1)
    assert out[3].fear_greed_distance_from_neutral == 5.0


def test_sentiment_features_reject_unbanded_and_repeated(spark):
    with pytest.raises(ValueError):
        S.sentiment_series_features(daily(spark, [20, 24.5, 30])).collect()
    twice = daily(spark, [20, 30]).unionByName(daily(spark, [20]))
    with pytest.raises(ValueError):
        S.sentiment_series_features(twice).collect()


def test_sentiment_features_do_not_look_ahead(spark):
    values = [(k * 37) % 101 for k in range(60)]
    short = S.sentiment_series_features(daily(spark, values[:40])).collect()
    long = S.sentiment_series_features(daily(spark, values)).collect()
    by_date = {r.date: r for r in long}
    for r in short:
        assert r == by_date[r.date]


def macro_frame(spark, docs):
    rows = [(i + 1, dt.datetime(2025, 4, 1), json.dumps(d)) for i, d in enumerate(docs)]
    return spark.createDataFrame(rows, SCHEMAS["macro_payloads"])


def series(name, obs):
    return {"feature_name": name, "description": "", "data": {"observations": [
        {"date": d, "value": v} for d, v in obs]}}
