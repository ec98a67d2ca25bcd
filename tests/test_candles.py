"""Candle parsing, cleaning and features on small hand-built lines, and
against independent SQL over the sample tables."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tickframe.plans import candles as C
from tickframe.sources.tables import SCHEMAS
from tests.conftest import assert_same_rows, data_dir, duck

AS_OF = "2026-06-01 00:00:00"


def kline_frame(spark, rows):
    """rows: dicts of text cells; unspecified cells get valid defaults."""
    base = {
        "feed_file": "f", "line_no": 1, "fetched_at": dt.datetime(2026, 1, 1),
        "symbol": "BTCUSDT", "interval": "1d", "open": "10", "high": "12", "low": "9",
        "close": "11", "volume": "100", "quote_asset_volume": "1000", "number_of_trades": "5",
        "taker_buy_base_asset_volume": "50", "taker_buy_quote_asset_volume": "500",
    }
    out = []
    for i, r in enumerate(rows):
        d = {**base, "line_id": i + 1, **r}
        if "close_time" not in d:
            try:
                ot = dt.datetime.fromisoformat(d["open_time"].strip().replace("Z", "+00:00"))
            except ValueError:
                ot = dt.datetime(2025, 1, 1)
            d["close_time"] = (ot + dt.timedelta(days=1) - dt.timedelta(milliseconds=1)).isoformat()
        out.append(tuple(d[f.name] for f in SCHEMAS["kline_rows"].fields))
    return spark.createDataFrame(out, SCHEMAS["kline_rows"])


def test_parse_numbers_and_times(spark):
    df = kline_frame(spark, [
        {"open_time": "2025-03-01 00:00:00+00:00", "close": " 0011.500 "},
        {"open_time": "2025-03-02T00:00:00Z", "close": "1d"},
        {"open_time": "2025-03-03T00:00:00", "close": "1,234.5"},
        {"open_time": "junk", "close": "inf"},
        {"open_time": "2025-03-05 01:00:00+01:00", "close": "NaN"},
        {"open_time": "2025-03-06", "close": "."},
    ])
    rows = C.parse_kline_lines(df).orderBy("line_id").select("open_time", "close").collect()
    assert rows[0] == (dt.datetime(2025, 3, 1), 11.5)
    assert rows[1] == (dt.datetime(2025, 3, 2), None)
    assert rows[2] == (dt.datetime(2025, 3, 3), None)
    assert rows[3][0] is None and rows[3][1] == math.inf
    assert rows[4] == (dt.datetime(2025, 3, 5), None)
    assert rows[5] == (None, None)


def test_clean_keeps_last_version_then_validates(spark):
    df = kline_frame(spark, [
        # a bar saved twice: the later, valid version wins
        {"open_time": "2025-03-01 00:00:00", "close": "10.5"},
        {"open_time": "2025-03-01 00:00:00", "close": "11.5"},
        # a bar whose last version breaks the rules: the key disappears
        {"open_time": "2025-03-02 00:00:00"},
        {"open_time": "2025-03-02 00:00:00", "high": "8"},
        # a bar whose last version is incomplete: the earlier complete one stays
        {"open_time": "2025-03-03 00:00:00", "close": "10.25"},
        {"open_time": "2025-03-03 00:00:00", "volume": "n/a"},
        # not yet closed at the cutoff
        {"open_time": "2026-05-31 12:00:00"},
        # null close time
        {"open_time": "2025-03-04 00:00:00", "close_time": None},
        # padded, lower-case symbol merges with the clean spelling
        {"open_time": "2025-03-05 00:00:00", "symbol": " btcusdt\t", "close": "11.75"},
        {"open_time": "2025-03-05 00:00:00", "close": "11.75"},
        # negative open fails the rules
        {"open_time": "2025-03-06 00:00:00", "open": "-1"},
    ])
    out = C.clean_candles(df, AS_OF).orderBy("open_time").collect()
    assert [(r.open_time.day, r.close, r.symbol) for r in out] == [
        (1, 11.5, "BTCUSDT"), (3, 10.25, "BTCUSDT"), (5, 11.75, "BTCUSDT")]
    assert list(out[0].asDict()) == C.CANDLE_COLUMNS


def test_clean_cutoff_is_inclusive(spark):
    df = kline_frame(spark, [
        {"open_time": "2026-05-31 00:00:00", "close_time": "2026-06-01 00:00:00"},
    ])
    assert C.clean_candles(df, AS_OF).count() == 1
    assert C.clean_candles(df, "2026-05-31 23:59:59").count() == 0


def test_cleaning_audit_adds_up(spark):
    df = kline_frame(spark, [
        {"open_time": "2025-03-01 00:00:00"},
        {"open_time": "2025-03-01 00:00:00"},
        {"open_time": "2025-03-02 00:00:00", "low": "junk"},
        {"open_time": "2026-05-31 12:00:00"},
        {"open_time": "2025-03-03 00:00:00", "high": "1"},
    ])
    audit = {r.step: r.rows for r in C.candle_cleaning_audit(df, AS_OF).collect()}
    assert audit == {"input": 5, "unclosed_or_no_close": 1, "missing_value": 1,
                     "duplicate": 1, "invalid": 1, "output": 1}


def series(spark, closes, volumes=None, symbol="ETHUSDT"):
    start = dt.datetime(2025, 1, 1)
    rows = []
    for i, c in enumerate(closes):
        v = volumes[i] if volumes else 100.0 + (i * 7) % 13
        c = float(c)
        rows.append((start + dt.timedelta(days=i), c * 0.99, c * 1.02, c * 0.97, c, v,
                     start + dt.timedelta(days=i + 1, milliseconds=-1), v * c, 10.0 + i % 5,
                     v / 2, v * c / 2, symbol, "1d"))
    schema = ", ".join(f"{n} {t}" for n, t in zip(
        C.CANDLE_COLUMNS,
        ["timestamp"] + ["double"] * 5 + ["timestamp"] + ["double"] * 4 + ["string", "string"]))
    return spark.createDataFrame(rows, schema)


def test_eighty_rows_give_seven(spark):
    closes = [100 + 3 * math.sin(i / 5) + i * 0.1 for i in range(80)]
    feats = C.candle_features(series(spark, closes)).orderBy("open_time").collect()
    assert len(feats) == 7
    assert list(feats[0].asDict()) == C.FEATURE_COLUMNS
    # targets are the next close and its return
    for r, nxt in zip(feats, closes[73:80]):
        assert r.target_close_next_1d == pytest.approx(nxt)
        assert r.target_return_next_1d == pytest.approx(nxt / r.close - 1)
    first = feats[0]
    i = 72
    assert first.return_7d == pytest.approx(closes[i] / closes[i - 7] - 1)
    assert first.sma_12d == pytest.approx(sum(closes[i - 11:i + 1]) / 12)
    logs = [math.log(closes[k] / closes[k - 1]) for k in range(i - 71, i + 1)]
    mean = sum(logs) / 72
    std = math.sqrt(sum((x - mean) ** 2 for x in logs) / 71)
    assert first.volatility_72d == pytest.approx(std)
    ema = closes[0]
    a = 2 / 13
    for c in closes[1:i + 1]:
        ema = (1 - a) * ema + a * c
    assert first.ema_12d == pytest.approx(ema, rel=1e-12)


def test_zero_volume_drops_the_next_row(spark):
    closes = [50 + (i % 7) for i in range(90)]
    volumes = [100.0 + (i * 7) % 13 for i in range(90)]
    volumes[80] = 0.0
    feats = C.candle_features(series(spark, closes, volumes))
    days = {r.open_time.date() for r in feats.collect()}
    start = dt.date(2025, 1, 1)
    assert start + dt.timedelta(days=81) not in days
    assert start + dt.timedelta(days=80) in days
    untrimmed = C.candle_features(series(spark, closes, volumes), trim=False)
    row = untrimmed.filter(F.col("open_time") == dt.datetime(2025, 1, 1) + dt.timedelta(days=81)).first()
    assert row.volume_change_1d is None


def test_flat_volume_gives_null_zscore(spark):
    closes = [50 + (i % 7) for i in range(100)]
    volumes = [5.0] * 100
    assert C.candle_features(series(spark, closes, volumes)).count() == 0


def _compare(spark, folder, sql, df):
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(df.collect(), expected)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clean_candles_matches_sql(spark, folder):
    from tickframe.sources.tables import read_table

    raw = read_table(spark, data_dir(folder), "kline_rows")
    _compare(spark, data_dir(folder), C.CLEAN_CANDLES_SQL, C.clean_candles(raw))


def test_candle_features_match_sql(spark):
    from tickframe.sources.tables import read_table

    raw = read_table(spark, data_dir("sf0.001"), "kline_rows")
    feats = C.candle_features(C.clean_candles(raw))
    _compare(spark, data_dir("sf0.001"), C.CANDLE_FEATURES_SQL, feats)
