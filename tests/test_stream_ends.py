"""Ended streams give every window, late-closing bars reach the feature store, JSON is checked whole."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from tickframe.plans.incremental import incremental_features, read_features, update_features
from tickframe.sources.payloads import is_json
from tickframe.sources.tables import read_table
from tickframe.streaming import bars


def _folder():
    return tempfile.mkdtemp(prefix="stream-ends-")


def test_last_minute_and_session_are_emitted(spark):
    schema = bars.clean_bar_schema()
    start = dt.datetime(2026, 1, 1)
    seconds = [0, 1, 59, 60, 200]
    rows = []
    for s in seconds:
        row = dict.fromkeys(schema.fieldNames(), 1.0)
        row.update(symbol="BTCUSDT", interval="1s", open_time=start + dt.timedelta(seconds=s), close_time=start)
        rows.append(tuple(row[c] for c in schema.fieldNames()))
    src = _folder()
    spark.createDataFrame(rows, schema).write.parquet(f"{src}/part=0")
    bars.end_of_input_marker(spark, schema).write.parquet(f"{src}/part=1")
    minutes = bars.run_minute_bars(spark, f"{src}/part=*", _folder())
    assert sorted((r.minute - start).seconds // 60 for r in minutes.collect()) == [0, 1, 3]
    sessions = bars.run_capture_sessions(spark, f"{src}/part=*", _folder())
    assert sorted(r["bars"] for r in sessions.collect()) == [1, 4]


def test_json_is_one_whole_value(spark):
    # Texts made up to break the parser in one way each.
    good = ['{"a": 1}', " [1, 2] ", '{"a": 1, "a": 2}', "{}"]
    bad = ['{"a": 1} x', '{"a": 1} {"b": 2}', '{"a": 1}, {"b": 2}', "{'a': 1}", '{"a": ', "", None]
    rows = spark.createDataFrame([(t,) for t in good + bad], "payload string")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    assert [r[0] for r in rows.select(is_json()).collect()] == [True] * len(good) + [False] * len(bad)


def test_bars_that_close_after_the_first_run_are_kept(spark):
    raw = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "kline_rows").where("symbol like 'BTC%' and interval = '1d'")
    store, whole = _folder(), _folder()
    early, late = dt.datetime(2025, 9, 1), dt.datetime(2027, 6, 1)
    update_features(spark, raw.where("line_id % 2 = 0"), store, early)
    update_features(spark, raw.where("line_id % 2 = 1"), store, late)
    update_features(spark, raw, whole, late)
    columns = ["symbol", "interval", "open_time", "close"]
    got, expected = (sorted(map(tuple, read_features(spark, s).select(*columns).collect())) for s in (store, whole))
    assert got and got == expected


def test_untouched_series_stay_as_they_were(spark):
    raw = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "kline_rows").where("interval = '1d'")
    pair = F.upper(F.trim("symbol"))
    store, whole = _folder(), _folder()
    late = dt.datetime(2027, 6, 1)
    update_features(spark, raw.where((pair != "BTCUSDT") | (F.col("line_id") % 2 == 0)), store, late)
    update_features(spark, raw.where((pair == "BTCUSDT") & (F.col("line_id") % 2 == 1)), store, late)
    update_features(spark, raw, whole, late)
    written = spark.read.parquet(f"{store}/features").where("v = 1").select("symbol").distinct().collect()
    assert [r.symbol for r in written] == ["BTCUSDT"]
    got, expected = (sorted(map(tuple, read_features(spark, s).select("symbol", "open_time", "close", "sma_12d").collect()))
                     for s in (store, whole))
    assert len({r[0] for r in got}) > 1 and got == expected
