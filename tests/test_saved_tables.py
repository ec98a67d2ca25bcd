"""Jobs that save their table, stream deduplication, and odd feed input (made up)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tickframe import jobs
from tickframe.operators.ema import add_ema
from tickframe.plans import sentiment as S
from tickframe.sources.payloads import decode_sentiment_index, sentiment_documents
from tickframe.sources.tables import KLINE_TEXT_COLUMNS

from conftest import data_dir


def test_an_empty_result_leaves_earlier_output(spark, scratch):
    out = f"{scratch}/candles"
    saved = jobs.write_clean_candles(spark, data_dir("sf0.001"), out).count()
    assert saved > 0
    with pytest.raises(RuntimeError, match="no rows left"):
        jobs.write_clean_candles(spark, data_dir("sf0.001"), out, as_of="1990-01-01 00:00:00")
    assert spark.read.parquet(out).count() == saved
    assert jobs.write_clean_candles(spark, data_dir("sf0.001"), out).count() == saved


def test_rejected_documents_are_kept_apart(spark, scratch):
    table = jobs.write_clean_sentiment(spark, data_dir("sf0.001"), f"{scratch}/out", f"{scratch}/rejected")
    assert sorted(table.collect()) == sorted(jobs.clean_sentiment(spark, data_dir("sf0.001")).collect())
    documents = sentiment_documents(spark.read.parquet(f"{data_dir('sf0.001')}/sentiment_payloads.parquet"))
    rejected = documents.filter("reason is not null").select("payload_id", "reason")
    assert sorted(spark.read.parquet(f"{scratch}/rejected").collect()) == sorted(rejected.collect())


def test_one_odd_record_keeps_the_others(spark):
    record = {"value": "40", "value_classification": "Fear", "timestamp": "1735689600"}
    text = json.dumps({"data": [record, "odd", None, 7, {"value": 50}]})
    got = decode_sentiment_index(spark.createDataFrame([(1, text)], "payload_id long, payload string"))
    assert [(r.pos, r.value) for r in got.orderBy("pos").collect()] == [(0, 40), (1, None), (2, None), (3, None), (4, 50)]


def test_two_daily_bars_on_one_date_fail(spark):
    times = [dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 1, 12)]
    candles = spark.createDataFrame([("A", "1d", t) for t in times], "symbol string, interval string, open_time timestamp")
    scores = spark.createDataFrame([(dt.date(2025, 1, 1), 40.0)], "date date, fear_greed_value double")
    with pytest.raises(ValueError, match="repeated keys"):
        S.sentiment_grid_features(candles, scores, ["A"])
    assert S.sentiment_grid_features(candles.limit(1), scores, ["A"]).count() == 1


@pytest.mark.parametrize("span, gap", [(12, 300_000), (100_000, 10)])
def test_average_survives_a_long_run_of_infinite_values(spark, span, gap):
    first, later = 100.0, 200.0
    rows = spark.range(gap + 2).select(
        F.lit("a").alias("k"), F.col("id").alias("_row"),
        F.when(F.col("id") == 0, first).when(F.col("id") == gap + 1, later).otherwise(float("inf")).alias("x"))
    got = add_ema(rows, ["k"], "x", [span], ["ema"]).filter(F.col("_row").isin(0, gap, gap + 1)).orderBy("_row")
    a = 2 / (span + 1)
    assert [r.ema for r in got.collect()] == pytest.approx([first, first, first + a * (later - first)])
