"""Each rule of the sentiment checks fires on a record made up to break it."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from tickframe.plans.sentiment import sentiment_feature_check, sentiment_input_check, series_features_unchecked
from tickframe.session import ensure_utc


def counts(report):
    rows = report.orderBy("rule_no").collect()
    assert [r.rule_no for r in rows] == list(range(1, len(rows) + 1))
    return {r.rule: r.violations for r in rows}


def test_records_before_cleaning(spark):
    ensure_utc(spark)
    day = 1735689600
    records = [
        ("20", "Extreme Fear", day), ("30", " Fear ", day + 86400), ("30", "fear", day + 86400), ("n/a", "Fear", day + 2 * 86400),
        ("101", "Greed", day + 3 * 86400), ("24.5", "Fear", day + 4 * 86400), ("50", "Neutral", "soon"),
    ]
    payload = json.dumps({"data": [{"value": v, "value_classification": c, "timestamp": str(t)} for v, c, t in records]})
    saved = spark.createDataFrame([(1, dt.datetime(2025, 2, 1), payload)], "payload_id long, fetched_at timestamp, payload string")
    assert counts(sentiment_input_check(saved)) == {
        "bad_date": 1, "non_numeric": 1, "out_of_range": 1, "bad_label": 1, "between_bands": 1, "duplicate_date": 2}


def test_features_before_publishing(spark):
    days = [(dt.date(2025, 1, 1) + dt.timedelta(days=d), v) for d, v in enumerate([10.0, 24.5, 50.0, 60.0, 80.0])]
    features = series_features_unchecked(spark.createDataFrame(days, "date date, fear_greed_value double"))
    assert counts(sentiment_feature_check(features)) == {
        "features_without_value": 0, "not_one_band": 1, "normalized_out_of_range": 0, "negative_distance": 0, "non_finite": 0}
    last = F.col("date") == days[-1][0]
    broken = features.withColumns({
        "fear_greed_value": F.when(~last, F.col("fear_greed_value")),
        "normalized_fear_greed": F.when(last, 1.5).otherwise(F.col("normalized_fear_greed")),
        "fear_greed_distance_from_neutral": F.when(last, -1.0).otherwise(F.lit(float("inf")))})
    assert counts(sentiment_feature_check(broken)) == {
        "features_without_value": 1, "not_one_band": 1, "normalized_out_of_range": 1, "negative_distance": 1, "non_finite": 4}
