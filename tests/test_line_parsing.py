"""Candle streams parse each text once, and only texts they need."""

from __future__ import annotations

from tickframe.session import ensure_utc
from tickframe.sources.tables import SCHEMAS
from tickframe.streaming.candles import last_versions


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_a_batch_is_parsed_once(spark):
    ensure_utc(spark)
    lines = spark.createDataFrame([], SCHEMAS["kline_rows"])
    spark.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation")
    try:
        # Two times and nine numbers.
        assert plan(last_versions(lines)).upper().count("RLIKE") == 11
    finally:
        spark.conf.unset("spark.sql.optimizer.excludedRules")
