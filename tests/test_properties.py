"""Properties: results do not depend on partitioning, and appending later
bars leaves earlier features unchanged."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tickframe.plans import candles as C
from tickframe.sources.tables import read_table
from tests.conftest import assert_same_rows, data_dir


def test_features_do_not_depend_on_partition_count(spark):
    raw = read_table(spark, data_dir("sf0.001"), "kline_rows")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        few = C.candle_features(C.clean_candles(raw.repartition(2))).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = C.candle_features(C.clean_candles(raw.repartition(11))).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert_same_rows(few, many, rel=1e-12)


def test_appending_later_bars_keeps_earlier_features(spark):
    raw = read_table(spark, data_dir("sf0.001"), "kline_rows")
    clean = C.clean_candles(raw).filter(F.col("interval") == "1d")
    cut = dt.datetime(2025, 9, 1)
    early = C.candle_features(clean.filter(F.col("open_time") < cut), trim=False)
    full = C.candle_features(clean, trim=False).filter(F.col("open_time") < cut)
    # the last early bar has no next bar yet, so its targets may differ
    targets = ["target_close_next_1d", "target_return_next_1d"]
    a = early.drop(*targets).collect()
    b = full.drop(*targets).collect()
    assert len(a) > 0
    assert_same_rows(a, b, rel=1e-12)
