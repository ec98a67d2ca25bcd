"""Candle archives: every value comes back, and only the files asked for are opened (made-up candles)."""

from __future__ import annotations

import datetime as dt
import glob
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tickframe.plans.candles import CANDLE_COLUMNS
from tickframe.sources.archives import read_archives, write_archives

KINDS = {"symbol": "string", "interval": "string", "open_time": "timestamp", "close_time": "timestamp"}


def test_archives_give_back_what_was_saved(spark, scratch):
    rows = []
    for i, symbol in enumerate(["AB", "", "a/b", "ÄÖ漢", "_x=1 %2F", "A B"]):
        for day in range(0, 100, 7):
            time = dt.datetime(2025, 1, 1, 23, 59, 59, 123456) + dt.timedelta(days=day)
            row = dict.fromkeys(CANDLE_COLUMNS, 0.1 + i / 3 + day) | {
                "symbol": symbol, "interval": "1d" if day % 2 else "1h", "open_time": time, "close_time": time,
                "high": float("inf"), "low": 1e-300, "volume": -0.0}
            rows.append(tuple(row[c] for c in CANDLE_COLUMNS))
    clean = spark.createDataFrame(rows, ", ".join(f"`{c}` {KINDS.get(c, 'double')}" for c in CANDLE_COLUMNS))
    write_archives(clean, f"{scratch}/archive")
    key = lambda r: (r[CANDLE_COLUMNS.index("symbol")], r[CANDLE_COLUMNS.index("interval")], r[0].replace(day=1).date())
    assert len(glob.glob(f"{scratch}/archive/*/*/*/*.csv.gz")) == len(Counter(map(key, rows)))
    found = read_archives(spark, f"{scratch}/archive")
    assert sorted(map(repr, (tuple(r)[:-1] for r in found.collect()))) == sorted(map(repr, rows))
    assert found.where(F.col("archive_month") != F.trunc("open_time", "month")).count() == 0

    some = read_archives(spark, f"{scratch}/archive", ["", "a/b"], ["1d"], dt.date(2025, 2, 20), dt.date(2025, 3, 1))
    expected = [r for r in rows if key(r)[0] in ("", "a/b") and key(r)[1] == "1d" and key(r)[2].month in (2, 3)]
    assert sorted(map(repr, (tuple(r)[:-1] for r in some.collect()))) == sorted(map(repr, expected))
    assert len(some.select(F.input_file_name()).distinct().collect()) == len(set(map(key, expected)))
    plan = some._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    with pytest.raises(FileNotFoundError):
        read_archives(spark, f"{scratch}/none")


def test_a_pair_is_written_by_few_tasks(spark, scratch):
    days = spark.range(40 * 600).selectExpr("id % 40 AS pair", "timestamp'2024-01-01' + make_interval(0, 0, 0, int(id / 40)) AS open_time")
    made = {"symbol": F.format_string("P%02dUSDT", "pair"), "interval": F.lit("1d"), "close_time": F.col("open_time")}
    clean = days.select(*[made.get(c, F.col(c) if c == "open_time" else F.lit(1.5)).alias(c) for c in CANDLE_COLUMNS])
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_archives(clean, f"{scratch}/archive")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = [f.split("/")[-4:] for f in glob.glob(f"{scratch}/archive/*/*/*/*.csv.gz")]
    assert len(files) == len({tuple(f[:3]) for f in files}) == 40 * 20
    tasks = {f[3].split("-")[1] for f in files}
    assert len(tasks) > 1
    assert len({(f[0], f[3].split("-")[1]) for f in files}) < 40 + len(tasks)
