"""Series indexing, blocked EMA, keep-last, sinks and the split, against
brute-force versions on small built inputs (values are made up)."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tickframe.operators.dedupe import duplicate_count, keep_last
from tickframe.operators.ema import add_ema
from tickframe.operators.series import ROW, index_rows
from tickframe.sources import sinks


def brute_ema(xs, span):
    a = 2 / (span + 1)
    out, y = [], None
    for x in xs:
        if x is not None and math.isfinite(x):
            y = x if y is None else (1 - a) * y + a * x
        out.append(y)
    return out


def test_index_rows_matches_row_number(spark):
    rng = random.Random(7)
    rows = [("hot", i) for i in range(3000)] + [(f"k{j}", i) for j in range(5) for i in range(rng.randint(1, 40))]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k string, t int")
    idx = index_rows(df, ["k"], "t", partitions=7)
    got = {(r.k, r.t): (r[ROW], r._series_rows) for r in idx.collect()}
    counts = {}
    for k, _ in rows:
        counts[k] = counts.get(k, 0) + 1
    for (k, t), (row, n) in got.items():
        assert row == t and n == counts[k]


@pytest.mark.parametrize("block", [4, 7, 256])
def test_blocked_ema_matches_recurrence(spark, block):
    rng = random.Random(block)
    xs = [rng.uniform(50, 150) for _ in range(300)]
    xs[0] = float("inf")
    xs[17] = float("nan")
    xs[100] = float("-inf")
    rows = [("a", i, x) for i, x in enumerate(xs)] + [("b", i, float(i)) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, _row long, x double")
    out = add_ema(df, ["k"], "x", [1, 3, 12, 72], block_rows=block).filter(F.col("k") == "a")
    got = sorted(out.collect(), key=lambda r: r._row)
    for span in [1, 3, 12, 72]:
        want = brute_ema(xs, span)
        for r, w in zip(got, want):
            v = r[f"ema_{span}"]
            if w is None:
                assert v is None
            else:
                assert v == pytest.approx(w, rel=1e-10)


def test_keep_last_and_duplicate_count(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "z"), ("a", 2, "y"), ("b", 1, None), ("c", 5, "w")],
        "k string, line int, v string")
    assert sorted(tuple(r) for r in keep_last(df, ["k"], "line").collect()) == [
        ("a", 3, "z"), ("b", 1, None), ("c", 5, "w")]
    assert tuple(duplicate_count(df, ["k"]).first()) == (5, 3, 2)


def test_csv_round_trip_keeps_values(spark, scratch):
    # made-up text with quotes, commas, padding and a timestamp with microseconds
    rows = [(' padded "quoted", text ', 1.0000000001, dt.datetime(2025, 1, 2, 3, 4, 5, 123456)),
            (None, None, None), ("", -0.5, dt.datetime(2025, 1, 1))]
    df = spark.createDataFrame(rows, "s string, x double, t timestamp")
    sinks.write_csv(df, f"{scratch}/out")
    back = sinks.read_csv_typed(spark, f"{scratch}/out", df.schema)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)
