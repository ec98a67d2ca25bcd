"""Shared fixtures: a local Spark session and the folder of sample tables.

TEST_DATA_DIR names the folder that holds sf0.001, sf0.01 and sf0.1 (and odd,
a small copy of the tables with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["kline_rows", "market_payloads", "sentiment_payloads", "macro_payloads", "symbol_listing"]


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="tickframe-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch():
    return tempfile.mkdtemp(prefix="tickframe-case-")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with each raw table of ``folder`` as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def rounded(rows, places: int = 6):
    """Rows as sorted tuples with floats rounded, for order-free comparison."""
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                vals.append(None if v != v else round(v, places))
            else:
                vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=repr)


def assert_same_rows(got, expected, rel: float = 1e-9):
    """Row multisets equal, floats within a relative tolerance.

    Rows are matched after sorting on their non-float cells and floats
    rounded to 4 significant digits, so last-bit differences in summation
    order do not reorder them.
    """
    import math

    def key(r):
        return repr(tuple(
            (float(f"{v:.4g}") if isinstance(v, float) and math.isfinite(v) else v) for v in r))

    got, expected = sorted(map(tuple, got), key=key), sorted(map(tuple, expected), key=key)
    assert len(got) == len(expected)
    for g, e in zip(got, expected):
        assert len(g) == len(e)
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=rel, abs_tol=1e-9), (g, e)
            else:
                assert a == b, (g, e)
