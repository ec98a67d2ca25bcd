"""Market decoding, cleaning and features against independent SQL."""

from __future__ import annotations

import pytest

from tickframe import jobs
from tickframe.plans import market as M
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (jobs.decode_market_chart, M.DECODE_MARKET_CHART_SQL),
    (jobs.clean_market_chart, M.CLEAN_MARKET_CHART_SQL),
    (jobs.market_features, M.MARKET_FEATURES_SQL),
    (jobs.market_cleaning_audit, M.MARKET_CLEANING_AUDIT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_market_matches_sql(spark, folder, job, sql):
    got = job(spark, data_dir(folder)).collect()
    expected = duck(data_dir(folder)).execute(sql).fetchall()
    assert_same_rows(got, expected)
