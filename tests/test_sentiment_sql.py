"""Sentiment decoding, cleaning and daily features against independent SQL."""

from __future__ import annotations

import pytest

from tickframe import jobs
from tickframe.plans import sentiment as S
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (jobs.decode_sentiment_index, S.DECODE_SENTIMENT_INDEX_SQL),
    (jobs.clean_sentiment, S.CLEAN_SENTIMENT_SQL),
    (jobs.sentiment_series_features, S.SENTIMENT_SERIES_FEATURES_SQL),
    (jobs.sentiment_grid_features, S.SENTIMENT_GRID_FEATURES_SQL),
    (jobs.grid_check, S.GRID_CHECK_SQL),
    (jobs.sentiment_date_coverage_diff, S.SENTIMENT_DATE_COVERAGE_DIFF_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_sentiment_matches_sql(spark, folder, job, sql):
    if folder == "odd" and job is jobs.sentiment_grid_features:
        # the odd tables' daily grid has dates lacking a pair, which the job rejects
        with pytest.raises(ValueError, match="grid dates lack symbols"):
            job(spark, data_dir(folder)).collect()
        return
    got = job(spark, data_dir(folder)).collect()
    expected = duck(data_dir(folder)).execute(sql).fetchall()
    assert_same_rows(got, expected)
