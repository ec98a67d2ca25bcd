"""Candle reports against independent SQL over the sample tables."""

from __future__ import annotations

import pytest

from tickframe import jobs
from tickframe.plans import candles as C
from tests.conftest import assert_same_rows, data_dir, duck

CASES = [
    (jobs.candle_gap_report, C.CANDLE_GAP_REPORT_SQL),
    (jobs.candle_coverage_summary, C.CANDLE_COVERAGE_SUMMARY_SQL),
    (jobs.symbol_row_counts, C.SYMBOL_ROW_COUNTS_SQL),
    (jobs.missing_value_profile, C.MISSING_VALUE_PROFILE_SQL),
    (jobs.candle_cleaning_audit, C.CANDLE_CLEANING_AUDIT_SQL),
    (jobs.latest_candles, C.LATEST_CANDLES_SQL),
    (jobs.ema_series, C.EMA_SERIES_SQL),
    (jobs.restated_bars, C.RESTATED_BARS_SQL),
    (jobs.feed_freshness, C.FEED_FRESHNESS_SQL),
    (jobs.intraday_to_daily_bars, C.INTRADAY_TO_DAILY_BARS_SQL),
    (jobs.listing_window_violations, C.LISTING_WINDOW_VIOLATIONS_SQL),
    (jobs.volume_spike_alerts, C.VOLUME_SPIKE_ALERTS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_report_matches_sql(spark, folder, job, sql):
    got = job(spark, data_dir(folder)).collect()
    expected = duck(data_dir(folder)).execute(sql).fetchall()
    assert_same_rows(got, expected)
