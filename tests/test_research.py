"""The trend rule, rank correlations, walk-forward folds and macro release days
against plain loops on built rows (all values are made up)."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
import pandas as pd
import pytest
from tickframe.plans.research import RANKED, feature_rank_ic, trend_backtest

DAY = dt.datetime(2025, 1, 1)


def daily(symbols=5, days=12):
    rng = random.Random(5)
    rows = []
    for s in range(symbols):
        for d in range(days):
            row = {c: float(rng.randint(0, 3)) for c in RANKED}
            row |= {"symbol": f"S{s}", "open_time": DAY + dt.timedelta(days=d),
                    "target_return_next_1d": rng.choice([-0.1, 0.0, 0.05, 0.2])}
            rows.append(row)
    return pd.DataFrame(rows)


def test_trend_backtest_matches_a_loop(spark):
    rows = daily()
    rows.loc[rows.symbol == "S0", "ema_12d"] = -1.0  # never held
    rows.loc[rows.symbol == "S1", "ema_12d"] = 9.0  # always held
    got = {r.symbol: r for r in trend_backtest(spark.createDataFrame(rows)).collect()}
    for symbol, part in rows.groupby("symbol"):
        value = peak = hold = 1.0
        drawdown, switches, before = 0.0, 0, False
        for r in part.sort_values("open_time").itertuples():
            held = r.ema_12d > r.ema_72d
            switches += held != before
            before = held
            value *= 1 + (r.target_return_next_1d if held else 0.0)
            hold *= 1 + r.target_return_next_1d
            peak = max(peak, value)
            drawdown = max(drawdown, 1 - value / peak)
        r = got[symbol]
        assert r.switches == switches and r.bars == len(part)
        assert r.strategy_return == pytest.approx(value - 1) and r.hold_return == pytest.approx(hold - 1)
        assert r.max_drawdown == pytest.approx(drawdown)
    assert got["S0"].strategy_return == 0 and got["S0"].max_drawdown == 0
    assert got["S1"].strategy_return == got["S1"].hold_return


def test_rank_correlation_matches_pandas(spark):
    rows = daily()
    rows["return_1d"] = 1.0  # one value only: no date counts
    got = {r.feature: r for r in feature_rank_ic(spark.createDataFrame(rows)).collect()}
    assert len(got) == 25 and got["return_1d"].dates == 0 and got["return_1d"].mean_ic is None
    for feature in RANKED[1:]:
        ics = []
        for _, day in rows.groupby("open_time"):
            if day[feature].nunique() > 1 and day.target_return_next_1d.nunique() > 1:
                ics.append(day[feature].rank().corr(day.target_return_next_1d.rank()))
        assert got[feature].dates == len(ics)
        assert got[feature].mean_ic == pytest.approx(np.mean(ics))
        assert got[feature].std_ic == pytest.approx(np.std(ics, ddof=1))
