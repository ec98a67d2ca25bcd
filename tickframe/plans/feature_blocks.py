"""Features of one block of a candle series, with NumPy over whole columns.

A missing value is NaN here, and so is every ratio or window that touches one
or is not finite; at the end all of these become null.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from tickframe.operators.ema import decay
from tickframe.operators.series import HOME, ROW
from tickframe.operators.windows import PART_ROWS


def shifted(x: np.ndarray, rows: int) -> np.ndarray:
    """The value ``rows`` rows earlier, or later if negative."""
    out = np.full(len(x), np.nan)
    if rows < 0:
        out[:rows] = x[-rows:]
    else:
        out[rows:] = x[: max(len(x) - rows, 0)]
    return out


def ratio(num: np.ndarray, den: np.ndarray) -> np.ndarray:
    out = num / den
    return np.where(np.isfinite(out), out, np.nan)


def window_mean(x: np.ndarray, rows: int) -> np.ndarray:
    """Mean of the last ``rows`` values, added up from the oldest on."""
    out, ends = np.full(len(x), np.nan), len(x) - rows + 1
    if ends > 0:
        total = np.zeros(ends)
        for k in range(rows):
            total += x[k : k + ends]
        out[rows - 1 :] = total / rows
    return out


def _window_variance(x: np.ndarray, rows: int) -> np.ndarray:
    """Population variance of the last ``rows`` values, by Welford's updates."""
    out, ends = np.full(len(x), np.nan), len(x) - rows + 1
    if ends > 0:
        mean, squares = np.zeros(ends), np.zeros(ends)
        for k in range(rows):
            off = x[k : k + ends] - mean
            step = off / (k + 1)
            mean += step
            squares += off * (off - step)
        out[rows - 1 :] = squares / rows
    return out


def window_deviations(x: np.ndarray, lengths: Sequence[int]) -> list[np.ndarray]:
    """Sample standard deviation of the last values for each length, pooled from windows of ``PART_ROWS``."""
    mean, variance = window_mean(x, PART_ROWS), _window_variance(x, PART_ROWS)
    found = []
    for rows in lengths:
        if rows < PART_ROWS or rows % PART_ROWS:
            raise ValueError(f"a window must be a multiple of {PART_ROWS} rows")
        means = [shifted(mean, at) for at in range(0, rows, PART_ROWS)]
        middle = means[0] + sum(m - means[0] for m in means[1:]) / len(means)
        squares = sum(shifted(variance, at) for at in range(0, rows, PART_ROWS)) + sum((m - middle) ** 2 for m in means)
        found.append(np.sqrt(squares * (PART_ROWS / (rows - 1))))
    return found


def window_count(marks: np.ndarray, rows: int) -> np.ndarray:
    """How many of the last ``rows`` rows are marked."""
    total = np.append(0, np.cumsum(marks))
    return total[1:] - total[np.maximum(np.arange(len(marks)) - rows + 1, 0)]


def moving_average(x: np.ndarray, span: int) -> np.ndarray:
    """Exponential moving average from the first finite value on; others leave it as it is."""
    finite, weight, rows = np.isfinite(x), decay(span), 1
    first, averages = x[finite][:1], x[finite] * (1.0 - weight)
    averages[:1] = first
    # Each pass doubles the rows that an average takes in, until the next ones would weigh nothing.
    while rows < len(averages) and weight > 2.0**-100:
        averages[rows:] += weight * averages[:-rows]
        rows, weight = 2 * rows, weight * weight
    return np.append(np.nan, averages)[np.cumsum(finite)]


def row_features(o: np.ndarray, high: np.ndarray, low: np.ndarray, close: np.ndarray,
                 following: np.ndarray) -> dict[str, np.ndarray]:
    """The candle's shape, and the next close with the return it brings."""
    return {
        "high_low_range": ratio(high - low, close),
        "open_close_range": ratio(close - o, o),
        "body_size": ratio(np.abs(close - o), o),
        "upper_wick": ratio(high - np.fmax(o, close), o),
        "lower_wick": ratio(np.fmin(o, close) - low, o),
        "target_close_next_1d": following,
        "target_return_next_1d": ratio(following, close) - 1,
    }


def with_columns(block: pa.Table, found: dict[str, np.ndarray], columns: Sequence[str]) -> pa.Table:
    """``columns`` of the block's own rows, found or as they were."""
    values = {c: pa.array(np.where(np.isfinite(x), x, np.nan), from_pandas=True) for c, x in found.items()}
    return pa.table({c: values[c] if c in values else block[c] for c in columns}).filter(block[HOME])


def complete_rows(block: pa.Table, found: dict[str, np.ndarray], needed: Sequence[str], columns: Sequence[str]) -> pa.Table:
    """``columns`` of the block's own rows in which every ``needed`` number is known and finite."""
    whole = block[HOME].to_numpy()
    for c in needed:
        whole = whole & np.isfinite(found[c] if c in found else block[c].to_numpy())
    rows = block.select([c for c in columns if c not in found]).filter(pa.array(whole))
    return pa.table({c: found[c][whole] if c in found else rows[c] for c in columns})


def block_features(block: pa.Table, returns: Sequence[int], volatilities: Sequence[int], averages: Sequence[int],
                   spans: Sequence[int], volume_rows: int, with_flags: bool, columns: Sequence[str],
                   needed: Sequence[str] = ()) -> pa.Table:
    """``columns`` for the block's own rows; the others only lend their values.

    With ``needed`` only rows are kept in which all of these numbers are finite.
    """
    block = block.sort_by(ROW)
    number = lambda c: block[c].to_numpy().astype(float)
    o, high, low, close, volume = map(number, ("open", "high", "low", "close", "volume"))
    quote, trades = number("quote_asset_volume"), number("number_of_trades")
    with np.errstate(all="ignore"):
        following, previous = shifted(close, -1), shifted(close, 1)
        found = {f"return_{n}d": ratio(close, shifted(close, n)) - 1 for n in returns}
        growth = ratio(close, previous)
        log_return = found["log_return_1d"] = np.log(np.where(growth > 0, growth, np.nan))
        found |= {f"volatility_{n}d": x for n, x in zip(volatilities, window_deviations(log_return, volatilities))}
        found |= {f"sma_{n}d": window_mean(close, n) for n in averages}
        found |= {f"ema_{n}d": moving_average(close, n) for n in spans}
        found |= row_features(o, high, low, close, following)
        found |= {
            "volume_change_1d": ratio(volume, shifted(volume, 1)) - 1,
            "quote_volume_change_1d": ratio(quote, shifted(quote, 1)) - 1,
            "trade_count_change_1d": ratio(trades, shifted(trades, 1)) - 1,
        }
        mean, deviation = window_mean(volume, volume_rows), window_deviations(volume, [volume_rows])[0]
        found |= {f"volume_sma_{volume_rows}d": mean, f"volume_zscore_{volume_rows}d": ratio(volume - mean, deviation)}
        flags = _non_finite_flags(block, found, deviation, volatilities, averages, volume_rows) if with_flags else {}
    later = np.arange(1, block.num_rows + 1)
    block = block.append_column("label_time", block["close_time"].take(pa.array(later, mask=later == block.num_rows)))
    if needed:
        return complete_rows(block, found, needed, columns)
    for c, x in flags.items():
        block = block.append_column(f"_nf_{c}", pa.array(x))
    return with_columns(block, found, columns)


def _non_finite_flags(block: pa.Table, found: dict[str, np.ndarray], volume_deviation: np.ndarray,
                      volatilities: Sequence[int], averages: Sequence[int], volume_rows: int) -> dict[str, np.ndarray]:
    """Per feature, where IEEE arithmetic (as in a pandas pipeline) would yield inf or NaN."""
    names = ["open", "high", "low", "close", "volume", "quote_asset_volume", "number_of_trades"]
    value = {c: block[c].to_numpy().astype(float) for c in names}
    known = {c: block[c].is_valid().to_numpy() for c in names}
    flags = {c: known[c] & ~np.isfinite(value[c]) for c in names}

    def beside(c: str, rows: int) -> tuple[np.ndarray, np.ndarray]:
        return shifted(value[c], rows), shifted(known[c], rows) == 1

    def undefined(num: np.ndarray, den: np.ndarray, *given: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce(given) & ~np.isfinite(num / den)

    def in_window(marks: np.ndarray, present: np.ndarray, rows: int) -> np.ndarray:
        return (window_count(present, rows) == rows) & (window_count(marks, rows) > 0)

    o, high, low, close = (value[c] for c in names[:4])
    body = known["open"] & known["close"]
    for name in found:
        if name.startswith("return_"):
            before, there = beside("close", int(name[7:-1]))
            flags[name] = undefined(close, before, known["close"], there)
    before, there = beside("close", 1)
    growth = ratio(close, before)
    flags["log_return_1d"] = undefined(close, before, known["close"], there) | (there & (growth <= 0))
    flags |= {f"volatility_{n}d": in_window(flags["log_return_1d"], there, n) for n in volatilities}
    flags |= {f"sma_{n}d": in_window(flags["close"], known["close"], n) for n in averages}
    flags["high_low_range"] = undefined(high - low, close, known["high"], known["low"], known["close"])
    flags["open_close_range"] = undefined(close - o, o, body)
    flags["body_size"] = undefined(np.abs(close - o), o, body)
    flags["upper_wick"] = undefined(high - np.fmax(o, close), o, known["open"], known["high"])
    flags["lower_wick"] = undefined(np.fmin(o, close) - low, o, known["open"], known["low"])
    for name, c in (("volume_change_1d", "volume"), ("quote_volume_change_1d", "quote_asset_volume"),
                    ("trade_count_change_1d", "number_of_trades")):
        earlier, given = beside(c, 1)
        flags[name] = undefined(value[c], earlier, known[c], given)
    flags[f"volume_sma_{volume_rows}d"] = in_window(flags["volume"], known["volume"], volume_rows)
    flags[f"volume_zscore_{volume_rows}d"] = in_window(flags["volume"], known["volume"], volume_rows) | (volume_deviation == 0)
    following, there = beside("close", -1)
    flags["target_close_next_1d"] = there & ~np.isfinite(following)
    flags["target_return_next_1d"] = undefined(following, close, known["close"], there)
    return flags
