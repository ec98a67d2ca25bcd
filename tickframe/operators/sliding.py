"""Medians over the rows around each row, for series of any length."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.operators.series import BLOCK, HOME, ROW, index_rows, with_halo

BLOCK_ROWS = 1 << 16


def nearest_distance(ordered: Sequence[float], middle: float, k: int) -> float:
    """The k-th smallest distance to ``middle`` in a sorted list.

    The k nearest values stand side by side; a binary search finds the first.
    """
    low, high = 0, len(ordered) - k
    while low < high:
        at = (low + high) // 2
        if middle - ordered[at] > ordered[at + k] - middle:
            low = at + 1
        else:
            high = at
    return max(abs(middle - ordered[low]), abs(ordered[low + k - 1] - middle))


def medians_around(values: Sequence[float], half_width: int) -> tuple[np.ndarray, np.ndarray]:
    """Median of the values up to ``half_width`` places away, and their median distance to it.

    The window's values stay sorted while it slides: one goes, one comes.
    """
    window = sorted(values[:half_width])
    medians, distances = np.empty(len(values)), np.empty(len(values))
    for i in range(len(values)):
        if i + half_width < len(values):
            insort(window, values[i + half_width])
        if i > half_width:
            del window[bisect_left(window, values[i - half_width - 1])]
        upper, lower = len(window) // 2, (len(window) - 1) // 2
        middle = medians[i] = window[upper] if upper == lower else window[lower] / 2 + window[upper] / 2
        far = nearest_distance(window, middle, upper + 1)
        distances[i] = far if upper == lower else far / 2 + nearest_distance(window, middle, upper) / 2
    return medians, distances


def add_centred_medians(df: DataFrame, keys: Sequence[str], order: str, value: str, half_width: int,
                        median: str, distance: str) -> DataFrame:
    """Add the median of ``value`` around each row, and the median distance of those values to it.

    Windows count rows of the series given by ``keys`` in ``order`` and are
    shorter at its ends.  Values must be finite, and (keys, order) unique.
    Series are cut into blocks that overlap by ``half_width`` rows.
    """
    columns = df.columns
    rows = with_halo(index_rows(df, keys, order), ROW, max(BLOCK_ROWS, 2 * half_width + 1), half_width, half_width)

    def slide(group: pa.Table) -> pa.Table:
        group = group.sort_by(ROW)
        found = medians_around(group[value].to_pylist(), half_width)
        for name, column in zip((median, distance), found):
            group = group.append_column(name, pa.array(column))
        return group.filter(group[HOME]).select([*columns, median, distance])

    out = T.StructType([*df.schema.fields, *[T.StructField(c, T.DoubleType()) for c in (median, distance)]])
    return rows.select(*columns, ROW, BLOCK, HOME).groupBy(*keys, BLOCK).applyInArrow(slide, out)
