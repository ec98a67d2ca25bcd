"""Deviations and conditions over the last rows of a series, for several window lengths at once.

Spark adds up a sliding frame anew for every row, so a row costs as much as all
its frames together are long.  Here only the shortest frame is added up.  Longer
windows are pooled from the short ones that ended 1, 2, ... short lengths earlier.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PART_ROWS = 12


def with_parts(df: DataFrame, w, longest: int, counted: Sequence[str], deviations: Sequence[str] = (),
               flags: Mapping[str, Column] | None = None) -> DataFrame:
    """Add summaries of the short windows that make up the last ``longest`` rows.

    ``w`` orders the rows.  ``counted`` and ``deviations`` name the columns of
    which ``is_full`` can then be asked, the latter also for
    ``window_deviation``, and ``flags`` the conditions for ``window_any``.
    """
    frame = w.rowsBetween(1 - PART_ROWS, 0)
    cells = [F.count(c).over(frame).alias(f"n_{c}") for c in dict.fromkeys([*counted, *deviations])]
    cells += [F.avg(c).over(frame).alias(f"mean_{c}") for c in deviations]
    cells += [F.var_pop(c).over(frame).alias(f"var_{c}") for c in deviations]
    cells += [F.max(F.coalesce(c, F.lit(False))).over(frame).alias(f"any_{name}") for name, c in (flags or {}).items()]
    df = df.withColumn("_part_0", F.struct(*cells))
    return df.withColumns({f"_part_{i}": F.lag("_part_0", i * PART_ROWS).over(w) for i in range(1, _count(longest))})


def _count(rows: int) -> int:
    if rows < PART_ROWS or rows % PART_ROWS:
        raise ValueError(f"a window must be a multiple of {PART_ROWS} rows")
    return rows // PART_ROWS


def _cells(name: str, rows: int) -> list[Column]:
    return [F.col(f"_part_{i}")[name] for i in range(_count(rows))]


def _mean(values: Sequence[Column]) -> Column:
    """Equal values give exactly that value."""
    return values[0] + sum((v - values[0] for v in values[1:]), F.lit(0.0)) / len(values)


def is_full(c: str, rows: int) -> Column:
    """True when each of the last ``rows`` rows exists and has a value."""
    return F.coalesce(reduce(Column.__and__, [n == PART_ROWS for n in _cells(f"n_{c}", rows)]), F.lit(False))


def window_deviation(c: str, rows: int) -> Column:
    """Sample standard deviation of the last ``rows`` values, null unless all exist."""
    means = _cells(f"mean_{c}", rows)
    middle = _mean(means)
    squares = sum(((m - middle) * (m - middle) for m in means), sum(_cells(f"var_{c}", rows), F.lit(0.0)))
    return F.when(is_full(c, rows), F.sqrt(squares * (PART_ROWS / (rows - 1))))


def window_any(name: str, rows: int) -> Column:
    """True when the condition holds in any of the last ``rows`` rows."""
    return reduce(Column.__or__, [F.coalesce(a, F.lit(False)) for a in _cells(f"any_{name}", rows)])
