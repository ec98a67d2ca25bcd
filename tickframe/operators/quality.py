"""Rule tables: named checks with violation counts, and a strict wrapper.

Each check set is one aggregate over the data, so a stage's rules cost one
pass and return a handful of counts to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rule_table(df: DataFrame, rules: Sequence[tuple[str, Column]], name_col: str = "rule",
               no_col: str = "rule_no", count_col: str = "violations", first_no: int = 1) -> DataFrame:
    """One row per rule, in the given order: (name, number, violations).

    Each rule is a Column holding that rule's count as an aggregate
    expression over ``df``.
    """
    agg = df.agg(*[F.coalesce(expr, F.lit(0)).cast("long").alias(f"_r{i}") for i, (_, expr) in enumerate(rules)])
    stack = F.stack(
        F.lit(len(rules)),
        *[x for i, (name, _) in enumerate(rules) for x in (F.lit(name), F.lit(i + first_no), F.col(f"_r{i}"))],
    ).alias(name_col, no_col, count_col)
    return agg.select(stack)


def require_clean(report: DataFrame, error=ValueError, what: str = "check") -> None:
    """Raise ``error`` naming the first rule with violations, if any."""
    rows = report.collect()
    for r in rows:
        if r["violations"]:
            raise error(f"{what} failed: {r[0]} has {r['violations']} violations")


def require_rows(df: DataFrame, what: str) -> None:
    """Raise ``RuntimeError`` when a stage has no rows left."""
    if df.isEmpty():
        raise RuntimeError(f"{what}: no rows left")
