"""Deduplication and duplicate counting."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _names(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str,
              where: Column | None = None) -> DataFrame:
    """Keep, per key, the row that is last in input order.

    ``order`` names the columns that spell input order (for example a line id,
    or a document id then array positions); the row with the greatest value
    wins.  This is an aggregate with a map-side partial step, so a key with
    many versions never gathers in one task before it is reduced.

    With ``where``, only rows meeting it compete, and keys with none are
    dropped.  This equals filtering first, but the condition is evaluated in
    the same projection as the columns it reads, so parsed columns are not
    recomputed by a filter pushed below that projection.
    """
    keys, order = _names(keys), _names(order)
    values = [c for c in df.columns if c not in keys]
    rank = F.struct(*order)
    if where is not None:
        rank = F.when(where, rank)
    last = F.max_by(F.struct(*values), rank).alias("_last")
    out = df.groupBy(*keys).agg(last)
    if where is not None:
        out = out.filter(F.col("_last").isNotNull())
    return out.select(*keys, "_last.*").select(*df.columns)


def duplicate_count(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: rows, distinct keys and surplus = rows - distinct keys."""
    per_key = df.groupBy(*_names(keys)).agg(F.count(F.lit(1)).alias("_n"))
    return per_key.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_keys"),
    ).withColumn("surplus", F.col("rows") - F.col("distinct_keys"))
