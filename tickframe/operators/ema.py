"""Exponential moving average over whole series, computed block by block.

Recurrence, with a = 2/(span+1) and r = 1 - a:

    ema[first finite row] = x
    ema[t] = r * ema[t-1] + a * x[t]      for a finite x[t]
    ema[t] = ema[t-1]                     for a non-finite x[t] (skipped)

Spark has no built-in recursive window, and a fold over a growing list per row
is quadratic.  The recurrence is affine, so it splits into blocks of rows:

1. Inside a block, with f = running count of finite rows,
   ``local = r^f * running_sum(a * x * r^-f)`` is the EMA started from zero.
2. Each block reports its finite rows, its last ``local`` and its first finite x.
3. A block's closing state folds the blocks before it, found by their position
   among the *finite* rows of the series: only finite rows age the state, so
   however many skipped rows lie between, no block that matters is left out.
   Blocks whose values weigh less than 2^-100 add nothing to a double.
4. A block opens with the closing state of the block that ends where it starts,
   and ``ema = local + r^f * opening state``.

Rows must carry a dense 0-based position (``index_rows``).  All steps are
windows partitioned by (series, block) or small block tables, so no step
gathers a whole series in one task.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.functions.arithmetic import is_finite
from tickframe.operators.series import BLOCK, HOME, ROW, with_halo
from tickframe.session import shared_dir

EMA_BLOCK_ROWS = 256
# Blocks whose finite rows are summed together before their running totals.
COUNT_BLOCKS = 1 << 16
_NEGLIGIBLE_LOG = 100 * math.log(2.0)


def decay(span: int) -> float:
    if span < 1:
        raise ValueError("span must be at least 1")
    return (span - 1) / (span + 1)


def block_length(span: int) -> int:
    """Rows a block, growing with the span so that a state always folds few blocks."""
    return max(EMA_BLOCK_ROWS, 1 << (span - 1).bit_length())


def memory_rows(span: int) -> int:
    """Finite rows after which a value weighs less than 2^-100 of the state."""
    r = decay(span)
    return 1 if r == 0.0 else math.ceil(_NEGLIGIBLE_LOG / -math.log(r))


def add_ema(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    spans: Sequence[int],
    names: Sequence[str] | None = None,
    *,
    index: str = ROW,
    block_rows: int | None = None,
) -> DataFrame:
    """Add one EMA column per span, over each series ordered by ``index``."""
    names = list(names) if names is not None else [f"ema_{s}" for s in spans]
    by_length: dict[int, dict[str, int]] = {}
    for span, name in zip(spans, names):
        by_length.setdefault(block_rows or block_length(int(span)), {})[name] = int(span)
    for rows, members in by_length.items():
        df = _add_blocked(df, list(keys), value, members, index, rows)
    return df


def _add_blocked(df: DataFrame, keys: list[str], value: str, spans: dict[str, int],
                 index: str, block_rows: int) -> DataFrame:
    x = F.col(value)
    finite = F.coalesce(is_finite(x), F.lit(False))
    block = F.floor(F.col(index) / F.lit(block_rows)).cast("long")
    w = Window.partitionBy(*keys, "_eblk").orderBy(index).rowsBetween(Window.unboundedPreceding, 0)
    base = df.withColumn("_eblk", block).withColumn("_x", F.when(finite, x))
    base = base.withColumn("_f", F.count("_x").over(w))

    def local(span: int):
        r = decay(span)
        if r == 0.0:
            return F.last("_x", ignorenulls=True).over(w)
        return F.pow(F.lit(r), "_f") * F.sum(F.lit(1.0 - r) * F.col("_x") * F.pow(F.lit(r), -F.col("_f"))).over(w)

    base = base.select("*", *[F.coalesce(local(s), F.lit(0.0)).alias(f"_loc_{n}") for n, s in spans.items()])
    opening = _opening_states(base, keys, spans, index, block_rows)
    out = base.join(opening, [*keys, "_eblk"], "left")
    emas = []
    for name, span in spans.items():
        before = F.coalesce(f"_open_{name}", "_first_x")
        emas.append((F.col(f"_loc_{name}") + F.pow(F.lit(decay(span)), "_f") * before).alias(name))
    # Rows before the first finite value of a series have no average yet.
    started = (F.col("_f") > 0) | (F.col("_before") > 0)
    out = out.select(*df.columns, started.alias("_started"), *emas)
    return out.select(*df.columns, *[F.when(F.col("_started"), F.col(n)).alias(n) for n in spans])


def _opening_states(base: DataFrame, keys: list[str], spans: dict[str, int], index: str,
                    block_rows: int) -> DataFrame:
    """Per block: finite rows before it, its first finite value and the state it opens with."""
    blocks = base.groupBy(*keys, "_eblk").agg(
        F.max("_f").alias("_n"),
        F.min_by("_x", F.when(F.col("_x").isNotNull(), F.col(index))).alias("_first_x"),
        F.max_by(F.struct(*[f"_loc_{n}" for n in spans]), F.col(index)).alias("_last"),
    )
    # The block table is small and read several times; stored, it is computed once.
    shared_dir(base.sparkSession)
    blocks = _finite_rows_before(blocks.checkpoint(), keys)

    memory = max(memory_rows(s) for s in spans.values()) + block_rows
    filled = with_halo(blocks.filter("_n > 0"), "_before", max(1 << 20, 4 * memory), behind=memory)
    recent = Window.partitionBy(*keys, BLOCK).orderBy("_before").rangeBetween(-memory, 0)
    filled = filled.withColumn("_recent", F.collect_list(F.struct("_n", "_first_x", "_last")).over(recent))

    def closing(name: str, span: int):
        r = F.lit(decay(span))

        def step(state, b):
            return F.coalesce(state, b["_first_x"]) * F.pow(r, b["_n"]) + b["_last"][f"_loc_{name}"]

        return F.aggregate("_recent", F.lit(None).cast("double"), step).alias(f"_open_{name}")

    closed = filled.filter(F.col(HOME)).select(
        *keys, (F.col("_before") + F.col("_n")).alias("_before"), *[closing(n, s) for n, s in spans.items()]
    )
    return blocks.drop("_n", "_last").join(closed, [*keys, "_before"], "left")


def _finite_rows_before(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Add ``_before``, the finite rows of the series ahead of each block.

    Totals run over groups of blocks first, then inside each group.
    """
    blocks = blocks.withColumn("_group", F.floor(F.col("_eblk") / F.lit(COUNT_BLOCKS)).cast("long"))
    earlier = Window.partitionBy(*keys).orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    groups = blocks.groupBy(*keys, "_group").agg(F.sum("_n").alias("_total"))
    groups = groups.select(*keys, "_group", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_ahead"))
    inside = Window.partitionBy(*keys, "_group").orderBy("_eblk").rowsBetween(Window.unboundedPreceding, -1)
    return (
        blocks.join(groups, [*keys, "_group"])
        .withColumn("_before", F.col("_ahead") + F.coalesce(F.sum("_n").over(inside), F.lit(0)))
        .drop("_group", "_ahead")
    )
