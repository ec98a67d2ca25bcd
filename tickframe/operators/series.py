"""Row positions within long series, computed without gathering a series in one task.

A candle series (one symbol and bar interval) can hold a large share of all
rows, so a window partitioned by the series key alone would run that whole
series in a single task.  Instead:

``index_rows``
    range-partitions on (series key, time), so Spark splits a hot series over
    many tasks, numbers rows inside each task, and adds each task's offset
    within the series from a small per-task count table.  The sorted,
    numbered data is checkpointed so every later pass sees the same numbers.

``with_halo``
    cuts each series into fixed-size row blocks and copies the last
    ``behind`` rows of a block into the next one (and the first ``ahead`` rows
    into the previous one).  A window partitioned by (series key, block) then
    computes exact bounded-frame results for the block's own rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickframe.operators.joins import bounded_broadcast
from tickframe.session import shared_dir, shuffle_partitions

ROW = "_row"
SERIES_ROWS = "_series_rows"
BLOCK = "_block"
HOME = "_home"


def index_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    *,
    partitions: int | None = None,
    totals: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add ``_row`` (0-based position in its series by ``order``) and ``_series_rows``.

    Each of ``totals`` adds how many rows of the series meet its condition.
    Keys must be non-null and (keys, order) unique.
    """
    keys = list(keys)
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or shuffle_partitions(spark)
    part = F.spark_partition_id()
    staged = (
        df.repartitionByRange(n, *[F.col(k) for k in keys], F.col(order))
        .sortWithinPartitions(*keys, order)
        .withColumn("_part", part)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
        .checkpoint(eager=True)
    )
    counts = staged.groupBy("_part", *keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"),
        *[F.count_if(condition).alias(name) for name, condition in (totals or {}).items()],
    )
    before = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = counts.select(
        "_part",
        *keys,
        "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias(SERIES_ROWS),
        *[F.sum(name).over(whole).alias(name) for name in totals or {}],
    ).checkpoint(eager=True)
    offsets = bounded_broadcast(offsets)
    return (
        staged.join(offsets, ["_part", *keys])
        .withColumn(ROW, F.col("_offset") + F.col("_pos") - F.col("_first"))
        .drop("_part", "_pos", "_first", "_offset")
    )


def with_halo(
    df: DataFrame,
    index: str,
    block_rows: int | Column,
    behind: int | Column,
    ahead: int = 0,
) -> DataFrame:
    """Assign rows to blocks of ``block_rows`` by ``index``, with overlap copies.

    Adds ``_block`` (the block a copy belongs to) and ``_home`` (true for the
    copy in the row's own block).  Requires ``behind`` and ``ahead`` below
    ``block_rows``.  Lengths given as columns must be the same for a whole series.
    """
    lengths = [n for n in (block_rows, behind, ahead) if isinstance(n, int)]
    if min(lengths) < 0 or isinstance(block_rows, int) and max(lengths[1:]) >= block_rows:
        raise ValueError("halo must be smaller than the block")
    idx = F.col(index)
    blk = F.floor(idx / F.lit(block_rows)).cast("long")
    pos = F.pmod(idx, F.lit(block_rows))
    targets = F.array_compact(
        F.array(
            blk,
            F.when(pos >= block_rows - behind, blk + 1) if isinstance(behind, Column) or behind else F.lit(None).cast("long"),
            F.when((pos < ahead) & (blk > 0), blk - 1) if ahead else F.lit(None).cast("long"),
        )
    )
    return (
        df.withColumn("_home_block", blk)
        .withColumn(BLOCK, F.explode(targets))
        .withColumn(HOME, F.col(BLOCK) == F.col("_home_block"))
        .drop("_home_block")
    )


def block_window(keys: Sequence[str], index: str = ROW) -> Window:
    """Window over a series block built by ``with_halo``, ordered by position."""
    return Window.partitionBy(*keys, BLOCK).orderBy(index)
