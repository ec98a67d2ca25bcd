"""Cut long series wherever a running sum has grown by a given amount.

A piece starts after the row that ended the one before it, so where pieces end
depends on the whole series.  No task walks a whole series for that, though:

1. Running sums go by blocks of time first, then by rows inside a block.
2. The sums are cut into blocks of ``PIECES`` thresholds each.  Inside a block,
   every sum at which a piece could end points to where the next one would, and
   doubling those pointers tells where each chain leaves the block.  A chain can
   enter a block within its first threshold only, so few of them are kept.
3. A scan over these small tables finds the chain that is real.
4. Each block follows its own part of it and numbers its rows.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

PIECES = 64
BLOCK_SECONDS = 3600


def running_sum(df: DataFrame, key: str, time: str, order: Sequence[str], value: str, name: str) -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of the series, this row left out."""
    df = df.withColumn("_hour", F.floor(F.unix_micros(time) / (BLOCK_SECONDS * 1_000_000)))
    earlier = lambda *by: Window.partitionBy(*by).rowsBetween(Window.unboundedPreceding, -1)
    hours = df.groupBy(key, "_hour").agg(F.sum(value).alias("_sum"))
    hours = hours.select(key, "_hour", F.coalesce(F.sum("_sum").over(earlier(key).orderBy("_hour")), F.lit(0)).alias("_ahead"))
    inside = F.coalesce(F.sum(value).over(earlier(key, "_hour").orderBy(time, *order)), F.lit(0))
    return df.withColumn("_inside", inside).join(hours, [key, "_hour"]).withColumn(
        name, F.col("_ahead") + F.col("_inside")).drop("_hour", "_inside", "_ahead")


def chains(sums: np.ndarray, threshold: int, begin: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each sum at which a chain can enter the block: itself, the last end of its chain, and how many ends it has."""
    places = np.arange(len(sums))
    jump = np.searchsorted(sums, sums + threshold)
    jump = np.where(jump < len(sums), jump, places)  # the last of a chain points to itself
    ends = 1 + (jump > places)
    while (jump[jump] != jump).any():
        ends, jump = ends + ends[jump] - 1, jump[jump]
    entries = int(np.searchsorted(sums, begin + threshold)) + 1
    return sums[:entries], sums[jump[:entries]], ends[:entries]


def number_pieces(df: DataFrame, key: str, before: str, threshold: int, name: str) -> DataFrame:
    """Add the number, from 1, of the piece that each row lies in.

    ``before`` is the sum of the earlier rows' values, from ``running_sum``; a
    piece ends with the row that brings its own sum to ``threshold`` or more.
    Values must be whole, and none above ``threshold``.  The rows are read
    twice, so store them before.
    """
    width = threshold * PIECES
    df = df.withColumn("_block", F.floor(F.col(before) / width).cast("long"))
    kind = df.schema[key].dataType.simpleString()

    def enter(group: pa.Table) -> pa.Table:
        part = group["_block"][0].as_py()
        lists = [pa.array([c.tolist()], pa.list_(pa.int64()))
                 for c in chains(np.unique(group["_sum"].to_numpy()), threshold, part * width)]
        return pa.table([group["_key"][:1], pa.array([part]), *lists], names=["_key", "_block", "entry", "last", "ends"])

    sums = df.select(F.col(key).alias("_key"), "_block", F.col(before).alias("_sum"))
    tables = sums.groupBy("_key", "_block").applyInArrow(
        enter, f"_key {kind}, _block long, entry array<long>, last array<long>, ends array<long>")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block, the number of the piece open at its start and the sum that piece waits for."""
        series, waits, number = None, threshold, 1
        for batch in batches:
            found = []
            for of, entry, last, ends in zip(*(batch.column(c).to_pylist() for c in ("_key", "entry", "last", "ends"))):
                if of != series:
                    series, waits, number = of, threshold, 1
                found.append((waits, number))
                if (i := bisect_left(entry, waits)) < len(entry):
                    waits, number = last[i] + threshold, number + ends[i]
            waiting, numbers = (pa.array(c, pa.int64()) for c in (zip(*found) if found else ([], [])))
            yield pa.RecordBatch.from_arrays([batch.column("_key"), batch.column("_block"), waiting, numbers],
                                             ["_key", "_block", "_waits", "_open"])

    opened = tables.repartition("_key").sortWithinPartitions("_key", "_block").mapInArrow(
        scan, f"_key {kind}, _block long, _waits long, _open long")

    def number(group: pa.Table) -> pa.Table:
        own = group[before].to_numpy()
        sums, ends, waits = np.unique(own), [], group["_waits"][0].as_py()
        while (i := int(np.searchsorted(sums, waits))) < len(sums):
            ends.append(int(sums[i]))
            waits = ends[-1] + threshold
        numbers = group["_open"][0].as_py() + np.searchsorted(np.array(ends, dtype=np.int64), own, side="right")
        return group.select(kept).append_column(name, pa.array(numbers, pa.int64()))

    kept = [c for c in df.columns if c != "_block"]
    out = T.StructType([df.schema[c] for c in kept] + [T.StructField(name, T.LongType())])
    rows = df.join(opened, (df[key] == opened["_key"]) & (df["_block"] == opened["_block"])).select(df["*"], "_waits", "_open")
    return rows.groupBy(key, "_block").applyInArrow(number, out)
