"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest side shipped whole to every task: a row cap and a byte cap, the
# bytes estimated from the row count and the schema's fixed-width sizes.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 64 << 20


def _type_bytes(t: T.DataType) -> int:
    """Spark's default size estimate of a value of type ``t``."""
    if isinstance(t, T.StructType):
        return sum(_type_bytes(f.dataType) for f in t.fields)
    if isinstance(t, (T.ByteType, T.BooleanType)):
        return 1
    if isinstance(t, T.ShortType):
        return 2
    if isinstance(t, (T.IntegerType, T.FloatType, T.DateType)):
        return 4
    if isinstance(t, (T.LongType, T.DoubleType, T.TimestampType, T.TimestampNTZType)):
        return 8
    if isinstance(t, T.StringType):
        return 20
    return 100


def estimated_row_bytes(df: DataFrame) -> int:
    """Rough in-memory bytes per row: Spark's default size of each column type."""
    return sum(_type_bytes(f.dataType) for f in df.schema.fields) + 8


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast only when its size is proven small.

    The count is an action, so call this on small, already-materialised
    tables (aggregates, checkpoints, daily series).  Above either limit the
    side is left for a shuffle join.
    """
    n = df.count()
    small = n <= max_rows and n * estimated_row_bytes(df) <= max_bytes
    return F.broadcast(df) if small else df


def asof_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
              max_age: int, ties: Sequence[str] = (), block: int = 3600) -> DataFrame:
    """Every row of ``left`` with the last row of ``right`` before it, as a struct ``match``.

    A match has the same keys and the greatest ``right_time`` that is earlier
    than ``left_time``, not equal to it, and at most ``max_age`` seconds
    earlier; of equal times, the greatest ``ties``.  Rows of ``left`` without
    one, or without a time or a key, stay with a null ``match``.

    Time is cut into blocks of ``block`` seconds (``max_age`` at least), so a
    key with many rows is many tasks' work.  The rows of ``right`` that can
    still match in the next block are copied into it.
    """
    width = max(int(block), int(max_age), 1) * 1_000_000
    age = int(max_age) * 1_000_000
    names = [f"_key{i}" for i in range(len(keys))]

    def timed(df: DataFrame, time: str, row: str, side: int) -> DataFrame:
        at = F.unix_micros(F.col(time))
        return df.select(*[F.col(k).alias(n) for k, n in zip(keys, names)], F.struct(*df.columns).alias(row),
                         at.alias("_at"), F.floor(at / width).alias("_block"), F.lit(side).alias("_side"))

    rows = timed(left, left_time, "_left", 0)
    # A row of equal time comes after those of ``left``, so it can't match them.
    found = timed(right, right_time, "match", 1).where(F.col("_at").isNotNull())
    carried = F.col("_at") + age >= (F.col("_block") + 1) * width
    found = found.withColumn("_block", F.explode(
        F.when(carried, F.array("_block", F.col("_block") + 1)).otherwise(F.array("_block"))))
    both = rows.unionByName(found, allowMissingColumns=True)
    order = ["_at", "_side", *[F.col(f"match.{c}") for c in ties]]
    last = F.last("match", ignorenulls=True).over(Window.partitionBy(*names, "_block").orderBy(*order))
    recent = F.col("_at") - F.unix_micros(f"_match.{right_time}") <= age
    for n in names:
        recent &= F.col(n).isNotNull()
    return both.withColumn("_match", last).where("_side = 0").select("_left.*", F.when(recent, F.col("_match")).alias("match"))


def interval_join(points: DataFrame, intervals: DataFrame, keys: Sequence[str], time: str, start: str, end: str,
                  bucket: int = 3600) -> DataFrame:
    """All pairs of a point and an interval with the same keys that holds it: start <= time < end.

    Both sides meet in buckets of ``bucket`` seconds.  A long interval is split
    over all its buckets and a point lies in one, so each pair comes once and
    no bucket sees more than its own time.  The sides may share no column but
    the keys.
    """
    width = int(bucket) * 1_000_000
    at = lambda c: F.unix_micros(F.col(c))
    dealt = intervals.where(F.col(start) < F.col(end)).withColumn(
        "_bucket", F.explode(F.sequence(F.floor(at(start) / width), F.floor((at(end) - 1) / width))))
    held = (F.col(time) >= F.col(start)) & (F.col(time) < F.col(end))
    return points.withColumn("_bucket", F.floor(at(time) / width)).join(dealt, [*keys, "_bucket"]).where(held).drop("_bucket")
