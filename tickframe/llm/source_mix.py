"""Order documents so that their sources come in target shares.

Each source's documents are dealt into blocks of equal text.  A source of
weight w is due one block in every 1/w slots: its k-th block may start at slot
floor(k/w) and must be placed before slot ceil((k+1)/w).  Taking the released
block with the earliest deadline for each slot keeps every source less than
one block from its share at any time.

Weights are taken as exact fractions, so the distance from the shares does not
grow with the schedule.  Blocks are scheduled, never single documents.  When a source runs out, the others share its
slots from there on in proportion to their weights.  Every document is placed
exactly once.  A document longer than a block takes up the blocks it spans, and
the slots of those that begin inside it stay empty.
"""

from __future__ import annotations

import heapq
from fractions import Fraction
from math import lcm

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

BUCKET_DOCS = 2_000


def schedule(weights: dict[str | None, float], blocks: dict[str | None, int]) -> dict[str | None, list[int]]:
    """The slot of each block of each source, by earliest deadline.

    When a source has placed its last block, release times and deadlines of the
    others start anew with the shares that are left.
    """
    exact = {s: Fraction(weights[s]) for s in blocks}
    common = lcm(*(w.denominator for w in exact.values()))
    parts = {s: int(w * common) for s, w in exact.items()}
    slots: dict[str | None, list[int]] = {s: [] for s in blocks}
    slot = 0
    while active := [s for s in blocks if len(slots[s]) < blocks[s]]:
        total = sum(parts[s] for s in active)
        placed = [0] * len(active)
        waiting = [(0, i) for i in range(len(active))]
        ready: list[tuple[int, int]] = []
        start, ended = slot, False
        while not ended:
            while waiting and waiting[0][0] <= slot - start:
                i = heapq.heappop(waiting)[1]
                heapq.heappush(ready, (-((placed[i] + 1) * -total // parts[active[i]]), i))
            i = heapq.heappop(ready)[1]
            own = slots[active[i]]
            own.append(slot)
            placed[i] += 1
            slot += 1
            heapq.heappush(waiting, (placed[i] * total // parts[active[i]], i))
            ended = len(own) == blocks[active[i]]
    return slots


def smoothed_weights(sizes: dict[str | None, int], power: float) -> dict[str | None, float]:
    """Shares by size to a power: 1 keeps the sizes' own shares, 0 makes all equal."""
    return {s: n**power for s, n in sizes.items()}


def mix_sources(docs: DataFrame, weights: dict[str | None, float] | None = None, power: float = 0.5,
                block_chars: int = 100_000, seed: int = 0) -> DataFrame:
    """(doc_id, source, block, slot, place) for every row of ``docs``.

    Reading by slot, then place, gives the mix.  ``weights`` are the sources'
    target shares of the text; without them shares follow ``smoothed_weights``
    with ``power``.  A null source is a source of its own, and one that
    ``weights`` lacks raises ValueError.  Documents of a source come in an
    order drawn from ``seed``; null and empty texts count as one character.
    The sources themselves, not their documents, must be few enough for this
    process: thousands, not millions.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long"), "source", F.greatest(F.coalesce(F.length("text"), F.lit(0)), F.lit(1)).alias("chars"),
                       F.xxhash64(F.lit(seed), "doc_id").alias("draw"))
    totals = {r["source"]: (r["chars"], r["n"]) for r in rows.groupBy("source").agg(F.sum("chars").alias("chars"), F.count("*").alias("n")).collect()}
    if weights is None:
        weights = smoothed_weights({s: chars for s, (chars, _) in totals.items()}, power)
    if missing := [s for s in totals if not weights.get(s, 0) > 0]:
        raise ValueError(f"no positive weight for sources {missing[:5]}")
    plan = schedule(weights, {s: (chars - 1) // block_chars + 1 for s, (chars, _) in totals.items()})
    # Arrow tables need no Python workers, which would stay in memory beside those of the other steps.
    sources = spark.createDataFrame(pa.table({
        "s": pa.array(plan, pa.string()),
        "number": pa.array(range(len(plan)), pa.int64()),
        "buckets": pa.array([totals[s][1] // BUCKET_DOCS + 1 for s in plan], pa.int64())}))
    slots = spark.createDataFrame(pa.table({
        "number": pa.array([i for i, own in enumerate(plan.values()) for _ in own], pa.int64()),
        "block": pa.array([k for own in plan.values() for k in range(len(own))], pa.int64()),
        "slot": pa.array([slot for own in plan.values() for slot in own], pa.int64())}))

    # A source may hold a large part of all rows: running sums are taken in
    # buckets of it, each moved on by what the buckets before it hold.
    dealt = (rows.join(F.broadcast(sources), F.col("source").eqNullSafe(F.col("s")))
             .withColumn("bucket", F.pmod(F.shiftrightunsigned("draw", 8), F.col("buckets"))))
    before = (dealt.groupBy("source", "bucket").agg(F.sum("chars").alias("chars"))
              .select("source", "bucket", F.coalesce(F.sum("chars").over(
                  Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("moved")))
    inside = Window.partitionBy("source", "bucket").orderBy("draw", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    placed = dealt.withColumn("before", F.coalesce(F.sum("chars").over(inside), F.lit(0))).alias("d").join(
        before.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source")) & (F.col("d.bucket") == F.col("b.bucket")))
    position = F.col("before") + F.col("moved")
    blocks = placed.select("doc_id", "d.source", "number", F.floor(position / block_chars).alias("block"), (position % block_chars).alias("place"))
    return blocks.join(slots, ["number", "block"]).select("doc_id", "source", "block", "slot", "place")


def with_mix_places(rows: DataFrame, docs: DataFrame, **options) -> DataFrame:
    """``rows`` with the slot and place that the mix of ``docs`` gives to their doc_id.

    Sorting by slot, place and doc_id restores the mix from a table read in any order.
    """
    owner = "__mix_doc_id"
    places = (mix_sources(docs, **options).groupBy(F.col("doc_id").alias(owner)).agg(F.min(F.struct("slot", "place")).alias("at"))
              .select(owner, "at.slot", "at.place"))
    return rows.join(places, rows["doc_id"].eqNullSafe(F.col(owner))).drop(owner)


def in_mixed_order(docs: DataFrame, partitions: int, **options) -> DataFrame:
    """The rows of ``docs``, partition after partition in the order of the mix.

    Writing the result keeps the order in the names of its files.  Rows that
    share a doc_id share their first place.
    """
    at, owner = "__mix_place", "__mix_doc_id"
    places = mix_sources(docs, **options).groupBy(F.col("doc_id").alias(owner)).agg(F.min(F.struct("slot", "place")).alias(at))
    slots = places.agg(F.max(f"{at}.slot")).first()[0] or 0
    return (docs.join(places, docs["doc_id"].eqNullSafe(F.col(owner)))
            .repartitionById(partitions, F.floor(F.col(f"{at}.slot") * partitions / (slots + 1)).cast("int"))
            .sortWithinPartitions(at, owner).drop(at, owner))
