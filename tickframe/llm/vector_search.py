"""Exact nearest vectors by inner product, found through score histograms.

Vectors are packed into blocks.  Each pass scores every block of candidates
against every block of queries with one matrix product and counts the scores
of each query in 64 bins.  Summed over all blocks, the counts tell which bin
holds the k-th best score; the next pass splits that bin, until its width is
one.  A last pass keeps the scores that reach the k-th value, and ties go to
the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tickframe.llm.tables import bound_batches, staged

SCALE = 256
BINS = 64
QUERY_BLOCK = 4096
SCORED_AT_ONCE = 1 << 21
# Products of vectors whose squared lengths stay below this are exact as doubles.
PLAIN = 1 << 52
MOST = (1 << 63) - 1
_UNSEEN = -MOST - 1
PACKS_AT_ONCE = 64


def whole_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(matrix, usable): each component x as floor(256 * x), zeros after a short vector's end.

    These whole numbers are kept as doubles, which hold them exactly at any size.
    """
    sizes = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    x = np.zeros((len(column), int(sizes.max(initial=0))))
    rows = np.repeat(np.arange(len(column)), sizes)
    x[rows, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    usable = column.is_valid().to_numpy(zero_copy_only=False) & np.isfinite(x).all(axis=1)
    largest = np.finfo(np.float64).max / SCALE
    return np.floor(SCALE * np.clip(np.where(usable[:, None], x, 0), -largest, largest)), usable


def squared_lengths(x: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (x * x).sum(axis=1)


def inner_products(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Exact products of all rows of whole numbers, at most ``MOST`` in size.

    Rows too long for exact doubles are multiplied as Python's integers.
    """
    size_q, size_x = squared_lengths(q), squared_lengths(x)
    long_q, long_x = size_q >= PLAIN, size_x >= PLAIN
    if not long_q.any() and not long_x.any():
        kind = np.float32 if max(size_q.max(initial=0), size_x.max(initial=0)) < 1 << 24 else np.float64
        return (q.astype(kind) @ x.astype(kind).T).astype(np.int64)
    found = (np.where(long_q[:, None], 0, q) @ np.where(long_x[:, None], 0, x).T).astype(np.int64)
    whole = lambda rows: [[int(v) for v in row] for row in rows.tolist()]
    product = lambda a, b: max(-MOST, min(MOST, sum(map(mul, a, b))))
    if long_q.any():
        every = whole(x)
        found[long_q] = [[product(a, b) for b in every] for a in whole(q[long_q])]
    if long_x.any():
        found[:, long_x] = [[product(a, b) for b in whole(x[long_x])] for a in whole(q)]
    return found


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each batch of vectors."""
    for batch in batches:
        x, usable = whole_vectors(batch.column(1))
        usable &= batch.column(0).is_valid().to_numpy(zero_copy_only=False)
        ids = batch.column(0).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64)[usable]
        order = np.argsort(ids, kind="stable")
        x = x[usable][order]
        if len(ids):
            yield pa.RecordBatch.from_arrays([
                pa.array([ids[order].tobytes()]), pa.array([x.tobytes()]), pa.array([x.shape[1]], pa.int32()),
                pa.array([int(longest) if (longest := squared_lengths(x).max()) < PLAIN else MOST])], ["ids", "vectors", "dims", "most"])


def _single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x, usable = whole_vectors(batch.column(1))
        keep = pa.array(usable)
        yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()).filter(keep),
                                          pa.array([row.tobytes() for row in x[usable]], pa.binary())], ["query_id", "vector"])


def _scores(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(candidate ids, query ids, scores, tops, widths), a part of the candidates at a time."""
    for row in range(len(batch)):
        get = lambda name: batch.column(name)[row]
        ids, dims = np.frombuffer(get("ids").as_py(), dtype=np.int64), get("dims").as_py()
        x = np.frombuffer(get("vectors").as_py(), dtype=np.float64).reshape(len(ids), dims)
        queries = get("queries").values
        packed = [np.frombuffer(v.as_py(), dtype=np.float64) for v in queries.field("vector")]
        q = np.zeros((len(packed), max(dims, *map(len, packed))))
        for i, v in enumerate(packed):
            q[i, : len(v)] = v
        q = q[:, :dims]
        own, tops, widths = (queries.field(n).to_numpy() for n in ("query_id", "top", "width"))
        step = max(1, SCORED_AT_ONCE // len(packed))
        for begin in range(0, len(ids), step):
            part = ids[begin : begin + step]
            scores = inner_products(q, x[begin : begin + step])
            at = np.searchsorted(part, own)
            for i in np.flatnonzero((at < len(part)) & (part[np.minimum(at, len(part) - 1)] == own)):
                scores[i, part == own[i]] = _UNSEEN
            yield part, own, scores, tops, widths


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, own, scores, tops, widths in _scores(batch):
            # Without a sign, the distance of any two scores fits 64 bits.
            bins = (tops[:, None] - scores).view(np.uint64) // widths[:, None].astype(np.uint64)
            inside = (scores <= tops[:, None]) & (scores > _UNSEEN) & (bins < BINS)
            flat = (bins.astype(np.int64) + np.arange(len(own))[:, None] * BINS)[inside]
            counts = np.bincount(flat, minlength=len(own) * BINS)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(counts), BINS).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([pa.array(own), lists], ["query_id", "counts"])


def _reaching(k: int):
    """Scores of at least ``top``; of each part only what can be among the k best."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, own, scores, tops, _ in _scores(batch):
                rows, columns = np.nonzero((scores >= tops[:, None]) & (scores > _UNSEEN))
                order = np.lexsort((ids[columns], -scores[rows, columns], rows))
                rows, columns = rows[order], columns[order]
                best = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
                rows, columns = rows[best], columns[best]
                yield pa.RecordBatch.from_arrays([pa.array(own[rows]), pa.array(ids[columns]), pa.array(scores[rows, columns])],
                                                 ["query_id", "vec_id", "score"])
    return run


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best candidates of each query.

    Needs columns ``vec_id`` and ``embedding``.  Candidates are all rows but
    those with the query's own id; a query with fewer candidates gets them all.
    Scores are exact inner products of floor(256 * x); one that does not fit a
    long counts as the largest or smallest that does.  Vectors that are null or
    hold a null or non-finite component take no part, nor do rows without an
    id.  A shorter vector counts as followed by
    zeros.  A repeated candidate row counts each time, a repeated query once.
    """
    spark = vectors.sparkSession
    bound_batches(spark)
    rows = vectors.select("vec_id", "embedding")
    packed = staged(rows.mapInArrow(_packed, "ids binary, vectors binary, dims int, most long"), "packed-vectors")
    most, packs = packed.agg(F.coalesce(F.max("most"), F.lit(0)), F.count("*")).first()
    width = -(-(2 * most + 1) // BINS)
    queries = staged(vectors.where(is_query & F.col("vec_id").isNotNull()).select("vec_id", "embedding")
                     .mapInArrow(_single, "query_id long, vector binary").groupBy("query_id").agg(F.min("vector").alias("vector"))
                     .select("*", F.lit(most).alias("top"), F.lit(width).alias("width"), F.lit(0).cast("long").alias("above")), "queries")
    blocks = queries.count() // QUERY_BLOCK + 1
    parts = packs // PACKS_AT_ONCE + 1

    def paired(queries: DataFrame) -> DataFrame:
        """Every pack of candidates beside every block of queries.

        The packs are dealt into parts, so that no task gets all candidates of a block.
        """
        grouped = (queries.groupBy(F.pmod(F.xxhash64("query_id"), F.lit(blocks)).alias("block"))
                   .agg(F.collect_list(F.struct("query_id", "vector", "top", "width")).alias("queries")))
        each = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
        dealt = packed.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts))).withColumn("block", each(blocks))
        return dealt.join(grouped.withColumn("part", each(parts)), ["block", "part"])

    while True:
        counts = (paired(queries).mapInArrow(_histograms, "query_id long, counts array<long>")
                  .groupBy("query_id").agg(F.array(*[F.sum(F.col("counts")[i]) for i in range(BINS)]).alias("counts")))
        # The bin in which the k-th best score falls; without k scores, the lowest.
        running = F.aggregate("counts", F.struct(F.col("above").alias("seen"), F.lit(0).alias("bin"), F.col("above").alias("before")), lambda s, n: F.when(
            s["seen"] >= k, s).otherwise(F.struct((s["seen"] + n).alias("seen"), (s["bin"] + 1).alias("bin"), s["seen"].alias("before"))))
        found = queries.join(counts, "query_id").withColumn("at", running)
        top = (F.col("top") - (F.col("at.bin") - 1) * F.col("width").cast("decimal(20,0)")).cast("long")
        queries = staged(found.select("query_id", "vector", top.alias("top"),
                                      F.lit(-(-width // BINS)).alias("width"), F.col("at.before").alias("above")), "queries")
        if width == 1:
            break
        width = -(-width // BINS)
    best = paired(queries).mapInArrow(_reaching(k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
