"""Near-duplicate documents by SetSketch registers.

1. Every text becomes the set of its word shingles and a sketch: one register
   per hash function, the logarithm (base slightly above 1) of the smallest
   exponentially distributed hash value, truncated to 16 bits.  Registers of
   a union are the larger ones of both, so sketches merge.
2. Documents with the same set are represented by the smallest id.
3. Four registers packed into one integer are a band.  Within a bucket of
   equal bands, the likelihood of the two sketches says which pairs may be
   similar enough; only a spanning forest of these leaves the task.
4. Groups joined by such pairs are verified on their whole shingle sets, and
   links that hold are joined to components.

Large buckets and groups are dealt into blocks, and each pair of blocks is
one unit of work, so no task holds a whole group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.components import connected_components
from tickframe.llm.shingles import shingle_sets
from tickframe.llm.tables import bound_batches, staged, text_bytes

BANDS = 28
ROWS = 4
REGISTERS = BANDS * ROWS
BASE = 1.001
RATE = 20.0
# At similarity 0.85 the estimate from 112 registers has a standard deviation
# of 0.034; pairs are verified from six of them below the wanted similarity.
MARGIN = 0.2
BLOCK_ROWS = 256
BLOCK_BYTES = 4 << 20

_rng = np.random.Generator(np.random.PCG64(20))
_FACTORS = _rng.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _rng.integers(0, 1 << 63, REGISTERS, dtype=np.uint64)

SKETCH_SCHEMA = "doc_id long, n_shingles long, set_hash binary, registers binary"


def registers(sets: list[np.ndarray]) -> np.ndarray:
    """One row of 16-bit registers for each non-empty set of hashes."""
    starts = np.cumsum([0] + [len(s) for s in sets[:-1]])
    hashes = np.concatenate(sets)
    low = np.empty((len(sets), REGISTERS), dtype=np.uint64)
    for i in range(REGISTERS):
        low[:, i] = np.minimum.reduceat(hashes * _FACTORS[i] + _OFFSETS[i], starts)
    exponential = -np.log1p(-(low.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16)) / RATE
    return np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 65535).astype(np.uint16)


def maybe_similar(x: np.ndarray, y: np.ndarray, nx: np.ndarray, ny: np.ndarray, least: float) -> np.ndarray:
    """Whether the most likely similarity of sketched sets is ``least`` or more.

    The likelihood of the counts of larger, smaller and equal registers is
    concave in the similarity, so its slope at ``least`` decides.
    """
    above, below = (x > y).sum(axis=1), (x < y).sum(axis=1)
    equal = x.shape[1] - above - below
    u, v = nx / (nx + ny), ny / (nx + ny)
    step = (BASE - 1) / BASE
    chance = lambda t: -np.log1p(-t * step) / np.log(BASE)
    slope = lambda t: step / ((1 - t * step) * np.log(BASE))
    up, down = u - v * least, v - u * least
    possible = (up > 0) & (down > 0)
    up, down = np.where(possible, up, 0.5), np.where(possible, down, 0.5)
    gain_up, gain_down = -v * slope(up), -u * slope(down)
    same = np.maximum(1 - chance(up) - chance(down), 1e-12)
    total = above * gain_up / chance(up) + below * gain_down / chance(down) - equal * (gain_up + gain_down) / same
    return possible & (total >= 0)


def join_labels(labels: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Union of the groups of rows i and j; a label is the group's first row."""
    while len(i):
        a, b = labels[i], labels[j]
        apart = a != b
        i, j, a, b = i[apart], j[apart], a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(up := labels[labels], labels):
            labels = up
    return labels


def _members(column: pa.Array) -> tuple[np.ndarray, dict[str, pa.Array]]:
    """Group number of each list member, and the members' fields."""
    sizes = column.value_lengths().to_numpy(zero_copy_only=False)
    flat = column.flatten()
    return np.repeat(np.arange(len(column)), sizes), {f.name: flat.field(f.name) for f in flat.type}


def _forest(ids: np.ndarray, labels: np.ndarray) -> pa.RecordBatch:
    linked = np.flatnonzero(labels != np.arange(len(labels)))
    return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[labels[linked]])], ["a", "b"])


def _sketches(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(text_bytes(batch.column(1)), width))
            full = [s for s in sets if len(s)]
            rows = iter(registers(full)) if full else iter(())
            yield pa.RecordBatch.from_arrays([
                batch.column(0).cast(pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
                pa.array([next(rows).tobytes() if len(s) else None for s in sets], pa.binary()),
            ], ["doc_id", "n_shingles", "set_hash", "registers"])
    return run


def _shingles(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in shingle_sets(text_bytes(batch.column("text")), width)], pa.binary())
            yield batch.drop_columns("text").append_column("shingles", sets)
    return run


def _bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        packed = np.frombuffer(b"".join(batch.column("registers").to_pylist()), dtype=np.int64)
        bands = pa.FixedSizeListArray.from_arrays(pa.array(packed), BANDS).cast(pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays([batch.column("id"), bands], ["id", "bands"])


def _likely_links(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            group, member = _members(batch.column("members"))
            # Smallest id first, so that a pair's buckets mostly agree on the link.
            order = np.lexsort((member["id"].to_numpy(), group))
            ids, n = member["id"].to_numpy()[order], member["n"].to_numpy()[order].astype(float)
            regs = np.frombuffer(b"".join(member["registers"].to_pylist()), dtype=np.uint16).reshape(-1, REGISTERS)[order]
            labels = np.arange(len(ids))
            for distance in range(1, len(ids)):
                i = np.flatnonzero(group[:-distance] == group[distance:])
                if not len(i):
                    break
                i = i[labels[i] != labels[i + distance]]
                for part in np.array_split(i, len(i) // 20_000 + 1):
                    near = part[maybe_similar(regs[part], regs[part + distance], n[part], n[part + distance], least)]
                    labels = join_labels(labels, near, near + distance)
            yield _forest(ids, labels)
    return run


def verified_labels(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Groups of sets linked by 100 * intersection >= percent * union."""
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate([[0], np.cumsum(sizes)[:-1]])
    universe, codes = np.unique(np.concatenate(sets), return_inverse=True)
    labels, marked = np.arange(len(sets)), np.zeros(len(universe), dtype=bool)
    for i in range(len(sets) - 1):
        rest = np.flatnonzero(labels[i + 1 :] != labels[i]) + i + 1
        if not len(rest):
            continue
        own = codes[starts[i] : starts[i] + sizes[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[codes[starts[rest[0]] :]], starts[rest[0] :] - starts[rest[0]], dtype=np.int64)
        marked[own] = False
        shared = shared[rest - rest[0]]
        near = rest[100 * shared >= percent * (sizes[i] + sizes[rest] - shared)]
        labels = join_labels(labels, np.full(len(near), i), near)
    return labels


def _verified_links(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                ids = members.values.field("id").to_numpy()
                order = np.argsort(ids, kind="stable")
                shingles = members.values.field("shingles")
                ids, sets = ids[order], [np.frombuffer(shingles[i].as_py(), dtype=np.uint64) for i in order.tolist()]
                yield _forest(ids, verified_labels(sets, percent))
    return run


def _blocks(members: DataFrame, key: list[str], payload: Column) -> DataFrame:
    """The members of each pair of blocks of a group, as one list.

    Each member carries its group's number of blocks (``blocks``); a group of
    one block stays whole.
    """
    return (members.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
            .groupBy(*key, F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
            .agg(F.collect_list(payload).alias("members"))
            .select("members").where(F.size("members") > 1))


def near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """Group documents whose shingle sets are similar, directly or in a chain.

    Two documents are linked when 100 * intersection >= ``percent`` * union of
    their distinct ``width``-word shingles.  Needs columns ``doc_id`` and
    ``text``.  Returns one row per input row: doc_id, n_shingles,
    component_id (the smallest doc_id reachable) and kept (doc_id =
    component_id).

    A null text or one without words has no shingles and stands alone, as does
    a row with a null doc_id (its component_id is null and it is kept).  Rows
    that repeat a doc_id share its fate.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    least = percent / 100 - MARGIN
    sketches = staged(docs.select("doc_id", "text").mapInArrow(_sketches(width), SKETCH_SCHEMA), "sketches")

    usable = sketches.where("doc_id is not null and set_hash is not null")
    distinct = staged(usable.groupBy("set_hash").agg(
        F.min(F.struct("doc_id", "n_shingles", "registers")).alias("first"))
        .select("set_hash", F.col("first.doc_id").alias("id"), F.col("first.n_shingles").alias("n"), "first.registers"),
        "distinct-sets")

    entries = (distinct.select("id", "registers").mapInArrow(_bands, "id long, bands array<long>")
               .select("id", F.posexplode("bands").alias("band", "key")))
    buckets = staged(entries.groupBy("band", "key").agg(F.count("*").alias("size")).where("size > 1")
                     .select("band", "key", F.ceil(F.col("size") / BLOCK_ROWS).alias("blocks")), "buckets")
    sketched = entries.join(buckets, ["band", "key"]).join(distinct, "id")
    likely = (_blocks(sketched, ["band", "key"], F.struct("id", "n", "registers"))
              .mapInArrow(_likely_links(least), "a long, b long"))
    groups = staged(connected_components(likely, "a", "b").withColumnRenamed("node", "doc_id"), "likely-groups")

    group_sizes = (groups.join(usable.select("doc_id", "n_shingles"), "doc_id").groupBy("component")
                   .agg(F.greatest(F.ceil(F.count("*") / BLOCK_ROWS),
                                   F.ceil(F.sum("n_shingles") * 8 / BLOCK_BYTES)).alias("blocks")))
    # Only these documents' sets are needed, so they are made again from the
    # texts; storing the sets of all documents would take more than the texts.
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text").where("text is not null")
    sets = (groups.join(group_sizes, "component").withColumnRenamed("doc_id", "id").join(texts, "id")
            .select("id", "component", "blocks", "text")
            .mapInArrow(_shingles(width), "id long, component long, blocks long, shingles binary"))
    links = (_blocks(sets, ["component"], F.struct("id", "shingles"))
             .mapInArrow(_verified_links(percent), "a long, b long"))
    linked = connected_components(links, "a", "b").select(F.col("node").alias("id"), "component")

    found = distinct.select("set_hash", "id").join(linked, "id", "left").select(
        "set_hash", F.coalesce("component", "id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketches.select("doc_id", "n_shingles", "set_hash").join(found, "set_hash", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def drop_near_duplicates(docs: DataFrame, percent: int = 85, width: int = 5) -> DataFrame:
    """The rows of ``docs`` without all but the first document of each group.

    Documents without words and rows with a null doc_id stay.
    """
    removed = near_duplicates(docs, percent, width).where("not kept").select(F.col("doc_id").alias("__removed")).distinct()
    return docs.join(removed, docs["doc_id"] == F.col("__removed"), "left_anti")
