"""Phrases whose words keep together far more often than chance.

Most runs of words occur once, so counting all of them exactly would shuffle a
table larger than the texts.  Three passes over the texts find out which can be
frequent at all, and a fourth counts only those exactly:

1. single words,
2. pairs of frequent words,
3. runs of three to five words in which all neighbours are frequent pairs.

In these passes each task keeps Misra-Gries summaries, one for each hash
partition: counters by phrase, and when there are more than its capacity, all
of them shrink by the largest that is over it.  Summaries merge by adding their
counters, and what each has lost adds up as well.  A shrinking by v takes v
from over capacity many counters, so a capacity of twice the partition's share
of the mass over the threshold keeps the loss near half the threshold.  A
phrase whose counter and partition's loss together reach the threshold goes on;
should a loss alone reach it, the pass is repeated with twice the capacity.  So
every frequent phrase survives.  The next pass gets the survivors as a bit
filter of fixed size; what slips through only costs time.

Phrases are told apart by hashes of their words and language until the last
pass, which groups them by their text.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.shingles import mixed
from tickframe.llm.tables import bound_batches, staged, text_bytes
from tickframe.operators.joins import bounded_broadcast

LONGEST = 5
NO_LANGUAGE = "und"
PIECE_END = re.compile(rb"[.,;:!?\n-\r]")
CHUNK_BYTES = 1 << 21
HELD_KEYS = 1 << 22
HELD_PHRASES = 500_000

# A summary's key is its hash partition, which is the same for all keys of a row, and 32 further bits.
PARTITION_BITS, REST_BITS = 10, 32
PARTITIONS = 1 << PARTITION_BITS
FILTER_BITS = 27
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_JOIN = np.uint64(0xD6E8FEB86659FD93)

# What a byte is: 0 part of a word, 1 between words, 2 the end of a piece.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[9, 32]] = 1
_KIND[[*b".,;:!?", *range(10, 14)]] = 2
_CODES = mixed(np.arange(1, 257, dtype=np.uint64))
_tables: dict[int, np.ndarray] = {}


def _powers(base: int, length: int) -> np.ndarray:
    """1, base, base**2 and so on, modulo 2**64."""
    table = _tables.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = _tables[base] = np.multiply.accumulate(table)
    return table[:length]


@dataclass
class Words:
    """The words of several texts, end to end."""

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    keys: np.ndarray  # hash of each word and its text's language
    pieces: np.ndarray  # number of the piece that holds the word
    sizes: np.ndarray  # words of each text


def read_words(texts: list[bytes], languages: np.ndarray) -> Words:
    text = b"\n" + b"\n".join(texts).lower() + b"\n"
    buffer = np.frombuffer(text, dtype=np.uint8)
    kind = _KIND[buffer]
    edges = np.flatnonzero((kind[1:] == 0) != (kind[:-1] == 0)) + 1
    starts, ends = edges[::2], edges[1::2]
    prefix = np.cumsum(_CODES[buffer] * _powers(_BASE, len(buffer)))
    keys = (prefix[ends - 1] - prefix[starts - 1]) * _powers(_INVERSE, len(buffer))[starts]
    text_ends = np.cumsum(np.fromiter(map(len, texts), dtype=np.int64, count=len(texts)) + 1)
    sizes = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    pieces = np.cumsum(kind == 2, dtype=np.int32)[starts]
    return Words(text, starts, ends, mixed(keys ^ np.repeat(languages, sizes)), pieces, sizes)


def runs_of(words: Words, joined: np.ndarray, lengths: Iterable[int]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, first words, keys) of all runs of words within which all neighbours are ``joined``."""
    n = len(words.keys)
    breaks = np.append(np.flatnonzero(~joined), n - 1)
    reach = np.repeat(breaks, np.diff(breaks, prepend=-1)) - np.arange(n) + 1
    at, key = np.arange(n), words.keys
    for length in range(2, max(lengths) + 1):
        more = reach[at] >= length
        at, key = at[more], key[more]
        key = key * _JOIN + words.keys[at + length - 1]
        if length in lengths:
            yield length, at, mixed(key)


def short(keys: np.ndarray) -> np.ndarray:
    """The bits of a hash that summaries and filters go by."""
    return keys >> np.uint64(64 - PARTITION_BITS - REST_BITS)


def in_filter(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    place = short(keys) & np.uint64((1 << FILTER_BITS) - 1)
    return (bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)


def frequent_pairs(words: Words, known: np.ndarray, pairs: np.ndarray | None) -> np.ndarray:
    """For each word but the last, whether it and the next can be part of a frequent phrase."""
    common = in_filter(known, words.keys)
    joined = common[1:] & common[:-1] & (words.pieces[1:] == words.pieces[:-1])
    if pairs is not None:
        for _, at, keys in runs_of(words, joined, [2]):
            joined[at] = in_filter(pairs, keys)
    return joined


class Summaries:
    """Misra-Gries summaries, one for each hash partition."""

    def __init__(self, capacity: int | None) -> None:
        self.capacity = capacity
        self.keys, self.counts = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        self.lost = np.zeros(PARTITIONS, dtype=np.int64)
        self.waiting = [(self.keys, self.counts)]
        self.size = 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        """Add occurrences, or counters of another summary."""
        if counts is None:
            keys, counts = np.unique(keys, return_counts=True)
        self.waiting.append((keys, counts))
        self.size += len(keys)
        if self.size > max(HELD_KEYS, len(self.keys)):
            self.settle()

    def settle(self) -> None:
        """Add up what waits, then shrink the summaries that are over their capacity."""
        keys, counts = (np.concatenate(c) for c in zip((self.keys, self.counts), *self.waiting))
        order = np.argsort(keys, kind="stable")
        keys, counts = keys[order], counts[order]
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        self.keys, self.counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
        self.waiting, self.size = [], 0
        if self.capacity is None:
            return
        cuts = np.searchsorted(self.keys, np.arange(PARTITIONS + 1, dtype=np.uint64) << np.uint64(REST_BITS))
        for part in np.flatnonzero(np.diff(cuts) > self.capacity).tolist():
            counters = self.counts[cuts[part] : cuts[part + 1]]
            over = len(counters) - self.capacity - 1
            least = np.partition(counters, over)[over]
            counters -= least
            self.lost[part] += least
        self.keys, self.counts = self.keys[self.counts > 0], self.counts[self.counts > 0]

    def take(self) -> pa.RecordBatch:
        """A row for each partition; the summaries start anew, since merged rows mean the same."""
        self.settle()
        cuts = np.searchsorted(self.keys, np.arange(PARTITIONS + 1, dtype=np.uint64) << np.uint64(REST_BITS)).tolist()
        keys, counts = self.keys.astype("<u4").tobytes(), self.counts.astype("<u4").tobytes()
        used = [p for p in range(PARTITIONS) if cuts[p] < cuts[p + 1] or self.lost[p]]
        pack = lambda packed: pa.array([packed[4 * cuts[p] : 4 * cuts[p + 1]] for p in used], pa.binary())
        batch = pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int32()), pa.array(self.lost[used]), pack(keys), pack(counts)], ["part", "lost", "keys", "counts"])
        self.__init__(self.capacity)
        return batch


def _chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[bytes], list[str], np.ndarray]]:
    """(texts, languages, hashes of the languages) of some megabytes each; a long text is cut between pieces."""
    texts: list[bytes] = []
    languages: list[str] = []
    hashes: list[int] = []
    size = 0
    for batch in batches:
        for text, language, h in zip(text_bytes(batch.column(0)), batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            begin = 0
            while begin < len(text) or not text:
                cut = PIECE_END.search(text, begin + CHUNK_BYTES)
                end = cut.end() if cut else len(text)
                texts.append(text[begin:end])
                languages.append(language)
                hashes.append(h)
                size += end - begin
                begin = end
                if size > CHUNK_BYTES or len(texts) > 1 << 16:
                    yield texts, languages, np.array(hashes, dtype=np.int64).view(np.uint64)
                    texts, languages, hashes, size = [], [], [], 0
                if not text:
                    break
    if texts:
        yield texts, languages, np.array(hashes, dtype=np.int64).view(np.uint64)


def frequent_keys(docs: DataFrame, keys_of, mass: int | None, min_count: int) -> DataFrame:
    """(key, n): every key that ``keys_of`` finds ``min_count`` times in the words, and perhaps some more.

    ``mass`` bounds the occurrences of all keys; without it all are counted.
    """
    # Counters that fit into memory anyway are worth keeping.
    capacity = None if mass is None else max(2 * mass // min_count, HELD_KEYS) // PARTITIONS + 1

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Summaries(capacity)
        for texts, _, languages in _chunks(batches):
            for keys in keys_of(read_words(texts, languages)):
                found.add(short(keys))
            if len(found.keys) > 2 * HELD_KEYS:
                yield found.take()
        yield found.take()

    def survivors(found: Summaries) -> pa.RecordBatch:
        found.settle()
        lost = int(found.lost.sum())  # of the one partition it holds
        kept = found.counts + lost >= min_count
        keys, counts = np.append(found.keys[kept].view(np.int64), -1), np.append(found.counts[kept], lost)
        return pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], ["key", "n"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, current = Summaries(capacity), None
        for batch in batches:
            for part, lost, keys, counts in zip(*(batch.column(c) for c in ("part", "lost", "keys", "counts"))):
                if (part := part.as_py()) != current:
                    yield survivors(found)
                    found, current = Summaries(capacity), part
                keys = np.frombuffer(keys.as_py(), dtype="<u4").astype(np.uint64) | np.uint64(part << REST_BITS)
                found.lost[part] += lost.as_py()
                found.add(keys, np.frombuffer(counts.as_py(), dtype="<u4").astype(np.int64))
        yield survivors(found)

    while True:
        summaries = docs.mapInArrow(summarise, "part int, lost long, keys binary, counts binary")
        merged = summaries.repartition("part").sortWithinPartitions("part").mapInArrow(merge, "key long, n long")
        merged = staged(merged, "frequent")
        if capacity is None or (merged.where("key < 0").agg(F.max("n")).first()[0] or 0) < min_count:
            return merged.where("key >= 0")
        capacity *= 2


def bit_filter(keys: DataFrame) -> np.ndarray:
    """A bit for each of the keys, by their last bits.  Its size never depends on their number."""
    place = F.col("key").bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    bit = F.expr("shiftleft(1L, cast(key & 63 as int))")
    rows = keys.groupBy(F.shiftright(place, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(1 << (FILTER_BITS - 6), dtype=np.uint64)
    bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
    return bits


def partial_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, words, n): each task's counts of all phrases that may be found ``min_count`` times.

    The phrase of no words stands for the language and counts its words.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    share = spark.sparkContext.broadcast
    language = F.coalesce("lang", F.lit(NO_LANGUAGE))
    docs = docs.select("text", language.alias("lang"), F.xxhash64(language).alias("h"))

    common = frequent_keys(docs, lambda words: [words.keys], None, min_count)
    known = share(bit_filter(common))
    # A phrase starts with a frequent word.
    mass = common.agg(F.sum("n")).first()[0] or 0

    def pairs_of(words: Words) -> Iterator[np.ndarray]:
        yield from (keys for _, _, keys in runs_of(words, frequent_pairs(words, known.value, None), [2]))

    pairs = share(bit_filter(frequent_keys(docs, pairs_of, mass, min_count)))

    def longer_of(words: Words) -> Iterator[np.ndarray]:
        joined = frequent_pairs(words, known.value, pairs.value)
        yield from (keys for _, _, keys in runs_of(words, joined, range(3, LONGEST + 1)))

    longer = share(bit_filter(frequent_keys(docs, longer_of, (LONGEST - 2) * mass, min_count)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {}
        totals: dict[str, int] = {}

        def rows() -> pa.RecordBatch:
            found = [*held.values(), *([lang, b"", 0, n] for lang, n in totals.items())]
            kinds = [pa.string(), pa.binary(), pa.int32(), pa.int64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*found) if found else [[]] * 4, kinds)]
            return pa.RecordBatch.from_arrays([columns[0], columns[1].cast(pa.string()), *columns[2:]],
                                              ["lang", "phrase", "words", "n"])

        for texts, languages, hashes in _chunks(batches):
            words = read_words(texts, hashes)
            for lang, n in zip(languages, words.sizes.tolist()):
                totals[lang] = totals.get(lang, 0) + n
            owner = np.repeat(np.arange(len(texts)), words.sizes)
            singles = np.flatnonzero(in_filter(known.value, words.keys))
            runs = [(1, singles, words.keys[singles])]
            for length, at, keys in runs_of(words, frequent_pairs(words, known.value, pairs.value), range(2, LONGEST + 1)):
                kept = slice(None) if length == 2 else in_filter(longer.value, keys)
                runs.append((length, at[kept], keys[kept]))
            for length, at, keys in runs:
                keys, first, n = np.unique(keys, return_index=True, return_counts=True)
                for key, i, times in zip(keys.tolist(), at[first].tolist(), n.tolist()):
                    if (row := held.get(key)) is not None:
                        row[3] += times
                    else:
                        spans = zip(words.starts[i : i + length].tolist(), words.ends[i : i + length].tolist())
                        held[key] = [languages[owner[i]], b" ".join([words.text[a:b] for a, b in spans]), length, times]
            if len(held) > HELD_PHRASES:
                yield rows()
                held, totals = {}, {}
        yield rows()

    # Nearly every task meets nearly every frequent phrase and sends it once, so a
    # task for each core sends far less than one for each split of the files.
    return docs.coalesce(spark.sparkContext.defaultParallelism).mapInArrow(count, "lang string, phrase string, words int, n long")


def phrase_counts(docs: DataFrame, min_count: int) -> DataFrame:
    """(lang, phrase, words, n): exact counts of all phrases of up to five words found ``min_count`` times."""
    counted = partial_counts(docs, min_count).groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= min_count) | (F.col("words") == 0))


def find_phrases(docs: DataFrame, min_count: int = 100, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of each language that keep together most.

    Needs columns ``text`` and ``lang``; others are ignored.  A null text
    counts as empty, a null language as ``und``, and repeated rows count again.
    Letters A-Z are lower-cased; phrases of two to five words do not reach over
    ``.,;:!?`` or line breaks.  A phrase found ``a`` times, cut into parts found
    ``l`` and ``r`` times, scores 1000 * a * n / (l * r), rounded down, where
    ``n`` counts the language's words; the lowest-scoring cut counts, and of
    equal ones the first.  Phrases that only occur inside a longer one are left out.
    Equal scores rank by ``a``, then by the phrase's bytes.
    """
    counts = staged(phrase_counts(docs, min_count), "phrases")
    found = counts.where("words > 1").select("lang", "phrase", "words", F.col("n").alias("a"))

    last = F.length("phrase") - F.length(F.substring_index("phrase", " ", -1)) - 1
    first = F.length(F.substring_index("phrase", " ", 1)) + 2
    inner = F.explode(F.array(F.expr("substring(phrase, 1, _last)"), F.expr("substring(phrase, _first)")))
    inside = found.where("words > 2").withColumns({"_last": last, "_first": first})
    inside = inside.select("lang", inner.alias("phrase"), "a").distinct()
    kept = found.join(inside, ["lang", "phrase", "a"], "left_anti")

    cuts = kept.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("words") - 1)))
    cuts = cuts.withColumn("left", F.expr("substring_index(phrase, ' ', k)"))
    cuts = cuts.withColumn("right", F.expr("substring(phrase, length(left) + 2)"))
    part = lambda name, n: counts.select("lang", F.col("phrase").alias(name), F.col("n").alias(n))
    cuts = cuts.join(part("left", "l"), ["lang", "left"]).join(part("right", "r"), ["lang", "right"])
    totals = bounded_broadcast(counts.where("words = 0").select("lang", "n"))
    score = F.expr("cast(1000 as decimal(4)) * cast(a as decimal(19)) * cast(n as decimal(19))"
                   " div (cast(l as decimal(19)) * cast(r as decimal(19)))")
    cuts = cuts.join(totals, "lang").withColumn("score", score)
    lowest = F.min(F.struct("score", "k", "l", "r")).alias("cut")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(lowest).select("*", "cut.*")

    # The best of each part of a language first, so that no task ranks a whole one.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part_rank = F.row_number().over(Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order))
    best = scored.withColumn("rank", part_rank).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
    return best.where(F.col("rank") <= top).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
