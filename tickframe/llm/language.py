"""Language of a text by its nearest centroid.

A text becomes a vector of its letter groups (one, two and three characters,
white space and signs counting as one border), hashed into a fixed number of
places, weighted by TF-IDF and scaled to length one.  Each language has a few
centroids, found by clustering a bounded sample of its labelled texts; a text
gets the language of the centroid with the highest cosine.  A text far from
every centroid is rejected.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import bound_batches

PLACES = 1 << 12
UNKNOWN = "und"
_letters: list[np.ndarray] = []


def _letter_table() -> np.ndarray:
    if not _letters:
        _letters.append(np.fromiter(map(str.isalpha, map(chr, range(sys.maxunicode + 1))), dtype=bool))
    return _letters[0]


def letter_groups(text: str) -> np.ndarray | None:
    """Counts of the text's hashed letter groups; None without a letter."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _letter_table()[codes]
    if not letter.any():
        return None
    codes = np.concatenate([[0], np.where(letter, codes, 0), [0]]).astype(np.uint32)
    codes = codes[np.concatenate([[True], (codes[1:] != 0) | (codes[:-1] != 0)])]
    one = codes * np.uint32(0x9E3779B1)
    two = (one[:-1] ^ codes[1:]) * np.uint32(0x85EBCA77)
    three = (two[:-1] ^ codes[2:]) * np.uint32(0xC2B2AE3D)
    places = np.concatenate([one[codes != 0], two, three]) >> np.uint32(20)
    return np.bincount(places.astype(np.int64), minlength=PLACES)


def unit_rows(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class LanguageModel:
    weights: np.ndarray  # inverse document frequency of each place
    centroids: np.ndarray  # one row per cluster, of length one
    languages: list[str]  # of each centroid
    floors: np.ndarray  # cosine below which a text is rejected, per centroid

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return unit_rows(np.log1p(counts) * self.weights)

    def predict(self, texts: Iterable[str | None]) -> Iterator[tuple[str, float, bool]]:
        """(language, cosine, rejected) of each text."""
        for text in texts:
            counts = letter_groups(text) if text else None
            if counts is None or not self.languages:
                yield UNKNOWN, 0.0, True
                continue
            cosines = self.centroids @ self.vectors(counts[None].astype(np.float32))[0]
            best = int(cosines.argmax())
            yield self.languages[best], float(min(max(cosines[best], 0.0), 1.0)), bool(cosines[best] < self.floors[best])


def cluster(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of unit vectors by cosine k-means, started from the mean and
    then the vectors farthest from all earlier starts."""
    starts = [unit_rows(x.mean(axis=0, keepdims=True))[0]]
    while len(starts) < min(k, len(x)):
        starts.append(x[int((x @ np.array(starts).T).max(axis=1).argmin())])
    centroids = np.array(starts)
    for _ in range(rounds):
        nearest = (x @ centroids.T).argmax(axis=1)
        centroids = unit_rows(np.array([x[nearest == i].mean(axis=0) if (nearest == i).any() else centroids[i] for i in range(len(centroids))]))
    return centroids


def _document_frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(PLACES, dtype=np.int64)
    for batch in batches:
        for text in batch.column(0):
            if (counts := letter_groups(text.as_py() or "")) is not None:
                total += counts > 0
    places = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(total[places])], ["place", "docs"])


def _sample_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's places in use, followed by their counts."""
    for batch in batches:
        counts = [letter_groups(t.as_py() or "") for t in batch.column(1)]
        packed = [None if c is None else np.stack([at := np.flatnonzero(c), np.minimum(c[at], 65535)]).astype("<u2").tobytes() for c in counts]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(packed, pa.binary())], ["lang", "counts"])


def _dense(packed: list[bytes]) -> np.ndarray:
    """One row of counts for each text packed by ``_sample_counts``."""
    x = np.zeros((len(packed), PLACES), dtype=np.float32)
    for row, text in zip(x, packed):
        places, counts = np.frombuffer(text, dtype="<u2").reshape(2, -1)
        row[places] = counts
    return x


def _floors(model: LanguageModel, sample: dict[str, list[bytes]]) -> np.ndarray:
    """Cosine below which each centroid rejects a text, one value a language.

    Texts of the other languages stand in for languages never learned.  The
    floor lies halfway between the cosine that 19 of 20 of them stay below and
    0.6 times what all but a hundredth of the language's own texts reach, but
    never above the latter.  Without another language it is a quarter of theirs.
    """
    starts = np.unique(model.languages, return_index=True)[1]
    own: list[float] = []
    foreign: list[list[np.ndarray]] = [[] for _ in starts]
    for i, lang in enumerate(sorted(sample)):
        nearest = np.maximum.reduceat(model.vectors(_dense(sample[lang])) @ model.centroids.T, starts, axis=1)
        own.append(float(np.quantile(nearest[:, i], 0.01)))
        for j in range(len(starts)):
            if j != i:
                foreign[j].append(nearest[:, j])
    floors = [min(0.6 * o, (0.6 * o + float(np.quantile(np.concatenate(f), 0.95))) / 2) if f else 0.25 * o for o, f in zip(own, foreign)]
    return np.repeat(floors, np.diff([*starts, len(model.languages)]))


def fit_languages(labelled: DataFrame, sample_rows: int = 500, clusters: int = 4) -> LanguageModel:
    """Learn from columns ``text`` and ``lang``.

    Document frequencies come from all labelled texts.  The clusters of each
    language are fitted on about ``sample_rows`` of its distinct texts, chosen
    by a hash of the text, which bounds what reaches this process however often
    a text is repeated.  Rows with a null lang or text teach nothing; without
    any text that has a letter the model knows no language.
    """
    bound_batches(labelled.sparkSession)
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text")
    docs = {r["place"]: r["n"] for r in labelled.select("text").mapInArrow(_document_frequencies, "place long, docs long")
            .groupBy("place").agg(F.sum("docs").alias("n")).collect()}
    if not docs:
        return LanguageModel(np.zeros(PLACES), np.zeros((0, PLACES)), [], np.zeros(0))
    frequency = np.zeros(PLACES)
    frequency[list(docs)] = list(docs.values())
    weights = (np.log((1 + frequency.max()) / (1 + frequency)) + 1).astype(np.float32)

    draw = F.xxhash64(F.lit(7), "text")
    sizes = labelled.groupBy("lang").agg(F.approx_count_distinct(draw).alias("n")).collect()
    share = F.create_map(*(F.lit(x) for r in sizes for x in (r["lang"], min(1.0, sample_rows / max(r["n"], 1)))))
    chosen = labelled.where(F.pmod(draw, F.lit(1 << 20)) < share[F.col("lang")] * (1 << 20)).distinct()
    sample: dict[str, list[bytes]] = {}
    for r in chosen.mapInArrow(_sample_counts, "lang string, counts binary").collect():
        if r["counts"] is not None:
            sample.setdefault(r["lang"], []).append(bytes(r["counts"]))
    model = LanguageModel(weights, np.zeros((0, PLACES)), [], np.zeros(0))
    if not sample:
        return model
    centroids = []
    for lang in sorted(sample):
        sample[lang].sort()
        centroids.append(cluster(model.vectors(_dense(sample[lang])), clusters))
        model.languages += [lang] * len(centroids[-1])
    model.centroids = np.concatenate(centroids).astype(np.float32)
    model.floors = _floors(model, sample)
    return model


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, rejected) for every row of ``docs``.

    Only the text decides, so repeated rows and rows without an id each get
    their own result.  ``score`` is the cosine with the nearest centroid.  A null
    text or one without a letter gets ``und``, score 0, and is rejected.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.predict(t.as_py() for t in batch.column(1)))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([x[0] for x in found], pa.string()),
                pa.array([x[1] for x in found], pa.float64()), pa.array([x[2] for x in found], pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, lang_pred string, score double, rejected boolean")


def keep_recognised(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose text is in a known language.

    Rejected rows go, among them null texts and texts without a letter.  A null
    ``lang`` is filled with the prediction; all else stays as it is.
    """
    bound_batches(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = docs.columns
    text, lang = names.index("text"), names.index("lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(shared.value.predict(t.as_py() for t in batch.column(text)))
            columns = list(batch.columns)
            columns[lang] = pc.coalesce(columns[lang], pa.array([x[0] for x in found], columns[lang].type))
            yield pa.RecordBatch.from_arrays(columns, names).filter(pa.array([not x[2] for x in found], pa.bool_()))

    return docs.mapInArrow(run, docs.schema)


def held_out(doc_id: Column, parts: int) -> Column:
    """Whether a document is kept from training: crc32 of its id, as text, leaves 2."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % parts == 2, F.lit(False))
