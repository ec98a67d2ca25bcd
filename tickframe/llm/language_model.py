"""Log-probability of texts under a log-bilinear language model.

Every word belongs to one of 1,024 classes: the commonest words have a class
of their own, the others share classes by their last three bytes.  The two
words before a position predict its class through the inner product of learned
vectors, normalised over all classes; within a shared class, a word's
probability follows its count, with one count added and one more unseen word.
The vectors are trained by noise-contrastive estimation on all training texts:
these are dealt over many tasks, each of which moves the vectors along its own
texts, and after every round the results are averaged.

Words are runs of anything but ASCII white space with A-Z lower-cased, and an
end mark (the empty word) follows each text.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import bound_batches, staged, text_bytes

OWN, SHARED = 512, 512
CLASSES = OWN + SHARED
COMMON_WORDS = 1 << 16
END = b""
FLUSH_WORDS = 200_000
CHUNK_WORDS = 200_000
TRAINER_WORDS = 2_000_000
ROUNDS = 8
PIECES = 16


def tokens(text: bytes) -> list[bytes]:
    return [*text.lower().split(), END]


def shared_class(word: bytes) -> int:
    return OWN + zlib.crc32(word[-3:]) % SHARED


@dataclass
class WordClasses:
    """Classes and counts of the common words; everything else is looked up by its ending."""

    index: dict[bytes, int]
    classes: np.ndarray
    counts: np.ndarray
    mass: np.ndarray  # of each class: counts of its words, one more each, and one unseen word
    frequency: np.ndarray  # of each class: counts of its words

    def of(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """(position among the common words or -1, class) of each word."""
        get = self.index.get
        at = np.array([get(w, -1) for w in words], dtype=np.int64)
        rare = np.flatnonzero(at < 0)
        classes = self.classes[at] if len(self.classes) else np.zeros(len(at), dtype=np.int64)
        classes[rare] = [shared_class(words[i]) for i in rare.tolist()]
        return at, classes


@dataclass
class BilinearModel:
    before: np.ndarray  # vector of each class as a context word
    place: np.ndarray  # weight of each component for the last word and the one before it
    after: np.ndarray  # vector of each class as the predicted word
    bias: np.ndarray
    norms: np.ndarray = field(default_factory=lambda: np.full((CLASSES, CLASSES), np.nan, dtype=np.float32))

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "norms"}

    def __setstate__(self, state: dict) -> None:
        self.__init__(**state)

    def state(self) -> list[np.ndarray]:
        return [self.before, self.place, self.after, self.bias]

    def context(self, last: np.ndarray, earlier: np.ndarray) -> np.ndarray:
        return self.before[last] * self.place[0] + self.before[earlier] * self.place[1]

    def log_probabilities(self, last: np.ndarray, earlier: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Natural log of the normalised class probabilities.

        The normaliser of a context is computed once per process, many contexts
        to a matrix product.
        """
        flat, key = self.norms.reshape(-1), last * CLASSES + earlier
        new = np.unique(key[np.isnan(flat[key])])
        for part in np.array_split(new, len(new) // 4096 + 1):
            scores = self.context(part // CLASSES, part % CLASSES) @ self.after.T + self.bias
            most = scores.max(axis=1, initial=-np.inf)
            flat[part] = most + np.log(np.exp(scores - most[:, None]).sum(axis=1))
        found = self.bias[word] - flat[key]
        for i in range(0, len(word), CHUNK_WORDS):
            part = slice(i, i + CHUNK_WORDS)
            found[part] += (self.context(last[part], earlier[part]) * self.after[word[part]]).sum(axis=1)
        return found


def contexts(classes: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The class before each position and the one before that; ``end`` stands before a text."""
    last = np.concatenate([[end], classes[:-1]])
    earlier = np.concatenate([[end, end], classes[:-2]])[: len(classes)]
    last[starts] = end
    earlier[starts] = end
    earlier[np.minimum(starts + 1, len(classes) - 1)] = end
    return last, earlier


def _summed(x: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Sum of the rows of ``x`` for each class in ``at``."""
    total = np.zeros((CLASSES, x.shape[1]), dtype=np.float32)
    np.add.at(total.reshape(-1), (at[:, None] * x.shape[1] + np.arange(x.shape[1])).reshape(-1), x.reshape(-1))
    return total


def learn(model: BilinearModel, seen: list[np.ndarray], texts: list[np.ndarray], end: int, share: np.ndarray,
          examples: int, seed: list[int], noise: int = 64, batch: int = 4096) -> None:
    """Noise-contrastive estimation in place, with noise drawn from the class frequencies ``share``.

    Every word is an example at least once, and equally often if ``examples``
    asks for more than there are.  All examples of a batch share their noise
    words, so a step is a few small matrix products; step sizes follow AdaGrad,
    whose sums of squares are ``seen``, and grow with the batch.  Few examples
    make smaller batches, so that there are steps enough.
    """
    rng = np.random.default_rng(seed)
    words = np.concatenate(texts)
    last, earlier = contexts(words, np.cumsum([0, *map(len, texts[:-1])]), end)
    order = rng.permutation(np.arange(max(len(words), examples)) % len(words))
    batch = min(batch, max(512, len(order) // 32))
    expected = np.log(noise * share).astype(np.float32)
    state = model.state()
    for first in range(0, len(order), batch):
        rows, other = order[first : first + batch], rng.choice(CLASSES, noise, p=share)
        a, b, w = last.take(rows), earlier.take(rows), words.take(rows)
        after_w, after_other, bias = model.after.take(w, axis=0), model.after[other], model.bias - expected
        q = (model.before * model.place[0]).take(a, axis=0) + (model.before * model.place[1]).take(b, axis=0)
        real = 1 / (1 + np.exp(np.minimum((q * after_w).sum(axis=1) + bias.take(w), 30)))
        false = -1 / (1 + np.exp(np.minimum(q @ -after_other.T - bias[other], 30)))
        to_q = real[:, None] * after_w + false @ after_other
        to_last, to_earlier, to_after = _summed(to_q, a), _summed(to_q, b), _summed(real[:, None] * q, w)
        to_bias = np.bincount(w, weights=real, minlength=CLASSES).astype(np.float32)
        np.add.at(to_after, other, false.T @ q)
        np.add.at(to_bias, other, false.sum(axis=0))
        grads = [to_last * model.place[0] + to_earlier * model.place[1],
                 np.stack([(to_last * model.before).sum(axis=0), (to_earlier * model.before).sum(axis=0)]), to_after, to_bias]
        for x, g, s in zip(state, grads, seen):
            g /= len(rows)
            s += g * g
            x += batch / 5000 * g / np.sqrt(s)


def _learned(start, share: np.ndarray, end: int, examples: int, turn: int):
    """The vectors after one task's texts, in pieces that are averaged apart."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = sorted(c for batch in batches for c in batch.column(0).to_pylist())
        if not packed:
            return
        texts = [np.frombuffer(c, dtype="<u2").astype(np.int64) for c in packed]
        n = sum(map(len, texts))
        arrays = [x.copy() for x in start.value]
        learn(BilinearModel(*arrays[:4]), arrays[4:], texts, end, share, examples, [turn, n])
        pieces = np.array_split(np.concatenate([x.reshape(-1) for x in arrays]), PIECES)
        yield pa.RecordBatch.from_arrays([
            pa.array(range(PIECES), pa.int32()), pa.array([n] * PIECES, pa.int64()), pa.array([p.tobytes() for p in pieces], pa.binary())],
            ["piece", "n", "numbers"])
    return run


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mean of each piece over all tasks, weighted by their words."""
    sums: dict[int, np.ndarray] = {}
    words: Counter[int] = Counter()
    for batch in batches:
        for piece, n, numbers in zip(*(c.to_pylist() for c in batch.columns)):
            sums[piece] = sums.get(piece, 0) + n * np.frombuffer(numbers, dtype=np.float32).astype(np.float64)
            words[piece] += n
    means = [(sums[p] / words[p]).astype(np.float32).tobytes() for p in sums]
    yield pa.RecordBatch.from_arrays([pa.array(sums.keys(), pa.int32()), pa.array(words.values(), pa.int64()), pa.array(means, pa.binary())],
                                     ["piece", "n", "numbers"])


def train_bilinear(texts: DataFrame, frequency: np.ndarray, end: int, trainer_words: int = TRAINER_WORDS, dims: int = 32) -> BilinearModel:
    """Train on every row of ``texts`` (doc_id, classes).

    There is one trainer for each ``trainer_words`` words, so each takes enough
    steps and none takes more as the texts grow.  Trainers start every round
    from the average of the last one and take up texts not used before.  Texts
    too few for two trainers are used by one, again and again if need be.
    """
    spark = texts.sparkSession
    rng = np.random.default_rng(11)
    total = int(frequency.sum())
    share = (frequency + 1) / (total + CLASSES)
    arrays = [x.astype(np.float32) for x in (
        rng.normal(0, 0.1, (CLASSES, dims)), np.ones((2, dims)), rng.normal(0, 0.1, (CLASSES, dims)), np.log(share))]
    arrays += [np.full_like(x, 1e-2) for x in arrays]
    trainers = max(1, total // trainer_words)
    rounds, examples = (ROUNDS, 0) if trainers > 1 else (1, TRAINER_WORDS)
    dealt = texts.withColumn("dealt", F.pmod(F.xxhash64("doc_id", "classes"), F.lit(trainers * rounds)))
    ends = np.cumsum([x.size for x in arrays])[:-1]
    for turn in range(rounds if total else 0):
        start = spark.sparkContext.broadcast(arrays)
        schema = "piece int, n long, numbers binary"
        pieces = (dealt.where(F.col("dealt") % rounds == turn)
                  .repartitionById(trainers, F.floor(F.col("dealt") / rounds).cast("int")).select("classes")
                  .mapInArrow(_learned(start, share, end, examples, turn), schema)
                  .repartitionById(PIECES, F.col("piece")).mapInArrow(_averaged, schema).collect())
        if pieces:
            numbers = np.frombuffer(b"".join(bytes(r["numbers"]) for r in sorted(pieces, key=lambda r: r["piece"])), dtype=np.float32)
            arrays = [x.reshape(old.shape) for x, old in zip(np.split(numbers, ends), arrays)]
        start.unpersist()
    return BilinearModel(*arrays[:4])


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[bytes] = Counter()
    rows = lambda: pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])
    for batch in batches:
        for text in text_bytes(batch.column(0)):
            counts.update(tokens(text))
            if len(counts) > FLUSH_WORDS:
                yield rows()
                counts.clear()
    if counts:
        yield rows()


CODED_SCHEMA = ("row long, doc_id long, training boolean, n_tokens long, common long, log_counts double, log_inside double, "
                "rare array<binary>, classes binary")


def _coded(shared):
    """Each text's word classes, and all parts of its scores that need no vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        w = shared.value
        log_count, log_mass = np.append(np.log10(w.counts + 1.0), 0), np.where(np.arange(CLASSES) < OWN, 0, np.log10(w.mass))
        for batch in batches:
            columns = [batch.column(name) for name in ("row", "doc_id", "training")]
            chunk: list[list[bytes]] = []
            size = done = 0
            for i, text in enumerate(text_bytes(batch.column("text"))):
                chunk.append(tokens(text))
                size += len(chunk[-1])
                if size < CHUNK_WORDS and i + 1 < len(batch):
                    continue
                flat = [t for text in chunk for t in text]
                lengths = np.array(list(map(len, chunk)))
                starts = np.cumsum(lengths) - lengths
                at, classes = w.of(flat)
                inside = np.where(classes < OWN, 0, log_count[at]) - log_mass[classes]
                rare = np.flatnonzero(at < 0)
                offsets = np.append(np.searchsorted(rare, starts), len(rare))
                packed = [x.tobytes() for x in np.split(classes.astype("<u2"), starts[1:])]
                yield pa.RecordBatch.from_arrays([
                    *(c.slice(done, len(chunk)) for c in columns), pa.array(lengths, pa.int64()),
                    pa.array(np.add.reduceat((at >= 0).astype(np.int64), starts)), pa.array(np.add.reduceat(log_count[at], starts)),
                    pa.array(np.add.reduceat(inside, starts)),
                    pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array([flat[i] for i in rare.tolist()], pa.binary())),
                    pa.array(packed, pa.binary())],
                    ["row", "doc_id", "training", "n_tokens", "common", "log_counts", "log_inside", "rare", "classes"])
                done, chunk, size = done + len(chunk), [], 0
    return run


def _with_model_score(shared, end: int):
    """Replace the classes of each text by their log10 probability."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            packed = batch.column("classes").to_pylist()
            lengths = np.array(list(map(len, packed))) // 2
            starts = np.cumsum(lengths) - lengths
            classes = np.frombuffer(b"".join(packed), dtype="<u2").astype(np.int64)
            own = shared.value.log_probabilities(*contexts(classes, starts, end), classes).astype(np.float64)
            yield batch.drop_columns("classes").append_column("log_classes", pa.array(np.log10(np.e) * np.add.reduceat(own, starts)))
    return run


def common_words(counts: DataFrame) -> WordClasses:
    """The most frequent words, at most ``COMMON_WORDS``, with all that scoring needs."""
    level = F.floor(F.log2("n") * 16)
    sizes = sorted(((r["level"], r["count"]) for r in counts.groupBy(level.alias("level")).count().collect()), reverse=True)
    least, total = None, 0
    for at, size in sizes:
        if (total := total + size) > COMMON_WORDS:
            break
        least = at
    rows = [] if least is None else counts.where(level >= least).collect()
    common = sorted(((r["n"], bytes(r["word"])) for r in rows), key=lambda x: (-x[0], x[1]))
    words, n = [w for _, w in common], np.array([n for n, _ in common], dtype=np.int64)
    classes = np.array([i if i < OWN else shared_class(w) for i, w in enumerate(words)], dtype=np.int64)
    mass, frequency = np.ones(CLASSES), np.zeros(CLASSES)
    ending = F.crc32(F.substring("word", -3, 3)) % SHARED
    for r in counts.groupBy(ending.alias("ending")).agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        mass[OWN + r["ending"]] += r["n"] + r["kinds"]
        frequency[OWN + r["ending"]] += r["n"]
    for i, (w, c) in enumerate(zip(words[:OWN], n.tolist())):
        mass[shared_class(w)] -= c + 1
        frequency[shared_class(w)] -= c
        frequency[i] = c
    return WordClasses({w: i for i, w in enumerate(words)}, classes, n, mass, frequency)


def score_texts(docs: DataFrame, training: Column, trainer_words: int = TRAINER_WORDS) -> DataFrame:
    """One row per document with its log10 probability under the model and under word counts.

    Learns from all rows where ``training`` holds.  Returns doc_id, n_tokens,
    n_known (tokens seen in training), train_tokens, base_score (add-one
    unigram) and score (the model).  A null text counts as empty, that is one
    end mark.  Without training rows every class is equally likely.  The vectors
    are trained by one task for each ``trainer_words`` words.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    counts = staged(docs.where(training).select("text").mapInArrow(_word_counts, "word binary, n long")
                    .groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = spark.sparkContext.broadcast(common_words(counts))
    end = int(words.value.of([END])[1][0])
    coded = staged(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), training.alias("training"), "text")
                   .mapInArrow(_coded(words), CODED_SCHEMA), "coded-texts")
    model = spark.sparkContext.broadcast(
        train_bilinear(coded.where("training").select("doc_id", "classes"), words.value.frequency, end, trainer_words))
    # Rare words are as many as the corpus has, so their counts come by a join.
    rare = (coded.select("row", F.explode("rare").alias("word")).join(counts, "word")
            .groupBy("row").agg(F.count("*").alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("log_rare")))
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    scored = coded.select("row", "doc_id", "n_tokens", "common", "log_counts", "log_inside", "classes").mapInArrow(
        _with_model_score(model, end), "row long, doc_id long, n_tokens long, common long, log_counts double, log_inside double, log_classes double")
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_tokens", (F.col("common") + F.coalesce("known", F.lit(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_rare - F.col("n_tokens") * float(np.log10(total + kinds + 1))).alias("base_score"),
        (F.col("log_classes") + F.col("log_inside") + log_rare).alias("score"))
