"""Token counts by merging whole batches of words in step.

The new words of a batch lie end to end in one array of symbols.  In every
round each word looks up the merge rank of its neighbouring symbols, and all
places that hold the word's lowest rank merge at once; words without a merge
left drop out, and the symbols they still have are their tokens.  A merge only
makes symbols that later merges can use, so this gives the same tokens as
merging one pair after the other.

A very long word would need a round over its whole length for every rank in
it.  Such words go through their ranks in ascending order instead, all of them
together, and only the places that a merge changes are looked at again.
"""

from __future__ import annotations

import heapq
import json
import re
import sys
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.byte_pair import _byte_alphabet, default_tokenizer_file, word_pattern
from tickframe.llm.tables import bound_batches

CHUNK_CHARS = 1 << 19
CACHED_WORDS = 1_000_000
LONG_WORD = 512
NONE = np.iinfo(np.int64).max


class TokenCounter:
    """Counts tokens for one byte-level vocabulary file (its JSON text)."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        ids = spec["model"]["vocab"]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
        self.made = np.array([ids[a + b] for a, b in pairs], dtype=np.int64)
        left, right = (np.array([ids[p[side]] for p in pairs], dtype=np.int64) for side in (0, 1))
        self.size = max(ids.values()) + 1
        born = np.full(self.size, -1)
        born[self.made] = np.arange(len(pairs))
        if len(np.unique(self.made)) < len(pairs) or (np.maximum(born[left], born[right]) >= np.arange(len(pairs))).any():
            raise ValueError("a merge uses a symbol that only later merges make")
        keys = left * self.size + right
        order = np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.append(keys[order], NONE), np.append(order, NONE)
        self.byte_ids = np.zeros(256, dtype=np.int64)
        for char, byte in _byte_alphabet().items():
            self.byte_ids[byte] = ids[char]
        added = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.added = re.compile("|".join(map(re.escape, added))) if added else None
        self.words, self.all_words = word_pattern(0xFFFF), word_pattern(sys.maxunicode)
        self.cache: dict[str, int] = {}

    def ranks(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of symbols, ``NONE`` if they never merge."""
        keys = a * self.size + b
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NONE)

    def merged_sizes(self, words: list[bytes]) -> np.ndarray:
        """Number of tokens of each word."""
        sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
        out = np.zeros(len(words), dtype=np.int64)
        for long, merge in ((False, self._in_rounds), (True, self._by_rank)):
            chosen = np.flatnonzero((sizes > LONG_WORD) == long)
            if len(chosen):
                text = b"".join([words[i] for i in chosen.tolist()])
                out[chosen] = merge(self.byte_ids[np.frombuffer(text, dtype=np.uint8)], sizes[chosen])
        return out

    def _in_rounds(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Each round merges the lowest-ranking pair of every word, wherever the word holds it."""
        out, word = sizes.copy(), np.repeat(np.arange(len(sizes)), sizes)
        while len(symbols) > 1:
            rank = np.append(self.ranks(symbols[:-1], symbols[1:]), NONE)
            rank[:-1][word[1:] != word[:-1]] = NONE
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            out[word[starts]] = lengths
            at = np.flatnonzero((rank == np.repeat(lowest, lengths)) & (rank != NONE))
            at = _every_other(at, at + 1)
            symbols[at] = self.made[rank[at]]
            keep = np.repeat(lowest != NONE, lengths)
            keep[at + 1] = False
            symbols, word = symbols[keep], word[keep]
        if len(word):
            out[word] = 1
        return out

    def _by_rank(self, symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Goes through the ranks in ascending order; each merges in all words at once."""
        n = len(symbols)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        ends = np.cumsum(sizes)
        after[ends - 1], before[ends - sizes] = n, n
        symbols = np.append(symbols, self.size)  # stands behind the last symbol of every word
        waiting: dict[int, list[np.ndarray]] = defaultdict(list)
        due: list[int] = []

        def look_at(places: np.ndarray) -> None:
            rank = self.ranks(symbols[places], symbols[after[places]])
            places, rank = places[rank != NONE], rank[rank != NONE]
            order = np.argsort(rank, kind="stable")
            places, rank = places[order], rank[order]
            cuts = np.flatnonzero(np.append(True, rank[1:] != rank[:-1])) if len(rank) else rank
            for r, group in zip(rank[cuts].tolist(), np.split(places, cuts[1:])):
                if r not in waiting:
                    heapq.heappush(due, r)
                waiting[r].append(group)

        look_at(np.arange(n))
        while due:
            r = heapq.heappop(due)
            at = np.unique(np.concatenate(waiting.pop(r)))
            at = at[symbols[at] >= 0]
            at = at[self.ranks(symbols[at], symbols[after[at]]) == r]
            at = _every_other(at, after[at])
            gone = after[at]
            symbols[at], symbols[gone] = self.made[r], -1
            after[at] = after[gone]
            follows = after[at] < n
            before[after[at][follows]] = at[follows]
            look_at(np.union1d(at, before[at][before[at] < n]))
        return np.add.reduceat((symbols[:-1] >= 0).astype(np.int64), ends - sizes)

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text; an added token's string counts as one."""
        if len(self.cache) > CACHED_WORDS:
            self.cache.clear()
        words, added = [], []
        for text in texts:
            parts = self.added.split(text) if self.added else [text]
            narrow = len(text) == len(text.encode("utf-16-le", "surrogatepass")) // 2
            split = (self.words if narrow else self.all_words).findall
            words.append(split(text) if len(parts) == 1 else [w for p in parts for w in split(p)])
            added.append(len(parts) - 1)
        new = list(set().union(*words).difference(self.cache))
        if new:
            self.cache.update(zip(new, self.merged_sizes([w.encode() for w in new]).tolist()))
        known = self.cache.__getitem__
        return [sum(map(known, w)) + a for w, a in zip(words, added)]


def _every_other(at: np.ndarray, after: np.ndarray) -> np.ndarray:
    """The places that merge from the left, when the symbol after one may be the next place."""
    index = np.arange(len(at))
    alone = np.ones(len(at), dtype=bool)
    alone[1:] = after[:-1] != at[1:]
    return at[(index - np.maximum.accumulate(np.where(alone, index, 0))) % 2 == 0]


_counters: dict[str, TokenCounter] = {}


def counter(vocabulary: str) -> TokenCounter:
    """One counter per process and vocabulary."""
    if vocabulary not in _counters:
        _counters[vocabulary] = TokenCounter(vocabulary)
    return _counters[vocabulary]


def count_tokens(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, n_bytes, n_tokens) of every whole text.

    Needs columns ``doc_id`` and ``text``; others are ignored.  A null text
    counts as empty and has no tokens; repeated rows and null ids stay.
    Strings of added tokens inside a text count as that token.  The tokenizer
    file is read here and sent to the workers.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = counter(shared.value)
        for batch in batches:
            out: list[int] = []
            chunk: list[str] = []
            size = 0
            for value in batch.column(2):
                text = value.as_py() or ""
                if chunk and size + len(text) > CHUNK_CHARS:
                    out += c.count(chunk)
                    chunk, size = [], 0
                chunk.append(text)
                size += len(text)
            out += c.count(chunk)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.int64())],
                                             ["doc_id", "n_bytes", "n_tokens"])

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes")
    return docs.select(F.col("doc_id").cast("long"), size, "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long")
