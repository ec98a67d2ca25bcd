"""Byte-pair encoding and decoding: propose greedily, check, merge only where needed.

A word is first cut into the longest vocabulary tokens from left to right.
That proposal equals the byte-pair encoding exactly when every two adjacent
tokens would also come out of encoding their joined bytes, which one numpy
pass decides for all pairs of all new words.  Only words with a failing pair
run the merge procedure.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.tables import bound_batches

CHUNK_CHARS = 1 << 19
CACHED_WORDS = 200_000
SHORT_WORD = 64
_NEVER = 1 << 40


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


def _char_class(category: str, last: int) -> str:
    """Ranges of all characters up to ``last`` in a Unicode category."""
    member = regex.compile(rf"\p{{{category}}}").match
    codes = [c for c in range(last + 1) if member(chr(c))]
    cuts = [i for i in range(1, len(codes)) if codes[i] != codes[i - 1] + 1]
    return "".join(f"\\U{codes[a]:08x}-\\U{codes[b - 1]:08x}" for a, b in zip([0, *cuts], [*cuts, len(codes)]))


def word_pattern(last: int) -> re.Pattern[str]:
    """The vocabulary's word split, for texts without characters beyond ``last``.

    Within the first 65,536 characters the standard matcher looks classes up
    in a bitmap, which is several times faster than testing ranges.
    """
    letters, numbers = _char_class("L", last), _char_class("N", last)
    return re.compile(
        f"'(?:s|t|re|ve|m|ll|d)| ?[{letters}]+| ?[{numbers}]+| ?[^{WHITE_SPACE}{letters}{numbers}]+"
        f"|[{WHITE_SPACE}]+(?![^{WHITE_SPACE}])|[{WHITE_SPACE}]+")


def _byte_alphabet() -> dict[str, int]:
    """The printable character that stands for each byte in vocabulary files."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(hidden)}


class BytePairCoder:
    """Encoder and decoder for one byte-level vocabulary file (its JSON text)."""

    def __init__(self, vocabulary: str) -> None:
        spec = json.loads(vocabulary)
        alphabet = _byte_alphabet()
        as_bytes = lambda token: bytes(alphabet[c] for c in token)
        ids = {as_bytes(t): i for t, i in spec["model"]["vocab"].items()}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
            raise ValueError("added tokens that take in white space or need word borders are not supported")
        size = max([*ids.values(), *self.added.values()]) + 1
        self.tokens = [b""] * size
        for token, i in [*ids.items(), *((t.encode(), i) for t, i in self.added.items())]:
            self.tokens[i] = token

        merges = [(as_bytes(a), as_bytes(b)) for a, b in (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])]
        left, right = (np.array([ids[m[side]] for m in merges], dtype=np.int64) for side in (0, 1))
        made = np.array([ids[a + b] for a, b in merges], dtype=np.int64)
        self.left, self.right, self.born = np.arange(size), np.arange(size), np.full(size, -1)
        self.left[made], self.right[made], self.born[made] = left, right, np.arange(len(merges))
        keys = left * size + right
        self.size, order = size, np.argsort(keys)
        self.pair_keys, self.pair_ranks = np.append(keys[order], _NEVER), np.append(order, _NEVER)
        self.rank_of = {pair: r for r, pair in enumerate(zip(left.tolist(), right.tolist()))}
        self.made = made.tolist()
        self.byte_ids = [ids[bytes([b])] for b in range(256)]

        # A token can be proposed if encoding its own bytes gives it back.
        whole = np.ones(size, dtype=bool)
        whole[made] = self.compatible(left, right, np.arange(len(merges)))
        for a, b, m in zip(left.tolist(), right.tolist(), made.tolist()):
            whole[m] &= whole[a] and whole[b]
        # Every prefix of such a token, with the token's id or -1.
        self.prefixes = {token[:n]: -1 for i, token in enumerate(self.tokens) if whole[i] for n in range(1, len(token))}
        self.prefixes |= {token: i for token, i in ids.items() if whole[i]}
        self.words, self.all_words = word_pattern(0xFFFF), word_pattern(sys.maxunicode)
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None
        self.cache: dict[str, bytes] = {}
        self.met_again: set[str] = set()

    def compatible(self, a: np.ndarray, b: np.ndarray, before: np.ndarray | int = _NEVER) -> np.ndarray:
        """Whether no merge of rank below ``before`` crosses from token a to b.

        Walks both tokens back through the merges that built them, latest
        first, and looks for a merge of the two symbols that meet at the
        border.  It would win if it ranks below the merge that takes the left
        symbol away, and not above the one that takes the right symbol, since
        of equal merges the leftmost goes first.
        """
        fits = np.ones(len(a), dtype=bool)
        rows = np.arange(len(a))
        left_gone = np.broadcast_to(before, len(a)).copy()
        right_gone = left_gone - 1
        while len(rows):
            key = a * self.size + b
            at = np.searchsorted(self.pair_keys, key)
            rank = np.where(self.pair_keys[at] == key, self.pair_ranks[at], _NEVER)
            crossed = (rank < left_gone) & (rank <= right_gone)
            fits[rows[crossed]] = False
            born_a, born_b = self.born[a], self.born[b]
            go = ~crossed & (np.maximum(born_a, born_b) >= 0)
            back = born_a > born_b
            left_gone, right_gone = np.where(back, born_a, left_gone)[go], np.where(back, right_gone, born_b)[go]
            a, b, rows = np.where(back, self.right[a], a)[go], np.where(back, b, self.left[b])[go], rows[go]
        return fits

    def propose(self, word: bytes) -> list[int]:
        """Longest tokens from left to right."""
        get = self.prefixes.get
        if (whole := get(word, -1)) >= 0:
            return [whole]
        out, at, end = [], 0, len(word)
        while at < end:
            stop = at + 1
            while stop <= end and (found := get(word[at:stop])) is not None:
                if found >= 0:
                    token, reached = found, stop
                stop += 1
            out.append(token)
            at = reached
        return out

    def merge(self, word: bytes) -> list[int]:
        """The merge procedure: lowest rank first, leftmost of equals."""
        symbols = [self.byte_ids[b] for b in word]
        if len(symbols) > SHORT_WORD:
            return self._merge_long(symbols)
        get, made = self.rank_of.get, self.made
        ranks = [get(pair, _NEVER) for pair in zip(symbols, symbols[1:])]
        while ranks and (rank := min(ranks)) != _NEVER:
            i = ranks.index(rank)
            new = made[rank]
            symbols[i : i + 2] = [new]
            del ranks[i]
            if i:
                ranks[i - 1] = get((symbols[i - 1], new), _NEVER)
            if i < len(ranks):
                ranks[i] = get((new, symbols[i + 1]), _NEVER)
        return symbols

    def _merge_long(self, symbols: list[int]) -> list[int]:
        """The same with a heap, so that the time stays near the length."""
        n, get = len(symbols), self.rank_of.get
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        heap = [(rank, i, *pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if (rank := get(pair)) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, x, y = heapq.heappop(heap)
            j = after[i]
            if symbols[i] != x or j >= n or symbols[j] != y:
                continue
            symbols[i], symbols[j] = new, _ = self.made[rank], -1
            after[i] = k = after[j]
            if k < n:
                before[k] = i
                if (rank := get((new, symbols[k]))) is not None:
                    heapq.heappush(heap, (rank, i, new, symbols[k]))
            if (h := before[i]) >= 0 and (rank := get((symbols[h], new))) is not None:
                heapq.heappush(heap, (rank, h, symbols[h], new))
        return [s for s in symbols if s >= 0]

    def _learn(self, words: list[str]) -> None:
        """Encode new words into the cache."""
        proposals = [self.propose(w.encode()) for w in words]
        sizes = np.fromiter(map(len, proposals), dtype=np.int64, count=len(proposals))
        flat = np.fromiter((t for p in proposals for t in p), dtype=np.int64, count=int(sizes.sum()))
        owner = np.repeat(np.arange(len(words)), sizes)
        inside = np.flatnonzero(owner[1:] == owner[:-1])
        pairs, where = np.unique(flat[inside] * self.size + flat[inside + 1], return_inverse=True)
        fits = self.compatible(pairs // self.size, pairs % self.size)[where]
        packed, ends = flat.astype("<u4").tobytes(), (4 * np.cumsum(sizes)).tolist()
        begin = 0
        for word, end in zip(words, ends):
            self.cache[word] = packed[begin:end]
            begin = end
        for i in np.unique(owner[inside[~fits]]).tolist():
            self.cache[words[i]] = np.array(self.merge(words[i].encode()), dtype="<u4").tobytes()

    def _split(self, text: str) -> list[str]:
        narrow = len(text.encode("utf-16-le", "surrogatepass")) == 2 * len(text)
        return (self.words if narrow else self.all_words).findall(text)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        if len(self.cache) > CACHED_WORDS:
            # Most words never come again, and those need no place in memory.
            kept = self.met_again if len(self.met_again) < CACHED_WORDS // 2 else ()
            self.cache, self.met_again = {w: self.cache[w] for w in kept}, set()
        parts = [self.split.split(t) if self.split else [t] for t in texts]
        words = [[self._split(p) for p in text[::2]] for text in parts]
        distinct = set().union(*(w for text in words for w in text))
        new = distinct.difference(self.cache)
        self.met_again |= distinct - new
        if new:
            self._learn(list(new))
        known, out = self.cache.__getitem__, []
        for text, found in zip(parts, words):
            ids = [b"".join(map(known, found[0]))]
            for added, w in zip(text[1::2], found[1:]):
                ids += [self.added[added].to_bytes(4, "little"), b"".join(map(known, w))]
            out.append(b"".join(ids))
        return out

    def decode(self, ids: bytes) -> str:
        tokens = self.tokens
        return b"".join([tokens[i] for i in np.frombuffer(ids, dtype="<u4").tolist()]).decode("utf-8", "replace")


_coders: dict[str, BytePairCoder] = {}


def coder(vocabulary: str) -> BytePairCoder:
    """One coder per process and vocabulary."""
    if vocabulary not in _coders:
        _coders[vocabulary] = BytePairCoder(vocabulary)
    return _coders[vocabulary]


def encode_documents(docs: DataFrame, tokenizer_file: str | None = None, decoded: bool = False) -> DataFrame:
    """(doc_id, token_ids): every whole text as token ids.

    With ``decoded`` a third column, ``text``, holds what the ids decode to.

    ``token_ids`` packs little-endian unsigned 32-bit integers.  A null text
    counts as empty and has no tokens; repeated rows repeat in the result.
    The tokenizer file is read here and sent to the workers, so only this
    process needs to see it.
    """
    bound_batches(docs.sparkSession)
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = coder(shared.value)
        for batch in batches:
            out: list[bytes] = []
            chunk: list[str] = []
            size = 0
            for value in batch.column(1):
                text = value.as_py() or ""
                if chunk and size + len(text) > CHUNK_CHARS:
                    out += c.encode(chunk)
                    chunk, size = [], 0
                chunk.append(text)
                size += len(text)
            out += c.encode(chunk)
            columns = {"doc_id": batch.column(0), "token_ids": pa.array(out, pa.binary())}
            if decoded:
                columns["text"] = pa.array(map(c.decode, out), pa.string())
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, token_ids binary" + ", text string" * decoded)


def decode_documents(encoded: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """(doc_id, token_ids, text): the text behind packed token ids; null ids give empty text."""
    bound_batches(encoded.sparkSession)
    with open(tokenizer_file or default_tokenizer_file(), encoding="utf-8") as f:
        shared = encoded.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = coder(shared.value)
        for batch in batches:
            texts = pa.array([c.decode(ids.as_py() or b"") for ids in batch.column(1)], pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), texts], ["doc_id", "token_ids", "text"])

    return encoded.select("doc_id", "token_ids").mapInArrow(run, "doc_id long, token_ids binary, text string")
