"""Hashes of word shingles, computed on whole buffers with numpy.

Words are runs of anything but ASCII white space, with A-Z lower-cased.  A
shingle is hashed as the text of its words with single spaces between them: a
polynomial over the bytes, modulo 2**64, taken from prefix sums, so the cost
does not depend on the shingle's length.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, length: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < length:
        table = np.full(max(length, 2 * CHUNK_BYTES), base, dtype=np.uint64)
        table[0] = 1
        table = _powers[base] = np.multiply.accumulate(table)
    return table[:length]


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit word."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _hash_chunk(texts: list[bytes], width: int) -> list[np.ndarray]:
    buffer = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    ends = np.flatnonzero((buffer == 32) | (buffer == 10))
    starts = np.concatenate([[0], ends[:-1] + 1])
    last_words = np.flatnonzero(buffer[ends] == 10)
    first_words = np.concatenate([[0], last_words[:-1] + 1])
    prefix = np.zeros(len(buffer) + 1, dtype=np.uint64)
    np.cumsum(buffer * _power_table(_BASE, len(buffer)), out=prefix[1:])
    inverse = _power_table(_INVERSE, len(buffer))
    out = []
    for first, last in zip(first_words.tolist(), last_words.tolist()):
        tail = min(first + width - 1, last)
        begin, end = starts[first : last - (tail - first) + 1], ends[tail : last + 1]
        hashes = np.sort(mixed((prefix[end] - prefix[begin]) * inverse[begin]))
        out.append(hashes[np.concatenate([[True], hashes[1:] != hashes[:-1]])])
    return out


def shingle_sets(texts: Iterable[bytes], width: int) -> Iterator[np.ndarray]:
    """For each text its distinct shingle hashes, sorted.

    A text with fewer than ``width`` words has one shingle, its whole word
    sequence; a text without words has none.
    """
    chunk: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        hashed = iter(_hash_chunk([t for t in chunk if t], width) if any(chunk) else ())
        for t in chunk:
            yield next(hashed) if t else np.empty(0, dtype=np.uint64)

    for text in texts:
        words = b" ".join(text.lower().split())
        if size + len(words) > CHUNK_BYTES and chunk:
            yield from flush()
            chunk, size = [], 0
        chunk.append(words)
        size += len(words)
    yield from flush()
