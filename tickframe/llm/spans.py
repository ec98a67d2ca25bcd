"""Questions about many spans of one text, each answered by a binary search."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable
from itertools import accumulate


class Spans:
    """A fixed set of (start, end) spans, ends exclusive, that may overlap."""

    def __init__(self, spans: Iterable[tuple[int, int]]) -> None:
        ordered = sorted(spans)
        self._starts = [start for start, _ in ordered]
        self._furthest = list(accumulate((end for _, end in ordered), max))

    def meet(self, start: int, end: int) -> bool:
        """Whether any span shares a character with start:end."""
        before = bisect_left(self._starts, end)
        return before > 0 and self._furthest[before - 1] > start
