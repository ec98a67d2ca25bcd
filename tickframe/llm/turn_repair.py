"""Repair conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is an optional system turn, then user and assistant turns
that alternate, the assistant having the last word.  The repair takes the
cheapest edits that lead there: keep a turn (0), give it the user or assistant
role (1), delete it (2, and required for blank and repeated turns) or insert an
empty user or assistant turn (5).  A turn that breaks off in mid-sentence costs
5 more unless it is deleted.  Of equally cheap repairs the one whose edits, as
the letters D, I, K and R, come first in the alphabet is taken.

What a turn allows depends on its role and fault alone, so equal turns in a row
are one run.  A turn is a min-plus matrix over the four states a conversation
can be in; a run of n turns applies its powers of two, which are kept.  Costs
are worked out from the last run to the first, then the edits from the first
to the last.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickframe.llm.tables import bound_batches

WHITE_SPACE = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")
BLANK, DUPLICATE, TRUNCATED = FAULTS = ["blank", "duplicate", "truncated"]

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
EXPECTED = {START: "user", SYSTEM: "user", USER: "assistant", ASSISTANT: "user"}
ROLE_OF = {USER: "user", ASSISTANT: "assistant"}
KEEP, REROLE, DELETE, INSERT, CUT_OFF = 0, 1, 2, 5, 5
COST = {"K": KEEP, "R": REROLE, "D": DELETE, "I": INSERT}
FAR = 1 << 40

# A turn's symbol: what matters of its role, in capitals if it is cut off; x if it must go.
MUST_GO = "x"
SECTION = 1 << 12

Costs = tuple[int, int, int, int]


def moves(symbol: str, state: int) -> list[tuple[str, int, int]]:
    """(edit, cost, next state) of each edit that deals with a turn."""
    found = [("D", DELETE, state)]
    if symbol != MUST_GO:
        extra = CUT_OFF if symbol.isupper() else 0
        if (kept := NEXT.get(symbol.lower(), {}).get(state)) is not None:
            found.append(("K", KEEP + extra, kept))
        found.append(("R", REROLE + extra, NEXT[EXPECTED[state][0]][state]))
    return found


def _then(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Min-plus product."""
    return np.minimum((a[:, :, None] + b[None]).min(axis=1), FAR)


def _inserts() -> np.ndarray:
    """Cheapest way from state to state by inserted turns alone."""
    one = np.full((4, 4), FAR)
    np.fill_diagonal(one, 0)
    for state, role in EXPECTED.items():
        one[state, NEXT[role[0]][state]] = INSERT
    return _then(_then(one, one), one)


@cache
def power(symbol: str, k: int) -> np.ndarray:
    """Costs from state to state over 2**k turns with this symbol."""
    if k:
        return _then(power(symbol, k - 1), power(symbol, k - 1))
    turn = np.full((4, 4), FAR)
    for state in range(4):
        for _, cost, to in moves(symbol, state):
            turn[state, to] = min(turn[state, to], cost)
    return _then(_inserts(), turn)


@lru_cache(maxsize=1 << 16)
def before_run(symbol: str, turns: int, after: Costs) -> tuple[Costs, int]:
    """Costs still to come before a run, by state, less the smallest of them; and that one."""
    costs = np.array(after)
    for k in range(turns.bit_length()):
        if turns >> k & 1:
            costs = (power(symbol, k) + costs).min(axis=1)
    least = int(costs.min())
    return tuple((costs - least).tolist()), least


AT_END: Costs = tuple(_inserts()[:, [START, ASSISTANT]].min(axis=1).tolist())


class Repair:
    """The cheapest edits of one conversation, from its turns' symbols in order."""

    def __init__(self) -> None:
        self.symbols, self.lengths = bytearray(), []

    def add(self, symbol: str) -> None:
        if self.symbols and self.symbols[-1] == ord(symbol):
            self.lengths[-1] += 1
        else:
            self.symbols.append(ord(symbol))
            self.lengths.append(1)

    def edits(self) -> Iterator[tuple[str, str | None]]:
        """(edit, new role) in order; insertions stand before the turn that follows them."""
        after, costs = [], AT_END
        for symbol, turns in zip(reversed(self.symbols), reversed(self.lengths)):
            after.append(costs)
            costs = before_run(chr(symbol), turns, costs)[0]
        state = START
        for symbol, turns in zip(map(chr, self.symbols), self.lengths):
            end = after.pop()
            while turns:
                part = min(turns, SECTION)
                turns -= part
                later = [before_run(symbol, turns, end)[0]]
                while len(later) < part:
                    later.append(before_run(symbol, 1, later[-1])[0])
                while later:
                    edit, state = best_edit(symbol, state, later[-1])
                    yield edit, ROLE_OF[state] if edit in "IR" else None
                    if edit != "I":
                        later.pop()
        while state in (SYSTEM, USER):
            state = NEXT[EXPECTED[state][0]][state]
            yield "I", ROLE_OF[state]


@lru_cache(maxsize=1 << 16)
def best_edit(symbol: str, state: int, later: Costs) -> tuple[str, int]:
    """The first letter among the cheapest edits, and the state it leads to."""
    now, least = before_run(symbol, 1, later)
    found = [(edit, to) for edit, cost, to in moves(symbol, state) if cost + later[to] == now[state] + least]
    inserted = NEXT[EXPECTED[state][0]][state]
    if INSERT + now[inserted] == now[state]:
        found.append(("I", inserted))
    return min(found)


def _marked(turns: DataFrame) -> DataFrame:
    """Every turn twice: first what the repair depends on for the whole conversation,
    then the texts, so that no task has to hold a conversation's texts."""
    bound_batches(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                        *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).repartition("conv_id")
    in_order = F.asc_nulls_first("turn")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy(in_order)
    places = Window.partitionBy("conv_id").orderBy(in_order, "role", "text", "copy")
    words = F.btrim("text", F.lit(WHITE_SPACE))
    fault = (F.when(words == "", BLANK).when(F.col("copy") > 1, DUPLICATE)
             .when(~F.right(words, F.lit(1)).isin(*SENTENCE_ENDS), TRUNCATED))
    initial = F.left("role", F.lit(1))
    role = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    symbol = (F.when(F.col("fault").isin(BLANK, DUPLICATE), MUST_GO)
              .when(F.col("fault") == TRUNCATED, F.upper(role)).otherwise(role))
    rows = rows.withColumn("copy", F.row_number().over(copies)).withColumn("place", F.row_number().over(places))
    rows = rows.withColumn("fault", fault).withColumn("symbol", symbol)
    twice = rows.withColumn("full", F.explode(F.array(F.lit(False), F.lit(True))))
    return twice.sortWithinPartitions("conv_id", "full", "place").select(
        "conv_id", "full", "turn", "fault", "symbol", *[F.when(F.col("full"), F.col(c)).alias(c) for c in ("role", "text")])


REPAIRED = ("conv_id long, place long, edit string, turn long, fault string, old_role string, role string, text string")
REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    names, kinds = zip(*(c.split() for c in schema.split(", ")))
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.RecordBatch.from_arrays(
        [pa.array(c, pa.int64() if k == "long" else pa.string()) for c, k in zip(columns, kinds)], names)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    repair, steps, current, place = Repair(), None, None, 0
    for batch in batches:
        for conv, full, turn, fault, symbol, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if steps and not full:
                rows += [(current, place + i, "I", None, None, None, new, "") for i, (_, new) in enumerate(steps)]
                repair, steps = Repair(), None
            if not full:
                repair.add(symbol)
                continue
            if steps is None:
                steps, current, place = repair.edits(), conv, 0
            for edit, new in steps:
                place += 1
                if edit != "I":
                    rows.append((conv, place - 1, edit, turn, fault, role, new or role, text))
                    break
                rows.append((conv, place - 1, "I", None, None, None, new, ""))
        yield _batch(rows, REPAIRED)
        rows = []
    rows = [(current, place + i, "I", None, None, None, new, "") for i, (_, new) in enumerate(steps or ())]
    yield _batch(rows, REPAIRED)


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Every turn with its edit, and the turns inserted: the repaired conversation is all but edit D.

    Needs columns ``conv_id``, ``turn``, ``role`` and ``text``; others are
    ignored.  Turns follow ``turn``, nulls first, and equal ones role and text;
    ``place`` numbers the edits of a conversation.  ``fault`` is the first that
    applies: blank (no word), duplicate (role and text of an earlier turn) or
    truncated (no full stop, exclamation or question mark at the end).  A role
    counts by its first letter.  Null roles and texts count as empty, and rows
    with a null conv_id form one conversation.  One task holds a few bytes for
    each turn of a conversation.
    """
    return _marked(turns).mapInArrow(_repaired, REPAIRED)


class _Report:
    """What a conversation's edits add up to."""

    def __init__(self, conv: int | None) -> None:
        self.conv, self.counts = conv, dict.fromkeys([*FAULTS, "illegal", "cost"], 0)
        self.first = self.last = self.initial = None
        self.distinct, self.audit, self.digest, self.begun = 0, [], hashlib.sha256(), False

    def add(self, edit: str, turn: int | None, fault: str | None, old: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.counts["cost"] += COST[edit] + (CUT_OFF if fault == TRUNCATED and edit != "D" else 0)
        if edit != "I":
            if fault:
                self.counts[fault] += 1
            if self.initial is not None and self.initial + old[:1] not in ("su", "ua", "au"):
                self.counts["illegal"] += 1
            self.initial = old[:1]
            if turn is not None and turn != self.last:
                self.first, self.last = turn if self.first is None else self.first, turn
                self.distinct += 1
        if edit != "D":
            self.digest.update(f"{chr(10) * self.begun}{role}:{text}".encode())
            self.begun = True

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.distinct if self.distinct else 0
        return self.conv, gaps, *self.counts.values(), "".join(self.audit), self.digest.hexdigest()


def _reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    report, done = None, []
    for batch in _repaired(batches):
        for conv, place, *edit in zip(*(c.to_pylist() for c in batch.columns)):
            if place == 0:
                done += [report.row()] if report else []
                report = _Report(conv)
            report.add(*edit)
        yield _batch(done, REPORT)
        done = []
    yield _batch([report.row()] if report else [], REPORT)


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row a conversation: its faults, what the repair costs, its edits and a digest of the result.

    ``gaps`` counts turn numbers missing between the first and the last,
    ``illegal`` neighbouring turns in an order no sound conversation has, and
    ``audit`` spells the edits.  Conversations of the second table (``conv_id``)
    that have no turns get a row as well.
    """
    found = _marked(turns).mapInArrow(_reported, REPORT)
    if conversations is None:
        return found
    ids = conversations.select(F.col("conv_id").cast("long").alias("_id")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    names = [c for c in found.columns if c != "conv_id"]
    return ids.join(found, F.col("_id").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("_id").alias("conv_id"), *[F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in names])
