"""Secrets in texts: plain credentials, and credentials that come in parts.

Some strings are secrets by their form alone.  Others are weak evidence on
their own: a login, an address of a service, or a random-looking key.  Every
part has a scope, the text within ``REACH`` characters of it.  Weak parts are
reported only where parts of different roles share a scope, which a join of
the sorted positions with the scopes decides.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.spans import Spans
from tickframe.llm.tables import bound_batches

REACH = 200
MASK = "[redacted]"
KINDS = ["assign", "access", "hex", "login", "endpoint", "key"]
ROLES = {"assign": "secret", "access": "identifier", "hex": "secret", "login": "identifier", "endpoint": "endpoint", "key": "secret"}

_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LOGIN = re.compile(r"""\b(?:user(?:_?name|_?id)?|login|client_?id|account_?id|key_?id)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}""", re.I | re.A)
_ENDPOINT = re.compile(r"""\b(?:[a-z][a-z0-9+]{0,20}://[^\s"'<>]+|(?:host|endpoint|server)["']?\x20*[:=]\x20*["']?[A-Za-z0-9.:-]{4,})""", re.I | re.A)
_KEY = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[^0-9\s]{0,60}[0-9])[A-Za-z0-9+/_-]{20,}={0,2}")

Span = tuple[int, int, str]


def _random_looking(s: str) -> bool:
    """Letters of both cases and digits, or hexadecimal, with many distinct characters."""
    mixed_case = any(c.islower() for c in s) and any(c.isupper() for c in s)
    return any(c.isdigit() for c in s) and any(c.isalpha() for c in s) and len(set(s)) >= 10 and (mixed_case or not s.strip("0123456789abcdef"))


def plain_secrets(text: str) -> list[Span]:
    """(start, end, kind) of strings that are secrets by their form."""
    folded = text.lower()
    spans: list[Span] = []
    if any(word in folded for word in ("passw", "secret", "token", "api")):
        spans += [(*m.span(), "assign") for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [(*m.span(), "access") for m in _ACCESS.finditer(text) if len(m[0]) >= 16]
    return spans + [(*m.span(), "hex") for m in _HEX.finditer(text)]


def weak_parts(text: str) -> list[Span]:
    """Parts that count only next to complementary ones."""
    spans: list[Span] = [(*m.span(), "key") for m in _KEY.finditer(text) if _random_looking(m[0])]
    if ":" in text or "=" in text:
        spans += [(*m.span(), "login") for m in _LOGIN.finditer(text)]
        spans += [(*m.span(), "endpoint") for m in _ENDPOINT.finditer(text)]
    return spans


def linked(plain: list[Span], weak: list[Span]) -> list[Span]:
    """The weak parts that complete a credential.

    A weak key needs a login, an access identifier or an endpoint within reach;
    a weak login or endpoint needs a secret.  Parts inside a plain secret are
    already reported with it.
    """
    known = Spans((start, end) for start, end, _ in plain)
    weak = [w for w in weak if not known.meet(w[0], w[1])]
    parts = {role: Spans((a, b) for a, b, kind in plain + weak if ROLES[kind] == role) for role in set(ROLES.values())}
    needs = {"key": ("identifier", "endpoint"), "login": ("secret",), "endpoint": ("secret",)}
    # One more on both sides, so that a part exactly REACH characters away counts.
    return [w for w in weak if any(parts[role].meet(w[0] - REACH - 1, w[1] + REACH + 1) for role in needs[w[2]])]


def find_spans(text: str) -> list[Span]:
    """All reported spans by start, then in the order of ``KINDS``."""
    plain = plain_secrets(text)
    weak = weak_parts(text)
    spans = plain + (linked(plain, weak) if len(plain) + len(weak) > 1 and weak else [])
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def masked(text: str) -> str:
    """The text with every reported span replaced; overlapping spans give one mask."""
    out, at = [], 0
    for start, end, _ in find_spans(text):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans) for every row: arrays of (kind, start, end) in code points, end exclusive.

    Searches whole texts; a null text counts as empty and has no spans.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": k, "start": a, "end": b} for a, b, k in find_spans(t.as_py() or "")] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, span)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind string, start long, end long>>")


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with every reported span of ``text`` replaced by a mask.

    All rows and other columns stay as they are, but ``n_chars``, if there is
    one, follows the new text.  A null text stays null.
    """
    bound_batches(docs.sparkSession)
    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            at = names.index("text")
            columns[at] = pa.array([None if (v := t.as_py()) is None else masked(v) for t in columns[at]], columns[at].type)
            yield pa.RecordBatch.from_arrays(columns, names)

    cleaned = docs.mapInArrow(run, docs.schema)
    if "n_chars" in names:
        kind = docs.schema["n_chars"].dataType
        cleaned = cleaned.withColumn("n_chars", F.coalesce(F.length("text").cast(kind), F.col("n_chars")))
    return cleaned
