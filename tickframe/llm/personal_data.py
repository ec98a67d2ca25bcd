"""Personal data in texts by weak supervision.

Strict patterns find what is personal by its form.  Looser patterns propose
further candidates, and several labelers vote on every candidate: its form,
lists of known values, the words around it, and what it touches.  No labels
are needed: expectation-maximisation estimates from the votes' agreement how
reliable each labeler is, and its probabilities train the final classifier,
which decides on the loose candidates.  Votes and shape of a candidate fit in
one small integer, so the model needs only the count of each such pattern.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.llm.spans import Spans
from tickframe.llm.tables import bound_batches, staged

KINDS = ["email", "ip", "card", "phone"]
LOOSE = ["email_like", "ip_like", "card_like", "phone_like"]
LABELERS = 4
CONTEXT = 40

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

_LOOSE = {
    "email_like": re.compile(r"\b[a-z0-9][a-z0-9._-]{1,40}\x20?[\[(]at[\])]\x20?[a-z0-9-]{2,40}(?:\x20?(?:\.|[\[(]dot[\])])\x20?[a-z]{2,10}){1,3}", re.I | re.A),
    "ip_like": re.compile(r"(?<![0-9A-Za-z:])(?:[0-9a-fA-F]{1,4}:){7}[0-9a-fA-F]{1,4}(?![0-9A-Za-z:])"),
    "card_like": re.compile(r"(?<![0-9])[0-9]{4}[\x20-]?[0-9]{6}[\x20-]?[0-9]{4,5}(?![0-9])"),
    "phone_like": re.compile(r"(?<![0-9+(])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])"),
}
# Words that go with each kind, and beginnings or ends of real values of it.
_NEAR = {"email": ("mail", "contact", "write"), "ip": ("address", "host", "server", "login"),
         "card": ("card", "visa", "payment", "credit"), "phone": ("phone", "call", "tel", "mobile", "fax")}
_KNOWN = {"email": re.compile(r"(?:com|org|net|edu|gov|de|fr|es|uk|example)\Z", re.I), "ip": re.compile(r"(?:10|127|172|192|2001|fe80)\b", re.I),
          "card": re.compile(r"(?:4|5[1-5]|34|37|6011)"), "phone": re.compile(r"\+(?:1|33|34|44|49)\b|\(?[2-9][0-9]{2}")}
_NOT = ("version", "order", "invoice", "isbn", "serial")

Span = tuple[str, int, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def _digits(s: str) -> str:
    return re.sub(r"[^0-9]", "", s)


def _local_start(text: str, free: int, at: int) -> int:
    """Where the run of local-part characters before ``at`` begins, not before ``free``."""
    reach = 64
    while True:
        begin = max(free, at - reach)
        start = begin + len(text[begin:at].rstrip(_LOCAL))
        if start > begin or begin == free:
            return start
        reach *= 2


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Local part, @ and domain; walking back from each @ keeps long texts linear."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = _local_start(text, free, at)
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def strict_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of what is personal data by its form."""
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(part := p.lstrip("0")) < 4 and int(part or 0) < 256 for p in m[0].split("."))]
    spans += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() > 15 and 16 <= len(d := _digits(m[0])) <= 19 and passes_luhn(d)]
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return spans


def _votes(text: str, kind: str, start: int, end: int, strict: bool) -> int:
    """The labelers' votes (0 none, 1 against, 2 for) and the kind as one integer."""
    family = kind.removesuffix("_like")
    value, around = text[start:end], text[max(0, start - CONTEXT) : start].lower()
    form = 2 if strict or (family == "card" and passes_luhn(_digits(value))) or family == "ip" else 1 if family == "card" else 0
    known = 2 if (_KNOWN[family].search if family == "email" else _KNOWN[family].match)(value) else 1
    near = 2 if any(w in around for w in _NEAR[family]) else 1 if any(w in around for w in _NOT) else 0
    before, after = text[start - 1 : start], text[end : end + 1]
    touches = 1 if before.isalnum() or after.isalnum() or before in ("#", "/", "=") and before else 2
    return ((((KINDS.index(family) * 2 + strict) * 3 + form) * 3 + known) * 3 + near) * 3 + touches


def candidates(text: str) -> list[Span]:
    """(kind, start, end, pattern) of strict spans and of loose ones apart from them."""
    strict = strict_spans(text)
    loose: list[tuple[str, int, int]] = []
    if any(c.isdigit() for c in text) or "at" in text:
        known = Spans((a, b) for _, a, b in strict)
        for kind, pattern in _LOOSE.items():
            loose += [(kind, *m.span()) for m in pattern.finditer(text) if not known.meet(*m.span())]
    return [(k, a, b, _votes(text, k, a, b, True)) for k, a, b in strict] + [(k, a, b, _votes(text, k, a, b, False)) for k, a, b in loose]


def _unpacked(patterns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(votes of each labeler, kind and strictness) of packed patterns."""
    votes = np.stack([patterns // 3**i % 3 for i in reversed(range(LABELERS))], axis=1)
    return votes, patterns // 3**LABELERS


def estimate_truth(votes: np.ndarray, n: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability that each vote pattern is personal data, by expectation-maximisation.

    Each labeler has a chance of each vote given the truth; the start trusts
    the majority, and one added count of each vote keeps all chances positive.
    """
    truth = 1 / (1 + np.exp(-((votes == 2).sum(axis=1) - (votes == 1).sum(axis=1)).astype(float)))
    for _ in range(rounds):
        odds = np.log((n @ truth + 1) / (n @ (1 - truth) + 1))
        for i in range(votes.shape[1]):
            chance = np.array([[1 + (n * w)[votes[:, i] == v].sum() for v in range(3)] for w in (truth, 1 - truth)])
            chance /= chance.sum(axis=1, keepdims=True)
            odds = odds + np.log(chance[0] / chance[1])[votes[:, i]]
        truth = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return truth


def fit_classifier(patterns: np.ndarray, counts: np.ndarray, rounds: int = 500) -> np.ndarray:
    """Final probability of each pattern: a logistic model of votes and kind,
    trained on the estimated truth."""
    votes, kind = _unpacked(patterns)
    n = counts / counts.sum()
    truth = estimate_truth(votes, counts.astype(float))
    x = np.concatenate([np.eye(3)[votes].reshape(len(votes), -1), np.eye(2 * len(KINDS))[kind], np.ones((len(votes), 1))], axis=1)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-x @ weights))
        weights += 1.0 * (x.T @ (n * (truth - p)) - 1e-4 * weights)
    return 1 / (1 + np.exp(-x @ weights))


def find_personal_data(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """(doc_id, spans) for every row: arrays of (kind, start, end) in code points, end exclusive.

    Spans come by kind, then start.  Strict spans are always reported, loose
    ones from a probability of ``least``.  Whole texts are searched; a null
    text counts as empty and has no spans.
    """
    bound_batches(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.int64())]
        names, order = [f[0] for f in fields], {k: i for i, k in enumerate(KINDS + LOOSE)}
        for batch in batches:
            found = [[dict(zip(names, c)) for c in sorted(candidates(t.as_py() or ""), key=lambda c: (order[c[0]], c[1]))] for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.list_(pa.struct(fields)))], ["doc_id", "spans"])

    found = staged(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, spans array<struct<kind string, start long, end long, pattern long>>"), "candidates")
    seen = found.select(F.explode("spans.pattern").alias("pattern")).groupBy("pattern").count().collect()
    accepted: list[int] = []
    if seen:
        patterns = np.array([r["pattern"] for r in seen])
        accepted = patterns[fit_classifier(patterns, np.array([r["count"] for r in seen])) >= least].tolist()
    reported = F.filter("spans", lambda s: s["kind"].isin(KINDS) | s["pattern"].isin(accepted))
    return found.select("doc_id", F.transform(reported, lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("spans"))
