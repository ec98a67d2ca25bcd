"""Phrases against counting every run of words, on made-up texts."""

import random
import re
from collections import Counter

import numpy as np

from tickframe.llm.phrases import PARTITIONS, REST_BITS, Summaries, find_phrases, partial_counts

SCHEMA = "doc_id long, text string, lang string, phrase string, n string"


def brute(rows, min_count, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 6) for i in range(len(words) - k + 1))
    frequent = {p: a for p, a in counts.items() if a >= min_count}
    hidden = {(p[0], *p[i:j]) for p, a in frequent.items() for i in range(1, len(p)) for j in range(i + 1, len(p) + 1)
              if (i > 1 or j < len(p)) and frequent[(p[0], *p[i:j])] == a}
    scored = {}
    for (lang, *words), a in frequent.items():
        if len(words) > 1 and (lang, *words) not in hidden:
            parts = [(k, counts[(lang, *words[:k])], counts[(lang, *words[k:])]) for k in range(1, len(words))]
            score, k, l, r = min((1000 * a * totals[lang] // (l * r), k, l, r) for k, l, r in parts)
            scored.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), l, r))
    return {(lang, rank, p.decode(), -a, l, r, totals[lang], -s) for lang, found in scored.items()
            for rank, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)}


def test_phrases_equal_a_full_count(spark):
    rng = random.Random(2)
    vocabulary = ["New", "york", "City", "the", "of", "a", "é", "Ünder", "x\x00y", "42", "漢字", "<b>"]
    fixed = ["new york city", "out of the blue sky", "a a a a", "of the", "the end of the"]
    rows = []
    for i in range(400):
        words = [rng.choice(vocabulary + fixed) + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".\n", "; "]) for _ in range(rng.randint(0, 60))]
        rows.append(("".join(words), rng.choice(["en", "en", "de", None, ""])))
    rows += [(None, "en"), ("", None), ("same line again " * 3000, "fr"), (" \n ", "xx"), rows[5]]
    docs = spark.createDataFrame([(i, *r, "x", "x") for i, r in enumerate(rows)], SCHEMA).repartition(7)
    for min_count, top in ((20, 2000), (3, 40)):
        found = {tuple(r) for r in find_phrases(docs, min_count, top).collect()}
        assert found == brute(rows, min_count, top)
    assert find_phrases(docs).count() > 0 and find_phrases(docs.limit(0)).count() == 0


def test_partial_counts_do_not_grow_with_the_splits(spark):
    docs = spark.createDataFrame([("one two three", "en")] * 400, "text string, lang string").repartition(40)
    rows = partial_counts(docs, 100).collect()
    kinds = {(r.phrase, r.words) for r in rows}
    assert len(kinds) == 7 and sum(r.n for r in rows) == 400 * 6 + 1200
    assert len(rows) <= 7 * spark.sparkContext.defaultParallelism


def test_frequent_keys_survive_full_summaries():
    """Summaries far too small for all keys lose less than the threshold, and say how much."""
    rng = np.random.default_rng(1)
    heavy = rng.integers(0, 1 << 42, 300, dtype=np.uint64)
    keys = rng.permutation(np.concatenate([np.repeat(heavy, 200), rng.integers(0, 1 << 42, 300_000, dtype=np.uint64)]))
    merged, lost = Counter(), np.zeros(PARTITIONS, dtype=int)
    for part in np.array_split(keys, 9):
        summaries = Summaries(2 * len(keys) // 200 // PARTITIONS + 1)
        for some in np.array_split(part, 5):
            summaries.add(some)
            summaries.settle()
        assert len(summaries.keys) < len(part) / 5
        for row in summaries.take().to_pylist():
            lost[row["part"]] += row["lost"]
            found = np.frombuffer(row["keys"], "<u4").astype(np.uint64) | np.uint64(row["part"] << REST_BITS)
            merged.update(dict(zip(found.tolist(), np.frombuffer(row["counts"], "<u4").tolist())))
    assert lost.max() < 200
    for key in heavy.tolist():
        assert merged[key] <= 200 + 1 and merged[key] + lost[key >> REST_BITS] >= 200
