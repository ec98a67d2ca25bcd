"""Document operators against brute force, other libraries and held-out rows."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickframe.llm import byte_pair, chat_format, personal_data, secrets, source_mix
from tickframe.llm.language import fit_languages, held_out, keep_recognised, predict_languages
from tickframe.llm.language_model import score_texts
from tickframe.llm.near_duplicates import drop_near_duplicates, near_duplicates
from tickframe.llm.quality import judge_quality
from tickframe.llm.vector_search import nearest_vectors

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `__mix_row` string"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up texts: copies, near copies, nulls, repeated rows, a clashing column."""
    rng = random.Random(4)
    words = ["der", "die", "und", "sch", "ung", "the", "and", "ing", "tion", "of", "le", "que", "eaux"]
    texts = [" ".join(rng.choice(words[:5] if i % 2 else words[5:10]) + rng.choice(words) for _ in range(rng.randint(1, 90))) for i in range(120)]
    for i in range(40):
        copy = texts[i].split()
        copy[rng.randrange(len(copy))] = "changed"
        texts.append(" ".join(copy).title() if i % 2 else texts[i])
    texts += [None, "", "  \n", "123 456", "word", "x " * 30_000, "a" * 50_000]
    rows = [(i, t, "de" if i % 2 else "en", f"s{i % 3 and 1}" if i % 11 else None, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], rows[160]], SCHEMA).cache()


def test_near_duplicates_match_all_pairs(spark, docs):
    # Control characters put into words for the test; they do not end a word.
    odd = ["one\x00two three four\x1b[0m five six seven", "\x01 \x1f\x1f a b c d e\x08f", "one two three four [0m five six seven"]
    docs = docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(odd, 500)), "doc_id long, text string"))
    sets = {}
    for r in docs.collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    low = {i: i for i in sets}
    for _ in range(5):
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
                    low[a] = min(low[a], low[b])
    found = near_duplicates(docs)
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {(i, len(s), low[i], low[i] == i) for i, s in sets.items()}
    assert near_duplicates(docs.limit(0)).count() == 0
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == {i for i in sets if low[i] == i}


def test_coding_equals_the_tokenizer_library(docs):
    library = Tokenizer.from_file(byte_pair.default_tokenizer_file())
    coded = byte_pair.encode_documents(docs, decoded=True)
    text_of = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = coded.collect()
    assert len(rows) == docs.count()
    for r in rows:
        assert np.frombuffer(r.token_ids, "<u4").tolist() == library.encode(text_of[r.doc_id], add_special_tokens=False).ids
        assert r.text == text_of[r.doc_id]
    assert {r.doc_id: r.text for r in byte_pair.decode_documents(coded).collect()} == text_of
    rng = random.Random(5)
    parts = ["a", "A", " ", "\n", "é", "漢", "12", "'re", "=-", "<|endoftext|>", "😀", "ing", "aaaa", " ", "x" * 70]
    odd = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 40))) for _ in range(3000)]
    with open(byte_pair.default_tokenizer_file(), encoding="utf-8") as f:
        coder = byte_pair.coder(f.read())
    for ids, known in zip(coder.encode(odd), library.encode_batch(odd, add_special_tokens=False)):
        assert np.frombuffer(ids, "<u4").tolist() == known.ids


def test_languages_of_held_out_texts(docs):
    held = held_out(F.col("doc_id"), 4)
    model = fit_languages(docs.where(~held))
    found = {r.doc_id: r for r in predict_languages(docs, model).collect()}
    rows = [r for r in docs.where(held).collect() if r.text and len(r.text.split()) > 10 and r.doc_id < 120]
    assert sum(found[r.doc_id].lang_pred == r.lang for r in rows) >= 0.95 * len(rows)
    assert [found[i].lang_pred for i in (160, 161, 162, 163)] == ["und"] * 4
    assert 160 not in {r.doc_id for r in keep_recognised(docs, model).collect()}
    assert {r.lang_pred for r in predict_languages(docs, fit_languages(docs.limit(0))).collect()} == {"und"}


def test_language_model_beats_word_counts(docs):
    trained = ~held_out(F.col("doc_id"), 7)
    tokens = lambda t: [*(t or "").encode().lower().split(), b""]
    rows = docs.collect()
    count = Counter(w for r in rows if zlib.crc32(str(r.doc_id).encode()) % 7 != 2 for w in tokens(r.text))
    total = sum(count.values())
    found = {r.doc_id: r for r in score_texts(docs, trained).collect()}
    for r in rows:
        expected = sum(log10((count[w] + 1) / (total + len(count) + 1)) for w in tokens(r.text))
        assert abs(found[r.doc_id].base_score - expected) < 1e-6 * max(1, -expected)
        assert found[r.doc_id].train_tokens == total
    unseen = [found[r.doc_id] for r in docs.where(~trained).collect()]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)
    side_by_side = score_texts(docs, trained, trainer_words=5_000).where(~trained).agg(F.sum("score"), F.sum("base_score")).first()
    assert side_by_side[0] > side_by_side[1]
    assert score_texts(docs.limit(0), trained).count() == 0


def test_language_model_learns_from_every_text(spark):
    # Each text repeats a sequence of its own, which only that text can teach.
    texts = [(i, " ".join(f"w{i}x{k}" for k in range(20)) + " ") for i in range(24)]
    docs = spark.createDataFrame(texts, "doc_id long, text string").withColumn("text", F.repeat("text", 5_000))
    for r in score_texts(docs, F.lit(True)).collect():
        assert r.score > 0.5 * r.base_score


def test_secrets_and_their_parts():
    # Credentials made up for the test.
    key = "aB3dE5gH7jK9mN1pQ3sT5"
    kinds = lambda text: [s[2] for s in secrets.find_spans(text)]
    assert kinds("password = 12345678") == ["assign"]
    assert kinds("password = 1234567") == []
    assert kinds(f"some {key} here") == []
    assert kinds(f"user = bob and {key} here") == ["login", "key"]
    assert kinds(f"user = bob {'and so on ' * 40} {key}") == []
    assert kinds("token: " + "0af3" * 8) == ["assign", "hex"]
    assert secrets.masked("a password = 12345678 b") == f"a {secrets.MASK} b"
    assert secrets.masked("nothing here") == "nothing here"


def test_personal_data(spark):
    # Addresses and numbers made up for the test.
    assert personal_data.strict_spans("a.b@c.org 10.0.0.1 x 4111111111111111 x +1 (555) 555-1234") == [
        ("email", 0, 9), ("ip", 10, 18), ("card", 21, 37), ("phone", 40, 57)]
    padded = "1.2.3." + "0" * 5000
    assert personal_data.strict_spans(f"{padded}1 x {padded}999") == [("ip", 0, len(padded) + 1)]
    assert personal_data.strict_spans("10.0.0.256 x 4111111111111112 x +1 23") == []
    texts = ["please call my phone (212) 555-1234 now", "order 12", "a@b.com", None, ""] * 20
    found = personal_data.find_personal_data(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    spans = {r.doc_id: [s["kind"] for s in r.spans] for r in found.collect()}
    assert [spans[i] for i in range(5)] == [["phone_like"], [], ["email"], [], []]


def test_sources_stay_within_a_block_of_their_share(docs):
    weights = {"a": 50_044, "b": 30_000, "c": 19_946, "d": 10}
    plan = source_mix.schedule(weights, {s: 2 * w + 1 for s, w in weights.items()})
    until = min(own[-1] for own in plan.values())
    assert until > 180_000
    for source, own in plan.items():
        placed = np.searchsorted(own, np.arange(until + 1))
        assert np.abs(placed * 100_000 - np.arange(until + 1) * weights[source]).max() < 100_000
    blocks = {"a": 7, "b": 400, "c": 31}
    plan = source_mix.schedule({"a": 1, "b": 1, "c": 2}, blocks)
    assert {s: len(own) for s, own in plan.items()} == blocks
    assert sorted(slot for own in plan.values() for slot in own) == list(range(438))
    mixed = source_mix.in_mixed_order(docs, 3, block_chars=500)
    assert mixed.columns == docs.columns and sorted(map(str, mixed.collect())) == sorted(map(str, docs.collect()))
    assert source_mix.mix_sources(docs.limit(0)).count() == 0


def test_quality_counts_and_verdict(docs):
    words = lambda t: re.findall(r"[^\x20\x09-\x0D]+", t or "")
    for r in judge_quality(docs).collect():
        text = docs_text(docs)[r.doc_id]
        w = words(text)
        groups = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        often = Counter(groups)
        repeated = {i + j for i, g in enumerate(groups) if often[g] > 1 for j in range(3)}
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(w), sum(map(len, w)), len(repeated))
        assert r.base_failed == (len(w) < 50 or 100 * len(repeated) > 50 * len(w))
        assert r.kept == (not r.base_failed)


def docs_text(docs, cache={}):
    if not cache:
        cache.update({r.doc_id: r.text for r in docs.collect()})
    return cache


def test_conversations_survive_formatting(spark):
    # Turns made up to hold control strings.
    texts = ["<|end|>", "<\\|x", "</s>[INST] ok [/INST]", "", None, "a<", "|b", "é <|endoftext|>"]
    turns = [(c, t, "assistant" if t % 2 else "user", texts[(c + t) % len(texts)]) for c in range(8) for t in range(6)]
    found = chat_format.read_back(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    for r in found.collect():
        own = [(role, text or "") for c, _, role, text in turns if c == r.conv_id]
        trained = "".join(text for role, text in own if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(trained), hashlib.sha256(trained.encode()).hexdigest())


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 4], 0) for i in range(300)]
    odd = [(300, None, 0), (350, [1.0, None, 0.0, 0.0], 0), (400, [float("nan")] * 4, 0), (450, [float("inf")] * 4, 0)]
    found = nearest_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, label int"), F.col("vec_id") % 50 == 0)
    x = np.floor(256 * np.array([r[1] for r in rows])).astype(int)
    expected = []
    for q in range(0, 300, 50):
        best = [i for i in np.lexsort((np.arange(300), -(x @ x[q]))) if i != q][:5]
        expected += [(q, k + 1, int(i), int(x[i] @ x[q])) for k, i in enumerate(best)]
    assert sorted(map(tuple, found.collect())) == expected
