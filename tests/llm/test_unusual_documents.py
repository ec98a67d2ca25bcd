"""Rows without ids, unknown languages, huge numbers, and texts full of spans; all made up for the test."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from tickframe.llm import chat_format, personal_data, secrets
from tickframe.llm.byte_pair import default_tokenizer_file
from tickframe.llm.language import fit_languages, predict_languages
from tickframe.llm.spans import Spans
from tickframe.llm.vector_search import nearest_vectors

KEY = "aB3dE5gH7jK9mN1pQ3sT5"
SYLLABLES = {"aa": "der die und sch ung keit", "bb": "the and ing tion wh ough", "cc": "que eaux oi ille ment ai", "dd": "ksi yy nen ssa tta uu"}


def sentences(lang: str, n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    parts = SYLLABLES[lang].split()
    return [" ".join("".join(rng.choices(parts, k=2)) for _ in range(40)) for _ in range(n)]


def test_languages_are_learned_without_ids(spark):
    rows = [(t, lang) for lang in ("aa", "bb") for t in sentences(lang, 50, 1)]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("text", F.explode(F.array_repeat("text", 300)))
    model = fit_languages(docs.withColumn("doc_id", F.lit(None).cast("long")))
    assert set(model.languages) == {"aa", "bb"}
    assert [lang for lang, _, _ in model.predict(sentences("aa", 5, 2) + sentences("bb", 5, 2))] == ["aa"] * 5 + ["bb"] * 5
    silent = fit_languages(spark.createDataFrame([("12 34", "aa"), (None, "aa"), ("word", None)], "text string, lang string"))
    assert list(silent.predict(["word", None])) == [("und", 0.0, True)] * 2


@pytest.mark.parametrize("unknown", SYLLABLES)
def test_a_language_never_learned_is_rejected(spark, unknown):
    rows = [(i, t, lang) for lang in SYLLABLES if lang != unknown for i, t in enumerate(sentences(lang, 60, 3))]
    model = fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    texts = [(int(lang == unknown), t) for lang in SYLLABLES for t in sentences(lang, 40, 4)]
    found = predict_languages(spark.createDataFrame(texts, "doc_id long, text string"), model).groupBy("doc_id").agg(
        F.avg(F.col("rejected").cast("int")).alias("rejected")).collect()
    rejected = {r.doc_id: r.rejected for r in found}
    assert rejected[1] >= 0.8 and rejected[0] == 0


def test_vectors_of_any_size_take_part(spark):
    x = [[600_000.0, 0.0], [1.0, 2.0], [-3e30, 1.0], [0.5, -4e18], [2.0, 1.0], [0.0, 0.25], [3e5, 3e5], [1.0, 2.0], [1e300, 1e308]]
    rows = [(i, v, "x") for i, v in enumerate(x)]
    found = nearest_vectors(spark.createDataFrame([*rows, rows[4]], "vec_id long, embedding array<double>, block string"), F.lit(True), k=3)
    whole = [[256 * int(c) if abs(c) > 2**40 else int(256 * c // 1) for c in v] for v in x]
    most, expected = 2**63 - 1, []
    for q in range(len(x)):
        scores = [(-max(-most, min(most, sum(a * b for a, b in zip(whole[q], whole[i])))), i) for i in [*range(len(x)), 4] if i != q]
        expected += [(q, k + 1, i, -s) for k, (s, i) in enumerate(sorted(scores)[:3])]
    assert sorted(map(tuple, found.collect())) == expected


def test_spans_meet_as_in_a_plain_loop():
    rng = random.Random(6)
    for _ in range(300):
        spans = [(a, a + rng.randint(1, 30)) for a in (rng.randrange(100) for _ in range(rng.randrange(8)))]
        a, b = rng.randrange(100), rng.randrange(1, 20)
        assert Spans(spans).meet(a, a + b) == any(s < a + b and e > a for s, e in spans)


def test_links_reach_from_the_end_of_long_values():
    value = "0af3" * 8 + "." * 300
    kinds = [k for _, _, k in secrets.find_spans(f"token = {value} host = db.example")]
    assert kinds == ["assign", "hex", "endpoint"]
    assert [k for _, _, k in secrets.find_spans(f"token = {value}{' ' * 250}host = db.example")] == ["assign", "hex"]


def test_links_match_all_pairs_of_parts():
    rng = random.Random(7)
    parts = ["user = bob", KEY, "host = db.example", "password = abcdef123456", "AKIA" + "Q7" * 8, "0af3" * 8, "and so on " * 15, "x"]
    needs = {"key": {"identifier", "endpoint"}, "login": {"secret"}, "endpoint": {"secret"}}
    for _ in range(1000):
        text = " ".join(rng.choices(parts, k=rng.randint(1, 12)))
        plain, weak = secrets.plain_secrets(text), secrets.weak_parts(text)
        weak = [w for w in weak if not any(w[0] < p[1] and p[0] < w[1] for p in plain)]
        linked = [w for w in weak if any(secrets.ROLES[p[2]] in needs[w[2]] and p[0] <= w[1] + secrets.REACH and p[1] >= w[0] - secrets.REACH
                                         for p in plain + weak)]
        assert sorted(secrets.find_spans(text)) == sorted(plain + linked)


def test_addresses_match_one_plain_pattern():
    plain = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
    rng = random.Random(8)
    texts = ["".join(rng.choices(["a", "b.", "@", ".", " ", "é", "-", "x" * 70, "@c.d"], k=rng.randint(1, 25))) for _ in range(5000)]
    texts += ["a" * 300_000 + " " + "b" * 300_000 + "@c.de", "@" * 1000 + "a@b.c"]
    for text in texts[:-2]:
        assert list(personal_data._emails(text)) == [m.span() for m in plain.finditer(text)]
    assert list(personal_data._emails(texts[-2])) == [(300_001, 600_006)]
    many = "mail a.b@c.org or (212) 555-1234, " * 10_000
    assert len(personal_data.candidates(many)) == 20_000


def test_a_long_conversation_comes_in_numbered_pieces(spark):
    text = "many words of one long turn " * 10_000
    turns = [(1, t, "assistant" if t % 2 else "user", f"{t} {text}") for t in range(9)] + [(2, 0, "user", "hi")] * 2
    turns = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("piece", F.lit("x"))
    rows = sorted(chat_format.format_conversations(turns).collect(), key=lambda r: (r.conv_id, r.piece))
    assert [(r.conv_id, r.piece) for r in rows] == [(1, 0), (1, 1), (1, 2), (2, 0)]
    assert [r.n_turns for r in rows] == [4, 4, 1, 2]
    with open(default_tokenizer_file(), encoding="utf-8") as f:
        tokenizer = chat_format.chat_tokenizer(f.read())
    whole = "".join(tokenizer.decode(np.frombuffer(r.token_ids, "<u4").tolist(), skip_special_tokens=False) for r in rows[:3])
    assert re.findall(r"<\|text\|>(\d) many", whole) == [str(t) for t in range(9)]
