"""Stages of the document pipeline on built rows."""

import tracemalloc

import corpus_pipeline
from tickframe.llm import shingles
from tickframe.llm.source_mix import mix_sources


def test_copies_of_four_fifths_are_dropped(spark):
    words = [f"w{i}" for i in range(126)]
    texts = [(1, " ".join(words[:104])), (2, " ".join(words))]  # 100 of 122 shingles are shared
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.first_of_each_group(spark, docs, "").collect()] == [1]


def test_result_tells_the_order_of_the_mix(spark):
    texts = [(i, f"text {i} " * 2_000, f"s{i % 7 and 1}") for i in range(70)]
    docs = spark.createDataFrame(texts, "doc_id long, text string, source string")
    mixed = corpus_pipeline.balanced_sources(spark, docs, "")
    order = [r.doc_id for r in mixed.collect()]
    shuffled = mixed.orderBy("doc_id")
    found = corpus_pipeline.token_ids(spark, shuffled, "").orderBy("slot", "place", "doc_id")
    assert [r.doc_id for r in found.collect()] == order


def test_shingles_take_little_memory(monkeypatch):
    monkeypatch.setattr(shingles, "_powers", {})
    texts = (b" ".join(b"w%d" % i for i in range(n, n + 500)) for n in range(0, 1_000_000, 500))
    tracemalloc.start()
    assert sum(len(s) for s in shingles.shingle_sets(texts, 5)) == 2_000 * 496
    assert tracemalloc.get_traced_memory()[1] < 30 << 20
    tracemalloc.stop()


def test_mixing_starts_no_python_workers(spark):
    docs = spark.range(9).selectExpr("id as doc_id", "'some text' as text", "cast(id % 3 as string) as source")
    assert "ExistingRDD" not in mix_sources(docs)._jdf.queryExecution().toString()
