"""Empty tables, nulls in every column, repeated rows and clashing column names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tickframe.llm import byte_pair, chat_format, personal_data, secrets, source_mix
from tickframe.llm.language import fit_languages, keep_recognised
from tickframe.llm.near_duplicates import near_duplicates
from tickframe.llm.quality import judge_quality
from tickframe.llm.vector_search import nearest_vectors

PROSE = "the quick brown fox jumps over the lazy dog while nine old wizards watch from the hill"
REORDERED = "nine old wizards watch the lazy dog from the hill while over the brown fox the quick one jumps"
# Names that the operators use for columns of their own.
CLASHING = "id long, component string, block string, slot long, spans string, kept boolean, score string, token_ids string"


@pytest.fixture(scope="module")
def odd(spark):
    """Made-up documents; the password is invented as well."""
    texts = [PROSE, PROSE, f"{REORDERED} password = abcdef123456", None, "", " \n ", "7 8 9", PROSE.upper(), "hill " * 40_000]
    rows = [(i, t, "en" if i % 2 else None, None if i % 3 else "web", None) for i, t in enumerate(texts)]
    rows += [rows[0], (None, PROSE[::-1], None, None, None), (None, None, None, None, None)]
    names = [c.split()[0] for c in CLASHING.split(", ")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    kinds = dict(c.split() for c in CLASHING.split(", "))
    return docs.select("*", *[F.lit(None).cast(kinds[n]).alias(n) for n in names])


OPERATORS = {
    "byte_pair": lambda d: byte_pair.decode_documents(byte_pair.encode_documents(d)),
    "secrets": secrets.find_secrets,
    "personal_data": personal_data.find_personal_data,
    "quality": judge_quality,
    "source_mix": source_mix.mix_sources,
    "near_duplicates": near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_each_row_gets_a_result(odd, name):
    run = OPERATORS[name]
    ids = sorted((r.doc_id for r in odd.select("doc_id").collect()), key=str)
    assert sorted((r.doc_id for r in run(odd).select("doc_id").collect()), key=str) == ids
    assert run(odd.limit(0)).count() == 0


def test_tables_without_turns_or_vectors(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert chat_format.format_conversations(turns).count() == 0 and chat_format.read_back(turns).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors(vectors, F.col("vec_id") % 50 == 0).count() == 0


def test_masking_changes_only_texts_with_secrets(odd):
    before, after = (sorted(map(tuple, d.collect()), key=str) for d in (odd, secrets.mask_secrets(odd)))
    changed = [(b, a) for b, a in zip(before, after) if b[:4] != a[:4]]
    assert [(b[0], a[1]) for b, a in changed] == [(2, f"{REORDERED} {secrets.MASK}")]


def test_recognised_documents_keep_their_columns(odd):
    kept = keep_recognised(odd, fit_languages(odd))
    assert kept.schema == odd.schema
    assert {0, 1, 2, 7} <= {r.doc_id for r in kept.collect()} and kept.where("text is null or doc_id in (4, 5, 6)").count() == 0


def test_pipeline_from_odd_documents(spark, odd, scratch):
    odd.drop("token_ids").coalesce(1).write.parquet(f"{scratch}/documents.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, scratch).collect() if r.doc_id is not None}
    assert set(found) <= {0, 2, 8} and {0, 2} <= set(found)
    coder = byte_pair.coder(open(byte_pair.default_tokenizer_file(), encoding="utf-8").read())
    assert coder.decode(found[0].token_ids) == PROSE
    assert secrets.MASK in coder.decode(found[2].token_ids)
    odd.limit(0).drop("token_ids").write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
