"""Table-level jobs: each takes (spark, data_dir) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.byte_pair import encode_documents
from tickframe.llm.chat_format import read_back
from tickframe.llm.language import fit_languages, held_out, predict_languages
from tickframe.llm.language_model import score_texts
from tickframe.llm.near_duplicates import near_duplicates
from tickframe.llm.personal_data import find_personal_data
from tickframe.llm.phrases import find_phrases
from tickframe.llm.quality import judge_quality
from tickframe.llm.secrets import find_secrets
from tickframe.llm.source_mix import mix_sources
from tickframe.llm.tables import read_table
from tickframe.llm.token_counts import count_tokens
from tickframe.llm.vector_search import nearest_vectors


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, and which document of each stays."""
    return near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count of every document, with digests of its ids and of the text they decode to."""
    coded = encode_documents(read_table(spark, data_dir, "documents"), decoded=True)
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    held = held_out(F.col("doc_id"), 4)
    found = predict_languages(docs, fit_languages(docs.where(~held)))
    return found.select("doc_id", held.alias("held_out"), "lang_pred", "score", "rejected")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets of every document: counts, and where each one lies."""
    found = find_secrets(read_table(spark, data_dir, "documents"))
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
        F.sha2(joined_spans(of("assign", "access", "hex")).cast("binary"), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"))


def joined_spans(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every document in a training order that balances the sources."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most similar vectors of every fiftieth one."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format all conversations for training and tell what the result holds."""
    return read_back(turns)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, and where each piece lies."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = ("email", "ip", "card", "phone")
    of = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    return found.select(
        "doc_id",
        *(F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(joined_spans(of(*kinds)).cast("binary"), 256).alias("base_sha256"),
        joined_spans(F.col("spans")).alias("spans"))


def document_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, to a model that never saw a seventh of them."""
    held = held_out(F.col("doc_id"), 7)
    scores = score_texts(read_table(spark, data_dir, "documents"), ~held)
    return scores.select("doc_id", held.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 512) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it is over the limit of tokens."""
    counts = count_tokens(read_table(spark, data_dir, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def document_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language that keep together most."""
    return find_phrases(read_table(spark, data_dir, "documents"))
