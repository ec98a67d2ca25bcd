"""From a table of documents to token ids ready for training.

Every stage takes (spark, docs, data_dir) and returns a DataFrame, which is
written as Parquet and read again as the next stage's ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickframe.llm.byte_pair import encode_documents
from tickframe.llm.language import fit_languages, keep_recognised
from tickframe.llm.near_duplicates import drop_near_duplicates
from tickframe.llm.secrets import mask_secrets
from tickframe.llm.source_mix import in_mixed_order, with_mix_places
from tickframe.session import new_work_path


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents in no language that the labelled ones cover."""
    return keep_recognised(docs, fit_languages(docs))


def first_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs, percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mask passwords, keys and other credentials in the texts."""
    return mask_secrets(docs)


def balanced_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put the documents in an order that holds every source at its share."""
    return in_mixed_order(docs, int(spark.conf.get("spark.sql.shuffle.partitions")))


def token_ids(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode the texts; sorting by slot, place and doc_id gives the order of the mix."""
    coded = encode_documents(docs).withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
    return with_mix_places(coded, docs)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", first_of_each_group),
    ("secrets", without_secrets),
    ("source_mix", balanced_sources),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_path(spark, name)
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
