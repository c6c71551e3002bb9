"""Prepares a corpus for training: quality, near-copies, personal data, source weights, token ids.

``STAGES`` run in order. Each stage gets what the one before it kept, read back from Parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.llm import byte_bpe, importance, mixing, pseudonyms, simhash
from lakeintake.llm.queries import RANK_FILE, pseudonym_key, tokenizer_file
from lakeintake.session import read_table, run_folder


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drops documents that the model of good text rejects."""
    return importance.resample(docs, read_table(spark, tables_dir, "labels"), "doc_id", "text")[0]


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keeps one document of each group of near-copies."""
    return simhash.drop_near_copies(docs, "doc_id", "text", shingle_words=3, max_bits=3).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replaces personal data by pseudonyms and brings the character counts up to date."""
    return pseudonyms.pseudonymized(docs, "text", pseudonym_key()).withColumn("n_chars", F.length("text").cast("bigint"))


def weigh_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeats or samples documents until each source has its share of the words."""
    return mixing.mixed_documents(docs, "doc_id", "source", "text")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Adds the token ids that training reads."""
    return byte_bpe.with_token_ids(docs, byte_bpe.read_file(spark, tokenizer_file(RANK_FILE)))


STAGES = [
    ("quality", keep_good_text),
    ("near_copies", drop_near_copies),
    ("personal_data", hide_personal_data),
    ("source_weights", weigh_sources),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Applies all stages to the table ``documents``, each written to the shared run folder."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
