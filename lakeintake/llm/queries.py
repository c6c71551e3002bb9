"""Jobs of this subpackage over the tables ``documents``, ``embeddings`` and ``labels``."""

from __future__ import annotations

import os
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.llm import (
    byte_bpe,
    chat_tree,
    importance,
    licenses,
    mixing,
    near_vectors,
    nearest,
    pseudonyms,
    repeated_text,
    simhash,
    token_links,
    unigram_counts,
    whitening,
)
from lakeintake.session import read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_BPE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
PUBLIC_KEY = "change this key"


def tokenizer_file(name: str) -> str:
    """Path of a public vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def pseudonym_key() -> str:
    """The secret key that PSEUDONYM_KEY holds."""
    key = os.environ.get("PSEUDONYM_KEY")
    if not key:
        warnings.warn("PSEUDONYM_KEY is not set: anyone can undo pseudonyms made with the public key", stacklevel=2)
    return key or PUBLIC_KEY


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of every document, with digests of its token ids and of the bytes they decode to."""
    ranks = byte_bpe.read_file(spark, tokenizer_file(RANK_FILE))
    docs = byte_bpe.with_token_ids(read_table(spark, tables_dir, "documents").select("doc_id", "text"), ranks)
    return docs.select(
        "doc_id",
        (F.length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decoded(F.col("token_ids"), ranks), 256).alias("decoded_sha256"),
    )


def near_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-copies it belongs to."""
    docs = read_table(spark, tables_dir, "documents")
    groups = simhash.near_copies(docs, "doc_id", "text", shingle_words=3, max_bits=3)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words a mix by source weights takes from every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    mixed = mixing.mix(docs, "doc_id", "source", "text")
    return mixed.select("doc_id", "mix.size", "mix.source_size", "mix.target", "mix.taken")


def pseudonymized_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its personal data replaced, and how many values that were."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonyms.pseudonymized(docs, "text", pseudonym_key(), count="n_replaced")


def document_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log importance weight of every document as good text, and whether the resampling keeps it."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return importance.resample(docs, read_table(spark, tables_dir, "labels"), "doc_id", "text")[1]


def document_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of tokens of every document under a unigram vocabulary."""
    model = byte_bpe.read_file(spark, tokenizer_file(PIECE_FILE))
    docs = read_table(spark, tables_dir, "documents")
    return docs.select("doc_id", unigram_counts.piece_count(F.col("text"), model).alias("n_tokens"))


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical digest of every document, and the licence that the whole document is, if any."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return licenses.with_license(docs, "text").select("doc_id", "digest", "license")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings by inner product of every twentieth vector."""
    return nearest.nearest(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", "{id} % 20 = 0", k=20)


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and groups of embeddings with a cosine of at least 0.95."""
    return near_vectors.near_duplicates(read_table(spark, tables_dir, "embeddings"), "vec_id", "embedding", 0.95)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats earlier text of 100 bytes or more, and a digest of the rest."""
    docs = repeated_text.without_repeats(read_table(spark, tables_dir, "documents"), "doc_id", "text")
    return docs.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first 32 whitened components of every embedding, in steps of 1/64, with the quality of the whitening.

    ``deviation`` is null where a bigint can't hold it.
    """
    rows = whitening.fixed_point(read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"), "embedding", 64)
    rows, model = whitening.fit(rows.select("vec_id", "entries"), "entries", components=32)
    rows = rows.withColumn("whitened", whitening.whitened(F.col("entries"), model))
    error = whitening.identity_error(rows, "whitened", len(model.variances))
    shares = F.lit([float(x / model.total_variance) for x in model.variances]).cast("array<double>")
    deviation = whitening.squared_distance(F.col("entries"), model).try_cast("bigint")
    parts = rows.select("vec_id", deviation.alias("deviation"), F.posexplode("whitened").alias("place", "whitened"))
    return parts.select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(model.count).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        F.get(shares, F.col("place")).alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def token_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in every document, and how usual their links are in all documents."""
    models = (byte_bpe.read_file(spark, tokenizer_file(name)) for name in (BYTE_BPE_FILE, PIECE_FILE))
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    coded = token_links.with_token_groups(docs, "text", *models)
    groups = F.when(F.col("tokens.group_count") > 0, F.sha2("tokens.groups", 256)).otherwise("")
    coded = coded.select(
        "doc_id",
        (F.length("tokens.first") / 4).cast("bigint").alias("n_a"),
        (F.length("tokens.second") / 4).cast("bigint").alias("n_b"),
        F.col("tokens.group_count").cast("bigint").alias("n_groups"),
        groups.alias("groups_sha256"),
        "tokens",
    )
    linked = token_links.with_link_counts(coded, "tokens")
    return linked.select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        F.col("links.count").alias("n_links"),
        F.col("links.best").alias("n_best"),
        F.col("links.docs").alias("count_sum"),
        "groups_sha256",
    )


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """What every conversation says when it is read back from the stream of shared tokens."""
    ranks = byte_bpe.read_file(conversations.sparkSession, tokenizer_file(RANK_FILE))
    return chat_tree.read_back(chat_tree.chat_stream(conversations, ranks), ranks).withColumnRenamed("conversation", "conv_id")
