"""The corpus pipeline from end to end."""

from __future__ import annotations

from array import array

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeintake.llm import byte_bpe
from lakeintake.llm.queries import RANK_FILE, tokenizer_file

CLASHING = ["good", "found", "replaced", "plan", "mix", "fingerprint", "component_id"]
MAIL = "ann@example.com"  # made up for this test


@pytest.fixture
def tables(spark, tmp_path):
    """Documents of distinct words, one of them with 20 copies, and columns named like the stages' own."""
    texts = [" ".join(f"word{i * 31 + j * j}" for j in range(40)) + f" {MAIL}" for i in range(60)]
    rows = [(i, ["a", "b", None][i % 3], text, len(text)) for i, text in enumerate(texts + texts[:1] * 20)]
    rows += [(900, "a", None, None), (901, "b", "", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, n_chars long")
    docs.select("*", *(F.lit("kept").alias(name) for name in CLASHING)).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_all_stages_take_effect(spark, tables):
    out = corpus_pipeline.run(spark, tables)
    assert set(CLASHING) < set(out.columns) and out.where(" OR ".join(f"{name} != 'kept'" for name in CLASHING)).isEmpty()
    rows = out.collect()
    assert rows and not {row.doc_id for row in rows} & set(range(60, 80))
    codec = byte_bpe.Codec(byte_bpe.read_file(spark, tokenizer_file(RANK_FILE)))
    for row in rows:
        assert MAIL not in (row.text or "") and row.n_chars == (None if row.text is None else len(row.text))
        assert list(array("I", bytes(row.token_ids))) == list(array("I", codec.encode(row.text or "")))


def test_empty_table(spark, tables, tmp_path):
    empty = f"{tmp_path}/empty"
    for name in ("documents", "labels"):
        spark.read.parquet(f"{tables}/{name}.parquet").where("false").write.parquet(f"{empty}/{name}.parquet")
    assert corpus_pipeline.run(spark, empty).count() == 0
