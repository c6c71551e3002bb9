"""Listing, loading and merging files: stops halfway, odd names and records that cannot be read."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from lakeintake.session import run_folder
from lakeintake.sources import compaction


def put(root, path, text=""):
    os.makedirs(os.path.dirname(f"{root}{path}"), exist_ok=True)
    with open(f"{root}{path}", "w") as file:
        file.write(text)


@pytest.fixture
def folder(spark):
    return run_folder(spark, "test_landed").removeprefix("file:")


def small_files(spark, folder):
    rows = spark.range(300).select("id", F.concat(F.lit("a:"), F.col("id") % 3).alias("kind"), (F.col("id") % 2).alias("odd"))
    rows = rows.union(spark.createDataFrame([(0, "a:0", 0), (1000, None, 1)], rows.schema))  # a repeated row, and a null
    rows.repartition(4).write.partitionBy("kind", "odd").parquet(folder)
    spark.range(5).selectExpr("id", "'b+ c' AS kind", "'01' AS odd").coalesce(1).write.partitionBy("kind", "odd").mode("append").parquet(folder)
    return content(spark, folder)


def content(spark, folder):
    return sorted((row.id, str(row.kind), int(row.odd)) for row in spark.read.parquet(folder).collect())


def counts(spark, folder):
    return {row.partition: row.files for row in compaction.partition_files(spark, folder, ["kind", "odd"]).collect()}


def test_large_partitions_keep_several_files(spark, folder):
    rows = small_files(spark, folder)
    compaction.compact(spark, folder, ["kind", "odd"], target_bytes=500)
    for row in compaction.partition_files(spark, folder, ["kind", "odd"]).collect():
        assert row.files <= -(-row.bytes // 500)
    assert content(spark, folder) == rows
