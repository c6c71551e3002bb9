"""File manifests: a folder tree as a table of files, listed by Spark without reading file contents."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def scan_file_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Every file below ``root``: path, directory, folder (first segment below ``root``), name, size,
    modification time and ``is_file``.

    The ``binaryFile`` source lists files in parallel on the executors and, because ``content`` is
    never selected, reads no file bytes. It skips empty files and names starting with ``_`` or ``.``
    and returns no folder entries; callers needing those pass their own inventory DataFrame, which all
    manifest operators accept.
    """
    base = root.rstrip("/")
    listed = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load(base)
        .select(F.col("path"), F.col("length").alias("size"), F.col("modificationTime").alias("modified_at"))
    )
    path = F.regexp_replace(F.col("path"), r"^file:/+", "/")
    prefix_len = len(re.sub(r"^file:/+", "/", base)) + 2
    relative = F.substring(path, prefix_len, 1 << 30)
    return listed.select(
        path.alias("path"),
        F.regexp_extract(path, r"^(.*)/[^/]*$", 1).alias("directory"),
        F.regexp_extract(relative, r"^([^/]*)/", 1).alias("folder"),
        F.regexp_extract(path, r"([^/]*)$", 1).alias("name"),
        "size",
        "modified_at",
        F.lit(True).alias("is_file"),
    )


def filter_manifest(
    manifest: DataFrame,
    contains: str | None = None,
    equals: str | None = None,
    suffix: str | None = None,
) -> DataFrame:
    """Files whose name contains ``contains``, equals ``equals`` and ends with ``suffix`` (case-sensitive)."""
    out = manifest.where(F.col("is_file"))
    if contains is not None:
        out = out.where(F.col("name").contains(contains))
    if equals is not None:
        out = out.where(F.col("name") == equals)
    if suffix is not None:
        out = out.where(F.col("name").endswith(suffix))
    return out
