"""Delimited text: declared-schema readers, raw line audits and the export and quarantine sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Outer spaces are part of a value, and a quote inside quoted text is doubled.
AS_IS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"'}

# What the reader takes an absent field for; with its default, quoted empty text would become null too.
ABSENT = "\0"


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    sep: str = "\t",
    header: bool = True,
    line_breaks: bool = False,
) -> DataFrame:
    """Reads delimited text under a declared schema (no inference pass), with each row's source file.

    Fields are positional: a header with other names is not checked here (see ``read_raw_lines`` and
    the header audits), and text that does not parse as the declared type becomes null. With ``line_breaks``
    quoted text may span lines; each file is then read by one task, so large files should be split up.
    """
    return (
        spark.read.schema(schema)
        .options(sep=sep, header=header, multiLine=line_breaks, mode="PERMISSIVE", nullValue=ABSENT, **AS_IS)
        .csv(path)
        .withColumn("source_file", F.col("_metadata.file_path"))
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Reads comma-separated text with a header, inferring column types (for small lists only)."""
    return spark.read.option("header", True).option("inferSchema", True).csv(path)


def file_header_lines(spark: SparkSession, path: str) -> DataFrame:
    """The first line of every file, as (source_file, header)."""
    text = spark.read.option("wholetext", False).text(path)
    first = text.select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("header"),
    ).where(F.col("_start") == 0)
    return first.groupBy("source_file").agg(F.min_by("header", "_pos").alias("header"))


def row_width_audit(spark: SparkSession, path: str, sep: str = "\t", expected: int = 10) -> DataFrame:
    """Per file: data lines and how many do not split into ``expected`` fields (empty fields count).

    The header (the line at byte offset 0) is left out. Lines are split on the plain separator;
    quoted separators and records spanning lines are not supported.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_pos"),
        "value",
    )
    first = lines.where(F.col("_start") == 0).groupBy("source_file").agg(F.min("_pos").alias("_first"))
    data = lines.join(first, "source_file").where(F.col("_pos") != F.col("_first"))
    width = F.size(F.split(F.col("value"), "\\" + sep if sep in ".|\\^$*+?()[]{}" else sep, -1))
    return data.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(width != expected).alias("wrong_width")
    )


def write_delimited(df: DataFrame, path: str, sep: str = "\t", num_files: int | None = None) -> None:
    """Overwrites a delimited export with a header; ``num_files`` optionally fixes the file count."""
    out = df.coalesce(num_files) if num_files else df
    out.write.mode("overwrite").options(sep=sep, header=True, **AS_IS).csv(path)


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Appends rejected rows as headerless comma-separated text."""
    rejected.write.mode("append").options(header=False, **AS_IS).csv(path)
