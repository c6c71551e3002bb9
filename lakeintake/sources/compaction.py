"""Merges the small files of a partitioned Parquet table, without a moment in which rows are lost or doubled for good.

Merged partitions are first written to a hidden folder of the table. Creating one marker there decides that they
replace the old ones; from then on every run, and ``finish``, carries the replacement through, however often it was
stopped. Each partition takes two folder renames. Replaced files stay in the hidden folder until someone clears it.
One job at a time may write to the table.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeintake.sources import files
from lakeintake.sources.listing import list_files

TARGET_BYTES = 128 << 20
HIDDEN = "_merged"
DECIDED, FINISHED = "decided", "finished"
DATA_FILE = r"/[^/_.][^/]*$"


def partition_files(spark: SparkSession, table: str, by: Sequence[str]) -> DataFrame:
    """``partition`` (its folder below the table), ``files`` and ``bytes`` of data files, from a listing alone."""
    folder = "".join(rf"/{name}=[^/]*" for name in by)
    found = list_files(spark, table).where(F.col("path").rlike(f"^{folder}{DATA_FILE}"))
    partition = F.regexp_extract("path", f"^{folder}", 0)
    return found.groupBy(partition.alias("partition")).agg(F.count("*").alias("files"), F.sum("size").alias("bytes"))


def finish(spark: SparkSession, table: str) -> None:
    """Carries through the replacements that were decided but not finished."""
    hidden = f"{table.rstrip('/')}/{HIDDEN}"
    if not files.exists(spark, hidden):
        return
    for run in files.names(spark, hidden):
        decided = files.read_marker(spark, f"{hidden}/{run}/{DECIDED}")
        if not decided or files.exists(spark, f"{hidden}/{run}/{FINISHED}"):
            continue
        for partition in decided.splitlines():
            new, old = f"{hidden}/{run}/new{partition}", f"{hidden}/{run}/old{partition}"
            if files.exists(spark, new):  # it goes last, so the partition is not finished
                if not files.exists(spark, old):
                    files.publish_folder(spark, f"{table}{partition}", old)
                files.publish_folder(spark, new, f"{table}{partition}")
        files.write_marker(spark, f"{hidden}/{run}/{FINISHED}")


def compact(spark: SparkSession, table: str, by: Sequence[str], target_bytes: int = TARGET_BYTES) -> None:
    """Merges files until no partition has more than one for each started ``target_bytes`` of data.

    Partitions within that limit are left alone. A partition with much data is merged by several tasks.
    """
    table = table.rstrip("/")
    finish(spark, table)
    while True:
        allowed = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes))
        wanted = F.greatest(F.lit(1), F.least(F.floor(F.col("bytes") / target_bytes), F.col("files") - 1))
        crowded = partition_files(spark, table, by).where(F.col("files") > allowed).select("partition", wanted.alias("wanted"))
        partitions = [row.partition for row in crowded.select("partition").collect()]  # one for each folder to rename
        if not partitions:
            return
        run = f"{table}/{HIDDEN}/{uuid.uuid4().hex}"
        _write_merged(spark, table, by, crowded, partitions, f"{run}/new")
        files.write_marker(spark, f"{run}/{DECIDED}", "\n".join(sorted(partitions)))
        finish(spark, table)


def _write_merged(
    spark: SparkSession, table: str, by: Sequence[str], crowded: DataFrame, partitions: list[str], target: str
) -> None:
    folders = [f"{table}{partition}" for partition in partitions]
    reader = spark.read.option("basePath", table)
    # As text, the partition values lead back to folders of the same names.
    fields = [T.StructField(f.name, T.StringType() if f.name in by else f.dataType) for f in reader.parquet(*folders).schema]
    rows = reader.schema(T.StructType(fields)).parquet(*folders)
    place = "(" + "".join(rf"/{name}=[^/]*" for name in by) + ")/[^/]*$"
    encoded = F.regexp_extract(F.col("_metadata.file_path"), place, 1)
    partition = F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))
    content = F.xxhash64(*(F.col(f"`{name}`") for name in rows.columns if name not in by))
    rows = rows.withColumn("partition", partition).join(crowded, "partition", "left")
    rows = rows.withColumn("part", F.pmod(content, F.coalesce("wanted", F.lit(1)))).drop("partition", "wanted")
    rows.repartition(*by, "part").drop("part").write.partitionBy(*by).parquet(target)
