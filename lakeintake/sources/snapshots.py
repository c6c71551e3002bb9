"""Thermostat telemetry snapshots: declared nested schema, JSON landing reader and device ids."""

from __future__ import annotations

import re
from codecs import BOM_UTF8
from collections.abc import Callable, Iterator
from io import BufferedReader
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeintake.sources.files import qualified, resolved
from lakeintake.sources.listing import list_files

MEASUREMENT = T.StructType(
    [
        T.StructField("Name", T.StringType()),
        T.StructField("Value", T.StringType()),
        T.StructField("Unit", T.StringType()),
    ]
)

ROOM = T.StructType(
    [
        T.StructField("Name", T.StringType()),
        T.StructField("RoomID", T.StringType()),
        T.StructField("Measurements", T.ArrayType(MEASUREMENT)),
        T.StructField("mode", T.StringType()),
        T.StructField("setpointOrigin", T.StringType()),
    ]
)

# The declared schema of one JSON telemetry record; every field is nullable.
SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("HomeID", T.StringType()),
        T.StructField("TimeStamp", T.LongType()),
        T.StructField("TimeZone", T.StringType()),
        T.StructField("Rooms", T.ArrayType(ROOM)),
    ]
)

LANDING_MARKER = "/landing/rts/"
PART_BYTES = 32_000_000  # larger files are shared out among tasks
BATCH_BYTES = 4_000_000  # text that a task hands on at a time
UNSAFE_IN_URI = re.compile(r"""[\x00-\x20"#%<>?\[\\\]^`{|}\x7f-\xa0]""")


def device_of(source_file: Column, marker: str = LANDING_MARKER) -> Column:
    """Device id: the path segment right after ``marker`` in a snapshot's file path."""
    pattern = f"{marker}([^/]*)"
    return F.when(source_file.contains(marker), F.regexp_extract(source_file, pattern, 1))


def encoded_device_of(source_file: Column, marker: str = LANDING_MARKER) -> Column:
    """Device id of a file whose device folder is percent-encoded, as ids with ``:`` must be on Hadoop paths.

    File metadata encodes the folder name once more, hence two decodings. A plus sign stands for itself.
    """
    decoded = device_of(source_file, marker)
    for _ in range(2):
        decoded = F.url_decode(F.replace(decoded, F.lit("+"), F.lit("%2B")))
    return decoded


def _snapshot_lines(root: str, shown: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Reads the lines that begin in each given part of a file below ``root``, whose URI is written as ``shown``."""

    def lines_of(file: BinaryIO, start: int) -> Iterator[bytes]:
        file.seek(max(start - 1, 0))
        if start:
            file.readline()  # belongs to the part before
        elif file.read(len(BOM_UTF8)) != BOM_UTF8:
            file.seek(0)
        while file.tell() < start + PART_BYTES and (line := file.readline()):
            yield from (part for part in line.splitlines() if part.strip())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, top = fs.FileSystem.from_uri(root)
        rows, size = [], 0
        for path, start in (row.values() for batch in batches for row in batch.to_pylist()):
            arrived = system.get_file_info(f"{top}{path}").mtime_ns // 1_000_000
            name = shown + UNSAFE_IN_URI.sub(lambda c: quote(c[0]), path)
            with system.open_input_file(f"{top}{path}") as opened, BufferedReader(opened) as file:
                for line in lines_of(file, start):
                    rows.append((name, arrived, line))
                    size += len(line)
                    if size > BATCH_BYTES:
                        yield _batch(rows)
                        rows, size = [], 0
        yield _batch(rows)

    return read


def _batch(rows: list[tuple[str, int, bytes]]) -> pa.RecordBatch:
    names, arrived, lines = zip(*rows) if rows else ((), (), ())
    columns = [pa.array(names, pa.string()), pa.array(arrived, pa.int64()), pa.array(lines, pa.binary())]
    return pa.RecordBatch.from_arrays(columns, ["source_file", "arrived", "line"])


def read_snapshot_json(spark: SparkSession, root: str) -> DataFrame:
    """Reads every snapshot four path levels below each device folder of ``root``.

    The layout is ``{root}/{device}/{yyyy}/{MM}/{dd}/{file}.json``, with a record on each line. Spark's tasks find the
    files and open them: its own file source takes several milliseconds for each of the many small files. The declared
    schema avoids an inference pass; what does not fit it becomes null. ``source_file`` and ``arrived_at`` come from
    the file's path and time of change.
    """
    shown = UNSAFE_IN_URI.sub(lambda c: quote(c[0]), qualified(spark, root).rstrip("/"))
    found = list_files(spark, root).where(F.col("path").rlike(r"^/[^/]+(/[^/._][^/]*){3}/[^/._][^/]*\.json$"))
    parts = found.select("path", F.explode(F.sequence(F.lit(0), "size", F.lit(PART_BYTES))).alias("start"))
    parts = parts.repartition(4 * spark.sparkContext.defaultParallelism)
    read = _snapshot_lines(resolved(spark, root).rstrip("/"), shown)
    lines = parts.mapInArrow(read, "source_file string, arrived long, line binary")
    lines = lines.withColumn("line", F.try_validate_utf8(F.col("line").cast("string")))
    several = F.coalesce(F.from_json("line", T.ArrayType(SNAPSHOT_SCHEMA)), F.array(F.lit(None).cast(SNAPSHOT_SCHEMA)))
    records = F.when(F.ltrim("line").startswith("["), several).otherwise(F.array(F.from_json("line", SNAPSHOT_SCHEMA)))
    return lines.select("source_file", F.timestamp_millis("arrived").alias("arrived_at"), F.inline(records))


def conform_snapshots(df: DataFrame) -> DataFrame:
    """Brings an already loaded snapshot table to the declared schema, keeping its landing columns.

    Columns already of the declared type pass through untouched: a cast of the nested ``Rooms`` column
    would make the scan read every nested field, whereas a plain reference lets the reader prune the
    nested fields a query does not use.
    """
    keep = [c for c in ("source_file", "arrived_at") if c in df.columns]
    cols = []
    for f in SNAPSHOT_SCHEMA.fields:
        same = f.name in df.columns and df.schema[f.name].dataType == f.dataType
        cols.append(F.col(f.name) if same else F.col(f.name).cast(f.dataType).alias(f.name))
    return df.select(*keep, *cols)
