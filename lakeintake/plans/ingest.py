"""Telemetry ingestion: listed devices' snapshots to a date-partitioned room-readings table plus a run log.

``ingest_telemetry`` loads a whole batch with one scan and one append (never one job per device).
``resume_ingest`` does the same work in restartable steps: it stages the batch once, then publishes it
slice by slice (a slice is a hash bucket of devices) by renaming the slice's staged folder into the
table, so a stopped run can be started again any number of times and the table ends exactly as after
one uninterrupted run.
"""

from __future__ import annotations

import datetime as dt
import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeintake.operators import telemetry as TM
from lakeintake.plans.sql_fragments import duck_device
from lakeintake.plans.telemetry import ROOM_READINGS_CTE_SQL, device_reading_counts, snapshots
from lakeintake.session import read_table, run_folder
from lakeintake.sources import compaction, files
from lakeintake.sources.sinks import append_partitioned, append_run_log

PARTITIONS = ("Year", "Month", "Day")

READING_SCHEMA = T.StructType(
    [
        T.StructField("HomeID", T.StringType()),
        T.StructField("TimeStamp", T.LongType()),
        T.StructField("TimeZone", T.StringType()),
        T.StructField("RoomName", T.StringType()),
        T.StructField("RoomID", T.StringType()),
        T.StructField("Mode", T.StringType()),
        T.StructField("SetPointOrigin", T.StringType()),
        T.StructField("BoilerOutput", T.DoubleType()),
        T.StructField("MeasuredTemperature", T.DoubleType()),
        T.StructField("SetPoint", T.DoubleType()),
        T.StructField("DateTime", T.StringType()),
        T.StructField("Year", T.IntegerType()),
        T.StructField("Month", T.IntegerType()),
        T.StructField("Day", T.IntegerType()),
    ]
)

LOG_SCHEMA = T.StructType(
    [
        T.StructField("device", T.StringType()),
        T.StructField("batch", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("readings", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("seconds", T.DoubleType()),
    ]
)

LOG = logging.getLogger(__name__)


def read_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """Reads the partitioned room-readings table under its fixed schema."""
    return spark.read.schema(READING_SCHEMA).parquet(table_path).select(*READING_SCHEMA.fieldNames())


def append_readings(readings: DataFrame, table_path: str) -> None:
    """Appends readings partitioned by Year, Month, Day; other partitions are untouched."""
    append_partitioned(readings.select(*READING_SCHEMA.fieldNames()), table_path, PARTITIONS)


def _log_rows(
    pairs: DataFrame, counts: DataFrame, started: dt.datetime, ended: dt.datetime, write_failed: bool
) -> DataFrame:
    readings = F.coalesce(F.col("readings"), F.lit(0)).cast("long")
    status = (
        F.when(readings == 0, F.lit("read_failed"))
        .when(F.lit(write_failed), F.lit("write_failed"))
        .otherwise(F.lit("success"))
    )
    return pairs.join(counts, "device", "left").select(
        "device",
        "batch",
        status.alias("status"),
        readings.alias("readings"),
        F.lit(started).cast("timestamp").alias("started_at"),
        F.lit(ended).cast("timestamp").alias("ended_at"),
        F.lit((ended - started).total_seconds()).alias("seconds"),
    )


def listed_pairs(devices: DataFrame) -> DataFrame:
    return devices.select(F.col("MacAddress").alias("device"), "batch").where(F.col("device").isNotNull()).distinct()


def ingest_telemetry(
    snaps: DataFrame, devices: DataFrame, table_path: str, log_path: str
) -> DataFrame:
    """Loads listed devices' snapshots into the readings table and appends one log row per device.

    A device without readings is logged ``read_failed`` and does not stop the others. The whole batch
    is one append; if it fails, every device that had readings is logged ``write_failed``. Returns the
    run-log rows written.
    """
    spark = snaps.sparkSession
    started = dt.datetime.now(dt.timezone.utc)
    selected = TM.select_device_batch(snaps, devices)
    failed = False
    try:
        append_readings(TM.room_readings(selected), table_path)
    except Exception:
        LOG.exception("Readings could not be appended to %s", table_path)
        failed = True
    ended = dt.datetime.now(dt.timezone.utc)
    log = _log_rows(listed_pairs(devices), device_reading_counts(selected), started, ended, failed)
    append_run_log(log, log_path)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


def ingest_telemetry_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs a batch ingestion into a fresh table and returns the table's readings."""
    out = run_folder(spark, "ingest_telemetry")
    ingest_telemetry(
        snapshots(spark, tables_dir),
        read_table(spark, tables_dir, "device_batches"),
        f"{out}/readings",
        f"{out}/run_log",
    )
    return read_readings(spark, f"{out}/readings")


def compact_readings(spark: SparkSession, table_path: str) -> DataFrame:
    """Merges the small files that repeated appends leave in a readings table.

    Returns the rows of every date partition, and its number of data files before and after.
    """
    before = compaction.partition_files(spark, table_path, PARTITIONS)
    compaction.compact(spark, table_path, PARTITIONS)
    after = compaction.partition_files(spark, table_path, PARTITIONS)
    folder = F.concat(*(part for name in PARTITIONS for part in (F.lit(f"/{name}="), F.col(name).cast("string"))))
    rows = read_readings(spark, table_path).groupBy(*PARTITIONS).agg(F.count("*").alias("readings"))
    return (
        rows.withColumn("partition", folder)
        .join(before.select("partition", F.col("files").alias("files_before")), "partition")
        .join(after.select("partition", F.col("files").alias("files_after")), "partition")
        .drop("partition")
    )


def room_readings_partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Appends all room readings to a fresh partitioned table and reports rows per date partition."""
    out = run_folder(spark, "room_readings_table")
    append_readings(TM.room_readings(snapshots(spark, tables_dir)), f"{out}/readings")
    table = read_readings(spark, f"{out}/readings")
    return table.groupBy(*PARTITIONS).agg(F.count(F.lit(1)).alias("readings"))


# Restartable ingestion ------------------------------------------------------------------------------------


class IngestStopped(RuntimeError):
    """Raised when a run is told to stop early (used to exercise restarts)."""


def resume_ingest(
    snaps: DataFrame,
    devices: DataFrame,
    table_path: str,
    state_path: str,
    slices: int,
    stop_after: int | None = None,
) -> DataFrame:
    """Ingests a batch in restartable steps; returns the final run log.

    1. Stage: all listed devices' readings, with their device's slice, are written once to a staging
       folder of a fresh attempt; a marker names the completed attempt, so later runs reuse it and its
       number of slices.
    2. Publish: each slice's staged folder is renamed into the table. This one step both shows all rows
       of the slice's devices and commits them, so a stop never leaves a device partly visible.
    3. Log: once every slice is in the table, the run log (one final status per listed device) is written.

    The table is kept apart from those that ``append_readings`` writes, as its folders start with the
    slice. ``stop_after`` stops the run after that many slices were published in this call.
    """
    spark = snaps.sparkSession
    staged_marker = f"{state_path}/_STAGED"
    attempt = files.read_marker(spark, staged_marker)
    if not attempt:
        attempt = f"{int(time.time() * 1000)}-{slices}"
        staged = f"{state_path}/{attempt}"
        slice_of = F.pmod(F.xxhash64("device"), F.lit(slices)).cast("int")
        selected = TM.with_device(TM.select_device_batch(snaps, devices))
        readings = TM.room_readings(selected, carry=("device",)).withColumn("slice", slice_of)
        (
            readings.select(*READING_SCHEMA.fieldNames(), "slice")
            .hint("rebalance", "slice", *PARTITIONS)
            .write.mode("errorifexists")
            .partitionBy("slice", *PARTITIONS)
            .parquet(f"{staged}/readings")
        )
        counts = device_reading_counts(selected).withColumn("slice", slice_of)
        counts.write.mode("errorifexists").parquet(f"{staged}/devices")
        files.write_marker(spark, staged_marker, attempt)
    started, slices = map(int, attempt.split("-"))
    published = 0
    for k in range(slices):
        target = _slice_folder(table_path, attempt, k)
        if files.exists(spark, target):
            continue
        if stop_after is not None and published >= stop_after:
            raise IngestStopped(f"stopped before slice {k}")
        files.publish_folder(spark, f"{state_path}/{attempt}/readings/slice={k}", target)
        published += 1
    log_path = f"{state_path}/run_log"
    if not files.exists(spark, f"{log_path}/_SUCCESS"):
        began = dt.datetime.fromtimestamp(started / 1000, dt.timezone.utc)
        counts = spark.read.parquet(f"{state_path}/{attempt}/devices").drop("slice")
        log = _log_rows(listed_pairs(devices), counts, began, dt.datetime.now(dt.timezone.utc), False)
        log.write.mode("overwrite").parquet(log_path)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


def _slice_folder(table_path: str, attempt: str, k: int) -> str:
    return f"{table_path.rstrip('/')}/slice={attempt}-{k}"


def committed_devices(spark: SparkSession, table_path: str, state_path: str) -> DataFrame:
    """``device`` and ``readings`` of the devices whose rows a restartable run has put in the table so far."""
    attempt = files.read_marker(spark, f"{state_path}/_STAGED")
    if not attempt:
        return spark.createDataFrame([], "device string, readings long")
    slices = range(int(attempt.split("-")[1]))
    done = [k for k in slices if files.exists(spark, _slice_folder(table_path, attempt, k))]
    return spark.read.parquet(f"{state_path}/{attempt}/devices").where(F.col("slice").isin(done)).drop("slice")


def resume_telemetry_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs a batch that is stopped part-way, restarts it to completion, and returns the table content."""
    out = run_folder(spark, "resume_telemetry_ingest")
    snaps = snapshots(spark, tables_dir)
    devices = read_table(spark, tables_dir, "device_batches")
    table, state = f"{out}/readings", f"{out}/state"
    try:
        resume_ingest(snaps, devices, table, state, slices=8, stop_after=3)
    except IngestStopped:
        pass
    resume_ingest(snaps, devices, table, state, slices=8)
    return read_readings(spark, table)


# Reference SQL --------------------------------------------------------------------------------------------

_LISTED_READINGS = (
    "WITH listed_snaps AS (SELECT * FROM home_snapshots WHERE "
    + duck_device()
    + " IN (SELECT MacAddress FROM device_batches)), "
    + ROOM_READINGS_CTE_SQL.replace("FROM home_snapshots", "FROM listed_snaps")
    + "SELECT * FROM readings"
)

INGEST_TELEMETRY_SQL = _LISTED_READINGS
RESUME_TELEMETRY_INGEST_SQL = _LISTED_READINGS

ROOM_READINGS_PARTITION_COUNTS_SQL = (
    "WITH " + ROOM_READINGS_CTE_SQL + "SELECT Year, Month, Day, count(*) AS readings FROM readings GROUP BY ALL"
)


def telemetry_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs a batch ingestion into a fresh table and returns the run-log rows it appended
    (device, batch, status, readings; start, end and seconds stay in the log table)."""
    out = run_folder(spark, "telemetry_run_log")
    log = ingest_telemetry(
        snapshots(spark, tables_dir),
        read_table(spark, tables_dir, "device_batches"),
        f"{out}/readings",
        f"{out}/run_log",
    )
    return log.select("device", "batch", "status", "readings")
