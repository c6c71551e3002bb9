"""Climate jobs that follow rooms and regions over time: heating modes, regional days and late revisions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeintake.functions.dates import SECONDS_PER_DAY, day_of_epoch
from lakeintake.functions.numbers import truncated_int
from lakeintake.operators import regions as G
from lakeintake.operators import telemetry as T
from lakeintake.plans.regions import ASSIGN_DEVICE_REGIONS_SQL, RADIUS_M
from lakeintake.plans.sql_fragments import duck_device, duck_epoch_ts, duck_truncated_int
from lakeintake.plans.telemetry import DAILY_ROOM_CLIMATE_SQL, daily_climate, snapshots
from lakeintake.session import partitions_for, read_table, run_folder

# Daily figures are published at 08:00 UTC on the following day.
PUBLISHED_AFTER_SECONDS = SECONDS_PER_DAY + 8 * 3600

ROOM_DAYS_IN_TASK = 200_000  # room days that one task compares with the published ones, on average

ROOM = ("HomeID", "RoomID")
ROOM_DAY = ("HomeID", "RoomName", "day")


def _merge_runs(periods: DataFrame, *keys: str) -> DataFrame:
    """Joins neighbouring periods of the same mode within each ``keys`` group."""
    in_order = Window.partitionBy(*keys).orderBy("first_ts")
    changed = (~F.lag("mode").over(in_order).eqNullSafe(F.col("mode"))).cast("int")
    numbered = periods.withColumn("_changed", changed).withColumn("_run", F.sum("_changed").over(in_order))
    return numbered.groupBy(*keys, "_run").agg(
        F.first("mode").alias("mode"),
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        F.sum("readings").alias("readings"),
    )


def room_mode_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How long each room stayed in each heating mode: one row per unbroken run of readings in one mode.

    A room that reports twice for one time counts once, with what arrived last. Runs are formed within
    each day first, so a room with a long history is sorted by its mode changes, not by its readings.
    """
    rooms = snapshots(spark, tables_dir).select("HomeID", "TimeStamp", "arrived_at", F.explode("Rooms").alias("r"))
    readings = (
        rooms.select("HomeID", "TimeStamp", "arrived_at", "r.RoomID", F.lower("r.mode").alias("mode"))
        .where("HomeID IS NOT NULL AND TimeStamp IS NOT NULL AND RoomID IS NOT NULL AND mode IS NOT NULL")
        .groupBy(*ROOM, F.col("TimeStamp").alias("first_ts"))
        .agg(F.max(F.struct("arrived_at", "mode"))["mode"].alias("mode"))
        .withColumns(
            {"last_ts": F.col("first_ts"), "readings": F.lit(1), "day": day_of_epoch(F.col("first_ts"))}
        )
    )
    periods = _merge_runs(_merge_runs(readings, *ROOM, "day"), *ROOM)
    following = F.lead("first_ts").over(Window.partitionBy(*ROOM).orderBy("first_ts"))
    return periods.select(*ROOM, "mode", "first_ts", "last_ts", following.alias("next_ts"), "readings")


ROOM_MODE_PERIODS_SQL = """
WITH rooms AS (
  SELECT HomeID, TimeStamp, arrived_at, unnest(Rooms) AS r FROM home_snapshots
), latest AS (
  SELECT HomeID, r.RoomID AS RoomID, TimeStamp, lower(r.mode) AS mode FROM rooms
  WHERE HomeID IS NOT NULL AND TimeStamp IS NOT NULL AND r.RoomID IS NOT NULL AND r.mode IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY HomeID, r.RoomID, TimeStamp ORDER BY arrived_at DESC, lower(r.mode) DESC) = 1
), numbered AS (
  SELECT *, row_number() OVER (PARTITION BY HomeID, RoomID ORDER BY TimeStamp)
            - row_number() OVER (PARTITION BY HomeID, RoomID, mode ORDER BY TimeStamp) AS run
  FROM latest
), periods AS (
  SELECT HomeID, RoomID, mode, min(TimeStamp) AS first_ts, max(TimeStamp) AS last_ts, count(*) AS readings
  FROM numbered GROUP BY HomeID, RoomID, mode, run
)
SELECT HomeID, RoomID, mode, first_ts, last_ts,
       lead(first_ts) OVER (PARTITION BY HomeID, RoomID ORDER BY first_ts) AS next_ts, readings
FROM periods
"""


def region_daily_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean measured temperature per region and UTC day, with the devices and readings behind it.

    Snapshots are reduced to one row per device and day before regions are attached. Devices that the
    location store lacks count under ``Unknown``, those without a place in range under ``Unknown location``.
    """
    values = F.transform(
        F.filter(F.flatten(F.transform("Rooms", lambda r: F.coalesce(r["Measurements"], F.array()))), _is_temperature),
        lambda m: truncated_int(m["Value"]),
    )
    daily = (
        T.with_device(snapshots(spark, tables_dir))
        .where(F.col("TimeStamp").isNotNull())
        .select("device", day_of_epoch(F.col("TimeStamp")).alias("day"), F.explode(values).alias("value"))
        .where(F.col("value").isNotNull())
        .groupBy("device", "day")
        .agg(F.count("value").alias("readings"), F.sum("value").alias("total"))
    )
    stored = read_table(spark, tables_dir, "device_locations").where(F.col("PartitionKey") == G.COMMON)
    labels = G.nearest_region(stored, read_table(spark, tables_dir, "places"), RADIUS_M).select(
        F.col("RowKey").alias("device"), "label", F.lit(True).alias("found")
    )
    label = F.when(F.col("found"), F.col("label")).otherwise(G.UNKNOWN_DEVICE)
    return (
        daily.join(labels, "device", "left")
        .groupBy(label.alias("region_label"), "day")
        .agg(
            F.count("device").alias("devices"),
            F.sum("readings").alias("readings"),
            (F.sum("total").cast("double") / F.sum("readings")).alias("temperature"),
        )
    )


def _is_temperature(measurement):
    return measurement["Name"] == "MeasuredTemperature"


REGION_DAILY_CLIMATE_SQL = f"""
WITH rooms AS (
  SELECT {duck_device()} AS device, TimeStamp, unnest(Rooms) AS r FROM home_snapshots WHERE TimeStamp IS NOT NULL
), measured AS (
  SELECT device, CAST({duck_epoch_ts('TimeStamp')} AS DATE) AS day, unnest(r.Measurements) AS m FROM rooms
), readings AS (
  SELECT device, day, {duck_truncated_int('m.Value')} AS v FROM measured WHERE m.Name = 'MeasuredTemperature'
), labels AS (
  {ASSIGN_DEVICE_REGIONS_SQL.replace("SELECT DISTINCT MacAddress AS device FROM device_batches",
                                     "SELECT DISTINCT device FROM readings")}
)
SELECT region_label, day, count(DISTINCT device) AS devices, count(*) AS readings, avg(v) AS temperature
FROM readings JOIN labels USING (device) WHERE v IS NOT NULL GROUP BY region_label, day
"""


def _late():
    """Whether a snapshot arrived after the figures of its day were published."""
    day_start = F.col("TimeStamp") - F.pmod("TimeStamp", F.lit(SECONDS_PER_DAY))
    return F.unix_seconds(F.col("arrived_at").cast("timestamp")) >= day_start + PUBLISHED_AFTER_SECONDS


def write_daily_climate(snaps: DataFrame, table_path: str) -> None:
    """Writes the daily room climate of ``snaps``, replacing the days that it covers and no others."""
    _write_days(daily_climate(snaps), table_path)


def _write_days(daily: DataFrame, table_path: str) -> None:
    daily = daily.hint("rebalance", "day")  # few files a day, however many tasks made them
    daily.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(table_path)


def revise_days(snaps: DataFrame, late: DataFrame, table_path: str, staging_path: str) -> DataFrame:
    """Brings the published daily climate up to date after ``late`` snapshots and returns the changed room days.

    Only the days of late snapshots are computed again, from all of ``snaps``. They are written to the
    staging folder together with the list of changes before the table is touched, so a stopped run can be
    repeated from there: replacing a day twice gives the same day.
    """
    spark = snaps.sparkSession
    day = day_of_epoch(F.col("TimeStamp"))
    days = late.select(day.alias("day")).distinct()
    touched = snaps.withColumn("day", day).join(F.broadcast(days), "day", "left_semi")
    daily_climate(touched).write.parquet(f"{staging_path}/days")
    revised = spark.read.parquet(f"{staging_path}/days")
    published = spark.read.schema(revised.schema).parquet(table_path).select(
        *ROOM_DAY, F.col("readings").alias("_readings"), F.col("temperature").alias("published_temperature")
    )
    before = F.coalesce("_readings", F.lit(0).cast("bigint"))
    shared_out = revised.repartition(partitions_for(revised, ROOM_DAYS_IN_TASK), *ROOM_DAY)
    shared_out.join(published, list(ROOM_DAY), "left").where(F.col("readings") != before).select(
        *ROOM_DAY,
        before.alias("published_readings"),
        F.col("readings").alias("final_readings"),
        "published_temperature",
        F.col("temperature").alias("final_temperature"),
    ).write.parquet(f"{staging_path}/changes")
    _write_days(revised, table_path)
    return spark.read.parquet(f"{staging_path}/changes")


def revise_daily_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Room days whose published climate changed through snapshots that came after publication."""
    folder = run_folder(spark, "daily_climate")
    snaps = snapshots(spark, tables_dir).where(F.col("TimeStamp").isNotNull())
    write_daily_climate(snaps.where(~_late()), f"{folder}/table")
    return revise_days(snaps, snaps.where(_late()), f"{folder}/table", f"{folder}/revision")


_IN_TIME = f"""(SELECT * FROM home_snapshots WHERE arrived_at
  < date_trunc('day', {duck_epoch_ts('TimeStamp')}) + INTERVAL 32 HOUR)"""

REVISE_DAILY_CLIMATE_SQL = f"""
SELECT f.HomeID, f.RoomName, f.day, coalesce(p.readings, 0) AS published_readings, f.readings AS final_readings,
       p.temperature AS published_temperature, f.temperature AS final_temperature
FROM ({DAILY_ROOM_CLIMATE_SQL}) f
LEFT JOIN ({DAILY_ROOM_CLIMATE_SQL.replace("FROM home_snapshots", "FROM " + _IN_TIME)}) p
  ON p.HomeID = f.HomeID AND p.RoomName = f.RoomName AND p.day = f.day
WHERE f.readings <> coalesce(p.readings, 0)
"""
