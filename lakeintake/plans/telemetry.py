"""Telemetry jobs over a folder of tables: room readings and the reports built on them.

Each public job takes ``(spark, tables_dir)`` and returns a DataFrame. Constants ending in ``_SQL`` state
the same result as DuckDB SQL over the tables registered as views under their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeintake.functions.dates import day_of_epoch
from lakeintake.functions.numbers import is_decimal_text
from lakeintake.operators import telemetry as T
from lakeintake.plans.sql_fragments import (
    duck_device,
    duck_epoch_ts,
    duck_is_decimal,
    duck_truncated_int,
)
from lakeintake.session import partitions_for, read_table, work_dir
from lakeintake.sources.snapshots import conform_snapshots, read_snapshot_json

SNAPSHOTS_IN_TASK = 100_000  # snapshots whose rooms one task averages, on average


def snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed snapshot records under the declared nested schema."""
    return conform_snapshots(read_table(spark, tables_dir, "home_snapshots"))


# ---------------------------------------------------------------------------------------------------
# Reference SQL building blocks: rooms with keys, their measurements, and the per-group averages.

ROOM_READINGS_CTE_SQL = """
rooms AS (
  SELECT HomeID, TimeStamp, TimeZone, unnest(Rooms) AS r FROM home_snapshots
),
keyed AS (
  SELECT HomeID, TimeStamp, TimeZone, r.Name AS RoomName, r.RoomID AS RoomID, r.mode AS Mode,
         r.setpointOrigin AS SetPointOrigin, r.Measurements AS ms
  FROM rooms WHERE HomeID IS NOT NULL AND TimeStamp IS NOT NULL AND r.Name IS NOT NULL
),
meas AS (
  SELECT HomeID, TimeStamp, RoomName, unnest(ms) AS m FROM keyed
),
vals AS (
  SELECT HomeID, TimeStamp, RoomName, m.Name AS name, """ + duck_truncated_int("m.Value") + """ AS v FROM meas
),
grp AS (
  SELECT HomeID, TimeStamp, RoomName,
         avg(v) FILTER (WHERE name = 'BoilerOutput') AS BoilerOutput,
         avg(v) FILTER (WHERE name = 'MeasuredTemperature') AS MeasuredTemperature,
         avg(v) FILTER (WHERE name = 'SetPoint') AS SetPoint,
         avg(v) FILTER (WHERE name = 'Humidity') AS Humidity
  FROM vals GROUP BY HomeID, TimeStamp, RoomName
),
readings AS (
  SELECT k.HomeID, k.TimeStamp, k.TimeZone, k.RoomName, k.RoomID, k.Mode, k.SetPointOrigin,
         CAST(g.BoilerOutput AS DOUBLE) AS BoilerOutput,
         CAST(g.MeasuredTemperature AS DOUBLE) AS MeasuredTemperature,
         CAST(g.SetPoint AS DOUBLE) AS SetPoint,
         strftime(""" + duck_epoch_ts("k.TimeStamp") + """, '%Y-%m-%d %H:%M:%S') AS DateTime,
         CAST(year(""" + duck_epoch_ts("k.TimeStamp") + """) AS INTEGER) AS Year,
         CAST(month(""" + duck_epoch_ts("k.TimeStamp") + """) AS INTEGER) AS Month,
         CAST(day(""" + duck_epoch_ts("k.TimeStamp") + """) AS INTEGER) AS Day
  FROM keyed k JOIN grp g ON k.HomeID = g.HomeID AND k.TimeStamp = g.TimeStamp AND k.RoomName = g.RoomName
)
"""

_ALL_MEAS_CTE = """
all_meas AS (
  SELECT HomeID, m.Name AS name, m.Value AS value_text, m.Unit AS unit
  FROM (SELECT HomeID, unnest(r.Measurements) AS m
        FROM (SELECT HomeID, unnest(Rooms) AS r FROM home_snapshots))
)
"""


# ---------------------------------------------------------------------------------------------------
# Reshaping


def flatten_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per snapshot and room, the room's fields lifted into columns."""
    return T.flatten_rooms(snapshots(spark, tables_dir))


FLATTEN_ROOMS_SQL = """
SELECT HomeID, TimeStamp, TimeZone, r.Name AS RoomName, r.RoomID AS RoomID, r.mode AS Mode,
       r.setpointOrigin AS SetPointOrigin, CAST(coalesce(len(r.Measurements), 0) AS INTEGER) AS measurements
FROM (SELECT HomeID, TimeStamp, TimeZone, unnest(Rooms) AS r FROM home_snapshots)
"""


def flatten_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per snapshot, room and measurement, with the value as a truncated integer."""
    return T.flatten_measurements(snapshots(spark, tables_dir))


FLATTEN_MEASUREMENTS_SQL = (
    """
SELECT HomeID, TimeStamp, RoomName, RoomID, m.Name AS name, m.Value AS value_text, m.Unit AS unit,
       """
    + duck_truncated_int("m.Value")
    + """ AS value_int
FROM (SELECT HomeID, TimeStamp, r.Name AS RoomName, r.RoomID AS RoomID, unnest(r.Measurements) AS m
      FROM (SELECT HomeID, TimeStamp, unnest(Rooms) AS r FROM home_snapshots))
"""
)


def pivot_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per (HomeID, TimeStamp, RoomName): average of each measurement kind, one column per kind."""
    return T.pivot_measurements(snapshots(spark, tables_dir))


PIVOT_MEASUREMENTS_SQL = (
    "WITH "
    + ROOM_READINGS_CTE_SQL
    + """
SELECT HomeID, TimeStamp, RoomName, CAST(BoilerOutput AS DOUBLE) AS BoilerOutput,
       CAST(MeasuredTemperature AS DOUBLE) AS MeasuredTemperature, CAST(SetPoint AS DOUBLE) AS SetPoint,
       CAST(Humidity AS DOUBLE) AS Humidity
FROM grp
"""
)


def room_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One wide row per room reading of every snapshot, with averaged measures and UTC date parts."""
    return T.room_readings(snapshots(spark, tables_dir))


ROOM_READINGS_SQL = "WITH " + ROOM_READINGS_CTE_SQL + "SELECT * FROM readings"


def derive_date_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct snapshot timestamps with their UTC date-time text and calendar parts."""
    return T.derive_date_parts(snapshots(spark, tables_dir))


DERIVE_DATE_PARTS_SQL = f"""
SELECT TimeStamp, strftime({duck_epoch_ts('TimeStamp')}, '%Y-%m-%d %H:%M:%S') AS DateTime,
       CAST(year({duck_epoch_ts('TimeStamp')}) AS INTEGER) AS Year,
       CAST(month({duck_epoch_ts('TimeStamp')}) AS INTEGER) AS Month,
       CAST(day({duck_epoch_ts('TimeStamp')}) AS INTEGER) AS Day
FROM (SELECT DISTINCT TimeStamp FROM home_snapshots WHERE TimeStamp IS NOT NULL)
"""


# ---------------------------------------------------------------------------------------------------
# Devices and batches


def device_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "device_batches")


def select_device_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots of the devices listed for ingestion, with their room counts."""
    kept = T.select_device_batch(snapshots(spark, tables_dir), device_batches(spark, tables_dir))
    return kept.select(
        "source_file",
        "arrived_at",
        "HomeID",
        "TimeStamp",
        "TimeZone",
        F.when(F.col("Rooms").isNull(), F.lit(0)).otherwise(F.size("Rooms")).alias("rooms"),
    )


SELECT_DEVICE_BATCH_SQL = f"""
SELECT source_file, arrived_at, HomeID, TimeStamp, TimeZone, CAST(coalesce(len(Rooms), 0) AS INTEGER) AS rooms
FROM home_snapshots
WHERE {duck_device()} IN (SELECT MacAddress FROM device_batches WHERE MacAddress IS NOT NULL)
"""


def landed_devices(snaps: DataFrame) -> DataFrame:
    """Per ``device`` of landed snapshots: snapshot count, distinct homes and time range."""
    return snaps.groupBy("device").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.count_distinct("HomeID").alias("homes"),
        F.min("TimeStamp").alias("first_ts"),
        F.max("TimeStamp").alias("last_ts"),
    )


SNAPSHOT_DEVICES_SQL = f"""
SELECT {duck_device()} AS device, count(*) AS snapshots, count(DISTINCT HomeID) AS homes,
       min(TimeStamp) AS first_ts, max(TimeStamp) AS last_ts
FROM home_snapshots GROUP BY 1
"""


def write_found_measurements(spark: SparkSession, landing: str, table_path: str) -> DataFrame:
    """Writes a wide table with a column for every measurement name in the landed JSON files.

    The table has one row per (home, reading time, room name) with the mean of each measurement. Returned is
    how many rows each column fills, and with what average. Names differing only in case are different
    measurements, so the work runs in a session of its own that tells such columns apart.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.caseSensitive", "true")
    measured = T.flatten_measurements(read_snapshot_json(session, landing))
    found = measured.select("name").where(F.col("name").isNotNull()).distinct().orderBy("name")
    names = [row["name"] for row in found.collect()]
    if not names:
        return session.createDataFrame([], "measurement string, filled bigint, average double")
    grouped = measured.dropna(subset=list(T.GROUP_KEYS)).groupBy(*T.GROUP_KEYS)
    grouped.pivot("name", names).agg(F.avg("value_int")).write.parquet(table_path)
    numbered = [f"m{i}" for i in range(len(names))]
    wide = session.read.parquet(table_path).toDF(*T.GROUP_KEYS, *numbered)
    fill = [
        F.struct(F.lit(name).alias("measurement"), F.count(column).alias("filled"), F.avg(column).alias("average"))
        for name, column in zip(names, numbered)
    ]
    return wide.agg(F.array(*fill).alias("columns")).select(F.inline("columns"))


FOUND_MEASUREMENTS_SQL = f"""
WITH rooms AS (
  SELECT HomeID, TimeStamp, unnest(Rooms) AS r FROM home_snapshots
), measured AS (
  SELECT HomeID, TimeStamp, r.Name AS RoomName, unnest(r.Measurements) AS m FROM rooms
), means AS (
  SELECT m.Name AS measurement, avg({duck_truncated_int("m.Value")}) AS mean FROM measured
  WHERE HomeID IS NOT NULL AND TimeStamp IS NOT NULL AND RoomName IS NOT NULL
  GROUP BY HomeID, TimeStamp, RoomName, m.Name
)
SELECT n.measurement, count(mean) AS filled, avg(mean) AS average
FROM (SELECT DISTINCT m.Name AS measurement FROM measured WHERE m.Name IS NOT NULL) n
LEFT JOIN means USING (measurement) GROUP BY n.measurement
"""


def device_batch_pairs(devices: DataFrame) -> DataFrame:
    """Distinct (MacAddress, batch) pairs of a batch list, values as given, with how often each is listed."""
    return devices.groupBy("MacAddress", "batch").agg(F.count(F.lit(1)).alias("listed"))


def device_batch_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (MacAddress, batch) pairs of the batch list table, with how often each is listed."""
    return device_batch_pairs(device_batches(spark, tables_dir))


DEVICE_BATCH_LIST_SQL = """
SELECT MacAddress, batch, count(*) AS listed FROM device_batches GROUP BY MacAddress, batch
"""


def device_reading_counts(snaps: DataFrame) -> DataFrame:
    """Room readings per device, with groups formed within each device's own snapshots."""
    parts = T.room_partials(T.with_device(snaps), (), carry=("device",))
    groups = parts.groupBy("device", *T.GROUP_KEYS).agg(
        F.sum("_n").alias("_n"), F.count(F.lit(1)).alias("_rows")
    )
    return (
        groups.where(F.col("_n") > 0)
        .groupBy("device")
        .agg(F.sum("_rows").alias("readings"))
    )


def telemetry_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per listed (device, batch): success when ingestion produced readings, else read_failed."""
    pairs = device_batches(spark, tables_dir).select(
        F.col("MacAddress").alias("device"), "batch"
    ).distinct()
    counts = device_reading_counts(snapshots(spark, tables_dir))
    return (
        pairs.join(counts, "device", "left")
        .select(
            "device",
            "batch",
            F.when(F.coalesce(F.col("readings"), F.lit(0)) > 0, F.lit("success"))
            .otherwise(F.lit("read_failed"))
            .alias("status"),
            F.coalesce(F.col("readings"), F.lit(0)).cast("long").alias("readings"),
        )
    )


TELEMETRY_RUN_LOG_SQL = f"""
WITH dev_rooms AS (
  SELECT {duck_device()} AS device, HomeID, TimeStamp, unnest(Rooms) AS r FROM home_snapshots
), keyed AS (
  SELECT device, HomeID, TimeStamp, r.Name AS RoomName, coalesce(len(r.Measurements), 0) AS n
  FROM dev_rooms WHERE HomeID IS NOT NULL AND TimeStamp IS NOT NULL AND r.Name IS NOT NULL
), grp AS (
  SELECT device, HomeID, TimeStamp, RoomName, sum(n) AS n, count(*) AS rows_ FROM keyed GROUP BY ALL
), counts AS (
  SELECT device, sum(rows_) AS readings FROM grp WHERE n > 0 GROUP BY device
)
SELECT p.MacAddress AS device, p.batch,
       CASE WHEN coalesce(c.readings, 0) > 0 THEN 'success' ELSE 'read_failed' END AS status,
       CAST(coalesce(c.readings, 0) AS BIGINT) AS readings
FROM (SELECT DISTINCT MacAddress, batch FROM device_batches) p
LEFT JOIN counts c ON c.device = p.MacAddress
"""


def device_batch_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per batch: listed devices, devices that reported, and their snapshot count."""
    listed = device_batches(spark, tables_dir).select("batch", "MacAddress").distinct()
    per_device = (
        T.with_device(snapshots(spark, tables_dir))
        .groupBy("device")
        .agg(F.count(F.lit(1)).alias("snaps"))
    )
    joined = listed.join(per_device, listed["MacAddress"] == per_device["device"], "left")
    return joined.groupBy("batch").agg(
        F.count_distinct("MacAddress").alias("listed"),
        F.count("device").alias("reporting"),
        F.coalesce(F.sum("snaps"), F.lit(0)).cast("long").alias("snapshots"),
    )


DEVICE_BATCH_COVERAGE_SQL = f"""
WITH listed AS (SELECT DISTINCT batch, MacAddress FROM device_batches),
per_device AS (SELECT {duck_device()} AS device, count(*) AS snaps FROM home_snapshots GROUP BY 1)
SELECT batch, count(DISTINCT MacAddress) AS listed, count(device) AS reporting,
       CAST(coalesce(sum(snaps), 0) AS BIGINT) AS snapshots
FROM listed LEFT JOIN per_device ON per_device.device = listed.MacAddress
GROUP BY batch
"""


# ---------------------------------------------------------------------------------------------------
# Reports over room readings


def daily_climate(snaps: DataFrame) -> DataFrame:
    """Per home, room name and UTC day: reading count and average temperature, set point and boiler.

    The rooms of a home's day meet in one task, so readings and days are averaged after a single shuffle, in
    more partitions the more snapshots there are.
    """
    snaps = snaps.withColumn("_day", day_of_epoch(F.col("TimeStamp")))
    readings = T.room_readings(snaps, extra_keys=["_day"], partitions=partitions_for(snaps, SNAPSHOTS_IN_TASK))
    return readings.groupBy("HomeID", "RoomName", F.col("_day").alias("day")).agg(
        F.count(F.lit(1)).alias("readings"),
        F.avg("MeasuredTemperature").alias("temperature"),
        F.avg("SetPoint").alias("set_point"),
        F.avg("BoilerOutput").alias("boiler"),
    )


def daily_room_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The daily climate of every room over all snapshots."""
    return daily_climate(snapshots(spark, tables_dir))


DAILY_ROOM_CLIMATE_SQL = (
    "WITH "
    + ROOM_READINGS_CTE_SQL
    + f"""
SELECT HomeID, RoomName, CAST({duck_epoch_ts('TimeStamp')} AS DATE) AS day, count(*) AS readings,
       avg(MeasuredTemperature) AS temperature, avg(SetPoint) AS set_point, avg(BoilerOutput) AS boiler
FROM readings GROUP BY ALL
"""
)


def heating_gap_by_home(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per home: readings with both temperature and set point, and how many sit over a degree below."""
    r = T.room_readings(snapshots(spark, tables_dir))
    paired = F.col("MeasuredTemperature").isNotNull() & F.col("SetPoint").isNotNull()
    below = paired & (F.col("MeasuredTemperature") < F.col("SetPoint") - 1)
    out = r.groupBy("HomeID").agg(
        F.count_if(paired).alias("paired"), F.count_if(below).alias("below")
    )
    return out.withColumn("share", F.try_divide(F.col("below").cast("double"), F.col("paired")))


HEATING_GAP_BY_HOME_SQL = (
    "WITH "
    + ROOM_READINGS_CTE_SQL
    + """
SELECT HomeID, paired, below, CASE WHEN paired = 0 THEN NULL ELSE below / paired END AS share FROM (
  SELECT HomeID,
         count(*) FILTER (WHERE MeasuredTemperature IS NOT NULL AND SetPoint IS NOT NULL) AS paired,
         count(*) FILTER (WHERE MeasuredTemperature < SetPoint - 1) AS below
  FROM readings GROUP BY HomeID)
"""
)


def temperature_anomalies(spark: SparkSession, tables_dir: str, threshold: float = 3.0) -> DataFrame:
    """Readings whose temperature is over ``threshold`` population standard deviations from the room mean.

    The per-room statistics are a partially aggregated group-by joined back on (HomeID, RoomID); a very
    busy room is then a skewed join key, which adaptive execution splits, instead of a window that would
    sort the whole room inside one task. The readings are computed once and stored for both uses.
    """
    work_dir(spark)
    r = (
        T.room_readings(snapshots(spark, tables_dir))
        .where(F.col("MeasuredTemperature").isNotNull() & F.col("RoomID").isNotNull())
        .select("HomeID", "RoomID", "TimeStamp", "MeasuredTemperature")
        .checkpoint()
    )
    stats = r.groupBy("HomeID", "RoomID").agg(
        F.avg("MeasuredTemperature").alias("_mean"),
        F.stddev_pop("MeasuredTemperature").alias("_sd"),
    ).where(F.col("_sd") > 0)
    z = (F.col("MeasuredTemperature") - F.col("_mean")) / F.col("_sd")
    return (
        r.join(stats, ["HomeID", "RoomID"])
        .withColumn("z", z)
        .where(F.abs(F.col("z")) > threshold)
        .select("HomeID", "RoomID", "TimeStamp", "MeasuredTemperature", "z")
    )


TEMPERATURE_ANOMALIES_SQL = (
    "WITH "
    + ROOM_READINGS_CTE_SQL
    + """,
r AS (SELECT HomeID, RoomID, TimeStamp, MeasuredTemperature FROM readings
      WHERE MeasuredTemperature IS NOT NULL AND RoomID IS NOT NULL),
s AS (SELECT HomeID, RoomID, avg(MeasuredTemperature) AS mu, stddev_pop(MeasuredTemperature) AS sd
      FROM r GROUP BY ALL)
SELECT r.HomeID, r.RoomID, r.TimeStamp, r.MeasuredTemperature, (r.MeasuredTemperature - s.mu) / s.sd AS z
FROM r JOIN s ON r.HomeID = s.HomeID AND r.RoomID = s.RoomID
WHERE s.sd > 0 AND abs((r.MeasuredTemperature - s.mu) / s.sd) > 3
"""
)


def boiler_output_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per home, least-squares fit of boiler output on (set point - measured temperature)."""
    r = T.room_readings(snapshots(spark, tables_dir)).where(
        F.col("BoilerOutput").isNotNull()
        & F.col("SetPoint").isNotNull()
        & F.col("MeasuredTemperature").isNotNull()
    )
    xy = r.select(
        "HomeID",
        (F.col("SetPoint") - F.col("MeasuredTemperature")).alias("x"),
        F.col("BoilerOutput").alias("y"),
    )
    g = xy.groupBy("HomeID").agg(
        F.count(F.lit(1)).alias("n"),
        F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"),
        F.var_pop("y").alias("_vy"),
        F.avg("x").alias("_mx"),
        F.avg("y").alias("_my"),
    )
    fit = (F.col("n") >= 2) & (F.col("_vx") > 0)
    slope = F.when(fit, F.col("_cxy") / F.col("_vx"))
    return g.select(
        "HomeID",
        "n",
        slope.alias("slope"),
        F.when(fit, F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        F.when(fit & (F.col("_vy") > 0), F.pow(F.col("_cxy"), 2) / (F.col("_vx") * F.col("_vy"))).alias(
            "r2"
        ),
    )


BOILER_OUTPUT_MODEL_SQL = (
    "WITH "
    + ROOM_READINGS_CTE_SQL
    + """,
xy AS (SELECT HomeID, SetPoint - MeasuredTemperature AS x, BoilerOutput AS y FROM readings
       WHERE BoilerOutput IS NOT NULL AND SetPoint IS NOT NULL AND MeasuredTemperature IS NOT NULL),
g AS (SELECT HomeID, count(*) AS n, covar_pop(y, x) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy,
             avg(x) AS mx, avg(y) AS my FROM xy GROUP BY HomeID)
SELECT HomeID, n,
       CASE WHEN n >= 2 AND vx > 0 THEN cxy / vx END AS slope,
       CASE WHEN n >= 2 AND vx > 0 THEN my - (cxy / vx) * mx END AS intercept,
       CASE WHEN n >= 2 AND vx > 0 AND vy > 0 THEN cxy * cxy / (vx * vy) END AS r2
FROM g
"""
)


# ---------------------------------------------------------------------------------------------------
# Snapshot and measurement quality


def snapshot_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per device and UTC day: snapshots, exact repeats, missing home, missing rooms, late arrivals.

    Exact repeats are found by grouping on every column (nested rooms included); the second, small
    aggregation then rolls the distinct rows up per device and day.
    """
    snaps = snapshots(spark, tables_dir)
    cols = snaps.columns
    distinct_rows = snaps.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    tagged = T.with_device(distinct_rows).withColumn("day", day_of_epoch(F.col("TimeStamp")))
    late = (F.unix_seconds(F.col("arrived_at")) - F.col("TimeStamp")) > 3600
    no_rooms = F.col("Rooms").isNull() | (F.size("Rooms") == 0)
    copies = F.col("_copies")
    return tagged.groupBy("device", "day").agg(
        F.sum(copies).alias("snapshots"),
        (F.sum(copies) - F.count(F.lit(1))).alias("repeated"),
        F.coalesce(F.sum(F.when(F.col("HomeID").isNull(), copies)), F.lit(0)).alias("no_home"),
        F.coalesce(F.sum(F.when(no_rooms, copies)), F.lit(0)).alias("no_rooms"),
        F.coalesce(F.sum(F.when(late, copies)), F.lit(0)).alias("late"),
    )


SNAPSHOT_QUALITY_REPORT_SQL = f"""
SELECT {duck_device()} AS device, CAST({duck_epoch_ts('TimeStamp')} AS DATE) AS day,
       count(*) AS snapshots,
       count(*) - count(DISTINCT (source_file, arrived_at, HomeID, TimeStamp, TimeZone, Rooms)) AS repeated,
       count(*) FILTER (WHERE HomeID IS NULL) AS no_home,
       count(*) FILTER (WHERE Rooms IS NULL OR len(Rooms) = 0) AS no_rooms,
       count(*) FILTER (WHERE epoch(arrived_at) - TimeStamp > 3600) AS late
FROM home_snapshots GROUP BY 1, 2
"""


def unparseable_measurements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(name, value) pairs whose value text is not a plain decimal number, with occurrences."""
    m = T.flatten_measurements(snapshots(spark, tables_dir))
    return (
        m.where(~is_decimal_text(F.col("value_text")))
        .groupBy("name", "value_text")
        .agg(F.count(F.lit(1)).alias("occurrences"))
    )


UNPARSEABLE_MEASUREMENTS_SQL = (
    "WITH "
    + _ALL_MEAS_CTE
    + f"""
SELECT name, value_text, count(*) AS occurrences FROM all_meas
WHERE NOT {duck_is_decimal('value_text')} GROUP BY ALL
"""
)


def measurement_units(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(name, unit) pairs with occurrences and the number of distinct homes reporting them."""
    snaps = snapshots(spark, tables_dir)
    m = snaps.select("HomeID", F.explode("Rooms").alias("r")).select(
        "HomeID", F.explode("r.Measurements").alias("m")
    )
    return m.groupBy(F.col("m.Name").alias("name"), F.col("m.Unit").alias("unit")).agg(
        F.count(F.lit(1)).alias("occurrences"), F.count_distinct("HomeID").alias("homes")
    )


MEASUREMENT_UNITS_SQL = (
    "WITH "
    + _ALL_MEAS_CTE
    + """
SELECT name, unit, count(*) AS occurrences, count(DISTINCT HomeID) AS homes FROM all_meas GROUP BY ALL
"""
)


def home_timezone_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Homes reporting more than one distinct time zone text."""
    snaps = snapshots(spark, tables_dir).where(F.col("HomeID").isNotNull())
    zones = snaps.groupBy("HomeID").agg(F.sort_array(F.collect_set("TimeZone")).alias("zones"))
    return zones.withColumn("count", F.size("zones")).where(F.col("count") > 1)


HOME_TIMEZONE_CONFLICTS_SQL = """
SELECT HomeID, list_sort(list(DISTINCT TimeZone) FILTER (WHERE TimeZone IS NOT NULL)) AS zones,
       CAST(count(DISTINCT TimeZone) AS INTEGER) AS count
FROM home_snapshots WHERE HomeID IS NOT NULL GROUP BY HomeID HAVING count(DISTINCT TimeZone) > 1
"""


def reading_gaps(spark: SparkSession, tables_dir: str, gap_seconds: int = 3600) -> DataFrame:
    """Gaps longer than ``gap_seconds`` between consecutive distinct reading times of each home.

    Gaps within a UTC day are found per home and day; a gap over midnight lies between the last reading of
    one day and the first of the next day that has any. So a busy home is spread over its days.
    """
    stamps = (
        snapshots(spark, tables_dir)
        .where(F.col("HomeID").isNotNull() & F.col("TimeStamp").isNotNull())
        .select("HomeID", "TimeStamp", F.floor(F.col("TimeStamp") / 86400).alias("day"))
        .distinct()
    )
    within = stamps.select(
        "HomeID",
        F.lag("TimeStamp").over(Window.partitionBy("HomeID", "day").orderBy("TimeStamp")).alias("gap_start"),
        F.col("TimeStamp").alias("gap_end"),
    )
    days = stamps.groupBy("HomeID", "day").agg(F.min("TimeStamp").alias("first"), F.max("TimeStamp").alias("last"))
    between = days.select(
        "HomeID",
        F.lag("last").over(Window.partitionBy("HomeID").orderBy("day")).alias("gap_start"),
        F.col("first").alias("gap_end"),
    )
    gaps = within.union(between).withColumn("seconds", F.col("gap_end") - F.col("gap_start"))
    return gaps.where(F.col("seconds") > gap_seconds)


READING_GAPS_SQL = """
SELECT HomeID, gap_start, gap_end, gap_end - gap_start AS seconds FROM (
  SELECT HomeID, lag(TimeStamp) OVER (PARTITION BY HomeID ORDER BY TimeStamp) AS gap_start, TimeStamp AS gap_end
  FROM (SELECT DISTINCT HomeID, TimeStamp FROM home_snapshots WHERE HomeID IS NOT NULL AND TimeStamp IS NOT NULL))
WHERE gap_end - gap_start > 3600
"""


# ---------------------------------------------------------------------------------------------------
# Approximate monitoring


def approx_daily_homes(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct reporting homes per UTC day (HyperLogLog++, relative standard deviation ``rsd``)."""
    snaps = snapshots(spark, tables_dir).where(F.col("TimeStamp").isNotNull())
    return snaps.groupBy(day_of_epoch(F.col("TimeStamp")).alias("day")).agg(
        F.approx_count_distinct("HomeID", rsd).cast("double").alias("homes")
    )


def approx_temperature_quantiles(
    spark: SparkSession, tables_dir: str, accuracy: int = 10000
) -> DataFrame:
    """Per home: exact count and approximate median and 90th percentile of measured temperature.

    ``percentile_approx`` keeps a bounded quantile sketch per group and merges partial sketches, so a
    home with a large share of the readings does not gather its values in one task.
    """
    m = T.flatten_measurements(snapshots(spark, tables_dir)).where(
        F.col("HomeID").isNotNull()
        & (F.col("name") == "MeasuredTemperature")
        & F.col("value_int").isNotNull()
    )
    q = F.percentile_approx("value_int", [0.5, 0.9], accuracy)
    return (
        m.groupBy("HomeID")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "HomeID",
            "n",
            F.col("_q")[0].cast("double").alias("p50"),
            F.col("_q")[1].cast("double").alias("p90"),
        )
    )
