"""Telemetry reshaping: nested home snapshots to room rows, measurement rows and wide room readings.

Snapshots nest rooms, and rooms nest measurements. The wide room reading averages each measurement kind
over the group (home, reading time, room name) and attaches the average to every room row of the group.
Instead of aggregating and joining back (two shuffles of the large side), each room row pre-sums its own
measurements with array higher-order functions and a single window over the group key adds the partial
sums up: one hash shuffle on a key that includes the reading time, so a very large home still spreads
over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeintake.functions.dates import day_of_epoch, epoch_datetime_text
from lakeintake.functions.numbers import decimal_value, truncated_int
from lakeintake.sources.snapshots import device_of

# Measurement kinds carried into a room reading, in output order.
READING_MEASURES = ("BoilerOutput", "MeasuredTemperature", "SetPoint")

GROUP_KEYS = ("HomeID", "TimeStamp", "RoomName")


def _room_count(rooms: Column) -> Column:
    return F.when(rooms.isNull(), F.lit(0)).otherwise(F.size(rooms))


def with_device(snapshots: DataFrame) -> DataFrame:
    """Adds ``device``, the landing path segment that names the reporting device."""
    return snapshots.withColumn("device", device_of(F.col("source_file")))


def flatten_rooms(snapshots: DataFrame) -> DataFrame:
    """One row per snapshot and room; null or empty ``Rooms`` give no row.

    Output: HomeID, TimeStamp, TimeZone, RoomName, RoomID, Mode, SetPointOrigin, measurements (element
    count of the room's Measurements, 0 when null).
    """
    return snapshots.select(
        "HomeID", "TimeStamp", "TimeZone", F.explode("Rooms").alias("r")
    ).select(
        "HomeID",
        "TimeStamp",
        "TimeZone",
        F.col("r.Name").alias("RoomName"),
        F.col("r.RoomID").alias("RoomID"),
        F.col("r.mode").alias("Mode"),
        F.col("r.setpointOrigin").alias("SetPointOrigin"),
        _room_count(F.col("r.Measurements")).alias("measurements"),
    )


def flatten_measurements(snapshots: DataFrame, value_type: str = "int") -> DataFrame:
    """One row per snapshot, room and measurement, with the value parsed from its text.

    ``value_type="int"`` gives ``value_int``, the value truncated toward zero; ``"double"`` gives
    ``value``, keeping fractions. Text that is not a plain decimal gives null either way.
    """
    if value_type not in ("int", "double"):
        raise ValueError("value_type must be 'int' or 'double'")
    parsed = (
        truncated_int(F.col("m.Value")).alias("value_int")
        if value_type == "int"
        else decimal_value(F.col("m.Value")).alias("value")
    )
    rooms = snapshots.select("HomeID", "TimeStamp", F.explode("Rooms").alias("r"))
    return rooms.select(
        "HomeID",
        "TimeStamp",
        F.col("r.Name").alias("RoomName"),
        F.col("r.RoomID").alias("RoomID"),
        F.explode("r.Measurements").alias("m"),
    ).select(
        "HomeID",
        "TimeStamp",
        "RoomName",
        "RoomID",
        F.col("m.Name").alias("name"),
        F.col("m.Value").alias("value_text"),
        F.col("m.Unit").alias("unit"),
        parsed,
    )


def _measure_partials(measurements: Column, names: Sequence[str]) -> Column:
    """Struct of the sum (``s{i}``) and count (``c{i}``) of integer values of each kind ``names[i]``.

    Each measurement's text is parsed once (``transform``) and all kinds are summed in a single pass
    over the array (``aggregate``), so the work per room does not grow with the number of kinds.
    """
    parsed = F.transform(
        measurements, lambda m: F.struct(m["Name"].alias("n"), truncated_int(m["Value"]).alias("v"))
    )
    zero = F.lit(0).cast("long")
    init = F.struct(
        *[zero.alias(f"s{i}") for i in range(len(names))], *[zero.alias(f"c{i}") for i in range(len(names))]
    )

    def merge(acc: Column, m: Column) -> Column:
        sums, counts = [], []
        for i, name in enumerate(names):
            value = F.when(m["n"] == F.lit(name), m["v"])
            sums.append((acc[f"s{i}"] + F.coalesce(value, zero)).alias(f"s{i}"))
            counts.append((acc[f"c{i}"] + F.when(value.isNotNull(), 1).otherwise(0)).alias(f"c{i}"))
        return F.struct(*sums, *counts)

    return F.when(measurements.isNull(), init).otherwise(F.aggregate(parsed, init, merge))


def room_partials(snapshots: DataFrame, names: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Room rows with keys present, each with per-kind partial sums and counts of its own measurements.

    Columns ``_n`` (measurement elements), ``_s_{name}`` and ``_c_{name}`` feed the group averages.
    """
    rooms = snapshots.select(
        *carry, "HomeID", "TimeStamp", "TimeZone", F.explode("Rooms").alias("r")
    ).where(
        F.col("HomeID").isNotNull()
        & F.col("TimeStamp").isNotNull()
        & F.col("r.Name").isNotNull()
    )
    ms = F.col("r.Measurements")
    cols = [
        *carry,
        "HomeID",
        "TimeStamp",
        "TimeZone",
        F.col("r.Name").alias("RoomName"),
        F.col("r.RoomID").alias("RoomID"),
        F.col("r.mode").alias("Mode"),
        F.col("r.setpointOrigin").alias("SetPointOrigin"),
        _room_count(ms).alias("_n"),
    ]
    if names:
        cols.append(_measure_partials(ms, names).alias("_p"))
    out = rooms.select(*cols)
    if not names:
        return out
    parts = [F.col(f"_p.s{i}").alias(f"_s_{n}") for i, n in enumerate(names)]
    parts += [F.col(f"_p.c{i}").alias(f"_c_{n}") for i, n in enumerate(names)]
    return out.select(*[c for c in out.columns if c != "_p"], *parts)


def pivot_measurements(
    snapshots: DataFrame, names: Sequence[str] = READING_MEASURES + ("Humidity",)
) -> DataFrame:
    """Average of each measurement kind per (HomeID, TimeStamp, RoomName), one column per kind.

    The kinds are given up front, so this is one partially aggregated shuffle; discovering pivot values
    from the data would cost an extra pass. A group exists only when it has at least one measurement.
    """
    parts = room_partials(snapshots, names)
    aggs = [F.sum("_n").alias("_n")]
    for name in names:
        aggs += [F.sum(f"_s_{name}").alias(f"_s_{name}"), F.sum(f"_c_{name}").alias(f"_c_{name}")]
    grouped = parts.groupBy(*GROUP_KEYS).agg(*aggs).where(F.col("_n") > 0)
    return grouped.select(
        *GROUP_KEYS,
        *[
            F.try_divide(F.col(f"_s_{n}").cast("double"), F.col(f"_c_{n}")).alias(n)
            for n in names
        ],
    )


def with_date_parts(df: DataFrame, epoch_column: str = "TimeStamp") -> DataFrame:
    """Adds ``DateTime`` (``yyyy-MM-dd HH:mm:ss``), ``Year``, ``Month`` and ``Day`` of epoch seconds in UTC."""
    ts = F.col(epoch_column)
    day = day_of_epoch(ts)
    return (
        df.withColumn("DateTime", epoch_datetime_text(ts))
        .withColumn("Year", F.year(day))
        .withColumn("Month", F.month(day))
        .withColumn("Day", F.dayofmonth(day))
    )


READING_COLUMNS = (
    "HomeID",
    "TimeStamp",
    "TimeZone",
    "RoomName",
    "RoomID",
    "Mode",
    "SetPointOrigin",
    "BoilerOutput",
    "MeasuredTemperature",
    "SetPoint",
    "DateTime",
    "Year",
    "Month",
    "Day",
)


def room_readings(
    snapshots: DataFrame, extra_keys: Sequence[str] = (), carry: Sequence[str] = (), partitions: int | None = None
) -> DataFrame:
    """One wide row per snapshot room reading with group-averaged measures and UTC date parts.

    ``extra_keys`` widens the group key (for example ``device`` to average within one device only) and
    is kept in the output; ``carry`` columns are kept in the output without changing the groups. With
    ``partitions``, the readings come in so many, dealt out by home and ``extra_keys``.
    """
    for key in (*extra_keys, *carry):
        if key not in snapshots.columns:
            raise ValueError(f"unknown column {key}")
    base = snapshots.select(*extra_keys, *carry, "HomeID", "TimeStamp", "TimeZone", "Rooms")
    parts = room_partials(base, READING_MEASURES, carry=(*extra_keys, *carry))
    if partitions:
        parts = parts.repartition(partitions, "HomeID", *extra_keys)
    group = Window.partitionBy(*extra_keys, *GROUP_KEYS)
    averaged = {
        name: F.try_divide(
            F.sum(f"_s_{name}").over(group).cast("double"), F.sum(f"_c_{name}").over(group)
        )
        for name in READING_MEASURES
    }
    out = parts.withColumns({"_g": F.sum("_n").over(group), **averaged}).where(F.col("_g") > 0)
    return with_date_parts(out).select(*extra_keys, *carry, *READING_COLUMNS)


def select_device_batch(snapshots: DataFrame, devices: DataFrame, column: str = "MacAddress") -> DataFrame:
    """Keeps snapshots whose device is listed; a device listed several times keeps its rows once."""
    listed = devices.select(F.col(column).alias("_device")).where(F.col("_device").isNotNull())
    tagged = with_device(snapshots)
    return tagged.join(listed, tagged["device"] == listed["_device"], "left_semi")


def derive_date_parts(snapshots: DataFrame) -> DataFrame:
    """Distinct non-null epoch timestamps with their UTC ``DateTime``, ``Year``, ``Month`` and ``Day``."""
    stamps = snapshots.select("TimeStamp").where(F.col("TimeStamp").isNotNull()).distinct()
    return with_date_parts(stamps)
