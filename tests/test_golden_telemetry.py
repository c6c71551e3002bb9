"""Hand-traced telemetry cases: value parsing, group averages, dropped rows and date parts."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeintake.functions.numbers import truncated_int
from lakeintake.operators import telemetry as T
from lakeintake.plans import telemetry
from lakeintake.sources.snapshots import SNAPSHOT_SCHEMA, device_of, read_snapshot_json

LANDED = "source_file string, arrived_at timestamp, " + SNAPSHOT_SCHEMA.simpleString()[7:-1].replace(":", " ")


@pytest.mark.parametrize(
    "text,expected",
    [
        ("21.7", 21),
        ("22.9", 22),
        ("-0.5", 0),
        ("-7.2", -7),
        ("+3.9", 3),
        ("20", 20),
        (" 21.5 ", 21),
        ("21.5\t", 21),
        ("n/a", None),
        ("", None),
        ("22,5", None),
        ("1e2", None),
        (".5", None),
        ("21.", None),
        ("99999999999", None),
        (None, None),
    ],
)
def test_truncated_int(spark, text, expected):
    df = spark.createDataFrame([(text,)], "v string")
    assert df.select(truncated_int(F.col("v"))).first()[0] == expected


def _m(name, value):
    return {"Name": name, "Value": value, "Unit": "C"}


def _room(name, room_id, ms):
    return {"Name": name, "RoomID": room_id, "Measurements": ms, "mode": "auto", "setpointOrigin": "schedule"}


def _snap(home, ts, rooms, device="M1"):
    return {
        "source_file": f"/landing/rts/{device}/2024/01/01/snap.json",
        "arrived_at": dt.datetime(2024, 1, 1, 0, 5),
        "HomeID": home,
        "TimeStamp": ts,
        "TimeZone": "Europe/London",
        "Rooms": rooms,
    }


@pytest.fixture
def snaps(spark):
    rows = [
        _snap("H1", 1704067200, [_room("Room0", "R0", [_m("MeasuredTemperature", "21.7"), _m("MeasuredTemperature", "22.9")])]),
        _snap("H2", 1704067200, [_room("Room0", "R0", [_m("MeasuredTemperature", "20"), _m("MeasuredTemperature", "n/a")])]),
        _snap(
            "H3",
            1704067200,
            [_room("Room0", "R0", [_m("SetPoint", "10")]), _room("Room0", "R2", [_m("SetPoint", "20")])],
        ),
        _snap("H4", 1704067200, [_room("Room1", "R1", [_m("Humidity", "55")])]),
        _snap("H5", 1704067200, [_room("Room1", "R1", [])]),
        _snap("H6", 1704067200, [_room(None, "R1", [_m("SetPoint", "20")])]),
        _snap("H7", 1704067200, []),
        _snap("H8", 1704067200, None),
        _snap(None, 1704067200, [_room("Room0", "R0", [_m("SetPoint", "20")])]),
        _snap("H9", None, [_room("Room0", "R0", [_m("SetPoint", "20")])]),
        # an exact repeat: it feeds the mean again and keeps its own row
        _snap("H1", 1704067200, [_room("Room0", "R0", [_m("MeasuredTemperature", "21.7"), _m("MeasuredTemperature", "22.9")])]),
        # the lower-case name is a different measurement kind
        _snap("H10", 1704067200, [_room("Room0", "R0", [_m("setpoint", "20"), _m("BoilerOutput", "40")])]),
    ]
    return spark.createDataFrame(rows, LANDED)


def test_room_readings_golden(snaps):
    rows = T.room_readings(snaps).collect()
    by_home = {}
    for r in rows:
        by_home.setdefault(r["HomeID"], []).append(r)
    assert [r["MeasuredTemperature"] for r in by_home["H1"]] == [21.5, 21.5]
    assert by_home["H2"][0]["MeasuredTemperature"] == 20.0
    assert sorted((r["RoomID"], r["SetPoint"]) for r in by_home["H3"]) == [("R0", 15.0), ("R2", 15.0)]
    h4 = by_home["H4"][0]
    assert (h4["BoilerOutput"], h4["MeasuredTemperature"], h4["SetPoint"]) == (None, None, None)
    assert by_home["H10"][0]["SetPoint"] is None and by_home["H10"][0]["BoilerOutput"] == 40.0
    for missing in ("H5", "H6", "H7", "H8", "H9", None):
        assert missing not in by_home
    r = by_home["H1"][0]
    assert (r["DateTime"], r["Year"], r["Month"], r["Day"]) == ("2024-01-01 00:00:00", 2024, 1, 1)
    assert len(rows) == 7


def test_date_parts_ignore_session_zone(spark, snaps):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        r = T.derive_date_parts(snaps).collect()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (r["DateTime"], r["Year"], r["Month"], r["Day"]) == ("2024-01-01 00:00:00", 2024, 1, 1)


def test_pivot_equals_readings_averages(snaps):
    pivot = {(r["HomeID"], r["RoomName"]): r for r in T.pivot_measurements(snaps).collect()}
    for r in T.room_readings(snaps).collect():
        p = pivot[(r["HomeID"], r["RoomName"])]
        assert (p["BoilerOutput"], p["MeasuredTemperature"], p["SetPoint"]) == (
            r["BoilerOutput"],
            r["MeasuredTemperature"],
            r["SetPoint"],
        )


def test_readings_do_not_depend_on_partitioning(snaps):
    one = sorted(T.room_readings(snaps.coalesce(1)).collect())
    many = sorted(T.room_readings(snaps.repartition(7)).collect())
    assert one == many


def test_json_landing_reader(spark):
    root = tempfile.mkdtemp(prefix="landing-")
    # Two made-up devices (Hadoop paths cannot hold ":", so ids use "-"); one file is malformed.
    layout = {
        "AA-01/2024/01/01/snap-1.json": {"HomeID": "H1", "TimeStamp": 1704067200, "TimeZone": "UTC",
                                          "Rooms": [_room("Room0", "R0", [_m("SetPoint", "20")])]},
        "AA-02/2024/01/02/snap-2.json": {"HomeID": "H2", "TimeStamp": 1704153600, "TimeZone": "UTC",
                                          "Rooms": [_room("Room1", "R1", [_m("SetPoint", "18.5")])]},
    }
    for rel, record in layout.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(json.dumps(record) + "\n")
    bad = os.path.join(root, "AA-02/2024/01/03/snap-3.json")
    os.makedirs(os.path.dirname(bad), exist_ok=True)
    with open(bad, "w") as fh:
        fh.write("{not json\n")
    snaps = read_snapshot_json(spark, root)
    devices = sorted(r[0] for r in snaps.select(device_of(F.col("source_file"), "/" + os.path.basename(root) + "/")).collect())
    assert devices == ["AA-01", "AA-02", "AA-02"]
    readings = T.room_readings(snaps).collect()
    assert sorted((r["HomeID"], r["SetPoint"]) for r in readings) == [("H1", 20.0), ("H2", 18.0)]


def test_measurements_as_doubles(snaps):
    values = {
        (r["HomeID"], r["value_text"]): r["value"]
        for r in T.flatten_measurements(snaps, value_type="double").collect()
    }
    assert values[("H1", "21.7")] == 21.7
    assert values[("H2", "n/a")] is None
    assert values[("H10", "40")] == 40.0


def test_larger_tables_are_averaged_in_more_partitions(snaps, monkeypatch):
    before = sorted(map(str, telemetry.daily_climate(snaps).collect()))
    monkeypatch.setattr(telemetry, "SNAPSHOTS_IN_TASK", 1)
    many = snaps.unionByName(snaps).unionByName(snaps).unionByName(snaps).unionByName(snaps)
    daily = telemetry.daily_climate(many)
    assert daily._jdf.queryExecution().executedPlan().toString().count(f", {many.count()}), REPARTITION_BY_NUM") == 1
    assert daily.count() == len(before)
