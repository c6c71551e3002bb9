"""Arrival folders across midnight and daylight saving, nearest-place edges and proximity groups."""

from __future__ import annotations

import datetime as dt
import math
import random
from lakeintake.operators import arrivals as A
from lakeintake.operators import clustering as C

FEEDS = "feed string, root string, file_name string, time_zone string, lag_days int"


def test_expected_folder_uses_local_date(spark):
    feeds = spark.createDataFrame([("F", "/lake/feeds/f", "F.csv", "CET", 1)], FEEDS)
    summer = A.expected_partitions(feeds, dt.datetime(2021, 6, 6, 22, 30)).first()
    winter = A.expected_partitions(feeds, dt.datetime(2021, 1, 6, 22, 30)).first()
    assert summer["expected_folder"] == "/lake/feeds/f/2021/06/06/"
    assert winter["expected_folder"] == "/lake/feeds/f/2021/01/05/"


def test_arrival_flags_and_missing_folder(spark):
    feeds = spark.createDataFrame([("F", "/lake/f", "F.csv", "UTC", 0)], FEEDS)
    listing = spark.createDataFrame(
        [
            ("/lake/f/2024/03/02/F.csv", "/lake/f/2024/03/02", "F.csv", 1, dt.datetime(2024, 3, 2, 5), True),
            ("/lake/f/2024/03/03/f.csv", "/lake/f/2024/03/03", "f.csv", 1, dt.datetime(2024, 3, 3, 5), True),
        ],
        "path string, directory string, name string, size bigint, modified_at timestamp, is_file boolean",
    )
    runs = A.feed_runs(feeds, dt.datetime(2024, 3, 2, 6), dt.datetime(2024, 3, 4, 6))
    got = {str(r["run_date"]): r["arrived"] for r in A.check_arrivals(runs, listing).collect()}
    assert got == {"2024-03-02": "Y", "2024-03-03": "N", "2024-03-04": "N"}


def test_late_drop_deadline_follows_daylight_saving(spark):
    feeds = spark.createDataFrame([("F", "/lake/f", "F.csv", "America/New_York", 1)], FEEDS)
    listing = spark.createDataFrame(
        [
            # 2024-03-10 is the US spring-forward day: 08:00 local on 03-10 is 12:00 UTC.
            ("/lake/f/2024/03/09/F.csv", "/lake/f/2024/03/09", "F.csv", 1, dt.datetime(2024, 3, 10, 12, 30), True),
            ("/lake/f/2024/03/08/F.csv", "/lake/f/2024/03/08", "F.csv", 1, dt.datetime(2024, 3, 9, 12, 30), True),
            ("/lake/f/2024/02/30/F.csv", "/lake/f/2024/02/30", "F.csv", 1, dt.datetime(2024, 3, 1, 12, 30), True),
        ],
        "path string, directory string, name string, size bigint, modified_at timestamp, is_file boolean",
    )
    got = {str(r["folder_date"]): (r["deadline"], r["late"]) for r in A.late_drops(feeds, listing).collect()}
    assert got["2024-03-09"] == (dt.datetime(2024, 3, 10, 12, 0), True)
    assert got["2024-03-08"] == (dt.datetime(2024, 3, 9, 13, 0), False)
    assert "2024-02-30" not in got and len(got) == 2


def test_groups_form_without_broadcasts(spark):
    points = spark.range(300).selectExpr("id", "CAST(id % 30 AS double) AS lat", "id * 0.00001 AS lon")
    groups = C.proximity_groups(points, 1000.0)
    assert {row.group_size for row in groups.collect()} == {10}
    assert "Broadcast" not in groups._jdf.queryExecution().executedPlan().toString()


def test_larger_tables_are_compared_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(C, "POINTS_IN_TASK", 10)
    compared = []
    link_edges = C._link_edges
    monkeypatch.setattr(C, "_link_edges", lambda *given: compared.append(link_edges(*given)) or compared[-1])
    points = spark.range(300).selectExpr("id", "CAST(id % 30 AS double) AS lat", "id * 0.00001 AS lon")
    assert {row.group_size for row in C.proximity_groups(points, 1000.0).collect()} == {10}
    assert compared[0]._jdf.queryExecution().executedPlan().toString().count(", 30), REPARTITION_BY_NUM") == 2
