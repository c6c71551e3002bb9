"""Telemetry ingestion: table content, run log, partition counts and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakeintake.plans import ingest as I
from lakeintake.plans.telemetry import snapshots
from lakeintake.session import read_table, run_folder
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ingest_matches_reference(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(I.ingest_telemetry_job(spark, tables), tables, I.INGEST_TELEMETRY_SQL)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_partition_counts(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(I.room_readings_partition_counts(spark, tables), tables, I.ROOM_READINGS_PARTITION_COUNTS_SQL)


def test_run_log_statuses(spark, sf0001):
    out = run_folder(spark, "test_ingest_log")
    # A device that never reports is added to the list (made up for the test).
    devices = read_table(spark, sf0001, "device_batches").unionByName(
        spark.createDataFrame([("00:00:00:00:00:00", "BatchX")], "MacAddress string, batch string")
    )
    log = I.ingest_telemetry(snapshots(spark, sf0001), devices, f"{out}/t", f"{out}/log")
    rows = {(r["device"], r["batch"]): r for r in log.collect()}
    assert rows[("00:00:00:00:00:00", "BatchX")]["status"] == "read_failed"
    assert any(r["status"] == "success" for r in rows.values())
    assert all(r["seconds"] >= 0 for r in rows.values())
    assert len(rows) == devices.select("MacAddress", "batch").distinct().count()


@pytest.mark.parametrize("stops", [[0], [3], [1, 1, 2], [7]])
def test_resume_equals_uninterrupted(spark, sf0001, stops):
    snaps = snapshots(spark, sf0001)
    devices = read_table(spark, sf0001, "device_batches")
    out = run_folder(spark, "test_resume")
    for n in stops:
        with pytest.raises(I.IngestStopped):
            I.resume_ingest(snaps, devices, f"{out}/t", f"{out}/s", 8, stop_after=n)
    log = I.resume_ingest(snaps, devices, f"{out}/t", f"{out}/s", 8)
    again = I.resume_ingest(snaps, devices, f"{out}/t", f"{out}/s", 8)
    assert sorted(log.select("device", "batch", "status").collect()) == sorted(
        again.select("device", "batch", "status").collect()
    )
    assert_same(I.read_readings(spark, f"{out}/t"), sf0001, I.RESUME_TELEMETRY_INGEST_SQL)
    assert log.groupBy("device", "batch").count().where(F.col("count") > 1).count() == 0


def test_failed_append_is_logged(spark, sf0001, monkeypatch):
    def fail(*_):
        raise OSError("made up for the test")

    monkeypatch.setattr(I, "append_readings", fail)
    out = run_folder(spark, "test_write_failed")
    devices = read_table(spark, sf0001, "device_batches")
    log = I.ingest_telemetry(snapshots(spark, sf0001), devices, f"{out}/t", f"{out}/log")
    assert {row.status for row in log.select("status").distinct().collect()} <= {"write_failed", "read_failed"}
    assert not log.where("status = 'write_failed'").isEmpty()
