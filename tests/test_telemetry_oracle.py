"""Telemetry jobs compared with their DuckDB reference queries on the scale and the odd tables."""

from __future__ import annotations

import pytest

from lakeintake.operators.telemetry import with_device
from lakeintake.plans import climate as C
from lakeintake.plans import ingest as I
from lakeintake.plans import telemetry as P
from lakeintake.plans.sql_fragments import duck_truncated_int
from tests.compare import assert_same, duck_rows


def landed_devices(spark, tables):
    return P.landed_devices(with_device(P.snapshots(spark, tables)))


CASES = [
    (P.flatten_rooms, P.FLATTEN_ROOMS_SQL),
    (P.flatten_measurements, P.FLATTEN_MEASUREMENTS_SQL),
    (P.pivot_measurements, P.PIVOT_MEASUREMENTS_SQL),
    (P.room_readings, P.ROOM_READINGS_SQL),
    (P.derive_date_parts, P.DERIVE_DATE_PARTS_SQL),
    (P.select_device_batch, P.SELECT_DEVICE_BATCH_SQL),
    (landed_devices, P.SNAPSHOT_DEVICES_SQL),
    (P.device_batch_list, P.DEVICE_BATCH_LIST_SQL),
    (P.telemetry_run_log, P.TELEMETRY_RUN_LOG_SQL),
    (I.telemetry_run_log, P.TELEMETRY_RUN_LOG_SQL),
    (P.device_batch_coverage, P.DEVICE_BATCH_COVERAGE_SQL),
    (P.daily_room_climate, P.DAILY_ROOM_CLIMATE_SQL),
    (P.heating_gap_by_home, P.HEATING_GAP_BY_HOME_SQL),
    (P.temperature_anomalies, P.TEMPERATURE_ANOMALIES_SQL),
    (P.boiler_output_model, P.BOILER_OUTPUT_MODEL_SQL),
    (P.snapshot_quality_report, P.SNAPSHOT_QUALITY_REPORT_SQL),
    (P.unparseable_measurements, P.UNPARSEABLE_MEASUREMENTS_SQL),
    (P.measurement_units, P.MEASUREMENT_UNITS_SQL),
    (P.home_timezone_conflicts, P.HOME_TIMEZONE_CONFLICTS_SQL),
    (P.reading_gaps, P.READING_GAPS_SQL),
    (C.room_mode_periods, C.ROOM_MODE_PERIODS_SQL),
    (C.region_daily_climate, C.REGION_DAILY_CLIMATE_SQL),
    (C.revise_daily_climate, C.REVISE_DAILY_CLIMATE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_daily_homes_within_five_percent(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {str(r["day"]): r["homes"] for r in P.approx_daily_homes(spark, tables).collect()}
    _, exact = duck_rows(
        tables,
        "SELECT CAST(make_timestamp(TimeStamp * 1000000) AS DATE)::VARCHAR, count(DISTINCT HomeID) "
        "FROM home_snapshots WHERE TimeStamp IS NOT NULL GROUP BY 1",
    )
    assert set(got) == {d for d, _ in exact}
    for day, n in exact:
        assert abs(got[day] - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_approx_quantiles_rank_bounds(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r["HomeID"]: r for r in P.approx_temperature_quantiles(spark, tables).collect()}
    _, values = duck_rows(
        tables,
        "SELECT HomeID, list_sort(list(v)) FROM (SELECT HomeID, m.Name AS name, "
        + duck_truncated_int("m.Value")
        + " AS v FROM (SELECT HomeID, unnest(r.Measurements) AS m FROM (SELECT HomeID, unnest(Rooms) AS r "
        "FROM home_snapshots WHERE HomeID IS NOT NULL))) WHERE name = 'MeasuredTemperature' AND v IS NOT NULL "
        "GROUP BY HomeID",
    )
    assert set(got) == {h for h, _ in values}
    for home, vs in values:
        n = len(vs)
        assert got[home]["n"] == n
        slack = max(1, 0.01 * n)
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            ranks = [i + 1 for i, v in enumerate(vs) if v == got[home][col]]
            assert any(abs(r - q * n) <= slack for r in ranks), (home, col)
