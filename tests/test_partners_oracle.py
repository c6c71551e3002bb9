"""Partner-delivery jobs compared with their DuckDB reference queries."""

from __future__ import annotations

import pytest

from lakeintake.plans import partners as P
from tests.compare import assert_same, duck_rows

CASES = [
    (P.csv_deliveries, P.CSV_DELIVERIES_SQL),
    (P.extract_file_versions, P.EXTRACT_FILE_VERSIONS_SQL),
    (P.classify_restatements, P.CLASSIFY_RESTATEMENTS_SQL),
    (P.flag_latest_version, P.FLAG_LATEST_VERSION_SQL),
    (P.count_versions, P.COUNT_VERSIONS_SQL),
    (P.select_latest_files, P.SELECT_LATEST_FILES_SQL),
    (P.restatement_summary, P.RESTATEMENT_SUMMARY_SQL),
    (P.parse_retail_calendar, P.PARSE_RETAIL_CALENDAR_SQL),
    (P.calendar_coverage, P.CALENDAR_COVERAGE_SQL),
    (P.resolve_retailer_rules, P.RESOLVE_RETAILER_RULES_SQL),
    (P.lookup_week_date, P.LOOKUP_WEEK_DATE_SQL),
    (P.rewrite_daily_names, P.REWRITE_DAILY_NAMES_SQL),
    (P.classify_underscore_names, P.CLASSIFY_UNDERSCORE_NAMES_SQL),
    (P.route_short_folder_files, P.ROUTE_SHORT_FOLDER_FILES_SQL),
    (P.lake_trash_paths, P.LAKE_TRASH_PATHS_SQL),
    (P.manifest_from_paths, P.MANIFEST_FROM_PATHS_SQL),
    (P.partner_delivery_volume, P.PARTNER_DELIVERY_VOLUME_SQL),
    (P.duplicate_deliveries, P.DUPLICATE_DELIVERIES_SQL),
    (P.lake_partner_volume, P.LAKE_PARTNER_VOLUME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_route_outcomes_cover_every_delivery(spark, request, folder):
    tables = request.getfixturevalue(folder)
    outcomes = P.route_outcomes(spark, tables).collect()
    routes = P.route_files(spark, tables)
    assert sum(r["deliveries"] for r in outcomes) == routes.count()
    assert all((r["reason"] is None) == (not r["failed"]) for r in outcomes)
    _, distinct_paths = duck_rows(tables, "SELECT count(DISTINCT path) FROM partner_files WHERE is_file")
    assert routes.count() == distinct_paths[0][0]
