"""Fact-feed jobs compared with their DuckDB reference queries."""

from __future__ import annotations

import pytest

from lakeintake.plans import facts as P
from tests.compare import assert_same, duck_rows


def profiled_rows(spark, tables):
    return P.profile_columns(P.fact_rows(spark, tables))


CASES = [
    (P.dq_null_split, P.DQ_NULL_SPLIT_SQL),
    (P.dq_column_count, P.DQ_COLUMN_COUNT_SQL),
    (P.dq_required_columns, P.DQ_REQUIRED_COLUMNS_SQL),
    (P.fact_file_audit, P.FACT_FILE_AUDIT_SQL),
    (P.rejects_by_outlet, P.REJECTS_BY_OUTLET_SQL),
    (P.dedup_by_key, P.DEDUP_BY_KEY_SQL),
    (P.dq_sum_threshold, P.DQ_SUM_THRESHOLD_SQL),
    (P.fact_enrichment, P.FACT_ENRICHMENT_SQL),
    (P.load_fact_job, P.LOAD_FACT_SQL),
    (P.outlet_area_sales, P.OUTLET_AREA_SALES_SQL),
    (P.product_amount_top20, P.PRODUCT_AMOUNT_TOP20_SQL),
    (P.fact_amount_outliers, P.FACT_AMOUNT_OUTLIERS_SQL),
    (P.dimension_gaps, P.DIMENSION_GAPS_SQL),
    (profiled_rows, P.PROFILE_FACT_FILES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_reference_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_top_products_bounds(spark, request, folder):
    tables = request.getfixturevalue(folder)
    got = {r["B"]: r["rows_estimate"] for r in P.approx_top_products(spark, tables).collect()}
    _, exact = duck_rows(tables, "SELECT B, count(*) FROM fact_rows WHERE B IS NOT NULL GROUP BY B")
    n = sum(c for _, c in exact)
    for b, c in exact:
        if c >= 0.01 * n:
            assert b in got
            assert abs(got[b] - c) <= 0.001 * n
        if c < 0.009 * n:
            assert b not in got


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_line_sample_bounds_and_repeatable(spark, request, folder):
    tables = request.getfixturevalue(folder)
    first = P.fact_line_sample(spark, tables)
    keys = [(r["source_file"], r["line_no"]) for r in first.collect()]
    assert len(keys) == len(set(keys))
    _, total = duck_rows(tables, "SELECT count(*) FROM fact_rows")
    n = total[0][0]
    sd = (n * 0.01 * 0.99) ** 0.5
    assert abs(len(keys) - 0.01 * n) <= 4 * sd
    again = [(r["source_file"], r["line_no"]) for r in P.fact_line_sample(spark, tables).collect()]
    assert sorted(keys) == sorted(again)
