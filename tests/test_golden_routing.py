"""Hand-traced routing cases: every naming rule and template, restatement renames and superseding."""

from __future__ import annotations

import datetime as dt

import pytest
from lakeintake.operators import versions as V
from lakeintake.plans.partners import route

E = "1700000000"

# (folder, name, expected path); "{name}" stands for the delivery's own name.
CASES = [
    ("retailer", "id=1-cc=UK-Shop1-Sales-Daily=20210315", f"retailer/shop1/sales/daily/2021/03/15/shop1_{E}.csv"),
    ("retailer", "id=1-cc=UK-Shop1-Sales-Daily=20210315.csv", f"retailer/shop1/sales/daily/2021/03/15/shop1_{E}.csv"),
    ("retailer", "id=1-src=Shop1-Stock=20210315.csv", f"retailer/shop1/stock/2021/03/15/shop1_{E}.csv"),
    ("retailer", "id=1-cc=UK-History-Shop1-Sales-Weekly=-20210315-01", f"retailer/history/shop1/sales/weekly/2021/03/15/shop1_{E}.csv"),
    ("retailer", "id=1-cc=UK-Live-Shop1-Sales-Weekly2=20210315-01", f"retailer/shop1/sales/weekly2/2021/03/15/shop1_{E}.csv"),
    ("retailer", "id=1-cc=UK-History-Shop1-Sales-Daily=20210315-", f"retailer/history/shop1/sales/daily/2021/03/15/shop1_{E}.csv"),
    ("retailer", "id=1-cc=UK-History-Shop1-Sales-Daily=20210315-.csv", f"retailer/history/shop1/sales/daily/2021/03/15/shop1_{E}.csv"),
    ("retailer", "id=1-cc=UK-History-Shop1-Sales-Daily=1-20210315093000.csv", f"retailer/history/shop1/sales/daily/2021/03/15/shop1_{E}.csv"),
    ("pqr", "x_y_Shop1_Web_Clicks_1_202103150930", f"pqr/shop1/clicks/2021/03/15/shop1_{E}0930.csv"),
    ("mio", "x_y_Shop1_Web_Clicks_1_202103150930", f"mio/web/clicks/2021/03/15/web_{E}0930.csv"),
    ("pqr", "hist_y_Shop1_Clicks_1_202103150930", f"pqr/history/shop1/clicks/2021/03/15/shop1_{E}.csv"),
    ("cdd", "x_y_Shop1_Clicks_1_20210315", f"cdd/shop1/Clicks/2021/03/15/shop1_{E}.csv"),
    ("retailer", "id=1-cc=UK-History-Shop1-Sales-202110Weekly=20210315", f"retailer/shop1/sales/weekly/2021/03/08/shop1_{E}.csv"),
    ("retailer", "id=1-cc=UK-Shop2-Sales-202110Weekly=20210315", f"retailer/mart/pos/weekly2/2021/03/15/mart_{E}.csv"),
    ("retailer", "id=1-cc=UK-History-Shop2-Sales-20210301Daily=20210315", f"retailer/mart/pos/daily/2021/03/08/mart_{E}.csv"),
    ("retailer", "notes20210315.txt", "retailer/failed_files/{name}"),
    ("retailer", "id=1-cc=UK-Shop1-Sales-202199Weekly=20210315", "retailer/failed_files/{name}"),
    ("retailer", "id=1-cc=UK-Shop1-Sales-Daily=20210231", "retailer/failed_files/{name}"),
    ("cdd", "x_y_Shop1_CDD_1_20210315", f"cdd/shop1/Data/2021/03/15/shop1_{E}.csv"),
]

RULES = "retailer string, output_name string, calendar_name string, frequency string, date_offset string, type_map array<struct<file_type:string,new_file_type:string>>"


@pytest.fixture
def calendar(spark):
    return spark.createDataFrame([("SHOP1", "202110", "08/03/2021")], "retailer string, year_week string, date string")


@pytest.fixture
def rules(spark):
    return spark.createDataFrame(
        [("Shop2", "Mart", "Shop1", "Weekly2", "Week_1", [("Sales", "Pos")])], RULES
    )


def _files(spark, cases):
    rows = [
        (f"/landing/{folder}/{name}", folder, name, 10, dt.datetime(2023, 11, 1))
        for folder, name, _ in cases
    ]
    return spark.createDataFrame(rows, "path string, folder string, name string, size bigint, modified_at timestamp")


@pytest.mark.parametrize("case", range(len(CASES)))
def test_golden_route_alone(spark, calendar, rules, case):
    folder, name, expected = CASES[case]
    got = route(_files(spark, [CASES[case]]), calendar, rules).first()
    assert got["target"] == expected.format(name=name)
    assert got["failed"] == ("failed_files" in expected)


def test_all_routes_together(spark, calendar, rules):
    routes = route(_files(spark, CASES), calendar, rules).collect()
    got = {(r["folder"], r["name"]): r["shared_target"] for r in routes}
    for folder, name, expected in CASES:
        assert got[(folder, name)] == expected.format(name=name)
    assert len({r["target"] for r in routes}) == len(CASES)


def test_failure_reasons(spark, calendar, rules):
    got = {r["name"]: r["reason"] for r in route(_files(spark, CASES), calendar, rules).collect()}
    assert got["notes20210315.txt"] == "no_rule"
    assert got["id=1-cc=UK-Shop1-Sales-202199Weekly=20210315"] == "calendar_miss"
    assert got["id=1-cc=UK-Shop1-Sales-Daily=20210231"] == "impossible_date"


def test_latest_versions_ties_and_unrestated(spark):
    base = "id=1-cc=UK-History-Shop2-Sales-20210301Daily"
    names = spark.createDataFrame(
        [(base + "=20210315",), (base + "=20210320",), (base + "=-20210320.csv",), ("id=1-cc=UK-Shop1-Sales-Daily=20210315",)],
        "name string",
    )
    got = {r["name"]: r["process_ind"] for r in V.flag_latest_version(names).collect()}
    assert got == {base + "=20210315": "N", base + "=20210320": "Y", base + "=-20210320.csv": "Y"}


def test_marker_counting_rules(spark):
    names = spark.createDataFrame(
        [("a-Daily=1-Weekly3=2",), ("a-Daily=1-Daily=2",), ("plain",), ("x-Weekly=+'20210315'-",)], "name string"
    )
    got = {r["name"]: (r["marker"], r["series"], r["date"]) for r in V.with_versions(names).collect()}
    assert got["a-Daily=1-Weekly3=2"] == ("Weekly3=", "a-Daily=1-Weekly3=", "2")
    assert got["a-Daily=1-Daily=2"] == (None, "a-Daily=1-Daily=2", "")
    assert got["plain"] == (None, "plain", "")
    assert got["x-Weekly=+'20210315'-"] == ("Weekly=", "x-Weekly=", "20210315")
