"""Hand-traced fact-feed cases: quarantine, gate, dimension filter, header audit, failure paths."""

from __future__ import annotations

import math
import os
import random
import statistics

import pytest
from pyspark.sql import functions as F

from lakeintake.operators import quality as Q
from lakeintake.plans import facts as P
from lakeintake.sources.delimited import write_delimited, write_quarantine
from lakeintake.session import run_folder
from lakeintake.sources.delimited import file_header_lines, read_delimited, write_delimited

ROWS = "source_file string, header string, line_no bigint, A string, B string, C float, D float, E float, F float, G float, H float, I float, J float"
GOOD_HEADER = "A\tB\tC\tD\tE\tF\tG\tH\tI\tJ"


def _row(file, line, a, b, c=1.0, d=0.1, e=0.2, f=100.0, header=GOOD_HEADER, j=None):
    return (file, header, line, a, b, c, d, e, f, 1.0, 2.0, 3.0, j)


def test_null_and_nan_rules(spark):
    df = spark.createDataFrame(
        [
            _row("f1", 2, "S1", "P1", c=None),
            _row("f1", 3, "S1", "P1", c=float("nan")),
            _row("f1", 4, "S1", "P1", j=None),
            _row("f1", 5, None, "P1"),
            _row("f1", 6, "S1", "P1", e=float("nan")),
        ],
        ROWS,
    )
    good, bad = Q.null_split(df)
    assert sorted(r["line_no"] for r in good.collect()) == [4]
    assert sorted(r["line_no"] for r in bad.collect()) == [2, 3, 5, 6]
    assert good.count() + bad.count() == df.count()


def test_dedup_prefers_non_null_and_numbers_over_nan(spark):
    df = spark.createDataFrame(
        [
            _row("f", 1, "S1", None),
            _row("f", 2, "S1", "P2", c=float("nan")),
            _row("f", 3, "S1", "P2", c=5.0),
            _row("f", 4, None, "P9"),
            _row("f", 5, None, "P1"),
        ],
        ROWS,
    )
    kept = {r["A"]: r for r in Q.dedup_by_key(df, "A", Q.FACT_COLUMNS[1:], Q.FACT_COLUMNS).collect()}
    assert kept["S1"]["B"] == "P2" and kept["S1"]["C"] == 5.0
    assert kept[None]["B"] == "P1"
    once = Q.dedup_by_key(df, "A", Q.FACT_COLUMNS[1:], Q.FACT_COLUMNS)
    twice = Q.dedup_by_key(once, "A", Q.FACT_COLUMNS[1:], Q.FACT_COLUMNS)
    assert sorted(once.collect(), key=repr) == sorted(twice.collect(), key=repr)


def test_gate_boundary_and_failure(spark):
    out = run_folder(spark, "test_gate")
    geo = spark.createDataFrame([("S1", "North")], "A string, M string")
    product = spark.createDataFrame([("P1", 10, "Ten"), ("P2", 11, "Eleven")], "B string, O int, P string")
    rows = spark.createDataFrame(
        [_row("f", 2, "S1", "P1", f=2_000_000.0), _row("f", 3, "S2", "P2", f=2_000_000.0)], ROWS
    )
    staged, report, verdict = P.load_fact(
        rows, geo, product, f"{out}/export", f"{out}/q", f"{out}/staged", inputs=("/nowhere",)
    )
    v = verdict.first()
    assert v["total"] == 10_000_000.0 and v["passed"]
    got = {r["A"]: (r["M"], r["P"], r["F"]) for r in staged.collect()}
    assert got == {"S1": ("North", None, 5_000_000.0), "S2": (None, "Eleven", 5_000_000.0)}
    exported = spark.read.option("sep", "\t").option("header", True).csv(f"{out}/export")
    assert exported.columns == list(P.EXPORT_COLUMNS) and exported.count() == 2

    failing = spark.createDataFrame([_row("g", 2, "S1", "P1", c=None)], ROWS)
    out2 = run_folder(spark, "test_gate_fail")
    staged2, _, verdict2 = P.load_fact(
        failing, geo, product, f"{out2}/export", f"{out2}/q", f"{out2}/staged", inputs=()
    )
    assert staged2.count() == 0 and not verdict2.first()["passed"] and verdict2.first()["total"] is None
    assert not os.path.exists(f"{out2}/export")
    assert spark.read.csv(f"{out2}/q").count() == 1


def test_overlapping_target_is_refused(spark):
    rows = spark.createDataFrame([_row("f", 2, "S1", "P1")], ROWS)
    dim = spark.createDataFrame([], "A string, M string")
    with pytest.raises(ValueError):
        P.load_fact(rows, dim, dim, "/data/in/export", "/tmp/q", "/tmp/s", inputs=("/data/in",))
    with pytest.raises(ValueError):
        P.load_fact(rows, dim, dim, "file:/data/in/export", "/tmp/q", "/tmp/s", inputs=("/data/in",))


def test_exports_keep_outer_spaces(spark):
    out = run_folder(spark, "test_spaces")
    rows = spark.createDataFrame([(" a ", "b ")], "x string, y string")
    write_delimited(rows, f"{out}/export")
    write_quarantine(rows, f"{out}/quarantine")
    assert " a \tb " in [row[0] for row in spark.read.text(f"{out}/export").collect()]
    assert spark.read.text(f"{out}/quarantine").first()[0] == " a ,b "


def test_header_audit_reports_missing_names(spark):
    headers = spark.createDataFrame(
        [("ok", GOOD_HEADER), ("short", "A\tB\tC\tD\tE\tF\tG\tH"), ("lower", "a\tB\tC\tD\tE\tF\tG\tH\tI\tJ"),
         ("trailing", GOOD_HEADER + "\t"), ("extra", GOOD_HEADER + "\tK")],
        "source_file string, header string",
    )
    got = {r["source_file"]: (r["fields"], r["missing"], r["header_ok"]) for r in Q.header_audit(headers).collect()}
    assert got["ok"] == (10, [], True)
    assert got["short"] == (8, ["I", "J"], False)
    assert got["lower"] == (10, ["A"], False)
    assert got["trailing"] == (11, [], False)
    assert got["extra"] == (11, [], False)


def test_exact_group_median_matches_statistics(spark):
    rnd = random.Random(5)
    data = [("hot", float(rnd.randint(0, 50))) for _ in range(501)]
    data += [("even", v) for v in (1.0, 2.0, 3.0, 10.0)] + [("one", 7.0)]
    data += [(f"k{i % 7}", rnd.uniform(-5, 5)) for i in range(200)]
    df = spark.createDataFrame(data, "k string, v double")
    got = {r["k"]: r["median"] for r in Q.exact_group_median(df, ["k"], "v").collect()}
    groups = {}
    for k, v in data:
        groups.setdefault(k, []).append(v)
    for k, vs in groups.items():
        assert math.isclose(got[k], statistics.median(vs), abs_tol=1e-12)


def test_delimited_round_trip_and_headers(spark):
    out = run_folder(spark, "test_tsv")
    df = spark.createDataFrame([("S1", "P1", 1.5, None), ("S2", None, -2.0, 3.25)], "A string, B string, C float, D float")
    write_delimited(df, out, sep="\t", num_files=1)
    back = read_delimited(spark, out, df.schema, sep="\t")
    assert sorted(back.drop("source_file").collect()) == sorted(df.collect())
    headers = file_header_lines(spark, out).collect()
    assert [h["header"] for h in headers] == ["A\tB\tC\tD"]


def test_larger_tables_are_grouped_in_more_partitions(spark, monkeypatch):
    monkeypatch.setattr(Q, "ROWS_IN_TASK", 10)
    rows = spark.createDataFrame([_row("f", i, "S1", f"P{i % 1500}", c=math.nan, d=-0.0 if i < 1500 else 0.0) for i in range(3000)], ROWS)
    shared = Q.shared_out_by_content(rows, Q.FACT_COLUMNS)
    assert shared.rdd.getNumPartitions() == 300
    places = shared.withColumn("task", F.spark_partition_id()).groupBy("B")
    places = places.agg(F.count_distinct("task").alias("n"), F.count_distinct("_content").alias("hashes"))
    assert places.where("n = 1 AND hashes = 1").count() == 1500


def test_medians_use_more_partitions_for_larger_tables(spark, monkeypatch):
    monkeypatch.setattr(Q, "ROWS_IN_TASK", 50)
    values = {"hot": [float(i % 7) for i in range(1500)], "even": [1.0, 2.0, 4.0, 9.0], "one": [3.0]}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v double").repartition(12)
    medians = Q.exact_group_median(rows, ["k"], "v")
    assert {r["k"]: r["median"] for r in medians.collect()} == {k: statistics.median(vs) for k, vs in values.items()}
    assert medians._jdf.queryExecution().executedPlan().toString().count(", 31), REPARTITION_BY_NUM") >= 1
