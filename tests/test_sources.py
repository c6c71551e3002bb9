"""Readers and writers: inferred CSV, file manifests, raw line audits, partitioned appends."""

from __future__ import annotations

import os
import time

from pyspark.sql import functions as F

from lakeintake.operators.quality import FACT_SCHEMA
from lakeintake.plans.telemetry import write_found_measurements
from lakeintake.session import run_folder
from lakeintake.sources import snapshots
from lakeintake.sources.delimited import read_csv_inferred, read_delimited, row_width_audit, write_delimited
from lakeintake.sources.manifest import filter_manifest, scan_file_manifest
from lakeintake.sources.snapshots import SNAPSHOT_SCHEMA, encoded_device_of, read_snapshot_json


def test_inferred_csv_device_list(spark):
    folder = run_folder(spark, "test_csv")
    os.makedirs(folder)
    with open(os.path.join(folder, "batch.csv"), "w") as fh:
        # Made-up device ids, with a repeat and a space-prefixed id kept as given.
        fh.write("MacAddress,batch\nAA-01,Batch1\nAA-01,Batch1\n AA-02,Batch2\n")
    df = read_csv_inferred(spark, folder)
    assert df.columns == ["MacAddress", "batch"]
    assert sorted(tuple(r) for r in df.collect()) == [(" AA-02", "Batch2"), ("AA-01", "Batch1"), ("AA-01", "Batch1")]


def test_manifest_lists_without_reading(spark):
    root = run_folder(spark, "test_manifest")
    layout = {"retailer/a/x.csv": "1,2\n", "retailer/a/X.CSV": "1\n", "pqr/b/c/y.txt": "hello\n"}
    for rel, text in layout.items():
        path = os.path.join(root, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w") as fh:
            fh.write(text)
    manifest = scan_file_manifest(spark, root)
    got = {r["name"]: (r["folder"], r["size"], r["directory"].endswith(os.path.dirname(k))) for k in layout for r in manifest.where(F.col("path").endswith(k)).collect()}
    assert got == {"x.csv": ("retailer", 4, True), "X.CSV": ("retailer", 2, True), "y.txt": ("pqr", 6, True)}
    assert [r["name"] for r in filter_manifest(manifest, suffix=".csv").collect()] == ["x.csv"]
    assert sorted(r["name"] for r in filter_manifest(manifest, contains="x.").collect()) == ["x.csv"]
    assert [r["name"] for r in filter_manifest(manifest, equals="y.txt").collect()] == ["y.txt"]


def test_row_width_audit(spark):
    folder = run_folder(spark, "test_widths")
    os.makedirs(folder)
    with open(os.path.join(folder, "f1.tsv"), "w") as fh:
        fh.write("A\tB\tC\n1\t2\t3\n1\t2\n1\t2\t3\t\n1\t\t3\n")
    got = row_width_audit(spark, folder, "\t", 3).first()
    assert (got["lines"], got["wrong_width"]) == (4, 2)


def test_delimited_text_survives_writing_and_reading(spark):
    texts = [" outer ", 'a "quoted" word', "tab\there", "two\nlines", "two\r\nlines", "back\\", '\\"', "", None, "#1"]
    rows = [(text, "b", float("nan"), None, *[1.5] * 6) for text in texts]
    folder = run_folder(spark, "delimited")
    write_delimited(spark.createDataFrame(rows, FACT_SCHEMA), folder)
    got = read_delimited(spark, folder, FACT_SCHEMA, line_breaks=True)
    assert {r["A"] for r in got.collect()} == set(texts)
    assert got.where("isnan(C) AND D IS NULL AND J = 1.5").count() == len(texts)


def _landed(spark, rows):
    """Snapshots made up for the test, as JSON below a percent-encoded device folder."""
    folder = f"{run_folder(spark, 'landing')}/snapshots"
    table = spark.createDataFrame(rows, SNAPSHOT_SCHEMA).withColumn("device", F.lit("aa:0+%"))
    parts = {name: F.lit(1) for name in ("year", "month", "day")}
    table.withColumns(parts).write.partitionBy("device", *parts).json(folder)
    return folder


def test_measurement_names_are_found_in_the_files(spark):
    def room(name, *measurements):
        return (name, "r1", [(n, v, None) for n, v in measurements], None, None)

    rows = [
        ("h1", 1, None, [room("Hall", ("Temp", "21.7"), ("temp", "5"), (" Temp", "x"), (None, "1"))]),
        ("h1", 1, None, [room("Hall", ("Temp", "22"))]),
        ("h1", 2, None, [room("Hall", ("Temp", "10"), ("a.`b`", "1"))]),
        (None, 2, None, [room("Hall", ("only here", "10"))]),
        ("h2", 3, None, None),
        (None, None, None, []),
    ]
    folder = _landed(spark, rows)
    found = write_found_measurements(spark, folder, f"{run_folder(spark, 'wide')}/table")
    assert {tuple(r) for r in found.collect()} == {
        ("Temp", 2, 15.75),
        ("temp", 1, 5.0),
        (" Temp", 0, None),
        ("a.`b`", 1, 1.0),
        ("only here", 0, None),
    }
    device = encoded_device_of(F.col("source_file"), "/snapshots/device=")
    assert {r[0] for r in read_snapshot_json(spark, folder).select(device).collect()} == {"aa:0+%"}


def test_no_measurement_names(spark):
    folder = _landed(spark, [("h1", 1, None, None)])
    assert write_found_measurements(spark, folder, f"{run_folder(spark, 'wide')}/table").count() == 0


def test_snapshot_files_are_read_as_their_lines_say(spark, tmp_path, monkeypatch):
    """All records are made up for the test, the damaged ones too."""
    day = tmp_path / "rts" / "dev ü#1" / "2024" / "01" / "02"
    day.mkdir(parents=True)
    lines = ['{"HomeID":"a","TimeStamp":"?"}\r\n', " \n", '[{"HomeID":"b"},{"HomeID":"c"}]\r', '{"HomeID":"d"}\n', "{broken\n", "[]\n"]
    text = "".join(lines).encode() + b'{"HomeID":"\xff"}\n' + b'{"HomeID":"e"}\n' * 20
    (day / "snap.json").write_bytes(b"\xef\xbb\xbf" + text)
    for other in ("_snap.json", "snap.txt", "../snap.json"):
        (day / other).write_text('{"HomeID":"no"}')
    for part_bytes in (7, 50, 1_000_000):
        monkeypatch.setattr(snapshots, "PART_BYTES", part_bytes)
        rows = read_snapshot_json(spark, str(tmp_path / "rts")).collect()
        assert sorted(row.HomeID or "" for row in rows) == ["", "", "a", "b", "c", "d", *["e"] * 20]
        assert {row.source_file.rpartition("/rts/")[2] for row in rows} == {"dev%20ü%231/2024/01/02/snap.json"}


def test_many_device_folders_are_read_quickly(spark, tmp_path):
    for i in range(12_000):
        day = tmp_path / f"device-{i}" / "2024" / "01" / "02"
        day.mkdir(parents=True)
        (day / "snap.json").write_text('{"HomeID":"made up"}')
    began = time.monotonic()
    assert read_snapshot_json(spark, str(tmp_path)).where("HomeID = 'made up'").count() == 12_000
    assert time.monotonic() - began < 15
