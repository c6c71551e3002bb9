"""Routing and superseding over the whole delivery table: one path per delivery, one replacement per file."""

from __future__ import annotations

from pyspark.sql import functions as F

from lakeintake.operators.lake import count_superseded
from lakeintake.plans import partners


def test_every_delivery_has_its_own_path(spark, sf001):
    routes = partners.route_files(spark, sf001).select("target", "shared_target", "is_current").toPandas()
    assert routes["target"].is_unique
    assert routes.groupby("shared_target")["is_current"].sum().eq(1).all()


def test_each_lake_file_is_replaced_once(spark, sf001):
    plan = partners.plan_supersede(spark, sf001).toPandas()
    assert len(plan) and plan["replaced_path"].is_unique
    listed = partners.supersede_lake_files(spark, sf001).select(F.explode("files").alias("f")).select("f.*").toPandas()
    assert set(map(tuple, listed.to_numpy())) == set(zip(plan["replaced_path"], plan["trash_path"]))


def test_deep_and_empty_folders_are_present(spark):
    rows = [("/lake/a/b/c/x.csv", "/lake/a/b/c", "x.csv", True), ("/lake/e", "/lake", "e", False)]
    listing = spark.createDataFrame(rows, "path string, directory string, name string, is_file boolean")
    targets = spark.createDataFrame([("/lake/a",), ("/lake/e",), ("/lake/none",)], "target_dir string")
    got = {r.target_dir: (r.folder_exists, r.replaced, r.kept) for r in count_superseded(targets, listing).collect()}
    assert got == {"/lake/a": (True, 0, 1), "/lake/e": (True, 0, 0), "/lake/none": (False, 0, 0)}
