"""Physical plan shapes: shuffles, map-side combining, broadcasts of small dimensions and pruning."""

from __future__ import annotations

import re

from lakeintake.operators import quality as Q
from lakeintake.operators import telemetry as T
from lakeintake.plans import facts, telemetry
from lakeintake.session import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\]\n]*)", plan)


def test_enrichment_broadcasts_small_dimensions_and_prunes(spark, sf001):
    plan = _plan(facts.fact_enrichment(spark, sf001))
    assert plan.count("BroadcastHashJoin") == 2
    assert "SortMergeJoin" not in plan
    fact_scan = [s for s in _read_schemas(plan) if "line_no" in s][0]
    assert fact_scan.startswith("struct<source_file:string,line_no:bigint,A:string,B:string>")
    assert "GreaterThan(O,10)" in plan


def test_room_readings_shuffle_once_on_group_key(spark, sf001):
    snaps = read_table(spark, sf001, "home_snapshots").repartition(8)
    plan = _plan(T.room_readings(snaps))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "hashpartitioning(HomeID" in plan


def test_dedup_combines_before_the_shuffle(spark, sf001):
    plan = _plan(Q.dedup_by_key(facts.fact_rows(spark, sf001)))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_min" in plan


def test_nested_fields_are_pruned_at_the_scan(spark, sf001):
    plan = _plan(telemetry.home_timezone_conflicts(spark, sf001))
    assert _read_schemas(plan)[0].startswith("struct<HomeID:string,TimeZone:string>")
    plan = _plan(telemetry.unparseable_measurements(spark, sf001))
    schema = _read_schemas(plan)[0]
    assert "Measurements" in schema and "RoomID" not in schema and "setpointOrigin" not in schema
