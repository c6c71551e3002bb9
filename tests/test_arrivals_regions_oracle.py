"""Arrival and region jobs compared with their DuckDB reference queries."""

from __future__ import annotations

import pytest

from lakeintake.plans import arrivals as A
from tests.compare import assert_same


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_feed_lateness(spark, request, folder):
    tables = request.getfixturevalue(folder)
    assert_same(A.feed_lateness(spark, tables), tables, A.FEED_LATENESS_SQL)
