"""Vector operators against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from lakeintake.llm.near_vectors import near_duplicates
from lakeintake.llm.nearest import nearest

SCHEMA = "vec_id long, embedding array<float>, label int"


@pytest.fixture(scope="module")
def vectors():
    """Random vectors, a tight group, exact copies, and vectors of different lengths."""
    random = np.random.default_rng(3)
    found = random.standard_normal((700, 16)).astype(np.float32)
    found[100:160] = found[100] + 0.02 * random.standard_normal((60, 16))
    found[200:260] = found[200]
    found[300:330] *= 3
    return found


@pytest.fixture(scope="module")
def table(spark, vectors):
    rows = [(i, vector.tolist(), 0) for i, vector in enumerate(vectors)]
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] + [1.0] * 15, [float("inf")] * 16]
    return spark.createDataFrame(rows + [(1000 + i, value, 0) for i, value in enumerate(odd)], SCHEMA)


def test_nearest_reaches_its_recall(table, vectors):
    got = nearest(table, "vec_id", "embedding", "{id} % 20 = 0", k=10).toPandas()
    exact = vectors.astype(float)
    hits = 0
    for query, part in got.sort_values("rank").groupby("query_id"):
        scores = (exact * exact[query]).sum(axis=1)
        assert np.allclose(part["score"], scores[part["vec_id"]], rtol=0, atol=1e-12) and len(part) == 10
        order = np.lexsort((part["vec_id"], -part["score"]))
        assert (order == np.arange(10)).all() and query not in set(part["vec_id"])
        scores[query] = -np.inf
        hits += len(set(np.lexsort((np.arange(700), -scores))[:10]) & set(part["vec_id"]))
    assert got["query_id"].nunique() == 35 and hits >= 0.9 * 350


@pytest.mark.parametrize("count", [2, 15, 21, 400])
def test_queries_find_enough_neighbours(spark, count):
    random = np.random.default_rng(count)
    found = random.standard_normal((count, 16))
    if count == 400:
        found[7] *= 10_000
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(found)], "id long, v array<double>")
    got = nearest(table, "id", "v", "{id} % 5 = 0", k=20).toPandas()
    assert got.groupby("query_id").size().tolist() == [min(20, count - 1)] * len(range(0, count, 5))
    if count <= 21:
        for query, part in got.sort_values("rank").groupby("query_id"):
            order = np.argsort(-(found @ found[query]))
            assert part["vec_id"].tolist() == [i for i in order if i != query]


def test_near_duplicates_equal_brute_force(table, vectors):
    got = near_duplicates(table, "vec_id", "embedding", 0.95).toPandas().set_index("vec_id").sort_index()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    roots = np.arange(700)
    for _ in range(20):
        roots = np.where(linked, roots, 700).min(axis=1)
    assert (got["n_links"][:700] == linked.sum(axis=1) - 1).all()
    assert (got["component_id"][:700] == roots).all()
    assert (got["n_links"][700:] == 0).all() and got["kept"][700:].all()


@pytest.mark.parametrize("others", [6000, 0])
def test_links_inside_a_large_group_are_found(spark, others):
    random = np.random.default_rng(4)
    found = random.standard_normal((3000 + others, 64))
    group = found[:3000]
    group *= random.uniform(0.2, 0.27, (3000, 1)) / np.linalg.norm(group, axis=1, keepdims=True)
    group[:, 0] += 1
    table = spark.createDataFrame([(i, vector.tolist()) for i, vector in enumerate(found)], "id long, v array<double>")
    got = near_duplicates(table, "id", "v", 0.95).toPandas().set_index("id").sort_index()
    unit = group / np.linalg.norm(group, axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum() - 3000
    assert links > 1_000_000 and 0.99 * links <= got["n_links"][:3000].sum() <= links


def test_empty_table(table):
    none = table.where("false")
    assert nearest(none, "vec_id", "embedding", "{id} % 20 = 0", k=5).count() == 0
    assert near_duplicates(none, "vec_id", "embedding", 0.95).count() == 0
