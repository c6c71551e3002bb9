"""Whitening against an eigendecomposition of the whole table."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeintake.llm import whitening

SCHEMA = "vec_id long, vector array<double>, entries int, size int"


def table_of(spark, vectors):
    rows = [(i, None if v is None else [x if x is None else float(x) for x in v], 1, 2) for i, v in enumerate(vectors)]
    return whitening.fixed_point(spark.createDataFrame(rows, SCHEMA), "vector", 8)


def expected(vectors, components):
    entries = np.floor(8 * np.array(vectors))
    apart = entries - entries.mean(axis=0)
    values, directions = np.linalg.eigh(apart.T @ apart / len(apart))
    values, directions = values[::-1][:components], directions[:, ::-1][:, :components]
    return apart @ directions / np.sqrt(values), values


def test_components_equal_an_eigendecomposition(spark):
    random = np.random.default_rng(2)
    vectors = random.standard_normal((500, 9)) @ random.standard_normal((9, 9)) + 10_000
    vectors[100:150] = vectors[100]
    odd = [None, [], [float("nan")] * 9, [None] + [1.0] * 8, [float("inf")] * 9, [1.0] * 8, [1e300] * 9]
    rows, model = whitening.fit(table_of(spark, [*vectors.tolist(), *odd]), "entries", 5)
    rows = rows.withColumn("white", whitening.whitened(F.col("entries"), model))
    rows = rows.withColumn("apart", whitening.squared_distance(F.col("entries"), model))
    found = rows.orderBy("vec_id").toPandas()
    assert found["vec_id"].tolist() == list(range(500)) and model.count == 500
    white, values = expected(vectors, 5)
    got = np.stack(found["white"])
    assert np.allclose(got * np.sign((got * white).sum(axis=0)), white, rtol=0, atol=1e-8)
    assert np.allclose(model.variances, values) and whitening.identity_error(rows, "white", 5) < 1e-10
    whole = np.floor(8 * vectors).astype(int)
    apart = 500 * whole - whole.sum(axis=0)
    assert [int(x) for x in found["apart"]] == (apart**2).sum(axis=1).tolist()


@pytest.mark.parametrize("size", [1, 2, 5, 8])
def test_rotation_ends_with_orthogonal_columns(size):
    random = np.random.default_rng(size)
    factor = random.standard_normal((8, size)) * 10.0 ** -np.arange(size)
    matrix = factor @ factor.T
    triangular = whitening.pivoted_factor(matrix)
    assert triangular.shape == (8, size) and np.allclose(triangular @ triangular.T, matrix)
    columns = whitening.orthogonal_columns(triangular)
    products = columns.T @ columns
    lengths = np.sqrt(products.diagonal())
    assert np.abs(products / lengths / lengths[:, None] - np.eye(size)).max() < 1e-13
    assert np.allclose(columns @ columns.T, matrix)


def test_directions_without_variance_are_left_out(spark):
    vectors = [[i % 7, 2 * (i % 7), 3, (i // 7) % 5] for i in range(70)]
    rows, model = whitening.fit(table_of(spark, vectors), "entries", 4)
    assert model.components.shape == (2, 4)
    rows = rows.withColumn("white", whitening.whitened(F.col("entries"), model))
    assert whitening.identity_error(rows, "white", 2) < 1e-12


@pytest.mark.parametrize("vectors", [[], [None], [[1.0, 2.0]], [[1.0, 2.0]] * 3])
def test_no_variance_at_all(spark, vectors):
    rows, model = whitening.fit(table_of(spark, vectors), "entries", 4)
    white = rows.select(whitening.whitened(F.col("entries"), model), whitening.squared_distance(F.col("entries"), model))
    assert [tuple(row) for row in white.collect()] == [([], 0)] * sum(v is not None for v in vectors)
    assert whitening.identity_error(rows, "entries", len(model.variances)) == 0
