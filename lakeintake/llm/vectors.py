"""Which vectors can be compared, and how they reach Python."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, id: str, vector: str) -> DataFrame:
    """``id`` and ``vector`` (array<double>) of rows whose vector has only finite components, not all zero."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = table.select(F.col(id).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    return rows.where(F.coalesce(finite, F.lit(False)) & F.exists("vector", lambda x: x != 0))


def matrix(vectors: pd.Series) -> np.ndarray:
    """One row per vector."""
    return np.stack(vectors.to_numpy()) if len(vectors) else np.zeros((0, 0))


def row_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Inner products of matching rows; equal rows give exactly equal values, whatever their place."""
    return (left * right).sum(axis=1)
