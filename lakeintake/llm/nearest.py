"""Approximate nearest neighbours by inner product: multiprobe p-stable hashing with exact reranking.

Each hash table projects vectors onto a few Gaussian directions and cuts every projection into intervals;
a bucket is one interval per direction. A query visits buckets in the order in which they are likely to
hold a neighbour, until that likelihood is high enough. Candidates of all tables are ranked by their exact
inner product. A query that met too few of them goes on to all other buckets.

Vectors are scaled to the longest one and get one more component that fills them up to unit length, so the
largest inner product is the smallest distance.
"""

from __future__ import annotations

from itertools import product
from math import erf, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeintake.llm.vectors import matrix, row_products, usable_vectors
from lakeintake.session import work_dir

TABLES, DIRECTIONS, INTERVALS, WIDTH = 2, 2, 5, 0.9
COSINES = (0.35, 0.7, 0.95)  # how near a neighbour may be: each must be found as often
FOUND_PER_TABLE = 0.77
BLOCK_ROWS = 8192
ROUNDING = 1e-9


class Buckets:
    """Hash tables for vectors of one dimension."""

    def __init__(self, dimension: int, longest: float, seed: int = 42):
        random = np.random.default_rng(seed)
        self.longest = longest
        self.directions = random.standard_normal((TABLES, DIRECTIONS, dimension + 1))
        inner = (np.arange(1, INTERVALS) - INTERVALS / 2) * WIDTH
        self.edges = inner + random.uniform(-WIDTH / 2, WIDTH / 2, (TABLES, DIRECTIONS, 1))
        self.cells = np.array(list(product(range(INTERVALS), repeat=DIRECTIONS)))

    def _projected(self, vectors: np.ndarray, table: int) -> np.ndarray:
        return vectors @ self.directions[table].T

    def stored_in(self, vectors: np.ndarray, table: int) -> np.ndarray:
        """The bucket of each vector."""
        unit = vectors / self.longest
        rest = np.sqrt(np.clip(1 - (unit**2).sum(axis=1, keepdims=True), 0, None))
        at = self._projected(np.hstack((unit, rest)), table)
        cells = [np.searchsorted(edges, at[:, i], side="right") for i, edges in enumerate(self.edges[table])]
        return np.ravel_multi_index(cells, (INTERVALS,) * DIRECTIONS)

    def visited_by(self, queries: np.ndarray, table: int) -> list[np.ndarray]:
        """For each query: its buckets by falling chance of success, until enough neighbours are covered."""
        unit = queries / np.linalg.norm(queries, axis=1, keepdims=True)
        at = self._projected(np.hstack((unit, np.zeros((len(unit), 1)))), table)
        chances = []
        for cosine in COSINES:
            chance = np.ones((len(unit), len(self.cells)))
            for i, edges in enumerate(self.edges[table]):
                below = _normal_below((edges - cosine * at[:, i : i + 1]) / sqrt(1 - cosine**2))
                inside = np.diff(below, axis=1, prepend=0, append=1)
                chance *= inside[:, self.cells[:, i]]
            chances.append(chance)
        order = np.argsort(-sum(chances), axis=1)
        covered = np.min([np.cumsum(np.take_along_axis(c, order, axis=1), axis=1) for c in chances], axis=0)
        enough = (covered < FOUND_PER_TABLE).sum(axis=1) + 1
        return [row[:n] for row, n in zip(order, enough)]


_normal_below = np.vectorize(lambda x: (1 + erf(x / sqrt(2))) / 2, otypes=[float])


def _best(queries: pd.DataFrame, rows: pd.DataFrame, k: int) -> pd.DataFrame:
    """Each query's ``k`` nearest rows of one block, ties to the smaller id."""
    found = []
    if len(queries) and len(rows):
        rows = rows.sort_values("id")
        ids, vectors = rows["id"].to_numpy(), matrix(rows["vector"])
        for start in range(0, len(queries), 256):
            part = queries.iloc[start : start + 256]
            asked = matrix(part["vector"])
            scores = asked @ vectors.T
            scores[part["id"].to_numpy()[:, None] == ids] = -np.inf
            border = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
            for i, least in enumerate(border):
                near = np.flatnonzero((scores[i] >= least - ROUNDING) & (scores[i] > -np.inf))
                exact = row_products(vectors[near], asked[i])
                top = np.lexsort((ids[near], -exact))[:k]
                found.append(pd.DataFrame({"query_id": part["id"].iat[i], "vec_id": ids[near][top], "score": exact[top]}))
    columns = {"query_id": np.int64, "vec_id": np.int64, "score": float}
    return pd.concat(found) if found else pd.DataFrame({name: np.empty(0, kind) for name, kind in columns.items()})


def _blocks(counts: DataFrame) -> DataFrame:
    return counts.select("table", "bucket", F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks"))


def nearest(table: DataFrame, id: str, vector: str, is_query: str, k: int) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest rows found for each query.

    A query gets fewer than ``k`` rows only if there are no more.

    ``is_query`` is an SQL condition on ``id``. Vectors that are null, all zero or not finite take no part,
    nor does a row as its own neighbour; an id that occurs in several rows is reported once. Buckets are
    compared in blocks of bounded size, however many equal vectors share a bucket.
    """
    work_dir(table.sparkSession)
    rows = usable_vectors(table, id, vector)
    dimension, longest = rows.agg(F.max(F.size("vector")), F.sqrt(F.max(_square("vector")))).head()
    if dimension is None:
        return table.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    buckets = Buckets(dimension, longest)

    def store(batches):
        for batch in batches:
            for t in range(TABLES):
                yield batch.assign(table=t, bucket=buckets.stored_in(matrix(batch["vector"]), t))

    def visit(batches):
        for batch in batches:
            for t in range(TABLES):
                visits = buckets.visited_by(matrix(batch["vector"]), t)
                yield batch.assign(table=t, bucket=visits).explode("bucket").astype({"bucket": int})

    schema = "id long, vector array<double>, table int, bucket int"
    stored = rows.mapInPandas(store, schema)
    queries = rows.where(F.expr(is_query.format(id="id")))
    ranked = _ranked(stored, queries.mapInPandas(visit, schema), k).checkpoint()
    done = ranked.groupBy("query_id").agg(F.count("*").alias("n")).where(F.col("n") >= k)
    short = queries.join(done, F.col("id") == F.col("query_id"), "left_anti").checkpoint()
    if short.isEmpty():
        return ranked
    every = F.explode(F.sequence(F.lit(0), F.lit(len(buckets.cells) - 1)))
    rest = _ranked(stored.where("table = 0"), short.select("id", "vector", F.lit(0).alias("table"), every.alias("bucket")), k)
    return ranked.join(done, "query_id", "left_semi").unionByName(rest)


def _ranked(stored: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """The ``k`` nearest of the rows stored in the buckets that each query visits."""
    held = _blocks(stored.groupBy("table", "bucket").agg(F.count("*").alias("n"))).withColumnRenamed("blocks", "parts")
    wanted = _blocks(asked.groupBy("table", "bucket").agg(F.count("*").alias("n")))
    plan = F.broadcast(held.join(wanted, ["table", "bucket"]).checkpoint())  # one row per bucket at most

    own_part = F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    own_block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    stored = stored.join(plan, ["table", "bucket"]).withColumn("part", own_part)
    stored = stored.withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    asked = asked.join(plan, ["table", "bucket"]).withColumn("block", own_block)
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    key = ["table", "bucket", "part", "block"]
    found = (
        asked.groupBy(*key)
        .cogroup(stored.groupBy(*key))
        .applyInPandas(lambda q, r: _best(q, r, k), "query_id long, vec_id long, score double")
    )
    found = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _square(vector: str):
    return F.aggregate(vector, F.lit(0.0), lambda total, x: total + x * x)
