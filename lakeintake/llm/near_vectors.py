"""Near-duplicate vectors by a pivot permutation index.

A vector is described by its nearest reference points (pivots) in order of nearness. Vectors that lie close
together see nearly the same pivots, so only those that share some are compared, in the lists of vectors
that each pivot keeps.
"""

from __future__ import annotations

from math import ceil, sqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.llm.components import component_roots
from lakeintake.llm.vectors import matrix, usable_vectors
from lakeintake.session import work_dir

NEAREST_PIVOTS, LEAST_SHARED = 8, 2
LEAST_PIVOTS = 32
CANDIDATES = 4  # vectors looked at for each pivot wanted
BLOCK_ROWS = 2048


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def spread_pivots(vectors: np.ndarray, wanted: int, least_cosine: float) -> np.ndarray:
    """Up to ``wanted`` of the vectors, scaled to length 1, of which no two can be linked to one vector.

    Pivots inside one group of near copies would be ranked by noise, and its members would share few of them.
    So the angle between pivots is at least twice that of a link.
    """
    unit = _unit(vectors)
    border = 2 * least_cosine**2 - 1 if least_cosine > 0 else -1.0
    nearest, chosen = np.full(len(unit), -np.inf), []
    for i in range(len(unit)):
        if len(chosen) < wanted and nearest[i] < border or not chosen:
            chosen.append(i)
            nearest = np.maximum(nearest, unit @ unit[i])
    return unit[chosen]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of each vector's nearest pivots, nearest first."""
    return np.argsort(-(_unit(vectors) @ pivots.T), axis=1, kind="stable")[:, :NEAREST_PIVOTS]


def _roots(linked: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Smallest id that each row of a symmetric link matrix reaches."""
    roots = ids
    while True:
        near = np.minimum(roots, np.where(linked, roots, ids.max()).min(axis=1))
        if (near == roots).all():
            return roots
        roots = near


def _links(
    block: pd.DataFrame, pivot: int, first: int, second: int, least_cosine: float, least_shared: int
) -> pd.DataFrame:
    """Links between the parts ``first`` and ``second`` of one pivot's list.

    A pair is counted only in the list of the lowest pivot that both share. Instead of pairs, each row gives
    its number of links and the smallest id that it reaches here.
    """
    block = block.sort_values("id")
    part = block["part"].to_numpy()
    ids, copies, unit = block["id"].to_numpy(), block["copies"].to_numpy(), _unit(matrix(block["vector"]))
    linked = (unit @ unit.T >= least_cosine) & (ids[:, None] != ids)
    if first != second:
        linked &= part[:, None] != part
    if linked.any():
        seen = matrix(block["pivots"])
        known, place = np.unique(seen, return_inverse=True)
        member = np.zeros((len(block), len(known)), np.float32)
        np.put_along_axis(member, place.reshape(seen.shape), 1, axis=1)
        linked &= member @ member.T >= least_shared
        lower = member[:, known < pivot]
        counted = linked & (lower @ lower.T == 0)
        roots = _roots(linked, ids)
        some = linked.any(axis=1)
        return pd.DataFrame({"id": ids, "links": counted @ copies, "root": roots})[some]
    return pd.DataFrame({"id": ids[:0], "links": copies[:0], "root": ids[:0]})


def near_duplicates(table: DataFrame, id: str, vector: str, least_cosine: float) -> DataFrame:
    """``id``, ``n_links``, ``component_id`` and ``kept`` of every row.

    ``n_links`` counts the other rows found with at least that cosine, ``component_id`` is the smallest id
    reachable by links and ``kept`` marks it. Vectors that are null, all zero or not finite have no links.
    Equal vectors are compared once and counted as often as they occur. The number of pivots is the square
    root of the number of vectors, so lists and pivots grow alike; there are fewer if most vectors lie close
    together.
    """
    work_dir(table.sparkSession)
    rows = usable_vectors(table, id, vector)
    distinct = rows.groupBy("vector").agg(F.min("id").alias("id"), F.count("*").alias("copies")).checkpoint()
    wanted = max(LEAST_PIVOTS, ceil(sqrt(distinct.count())))
    chosen = distinct.orderBy(F.xxhash64("id"), "id").select("vector").limit(CANDIDATES * wanted).toPandas()["vector"]
    pivots = spread_pivots(matrix(chosen), wanted, least_cosine) if len(chosen) else np.zeros((0, 0))
    least_shared = min(LEAST_SHARED, len(pivots))

    def describe(batches):
        for batch in batches:
            yield batch.assign(pivots=list(nearest_pivots(matrix(batch["vector"]), pivots)))

    schema = "vector array<double>, id long, copies long, pivots array<int>"
    listed = distinct.mapInPandas(describe, schema).withColumn("pivot", F.explode("pivots"))
    parts = listed.groupBy("pivot").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("parts"))
    listed = listed.join(parts, "pivot").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    blocks = listed.withColumn("other", other).select(
        "*", F.least("part", "other").alias("first"), F.greatest("part", "other").alias("second")
    )

    def compare(key, block):
        return _links(block, *map(int, key), least_cosine, least_shared)

    found = blocks.groupBy("pivot", "first", "second").applyInPandas(compare, "id long, links long, root long")
    found = found.checkpoint()
    roots = component_roots(found.select("id", "root")).withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links")).join(roots, "id", "left")
    classes = distinct.join(links, "id", "left").select(
        "vector",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"),
    )
    members = rows.join(classes, "vector").select(F.col("id").alias(id), "n_links", "component_id")
    everything = table.select(id).join(members, id, "left")
    component = F.coalesce("component_id", id)
    return everything.select(
        id, F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col(id)).alias("kept")
    )
