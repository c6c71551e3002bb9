"""Proximity groups (connected components of a distance graph) and k-means service regions.

The joins that form groups are merge joins: each broadcast would pass the points through the driver, several times a round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.geo import cell_of, chord_for, haversine_m, neighbour_cells, with_unit_vector
from lakeintake.session import partitions_for, work_dir

POINTS_IN_TASK = 20_000  # points that one task compares with those of the 27 cells around them, on average


def _collapse_cells(points: DataFrame, side: float) -> DataFrame:
    """Maps every point to a representative: the smallest id in its fine grid cell.

    A fine cell's diagonal is below the link radius, so its points are all linked to each other and can
    be merged before any pair is formed; duplicated or stacked locations collapse here by aggregation.
    """
    cells = points.withColumn("_fine", cell_of("_u", side))
    reps = cells.groupBy("_fine").agg(F.min("id").alias("rep"))
    return cells.join(reps.hint("merge"), "_fine").drop("_fine")


def _link_edges(points: DataFrame, radius_m: float, partitions: int) -> DataFrame:
    """Distinct representative pairs (a < b) that have some member points within ``radius_m``.

    Points sharing a representative and exact coordinates are one candidate, so stacked or duplicated
    locations, however many, never multiply the pairs formed by the grid join, which has ``partitions``.
    """
    side = chord_for(radius_m)
    points = points.select("rep", "lat", "lon", "_ux", "_uy", "_uz").distinct()
    left = points.select(
        F.col("rep").alias("a"), F.col("lat").alias("_la1"), F.col("lon").alias("_lo1"), cell_of("_u", side).alias("_cell")
    )
    right = points.select(
        F.col("rep").alias("b"),
        F.col("lat").alias("_la2"),
        F.col("lon").alias("_lo2"),
        F.explode(neighbour_cells("_u", side)).alias("_cell"),
    )
    left, right = left.repartition(partitions, "_cell"), right.repartition(partitions, "_cell")
    pairs = left.join(right.hint("merge"), "_cell").where(F.col("a") < F.col("b"))
    close = haversine_m(F.col("_la1"), F.col("_lo1"), F.col("_la2"), F.col("_lo2")) <= radius_m
    return pairs.where(close).select("a", "b").distinct()


def _components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Smallest node id of each node's connected component.

    Min-label propagation with pointer jumping: each round every node takes the smallest label among
    itself and its neighbours, then the label of its label. Rounds repeat until nothing changes; each
    round's labels are checkpointed to the shared checkpoint folder, which keeps the plan short and
    lets a lost executor be recovered from the last round instead of from the start.
    """
    spark = nodes.sparkSession
    work_dir(spark)
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst"))
    )
    both = both.checkpoint()
    labels = nodes.select(F.col("node"), F.col("node").alias("label")).checkpoint()
    while True:
        spread = both.join(labels.hint("merge"), both["src"] == labels["node"]).select(
            F.col("dst").alias("node"), F.col("label")
        )
        merged = labels.unionByName(spread).groupBy("node").agg(F.min("label").alias("label"))
        hop = merged.alias("m").join(merged.alias("h").hint("merge"), F.col("m.label") == F.col("h.node")).select(
            F.col("m.node").alias("node"), F.least(F.col("m.label"), F.col("h.label")).alias("label")
        )
        new = hop.checkpoint()
        changed = (
            new.alias("n")
            .join(labels.alias("o").hint("merge"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = new
        if changed == 0:
            return labels


def proximity_groups(points: DataFrame, radius_m: float) -> DataFrame:
    """Connected components of points linked within ``radius_m`` (haversine, chains included).

    ``points`` has ``id``, ``lat`` and ``lon`` (non-null). Returns ``id``, ``group_id`` (smallest id in the
    group) and ``group_size``.
    """
    side = chord_for(radius_m)
    pts = with_unit_vector(points.select("id", "lat", "lon"), "lat", "lon", "_u")
    mapped = _collapse_cells(pts, side / (math.sqrt(3.0) * 1.0001))
    reps = mapped.select(F.col("rep").alias("node")).distinct()
    labels = _components(reps, _link_edges(mapped, radius_m, partitions_for(points, POINTS_IN_TASK)))
    members = mapped.select("id", "rep").join(
        labels.select(F.col("node").alias("rep"), F.col("label").alias("group_id")).hint("merge"), "rep"
    )
    sizes = members.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return members.join(sizes.hint("merge"), "group_id").select("id", "group_id", "group_size")


def kmeans_regions(points: DataFrame, k: int, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """Clusters points (``lat``, ``lon``) into ``k`` service regions with Spark ML k-means.

    Points are clustered as Earth-centred unit vectors, so regions may straddle longitude 180 and the
    poles without distortion; centres are projected back to latitude and longitude.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    vec = with_unit_vector(points, "lat", "lon", "_u")
    features = VectorAssembler(inputCols=["_ux", "_uy", "_uz"], outputCol="_features").transform(vec)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="region").fit(
        features
    )
    centres = [
        (i, math.degrees(math.atan2(c[2], math.hypot(c[0], c[1]))), math.degrees(math.atan2(c[1], c[0])))
        for i, c in enumerate(model.clusterCenters())
    ]
    spark = points.sparkSession
    centre_df = spark.createDataFrame(centres, "region int, centre_lat double, centre_lon double")
    assigned = model.transform(features).drop("_features", "_ux", "_uy", "_uz")
    return assigned.join(F.broadcast(centre_df), "region")
