"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeintake.session import work_dir


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node it is linked to, directly or by a chain).

    ``links`` has two columns of node ids, in any order and direction, repeats allowed. Every round each
    node takes the smallest root among its neighbours and then that root's root, so chains shorten by
    half; each round is checkpointed to the shared folder and a lost executor costs one round.
    """
    work_dir(links.sparkSession)
    a, b = links.columns
    pairs = links.select(F.col(a).alias("node"), F.col(b).alias("other")).where("node <> other")
    pairs = pairs.union(pairs.select("other", "node")).distinct().checkpoint()
    roots = pairs.groupBy("node").agg(F.least("node", F.min("other")).alias("root")).checkpoint()
    while True:
        seen = pairs.join(roots.select(F.col("node").alias("other"), "root"), "other").select("node", "root")
        nearest = roots.union(seen).groupBy("node").agg(F.min("root").alias("near"))
        jump = roots.select(F.col("node").alias("near"), F.col("root").alias("further"))
        after = (
            nearest.join(jump, "near")
            .join(roots, "node")
            .select("node", F.least("near", "further").alias("root"), (F.least("near", "further") < F.col("root")).alias("moved"))
            .checkpoint()
        )
        roots = after.select("node", "root")
        if after.where("moved").isEmpty():
            return roots
