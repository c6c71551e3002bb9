"""Data-quality checks for the delimited fact feed: quarantine, header audits, dedup and the sum gate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeintake.session import partitions_for, work_dir

# Columns the fact feed declares, in file order; the first five are required.
FACT_COLUMNS = ("A", "B", "C", "D", "E", "F", "G", "H", "I", "J")
REQUIRED_COLUMNS = ("A", "B", "C", "D", "E")
ROWS_IN_TASK = 500_000  # rows that one task groups or sorts, on average
SLICES = 16  # most tasks that share the rows of one group, or of one frequent value

FACT_SCHEMA = T.StructType(
    [T.StructField("A", T.StringType()), T.StructField("B", T.StringType())]
    + [T.StructField(c, T.FloatType()) for c in FACT_COLUMNS[2:]]
)


def _is_fractional(df: DataFrame, column: str) -> bool:
    return isinstance(df.schema[column].dataType, (T.FloatType, T.DoubleType))


def rejected_condition(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> Column:
    """True when any required column is null, or NaN for floating columns."""
    parts = []
    for c in required:
        cond = F.col(c).isNull()
        if _is_fractional(df, c):
            cond = cond | F.isnan(F.col(c))
        parts.append(cond)
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return F.coalesce(out, F.lit(True))


def null_split(df: DataFrame, required: Sequence[str] = REQUIRED_COLUMNS) -> tuple[DataFrame, DataFrame]:
    """Splits rows into (good, rejected); every input row lands in exactly one side."""
    bad = rejected_condition(df, required)
    return df.where(~bad), df.where(bad)


def header_pieces(header: Column, sep: str = "\t") -> Column:
    """Header names split on the separator, keeping empty pieces (a trailing separator adds one)."""
    return F.split(header, "\\" + sep if sep in ".|\\^$*+?()[]{}" else sep, -1)


def file_headers(rows: DataFrame, file_col: str = "source_file", header_col: str = "header") -> DataFrame:
    """One row per file with its header line."""
    return rows.groupBy(file_col).agg(F.min(header_col).alias(header_col))


def header_audit(
    headers: DataFrame,
    expected: Sequence[str] = FACT_COLUMNS,
    header_col: str = "header",
    sep: str = "\t",
) -> DataFrame:
    """Adds ``fields`` (piece count), ``missing`` (expected names absent, in order) and ``header_ok``."""
    pieces = header_pieces(F.col(header_col), sep)
    names = F.array(*[F.lit(n) for n in expected])
    missing = F.filter(names, lambda n: ~F.array_contains(pieces, n))
    return (
        headers.withColumn("fields", F.size(pieces))
        .withColumn("missing", missing)
        .withColumn(
            "header_ok", (F.col("fields") == len(expected)) & (F.size(F.col("missing")) == 0)
        )
    )


def shared_out_by_content(df: DataFrame, columns: Sequence[str], output: str = "_content") -> DataFrame:
    """Adds a hash of ``columns`` and brings rows with equal content together, in more partitions the more rows there are.

    Grouping by ``output`` and ``columns`` then needs no other shuffle, and no task's share grows with the table.
    """
    return df.withColumn(output, F.xxhash64(*columns)).repartition(partitions_for(df, ROWS_IN_TASK), output)


def in_slices(df: DataFrame, keys: Sequence[str], partitions: int) -> DataFrame:
    """Shares out the rows of every group over up to ``SLICES`` tasks, by the added column ``_slice``."""
    return df.withColumn("_slice", F.spark_partition_id() % SLICES).repartition(partitions, *keys, "_slice")


def join_figures(sliced: DataFrame, figures: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Joins one row of ``figures`` per group to rows that ``in_slices`` shared out, which stay where they are."""
    every = F.explode(F.sequence(F.lit(0), F.lit(SLICES - 1))).alias("_slice")
    return sliced.join(figures.select("*", every), [*keys, "_slice"])


def _order_key(df: DataFrame, columns: Sequence[str]) -> Column:
    """Struct that sorts rows ascending by ``columns`` with nulls last (NaN sorts above numbers)."""
    fields = []
    for i, c in enumerate(columns):
        fields += [F.col(c).isNull().alias(f"_n{i}"), F.col(c).alias(f"_v{i}")]
    return F.struct(*fields)


def dedup_by_key(
    df: DataFrame,
    key: str = "A",
    order_by: Sequence[str] = FACT_COLUMNS[1:],
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """One row per ``key`` value (null a group of its own): the least by ``order_by``, nulls last.

    Built as ``min`` over a struct of (sort key, row), which aggregates partially on the map side: a key
    holding a large share of the rows is reduced before the shuffle instead of sorted in one task, and
    the choice does not depend on partitioning, so reruns keep the same row.
    """
    keep = list(keep or df.columns)
    payload = F.struct(*[F.col(c).alias(c) for c in keep])
    best = F.min(F.struct(_order_key(df, order_by).alias("k"), payload.alias("row")))
    return df.groupBy(F.col(key).alias("_key")).agg(best.alias("_best")).select("_best.row.*")


def scale_measure(df: DataFrame, column: str, factor: float) -> DataFrame:
    """Multiplies a measure in place, widening it to double."""
    return df.withColumn(column, F.col(column).cast("double") * F.lit(float(factor)))


def sum_threshold(df: DataFrame, column: str, minimum: float) -> DataFrame:
    """One verdict row: ``total`` (null without rows) and ``passed`` (total at least ``minimum``)."""
    total = F.sum(F.col(column).cast("double"))
    return df.agg(total.alias("total")).withColumn(
        "passed", F.coalesce(F.col("total") >= F.lit(float(minimum)), F.lit(False))
    )


def join_dimension(
    fact: DataFrame,
    dim: DataFrame,
    on: str,
    columns: Sequence[str],
    where: Column | None = None,
) -> DataFrame:
    """Left equi-join adding ``columns`` of ``dim`` by key ``on``; a dimension filter applies before the join.

    Filtering the dimension first nulls the added columns instead of dropping facts. No broadcast is
    forced: the planner broadcasts the dimension when its estimated size is under the session's
    broadcast threshold (and adaptive execution does so at run time from the real size), and falls
    back to a shuffle join when the dimension is large.
    """
    d = dim if where is None else dim.where(where)
    d = d.select(F.col(on).alias("_dim_key"), *columns).where(F.col("_dim_key").isNotNull())
    return fact.join(d, fact[on] == d["_dim_key"], "left").drop("_dim_key")


def exact_group_median(
    df: DataFrame, keys: Sequence[str], value: str, out: str = "median", partitions: int | None = None
) -> DataFrame:
    """Exact median of ``value`` per group (mean of the two middle values for an even count).

    Equal values are counted first, in slices, so neither a frequent value nor a group holding a large share
    of the rows ends up in one task. The counted values are range-partitioned on (group, value) and
    checkpointed, so that every later step sees the same partitions. There are more of them (``partitions``, if
    given) the more rows there are, so no task's share grows with the table. Summing the counts
    per (group, partition) in partition order gives each partition's rank offset within its group, and a
    running sum inside it completes the ranks. The one or two middle values are then averaged.
    """
    vals = df.where(F.col(value).isNotNull()).select(*keys, F.col(value).cast("double").alias("_v"))
    work_dir(df.sparkSession)
    partitions = partitions or partitions_for(vals, ROWS_IN_TASK)
    counted = in_slices(vals, [*keys, "_v"], partitions).groupBy(*keys, "_v", "_slice").agg(F.count(F.lit(1)).alias("_c"))
    ranged = counted.drop("_slice").repartitionByRange(partitions, *keys, "_v").withColumn("_pid", F.spark_partition_id())
    ranged = ranged.checkpoint().repartition(partitions, *keys, "_pid")
    counts = ranged.groupBy(*keys, "_pid").agg(F.sum("_c").alias("_rows"))
    before = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumns(
        {
            "_before": F.coalesce(F.sum("_rows").over(before), F.lit(0)),
            "_n": F.sum("_rows").over(Window.partitionBy(*keys)),
        }
    ).drop("_rows")
    # A value counted in several slices has several rows, each with ranks of its own.
    slice_order = Window.partitionBy(*keys, "_pid").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    ranked = ranged.join(offsets, [*keys, "_pid"]).withColumn("_last", F.col("_before") + F.sum("_c").over(slice_order))
    middle = (F.floor((F.col("_n") + 1) / 2), F.floor(F.col("_n") / 2) + 1)
    hits = sum(((rank <= F.col("_last")) & (rank > F.col("_last") - F.col("_c"))).cast("int") for rank in middle)
    ranked = ranked.withColumn("_hits", hits).where(F.col("_hits") > 0)
    return ranked.groupBy(*keys).agg((F.sum(F.col("_v") * F.col("_hits")) / 2).alias(out))
