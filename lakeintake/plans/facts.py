"""Fact-feed jobs: quarantine, header audits, dedup, the sum gate, enrichment, export and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeintake.operators import quality as Q
from lakeintake.sources.files import qualified
from lakeintake.session import partitions_for, read_table, run_folder
from lakeintake.sources.delimited import read_delimited, write_delimited, write_quarantine

SCALE_FACTOR = 2.5
MINIMUM_TOTAL = 10_000_000.0


def fact_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fact_rows")


# Reference SQL fragments ----------------------------------------------------------------------------

_DUCK_REJECTED = (
    "(A IS NULL OR B IS NULL OR C IS NULL OR isnan(C) OR D IS NULL OR isnan(D) "
    "OR E IS NULL OR isnan(E))"
)
_DUCK_NAMES = "['A','B','C','D','E','F','G','H','I','J']"
_DUCK_HEADERS = f"""
headers AS (
  SELECT source_file, min(header) AS header FROM fact_rows GROUP BY source_file
), audit AS (
  SELECT source_file, CAST(len(string_split(header, chr(9))) AS INTEGER) AS fields,
         list_filter({_DUCK_NAMES}, lambda n: NOT list_contains(string_split(header, chr(9)), n)) AS missing
  FROM headers
)
"""
_DUCK_DEDUP = f"""
good AS (
  SELECT A, B, C, D, E, CAST(F AS DOUBLE) * 2.5 AS F, G, H, I, J FROM fact_rows WHERE NOT {_DUCK_REJECTED}
), kept AS (
  SELECT A, B, C, D, E, F, G, H, I, J FROM (
    SELECT *, row_number() OVER (PARTITION BY A ORDER BY B ASC NULLS LAST, C ASC NULLS LAST,
      D ASC NULLS LAST, E ASC NULLS LAST, F ASC NULLS LAST, G ASC NULLS LAST, H ASC NULLS LAST,
      I ASC NULLS LAST, J ASC NULLS LAST) AS rn FROM good) WHERE rn = 1
)
"""


# Quarantine and header checks -------------------------------------------------------------------------


def dq_null_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row with ``rejected``: a required column (A-E) null, or NaN in a float one.

    The rejected rows are also appended to a fresh quarantine folder as headerless comma-separated
    text. The flag is a deterministic function of each row, so the quarantined rows are exactly those
    flagged here and good plus rejected equals the input.
    """
    rows = fact_rows(spark, tables_dir)
    bad = Q.rejected_condition(rows)
    write_quarantine(rows.where(bad).select(*Q.FACT_COLUMNS), f"{run_folder(spark, 'dq_null_split')}/quarantine")
    return rows.select("source_file", "line_no", bad.alias("rejected"))


DQ_NULL_SPLIT_SQL = f"SELECT source_file, line_no, {_DUCK_REJECTED} AS rejected FROM fact_rows"


def dq_column_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact file: the header's tab-separated field count and whether it is the expected ten."""
    audit = Q.header_audit(Q.file_headers(fact_rows(spark, tables_dir)))
    return audit.select("source_file", "fields", (F.col("fields") == 10).alias("ok"))


DQ_COLUMN_COUNT_SQL = "WITH " + _DUCK_HEADERS + "SELECT source_file, fields, fields = 10 AS ok FROM audit"


def dq_required_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact file: the required names A-J its header lacks (case-sensitive), in order."""
    audit = Q.header_audit(Q.file_headers(fact_rows(spark, tables_dir)))
    return audit.select("source_file", "missing", (F.size("missing") == 0).alias("ok"))


DQ_REQUIRED_COLUMNS_SQL = (
    "WITH " + _DUCK_HEADERS + "SELECT source_file, missing, len(missing) = 0 AS ok FROM audit"
)


def fact_file_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per fact file: lines, rejected lines, repeated content lines and header defects.

    One aggregation over (file, content) finds repeats (nulls and NaN compare equal as grouping keys)
    and carries the per-file rejected count and header; a second, small one rolls up per file.
    """
    rows = Q.shared_out_by_content(fact_rows(spark, tables_dir), ["source_file", *Q.FACT_COLUMNS])
    content = rows.groupBy("_content", "source_file", *Q.FACT_COLUMNS).agg(
        F.count(F.lit(1)).alias("_copies"),
        F.min("header").alias("header"),
    )
    bad = Q.rejected_condition(rows)
    content = content.withColumn("_bad", F.when(bad, F.col("_copies")).otherwise(F.lit(0)))
    per_file = content.groupBy("source_file").agg(
        F.sum("_copies").alias("lines"),
        F.sum("_bad").cast("long").alias("rejected"),
        (F.sum("_copies") - F.count(F.lit(1))).alias("repeated"),
        F.min("header").alias("header"),
    )
    audit = Q.header_audit(per_file)
    return audit.select(
        "source_file",
        "lines",
        "rejected",
        "repeated",
        "fields",
        F.size("missing").alias("missing"),
        "header_ok",
    ).withColumnRenamed("header_ok", "ok")


FACT_FILE_AUDIT_SQL = (
    "WITH "
    + _DUCK_HEADERS
    + f""",
per_file AS (
  SELECT source_file, count(*) AS lines, count(*) FILTER (WHERE {_DUCK_REJECTED}) AS rejected,
         count(*) - count(DISTINCT (A, B, C, D, E, F, G, H, I, J)) AS repeated
  FROM fact_rows GROUP BY source_file
)
SELECT p.source_file, p.lines, p.rejected, p.repeated, a.fields, CAST(len(a.missing) AS INTEGER) AS missing,
       a.fields = 10 AND len(a.missing) = 0 AS ok
FROM per_file p JOIN audit a USING (source_file)
"""
)


def rejects_by_outlet(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per outlet (null its own group): rows, rows failing the required-column check, and their rate."""
    rows = fact_rows(spark, tables_dir)
    out = rows.groupBy("A").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(Q.rejected_condition(rows)).alias("rejected")
    )
    return out.withColumn("rate", F.col("rejected").cast("double") / F.col("rows"))


REJECTS_BY_OUTLET_SQL = f"""
SELECT A, count(*) AS rows, count(*) FILTER (WHERE {_DUCK_REJECTED}) AS rejected,
       CAST(count(*) FILTER (WHERE {_DUCK_REJECTED}) AS DOUBLE) / count(*) AS rate
FROM fact_rows GROUP BY A
"""


# Dedup and gate -----------------------------------------------------------------------------------------


def dedup_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One fact row per outlet code: the least by (B..J), nulls last."""
    return Q.dedup_by_key(fact_rows(spark, tables_dir), "A", Q.FACT_COLUMNS[1:], Q.FACT_COLUMNS)


DEDUP_BY_KEY_SQL = """
SELECT A, B, C, D, E, F, G, H, I, J FROM (
  SELECT *, row_number() OVER (PARTITION BY A ORDER BY B ASC NULLS LAST, C ASC NULLS LAST,
    D ASC NULLS LAST, E ASC NULLS LAST, F ASC NULLS LAST, G ASC NULLS LAST, H ASC NULLS LAST,
    I ASC NULLS LAST, J ASC NULLS LAST) AS rn FROM fact_rows) WHERE rn = 1
"""


def gated_rows(rows: DataFrame, require_header: bool) -> DataFrame:
    """Good rows, F scaled, one per outlet; optionally only rows of files whose header passes."""
    if require_header:
        audit = Q.header_audit(Q.file_headers(rows)).where("header_ok").select("source_file")
        rows = rows.join(audit, "source_file", "left_semi")
    good, _ = Q.null_split(rows)
    scaled = Q.scale_measure(good, "F", SCALE_FACTOR)
    return Q.dedup_by_key(scaled, "A", Q.FACT_COLUMNS[1:], Q.FACT_COLUMNS)


def dq_sum_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The load gate: total scaled F over deduplicated good rows, and whether it reaches ten million."""
    kept = gated_rows(fact_rows(spark, tables_dir), require_header=False)
    return Q.sum_threshold(kept, "F", MINIMUM_TOTAL)


DQ_SUM_THRESHOLD_SQL = (
    "WITH "
    + _DUCK_DEDUP
    + "SELECT sum(F) AS total, coalesce(sum(F) >= 10000000, false) AS passed FROM kept"
)


# Enrichment, load and export -----------------------------------------------------------------------


def fact_enrichment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every fact row with area name M by outlet and product name P by product (pack class over 10)."""
    rows = fact_rows(spark, tables_dir).select("source_file", "line_no", "A", "B")
    geo = read_table(spark, tables_dir, "geo_dim")
    product = read_table(spark, tables_dir, "product_dim")
    out = Q.join_dimension(rows, geo, "A", ["M"])
    out = Q.join_dimension(out, product, "B", ["P"], where=F.col("O") > 10)
    return out.select("source_file", "line_no", "A", "B", "M", "P")


FACT_ENRICHMENT_SQL = """
SELECT f.source_file, f.line_no, f.A, f.B, g.M, p.P
FROM fact_rows f
LEFT JOIN geo_dim g ON g.A = f.A
LEFT JOIN (SELECT * FROM product_dim WHERE O > 10) p ON p.B = f.B
"""

EXPORT_COLUMNS = (*Q.FACT_COLUMNS, "M", "P")


def _overlaps(spark: SparkSession, a: str, b: str) -> bool:
    """Whether one folder holds the other, however their paths are written."""
    a, b = qualified(spark, a).rstrip("/") + "/", qualified(spark, b).rstrip("/") + "/"
    return a.startswith(b) or b.startswith(a)


def load_fact(
    rows: DataFrame,
    geo: DataFrame,
    product: DataFrame,
    export_path: str,
    quarantine_path: str,
    staging_path: str,
    inputs: tuple[str, ...],
    minimum: float = MINIMUM_TOTAL,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Loads the fact feed and returns (exported rows, per-file header report, gate verdict).

    1. Header audit per file (field count, missing names), written to the staging folder.
    2. Rows of failing files and rows failing the required-column check are appended to the
       quarantine folder as headerless comma-separated text.
    3. F is scaled and one row per outlet is kept; the kept rows are written to the staging folder,
       which cuts the lineage so the gate and the export reuse them instead of recomputing them.
    4. The sum gate is evaluated from the kept rows (its one-row verdict is the only value brought to
       the driver) before anything is exported. A failed gate exports nothing and returns no rows.
    5. Kept rows are enriched with area and product names, written to the staging folder and exported
       from there as tab-separated text with a header, overwriting the target.

    A target overlapping an input is refused before anything is written.
    """
    for target in (export_path, quarantine_path, staging_path):
        for source in inputs:
            if _overlaps(rows.sparkSession, target, source):
                raise ValueError(f"output {target} overlaps input {source}")
    spark = rows.sparkSession
    Q.header_audit(Q.file_headers(rows)).select("source_file", "fields", "missing", "header_ok").write.mode(
        "overwrite"
    ).parquet(f"{staging_path}/headers")
    report = spark.read.parquet(f"{staging_path}/headers")
    flagged = rows.join(report.select("source_file", "header_ok"), "source_file", "left")
    bad = (~F.coalesce(F.col("header_ok"), F.lit(False))) | Q.rejected_condition(rows)
    write_quarantine(flagged.where(bad).select(*Q.FACT_COLUMNS), quarantine_path)
    good = flagged.where(~bad).select(*Q.FACT_COLUMNS)
    kept = Q.dedup_by_key(Q.scale_measure(good, "F", SCALE_FACTOR), "A", Q.FACT_COLUMNS[1:], Q.FACT_COLUMNS)
    kept.write.mode("overwrite").parquet(f"{staging_path}/kept")
    kept = spark.read.parquet(f"{staging_path}/kept")
    verdict_row = Q.sum_threshold(kept, "F", minimum).collect()[0]
    verdict = spark.createDataFrame(
        [(verdict_row["total"], bool(verdict_row["passed"]))], "total double, passed boolean"
    )
    if not verdict_row["passed"]:
        return spark.createDataFrame([], _export_schema()), report, verdict
    enriched = Q.join_dimension(kept, geo, "A", ["M"])
    enriched = Q.join_dimension(enriched, product, "B", ["P"], where=F.col("O") > 10)
    enriched.select(*EXPORT_COLUMNS).write.mode("overwrite").parquet(f"{staging_path}/export")
    staged = spark.read.parquet(f"{staging_path}/export")
    write_delimited(staged, export_path, sep="\t")
    return staged, report, verdict


def _export_schema() -> T.StructType:
    fields = [
        T.StructField(c, T.DoubleType() if c == "F" else Q.FACT_SCHEMA[c].dataType)
        for c in Q.FACT_COLUMNS
    ]
    return T.StructType(fields + [T.StructField("M", T.StringType()), T.StructField("P", T.StringType())])


def load_fact_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs the fact load into a fresh run folder and returns the exported rows."""
    out = run_folder(spark, "load_fact")
    staged, _, _ = load_fact(
        fact_rows(spark, tables_dir),
        read_table(spark, tables_dir, "geo_dim"),
        read_table(spark, tables_dir, "product_dim"),
        export_path=f"{out}/export",
        quarantine_path=f"{out}/quarantine",
        staging_path=f"{out}/staged",
        inputs=(tables_dir,),
    )
    return staged


_DUCK_LOADED = f"""
okfiles AS (
  SELECT source_file FROM (SELECT source_file, min(header) AS header FROM fact_rows GROUP BY source_file)
  WHERE len(string_split(header, chr(9))) = 10
    AND len(list_filter({_DUCK_NAMES}, lambda n: NOT list_contains(string_split(header, chr(9)), n))) = 0
), good AS (
  SELECT A, B, C, D, E, CAST(F AS DOUBLE) * 2.5 AS F, G, H, I, J FROM fact_rows
  WHERE NOT {_DUCK_REJECTED} AND source_file IN (SELECT source_file FROM okfiles)
), kept AS (
  SELECT A, B, C, D, E, F, G, H, I, J FROM (
    SELECT *, row_number() OVER (PARTITION BY A ORDER BY B ASC NULLS LAST, C ASC NULLS LAST,
      D ASC NULLS LAST, E ASC NULLS LAST, F ASC NULLS LAST, G ASC NULLS LAST, H ASC NULLS LAST,
      I ASC NULLS LAST, J ASC NULLS LAST) AS rn FROM good) WHERE rn = 1
), gate AS (
  SELECT coalesce(sum(F) >= 10000000, false) AS passed FROM kept
)
"""

LOAD_FACT_SQL = (
    "WITH "
    + _DUCK_LOADED
    + """
SELECT k.A, k.B, k.C, k.D, k.E, k.F, k.G, k.H, k.I, k.J, g.M, p.P
FROM kept k
LEFT JOIN geo_dim g ON g.A = k.A
LEFT JOIN (SELECT * FROM product_dim WHERE O > 10) p ON p.B = k.B
WHERE (SELECT passed FROM gate)
"""
)


def outlet_area_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exported (header-checked, gated, deduplicated) amounts totalled by area name."""
    rows = fact_rows(spark, tables_dir)
    kept = gated_rows(rows, require_header=True)
    verdict = Q.sum_threshold(kept, "F", MINIMUM_TOTAL).collect()[0]
    if not verdict["passed"]:
        return spark.createDataFrame([], "M string, outlets bigint, amount double")
    enriched = Q.join_dimension(kept, read_table(spark, tables_dir, "geo_dim"), "A", ["M"])
    return enriched.groupBy("M").agg(
        F.count_distinct("A").alias("outlets"), F.sum("F").alias("amount")
    )


OUTLET_AREA_SALES_SQL = (
    "WITH "
    + _DUCK_LOADED
    + """
SELECT g.M, count(DISTINCT k.A) AS outlets, sum(k.F) AS amount
FROM kept k LEFT JOIN geo_dim g ON g.A = k.A
WHERE (SELECT passed FROM gate)
GROUP BY g.M
"""
)


# Product and outlet reports ------------------------------------------------------------------------


def product_amount_top20(spark: SparkSession, tables_dir: str, top: int = 20) -> DataFrame:
    """The ``top`` products by total amount over good rows, with a product name from the dimension.

    The ranking is a top-k (each partition keeps its best ``top`` rows before the final merge), so only
    the per-product totals are shuffled and only ``top`` rows reach the last stage.
    """
    rows = fact_rows(spark, tables_dir)
    good, _ = Q.null_split(rows)
    totals = good.groupBy("B").agg(
        F.sum(F.col("F").cast("double")).alias("amount"), F.count(F.lit(1)).alias("rows")
    )
    best = totals.orderBy(F.col("amount").desc_nulls_last(), F.col("B").asc()).limit(top)
    from pyspark.sql import Window

    ranked = best.withColumn(
        "rank",
        F.row_number().over(Window.orderBy(F.col("amount").desc_nulls_last(), F.col("B").asc())),
    )
    product = read_table(spark, tables_dir, "product_dim").select(
        F.col("B").alias("_b"),
        F.struct(F.col("O").isNull().alias("_on"), "O", F.col("P").isNull().alias("_pn"), "P").alias("_name"),
    )
    named = ranked.join(product, F.col("B") == F.col("_b"), "left").groupBy("rank", "B", "amount", "rows")
    return named.agg(F.min("_name").alias("_name")).select("rank", "B", "amount", "rows", F.col("_name.P").alias("name"))


PRODUCT_AMOUNT_TOP20_SQL = f"""
WITH totals AS (
  SELECT B, sum(CAST(F AS DOUBLE)) AS amount, count(*) AS rows FROM fact_rows WHERE NOT {_DUCK_REJECTED}
  GROUP BY B
), ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY amount DESC NULLS LAST, B ASC) AS INTEGER) AS rank, B, amount, rows
  FROM totals
), names AS (
  SELECT B, P AS name FROM (
    SELECT B, P, row_number() OVER (PARTITION BY B ORDER BY O ASC NULLS LAST, P ASC NULLS LAST) AS rn
    FROM product_dim) WHERE rn = 1
)
SELECT r.rank, r.B, r.amount, r.rows, n.name FROM ranked r LEFT JOIN names n ON n.B = r.B WHERE r.rank <= 20
"""


def approx_top_products(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Products making up at least ``share`` of the fact lines with a product code, with their counts.

    Counting is a map-side-combined aggregation (only distinct codes per task are shuffled), and the
    line total is a scalar count read first, so the answer is exact at the cost of one small shuffle;
    the counts therefore meet any approximation bound.
    """
    rows = fact_rows(spark, tables_dir).where(F.col("B").isNotNull())
    total = rows.select("B").count()
    counts = rows.groupBy("B").agg(F.count(F.lit(1)).alias("rows_estimate"))
    return counts.where(F.col("rows_estimate") >= F.lit(share * total))


def fact_line_sample(
    spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 20240301
) -> DataFrame:
    """A reproducible Bernoulli sample of fact lines: each kept with probability ``fraction``.

    The draw is a hash of (file, line, seed), so every line's fate is independent of partitioning,
    file splits and executor count; the same seed gives the same sample on every run.
    """
    rows = fact_rows(spark, tables_dir)
    h = F.xxhash64(F.col("source_file"), F.col("line_no"), F.lit(seed))
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return rows.where(u < fraction).select("source_file", "line_no", "A", "F")


def fact_amount_outliers(spark: SparkSession, tables_dir: str, k: float = 5.0) -> DataFrame:
    """Good fact lines whose amount is more than ``k`` median absolute deviations from the outlet median."""
    rows = fact_rows(spark, tables_dir)
    good, _ = Q.null_split(rows)
    good = good.where(F.col("F").isNotNull() & ~F.isnan("F")).select(
        "source_file", "line_no", "A", F.col("F").cast("double").alias("F")
    )
    partitions = partitions_for(good, Q.ROWS_IN_TASK)
    med = Q.exact_group_median(good, ["A"], "F", "median", partitions)
    with_med = Q.join_figures(Q.in_slices(good, ["A"], partitions), med, ["A"])
    with_med = with_med.withColumn("_dev", F.abs(F.col("F") - F.col("median")))
    mad = Q.exact_group_median(with_med, ["A"], "_dev", "mad", partitions)
    return (
        Q.join_figures(with_med, mad, ["A"])
        .where((F.col("mad") > 0) & (F.col("_dev") > k * F.col("mad")))
        .select("source_file", "line_no", "A", "F", "median", "mad")
    )


FACT_AMOUNT_OUTLIERS_SQL = f"""
WITH good AS (
  SELECT source_file, line_no, A, CAST(F AS DOUBLE) AS F FROM fact_rows
  WHERE NOT {_DUCK_REJECTED} AND F IS NOT NULL AND NOT isnan(F)
), med AS (SELECT A, median(F) AS median FROM good GROUP BY A),
dev AS (SELECT g.*, m.median, abs(g.F - m.median) AS d FROM good g JOIN med m USING (A)),
mad AS (SELECT A, median(d) AS mad FROM dev GROUP BY A)
SELECT source_file, line_no, A, F, median, mad FROM dev JOIN mad USING (A)
WHERE mad > 0 AND d > 5 * mad
"""


def dimension_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outlet and product codes that enrichment cannot match, or matches several times, with what is at stake.

    One pass over the fact rows counts both kinds of code, combining on the map side.
    """
    value = F.when(~F.isnan("F"), F.col("F").cast("double"))
    codes = F.array(
        F.struct(F.lit("geo").alias("dimension"), F.col("A").alias("code")),
        F.struct(F.lit("product").alias("dimension"), F.col("B").alias("code")),
    )
    used = (
        fact_rows(spark, tables_dir)
        .select(F.explode(codes).alias("c"), value.alias("value"))
        .where(F.col("c.code").isNotNull())
        .groupBy("c.dimension", "c.code")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("value").alias("amount"))
    )
    geo = read_table(spark, tables_dir, "geo_dim").select(
        F.lit("geo").alias("dimension"), F.col("A").alias("code"), F.lit(True).alias("loaded")
    )
    product = read_table(spark, tables_dir, "product_dim").select(
        F.lit("product").alias("dimension"), F.col("B").alias("code"), (F.col("O") > 10).alias("loaded")
    )
    held = geo.union(product).groupBy("dimension", "code").agg(F.count_if("loaded").alias("held"))
    problem = F.when(F.col("held").isNull(), "missing").when(F.col("held") > 1, "repeated")
    return (
        used.join(held, ["dimension", "code"], "left")
        .select(
            "dimension",
            "code",
            problem.alias("problem"),
            F.coalesce("held", F.lit(0).cast("bigint")).alias("matches"),
            "lines",
            "amount",
        )
        .where(F.col("problem").isNotNull())
    )


DIMENSION_GAPS_SQL = """
WITH used AS (
  SELECT 'geo' AS dimension, A AS code, count(*) AS lines,
         sum(CAST(F AS DOUBLE)) FILTER (WHERE NOT isnan(F)) AS amount
  FROM fact_rows WHERE A IS NOT NULL GROUP BY A
  UNION ALL
  SELECT 'product', B, count(*), sum(CAST(F AS DOUBLE)) FILTER (WHERE NOT isnan(F))
  FROM fact_rows WHERE B IS NOT NULL GROUP BY B
), held AS (
  SELECT 'geo' AS dimension, A AS code, count(*) AS matches FROM geo_dim GROUP BY A
  UNION ALL
  SELECT 'product', B, count(*) FILTER (WHERE O > 10) FROM product_dim GROUP BY B
)
SELECT u.dimension, u.code, CASE WHEN h.code IS NULL THEN 'missing' ELSE 'repeated' END AS problem,
       coalesce(h.matches, 0) AS matches, u.lines, u.amount
FROM used u LEFT JOIN held h ON h.dimension = u.dimension AND h.code = u.code
WHERE h.code IS NULL OR h.matches > 1
"""


def profile_fact_files(spark: SparkSession, path: str) -> DataFrame:
    """Profiles every column of the tab-separated fact files below ``path``, read under the declared schema."""
    return profile_columns(read_delimited(spark, path, Q.FACT_SCHEMA, line_breaks=True))


def profile_columns(rows: DataFrame) -> DataFrame:
    """Per fact column: nulls, NaN, exact distinct values and, for numbers, lowest, highest and mean.

    Equal values of a column are counted together before they travel, so one very common value costs one
    row per task, and every statistic follows from the counts.
    """
    cells = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                (F.col(name) if name in "AB" else F.lit(None).cast("string")).alias("text"),
                (F.lit(None) if name in "AB" else F.col(name)).cast("double").alias("number"),
            )
            for name in Q.FACT_COLUMNS
        ]
    )
    values = rows.select(F.inline(cells)).groupBy("column_name", "text", "number").agg(F.count(F.lit(1)).alias("n"))
    is_null = F.col("text").isNull() & F.col("number").isNull()
    is_nan = F.coalesce(F.isnan("number"), F.lit(False))
    number = F.when(~is_nan, F.col("number"))
    zero = F.lit(0).cast("bigint")
    return values.groupBy("column_name").agg(
        F.sum(F.when(is_null, F.col("n")).otherwise(zero)).alias("nulls"),
        F.sum(F.when(is_nan, F.col("n")).otherwise(zero)).alias("nans"),
        F.count_if(~is_null & ~is_nan).alias("distinct_values"),
        F.min(number).alias("lowest"),
        F.max(number).alias("highest"),
        F.try_divide(F.sum(number * F.col("n")), F.sum(F.when(number.isNotNull(), F.col("n")))).alias("mean"),
    )


PROFILE_FACT_FILES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, 0 AS nans, "
    f"count(DISTINCT {c}) AS distinct_values, NULL::DOUBLE AS lowest, NULL::DOUBLE AS highest, NULL::DOUBLE AS mean "
    "FROM fact_rows"
    if c in "AB"
    else f"SELECT '{c}', count(*) FILTER (WHERE {c} IS NULL), count(*) FILTER (WHERE isnan({c})), "
    f"count(DISTINCT {c}) FILTER (WHERE NOT isnan({c})), min({c}) FILTER (WHERE NOT isnan({c})), "
    f"max({c}) FILTER (WHERE NOT isnan({c})), avg(CAST({c} AS DOUBLE)) FILTER (WHERE NOT isnan({c})) FROM fact_rows"
    for c in Q.FACT_COLUMNS
)
