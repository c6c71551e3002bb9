"""Partner-delivery jobs: versions and restatements, the retail calendar and overrides, routing to lake
paths, superseding existing lake files, and delivery volume reports.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeintake.functions.dates import utc_date
from lakeintake.operators import lake as L
from lakeintake.operators import retail as R
from lakeintake.operators import routing as RT
from lakeintake.operators import versions as V
from lakeintake.plans.sql_fragments import duck_dmy_date, duck_ymd_date
from lakeintake.session import read_table, run_folder

log = logging.getLogger(__name__)


def partner_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "partner_files")


def _names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return V.file_names(partner_files(spark, tables_dir))


# Reference SQL fragments ---------------------------------------------------------------------------------

_DW = r"[\pL\p{Nd}_]+"
_DD = r"\p{Nd}+"
_DUCK_KIND = (
    f"(CASE WHEN regexp_matches(name, '^{_DW}={_DD}-{_DW}={_DW}-{_DW}-{_DW}-{_DW}-\\p{{Nd}}{{6}}Weekly=') THEN 'weekly_history' "
    f"WHEN regexp_matches(name, '^{_DW}={_DD}-{_DW}={_DW}-{_DW}-{_DW}-\\p{{Nd}}{{6}}Weekly=') THEN 'weekly' "
    f"WHEN regexp_matches(name, '^{_DW}={_DD}-{_DW}={_DW}-{_DW}-{_DW}-{_DW}-\\p{{Nd}}{{8}}Daily=') THEN 'daily_history' END)"
)
_DUCK_MARKER = "(CASE " + " ".join(
    f"WHEN len(string_split(name, '{m}')) - 1 = 1 THEN '{m}'" for m in reversed(V.MARKERS)
) + " END)"
_DUCK_VERSIONS = f"""
names AS (SELECT DISTINCT name FROM partner_files WHERE is_file),
m AS (SELECT name, {_DUCK_MARKER} AS marker, {_DUCK_KIND} AS kind FROM names),
v AS (
  SELECT name, marker, kind,
         CASE WHEN marker IS NULL THEN name ELSE substr(name, 1, instr(name, marker) - 1 + length(marker)) END AS series,
         CASE WHEN marker IS NULL THEN '' ELSE substr(regexp_replace(substr(name, instr(name, marker) + length(marker)),
              '^[-,'' +]+|[-,'' +]+$', '', 'g'), 1, 8) END AS date,
         CASE WHEN kind IS NULL THEN 'N' ELSE 'Y' END AS restated
  FROM m
),
f AS (
  SELECT *, max(CASE WHEN restated = 'Y' THEN date END) OVER (PARTITION BY series) AS mdate FROM v
),
flagged AS (
  SELECT *, CASE WHEN date = mdate THEN 'Y' ELSE 'N' END AS process_ind FROM f WHERE mdate IS NOT NULL
)
"""


# Versions -------------------------------------------------------------------------------------------------


def csv_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files whose name ends in lower-case ``.csv``."""
    pf = partner_files(spark, tables_dir)
    return pf.where(F.col("is_file") & F.col("name").endswith(".csv")).select(
        "path", "folder", "name", "size", "modified_at"
    )


CSV_DELIVERIES_SQL = """
SELECT path, folder, name, size, modified_at FROM partner_files WHERE is_file AND suffix(name, '.csv')
"""


def extract_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct delivery names with series key, delivery date and winning frequency marker."""
    return V.with_versions(_names(spark, tables_dir)).select("name", "series", "date", "marker")


EXTRACT_FILE_VERSIONS_SQL = "WITH " + _DUCK_VERSIONS + "SELECT name, series, date, marker FROM v"


def classify_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct delivery names with their restatement kind (or null) and ``Y``/``N`` flag."""
    return V.with_restatements(_names(spark, tables_dir)).select("name", "kind", "restated")


CLASSIFY_RESTATEMENTS_SQL = "WITH " + _DUCK_VERSIONS + "SELECT name, kind, restated FROM v"


def flag_latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names of restated series, flagged ``Y`` when they carry the series' latest restated date."""
    return V.flag_latest_version(_names(spark, tables_dir)).select(
        "name", "series", "date", "restated", "mdate", "process_ind"
    )


FLAG_LATEST_VERSION_SQL = (
    "WITH " + _DUCK_VERSIONS + "SELECT name, series, date, restated, mdate, process_ind FROM flagged"
)


def count_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row: names in restated series, selected and skipped."""
    return V.count_versions(V.flag_latest_version(_names(spark, tables_dir)))


COUNT_VERSIONS_SQL = (
    "WITH "
    + _DUCK_VERSIONS
    + """SELECT count(*) AS total, count(*) FILTER (WHERE process_ind = 'Y') AS selected,
       count(*) FILTER (WHERE process_ind = 'N') AS skipped FROM flagged"""
)


def select_latest_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest delivery of every series that has restated files; logs all, selected and skipped counts."""
    flagged = V.flag_latest_version(_names(spark, tables_dir))
    counts = V.count_versions(flagged).collect()[0]
    log.info(
        "restated series: %s files, %s selected, %s skipped",
        counts["total"],
        counts["selected"],
        counts["skipped"],
    )
    return flagged.where(F.col("process_ind") == "Y").select("name", "series", "date", "restated")


SELECT_LATEST_FILES_SQL = (
    "WITH " + _DUCK_VERSIONS + "SELECT name, series, date, restated FROM flagged WHERE process_ind = 'Y'"
)


def restatement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restatement kind: restated names, their distinct series, and how many are the latest."""
    flagged = V.flag_latest_version(_names(spark, tables_dir)).where(F.col("kind").isNotNull())
    return flagged.groupBy("kind").agg(
        F.count(F.lit(1)).alias("names"),
        F.count_distinct("series").alias("series"),
        F.count_if(F.col("process_ind") == "Y").alias("latest"),
    )


RESTATEMENT_SUMMARY_SQL = (
    "WITH "
    + _DUCK_VERSIONS
    + """SELECT kind, count(*) AS names, count(DISTINCT series) AS series,
       count(*) FILTER (WHERE process_ind = 'Y') AS latest FROM flagged WHERE kind IS NOT NULL GROUP BY kind"""
)


# Calendar and overrides --------------------------------------------------------------------------------------


def parse_retail_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One publication date per retailer and retail week, with a conflict flag."""
    return R.parse_retail_calendar(read_table(spark, tables_dir, "retail_calendar"))


PARSE_RETAIL_CALENDAR_SQL = f"""
SELECT retailer, year_week, min(d) AS publish_date, count(DISTINCT d) > 1 AS conflicting FROM (
  SELECT retailer, year_week, {duck_dmy_date('date')} AS d FROM retail_calendar)
WHERE retailer IS NOT NULL AND year_week IS NOT NULL AND d IS NOT NULL GROUP BY retailer, year_week
"""


def calendar_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per calendar retailer: rows, weeks, unreadable rows and the span of valid dates."""
    return R.calendar_coverage(read_table(spark, tables_dir, "retail_calendar"))


CALENDAR_COVERAGE_SQL = f"""
SELECT retailer, count(*) AS rows, count(DISTINCT year_week) AS weeks,
       count(*) FILTER (WHERE d IS NULL OR NOT coalesce(regexp_full_match(year_week, '[0-9]{{6}}'), false)) AS invalid,
       min(d) AS first_date, max(d) AS last_date
FROM (SELECT retailer, year_week, {duck_dmy_date('date')} AS d FROM retail_calendar) GROUP BY retailer
"""


def resolve_retailer_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per retailer: rule rows, conflicts, effective override values and the date offset in days."""
    return R.resolve_retailer_rules(read_table(spark, tables_dir, "retailer_rules"))


_DUCK_OFFSET = (
    "(CASE WHEN regexp_full_match(date_offset, '[^_]*_[+-]?[0-9]+') THEN "
    "TRY_CAST(regexp_extract(date_offset, '^[^_]*_([+-]?[0-9]+)$', 1) AS INTEGER) "
    "* (CASE WHEN starts_with(date_offset, 'Week') THEN 7 ELSE 1 END) END)"
)
_DUCK_RULES = f"""
per AS (
  SELECT retailer, count(*) AS rows,
         CASE WHEN count(*) = 1 THEN min(output_name) END AS output_name,
         CASE WHEN count(*) = 1 THEN min(calendar_name) END AS calendar_name,
         CASE WHEN count(*) = 1 THEN min(frequency) END AS frequency,
         CASE WHEN count(*) = 1 THEN min(date_offset) END AS date_offset
  FROM retailer_rules GROUP BY retailer
), entries AS (
  SELECT retailer, t.file_type AS file_type, t.new_file_type AS new FROM (
    SELECT retailer, unnest(type_map) AS t FROM retailer_rules)
), types AS (
  SELECT retailer, file_type, min(new) AS new_file_type, count(DISTINCT new) > 1 AS ambiguous
  FROM entries GROUP BY retailer, file_type
), two_way AS (SELECT DISTINCT retailer FROM types WHERE ambiguous),
rules AS (
  SELECT p.retailer, p.rows, p.rows > 1 OR t.retailer IS NOT NULL AS conflict, p.output_name, p.calendar_name,
         p.frequency, p.date_offset, {_DUCK_OFFSET} AS offset_days
  FROM per p LEFT JOIN two_way t ON t.retailer = p.retailer
)
"""

RESOLVE_RETAILER_RULES_SQL = "WITH " + _DUCK_RULES + "SELECT * FROM rules"


def lookup_week_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly restated names with retailer, retail week and the calendar's original publication date."""
    out = R.lookup_week_date(
        _names(spark, tables_dir),
        read_table(spark, tables_dir, "retail_calendar"),
        read_table(spark, tables_dir, "retailer_rules"),
    )
    return out.select("name", "retailer", "year_week", "base_date")


_DUCK_TOKENS = r"regexp_extract_all(name, '[\pL\p{Nd}_'']+')"

LOOKUP_WEEK_DATE_SQL = (
    "WITH "
    + _DUCK_RULES
    + f""",
names AS (SELECT DISTINCT name FROM partner_files WHERE is_file),
w AS (SELECT name, {_DUCK_TOKENS} AS tok FROM names WHERE {_DUCK_KIND} IN ('weekly_history', 'weekly')),
p AS (
  SELECT name, CASE WHEN tok[5] = 'History' THEN tok[6] ELSE tok[5] END AS retailer,
         substr(CASE WHEN tok[5] = 'History' THEN tok[8] ELSE tok[7] END, 1, 6) AS year_week FROM w
), cal AS (
  SELECT retailer, year_week, min(d) AS d FROM (
    SELECT retailer, year_week, {duck_dmy_date('date')} AS d FROM retail_calendar) WHERE d IS NOT NULL
  GROUP BY ALL
)
SELECT p.name, p.retailer, p.year_week,
       CASE WHEN coalesce(r.rows, 0) > 1 THEN NULL ELSE c.d END AS base_date
FROM p LEFT JOIN rules r ON r.retailer = p.retailer
LEFT JOIN cal c ON c.retailer = upper(CASE WHEN r.rows = 1 AND r.calendar_name IS NOT NULL THEN r.calendar_name
                                          ELSE p.retailer END) AND c.year_week = p.year_week
"""
)


def rewrite_daily_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily restated names with the name of the original delivery each one corrects."""
    return R.rewrite_daily_names(
        _names(spark, tables_dir),
        read_table(spark, tables_dir, "retail_calendar"),
        read_table(spark, tables_dir, "retailer_rules"),
    ).select("name", "new_name")


REWRITE_DAILY_NAMES_SQL = (
    "WITH "
    + _DUCK_RULES
    + f""",
names AS (SELECT DISTINCT name FROM partner_files WHERE is_file),
d AS (SELECT name, {_DUCK_TOKENS} AS tok FROM names WHERE {_DUCK_KIND} = 'daily_history'),
j AS (
  SELECT d.name, d.tok, r.rows, r.output_name, r.offset_days, t.new_file_type, t.ambiguous,
         {duck_ymd_date('d.tok[8]')} AS base
  FROM d LEFT JOIN rules r ON r.retailer = d.tok[6]
  LEFT JOIN types t ON t.retailer = d.tok[6] AND t.file_type = d.tok[7]
)
SELECT name,
  CASE WHEN coalesce(rows, 0) > 1 OR coalesce(ambiguous, false) OR base IS NULL THEN NULL ELSE
    tok[1] || '=' || tok[2] || '-' || tok[3] || '=' || tok[4] || '-' || coalesce(output_name, tok[6]) || '-'
    || coalesce(new_file_type, tok[7]) || '-' || substr(tok[8], 9) || '='
    || strftime(base + CAST(coalesce(offset_days, 0) AS INTEGER), '%Y%m%d') END AS new_name
FROM j
"""
)


def rewrite_weekly_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly restated names with the original delivery name, dated from the retail calendar."""
    return R.rewrite_weekly_names(
        _names(spark, tables_dir),
        read_table(spark, tables_dir, "retail_calendar"),
        read_table(spark, tables_dir, "retailer_rules"),
    )


# Routing ----------------------------------------------------------------------------------------------------


def _delivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct delivered files (a path listed twice is one delivery)."""
    return (
        partner_files(spark, tables_dir)
        .where(F.col("is_file"))
        .select("path", "folder", "name", "size", "modified_at")
        .dropDuplicates(["path"])
    )


def route(
    files: DataFrame,
    calendar: DataFrame,
    rules: DataFrame,
    run_epoch: int = RT.DEFAULT_RUN_EPOCH,
) -> DataFrame:
    """Routes deliveries to lake paths.

    Restated deliveries in the retail folder are first renamed to the original they correct (weekly via
    the retail calendar, daily from their own date, both with per-retailer overrides). The name is then
    classified by the ordered naming rules and a path template is filled. Unmatched names, calendar
    misses, ambiguous overrides and impossible dates go to ``{folder}/failed_files/{name}`` with a reason.

    Deliveries that would share a path (``shared_target``) are numbered, so every ``target`` is one
    delivery's own; ``is_current`` marks the newest of them.
    """
    retail_names = files.where(F.col("folder") == RT.RETAIL_FOLDER).select("name").distinct()
    renames = (
        R.rename_restatements(retail_names, calendar, rules)
        .select(
            F.col("name").alias("_rn"),
            F.col("new_name").alias("_new"),
            F.col("reason").alias("_rename_reason"),
            F.lit(True).alias("_restated"),
        )
    )
    is_retail = F.col("folder") == RT.RETAIL_FOLDER
    joined = files.join(renames, is_retail & (files["name"] == renames["_rn"]), "left")
    restated = F.coalesce(F.col("_restated"), F.lit(False))
    routed = joined.withColumn(
        "routed_name", F.when(restated, F.col("_new")).otherwise(F.col("name"))
    ).withColumn("restated", restated)
    classified = RT.classify(routed, "folder", "routed_name")
    paths = RT.build_lake_paths(classified, run_epoch, "folder", "routed_name")
    reason = (
        F.when(F.col("_rename_reason").isNotNull(), F.col("_rename_reason"))
        .when(F.col("rule").isNull(), F.lit("no_rule"))
        .when(F.col("stamp_date").isNull(), F.lit("impossible_date"))
        .when(F.col("lake_path").isNull(), F.lit("incomplete_name"))
    )
    routes = paths.select(
        "path",
        "folder",
        "name",
        "size",
        "modified_at",
        "restated",
        "routed_name",
        "rule",
        "partner",
        "dataset",
        "frequency",
        "stamp",
        "history",
        F.coalesce(F.col("lake_path"), RT.failure_path(F.col("folder"), F.col("name"))).alias("target"),
        reason.isNotNull().alias("failed"),
        reason.alias("reason"),
    )
    numbered = RT.number_collisions(routes.withColumnRenamed("target", "shared_target"), "shared_target")
    newest = Window.partitionBy("shared_target").orderBy(F.desc("modified_at"), F.desc("path"))
    numbered = numbered.withColumn("is_current", F.row_number().over(newest) == 1)
    return numbered.withColumnRenamed("final_target", "target")


def route_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every delivered file with its lake path or failure path, at the default run time."""
    return route(
        _delivered(spark, tables_dir),
        read_table(spark, tables_dir, "retail_calendar"),
        read_table(spark, tables_dir, "retailer_rules"),
    )


def classify_keyed_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (folder, name) of key=value deliveries with rule, partner, dataset, frequency and stamp."""
    names = partner_files(spark, tables_dir).where(F.col("is_file")).select("folder", "name").distinct()
    cls = names.withColumn("_k", RT.keyed_rule(F.col("folder"), F.col("name"))).select(
        "folder", "name", "_k.*"
    )
    return cls


def classify_underscore_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (folder, name) of deliveries in the pqr, mio and cdd folders with their underscore rule."""
    names = (
        partner_files(spark, tables_dir)
        .where(F.col("is_file") & F.col("folder").isin("pqr", "mio", "cdd"))
        .select("folder", "name")
        .distinct()
    )
    return names.withColumn("_u", RT.underscore_rule(F.col("folder"), F.col("name"))).select(
        "folder", "name", "_u.rule", "_u.partner", "_u.dataset", "_u.stamp"
    )


_DUCK_UNDERSCORE = f"""
u AS (
  SELECT DISTINCT folder, name FROM partner_files WHERE is_file AND folder IN ('pqr', 'mio', 'cdd')
), p AS (
  SELECT folder, name, string_split(name, '_') AS f,
         string_split(regexp_extract(name, '{_DW}$'), '_') AS pc FROM u
), s AS (
  SELECT *, NOT contains(name, '=') AND len(list_filter(pc, lambda x: x = '')) = 0
            AND coalesce(regexp_full_match(pc[-1], '[0-9]+'), false)
            AND coalesce(regexp_full_match(pc[-2], '[0-9]+'), false) AS ok FROM p
), c AS (
  SELECT folder, name,
    CASE WHEN folder = 'pqr' AND ok AND len(pc) >= 7 THEN 8 WHEN folder = 'pqr' AND ok AND len(pc) >= 6 THEN 10
         WHEN folder = 'mio' AND ok AND len(pc) >= 7 THEN 9 WHEN folder = 'cdd' AND ok AND len(pc) >= 6 THEN 11 END AS rule,
    f FROM s
), cls AS (
  SELECT folder, name, rule,
    CASE rule WHEN 8 THEN lower(f[3]) WHEN 10 THEN lower(f[3]) WHEN 9 THEN lower(f[4]) WHEN 11 THEN lower(f[3]) END AS partner,
    CASE rule WHEN 8 THEN lower(f[5]) WHEN 10 THEN lower(f[4]) WHEN 9 THEN lower(f[5])
              WHEN 11 THEN (CASE WHEN lower(f[4]) = 'cdd' THEN 'Data' ELSE f[4] END) END AS dataset,
    CASE WHEN rule IS NOT NULL THEN f[-1] END AS stamp
  FROM c
)
"""

CLASSIFY_UNDERSCORE_NAMES_SQL = "WITH " + _DUCK_UNDERSCORE + "SELECT folder, name, rule, partner, dataset, stamp FROM cls"


def route_short_folder_files(
    spark: SparkSession, tables_dir: str, run_epoch: int = RT.DEFAULT_RUN_EPOCH
) -> DataFrame:
    """Underscore-named deliveries of the pqr, mio and cdd folders with their lake or failure path."""
    cls = classify_underscore_names(spark, tables_dir).withColumn("frequency", F.lit(None).cast("string"))
    paths = RT.build_lake_paths(cls, run_epoch)
    failed = F.col("lake_path").isNull()
    return paths.select(
        "folder",
        "name",
        F.coalesce(F.col("lake_path"), RT.failure_path(F.col("folder"), F.col("name"))).alias("path"),
        failed.alias("failed"),
    )


ROUTE_SHORT_FOLDER_FILES_SQL = (
    "WITH "
    + _DUCK_UNDERSCORE
    + f""",
d AS (SELECT *, {duck_ymd_date('stamp')} AS day, substr(stamp, 9) AS tail,
             contains(name, 'hist') OR contains(name, 'Hist') AS hist FROM cls)
SELECT folder, name,
  CASE WHEN rule IS NULL OR day IS NULL THEN folder || '/failed_files/' || name
       WHEN hist THEN folder || '/history/' || partner || '/' || dataset || '/' || strftime(day, '%Y/%m/%d') || '/' || partner || '_1700000000.csv'
       ELSE folder || '/' || partner || '/' || dataset || '/' || strftime(day, '%Y/%m/%d') || '/' || partner || '_1700000000' || tail || '.csv' END AS path,
  rule IS NULL OR day IS NULL AS failed
FROM d
"""
)


def build_lake_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classified deliveries with the template fields and the filled lake path (null when it cannot be)."""
    return route_files(spark, tables_dir).where(~F.col("failed")).select(
        "path", "folder", "routed_name", "rule", "partner", "dataset", "frequency", "stamp", "history",
        F.col("shared_target").alias("target"),
    )


def route_failed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries sent to their folder's failed_files area, with the reason."""
    return route_files(spark, tables_dir).where(F.col("failed")).select(
        "path", "folder", "name", "routed_name", F.col("shared_target").alias("target"), "reason"
    )


def route_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed deliveries that share a lake path, numbered so that none overwrites another."""
    routes = route_files(spark, tables_dir).where(~F.col("failed"))
    return routes.where(F.col("sharing") > 1).select(
        F.col("shared_target").alias("target"), "path", "name", "sharing", "seq", F.col("target").alias("final_target")
    )


# Superseding --------------------------------------------------------------------------------------------


def _retail_targets(spark: SparkSession, tables_dir: str) -> DataFrame:
    routes = route_files(spark, tables_dir).where(
        ~F.col("failed") & (F.col("folder") == RT.RETAIL_FOLDER)
    )
    targets = L.supersede_targets(routes.select("path", "name", "target", "modified_at"))
    newest = Window.partitionBy("target_dir").orderBy(F.desc("modified_at"), F.desc("path"))
    return targets.withColumn("replaces", F.row_number().over(newest) == 1).drop("modified_at")


def plan_supersede(spark: SparkSession, tables_dir: str, run_epoch: int = RT.DEFAULT_RUN_EPOCH) -> DataFrame:
    """CSV files directly in the target folders of routed retail deliveries, with their trash paths.

    Each file is listed once, for the newest delivery to its folder.
    """
    listing = read_table(spark, tables_dir, "lake_listing")
    targets = _retail_targets(spark, tables_dir).where("replaces")
    return L.replaced_files(targets, listing, RT.run_stamp(run_epoch)).select(
        "path", "target", "target_dir", "replaced_path", "trash_path"
    )


def count_superseded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per target folder of routed retail deliveries: CSV files replaced, entries kept, folder present."""
    listing = read_table(spark, tables_dir, "lake_listing")
    return L.count_superseded(_retail_targets(spark, tables_dir), listing)


def supersede_lake_files(
    spark: SparkSession, tables_dir: str, run_epoch: int = RT.DEFAULT_RUN_EPOCH
) -> DataFrame:
    """Per routed retail delivery: its target folder, the CSV files it replaces and what the folder keeps.

    The newest delivery to a folder replaces its files; the others to the same folder replace none. The
    routing is stored first, as three joins need it.
    """
    listing = read_table(spark, tables_dir, "lake_listing")
    stored = f"{run_folder(spark, 'supersede')}/targets"
    _retail_targets(spark, tables_dir).write.parquet(stored)
    targets = spark.read.parquet(stored)
    files = L.replaced_files(targets.where("replaces"), listing, RT.run_stamp(run_epoch)).groupBy("path")
    files = files.agg(F.sort_array(F.collect_list(F.struct("replaced_path", "trash_path"))).alias("files"))
    counts = L.count_superseded(targets, listing).drop("deliveries")
    return targets.join(counts, "target_dir", "left").join(files, "path", "left").select(
        "path", "target", "target_dir", "folder_exists", "replaced", "kept", "files"
    )


def lake_trash_paths(spark: SparkSession, tables_dir: str, run_epoch: int = RT.DEFAULT_RUN_EPOCH) -> DataFrame:
    """Every CSV file in the retail lake with the trash path it would move to at the run time."""
    listing = read_table(spark, tables_dir, "lake_listing")
    csv = listing.where(
        F.col("is_file") & F.col("path").startswith("/lake/retailer/") & F.col("name").endswith(".csv")
    )
    return csv.select(
        "path", L.trash_path(F.col("directory"), F.col("name"), RT.run_stamp(run_epoch)).alias("trash_path")
    )


LAKE_TRASH_PATHS_SQL = """
SELECT path, '/lake/' || split_part(rel, '/', 1) || '/Trash/' || trim(replace(rel, '/', '_'), '_')
       || '_Trash_Time_20231114-221320-' || name AS trash_path
FROM (SELECT path, name, CASE WHEN starts_with(directory, '/lake/') THEN substr(directory, 7) ELSE directory END AS rel
      FROM lake_listing WHERE is_file AND starts_with(path, '/lake/retailer/') AND suffix(name, '.csv'))
"""


def manifest_from_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lake listing as a manifest derived from each path: parent, top folder, name and depth."""
    return L.manifest_from_paths(read_table(spark, tables_dir, "lake_listing"))


MANIFEST_FROM_PATHS_SQL = """
SELECT path, regexp_extract(path, '^(.*)/[^/]*$', 1) AS parent,
       CASE WHEN starts_with(path, '/lake/') THEN regexp_extract(substr(path, 7), '^([^/]*)', 1) END AS top,
       regexp_extract(path, '([^/]*)$', 1) AS name,
       CAST(length(path) - length(replace(path, '/', '')) AS INTEGER) AS depth, size, is_file, modified_at
FROM lake_listing
"""


# Volume reports ----------------------------------------------------------------------------------------------


def partner_delivery_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landing folder and UTC day: delivered files, bytes and empty files."""
    files = _delivered(spark, tables_dir)
    return files.groupBy("folder", utc_date(F.col("modified_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size").alias("bytes"),
        F.count_if(F.col("size") == 0).alias("empty"),
    )


PARTNER_DELIVERY_VOLUME_SQL = """
SELECT folder, CAST(timezone('UTC', modified_at) AS DATE) AS day, count(*) AS files,
       sum(size) AS bytes, count(*) FILTER (WHERE size = 0) AS empty
FROM (SELECT DISTINCT path, folder, size, modified_at FROM partner_files WHERE is_file) GROUP BY ALL
"""


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivery names that arrived at more than one path, with first and last arrival."""
    files = partner_files(spark, tables_dir).where(F.col("is_file"))
    return (
        files.groupBy("folder", "name")
        .agg(
            F.count_distinct("path").alias("paths"),
            F.min("modified_at").alias("first_at"),
            F.max("modified_at").alias("last_at"),
        )
        .where(F.col("paths") > 1)
    )


DUPLICATE_DELIVERIES_SQL = """
SELECT folder, name, count(DISTINCT path) AS paths, min(modified_at) AS first_at, max(modified_at) AS last_at
FROM partner_files WHERE is_file GROUP BY folder, name HAVING count(DISTINCT path) > 1
"""


def lake_partner_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Retail lake size per (history, partner, dataset): CSV files, other files and bytes."""
    listing = read_table(spark, tables_dir, "lake_listing")
    prefix = "/lake/retailer/"
    files = listing.where(F.col("is_file") & F.col("path").startswith(prefix))
    seg = F.split(F.substring(F.col("path"), len(prefix) + 1, 1 << 30), "/", -1)
    hist = F.try_element_at(seg, F.lit(1)) == "history"
    first = F.when(hist, 2).otherwise(1)
    parts = files.withColumns(
        {
            "history": hist,
            "partner": F.try_element_at(seg, first),
            "dataset": F.try_element_at(seg, first + 1),
        }
    )
    return parts.groupBy("history", "partner", "dataset").agg(
        F.count_if(F.col("name").endswith(".csv")).alias("csv_files"),
        F.count_if(~F.col("name").endswith(".csv")).alias("other_files"),
        F.sum("size").alias("bytes"),
    )


LAKE_PARTNER_VOLUME_SQL = """
SELECT history, CASE WHEN history THEN seg[2] ELSE seg[1] END AS partner,
       CASE WHEN history THEN seg[3] ELSE seg[2] END AS dataset,
       count(*) FILTER (WHERE suffix(name, '.csv')) AS csv_files,
       count(*) FILTER (WHERE NOT suffix(name, '.csv')) AS other_files, sum(size) AS bytes
FROM (SELECT name, size, string_split(substr(path, 16), '/') AS seg, string_split(substr(path, 16), '/')[1] = 'history' AS history
      FROM lake_listing WHERE is_file AND starts_with(path, '/lake/retailer/'))
GROUP BY ALL
"""


# Operational summaries ----------------------------------------------------------------------------------


def route_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routing outcome per landing folder: deliveries and bytes routed, and failures by reason.

    A daily check of the routing run: a rise in ``calendar_miss`` or ``no_rule`` points at a missing
    calendar week or a new naming convention before files pile up in the failure folders.
    """
    routes = route_files(spark, tables_dir)
    return routes.groupBy("folder", "failed", "reason").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("size").alias("bytes")
    )
