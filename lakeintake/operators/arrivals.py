"""Feed arrival checks: where each day's feed file should land, and whether and when it landed.

Run times are instants given as UTC wall-clock text; local dates use each feed's own time zone
(IANA name or ``CET``, with daylight saving), computed on ``TIMESTAMP_NTZ`` values so the session time
zone never enters the result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _utc_ntz(moment: dt.datetime) -> Column:
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def local_date(run_utc: Column, time_zone: Column) -> Column:
    """Calendar date of a UTC wall-clock ``TIMESTAMP_NTZ`` in ``time_zone``."""
    return F.to_date(F.convert_timezone(F.lit("UTC"), time_zone, run_utc))


def folder_for(root: Column, day: Column) -> Column:
    """``{root}/yyyy/MM/dd/`` (zero-padded, with a final slash)."""
    return F.concat(root, F.lit("/"), F.date_format(day, "yyyy/MM/dd"), F.lit("/"))


def expected_partitions(feeds: DataFrame, run_time: dt.datetime) -> DataFrame:
    """Per feed: the run's local date, that date minus ``lag_days``, and the dated folder to look in."""
    local = local_date(_utc_ntz(run_time), F.col("time_zone"))
    expected = F.date_sub(local, F.col("lag_days"))
    return feeds.select(
        "feed",
        local.alias("local_date"),
        expected.alias("expected_date"),
        folder_for(F.col("root"), expected).alias("expected_folder"),
    )


def feed_runs(feeds: DataFrame, first_run: dt.datetime, last_run: dt.datetime) -> DataFrame:
    """One row per feed and daily run from ``first_run`` to ``last_run`` (same time of day), with the
    expected folder of each run. The runs are generated per feed row, not by a join."""
    runs = F.sequence(_utc_ntz(first_run), _utc_ntz(last_run), F.expr("INTERVAL 1 DAY"))
    per_run = feeds.select(
        "feed", "root", "file_name", "time_zone", "lag_days", F.explode(runs).alias("_run")
    )
    expected = F.date_sub(local_date(F.col("_run"), F.col("time_zone")), F.col("lag_days"))
    return per_run.select(
        "feed",
        "file_name",
        F.to_date("_run").alias("run_date"),
        folder_for(F.col("root"), expected).alias("expected_folder"),
    )


def check_arrivals(runs: DataFrame, listing: DataFrame) -> DataFrame:
    """Adds ``arrived`` (``Y``/``N``): a file named ``file_name`` lies directly in the expected folder.

    The listing is first reduced to the (folder, name) pairs that some run expects, with a semi join
    whose small side is the expectations, so the large listing is scanned once and never shuffled
    whole; a missing folder simply gives ``N``.
    """
    wanted = runs.select(
        F.regexp_replace("expected_folder", "/$", "").alias("directory"), F.col("file_name").alias("name")
    ).distinct()
    hits = (
        listing.where(F.col("is_file"))
        .select("directory", "name")
        .join(wanted, ["directory", "name"], "left_semi")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    keyed = runs.withColumn("_dir", F.regexp_replace("expected_folder", "/$", ""))
    joined = keyed.join(
        hits, (keyed["_dir"] == hits["directory"]) & (keyed["file_name"] == hits["name"]), "left"
    )
    return joined.select(
        "feed",
        "run_date",
        "expected_folder",
        F.when(F.col("_hit"), F.lit("Y")).otherwise(F.lit("N")).alias("arrived"),
    )


def late_drops(feeds: DataFrame, listing: DataFrame, deadline_hour: int = 8) -> DataFrame:
    """Feed files with their folder date, the next-day local deadline and whether they landed after it."""
    files = listing.where(F.col("is_file")).select("directory", "name", "modified_at")
    f = feeds.select("feed", "root", "file_name", "time_zone")
    joined = files.join(f, files["name"] == f["file_name"])
    rest = F.expr("substr(directory, length(root) + 1)")
    pattern = r"^/([0-9]{4})/([0-9]{2})/([0-9]{2})$"
    folder_date = F.try_to_date(
        F.concat_ws("-", F.regexp_extract(rest, pattern, 1), F.regexp_extract(rest, pattern, 2), F.regexp_extract(rest, pattern, 3)),
        "yyyy-MM-dd",
    )
    in_root = F.col("directory").startswith(F.col("root")) & rest.rlike(pattern)
    dated = joined.where(in_root).withColumn("folder_date", folder_date).where(F.col("folder_date").isNotNull())
    nxt = F.date_add(F.col("folder_date"), 1)
    deadline = F.make_timestamp(
        F.year(nxt), F.month(nxt), F.dayofmonth(nxt), F.lit(deadline_hour), F.lit(0), F.lit(0), F.col("time_zone")
    )
    return dated.select(
        "feed",
        "folder_date",
        "modified_at",
        deadline.alias("deadline"),
        (F.col("modified_at") > deadline).alias("late"),
    )
