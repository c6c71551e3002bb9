"""Feed arrival jobs: expected folders, arrival flags per run day, arrival rates and late drops."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeintake.operators import arrivals as A
from lakeintake.session import read_table

# Run time of the expected-folder report, and the month of daily 06:00 UTC runs checked for arrivals.
REPORT_RUN = dt.datetime(2024, 3, 31, 22, 30, 0)
FIRST_RUN = dt.datetime(2024, 3, 2, 6, 0, 0)
LAST_RUN = dt.datetime(2024, 3, 29, 6, 0, 0)


def expected_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: local date at the report run time, minus the feed's lag, and its dated folder."""
    return A.expected_partitions(read_table(spark, tables_dir, "feeds"), REPORT_RUN)


EXPECTED_PARTITIONS_SQL = """
SELECT feed, local_date, expected_date, root || '/' || strftime(expected_date, '%Y/%m/%d') || '/' AS expected_folder
FROM (SELECT feed, root, CAST(timezone(time_zone, TIMESTAMPTZ '2024-03-31 22:30:00+00') AS DATE) AS local_date,
             CAST(CAST(timezone(time_zone, TIMESTAMPTZ '2024-03-31 22:30:00+00') AS DATE) - lag_days AS DATE) AS expected_date
      FROM feeds)
"""


def check_feed_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed and run day: the expected folder and whether the feed's file has landed there."""
    runs = A.feed_runs(read_table(spark, tables_dir, "feeds"), FIRST_RUN, LAST_RUN)
    return A.check_arrivals(runs, read_table(spark, tables_dir, "lake_listing"))


_DUCK_RUNS = """
runs AS (
  SELECT f.feed, f.file_name, CAST(r.run AS DATE) AS run_date,
         f.root || '/' || strftime(CAST(timezone(f.time_zone, timezone('UTC', r.run)) AS DATE) - f.lag_days, '%Y/%m/%d') || '/' AS expected_folder
  FROM feeds f, (SELECT unnest(generate_series(TIMESTAMP '2024-03-02 06:00:00', TIMESTAMP '2024-03-29 06:00:00', INTERVAL 1 DAY)) AS run) r
), checked AS (
  SELECT feed, run_date, expected_folder,
         CASE WHEN EXISTS (SELECT 1 FROM lake_listing l WHERE l.is_file AND l.directory || '/' = runs.expected_folder
                           AND l.name = runs.file_name) THEN 'Y' ELSE 'N' END AS arrived
  FROM runs
)
"""

CHECK_FEED_ARRIVALS_SQL = "WITH " + _DUCK_RUNS + "SELECT feed, run_date, expected_folder, arrived FROM checked"


def feed_arrival_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: runs in the month, runs whose file had arrived, and the arrival rate."""
    checked = check_feed_arrivals(spark, tables_dir)
    out = checked.groupBy("feed").agg(
        F.count(F.lit(1)).cast("int").alias("runs"),
        F.count_if(F.col("arrived") == "Y").cast("int").alias("arrived"),
    )
    return out.withColumn("rate", F.col("arrived").cast("double") / F.col("runs"))


FEED_ARRIVAL_RATES_SQL = (
    "WITH "
    + _DUCK_RUNS
    + """SELECT feed, CAST(count(*) AS INTEGER) AS runs, CAST(count(*) FILTER (WHERE arrived = 'Y') AS INTEGER) AS arrived,
       CAST(count(*) FILTER (WHERE arrived = 'Y') AS DOUBLE) / count(*) AS rate FROM checked GROUP BY feed"""
)


def late_feed_drops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed files that landed after 08:00 local time on the day after their folder date."""
    return A.late_drops(read_table(spark, tables_dir, "feeds"), read_table(spark, tables_dir, "lake_listing"))


LATE_FEED_DROPS_SQL = """
WITH j AS (
  SELECT f.feed, f.time_zone, l.modified_at,
         TRY_CAST(regexp_extract(substr(l.directory, length(f.root) + 1), '^/([0-9]{4})/([0-9]{2})/([0-9]{2})$', 1) || '-' ||
                  regexp_extract(substr(l.directory, length(f.root) + 1), '^/([0-9]{4})/([0-9]{2})/([0-9]{2})$', 2) || '-' ||
                  regexp_extract(substr(l.directory, length(f.root) + 1), '^/([0-9]{4})/([0-9]{2})/([0-9]{2})$', 3) AS DATE) AS folder_date
  FROM lake_listing l JOIN feeds f ON l.name = f.file_name
  WHERE l.is_file AND starts_with(l.directory, f.root)
    AND regexp_matches(substr(l.directory, length(f.root) + 1), '^/([0-9]{4})/([0-9]{2})/([0-9]{2})$')
)
SELECT feed, folder_date, modified_at, timezone(time_zone, CAST(folder_date + 1 AS TIMESTAMP) + INTERVAL 8 HOUR) AS deadline,
       modified_at > timezone(time_zone, CAST(folder_date + 1 AS TIMESTAMP) + INTERVAL 8 HOUR) AS late
FROM j WHERE folder_date IS NOT NULL
"""


def feed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed: dated drops, how many landed after the next-day 08:00 local deadline, and the worst
    delay past the deadline in seconds (null when none was late)."""
    drops = late_feed_drops(spark, tables_dir)
    delay = F.unix_seconds(F.col("modified_at")) - F.unix_seconds(F.col("deadline"))
    return drops.groupBy("feed").agg(
        F.count(F.lit(1)).alias("drops"),
        F.count_if("late").alias("late"),
        F.max(F.when(F.col("late"), delay)).alias("worst_delay_seconds"),
    )


FEED_LATENESS_SQL = (
    "SELECT feed, count(*) AS drops, count(*) FILTER (WHERE late) AS late, "
    "max(CASE WHEN late THEN CAST(epoch(modified_at) - epoch(deadline) AS BIGINT) END) AS worst_delay_seconds FROM ("
    + LATE_FEED_DROPS_SQL
    + ") GROUP BY feed"
)
