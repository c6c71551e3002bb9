"""Partner delivery versions: series keys, delivery dates, restatement kinds and latest-version flags.

A restatement is a partner's corrected re-delivery of an earlier week or day. Names carry a frequency
marker (``Daily=``, ``Weekly=``, ``Weekly1=`` ... ``Weekly7=``); the text before it identifies the
series and the text after it is the delivery date.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Frequency markers, in priority order: when several occur exactly once, the last one listed wins.
MARKERS = ("Daily=", "Weekly=", "Weekly1=", "Weekly2=", "Weekly3=", "Weekly4=", "Weekly5=", "Weekly6=", "Weekly7=")

# A word character (Unicode letter, decimal digit or underscore) and a decimal digit, as regex classes
# that Java and RE2 read alike.
WORD = r"[\p{L}\p{Nd}_]"
DIGIT = r"\p{Nd}"

# Restatement name shapes, tried in order at the start of the name (anything may follow):
# W=D-W=W-W-W-W- + 6 digits + Weekly=, W=D-W=W-W-W- + 6 digits + Weekly=, W=D-W=W-W-W-W- + 8 digits + Daily=.
_W, _D = WORD + "+", DIGIT + "+"
RESTATEMENT_SHAPES = (
    ("weekly_history", f"^{_W}={_D}-{_W}={_W}-{_W}-{_W}-{_W}-{DIGIT}{{6}}Weekly="),
    ("weekly", f"^{_W}={_D}-{_W}={_W}-{_W}-{_W}-{DIGIT}{{6}}Weekly="),
    ("daily_history", f"^{_W}={_D}-{_W}={_W}-{_W}-{_W}-{_W}-{DIGIT}{{8}}Daily="),
)

# Characters trimmed from both ends of the text after the marker.
DATE_TRIM = r"^[-,' +]+|[-,' +]+$"


def _occurrences(name: Column, marker: str) -> Column:
    return F.size(F.split(name, re.escape(marker), -1)) - 1


def version_marker(name: Column) -> Column:
    """The winning frequency marker of a name, or null when none occurs exactly once."""
    out = F.lit(None).cast("string")
    for marker in MARKERS:
        out = F.when(_occurrences(name, marker) == 1, F.lit(marker)).otherwise(out)
    return out


def with_versions(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Adds ``marker``, ``series`` (name up to and including the marker) and ``date`` (8 characters)."""
    name = F.col(name_col)
    marker = F.col("marker")
    after = F.expr(f"substr(`{name_col}`, instr(`{name_col}`, marker) + length(marker))")
    return (
        df.withColumn("marker", version_marker(name))
        .withColumn(
            "series",
            F.when(marker.isNull(), name).otherwise(
                F.expr(f"substr(`{name_col}`, 1, instr(`{name_col}`, marker) - 1 + length(marker))")
            ),
        )
        .withColumn(
            "date",
            F.when(marker.isNull(), F.lit("")).otherwise(
                F.substring(F.regexp_replace(after, DATE_TRIM, ""), 1, 8)
            ),
        )
    )


def restatement_kind(name: Column) -> Column:
    """The first restatement shape a name matches at its start, or null."""
    out = F.lit(None).cast("string")
    for kind, pattern in reversed(RESTATEMENT_SHAPES):
        out = F.when(name.rlike(pattern), F.lit(kind)).otherwise(out)
    return out


def with_restatements(df: DataFrame, name_col: str = "name") -> DataFrame:
    """Adds ``kind`` (restatement shape or null) and ``restated`` (``Y``/``N``)."""
    return df.withColumn("kind", restatement_kind(F.col(name_col))).withColumn(
        "restated", F.when(F.col("kind").isNotNull(), F.lit("Y")).otherwise(F.lit("N"))
    )


def file_names(manifest: DataFrame) -> DataFrame:
    """Distinct names of the files (not folders) of a manifest."""
    return manifest.where(F.col("is_file")).select("name").distinct()


def flag_latest_version(names: DataFrame) -> DataFrame:
    """Names of series that have a restated name, with ``mdate`` and ``process_ind``.

    ``mdate`` is the greatest restated date of the series, compared as text; every name whose date
    equals it gets ``Y`` (ties included). Series without a restated name are dropped. The series is
    the window key, so each series is resolved inside one task; series are small (one per partner
    dataset and marker), however skewed the partners are.
    """
    v = with_restatements(with_versions(names))
    series = Window.partitionBy("series")
    flagged = v.withColumn(
        "mdate", F.max(F.when(F.col("restated") == "Y", F.col("date"))).over(series)
    ).where(F.col("mdate").isNotNull())
    return flagged.withColumn(
        "process_ind", F.when(F.col("date") == F.col("mdate"), F.lit("Y")).otherwise(F.lit("N"))
    )


def count_versions(flagged: DataFrame) -> DataFrame:
    """One row: names in restated series, those selected (``Y``) and those skipped (``N``)."""
    return flagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("process_ind") == "Y").alias("selected"),
        F.count_if(F.col("process_ind") == "N").alias("skipped"),
    )
