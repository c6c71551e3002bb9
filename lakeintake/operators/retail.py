"""Retail calendar, per-retailer overrides and the renaming of restated deliveries to their originals.

A weekly restatement names its retail week (``yyyyww``); the retail calendar gives that week's
publication date. A daily restatement names its original day directly. Per-retailer overrides change
the output retailer name, the calendar alias, the weekly frequency, the file type and shift the date.
All lookups are joins against small, per-retailer tables that the planner may broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeintake.functions.dates import dmy_date, ymd_date
from lakeintake.operators.versions import restatement_kind

# Runs of word characters and apostrophes: the tokens t0, t1, ... of a delivery name.
TOKEN_PATTERN = r"[\p{L}\p{Nd}_']+"


def name_tokens(name: Column) -> Column:
    return F.regexp_extract_all(name, F.lit(TOKEN_PATTERN), 0)


def token(tokens: Column, i: int) -> Column:
    """Token ``i`` (0-based; negative counts from the end), null when absent."""
    if i >= 0:
        return F.try_element_at(tokens, F.lit(i + 1))
    return F.try_element_at(tokens, F.lit(i))


# Calendar ------------------------------------------------------------------------------------------


def parse_retail_calendar(calendar: DataFrame) -> DataFrame:
    """One row per (retailer, year_week): earliest valid publication date and whether dates conflict."""
    valid = calendar.withColumn("_d", dmy_date(F.col("date"))).where(
        F.col("retailer").isNotNull() & F.col("year_week").isNotNull() & F.col("_d").isNotNull()
    )
    return valid.groupBy("retailer", "year_week").agg(
        F.min("_d").alias("publish_date"), (F.count_distinct("_d") > 1).alias("conflicting")
    )


def calendar_coverage(calendar: DataFrame) -> DataFrame:
    """Per retailer: rows, distinct weeks, unreadable rows and the range of valid dates."""
    d = dmy_date(F.col("date"))
    bad_week = ~F.coalesce(F.col("year_week").rlike(r"^[0-9]{6}$"), F.lit(False))
    return calendar.groupBy("retailer").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("year_week").alias("weeks"),
        F.count_if(d.isNull() | bad_week).alias("invalid"),
        F.min(d).alias("first_date"),
        F.max(d).alias("last_date"),
    )


# Overrides -----------------------------------------------------------------------------------------


def offset_days(date_offset: Column) -> Column:
    """Signed day count of ``Week_n`` (n weeks) or ``Day_n`` (n days) text; null when unreadable."""
    n = F.regexp_extract(date_offset, r"^[^_]*_([+-]?[0-9]+)$", 1)
    days = F.when(date_offset.rlike(r"^[^_]*_[+-]?[0-9]+$"), n.try_cast("int"))
    return F.when(date_offset.startswith("Week"), days * 7).otherwise(days)


def type_overrides(rules: DataFrame) -> DataFrame:
    """(retailer, file_type) -> new_file_type, with ``_ambiguous`` when a type maps two ways."""
    entries = rules.select("retailer", F.explode("type_map").alias("t")).select(
        "retailer", F.col("t.file_type").alias("file_type"), F.col("t.new_file_type").alias("new")
    )
    return entries.groupBy("retailer", "file_type").agg(
        F.min("new").alias("new_file_type"), (F.count_distinct("new") > 1).alias("_ambiguous")
    )


def resolve_retailer_rules(rules: DataFrame) -> DataFrame:
    """One row per retailer: rule rows, conflict flag, and the effective values when unambiguous.

    A retailer conflicts when several rule rows name it or one of its file types maps two ways. Its
    override values and day offset are given only when exactly one row names it.
    """
    two_way = (
        type_overrides(rules)
        .where("_ambiguous")
        .select("retailer")
        .distinct()
        .withColumn("_two_way", F.lit(True))
    )

    def single(c: str) -> Column:
        return F.when(F.count(F.lit(1)) == 1, F.first(c)).alias(c)

    per = rules.groupBy("retailer").agg(
        F.count(F.lit(1)).alias("rows"),
        single("output_name"),
        single("calendar_name"),
        single("frequency"),
        single("date_offset"),
    )
    out = per.join(two_way, "retailer", "left")
    return out.select(
        "retailer",
        "rows",
        ((F.col("rows") > 1) | F.coalesce(F.col("_two_way"), F.lit(False))).alias("conflict"),
        "output_name",
        "calendar_name",
        "frequency",
        "date_offset",
        offset_days(F.col("date_offset")).alias("offset_days"),
    )


def apply_overrides(files: DataFrame, rules: DataFrame, retailer_col: str = "retailer", type_col: str = "file_type") -> DataFrame:
    """Adds each file's retailer overrides, keyed by the retailer as written (case-sensitive).

    Added columns: ``_rows`` (rule rows naming the retailer), ``_out`` (output name), ``_cal`` (calendar
    alias), ``_freq`` (weekly frequency), ``_offset`` (days) and, by retailer and file type, ``_new_type``
    and ``_type_two_way``. Values are null on a miss, so ``coalesce(override, value)`` keeps the input.
    Both lookups are left joins against per-retailer tables that the planner may broadcast.
    """
    resolved = resolve_retailer_rules(rules).select(
        F.col("retailer").alias("_rr"),
        F.col("rows").alias("_rows"),
        F.col("output_name").alias("_out"),
        F.col("calendar_name").alias("_cal"),
        F.col("frequency").alias("_freq"),
        F.col("offset_days").alias("_offset"),
    )
    types = type_overrides(rules).select(
        F.col("retailer").alias("_tr"),
        F.col("file_type").alias("_tt"),
        F.col("new_file_type").alias("_new_type"),
        F.col("_ambiguous").alias("_type_two_way"),
    )
    j = files.join(resolved, files[retailer_col] == resolved["_rr"], "left")
    return j.join(types, (j[retailer_col] == types["_tr"]) & (j[type_col] == types["_tt"]), "left")


def shift_publish_date(df: DataFrame, date_col: str, out: str, offset_col: str = "_offset") -> DataFrame:
    """Adds ``out``: ``date_col`` shifted by the retailer's offset in days (no offset, no shift)."""
    return df.withColumn(out, F.date_add(F.col(date_col), F.coalesce(F.col(offset_col), F.lit(0))))


# Restatement renames -------------------------------------------------------------------------------------

WEEKLY_KINDS = ("weekly_history", "weekly")
DAILY_KIND = "daily_history"


def restatement_parts(names: DataFrame) -> DataFrame:
    """Restated names with their kind, tokens, retailer, file type, period and (weekly) retail week.

    Token positions: a daily restatement, or a weekly one whose t4 is exactly ``History``, has retailer
    t5, type t6 and period t7; any other weekly one has retailer t4, type t5 and period t6. A weekly
    period is ``yyyyww`` followed by the frequency; a daily period is ``yyyyMMdd`` followed by it.
    """
    tok = F.col("_tok")
    daily = F.col("kind") == DAILY_KIND
    shifted = daily | (token(tok, 4) == "History")
    return (
        names.withColumn("kind", restatement_kind(F.col("name")))
        .where(F.col("kind").isNotNull())
        .withColumn("_tok", name_tokens(F.col("name")))
        .withColumn("retailer", F.when(shifted, token(tok, 5)).otherwise(token(tok, 4)))
        .withColumn("file_type", F.when(shifted, token(tok, 6)).otherwise(token(tok, 5)))
        .withColumn("_period", F.when(shifted, token(tok, 7)).otherwise(token(tok, 6)))
        .withColumn("year_week", F.when(~daily, F.substring(F.col("_period"), 1, 6)))
    )


def _original_name(tok: Column, retailer: Column, file_type: Column, frequency: Column, day: Column) -> Column:
    return F.concat(
        token(tok, 0), F.lit("="), token(tok, 1), F.lit("-"), token(tok, 2), F.lit("="), token(tok, 3),
        F.lit("-"), retailer, F.lit("-"), file_type, F.lit("-"), frequency, F.lit("="),
        F.date_format(day, "yyyyMMdd"),
    )


def rename_restatements(names: DataFrame, calendar: DataFrame, rules: DataFrame) -> DataFrame:
    """Every restated name with the name of the original delivery it corrects: ``t0=t1-t2=t3-R-T-F=yyyyMMdd``.

    R is the retailer's output name, T its type override, and the date the base date plus the
    retailer's offset (``Week_n`` weeks or ``Day_n`` days). A weekly restatement's base date is the
    retail calendar's date for its week, looked up under the retailer's calendar alias upper-cased, and
    F is the retailer's frequency override or the period's text after the week. A daily
    restatement's base date is its own eight digits and F the period's text after them.

    One pass over the names with left joins to the per-retailer rules, type overrides and parsed
    calendar. ``new_name`` is null with a ``reason`` for an ambiguous rule or type, a calendar miss or
    an impossible date.
    """
    j = apply_overrides(restatement_parts(names), rules)
    cal = parse_retail_calendar(calendar).select(
        F.col("retailer").alias("_cr"), F.col("year_week").alias("_cw"), F.col("publish_date").alias("_pd")
    )
    weekly = F.col("kind").isin(*WEEKLY_KINDS)
    single = F.coalesce(F.col("_rows"), F.lit(0)) <= 1
    alias = F.when((F.col("_rows") == 1) & F.col("_cal").isNotNull(), F.col("_cal")).otherwise(F.col("retailer"))
    j = j.withColumn("_cal_key", F.when(weekly, F.upper(alias)))
    j = j.join(cal, (j["_cal_key"] == cal["_cr"]) & (j["year_week"] == cal["_cw"]), "left")
    base = F.when(weekly, F.when(single, F.col("_pd"))).otherwise(ymd_date(F.col("_period")))
    freq = F.when(weekly, F.coalesce(F.col("_freq"), F.substring(F.col("_period"), 7, 1 << 20))).otherwise(
        F.substring(F.col("_period"), 9, 1 << 20)
    )
    reason = (
        F.when(~single, F.lit("ambiguous_rule"))
        .when(F.coalesce(F.col("_type_two_way"), F.lit(False)), F.lit("ambiguous_type"))
        .when(F.col("base_date").isNull() & weekly, F.lit("calendar_miss"))
        .when(F.col("base_date").isNull(), F.lit("impossible_date"))
    )
    out = shift_publish_date(j.withColumn("base_date", base).withColumn("reason", reason), "base_date", "_day")
    new_name = _original_name(
        F.col("_tok"),
        F.coalesce(F.col("_out"), F.col("retailer")),
        F.coalesce(F.col("_new_type"), F.col("file_type")),
        freq,
        F.col("_day"),
    )
    return out.select(
        "name",
        "kind",
        "retailer",
        "file_type",
        "year_week",
        "base_date",
        F.when(F.col("reason").isNull(), new_name).alias("new_name"),
        "reason",
    )


def lookup_week_date(names: DataFrame, calendar: DataFrame, rules: DataFrame) -> DataFrame:
    """Weekly restatements with retailer, retail week and the calendar's publication date (``base_date``)."""
    renamed = rename_restatements(names, calendar, rules)
    return renamed.where(F.col("kind").isin(*WEEKLY_KINDS))


def rewrite_weekly_names(names: DataFrame, calendar: DataFrame, rules: DataFrame) -> DataFrame:
    """Weekly restated names renamed to their original, dated from the retail calendar."""
    return rename_restatements(names, calendar, rules).where(F.col("kind").isin(*WEEKLY_KINDS))


def rewrite_daily_names(names: DataFrame, calendar: DataFrame, rules: DataFrame) -> DataFrame:
    """Daily restated names renamed to their original, dated from their own eight digits."""
    return rename_restatements(names, calendar, rules).where(F.col("kind") == DAILY_KIND)
