"""Date and time expressions that do not depend on the session time zone.

Epoch seconds and instants are turned into UTC calendar values by integer arithmetic on days, so the
results are the same whatever ``spark.sql.session.timeZone`` a caller runs with.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def day_of_epoch(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds."""
    return F.date_from_unix_date(F.floor(seconds / SECONDS_PER_DAY).cast("int"))


def epoch_datetime_text(seconds: Column) -> Column:
    """Epoch seconds as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    secs = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return F.concat(
        F.date_format(day_of_epoch(seconds), "yyyy-MM-dd"),
        F.format_string(
            " %02d:%02d:%02d",
            (secs / 3600).cast("int"),
            (F.pmod(secs, F.lit(3600)) / 60).cast("int"),
            F.pmod(secs, F.lit(60)).cast("int"),
        ),
    )


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a timestamp (instant) column."""
    return day_of_epoch(F.unix_seconds(instant.cast("timestamp")))


def _padded_date(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.try_to_date(text, "yyyy-MM-dd")


def dmy_date(text: Column) -> Column:
    """Strict ``d/M/yyyy`` date: one- or two-digit day and month, four-digit year, a real date; else null."""
    pattern = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
    return F.when(
        text.rlike(pattern),
        _padded_date(
            F.regexp_extract(text, pattern, 3),
            F.regexp_extract(text, pattern, 2),
            F.regexp_extract(text, pattern, 1),
        ),
    )


def ymd_date(text: Column) -> Column:
    """Date from the first eight characters ``yyyyMMdd`` when they are digits forming a real date; else null."""
    head = F.substring(text, 1, 8)
    return F.when(
        head.rlike(r"^[0-9]{8}$"),
        _padded_date(F.substring(head, 1, 4), F.substring(head, 5, 2), F.substring(head, 7, 2)),
    )
