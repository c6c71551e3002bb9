"""Column expressions shared by the operators; all are built-in Spark expressions (no UDFs)."""

from lakeintake.functions.numbers import is_decimal_text, truncated_int
from lakeintake.functions.dates import (
    day_of_epoch,
    epoch_datetime_text,
    utc_date,
    dmy_date,
    ymd_date,
)

__all__ = [
    "is_decimal_text",
    "truncated_int",
    "day_of_epoch",
    "epoch_datetime_text",
    "utc_date",
    "dmy_date",
    "ymd_date",
]
