"""Parsing of measurement text into numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optionally signed plain decimal (21.7, -0.5, 20) with optional surrounding white space; group 1 is
# the integer part, so one regular expression both validates the text and truncates it toward zero.
DECIMAL_TEXT = r"^\s*([+-]?[0-9]+)(?:\.[0-9]+)?\s*$"


def is_decimal_text(text: Column) -> Column:
    """True when the text, trimmed of surrounding white space, is a plain signed decimal; false otherwise."""
    return F.coalesce(text.rlike(DECIMAL_TEXT), F.lit(False))


def truncated_int(text: Column) -> Column:
    """Integer value of plain decimal text, truncated toward zero; null for anything else.

    This is the lenient string-to-int cast applied to telemetry values: ``'21.7'`` gives 21,
    ``'-0.5'`` gives 0, while ``'n/a'``, ``''``, ``'22,5'`` and ``'1e2'`` give null. It stays valid
    under ANSI mode: a non-matching text extracts as the empty string, and ``try_cast`` turns that
    (or an integer too large for the type) into null.
    """
    return F.regexp_extract(text, DECIMAL_TEXT, 1).try_cast("int")


def decimal_value(text: Column) -> Column:
    """Plain decimal text as a double, keeping fractions (``'21.7'`` gives 21.7); null for anything else."""
    return F.when(
        text.rlike(DECIMAL_TEXT), F.regexp_extract(text, r"^\s*([+-]?[0-9]+(?:\.[0-9]+)?)\s*$", 1).try_cast("double")
    )
