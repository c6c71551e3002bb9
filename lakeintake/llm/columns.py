"""Names for helper columns."""

from __future__ import annotations

from pyspark.sql import DataFrame


def free_name(docs: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column of ``docs`` has that name in any case."""
    taken = {name.lower() for name in docs.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted
