"""Sinks: partitioned appends, delimited exports, quarantine text and run logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lakeintake.sources.delimited import write_delimited, write_quarantine

__all__ = ["append_partitioned", "append_run_log", "write_delimited", "write_quarantine"]


def append_partitioned(df: DataFrame, path: str, by: Sequence[str], fmt: str = "parquet") -> None:
    """Appends ``df`` to a table partitioned by ``by``; partitions not in ``df`` are untouched.

    The ``rebalance`` hint lets adaptive execution size the write tasks (splitting a busy partition and
    merging small ones) instead of writing one task per partition value or one file per input task.
    Appends are atomic per job commit only: a rerun of the same data appends it again.
    """
    df.hint("rebalance", *by).write.mode("append").partitionBy(*by).format(fmt).save(path)


def append_run_log(log: DataFrame, path: str) -> None:
    """Appends typed run-log rows (one per device and run)."""
    log.write.mode("append").parquet(path)
