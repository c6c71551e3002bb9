"""End-to-end jobs over a folder of Parquet tables, each ``(spark, tables_dir) -> DataFrame``.

``telemetry``, ``ingest``, ``facts``, ``partners``, ``arrivals`` and ``regions`` group the jobs by
subject; constants ending in ``_SQL`` state a job's result as DuckDB SQL over the same tables.
"""
