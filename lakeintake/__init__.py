"""lakeintake: data-lake ingestion and data-quality jobs expressed as Spark DataFrame plans.

Subpackages:

* ``sources``   -- readers and writers (nested JSON snapshots, delimited text, file manifests, sinks).
* ``functions`` -- reusable column expressions (number parsing, dates, names, geodesy).
* ``operators`` -- ``DataFrame -> DataFrame`` building blocks (flattening, quality checks, routing, ...).
* ``plans``     -- end-to-end jobs over a folder of tables, each ``(spark, tables_dir) -> DataFrame``.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
