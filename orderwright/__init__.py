"""orderwright: clean, validate, load and analyse an online shop's order feeds on Spark.

The package turns three landed feeds (customers, orders and order lines, each row
tagged with the file and record number it came from) into three validated tables,
and answers the shop's revenue and data-quality questions over them.

Layout:

- ``functions``  Column expressions for the cleaning rules (tokens, emails, dates,
  amounts, statuses).
- ``sources``    Readers for the landed feeds (Parquet landing tables, CSV and JSON
  Lines files) under declared schemas.
- ``operators``  DataFrame -> DataFrame building blocks: conforming, deduplication,
  orphan drops, integrity checks, views and approximate analytics.
- ``plans``      Whole jobs: the staged load, the warehouse writer, the report feed
  and every named query as a function of ``(spark, feed_dir)``.
- ``streaming``  Structured Streaming versions of the load and its metrics.
"""

__version__ = "0.1.0"
