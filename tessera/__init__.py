"""tessera: lakehouse analytics jobs built on Spark's DataFrame, SQL and Structured Streaming APIs.

Sub-packages:

- ``sources``   readers and writers: landed files, Parquet tables, JDBC, partitioned and compacted layouts.
- ``functions`` column expressions: typed parsing of raw text, text cleanup, masking, hashing, dates.
- ``operators`` reusable ``DataFrame -> DataFrame`` operators: dedup, top-k, skew-safe joins and sums,
  slowly changing dimensions, merges and change feeds, data-quality rules.
- ``plans``     the analytics jobs of the lakehouse (orders, customers, rides, sensors, web, platform, features),
  each a function of ``(spark, root)`` over the tables stored under ``root``.
- ``streaming`` Structured Streaming jobs: file ingest, watermarked rollups, dedup, change streams, alerts.
"""

__version__ = "0.1.0"
