"""dugout: batch preparation and analytics of baseball and college statistics on Apache Spark.

The package loads raw staging tables, models them into typed and keyed tables,
cleans them with value mappings and ordered rules, and answers join, aggregate
and cross-league reporting queries.  Every step is a Spark DataFrame plan, so
Catalyst prunes columns, pushes filters into the Parquet scans and picks join
strategies at run time.

Layout:

* ``dugout.sources``   – reading staging tables and CSV exports, writing tables and snapshots
* ``dugout.functions`` – column expressions: safe casts, keys, dates, recodings
* ``dugout.operators`` – DataFrame-to-DataFrame operators: dedup, rules, set ops, profiling,
  sketches, graph components, regression
* ``dugout.plans``     – the modeled tables, queries, reports and batch jobs
* ``dugout.streaming`` – Structured Streaming ingest jobs
"""

__version__ = "0.1.0"
