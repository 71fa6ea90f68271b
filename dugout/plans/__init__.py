"""The modeled tables, the queries and reports, and the batch jobs that write tables.

Every query is a function ``(spark, data_dir, **parameters) -> DataFrame`` over the staging tables in
``data_dir``."""
