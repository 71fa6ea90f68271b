"""Exactly-once streaming ingest of salary rows into the modeled salaries table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from dugout.functions import composite_key
from dugout.sources.schemas import staging_schema

SALARY_COLUMNS = ["playerID", "yearID", "teamID", "lgID", "salary"]


def salary_stream_dedup(spark: SparkSession, source: str, checkpoint: str, table_path: str,
                        trigger: dict | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each distinct salary row once to the Parquet table at ``table_path``.

    ``dropDuplicates`` over all five columns keeps every row seen in the
    checkpointed state, so a repeat is dropped however late it arrives; a
    corrected salary is a different row and is kept.  The file sink commits
    each batch through its own log, so a restart neither loses nor repeats rows.
    """
    reader = spark.readStream.schema(staging_schema("salaries"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    rows = (reader.parquet(source).select(*SALARY_COLUMNS).dropDuplicates()
            .withColumn("pysID", composite_key("playerID", "yearID")))
    writer = (rows.writeStream.outputMode("append").format("parquet")
              .option("path", table_path).option("checkpointLocation", checkpoint))
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_salaries_table(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.parquet(table_path).select(*SALARY_COLUMNS, "pysID")
