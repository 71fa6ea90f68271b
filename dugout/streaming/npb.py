"""Streaming ingest of Japanese-league batting files into the cleaned jBat table.

Each micro-batch is typed, numbered within each Year after the rows already
stored for that Year, keyed, standardized and written into its own
``batch=<id>`` partition.  Alongside, the batch writes its row count per Year
to ``_year_counts/batch=<id>`` inside the table folder (hidden from readers of
the table by the leading underscore).  A batch's offsets are the sums of those
counts over earlier batches only: a small table of seasons x batches, so a
long-running stream never rescans its rows.  A batch replayed after a restart
overwrites its own partitions with the same rows: nothing is lost or
duplicated, and every Year stays numbered 1..n without gaps even when its rows
arrive late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dugout.functions import fallback_key
from dugout.operators.dedup import number_rows_spread
from dugout.plans.npb import CLEAN_JBAT_DDL, JBAT_DDL, standardize_teams, typed_npb_batting
from dugout.sources.catalog import conform, path_exists
from dugout.sources.schemas import staging_schema
from dugout.session import checkpoint_dir

CLEAN_COLUMNS = [f.split()[0] for f in CLEAN_JBAT_DDL.split(", ")]


def npb_stream_ingest(spark: SparkSession, source: str, checkpoint: str, table_path: str,
                      trigger: dict | None = None, files_per_trigger: int | None = None,
                      spread: int = 1024) -> StreamingQuery:
    """Ingest arriving ``npb_batters`` files into the cleaned table at ``table_path``."""
    checkpoint_dir(spark)
    reader = spark.readStream.schema(staging_schema("npb_batters"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    arriving = reader.parquet(source)

    counts_path = f"{table_path.rstrip('/')}/_year_counts"

    def ingest(batch: DataFrame, batch_id: int) -> None:
        typed = typed_npb_batting(batch).checkpoint()
        numbered = number_rows_spread(typed, ["Year"], "__local", spread=spread)
        if path_exists(spark, counts_path):
            earlier = (spark.read.parquet(counts_path).filter(F.col("batch") < batch_id)
                       .groupBy("Year").agg(F.sum("rows").alias("__offset")))
            numbered = numbered.join(earlier, "Year", "left")
        else:
            numbered = numbered.withColumn("__offset", F.lit(None).cast("bigint"))
        modeled = (numbered.withColumn("index", (F.coalesce("__offset", F.lit(0)) + F.col("__local")).cast("bigint"))
                   .withColumn("playerpk", fallback_key(["LName", "FName"], ["Team", "Year", "index"])))
        cleaned = standardize_teams(conform(modeled, JBAT_DDL)).withColumn("batch", F.lit(batch_id).cast("bigint"))
        (cleaned.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(table_path))
        (typed.groupBy("Year").agg(F.count(F.lit(1)).alias("rows"))
         .withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(counts_path))

    writer = arriving.writeStream.foreachBatch(ingest).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def read_cleaned(spark: SparkSession, table_path: str) -> DataFrame:
    """The cleaned table written by the stream, in its declared 45 columns."""
    return spark.read.parquet(table_path).select(*CLEAN_COLUMNS)
