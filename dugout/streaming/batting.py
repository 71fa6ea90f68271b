"""Streaming jobs over batting lines: team-season run totals and the upserted batters table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dugout.functions import composite_key, safe_int
from dugout.sources.catalog import conform, path_exists
from dugout.sources.schemas import staging_schema
from dugout.session import checkpoint_dir

BATTER_COLUMNS = ["playerID", "yearID", "stint", "teamID", "lgID", "G", "AB", "R", "H", "B2", "B3", "HR",
                  "RBI", "SB", "CS", "BB", "SO", "IBB", "HBP", "SH", "SF", "GIDP"]
BATTER_KEY = ["playerID", "yearID", "stint"]
BATTERS_DDL = ", ".join(
    [f"{c} string" if c in ("playerID", "teamID", "lgID") else f"{c} bigint" for c in BATTER_COLUMNS]
    + ["pysID string"])


def convert_batting(batting: DataFrame) -> DataFrame:
    """Staging batting rows as typed batter rows (the conversion of the batters model, without distinct)."""
    ints = {"IBB", "HBP", "SH", "SF"}
    rename = {"_2B": "B2", "_3B": "B3"}
    return batting.select(*[
        safe_int(c).alias(c) if c in ints else F.col(c).alias(rename.get(c, c)) for c in batting.columns
    ])


def read_batting_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(staging_schema("batting"))
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source)


def last_per_key(batch: DataFrame) -> DataFrame:
    """The last row of each key in arrival order, as a row of the batters table.

    Rows are dealt out by their key before they are sorted.  A task that reads files gets as many rows as fit in them, which
    are far too many to sort when the files are well compressed.
    """
    latest_first = Window.partitionBy(*BATTER_KEY).orderBy(F.col("__file").desc(), F.col("__pos").desc())
    return (batch.withColumn("__pos", F.monotonically_increasing_id()).repartition(*BATTER_KEY)
            .withColumn("__rn", F.row_number().over(latest_first)).filter("__rn = 1")
            .select(*BATTER_COLUMNS).withColumn("pysID", composite_key(*BATTER_KEY)))


def _start(writer, trigger: dict | None) -> StreamingQuery:
    trig = trigger or {"availableNow": True}
    return writer.trigger(**trig).start()


def team_runs_stream(spark: SparkSession, source: str, checkpoint: str, output: str,
                     trigger: dict | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Per (yearID, teamID): batting rows, total and mean runs, over distinct converted rows.

    A row identical (after conversion) to any earlier row is ignored, however
    late it comes; the de-duplication state lives in the checkpoint.  Groups of
    earlier seasons are updated when their rows arrive late.  After each
    micro-batch the complete result (one row per team-season, so it stays
    small) is written to its own ``batch=<id>`` partition of ``output``; a batch
    replayed after a restart rewrites only its own partition with the same
    rows.  ``read_team_runs`` returns the latest complete result.
    """
    rows = convert_batting(read_batting_stream(spark, source, files_per_trigger)).dropDuplicates()
    totals = rows.groupBy("yearID", "teamID").agg(
        F.count(F.lit(1)).alias("batting_rows"),
        F.sum("R").alias("total_runs"),
        F.avg("R").alias("average_runs"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(output))

    writer = (totals.writeStream.outputMode("complete").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def read_team_runs(spark: SparkSession, output: str) -> DataFrame:
    """The latest complete result written by ``team_runs_stream``."""
    runs = spark.read.parquet(output)
    latest = runs.agg(F.max("batch").alias("batch"))
    return runs.join(latest, "batch").select("yearID", "teamID", "batting_rows", "total_runs", "average_runs")


def batting_stream_upsert(spark: SparkSession, source: str, checkpoint: str, table_path: str,
                          trigger: dict | None = None, files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the batters table at ``table_path`` current: one row per (playerID, yearID, stint).

    Each micro-batch keeps the last row per key in arrival order (later files,
    then later rows, win) and writes new versions of the seasons it touches to
    its own ``batch=<id>`` folder, beside the versions they replace.  Only when
    they are complete does it record them in ``_seasons``, which readers follow;
    a batch that fails midway changes nothing, and its replay starts from the
    same earlier versions.  Only the batch's seasons are read.
    """
    checkpoint_dir(spark)
    arriving = convert_batting(read_batting_stream(spark, source, files_per_trigger)).withColumn(
        "__file", F.input_file_name())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        incoming = last_per_key(batch).checkpoint()
        seasons = [r.yearID for r in incoming.select("yearID").distinct().collect()]
        current = _current_seasons(spark, table_path, before=batch_id, seasons=seasons)
        merged = incoming
        if current is not None:
            kept = current.join(incoming.select(*BATTER_KEY), [current[k].eqNullSafe(incoming[k]) for k in BATTER_KEY],
                                "left_anti")
            merged = kept.select(*incoming.columns).unionByName(incoming)
        written = F.lit(batch_id).cast("bigint").alias("batch")
        (merged.select("*", written, F.col("yearID").alias("season"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch", "season").parquet(table_path))
        (spark.createDataFrame([(s,) for s in seasons], "season bigint").select("season", written)
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch").parquet(f"{table_path.rstrip('/')}/_seasons"))

    writer = arriving.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _start(writer, trigger)


def _current_seasons(spark: SparkSession, table_path: str, before: int | None = None,
                     seasons: list[int | None] | None = None) -> DataFrame | None:
    """The latest complete version of each season (of ``seasons`` only, if given); None if there is none."""
    recorded = f"{table_path.rstrip('/')}/_seasons"
    if not path_exists(spark, recorded):
        return None
    versions = spark.read.schema("season bigint, batch bigint").parquet(recorded)
    if before is not None:
        versions = versions.filter(F.col("batch") < before)
    # One row per season, so the folders to read are listed on the driver and the others are never opened.
    latest = [(r.season, r.batch) for r in versions.groupBy("season").agg(F.max("batch").alias("batch")).collect()
              if seasons is None or r.season in seasons]
    if not latest:
        return None
    by_batch: dict[int, list[int | None]] = {}
    for season, batch in latest:
        by_batch.setdefault(batch, []).append(season)
    chosen = F.lit(False)
    for batch, years in by_batch.items():
        named = F.col("season").isin([y for y in years if y is not None])
        chosen |= (F.col("batch") == batch) & (named | F.col("season").isNull() if None in years else named)
    stored = spark.read.schema(f"{BATTERS_DDL}, batch bigint, season bigint").parquet(table_path)
    return stored.filter(chosen).drop("batch", "season")


def read_upserted_batters(spark: SparkSession, table_path: str) -> DataFrame:
    """The upserted batters table: the latest complete version of every season."""
    current = _current_seasons(spark, table_path)
    return spark.createDataFrame([], BATTERS_DDL) if current is None else conform(current, BATTERS_DDL)


# Reference SQL (DuckDB over the staging tables) for the final result of
# ``team_runs_stream`` once every batting row has arrived: the distinct
# converted rows, grouped by team-season.
def _duck_int(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END AS {c}"


TEAM_RUNS_STREAM_SQL = f"""
WITH rows AS (
  SELECT DISTINCT playerID, yearID, stint, teamID, lgID, G, AB, R, H, _2B, _3B, HR, RBI, SB, CS, BB, SO,
         {_duck_int('IBB')}, {_duck_int('HBP')}, {_duck_int('SH')}, {_duck_int('SF')}, GIDP
  FROM batting)
SELECT yearID, teamID, count(*) AS batting_rows, CAST(sum(R) AS BIGINT) AS total_runs, avg(R) AS average_runs
FROM rows GROUP BY yearID, teamID
"""
