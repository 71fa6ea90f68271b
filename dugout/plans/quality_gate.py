"""A gate before the warehouse: staging rows that name unknown players or teams, or contradict each other."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.session import checkpoint_dir
from dugout.sources.catalog import publish_tables
from dugout.sources.tables import read_table

#: Columns that should identify a row of each checked table.
GATE_KEYS = {
    "batting": ["playerID", "yearID", "stint"],
    "pitching": ["playerID", "yearID", "stint"],
    "fielding": ["playerID", "yearID", "stint", "POS"],
    "appearances": ["playerID", "yearID", "teamID"],
    "salaries": ["playerID", "yearID", "teamID"],
}


def unmatched_keys(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys of ``rows`` that ``known`` does not list; a key with a NULL part is never listed."""
    return rows.select(*keys).distinct().join(known.select(*keys).distinct(), list(keys), "left_anti")


def contradicted_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that several different rows share.  Exact copies are one row, and NULL equals NULL.

    Rows are told apart by 128 bits of hashes, so only keys and hashes are shuffled.  A hash skips NULLs, hence the flags.
    """
    content = [*rows.columns, *[F.col(c).isNull() for c in rows.columns]]
    hashed = rows.select(*keys, *[F.xxhash64(F.lit(i), *content).alias(f"hash_{i}") for i in (1, 2)])
    ends = [end(f"hash_{i}").alias(f"{name}_{i}") for i in (1, 2) for name, end in (("least", F.min), ("most", F.max))]
    return hashed.groupBy(*keys).agg(*ends).filter("least_1 <> most_1 or least_2 <> most_2").select(*keys)


def _same_keys(columns: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(f"bad.{c}").eqNullSafe(F.col(f"rows.{c}")) for c in columns])


def flag_rows(rows: DataFrame, problems: dict[str, DataFrame]) -> DataFrame:
    """Rows whose key is in at least one of the tables of bad keys, with ``problems`` naming those tables.

    The bad keys are first looked up for the rows' key columns alone, each combination once.  The combinations with problems are
    stored, so their size is known when whole rows meet them: a small list is sent to the rows, which then need no shuffle.
    """
    keys = list(dict.fromkeys(c for bad in problems.values() for c in bad.columns))
    flagged = rows.select(*keys).distinct()
    for name, bad in problems.items():
        flagged = (flagged.alias("rows").join(bad.withColumn("found", F.lit(True)).alias("bad"), _same_keys(bad.columns), "left")
                   .select("rows.*", F.col("bad.found").alias(f"is_{name}")))
    named = F.array_compact(F.array(*[F.when(F.col(f"is_{name}"), name) for name in problems]))
    spark = rows.sparkSession
    folder = f"{checkpoint_dir(spark)}/flagged-{uuid.uuid4().hex}"
    flagged.select(*keys, named.alias("problems")).filter(F.size("problems") > 0).write.parquet(folder)
    return rows.alias("rows").join(spark.read.parquet(folder).alias("bad"), _same_keys(keys)).select("rows.*", "bad.problems")


def staging_quality_gate(spark: SparkSession, data_dir: str, database: str = "quarantine", root: str | None = None) -> DataFrame:
    """Store the flagged rows of each table, with all their columns and problems, and count them.

    The counts are per table, problem, player, season and team; a row with several problems counts for each.
    """
    people, teams = read_table(spark, data_dir, "people"), read_table(spark, data_dir, "teams")
    quarantine = {}
    for table, keys in GATE_KEYS.items():
        rows = read_table(spark, data_dir, table)
        quarantine[f"{database}.{table}"] = flag_rows(rows, {
            "unknown_player": unmatched_keys(rows, people, ["playerID"]),
            "unknown_team": unmatched_keys(rows, teams, ["teamID", "yearID"]),
            "conflicting_key": contradicted_keys(rows, keys),
        })
    publish_tables(spark, quarantine, root=root)
    counts = [spark.table(f"{database}.{table}").select(F.lit(table).alias("table_name"), F.explode("problems").alias("problem"), "playerID", "yearID", "teamID")
              for table in GATE_KEYS]
    return reduce(DataFrame.unionAll, counts).groupBy("table_name", "problem", "playerID", "yearID", "teamID").agg(F.count("*").alias("rows"))


# Reference SQL (DuckDB over the staging tables).
STAGING_QUALITY_GATE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}' AS table_name, problem, playerID, yearID, teamID, count(*) AS rows FROM (
  SELECT 'unknown_player' AS problem, playerID, yearID, teamID FROM {table} WHERE playerID NOT IN (SELECT playerID FROM people)
  UNION ALL SELECT 'unknown_team', playerID, yearID, teamID FROM {table} r
    WHERE NOT EXISTS (SELECT 1 FROM teams t WHERE t.teamID = r.teamID AND t.yearID = r.yearID)
  UNION ALL SELECT 'conflicting_key', playerID, yearID, teamID FROM {table} r
    WHERE (SELECT count(DISTINCT CAST(o AS VARCHAR)) FROM {table} o WHERE {' AND '.join(f'o.{k} IS NOT DISTINCT FROM r.{k}' for k in keys)}) > 1
) GROUP BY ALL""" for table, keys in GATE_KEYS.items())
