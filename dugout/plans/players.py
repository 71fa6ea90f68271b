"""Cleaning jobs over the modeled players table.

* ``clean_birth_countries`` spells out abbreviated birth countries and keeps
  one row per playerID.
* ``compose_birth_dates`` folds birth year, month and day into one ``dob``
  date (``0001-01-01`` when unknown or impossible) and keeps one row per playerID.

Both are single Spark plans (scan, project, exchange, window) with no Python
per row.  The kept row per playerID is the least one in the order of its
columns, so reruns give identical tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.functions import COUNTRY_NAMES, compose_date, recode
from dugout.operators.dedup import first_per_key
from dugout.plans.mlb_models import model_players
from dugout.sources.catalog import conform, new_run_id, publish_tables, snapshot_root, write_snapshot
from dugout.sources.tables import read_table

CLEAN_PLAYERS_DDL = (
    "playerID string, nameFirst string, nameLast string, nameGiven string, debut date, weight bigint, "
    "height bigint, birthCountry string, birthCity string, birthyear bigint, birthmonth bigint, "
    "birthday bigint, bats string, throws string"
)
DOB_PLAYERS_DDL = (
    "playerID string, nameFirst string, nameLast string, nameGiven string, debut date, weight bigint, "
    "height bigint, birthCountry string, birthCity string, dob date, bats string, throws string"
)


def recode_countries(players: DataFrame) -> DataFrame:
    return players.withColumn("birthCountry", recode("birthCountry", COUNTRY_NAMES))


def clean_countries(players: DataFrame) -> DataFrame:
    """Recoded players, one row per playerID, in the declared 14-column schema."""
    return conform(first_per_key(recode_countries(players), ["playerID"]), CLEAN_PLAYERS_DDL)


def with_dob(players: DataFrame) -> DataFrame:
    return players.withColumn("dob", compose_date("birthyear", "birthmonth", "birthday"))


def dob_players(players: DataFrame) -> DataFrame:
    """Players with ``dob`` in place of the three birth parts, one row per playerID."""
    return conform(first_per_key(with_dob(players), ["playerID"]), DOB_PLAYERS_DDL)


def cleaned_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The country-cleaned players table computed from staging, without writing it."""
    return clean_countries(model_players(read_table(spark, data_dir, "people")))


def _snapshots(spark: SparkSession, job: str, keyed: DataFrame, final: DataFrame, key: str,
               root: str | None, run: str) -> str:
    """Write the keyed, grouped and final stages as JSON lines.

    The grouped stage is the keyed records, read back from their snapshot and
    sorted by key and then by every column; a range sort spreads even a very
    large group over several tasks while keeping its records contiguous.
    """
    base = snapshot_root(spark, job, root, run)
    records = keyed.select(F.col(key).alias("key"), F.struct(*keyed.columns).alias("record"))
    write_snapshot(records, f"{base}/keyed")
    write_snapshot(spark.read.schema(records.schema).json(f"{base}/keyed").orderBy("key", "record"), f"{base}/grouped")
    write_snapshot(final, f"{base}/final")
    return base


def clean_birth_countries(spark: SparkSession, data_dir: str, database: str = "mlb_modeled",
                          table: str = "players_clean", root: str | None = None,
                          snapshots: bool = True) -> DataFrame:
    """Write the country-cleaned players table (and stage snapshots); return the written table."""
    run = new_run_id()
    keyed = recode_countries(model_players(read_table(spark, data_dir, "people")))
    final = conform(first_per_key(keyed, ["playerID"]), CLEAN_PLAYERS_DDL)
    name = f"{database}.{table}"
    publish_tables(spark, {name: final}, root=root, run_id=run)
    if snapshots:
        _snapshots(spark, "clean_birth_countries", keyed, spark.table(name), "playerID", root, run)
    return spark.table(name)


def compose_birth_dates(spark: SparkSession, data_dir: str, database: str = "mlb_modeled",
                        table: str = "players_dob", root: str | None = None,
                        snapshots: bool = True) -> DataFrame:
    """Write the players table with composed birth dates (and stage snapshots); return it."""
    run = new_run_id()
    keyed = with_dob(model_players(read_table(spark, data_dir, "people")))
    final = conform(first_per_key(keyed, ["playerID"]), DOB_PLAYERS_DDL)
    name = f"{database}.{table}"
    publish_tables(spark, {name: final}, root=root, run_id=run)
    if snapshots:
        _snapshots(spark, "compose_birth_dates", keyed, spark.table(name), "playerID", root, run)
    return spark.table(name)
