"""Profiles of the staging tables and audits of the modeled tables' keys."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dugout.operators.profile import approx_cardinality, audit_keys, cardinality, row_counts
from dugout.plans.college import MODEL_STUDENT_SQL, MODEL_TAKES_SQL, MODEL_TEACHER_SQL, MODEL_TEACHES_SQL
from dugout.plans.mlb_models import (
    MODEL_BATTERS_SQL, MODEL_FIELDERS_SQL, MODEL_PITCHERS_SQL, MODEL_PLAYERS_SQL, MODEL_SALARIES_SQL,
    MODEL_TEAMS_SQL, MlbModels,
)
from dugout.sources.schemas import ALL_STAGING
from dugout.sources.tables import Staging


def profile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of every staging table."""
    s = Staging(spark, data_dir)
    return row_counts({t: s.table(t) for t in ALL_STAGING})


CARDINALITY_COLUMNS = {
    "people": ["playerID"],
    "appearances": ["yearID", "teamID", "lgID", "playerID"],
    "batting": ["yearID", "teamID", "lgID", "playerID"],
    "fielding": ["yearID", "teamID", "lgID", "playerID"],
    "pitching": ["yearID", "teamID", "lgID", "playerID"],
    "salaries": ["yearID", "teamID", "lgID", "playerID"],
}


def profile_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct values of the id, season, team and league columns of the US staging tables."""
    s = Staging(spark, data_dir)
    return cardinality({t: (s.table(t), cols) for t, cols in CARDINALITY_COLUMNS.items()})


def approx_distinct_profile(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct values of every column of every staging table."""
    s = Staging(spark, data_dir)
    return approx_cardinality({t: s.table(t) for t in ALL_STAGING}, rsd)


def audit_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether the modeled tables' key columns are unique and non-null."""
    m = MlbModels(spark, data_dir)
    return audit_keys({
        "teams": (m.teams, ["tyID"]),
        "players": (m.players, ["playerID"]),
        "pitchers": (m.pitchers, ["playerID", "pysID"]),
        "batters": (m.batters, ["pysID"]),
        "fielders": (m.fielders, ["pysID"]),
        "salaries": (m.salaries, ["playerID", "pysID"]),
    })


# Reference SQL (DuckDB over the staging tables).
PROFILE_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in ALL_STAGING)
PROFILE_CARDINALITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(DISTINCT {c}) AS distinct_values FROM {t}"
    for t, cols in CARDINALITY_COLUMNS.items() for c in cols)


def _audit_sql(table: str, key: str, model_sql: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{key}' AS key_name, count(*) AS rows, "
            f"count(DISTINCT {key}) AS distinct_keys, "
            f"count(*) = count(DISTINCT {key}) AND count(*) FILTER (WHERE {key} IS NULL) = 0 AS is_key "
            f"FROM ({model_sql})")


AUDIT_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join([
    _audit_sql("teams", "tyID", MODEL_TEAMS_SQL),
    _audit_sql("players", "playerID", MODEL_PLAYERS_SQL),
    _audit_sql("pitchers", "playerID", MODEL_PITCHERS_SQL),
    _audit_sql("pitchers", "pysID", MODEL_PITCHERS_SQL),
    _audit_sql("batters", "pysID", MODEL_BATTERS_SQL),
    _audit_sql("fielders", "pysID", MODEL_FIELDERS_SQL),
    _audit_sql("salaries", "playerID", MODEL_SALARIES_SQL),
    _audit_sql("salaries", "pysID", MODEL_SALARIES_SQL),
])
MLB_MODEL_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM ({sql})"
    for t, sql in [("teams", MODEL_TEAMS_SQL), ("players", MODEL_PLAYERS_SQL), ("pitchers", MODEL_PITCHERS_SQL),
                   ("batters", MODEL_BATTERS_SQL), ("fielders", MODEL_FIELDERS_SQL), ("salaries", MODEL_SALARIES_SQL)])
COLLEGE_MODEL_BUILD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM ({sql})"
    for t, sql in [("student", MODEL_STUDENT_SQL), ("teacher", MODEL_TEACHER_SQL), ("takes", MODEL_TAKES_SQL),
                   ("teaches", MODEL_TEACHES_SQL)])
MLB_STAGING_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}"
    for t in ["people", "teams", "batting", "pitching", "fielding", "appearances", "salaries"])
COLLEGE_STAGING_LOAD_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows FROM {t}" for t in ["current_students", "new_students", "classes"])
