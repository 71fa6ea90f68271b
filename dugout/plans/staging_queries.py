"""Filter-and-sort lookups over the staging tables.

Each keeps every qualifying row (repeats included), with the filter pushed
into the Parquet scan and only the needed columns read; the final ordering is
a distributed range sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.sources.tables import read_table


def deaths_in_state(spark: SparkSession, data_dir: str, year: int = 1972, state: str = "TX") -> DataFrame:
    """Birth city, death city and id of players who died in ``year`` in ``state``, by birth year (NULLs first)."""
    people = read_table(spark, data_dir, "people")
    return (people.filter((F.col("deathYear") == year) & (F.col("deathState") == state))
            .orderBy(F.col("birthYear").asc_nulls_first())
            .select("birthCity", "deathCity", "playerID"))


def team_salaries(spark: SparkSession, data_dir: str, team: str = "TEX") -> DataFrame:
    """Every salary row of ``team``, highest salary first."""
    return (read_table(spark, data_dir, "salaries").filter(F.col("teamID") == team)
            .orderBy(F.col("salary").desc_nulls_last()))


def low_era_pitchers(spark: SparkSession, data_dir: str, threshold: float = 5.0, team: str = "HOU",
                     league: str = "AL") -> DataFrame:
    """Pitching rows of one team and league with ERA under ``threshold``, most wins first."""
    return (read_table(spark, data_dir, "pitching")
            .filter((F.col("ERA") < threshold) & (F.col("teamID") == team) & (F.col("lgID") == league))
            .orderBy(F.col("W").desc_nulls_last()))


def full_season_starters(spark: SparkSession, data_dir: str, games: int = 162) -> DataFrame:
    """Appearance rows with ``GS`` = ``games``, latest season first."""
    return (read_table(spark, data_dir, "appearances").filter(F.col("GS") == games)
            .orderBy(F.col("yearID").desc_nulls_last()))


def league_home_runs(spark: SparkSession, data_dir: str, league: str = "AL") -> DataFrame:
    """Player and team of every batting row in ``league``, by home runs, most first."""
    return (read_table(spark, data_dir, "batting").filter(F.col("lgID") == league)
            .orderBy(F.col("HR").desc_nulls_last())
            .select("playerID", "teamID"))


def position_errors(spark: SparkSession, data_dir: str, position: str = "1B") -> DataFrame:
    """Fielding rows at ``position``, most errors first."""
    return (read_table(spark, data_dir, "fielding").filter(F.col("POS") == position)
            .orderBy(F.col("E").desc_nulls_last()))


def winning_teams(spark: SparkSession, data_dir: str, attendance: int = 1000000) -> DataFrame:
    """Name, home runs and season of winning team-seasons above ``attendance``, best attended first."""
    return (read_table(spark, data_dir, "teams")
            .filter((F.col("W") > F.col("L")) & (F.col("attendance") > attendance))
            .orderBy(F.col("attendance").desc_nulls_last())
            .select("name", "HR", "yearID"))


# Games-by-position columns of appearances and the position each one counts.
POSITION_GAMES = [
    ("G_p", "P"), ("G_c", "C"), ("G_1b", "1B"), ("G_2b", "2B"), ("G_3b", "3B"), ("G_ss", "SS"),
    ("G_lf", "LF"), ("G_cf", "CF"), ("G_rf", "RF"), ("G_dh", "DH"),
]


def appearances_position_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games played at each position per season and the position's share of that season's position games.

    One two-phase aggregate per season sums all position columns in a single
    pass; ``stack`` then turns the sums into one row per position.  NULL
    counts (often for DH) are skipped.  Outfield games are counted by field
    (LF, CF, RF), not again as OF.
    """
    sums = read_table(spark, data_dir, "appearances").groupBy("yearID").agg(
        *[F.sum(c).alias(pos) for c, pos in POSITION_GAMES])
    total = sum((F.coalesce(F.col(f"`{pos}`"), F.lit(0)) for _, pos in POSITION_GAMES), F.lit(0))
    args = []
    for _, pos in POSITION_GAMES:
        args += [F.lit(pos), F.col(f"`{pos}`")]
    rows = sums.select("yearID", total.alias("__total"),
                       F.stack(F.lit(len(POSITION_GAMES)), *args).alias("position", "games"))
    return (rows.select("yearID", "position", "games",
                        F.when(F.col("__total") > 0, F.col("games") / F.col("__total")).alias("share"))
            .orderBy("yearID", "position"))


# Reference SQL (DuckDB over the staging tables).
APPEARANCES_POSITION_MIX_SQL = "WITH sums AS (SELECT yearID, " + ", ".join(
    f"CAST(sum({c}) AS BIGINT) AS \"{pos}\"" for c, pos in POSITION_GAMES) + """ FROM appearances GROUP BY yearID),
tot AS (SELECT *, """ + " + ".join(f"coalesce(\"{pos}\", 0)" for _, pos in POSITION_GAMES) + """ AS total FROM sums)
""" + "\nUNION ALL\n".join(
    f"SELECT yearID, '{pos}' AS position, \"{pos}\" AS games, "
    f"CASE WHEN total > 0 THEN \"{pos}\" / total END AS share FROM tot" for _, pos in POSITION_GAMES)
