"""Careers over time: pay known in each season, players under way each day, and unbroken years with a team."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.timeline import active_by_day, latest_known, unbroken_runs
from dugout.sources.tables import read_table


def season_salaries(salaries: DataFrame) -> DataFrame:
    """(playerID, yearID, salary) of all teams together; of several salaries at one team, the highest counts."""
    return (salaries.filter("salary is not null").groupBy("playerID", "yearID", "teamID").agg(F.max("salary").alias("salary"))
            .groupBy("playerID", "yearID").agg(F.sum("salary").alias("salary")))


def latest_known_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's batting seasons with the latest salary known by then, and its season.

    A player has at most one row for each season on either side, so even a catch-all id stays small.
    """
    seasons = read_table(spark, data_dir, "batting").select("playerID", "yearID").distinct()
    pay = season_salaries(read_table(spark, data_dir, "salaries"))
    return latest_known(seasons, pay, ["playerID"], "yearID", ["salary"]).withColumnRenamed("known_yearID", "salary_year")


def active_players_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many players were between debut and final game, on every day from the first debut to the last final game."""
    return active_by_day(read_table(spark, data_dir, "people"), "playerID", "debut", "finalGame")


def longest_team_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's longest run of consecutive seasons with each team; the earliest of equally long ones."""
    runs = unbroken_runs(read_table(spark, data_dir, "appearances"), ["playerID", "teamID"], "yearID")
    longest = runs.groupBy("playerID", "teamID").agg(F.min(F.struct(-F.col("length"), "first", "last", "length")).alias("run"))
    return longest.select("playerID", "teamID", F.col("run.first").alias("first_year"), F.col("run.last").alias("last_year"),
                          F.col("run.length").alias("seasons"))


# Reference SQL (DuckDB over the staging tables).
LATEST_KNOWN_SALARY_SQL = """
WITH pay AS (
  SELECT playerID, yearID, CAST(sum(best) AS BIGINT) AS salary
  FROM (SELECT playerID, yearID, teamID, max(salary) AS best FROM salaries WHERE salary IS NOT NULL GROUP BY ALL)
  GROUP BY ALL)
SELECT b.playerID, b.yearID, p.yearID AS salary_year, p.salary
FROM (SELECT DISTINCT playerID, yearID FROM batting) b
ASOF LEFT JOIN pay p ON b.playerID = p.playerID AND b.yearID >= p.yearID
"""
ACTIVE_PLAYERS_BY_DAY_SQL = """
WITH spans AS (SELECT playerID, debut, finalGame FROM people WHERE debut <= finalGame),
days AS (SELECT CAST(unnest(generate_series(min(debut), max(finalGame), INTERVAL 1 DAY)) AS DATE) AS day FROM spans)
SELECT day, count(DISTINCT playerID) AS active
FROM days LEFT JOIN spans ON day BETWEEN debut AND finalGame GROUP BY day
"""
LONGEST_TEAM_RUNS_SQL = """
WITH years AS (SELECT DISTINCT playerID, teamID, yearID FROM appearances),
ends AS (  -- a run ends where the next season is missing; it starts after the last missing one before that
  SELECT y.*, (SELECT min(s.yearID) FROM years s WHERE s.playerID = y.playerID AND s.teamID = y.teamID AND s.yearID <= y.yearID
               AND (SELECT count(*) FROM years b WHERE b.playerID = y.playerID AND b.teamID = y.teamID
                    AND b.yearID BETWEEN s.yearID AND y.yearID) = y.yearID - s.yearID + 1) AS first_year
  FROM years y)
SELECT playerID, teamID, first_year, yearID AS last_year, yearID - first_year + 1 AS seasons FROM ends
QUALIFY row_number() OVER (PARTITION BY playerID, teamID ORDER BY yearID - first_year DESC, first_year) = 1
"""
