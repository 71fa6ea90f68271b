"""Totals of players: season leaders, salary from one season to the next, and careers in the Japanese league."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dugout.sources.tables import read_table

LEADER_STATISTICS = ["H", "HR", "RBI", "SB"]
NPB_CAREER_COUNTS = ["G", "AB", "R", "H", "_2B", "_3B", "HR", "RBI", "BB", "HBP", "SO", "SB", "GIDP"]


def season_leaders(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """The leading batters of every season and league in each of ``LEADER_STATISTICS``; ties share a place.

    Corrected stints count with their highest value.  Ids that stand for unidentified players take no part.  Spark keeps
    only the leaders of each partition before it brings a season together.
    """
    season = ["yearID", "lgID", "playerID"]
    stints = read_table(spark, data_dir, "batting").groupBy(*season, "stint").agg(*[F.max(c).alias(c) for c in LEADER_STATISTICS])
    unidentified = read_table(spark, data_dir, "people").filter("nameLast = 'Unattributed'").select("playerID").distinct()
    totals = (stints.join(unidentified, "playerID", "left_anti")
              .groupBy(*season).agg(*[F.sum(c).alias(c) for c in LEADER_STATISTICS])
              .unpivot(season, LEADER_STATISTICS, "statistic", "total").filter("total > 0"))
    place = F.rank().over(Window.partitionBy("yearID", "lgID", "statistic").orderBy(F.desc("total")))
    return (totals.withColumn("rank", place).filter(F.col("rank") <= places)
            .select("yearID", "lgID", "statistic", "playerID", "total", F.col("rank").cast("bigint")))


def salary_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each player's salary next to that of the season before, and whether the teams changed.

    Of several salaries at one team the highest counts.  A player without a salary in the season before has no row.
    """
    seasons = (read_table(spark, data_dir, "salaries").filter("salary is not null")
               .groupBy("playerID", "yearID", "teamID").agg(F.max("salary").alias("salary"))
               .groupBy("playerID", "yearID").agg(F.sum("salary").alias("salary"), F.sort_array(F.collect_set("teamID")).alias("teams")))
    before = F.lag(F.struct("yearID", "salary", "teams")).over(Window.partitionBy("playerID").orderBy("yearID"))
    return seasons.withColumn("before", before).filter("before.yearID = yearID - 1").selectExpr(
        "playerID", "yearID", "before.salary AS previous_salary", "salary", "salary - before.salary AS change",
        "(salary - before.salary) / nullif(before.salary, 0) AS growth", "before.teams AS previous_teams", "teams",
        "before.teams <> teams AS team_changed")


def npb_player_careers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career totals of Japanese-league players, by PlayerID or, for rows without one, by exact name.

    Repeated rows count once, and rows with neither id nor name belong to nobody.  A player with several spellings of a
    name has none.
    """
    def only(column: str) -> str:
        return f"CASE WHEN min({column}) = max({column}) THEN min({column}) END AS {column}"

    rows = (read_table(spark, data_dir, "npb_batters").distinct()
            .filter("coalesce(PlayerID, LName, FName) IS NOT NULL")
            .withColumns({f"known_{c}": F.when(F.col("PlayerID").isNull(), F.col(c)) for c in ("LName", "FName")}))
    careers = rows.groupBy("PlayerID", "known_LName", "known_FName").agg(
        *map(F.expr, [only("LName"), only("FName"), "min(Year) AS first_year", "max(Year) AS last_year",
                      "count(DISTINCT Year) AS seasons", *[f"sum({c}) AS {c}" for c in NPB_CAREER_COUNTS]]))
    return careers.drop("known_LName", "known_FName").withColumn("Avg", F.expr("H / nullif(AB, 0)"))


# Reference SQL (DuckDB over the staging tables).
SEASON_LEADERS_SQL = """
WITH stints AS (
  SELECT yearID, lgID, playerID, stint, max(H) AS H, max(HR) AS HR, max(RBI) AS RBI, max(SB) AS SB FROM batting
  WHERE playerID NOT IN (SELECT playerID FROM people WHERE nameLast = 'Unattributed') GROUP BY ALL),
long AS (
  SELECT yearID, lgID, playerID, 'H' AS statistic, H AS n FROM stints UNION ALL
  SELECT yearID, lgID, playerID, 'HR', HR FROM stints UNION ALL
  SELECT yearID, lgID, playerID, 'RBI', RBI FROM stints UNION ALL
  SELECT yearID, lgID, playerID, 'SB', SB FROM stints),
totals AS (SELECT yearID, lgID, statistic, playerID, CAST(sum(n) AS BIGINT) AS total FROM long GROUP BY ALL HAVING sum(n) > 0)
SELECT *, rank() OVER (PARTITION BY yearID, lgID, statistic ORDER BY total DESC) AS "rank" FROM totals QUALIFY "rank" <= 10
"""
SALARY_GROWTH_SQL = """
WITH best AS (SELECT playerID, yearID, teamID, max(salary) AS salary FROM salaries WHERE salary IS NOT NULL GROUP BY ALL),
pay AS (SELECT playerID, yearID, CAST(sum(salary) AS BIGINT) AS salary, list(teamID ORDER BY teamID) AS teams FROM best GROUP BY ALL)
SELECT b.playerID, b.yearID, a.salary AS previous_salary, b.salary, b.salary - a.salary AS change,
  (b.salary - a.salary) / nullif(a.salary, 0) AS growth, a.teams AS previous_teams, b.teams, a.teams <> b.teams AS team_changed
FROM pay a JOIN pay b ON a.playerID = b.playerID AND b.yearID = a.yearID + 1
"""
_SUMS = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in NPB_CAREER_COUNTS)
_CAREER = f"min(Year) AS first_year, max(Year) AS last_year, count(DISTINCT Year) AS seasons, {_SUMS}, sum(H) / nullif(sum(AB), 0) AS Avg"
NPB_PLAYER_CAREERS_SQL = f"""
WITH lines AS (SELECT DISTINCT * FROM npb_batters)
SELECT PlayerID, CASE WHEN count(DISTINCT LName) = 1 THEN min(LName) END AS LName,
  CASE WHEN count(DISTINCT FName) = 1 THEN min(FName) END AS FName, {_CAREER}
FROM lines WHERE PlayerID IS NOT NULL GROUP BY PlayerID
UNION ALL
SELECT NULL, LName, FName, {_CAREER}
FROM lines WHERE PlayerID IS NULL AND (LName IS NOT NULL OR FName IS NOT NULL) GROUP BY LName, FName
"""
