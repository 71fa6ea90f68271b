"""Payroll reports with subtotals, and keeping a stored salaries table in step with new releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.changes import sync_table
from dugout.sources.tables import read_table

#: Name of each level and the columns it groups by.
PAYROLL_LEVELS = {"team": ["yearID", "lgID", "teamID"], "league": ["yearID", "lgID"], "season": ["yearID"], "all": []}


def payroll_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payroll and paid players by season, league and team, with subtotals by league and season and a grand total.

    All levels come from one pass over the salaries.  ``level`` tells a subtotal from a team, league or season that is
    NULL itself.  Players are made distinct within each group before they are counted, so no task counts a whole level.
    """
    keys = PAYROLL_LEVELS["team"]
    paid = (read_table(spark, data_dir, "salaries").filter("salary is not null")
            .groupBy(*keys, "playerID").agg(F.max("salary").alias("salary")))  # of corrections, the highest counts
    totals = paid.groupingSets([[F.col(c) for c in level] for level in PAYROLL_LEVELS.values()], *keys).agg(
        F.grouping_id().alias("left_out"), F.sum("salary").alias("payroll"), F.count_distinct("playerID").alias("players"))
    # grouping_id has one binary digit for each key that a level leaves out.
    level = F.element_at(F.create_map(*[F.lit(x) for name, kept in PAYROLL_LEVELS.items()
                                        for x in ((1 << (len(keys) - len(kept))) - 1, name)]), F.col("left_out").cast("int"))
    return totals.select(level.alias("level"), *keys, "payroll", "players").filter("payroll is not null")


SALARY_RELEASE_KEY = ["playerID", "yearID", "teamID"]


def sync_salaries(spark: SparkSession, table: str, release: DataFrame, root: str | None = None) -> DataFrame:
    """Bring the stored salaries to the state of ``release`` and report each inserted, deleted and updated key.

    Both have the columns playerID, yearID, teamID and salary, with one row for each key.
    """
    changes = sync_table(spark, table, release, SALARY_RELEASE_KEY, root)
    return changes.select(*SALARY_RELEASE_KEY, "change", F.col("old.salary").alias("old_salary"), F.col("new.salary").alias("new_salary"))


# Reference SQL (DuckDB over the staging tables).
PAYROLL_SUBTOTALS_SQL = """
WITH paid AS (SELECT yearID, lgID, teamID, playerID, max(salary) AS salary FROM salaries WHERE salary IS NOT NULL GROUP BY ALL)
SELECT 'team' AS level, yearID, lgID, teamID, CAST(sum(salary) AS BIGINT) AS payroll, count(DISTINCT playerID) AS players
FROM paid GROUP BY yearID, lgID, teamID
UNION ALL SELECT 'league', yearID, lgID, NULL, CAST(sum(salary) AS BIGINT), count(DISTINCT playerID) FROM paid GROUP BY yearID, lgID
UNION ALL SELECT 'season', yearID, NULL, NULL, CAST(sum(salary) AS BIGINT), count(DISTINCT playerID) FROM paid GROUP BY yearID
UNION ALL SELECT 'all', NULL, NULL, NULL, CAST(sum(salary) AS BIGINT), count(DISTINCT playerID) FROM paid
"""
