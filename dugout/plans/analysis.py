"""Analyses at scale: skew detection, salary quantiles, cross-league identities and a salary model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.operators.components import component_roots
from dugout.operators.profile import grouped_quantiles, heavy_hitters
from dugout.operators.regression import least_squares
from dugout.plans.cross_league import full_name
from dugout.plans.mlb_models import MlbModels
from dugout.session import checkpoint_dir
from dugout.sources.tables import read_table


def frequent_fielding_players(spark: SparkSession, data_dir: str, threshold: float = 0.01) -> DataFrame:
    """Player ids holding at least ``threshold`` of all fielding rows, with their share.

    Shares are exact: counts are combined map-side, which also keeps a catch-all
    id from overloading one task.
    """
    return heavy_hitters(read_table(spark, data_dir, "fielding"), "playerID", threshold)


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Salary quartiles and 90th percentile per season (rank error at most 1/10000)."""
    s = MlbModels(spark, data_dir).salaries
    return grouped_quantiles(s, "yearID", "salary", {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9})


def player_identity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected identities of US and Japanese player ids linked by exact full-name matches."""
    us = (read_table(spark, data_dir, "people")
          .select(F.concat(F.lit("US:"), F.col("playerID")).alias("node"),
                  full_name("nameFirst", "nameLast").alias("name"), F.lit(True).alias("us")))
    jp = (read_table(spark, data_dir, "npb_batters")
          .select(F.concat(F.lit("JP:"), F.col("PlayerID")).alias("node"),
                  full_name("FName", "LName").alias("name"), F.lit(False).alias("us")))
    known = us.unionAll(jp).filter(F.col("node").isNotNull() & F.col("name").isNotNull())
    shared = known.groupBy("name").agg(F.bool_or("us").alias("us"), F.bool_and("us").alias("only_us")).filter("us and not only_us")
    comp = identities(known.join(shared, "name", "left_semi").select("node", "name").distinct())
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select("node", "component", "size")


def identities(links: DataFrame) -> DataFrame:
    """(node, component) from distinct (node, name): nodes that share a name, directly or through others, are one component.

    The least node of a name stands for all of its nodes.  So only nodes with several names link anything further, and the
    graph that is searched for components grows with the names, not with the nodes.
    """
    checkpoint_dir(links.sparkSession)
    links = links.checkpoint()
    first = links.groupBy("name").agg(F.min("node").alias("first"))
    firsts = links.join(first, "name").select("node", "first").distinct().checkpoint()
    least = firsts.groupBy("node").agg(F.min("first").alias("least"))
    edges = firsts.join(least, "node").filter("first <> least").select(F.col("first").alias("src"), F.col("least").alias("dst")).distinct()
    roots = component_roots(edges).withColumnRenamed("vertex", "least")
    return least.join(roots, "least", "left").select("node", F.coalesce("root", "least").alias("component"))


SALARY_FEATURES = ["H", "HR", "RBI", "BB", "SO", "SB", "yearID"]


def salary_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of a salary row and a batting line of the same player, season and team, with log salary."""
    m = MlbModels(spark, data_dir)
    s = m.salaries.filter(F.col("salary") > 0).select("playerID", "yearID", "teamID", "salary")
    b = m.batters.select("playerID", "yearID", "teamID", *[c for c in SALARY_FEATURES if c != "yearID"])
    rows = s.join(b, ["playerID", "yearID", "teamID"])
    for c in SALARY_FEATURES:
        rows = rows.filter(F.col(c).isNotNull())
    return rows.withColumn("log_salary", F.log(F.col("salary").cast("double")))


def salary_skill_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of log salary on season batting statistics: one row per term."""
    rows = salary_training_rows(spark, data_dir)
    terms, used = least_squares(rows, "log_salary", SALARY_FEATURES)
    return spark.createDataFrame([(t, c, used) for t, c in terms], "term string, coefficient double, rows_used bigint")


# Reference SQL (DuckDB over the staging tables).
FREQUENT_FIELDING_PLAYERS_SQL = """
SELECT playerID, count(*) / (SELECT count(*) FROM fielding) AS row_share
FROM fielding GROUP BY playerID HAVING count(*) / (SELECT count(*) FROM fielding) >= 0.01
"""
