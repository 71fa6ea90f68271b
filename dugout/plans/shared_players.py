"""Players that any sets of team-seasons share, estimated from small stored summaries."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dugout.sources.catalog import publish_tables
from dugout.sources.tables import read_table

#: Binary logarithm of the entries of a theta sketch.  Up to two thirds of them it is exact; beyond, estimates are off by
#: about 1.1% of the union (one standard error).
SKETCH_SIZE = 13


def store_team_summaries(spark: SparkSession, data_dir: str, database: str = "mlb_modeled", table: str = "team_player_sketches",
                         root: str | None = None) -> str:
    """Write one theta sketch of the players of each team and season; return the table's name."""
    rows = read_table(spark, data_dir, "appearances").select("teamID", "yearID", "playerID")
    sketches = rows.groupBy("teamID", "yearID").agg(F.theta_sketch_agg("playerID", SKETCH_SIZE).alias("players"))
    publish_tables(spark, {f"{database}.{table}": sketches}, root=root)
    return f"{database}.{table}"


def combined(summaries: DataFrame, *by: str) -> DataFrame:
    """One summary of all players of these team-seasons, or one for each value of ``by``."""
    return summaries.groupBy(*by).agg(F.theta_union_agg("players", SKETCH_SIZE).alias("players"))


def overlap(a: str, b: str) -> list[Column]:
    """Estimated numbers of players in both summaries, only in ``a``, and only in ``b``."""
    def estimate(sketch: Column, name: str) -> Column:
        return F.theta_sketch_estimate(sketch).cast("double").alias(name)

    return [estimate(F.theta_intersection(a, b), "shared"), estimate(F.theta_difference(a, b), "only_a"),
            estimate(F.theta_difference(b, a), "only_b")]


def shared_by_sets(summaries: DataFrame, a: Column, b: Column) -> DataFrame:
    """(shared, only_a, only_b) for any two sets of team-seasons, each given as a condition on teamID and yearID."""
    sides = summaries.agg(*[F.theta_union_agg(F.when(chosen, F.col("players")), SKETCH_SIZE).alias(name) for name, chosen in (("a", a), ("b", b))])
    return sides.select(*overlap("a", "b"))


def shared_team_players(spark: SparkSession, data_dir: str, database: str = "mlb_modeled", root: str | None = None) -> DataFrame:
    """Players of both, and of only one, of each two teams, over all their seasons.

    The players' rows are read once, to store the summaries.  There is one row for each pair of the league's team
    codes, whose number does not grow with the rows.
    """
    teams = combined(spark.table(store_team_summaries(spark, data_dir, database, root=root)), "teamID")
    a, b = (teams.select(F.col("teamID").alias(f"team_{x}"), F.col("players").alias(x)) for x in "ab")
    return a.join(b, F.col("team_a") < F.col("team_b")).select("team_a", "team_b", *overlap("a", "b"))
