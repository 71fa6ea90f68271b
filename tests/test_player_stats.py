"""The fact table on small hand-built lines, including rows the staging promises exclude."""

from collections import Counter

from pyspark.sql import functions as F

from dugout.plans.mlb_models import model_batters, model_fielders, model_pitchers, model_salaries, player_stats
from dugout.sources.schemas import STAGING_DDL, staging_columns


def rows(spark, table, values):
    cols = staging_columns(table)
    full = [tuple(v.get(c) for c in cols) for v in values]
    return spark.createDataFrame(full, STAGING_DDL[table])


def test_pitcher_with_two_positions_and_no_batting(spark):
    batting = rows(spark, "batting", [dict(playerID="b1", yearID=2001, stint=1, teamID="DET", lgID="AL", R=4, G=10)])
    pitching = rows(spark, "pitching", [dict(playerID="p1", yearID=2001, stint=1, teamID="HOU", lgID="NL", SO=10)])
    fielding = rows(spark, "fielding", [
        dict(playerID="p1", yearID=2001, stint=1, teamID="HOU", lgID="NL", POS="P", E=1),
        dict(playerID="p1", yearID=2001, stint=1, teamID="HOU", lgID="NL", POS="1B", E=0),
    ])
    salaries = rows(spark, "salaries", [dict(yearID=2001, teamID="HOU", lgID="NL", playerID="p1", salary=500),
                                        dict(yearID=2001, teamID="HOU", lgID="NL", playerID="p1", salary=550)])
    stats = player_stats(model_batters(batting), model_pitchers(pitching), model_fielders(fielding),
                         model_salaries(salaries))
    p1 = stats.filter(F.col("playerID") == "p1")
    assert p1.count() == 4  # two positions x two salary rows
    assert p1.filter(F.col("b_G").isNotNull()).count() == 0
    assert p1.agg(F.sum("p_SO")).first()[0] == 40
    assert {r.pyspID for r in p1.collect()} == {"p120011P", "p1200111B"}
    b1 = stats.filter(F.col("playerID") == "b1").first()
    assert (b1.pyspID, b1.tyID, b1.salary, b1.f_POS) == ("b120011", "DET2001", None, None)


def test_rows_with_a_missing_key_part_pass_through_alone(spark):
    # Made-up lines with a NULL stint, which the staging tables never carry.
    batting = rows(spark, "batting", [dict(playerID="x", yearID=2001, stint=None, teamID="DET", lgID="AL", R=3)])
    pitching = rows(spark, "pitching", [dict(playerID="x", yearID=2001, stint=None, teamID="DET", lgID="AL", SO=2)])
    fielding = rows(spark, "fielding", [dict(playerID="x", yearID=2001, stint=1, teamID="DET", lgID="AL", POS="C")])
    salaries = rows(spark, "salaries", [])
    stats = player_stats(model_batters(batting), model_pitchers(pitching), model_fielders(fielding),
                         model_salaries(salaries))
    got = Counter((r.stint, r.b_R, r.p_SO, r.f_POS) for r in stats.collect())
    assert got == Counter({(None, 3, None, None): 1, (None, None, 2, None): 1, (1, None, None, "C"): 1})


def test_joined_lines_are_never_shuffled(spark):
    lines = {t: rows(spark, t, []) for t in ("batting", "pitching", "fielding", "salaries")}
    models = (model_batters(lines["batting"]), model_pitchers(lines["pitching"]), model_fielders(lines["fielding"]), model_salaries(lines["salaries"]))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation")
    try:
        plan = player_stats(*models)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.unset("spark.sql.optimizer.excludedRules")
    assert plan.split("Exchange")[0].count("SortMergeJoin [playerID") == 3
