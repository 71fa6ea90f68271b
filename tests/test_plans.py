"""Plan shape: no Python evaluation, no Cartesian products, pushed filters, repartition-invariant results."""

import pytest
from pyspark.sql import functions as F

from dugout.operators.dedup import first_per_key, number_rows_spread
from dugout.plans import analysis, players, profiling, staging_queries
from helpers import sf_dir

QUERIES = [
    
    
    
    players.cleaned_players, profiling.approx_distinct_profile, analysis.frequent_fielding_players,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_and_no_cartesian(spark, query):
    plan = plan_text(query(spark, sf_dir("sf0.001")))
    for node in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                 "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in plan, node


def test_filters_and_columns_reach_the_scan(spark):
    df = staging_queries.league_home_runs(spark, sf_dir("sf0.001"))
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(lgID), EqualTo(lgID,AL)]" in plan
    assert "ReadSchema: struct<playerID:string,teamID:string,lgID:string,HR:bigint>" in plan


def test_first_per_key_limits_before_the_exchange(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("k"), F.col("id").alias("v"))
    plan = first_per_key(df, ["k"])._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_results_do_not_depend_on_partitioning(spark):
    people = spark.read.parquet(sf_dir("sf0.01") + "/people.parquet")
    from dugout.plans.mlb_models import model_players
    a = sorted(map(tuple, players.clean_countries(model_players(people)).collect()), key=repr)
    b = sorted(map(tuple, players.clean_countries(model_players(people.repartition(13))).collect()), key=repr)
    assert a == b
    rows = spark.read.parquet(sf_dir("sf0.01") + "/npb_batters.parquet").select("Year", "LName", "FName", "G")
    n1 = number_rows_spread(rows, ["Year"], spread=8)
    n2 = number_rows_spread(rows.repartition(7), ["Year"], spread=8)
    key = ["Year", "LName", "FName", "G", "index"]
    assert sorted(map(tuple, n1.select(*key).collect()), key=repr) == sorted(map(tuple, n2.select(*key).collect()), key=repr)
