"""Each query against its reference SQL in DuckDB, over the sample tables and the odd tables."""

import os

import pytest

from dugout.plans import (
     staging_queries,
)
from dugout.sources.tables import read_table
from helpers import assert_same_rows, data_root, duck_connection, norm, spark_rows


def _folders():
    out = ["sf0.01"]
    if os.path.isdir(os.path.join(data_root(), "odd")):
        out.append("odd")
    return out


@pytest.fixture(scope="module", params=_folders())
def folder(request):
    return os.path.join(data_root(), request.param)


@pytest.fixture(scope="module")
def duck(folder):
    return duck_connection(folder)


@pytest.mark.parametrize("query,table,keep", [
    (staging_queries.team_salaries, "salaries", lambda r: r["teamID"] == "TEX"),
    (staging_queries.low_era_pitchers, "pitching",
     lambda r: r["ERA"] is not None and r["ERA"] < 5 and (r["teamID"], r["lgID"]) == ("HOU", "AL")),
    (staging_queries.full_season_starters, "appearances", lambda r: r["GS"] == 162),
    (staging_queries.position_errors, "fielding", lambda r: r["POS"] == "1B"),
], ids=lambda x: getattr(x, "__name__", ""))
def test_lookups_keep_whole_rows(spark, folder, query, table, keep):
    rows = [r.asDict() for r in read_table(spark, folder, table).collect()]
    assert_same_rows(spark_rows(query(spark, folder)), [tuple(norm(v) for v in r.values()) for r in rows if keep(r)])


@pytest.mark.parametrize("query,column", [
    (staging_queries.team_salaries, "salary"), (staging_queries.low_era_pitchers, "W"),
    (staging_queries.full_season_starters, "yearID"), (staging_queries.position_errors, "E"),
], ids=lambda x: getattr(x, "__name__", x))
def test_lookups_put_the_highest_first(spark, folder, query, column):
    values = [r[column] for r in query(spark, folder).collect()]
    assert values == sorted(values, key=lambda v: (v is None, -(v or 0)))


@pytest.mark.parametrize("query,table,keep,order,columns", [
    (staging_queries.deaths_in_state, "people", "deathYear = 1972 AND deathState = 'TX'", "birthYear",
     ["birthCity", "deathCity", "playerID"]),
    (staging_queries.league_home_runs, "batting", "lgID = 'AL'", "HR", ["playerID", "teamID"]),
    (staging_queries.winning_teams, "teams", "W > L AND attendance > 1000000", "attendance", ["name", "HR", "yearID"]),
], ids=lambda x: getattr(x, "__name__", ""))
def test_lookups_are_sorted_by_a_column_they_leave_out(spark, folder, query, table, keep, order, columns):
    groups = {}
    for r in spark.read.parquet(os.path.join(folder, f"{table}.parquet")).filter(keep).collect():
        groups.setdefault(r[order], []).append(tuple(r[c] for c in columns))
    got = [tuple(r) for r in query(spark, folder).collect()]
    rising = order == "birthYear"  # nulls come first there, and last in the falling orders
    at = 0
    for value in sorted(groups, key=lambda v: (v is not None, v or 0) if rising else (v is None, -(v or 0))):
        size = len(groups[value])
        assert sorted(got[at:at + size], key=repr) == sorted(groups[value], key=repr)
        at += size
    assert at == len(got)
