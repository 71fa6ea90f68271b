"""Queries whose result is open in part, checked by their laws and by brute force."""

import math
import os

import numpy as np
import pytest

from dugout.operators.components import component_roots
from dugout.plans import analysis, players, profiling
from helpers import data_root, duck_connection

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def folder(request):
    return os.path.join(data_root(), request.param)


def test_clean_countries_laws(spark, folder):
    out = players.cleaned_players(spark, folder)
    rows = out.collect()
    ids = [r.playerID for r in rows]
    assert len(ids) == len(set(ids))
    people_ids = {r[0] for r in duck_connection(folder).execute("SELECT DISTINCT playerID FROM people").fetchall()}
    assert set(ids) == people_ids
    assert not {r.birthCountry for r in rows} & {"USA", "D.R.", "CAN", "P.R.", "V.I."}
    assert len(out.columns) == 14


def test_dob_laws(spark, folder):
    from dugout.plans.mlb_models import MlbModels
    out = players.dob_players(MlbModels(spark, folder).players)
    rows = out.collect()
    assert all(r.dob is not None for r in rows)
    assert len({r.playerID for r in rows}) == len(rows)
    assert out.columns[9] == "dob" and len(out.columns) == 12


def test_approx_salary_quantiles(spark, folder):
    out = {r.yearID: r for r in analysis.approx_salary_quantiles(spark, folder).collect()}
    con = duck_connection(folder)
    rows = con.execute("SELECT DISTINCT playerID, yearID, teamID, lgID, salary FROM salaries WHERE salary IS NOT NULL").fetchall()
    by_year = {}
    for _, y, _, _, s in rows:
        by_year.setdefault(y, []).append(s)
    assert set(out) == set(by_year)
    for y, values in by_year.items():
        values.sort()
        n = len(values)
        r = out[y]
        assert r.n == n and r.p25 <= r.p50 <= r.p75 <= r.p90
        for name, q in (("p25", .25), ("p50", .5), ("p75", .75), ("p90", .9)):
            ranks = [i + 1 for i, v in enumerate(values) if v == r[name]]
            assert any(abs(k / n - q) <= 0.01 + 1 / n for k in ranks)


def test_approx_distinct_profile(spark, folder):
    con = duck_connection(folder)
    out = profiling.approx_distinct_profile(spark, folder).collect()
    assert len(out) == sum(len(con.execute(f"DESCRIBE {t}").fetchall()) for t in
                           ["people", "teams", "batting", "pitching", "fielding", "appearances", "salaries",
                            "npb_batters", "current_students", "new_students", "classes"])
    for r in out:
        exact = con.execute(f'SELECT count(DISTINCT "{r.column_name}") FROM {r.table_name}').fetchone()[0]
        if exact == 0:
            assert r.approx_distinct == 0
        else:
            assert abs(r.approx_distinct - exact) / exact <= 0.05, (r, exact)


def test_frequent_fielding_players(spark, folder):
    got = {r.playerID: r.row_share for r in analysis.frequent_fielding_players(spark, folder).collect()}
    con = duck_connection(folder)
    total = con.execute("SELECT count(*) FROM fielding").fetchone()[0]
    shares = {p: n / total for p, n in con.execute("SELECT playerID, count(*) FROM fielding GROUP BY 1").fetchall()}
    for p, s in shares.items():
        if s >= 0.01:
            assert p in got and math.isclose(got[p], s, rel_tol=0.1)
        if s < 0.009:
            assert p not in got


def test_player_identity_components(spark, folder):
    con = duck_connection(folder)
    us = con.execute("SELECT DISTINCT 'US:' || playerID, nameFirst || ' ' || nameLast FROM people "
                     "WHERE playerID IS NOT NULL AND nameFirst || ' ' || nameLast IS NOT NULL").fetchall()
    jp = con.execute("SELECT DISTINCT 'JP:' || PlayerID, FName || ' ' || LName FROM npb_batters "
                     "WHERE PlayerID IS NOT NULL AND FName || ' ' || LName IS NOT NULL").fetchall()
    us_names, jp_names = {}, {}
    for node, name in us:
        us_names.setdefault(name, set()).add(node)
    for node, name in jp:
        jp_names.setdefault(name, set()).add(node)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for name in set(us_names) & set(jp_names):
        members = sorted(us_names[name] | jp_names[name])
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[ra] = rb
    comps = {}
    for v in parent:
        comps.setdefault(find(v), []).append(v)
    expected = {v: (min(ms), len(ms)) for ms in comps.values() for v in ms}
    got = {r.node: (r.component, r.size) for r in analysis.player_identity_components(spark, folder).collect()}
    assert got == expected


def test_salary_skill_fit(spark, folder):
    con = duck_connection(folder)
    sql = """
      WITH s AS (SELECT DISTINCT playerID, yearID, teamID, lgID, salary FROM salaries),
           b AS (SELECT DISTINCT * REPLACE (TRY_CAST(trim(IBB) AS BIGINT) AS IBB, TRY_CAST(trim(HBP) AS BIGINT) AS HBP,
                                            TRY_CAST(trim(SH) AS BIGINT) AS SH, TRY_CAST(trim(SF) AS BIGINT) AS SF) FROM batting)
      SELECT ln(s.salary), b.H, b.HR, b.RBI, b.BB, b.SO, b.SB, b.yearID
      FROM s JOIN b ON s.playerID = b.playerID AND s.yearID = b.yearID AND s.teamID = b.teamID
      WHERE s.salary > 0 AND b.H IS NOT NULL AND b.HR IS NOT NULL AND b.RBI IS NOT NULL AND b.BB IS NOT NULL
        AND b.SO IS NOT NULL AND b.SB IS NOT NULL"""
    data = np.array(con.execute(sql).fetchall(), dtype=float)
    out = {r.term: r for r in analysis.salary_skill_fit(spark, folder).collect()}
    x = np.column_stack([np.ones(len(data)), data[:, 1:]])
    coef, *_ = np.linalg.lstsq(x, data[:, 0], rcond=None)
    names = ["intercept", "H", "HR", "RBI", "BB", "SO", "SB", "yearID"]
    pred_ours = x @ np.array([out[n].coefficient for n in names])
    pred_ref = x @ coef
    assert all(out[n].rows_used == len(data) for n in names)
    assert np.allclose(pred_ours, pred_ref, atol=1e-6 * np.abs(pred_ref).max() + 1e-6)


def test_identities_search_links_between_names_only(spark, monkeypatch):
    # All ids and names are made up for the test.
    links = [(f"US:{i:03}", "Ann Lee") for i in range(50)] + [
        ("JP:7", "Ann Lee"), ("JP:7", "Bo Ray"), ("US:900", "Bo Ray"), ("US:900", "Cy Fox"), ("JP:8", "Cy Fox"), ("JP:9", "Di Orr"), ("US:901", "Di Orr")]
    searched = []

    def search(edges):
        searched.append(edges.count())
        return component_roots(edges)

    monkeypatch.setattr(analysis, "component_roots", search)
    got = dict(analysis.identities(spark.createDataFrame(links, "node string, name string")).collect())
    assert got == {node: "JP:9" if name == "Di Orr" else "JP:7" for node, name in links}
    assert searched[0] <= 2
