"""Near names, periods, runs, the quality gate, release syncs and shared players on small made-up rows and by brute force."""

import datetime as dt
import itertools
import random
import unicodedata

import pytest
from pyspark.sql import functions as F

from dugout.functions.names import fold_name
from dugout.operators import changes
from dugout.operators.changes import sync_table, table_changes
from dugout.operators.near_text import within_one_edit
from dugout.operators.timeline import active_by_day, latest_known, unbroken_runs
from dugout.plans import shared_players
from dugout.plans.quality_gate import GATE_KEYS, contradicted_keys, flag_rows, staging_quality_gate
from dugout.sources.catalog import publish_tables
from dugout.sources.tables import read_table
from helpers import sf_dir


def one_edit(a, b):
    if a == b:
        return 0
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return 1 if len(b) - len(a) <= 1 and a[same + (len(a) == len(b)):] == b[same + 1:] else None


def folded(name):
    return " ".join("".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn").lower().split())


def test_folded_names(spark):
    names = ["José  Núñez", " JOSE nunez ", "Ōtani　Shōhei", "", "  ", None, "İnce", "é"]
    got = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string").select("i", fold_name(F.col("name"))).collect()
    assert [r[1] for r in sorted(got)] == ["jose nunez", "jose nunez", "otani shohei", "", "", None, "ince", "e"]


def test_texts_within_one_edit_equal_brute_force(spark):
    rng = random.Random(3)
    a, b = ({"".join(rng.choices("abé😀", k=rng.randint(0, 5))) for _ in range(150)} for _ in range(2))
    tables = [spark.createDataFrame([(t,) for t in [*x, *x, None]], "t string") for x in (a, b)]
    got = sorted(map(tuple, within_one_edit(*tables).collect()))
    assert got == sorted((x, y, one_edit(x, y)) for x, y in itertools.product(a, b) if one_edit(x, y) is not None)


def test_latest_known_values_with_ties_and_nulls(spark):
    moments = spark.createDataFrame([("a", 1), ("a", 3), ("a", 3), ("a", 9), ("b", 5), (None, 4), ("c", None)], "k string, t int")
    known = spark.createDataFrame([("a", 2, 20), ("a", 3, None), ("a", 10, 99), (None, 4, 7)], "k string, t int, v int")
    got = latest_known(moments, known, ["k"], "t", ["v"]).collect()
    assert sorted(map(tuple, got), key=repr) == sorted([
        ("a", 1, None, None), ("a", 3, 3, None), ("a", 3, 3, None), ("a", 9, 3, None), ("b", 5, None, None), (None, 4, 4, 7), ("c", None, None, None)], key=repr)


def test_unbroken_runs_with_repeats_gaps_and_nulls(spark):
    rows = spark.createDataFrame([("a", y) for y in (1990, 1991, 1991, 1993, None, 1995, 1994)] + [("b", None), (None, 7)], "k string, y int")
    assert sorted(map(tuple, unbroken_runs(rows, ["k"], "y").collect()), key=repr) == [("a", 1990, 1991, 2), ("a", 1993, 1995, 3), (None, 7, 7, 1)]


def test_active_by_day_counts_a_key_once(spark):
    day = dt.date(2020, 2, 27)
    spans = [("a", 0, 3), ("a", 2, 5), ("a", 2, 5), ("a", 3, 3), ("b", 5, 5), ("b", 40, 41), ("c", 9, 8), ("d", None, 4), ("e", 1, None)]
    rows = [(k, *(None if n is None else day + dt.timedelta(n) for n in span)) for k, *span in spans]
    got = dict(map(tuple, active_by_day(spark.createDataFrame(rows, "k string, s date, e date"), "k", "s", "e").collect()))
    assert len(got) == 42
    for n in range(42):
        keys = {k for k, a, b in spans if None not in (a, b) and a <= n <= b}
        assert got[day + dt.timedelta(n)] == len(keys)
    assert active_by_day(spark.createDataFrame(rows[-3:], "k string, s date, e date"), "k", "s", "e").count() == 0


def test_the_gate_stores_whole_rows_with_their_problems(spark):
    folder = sf_dir("odd")
    counts = {(r.table_name, r.problem): r.n for r in
              staging_quality_gate(spark, folder, "gate_test").groupBy("table_name", "problem").agg(F.sum("rows").alias("n")).collect()}
    for table in GATE_KEYS:
        stored, rows = spark.table(f"gate_test.{table}"), read_table(spark, folder, table)
        assert stored.columns == [*rows.columns, "problems"]
        assert stored.select(*rows.columns).exceptAll(rows).count() == 0
        found = stored.select(F.explode("problems").alias("p")).groupBy("p").count().collect()
        assert {(table, r.p): r["count"] for r in found} == {k: n for k, n in counts.items() if k[0] == table}


def test_whole_rows_are_not_shuffled_to_flag_few_of_them(spark):
    rows = spark.createDataFrame([("a", 1, None, "x"), ("a", 1, "x", None), ("b", 1, "x", "x"), ("b", 1, "x", "x"), (None, 2, "y", "x"),
                                  (None, 2, "y", "z"), ("c", 3, "x", "x")], "k string, year int, note string, more string")
    bad = spark.createDataFrame([("c",), (None,)], "k string")
    found = flag_rows(rows, {"listed": bad, "conflicting": contradicted_keys(rows, ["k", "year"])})
    assert sorted((r.k or "", r.note or "", r.problems) for r in found.collect()) == [
        ("", "y", ["listed", "conflicting"]), ("", "y", ["listed", "conflicting"]), ("a", "", ["conflicting"]), ("a", "x", ["conflicting"]),
        ("c", "x", ["listed"])]
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


RELEASE = "k string, year int, pay long, note string"


def test_changes_treat_nulls_as_equal_and_refuse_repeated_keys(spark):
    old = spark.createDataFrame([("a", 1, None, "x"), ("b", 1, 5, None), (None, 1, 1, "x"), ("gone", 1, 1, "x")], RELEASE)
    new = spark.createDataFrame([("a", 1, None, "x"), ("b", 1, 5, "now"), (None, 1, 2, "x"), ("new", None, None, None)], RELEASE)
    got = sorted((r.k or "", r.change) for r in table_changes(old, new, ["k", "year"]).collect())
    assert got == [("", "update"), ("b", "update"), ("gone", "delete"), ("new", "insert")]
    with pytest.raises(Exception, match="several rows have the same k, year"):
        table_changes(old, new.unionAll(new), ["k", "year"]).collect()


def test_a_sync_broken_off_midway_leaves_the_old_table_and_the_next_run_repeats_it(spark, monkeypatch):
    old = spark.createDataFrame([("a", 1, 1, "x"), ("b", 1, 5, "x")], RELEASE)
    new = spark.createDataFrame([("a", 1, 2, "x"), ("c", 1, 5, "x")], RELEASE)
    publish_tables(spark, {"sync_test.pay": old})
    publish = changes.publish_tables

    def only_the_report(spark, tables, **options):  # as if the run ended between the two switches
        name, report = next(iter(tables.items()))
        publish(spark, {name: report}, **options)
        raise RuntimeError("broken off")

    monkeypatch.setattr(changes, "publish_tables", only_the_report)
    with pytest.raises(RuntimeError):
        sync_table(spark, "sync_test.pay", new, ["k", "year"])
    assert sorted(spark.table("sync_test.pay").collect()) == sorted(old.collect())
    monkeypatch.undo()
    assert sorted(r.change for r in sync_table(spark, "sync_test.pay", new, ["k", "year"]).collect()) == ["delete", "insert", "update"]
    assert sorted(spark.table("sync_test.pay").collect()) == sorted(new.collect())
    assert sync_table(spark, "sync_test.pay", new, ["k", "year"]).count() == 0


def test_shared_players_stay_within_five_percent_of_the_union(spark):
    folder = sf_dir("sf0.1")
    members = {}
    for r in read_table(spark, folder, "appearances").select("teamID", "playerID").distinct().collect():
        members.setdefault(r.teamID, set()).add(r.playerID)
    got = shared_players.shared_team_players(spark, folder, "sketch_test").collect()
    assert len(got) == len(members) * (len(members) - 1) // 2
    for r in got:
        a, b = members[r.team_a], members[r.team_b]
        assert r.team_a < r.team_b
        for estimate, exact in ((r.shared, a & b), (r.only_a, a - b), (r.only_b, b - a)):
            assert abs(estimate - len(exact)) <= 0.05 * len(a | b)


def test_any_sets_of_team_seasons_are_answered_from_the_summaries(spark):
    folder = sf_dir("sf0.1")
    summaries = spark.table(shared_players.store_team_summaries(spark, folder, "sketch_test"))
    early, late = F.col("yearID") < 1990, F.col("yearID") >= 1990
    (got,) = shared_players.shared_by_sets(summaries, early, late).collect()
    rows = read_table(spark, folder, "appearances")
    a, b = ({r[0] for r in rows.filter(side).select("playerID").distinct().collect()} for side in (early, late))
    for estimate, exact in zip(got, (a & b, a - b, b - a)):
        assert abs(estimate - len(exact)) <= 0.05 * len(a | b)
