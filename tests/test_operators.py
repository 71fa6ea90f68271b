import math
import random

import numpy as np
from pyspark.sql import functions as F

from dugout.operators.components import connected_components
from dugout.operators.dedup import first_per_key, number_rows, number_rows_spread
from dugout.operators.profile import (
    approx_cardinality, audit_key, cardinality, grouped_quantiles, heavy_hitters, row_counts,
)
from dugout.operators.regression import least_squares
from dugout.operators.setops import union_aligned, union_tagged, unpivot_groups
from dugout.operators.rules import Rule, apply_rules


def test_first_per_key(spark):
    df = spark.createDataFrame([(1990, 1, "b"), (1990, 2, "a"), (1991, 1, "c"), (1990, 1, "a")],
                               "Year bigint, idx bigint, v string")
    both = first_per_key(df, ["Year", "idx"])
    assert sorted(tuple(r) for r in both.collect()) == [(1990, 1, "a"), (1990, 2, "a"), (1991, 1, "c")]
    assert first_per_key(df, ["idx"]).count() == 2


def test_number_rows_keeps_repeats(spark):
    df = spark.createDataFrame([(1990, "a"), (1990, "a"), (1991, "b")], "Year bigint, v string")
    got = sorted(tuple(r) for r in number_rows(df, ["Year"]).collect())
    assert got == [(1990, "a", 1), (1990, "a", 2), (1991, "b", 1)]


def test_number_rows_spread_is_gapless_on_a_hot_group(spark):
    rng = random.Random(7)
    rows = [(2000 if rng.random() < 0.4 else rng.randint(1950, 1960), rng.randint(0, 50)) for _ in range(3000)]
    rows += [(2000, 5)] * 20 + [(None, 1), (None, 1)]
    df = spark.createDataFrame(rows, "Year bigint, v bigint").repartition(5)
    out = number_rows_spread(df, ["Year"], "index", spread=16)
    assert out.count() == len(rows)
    per = out.groupBy("Year").agg(F.count("*").alias("n"), F.min("index").alias("lo"), F.max("index").alias("hi"),
                                  F.count_distinct("index").alias("d"))
    for r in per.collect():
        assert (r.lo, r.hi, r.d) == (1, r.n, r.n)


def test_union_aligned_compares_text_exactly(spark):
    cur = spark.createDataFrame([("S1", "2000-01-02"), ("S2", "1/2/2000")], "sid string, dob string")
    new = spark.createDataFrame([("S1",), ("S2",)], "sid string").withColumn("dob", F.to_date(F.lit("2000-01-02")))
    got = sorted(tuple(r) for r in union_aligned(cur, new).collect())
    assert got == [("S1", "2000-01-02"), ("S2", "1/2/2000"), ("S2", "2000-01-02")]


def test_union_tagged_and_unpivot(spark):
    a = spark.createDataFrame([(1, 2.0)], "y bigint, v double")
    b = spark.createDataFrame([(1, 2.0), (1, 2.0)], "y bigint, v double")
    got = sorted(tuple(r) for r in union_tagged({"USA": a, "Japan": b}, "c").collect())
    assert got == [(1, 2.0, "Japan"), (1, 2.0, "USA")]
    pairs = spark.createDataFrame(
        [(m, n, "P", 1, 2) for m in (2001, 2002) for n in (1990, 1991, 1992)],
        "year_MLB bigint, year_NPB bigint, Player string, hm bigint, hn bigint")
    rows = unpivot_groups(pairs, {"USA": ["year_MLB", "Player", "hm"], "Japan": ["year_NPB", "Player", "hn"]},
                          ["year", "Player", "Homeruns", "Country"])
    assert pairs.count() == 6 and rows.count() == 5


def test_profiles(spark):
    df = spark.createDataFrame([("a", 1), ("a", None), (None, 2), ("b", 2)], "k string, v bigint")
    assert row_counts({"t": df}).collect()[0].rows == 4
    card = {(r.column_name, r.distinct_values) for r in cardinality({"t": (df, ["k", "v"])}).collect()}
    assert card == {("k", 2), ("v", 2)}
    approx = {r.column_name: r.approx_distinct for r in approx_cardinality({"t": df.withColumn("z", F.lit(None).cast("string"))}).collect()}
    assert approx == {"k": 2.0, "v": 2.0, "z": 0.0}
    assert tuple(audit_key(df, "t", "k").first())[2:] == (4, 2, False)
    keyed = spark.createDataFrame([("a",), ("b",)], "k string")
    assert audit_key(keyed, "t", "k").first().is_key


def test_approx_distinct_within_five_percent(spark):
    df = spark.range(0, 200000).select((F.col("id") % 50000).alias("a"), (F.col("id") % 7).cast("string").alias("b"))
    got = {r.column_name: r.approx_distinct for r in approx_cardinality({"t": df}).collect()}
    assert abs(got["a"] - 50000) / 50000 <= 0.05
    assert abs(got["b"] - 7) / 7 <= 0.05


def test_heavy_hitters(spark):
    rows = [("hot",)] * 300 + [(f"p{i}",) for i in range(700)] + [(None,)] * 20
    df = spark.createDataFrame(rows, "playerID string")
    got = {r.playerID: r.row_share for r in heavy_hitters(df, "playerID", 0.01).collect()}
    assert set(got) == {"hot", None}
    assert math.isclose(got["hot"], 300 / 1020)


def test_grouped_quantiles_rank_error(spark):
    rng = random.Random(3)
    rows = [(y, rng.randint(1, 10 ** 7)) for y in (2001, 2002) for _ in range(2000)] + [(2003, 5)]
    df = spark.createDataFrame(rows, "yearID bigint, salary bigint")
    qs = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
    out = {r.yearID: r for r in grouped_quantiles(df, "yearID", "salary", qs).collect()}
    for year in (2001, 2002, 2003):
        values = sorted(v for y, v in rows if y == year)
        n = len(values)
        assert out[year].n == n
        for name, q in qs.items():
            v = out[year][name]
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert any(abs(r / n - q) <= 0.01 + 1 / n for r in ranks)


def _brute_components(edges, labelled):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[ra] = rb
    groups = {}
    for v in {x for e in edges for x in e}:
        groups.setdefault(find(v), set()).add(v)
    out = {}
    for members in groups.values():
        lab = [m for m in members if m in labelled]
        for m in members:
            out[m] = min(lab) if lab else None
    return out


def test_connected_components_match_union_find(spark):
    rng = random.Random(11)
    nodes = [f"n{i:03d}" for i in range(120)]
    hubs = [f"h{i:02d}" for i in range(40)]
    edges = [(rng.choice(nodes), rng.choice(hubs)) for _ in range(150)]
    edges += [(f"c{i}", f"c{i + 1}") for i in range(15)]
    labelled = set(nodes) | {f"c{i}" for i in range(16)}
    e = spark.createDataFrame(edges, "src string, dst string")
    lab = spark.createDataFrame([(v, v) for v in sorted(labelled)], "vertex string, label string")
    got = {r.vertex: r.component for r in connected_components(e, lab).collect()}
    assert got == _brute_components(edges, labelled)


def test_least_squares_matches_numpy(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(500, 3)) * [1, 10, 100] + [0, 0, 2000]
    y = 1.5 + x @ np.array([0.3, -0.02, 0.001]) + rng.normal(scale=0.1, size=500)
    df = spark.createDataFrame([(float(a), float(b), float(c), float(t)) for (a, b, c), t in zip(x, y)],
                               "a double, b double, c double, y double")
    terms, n = least_squares(df, "y", ["a", "b", "c"])
    expected, *_ = np.linalg.lstsq(np.column_stack([np.ones(500), x]), y, rcond=None)
    assert n == 500
    assert np.allclose([c for _, c in terms], expected, rtol=1e-6, atol=1e-6)


def test_column_rules_see_earlier_results(spark):
    df = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "k string, n int")
    rules = [
        Rule(lambda c: c("k") == "a", {"k": "b", "tag": "first"}),
        Rule(lambda c: c("k") == "b", {"tag": "second"}),
        Rule(lambda c: c("n") > 2, {"k": "z"}),
    ]
    got = sorted(tuple(r) for r in apply_rules(df, rules).collect())
    assert got == [("b", 1, "second"), ("b", 2, "second"), ("z", 3, None)]
