"""Streaming jobs fed file by file, restarted from their checkpoint after every file.

All rows here are made up for the tests.
"""

import os
from collections import Counter

from pyspark.sql import functions as F

from dugout.sources.schemas import staging_columns, staging_schema
from dugout.streaming import batting, npb, salaries

BATTING_COLS = staging_columns("batting")


def bat(player, year, stint, team, r, ibb="1"):
    row = {c: None for c in BATTING_COLS}
    row.update(playerID=player, yearID=year, stint=stint, teamID=team, lgID="AL", G=10, R=r, H=1, _2B=0, _3B=0,
               HR=0, BB=0, IBB=ibb)
    return tuple(row[c] for c in BATTING_COLS)


def feed(spark, root, batches, table, run):
    source = os.path.join(root, "source")
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, staging_schema(table)).coalesce(1).write.parquet(
            os.path.join(source, f"arrival-{i:03d}"))
        q = run(os.path.join(source, "*", "*.parquet"))
        q.awaitTermination()
        q.stop()


def test_team_runs_stream_ignores_repeats_and_updates_late_seasons(spark, tmp_dir):
    ckpt, out = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "out")
    b1 = [bat("a", 2001, 1, "DET", 5), bat("b", 2001, 1, "DET", None), bat("c", 2002, 1, None, 3)]
    b2 = [bat("a", 2001, 1, "DET", 5, ibb="-"), bat("d", 2002, 1, "HOU", 4)]
    # '-' and '' both cast to NULL, so these rows repeat earlier ones after conversion.
    b3 = [bat("a", 2001, 1, "DET", 5, ibb=""), bat("e", 2001, 2, "DET", 7), bat("c", 2002, 1, None, 3)]
    feed(spark, tmp_dir, [b1, b2, b3], "batting",
         lambda src: batting.team_runs_stream(spark, src, ckpt, out))
    got = {(r.yearID, r.teamID): (r.batting_rows, r.total_runs, r.average_runs)
           for r in batting.read_team_runs(spark, out).collect()}
    assert got == {(2001, "DET"): (4, 17, 17 / 3), (2002, None): (1, 3, 3.0), (2002, "HOU"): (1, 4, 4.0)}


def test_salary_stream_dedup_exactly_once(spark, tmp_dir):
    ckpt, table = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "table")
    b1 = [(2016, "TEX", "AL", "p1", 100), (2016, "TEX", "AL", "p1", 100), (2016, None, "AL", "p2", None)]
    b2 = [(2016, "TEX", "AL", "p1", 110), (2016, None, "AL", "p2", None)]
    b3 = [(2016, "TEX", "AL", "p1", 100), (2017, "HOU", "AL", None, 5)]
    feed(spark, tmp_dir, [b1, b2, b3], "salaries",
         lambda src: salaries.salary_stream_dedup(spark, src, ckpt, table))
    got = Counter(tuple(r) for r in salaries.read_salaries_table(spark, table).collect())
    assert got == Counter([("p1", 2016, "TEX", "AL", 100, "p12016"), ("p2", 2016, None, "AL", None, "p22016"),
                           ("p1", 2016, "TEX", "AL", 110, "p12016"), (None, 2017, "HOU", "AL", 5, None)])


def test_batting_upsert_keeps_latest_per_key(spark, tmp_dir):
    ckpt, table = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "table")
    b1 = [bat("a", 2001, 1, "DET", 5), bat("b", 2001, 1, "DET", 1), bat("c", 1999, 1, "NYA", 2)]
    b2 = [bat("a", 2001, 1, "DET", 9)]
    b3 = [bat("c", 1999, 1, "NYA", 4), bat("d", 2001, 2, "HOU", 0)]
    feed(spark, tmp_dir, [b1, b2, b3], "batting",
         lambda src: batting.batting_stream_upsert(spark, src, ckpt, table))
    got = {(r.playerID, r.yearID, r.stint): r.R for r in batting.read_upserted_batters(spark, table).collect()}
    assert got == {("a", 2001, 1): 9, ("b", 2001, 1): 1, ("c", 1999, 1): 4, ("d", 2001, 2): 0}


NPB_COLS = staging_columns("npb_batters")


def npb_row(year, team, city, last, first, g):
    row = {c: None for c in NPB_COLS}
    row.update(Year=year, Team=team, City=city, LName=last, FName=first, G=g, R=1, HR=0, Avg=".250", PA=" 4 ")
    return tuple(row[c] for c in NPB_COLS)


def test_npb_stream_numbers_late_rows_without_gaps(spark, tmp_dir):
    ckpt, table = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "table")
    b1 = [npb_row(1990, "Carp", None, "L1", "F1", 10), npb_row(1990, "Carp", None, "L2", "F2", 11)]
    b2 = [npb_row(1991, "Swallows", "Sankei", "L3", None, 12), npb_row(1990, "Lions", None, None, None, 13)]
    b3 = [npb_row(1990, "Carp", None, "L1", "F1", 10)]
    feed(spark, tmp_dir, [b1, b2, b3], "npb_batters",
         lambda src: npb.npb_stream_ingest(spark, src, ckpt, table))
    out = npb.read_cleaned(spark, table)
    assert len(out.columns) == 45
    rows = out.collect()
    assert len(rows) == 5
    by_year = {}
    for r in rows:
        by_year.setdefault(r["Year"], []).append(r["index"])
    assert sorted(by_year[1990]) == [1, 2, 3, 4] and by_year[1991] == [1]
    sw = [r for r in rows if r.Team == "Swallows"][0]
    assert (sw.City, sw.TeamID, sw.LG, sw.tyID, sw.PA, sw.playerpk) == ("Tokyo", "TS", "C", "TS1991", 4, "L3Swallows19911")
    assert [r.playerpk for r in rows if r.Team == "Lions"] == [None]


def test_team_runs_stream_over_a_whole_table(spark, tmp_dir):
    from helpers import assert_same_rows, duck_connection, duck_rows, sf_dir, spark_rows
    folder = sf_dir("sf0.001")
    table = spark.read.parquet(os.path.join(folder, "batting.parquet")).withColumn(
        "__pos", F.monotonically_increasing_id())
    cut = os.path.join(tmp_dir, "cut")
    table.repartitionByRange(3, "__pos").sortWithinPartitions("__pos").drop("__pos").write.parquet(cut)
    files = sorted(spark.read.parquet(cut).inputFiles())
    ckpt, out, source = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "src")
    for i, f in enumerate(files):
        spark.read.parquet(f).write.parquet(os.path.join(source, f"arrival-{i:03d}"))
        q = batting.team_runs_stream(spark, os.path.join(source, "*", "*.parquet"), ckpt, out)
        q.awaitTermination()
        q.stop()
    expected = duck_rows(duck_connection(folder), batting.TEAM_RUNS_STREAM_SQL)
    assert_same_rows(spark_rows(batting.read_team_runs(spark, out)), expected)


def test_batting_upsert_over_a_whole_table_keeps_the_last_arrival(spark, tmp_dir):
    from helpers import assert_same_rows, duck_connection, sf_dir, spark_rows
    folder = sf_dir("sf0.001")
    path = os.path.join(folder, "batting.parquet")
    table = spark.read.parquet(path).withColumn("__pos", F.monotonically_increasing_id())
    cut = os.path.join(tmp_dir, "cut")
    table.repartitionByRange(3, "__pos").sortWithinPartitions("__pos").drop("__pos").write.parquet(cut)
    files = sorted(spark.read.parquet(cut).inputFiles())
    ckpt, out, source = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "src")
    for i, f in enumerate(files):
        spark.read.parquet(f).coalesce(1).write.parquet(os.path.join(source, f"arrival-{i:03d}"))
        q = batting.batting_stream_upsert(spark, os.path.join(source, "*", "*.parquet"), ckpt, out)
        q.awaitTermination()
        q.stop()
    conv = ", ".join(
        f"CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS BIGINT) END AS {c}"
        for c in ("IBB", "HBP", "SH", "SF"))
    sql = f"""
      SELECT playerID, yearID, stint, teamID, lgID, G, AB, R, H, _2B AS B2, _3B AS B3, HR, RBI, SB, CS, BB, SO,
             {conv}, GIDP, playerID || CAST(yearID AS VARCHAR) || CAST(stint AS VARCHAR) AS pysID
      FROM (SELECT *, row_number() OVER (PARTITION BY playerID, yearID, stint ORDER BY file_row_number DESC) AS rn
            FROM read_parquet('{path}', file_row_number = true))
      WHERE rn = 1"""
    expected = [tuple(r) for r in duck_connection(folder).execute(sql).fetchall()]
    from helpers import norm
    expected = [tuple(norm(x) for x in r) for r in expected]
    assert_same_rows(spark_rows(batting.read_upserted_batters(spark, out)), expected)


def test_salary_dedup_over_a_whole_table(spark, tmp_dir):
    from dugout.plans.mlb_models import MODEL_SALARIES_SQL
    from helpers import assert_same_rows, duck_connection, duck_rows, sf_dir, spark_rows
    folder = sf_dir("sf0.01")
    table = spark.read.parquet(os.path.join(folder, "salaries.parquet")).withColumn(
        "__pos", F.monotonically_increasing_id())
    cut = os.path.join(tmp_dir, "cut")
    table.repartitionByRange(4, "__pos").sortWithinPartitions("__pos").drop("__pos").write.parquet(cut)
    files = sorted(spark.read.parquet(cut).inputFiles())
    ckpt, out, source = os.path.join(tmp_dir, "ckpt"), os.path.join(tmp_dir, "out"), os.path.join(tmp_dir, "src")
    for i, f in enumerate(files):
        spark.read.parquet(f).coalesce(1).write.parquet(os.path.join(source, f"arrival-{i:03d}"))
        q = salaries.salary_stream_dedup(spark, os.path.join(source, "*", "*.parquet"), ckpt, out)
        q.awaitTermination()
        q.stop()
    expected = duck_rows(duck_connection(folder), MODEL_SALARIES_SQL)
    assert_same_rows(spark_rows(salaries.read_salaries_table(spark, out)), expected)


def test_arriving_batting_lines_are_sorted_only_after_they_are_dealt_out(spark, tmp_dir):
    source = os.path.join(tmp_dir, "arrived")
    spark.createDataFrame([bat("a", 2000, 1, "BOS", 5)], staging_schema("batting")).write.parquet(source)
    rows = batting.convert_batting(spark.read.schema(staging_schema("batting")).parquet(source)).withColumn("__file", F.input_file_name())
    plan = batting.last_per_key(rows)._jdf.queryExecution().executedPlan().toString()
    reading = plan.split("Exchange")[-1]
    assert "Scan parquet" in reading and "Sort" not in reading
