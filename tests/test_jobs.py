"""Jobs that write tables: publication, CSV loads, rebuilds and snapshots."""

import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from dugout.plans import players
from dugout.sources.catalog import publish_tables
from dugout.sources.csv import read_csv, sanitize_name
from dugout.sources.schemas import staging_schema
from dugout.sources.tables import read_table
from helpers import  sf_dir


def test_sanitize_name():
    assert [sanitize_name(c) for c in ["2B", "3B", "playerID", "RC/27", "G_all"]] == ["_2B", "_3B", "playerID", "RC_27", "G_all"]


def write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_read_csv_inferred_keeps_na_and_widens(spark, tmp_dir):
    path = os.path.join(tmp_dir, "b.csv")
    write_text(path, "playerID,2B,lgID,G\nabc01,3,NA,\nxyz01,,AL,7\n")
    df = read_csv(spark, path)
    assert df.columns == ["playerID", "_2B", "lgID", "G"]
    assert dict(df.dtypes)["_2B"] == "bigint"
    rows = [tuple(r) for r in df.orderBy("playerID").collect()]
    assert rows == [("abc01", 3, "NA", None), ("xyz01", None, "AL", 7)]


def test_header_mismatch_fails(spark, tmp_dir):
    # A made-up export whose header does not match the declared columns.
    path = os.path.join(tmp_dir, "classes.csv")
    write_text(path, "tid,teacher,dept,cno\nT1,I,CS,C1\n")
    with pytest.raises(ValueError):
        read_csv(spark, path, staging_schema("classes"))


def test_publish_is_all_or_nothing(spark):
    good = spark.range(3)
    publish_tables(spark, {"t_pub.a": good})
    bad = spark.range(3).select((F.col("id") / F.lit(0)).cast("int").alias("id")).select(
        F.assert_true(F.col("id").isNull() & F.lit(False)).alias("x"))
    with pytest.raises(Exception):
        publish_tables(spark, {"t_pub.a": spark.range(10), "t_pub.b": bad})
    assert spark.table("t_pub.a").count() == 3
    assert not spark.catalog.tableExists("t_pub.b")


def test_cleaning_jobs_write_table_and_snapshots(spark):
    d = sf_dir("sf0.001")
    out = players.clean_birth_countries(spark, d, database="t_clean", root=None)
    assert out.count() == out.select("playerID").distinct().count()
    wh = spark.conf.get("spark.sql.warehouse.dir").replace("file:", "")
    snaps = os.path.join(wh, "dugout", "snapshots", "clean_birth_countries")
    run = sorted(os.listdir(snaps))[-1]
    assert {"keyed", "grouped", "final"} <= set(os.listdir(os.path.join(snaps, run)))
    dob = players.compose_birth_dates(spark, d, database="t_clean")
    assert dob.filter(F.col("dob").isNull()).count() == 0
    # Every cleaned row is one source row with its country spelled out.
    kept = [c for c in out.columns if c != "birthCountry"]
    assert out.select(kept).exceptAll(read_table(spark, d, "people").select(kept).distinct()).count() == 0


def test_republished_table_keeps_its_entry_and_failures_leave_no_folder(spark, tmp_dir):
    publish_tables(spark, {"t_swap.a": spark.range(3)}, root=tmp_dir)
    publish_tables(spark, {"t_swap.a": spark.range(5)}, root=tmp_dir)
    assert spark.table("t_swap.a").count() == 5 and len(spark.catalog.listTables("t_swap")) == 1
    publish_tables(spark, {"t_swap.a": spark.range(2).selectExpr("id", "'x' AS v")}, root=tmp_dir)
    assert spark.table("t_swap.a").columns == ["id", "v"]
    with pytest.raises(Exception):
        publish_tables(spark, {"t_swap.b": spark.range(3).select(F.raise_error(F.lit("made up")).alias("x"))}, root=tmp_dir)
    assert not list(Path(tmp_dir, "t_swap", "b").glob("*"))
    spark.range(4).write.saveAsTable("t_swap.managed")
    with pytest.raises(ValueError):
        publish_tables(spark, {"t_swap.managed": spark.range(1)}, root=tmp_dir)
    assert spark.table("t_swap.managed").count() == 4


def test_create_and_update_table(spark):
    from dugout.sources.catalog import create_table, update_table
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, None)], "k bigint, v string")
    create_table(spark, "t_upd.base", df)
    with pytest.raises(ValueError):
        create_table(spark, "t_upd.base", df)
    out = update_table(spark, "t_upd.base", {"v": F.lit("z"), "flag": F.lit(True)}, where=F.col("v") == "a")
    rows = sorted(tuple(r) for r in out.collect())
    assert rows == [(1, "z", True), (2, "b", None), (3, None, None)]
    out = update_table(spark, "t_upd.base", {"k": F.col("k") * 10})
    assert sorted(r.k for r in out.collect()) == [10, 20, 30]
