import datetime as dt

from pyspark.sql import functions as F

from dugout.functions import COUNTRY_NAMES, compose_date, composite_key, fallback_key, recode, safe_double, safe_int


def one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_safe_int(spark):
    values = ["12", " 12 ", "", "-", "1.5", "1e3", "9223372036854775808", "-7", "+3", None, "0x1A"]
    got = [r[0] for r in one_col(spark, values).select(safe_int("v")).collect()]
    assert got == [12, 12, None, None, None, None, None, -7, 3, None, None]


def test_safe_double(spark):
    values = [".305", "1e3", "-", "", " 0.25 ", "1.5d", "NaN", None, "12"]
    got = [r[0] for r in one_col(spark, values).select(safe_double("v")).collect()]
    assert got == [0.305, 1000.0, None, None, 0.25, None, None, None, 12.0]


def test_compose_date(spark):
    rows = [(1934, 2, 5), (2000, 2, 29), (None, 2, 5), (1934, 2, None), (1934, None, 5), (1935, 2, 30),
            (1999, 13, 1), (1999, 1, 0), (10000, 1, 1)]
    df = spark.createDataFrame(rows, "y bigint, m bigint, d bigint")
    got = [r[0] for r in df.select(compose_date("y", "m", "d")).collect()]
    unknown = dt.date(1, 1, 1)
    assert got == [dt.date(1934, 2, 5), dt.date(2000, 2, 29)] + [unknown] * 7


def test_composite_key_collides_without_separator(spark):
    df = spark.createDataFrame([(1, 23), (12, 3), (None, 3)], "a bigint, b bigint")
    plain = [r[0] for r in df.select(composite_key("a", "b")).collect()]
    sep = [r[0] for r in df.select(composite_key("a", "b", sep="|")).collect()]
    assert plain == ["123", "123", None]
    assert sep == ["1|23", "12|3", None]


def test_fallback_key(spark):
    rows = [("L", "F"), ("L", None), (None, "F"), (None, None)]
    df = spark.createDataFrame(rows, "last string, first string").withColumns(
        {"team": F.lit("T"), "year": F.lit(1995), "idx": F.lit(3)})
    got = [r[0] for r in df.select(fallback_key(["last", "first"], ["team", "year", "idx"])).collect()]
    assert got == ["LFT19953", "LT19953", "FT19953", None]
    df2 = spark.createDataFrame([("L", "F", None)], "last string, first string, team string")
    assert df2.select(fallback_key(["last", "first"], ["team"])).first()[0] is None


def test_recode_countries(spark):
    values = ["P.R.", "usa", "Cuba", None, "USA", " USA", "V.I."]
    got = [r[0] for r in one_col(spark, values).select(recode("v", COUNTRY_NAMES)).collect()]
    assert got == ["Puerto Rico", "usa", "Cuba", None, "United States of America", " USA", "U.S. Virgin Islands"]


def test_casts_reject_line_breaks(spark):
    from dugout.functions.casts import safe_double, safe_double_sql, safe_int, safe_int_sql

    texts = spark.createDataFrame([("12\n",), ("1.5\r\n",), ("7",)], "t string")
    for i, d in ((safe_int("t"), safe_double("t")), (F.expr(safe_int_sql("t")), F.expr(safe_double_sql("t")))):
        assert [tuple(r) for r in texts.select(i, d).collect()] == [(None, None), (None, None), (7, 7.0)]
