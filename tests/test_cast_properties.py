"""Safe casts against a plain-Python reading of the same text, on generated messy inputs."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from dugout.functions import safe_double, safe_int

TEXT = st.one_of(
    st.none(),
    st.text(alphabet=" +-.0123456789eEdx", max_size=12),
    st.integers(min_value=-(2 ** 70), max_value=2 ** 70).map(str),
    st.floats(allow_nan=False, allow_infinity=False).map(repr),
)


def expected_int(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2 ** 63) <= v < 2 ** 63 else None


def expected_double(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(TEXT, min_size=1, max_size=60))
def test_safe_casts_match_python(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = df.select(safe_int("v").alias("i"), safe_double("v").alias("d")).collect()
    for v, row in zip(values, got):
        assert row.i == expected_int(v), v
        e = expected_double(v)
        assert (row.d is None and e is None) or (row.d is not None and e is not None and
                                                  abs(row.d - e) <= 1e-12 * max(1.0, abs(e))), v


def expected_date(y, m, d):
    import datetime as dt
    if y is None or m is None or d is None or not 1 <= y <= 9999:
        return dt.date(1, 1, 1)
    try:
        return dt.date(y, m, d)
    except (ValueError, OverflowError):
        return dt.date(1, 1, 1)


PART = st.one_of(st.none(), st.integers(min_value=-5, max_value=40), st.integers(min_value=-(2 ** 40), max_value=2 ** 40))
YEAR = st.one_of(st.none(), st.integers(min_value=1, max_value=2100), st.integers(min_value=-(2 ** 40), max_value=2 ** 40))


@settings(max_examples=20, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(YEAR, PART, PART), min_size=1, max_size=60))
def test_compose_date_matches_the_calendar(spark, parts):
    from dugout.functions import compose_date
    df = spark.createDataFrame(parts, "y bigint, m bigint, d bigint")
    got = [r[0] for r in df.select(compose_date("y", "m", "d")).collect()]
    assert got == [expected_date(*p) for p in parts]
