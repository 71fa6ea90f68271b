"""Row numbering and one-row-per-key selection.

Window specifications are written as SQL text, so a window over many columns
is built with one call instead of one per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _order_sql(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None) -> str:
    rest = [c for c in df.columns if c not in keys] if order is None else list(order)
    return ", ".join(f"{_q(c)} ASC NULLS FIRST" for c in rest) or "1"


def _row_number_sql(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None) -> str:
    part = ", ".join(_q(k) for k in keys)
    return f"row_number() OVER (PARTITION BY {part} ORDER BY {_order_sql(df, keys, order)})"


def number_rows(df: DataFrame, keys: Sequence[str], name: str = "index",
                order: Sequence[str] | None = None) -> DataFrame:
    """Add ``name`` = 1..n within each group of ``keys``; every row is kept, repeats included.

    Rows are numbered in the order of the other columns (NULLs first), so the
    numbering is deterministic up to identical rows.
    """
    return df.selectExpr("*", f"CAST({_row_number_sql(df, keys, order)} AS BIGINT) AS {_q(name)}")


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] | None = None) -> DataFrame:
    """Keep one whole row per key: the first in ``order`` (default: all other columns, NULLs first).

    ``row_number() = 1`` lets Spark insert a partial WindowGroupLimit before the
    shuffle, so each map task sends at most one row per key and a hot key does
    not pile up in one reducer.
    """
    return (df.selectExpr("*", f"{_row_number_sql(df, keys, order)} AS __rn")
              .filter(F.col("__rn") == 1)
              .drop("__rn"))


def number_rows_spread(df: DataFrame, keys: Sequence[str], name: str = "index",
                       spread: int = 1024) -> DataFrame:
    """Number the rows of each group 1..n without gaps, spreading large groups over many tasks.

    A plain ``row_number`` window sends every row of a group to one task, so a
    group holding a third of the data is numbered by a single core.  Here each
    row gets a bucket from a hash of its whole content; rows are numbered within
    (group, bucket), and each bucket is offset by the sizes of the group's
    earlier buckets, which a small aggregate provides.  Every step depends only
    on row content, so recomputing a lost partition reproduces the same
    numbers; identical rows are interchangeable.

    ``spread`` is the number of buckets per group; rows get the same numbers
    only under the same value, so it does not follow the session's settings.
    The offsets table has at most groups x buckets rows.
    """
    cols = df.columns
    all_cols = ", ".join(_q(c) for c in cols)
    key_cols = ", ".join(_q(k) for k in keys)
    b = df.selectExpr("*", f"pmod(xxhash64({all_cols}), {int(spread)}) AS __bucket")
    sizes = b.groupBy(*keys, "__bucket").agg(F.count(F.lit(1)).alias("__n"))
    offsets = sizes.selectExpr(
        *[f"{_q(k)} AS {_q('__o_' + k)}" for k in keys], "__bucket AS __o_bucket",
        f"coalesce(sum(__n) OVER (PARTITION BY {key_cols} ORDER BY __bucket "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS __offset")
    local = b.selectExpr(
        "*", f"row_number() OVER (PARTITION BY {key_cols}, __bucket ORDER BY {_order_sql(df, [], None)}) AS __rn")
    cond = [F.col(k).eqNullSafe(F.col(f"__o_{k}")) for k in keys] + [F.col("__bucket") == F.col("__o_bucket")]
    joined = local.join(offsets, cond, "inner")
    return joined.selectExpr(*[_q(c) for c in cols], f"CAST(__offset + __rn AS BIGINT) AS {_q(name)}")
