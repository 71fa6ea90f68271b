"""Profiling and key audits.

Every profile reads each table once: all of a table's counts are computed in
one aggregate, and the per-column results are turned into rows afterwards
with ``stack``.  Distinct counts use Spark's two-phase distinct aggregation, so
values are de-duplicated map-side before they are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, rows) for each table, repeated rows counted each time."""
    return _union([df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows")
                   for name, df in tables.items()])


def _stack_counts(agg_row: DataFrame, table: str, columns: Sequence[str], value_name: str) -> DataFrame:
    args = []
    for c in columns:
        args.extend([F.lit(c), F.col(f"`{c}`")])
    return agg_row.select(F.lit(table).alias("table_name"),
                          F.stack(F.lit(len(columns)), *args).alias("column_name", value_name))


def cardinality(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """(table_name, column_name, distinct_values): exact distinct non-null values per column."""
    parts = []
    for name, (df, cols) in tables.items():
        row = df.agg(*[F.count_distinct(F.col(c)).alias(c) for c in cols])
        parts.append(_stack_counts(row, name, cols, "distinct_values"))
    return _union(parts)


def approx_cardinality(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """(table_name, column_name, approx_distinct) for every column, from HyperLogLog sketches.

    One pass per table: each column feeds a DataSketches HLL sketch whose
    aggregation buffer is a single binary value, so a wide table plans and
    runs as one aggregate with map-side merging, without turning every cell
    into a row.  ``rsd`` sets the sketch size (lgK 14 for 1%: a relative
    standard error of about 0.8%).  Values enter as their 64-bit hash, which
    keeps their type (doubles and dates included); an all-NULL column gives
    exactly 0.
    """
    lg_k = min(21, max(4, math.ceil(2 * math.log2(1.04 / rsd))))
    parts = []
    for name, df in tables.items():
        cols = df.columns
        sketches = [
            F.hll_sketch_estimate(F.hll_sketch_agg(
                F.when(F.col(f"`{c}`").isNotNull(), F.xxhash64(F.col(f"`{c}`"))), lg_k)).cast("double").alias(c)
            for c in cols
        ]
        parts.append(_stack_counts(df.agg(*sketches), name, cols, "approx_distinct"))
    return _union(parts)


def audit_key(df: DataFrame, table: str, key: str) -> DataFrame:
    """(table_name, key_name, rows, distinct_keys, is_key) for one key column."""
    return (df.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct(F.col(key)).alias("distinct_keys"),
                   F.count_if(F.col(key).isNull()).alias("null_keys"))
            .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_name"), "rows", "distinct_keys",
                    ((F.col("rows") == F.col("distinct_keys")) & (F.col("null_keys") == 0)).alias("is_key")))


def audit_keys(tables: Mapping[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """Audit several key columns per table: one aggregate per table, unpivoted into one row per key."""
    parts = []
    for name, (df, keys) in tables.items():
        aggs = [F.count(F.lit(1)).alias("rows")]
        for k in keys:
            aggs += [F.count_distinct(F.col(k)).alias(f"d_{k}"), F.count_if(F.col(k).isNull()).alias(f"n_{k}")]
        args = []
        for k in keys:
            args += [F.lit(k), F.col(f"d_{k}"), F.col(f"n_{k}")]
        row = df.agg(*aggs).select("rows", F.stack(F.lit(len(keys)), *args).alias("key_name", "distinct_keys", "null_keys"))
        parts.append(row.select(
            F.lit(name).alias("table_name"), "key_name", "rows", "distinct_keys",
            ((F.col("rows") == F.col("distinct_keys")) & (F.col("null_keys") == 0)).alias("is_key")))
    return _union(parts)


def heavy_hitters(df: DataFrame, column: str, threshold: float) -> DataFrame:
    """Values holding at least ``threshold`` of all rows, with their share of rows.

    Counts per value are combined map-side, so even a value holding a third of
    the rows reaches the final aggregate as one partial count per task.  The
    table's row count is the sum of those counts, a scalar subquery over the
    same aggregate, so the table is scanned once.
    """
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    total = counts.select(F.sum("__n")).scalar()
    return (counts.select(column, (F.col("__n") / total).alias("row_share"))
            .filter(F.col("row_share") >= threshold))


def grouped_quantiles(df: DataFrame, group: str, value: str, quantiles: Mapping[str, float],
                      accuracy: int = 10000) -> DataFrame:
    """Per group: exact row count and approximate quantiles (Greenwald-Khanna sketches, rank error 1/accuracy).

    Each returned quantile is a value from the group.  Sketches have bounded
    size and merge across tasks, so a large group never has to be sorted.
    """
    probs = list(quantiles.values())
    out = (df.filter(F.col(value).isNotNull()).groupBy(group)
           .agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(value, probs, accuracy).alias("__q")))
    return out.select(group, "n", *[F.col("__q")[i].alias(name) for i, name in enumerate(quantiles)])
