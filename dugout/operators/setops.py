"""Set operations: aligned, tagged and unpivoting unions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def align_to(df: DataFrame, target: DataFrame) -> DataFrame:
    """Cast ``df`` column by column (by position) to ``target``'s names and types."""
    return df.select(*[
        F.col(src).cast(field.dataType).alias(field.name)
        for src, field in zip(df.columns, target.schema.fields)
    ])


def union_aligned(first: DataFrame, second: DataFrame, distinct: bool = True) -> DataFrame:
    """Union by position after casting ``second`` to ``first``'s schema; distinct by default.

    Casting first avoids Spark widening a string/date pair to date and failing
    on non-ISO text.
    """
    out = first.unionAll(align_to(second, first))
    return out.distinct() if distinct else out


def union_tagged(sources: Mapping[str, DataFrame], tag: str, distinct: bool = True,
                 position: int | None = None) -> DataFrame:
    """Label each source with ``tag`` = its key, union by position, distinct by default."""
    parts = []
    for label, df in sources.items():
        cols = [F.col(c) for c in df.columns]
        at = len(cols) if position is None else position
        cols.insert(at, F.lit(label).alias(tag))
        parts.append(df.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionAll(p)
    return out.distinct() if distinct else out


def unpivot_groups(df: DataFrame, groups: Mapping[str, Sequence[str]], names: Sequence[str],
                   distinct: bool = True) -> DataFrame:
    """Turn groups of paired columns into labelled rows in one scan.

    ``groups`` maps a label to the columns that fill ``names[:-1]``; the label
    fills the last name.  Implemented with ``stack``, one pass over ``df``.
    """
    n = len(groups)
    args = []
    for label, cols in groups.items():
        args.extend(F.col(c) for c in cols)
        args.append(F.lit(label))
    out = df.select(F.stack(F.lit(n), *args).alias(*names))
    return out.distinct() if distinct else out
