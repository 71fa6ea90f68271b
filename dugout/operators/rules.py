"""Ordered cleaning rules that set several columns at once."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Accessor = Callable[[str], Column]


@dataclass(frozen=True)
class Rule:
    """When ``when`` holds on the current row, set each column of ``assign`` to its value.

    ``when`` receives an accessor that returns a column's current value, i.e.
    after the earlier rules ran: ``Rule(lambda c: c("Team") == "Carp", {...})``.
    A NULL test never matches.
    """

    when: Callable[[Accessor], Column]
    assign: Mapping[str, object] = field(default_factory=dict)


def _ordered_unique(names: Sequence[str]) -> list[str]:
    out: list[str] = []
    for n in names:
        if n not in out:
            out.append(n)
    return out


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply ``rules`` in order in a single projection.  Later rules see and may overwrite earlier results.

    The columns the rules test or set travel through the rules as one struct
    (in a one-element array); each rule is a ``transform`` that replaces the
    struct when its test holds.  The expression grows linearly with the number
    of rules, whatever columns they test and set, and all of a rule's
    assignments read the row as the earlier rules left it, so its columns
    change together.  The result leaves the array through ``inline``, so
    filters on changed columns stop there instead of being expanded through
    every rule.
    """
    tested: list[str] = []

    def record(name: str) -> Column:
        tested.append(name)
        return F.col(name)

    for rule in rules:
        rule.when(record)
    touched = _ordered_unique([c for rule in rules for c in rule.assign])
    if not touched:
        return df
    state_cols = _ordered_unique(touched + tested)
    state = F.array(F.struct(*[
        (F.col(c) if c in df.columns else F.lit(None).cast("string")).alias(c) for c in state_cols
    ]))

    def step(rule: Rule):
        def apply(s: Column) -> Column:
            hit = F.coalesce(rule.when(lambda name: s[name]), F.lit(False))
            updated = s
            for c, v in rule.assign.items():
                updated = updated.withField(c, F.lit(v))
            return F.when(hit, updated).otherwise(s)
        return apply

    for rule in rules:
        state = F.transform(state, step(rule))
    result = F.transform(state, lambda s: F.struct(*[s[c].alias(c) for c in touched]))
    others = [c for c in df.columns if c not in touched]
    out = df.select(*others, F.inline(result))
    return out.select(*df.columns, *[c for c in touched if c not in df.columns])


def _sql_literal(value: object) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


@dataclass(frozen=True)
class MatchRule:
    """A rule given as data: when every tested column holds one of its listed values, set ``assign``.

    ``tests`` maps a column to the values that match it (exact, case-sensitive;
    NULL never matches).  ``assign`` maps columns to new values.
    """

    tests: Mapping[str, Sequence[object]]
    assign: Mapping[str, object]


def apply_match_rules(df: DataFrame, rules: Sequence[MatchRule]) -> DataFrame:
    """Apply data-driven rules in order, like ``apply_rules``, as one SQL expression.

    The rules become one ``transform`` per rule over a one-element array of the
    tested and set columns, written as SQL text so the whole cascade is built
    with a single call, however many rules there are.
    """
    touched = _ordered_unique([c for r in rules for c in r.assign])
    if not touched:
        return df
    state_cols = _ordered_unique(touched + [c for r in rules for c in r.tests])
    types = dict(df.dtypes)

    def typed(c: str, value: object) -> str:
        return f"CAST({_sql_literal(value)} AS {types.get(c, 'string')})"

    def struct(values: Mapping[str, str]) -> str:
        return "named_struct(" + ", ".join(f"'{c}', {values[c]}" for c in state_cols) + ")"

    state = "array(" + struct({c: (_quote(c) if c in types else "CAST(NULL AS string)") for c in state_cols}) + ")"
    for rule in rules:
        test = " AND ".join(
            f"s.{_quote(c)} IN ({', '.join(typed(c, v) for v in values)})" for c, values in rule.tests.items())
        new = {c: (typed(c, rule.assign[c]) if c in rule.assign else f"s.{_quote(c)}") for c in state_cols}
        state = f"transform({state}, s -> CASE WHEN {test} THEN {struct(new)} ELSE s END)"
    result = f"inline(transform({state}, s -> named_struct(" + ", ".join(
        f"'{c}', s.{_quote(c)}" for c in touched) + ")))"
    others = [_quote(c) for c in df.columns if c not in touched]
    out = df.selectExpr(*others, result)
    return out.select(*df.columns, *[c for c in touched if c not in df.columns])
