"""Row keys built by concatenating columns.

Keys follow the warehouse convention: parts are written as text and joined with
no separator, and the key is NULL when a required part is NULL.  Without a
separator, different part values can collide (``1`` + ``23`` and ``12`` + ``3``);
pass ``sep`` for collision-free keys.  Keys are never built from doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _text(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def composite_key(*parts: Column | str, sep: str | None = None) -> Column:
    """Concatenate the parts as text; NULL if any part is NULL."""
    cols = [_text(p) for p in parts]
    if sep is None:
        return F.concat(*cols)
    # concat_ws skips NULLs, so guard the NULL case explicitly.
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | c.isNull()
    return F.when(~any_null, F.concat_ws(sep, *cols))


def fallback_key(optional: list[Column | str], required: list[Column | str]) -> Column:
    """Key from whichever optional parts exist, then the required parts.

    With optional parts (last, first): ``last+first`` when both exist, ``last`` or
    ``first`` when only one does, NULL when none does.  Any NULL required part
    gives NULL.
    """
    opts = [_text(p) for p in optional]
    # All present parts, in order, with NULLs dropped; NULL when all are NULL.
    present = F.concat_ws("", *opts)
    any_present = F.lit(False)
    for o in opts:
        any_present = any_present | o.isNotNull()
    head = F.when(any_present, present)
    return F.concat(head, *[_text(r) for r in required])
