"""Composing a date from separate year, month and day columns."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stand-in for an unknown or impossible date.
UNKNOWN_DATE = _dt.date(1, 1, 1)


def compose_date(year: Column | str, month: Column | str, day: Column | str,
                 default: _dt.date | None = UNKNOWN_DATE) -> Column:
    """The proleptic Gregorian date (year, month, day), or ``default``.

    Any NULL part or a date that does not exist (30 February, month 13, day 0)
    gives ``default``.  ``try_make_timestamp_ntz`` returns NULL rather than
    failing on impossible dates.
    """
    zero = F.lit(0)
    y, m, d = (F.col(c) if isinstance(c, str) else c for c in (year, month, day))
    made = F.try_make_timestamp_ntz(
        y.try_cast("int"), m.try_cast("int"), d.try_cast("int"), zero, zero, zero
    ).cast("date")
    # Only years 1..9999 are calendar years here; others count as impossible dates.
    made = F.when(y.between(1, 9999), made)
    if default is None:
        return made
    return F.coalesce(made, F.lit(default.isoformat()).cast("date"))
