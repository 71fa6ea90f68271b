"""Exact-match value recodings used by the cleaning jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Abbreviated birth countries and their full names, as the cleaned players table spells them.
COUNTRY_NAMES: dict[str, str] = {
    "USA": "United States of America",
    "D.R.": "Dominican Republic",
    "CAN": "Canada",
    "P.R.": "Puerto Rico",
    "V.I.": "U.S. Virgin Islands",
}


def recode(c: Column | str, mapping: dict[str, str]) -> Column:
    """Replace whole values found in ``mapping`` (case-sensitive, untrimmed); others and NULL pass through.

    Built as one CASE expression, so it stays inside generated code.
    """
    col = F.col(c) if isinstance(c, str) else c
    out = None
    for source, target in mapping.items():
        out = (F.when(col == F.lit(source), F.lit(target)) if out is None
               else out.when(col == F.lit(source), F.lit(target)))
    return col if out is None else out.otherwise(col)
