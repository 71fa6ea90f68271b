"""Safe casts of loosely typed text columns.

Both casts remove surrounding spaces (no other white space) and give NULL for anything that is not a
clean number, instead of failing the job.  A regular expression guards the
cast, so the result does not depend on the session's ANSI setting, and forms
such as ``'1.5'`` (for an integer), ``'1.5d'`` or ``'0x1A'`` are rejected.
Everything stays a JVM expression inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed base-10 whole number.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
# An optionally signed decimal number with optional fraction and exponent: '.256', '12', '1e3', '-0.5E-2'.
DECIMAL_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def safe_int(c: Column | str) -> Column:
    """Integer text to bigint; NULL for '', '-', '1.5', '1e3', overflow or NULL."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")).cast("bigint")


def safe_double(c: Column | str) -> Column:
    """Decimal text to double; NULL for '', '-' and other text."""
    text = F.trim(_col(c).cast("string"))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double")).cast("double")


def _sql_text(pattern: str) -> str:
    """A pattern inside an SQL string, where a backslash is written twice."""
    return pattern.replace("\\", "\\\\")


def quote_name(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def safe_int_sql(name: str) -> str:
    """SQL text of ``safe_int`` over column ``name`` (for building wide projections in one call)."""
    c = quote_name(name)
    return f"CAST(CASE WHEN trim({c}) RLIKE '{_sql_text(INTEGER_PATTERN)}' THEN try_cast(trim({c}) AS BIGINT) END AS BIGINT)"


def safe_double_sql(name: str) -> str:
    """SQL text of ``safe_double`` over column ``name``."""
    c = quote_name(name)
    return f"CAST(CASE WHEN trim({c}) RLIKE '{_sql_text(DECIMAL_PATTERN)}' THEN try_cast(trim({c}) AS DOUBLE) END AS DOUBLE)"
