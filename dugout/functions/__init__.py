"""Column expressions: safe casts, keys, dates and recodings."""

from dugout.functions.casts import safe_double, safe_int
from dugout.functions.dates import UNKNOWN_DATE, compose_date
from dugout.functions.keys import composite_key, fallback_key
from dugout.functions.recode import COUNTRY_NAMES, recode

__all__ = [
    "safe_int", "safe_double", "compose_date", "UNKNOWN_DATE",
    "composite_key", "fallback_key", "recode", "COUNTRY_NAMES",
]
