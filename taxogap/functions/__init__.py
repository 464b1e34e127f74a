"""Column expressions used by the screens and reports.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation and never leaves the JVM.
"""

from taxogap.functions.dates import utc_day
from taxogap.functions.predicates import (
    contains_any,
    has_flag,
    is_binomial,
    matches_any,
)
from taxogap.functions.ranks import join_keys, percent_of, rank_gap, rank_level
from taxogap.functions.names import name_type

__all__ = [
    "contains_any",
    "has_flag",
    "is_binomial",
    "matches_any",
    "join_keys",
    "percent_of",
    "rank_gap",
    "rank_level",
    "name_type",
    "utc_day",
]
