"""Row predicates. A null input gives null, which a filter treats as false."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxogap.criteria import BINOMIAL_PATTERN, HIGHER_RANK_FLAG


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def has_flag(flag: str = HIGHER_RANK_FLAG, issue="issue") -> Column:
    """True when the issue array holds ``flag``.

    Null when the array is null, or when it lacks the flag but holds a null
    element; false otherwise.
    """
    return F.array_contains(_col(issue), flag)


def is_binomial(name="v_scientificname", pattern: str = BINOMIAL_PATTERN) -> Column:
    """True when the name starts like a binomial (see ``criteria.BINOMIAL_PATTERN``)."""
    return _col(name).rlike(pattern)


def matches_any(name, patterns) -> Column:
    """True when the text matches any of the regular expressions.

    The patterns are joined into one alternation so the text is scanned once.
    An empty list matches nothing (rather than everything, as an empty
    alternation would).
    """
    patterns = tuple(patterns)
    if not patterns:
        return F.lit(False)
    return _col(name).rlike("|".join(patterns))


def contains_any(text, terms) -> Column:
    """True when the text contains any of the literal, case-sensitive terms."""
    terms = tuple(terms)
    if not terms:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [_col(text).contains(t) for t in terms])
