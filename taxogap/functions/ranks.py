"""Rank levels, rank gaps and percentages."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from taxogap.criteria import MAJOR_RANKS


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_level(rank) -> Column:
    """Level of a major rank: SPECIES 1, GENUS 2, ... KINGDOM 7; null otherwise."""
    rank = _col(rank)
    expr = None
    for level, name in enumerate(MAJOR_RANKS, start=1):
        expr = (F.when(rank == name, F.lit(level)) if expr is None
                else expr.when(rank == name, F.lit(level)))
    return expr.otherwise(F.lit(None).cast("int")).cast("int")


def rank_gap(interpreted, publisher) -> Column:
    """How many levels the backbone match falls short of the publisher's rank.

    Interpreted level minus publisher level: positive when the backbone
    matched higher. Null when either rank is not a major rank.
    """
    return (rank_level(interpreted) - rank_level(publisher)).cast("int")


def percent_of(part, total) -> Column:
    """``part / total * 100`` rounded half away from zero to a whole number.

    Dividing first, then multiplying, as in the family reports (23 of 40 gives
    57, not 58). Null when the total is zero or null.
    """
    share = F.try_divide(_col(part).cast("double"), _col(total).cast("double"))
    return F.round(share * F.lit(100.0), 0).cast("double")


def join_keys(keys, sep: str = ";") -> Column:
    """An array of keys as one string: sorted ascending, joined by ``sep`` (empty when none)."""
    return F.array_join(F.array_sort(_col(keys)), sep)
