"""Row filters and projections, each ``DataFrame -> DataFrame`` for ``DataFrame.transform``.

A chain of these compiles to one filter: Catalyst merges adjacent filters and
pushes equality, ``IN`` and substring tests into the Parquet scan. A null in
a tested column fails the test, negated tests included.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxogap.criteria import (
    ACCEPTED_NAME_TYPES,
    EXCLUDED_BASES,
    HIGHER_RANK_FLAG,
    KEEP_KINGDOMS,
    MAJOR_RANKS,
    MIN_RECORDS_EXCLUSIVE,
    binomial_pattern,
)
from taxogap.functions import contains_any, has_flag, matches_any

NAME = "v_scientificname"


def keep_issue(df: DataFrame, flag: str = HIGHER_RANK_FLAG) -> DataFrame:
    """Records whose ``issue`` array holds ``flag``."""
    return df.filter(has_flag(flag))


def keep_binomials(df: DataFrame, min_length: int = 4) -> DataFrame:
    """Records whose name starts like a binomial (a prefix test; authorship may follow)."""
    return df.filter(F.col(NAME).rlike(binomial_pattern(min_length)))


def keep_kingdoms(df: DataFrame, kingdoms=KEEP_KINGDOMS) -> DataFrame:
    return df.filter(F.col("kingdom").isin(list(kingdoms)))


def drop_basis_exact(df: DataFrame, values=EXCLUDED_BASES) -> DataFrame:
    """Drop records whose basis of record equals one of ``values``."""
    return df.filter(~F.col("basisofrecord").isin(list(values)))


def drop_basis_containing(df: DataFrame, values=EXCLUDED_BASES) -> DataFrame:
    """Drop records whose basis of record contains one of ``values``."""
    return df.filter(~contains_any("basisofrecord", values))


def drop_names_matching(df: DataFrame, patterns) -> DataFrame:
    """Drop names matching any regular expression; an empty list drops nothing."""
    return df.filter(~matches_any(NAME, patterns)) if tuple(patterns) else df


def drop_names_containing(df: DataFrame, terms) -> DataFrame:
    """Drop names containing any literal, case-sensitive term; an empty list drops nothing."""
    return df.filter(~contains_any(NAME, terms)) if tuple(terms) else df


def keep_publisher_rank(df: DataFrame, rank: str = "SPECIES", column: str = "publisher_rank") -> DataFrame:
    return df.filter(F.col(column) == rank)


def above_genus_test(rank: str = "taxonrank") -> Column:
    """Interpreted rank contains neither GENUS nor SPECIES (a substring test, not an ordering)."""
    return ~F.col(rank).contains("GENUS") & ~F.col(rank).contains("SPECIES")


def keep_above_genus(df: DataFrame) -> DataFrame:
    return df.filter(above_genus_test())


def keep_major_ranks(df: DataFrame, column: str = "mapped") -> DataFrame:
    """Rows whose rank concept is one of the seven major ranks."""
    return df.filter(F.col(column).isin(list(MAJOR_RANKS)))


def keep_gap_over(df: DataFrame, levels: int, column: str = "difference") -> DataFrame:
    """Rows whose rank gap is strictly above ``levels``; null never passes."""
    return df.filter(F.col(column) > levels)


def keep_rank_pair(
    df: DataFrame, interpreted: str, publisher: str, interpreted_col: str = "interpreted", publisher_col: str = "mapped"
) -> DataFrame:
    return df.filter((F.col(interpreted_col) == interpreted) & (F.col(publisher_col) == publisher))


def keep_taxon(df: DataFrame, rank: str, key: int) -> DataFrame:
    """Records of one taxon, by its ``<rank>key`` column (e.g. ``classkey``)."""
    return df.filter(F.col(f"{rank.lower()}key") == F.lit(key))


def keep_frequent(df: DataFrame, more_than: int = MIN_RECORDS_EXCLUSIVE, column: str = "occ_count") -> DataFrame:
    """Groups with strictly more than ``more_than`` records."""
    return df.filter(F.col(column) > more_than)


def keep_name_types(df: DataFrame, types=ACCEPTED_NAME_TYPES) -> DataFrame:
    return df.filter(F.col("type").isin(list(types)))


def drop_null_names(df: DataFrame, column: str = NAME) -> DataFrame:
    return df.filter(F.col(column).isNotNull())


def with_issue_flag(df: DataFrame, name: str, flag: str = HIGHER_RANK_FLAG) -> DataFrame:
    """Add issue membership as a three-valued boolean instead of filtering."""
    return df.withColumn(name, has_flag(flag))


def report_layout(df: DataFrame, layout) -> DataFrame:
    """Select, rename and order columns: ``layout`` is a list of names or (source, output) pairs."""
    cols = [F.col(c).alias(c) if isinstance(c, str) else F.col(c[0]).alias(c[1]) for c in layout]
    return df.select(*cols)
