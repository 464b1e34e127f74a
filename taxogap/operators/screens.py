"""Record screens: the record tests of the candidate, report and snapshot jobs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxogap.criteria import (
    DEFAULT_SCREEN,
    HIGHER_RANK_FLAG,
    KEEP_KINGDOMS,
    REPORT_EXCLUSION_TERMS,
    SNAPSHOT_EXCLUSION_TERMS,
    Screen,
)
from taxogap.functions import contains_any, matches_any
from taxogap.operators import filters as f
from taxogap.operators.joins import normalize_rank

NAME = "v_scientificname"


def kingdom_kept(kingdoms=KEEP_KINGDOMS) -> Column:
    return F.col("kingdom").isin(list(kingdoms))


def above_genus() -> Column:
    """Interpreted rank contains neither GENUS nor SPECIES (a substring test)."""
    return f.above_genus_test()


def excluded_name(screen: Screen = DEFAULT_SCREEN) -> Column:
    """True when the name hits the screen's exclusion list."""
    if screen.literal_exclusions:
        return contains_any(NAME, screen.exclusions)
    return matches_any(NAME, screen.exclusions)


def screen_candidates(occurrences: DataFrame, vocabulary: DataFrame, screen: Screen = DEFAULT_SCREEN) -> DataFrame:
    """Records passing every test of the candidate screen, with ``publisher_rank``.

    A null in any tested column fails that test. The verbatim rank must map to
    ``screen.publisher_rank`` through the vocabulary (exact spelling), or be
    null when ``screen.publisher_rank`` is None. The chained filters compile to
    a single filter in the scan stage.
    """
    drop_names = f.drop_names_containing if screen.literal_exclusions else f.drop_names_matching
    # Cheap tests first: the merged filter evaluates its conditions in this
    # order and stops at the first failure, so the two regular expressions
    # only see records that passed everything else.
    records = (
        occurrences.transform(f.keep_kingdoms, screen.kingdoms)
        .transform(f.drop_basis_exact, screen.excluded_bases)
        .transform(f.keep_issue, screen.flag)
    )
    if screen.above_genus:
        records = records.transform(f.keep_above_genus)
    records = records.filter(F.col(NAME).rlike(screen.binomial_pattern)).transform(drop_names, screen.exclusions)
    if screen.publisher_rank is None:
        return records.filter(F.col("v_taxonrank").isNull()).withColumn(
            "publisher_rank", F.lit(None).cast("string")
        )
    # Filtering the vocabulary before the join keeps the broadcast side to the wanted spellings.
    ranks = f.keep_publisher_rank(vocabulary, screen.publisher_rank, column="Concept")
    return normalize_rank(records, ranks, "publisher_rank")


def screen_report_records(
    occurrences: DataFrame,
    vocabulary: DataFrame,
    terms=REPORT_EXCLUSION_TERMS,
    kingdoms=KEEP_KINGDOMS,
    flag: str = HIGHER_RANK_FLAG,
    as_name: str = "publisher_rank",
) -> DataFrame:
    """Flagged records of the family reports, with their publisher rank.

    The name contains none of ``terms`` (literal text), the kingdom is kept,
    the higher-rank flag is set and the verbatim rank is a listed spelling.
    """
    records = (
        occurrences.transform(f.drop_names_containing, terms)
        .transform(f.keep_kingdoms, kingdoms)
        .transform(f.keep_issue, flag)
    )
    return normalize_rank(records, vocabulary, as_name)


def screen_snapshot_records(
    occurrences: DataFrame, vocabulary: DataFrame, require_flag: bool = True, flag: str = HIGHER_RANK_FLAG
) -> DataFrame:
    """Species records of a release snapshot, with ``mapped`` = their rank concept.

    Fossil and material-sample bases are dropped by substring, names by the
    nine literal terms; with ``require_flag`` only higher-rank matches stay.
    """
    records = (
        occurrences.transform(f.drop_basis_containing)
        .transform(f.keep_binomials)
        .transform(f.drop_names_containing, SNAPSHOT_EXCLUSION_TERMS)
        .transform(f.keep_kingdoms)
    )
    if require_flag:
        records = records.transform(f.keep_issue, flag)
    ranks = f.keep_publisher_rank(vocabulary, "SPECIES", column="Concept")
    return normalize_rank(records, ranks, "mapped")
