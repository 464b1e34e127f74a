"""Candidate and wanted names: species names the backbone matched only above genus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxogap.criteria import ACCEPTED_NAME_TYPES, DEFAULT_SCREEN, Screen
from taxogap.functions import name_type
from taxogap.operators.aggregates import summarize_names
from taxogap.operators.filters import drop_null_names, keep_frequent, keep_name_types, report_layout
from taxogap.operators.joins import attach_parsed_names, distinct_answers
from taxogap.operators.ordering import ranking_order, top_n, top_n_per_group
from taxogap.operators.screens import screen_candidates
from taxogap.schemas import CANDIDATE_KEYS, CANDIDATE_OUTPUT_KEYS, LEADERBOARD_COLUMNS

APPROX_MEASURES = ("occ_count", "n_dataset", "n_publisher")
EXACT_MEASURES = APPROX_MEASURES + ("datasetkeys",)


def candidate_columns(summary: DataFrame, measures) -> DataFrame:
    """Output layout of a candidate summary: the keys (scientificname renamed), then ``measures``."""
    keys = [F.col(k).alias(out) for k, out in zip(CANDIDATE_KEYS, CANDIDATE_OUTPUT_KEYS)]
    return summary.select(*keys, *measures)


def candidate_names(
    occurrences: DataFrame, vocabulary: DataFrame, screen: Screen = DEFAULT_SCREEN, exact: bool = True
) -> DataFrame:
    """Plausible species names used often but matched only above genus.

    Screens the records (``operators.screens.screen_candidates``), groups them
    by their full classification (20 keys, null equal to null) and keeps
    groups with more than ``screen.min_records_exclusive`` records. The
    threshold applies to a group, so one name may appear in several rows.
    """
    records = screen_candidates(occurrences, vocabulary, screen)
    summary = summarize_names(records, exact=exact, two_level=exact)
    summary = keep_frequent(summary, screen.min_records_exclusive)
    return candidate_columns(summary, EXACT_MEASURES if exact else APPROX_MEASURES)


def count_candidates(occurrences: DataFrame, vocabulary: DataFrame, screen: Screen = DEFAULT_SCREEN) -> DataFrame:
    """The rows of ``candidate_names`` with their record counts alone, for uses that need no dataset or publisher."""
    summary = screen_candidates(occurrences, vocabulary, screen).groupBy(*CANDIDATE_KEYS).agg(F.count(F.lit(1)).alias("occ_count"))
    return candidate_columns(keep_frequent(summary, screen.min_records_exclusive), ("occ_count",))


def accepted_answers(parsed: DataFrame, types=ACCEPTED_NAME_TYPES) -> DataFrame:
    """Distinct parser answers whose verdict is one of ``types``."""
    return distinct_answers(keep_name_types(parsed, types))


def wanted_names(candidates: DataFrame, parsed: DataFrame, types=ACCEPTED_NAME_TYPES) -> DataFrame:
    """Candidates whose parser verdict is accepted, with the parser's fields attached.

    Names are compared exactly. A name with two distinct accepted answers
    gives two rows, and a name in k candidate groups gives k rows per answer.
    Candidates the parser never answered are dropped.

    Candidate rows are distinct, so pairing them with every accepted answer
    and then dropping repeated pairs equals pairing them with the distinct
    answers. Done in that order, the answer table (which grows with the data)
    is only filtered and probed against the candidates; the deduplication
    shuffles the few paired rows instead of every answer.
    """
    pairs = attach_parsed_names(candidates, keep_name_types(parsed, types))
    return drop_null_names(pairs).dropDuplicates()


def wanted_names_inline_types(candidates: DataFrame, types=ACCEPTED_NAME_TYPES) -> DataFrame:
    """Candidates typed by the rule cascade of ``functions.names`` instead of a parser."""
    typed = candidates.withColumn("type", name_type("v_scientificname"))
    return keep_name_types(typed, types)


def leaderboard(wanted: DataFrame) -> DataFrame:
    """The seven leaderboard columns of wanted rows."""
    return report_layout(wanted, LEADERBOARD_COLUMNS)


def top_wanted_names(wanted: DataFrame, n: int = 10) -> DataFrame:
    """The seven-column leaderboard of the ``n`` wanted rows with most records.

    Ordered by occ_count descending, then the other columns ascending with
    nulls last; rows equal after the projection stay separate.
    """
    return top_n(leaderboard(wanted), "occ_count", n)


def top_wanted_by_kingdom(wanted: DataFrame, n: int = 10) -> DataFrame:
    """Each kingdom's own top-``n`` leaderboard, numbered in ``rank``."""
    board = leaderboard(wanted)
    order = ranking_order("occ_count", [c for c in LEADERBOARD_COLUMNS if c not in ("occ_count", "kingdom")])
    ranked = top_n_per_group(board, ["kingdom"], order, n, rank_col="rank")
    return ranked.select(*LEADERBOARD_COLUMNS, F.col("rank").cast("int").alias("rank"))


def _per_name(candidates: DataFrame) -> DataFrame:
    return candidates.groupBy("v_scientificname").agg(
        F.count(F.lit(1)).alias("groups"), F.sum("occ_count").cast("long").alias("occ_count")
    )


def candidates_missing_parse(candidates: DataFrame, parsed: DataFrame) -> DataFrame:
    """Candidate names that equal no parser answer exactly, which a parser join loses."""
    per_name = _per_name(candidates.filter(F.col("v_scientificname").isNotNull()))
    answered = parsed.select(F.col("scientificName").alias("_answered")).distinct()
    return per_name.join(answered, per_name["v_scientificname"] == answered["_answered"], "left_anti")


def names_in_several_groups(candidates: DataFrame) -> DataFrame:
    """Candidate names split over more than one classification group."""
    return _per_name(candidates).filter(F.col("groups") > 1)


def names_lost_by_splitting(occurrences: DataFrame, vocabulary: DataFrame, screen: Screen = DEFAULT_SCREEN) -> DataFrame:
    """Names with enough qualifying records for a candidate that differing classifications split into too small groups.

    Datasets and publishers are only gathered for groups at or below the
    threshold, which have no more of them than records.
    """
    records = screen_candidates(occurrences, vocabulary, screen)
    fine = records.groupBy(*CANDIDATE_KEYS, "datasetkey", "publishingorgkey").agg(F.count(F.lit(1)).alias("n"))
    groups = fine.groupBy(*CANDIDATE_KEYS).agg(
        F.sum("n").alias("n"), F.collect_set("datasetkey").alias("datasets"), F.collect_set("publishingorgkey").alias("publishers")
    )
    small = F.col("n") <= screen.min_records_exclusive
    names = groups.groupBy("v_scientificname").agg(
        F.sum("n").alias("occ_count"),
        F.count(F.lit(1)).alias("groups"),
        F.bool_and(small).alias("_lost"),
        *[F.size(F.array_distinct(F.flatten(F.collect_list(F.when(small, F.col(c)))))).cast("long").alias(out) for c, out in (("datasets", "n_dataset"), ("publishers", "n_publisher"))],
    )
    return keep_frequent(names.filter("_lost"), screen.min_records_exclusive).drop("_lost")


def wanted_groups(candidates: DataFrame, parsed: DataFrame) -> DataFrame:
    """Candidate rows whose name has an accepted answer, each once and without the parser's fields."""
    accepted = keep_name_types(parsed, ACCEPTED_NAME_TYPES).select("scientificName")
    return candidates.join(accepted, candidates["v_scientificname"] == accepted["scientificName"], "left_semi")


def wanted_name_counts(candidates: DataFrame, parsed: DataFrame) -> DataFrame:
    """Distinct wanted names with the records of all their candidate rows."""
    return wanted_groups(candidates, parsed).groupBy("v_scientificname").agg(F.sum("occ_count").cast("long").alias("occ_count"))


def qualifying_records(
    occurrences: DataFrame, vocabulary: DataFrame, extra_keys, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Screened records of groups above the threshold, pre-aggregated by group and ``extra_keys``.

    Records are first reduced to one row per group and extra key (``n``
    records), so a hot group costs one row per extra key, not one per record;
    the group size then comes from a window over those rows.
    """
    records = screen_candidates(occurrences, vocabulary, screen)
    fine = records.groupBy(*CANDIDATE_KEYS, *extra_keys).agg(F.count(F.lit(1)).alias("n"))
    group_records = F.sum("n").over(Window.partitionBy(*CANDIDATE_KEYS))
    return fine.withColumn("_group_records", group_records).filter(
        F.col("_group_records") > screen.min_records_exclusive
    )


def publisher_gap_leaderboard(occurrences: DataFrame, vocabulary: DataFrame, screen: Screen = DEFAULT_SCREEN):
    """Per publisher: records carrying candidate names, distinct names and datasets."""
    fine = qualifying_records(occurrences, vocabulary, ["publishingorgkey", "datasetkey"], screen)
    return fine.groupBy("publishingorgkey").agg(
        F.sum("n").cast("long").alias("records"),
        F.count_distinct("v_scientificname").alias("names"),
        F.count_distinct("datasetkey").alias("datasets"),
    )


def dataset_gap_leaderboard(occurrences: DataFrame, vocabulary: DataFrame, screen: Screen = DEFAULT_SCREEN):
    """Per dataset: its publisher, records carrying candidate names and distinct names."""
    fine = qualifying_records(occurrences, vocabulary, ["datasetkey", "publishingorgkey"], screen)
    return fine.groupBy("datasetkey").agg(
        F.min("publishingorgkey").alias("publishingorgkey"),
        F.sum("n").cast("long").alias("records"),
        F.count_distinct("v_scientificname").alias("names"),
    )


def top_unmatched_names(
    occurrences: DataFrame, vocabulary: DataFrame, n: int = 100, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """The ``n`` most frequent screened names with their record counts, ranked 1..n.

    Counts are exact: per-name partial counts are combined before the shuffle,
    so the cost is one exchange of (name, count) pairs, and the top-k keeps
    only ``n`` rows per task. Exact counts meet any error bound an estimate
    would have to meet.
    """
    records = screen_candidates(occurrences, vocabulary, screen)
    counts = records.groupBy("v_scientificname").agg(F.count(F.lit(1)).alias("est_records"))
    top = counts.orderBy(F.col("est_records").desc(), F.col("v_scientificname").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("est_records").desc(), F.col("v_scientificname").asc()))
    return top.select("v_scientificname", "est_records", rank.cast("int").alias("rank"))


def country_gap_leaderboard(occurrences: DataFrame, vocabulary: DataFrame, screen: Screen = DEFAULT_SCREEN):
    """Per country of record: records carrying candidate names, distinct names and datasets.

    Points curators at the regional checklists most likely to hold the names
    the backbone lacks.
    """
    fine = qualifying_records(occurrences, vocabulary, ["countrycode", "datasetkey"], screen)
    return fine.groupBy("countrycode").agg(
        F.sum("n").cast("long").alias("records"),
        F.count_distinct("v_scientificname").alias("names"),
        F.count_distinct("datasetkey").alias("datasets"),
    )


def wanted_records(occurrences: DataFrame, vocabulary: DataFrame, parsed: DataFrame, screen: Screen = DEFAULT_SCREEN) -> DataFrame:
    """Records of candidate groups whose name has an accepted answer, counted as ``n`` per group, publisher and dataset."""
    fine = qualifying_records(occurrences, vocabulary, ["publishingorgkey", "datasetkey"], screen)
    accepted = keep_name_types(parsed, ACCEPTED_NAME_TYPES).select("scientificName")
    return fine.join(accepted, fine["v_scientificname"] == accepted["scientificName"], "left_semi")


def wanted_names_by_publisher(
    occurrences: DataFrame, vocabulary: DataFrame, parsed: DataFrame, publishers: DataFrame, screen: Screen = DEFAULT_SCREEN
) -> DataFrame:
    """Each publisher's wanted names, with the publisher's title and the country it is registered in.

    Records count once however many accepted answers their name has. Publishers
    missing from ``publishers`` keep their rows without title and country.
    """
    counts = wanted_records(occurrences, vocabulary, parsed, screen).groupBy("publishingorgkey", "v_scientificname").agg(
        F.sum("n").cast("long").alias("records"), F.count_distinct("datasetkey").alias("datasets")
    )
    registry = publishers.select("publishingorgkey", "title", F.col("countrycode").alias("publisher_country"))
    return counts.join(registry, "publishingorgkey", "left").select(
        "publisher_country", "publishingorgkey", "title", "v_scientificname", "records", "datasets"
    )
