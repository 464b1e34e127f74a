"""One entry point per analysis: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding the input tables as ``<table>.parquet``
(``occurrence``, ``occurrence_previous``, ``rank_vocabulary``,
``parsed_name``). Jobs that write files put them in a new run folder below
the shared work folder (``spark.checkpoint.dir``) unless given a location.
"""

from __future__ import annotations

from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from taxogap.criteria import DEFAULT_SCREEN
from taxogap.plans import candidates as cand
from taxogap.plans import classifier
from taxogap.plans import diagnostics as diag
from taxogap.plans import estimates as est
from taxogap.plans import evidence
from taxogap.plans import exports
from taxogap.plans import feedback
from taxogap.plans import history as hist
from taxogap.plans import parsing
from taxogap.plans import releases as rel
from taxogap.plans import suggestions
from taxogap.plans import variants
from taxogap.settings import run_folder
from taxogap.schemas import PARSED_NAME_SCHEMA, WANTED_SCHEMA
from taxogap.sources import Tables
from taxogap.sources.readers import read_report, validate_rank_vocabulary


# The export publishes every parser field, so it needs all of them.
ALL_PARSER_FIELDS = tuple(PARSED_NAME_SCHEMA.fieldNames())


_PLACES: ContextVar[dict[str, str]] = ContextVar("places", default={})


@contextmanager
def places_of_tables(places: dict[str, str]):
    """Jobs called inside read the named tables from other places: a catalog table, a TSV or a JSON file."""
    token = _PLACES.set(places)
    try:
        yield
    finally:
        _PLACES.reset(token)


def _tables(spark: SparkSession, data_dir: str) -> Tables:
    return Tables(spark, data_dir, _PLACES.get())


# --- candidate and wanted names -------------------------------------------------------------


def candidate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plausible species names used often but matched only above genus, per full classification."""
    t = _tables(spark, data_dir)
    return cand.candidate_names(t.occurrence(), t.rank_vocabulary())


def candidate_names_previous(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate names of the previous backbone release."""
    t = _tables(spark, data_dir)
    return cand.candidate_names(t.occurrence_previous(), t.rank_vocabulary())


def candidate_names_literal_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate names with the exclusion list matched as literal text."""
    t = _tables(spark, data_dir)
    return cand.candidate_names(t.occurrence(), t.rank_vocabulary(), DEFAULT_SCREEN.with_(literal_exclusions=True))


def unranked_candidate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate names whose publisher left the verbatim rank empty."""
    t = _tables(spark, data_dir)
    return cand.candidate_names(t.occurrence(), t.rank_vocabulary(), DEFAULT_SCREEN.with_(publisher_rank=None))


def approx_candidate_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate names with dataset and publisher counts estimated by HLL sketches."""
    t = _tables(spark, data_dir)
    return cand.candidate_names(t.occurrence(), t.rank_vocabulary(), exact=False)


def wanted_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates whose parser verdict is SCIENTIFIC or INFORMAL, with the parser's fields."""
    t = _tables(spark, data_dir)
    return cand.wanted_names(cand.candidate_names(t.occurrence(), t.rank_vocabulary()), t.parsed_name())


def wanted_names_inline_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wanted names typed by the rule cascade instead of a parser table."""
    t = _tables(spark, data_dir)
    return cand.wanted_names_inline_types(cand.candidate_names(t.occurrence(), t.rank_vocabulary()))


def top_wanted_names(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The seven-column leaderboard of the n wanted names with most records."""
    return cand.top_wanted_names(wanted_names(spark, data_dir), n)


def top_wanted_by_kingdom(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Each kingdom's own top-n wanted names, ranked."""
    return cand.top_wanted_by_kingdom(wanted_names(spark, data_dir), n)


def candidates_missing_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate names the parser never answered."""
    t = _tables(spark, data_dir)
    return cand.candidates_missing_parse(cand.count_candidates(t.occurrence(), t.rank_vocabulary()), t.parsed_name())


def names_in_several_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidate names split over more than one classification group."""
    t = _tables(spark, data_dir)
    return cand.names_in_several_groups(cand.count_candidates(t.occurrence(), t.rank_vocabulary()))


def names_lost_by_splitting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequent names that the candidate screen loses because their records are classified differently."""
    t = _tables(spark, data_dir)
    return cand.names_lost_by_splitting(t.occurrence(), t.rank_vocabulary())


def publisher_gap_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishers ranked by records carrying candidate names."""
    t = _tables(spark, data_dir)
    return cand.publisher_gap_leaderboard(t.occurrence(), t.rank_vocabulary())


def dataset_gap_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Datasets ranked by records carrying candidate names."""
    t = _tables(spark, data_dir)
    return cand.dataset_gap_leaderboard(t.occurrence(), t.rank_vocabulary())


def approx_top_unmatched_names(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """The n most frequent screened names, with record counts and ranks."""
    t = _tables(spark, data_dir)
    return cand.top_unmatched_names(t.occurrence(), t.rank_vocabulary(), n=n)


# --- name types and parser answers ----------------------------------------------------------


def classify_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct verbatim name typed by the rule cascade."""
    return parsing.classify_names(_tables(spark, data_dir).occurrence())


def load_parsed_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parser answers with repeated identical rows kept once."""
    return parsing.load_parsed_names(_tables(spark, data_dir).parsed_name())


def informal_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names the parser judged INFORMAL, for manual review."""
    return parsing.informal_names(_tables(spark, data_dir).parsed_name())


def name_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parser answers per verdict type."""
    return parsing.name_type_counts(_tables(spark, data_dir).parsed_name())


def parse_names_batched(spark: SparkSession, data_dir: str, parser=None) -> DataFrame:
    """Answers for the distinct candidate names, by rules or by ``parser`` in Arrow batches."""
    return parsing.parse_names_batched(candidate_names(spark, data_dir), parser)


# --- diagnostic reports ---------------------------------------------------------------------


def rank_gap_report(
    spark: SparkSession, data_dir: str, gap_over: int = 2, interpreted: str = "KINGDOM", publisher: str = "SPECIES"
) -> DataFrame:
    """Species records matched only at kingdom level, per kingdom and rank spelling."""
    t = _tables(spark, data_dir)
    return diag.rank_gap_report(t.occurrence(), t.rank_vocabulary(), gap_over, interpreted, publisher)


def rank_gap_matrix(spark: SparkSession, data_dir: str, gap_over: int = 2) -> DataFrame:
    """Backbone and publisher rank pairs whose match fell more than gap_over levels short."""
    t = _tables(spark, data_dir)
    return diag.rank_gap_matrix(t.occurrence(), t.rank_vocabulary(), gap_over)


def rank_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Higher-rank matches per verbatim rank, interpreted rank and kingdom."""
    return diag.rank_pair_counts(_tables(spark, data_dir).occurrence())


def rank_gap_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Higher-rank matches per kingdom and number of levels short."""
    t = _tables(spark, data_dir)
    return diag.rank_gap_distribution(t.occurrence(), t.rank_vocabulary())


def kingdom_gap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records, higher-rank matches and their names per interpreted kingdom."""
    return diag.kingdom_gap_summary(_tables(spark, data_dir).occurrence())


def family_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All records per backbone family (the family share's denominator)."""
    return diag.family_totals(_tables(spark, data_dir).occurrence())


def family_gap_report(
    spark: SparkSession, data_dir: str, classkey: int | None = None, gap_over: int = 1
) -> DataFrame:
    """Family gap report for one class (default: the class on most records)."""
    t = _tables(spark, data_dir)
    return diag.family_gap_report(t.occurrence(), t.rank_vocabulary(), classkey, gap_over)


def family_gap_report_all_classes(spark: SparkSession, data_dir: str, gap_over: int = 1) -> DataFrame:
    """The family gap report for every class at once."""
    t = _tables(spark, data_dir)
    return diag.family_gap_report_all_classes(t.occurrence(), t.rank_vocabulary(), gap_over)


def family_name_breakdown(spark: SparkSession, data_dir: str, familykey: int | None = None) -> DataFrame:
    """Names stuck at family level in one family (default: the family with most FAMILY matches)."""
    t = _tables(spark, data_dir)
    return diag.family_name_breakdown(t.occurrence(), t.rank_vocabulary(), familykey)


def family_name_breakdown_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species names stuck at family level, for every family."""
    t = _tables(spark, data_dir)
    return diag.family_name_breakdown_all(t.occurrence(), t.rank_vocabulary())


def rank_spelling_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every verbatim rank spelling with its records and vocabulary status."""
    t = _tables(spark, data_dir)
    return diag.rank_spelling_coverage(t.occurrence(), t.rank_vocabulary())


def dataset_unmapped_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per dataset, the rank spellings the vocabulary cannot normalise."""
    t = _tables(spark, data_dir)
    return diag.dataset_unmapped_spellings(t.occurrence(), t.rank_vocabulary())


def blacklist_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and names each exclusion term removes."""
    return diag.blacklist_hits(_tables(spark, data_dir).occurrence())


def filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records left after each successive test of the candidate screen."""
    t = _tables(spark, data_dir)
    return diag.filter_funnel(t.occurrence(), t.rank_vocabulary())


def gap_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records and higher-rank matches of every backbone taxon from kingdom down to family."""
    return diag.gap_rollup(_tables(spark, data_dir).occurrence())


def publisher_gap_bursts(spark: SparkSession, data_dir: str, jump: float = 0.2, least_records: int = 10) -> DataFrame:
    """Days on which a publisher's share of higher-rank matches jumps above that of the week before."""
    return diag.publisher_gap_bursts(_tables(spark, data_dir).occurrence(), jump, least_records)


def classification_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taxa that publishers place under different parents."""
    return evidence.classification_conflicts(_tables(spark, data_dir).occurrence())


def dataset_name_overlap(spark: SparkSession, data_dir: str, least_similarity: float = 0.3, least_shared: int = 3) -> DataFrame:
    """Pairs of datasets that share many of their unmatched names."""
    return evidence.dataset_name_overlap(_tables(spark, data_dir).occurrence(), least_similarity, least_shared)


def rank_vocabulary_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A rank concept for each publisher spelling that the vocabulary lacks."""
    t = _tables(spark, data_dir)
    return suggestions.rank_vocabulary_suggestions(t.occurrence(), t.rank_vocabulary())


def exclusion_term_suggestions(spark: SparkSession, data_dir: str, least_genera: int = 3) -> DataFrame:
    """Terms to exclude, because wanted names with them describe a specimen instead of naming a species."""
    t = _tables(spark, data_dir)
    wanted = cand.wanted_name_counts(cand.count_candidates(t.occurrence(), t.rank_vocabulary()), t.parsed_name())
    return suggestions.exclusion_term_suggestions(wanted, t.occurrence(), least_genera)


# --- releases -------------------------------------------------------------------------------


def name_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current release's unmatched species names by classification."""
    t = _tables(spark, data_dir)
    return rel.name_snapshot(t.occurrence(), t.rank_vocabulary())


def previous_name_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The previous release's unmatched species names by classification."""
    t = _tables(spark, data_dir)
    return rel.name_snapshot(t.occurrence_previous(), t.rank_vocabulary())


def name_snapshot_write(
    spark: SparkSession, data_dir: str, release_date: str | None = None, root: str | None = None
) -> DataFrame:
    """Write the current release's snapshot as dated Parquet and return it read back.

    The date defaults to the day of the table's latest interpretation and the
    root to a new run folder below the work folder.
    """
    t = _tables(spark, data_dir)
    occ = t.occurrence()
    date = release_date or hist.release_date_of(occ)
    root = root or run_folder(spark, "name-snapshots")
    return rel.write_and_read_snapshot(spark, rel.name_snapshot(occ, t.rank_vocabulary()), root, date)


def current_name_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screened species names by classification and higher-rank flag."""
    t = _tables(spark, data_dir)
    return rel.current_name_status(t.occurrence(), t.rank_vocabulary())


def previous_name_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each verbatim name's match status in the previous release."""
    return rel.previous_name_status(_tables(spark, data_dir).occurrence_previous())


def name_status_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each verbatim name's record and flag counts in both releases."""
    t = _tables(spark, data_dir)
    return rel.name_status_changes(t.occurrence_previous(), t.occurrence())


def _both_snapshots(spark: SparkSession, data_dir: str):
    t = _tables(spark, data_dir)
    vocab = t.rank_vocabulary()
    return rel.name_snapshot(t.occurrence_previous(), vocab), rel.name_snapshot(t.occurrence(), vocab)


def improved_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous unmatched-name rows whose name is no longer unmatched."""
    return rel.improved_names(*_both_snapshots(spark, data_dir))


def still_unmatched_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Previous unmatched-name rows marked with whether the name is still unmatched."""
    return rel.still_unmatched_marks(*_both_snapshots(spark, data_dir))


def newly_unmatched_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current unmatched-name rows whose name was not unmatched before."""
    return rel.newly_unmatched_names(*_both_snapshots(spark, data_dir))


def improvement_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the new release fixed, per class."""
    return rel.improvement_by_class(*_both_snapshots(spark, data_dir))


def improvement_by_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the new release fixed, per backbone family."""
    return rel.improvement_by_family(*_both_snapshots(spark, data_dir))


def release_comparison(
    spark: SparkSession,
    data_dir: str,
    previous_date: str | None = None,
    current_date: str | None = None,
    root: str | None = None,
) -> DataFrame:
    """Snapshot both releases as dated Parquet, then compare the written snapshots by class."""
    t = _tables(spark, data_dir)
    prev, cur = t.occurrence_previous(), t.occurrence()
    return rel.release_comparison(
        spark,
        prev,
        cur,
        t.rank_vocabulary(),
        root or run_folder(spark, "name-snapshots"),
        previous_date or hist.release_date_of(prev),
        current_date or hist.release_date_of(cur),
    )


def wanted_names_history_merge(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Create a name history, merge the previous then the current release, return the result."""
    t = _tables(spark, data_dir)
    vocab = t.rank_vocabulary()
    history = hist.NameHistory(spark, root or run_folder(spark, "name-history")).create()
    history.merge("previous", cand.count_candidates(t.occurrence_previous(), vocab))
    return history.merge("current", cand.count_candidates(t.occurrence(), vocab))


def wanted_names_release_run(
    spark: SparkSession, data_dir: str, previous_date: str = "20251015", current_date: str = "20260410", root: str | None = None
) -> DataFrame:
    """Keep both releases' wanted names as dated lists and return what changed with each."""
    t = _tables(spark, data_dir)
    vocab, parsed = t.rank_vocabulary(), t.parsed_name()
    root = root or run_folder(spark, "wanted-name-lists")
    runs = []
    for date, occurrences in ((previous_date, t.occurrence_previous()), (current_date, t.occurrence())):
        names = cand.wanted_name_counts(cand.count_candidates(occurrences, vocab), parsed)
        runs.append(hist.WantedNameLists(spark, root).run(date, names))
    return runs[0].unionByName(runs[1])


def parser_answers_release_run(
    spark: SparkSession, data_dir: str, previous_date: str = "20251015", current_date: str = "20260410", root: str | None = None
) -> DataFrame:
    """Ask for each release's new candidate names only, keep the answers, and tell which names are wanted.

    The answers delivered as ``parsed_name`` stand for the parser.
    """
    t = _tables(spark, data_dir)
    vocab, parser = t.rank_vocabulary(), hist.answers_from(t.parsed_name())
    store = hist.AnswerStore(spark, root or run_folder(spark, "parser-answers"))
    before = store.run(previous_date, cand.count_candidates(t.occurrence_previous(), vocab), parser)
    return before.unionByName(store.run(current_date, cand.count_candidates(t.occurrence(), vocab), parser))


def species_lost_in_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species whose records matched in the previous release and now match only at a higher rank."""
    t = _tables(spark, data_dir)
    return rel.species_lost_in_release(t.occurrence_previous(), t.occurrence())


def record_match_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record's match before and after the backbone build: improved, worsened, moved, new or withdrawn."""
    t = _tables(spark, data_dir)
    return rel.record_match_changes(t.occurrence_previous(), t.occurrence())


def wanted_names_by_publisher_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publisher's wanted names with the country the publisher is registered in."""
    t = _tables(spark, data_dir)
    return cand.wanted_names_by_publisher(t.occurrence(), t.rank_vocabulary(), t.parsed_name(), t.publisher())


def snapshot_occurrence_release(
    spark: SparkSession, data_dir: str, release_date: str | None = None, root: str | None = None
) -> DataFrame:
    """Copy the occurrence table to a dated release table and return the copy read back."""
    occ = _tables(spark, data_dir).occurrence()
    date = release_date or hist.release_date_of(occ)
    return hist.snapshot_occurrence_release(spark, occ, root or run_folder(spark, "releases"), date)


# --- exports --------------------------------------------------------------------------------


def name_request_list(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the candidate names as a plain request list; return the names read back."""
    t = _tables(spark, data_dir)
    candidates = cand.candidate_names(t.occurrence(), t.rank_vocabulary())
    names, _ = exports.name_request_list(spark, candidates, path or run_folder(spark, "requests"))
    return names


def wanted_names_export(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Run the whole export; return the report read back from its file."""
    t = _tables(spark, data_dir)
    result = exports.wanted_names_export(
        spark, t.occurrence(), t.rank_vocabulary(), t.parsed_name(ALL_PARSER_FIELDS), root or run_folder(spark, "export")
    )
    return result.report


def report_round_trip(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Export the wanted names, then read the report back by its header into typed columns."""
    t = _tables(spark, data_dir)
    result = exports.wanted_names_export(
        spark, t.occurrence(), t.rank_vocabulary(), t.parsed_name(ALL_PARSER_FIELDS), root or run_folder(spark, "export")
    )
    return read_report(spark, result.report_path, WANTED_SCHEMA)


def wanted_report_parts(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write the wanted names as headerless TSV parts and read them back."""
    return exports.wanted_report_parts(spark, wanted_names(spark, data_dir), path or run_folder(spark, "parts"))


def top_wanted_csv(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Publish the top-ten leaderboard as one headed CSV file and read it back."""
    return exports.top_wanted_csv(spark, wanted_names(spark, data_dir), path or run_folder(spark, "top-csv"))


def publisher_feedback_reports(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Write every publisher a report of the names and rank spellings that need attention; return all rows read back."""
    t = _tables(spark, data_dir)
    problems = feedback.publisher_feedback(t.occurrence(), t.rank_vocabulary(), t.parsed_name())
    return feedback.write_publisher_reports(spark, problems, path or run_folder(spark, "publisher-reports"))


# --- estimates, variants and learned name types ---------------------------------------------


def sampled_flag_rate(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Each kingdom's higher-rank share in a seeded 1 % Bernoulli sample."""
    return est.sampled_flag_rate(_tables(spark, data_dir).occurrence(), seed)


def spelling_variant_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verbatim spellings grouped into variants of one name."""
    t = _tables(spark, data_dir)
    return variants.spelling_variant_groups(t.occurrence(), t.parsed_name())


def wanted_name_corrections(spark: SparkSession, data_dir: str, most: int = 2) -> DataFrame:
    """Backbone species that a wanted name may misspell or already equal."""
    t = _tables(spark, data_dir)
    wanted = cand.wanted_name_counts(cand.count_candidates(t.occurrence(), t.rank_vocabulary()), t.parsed_name())
    return variants.wanted_name_corrections(wanted, t.occurrence(), most)


def name_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted parser verdict for every verbatim name, learned from parser answers."""
    t = _tables(spark, data_dir)
    return classifier.name_type_classifier(t.occurrence(), t.parsed_name())


def load_rank_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rank vocabulary, validated: no null or repeated Value; empty concepts become null."""
    return validate_rank_vocabulary(_tables(spark, data_dir).rank_vocabulary())


def country_gap_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries ranked by records carrying candidate names."""
    t = _tables(spark, data_dir)
    return cand.country_gap_leaderboard(t.occurrence(), t.rank_vocabulary())


def flag_rate_by_event_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Higher-rank share per kingdom and event year."""
    return diag.flag_rate_by_event_year(_tables(spark, data_dir).occurrence())


def wanted_name_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wanted names a new backbone release added, dropped or kept, by name."""
    t = _tables(spark, data_dir)
    vocab, parsed = t.rank_vocabulary(), t.parsed_name()
    previous = cand.wanted_groups(cand.count_candidates(t.occurrence_previous(), vocab), parsed)
    current = cand.wanted_groups(cand.count_candidates(t.occurrence(), vocab), parsed)
    return rel.wanted_name_changes(previous, current)
