"""Diagnostic reports: rank gaps, family shares, vocabulary coverage and the screen funnel."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxogap.criteria import (
    DEFAULT_SCREEN,
    HIGHER_RANK_FLAG,
    KEEP_KINGDOMS,
    Screen,
    distinct_in_order,
)
from taxogap.functions import has_flag, is_binomial, percent_of, rank_gap, rank_level, utc_day
from taxogap.operators.aggregates import (
    count_family_gaps,
    count_family_names,
    count_rank_pairs,
    family_totals,
)
from taxogap.operators.filters import keep_gap_over, keep_major_ranks, keep_rank_pair, keep_taxon
from taxogap.operators.joins import attach_family_totals, normalize_rank
from taxogap.operators.screens import above_genus, excluded_name, kingdom_kept, screen_report_records
from taxogap.schemas import CANDIDATE_KEYS, TAXON_COLUMNS


def flagged_in_kept_kingdoms(occurrences: DataFrame, kingdoms=KEEP_KINGDOMS, flag=HIGHER_RANK_FLAG) -> DataFrame:
    return occurrences.filter(kingdom_kept(kingdoms) & has_flag(flag))


def rank_pair_counts(occurrences: DataFrame) -> DataFrame:
    """Higher-rank matches per (verbatim rank, interpreted rank, kingdom): records and distinct names."""
    return count_rank_pairs(flagged_in_kept_kingdoms(occurrences))


def rank_gap_matrix(occurrences: DataFrame, vocabulary: DataFrame, gap_over: int = 2) -> DataFrame:
    """Pairings of backbone and publisher rank whose match fell more than ``gap_over`` levels short.

    Records are aggregated first and the (small) counts joined to the
    vocabulary afterwards, so the lookup touches one row per spelling pair.
    """
    pairs = rank_pair_counts(occurrences)
    joined = normalize_rank(pairs, vocabulary, "mapped")
    report = joined.select(
        "kingdom",
        F.col("v_taxonrank").alias("verbatim"),
        F.col("taxonrank").alias("interpreted"),
        "mapped",
        "count",
        "names",
        rank_level("taxonrank").alias("inter_level"),
        rank_level("mapped").alias("inter_map"),
        rank_gap("taxonrank", "mapped").alias("difference"),
    )
    return report.transform(keep_major_ranks).transform(keep_gap_over, gap_over)


def rank_gap_report(
    occurrences: DataFrame,
    vocabulary: DataFrame,
    gap_over: int = 2,
    interpreted: str = "KINGDOM",
    publisher: str = "SPECIES",
) -> DataFrame:
    """Records publishers call ``publisher`` but the backbone matched only at ``interpreted``."""
    matrix = rank_gap_matrix(occurrences, vocabulary, gap_over)
    return keep_rank_pair(matrix, interpreted, publisher)


def rank_gap_distribution(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per kingdom and rank gap (levels short of the publisher's rank): records and names."""
    records = normalize_rank(flagged_in_kept_kingdoms(occurrences), vocabulary, "mapped")
    return records.groupBy("kingdom", rank_gap("taxonrank", "mapped").alias("difference")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("v_scientificname").alias("names")
    )


def kingdom_gap_summary(occurrences: DataFrame, flag: str = HIGHER_RANK_FLAG) -> DataFrame:
    """Per interpreted kingdom: records, higher-rank matches and their distinct names."""
    flagged = has_flag(flag)
    return occurrences.groupBy("kingdom").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(flagged).alias("flagged"),
        F.count_distinct(F.when(flagged, F.col("v_scientificname"))).alias("flagged_names"),
    )




def most_common_value(df: DataFrame, column: str) -> object:
    """The non-null value of ``column`` on most rows, ties to the smaller value.

    Only the single winning value reaches the driver.
    """
    top = (
        df.filter(F.col(column).isNotNull())
        .groupBy(column)
        .agg(F.count(F.lit(1)).alias("_n"))
        .orderBy(F.col("_n").desc(), F.col(column).asc())
        .limit(1)
        .collect()
    )
    return top[0][column] if top else None


def _family_gaps(
    occurrences: DataFrame, vocabulary: DataFrame, gap_over: int, classkey: int | None, by_class: bool
) -> DataFrame:
    scoped = occurrences if classkey is None else keep_taxon(occurrences, "class", classkey)
    records = screen_report_records(scoped, vocabulary)
    records = records.filter(rank_gap("taxonrank", "publisher_rank") > gap_over)
    keys = (["classkey"] if by_class else []) + ["familykey", "order_", "family", "taxonrank", "publisher_rank"]
    gaps = count_family_gaps(records, keys)
    # The denominator counts every record of the family, whatever the filters.
    joined = attach_family_totals(gaps, family_totals(occurrences))
    out = (["classkey"] if by_class else []) + [
        "familykey",
        F.col("order_").alias("order"),
        "family",
        F.col("taxonrank").alias("backbone_rank"),
        F.col("publisher_rank").alias("pub_rank"),
        "names",
        "n_occ",
        F.col("total_count").alias("n_tot"),
        percent_of("n_occ", "total_count").alias("per"),
        "n_ds",
    ]
    return joined.select(*out)


def family_gap_report(
    occurrences: DataFrame, vocabulary: DataFrame, classkey: int | None = None, gap_over: int = 1
) -> DataFrame:
    """Families of one class: poorly matched records and their share of all the family's records.

    A record is poorly matched when its backbone rank lies more than
    ``gap_over`` levels above the publisher's rank. The share's denominator
    counts every record of the family, unfiltered. ``classkey`` defaults to
    the class on most records.
    """
    if classkey is None:
        classkey = most_common_value(occurrences, "classkey")
        if classkey is None:  # no record has a class
            occurrences = occurrences.filter(F.lit(False))
    return _family_gaps(occurrences, vocabulary, gap_over, classkey, by_class=False)


def family_gap_report_all_classes(occurrences: DataFrame, vocabulary: DataFrame, gap_over: int = 1) -> DataFrame:
    """The family gap report for every class at once, classkey first."""
    return _family_gaps(occurrences, vocabulary, gap_over, None, by_class=True)


def _family_names(occurrences: DataFrame, vocabulary: DataFrame, keys) -> DataFrame:
    records = screen_report_records(occurrences, vocabulary, as_name="mapped")
    names = count_family_names(records, keys)
    return keep_rank_pair(names, "FAMILY", "SPECIES", interpreted_col="taxonrank")


def family_name_breakdown(occurrences: DataFrame, vocabulary: DataFrame, familykey: int | None = None) -> DataFrame:
    """Species names stuck at family level within one family.

    ``familykey`` defaults to the family on most records matched at FAMILY.
    """
    if familykey is None:
        familykey = most_common_value(occurrences.filter(F.col("taxonrank") == "FAMILY"), "familykey")
    scoped = keep_taxon(occurrences, "family", familykey)
    return _family_names(scoped, vocabulary, [])


def family_name_breakdown_all(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Species names stuck at family level, for every family (familykey first)."""
    return _family_names(occurrences, vocabulary, ["familykey"])


def _spelling_status(counts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    lookup = vocabulary.select(F.col("Value").alias("_value"), F.col("Concept").alias("concept"))
    joined = counts.join(lookup, counts["v_taxonrank"] == lookup["_value"], "left")
    status = (
        F.when(F.col("_value").isNull(), F.lit("absent"))
        .when(F.col("concept").isNull(), F.lit("empty"))
        .otherwise(F.lit("mapped"))
    )
    return joined.withColumn("status", status).drop("_value")


def rank_spelling_coverage(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Every verbatim rank spelling with its record count and vocabulary status.

    Status is ``mapped`` (listed with a concept), ``empty`` (listed without
    one) or ``absent`` (not listed, always for null).
    """
    counts = occurrences.groupBy("v_taxonrank").agg(F.count(F.lit(1)).alias("records"))
    return _spelling_status(counts, vocabulary).select("v_taxonrank", "records", "status", "concept")


def dataset_unmapped_spellings(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Per dataset, its rank spellings the vocabulary cannot normalise (absent or empty)."""
    counts = (
        occurrences.filter(F.col("v_taxonrank").isNotNull())
        .groupBy("datasetkey", "v_taxonrank")
        .agg(F.count(F.lit(1)).alias("records"))
    )
    status = _spelling_status(counts, vocabulary)
    return status.filter(F.col("status") != "mapped").select("datasetkey", "v_taxonrank", "records", "status")


def blacklist_hits(occurrences: DataFrame, screen: Screen = DEFAULT_SCREEN) -> DataFrame:
    """Records and distinct names each exclusion term matches, terms without hits included.

    Records are first reduced to one row per distinct name (partial counts
    combine before the shuffle), so each pattern runs once per name. One
    global aggregate then sums every term's hits and the result is unpivoted
    to one row per term.
    """
    terms = distinct_in_order(screen.exclusions)
    names = (
        occurrences.filter(F.col("v_scientificname").isNotNull())
        .groupBy("v_scientificname")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    aggs = []
    for i, term in enumerate(terms):
        hit = F.col("v_scientificname").contains(term) if screen.literal_exclusions else F.col(
            "v_scientificname"
        ).rlike(term)
        aggs += [
            F.coalesce(F.sum(F.when(hit, F.col("n"))), F.lit(0)).cast("long").alias(f"r{i}"),
            F.count_if(hit).cast("long").alias(f"n{i}"),
        ]
    wide = names.agg(*aggs)
    stack = ", ".join(f"'{i}', r{i}, n{i}" for i in range(len(terms)))
    long = wide.selectExpr(f"stack({len(terms)}, {stack}) AS (term_index, records, names)")
    mapping = F.create_map(*[x for i, t in enumerate(terms) for x in (F.lit(str(i)), F.lit(t))])
    return long.select(mapping[F.col("term_index")].alias("term"), "records", "names")


FUNNEL_STAGES = (
    "all",
    "flag",
    "binomial",
    "kingdom",
    "basis",
    "blacklist",
    "rank_known",
    "rank_species",
    "above_genus",
    "frequent",
)


def filter_funnel(occurrences: DataFrame, vocabulary: DataFrame, screen: Screen = DEFAULT_SCREEN) -> DataFrame:
    """Records left after each successive test of the candidate screen.

    One scan: every record gets the number of consecutive tests it passes,
    records passing all of them keep their group keys and the rest are
    reduced to their depth. A second, small aggregate turns the depth counts
    into cumulative counts; the last stage keeps groups above the threshold.
    """
    lookup = vocabulary.select(F.col("Value").alias("_value"), F.col("Concept").alias("publisher_rank"))
    joined = occurrences.join(lookup, occurrences["v_taxonrank"] == lookup["_value"], "left")
    tests = [
        has_flag(screen.flag),
        is_binomial("v_scientificname", screen.binomial_pattern),
        kingdom_kept(screen.kingdoms),
        ~F.col("basisofrecord").isin(list(screen.excluded_bases)),
        ~excluded_name(screen),
        F.col("_value").isNotNull(),
        F.col("publisher_rank") == F.lit(screen.publisher_rank),
        above_genus(),
    ]
    depth = F.lit(len(tests))
    for i in reversed(range(len(tests))):
        depth = F.when(~F.coalesce(tests[i], F.lit(False)), F.lit(i)).otherwise(depth)
    full = len(tests)
    with_depth = joined.withColumn("_depth", depth)
    keyed = with_depth.select(
        "_depth",
        *[F.when(F.col("_depth") == full, F.col(k)).alias(k) for k in CANDIDATE_KEYS],
    )
    groups = keyed.groupBy("_depth", *CANDIDATE_KEYS).agg(F.count(F.lit(1)).alias("n"))
    per_depth = groups.groupBy().agg(
        *[F.coalesce(F.sum(F.when(F.col("_depth") >= i, F.col("n"))), F.lit(0)).alias(f"s{i}") for i in range(full + 1)],
        F.coalesce(
            F.sum(F.when((F.col("_depth") == full) & (F.col("n") > screen.min_records_exclusive), F.col("n"))),
            F.lit(0),
        ).alias(f"s{full + 1}"),
    )
    stack = ", ".join(f"{i + 1}, '{stage}', s{i}" for i, stage in enumerate(FUNNEL_STAGES))
    return per_depth.selectExpr(
        f"stack({len(FUNNEL_STAGES)}, {stack}) AS (position, stage, records)"
    ).select(F.col("position").cast("int"), "stage", F.col("records").cast("long"))


def flag_rate_by_event_year(occurrences: DataFrame, flag: str = HIGHER_RANK_FLAG) -> DataFrame:
    """Per kingdom and UTC year of the event: records, higher-rank matches and their share.

    Shows whether old records (historic collections) drive the gaps. A null
    kingdom or event date forms its own group.
    """
    counts = occurrences.groupBy("kingdom", F.year(utc_day("eventdate")).alias("event_year")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(has_flag(flag)).alias("flagged")
    )
    return counts.withColumn("share", (F.col("flagged") / F.col("records")).cast("double"))


def gap_rollup(occurrences: DataFrame, flag: str = HIGHER_RANK_FLAG) -> DataFrame:
    """Per backbone taxon from kingdom down to family: records, higher-rank matches, their names, and matches that stopped there.

    Records are counted once per classification and flagged name; the five
    levels are then rolled up from those counts, so the table is scanned once
    and a taxon with very many records reaches the shuffle as its names.
    """
    flagged = F.coalesce(has_flag(flag), F.lit(False))
    fine = occurrences.groupBy(*TAXON_COLUMNS.values(), F.when(flagged, F.col("v_scientificname")).alias("_name")).agg(
        F.count(F.lit(1)).alias("_records"),
        F.count_if(flagged).alias("_flagged"),
        *[F.count_if(flagged & (F.col("taxonrank") == rank)).alias(f"_{rank}") for rank in TAXON_COLUMNS],
    )
    taxa = fine.rollup(*TAXON_COLUMNS.values()).agg(
        F.grouping_id().alias("_level"),
        F.sum("_records").alias("records"),
        F.sum("_flagged").alias("flagged"),
        F.count_distinct("_name").alias("flagged_names"),
        *[F.sum(f"_{rank}").alias(f"_{rank}") for rank in TAXON_COLUMNS],
    )
    # The grouping id has a bit for each column that is rolled up: 15 at kingdoms, 7 at phyla, ... 0 at families.
    levels = [(F.col("_level") == (1 << (4 - i)) - 1, rank, column) for i, (rank, column) in enumerate(TAXON_COLUMNS.items())]
    named = F.coalesce(*[F.when(at, F.col(column).isNotNull()) for at, _, column in levels], F.lit(False))
    return taxa.filter(named).select(
        F.coalesce(*[F.when(at, F.lit(rank)) for at, rank, _ in levels]).alias("rank"),
        *TAXON_COLUMNS.values(),
        "records",
        "flagged",
        (F.col("flagged") / F.col("records")).alias("share"),
        "flagged_names",
        F.coalesce(*[F.when(at, F.col(f"_{rank}")) for at, rank, _ in levels]).alias("stopped"),
    )


def publisher_gap_bursts(
    occurrences: DataFrame, jump: float = 0.2, least_records: int = 10, days: int = 7, flag: str = HIGHER_RANK_FLAG
) -> DataFrame:
    """Days on which a publisher's share of higher-rank matches exceeds that of the days before by ``jump`` or more.

    The base is all of the publisher's records of the ``days`` calendar days
    before, however many of them have any. Shares are compared as exact
    fractions.
    """
    daily = occurrences.groupBy("publishingorgkey", utc_day("lastinterpreted").alias("day")).agg(
        F.count(F.lit(1)).alias("records"), F.count_if(has_flag(flag)).alias("flagged")
    )
    before = Window.partitionBy("publishingorgkey").orderBy(F.unix_date("day")).rangeBetween(-days, -1)
    base = daily.withColumns({"base_records": F.sum("records").over(before), "_base_flagged": F.sum("flagged").over(before)})
    step = Fraction(str(jump))

    def exact(*factors) -> Column:
        return reduce(lambda a, b: a * b, [F.col(f).cast("decimal(12,0)") for f in factors])

    rise = (exact("flagged", "base_records") - exact("_base_flagged", "records")) * F.lit(step.denominator)
    return base.filter((F.col("records") >= least_records) & (F.col("base_records") > 0)).filter(
        rise >= exact("records", "base_records") * F.lit(step.numerator)
    ).select(
        "publishingorgkey", "day", "records", "flagged", (F.col("flagged") / F.col("records")).alias("share"),
        "base_records", (F.col("_base_flagged") / F.col("base_records")).alias("base_share"),
    )
