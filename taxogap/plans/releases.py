"""Release comparisons: name snapshots, match status and what a new backbone fixed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from taxogap.criteria import HIGHER_RANK_FLAG
from taxogap.functions import has_flag
from taxogap.operators.aggregates import count_name_status, count_snapshot_names, summarize_by, summarize_by_class
from taxogap.operators.filters import with_issue_flag
from taxogap.operators.joins import mark_name_membership, rows_whose_name_is_absent
from taxogap.operators.screens import screen_snapshot_records
from taxogap.schemas import SNAPSHOT_KEYS, SNAPSHOT_SCHEMA
from taxogap.sources.readers import read_name_snapshot
from taxogap.sources.writers import write_name_snapshot


def name_snapshot(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """One release's unmatched species names by classification (13 keys): records and datasets.

    No count threshold and no test on the interpreted rank, so the snapshot
    holds every screened name that matched only at a higher rank.
    """
    return count_snapshot_names(screen_snapshot_records(occurrences, vocabulary, require_flag=True))


def current_name_status(occurrences: DataFrame, vocabulary: DataFrame, flag: str = HIGHER_RANK_FLAG) -> DataFrame:
    """Screened species names by classification and by whether the release flagged them.

    ``is_hrank_new`` is three-valued: null when ``issue`` is null, or lacks the
    flag but holds a null element. Rows with it true equal ``name_snapshot``.
    """
    records = screen_snapshot_records(occurrences, vocabulary, require_flag=False)
    out = count_snapshot_names(with_issue_flag(records, "is_hrank_new", flag), ["is_hrank_new"])
    return out.select(*SNAPSHOT_KEYS, "count", "datasets", "is_hrank_new")


def previous_name_status(previous: DataFrame, flag: str = HIGHER_RANK_FLAG) -> DataFrame:
    """Each verbatim name's match status in the previous release, without screening."""
    return count_name_status(
        previous.select(
            has_flag(flag).alias("is_hrank_old"), F.col("taxonrank").alias("taxonrank_old"), "v_scientificname"
        )
    )


def name_status_changes(previous: DataFrame, current: DataFrame, flag: str = HIGHER_RANK_FLAG) -> DataFrame:
    """Each verbatim name's record and flag counts in the previous and the current release.

    The two tables are tagged and unioned, then aggregated once by name, so
    no join is needed and a name absent from one side simply sums to 0 there.
    """
    one = F.lit(1).cast("long")
    zero = F.lit(0).cast("long")
    flagged = F.when(F.coalesce(has_flag(flag), F.lit(False)), one).otherwise(zero)
    old = previous.select("v_scientificname", one.alias("oc"), flagged.alias("of"), zero.alias("nc"), zero.alias("nf"))
    new = current.select("v_scientificname", zero.alias("oc"), zero.alias("of"), one.alias("nc"), flagged.alias("nf"))
    return old.unionByName(new).groupBy("v_scientificname").agg(
        F.sum("oc").alias("old_count"),
        F.sum("of").alias("old_flagged"),
        F.sum("nc").alias("new_count"),
        F.sum("nf").alias("new_flagged"),
    )


def improved_names(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Old snapshot rows whose name no longer occurs in the new snapshot (null matches null)."""
    return rows_whose_name_is_absent(old_snapshot, new_snapshot)


def newly_unmatched_names(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """New snapshot rows whose name did not occur in the old snapshot."""
    return rows_whose_name_is_absent(new_snapshot, old_snapshot)


def mark_still_unmatched(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Every old snapshot row plus ``in_new``: whether its name still occurs in the new snapshot.

    A mark join: the new side is reduced to distinct names first, so no old
    row is repeated, and ``in_new`` is never null (null names match).
    """
    return mark_name_membership(old_snapshot, new_snapshot, "in_new")


still_unmatched_marks = mark_still_unmatched


def improvement_by(old_snapshot: DataFrame, new_snapshot: DataFrame, keys) -> DataFrame:
    """Improved rows per ``keys``: summed record count and number of rows (not distinct names)."""
    return summarize_by(improved_names(old_snapshot, new_snapshot), keys)


def improvement_by_class(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    """Per class: records and rows of the old snapshot whose names left the unmatched list."""
    return summarize_by_class(improved_names(old_snapshot, new_snapshot))


def improvement_by_family(old_snapshot: DataFrame, new_snapshot: DataFrame) -> DataFrame:
    return improvement_by(old_snapshot, new_snapshot, ["familykey", "family"])


def write_and_read_snapshot(spark: SparkSession, snapshot: DataFrame, root: str, date: str) -> DataFrame:
    """Persist a snapshot under ``root`` for ``date`` (never overwriting) and read it back."""
    write_name_snapshot(snapshot.select(*SNAPSHOT_SCHEMA.fieldNames()), root, date)
    return read_name_snapshot(spark, root, date)


def release_comparison(
    spark: SparkSession,
    previous: DataFrame,
    current: DataFrame,
    vocabulary: DataFrame,
    root: str,
    previous_date: str,
    current_date: str,
) -> DataFrame:
    """Snapshot both releases under ``root``, then report by class what the new one fixed.

    Both snapshots are written as dated Parquet (an existing one is never
    overwritten; the job fails instead) and the comparison reads the written
    snapshots, so it can be rerun or audited from storage.
    """
    old = write_and_read_snapshot(spark, name_snapshot(previous, vocabulary), root, previous_date)
    new = write_and_read_snapshot(spark, name_snapshot(current, vocabulary), root, current_date)
    return improvement_by_class(old, new)


def wanted_name_changes(previous_wanted: DataFrame, current_wanted: DataFrame) -> DataFrame:
    """Wanted names added, dropped or kept between two releases, compared by exact name.

    Both sides hold one row per wanted candidate group. Each is reduced to one
    row per name before a full outer join, so the join moves one row per name. ``status`` is ``added`` (wanted only
    now), ``dropped`` (wanted only before) or ``kept``.
    """

    def per_name(wanted: DataFrame, prefix: str) -> DataFrame:
        return wanted.groupBy("v_scientificname").agg(
            F.sum("occ_count").cast("long").alias(f"{prefix}_occ_count"),
            F.count(F.lit(1)).alias(f"{prefix}_groups"),
        )

    old = per_name(previous_wanted, "previous").withColumnRenamed("v_scientificname", "_old_name")
    new = per_name(current_wanted, "current")
    joined = old.join(new, old["_old_name"] == new["v_scientificname"], "full_outer")
    status = (
        F.when(F.col("_old_name").isNull(), F.lit("added"))
        .when(F.col("v_scientificname").isNull(), F.lit("dropped"))
        .otherwise(F.lit("kept"))
    )
    return joined.select(
        F.coalesce(F.col("v_scientificname"), F.col("_old_name")).alias("v_scientificname"),
        status.alias("status"),
        F.coalesce(F.col("previous_occ_count"), F.lit(0).cast("long")).alias("previous_occ_count"),
        F.coalesce(F.col("current_occ_count"), F.lit(0).cast("long")).alias("current_occ_count"),
        F.coalesce(F.col("previous_groups"), F.lit(0).cast("long")).alias("previous_groups"),
        F.coalesce(F.col("current_groups"), F.lit(0).cast("long")).alias("current_groups"),
    )


def species_lost_in_release(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Backbone species whose records matched in the previous release and now match only at a higher rank.

    Single records are followed by ``recordkey``; repeated deliveries count
    once. ``still_used`` tells whether any current record matches the species.
    """
    flagged = F.coalesce(has_flag(), F.lit(False))
    is_species = F.col("taxonrank") == "SPECIES"
    matched = previous.filter(is_species & F.col("scientificname").isNotNull() & ~flagged)
    before = matched.select("recordkey", "scientificname").dropDuplicates(["recordkey"])
    now = current.select("recordkey", flagged.alias("_lost")).dropDuplicates(["recordkey"])
    species = before.join(now, "recordkey").groupBy("scientificname").agg(
        F.count(F.lit(1)).alias("records"), F.count_if("_lost").alias("lost")
    )
    used = current.filter(is_species).select(F.col("scientificname").alias("_used")).distinct()
    return species.filter("lost > 0").join(used, F.col("scientificname") == F.col("_used"), "left").select(
        "scientificname", "records", "lost", F.col("_used").isNotNull().alias("still_used")
    )


def record_match_changes(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Every record's match before and after a backbone build, and how it changed.

    Repeated deliveries of a record are copies and count once. Each table is
    dealt out by ``recordkey`` once, for dropping the copies and for the join;
    tables stored with ``write_record_buckets`` are not moved at all.
    """

    def matches(table: DataFrame, prefix: str) -> DataFrame:
        columns = ("taxonrank", "datasetkey", "scientificname", "v_scientificname")
        flagged = F.coalesce(has_flag(), F.lit(False)).alias(f"{prefix}flagged")
        # Numbering the copies moves plain rows; dropDuplicates would add a field to each column on the way.
        copy = F.row_number().over(Window.partitionBy("recordkey").orderBy("recordkey"))
        found = table.select("recordkey", flagged, *[F.col(c).alias(f"{prefix}{c}") for c in columns])
        return found.withColumn("_copy", copy).filter("_copy = 1").drop("_copy")

    joined = matches(previous, "_old_").join(matches(current, "_new_"), "recordkey", "full_outer")
    is_new, is_gone = F.col("_old_flagged").isNull(), F.col("_new_flagged").isNull()

    def same(column: str) -> Column:
        return F.col(f"_old_{column}").eqNullSafe(F.col(f"_new_{column}"))

    change = (
        F.when(is_new, "NEW").when(is_gone, "WITHDRAWN")
        .when(F.col("_old_flagged") & ~F.col("_new_flagged"), "IMPROVED").when(~F.col("_old_flagged") & F.col("_new_flagged"), "WORSENED")
        .when(~same("scientificname") | ~same("taxonrank"), "MOVED").otherwise("SAME")
    )
    return joined.select(
        "recordkey",
        F.coalesce("_new_datasetkey", "_old_datasetkey").alias("datasetkey"),
        change.alias("change"),
        F.when(~is_new & ~is_gone, ~same("v_scientificname")).alias("name_edited"),
        *[F.col(f"_{side}_{c}").alias(f"{prefix}{c}") for side, prefix in (("old", "previous_"), ("new", "")) for c in ("scientificname", "taxonrank")],
    )
