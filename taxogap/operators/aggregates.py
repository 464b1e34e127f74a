"""Aggregations of screened records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxogap.functions import join_keys
from taxogap.schemas import CANDIDATE_KEYS, SNAPSHOT_KEYS


def summarize_names(
    records: DataFrame, keys=CANDIDATE_KEYS, exact: bool = True, lg_config_k: int = 12, two_level: bool = True
) -> DataFrame:
    """Per group: ``occ_count`` records, ``n_dataset`` / ``n_publisher`` distinct keys.

    Exact mode also gives ``datasetkeys``, the sorted dataset keys joined by
    ';'. By default records are first counted per group, dataset and
    publisher in a code-generated hash aggregation that combines map-side, so
    a hot group shrinks to one row per dataset and publisher before any set
    is built; the per-group sets are then collected from those few rows.
    ``two_level=False`` builds the sets directly from the records in one
    exchange (the form a streaming aggregation needs).

    The approximate mode uses mergeable HLL sketches (Apache DataSketches,
    2**lg_config_k buckets, about 1.6 % relative error at the default). They
    stay exact lists while a group has few keys and never grow past a few
    kilobytes, whatever a group's cardinality.
    """
    if two_level:
        rows = records.groupBy(*keys, "datasetkey", "publishingorgkey").agg(F.count(F.lit(1)).alias("_n"))
        occ_count = F.sum("_n").cast("long").alias("occ_count")
    else:
        rows = records
        occ_count = F.count(F.lit(1)).alias("occ_count")
    aggs = [occ_count]
    if exact:
        datasets = F.collect_set("datasetkey")
        aggs += [
            F.size(datasets).cast("long").alias("n_dataset"),
            F.size(F.collect_set("publishingorgkey")).cast("long").alias("n_publisher"),
            join_keys(datasets).alias("datasetkeys"),
        ]
    else:
        aggs += [
            F.hll_sketch_estimate(F.hll_sketch_agg("datasetkey", lg_config_k)).cast("long").alias("n_dataset"),
            F.hll_sketch_estimate(F.hll_sketch_agg("publishingorgkey", lg_config_k)).cast("long").alias("n_publisher"),
        ]
    return rows.groupBy(*keys).agg(*aggs)


def _records() -> F.Column:
    return F.count(F.lit(1))


def count_rank_pairs(df: DataFrame) -> DataFrame:
    """Per (verbatim rank, interpreted rank, kingdom): records and distinct non-null names."""
    return df.groupBy("v_taxonrank", "taxonrank", "kingdom").agg(
        _records().alias("count"), F.count_distinct("v_scientificname").alias("names")
    )


def family_totals(occurrences: DataFrame) -> DataFrame:
    """Records per familykey over all rows (null is one group): the family share's denominator."""
    return occurrences.groupBy("familykey").agg(_records().alias("total_count"))


def count_family_gaps(df: DataFrame, keys=("familykey", "order_", "family", "taxonrank", "publisher_rank")):
    """Per family and rank pair: records, distinct names and distinct datasets.

    Records are first counted per group, name and dataset (combined map-side),
    so the two distinct counts expand those few rows, not every record.
    """
    fine = df.groupBy(*keys, "v_scientificname", "datasetkey").agg(_records().alias("_n"))
    return fine.groupBy(*keys).agg(
        F.sum("_n").cast("long").alias("n_occ"),
        F.count_distinct("v_scientificname").alias("names"),
        F.count_distinct("datasetkey").alias("n_ds"),
    )


def count_family_names(df: DataFrame, extra_keys=()) -> DataFrame:
    """Per name, publisher rank and interpreted rank: records and distinct datasets."""
    return df.groupBy(*extra_keys, "v_scientificname", "mapped", "taxonrank").agg(
        _records().alias("n_occ"), F.count_distinct("datasetkey").alias("n_ds")
    )


def count_snapshot_names(df: DataFrame, extra_keys=()) -> DataFrame:
    """Per snapshot key (13 columns, plus ``extra_keys``): records and distinct datasets."""
    return df.groupBy(*SNAPSHOT_KEYS, *extra_keys).agg(
        _records().alias("count"), F.count_distinct("datasetkey").alias("datasets")
    )


def count_name_status(df: DataFrame) -> DataFrame:
    """Per (is_hrank_old, taxonrank_old, v_scientificname): rows."""
    return df.groupBy("is_hrank_old", "taxonrank_old", "v_scientificname").agg(_records().alias("count"))


def summarize_by(snapshot_rows: DataFrame, keys=("class",)) -> DataFrame:
    """Per ``keys``: summed record ``count`` and the number of snapshot rows (not distinct names)."""
    return snapshot_rows.groupBy(*keys).agg(
        F.sum("count").cast("long").alias("occ_count"), _records().alias("names")
    )


def summarize_by_class(snapshot_rows: DataFrame) -> DataFrame:
    return summarize_by(snapshot_rows, ("class",))


def count_name_types(parsed: DataFrame) -> DataFrame:
    """Parser answer rows per verdict type."""
    return parsed.groupBy("type").agg(_records().alias("n"))
