"""How far publishers' records can be trusted as evidence: clashing classifications and republished names."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxogap.criteria import HIGHER_RANK_FLAG
from taxogap.functions import has_flag

# The comparison runs in Python workers; ship it by value so they need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

OVERLAP_SCHEMA = "datasetkey_a string, datasetkey_b string, names_a long, names_b long, shared long, similarity double"
#: Blocks of datasets that are compared with each other, at least; more if a block would stand for more records.
LEAST_BLOCKS = 8
BLOCK_RECORDS = 10_000_000

#: Each rank of the publishers' classification with its own column and that of the rank above.
CLASSIFICATION_STEPS = (
    ("GENUS", "v_genus", "v_family"),
    ("FAMILY", "v_family", "v_order"),
    ("ORDER", "v_order", "v_class"),
    ("CLASS", "v_class", "v_phylum"),
    ("PHYLUM", "v_phylum", "v_kingdom"),
)


def classification_conflicts(occurrences: DataFrame) -> DataFrame:
    """Taxa that publishers place under more than one parent, with each parent's records and publishers.

    Case and surrounding spaces don't matter. Records are counted per
    classification and publisher before they are split into steps, so a usual
    classification costs a few rows, not one per record and step. Each parent's
    publishers then travel as one set, which has at most as many entries as
    there are publishers.
    """
    columns = ["v_kingdom", *[column for _, column, _ in reversed(CLASSIFICATION_STEPS)]]
    plain = [F.lower(F.trim(c)).alias(c) for c in columns]
    counted = occurrences.select(*plain, "publishingorgkey").groupBy(*columns, "publishingorgkey").agg(F.count(F.lit(1)).alias("_n"))
    steps = F.array(*[F.struct(F.lit(rank).alias("rank"), F.col(taxon).alias("taxon"), F.col(parent).alias("parent")) for rank, taxon, parent in CLASSIFICATION_STEPS])
    placed = counted.select(F.inline(steps), "publishingorgkey", "_n").filter("taxon != '' and parent != ''")
    # Groups are sorted by their keys, which is quicker with the one first that differs most.
    parents = placed.groupBy("taxon", "parent", "rank").agg(F.sum("_n").alias("records"), F.size(F.collect_set("publishingorgkey")).cast("long").alias("publishers"))
    several = F.count(F.lit(1)).over(Window.partitionBy("taxon", "rank"))
    return parents.withColumn("_parents", several).filter("_parents > 1").select("rank", "taxon", "parent", "records", "publishers")


def similar_sets(least_similarity: float, least_shared: int) -> Callable[[pa.Table], pa.Table]:
    """Compare the datasets of one block with those of another: how many names each two share, where that is enough."""

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("datasetkey").combine_chunks()
        keys, sets = cell.column("datasetkey"), cell.column("names").combine_chunks()
        own, low, high = (cell.column(c).to_numpy() for c in ("own", "low", "high"))
        sizes, names = pc.list_value_length(sets).to_numpy().astype(np.int64), sets.flatten().to_numpy()
        ends, holder = np.cumsum(sizes), np.repeat(np.arange(len(sizes)), sizes)
        others = np.flatnonzero(own == high)
        place = np.searchsorted(others, holder)
        listed = (own == high)[holder]
        order = np.argsort(names[listed], kind="stable")
        by_name, place = names[listed][order], place[listed][order]
        found = []
        for row in np.flatnonzero(own == low):
            mine = names[ends[row] - sizes[row] : ends[row]]
            first = np.searchsorted(by_name, mine)
            holders = np.searchsorted(by_name, mine, side="right") - first
            steps = np.repeat(first - np.cumsum(holders) + holders, holders) + np.arange(holders.sum())
            shared = np.bincount(place[steps], minlength=len(others))
            enough = np.flatnonzero(shared >= max(1, least_shared))
            shared, other = shared[enough], others[enough]
            similarity = shared / (sizes[row] + sizes[other] - shared)
            good = (similarity >= least_similarity) & ((other > row) | (low[row] != high[row]))
            found.append((np.minimum(row, other[good]), np.maximum(row, other[good]), shared[good], similarity[good]))
        a, b, shared, similarity = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, np.int64),) * 4
        columns = {"datasetkey_a": keys.take(pa.array(a)), "datasetkey_b": keys.take(pa.array(b)), "names_a": sizes[a], "names_b": sizes[b]}
        return pa.table(columns | {"shared": shared, "similarity": similarity.astype(float)})

    return compare


def dataset_name_overlap(
    occurrences: DataFrame, least_similarity: float = 0.3, least_shared: int = 3, flag: str = HIGHER_RANK_FLAG
) -> DataFrame:
    """Pairs of datasets whose unmatched names overlap, by shared names over different names of both.

    With common names nearly all datasets share a few, so pairs are never
    shuffled one by one. Each dataset's names become one array of numbers, the
    datasets are dealt out to blocks, and a task compares one block with
    another. What is moved is each array once per block, however many pairs
    there are; only pairs that are similar enough leave a task.
    """
    held = occurrences.filter(has_flag(flag) & F.col("v_scientificname").isNotNull() & F.col("datasetkey").isNotNull())
    held = held.select("datasetkey", F.col("v_scientificname").alias("name")).distinct()
    # A name's rows stand together, so a row's place less its rank among them is one number for each name.
    ranked = held.withColumn("_rank", F.row_number().over(Window.partitionBy("name").orderBy("datasetkey")))
    numbered = ranked.select("datasetkey", (F.monotonically_increasing_id() - F.col("_rank")).alias("number"))
    sets = numbered.groupBy("datasetkey").agg(F.collect_list("number").alias("names"))

    blocks = max(LEAST_BLOCKS, -(-occurrences.count() // BLOCK_RECORDS))
    dealt = sets.withColumn("own", F.pmod(F.xxhash64("datasetkey"), F.lit(blocks))).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    cells = dealt.select("datasetkey", "names", "own", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"))
    # A number of partitions is given because comparing takes far more time than the size of the arrays tells.
    cells = cells.repartition(blocks * (blocks + 1) // 2, "low", "high")
    return cells.groupBy("low", "high").applyInArrow(similar_sets(least_similarity, least_shared), OVERLAP_SCHEMA)
