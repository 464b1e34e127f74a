"""Sampled estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxogap.criteria import HIGHER_RANK_FLAG
from taxogap.functions import has_flag


def sampled_flag_rate(occurrences: DataFrame, seed: int, fraction: float = 0.01, flag: str = HIGHER_RANK_FLAG):
    """Each kingdom's share of higher-rank matches in a seeded Bernoulli sample.

    ``occurrences`` is read from files. Every row is kept with probability
    ``fraction`` by a hash of the seed, its file's name and its place there, so
    the same seed over the same files gives the same sample however the scan is
    split. The sample is taken in the scan, so only kept rows move.
    """
    draw = F.xxhash64(F.lit(seed), F.col("_metadata.file_name"), F.col("_metadata.row_index"))
    sample = occurrences.filter(F.pmod(draw, F.lit(1_000_000_007)) < int(fraction * 1_000_000_007))
    return sample.groupBy("kingdom").agg(
        F.count(F.lit(1)).alias("sampled"),
        (F.count_if(has_flag(flag)) / F.count(F.lit(1))).cast("double").alias("share"),
    )
