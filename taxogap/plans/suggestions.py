"""Suggestions for the lists that the screens rely on: the rank vocabulary and the exclusion terms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxogap.functions import has_flag


def rank_vocabulary_suggestions(occurrences: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """A rank concept for each publisher spelling that the vocabulary lacks, judged by records that matched well.

    The concept is the backbone rank of most records with the spelling that are
    no higher-rank matches. Records are counted per spelling and rank first, so
    only those counts meet the vocabulary.
    """
    flagged = F.coalesce(has_flag(), F.lit(False))
    counts = occurrences.filter(F.col("v_taxonrank").isNotNull()).groupBy("v_taxonrank", "taxonrank").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(flagged).alias("_flagged")
    )
    unlisted = counts.join(vocabulary, counts["v_taxonrank"] == vocabulary["Value"], "left_anti")
    good = F.when(F.col("taxonrank").isNotNull(), F.col("_all") - F.col("_flagged")).otherwise(0)
    best = F.min(F.when(good > 0, F.struct((-good).alias("n"), F.col("taxonrank").alias("rank"))))
    return unlisted.groupBy("v_taxonrank").agg(
        best.alias("_best"), F.sum(good).alias("evidence"), F.sum("_flagged").alias("unmatched"), F.sum("_all").alias("records")
    ).select(
        "v_taxonrank", F.col("_best.rank").alias("concept"), F.coalesce(-F.col("_best.n"), F.lit(0)).alias("agreeing"), "evidence", "unmatched", "records"
    )


def exclusion_term_suggestions(wanted: DataFrame, occurrences: DataFrame, least_genera: int = 3, times: float = 10.0) -> DataFrame:
    """Words and pairs of words that tell that a wanted name describes a specimen instead of naming a species.

    ``wanted`` holds ``v_scientificname`` and ``occ_count``. Words such as
    "voucher" or "isolate" follow names of many genera, as some authors and
    epithets do, but names that matched well hardly ever hold them. So a term is
    proposed if it follows at least ``least_genera`` genera among the wanted
    names, and its share of them is more than ``times`` its share of the names
    of well-matched records. Terms with a digit are left out, as they would hit years.
    """

    def terms(names: DataFrame, *others: str) -> DataFrame:
        words = F.filter(F.split("v_scientificname", " "), lambda word: word != "")
        after = names.select("v_scientificname", *others, F.get(words, F.lit(0)).alias("_genus"), F.slice(words, 2, 1 << 20).alias("_words"))
        pairs = F.zip_with("_words", F.slice("_words", 2, 1 << 20), lambda a, b: F.concat(a, F.lit(" "), b))
        return after.select("*", F.explode(F.array_distinct(F.array_compact(F.concat("_words", pairs)))).alias("term")).filter(~F.col("term").rlike("[0-9]"))

    matched = occurrences.filter(~F.coalesce(has_flag(), F.lit(False)) & F.col("v_scientificname").isNotNull()).select("v_scientificname").distinct()
    totals = wanted.agg(F.count(F.lit(1)).alias("_wanted")).crossJoin(matched.agg(F.count(F.lit(1)).alias("_matched")))
    found = terms(wanted, "occ_count").groupBy("term").agg(
        F.count(F.lit(1)).alias("names"), F.count_distinct("_genus").alias("genera"), F.sum("occ_count").alias("records"), F.min("v_scientificname").alias("example")
    ).filter(F.col("genera") >= least_genera)
    usual = terms(matched).groupBy("term").agg(F.count(F.lit(1)).alias("matched_names"))
    compared = found.join(usual, "term", "left").withColumn("matched_names", F.coalesce("matched_names", F.lit(0))).crossJoin(F.broadcast(totals))
    telling = F.col("names") * F.greatest("_matched", F.lit(1)) > F.lit(times) * F.col("matched_names") * F.col("_wanted")
    return compared.filter(telling).select("term", "names", "genera", "records", "matched_names", "example")
