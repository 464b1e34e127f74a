"""Reports that tell each publisher which names and rank spellings in its records need attention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxogap.functions import join_keys
from taxogap.plans.candidates import count_candidates, wanted_name_counts, wanted_records
from taxogap.plans.suggestions import rank_vocabulary_suggestions
from taxogap.plans.variants import wanted_name_corrections
from taxogap.schemas import FEEDBACK_SCHEMA
from taxogap.sources.text import read_options, write_options


def publisher_feedback(occurrences: DataFrame, vocabulary: DataFrame, parsed: DataFrame) -> DataFrame:
    """Problems in each publisher's records, with a suggested correction where there is one.

    NAME is a wanted name; its suggestion is the nearest backbone species that
    it may misspell. RANK is a rank spelling without a concept in the
    vocabulary; its suggestion is the concept that well-matched records speak for.
    """
    keys = ("publishingorgkey", "problem", "value")

    def problems(counts: DataFrame, problem: str, value: str) -> DataFrame:
        """One row per publisher and value from counts ``n`` per publisher, dataset and value."""
        named = counts.select("publishingorgkey", F.lit(problem).alias("problem"), F.col(value).alias("value"), "datasetkey", "n")
        return named.groupBy(*keys).agg(F.sum("n").alias("records"), join_keys(F.collect_set("datasetkey")).alias("datasetkeys"))

    names = problems(wanted_records(occurrences, vocabulary, parsed), "NAME", "v_scientificname")
    wanted = wanted_name_counts(count_candidates(occurrences, vocabulary), parsed)
    nearest = wanted_name_corrections(wanted, occurrences).groupBy("v_scientificname").agg(F.min(F.struct("distance", "scientificname")).alias("_best"))
    corrections = nearest.select(F.lit("NAME").alias("problem"), F.col("v_scientificname").alias("value"), F.col("_best.scientificname").alias("suggestion"))

    spelled = occurrences.filter(F.col("v_taxonrank").isNotNull()).groupBy("publishingorgkey", "datasetkey", "v_taxonrank").agg(F.count(F.lit(1)).alias("n"))
    known = vocabulary.filter(F.col("Concept").isNotNull())
    ranks = problems(spelled.join(known, spelled["v_taxonrank"] == known["Value"], "left_anti"), "RANK", "v_taxonrank")
    concepts = rank_vocabulary_suggestions(occurrences, vocabulary).select(F.lit("RANK").alias("problem"), F.col("v_taxonrank").alias("value"), F.col("concept").alias("suggestion"))
    return names.unionByName(ranks).join(corrections.unionByName(concepts), ["problem", "value"], "left").select(*FEEDBACK_SCHEMA.fieldNames())


def write_publisher_reports(spark: SparkSession, feedback: DataFrame, path: str) -> DataFrame:
    """Write each publisher's rows as a headed tab-separated report of its own and return all of them read back.

    A report lies in the folder ``publishingorgkey=<key>``. Running again
    replaces all earlier reports, also those of publishers without a problem now.
    """
    order = ("publishingorgkey", "problem", F.desc("records"), "value")
    reports = feedback.repartition("publishingorgkey").sortWithinPartitions(*order)
    reports.write.mode("overwrite").option("partitionOverwriteMode", "static").options(**write_options("\t", True)).partitionBy("publishingorgkey").csv(path)
    fields = [f for f in FEEDBACK_SCHEMA.fields if f.name != "publishingorgkey"] + [FEEDBACK_SCHEMA["publishingorgkey"]]
    return spark.read.options(**read_options("\t", True)).schema(type(FEEDBACK_SCHEMA)(fields)).csv(path).select(*FEEDBACK_SCHEMA.fieldNames())
