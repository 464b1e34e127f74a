"""Name types: the offline rule cascade, parser answers and batched parsing."""

from __future__ import annotations

import sys

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxogap.criteria import ACCEPTED_NAME_TYPES
from taxogap.functions import name_type
from taxogap.operators.aggregates import count_name_types
from taxogap.operators.filters import keep_name_types
from taxogap.operators.joins import distinct_answers
from taxogap.schemas import PARSED_NAME_SCHEMA

# The functions of this module run inside Python workers; ship them by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def classify_names(occurrences: DataFrame) -> DataFrame:
    """Every distinct non-null verbatim name with its type from the rule cascade."""
    names = occurrences.select(F.col("v_scientificname").alias("scientificName")).filter(
        F.col("scientificName").isNotNull()
    ).distinct()
    return names.select("scientificName", name_type("scientificName").alias("type"))


def load_parsed_names(parsed: DataFrame) -> DataFrame:
    """Parser answers with every field, rows identical in all columns kept once."""
    return distinct_answers(parsed)


def informal_names(parsed: DataFrame) -> DataFrame:
    """``scientificName`` of every answer typed exactly INFORMAL; repeats stay."""
    return keep_name_types(parsed, ["INFORMAL"]).select("scientificName")


def name_type_counts(parsed: DataFrame) -> DataFrame:
    """Answer rows per verdict type."""
    return count_name_types(parsed)


def rule_answers(names: DataFrame, name_col: str = "v_scientificname") -> DataFrame:
    """Answer each distinct non-null name by rules, in the layout of a name parser's answers.

    Types come from the cascade of ``functions.names``; SCIENTIFIC and
    INFORMAL names of two words and more are split into genus, epithet and
    authorship. Stands in where no parser is at hand. Every field is a
    built-in expression, so names never leave the JVM.
    """
    distinct = names.select(F.col(name_col).alias("scientificName")).filter(F.col("scientificName").isNotNull()).distinct()
    words = F.filter(F.split("scientificName", r"(?U)\s+"), lambda word: word != "")
    typed = distinct.withColumns({"type": name_type("scientificName"), "_words": words})
    binomial = F.col("type").isin(*ACCEPTED_NAME_TYPES) & (F.size("_words") >= 2)
    genus, second = F.get("_words", F.lit(0)), F.get("_words", F.lit(1))
    epithet = F.when(binomial & second.rlike(r"^\p{Ll}"), second)
    further = F.slice("_words", 3, F.greatest(F.size("_words") - 2, F.lit(0)))
    return typed.select(
        "scientificName",
        "type",
        F.when(genus.isNotNull(), F.concat_ws(" ", genus, epithet)).alias("canonicalName"),
        genus.alias("genusOrAbove"),
        epithet.alias("specificEpithet"),
        F.when(binomial & (F.size("_words") > 2), F.array_join(further, " ")).alias("authorship"),
        F.when(epithet.isNotNull(), F.lit("sp.")).alias("rankMarker"),
        binomial.alias("parsed"),
        (~binomial).alias("parsedPartially"),
    )


def parse_names_batched(
    names: DataFrame,
    parser: Callable[[pd.Series], pd.DataFrame] | None = None,
    schema: T.StructType = PARSED_NAME_SCHEMA,
    partitions: int | None = None,
    name_col: str = "v_scientificname",
) -> DataFrame:
    """Send distinct names through ``parser`` in Arrow batches and return its answers.

    Without a parser the names are answered by ``rule_answers``, and no Python runs.

    Names are deduplicated and spread over ``partitions`` tasks (by default as many as there are cores); each task
    hands its names to ``parser`` one Arrow batch at a time, so work runs in
    parallel on the executors and no name list passes through the driver.
    ``parser`` takes a pandas Series of names and returns a frame with the
    columns of ``schema``; it must be importable on executors and safe to
    retry.
    """
    if parser is None:
        return rule_answers(names, name_col)
    distinct = names.select(F.col(name_col).alias("_name")).filter(F.col("_name").isNotNull()).distinct()
    distinct = distinct.repartition(partitions or names.sparkSession.sparkContext.defaultParallelism)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                yield parser(batch["_name"])[[f.name for f in schema.fields]]

    return distinct.mapInPandas(run, schema)
