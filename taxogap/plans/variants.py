"""Spelling variants: verbatim names that are the same name written differently."""

from __future__ import annotations

import sys

import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from taxogap.operators.components import connected_components

# The functions of this module run inside Python workers; ship them by value so the
# workers need not have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def normal_form_text(name: str) -> str:
    """NFC, case folded, surrounding white space removed, inner runs collapsed to one space."""
    return " ".join(unicodedata.normalize("NFC", name).casefold().split())


@pandas_udf(T.StringType())
def normal_form(names: pd.Series) -> pd.Series:
    """``normal_form_text`` over an Arrow batch of names (Spark has no NFC or case folding)."""
    return names.map(lambda s: None if s is None else normal_form_text(s))


def spelling_variant_groups(occurrences: DataFrame, parsed: DataFrame) -> DataFrame:
    """Group the distinct verbatim names into spelling variants of one name.

    Two names are linked when their normal forms are equal, or when the
    parser answered both (each answer's scientificName equal to the name)
    with the same non-null canonicalName. Groups are the connected components
    of these links; ``group_id`` is the smallest name of a group in code-point
    order and ``group_size`` its number of names. The normal form runs once
    per distinct name, never per record.
    """
    names = occurrences.select(F.col("v_scientificname").alias("item")).filter(F.col("item").isNotNull()).distinct()
    by_form = names.select("item", F.concat(F.lit("n:"), normal_form("item")).alias("key"))
    canonical = (
        parsed.filter(F.col("canonicalName").isNotNull())
        .select(F.col("scientificName").alias("item"), F.concat(F.lit("c:"), F.col("canonicalName")).alias("key"))
        .distinct()
    )
    by_canonical = canonical.join(names, "item", "left_semi")
    labels = connected_components(by_form.unionByName(by_canonical))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "label").select(
        F.col("item").alias("v_scientificname"), F.col("label").alias("group_id"), "group_size"
    )


@pandas_udf(T.StringType())
def plain_name(names: pd.Series) -> pd.Series:
    """NFC and lower case over an Arrow batch of names."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())


def first_two_words(name: str) -> Column:
    """The first two space-separated words with one space between them; null if there are fewer."""
    words = F.filter(F.split(name, " "), lambda w: w != "")
    return F.when(F.size(words) >= 2, F.concat_ws(" ", F.slice(words, 1, 2)))


def _segment(length: Column, number: Column, parts: int) -> tuple[Column, Column]:
    """Start (from 0) and size of one of ``parts`` nearly equal segments of a text of this length."""
    size, longer_from = F.floor(length / parts), parts - length % parts
    return number * size + F.greatest(number - longer_from, F.lit(0)), size + F.when(number >= longer_from, 1).otherwise(0)


def wanted_name_corrections(wanted: DataFrame, occurrences: DataFrame, most: int = 2) -> DataFrame:
    """Backbone species whose first two words differ from those of a wanted name by at most ``most`` characters.

    ``wanted`` holds ``v_scientificname`` and ``occ_count``. A text cut into
    ``most + 1`` segments keeps one of them whole through that many edits, moved
    by at most as many places. So names are joined on segments, and only names
    that share one are compared.
    """
    species = occurrences.filter((F.col("taxonrank") == "SPECIES") & F.col("scientificname").isNotNull()).select("scientificname").distinct()
    species = species.withColumn("_known", plain_name(first_two_words("scientificname"))).filter(F.col("_known").isNotNull())
    names = wanted.withColumn("_name", plain_name(first_two_words("v_scientificname"))).filter(F.col("_name").isNotNull())

    numbers = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("_part")
    start, size = _segment(F.col("_length"), F.col("_part"), most + 1)
    known = species.select("scientificname", "_known", F.length("_known").alias("_length"), numbers)
    known = known.withColumn("_text", F.substring("_known", (start + 1).cast("int"), size.cast("int")))

    around = F.sequence(F.lit(-most), F.lit(most))
    parts = names.select("*", F.explode(F.transform(around, lambda d: F.length("_name") + d)).alias("_length")).filter("_length > 0")
    parts = parts.select("*", numbers).select("*", F.explode(around).alias("_shift"))
    begin = start + F.col("_shift")
    parts = parts.filter((begin >= 0) & (begin + size <= F.length("_name")))
    parts = parts.withColumn("_text", F.substring("_name", (begin + 1).cast("int"), size.cast("int"))).drop("_shift").distinct()

    distance = F.levenshtein("_name", "_known", most)
    pairs = parts.join(known, ["_length", "_part", "_text"]).select("v_scientificname", "scientificname", distance.alias("distance"), "occ_count")
    return pairs.filter(F.col("distance").between(0, most)).distinct()
