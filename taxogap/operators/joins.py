"""Joins: rank normalisation, parser answers and name membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def normalize_rank(
    records: DataFrame,
    vocabulary: DataFrame,
    as_name: str = "publisher_rank",
    how: str = "inner",
    rank_col: str = "v_taxonrank",
) -> DataFrame:
    """Attach the rank concept of each record's verbatim rank spelling.

    Spellings are compared exactly (no trimming or case folding). With the
    default inner join a null or unlisted spelling drops the record; a listed
    spelling with an empty concept keeps it with a null concept. The planner
    broadcasts the vocabulary when its files are small enough.
    """
    lookup = vocabulary.select(F.col("Value").alias("_rank_value"), F.col("Concept").alias(as_name))
    joined = records.join(lookup, records[rank_col] == lookup["_rank_value"], how)
    return joined.drop("_rank_value")


def distinct_answers(parsed: DataFrame) -> DataFrame:
    """Parser answers with repeated identical rows kept once."""
    return parsed.dropDuplicates()


def attach_parsed_names(candidates: DataFrame, answers: DataFrame, name_col: str = "v_scientificname") -> DataFrame:
    """Pair each candidate row with every answer whose scientificName equals its name exactly.

    Candidates without an answer are dropped. The output holds the candidate
    columns, then every answer field except ``scientificName``. Both sides grow
    with the data, so the join is left to the planner: a shuffle join, or a
    broadcast when adaptive execution sees a small side.
    """
    answer_fields = [c for c in answers.columns if c != "scientificName"]
    right = answers.select(F.col("scientificName").alias("_answer_name"), *answer_fields)
    joined = candidates.join(right, candidates[name_col] == right["_answer_name"], "inner")
    return joined.select(*[candidates[c] for c in candidates.columns], *[right[c] for c in answer_fields])


def names_of(df: DataFrame, name_col: str = "v_scientificname", alias: str = "_member_name") -> DataFrame:
    """Distinct names of ``df`` (null included) as a one-column frame."""
    return df.select(F.col(name_col).alias(alias)).distinct()


def rows_whose_name_is_absent(
    left: DataFrame, right: DataFrame, name_col: str = "v_scientificname"
) -> DataFrame:
    """Rows of ``left`` whose name occurs in no row of ``right``; null matches null."""
    members = names_of(right, name_col)
    return left.join(members, left[name_col].eqNullSafe(members["_member_name"]), "left_anti")


def mark_name_membership(
    left: DataFrame, right: DataFrame, flag: str, name_col: str = "v_scientificname"
) -> DataFrame:
    """Every row of ``left`` plus ``flag``: whether its name occurs in ``right``.

    The right side is reduced to distinct names first, so no left row is
    repeated; null matches null and the flag is never null.
    """
    members = names_of(right, name_col).withColumn("_member", F.lit(True))
    joined = left.join(members, left[name_col].eqNullSafe(members["_member_name"]), "left")
    return joined.select(*[left[c] for c in left.columns], F.coalesce(F.col("_member"), F.lit(False)).alias(flag))


def attach_family_totals(df: DataFrame, totals: DataFrame) -> DataFrame:
    """Add each family's ``total_count``; rows with a null familykey drop (inner join).

    Both sides are per-family aggregates, so the join moves one row per family.
    """
    right = totals.withColumnRenamed("familykey", "_familykey")
    return df.join(right, df["familykey"] == right["_familykey"], "inner").drop("_familykey")
