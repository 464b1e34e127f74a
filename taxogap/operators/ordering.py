"""Sorting and top-k."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ranking_order(measure: str, tie_columns) -> list[Column]:
    """``measure`` descending, then the tie columns ascending with nulls last."""
    return [F.col(measure).desc()] + [F.col(c).asc_nulls_last() for c in tie_columns]


def order_by_count(df: DataFrame, measure: str, tie_columns=None) -> DataFrame:
    """Global sort by one measure, descending, ties broken on the other columns."""
    ties = [c for c in (tie_columns or df.columns) if c != measure]
    return df.orderBy(*ranking_order(measure, ties))


def top_n(df: DataFrame, measure: str, n: int, tie_columns=None) -> DataFrame:
    """First ``n`` rows in ``order_by_count`` order (planned as a bounded top-k)."""
    return order_by_count(df, measure, tie_columns).limit(n)


def top_n_per_group(df: DataFrame, group_cols, order: list[Column], n: int, rank_col: str = "rank") -> DataFrame:
    """The first ``n`` rows of every group in ``order``, numbered 1..n in ``rank_col``.

    The planner cuts each group to its first ``n`` rows in every task before
    the shuffle, so a hot group costs no task more than a few rows per other task.
    """
    ranked = df.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order)))
    return ranked.filter(F.col(rank_col) <= n)
