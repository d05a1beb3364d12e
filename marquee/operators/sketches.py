"""Distinct counts per group that no hot group gathers in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_by(df: DataFrame, group_col: str, value_col: str, out_col: str) -> DataFrame:
    """Distinct ``value_col`` per ``group_col``, in column ``out_col``; null groups and values do not count.

    Pairs are made distinct first, spread by pair, and only their counts meet
    per group, so the counts are exact at no more than one extra shuffle.
    """
    pairs = df.where(F.col(group_col).isNotNull() & F.col(value_col).isNotNull()).select(group_col, value_col).distinct()
    return pairs.groupBy(group_col).agg(F.count(F.lit(1)).alias(out_col))
