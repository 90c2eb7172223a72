"""Helpers for combining multiple results into one DataFrame."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def summary_rows(rows: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    """Compute several structs of aggregates in one pass and return one row per struct, even if ``rows`` is empty."""
    return rows.agg(F.array(*summaries).alias("summaries")).select(
        F.inline("summaries")
    )
