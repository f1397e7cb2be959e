"""Deterministic deduplication to one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from erario.functions.text import quote_identifier
from erario.sources.workspace import coalesce_if_tiny


def min_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the ``order_by`` columns of each key's minimum row, compared left to right, nulls last.

    This uses an aggregate rather than a window, so each task shuffles at most one row per key
    regardless of skew. The aggregate sorts each task's input, so call ``distinct`` first if most
    rows are duplicates. Additional ``aggregates`` are computed over all rows of the key.
    """
    sort_fields = ", ".join(
        f"{quote_identifier(name)} IS NULL, {quote_identifier(name)}"
        for name in order_by
    )
    min_row = expr(f"min(struct({sort_fields})) AS _least")
    grouped_df = coalesce_if_tiny(df).groupBy(*keys).agg(min_row, *aggregates)
    agg_cols = grouped_df.columns[len(keys) + 1 :]
    return grouped_df.selectExpr(
        *keys, *[f"_least.{quote_identifier(name)}" for name in order_by], *agg_cols
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the keys that occur more than once, with their count in ``rows``."""
    counts_df = df.groupBy(*keys).agg(count("*").alias("rows"), *aggregates)
    return counts_df.filter(col("rows") > 1)
