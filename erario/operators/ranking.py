"""Exact ranks and medians in groups of any size.

``rank()`` and ``median()`` process a whole group in one task. These operators instead count each
value and compute a distributed running total over the counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count, desc_nulls_last, expr

from erario.operators.joins import lookup, salted_join
from erario.operators.numbering import with_running_total
from erario.sources.workspace import coalesce_if_tiny, materialize_for_size_check


def _compute_position_ranges(
    df: DataFrame, value_col: str, order_by: Column, group_cols: Sequence[str]
) -> DataFrame:
    """Return the ``first`` and ``last`` sorted position of each value within its group."""
    counts_df = (
        coalesce_if_tiny(df)
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("rows"))
    )
    counts_df = with_running_total(
        counts_df, "last", col("rows"), [order_by], group_cols
    )
    return counts_df.withColumn("first", col("last") - col("rows") + 1)


def with_rank(
    df: DataFrame, output_col: str, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Add each row's descending rank in its group, or null if the value or a group key is null."""
    ranks_df = _compute_position_ranges(
        df, value_col, desc_nulls_last(value_col), group_cols
    )
    join_keys = [*group_cols, value_col]
    return salted_join(
        df, ranks_df.selectExpr(*join_keys, f"first AS {output_col}"), join_keys
    )


def exact_medians(
    df: DataFrame, value_col: str, group_cols: Sequence[str]
) -> DataFrame:
    """Return each group's row count (``rows``) and the ``median`` of its non-null values."""
    non_null_counts_df = df.groupBy(*group_cols).agg(count(value_col).alias("filled"))
    positions_df = _compute_position_ranges(
        df, value_col, asc_nulls_last(value_col), group_cols
    )

    def get_value_at(position_sql: str) -> Column:
        return expr(
            f"min(IF({position_sql} BETWEEN first AND last, {value_col}, NULL))"
        )

    median = (get_value_at("(filled + 1) DIV 2") + get_value_at("filled DIV 2 + 1")) / 2
    return (
        lookup(
            positions_df,
            materialize_for_size_check(non_null_counts_df, "group-sizes"),
            group_cols,
        )
        .groupBy(*group_cols)
        .agg(F.sum("rows").alias("rows"), median.alias("median"))
    )
