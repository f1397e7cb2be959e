"""Helpers to union tables and unpivot them from wide to long format."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from erario.functions.text import literal_sql


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def unpivot_cells(df: DataFrame, id_cols: Sequence[str], array_col: str) -> DataFrame:
    """Explode a ``pack_columns`` array into ``column_index`` and ``value`` rows, keeping nulls.

    ``DataFrame.unpivot`` generates separate code for each column, which fails to compile at a few
    hundred columns. Exploding a single array is a plain loop regardless of table width.
    """
    # With a non-outer posexplode, Spark would add an array size filter and build the array twice.
    exploded_df = df.selectExpr(
        *id_cols, f"posexplode_outer({array_col}) AS (position, value)"
    )
    return exploded_df.selectExpr(
        *id_cols, "coalesce(position, 0) AS column_index", "value"
    )


def count_rows_per_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table, including empty tables."""
    return union_tables(
        df.selectExpr(f"{literal_sql(name)} AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
