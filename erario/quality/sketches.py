"""Approximate profiling in bounded memory: column cardinalities and per-group quantiles."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, exists, percentile_approx, when

from erario.functions.numbers import MONEY
from erario.functions.text import literal_sql, quote_identifier
from erario.operators.joins import lookup
from erario.operators.reshape import union_tables
from erario.sources.workspace import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%, so 5% is six standard errors.
_REGISTER_BITS = 14
# A quantile's rank error is at most the group size divided by this value.
_QUANTILE_ACCURACY = 10_000
# Doubles preserve cent precision below this amount.
_MAX_EXACT_DOUBLE_AMOUNT = 1e13


def estimate_column_cardinalities(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the exact non-null count and approximate distinct count of every column."""

    def build_profile_sql(column: str) -> str:
        value = f"CAST({quote_identifier(column)} AS string)"
        # Hash values first: the sketch ignores empty strings, which should be counted here.
        sketch = f"hll_sketch_agg(IF({value} IS NULL, NULL, xxhash64({value})), {_REGISTER_BITS})"
        return (
            f"struct({literal_sql(column)} AS column_name, count({value}) AS non_null,"
            f" hll_sketch_estimate({sketch}) AS estimate)"
        )

    profiles = union_tables(
        df.selectExpr(
            f"{literal_sql(name)} AS table_name",
            f"array({', '.join(map(build_profile_sql, df.columns))}) AS columns",
        )
        for name, df in tables.items()
    )
    return profiles.selectExpr("table_name", "inline_outer(columns)").selectExpr(
        "table_name",
        "column_name",
        "non_null",
        "least(estimate, non_null) AS distinct_estimate",
    )


def estimate_amount_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    amount_column: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Return ``line_count`` and approximate amount quantiles for each group with non-null keys.

    Each quantile is an amount that occurs in the group. The sketch uses doubles, so if an estimate
    is too large to preserve cent precision, a second pass looks up the exact amount.
    """
    as_double = col(amount_column).cast("double")
    sketch = percentile_approx(as_double, list(quantiles.values()), _QUANTILE_ACCURACY)
    groups = df.groupBy(*keys).agg(
        count("*").alias("line_count"), sketch.alias("estimates")
    )
    groups = materialize(groups, "quantiles").dropna(subset=list(keys))
    estimates = {name: col("estimates")[i] for i, name in enumerate(quantiles)}

    if groups.filter(
        exists("estimates", lambda x: F.abs(x) >= _MAX_EXACT_DOUBLE_AMOUNT)
    ).isEmpty():
        decimal_amounts = [
            estimate.cast(MONEY).alias(name) for name, estimate in estimates.items()
        ]
        return groups.select(*keys, "line_count", *decimal_amounts)
    exact_amounts = [
        F.min(when(as_double == estimate, col(amount_column))).alias(name)
        for name, estimate in estimates.items()
    ]
    return (
        lookup(df, groups, keys, "inner")
        .groupBy(*keys, "line_count")
        .agg(*exact_amounts)
    )
