"""Spec-driven type casting for all-string tables, with reporting of unparseable values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, expr, lit, split, when

from erario.functions.numbers import parse_number_sql
from erario.functions.text import literal_sql, quote_identifier
from erario.schemas import TEXT, TableSpec, canonical_name


def conform_to_spec(
    raw_df: DataFrame, spec: TableSpec, *, add_missing: bool = True
) -> DataFrame:
    """Rename columns to match the spec, ignoring case, and optionally add missing ones as null."""
    columns = [
        canonical_name(c) if canonical_name(c) in spec.types else c
        for c in raw_df.columns
    ]
    df = raw_df if columns == raw_df.columns else raw_df.toDF(*columns)
    missing_cols = [name for name in spec.types if add_missing and name not in columns]
    if missing_cols:
        df = df.withColumns(dict.fromkeys(missing_cols, lit(None).cast(TEXT)))
    return df


def _cast_sql(name: str, data_type: str) -> str:
    # Repeating the parse expression triggers subexpression elimination, so Spark evaluates it once
    # in a separate generated method. If inlined, the expressions for a wide table produce a method
    # too large for the JVM to compile, and the scan runs three times slower.
    parse_sql = parse_number_sql(quote_identifier(name), data_type)
    return f"greatest({parse_sql}, {parse_sql})"


def repaired_sql(name: str, spec: TableSpec) -> str:
    """Return the SQL expression that ``repair`` applies to a column."""
    typed_cols = spec.typed_columns
    value_sql = (
        _cast_sql(name, typed_cols[name])
        if name in typed_cols
        else quote_identifier(name)
    )
    if name in spec.defaults:
        default_sql = f"CAST({literal_sql(spec.defaults[name])} AS {spec.types[name]})"
        value_sql = f"coalesce({value_sql}, {default_sql})"
    return value_sql


def repair(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Parse typed columns as numbers (null if invalid), then fill nulls with the spec's defaults."""
    select_exprs = [
        f"{repaired_sql(name, spec)} AS {quote_identifier(name)}"
        for name in raw_df.columns
    ]
    return raw_df.selectExpr(*select_exprs)


def find_rejected_rows(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return raw rows with unparseable values, listing those columns in ``rejected_columns``."""
    rejection_exprs = [
        f"IF({_cast_sql(name, data_type)} IS NULL AND {quote_identifier(name)} IS NOT NULL, '{name}', NULL)"
        for name, data_type in spec.typed_columns.items()
        if name in raw_df.columns
    ]
    # Drop valid rows with explode. A filter would be pushed below the projection and parse again.
    flagged_df = raw_df.withColumn(
        "_rejected", expr(f"concat_ws(',', NULL, {', '.join(rejection_exprs)})")
    )
    rejected_array = when(col("_rejected") != "", array(split("_rejected", ",")))
    return flagged_df.withColumn("rejected_columns", explode(rejected_array)).drop(
        "_rejected"
    )
