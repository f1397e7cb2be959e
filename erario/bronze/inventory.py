"""Bronze layer profiling: table sizes, column statistics and schema drift."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, explode, expr

from erario.bronze.store import canonical_header
from erario.functions.text import literal_sql, pack_columns, value_at_sql
from erario.operators.reshape import unpivot_cells, union_tables
from erario.schemas import MODULE_COLUMN, canonical_name
from erario.sources.tables import create_literal_df
from erario.sources.workspace import materialize, limit_partition_size


def table_sizes(tables: Mapping[str, DataFrame], data_dir: str) -> DataFrame:
    """Return column, row, file and byte counts per table, including files with no rows.

    File and byte counts come from Spark's file listing and row counts from the Parquet footers,
    so no data is scanned.
    """

    def measure_table(name: str, table: DataFrame) -> DataFrame:
        reader = table.sparkSession.read.format("binaryFile")
        listing = reader.load(f"{data_dir}/{name}.parquet", recursiveFileLookup=True)
        metrics = union_tables(
            [table.selectExpr("count(*) AS rows"), listing.select("length")]
        )
        return metrics.selectExpr(
            f"{literal_sql(name)} AS table_name",
            f"{len(table.columns)} AS column_count",
            "sum(rows) AS row_count",
            "count(length) AS file_count",
            "coalesce(sum(length), 0) AS total_bytes",
        )

    return union_tables(measure_table(name, table) for name, table in tables.items())


def column_statistics(table: DataFrame) -> DataFrame:
    """Count rows, nulls, distinct values and characters per module and column of a bronze table."""
    columns = table.drop(MODULE_COLUMN).columns
    rows = table.select(MODULE_COLUMN, pack_columns(columns).alias("cells"))
    cells = unpivot_cells(rows, [MODULE_COLUMN], "cells")
    column_name = expr(value_at_sql(columns, "column_index")).alias("column_name")
    statistics = (
        cells.groupBy(*cells.columns)
        .count()
        .groupBy(MODULE_COLUMN, column_name)
        .agg(
            F.sum("count").alias("row_count"),
            expr("sum(IF(value IS NULL, count, 0)) AS null_cells"),
            count("value").alias("distinct_values"),
            expr("sum(count * coalesce(length(value), 0)) AS text_chars"),
        )
    )
    with limit_partition_size(table):
        return materialize(statistics, "column-statistics")


def schema_drift(manifest: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize, per bronze table and column, the modules where it is ``missing`` or ``unknown``.

    Building a table fills missing columns with nulls and drops unknown ones. Neither fails a run,
    so this report is what surfaces renamed or new columns.
    """
    table_columns = {
        name: table.drop(MODULE_COLUMN).columns for name, table in tables.items()
    }
    expected = create_literal_df(
        manifest.sparkSession,
        [
            {"bronze_table": name, "known": [*map(canonical_name, table_columns[name])]}
            for name in tables
        ],
        "bronze_table string, known array<string>",
    )
    # Safe to broadcast: one row per bronze table.
    modules = manifest.join(broadcast(expected), "bronze_table")
    differences = modules.withColumn("header", canonical_header()).selectExpr(
        "bronze_table AS table_name",
        "module_name",
        "row_count",
        "stack(2, 'missing', array_except(known, header), 'unknown', array_except(header, known))"
        " AS (drift, names)",
    )
    return (
        differences.withColumn("column_name", explode("names"))
        .groupBy("table_name", "column_name", "drift")
        .agg(
            count("*").alias("modules"),
            F.sum("row_count").alias("row_count"),
            F.min("module_name").alias("first_module"),
        )
    )
