"""Quarantine rows with values that type repair cannot parse, so that they can be reviewed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from erario.operators.repair import conform_to_spec, find_rejected_rows
from erario.operators.reshape import union_tables
from erario.schemas import BRONZE_TABLES
from erario.sources.layer import Layer
from erario.sources.tables import Tables, run_concurrently


def quarantine_rejects(bronze: Tables, quarantine: Layer) -> DataFrame:
    """Quarantine each table's rows with a rejected value, and count the rejects per typed column.

    Values are parsed once, when the quarantine is written. Rejects are then counted from the few
    quarantined rows, so the report matches exactly what was stored.
    """

    def quarantine_table(table_name: str) -> DataFrame:
        spec = BRONZE_TABLES[table_name]
        raw = conform_to_spec(bronze[table_name], spec, add_missing=False)
        typed_columns = [
            column for column in spec.typed_columns if column in raw.columns
        ]
        rejected_rows = find_rejected_rows(raw, spec).withColumn(
            "table_name", lit(table_name)
        )
        rejected_rows = quarantine.write(table_name, rejected_rows)

        counts_sql = ", ".join(
            f"'{column}', count({column})" for column in typed_columns
        )
        non_null_counts = raw.selectExpr(f"map({counts_sql}) AS counts").selectExpr(
            f"'{table_name}' AS table_name",
            "explode(counts) AS (column_name, non_null)",
        )
        values_sql = ", ".join(f"'{column}', {column}" for column in typed_columns)
        rejected_values = rejected_rows.withColumn(
            "column_name", explode("rejected_columns")
        ).selectExpr(
            "table_name", "column_name", f"map({values_sql})[column_name] AS value"
        )
        return union_tables([non_null_counts, rejected_values])

    table_results = run_concurrently(
        bronze.spark, quarantine_table, bronze.only(BRONZE_TABLES)
    )
    return (
        union_tables(table_results)
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("non_null").alias("non_null"),
            count("value").alias("rejected"),
            F.min("value").alias("least_rejected"),
        )
    )
