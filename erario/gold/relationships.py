"""Referential integrity checks for the mart-to-dimension relationships behind dashboard filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from erario.functions.numbers import MONEY_TOTAL
from erario.gold.marts import control_measure
from erario.operators.reshape import union_tables
from erario.sources.tables import Tables

# Relationships in the BI model, as (mart, dimension, join key).
RELATIONSHIPS = (
    ("mart_income_geo", "gold_calendar", "anio_mes"),
    ("mart_income_classifier", "gold_years", "anio"),
    ("mart_income_unit", "gold_years", "anio"),
    ("mart_property_tax", "gold_years", "anio"),
    ("mart_survey", "gold_years", "anio"),
    ("mart_income_geo", "gold_geography", "id_ubigeo"),
    ("mart_survey", "gold_geography", "id_ubigeo"),
)


def check_relationships(gold: Tables) -> DataFrame:
    """Report each relationship's orphaned mart rows and amounts, which dimension filters exclude.

    The mart and dimension are unioned and aggregated by key to avoid a skewed join on hot keys.
    """

    def check_relationship(mart: str, dimension: str, key: str) -> DataFrame:
        tagged_dfs = [
            gold[mart].selectExpr(
                key, "1 AS in_mart", f"{control_measure(gold[mart])} AS amount"
            ),
            gold[dimension].selectExpr(key, "1 AS in_dimension").dropna(),
        ]
        key_stats = (
            union_tables(tagged_dfs)
            .groupBy(key)
            .agg(
                count("in_mart").alias("uses"),
                count("in_dimension").alias("members"),
                F.sum("amount").alias("amount"),
            )
        )
        orphan_filter = "FILTER (WHERE members = 0)"
        return key_stats.selectExpr(
            f"'{mart}' AS mart_name",
            f"'{dimension}' AS dimension_name",
            f"'{key}' AS key_column",
            "coalesce(sum(uses), 0) AS mart_rows",
            f"coalesce(sum(uses) {orphan_filter}, 0) AS orphan_rows",
            f"count({key}) {orphan_filter} AS orphan_keys",
            f"CAST(coalesce(sum(amount) {orphan_filter}, 0) AS {MONEY_TOTAL}) AS orphan_total",
            "count_if(uses = 0) AS unused_keys",
            "count_if(members <> 1) = 0 AS intact",
        )

    return union_tables(
        check_relationship(*relationship) for relationship in RELATIONSHIPS
    )
