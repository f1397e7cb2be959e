"""Build the budget unit dimension and resolve unit codes that share a name."""

from __future__ import annotations

from enum import StrEnum

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    lit,
    nullif,
    when,
)

from erario.functions.numbers import parse_number_sql
from erario.functions.text import normalise_text
from erario.operators.components import connected_components
from erario.operators.joins import lookup, salted_join
from erario.operators.numbering import with_row_number
from erario.operators.reshape import union_tables
from erario.operators.survivors import min_row_per_key, find_duplicate_keys
from erario.sources.workspace import coalesce_if_tiny, materialize

# When units are deduplicated by name, those in the capital's department get CAPITAL_CATEGORY and
# all others get OTHER_CATEGORY.
CAPITAL_DEPARTMENT = "LIMA"
CAPITAL_CATEGORY = "C"
OTHER_CATEGORY = "G"


class UnitMode(StrEnum):
    """How the star schema treats unit codes that share a name.

    ``legacy`` keeps every code as a separate unit, with its category from the lookup. The other
    two keep only the lowest code per name: ``drop`` discards the facts of the remaining codes,
    and ``remap`` reassigns them to the retained code.
    """

    LEGACY = "legacy"
    DROP = "drop"
    REMAP = "remap"


def consolidate_units(
    income_df: DataFrame, offices_df: DataFrame, answers_df: DataFrame
) -> DataFrame:
    """Return one row per unit code, with attributes from the first source that contains it."""
    in_capital = normalise_text("departamento_ejecutora_nombre") == CAPITAL_DEPARTMENT
    source_dfs = [
        income_df.select(
            "sec_ejec", "ejecutora_nombre", "ejecutora", in_capital.alias("in_capital")
        ),
        offices_df.selectExpr(
            "sec_ejec", "nullif(municipalidad_nombre, '') AS ejecutora_nombre"
        ),
        answers_df.selectExpr("sec_ejec", "string(sec_ejec) AS ejecutora_nombre"),
    ]
    candidates_df = union_tables(
        df.withColumn("source", lit(i)) for i, df in enumerate(source_dfs)
    )
    units_df = min_row_per_key(
        coalesce_if_tiny(candidates_df).distinct(),
        ["sec_ejec"],
        ["source", "ejecutora_nombre", "ejecutora"],
        F.max("in_capital").alias("in_capital"),
        # Filter on the count rather than the code to prevent predicate pushdown below type repair.
        count("sec_ejec").alias("coded_offers"),
    )
    return units_df.filter("coded_offers > 0").selectExpr(
        "sec_ejec",
        "coalesce(ejecutora, sec_ejec) AS ejecutora",
        "coalesce(ejecutora_nombre, '') AS ejecutora_nombre",
        "coalesce(in_capital, false) AS in_capital",
    )


def resolve_unit_categories(categories_df: DataFrame) -> DataFrame:
    """Return each unit's minimum non-blank category from the manually maintained lookup, or ''."""
    cleaned_df = coalesce_if_tiny(categories_df).select(
        expr(parse_number_sql("sec_ejec", "bigint")).alias("sec_ejec"),
        nullif(normalise_text("categoria"), lit("")).alias("categoria"),
    )
    min_category = coalesce(F.min("categoria"), lit("")).alias("categoria")
    return cleaned_df.dropna(subset=["sec_ejec"]).groupBy("sec_ejec").agg(min_category)


def build_unit_dimension(units_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Build the unit dimension with one row per code."""
    members_df = lookup(
        units_df.drop("in_capital"), categories_df, ["sec_ejec"]
    ).fillna({"categoria": ""})
    members_df = materialize(members_df, "units")
    return with_row_number(
        members_df, "id_ejecutora", ["sec_ejec"], kind="bigint"
    ).select("sec_ejec", "id_ejecutora", "ejecutora", "ejecutora_nombre", "categoria")


def build_unit_dimension_by_name(units_df: DataFrame) -> DataFrame:
    """Build the unit dimension with one row per name, keeping the lowest code for each."""
    deduped_df = min_row_per_key(
        units_df, ["ejecutora_nombre"], ["sec_ejec", "ejecutora", "in_capital"]
    )
    category = when(col("in_capital"), CAPITAL_CATEGORY).otherwise(OTHER_CATEGORY)
    members_df = materialize(deduped_df.withColumn("categoria", category), "unit-names")
    return with_row_number(
        members_df, "id_ejecutora", ["sec_ejec"], kind="bigint"
    ).select("ejecutora_nombre", "id_ejecutora", "sec_ejec", "ejecutora", "categoria")


def build_canonical_bridge(units_df: DataFrame) -> DataFrame:
    """Map each ``sec_ejec`` in a materialized table to the lowest code with the same name."""
    canonical_df = units_df.groupBy("ejecutora_nombre").agg(
        F.min("sec_ejec").alias("sec_ejec_canon")
    )
    bridge_df = salted_join(
        units_df, materialize(canonical_df, "lowest-codes"), ["ejecutora_nombre"]
    )
    return bridge_df.select("sec_ejec", "sec_ejec_canon")


def find_duplicate_names(dim_unit_df: DataFrame) -> DataFrame:
    """Return names shared by multiple units, which the drop and remap modes would deduplicate."""
    return find_duplicate_keys(
        dim_unit_df,
        ["ejecutora_nombre"],
        F.min("sec_ejec").alias("lowest_sec_ejec"),
        count_distinct(nullif("categoria", lit(""))).alias("categories"),
    ).withColumnRenamed("rows", "units")


def build_identity_groups(income_df: DataFrame, offices_df: DataFrame) -> DataFrame:
    """Group unit codes into connected components, linking codes that have ever shared a name."""
    raw_names_df = income_df.select("sec_ejec", "ejecutora_nombre").union(
        offices_df.select("sec_ejec", "municipalidad_nombre")
    )
    name = nullif(normalise_text("ejecutora_nombre"), lit(""))
    names_df = materialize(
        raw_names_df.withColumn("ejecutora_nombre", name).distinct(), "unit-names"
    )
    names_df = names_df.filter("sec_ejec IS NOT NULL")

    # Edges to each name's lowest code give the same components as edges between all its codes.
    groups_df = connected_components(build_canonical_bridge(names_df.dropna())).toDF(
        "sec_ejec", "group_id"
    )
    sizes_df = groups_df.groupBy("group_id").agg((count("*") + 1).alias("group_size"))
    members_df = lookup(
        names_df.select("sec_ejec").distinct(), groups_df, ["sec_ejec"]
    ).selectExpr("sec_ejec", "coalesce(group_id, sec_ejec) AS group_id")
    return salted_join(
        members_df, materialize(sizes_df, "group-sizes"), ["group_id"]
    ).selectExpr("sec_ejec", "group_id", "coalesce(group_size, 1) AS group_size")
