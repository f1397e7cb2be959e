"""Build the five marts and write the gold layer.

Income marts look up only their grouping columns before aggregating. Descriptive attributes are
joined after aggregation, when skewed unit or place keys have been reduced to a few rows.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from erario.functions.measures import (
    amount_sums,
    answer_value,
    collection_gap,
    execution_ratio,
    is_affirmative_sql,
)
from erario.functions.numbers import MONEY, MONEY_TOTAL, parse_number_sql
from erario.gold import dimensions
from erario.operators.joins import lookup, broadcast_hot_keys_join, salted_join
from erario.operators.reshape import union_tables
from erario.schemas import AMOUNT_COLUMNS, ANSWER_VALUE_COLUMNS
from erario.silver.dimensions import PLACE_NAMES
from erario.sources.published import Build
from erario.sources.tables import Tables, run_concurrently

# Upstream silver tables for each gold table.
SOURCES = {
    "gold_calendar": ("dim_time",),
    "gold_years": ("dim_time",),
    "gold_geography": ("dim_place",),
    "mart_income_geo": ("fact_income", "dim_time", "dim_place", "dim_nivel_gobierno"),
    "mart_income_classifier": (
        "fact_income",
        "dim_time",
        "dim_rubro",
        "dim_tipo_recurso",
        "dim_generic_class",
    ),
    "mart_income_unit": ("fact_income", "dim_time", "dim_place", "dim_unit"),
    "mart_property_tax": (
        "fact_tax_answers",
        "dim_tax_year",
        "dim_tax_form",
        "dim_tax_question",
        "dim_unit",
    ),
    "mart_survey": ("fact_survey", "dim_survey_value", "dim_place"),
}


def _join_dimension(
    df: DataFrame, dimension: DataFrame, join_key: str, *attributes: str
) -> DataFrame:
    return lookup(df, dimension.selectExpr(join_key, *attributes), [join_key])


def _join_dimension_skewed(
    fact: DataFrame, dimension: DataFrame, join_key: str, attribute: str
) -> DataFrame:
    """Join a dimension attribute to unaggregated facts, salting the join key to handle skew."""
    return salted_join(fact, dimension.selectExpr(join_key, attribute), [join_key])


def _income_measures() -> list[Column | str]:
    return [
        *AMOUNT_COLUMNS,
        execution_ratio().alias("pct_ejecucion"),
        collection_gap().alias("brecha"),
    ]


def income_by_place(silver: Tables) -> DataFrame:
    """Aggregate budget and collections by month, place and government level."""
    fact, dim_time, dim_place, dim_level = silver.fetch(*SOURCES["mart_income_geo"])
    level_attribute = "nivel_gobierno_nombre AS nivel_gobierno"
    fact = _join_dimension_skewed(fact, dim_level, "id_nivel_gobierno", level_attribute)
    totals = fact.groupBy("id_tiempo", "id_ubigeo", "nivel_gobierno").agg(
        *amount_sums()
    )
    totals = _join_dimension(totals, dim_time, "id_tiempo", "anio", "mes")
    return _join_dimension(totals, dim_place, "id_ubigeo", *PLACE_NAMES).select(
        col("id_tiempo").alias("anio_mes"),
        "id_ubigeo",
        "nivel_gobierno",
        "anio",
        "mes",
        *PLACE_NAMES,
        *_income_measures(),
        (col("monto_pim") - col("monto_pia")).alias("var_pia_pim"),
    )


def income_by_classifier(silver: Tables) -> DataFrame:
    """Aggregate budget and collections by year and by heading, resource type and class names."""
    fact, dim_time, dim_heading, dim_resource_type, dim_class = silver.fetch(
        *SOURCES["mart_income_classifier"]
    )
    dimension_keys = ["id_tiempo", "id_rubro", "id_tipo_recurso", "id_generica"]
    totals = _join_dimension(
        fact.groupBy(*dimension_keys).agg(*amount_sums()), dim_time, "id_tiempo", "anio"
    )
    totals = _join_dimension(totals, dim_heading, "id_rubro", "rubro_nombre AS rubro")
    totals = _join_dimension(
        totals,
        dim_resource_type,
        "id_tipo_recurso",
        "tipo_recurso_nombre AS tipo_recurso",
    )
    class_attributes = [
        "generica_nombre AS generica",
        "subgenerica_nombre AS subgenerica",
    ]
    totals = _join_dimension(totals, dim_class, "id_generica", *class_attributes)
    group_keys = ["anio", "rubro", "tipo_recurso", "generica", "subgenerica"]
    return (
        totals.groupBy(*group_keys)
        .agg(*amount_sums())
        .select(*group_keys, *_income_measures())
    )


def income_by_unit(silver: Tables) -> DataFrame:
    """Aggregate budget and collections by year, unit and department."""
    fact, dim_time, dim_place, dim_unit = silver.fetch(*SOURCES["mart_income_unit"])
    fact = _join_dimension_skewed(fact, dim_place, "id_ubigeo", "departamento")
    fact = _join_dimension(fact, dim_time, "id_tiempo", "anio")
    group_keys = ["anio", "id_ejecutora", "departamento"]
    totals = fact.groupBy(*group_keys).agg(*amount_sums())
    unit_attributes = ["sec_ejec", "ejecutora_nombre AS ejecutora", "categoria"]
    return _join_dimension(totals, dim_unit, "id_ejecutora", *unit_attributes).select(
        *group_keys, "sec_ejec", "ejecutora", "categoria", *_income_measures()
    )


def property_tax(silver: Tables) -> DataFrame:
    """Enrich each property-tax answer with descriptive attributes and a single numeric value."""
    fact, dim_year, dim_form, dim_question, dim_unit = silver.fetch(
        *SOURCES["mart_property_tax"]
    )
    unit_columns = [
        "id_ejecutora",
        "sec_ejec",
        "ejecutora_nombre AS municipalidad",
        "categoria",
    ]
    fact = salted_join(fact, dim_unit.selectExpr(*unit_columns), ["id_ejecutora"])
    fact = _join_dimension(
        fact, dim_year, "id_anio_aplicacion", "ano_aplicacion AS anio"
    )
    fact = _join_dimension(
        fact, dim_form, "id_formulario", "titulo AS formulario_titulo"
    )
    return _join_dimension(
        fact, dim_question, "id_pregunta", "descripcion AS pregunta_descripcion"
    ).select(
        "anio",
        "periodo",
        "id_ejecutora",
        "sec_ejec",
        "municipalidad",
        "categoria",
        "id_formulario",
        "formulario_titulo",
        "id_pregunta",
        "pregunta_descripcion",
        "respuesta_id",
        *ANSWER_VALUE_COLUMNS,
        answer_value().alias("valor_numerico"),
    )


def parse_answers(answers: DataFrame) -> DataFrame:
    """Derive a description, numeric value and affirmative flag from ``nombre_campo`` and ``valor``."""
    return answers.withColumns(
        {
            "descripcion": col("nombre_campo"),
            "valor_numerico": expr(parse_number_sql("valor", MONEY)),
            "es_afirmativo": expr(is_affirmative_sql("valor")),
        }
    )


def format_answers(parsed_answers: DataFrame, dim_place: DataFrame) -> DataFrame:
    """Conform parsed survey answers to the mart schema, including ``id_pregunta`` if present."""
    return _join_dimension(
        parsed_answers, dim_place, "id_ubigeo", *PLACE_NAMES
    ).selectExpr(
        "smallint(id_tiempo) AS anio",
        "id_ubigeo",
        *PLACE_NAMES,
        "tipomuni AS tipo_muni",
        *(["id_pregunta"] if "id_pregunta" in parsed_answers.columns else []),
        "nombre_campo",
        "descripcion",
        "valor AS valor_texto",
        "valor_numerico",
        "es_afirmativo",
    )


def survey(silver: Tables) -> DataFrame:
    """Return every survey answer with its location, parsing each distinct answer only once."""
    fact, dim_value, dim_place = silver.fetch(*SOURCES["mart_survey"])
    parsed_answers = broadcast_hot_keys_join(
        fact, parse_answers(dim_value), ["id_pregunta"]
    )
    return format_answers(parsed_answers, dim_place)


BUILDERS = {
    "gold_calendar": dimensions.build_calendar,
    "gold_years": dimensions.build_years,
    "gold_geography": dimensions.build_geography,
    "mart_income_geo": income_by_place,
    "mart_income_classifier": income_by_classifier,
    "mart_income_unit": income_by_unit,
    "mart_property_tax": property_tax,
    "mart_survey": survey,
}
GOLD_TABLES = tuple(BUILDERS)
MARTS = tuple(name for name in BUILDERS if name.startswith("mart_"))


def write_gold(silver: Tables, checksums: Mapping[str, str], build: Build) -> None:
    """Write the gold dimensions and marts that need rebuilding, based on the silver checksums."""

    def needs_rebuild(name: str) -> bool:
        return build.is_due(
            name, {source: checksums[source] for source in SOURCES[name]}
        )

    def write_table(name: str) -> None:
        build.write(name, BUILDERS[name](silver.only(SOURCES[name])))

    run_concurrently(silver.spark, write_table, filter(needs_rebuild, BUILDERS))


def control_measure(df: DataFrame) -> str | None:
    """Return the measure column used to reconcile a mart, or ``None`` for a dimension."""
    return next(
        (c for c in ("monto_recaudado", "valor_numerico") if c in df.columns), None
    )


def control_totals(gold: Tables, *group_keys: str) -> DataFrame:
    """Compute each gold table's row count and control total, optionally by ``group_keys``."""

    def compute_totals(name: str) -> DataFrame:
        measure = control_measure(gold[name])
        total = expr(f"coalesce(sum({measure}), 0)" if measure else "NULL").cast(
            MONEY_TOTAL
        )
        aggregations = [count("*").alias("row_count"), total.alias("control_total")]
        return (
            gold[name]
            .groupBy(*group_keys)
            .agg(*aggregations)
            .select(lit(name).alias("table_name"), "*")
        )

    return union_tables(map(compute_totals, gold.only(GOLD_TABLES)))
