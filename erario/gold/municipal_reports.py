"""Reports on the property-tax and survey marts, plus a scorecard that also covers income."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    expr,
    row_number,
    shiftright,
    try_divide,
    when,
    zeroifnull,
)

from erario.functions.measures import money_sum, ratio
from erario.functions.numbers import MONEY_TOTAL
from erario.operators.joins import lookup
from erario.operators.numbering import top_n
from erario.operators.reshape import union_tables
from erario.silver.questionnaire import get_question_ancestors

# Case-sensitive substring that identifies debt questions.
DEBT_WORD = "deuda"


def _is_debt_question() -> Column:
    return col("pregunta_descripcion").contains(DEBT_WORD)


def top_debtors(mart_property_tax: DataFrame, limit: int = 10) -> DataFrame:
    """Return the municipalities with the highest average reported property-tax debt."""
    debt_totals = (
        mart_property_tax.filter(_is_debt_question())
        .groupBy("municipalidad")
        .agg(
            F.sum("valor_numerico").alias("total"),
            count("valor_numerico").alias("answers"),
        )
    )
    # Divide in whole cents so that equal averages yield the same double and ties break by name.
    avg_debt = try_divide((col("total") * 100).cast("double"), col("answers") * 100)
    averages = debt_totals.select("municipalidad", avg_debt.alias("deuda_promedio"))
    return top_n(averages, limit, [desc_nulls_last("deuda_promedio"), "municipalidad"])


def forms_filed(mart_property_tax: DataFrame) -> DataFrame:
    """Return the distinct forms filed by each municipality."""
    return mart_property_tax.select("municipalidad", "formulario_titulo").distinct()


def section_totals(
    mart_property_tax: DataFrame, dim_tax_question: DataFrame
) -> DataFrame:
    """Roll up each unit's yearly answers to their question and all of its ancestors."""
    per_question = mart_property_tax.groupBy("anio", "sec_ejec", "id_pregunta").agg(
        count("*").alias("answers"), F.sum("valor_numerico").alias("numeric_total")
    )
    return (
        lookup(per_question, get_question_ancestors(dim_tax_question), ["id_pregunta"])
        .groupBy("anio", "sec_ejec", "formulario_id", "pregunta_id")
        .agg(
            F.sum("answers").alias("answers"),
            F.sum("numeric_total").cast(MONEY_TOTAL).alias("numeric_total"),
        )
    )


def survey_coverage(mart_survey: DataFrame) -> DataFrame:
    """Compute the share of affirmative survey answers per department."""
    return (
        mart_survey.groupBy("departamento")
        .agg(
            count("*").alias("answers"), count_if("es_afirmativo").alias("affirmative")
        )
        .withColumn("cobertura", ratio("affirmative", "answers"))
    )


def service_counts(mart_survey: DataFrame) -> DataFrame:
    """Count affirmative answers per department and question, ranked within each department.

    Aggregating first means the window only sorts one row per question.
    """
    counts = (
        mart_survey.filter("es_afirmativo")
        .groupBy("departamento", "descripcion")
        .agg(count("*").alias("municipios_con_servicio"))
    )
    rank_window = Window.partitionBy("departamento").orderBy(
        desc("municipios_con_servicio"), "descripcion"
    )
    return counts.withColumn("position", row_number().over(rank_window))


def place_scorecard(
    mart_income_geo: DataFrame,
    mart_property_tax: DataFrame,
    mart_survey: DataFrame,
    fact_income: DataFrame,
    geography: DataFrame,
) -> DataFrame:
    """Combine income, survey and property-tax measures into one row per place and year.

    Property-tax answers have no place key, so they are attributed to the lowest ``id_ubigeo`` in
    their unit's income facts. The domains are unioned and aggregated to avoid join fan-out.
    """
    unit_places = fact_income.groupBy("id_ejecutora").agg(
        F.min("id_ubigeo").alias("id_ubigeo")
    )
    tax_totals = mart_property_tax.groupBy("anio", "id_ejecutora").agg(
        count("*").alias("tax_answers"),
        F.sum(when(_is_debt_question(), col("valor_numerico"))).alias("tax_debt"),
    )
    combined = union_tables(
        [
            mart_income_geo.select("anio", "id_ubigeo", "monto_pim", "monto_recaudado"),
            mart_survey.selectExpr(
                "anio", "id_ubigeo", "int(es_afirmativo) AS affirmative"
            ),
            tax_totals.join(unit_places, "id_ejecutora").drop("id_ejecutora"),
        ]
    )
    measures = {
        "monto_pim": F.sum("monto_pim"),
        "monto_recaudado": money_sum("monto_recaudado"),
        "survey_coverage": avg("affirmative"),
        "tax_answers": F.sum("tax_answers"),
        "tax_debt": F.sum("tax_debt").cast(MONEY_TOTAL),
    }
    totals = combined.groupBy("anio", "id_ubigeo").agg(
        *[measure.alias(name) for name, measure in measures.items()]
    )
    with_ubigeo = lookup(totals, geography.select("id_ubigeo", "ubigeo"), ["id_ubigeo"])
    return with_ubigeo.select("anio", "id_ubigeo", "ubigeo", *measures)


def question_totals(mart_survey: DataFrame) -> DataFrame:
    """Aggregate survey answers by year and question.

    Returns counts of rows, places, distinct values and affirmative answers, and the numeric total.
    Nearly every place answers every question, so place IDs are shuffled as 64-bit bitmaps.
    """
    group_keys = ["anio", "nombre_campo"]
    value_stats = mart_survey.groupBy(*group_keys, "valor_texto").agg(
        count("*").alias("answers"),
        count_if("es_afirmativo").alias("yeses"),
        F.sum("valor_numerico").alias("total"),
    )
    place_counts = mart_survey.groupBy(
        *group_keys, shiftright("id_ubigeo", 6).alias("word")
    ).agg(expr("bit_count(bit_or(shiftleft(1L, int(id_ubigeo & 63)))) AS places"))
    return (
        union_tables([value_stats, place_counts])
        .groupBy(*group_keys)
        .agg(
            zeroifnull(F.sum("answers")).alias("row_count"),
            zeroifnull(F.sum("places")).alias("places"),
            count("valor_texto").alias("distinct_values"),
            zeroifnull(F.sum("yeses")).alias("affirmative"),
            F.sum("total").cast(MONEY_TOTAL).alias("numeric_total"),
        )
    )
