"""Audits of the rows dropped or merged between the stage tables and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, expr, lit

from erario.functions.numbers import MONEY
from erario.operators.reshape import union_tables
from erario.silver import facts
from erario.silver.star import StarSchema
from erario.silver.units import UnitMode


def count_unmatched_fact_rows(star: StarSchema) -> DataFrame:
    """Count the staged rows with no matching dimension member, per fact and check."""
    income, answers, filings = star.fetch(
        "keyed_income", "keyed_tax_answers", "keyed_filings"
    )
    return union_tables(
        [
            facts.INCOME_FACT.audit(income),
            facts.TAX_ANSWERS_FACT.audit(answers),
            facts.SURVEY_FACT.audit(filings),
        ]
    )


def reconcile_modes(star: StarSchema) -> DataFrame:
    """Compare the unit counts, row counts and amounts retained by each unit mode.

    Requires a star schema in remap mode. The modes differ only in which unit codes resolve to a
    key, so facts are aggregated once per code and each mode sums the codes it resolves.
    """
    if star.mode is not UnitMode.REMAP:
        raise ValueError(
            "Reconciliation needs the remap mode, which knows both kinds of unit"
        )
    income, answers = star.fetch("keyed_income", "keyed_tax_answers")
    income = income.filter(~facts.INCOME_FACT.is_lost(apart_from=["unit"]))
    answers = answers.filter(~facts.TAX_ANSWERS_FACT.is_lost(apart_from=["unit"]))
    unit_metrics = union_tables(
        [
            income.selectExpr("sec_ejec", "1 AS income_rows", "monto_recaudado"),
            answers.selectExpr("sec_ejec", "1 AS answer_rows"),
            star["units"].selectExpr("sec_ejec", "1 AS known"),
            star["dim_unit"].selectExpr("sec_ejec", "1 AS canonical"),
            star["unit_keys"].dropna().selectExpr("sec_ejec", "1 AS bridged"),
        ]
    )
    sum_exprs = [
        expr(f"coalesce(sum({name}), 0) AS {name}") for name in unit_metrics.columns[1:]
    ]
    per_mode = (
        unit_metrics.groupBy("sec_ejec")
        .agg(*sum_exprs)
        .selectExpr(
            "*",
            f"stack(3, '{UnitMode.LEGACY}', known, known, '{UnitMode.DROP}', canonical, canonical,"
            f" '{UnitMode.REMAP}', canonical, bridged) AS (mode, is_unit, is_kept)",
        )
    )
    modes = star.spark.range(1).select(
        explode(lit(list(map(str, UnitMode)))).alias("mode")
    )
    return (
        union_tables([per_mode.filter("is_kept > 0"), modes])
        .groupBy("mode")
        .agg(
            expr("coalesce(sum(is_unit), 0) AS units"),
            expr("coalesce(sum(income_rows), 0) AS income_rows"),
            expr(
                f"CAST(coalesce(sum(monto_recaudado), 0) AS {MONEY}) AS monto_recaudado"
            ),
            expr("coalesce(sum(answer_rows), 0) AS answer_rows"),
        )
    )
