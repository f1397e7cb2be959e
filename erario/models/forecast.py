"""Forecast monthly collected income for each department.

The model is ``level(department) * season(month) * growth^year``. Tax deadlines and inflation are
national, so seasonality and growth are estimated from national totals, which are far less noisy
than any department's. Every estimate is a median, making it robust to outliers such as a mistyped
amount.
"""

from __future__ import annotations

from collections.abc import Mapping
from itertools import combinations
from statistics import median

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, map_from_entries, struct

from erario.functions.numbers import MONEY
from erario.sources.workspace import materialize

MONTHS = range(1, 13)
_DEPARTMENT_COLUMN = "departamento_ejecutora"


def fit_growth_and_seasonality(
    totals: Mapping[tuple[int, int], float],
) -> tuple[float, list[float]]:
    """Estimate the annual growth factor and each month's total in the forecast year.

    ``totals`` maps (age, month) to a positive total, where age is years before the forecast year.
    """
    history = {month: {} for month in MONTHS}
    for (age, month), total in totals.items():
        history[month][age] = total
    growth_rates = [
        (by_age[newer_age] / by_age[older_age]) ** (1 / (older_age - newer_age))
        for by_age in history.values()
        for newer_age, older_age in combinations(sorted(by_age), 2)
    ]
    growth = median(growth_rates or [1.0])
    seasonality = {
        month: median(total * growth**age for age, total in by_age.items())
        for month, by_age in history.items()
        if by_age
    }
    default_total = median(seasonality.values() or [1.0])
    return growth, [seasonality.get(month, default_total) for month in MONTHS]


def forecast_year(
    staged_income: DataFrame, year: int, history_years: int = 4
) -> DataFrame:
    """Compute a ``forecast`` per department and month of ``year`` from the preceding years.

    ``actual`` is the amount collected that month, and ``baseline`` is the amount a year earlier.
    """
    monthly_totals = staged_income.groupBy(
        _DEPARTMENT_COLUMN, "ano_doc", "mes_doc"
    ).agg(F.sum("monto_recaudado").alias("total"))
    monthly_totals = (
        materialize(monthly_totals, "monthly-totals")
        .selectExpr(
            _DEPARTMENT_COLUMN,
            f"{year} - ano_doc AS age",
            "int(mes_doc) AS mes",
            "total",
        )
        .filter(f"{_DEPARTMENT_COLUMN} IS NOT NULL AND mes BETWEEN 1 AND 12")
        .filter(col("age").between(0, history_years))
    )
    # Safe to collect: national totals are only twelve rows per year.
    national_totals = (
        monthly_totals.filter("age > 0").groupBy("age", "mes").sum("total").collect()
    )
    positive_totals = {
        (age, month): float(total) for age, month, total in national_totals if total > 0
    }
    growth, seasonality = fit_growth_and_seasonality(positive_totals)

    totals_by_month = map_from_entries(
        collect_list(struct(expr("age * 100 + mes"), "total"))
    )
    departments = (
        monthly_totals.groupBy(_DEPARTMENT_COLUMN)
        .agg(
            totals_by_month.alias("totals"), expr("collect_set(nullif(age, 0)) AS ages")
        )
        .filter("size(ages) > 0")
        .withColumns({"growth": lit(growth), "season": lit(seasonality)})
    )
    # The department's share of the national total for every month of the years it reported.
    shares_expr = """
        array_sort(flatten(transform(ages, age -> transform(sequence(1, 12), mes ->
            coalesce(double(totals[age * 100 + mes]), 0) * pow(growth, age) / season[mes - 1]))))
    """
    median_share_expr = (
        "(shares[size(shares) DIV 2 - 1] + shares[size(shares) DIV 2]) / 2"
    )
    return (
        departments.selectExpr("*", f"{shares_expr} AS shares")
        .selectExpr(
            "*",
            f"greatest({median_share_expr}, 0) AS level",
            "explode(sequence(1, 12)) AS mes",
        )
        .selectExpr(
            _DEPARTMENT_COLUMN,
            "smallint(mes) AS mes",
            f"CAST(coalesce(totals[mes], 0) AS {MONEY}) AS actual",
            f"CAST(coalesce(totals[100 + mes], 0) AS {MONEY}) AS baseline",
            "level * season[mes - 1] AS forecast",
        )
    )


def evaluate(forecasts: DataFrame) -> dict:
    """Compute the total absolute error of the forecast and of the prior-year baseline."""
    errors = forecasts.selectExpr(
        "sum(abs(forecast - actual)) AS forecast_error",
        "double(sum(abs(baseline - actual))) AS baseline_error",
    )
    return errors.first().asDict()
