"""Reports on the income marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    collect_list,
    desc,
    grouping,
    map_from_entries,
    struct,
    upper,
    when,
)

from erario.functions.measures import amount_sums, execution_ratio, money_sum, ratio
from erario.functions.numbers import MONEY
from erario.functions.text import quote_identifier
from erario.operators.joins import lookup
from erario.operators.numbering import with_row_number, top_n
from erario.operators.ranking import exact_medians, with_rank
from erario.schemas import AMOUNT_COLUMNS
from erario.silver.dimensions import PLACE_KEY
from erario.sources.layer import Layer
from erario.sources.workspace import materialize


def collected_by_year(gold: Layer) -> DataFrame:
    """Sum collections by calendar year, querying the Parquet directories directly with SQL."""
    return gold.spark.sql(f"""
        SELECT months.anio, CAST(sum(income.monto_recaudado) AS {MONEY}) AS total_recaudado
        FROM parquet.{quote_identifier(gold.path("mart_income_geo"))} AS income
        JOIN parquet.{quote_identifier(gold.path("gold_calendar"))} AS months USING (anio_mes)
        GROUP BY months.anio
        """)


def top_units(mart_income_unit: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top municipalities by all-time collections, grouped by name and department."""
    group_keys = ["ejecutora", "departamento"]
    totals = mart_income_unit.groupBy(*group_keys).agg(
        money_sum("monto_recaudado").alias("total")
    )
    return top_n(totals, limit, [desc("total"), *map(asc_nulls_last, group_keys)])


def top_unit_years(mart_income_unit: DataFrame, limit: int = 10) -> DataFrame:
    """Return the unit-year rows with the highest collections."""
    tie_breakers = map(asc_nulls_last, ["anio", "sec_ejec", "departamento"])
    unit_years = mart_income_unit.select(
        "anio", "sec_ejec", "ejecutora", "departamento", "monto_recaudado"
    )
    return top_n(unit_years, limit, [desc("monto_recaudado"), *tie_breakers])


def name_contains(column: str, substring: str) -> Column:
    """Check whether the column contains ``substring``, ignoring case."""
    return upper(column).contains(substring.upper())


def search_units(
    mart_income_unit: DataFrame,
    fact_income: DataFrame,
    geography: DataFrame,
    substring: str,
) -> DataFrame:
    """Find units whose name contains ``substring``, repeating each total for every unit location."""
    totals = (
        mart_income_unit.filter(name_contains("ejecutora", substring))
        .groupBy("id_ejecutora", "sec_ejec", "departamento", "ejecutora", "categoria")
        .agg(money_sum("monto_recaudado").alias("total_recaudado"))
    )
    totals_with_place = totals.join(
        fact_income.select("id_ejecutora", "id_ubigeo").distinct(), "id_ejecutora"
    )
    return lookup(
        totals_with_place, geography.drop("departamento"), ["id_ubigeo"]
    ).select(
        "sec_ejec",
        "departamento",
        "id_ubigeo",
        "ubigeo",
        "ejecutora",
        "categoria",
        "provincia",
        "distrito",
        "total_recaudado",
    )


def execution_by_department(mart_income_geo: DataFrame) -> DataFrame:
    """Rank departments by collections and include the unweighted mean of their execution ratios."""
    totals = mart_income_geo.groupBy("departamento").agg(
        *amount_sums(), avg("pct_ejecucion").alias("pct_promedio")
    )
    order_by = [desc("monto_recaudado"), asc_nulls_last("departamento")]
    ranked = with_row_number(materialize(totals, "departments"), "position", order_by)
    return ranked.select("departamento", "position", *AMOUNT_COLUMNS, "pct_promedio")


def drilldown(mart_income_geo: DataFrame, geography: DataFrame) -> DataFrame:
    """Roll up yearly totals at the district, province, department and country levels."""
    yearly_totals = mart_income_geo.groupBy("anio", "id_ubigeo").agg(*amount_sums())
    totals_with_place = lookup(
        yearly_totals, geography.select("id_ubigeo", *PLACE_KEY), ["id_ubigeo"]
    )
    grouping_sets = [
        ["anio", *PLACE_KEY[:depth]] for depth in range(len(PLACE_KEY) + 1)
    ]
    level = (
        when(grouping("codigo_departamento") == 1, "country")
        .when(grouping("codigo_provincia") == 1, "department")
        .when(grouping("codigo_distrito") == 1, "province")
        .otherwise("district")
    )
    return (
        totals_with_place.groupingSets(grouping_sets, "anio", *PLACE_KEY)
        .agg(level.alias("level"), *amount_sums())
        .select(
            "anio",
            "level",
            *PLACE_KEY,
            *AMOUNT_COLUMNS,
            execution_ratio().alias("pct_ejecucion"),
        )
    )


def year_to_date(mart_income_geo: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute year-to-date totals and prior-year collections for each department and month.

    The windows run on one row per calendar month, regardless of a department's input row count.
    """
    amount_columns = ["monto_pim", "monto_recaudado"]
    income_with_month = lookup(
        mart_income_geo.select("departamento", "anio_mes", *amount_columns),
        calendar.select("anio_mes", "anio", "mes"),
        ["anio_mes"],
        "inner",
    )
    monthly_totals = income_with_month.groupBy("departamento", "anio", "mes").agg(
        *[F.sum(column).alias(column) for column in amount_columns]
    )
    amounts_by_month = map_from_entries(
        collect_list(struct("mes", struct(*amount_columns)))
    )
    zero_filled_months = (
        monthly_totals.groupBy("departamento", "anio")
        .agg(amounts_by_month.alias("by_month"))
        .selectExpr("*", "explode(sequence(1Y, 12Y)) AS mes")
        .selectExpr(
            "departamento",
            "anio",
            "mes",
            *[
                f"coalesce(by_month[mes].{column}, 0) AS {column}"
                for column in amount_columns
            ],
        )
    )
    ytd_window = Window.partitionBy("departamento", "anio").orderBy("mes")
    yoy_window = Window.partitionBy("departamento", "mes").orderBy(
        col("anio").cast("int")
    )
    collected_sum = F.sum("monto_recaudado")
    monthly_metrics = zero_filled_months.withColumns(
        {
            "recaudado_ytd": collected_sum.over(ytd_window).cast(MONEY),
            "pim_ytd": F.sum("monto_pim").over(ytd_window),
            "recaudado_prev_year": collected_sum.over(
                yoy_window.rangeBetween(-1, -1)
            ).cast(MONEY),
        }
    )
    return monthly_metrics.select(
        "departamento",
        "anio",
        "mes",
        col("monto_recaudado").cast(MONEY),
        "recaudado_ytd",
        "pim_ytd",
        ratio("recaudado_ytd", "pim_ytd").alias("pct_ytd"),
        "recaudado_prev_year",
    )


def peer_benchmark(mart_income_unit: DataFrame) -> DataFrame:
    """Benchmark each unit against its peers in the same category and year."""
    peer_keys = ["anio", "categoria"]
    columns = ["anio", "sec_ejec", "categoria", "monto_recaudado"]
    yearly_totals = mart_income_unit.groupBy("sec_ejec", *peer_keys).agg(*amount_sums())
    yearly_totals = materialize(
        yearly_totals.select(*columns, execution_ratio().alias("pct_ejecucion")),
        "units",
    )
    ranked = with_rank(yearly_totals, "peer_rank", "monto_recaudado", peer_keys)
    peer_stats = exact_medians(yearly_totals, "pct_ejecucion", peer_keys)
    return lookup(ranked, materialize(peer_stats, "peer-groups"), peer_keys).selectExpr(
        *columns,
        "pct_ejecucion",
        "rows AS peers",
        "peer_rank",
        "median AS peer_median_pct",
    )
