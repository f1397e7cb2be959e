"""Dimensions for filtering the marts in a BI model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, lit, quarter

from erario.functions.text import place_code
from erario.silver.dimensions import PLACE_KEY, PLACE_NAMES
from erario.sources.tables import Tables

# Years outside this range are data entry errors or the unknown member.
FIRST_YEAR = 2000
LAST_YEAR = 2100

# Month display names for reports.
MONTH_NAMES = (
    "Enero",
    "Febrero",
    "Marzo",
    "Abril",
    "Mayo",
    "Junio",
    "Julio",
    "Agosto",
    "Septiembre",
    "Octubre",
    "Noviembre",
    "Diciembre",
)


def build_years(silver: Tables) -> DataFrame:
    """Return the distinct years in the data that fall within the valid range."""
    is_valid_year = col("anio").between(FIRST_YEAR, LAST_YEAR)
    return silver["dim_time"].filter(is_valid_year).select("anio").distinct()


def build_calendar(silver: Tables) -> DataFrame:
    """Build a contiguous monthly calendar from the first to the last valid year in the data."""
    date_range = build_years(silver).selectExpr(
        "make_date(min(anio), 1, 1) AS first_month",
        "make_date(max(anio), 12, 1) AS last_month",
    )
    months = date_range.selectExpr(
        "explode(sequence(first_month, last_month, INTERVAL 1 MONTH)) AS day"
    )
    year, month = F.year("day"), F.month("day")
    return months.select(
        (year * 100 + month).alias("anio_mes"),
        year.cast("smallint").alias("anio"),
        month.cast("tinyint").alias("mes"),
        element_at(lit(list(MONTH_NAMES)), month).alias("nombre_mes"),
        quarter("day").cast("tinyint").alias("trimestre"),
        col("day").alias("fecha_inicio_mes"),
    )


def build_geography(silver: Tables) -> DataFrame:
    """Build the geography dimension with each level's code and name and the six-character ubigeo."""
    hierarchy_columns = [
        column for pair in zip(PLACE_KEY, PLACE_NAMES) for column in pair
    ]
    ubigeo = place_code(*PLACE_KEY, cut=True).alias("ubigeo")
    return silver["dim_place"].select("id_ubigeo", *hierarchy_columns, ubigeo)
