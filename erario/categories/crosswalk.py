"""Map each municipal unit to the official category of its location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, count, struct, upper, when

from erario.categories.annex import fix_replacement_chars
from erario.functions.measures import percent
from erario.functions.text import any_null, place_code
from erario.schemas import INCOME_PLACE_COLUMNS
from erario.silver.stage import get_municipal_lines


def locate_units(income_lines: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Return each municipal unit with its name, earliest location and that location's category."""
    municipal_lines = get_municipal_lines(income_lines)
    unit_places = municipal_lines.select(
        "sec_ejec", "ejecutora_nombre", "module_name", *INCOME_PLACE_COLUMNS
    ).distinct()
    complete_place = when(
        ~any_null(*INCOME_PLACE_COLUMNS), struct("module_name", *INCOME_PLACE_COLUMNS)
    )
    units = unit_places.groupBy("sec_ejec").agg(
        F.min(complete_place).alias("place"),
        F.min("ejecutora_nombre").alias("name"),
        count("sec_ejec").alias("coded_rows"),
    )
    located_units = units.filter("coded_rows > 0").select(
        "sec_ejec",
        place_code(
            *[f"place.{column}" for column in INCOME_PLACE_COLUMNS], cut=False
        ).alias("ubigeo"),
        fix_replacement_chars(upper("name")).alias("ejecutora_nombre"),
    )
    # Safe to broadcast: a ubigeo has six digits, so there are at most a million one-letter categories.
    return located_units.join(
        broadcast(catalogue.select("ubigeo", "categoria")), "ubigeo", "left"
    )


def filter_matched(located_units: DataFrame) -> DataFrame:
    """Return the units whose ubigeo is in the catalogue."""
    return located_units.filter("categoria IS NOT NULL").select(
        "sec_ejec", "ubigeo", "categoria"
    )


def filter_unmatched(located_units: DataFrame) -> DataFrame:
    """Return the units whose ubigeo is null or missing from the catalogue, with the reason."""
    return located_units.filter("categoria IS NULL").selectExpr(
        "sec_ejec",
        "ubigeo",
        "ejecutora_nombre",
        "IF(ubigeo IS NULL, 'no_place', 'not_listed') AS reason",
    )


def compute_coverage(located_units: DataFrame) -> DataFrame:
    """Return a single row with matched and unmatched unit counts and the match rate."""
    counts = located_units.selectExpr(
        "count(*) AS units",
        "count(categoria) AS matched",
        "count_if(categoria IS NULL) AS unmatched",
    )
    return counts.withColumn("pct_matched", percent("matched", "units", if_empty=0))


def merge_categories(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert categories by unit, retaining all existing units; ``action`` records the outcome."""
    target = existing.selectExpr("sec_ejec", "categoria AS old_categoria")
    source = updates.selectExpr("sec_ejec", "categoria AS new_categoria")
    return target.join(source, "sec_ejec", "full").selectExpr(
        "sec_ejec",
        "old_categoria",
        "coalesce(new_categoria, old_categoria) AS categoria",
        """
        CASE WHEN old_categoria IS NULL THEN 'inserted'
             WHEN new_categoria IS NULL THEN 'kept'
             WHEN new_categoria = old_categoria THEN 'unchanged'
             ELSE 'updated' END AS action
        """,
    )
