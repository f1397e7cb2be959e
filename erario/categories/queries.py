"""Category jobs that read income lines, annex pages and the unit lookup from a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.categories import crosswalk
from erario.categories.annex import build_place_catalogue
from erario.categories.lookup_files import CategoryFiles
from erario.silver.units import resolve_unit_categories
from erario.sources.layer import Layer
from erario.sources.tables import Tables, read_tables
from erario.sources.workspace import allocate_temp_path


def _build_crosswalk(tables: Tables) -> DataFrame:
    income_lines, annex_pages = tables.fetch("income_lines", "annex_pages")
    return crosswalk.locate_units(income_lines, build_place_catalogue(annex_pages))


def _create_category_files(spark: SparkSession) -> CategoryFiles:
    return CategoryFiles(Layer(spark, allocate_temp_path(spark, "categories")))


def annex_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each place's official category and location from the annex page text."""
    return build_place_catalogue(read_tables(spark, data_dir)["annex_pages"])


def category_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalogue, lookup and coverage report, and return the units with a category."""
    tables = read_tables(spark, data_dir)
    return _create_category_files(spark).refresh(
        *tables.fetch("income_lines", "annex_pages")
    )


def category_unmatched_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the municipal units without an official category, with the reason."""
    return crosswalk.filter_unmatched(_build_crosswalk(read_tables(spark, data_dir)))


def category_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the official catalogue's coverage of municipal units."""
    return crosswalk.compute_coverage(_build_crosswalk(read_tables(spark, data_dir)))


def unit_category_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert official categories into the manual lookup, write it and return each unit's outcome."""
    tables = read_tables(spark, data_dir)
    existing = resolve_unit_categories(tables["unit_categories"])
    return _create_category_files(spark).merge(
        existing, crosswalk.filter_matched(_build_crosswalk(tables))
    )
