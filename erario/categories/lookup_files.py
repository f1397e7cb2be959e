"""Read and write the category tables as CSV for manual review and maintenance."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from erario.categories import crosswalk
from erario.categories.annex import build_place_catalogue
from erario.silver.units import resolve_unit_categories
from erario.sources import files
from erario.sources.layer import SUCCESS_MARKER_OPTIONS, Layer
from erario.sources.workspace import coalesce_if_tiny, materialize

log = logging.getLogger(__name__)

CATALOGUE = "place_categories"
LOOKUP = "unit_categories"
UNMATCHED = "unmatched_units"
COVERAGE = "coverage.json"

# Column names in the lookup CSV.
LOOKUP_HEADER = ("SecEjec", "Categoria")

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_lookup_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a generated or manually maintained CSV as an all-string ``unit_categories`` table."""
    schema = ", ".join(f"{name} string" for name in LOOKUP_HEADER)
    return (
        spark.read.options(**_CSV_OPTIONS)
        .csv(path, schema)
        .toDF("sec_ejec", "categoria")
    )


class CategoryFiles:
    """CSV storage for the place catalogue and the unit lookup. Part files are sorted by key."""

    def __init__(self, layer: Layer):
        self.spark = layer.spark
        self.layer = layer

    def catalogue(self) -> DataFrame:
        schema = "ubigeo string, categoria string, location string"
        return (
            self.spark.read.options(**_CSV_OPTIONS)
            .csv(self.layer.path(CATALOGUE), schema)
            .fillna("")
        )

    def lookup(self) -> DataFrame:
        return resolve_unit_categories(
            read_lookup_csv(self.spark, self.layer.path(LOOKUP))
        )

    def match(
        self, income_lines: DataFrame, annex_pages: DataFrame | None = None
    ) -> DataFrame:
        """Return units with an official category, and write the unmatched and coverage reports.

        If ``annex_pages`` is omitted, use the catalogue saved by a previous run.
        """
        if annex_pages is not None:
            self._write(CATALOGUE, build_place_catalogue(annex_pages))
        located_units = materialize(
            crosswalk.locate_units(income_lines, self.catalogue()), "located"
        )
        self._write(UNMATCHED, crosswalk.filter_unmatched(located_units))
        self._report_coverage(coalesce_if_tiny(located_units))
        return crosswalk.filter_matched(located_units)

    def refresh(
        self, income_lines: DataFrame, annex_pages: DataFrame | None = None
    ) -> DataFrame:
        """Rebuild the lookup from the official categories only and return them."""
        official_categories = self.match(income_lines, annex_pages)
        self._write_lookup(official_categories)
        return official_categories

    def merge(self, existing: DataFrame, updates: DataFrame) -> DataFrame:
        """Upsert ``updates`` into ``existing``, write the lookup and return the outcome per unit."""
        merged = materialize(
            crosswalk.merge_categories(existing, updates), "merged-categories"
        )
        self._write_lookup(merged)
        return merged

    def _report_coverage(self, located_units: DataFrame) -> None:
        metrics = crosswalk.compute_coverage(located_units).first().asDict()
        files.write_json(self.spark, f"{self.layer.root}/{COVERAGE}", metrics)
        log.info("%(matched)d of %(units)d municipal units have a category", metrics)

    def _write_lookup(self, categories: DataFrame) -> None:
        self._write(
            LOOKUP, categories.select("sec_ejec", "categoria").toDF(*LOOKUP_HEADER)
        )

    def _write(self, name: str, df: DataFrame) -> None:
        sorted_df = coalesce_if_tiny(df).sort(df.columns[0])
        sorted_df.write.options(**_CSV_OPTIONS, **SUCCESS_MARKER_OPTIONS).csv(
            self.layer.next_path(name)
        )
