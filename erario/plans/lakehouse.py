"""A lakehouse under one root directory, with methods to build each layer or run them all."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from erario.bronze.readers import READERS
from erario.bronze.store import BronzeStore, ExistingModulePolicy, IngestResult
from erario.categories.lookup_files import LOOKUP, CategoryFiles, read_lookup_csv
from erario.gold.export import ARCHIVE_FOLDER, export_gold
from erario.gold.marts import write_gold
from erario.operators.repair import conform_to_spec
from erario.operators.reshape import union_tables
from erario.plans.staging import StageLayer
from erario.quality.modules import ModuleReports
from erario.quality.reports import QualityReports
from erario.quality.rules import CRITERIA
from erario.schemas import BRONZE_TABLES, LANDED_EDITIONS, MODULE_COLUMN, SURVEY_TABLES
from erario.silver.star import StarSchema, write_star
from erario.silver.units import UnitMode, resolve_unit_categories
from erario.sources import files, workspace
from erario.sources.layer import Layer
from erario.sources.published import PublishedLayer, get_checksums
from erario.sources.tables import (
    Tables,
    run_concurrently,
    create_literal_df,
    read_tables,
)

log = logging.getLogger(__name__)

_CATEGORY_SCHEMA = "sec_ejec string, categoria string"


class Lakehouse:
    """The layers under ``root``, built from the Parquet tables in ``source_dir``.

    The source directory holds the existing bronze tables, new downloads in ``landing_files``, and
    the manually maintained ``unit_categories`` as Parquet or CSV. It is never modified.

    Landed CSV modules are appended to the bronze table whose name is a prefix of theirs, as are
    archive members if ``zip_modules`` is set. With ``survey_editions``, each module of the
    ``survey`` source is instead a separate edition, and its new questions are added to the mart.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_dir: str,
        root: str,
        *,
        zip_modules: bool = True,
        survey_editions: bool = False,
    ):
        self.spark = spark
        self.source_dir = source_dir
        self.bronze = BronzeStore(spark, f"{root}/bronze")
        self.quality = QualityReports(spark, f"{root}/quality")
        self.module_quality = ModuleReports(Layer(spark, f"{root}/quality/modules"))
        self.categories = CategoryFiles(Layer(spark, f"{root}/categories"))
        self.stage = StageLayer(spark, f"{root}/stage")
        self.silver = PublishedLayer(spark, f"{root}/silver")
        self.gold = PublishedLayer(spark, f"{root}/gold")
        self.export_dir = f"{root}/export"

        # Map each manifest entry to its target stage table, or null if it has none.
        is_eligible = col("file_format").isin(
            ["csv", "zip"] if zip_modules else ["csv"]
        )
        is_edition = lit(survey_editions) & (col("source_name") == "survey")
        self._feeds = when(is_eligible & is_edition, LANDED_EDITIONS).when(
            is_eligible & col("bronze_table").isin(*BRONZE_TABLES), col("bronze_table")
        )

    def run(
        self,
        mode: UnitMode | str,
        landing_df: DataFrame | None = None,
        *,
        incremental: bool = False,
        clear: bool = False,
    ) -> DataFrame:
        """Build every layer in order and return the export manifest. A failure stops the run.

        An incremental run loads only new modules and rebuilds only the affected tables.
        """
        mode = UnitMode(mode)
        self.ingest(landing_df, skip_existing=incremental)
        self.profile_all(skip_existing=incremental)
        self.build_silver(mode, clear=clear, skip_unchanged=incremental)
        self.build_gold(clear=clear, skip_unchanged=incremental)
        return self.export(clear=clear)

    def sources(self) -> Tables:
        """Return the tables currently in the source directory."""
        return read_tables(self.spark, self.source_dir)

    def adopt_manifests(self, manifest_df: DataFrame) -> None:
        """Import the bronze and stage manifests that earlier runs recorded elsewhere."""
        self.bronze.adopt(manifest_df)
        self.stage.adopt(manifest_df)

    def ingest(
        self,
        landing_df: DataFrame | None = None,
        *,
        skip_existing: bool = False,
        formats: Sequence[str] = tuple(READERS),
    ) -> IngestResult:
        """Load landing files into bronze, defaulting to those in the source directory."""
        landing_df = (
            self.sources()["landing_files"] if landing_df is None else landing_df
        )
        existing_policy = (
            ExistingModulePolicy.SKIP if skip_existing else ExistingModulePolicy.REPLACE
        )
        result = self.bronze.ingest(landing_df, formats, existing_policy)
        if "zip" in formats:
            unused_count, example_name = (
                self.unused_members().agg(count("*"), F.min("entry_name")).first()
            )
            if unused_count:
                log.warning(
                    "%d archive members feed no stage table, such as %s",
                    unused_count,
                    example_name,
                )
        return result

    def unused_members(self) -> DataFrame:
        """Return the manifest entries of archive members that have no target stage table."""
        return self.bronze.manifest().filter(
            (col("file_format") == "zip") & self._feeds.isNull()
        )

    def bronze_tables(self) -> Tables:
        """Return the source directory's bronze tables unioned with the ingested modules."""
        sources = self.sources()
        module_signatures = self.bronze.signatures(self._feeds)

        def build_table(name: str) -> DataFrame:
            if name not in module_signatures:
                return sources[name]
            if name == LANDED_EDITIONS:
                return self.bronze.read_editions(self._feeds == name)
            spec, source_dfs = BRONZE_TABLES[name], []
            columns = None if name in SURVEY_TABLES else spec.columns
            if name in sources:
                source_dfs.append(
                    conform_to_spec(
                        sources[name], spec, add_missing=name not in SURVEY_TABLES
                    )
                )
                columns = source_dfs[0].drop(MODULE_COLUMN).columns
            modules_df = self.bronze.read_table(name, columns, self._feeds == name)
            modules_df = (
                modules_df if name == "income_lines" else modules_df.drop(MODULE_COLUMN)
            )
            # Materialize because profiling and staging scan the table several times, and each
            # scan would otherwise join all landed rows to their headers again.
            return union_tables(
                [
                    *source_dfs,
                    workspace.materialize_for_size_check(modules_df, "modules"),
                ]
            )

        table_names = [
            name
            for name in BRONZE_TABLES
            if name in sources or name in module_signatures
        ]
        table_names += module_signatures.keys() & {LANDED_EDITIONS}
        return Tables(
            self.spark, {name: partial(build_table, name) for name in table_names}
        )

    def profile(
        self, *, skip_existing: bool = False, enlarged: bool = True
    ) -> list[str]:
        """Write quality reports for the bronze tables and return the names of those profiled.

        With ``enlarged``, ingested modules are included; otherwise only source data is profiled.
        """
        if enlarged:
            tables = self.bronze_tables()
            fingerprints = self._inputs()
        else:
            tables = self.sources()
            fingerprints = {name: self._signature(name) for name in BRONZE_TABLES}
        tables = tables.only(BRONZE_TABLES)
        return self.quality.profile(
            tables, skip_existing=skip_existing, inputs=fingerprints
        )

    def profile_all(
        self, *, skip_existing: bool = False, enlarged: bool = True
    ) -> DataFrame:
        """Profile each bronze table, module, archive member and data dictionary separately.

        Write an overall summary and return all quality scores.
        """
        jobs = [
            partial(self.profile, skip_existing=skip_existing, enlarged=enlarged),
            partial(
                self.module_quality.profile, self.bronze, skip_existing=skip_existing
            ),
        ]
        with workspace.step(self.spark):
            run_concurrently(self.spark, lambda job: job(), jobs)
        table_scores_df = self.quality.score_sheet().withColumns(
            {"kind": lit("table"), "module_name": col("table_name")}
        )
        scores_df = union_tables([table_scores_df, self.module_quality.read()]).select(
            *("kind", "source_name", "module_name"),
            when(col("kind") == "zip", col("member_name")).alias("member_name"),
            *("row_count", "column_count", *CRITERIA, "overall_score", "passed"),
        )
        summary = scores_df.selectExpr(
            "count(*) AS tables_profiled",
            "count_if(passed) AS tables_passed",
            "count_if(NOT passed) AS tables_failed",
            "avg(overall_score) AS average_score",
        ).first()
        files.write_json(
            self.spark, f"{self.quality.folder}/summary_all.json", summary.asDict()
        )
        return scores_df

    def update_categories(self) -> DataFrame:
        """Merge the annex's categories into the lookup used by subsequent legacy-mode builds."""
        existing_df = self._lookups().get(
            LOOKUP, create_literal_df(self.spark, [], _CATEGORY_SCHEMA)
        )
        income_lines_df = self.bronze_tables()["income_lines"]
        official_df = self.categories.match(
            income_lines_df, self.sources().get("annex_pages")
        )
        return self.categories.merge(resolve_unit_categories(existing_df), official_df)

    def build_stage(self, *, skip_unchanged: bool = False) -> list[str]:
        """Write the stage tables and their manifest; return the names of the rebuilt tables."""
        bronze_tables = self.bronze_tables()
        manifest_df = self.bronze.manifest()
        return self.stage.build(
            bronze_tables, manifest_df, self._inputs(), skip_unchanged=skip_unchanged
        )

    def build_star(
        self, mode: UnitMode | str, *, clear: bool = False, skip_unchanged: bool = False
    ) -> list[str]:
        """Publish the 15 dimensions and 3 facts in one step; return the names of changed tables.

        With ``skip_unchanged``, only tables whose inputs changed are built. ``clear`` overrides it.
        """
        star = StarSchema(self.stage.tables(), self._lookups(), mode)
        inputs = self.stage.paths()
        if star.mode is UnitMode.LEGACY:
            path = self._category_csv()
            inputs[LOOKUP] = f"{path}/{self._signature(LOOKUP, path)}"
        write_tables = partial(write_star, star, inputs)
        return self.silver.rebuild(write_tables, reuse=skip_unchanged and not clear)

    def build_silver(
        self, mode: UnitMode | str, *, clear: bool = False, skip_unchanged: bool = False
    ) -> list[str]:
        """Build the stage tables, then the star schema; return the rebuilt stage table names."""
        mode = UnitMode(mode)
        rebuilt_tables = self.build_stage(skip_unchanged=skip_unchanged)
        self.build_star(mode, clear=clear, skip_unchanged=skip_unchanged)
        return rebuilt_tables

    def build_gold(
        self, *, clear: bool = False, skip_unchanged: bool = False
    ) -> list[str]:
        """Publish the gold tables from stored silver; return the names of changed tables.

        ``clear`` and ``skip_unchanged`` behave as in ``build_star``.
        """
        if not (silver_manifest := self.silver.record()):
            raise FileNotFoundError(
                f"There is no finished silver layer at {self.silver.root}"
            )
        write_tables = partial(
            write_gold, self.silver.tables(), get_checksums(silver_manifest)
        )
        return self.gold.rebuild(write_tables, reuse=skip_unchanged and not clear)

    def export(self, *, clear: bool = False) -> DataFrame:
        """Export the gold tables for a BI tool and return the export manifest."""
        if not (gold_tables := self.gold.tables()):
            raise FileNotFoundError(
                f"There is no finished gold layer at {self.gold.root}"
            )
        return export_gold(
            gold_tables, self.export_dir, clear=clear, paths=self.gold.paths()
        )

    def superseded(self) -> list[str]:
        """List the directories that no current table references. Do not call during a build."""
        stores = [self.bronze, self.module_quality.layer, self.categories.layer]
        stores += [self.stage, self.silver, self.gold]
        archived_exports = files.find_paths(
            self.spark, self.export_dir, f"{ARCHIVE_FOLDER}/*"
        )
        return [
            *(path for store in stores for path in store.superseded()),
            *(f"{self.export_dir}/{folder}" for folder in archived_exports),
        ]

    def free_superseded(self) -> list[str]:
        """Delete superseded directories written by this process; return those from earlier ones.

        The library only deletes what it created. The rest can be removed by a retention job.
        """
        return files.delete_owned_paths(self.spark, self.superseded())

    def _category_csv(self) -> str | None:
        """Return the unit lookup CSV path, if any, preferring the updated copy over the source."""
        source_csv = f"{self.source_dir}/{LOOKUP}.csv"
        fallback = source_csv if files.exists(self.spark, source_csv) else None
        return self.categories.layer.paths().get(LOOKUP, fallback)

    def _lookups(self) -> Tables:
        if path := self._category_csv():
            return Tables(
                self.spark, {LOOKUP: partial(read_lookup_csv, self.spark, path)}
            )
        return self.sources()

    def _inputs(self) -> dict[str, str]:
        """Return a fingerprint of each bronze table's source files and ingested modules."""
        module_signatures = self.bronze.signatures(self._feeds)
        return {
            name: f"{self._signature(name)}/{module_signatures.get(name)}"
            for name in BRONZE_TABLES
        }

    def _signature(self, table_name: str, path: str | None = None) -> str | None:
        path = path or f"{self.source_dir}/{table_name}.parquet"
        return (
            files.get_fingerprint(self.spark, path)
            if files.exists(self.spark, path)
            else None
        )
