"""Persisted stage tables and the manifest that tracks their inputs."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from erario.plans.changes import UNCHANGED, combine_manifests, detect_stage_changes
from erario.schemas import BRONZE_TABLES
from erario.silver.stage import select_tables_to_stage, build_stage_table
from erario.sources import files
from erario.sources.layer import Layer
from erario.sources.tables import Tables, run_concurrently, create_literal_df

log = logging.getLogger(__name__)

_MANIFEST_FILE = "manifest.json"
_MANIFEST_SCHEMA = """
    entry_name string, row_count bigint, file_size bigint, bronze_row_count_total bigint,
    recorded_at string, inputs string
"""


class StageLayer(Layer):
    """A layer with one stage table per bronze table."""

    def manifest(self) -> DataFrame:
        """Return the manifest, with one entry per stage table. It is empty before the first run."""
        return create_literal_df(self.spark, self._entries(), _MANIFEST_SCHEMA)

    def adopt(self, manifest_df: DataFrame) -> None:
        """Import the stage manifest entries that earlier runs recorded elsewhere."""
        is_stage = (col("layer") == "stage") & col("entry_name").isin(*BRONZE_TABLES)
        stage_entries = (
            manifest_df.filter(is_stage).drop("layer", "source_name").collect()
        )
        self._record([entry.asDict() for entry in stage_entries])

    def build(
        self,
        bronze_tables: Tables,
        bronze_manifest_df: DataFrame,
        input_fingerprints: Mapping[str, str],
        *,
        skip_unchanged: bool = False,
    ) -> list[str]:
        """Write the stage tables and then their manifest; return the names of the rebuilt tables.

        With ``skip_unchanged``, a table is reused if its bronze row count matches the manifest.
        If the manifest also has an ``inputs`` fingerprint, that must match too, which detects
        a redelivery that changes values but not the row count.
        """
        bronze_tables = select_tables_to_stage(bronze_tables)
        self.clear(keep=bronze_tables)
        previous_entries = {entry["entry_name"]: entry for entry in self._entries()}
        change_rows = detect_stage_changes(
            combine_manifests(bronze_manifest_df, self.manifest())
        ).collect()
        changes = {row.stage_name: row for row in change_rows}

        def is_up_to_date(name: str) -> bool:
            has_changed = name in changes and changes[name].status != UNCHANGED
            if has_changed or name not in self or name not in previous_entries:
                return False
            return previous_entries[name].get("inputs") in (
                None,
                input_fingerprints[name],
            )

        tables_to_build = [
            name
            for name in bronze_tables
            if not (skip_unchanged and is_up_to_date(name))
        ]

        def process_table(name: str) -> dict:
            if name in tables_to_build:
                self.write(name, build_stage_table(name, bronze_tables[name]))
            return {
                "entry_name": name,
                "row_count": self.read(name).count(),
                "file_size": files.size(self.spark, self.path(name)),
                "bronze_row_count_total": (
                    changes[name].current_total if name in changes else None
                ),
                "recorded_at": (
                    files.get_timestamp()
                    if name in tables_to_build
                    else previous_entries[name]["recorded_at"]
                ),
                "inputs": input_fingerprints[name],
            }

        if tables_to_build:
            self._record(run_concurrently(self.spark, process_table, bronze_tables))
        log.info(
            "Staged %s",
            ", ".join(tables_to_build) or "nothing: no bronze table changed",
        )
        return tables_to_build

    def _entries(self) -> list[dict]:
        path = f"{self.root}/{_MANIFEST_FILE}"
        return (
            files.read_json(self.spark, path) if files.exists(self.spark, path) else []
        )

    def _record(self, entries: list[dict]) -> None:
        files.write_json(self.spark, f"{self.root}/{_MANIFEST_FILE}", entries)
