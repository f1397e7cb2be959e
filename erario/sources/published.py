"""A layer whose tables have fixed paths and are published atomically."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnull, xxhash64

from erario.functions.text import quote_identifier
from erario.sources import files, workspace
from erario.sources.tables import Tables

log = logging.getLogger(__name__)

_BUILD_MANIFEST_FILE = "_build.json"
_VERSIONS_FOLDER = "_versions"
_VERSION_MARKER_PREFIX = "_version-"


class PublishedLayer:
    """Tables at ``<root>/<table>``, where any Parquet reader finds exactly their current rows.

    A build stages drafts under ``_versions`` and then replaces the ``_build.json`` manifest, which
    lists the version of every table. That step is the atomic commit: this class resolves tables
    through the manifest, so a build that fails earlier changes nothing. Each new version is then
    swapped into its fixed path by renaming. If that is interrupted, the next build completes it.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._schemas: dict[str, Any] = {}

    def record(self) -> dict[str, dict]:
        """Return each published table's manifest entry: ``version``, ``inputs``, ``checksum``."""
        path = f"{self.root}/{_BUILD_MANIFEST_FILE}"
        return (
            files.read_json(self.spark, path)["tables"]
            if files.exists(self.spark, path)
            else {}
        )

    def paths(self) -> dict[str, str]:
        return self._paths(self.record())

    def path(self, name: str) -> str:
        if name not in (paths := self.paths()):
            raise FileNotFoundError(f"There is no table {name} in {self.root}")
        return paths[name]

    def tables(self) -> Tables:
        """Return the last committed build's tables. Read them before the next one is published."""
        manifest = self.record()

        def read_table(name: str, path: str) -> DataFrame:
            schema = self._schemas.get(manifest[name]["version"])
            return self.spark.read.load(path, "parquet", schema)

        paths = self._paths(manifest)
        return Tables(
            self.spark, {name: partial(read_table, name, paths[name]) for name in paths}
        )

    def read(self, name: str) -> DataFrame:
        return self.tables()[name]

    def register_views(self, prefix: str = "") -> None:
        """Register every table as a temporary SQL view that also reflects later builds."""
        for name in self.record():
            source = f"parquet.{quote_identifier(f'{self.root}/{name}')}"
            self.spark.sql(
                f"CREATE OR REPLACE TEMP VIEW {prefix}{name} AS SELECT * FROM {source}"
            )

    def rebuild(
        self, write_tables: Callable[[Build], None], *, reuse: bool = False
    ) -> list[str]:
        """Publish the tables that ``write_tables`` adds to a build and return those that changed.

        Omitted tables are unpublished. With ``reuse``, a table keeps its current version if its
        inputs or its row checksum match the manifest.
        """
        self._settle()
        old_entries = self.record()
        build = Build(self, old_entries if reuse else {})
        with workspace.step(self.spark):
            write_tables(build)
        new_entries = dict(sorted(build.entries.items()))
        if new_entries != old_entries:
            manifest = {"built_at": files.get_timestamp(), "tables": new_entries}
            files.write_json(
                self.spark, f"{self.root}/{_BUILD_MANIFEST_FILE}", manifest
            )
            self._settle()
        old_versions = {entry["version"] for entry in old_entries.values()}
        return [
            name
            for name, entry in new_entries.items()
            if entry["version"] not in old_versions
        ]

    def write_draft(self, name: str, df: DataFrame) -> tuple[str, DataFrame]:
        """Stage an unpublished version; return its ID and a DataFrame that reads it."""
        version = uuid.uuid4().hex
        path = files.register_owned_path(
            f"{self.root}/{_VERSIONS_FOLDER}/{name}/{version}"
        )
        df.write.parquet(path, compression="snappy")
        files.write_text(self.spark, f"{path}/{_VERSION_MARKER_PREFIX}{version}", "")
        self._schemas[version] = df.schema
        return version, self.spark.read.schema(df.schema).parquet(path)

    def stored_bytes(self, name: str) -> int:
        """Return the total size in bytes of all versions of a table."""
        folders = [f"{self.root}/{name}", f"{self.root}/{_VERSIONS_FOLDER}/{name}"]
        return sum(
            files.size(self.spark, path)
            for path in folders
            if files.exists(self.spark, path)
        )

    def superseded(self) -> list[str]:
        """List replaced versions and drafts of aborted builds. Do not call during a build."""
        folders = files.find_paths(self.spark, self.root, f"{_VERSIONS_FOLDER}/*/*")
        return sorted(
            {f"{self.root}/{folder}" for folder in folders} - {*self.paths().values()}
        )

    def _in_place(self) -> dict[str, str]:
        """Return the version currently stored at each table's fixed path."""
        markers = files.find_paths(
            self.spark, self.root, f"*/{_VERSION_MARKER_PREFIX}*"
        )
        return dict(marker.split(f"/{_VERSION_MARKER_PREFIX}") for marker in markers)

    def _paths(self, manifest: dict[str, dict]) -> dict[str, str]:
        current_versions = self._in_place()
        return {
            name: (
                f"{self.root}/{name}"
                if current_versions.get(name) == entry["version"]
                else f"{self.root}/{_VERSIONS_FOLDER}/{name}/{entry['version']}"
            )
            for name, entry in manifest.items()
        }

    def _settle(self) -> None:
        """Reconcile the fixed paths with the manifest, archiving any superseded versions."""
        current_versions = self._in_place()
        target_versions = {
            name: entry["version"] for name, entry in self.record().items()
        }
        for name in current_versions.keys() | target_versions.keys():
            if current_versions.get(name) == target_versions.get(name):
                continue
            table_path = f"{self.root}/{name}"
            versions_path = f"{self.root}/{_VERSIONS_FOLDER}/{name}"
            if name in current_versions:
                files.move(
                    self.spark, table_path, f"{versions_path}/{current_versions[name]}"
                )
            if name in target_versions:
                files.move(
                    self.spark, f"{versions_path}/{target_versions[name]}", table_path
                )
                log.info("Published %s", table_path)


class Build:
    """Tables staged for a layer's next commit. Call ``is_due`` for each, and write it if true."""

    def __init__(self, layer: PublishedLayer, reusable_entries: dict[str, dict]):
        self.entries: dict[str, dict] = {}
        self._layer = layer
        self._reusable = reusable_entries
        self._published = layer.tables()
        self._drafts: dict[str, DataFrame] = {}

    def is_due(self, name: str, inputs: dict[str, Any]) -> bool:
        """Record a table's inputs and return whether it needs to be rebuilt."""
        previous_entry = self._reusable.get(name, {})
        self.entries[name] = {**previous_entry, "inputs": inputs}
        return previous_entry.get("inputs") != inputs

    def write(self, name: str, df: DataFrame) -> DataFrame:
        columns = list(map(quote_identifier, df.columns))
        observation = Observation()
        row_hash = xxhash64(*columns, *map(isnull, columns)).cast("decimal(20, 0)")
        observed_df = df.observe(observation, F.sum(row_hash).alias("checksum"))
        version, self._drafts[name] = self._layer.write_draft(name, observed_df)
        checksum = str(observation.get["checksum"])
        if checksum != self.entries[name].get("checksum"):
            self.entries[name] |= {"version": version, "checksum": checksum}
        return self._drafts[name]

    def read(self, name: str) -> DataFrame:
        return self._drafts[name] if name in self._drafts else self._published[name]


def get_checksums(entries: dict[str, dict]) -> dict[str, str]:
    """Return each table's checksum, so downstream tables track inputs by content, not version."""
    return {name: entry["checksum"] for name, entry in entries.items()}
