"""A storage layer of versioned tables that can be replaced during concurrent reads."""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from erario.sources import files
from erario.sources.tables import Tables

log = logging.getLogger(__name__)

# Write options that force a _SUCCESS marker even if the cluster configuration disables it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

_SUCCESS_MARKER = "_SUCCESS"
_CLEARED_MARKER = "_CLEARED"


class Layer:
    """Tables stored at ``<root>/<table>/v<number>/``; readers see the latest committed version.

    Each write goes to a new version folder and is committed once Spark adds the success marker.
    An interrupted job therefore leaves the previous version in place.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._scans: dict[str, DataFrame] = {}

    def paths(self, pattern: str = "*") -> dict[str, str]:
        """Return the path of each table's current version."""
        current_paths = {}
        for marker_path in files.find_paths(
            self.spark, self.root, f"{pattern}/v*/_[A-Z]*"
        ):
            name, version, marker = marker_path.split("/")
            if marker == _SUCCESS_MARKER:
                current_paths[name] = f"{self.root}/{name}/{version}"
            elif marker == _CLEARED_MARKER:
                current_paths.pop(name, None)
        return current_paths

    def __contains__(self, name: str) -> bool:
        return name in self.paths(name)

    def path(self, name: str) -> str:
        current_paths = self.paths(name)
        if name not in current_paths:
            raise FileNotFoundError(f"There is no table {name} in {self.root}")
        return current_paths[name]

    def next_path(self, name: str) -> str:
        """Return the path for a table's next version. Folders of failed writes are not reused."""
        versions = files.find_paths(self.spark, f"{self.root}/{name}", "v[0-9]*")
        next_version = int(versions[-1][1:]) + 1 if versions else 1
        return files.register_owned_path(f"{self.root}/{name}/v{next_version:08d}")

    def _scan(self, path: str) -> DataFrame:
        if path not in self._scans:
            self._scans[path] = self.spark.read.parquet(path)
        return self._scans[path]

    def read(self, name: str) -> DataFrame:
        return self._scan(self.path(name))

    def tables(self) -> Tables:
        """Return a snapshot of all current tables, unaffected by later writes."""
        paths = self.paths()
        return Tables(
            self.spark, {name: partial(self._scan, paths[name]) for name in paths}
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write a new table version as Snappy Parquet and return a DataFrame that reads it."""
        path = self.next_path(name)
        df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path, compression="snappy")
        log.info("Wrote %s", path)
        self._scans[path] = self.spark.read.schema(df.schema).parquet(path)
        return self._scans[path]

    def clear(self, keep: Iterable[str] = ()) -> None:
        """Soft-delete all tables not in ``keep``. Files remain until retention removes them."""
        for name in self.paths().keys() - keep:
            files.write_text(
                self.spark, f"{self.next_path(name)}/{_CLEARED_MARKER}", ""
            )

    def superseded(self) -> list[str]:
        """List version folders older than their table's latest marker, for a retention job."""
        latest = {}
        for marker_path in files.find_paths(self.spark, self.root, "*/v*/_[A-Z]*"):
            name, latest[name], _ = marker_path.split("/")
        folders = [
            path.split("/") for path in files.find_paths(self.spark, self.root, "*/v*")
        ]
        return [
            f"{self.root}/{name}/{version}"
            for name, version in folders
            if version < latest.get(name, "")
        ]
