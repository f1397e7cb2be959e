"""A merge-on-read table for frequent small upserts whose cost does not grow with table history."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from erario.operators.joins import lookup
from erario.operators.reshape import union_tables
from erario.sources import files
from erario.sources.tables import create_literal_df

_HEAD_FILE = "head.json"


class MergedTable:
    """Folders of changed rows, plus a manifest (the head file) listing active ones, oldest first.

    Rows in a later folder replace all earlier rows with the same ``keys``; without keys they are
    appended. A merge commits by replacing the manifest, so reads and writes need no folder listing.
    Whenever a tier reaches ``fan_in`` folders, they are compacted into one in the next tier, so
    after n merges there are about log n folders and each row has been rewritten about log n times.
    Files are sorted by ``clustered_by``, which lets filters on those columns skip most files.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str] = (),
        *,
        clustered_by: Sequence[str] = (),
        fan_in: int = 8,
    ):
        self.spark = spark
        self.root = root
        self._schema = schema
        self._keys = list(keys)
        self._clustered_by = clustered_by
        self._fan_in = fan_in

    def exists(self) -> bool:
        return files.exists(self.spark, f"{self.root}/{_HEAD_FILE}")

    def has_merged(self, batch_id: int) -> bool:
        """Return whether a micro-batch is already committed, as happens when Spark replays it."""
        last_batch_id = self._head()["batch_id"]
        return last_batch_id is not None and last_batch_id >= batch_id

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Return the current rows, optionally restricted to the keys in ``among``."""
        return self._latest(
            [self._scan(folder) for folder in self._head()["folders"]], among
        )

    def merge(self, changes_df: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Merge the changes and return the new folder's rows, which may include compacted ones."""
        folders, tier = self._head()["folders"], 0
        dfs = [union_tables([self._latest([]), changes_df])]
        num_to_compact = self._fan_in - 1
        while [folder["tier"] for folder in folders[-num_to_compact:]] == [
            tier
        ] * num_to_compact:
            dfs = [*map(self._scan, folders[-num_to_compact:]), *dfs]
            folders, tier = folders[:-num_to_compact], tier + 1
        merged_df = self._latest(dfs)
        new_folder = {"name": f"part-{uuid.uuid4().hex}", "tier": tier}
        merged_df = (
            merged_df.sort(*self._clustered_by) if self._clustered_by else merged_df
        )
        merged_df.write.parquet(
            files.register_owned_path(f"{self.root}/{new_folder['name']}")
        )
        manifest = {"batch_id": batch_id, "folders": [*folders, new_folder]}
        files.write_json(self.spark, f"{self.root}/{_HEAD_FILE}", manifest)
        return self._scan(new_folder)

    def superseded(self) -> list[str]:
        """List folders the manifest no longer references. Call only while no merge is running."""
        active_folders = {folder["name"] for folder in self._head()["folders"]}
        all_folders = files.find_paths(self.spark, self.root, "part-*")
        return [
            f"{self.root}/{name}" for name in all_folders if name not in active_folders
        ]

    def _head(self) -> dict:
        if self.exists():
            return files.read_json(self.spark, f"{self.root}/{_HEAD_FILE}")
        return {"batch_id": None, "folders": []}

    def _scan(self, folder: dict) -> DataFrame:
        return self.spark.read.schema(self._schema).parquet(
            f"{self.root}/{folder['name']}"
        )

    def _latest(
        self, dfs: list[DataFrame], among: DataFrame | None = None
    ) -> DataFrame:
        if not dfs:
            return create_literal_df(self.spark, [], self._schema)
        merged_df = union_tables(
            df.withColumn("_age", lit(-i)) for i, df in enumerate(dfs)
        )
        if among is not None:
            # Wrap the keys in a struct to make the join null-safe.
            join_key = struct(*self._keys).alias("_key")
            merged_df = lookup(
                merged_df.select("*", join_key),
                among.select(join_key),
                ["_key"],
                "left_semi",
            )
        if self._keys and len(dfs) > 1:
            min_age = F.min("_age").over(Window.partitionBy(*self._keys))
            merged_df = merged_df.withColumn("_youngest", min_age).filter(
                "_age = _youngest"
            )
        return merged_df.drop("_age", "_youngest", "_key")
