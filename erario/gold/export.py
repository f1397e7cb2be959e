"""Export the gold tables for BI tools that require a single Parquet file per table."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from erario.gold.marts import GOLD_TABLES
from erario.sources import files
from erario.sources.single_file import arrow_reaches, merge_parquet_files
from erario.sources.tables import Tables, run_concurrently, create_literal_df
from erario.sources.workspace import fits_one_task

log = logging.getLogger(__name__)

MANIFEST = "manifest.json"
ARCHIVE_FOLDER = "_withdrawn"

_ENTRY_SCHEMA = (
    "table_name string, file_name string, row_count bigint, size_kb double, path string"
)


def _archive_files(
    spark: SparkSession, export_dir: str, file_names: Iterable[str]
) -> None:
    """Move files from a previous export to a hidden archive subdirectory."""
    archive_dir = f"{export_dir}/{ARCHIVE_FOLDER}/{uuid.uuid4().hex}"
    for name in file_names:
        if files.exists(spark, f"{export_dir}/{name}"):
            files.move(spark, f"{export_dir}/{name}", f"{archive_dir}/{name}")


def _write(
    df: DataFrame, source_path: str | None, export_dir: str, file_name: str
) -> int:
    """Write one file and return its row count. Tiny tables avoid the Python worker startup cost."""
    spark = df.sparkSession
    if (
        source_path
        and not fits_one_task(df)
        and arrow_reaches(spark, source_path, export_dir)
    ):
        return merge_parquet_files(spark, source_path, export_dir, file_name)
    observation = Observation()
    files.write_parquet_file(
        df.observe(observation, count("*").alias("rows")), export_dir, file_name
    )
    return observation.get["rows"]


def export_gold(
    gold: Tables,
    export_dir: str,
    *,
    clear: bool = False,
    paths: Mapping[str, str] | None = None,
) -> DataFrame:
    """Write ``<table>.parquet`` for each gold table, then write a manifest and return its entries.

    Each file is replaced atomically, and files for tables that no longer exist are archived.
    With ``clear``, the entire previous export is archived first. Single-file output uses one task
    per table regardless of size; tools that read directories can use the gold tables' stable paths
    instead. Tables listed in ``paths`` are copied from storage column by column, which is much faster.
    """
    spark = gold.spark
    available_tables = gold.only(GOLD_TABLES)
    missing_tables = [name for name in GOLD_TABLES if name not in available_tables]
    for name in missing_tables:
        log.warning("Skipping %s: it is not in the gold layer", name)
    if clear:
        _archive_files(
            spark, export_dir, [MANIFEST, *[f"{name}.parquet" for name in GOLD_TABLES]]
        )

    def export_table(name: str) -> dict:
        file_name = f"{name}.parquet"
        row_count = _write(gold[name], (paths or {}).get(name), export_dir, file_name)
        return {
            "table_name": name,
            "file_name": file_name,
            "row_count": row_count,
            "size_kb": files.size(spark, f"{export_dir}/{file_name}") / 1024,
            "path": f"{export_dir}/{file_name}",
        }

    entries = run_concurrently(spark, export_table, available_tables)
    manifest = {"exported_at": files.get_timestamp(), "tables": entries}
    files.write_json(spark, f"{export_dir}/{MANIFEST}", manifest)
    _archive_files(spark, export_dir, [f"{name}.parquet" for name in missing_tables])
    return create_literal_df(spark, entries, _ENTRY_SCHEMA)
