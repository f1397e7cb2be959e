"""Ingest jobs that each load a data directory's ``landing_files`` table into a new bronze store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from erario.bronze import inventory
from erario.bronze.readers import MODULE_KEY
from erario.bronze.redelivery import compare_redeliveries
from erario.bronze.store import BronzeStore, ExistingModulePolicy
from erario.operators.reshape import union_tables
from erario.schemas import BRONZE_TABLES, INCOME_LINES
from erario.sources.tables import read_tables
from erario.sources.workspace import allocate_temp_path


def _create_store(spark: SparkSession) -> BronzeStore:
    return BronzeStore(spark, allocate_temp_path(spark, "bronze"))


def _read_landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_tables(spark, data_dir)["landing_files"]


def bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each module's latest CSV file and return its ingest statistics."""
    return (
        _create_store(spark)
        .ingest(_read_landing_files(spark, data_dir), ["csv"])
        .entries.selectExpr(
            *MODULE_KEY,
            "file_id",
            "charset",
            "size(header) AS column_count",
            "row_count",
            "dropped_rows",
            "null_cells",
            "text_chars",
        )
    )


def bronze_zip_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the CSV members of each module's latest archive and report corrupt archives."""
    result = _create_store(spark).ingest(_read_landing_files(spark, data_dir), ["zip"])
    loaded = result.entries.selectExpr(
        *MODULE_KEY,
        "member_name",
        "'loaded' AS status",
        "entry_name AS table_name",
        "size(header) AS column_count",
        "row_count",
        "dropped_rows",
    )
    return union_tables(
        [loaded, result.unreadable.selectExpr(*MODULE_KEY, "'unreadable' AS status")]
    )


def bronze_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each module's latest JSON data dictionary and return the stored records."""
    store = _create_store(spark)
    store.ingest(_read_landing_files(spark, data_dir), ["json"])
    return store.read_dictionaries()


def bronze_ingest_skip_existing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only the CSV modules missing from ``manifest_entries``; return the merged manifest."""
    store = _create_store(spark)
    tables = read_tables(spark, data_dir)
    store.adopt(tables["manifest_entries"])
    store.ingest(tables["landing_files"], ["csv"], ExistingModulePolicy.SKIP)
    action = "IF(load_id IS NULL, 'kept', 'loaded') AS action"
    return store.manifest().selectExpr(*MODULE_KEY, action, "row_count")


def landing_income_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the income modules and union them by column name, allowing for differing schemas."""
    store = _create_store(spark)
    is_income = col("module_name").startswith("income_lines")
    store.ingest(_read_landing_files(spark, data_dir).filter(is_income), ["csv"])
    return store.read_table("income_lines", [*INCOME_LINES.columns, "observacion"])


def module_redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows added and removed between each module's last two downloads."""
    return compare_redeliveries(_read_landing_files(spark, data_dir))


def landing_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift between newly landed CSV modules and their bronze tables."""
    store = _create_store(spark)
    tables = read_tables(spark, data_dir)
    store.ingest(tables["landing_files"], ["csv"])
    return inventory.schema_drift(store.manifest(), tables.only(BRONZE_TABLES))


def bronze_table_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return column, row, file and byte counts for every bronze table."""
    return inventory.table_sizes(
        read_tables(spark, data_dir).only(BRONZE_TABLES), data_dir
    )
