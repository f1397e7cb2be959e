"""Bronze layer storage: loads of string rows, and a manifest that tracks which are current.

Each run writes all its modules as one zstd Parquet dataset, because a directory per module would
create millions of small files. Rows store their cells by position and the manifest stores each
module's header. The manifest is written last, so an interrupted run is never visible to readers,
and a module is replaced by pointing its entry at a newer load. A run writes manifest entries only
for its own modules.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    mode,
    posexplode,
    struct,
    when,
    xxhash64,
)

from erario.bronze import readers
from erario.bronze.readers import DOCUMENT_KEY, MODULE_KEY, READERS
from erario.functions.text import literal_sql, quote_identifier
from erario.operators.joins import lookup, salted_join
from erario.operators.reshape import union_tables
from erario.schemas import BRONZE_TABLES, HEADER_ALIASES, SURVEY, canonical_name
from erario.sources import files
from erario.sources.merged import MergedTable
from erario.sources.tables import create_literal_df
from erario.sources.workspace import (
    materialize,
    materialize_for_size_check,
    limit_partition_size,
)

log = logging.getLogger(__name__)

# Join key between stored rows and their manifest entry.
STORED_KEY = ("load_id", "file_id", "member_name")

# The manifest also holds a receipt row for each processed file, even if it produced no entries.
_MANIFEST_SCHEMA = """
    source_name string, module_name string, file_id bigint, member_name string,
    file_format string, entry_name string, downloaded_at timestamp_ntz, charset string,
    file_size bigint, bronze_table string, load_id string, header array<string>,
    row_count bigint, dropped_rows bigint, null_cells bigint, text_chars bigint,
    recorded_at string, is_receipt boolean
"""
_LOAD_SCHEMA = """
    source_name string, module_name string, file_id bigint, member_name string, line_no bigint,
    document struct<
        file_format string, entry_name string, downloaded_at timestamp_ntz, charset string,
        file_size bigint
    >,
    cells array<string>, null_cells int, text_chars int,
    load_id string, kind string, bronze_table string
"""
_UNREADABLE_FOLDER = f"kind={readers.UNREADABLE}"
_FALLBACK_TABLE = "other"
_MAX_COLUMNS = 10_000


class ExistingModulePolicy(Enum):
    """How an ingest handles a module that is already in the manifest."""

    REPLACE = "replace"
    SKIP = "skip"
    REPLACE_IF_NEWER = "replace_if_newer"


@dataclass(frozen=True)
class IngestResult:
    """The result of one ingest: its manifest entries and any unreadable files."""

    entries: DataFrame
    unreadable: DataFrame


def latest_files(landed: DataFrame) -> DataFrame:
    """Return the latest file id and download time per module and format, without reading content."""
    latest = F.max(struct("downloaded_at", "file_id")).alias("latest")
    keys = [*MODULE_KEY, "file_format"]
    return landed.groupBy(*keys).agg(latest).select(*keys, "latest.*")


def _anti_join_modules(
    left: DataFrame, right: DataFrame, condition: str = "true"
) -> DataFrame:
    """Left anti join on module, format and ``condition``. A null format matches every format."""
    join_condition = expr(
        "one.source_name = other.source_name AND one.module_name = other.module_name"
        f" AND (one.file_format = other.file_format) IS NOT FALSE AND {condition}"
    )
    return left.alias("one").join(right.alias("other"), join_condition, "left_anti")


def _resolve_bronze_table(file_format: str) -> Column:
    """Map a CSV file or member to the bronze table whose name is a prefix of its module name."""
    tables = () if file_format == "json" else BRONZE_TABLES
    matches = [when(col("module_name").startswith(name), name) for name in tables]
    return coalesce(*matches, lit(_FALLBACK_TABLE))


def _exclude_receipts(manifest_rows: DataFrame) -> DataFrame:
    return manifest_rows.filter("is_receipt IS NULL").drop("is_receipt")


def _positions_sql(columns: Sequence[str]) -> str:
    """Build SQL for each column's first index in the canonical ``header``, or -1 if missing."""
    names = ", ".join(literal_sql(canonical_name(name)) for name in columns)
    return f"transform(array({names}), name -> int(array_position(header, name)) - 1)"


def _cells_sql(columns: Sequence[str]) -> list[str]:
    return [
        f"get(cells, at[{index}]) AS {quote_identifier(name)}"
        for index, name in enumerate(columns)
    ]


def canonical_header() -> Column:
    """Normalize a manifest entry's header to the column names used by the bronze tables."""
    aliases = " ".join(
        f"WHEN '{alias}' THEN '{name}'" for alias, name in HEADER_ALIASES.items()
    )
    return expr(
        f"transform(header, name -> CASE lower(name) {aliases} ELSE lower(name) END)"
    )


def _build_manifest_entries(lines: DataFrame) -> DataFrame:
    """Build manifest entries, with statistics computed from the written lines."""
    is_data_row = f"kind = '{readers.ROW}'"
    counts = lines.groupBy("file_id", "member_name").agg(
        expr(f"count_if({is_data_row}) AS row_count"),
        expr(f"count_if(kind = '{readers.MALFORMED}') AS dropped_rows"),
        expr(f"sum(IF({is_data_row}, null_cells, 0)) AS null_cells"),
        expr(f"sum(IF({is_data_row}, text_chars, 0)) AS text_chars"),
    )
    headers = lines.filter(col("kind") == readers.HEADER).selectExpr(
        *DOCUMENT_KEY, "document.*", "bronze_table", "load_id", "cells AS header"
    )
    entries = headers.join(counts, ["file_id", "member_name"])
    return entries.withColumn("recorded_at", lit(files.get_timestamp()))


def _collect_load_ids(entries: DataFrame) -> list[str]:
    """Collect the distinct load ids of manifest entries. There is at most one per ingest run."""
    return [
        row.load_id for row in entries.select("load_id").dropna().distinct().collect()
    ]


class BronzeStore:
    """Ingests landed files into a directory and reads them back by module or by bronze table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._loads = f"{root}/loads"
        self._manifest = MergedTable(
            spark, f"{root}/manifest", _MANIFEST_SCHEMA, MODULE_KEY
        )

    def manifest(self) -> DataFrame:
        """Return one entry per loaded module or archive member; empty before the first ingest."""
        return _exclude_receipts(self._manifest.read())

    def adopt(self, manifest_entries: DataFrame) -> None:
        """Register modules that earlier runs already loaded into the bronze tables."""
        imported = manifest_entries.filter(col("layer") == "bronze").selectExpr(
            "source_name",
            "entry_name",
            "entry_name AS module_name",
            "row_count",
            "file_size",
            "recorded_at",
        )
        manifest = self.manifest()
        join_condition = [
            imported[name].eqNullSafe(manifest[name]) for name in MODULE_KEY
        ]
        self._manifest.merge(imported.join(manifest, join_condition, "left_anti"))

    def ingest(
        self,
        landed: DataFrame,
        formats: Sequence[str] = tuple(READERS),
        if_exists: ExistingModulePolicy = ExistingModulePolicy.REPLACE,
    ) -> IngestResult:
        """Load the latest file of each module and merge the modules into the manifest."""
        files_to_load = latest_files(landed.filter(col("file_format").isin(*formats)))
        files_to_load = materialize_for_size_check(files_to_load, "latest-files")
        if if_exists is not ExistingModulePolicy.REPLACE and self._manifest.exists():
            files_to_load = materialize(
                self._still_to_load(files_to_load, if_exists), "chosen-files"
            )
            if files_to_load.isEmpty():
                return self._outcome(self.manifest(), load_id=None)

        landed = lookup(
            landed, files_to_load.select("file_id"), ["file_id"], "left_semi"
        )
        lines_by_format = {
            name: READERS[name](landed.filter(col("file_format") == name))
            for name in formats
        }
        return self._commit(lines_by_format, files_to_load)

    def read_module(
        self, source_name: str, module_name: str, member_name: str = ""
    ) -> DataFrame:
        """Read one module, or one member of its archive, using its header as the column names."""
        entry_filter = (col("source_name") == source_name) & (
            col("module_name") == module_name
        )
        entry_filter &= col("member_name") == member_name
        entries = self.manifest().filter(entry_filter & isnotnull("load_id"))
        entry = entries.orderBy("file_format").first()
        if entry is None:
            raise KeyError(
                f"No rows are stored for {source_name}/{module_name}/{member_name}"
            )
        rows = self._lines([entry.load_id]).filter(
            (col("kind") == readers.ROW)
            & (col("bronze_table") == entry.bronze_table)
            & (col("file_id") == entry.file_id)
            & (col("member_name") == member_name)
        )
        return rows.select(
            [col("cells")[index].alias(name) for index, name in enumerate(entry.header)]
        )

    def read_table(
        self,
        table: str,
        columns: Sequence[str] | None = None,
        entry_filter: Column | str = "true",
    ) -> DataFrame:
        """Read a bronze table's modules, unioned by column name, with their ``module_name``.

        ``columns`` defaults to every column found in any of the modules. ``entry_filter`` is a
        predicate on their manifest entries.
        """
        table_filter = col("bronze_table") == table
        entries = self.manifest().filter(table_filter).filter(entry_filter)
        columns = self._all_columns(entries) if columns is None else columns
        return self.read_columns(
            entries, columns, ["module_name"], partition=table_filter
        )

    def read_dictionaries(self) -> DataFrame:
        """Read the records of all loaded data dictionaries, with their position in the file."""
        entries = self.manifest().filter(col("file_format") == "json")
        passthrough_columns = [*MODULE_KEY, "int(line_no) AS position"]
        partition = col("bronze_table") == _FALLBACK_TABLE
        return self.read_columns(
            entries, readers.DICTIONARY_COLUMNS, passthrough_columns, partition
        )

    def read_editions(self, entry_filter: Column) -> DataFrame:
        """Read survey rows, each with its module's ``questions`` and the matching ``answers``.

        Fixed columns are matched by name, and ``missing`` lists those absent from a module.
        Every other column is treated as a question and keeps its original name.
        """
        fixed_columns_sql = f"array({', '.join(map(literal_sql, SURVEY.columns))})"
        entries = self.manifest().filter(entry_filter).filter("load_id IS NOT NULL")
        headers = {"spelled": col("header"), "header": canonical_header()}
        question_positions_sql = f"transform(header, (name, at) -> IF(array_contains({fixed_columns_sql}, name), NULL, at))"
        column_mappings = entries.withColumns(headers).selectExpr(
            *STORED_KEY,
            "entry_name",
            f"{_positions_sql(SURVEY.columns)} AS at",
            f"array_except({fixed_columns_sql}, header) AS missing",
            f"array_compact({question_positions_sql}) AS asked",
            "transform(asked, place -> spelled[place]) AS questions",
        )
        missing_year = column_mappings.filter("array_contains(missing, 'anio')")
        count, first_entry_name = missing_year.agg(
            F.count("*"), F.min("entry_name")
        ).first()
        if count:
            log.warning(
                "%d editions have no year column and give no facts: %s",
                count,
                first_entry_name,
            )
        return self.rows_of(column_mappings).selectExpr(
            "module_name",
            *_cells_sql(SURVEY.columns),
            "missing",
            "questions",
            "transform(asked, place -> cells[place]) AS answers",
        )

    def read_columns(
        self,
        entries: DataFrame,
        columns: Sequence[str],
        passthrough_columns: Sequence[str],
        partition: Column | str = "true",
    ) -> DataFrame:
        """Read named columns for the entries. Headers are resolved once per module, not per row."""
        column_mappings = entries.withColumn("header", canonical_header()).selectExpr(
            *STORED_KEY, "downloaded_at", f"{_positions_sql(columns)} AS at"
        )
        return self.rows_of(column_mappings, partition).selectExpr(
            *passthrough_columns, *_cells_sql(columns)
        )

    def rows_of(
        self, entries: DataFrame, partition: Column | str = "true"
    ) -> DataFrame:
        """Join stored rows, as ``cells``, to ``entries`` on ``STORED_KEY``, keeping entry columns."""
        rows = self._lines(_collect_load_ids(entries)).filter(
            col("kind") == readers.ROW
        )
        return salted_join(rows.filter(partition), entries, STORED_KEY, "inner")

    def signatures(self, table: Column | str = "bronze_table") -> dict[str, int]:
        """Return a fingerprint per table that changes whenever one of its loaded modules does.

        ``table`` is a low-cardinality expression that maps a manifest entry to its target table,
        or to null if it has none. Tables without loaded modules are omitted.
        """
        if not self._manifest.exists():
            return {}
        entry_hash = xxhash64(*DOCUMENT_KEY, "downloaded_at", "row_count", "text_chars")
        entries = self.manifest().filter("load_id IS NOT NULL")
        return dict(entries.groupBy(table).agg(bit_xor(entry_hash)).dropna().collect())

    def superseded(self) -> list[str]:
        """List obsolete manifest parts and unreferenced loads. Do not call during an ingest."""
        load_paths = {
            f"{self._loads}/{name}"
            for name in files.find_paths(self.spark, self._loads, "*=*")
        }
        unreferenced = load_paths - set(
            map(self._load_folder, _collect_load_ids(self.manifest()))
        )
        return [*self._manifest.superseded(), *sorted(unreferenced)]

    def _still_to_load(
        self, candidates: DataFrame, if_exists: ExistingModulePolicy
    ) -> DataFrame:
        """Exclude modules skipped by the policy and files no newer than one already processed."""
        existing = self._manifest.read(among=candidates)
        not_newer = (
            "(one.downloaded_at, one.file_id) <= (other.downloaded_at, other.file_id)"
        )
        should_skip = (
            "other.is_receipt IS NULL"
            if if_exists is ExistingModulePolicy.SKIP
            else "false"
        )
        return _anti_join_modules(
            candidates, existing, f"({should_skip} OR {not_newer})"
        )

    def _commit(
        self, lines_by_format: Mapping[str, DataFrame], modules: DataFrame
    ) -> IngestResult:
        """Write a load, then upsert the manifest entries for its modules."""
        lines = union_tables(
            lines.withColumn("bronze_table", _resolve_bronze_table(file_format))
            for file_format, lines in lines_by_format.items()
        ).selectExpr(
            "*",
            "size(filter(cells, cell -> cell IS NULL)) AS null_cells",
            "length(concat_ws('', cells)) AS text_chars",
        )
        load_id = uuid.uuid4().hex
        partition_columns = ["kind", "bronze_table"]
        path = files.register_owned_path(self._load_folder(load_id))
        with limit_partition_size(lines):
            sorted_lines = lines.sortWithinPartitions(
                *partition_columns, "file_id", "member_name", "line_no"
            )
            sorted_lines.write.parquet(
                path, partitionBy=partition_columns, compression="zstd"
            )
        updates = [
            _anti_join_modules(self._manifest.read(among=modules), modules),
            _build_manifest_entries(self._lines([load_id])),
            modules.withColumn("is_receipt", lit(True)),
        ]
        return self._outcome(
            _exclude_receipts(self._manifest.merge(union_tables(updates))), load_id
        )

    def _load_folder(self, load_id: str | None) -> str:
        return f"{self._loads}/load_id={load_id}"

    def _outcome(self, manifest: DataFrame, load_id: str | None) -> IngestResult:
        unreadable_path = f"{self._load_folder(load_id)}/{_UNREADABLE_FOLDER}"
        if files.exists(self.spark, unreadable_path):
            log.warning(
                "Some files could not be read and were not loaded; see %s",
                unreadable_path,
            )
        entries = manifest.filter(col("load_id") == lit(load_id))
        unreadable = self._lines([load_id] if load_id else []).filter(
            col("kind") == readers.UNREADABLE
        )
        return IngestResult(
            entries, unreadable.select(*MODULE_KEY, "file_id", "document.file_format")
        )

    def _lines(self, load_ids: Sequence[str]) -> DataFrame:
        if not load_ids:
            return create_literal_df(self.spark, [], _LOAD_SCHEMA)
        reader = self.spark.read.schema(_LOAD_SCHEMA).option("basePath", self._loads)
        return reader.parquet(*map(self._load_folder, load_ids))

    def _all_columns(self, entries: DataFrame) -> list[str]:
        names = entries.select(posexplode(canonical_header()).alias("position", "name"))
        modal_positions = names.groupBy("name").agg(
            mode("position", True).alias("usual")
        )
        column_rows = modal_positions.orderBy("usual", "name").take(_MAX_COLUMNS + 1)
        if len(column_rows) > _MAX_COLUMNS:
            raise ValueError(
                f"The modules have over {_MAX_COLUMNS} columns; name those to read"
            )
        return [row.name for row in column_rows]
