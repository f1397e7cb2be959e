"""Staging: parse bronze text into typed, deduplicated rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import starmap, zip_longest

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, upper, zeroifnull

from erario.functions.text import digest
from erario.operators.repair import conform_to_spec, repair, repaired_sql
from erario.operators.repeats import deduplicate_rows, split_duplicate_candidates
from erario.operators.reshape import union_tables
from erario.schemas import (
    AMOUNT_COLUMNS,
    BRONZE_TABLES,
    INCOME_LINES,
    LANDED_EDITIONS,
    MODULE_COLUMN,
    SURVEY_TABLES,
)
from erario.silver.surveys import clean_editions
from erario.sources.tables import Tables
from erario.sources.workspace import fits_one_task, materialize

log = logging.getLogger(__name__)

# Uppercase keywords that distinguish municipalities from other budget units. An association of
# municipalities (mancomunidad) does not count as a municipality.
LOCAL_LEVEL_KEYWORD = "LOCAL"
MUNICIPALITY_KEYWORD = "MUNICIPALIDAD"
ASSOCIATION_KEYWORD = "MANCOMUNIDAD"

# Distinct income lines rarely match on all of these columns, so duplicate detection parses only these.
_DISCRIMINATING_COLUMNS = (
    *("ano_doc", "mes_doc", "sec_ejec"),
    *("rubro_nombre", "tipo_recurso", "especifica_det_nombre"),
    *AMOUNT_COLUMNS,
)


def is_municipal() -> Column:
    """Return whether an income line belongs to a municipality. The result is never null."""
    government_level = upper("nivel_gobierno_nombre")
    unit_name = upper("ejecutora_nombre")
    has_municipal_name = unit_name.contains(MUNICIPALITY_KEYWORD) & ~unit_name.contains(
        ASSOCIATION_KEYWORD
    )
    return coalesce(
        government_level.contains(LOCAL_LEVEL_KEYWORD) & has_municipal_name, lit(False)
    )


def _clean_records(name: str, raw: DataFrame) -> DataFrame:
    """Conform and repair a bronze table. Missing columns are not added to survey editions."""
    spec = BRONZE_TABLES[name]
    return repair(
        conform_to_spec(raw, spec, add_missing=name not in SURVEY_TABLES), spec
    )


def get_municipal_lines(raw: DataFrame) -> DataFrame:
    """Return repaired municipal income lines, keeping duplicates and the module column."""
    return _clean_records("income_lines", raw).filter(is_municipal())


def clean_table(name: str, raw: DataFrame) -> DataFrame:
    """Return the cleaned rows of a stage table before deduplication."""
    if name == LANDED_EDITIONS:
        return clean_editions(raw)
    cleaned = (
        get_municipal_lines(raw)
        if name == "income_lines"
        else _clean_records(name, raw)
    )
    return cleaned.drop(MODULE_COLUMN)


def build_stage_table(name: str, raw: DataFrame) -> DataFrame:
    """Build a stage table. Repair precedes deduplication so that differently formatted numbers match."""
    if name != "income_lines" or fits_one_task(raw):
        return deduplicate_rows(clean_table(name, raw))
    key_exprs = [
        expr(repaired_sql(column, INCOME_LINES)) for column in _DISCRIMINATING_COLUMNS
    ]
    unique_rows, duplicate_candidates = split_duplicate_candidates(
        conform_to_spec(raw, INCOME_LINES), key_exprs
    )
    return clean_table(name, unique_rows).union(
        clean_table(name, duplicate_candidates).distinct()
    )


def deduplicate_without_names(lines: DataFrame) -> DataFrame:
    """Deduplicate repaired income lines for callers that need only codes and amounts.

    Name columns account for most of the row size but still distinguish lines, so their hash is
    shuffled instead.
    """
    name_columns = [column for column in lines.columns if column.endswith("_nombre")]
    return (
        lines.withColumn("_names", digest(name_columns))
        .drop(*name_columns)
        .distinct()
        .drop("_names")
    )


def stage_income_without_names(raw: DataFrame) -> DataFrame:
    """Return the staged income lines without their name columns."""
    return deduplicate_without_names(clean_table("income_lines", raw))


def get_distinct_income_groups(
    raw: DataFrame, groups: Sequence[Sequence[str]]
) -> DataFrame:
    """Return the distinct values of each column group in one scan of the municipal income lines.

    Each row populates the columns of one group and leaves the others null. That is all a dimension
    needs, and each distinct raw code is parsed once instead of once per line.
    """
    slots = [f"slot_{i}" for i in range(max(map(len, groups)))]

    def build_struct_sql(group_index: int, group: Sequence[str]) -> str:
        slot_values = zip_longest(slots, group, fillvalue="string(NULL)")
        return f"struct({group_index} AS part, {', '.join(f'{value} AS {slot}' for slot, value in slot_values)})"

    def build_column_sql(column: str) -> str:
        slot_by_group = {
            i: group.index(column) for i, group in enumerate(groups) if column in group
        }
        cases = " ".join(
            f"WHEN {i} THEN {slots[slot_index]}"
            for i, slot_index in slot_by_group.items()
        )
        return f"CASE part {cases} END AS {column}"

    lines = conform_to_spec(raw, INCOME_LINES).filter(is_municipal())
    exploded = lines.selectExpr(
        f"inline(array({', '.join(starmap(build_struct_sql, enumerate(groups)))}))"
    )
    columns = dict.fromkeys(column for group in groups for column in group)
    distinct_values = materialize(exploded.distinct(), "outline").selectExpr(
        *map(build_column_sql, columns)
    )
    return repair(distinct_values, INCOME_LINES)


def select_tables_to_stage(bronze: Tables) -> Tables:
    """Select the bronze tables to stage. Survey editions are optional; all others are required."""
    for name in BRONZE_TABLES:
        if name in bronze:
            continue
        if name not in SURVEY_TABLES:
            raise FileNotFoundError(f"Cannot stage without the bronze table {name}")
        log.warning("Skipping %s: there is no such bronze table", name)
    return bronze.only([*BRONZE_TABLES, LANDED_EDITIONS])


def build_stage_report(bronze: Tables, stage: Tables) -> DataFrame:
    """Count each table's bronze rows that were removed as duplicates, filtered out or staged.

    Staging filters out non-municipal income before the shuffle, so those distinct rows are counted
    here, only when the report is requested.
    """

    def count_rows(name: str, df: DataFrame, measure: str) -> DataFrame:
        return df.selectExpr(f"'{name}' AS table_name", f"count(*) AS {measure}")

    income = _clean_records("income_lines", bronze["income_lines"]).drop(MODULE_COLUMN)
    non_municipal_lines = deduplicate_rows(income.filter(~is_municipal()))
    counts = [count_rows("income_lines", non_municipal_lines, "rows_filtered")]
    for name in stage:
        counts += [
            count_rows(name, bronze[name], "rows_in"),
            count_rows(name, stage[name], "rows_out"),
        ]
    measures = ("rows_in", "rows_filtered", "rows_out")
    counts_by_table = union_tables(counts).groupBy("table_name")
    return counts_by_table.agg(
        *[zeroifnull(F.sum(name)).alias(name) for name in measures]
    ).selectExpr(
        "table_name",
        "rows_in",
        "rows_in - rows_filtered - rows_out AS rows_repeated",
        "rows_filtered",
        "rows_out",
    )
