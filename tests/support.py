"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from erario.schemas import BRONZE_TABLES, INCOME_LINES, MODULE_COLUMN
from erario.sources.tables import Tables
from erario.statements import build_statement

SOURCE_TABLES = (
    *BRONZE_TABLES,
    "unit_categories",
    "annex_pages",
    "landing_files",
    "manifest_entries",
)


def get_sample_dir(size: str = "sf0.001") -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1."
        )
    return Path(os.environ["TEST_DATA_DIR"]) / size


def load_sample_table(name: str) -> pa.Table:
    return pq.read_table(get_sample_dir() / f"{name}.parquet")


def write_sources(
    output_dir: Path, extra_rows: Mapping[str, list[dict]], *, sample_rows: bool = True
) -> str:
    """Write each source table to Parquet with its extra rows and, optionally, the sample rows."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name in SOURCE_TABLES:
        sample_table = load_sample_table(name)
        extra_table = pa.Table.from_pylist(
            extra_rows.get(name, []), sample_table.schema
        )
        table = (
            pa.concat_tables([sample_table, extra_table])
            if sample_rows
            else extra_table
        )
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def make_string_table(records: list[dict]) -> pa.Table:
    column_names = dict.fromkeys(name for record in records for name in record)
    return pa.Table.from_pylist(
        records, pa.schema([(name, pa.string()) for name in column_names])
    )


def make_string_df(spark: SparkSession, records: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_string_table(records))


def make_df(spark: SparkSession, **columns: list) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def make_tables(spark: SparkSession, **dfs: DataFrame) -> Tables:
    return Tables(spark, {name: lambda name=name: dfs[name] for name in dfs})


def make_income_line(**overrides: str | None) -> dict:
    """Build a raw municipal income line whose join keys match every dimension."""
    defaults = {
        name: "NOMBRE" if name.endswith("_nombre") else "1"
        for name in INCOME_LINES.columns
    }
    return {
        **defaults,
        "ano_doc": "2022",
        "nivel_gobierno_nombre": "GOBIERNOS LOCALES",
        "ejecutora_nombre": "MUNICIPALIDAD DE PRUEBA",
        MODULE_COLUMN: "income_lines_2022",
        **overrides,
    }


def _row_sort_key(row: tuple) -> list[str]:
    return [
        f"{value:.6e}" if isinstance(value, float) else repr(value) for value in row
    ]


def rows(table: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return the rows as tuples, sorted deterministically by their values."""
    records = table.collect() if isinstance(table, DataFrame) else table
    return sorted(map(tuple, records), key=_row_sort_key)


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-9)
    return one == other


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def run_statement(query_name: str, source_dir: str) -> tuple[list[str], list[tuple]]:
    """Run a named query in DuckDB over a directory's Parquet tables and return (columns, rows)."""
    with duckdb.connect() as connection:
        for path in Path(source_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        result = connection.sql(build_statement(query_name))
        return result.columns, result.fetchall()


def assert_matches_statement(
    actual: DataFrame, query_name: str, source_dir: str
) -> None:
    columns, expected = run_statement(query_name, source_dir)
    assert actual.columns == columns, f"{actual.columns} != {columns}"
    assert_same_rows(actual, expected)


def assert_result_types(actual: DataFrame, query_name: str) -> None:
    """Assert that the result schema matches the query's entry in ``result_types.txt``, if any."""
    lines = Path(__file__).with_name("result_types.txt").read_text().splitlines()
    actual_schema = ", ".join(map(" ".join, actual.dtypes))
    expected_schema = dict(line.split(": ") for line in lines[1:]).get(
        query_name, actual_schema
    )
    assert actual_schema == expected_schema, f"{actual_schema} != {expected_schema}"


def get_modification_times(root: str | Path) -> dict[Path, int]:
    """Map each file under ``root``, recursively, to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(root).rglob("*")
        if path.is_file()
    }


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan")[0]
    )


def measure_shuffle(df: DataFrame, metric: str) -> int:
    """Execute the DataFrame and sum a metric, such as ``shuffleBytesWritten``, over its shuffles."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    values_by_exchange = {}
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
        elif name == "ReusedExchange":
            stack.append(node.child())
        elif name == "Exchange":
            values_by_exchange[node.id()] = node.metrics().apply(metric).value()
    return sum(values_by_exchange.values())
