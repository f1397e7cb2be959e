"""Data quality checks for the eight criteria, computed over any number of tables at once.

Value-level checks run on per-column value counts. These take a single scan regardless of the number
of columns and rules, and each rule is evaluated once per distinct value instead of once per cell.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, expr, row_number

from erario.functions.measures import percent
from erario.functions.numbers import parse_number_sql
from erario.functions.text import (
    literal_sql,
    pack_columns,
    value_at_sql,
    quote_identifier,
)
from erario.operators.repeats import count_distinct_rows
from erario.operators.reshape import unpivot_cells, union_tables
from erario.quality import rules
from erario.quality.rules import ColumnRole, Rule

NamedTables = Mapping[str, DataFrame]
COLUMN_KEY = ("table_name", "column_name")

# Scale factors that keep squares from underflowing or overflowing. Powers of two divide exactly.
EXTREME_SCALES = (f"{2.0**-600}D", f"{2.0**600}D")


def scale_sql(value_sql: str) -> str:
    """Return a SQL aggregate for the factor to divide values by before summing their squares."""
    (small, large), max_abs = EXTREME_SCALES, f"max(abs({value_sql}))"
    return f"CASE WHEN {max_abs} < 1e-100 THEN {small} WHEN {max_abs} > 1e100 THEN {large} ELSE 1 END"


@dataclass(frozen=True)
class ValueCounts:
    """Value counts of ``(table, column)`` pairs, as ``rows`` of ``(column_index, value, cells)``.

    Every column has a null-value row with a count of 0, even if its table is empty. Checks on the
    same counts reuse one shuffle, as long as none of them filters on index or value alone.
    """

    rows: DataFrame
    columns: Sequence[tuple[str, str]]

    @classmethod
    def of(cls, tables: NamedTables, *roles: ColumnRole) -> ValueCounts:
        dfs, columns = [], []
        for name, df in tables.items():
            selected = [
                column for column in df.columns if any(role(column) for role in roles)
            ]
            if selected:
                cells = unpivot_cells(
                    df.select(pack_columns(selected).alias("cells")), [], "cells"
                )
                dfs.append(
                    cells.selectExpr(f"column_index + {len(columns)} AS at", "value")
                )
                columns += [(name, column) for column in selected]
        indexes = df.sparkSession.range(len(columns), numPartitions=1)
        dfs.append(indexes.selectExpr("int(id) AS at", "string(NULL) AS value"))
        grouped = union_tables(dfs).groupBy(col("at").alias("column_index"), "value")
        return cls(grouped.agg(count("value").alias("cells")), columns)

    def has_role_sql(self, role: ColumnRole) -> str:
        indexes = [str(i) for i, (_, column) in enumerate(self.columns) if role(column)]
        return f"column_index IN ({', '.join(indexes)})" if indexes else "false"

    def names_sql(self) -> list[str]:
        return [
            f"{value_at_sql((pair[i] for pair in self.columns), 'column_index')} AS {name}"
            for i, name in enumerate(COLUMN_KEY)
        ]


def run_value_checks(counts: ValueCounts, value_rules: Sequence[Rule]) -> DataFrame:
    """Count the passing non-null values per column and rule, omitting all-null columns."""
    result_exprs = []
    for rule in value_rules:
        has_role = counts.has_role_sql(rule.role)
        ok_count = f"sum(IF({has_role}, IF({rule.condition}, cells, 0), 0))"
        is_reported = (
            f"{has_role} AND sum(cells) > {ok_count if rule.only_when_broken else 0}"
        )
        result_exprs.append(
            f"struct('{rule.criterion}' AS criterion, '{rule.check_name}' AS check_name,"
            f" sum(cells) AS total, {ok_count} AS ok, {is_reported} AS shown)"
        )
    return (
        counts.rows.groupBy("column_index")
        .agg(expr(f"array({', '.join(result_exprs)}) AS outcomes"))
        .selectExpr(*counts.names_sql(), "inline_outer(outcomes)")
        .filter("shown")
        .drop("shown")
        .withColumn("score", percent("ok", "total", if_empty=100))
    )


def find_out_of_range_years(year_counts: ValueCounts) -> DataFrame:
    """Return the first out-of-range year values, in sort order, for each column that has any."""
    in_range = rules.leading_int_in_range_sql("value", rules.TIMELY_YEARS)
    position = row_number().over(Window.partitionBy("column_index").orderBy("value"))
    return (
        year_counts.rows.filter(f"IF(NOT {in_range}, cells, 0) > 0")
        .withColumn("position", position)
        .filter(col("position") <= rules.MAX_VIOLATION_SAMPLES)
        .groupBy("column_index")
        .agg(expr("array_join(sort_array(collect_list(value)), '|') AS offenders"))
        .selectExpr(*year_counts.names_sql(), "offenders")
    )


def timeliness(tables: NamedTables) -> DataFrame:
    """Return the percentage of in-range values per year column, with sample violations."""
    counts = ValueCounts.of(tables, rules.is_year)
    dfs = [
        run_value_checks(counts, rules.get_rules_for_criteria("timeliness")),
        find_out_of_range_years(counts),
    ]
    agg_exprs = [
        F.max(name).alias(name) for name in ("total", "ok", "score", "offenders")
    ]
    return (
        union_tables(dfs).groupBy(*COLUMN_KEY).agg(*agg_exprs).fillna({"offenders": ""})
    )


def accuracy(counts: ValueCounts) -> DataFrame:
    """Return the percentage of values in each numeric column that are not outliers."""

    def with_column_stats(df: DataFrame, *stats_sql: str) -> DataFrame:
        # Safe to broadcast: with one stats row per column, the size is bounded by the schema.
        stats = df.groupBy("column_index").agg(*map(expr, stats_sql))
        return df.join(broadcast(stats), "column_index")

    is_numeric = counts.has_role_sql(rules.is_numeric)
    numbers = counts.rows.selectExpr(
        "column_index",
        "cells",
        f"IF({is_numeric}, {parse_number_sql('value', 'double')}, NULL) AS number",
    ).selectExpr("column_index", "number", "IF(number IS NULL, 0, cells) AS cells")
    scale = scale_sql("number")
    mean_cases = " ".join(
        f"WHEN {factor} THEN try_divide(sum(number / {factor} * cells), sum(cells))"
        for factor in ("1D", *EXTREME_SCALES)
    )
    mean = f"IF(min(number) < max(number), CASE {scale} {mean_cases} END, min(number) / {scale})"
    scaled = with_column_stats(
        numbers, f"{mean} AS mean", f"{scale} AS scale"
    ).withColumn("number", expr("number / scale"))
    variance = (
        "try_divide(sum((number - mean) * (number - mean) * cells), sum(cells) - 1)"
    )
    outlier_cells = (
        f"IF(abs(number - mean) > {rules.OUTLIER_STDDEVS} * stddev, cells, 0)"
    )
    outlier_stats = (
        with_column_stats(scaled, f"sqrt({variance}) AS stddev")
        .groupBy("column_index")
        .agg(
            expr(f"IF({is_numeric}, sum(cells), NULL) AS parsed"),
            expr(
                f"IF(sum(cells) < {rules.MIN_VALUES_FOR_OUTLIERS}, 0, sum({outlier_cells})) AS outliers"
            ),
            expr("max(mean * scale) AS mean"),
            expr("max(stddev * scale) AS stddev"),
        )
        .filter("parsed IS NOT NULL")
        .selectExpr(*counts.names_sql(), "*")
    )
    position = row_number().over(
        Window.partitionBy("table_name").orderBy("column_index")
    )
    return outlier_stats.select(
        *COLUMN_KEY,
        "parsed",
        "mean",
        "stddev",
        "outliers",
        percent(expr("parsed - outliers"), "parsed", if_empty=100).alias("score"),
        (position <= rules.MAX_SCORED_NUMERIC_COLUMNS).alias("scored"),
    )


def _null_counts(tables: NamedTables, role: ColumnRole) -> DataFrame:
    schema = "array<struct<table_name string, column_name string, position int, nulls bigint>>"

    def count_nulls(name: str, df: DataFrame) -> DataFrame:
        name_sql = literal_sql(name)
        counts = ", ".join(
            f"({name_sql}, {literal_sql(column)}, {i}, count(*) - count({quote_identifier(column)}))"
            for i, column in enumerate(df.columns)
            if role(column)
        )
        return df.selectExpr(
            "count(*) AS total", f"CAST(array({counts}) AS {schema}) AS counts"
        )

    return (
        union_tables(count_nulls(name, df) for name, df in tables.items())
        .selectExpr("total", "inline_outer(counts)")
        .filter("column_name IS NOT NULL")
        .select(*COLUMN_KEY, "position", "total", "nulls")
        .withColumn("score", percent(expr("total - nulls"), "total", if_empty=0))
    )


def integrity(tables: NamedTables) -> DataFrame:
    """Count nulls in each identifier column."""
    return _null_counts(tables, rules.is_identifier).drop("position")


def completeness(tables: NamedTables) -> DataFrame:
    """Count nulls per column. Mostly null (optional) columns are scored only if no others exist."""
    rank = "row_number() OVER (PARTITION BY table_name ORDER BY scored DESC, nulls DESC, position)"
    return (
        _null_counts(tables, lambda _: True)
        .selectExpr(
            "*", f"nulls * 100 > total * {rules.OPTIONAL_NULL_PERCENT} AS optional"
        )
        .selectExpr(
            "*",
            "NOT optional OR every(optional) OVER (PARTITION BY table_name) AS scored",
        )
        .selectExpr("*", f"IF(scored AND nulls > 0, {rank}, NULL) AS rank")
        .selectExpr(
            "* EXCEPT (position, rank)",
            f"IF(rank <= {rules.MAX_WORST_COLUMNS}, rank, NULL) AS worst_rank",
        )
    )


def uniqueness(tables: NamedTables) -> DataFrame:
    """Count exact duplicate rows per table, shuffling only row hashes."""

    def count_rows(name: str, df: DataFrame) -> DataFrame:
        return count_distinct_rows(df).selectExpr(
            f"{literal_sql(name)} AS table_name", "*"
        )

    return union_tables(
        count_rows(name, df) for name, df in tables.items()
    ).withColumns(
        {
            "duplicate_rows": expr("total - unique_rows"),
            "score": percent("unique_rows", "total", if_empty=100),
        }
    )


def run_scored_checks(
    tables: NamedTables, criteria: Sequence[str] = rules.CRITERIA
) -> DataFrame:
    """Run the checks that count toward the criteria's scores and return them in a common schema."""

    def to_check_schema(
        df: DataFrame, criterion_sql: str, check_name: str, total_sql: str, ok_sql: str
    ) -> DataFrame:
        return df.selectExpr(
            "table_name",
            (
                "column_name"
                if "column_name" in df.columns
                else "string(NULL) AS column_name"
            ),
            f"{criterion_sql} AS criterion",
            f"'{check_name}' AS check_name",
            f"{total_sql} AS total",
            f"{ok_sql} AS ok",
            "score",
        )

    value_rules = rules.get_rules_for_criteria(*criteria)
    roles = [rule.role for rule in value_rules] + [rules.is_numeric] * (
        "accuracy" in criteria
    )
    counts = ValueCounts.of(tables, *roles)
    dfs = [run_value_checks(counts, value_rules)] if value_rules else []
    if "accuracy" in criteria:
        scored = accuracy(counts).filter("scored")
        dfs.append(
            to_check_schema(
                scored, "'accuracy'", "no_outlier", "parsed", "parsed - outliers"
            )
        )
    null_criteria = {
        "completeness": "scored",
        "integrity": rules.is_identifier.sql("column_name"),
    }
    if exprs := [
        f"IF({null_criteria[name]}, '{name}', NULL)"
        for name in null_criteria
        if name in criteria
    ]:
        # Derive both criteria from one branch of the query plan so nulls are counted only once.
        criterion_col = expr(f"explode(array_compact(array({', '.join(exprs)})))")
        null_counts = completeness(tables).withColumn("entered", criterion_col)
        dfs.append(
            to_check_schema(
                null_counts, "entered", "not_null", "total", "total - nulls"
            )
        )
    if "uniqueness" in criteria:
        dfs.append(
            to_check_schema(
                uniqueness(tables), "'uniqueness'", "distinct", "total", "unique_rows"
            )
        )
    return union_tables(dfs)
