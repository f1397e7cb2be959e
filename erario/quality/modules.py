"""Quality scores for every bronze module, archive member and dictionary, each as its own table.

There can be millions of them, each with its own header, so they are profiled in bulk. Column roles
are inferred from the manifest, and the metrics take three passes over all stored rows: one for
nulls, rules and moments, one for outliers, and one for duplicate rows.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    count_if,
    every,
    expr,
    lit,
    nvl,
    row_number,
    sha2,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
)

from erario.bronze.readers import MODULE_KEY
from erario.bronze.store import STORED_KEY, BronzeStore
from erario.functions.measures import percent
from erario.functions.numbers import parse_number_sql
from erario.operators.joins import salted_join
from erario.operators.reshape import union_tables
from erario.quality import rules
from erario.quality.checks import EXTREME_SCALES, scale_sql
from erario.quality.reports import SPARK_JOB_ERRORS, summarize_error
from erario.sources import files
from erario.sources.layer import SUCCESS_MARKER_OPTIONS, Layer
from erario.sources.tables import create_literal_df
from erario.sources.workspace import materialize

log = logging.getLogger(__name__)

_KEY_COLUMNS = list(STORED_KEY)
_REPORTS = "reports"
_DETAIL_SCHEMA = (
    "score double, column_name string, check_name string, total bigint, ok bigint"
)
_CHECK_SCHEMA = f"load_id string, file_id bigint, member_name string, criterion string, {_DETAIL_SCHEMA}"
_REPORT_SCHEMA = f"""
    load_id string, file_id bigint, member_name string, kind string, source_name string,
    module_name string, row_count bigint, column_count int, profiled_at string,
    {", ".join(f"{criterion} double" for criterion in rules.CRITERIA)},
    overall_score double, passed boolean, error string,
    checks array<struct<criterion string, {_DETAIL_SCHEMA}>>
"""
_ROLES = list(dict.fromkeys(rule.role for rule in rules.VALUE_RULES))


def _has_role_sql(role: rules.ColumnRole) -> str:
    return f"roles & {1 << _ROLES.index(role)} > 0"


def _load_table_metadata(store: BronzeStore) -> DataFrame:
    """Return metadata for the stored tables, with a role bitmask per column.

    Empty dictionaries are excluded. A dictionary's first column is the file ID and is not profiled.
    """
    mask = " + ".join(
        f"IF({role.sql('name')}, {1 << bit}, 0)" for bit, role in enumerate(_ROLES)
    )
    stored = store.manifest().filter("load_id IS NOT NULL")
    return stored.filter("file_format <> 'json' OR row_count > 0").selectExpr(
        *_KEY_COLUMNS,
        "file_format AS kind",
        *MODULE_KEY,
        "row_count",
        "int(file_format = 'json') AS skipped",
        "size(header) - skipped AS column_count",
        "header",
        f"transform(header, name -> {mask}) AS masks",
    )


def _explode_cells(store: BronzeStore, tables: DataFrame) -> DataFrame:
    df = store.rows_of(tables.select(*_KEY_COLUMNS, "masks"))
    number_sql = f"IF({_has_role_sql(rules.is_numeric)}, {parse_number_sql('value', 'double')}, NULL)"
    return (
        df.selectExpr(*_KEY_COLUMNS, "masks", "posexplode(cells) AS (position, value)")
        .selectExpr(*_KEY_COLUMNS, "position", "value", "masks[position] AS roles")
        .withColumn("number", expr(number_sql))
    )


def _profile_columns(store: BronzeStore, tables: DataFrame) -> DataFrame:
    """Compute single-pass statistics for every column, including those of empty tables."""
    ok_counts = [
        f"count_if({_has_role_sql(rule.role)} AND {rule.condition})"
        for rule in rules.VALUE_RULES
    ]
    moment_cases = " ".join(
        f"WHEN {scale} THEN (avg(number / {scale}), stddev(number / {scale}))"
        for scale in ("1D", *EXTREME_SCALES)
    )
    stats = (
        _explode_cells(store, tables)
        .groupBy(*_KEY_COLUMNS, "position")
        .agg(
            count("value").alias("filled"),
            expr(f"array({', '.join(ok_counts)}) AS oks"),
            count("number").alias("parsed"),
            expr("min(number) < max(number) AS varies"),
            expr(f"{scale_sql('number')} AS scale"),
            expr(f"CASE {scale_sql('number')} {moment_cases} END AS moments"),
        )
    )
    columns = tables.selectExpr(
        *_KEY_COLUMNS,
        "row_count",
        "skipped",
        "masks",
        "posexplode(header) AS (position, column_name)",
    ).filter("position >= skipped")
    columns = columns.withColumn("roles", expr("masks[position]")).drop(
        "masks", "skipped"
    )
    profiles = columns.join(stats, [*_KEY_COLUMNS, "position"], "left")
    return materialize(profiles.fillna({"filled": 0, "parsed": 0}), "column-profiles")


def _build_check_rows(
    df: DataFrame, criterion: str, check_name: str, total: str, ok: str
) -> DataFrame:
    checks = df.selectExpr(
        *_KEY_COLUMNS,
        f"'{criterion}' AS criterion",
        "column_name",
        f"'{check_name}' AS check_name",
        f"{total} AS total",
        f"{ok} AS ok",
    )
    return checks.withColumn(
        "score", percent("ok", "total", if_empty=100 * (check_name != "not_null"))
    )


def _run_column_checks(profiles: DataFrame) -> DataFrame:
    is_optional = expr(
        f"(row_count - filled) * 100 > row_count * {rules.OPTIONAL_NULL_PERCENT}"
    )
    is_scored = ~is_optional | every(is_optional).over(
        Window.partitionBy(*_KEY_COLUMNS)
    )
    scored = profiles.withColumn("scored", is_scored).filter("scored")
    identifiers = profiles.filter(rules.is_identifier.sql("column_name"))
    dfs = [
        _build_check_rows(scored, "completeness", "not_null", "row_count", "filled"),
        _build_check_rows(identifiers, "integrity", "not_null", "row_count", "filled"),
    ]
    for i, rule in enumerate(rules.VALUE_RULES):
        ok_count = f"oks[{i}]"
        report_threshold = ok_count if rule.only_when_broken else 0
        reported = profiles.filter(
            f"{_has_role_sql(rule.role)} AND filled > {report_threshold}"
        )
        dfs.append(
            _build_check_rows(
                reported, rule.criterion, rule.check_name, "filled", ok_count
            )
        )
    return union_tables(dfs)


def _check_accuracy(
    store: BronzeStore, tables: DataFrame, profiles: DataFrame
) -> DataFrame:
    numeric = profiles.filter(_has_role_sql(rules.is_numeric))
    join_keys = [*_KEY_COLUMNS, "position"]
    eligible = numeric.filter(f"varies AND parsed >= {rules.MIN_VALUES_FOR_OUTLIERS}")
    cells = (
        _explode_cells(store, tables)
        .filter(_has_role_sql(rules.is_numeric))
        .select(*join_keys, "number")
    )
    is_outlier = (
        f"abs(number / scale - moments.col1) > {rules.OUTLIER_STDDEVS} * moments.col2"
    )
    joined = salted_join(
        cells, eligible.select(*join_keys, "scale", "moments"), join_keys, "inner"
    )
    outliers = joined.groupBy(*join_keys).agg(
        count_if(expr(is_outlier)).alias("outliers")
    )
    rank = row_number().over(Window.partitionBy(*_KEY_COLUMNS).orderBy("position"))
    scored = numeric.withColumn("nth", rank).filter(
        col("nth") <= rules.MAX_SCORED_NUMERIC_COLUMNS
    )
    outlier_stats = scored.join(outliers, join_keys, "left")
    return _build_check_rows(
        outlier_stats, "accuracy", "no_outlier", "parsed", "parsed - nvl(outliers, 0)"
    )


def _uniqueness(store: BronzeStore, tables: DataFrame) -> DataFrame:
    row_hash = unhex(sha2(to_json("cells"), 256))
    hash_counts = (
        store.rows_of(tables.select(*_KEY_COLUMNS))
        .groupBy(*_KEY_COLUMNS, row_hash)
        .count()
    )
    grouped = union_tables(
        [hash_counts.select(*_KEY_COLUMNS, "count"), tables.select(*_KEY_COLUMNS)]
    ).groupBy(*_KEY_COLUMNS)
    totals = grouped.agg(
        expr("nvl(sum(count), 0) AS all_rows"),
        count("count").alias("unique_rows"),
        expr("string(NULL) AS column_name"),
    )
    return _build_check_rows(
        totals, "uniqueness", "distinct", "all_rows", "unique_rows"
    )


def module_reports(store: BronzeStore, tables: DataFrame) -> DataFrame:
    """Build one report per table. Criteria whose Spark job fails score 0; the rest still run."""
    errors: dict[str, str] = {}

    def try_compute(
        compute: Callable[[], DataFrame], *criteria: str
    ) -> DataFrame | None:
        try:
            return compute()
        except SPARK_JOB_ERRORS as error:
            log.warning(
                "Could not measure %s: %s", ", ".join(criteria), summarize_error(error)
            )
            errors.update(dict.fromkeys(criteria, summarize_error(error)))
            return None

    dfs = [
        create_literal_df(store.spark, [], _CHECK_SCHEMA),
        try_compute(lambda: materialize(_uniqueness(store, tables)), "uniqueness"),
    ]
    column_criteria = [
        criterion for criterion in rules.CRITERIA if criterion != "uniqueness"
    ]
    profiles = try_compute(lambda: _profile_columns(store, tables), *column_criteria)
    if profiles is not None:
        dfs.append(_run_column_checks(profiles))
        dfs.append(
            try_compute(
                lambda: materialize(_check_accuracy(store, tables, profiles)),
                "accuracy",
            )
        )

    checks = union_tables(df for df in dfs if df is not None)
    table_scores = checks.groupBy(*_KEY_COLUMNS).agg(
        *[
            avg(when(col("criterion") == c, col("score"))).alias(c)
            for c in rules.CRITERIA
        ],
        sort_array(collect_list(struct(*checks.drop(*_KEY_COLUMNS).columns))).alias(
            "checks"
        ),
    )
    scores = {
        c: lit(0.0) if c in errors else nvl(c, lit(100.0)) for c in rules.CRITERIA
    }
    overall_score = sum(map(col, rules.CRITERIA)) / len(rules.CRITERIA)
    reports = tables.drop("skipped", "header", "masks").join(
        table_scores, _KEY_COLUMNS, "left"
    )
    return reports.withColumns(scores).withColumns(
        {
            "overall_score": overall_score,
            "passed": overall_score >= rules.PASS_SCORE,
            "error": lit(next(iter(errors.values()), None)).cast("string"),
            "profiled_at": lit(files.get_timestamp()),
        }
    )


class ModuleReports:
    """Quality reports for the bronze store, saved as gzipped JSON Lines with one line per table."""

    def __init__(self, layer: Layer):
        self.layer = layer

    def read(self) -> DataFrame:
        if _REPORTS not in self.layer:
            return create_literal_df(self.layer.spark, [], _REPORT_SCHEMA)
        return self.layer.spark.read.json(self.layer.path(_REPORTS), _REPORT_SCHEMA)

    def profile(self, store: BronzeStore, *, skip_existing: bool = False) -> None:
        """Write a report per table, never reusing reports with errors or from superseded loads."""
        tables = _load_table_metadata(store)
        reused = create_literal_df(store.spark, [], _REPORT_SCHEMA)
        if skip_existing:
            reused = (
                self.read()
                .filter("error IS NULL")
                .join(tables, _KEY_COLUMNS, "left_semi")
            )
        pending = materialize(
            tables.join(reused, _KEY_COLUMNS, "left_anti"), "tables-to-profile"
        )
        reports = (
            reused
            if pending.isEmpty()
            else reused.unionByName(module_reports(store, pending))
        )
        path = self.layer.next_path(_REPORTS)
        reports.write.options(**SUCCESS_MARKER_OPTIONS).json(path, compression="gzip")
