"""Quality checks and reports for the bronze tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.quality import checks, sketches
from erario.quality.reports import QualityReports
from erario.quality.rules import is_numeric, get_rules_for_criteria
from erario.schemas import BRONZE_TABLES
from erario.silver.stage import stage_income_without_names
from erario.sources.tables import Tables, read_tables
from erario.sources.workspace import allocate_temp_path


def _bronze(spark: SparkSession, data_dir: str) -> Tables:
    tables = read_tables(spark, data_dir).only(BRONZE_TABLES)
    tables.fetch(*tables)
    return tables


def _run_criterion_checks(
    spark: SparkSession, data_dir: str, criterion: str
) -> DataFrame:
    value_rules = get_rules_for_criteria(criterion)
    counts = checks.ValueCounts.of(
        _bronze(spark, data_dir), *[rule.role for rule in value_rules]
    )
    return checks.run_value_checks(counts, value_rules).drop("criterion")


def _profile_bronze_tables(spark: SparkSession, data_dir: str) -> QualityReports:
    reports = QualityReports(spark, allocate_temp_path(spark, "quality"))
    reports.profile(_bronze(spark, data_dir))
    return reports


def quality_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score numeric columns by the share of values within three standard deviations of the mean."""
    return checks.accuracy(checks.ValueCounts.of(_bronze(spark, data_dir), is_numeric))


def quality_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls per column, flag optional columns and rank the worst scored columns."""
    return checks.completeness(_bronze(spark, data_dir))


def quality_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that years are well formed and location codes are within their valid ranges."""
    return _run_criterion_checks(spark, data_dir, "consistency")


def quality_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in each identifier column."""
    return checks.integrity(_bronze(spark, data_dir))


def quality_reasonableness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative numbers, blank codes and implausible years."""
    return _run_criterion_checks(spark, data_dir, "reasonableness").selectExpr(
        *checks.COLUMN_KEY, "check_name", "total", "total - ok AS problems", "score"
    )


def quality_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that years are within the expected range and list sample violations."""
    return checks.timeliness(_bronze(spark, data_dir))


def quality_uniqueness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count exact duplicate rows per table."""
    return checks.uniqueness(_bronze(spark, data_dir))


def quality_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the formats of numbers, location codes and years."""
    return _run_criterion_checks(spark, data_dir, "validity")


def quality_profile_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report for every bronze table and return its scores per criterion."""
    return _profile_bronze_tables(spark, data_dir).scores()


def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the reports and their summary, and return scores aggregated across all tables."""
    return _profile_bronze_tables(spark, data_dir).summary()


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each bronze column's cardinality to help identify keys, constants and free text."""
    return sketches.estimate_column_cardinalities(_bronze(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of collected amounts per year and budget heading."""
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    income = stage_income_without_names(read_tables(spark, data_dir)["income_lines"])
    return sketches.estimate_amount_quantiles(
        income, ["ano_doc", "rubro"], "monto_recaudado", quantiles
    )
