"""Entry points that build gold tables and reports from a directory of bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from erario.bronze.store import BronzeStore
from erario.gold import dimensions, income_reports, marts, municipal_reports
from erario.gold.filing_status import STATUS_LINES, STATUS_MODULES, filing_status
from erario.silver.queries import get_income_star_schema, get_star_schema
from erario.silver.star import IncomeStarSchema, StarSchema
from erario.silver.units import UnitMode
from erario.sources.layer import Layer
from erario.sources.tables import run_concurrently, read_tables
from erario.sources.workspace import allocate_temp_path


def _survey_answers(star: StarSchema) -> DataFrame:
    """Build the survey mart without its surrogate key, which reports do not need."""
    return marts.format_answers(
        marts.parse_answers(star["survey_answers"]), star["dim_place"]
    )


def gold_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous monthly calendar covering the years in the data."""
    return dimensions.build_calendar(get_star_schema(spark, data_dir))


def gold_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the year dimension used to filter the yearly marts."""
    return dimensions.build_years(get_star_schema(spark, data_dir))


def gold_geography(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the geography dimension with each place's six-character ubigeo code."""
    return dimensions.build_geography(get_star_schema(spark, data_dir))


def mart_income_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute budget, collection, execution ratio and gaps by month, place and government level."""
    return marts.income_by_place(get_income_star_schema(spark, data_dir))


def mart_income_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute budget, collection, execution ratio and gap by year and income classification."""
    return marts.income_by_classifier(get_income_star_schema(spark, data_dir))


def mart_income_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute budget, collection, execution ratio and gap by year, unit and department."""
    return marts.income_by_unit(get_income_star_schema(spark, data_dir))


def mart_property_tax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every property-tax answer with its unit, form, question and numeric value."""
    return marts.property_tax(get_star_schema(spark, data_dir))


def mart_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every survey answer with its place, numeric value and affirmative flag."""
    star = get_star_schema(spark, data_dir)
    _, survey_values, places = star.fetch(
        "survey_answers", "dim_survey_value", "dim_place"
    )
    parsed_answers = star.survey_answers_with(marts.parse_answers(survey_values))
    return marts.format_answers(parsed_answers, places)


def collected_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the amount collected per year using SQL on a materialized mart and calendar."""
    star = get_income_star_schema(spark, data_dir)
    gold = Layer(spark, allocate_temp_path(spark, "gold"))
    table_names = ["mart_income_geo", "gold_calendar"]
    run_concurrently(
        spark, lambda name: gold.write(name, marts.BUILDERS[name](star)), table_names
    )
    return income_reports.collected_by_year(gold)


def top_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten municipalities by amount collected across all years."""
    return income_reports.top_units(mart_income_unit(spark, data_dir))


def top_unit_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten (unit, year) pairs by amount collected."""
    return income_reports.top_unit_years(mart_income_unit(spark, data_dir))


def unit_name_search(
    spark: SparkSession, data_dir: str, substring: str = "SANTA ROSA"
) -> DataFrame:
    """Find units whose name contains ``substring``, with place, category and total collection."""
    name_filter = income_reports.name_contains("ejecutora_nombre", substring)
    star = IncomeStarSchema(
        read_tables(spark, data_dir), UnitMode.LEGACY, only_units=name_filter
    )
    return income_reports.search_units(
        marts.income_by_unit(star),
        star["fact_income"],
        dimensions.build_geography(star),
        substring,
    )


def execution_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank departments by amount collected, with budgets and average execution ratio."""
    return income_reports.execution_by_department(mart_income_geo(spark, data_dir))


def income_geo_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly income at country, department, province and district level."""
    star = get_income_star_schema(spark, data_dir)
    return income_reports.drilldown(
        marts.income_by_place(star), dimensions.build_geography(star)
    )


def income_year_to_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare year-to-date collection with budget and the prior year, by department and month."""
    star = get_income_star_schema(spark, data_dir)
    return income_reports.year_to_date(
        marts.income_by_place(star), dimensions.build_calendar(star)
    )


def category_execution_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each unit's yearly collection and execution ratio against its category peers."""
    return income_reports.peer_benchmark(mart_income_unit(spark, data_dir))


def tax_debt_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten municipalities by average reported property-tax debt."""
    return municipal_reports.top_debtors(mart_property_tax(spark, data_dir))


def tax_forms_filed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct property-tax forms filed by each municipality."""
    return municipal_reports.forms_filed(mart_property_tax(spark, data_dir))


def tax_section_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each unit's property-tax answers through the question hierarchy."""
    star = get_star_schema(spark, data_dir)
    return municipal_reports.section_totals(
        marts.property_tax(star), star["dim_tax_question"]
    )


def survey_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of affirmative survey answers per department."""
    return municipal_reports.survey_coverage(
        _survey_answers(get_star_schema(spark, data_dir))
    )


def survey_service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count affirmative answers per department and question, ranked within each department."""
    return municipal_reports.service_counts(
        _survey_answers(get_star_schema(spark, data_dir))
    )


def place_year_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine income, property-tax and survey measures into one row per place and year."""
    star = get_income_star_schema(spark, data_dir)
    return municipal_reports.place_scorecard(
        marts.income_by_place(star),
        marts.property_tax(star),
        _survey_answers(star),
        star["fact_income"],
        dimensions.build_geography(star),
    )


def tax_filing_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each property-tax filing's answers with its status from the zipped status modules."""
    is_status_module = col("module_name").startswith(STATUS_MODULES)
    store = BronzeStore(spark, allocate_temp_path(spark, "bronze"))
    star = get_star_schema(spark, data_dir)
    store.ingest(
        read_tables(spark, data_dir)["landing_files"].filter(is_status_module), ["zip"]
    )
    lines = store.read_columns(
        store.manifest(), STATUS_LINES.columns, ["downloaded_at", "file_id"]
    )
    return filing_status(lines, marts.property_tax(star), star["dim_unit"])
