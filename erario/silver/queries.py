"""Silver tables and audits, each computed from a directory of bronze tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from erario.schemas import SURVEY_TABLES
from erario.silver import (
    audits,
    conflicts,
    dimensions,
    facts,
    questionnaire,
    stage,
    unit_history,
    units,
)
from erario.silver.quarantine import quarantine_rejects
from erario.silver.star import (
    DirectStarSchema,
    IncomeStarSchema,
    StarSchema,
    write_fact,
)
from erario.silver.surveys import Filings
from erario.silver.units import UnitMode
from erario.sources.layer import Layer
from erario.sources.tables import read_tables
from erario.sources.workspace import materialize, allocate_temp_path


def get_star_schema(
    spark: SparkSession, data_dir: str, mode: UnitMode = UnitMode.LEGACY
) -> StarSchema:
    """Return the star schema for a directory of bronze tables."""
    return DirectStarSchema(read_tables(spark, data_dir), mode)


def get_income_star_schema(
    spark: SparkSession, data_dir: str, mode: UnitMode = UnitMode.LEGACY
) -> StarSchema:
    """Return the star schema variant used for income fact queries."""
    return IncomeStarSchema(read_tables(spark, data_dir), mode)


def _classifiers(spark: SparkSession, data_dir: str, *names: str) -> DataFrame:
    return dimensions.build_classifier_members(
        get_star_schema(spark, data_dir).stage["income_lines"], names
    )


def stage_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated municipal income lines with repaired types."""
    return stage.build_stage_table(
        "income_lines", read_tables(spark, data_dir)["income_lines"]
    )


def stage_tax_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated property-tax answers with repaired types."""
    return stage.build_stage_table(
        "tax_answers", read_tables(spark, data_dir)["tax_answers"]
    )


def repair_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that repair sets to null, per typed column, and quarantine their rows."""
    quarantine = Layer(spark, allocate_temp_path(spark, "quarantine"))
    return quarantine_rejects(read_tables(spark, data_dir), quarantine)


def duplicate_answer_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return answer keys with conflicting values, and the minimum and maximum value of each."""
    return conflicts.find_conflicting_answers(stage_tax_answers(spark, data_dir))


def survey_filing_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return survey questions whose answers differ across a municipality's filings for one year."""
    editions = read_tables(spark, data_dir).only(SURVEY_TABLES).each(stage.clean_table)
    return conflicts.find_conflicting_filings(Filings.of(editions))


def code_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the published and most frequent names of income codes and classes that have several."""
    raw = read_tables(spark, data_dir)["income_lines"]
    return conflicts.find_conflicting_names(stage.get_municipal_lines(raw))


def income_module_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total lines and amounts by year and source module to show late-arriving and redelivered data."""
    raw = read_tables(spark, data_dir)["income_lines"]
    return conflicts.compute_module_overlap(stage.get_municipal_lines(raw))


def dim_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the months and years of all three domains, plus the unknown member."""
    return get_star_schema(spark, data_dir)["dim_time"]


def dim_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit code, with its category from the manually maintained list."""
    return get_star_schema(spark, data_dir)["dim_unit"]


def dim_unit_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per unit name, as published in the drop and remap modes."""
    return get_star_schema(spark, data_dir, UnitMode.DROP)["dim_unit"]


def unit_canonical_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each unit code to the canonical code for its name."""
    return units.build_canonical_bridge(
        materialize(get_star_schema(spark, data_dir)["units"], "units")
    )


def homonym_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the names shared by multiple units."""
    return units.find_duplicate_names(dim_unit(spark, data_dir))


def unit_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unit codes linked by a shared name, directly or through renames."""
    repaired_tables = get_star_schema(spark, data_dir).stage
    return units.build_identity_groups(
        *repaired_tables.fetch("income_lines", "tax_offices")
    )


def dim_unit_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the unit table by upserting the yearly modules in order."""
    history = unit_history.UnitHistory(spark, allocate_temp_path(spark, "unit-history"))
    return history.merge_new_modules(read_tables(spark, data_dir)["income_lines"])


def dim_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the place dimension, built from income lines, tax offices and surveys."""
    return get_star_schema(spark, data_dir)["dim_place"]


def dim_code_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List government levels, headings, resource types and funding sources in one table."""
    names = ("nivel_gobierno", "rubro", "tipo_recurso", "fuente_financiamiento")
    return dimensions.build_code_listing(_classifiers(spark, data_dir, *names))


def dim_sector_pliego(spark: SparkSession, data_dir: str) -> DataFrame:
    """List sectors and budget holders, including their unknown members, in one table."""
    return dimensions.build_code_listing(
        _classifiers(spark, data_dir, "sector", "pliego")
    )


def dim_generic_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension for the three upper levels of the income classification."""
    return dimensions.build_classifier_dimension(
        _classifiers(spark, data_dir, "generica"), "generica"
    )


def dim_specific_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dimension for the two lower levels of the income classification."""
    members = _classifiers(spark, data_dir, "especifica")
    return dimensions.build_classifier_dimension(members, "especifica")


def dim_tax_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the year dimension of the property-tax questionnaire."""
    return get_star_schema(spark, data_dir)["dim_tax_year"]


def dim_tax_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the form dimension of the property-tax questionnaire."""
    return get_star_schema(spark, data_dir)["dim_tax_form"]


def dim_tax_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the question dimension of the property-tax questionnaire."""
    return get_star_schema(spark, data_dir)["dim_tax_question"]


def question_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each question's position in its form's hierarchy, with orphans and cycles flagged."""
    return questionnaire.build_question_hierarchy(dim_tax_question(spark, data_dir))


def dim_survey_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct survey question-answer pairs."""
    return get_star_schema(spark, data_dir)["dim_survey_value"]


def fact_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income fact, treating each unit code as a separate unit."""
    return get_income_star_schema(spark, data_dir)["fact_income"]


def fact_income_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income fact for only the lowest code of each unit name. Dropped rows are logged."""
    layer = Layer(spark, allocate_temp_path(spark, "silver"))
    write_fact(
        facts.INCOME_FACT,
        get_income_star_schema(spark, data_dir, UnitMode.DROP)["keyed_income"],
        layer,
    )
    return layer.read(facts.INCOME_FACT.name)


def fact_income_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the income fact, remapping unit codes that share a name to the lowest code."""
    return get_income_star_schema(spark, data_dir, UnitMode.REMAP)["fact_income"]


def fact_tax_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property-tax fact, treating each unit code as a separate unit."""
    return get_star_schema(spark, data_dir)["fact_tax_answers"]


def fact_tax_answers_remap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property-tax fact, remapping unit codes that share a name to the lowest code."""
    return get_star_schema(spark, data_dir, UnitMode.REMAP)["fact_tax_answers"]


def fact_survey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the survey fact, with one row per filing and question."""
    return get_star_schema(spark, data_dir)["fact_survey"]


def audit_fact_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the staged rows with no matching dimension member, per fact and check."""
    return audits.count_unmatched_fact_rows(get_income_star_schema(spark, data_dir))


def reconcile_unit_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the unit counts, row counts and amounts retained by the three unit modes."""
    return audits.reconcile_modes(
        get_income_star_schema(spark, data_dir, UnitMode.REMAP)
    )
