"""Entry points that train and apply the models on the bronze tables in a data directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from erario.models import category_model, forecast, segments
from erario.silver.stage import stage_income_without_names, build_stage_table
from erario.silver.units import resolve_unit_categories
from erario.sources import files
from erario.sources.layer import Layer
from erario.sources.tables import read_tables
from erario.sources.workspace import allocate_temp_path

log = logging.getLogger(__name__)


def _write_metrics_report(
    spark: SparkSession, report_dir: str | None, name: str, metrics: dict
) -> None:
    """Write model metrics to ``<name>.json`` in ``report_dir``, defaulting to the workspace."""
    path = f"{report_dir or allocate_temp_path(spark, 'model-reports')}/{name}.json"
    files.write_json(spark, path, {"reported_at": files.get_timestamp(), **metrics})
    log.info("Wrote %s: %s", path, metrics)


def unit_category_model(
    spark: SparkSession, data_dir: str, report_dir: str | None = None
) -> DataFrame:
    """Predict each unit's category from its income and report test-set accuracy."""
    income_lines, categories = read_tables(spark, data_dir).fetch(
        "income_lines", "unit_categories"
    )
    examples = category_model.build_unit_examples(
        stage_income_without_names(income_lines), resolve_unit_categories(categories)
    )
    predictions = category_model.predict_categories(examples)
    _write_metrics_report(
        spark, report_dir, "unit_category_model", category_model.evaluate(predictions)
    )
    return predictions


def income_forecast(
    spark: SparkSession, data_dir: str, year: int = 2025, report_dir: str | None = None
) -> DataFrame:
    """Return a year's forecast and actual income per department and month, and report errors."""
    staged_income = stage_income_without_names(
        read_tables(spark, data_dir)["income_lines"]
    )
    forecasts = forecast.forecast_year(staged_income, year)
    _write_metrics_report(
        spark,
        report_dir,
        "income_forecast",
        {"year": year, **forecast.evaluate(forecasts)},
    )
    return forecasts


def municipality_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster municipalities into five segments by their answers in the latest survey edition."""
    survey = build_stage_table(
        "survey_late", read_tables(spark, data_dir)["survey_late"]
    )
    return segments.segment_municipalities(
        survey, Layer(spark, allocate_temp_path(spark, "segments"))
    )
