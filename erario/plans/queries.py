"""Pipeline entry points that each build layers in a new lakehouse from a source directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct

from erario.functions.measures import amount_sums, money_sum
from erario.gold import marts
from erario.gold.marts import control_totals
from erario.gold.municipal_reports import question_totals
from erario.gold.relationships import check_relationships
from erario.operators.reshape import count_rows_per_table, union_tables
from erario.plans.changes import detect_stage_changes
from erario.plans.lakehouse import Lakehouse
from erario.silver.stage import build_stage_report, build_stage_table
from erario.silver.star import SOURCES, StarSchema
from erario.silver.units import UnitMode
from erario.sources.layer import Layer
from erario.sources.tables import create_literal_df, read_tables
from erario.sources.workspace import materialize, allocate_temp_path


def new_lakehouse(spark: SparkSession, data_dir: str, **options: bool) -> Lakehouse:
    """Create an empty lakehouse in the shared workspace, which lasts as long as the application.

    By default, only plain CSV modules are included in its tables.
    """
    options = {"zip_modules": False, **options}
    return Lakehouse(spark, data_dir, allocate_temp_path(spark, "lakehouse"), **options)


def _build_lakehouse_to_gold(spark: SparkSession, data_dir: str) -> Lakehouse:
    lakehouse = new_lakehouse(spark, data_dir)
    lakehouse.build_silver(UnitMode.LEGACY)
    lakehouse.build_gold()
    return lakehouse


def stage_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which stage tables need rebuilding, according to the recorded manifests."""
    return detect_stage_changes(read_tables(spark, data_dir)["manifest_entries"])


def silver_stage_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stage tables and their manifest, and reconcile row counts against bronze."""
    lakehouse = new_lakehouse(spark, data_dir)
    lakehouse.bronze.adopt(lakehouse.sources()["manifest_entries"])
    lakehouse.build_stage()
    return build_stage_report(lakehouse.bronze_tables(), lakehouse.stage.tables())


def silver_star_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema in legacy mode and count the rows of its 18 tables."""
    lakehouse = new_lakehouse(spark, data_dir)
    lakehouse.build_silver(UnitMode.LEGACY)
    return count_rows_per_table(lakehouse.silver.tables())


def gold_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write silver and gold, and return each gold table's row count and control total."""
    return control_totals(_build_lakehouse_to_gold(spark, data_dir).gold.tables())


def bi_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, export one Parquet file per table and return the export manifest."""
    return _build_lakehouse_to_gold(spark, data_dir).export().drop("path")


def lakehouse_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every layer in drop mode; return the exported unit income by year and category."""
    manifest_df = new_lakehouse(spark, data_dir).run(UnitMode.DROP)
    entry = manifest_df.filter(col("table_name") == "mart_income_unit").first()
    grouped_income = spark.read.parquet(entry.path).groupBy("anio", "categoria")
    return grouped_income.agg(count_distinct("sec_ejec").alias("units"), *amount_sums())


def lakehouse_add_modules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold, load new modules incrementally, and compare monthly totals before and after."""
    lakehouse = new_lakehouse(spark, data_dir)
    lakehouse.bronze.adopt(lakehouse.sources()["manifest_entries"])

    def refresh_income_mart() -> DataFrame:
        lakehouse.build_silver(UnitMode.LEGACY, skip_unchanged=True)
        lakehouse.build_gold(skip_unchanged=True)
        return lakehouse.gold.read("mart_income_geo")

    total_collected = money_sum("monto_recaudado").alias("recaudado_before")
    before_df = materialize(
        refresh_income_mart().groupBy("anio_mes").agg(total_collected), "months-before"
    )
    lakehouse.ingest(skip_existing=True, formats=["csv"])
    return (
        refresh_income_mart()
        .groupBy("anio_mes")
        .agg(*amount_sums())
        .join(before_df, "anio_mes", "left")
    )


def lakehouse_republish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish in legacy mode, republish to the same paths in remap mode, and delete superseded data."""
    lakehouse = _build_lakehouse_to_gold(spark, data_dir)
    layers = {"silver": lakehouse.silver, "gold": lakehouse.gold}

    def get_row_counts(output_col: str) -> DataFrame:
        counts_df = count_rows_per_table(
            {**lakehouse.silver.tables(), **lakehouse.gold.tables()}
        )
        return counts_df.withColumnRenamed("row_count", output_col)

    before_df = materialize(get_row_counts("rows_before"), "rows-before")
    lakehouse.build_silver(UnitMode.REMAP, skip_unchanged=True)
    lakehouse.build_gold(skip_unchanged=True)
    lakehouse.free_superseded()

    table_sizes = [
        {
            "layer": layer_name,
            "table_name": name,
            "stored_bytes": layer.stored_bytes(name),
        }
        for layer_name, layer in layers.items()
        for name in layer.record()
    ]
    metric_dfs = [
        create_literal_df(
            spark, table_sizes, "layer string, table_name string, stored_bytes bigint"
        ),
        before_df,
        get_row_counts("rows_after"),
        control_totals(lakehouse.gold.tables()),
    ]
    metric_cols = ["rows_before", "rows_after", "control_total", "stored_bytes"]
    aggregates = [F.max(name).alias(name) for name in ["layer", *metric_cols]]
    summary_df = union_tables(metric_dfs).groupBy("table_name").agg(*aggregates)
    return summary_df.select("layer", "table_name", *metric_cols)


def bi_relationship_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build gold and count the unmatched mart rows for each relationship in the BI model."""
    return check_relationships(_build_lakehouse_to_gold(spark, data_dir).gold.tables())


def survey_editions_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the survey tables with each landed module as an edition; return totals per question."""
    lakehouse = new_lakehouse(spark, data_dir, survey_editions=True)
    sources = lakehouse.sources()
    lakehouse.ingest(
        sources["landing_files"].filter("source_name = 'survey'"), formats=["csv"]
    )
    bronze_tables = lakehouse.bronze_tables().only(SOURCES["dim_place"])
    stage_tables = bronze_tables.each(
        lambda name, raw_df: lakehouse.stage.write(
            name, build_stage_table(name, raw_df)
        )
    )
    star = StarSchema(stage_tables, sources, UnitMode.LEGACY)
    layer = Layer(spark, allocate_temp_path(spark, "survey"))
    for name in ("dim_place", "dim_survey_value", "fact_survey"):
        star.provide(name, layer.write(name, star[name]))
    return question_totals(layer.write("mart_survey", marts.survey(star)))


def quality_profile_all_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all downloads; profile each source table, module, archive member and data dictionary."""
    lakehouse = new_lakehouse(spark, data_dir)
    lakehouse.bronze.ingest(lakehouse.sources()["landing_files"])
    return lakehouse.profile_all(enlarged=False)
