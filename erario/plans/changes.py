"""Change detection that compares the bronze and stage manifests to find stale stage tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from erario.operators.reshape import union_tables
from erario.schemas import BRONZE_TABLES

UNCHANGED = "unchanged"
CHANGED = "changed"
UNREGISTERED = "unregistered"


def _stage_comparison_sql(stage: str) -> str:
    """Build SQL that compares a stage table's current and recorded bronze row counts.

    The table's inputs are the modules of its source whose names start with the table name.
    """
    source = stage.partition("_")[0]
    bronze_filter = f"layer = 'bronze' AND source_name = '{source}' AND startswith(entry_name, '{stage}')"
    stage_filter = f"layer = 'stage' AND entry_name = '{stage}'"
    current_total = f"coalesce(sum(row_count) FILTER (WHERE {bronze_filter}), 0)"
    recorded_total = f"max(bronze_row_count_total) FILTER (WHERE {stage_filter})"
    status = (
        f"CASE WHEN count_if({stage_filter}) = 0 THEN '{UNREGISTERED}'"
        f" WHEN {current_total} = {recorded_total} THEN '{UNCHANGED}' ELSE '{CHANGED}' END"
    )
    return (
        f"struct('{stage}' AS stage_name, {current_total} AS current_total,"
        f" {recorded_total} AS recorded_total, {status} AS status)"
    )


def combine_manifests(bronze: DataFrame, stage: DataFrame) -> DataFrame:
    """Union the bronze and stage manifests, adding a ``layer`` column."""
    manifests = {"bronze": bronze, "stage": stage}
    return union_tables(
        df.withColumn("layer", lit(layer)) for layer, df in manifests.items()
    )


def detect_stage_changes(manifest_df: DataFrame) -> DataFrame:
    """Compare each stage table's current bronze row count with the count at its last build.

    Uses a single aggregation and no joins.
    """
    stages_df = manifest_df.selectExpr(
        f"array({', '.join(map(_stage_comparison_sql, BRONZE_TABLES))}) AS stages"
    )
    return stages_df.selectExpr(
        "inline_outer(stages)",
        f"forall(stages, stage -> stage.status = '{UNCHANGED}') AS all_unchanged",
    )
