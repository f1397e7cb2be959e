"""Compare the two most recent downloads of each module."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, desc, expr, row_number

from erario.bronze.readers import MODULE_KEY, ROW, read_csv
from erario.operators.joins import lookup, salted_join
from erario.sources.workspace import materialize_for_size_check


def _last_two_files(csv_files: DataFrame) -> DataFrame:
    """Return ``file_id`` and ``is_new`` for the two latest files of modules with at least two."""
    latest_first = Window.partitionBy(*MODULE_KEY).orderBy(
        desc("downloaded_at"), desc("file_id")
    )
    recent_files = csv_files.withColumn("age", row_number().over(latest_first)).filter(
        "age <= 2"
    )
    with_file_count = recent_files.withColumn(
        "files", count("*").over(Window.partitionBy(*MODULE_KEY))
    )
    return with_file_count.filter("files = 2").selectExpr(
        "file_id", "age = 1 AS is_new"
    )


def compare_redeliveries(landed: DataFrame) -> DataFrame:
    """Count the rows added and removed by each module's latest download, including duplicates.

    Both files are aggregated together by row content, which avoids a row-level join and
    distributes a large module across all tasks.
    """
    csv_files = landed.filter(col("file_format") == "csv")
    file_versions = materialize_for_size_check(
        _last_two_files(csv_files), "redelivered-files"
    )
    lines = read_csv(lookup(csv_files, file_versions, ["file_id"], "left_semi"))
    counts_by_content = (
        salted_join(lines, file_versions, ["file_id"])
        .groupBy(*MODULE_KEY, "cells")
        .agg(
            expr("max(IF(is_new, NULL, file_id)) AS old_file_id"),
            expr("max(IF(is_new, file_id, NULL)) AS new_file_id"),
            expr(f"count_if(kind = '{ROW}' AND NOT is_new) AS in_old"),
            expr(f"count_if(kind = '{ROW}' AND is_new) AS in_new"),
        )
    )
    return (
        counts_by_content.groupBy(*MODULE_KEY)
        .agg(
            expr("max(old_file_id) AS old_file_id"),
            expr("max(new_file_id) AS new_file_id"),
            expr("sum(in_old) AS old_rows"),
            expr("sum(in_new) AS new_rows"),
            expr("sum(greatest(in_new - in_old, 0)) AS rows_added"),
            expr("sum(greatest(in_old - in_new, 0)) AS rows_removed"),
        )
        .withColumn("missed_by_counts", expr("old_rows = new_rows AND rows_added > 0"))
    )
