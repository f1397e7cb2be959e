"""Running totals and row numbers that avoid sorting a large table in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, struct

from erario.operators.joins import lookup
from erario.sources.workspace import fits_one_task, materialize

Order = Sequence[Column | str]


def _cumulative_sum(
    value: Column, partition_by: Sequence[Column | str], order_by: Order
) -> Column:
    window = Window.partitionBy(*partition_by).orderBy(*order_by)
    return F.sum(value).over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def _running_total_single_partition(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Order,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute a running total in a single partition. Use only for tables known to be small."""
    coalesced_df = df.coalesce(1).withColumn("_range", spark_partition_id())
    return coalesced_df.withColumn(
        output_col, _cumulative_sum(value, ["_range", *group_cols], order_by)
    ).drop("_range")


def with_running_total(
    df: DataFrame,
    output_col: str,
    value: Column,
    order_by: Order,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add the running total of ``value`` within each group, including the current row.

    ``order_by`` must have no ties within a group. Tables verified to be small use a plain window.
    All others are range partitioned evenly, which spreads a skewed group across partitions. Each
    partition computes a local running total, then adds the total of the preceding partitions. The
    partitions are materialized in between, so both steps see the same ones after executor loss.
    """
    if fits_one_task(df):
        return _running_total_single_partition(
            df, output_col, value, order_by, group_cols
        )

    partitioned_df = df.repartitionByRange(*group_cols, *order_by).withColumn(
        "_range", struct(spark_partition_id().alias("_position"), *group_cols)
    )
    local_sums_df = partitioned_df.withColumns(
        {output_col: _cumulative_sum(value, ["_range"], order_by), "_weight": value}
    )
    local_sums_df = materialize(local_sums_df, "ranges")
    range_totals_df = local_sums_df.groupBy("_range").agg(
        F.sum("_weight").alias("_size")
    )
    group_fields = [f"_range.{column}" for column in group_cols]
    offset = _cumulative_sum(col("_size"), group_fields, ["_range._position"]) - col(
        "_size"
    )
    offsets_df = materialize(
        range_totals_df.select("_range", offset.alias("_before")), "offsets"
    )
    result_df = lookup(local_sums_df, offsets_df, ["_range"]).withColumn(
        output_col, col(output_col) + col("_before")
    )
    return result_df.drop("_range", "_weight", "_before")


def with_row_number(
    df: DataFrame,
    output_col: str,
    order_by: Order,
    group_cols: Sequence[str] = (),
    kind: str = "int",
) -> DataFrame:
    """Add row numbers 1 to N in the given order, for use as deterministic surrogate keys."""
    numbered_df = with_running_total(df, output_col, lit(1), order_by, group_cols)
    return numbered_df.withColumn(output_col, col(output_col).cast(kind))


def top_n(df: DataFrame, n: int, order_by: Order) -> DataFrame:
    """Return the top ``n`` rows with their ``position``. Each task emits only its local top ``n``."""
    top_df = _running_total_single_partition(
        df.orderBy(*order_by).limit(n), "position", lit(1), order_by
    )
    return top_df.select(col("position").cast("int"), *df.columns)
