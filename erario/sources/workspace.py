"""Intermediate tables in the cluster's shared checkpoint folder.

Reused results are written there and read back. Unlike cached DataFrames, they survive executor
loss, truncate the lineage of iterative jobs, and have an exactly known size.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from erario.sources import files

# Session config keys for size thresholds, in bytes of stored input, and their defaults.
BROADCAST_LIMIT = "spark.erario.broadcastLimit"
ONE_TASK_LIMIT = "spark.erario.oneTaskLimit"
DEFAULT_LIMITS = {BROADCAST_LIMIT: 10 * 1024**2, ONE_TASK_LIMIT: 2 * 1024**2}

# Target compressed bytes per task within ``limit_partition_size``.
TASK_BYTES = 16 * 1024**2
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
# Approximate ratio of shuffle bytes to stored bytes.
_SHUFFLE_EXPANSION_FACTOR = 4
_UNKNOWN_SIZE = 2**62

_application_folders: dict[tuple[str, str], str] = {}
_step_folder: ContextVar[str] = ContextVar("step_folder")


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder. Only local sessions fall back to the temp folder."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return f"file://{tempfile.gettempdir()}"


def _get_current_folder(spark: SparkSession) -> str:
    root = shared_folder(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        _application_folders[cache_key] = files.create_application_folder(
            spark, root, "erario"
        )
    return _step_folder.get(_application_folders[cache_key])


def allocate_temp_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique shared path that is cleaned up when the current step or application ends."""
    return f"{_get_current_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def step(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit. Final results must be written elsewhere."""
    with files.temporary_folder(spark, _get_current_folder(spark), "step") as folder:
        token = _step_folder.set(folder)
        try:
            yield
        finally:
            _step_folder.reset(token)


def materialize(table: DataFrame, purpose: str = "table") -> DataFrame:
    """Write a table to temporary Parquet files and return a DataFrame that reads them."""
    spark = table.sparkSession
    path = allocate_temp_path(spark, purpose)
    table.write.parquet(path, compression="snappy")
    return spark.read.schema(table.schema).parquet(path)


def _get_input_bytes(table: DataFrame) -> int:
    """Return the total size of a table's input files; an input of unknown size counts as huge.

    Unlike Spark's output size estimate, this is measured. It is an upper bound for any plan that
    only filters, projects, aggregates or performs lookups.
    """
    leaves = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )


def _is_within_limit(table: DataFrame, key: str) -> bool:
    return _get_input_bytes(table) <= int(
        table.sparkSession.conf.get(key, str(DEFAULT_LIMITS[key]))
    )


def fits_broadcast(table: DataFrame) -> bool:
    return _is_within_limit(table, BROADCAST_LIMIT)


def fits_one_task(table: DataFrame) -> bool:
    return _is_within_limit(table, ONE_TASK_LIMIT)


def coalesce_if_tiny(table: DataFrame) -> DataFrame:
    """Coalesce a tiny table to one partition to avoid shuffles in aggregations and joins."""
    return table.coalesce(1) if fits_one_task(table) else table


def materialize_for_size_check(table: DataFrame, purpose: str = "table") -> DataFrame:
    """Materialize a table if its inputs are large, so ``fits_broadcast`` measures its own size."""
    return table if fits_broadcast(table) else materialize(table, purpose)


@contextmanager
def limit_partition_size(table: DataFrame) -> Iterator[None]:
    """Temporarily cap the partition size and scale shuffle partitions to the table's input size.

    Intended for text that expands to ten times its stored size when sorted or counted. The
    overrides apply to the whole session during the block; finer-grained settings are kept.
    """
    spark = table.sparkSession
    input_bytes = _get_input_bytes(table)
    conf = spark.conf
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    keys_over_limit = [
        key
        for key in _PARTITION_SIZE_KEYS
        if java_utils.byteStringAsBytes(conf.get(key)) > TASK_BYTES
    ]
    overrides = dict.fromkeys(keys_over_limit, TASK_BYTES)
    current_partitions = conf.get(_INITIAL_PARTITIONS_KEY, None) or conf.get(
        "spark.sql.shuffle.partitions"
    )
    if input_bytes < _UNKNOWN_SIZE and (
        target_partitions := _SHUFFLE_EXPANSION_FACTOR * input_bytes // TASK_BYTES
    ) > int(current_partitions):
        overrides[_INITIAL_PARTITIONS_KEY] = target_partitions
    original_settings = {key: conf.get(key, None) for key in overrides}
    try:
        for key, value in overrides.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)
