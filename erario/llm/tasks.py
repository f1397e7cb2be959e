"""Helpers for running NumPy code in Spark tasks and materializing intermediate results."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from erario.llm.arrays import run_bounds
from erario.sources.shipping import ship_library
from erario.sources.workspace import materialize, allocate_temp_path, step

Batches = Iterator[pa.RecordBatch]

SLICE_BYTES = 2**20
BATCH_BYTES = 6_000_000
BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _iter_slices(texts: pa.Array, size: int) -> Iterator[slice]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    return (slice(*pair) for pair in pairwise(run_bounds(end_offsets // size).tolist()))


def slice_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Batches:
    """Split batches between rows into slices of about ``size`` text bytes to bound memory use."""
    return (
        batch[rows] for batch in batches for rows in _iter_slices(batch[column], size)
    )


def _prepare_session(spark: SparkSession) -> None:
    """Ship the library to executors and cap the Arrow batch size unless it is already configured.

    Executors hold several off-heap copies of a batch, and text data fills Spark's 64 MB default.
    """
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONF, None) is None:
        spark.conf.set(BATCH_BYTES_CONF, BATCH_BYTES)


def _release_memory_after(results: Iterable) -> Iterator:
    """Yield all results, then release unused Arrow memory.

    Python workers are reused across tasks and would otherwise retain it through later stages.
    """
    yield from results
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    _prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: _release_memory_after(func(batches)), schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as one Arrow table. The caller must bound the group size."""
    _prepare_session(df.sparkSession)
    return df.groupBy(*keys).applyInArrow(lambda group: func(group), schema)


def make_text_udf(
    spark: SparkSession, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to slices of a text column."""
    _prepare_session(spark)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _release_memory_after(
            pa.concat_arrays(
                [func(texts[rows]) for rows in _iter_slices(texts, SLICE_BYTES)]
            )
            for texts in batches
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it when filtering on its result.
    return arrow_udf(apply, return_type).asNondeterministic()


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls in a text column with empty strings, and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit(""))).alias(column)


def select_id_and_text(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with the operators' columns."""
    return documents.selectExpr(
        "cast(doc_id AS long) AS doc_id", "cast(text AS string) AS text"
    )


def total_bytes(df: DataFrame, column: str = "text") -> int:
    return df.agg(F.sum(octet_length(column))).first()[0] or 0


def hash_sample(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` rows whose unique ``key`` has the smallest hash, in hash order.

    A pre-filter keeps about twice that many rows, so the input to the final task does not grow
    with the number of partitions.
    """
    key_hash = xxhash64(key)
    n_rows = max(df.count(), 1)
    max_hash = (2**64 - 1) * min(2 * sample_size + 100, n_rows) // n_rows - 2**63
    return df.filter(key_hash <= max_hash).orderBy(key_hash, key).limit(sample_size)


def bucket_count(spark: SparkSession, n_records: float, records_per_bucket: int) -> int:
    """Return a bucket count high enough that each bucket fits in memory and every task has work."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(math.ceil(n_records / records_per_bucket), 2 * n_partitions)


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def materialize_table(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to shared storage and immediately delete its upstream shuffle files."""
    with _shuffle_cleanup_enabled(df.sparkSession):
        return materialize(df, name)


def materialize_with_cleanup(
    spark: SparkSession, build: Callable[[], DataFrame], name: str
) -> DataFrame:
    """Materialize the result of ``build`` and delete the intermediate tables it created."""
    path = allocate_temp_path(spark, name)
    with step(spark):
        df = build()
        with _shuffle_cleanup_enabled(spark):
            df.write.parquet(path, compression="snappy")
    return spark.read.schema(df.schema).parquet(path)
