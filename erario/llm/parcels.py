"""Shuffle large numbers of small records by serialising them into one row per mapper and bucket.

For records of about a dozen bytes, Spark's per-row overhead dominates both runtime and disk usage.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame

from erario.llm.arrays import from_binary, mix64, run_bounds, to_binary
from erario.llm.tasks import map_groups

BUCKET_PAYLOAD_SCHEMA = "bucket long, records binary"


def compress_column(column: pa.Array) -> pa.Array:
    """Compress each value as a zstd frame. Spark's fast shuffle codec compresses text poorly."""
    return pa.array(
        map(zstandard.ZstdCompressor(1).compress, column.to_pylist()), pa.binary()
    )


def decompress_column(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return pa.array(
        map(zstandard.ZstdDecompressor().decompress, column.to_pylist()), pa.binary()
    )


def serialise_by_bucket(records: np.ndarray, bucket_ids: np.ndarray) -> pa.Table:
    """Serialise records into one row per non-empty bucket."""
    downcast_ids = bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0)))
    order = np.argsort(downcast_ids, kind="stable")
    bounds = run_bounds(downcast_ids[order])
    unique_buckets = bucket_ids[order[bounds[:-1]]].astype(np.int64)
    return pa.table(
        {"bucket": unique_buckets, "records": to_binary(records.take(order), bounds)}
    )


def serialise_by_doc_id(records: np.ndarray, num_buckets: int) -> pa.Table:
    """Hash-partition records by ``doc_id`` and serialise each bucket; see ``per_document``."""
    return serialise_by_bucket(records, mix64(records["doc_id"]) % num_buckets)


def per_document(payloads: DataFrame, dtype: np.dtype, name: str) -> DataFrame:
    """Return one row per ``doc_id``, with all its records in a binary column called ``name``."""

    def group_by_doc_id(bucket: pa.Table) -> pa.Table:
        records, _ = from_binary(bucket["records"], dtype)
        records = records.take(np.argsort(records["doc_id"]))
        bounds = run_bounds(records["doc_id"])
        doc_ids = records["doc_id"][bounds[:-1]]
        return pa.table({"doc_id": doc_ids, name: to_binary(records, bounds)})

    return map_groups(
        payloads, ["bucket"], group_by_doc_id, f"doc_id long, {name} binary"
    )
