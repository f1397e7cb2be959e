"""Joins between a large table and a lookup table, with the strategy chosen by measured size.

All three joins broadcast the lookup table if it is small enough. They differ in their fallback
for larger lookup tables, each suited to a different key distribution on the large side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
)

from erario.functions.text import any_null
from erario.sources.workspace import fits_broadcast, materialize

ROWS_PER_PIECE = 200_000
_PROBE_FRACTION = 0.01
_MAX_BROADCAST_KEYS = 20_000


def _frequent_keys(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Return the most frequent keys, up to a fixed limit, with estimated counts in ``_rows``.

    The counts are estimated from a sample. They affect how a row is joined, never the result.
    """
    estimated_count = (count("*") / _PROBE_FRACTION).alias("_rows")
    counts = (
        rows.select(*keys)
        .sample(_PROBE_FRACTION, seed=0)
        .groupBy(*keys)
        .agg(estimated_count)
    )
    return counts.orderBy(desc("_rows"), *keys).limit(_MAX_BROADCAST_KEYS)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table, broadcasting it if it is small enough.

    Use this when ``rows`` has no hot keys (e.g. aggregates) or the lookup table does not grow.
    """
    return rows.join(
        broadcast(lookup_df) if fits_broadcast(lookup_df) else lookup_df,
        list(keys),
        how,
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Join with salting to handle arbitrary skew on any key, including null.

    The rows of a hot key are spread across salt buckets, and its lookup row is replicated to each
    bucket. Detecting hot keys takes an extra scan of the key columns; pass ``probe`` to read them
    from a cheaper source.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys, how)
    frequent_keys_df = _frequent_keys(rows if probe is None else probe, keys)
    hot_keys_df = frequent_keys_df.select(
        *keys, ceil(col("_rows") / ROWS_PER_PIECE).alias("_pieces")
    )
    hot_keys_df = broadcast(materialize(hot_keys_df.filter("_pieces > 1"), "hot-keys"))

    # Salt by partition ID: unlike a random salt, it gives the same rows the same value on retry.
    num_buckets = coalesce("_pieces", lit(1))
    partition_id = spark_partition_id()
    salt = when(any_null(*keys), partition_id).otherwise(partition_id % num_buckets)
    salted_df = rows.join(hot_keys_df, keys, "left").withColumn("_piece", salt)
    replicated_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_piece", explode(sequence(lit(0), num_buckets - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_piece"], how).drop(
        "_piece", "_pieces"
    )


def broadcast_hot_keys_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    *,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Inner join rows dominated by a few hot keys to a lookup table with unique keys.

    Lookup rows for frequent keys are broadcast, so most rows are never shuffled. The rest have no
    hot keys and use a shuffle join. Pass precomputed key frequencies as ``counts``, in a ``count``
    column, to avoid scanning ``rows`` for frequent keys.
    """
    keys = list(keys)
    if fits_broadcast(lookup_df):
        return rows.join(broadcast(lookup_df), keys)
    if counts is None:
        frequent_keys_df = _frequent_keys(rows, keys)
    else:
        frequent_keys_df = counts.orderBy(desc("count"), *keys).limit(
            _MAX_BROADCAST_KEYS
        )
    hot_lookup_df = materialize(
        lookup_df.join(broadcast(frequent_keys_df), keys, "left_semi"), "frequent-keys"
    )
    cold_joined_df = lookup(rows, hot_lookup_df, keys, "left_anti").join(
        lookup_df, keys
    )
    return lookup(rows, hot_lookup_df, keys, "inner").unionByName(cold_joined_df)
