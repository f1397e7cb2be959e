"""Deduplication and distinct counts for wide tables that avoid shuffling unique rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, when, xxhash64

from erario.functions.text import digest, quote_identifier
from erario.sources.workspace import fits_one_task, materialize

# Maximum 64-bit words in the broadcast Bloom filter of duplicate hashes, regardless of table size.
FILTER_WORDS = 2**20


def _bloom_word_index_sql() -> str:
    return f"pmod(shiftright(_hash, 18), {FILTER_WORDS})"


def _bloom_bitmask_sql() -> str:
    return " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))" for offset in (0, 6, 12)
    )


def _flag_duplicate_candidates(
    df: DataFrame, key: Sequence[Column | str]
) -> tuple[DataFrame, Column]:
    """Return the rows and a predicate that is false only where ``key`` is guaranteed unique.

    Only key hashes are shuffled, and duplicate hashes are added to a Bloom filter. Hash collisions
    or a saturated filter only cause more false positives.
    """
    hashed_df = df.withColumn("_hash", xxhash64(*key))
    word_index = expr(_bloom_word_index_sql())
    bitmask = expr(_bloom_bitmask_sql())
    duplicate_hashes_df = hashed_df.groupBy("_hash").count().filter("count > 1")
    bloom_df = duplicate_hashes_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    bloom_df = broadcast(materialize(bloom_df, "repeated-hashes"))

    flagged_df = hashed_df.join(bloom_df, word_index == col("_word"), "left")
    return flagged_df, col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)


def split_duplicate_candidates(
    df: DataFrame, key: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Split into rows known to be unique by ``key`` and possible duplicates. Each rescans ``df``."""
    flagged_df, is_candidate = _flag_duplicate_candidates(df, key)
    columns = [*map(quote_identifier, df.columns)]
    return flagged_df.filter(~is_candidate).select(columns), flagged_df.filter(
        is_candidate
    ).select(columns)


def deduplicate_rows(df: DataFrame) -> DataFrame:
    """Return the same rows as ``df.distinct()``, shuffling and comparing only possible duplicates."""
    if fits_one_task(df):
        return df.distinct()
    unique_df, candidates_df = split_duplicate_candidates(
        df, [*map(quote_identifier, df.columns)]
    )
    return unique_df.union(candidates_df.distinct())


def count_distinct_rows(df: DataFrame) -> DataFrame:
    """Return the ``total`` and ``unique_rows`` counts, comparing possible duplicates by digest."""
    flagged_df, is_candidate = df, lit(True)
    if not fits_one_task(df):
        flagged_df, is_candidate = _flag_duplicate_candidates(
            df, [*map(quote_identifier, df.columns)]
        )
    digest_counts_df = flagged_df.groupBy(
        when(is_candidate, digest(df.columns)).alias("digest")
    ).count()
    return digest_counts_df.selectExpr(
        "coalesce(sum(count), 0) AS total",
        "coalesce(sum(IF(digest IS NULL, count, 1)), 0) AS unique_rows",
    )
