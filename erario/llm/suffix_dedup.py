"""Deduplicate passages against earlier documents using a distributed suffix sort.

A window is any substring of the minimum match length. Its seed is its minimizer: the substring of
about half that length with the smallest hash. Its anchor is the seed's start position. Equal
windows have their anchors at the same offset, and adjacent windows usually share one, so it is
enough to sort the suffixes at anchors, each with a few preceding bytes. Of those, only suffixes
whose seed occurs in another document are sorted, and exact duplicates of a text are skipped.

1. Each task sorts its suffixes, resolves local duplicates, and emits front-coded runs.
2. Each bucket merges its runs with a loser tree, which also yields longest common prefixes (LCPs).
3. The LCPs on both sides of the anchors identify windows that are byte-for-byte equal.
4. The duplicate spans are joined back to their documents and removed.

Hashes are used only to route suffixes. To avoid skewed buckets, every window with a hot seed
becomes its own suffix and is partitioned by a hash of all its bytes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set, count, expr, octet_length

from erario.llm import arrays
from erario.llm.holders import (
    HOT_TOKEN_FREQUENCY,
    DocumentFrequencyReader,
    with_document_frequencies,
)
from erario.llm.parcels import (
    BUCKET_PAYLOAD_SCHEMA,
    compress_column,
    decompress_column,
    serialise_by_doc_id,
    per_document,
)
from erario.llm.suffix_runs import (
    common_prefix_lengths,
    front_encode,
    merge_runs,
    argsort_strings,
)
from erario.llm.tasks import (
    Batches,
    bucket_count,
    select_id_and_text,
    slice_batches,
    map_batches,
    map_groups,
    materialize_table,
    total_bytes,
)
from erario.llm.words import sliding_uint64, hash_spans, sliding_hashes
from erario.operators.joins import lookup, salted_join

_WINDOWS_PER_CHUNK = 2**15
_SUFFIXES_PER_RUN = 2**17
_ANCHORS_PER_BUCKET = 2**18

# The text checksum distinguishes rows that share a doc_id.
_ROW_KEY_FIELDS = [("doc_id", "<i8"), ("checksum", "<u4")]
_SPAN_DTYPE = np.dtype([*_ROW_KEY_FIELDS, ("start", "<i4"), ("end", "<i4")])
_RUNS_SCHEMA = "bucket long, entries binary, tails binary, settled binary"
_RESULT_SCHEMA = "doc_id long, n_bytes long, kept binary, removed array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class _WindowParams:
    """Sizes and record dtypes derived from the window length."""

    window: int

    @property
    def seed(self) -> int:
        return self.window // 16 * 8

    @property
    def reach(self) -> int:
        """Maximum distance in bytes from a window's start to its anchor."""
        return self.window - self.seed

    @property
    def entry(self) -> np.dtype:
        """Metadata dtype for a suffix, whose windows start ``near`` to ``far`` bytes before it.

        In periodic text, one entry also covers the repetitions over the next ``repeats`` bytes.
        """
        position_fields = [("anchor", "<i4"), ("repeats", "<i4")]
        uint8_fields = [(name, "u1") for name in ("near", "far", "shared")]
        return np.dtype(
            [
                *_ROW_KEY_FIELDS,
                *position_fields,
                *uint8_fields,
                ("before", "u1", (self.reach,)),
            ]
        )

    @property
    def suffix(self) -> np.dtype:
        return np.dtype(
            [("bucket", "<u4"), ("bytes", "u1", (self.window,)), ("entry", self.entry)]
        )


def _compute_checksums(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.array(
        [zlib.crc32(data[start:end]) for start, end in pairwise(bounds)], np.uint32
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


def _iter_anchors(
    data: np.ndarray, bounds: np.ndarray, shape: _WindowParams
) -> Iterator[np.ndarray]:
    """Yield the anchors of concatenated texts, one chunk at a time.

    Each array has five columns: row index, seed hash, anchor, and first and last window start.
    """
    for offset in range(0, len(data) - shape.window + 1, _WINDOWS_PER_CHUNK):
        chunk = data[offset : offset + _WINDOWS_PER_CHUNK + shape.window - 1]
        seeds = sliding_hashes(
            arrays.mix64(sliding_uint64(chunk)[:-8]), shape.seed // 8, step=8
        )
        indexed_seeds = seeds >> 16 << 16 | np.arange(len(seeds), dtype=np.uint64)
        minimizers = _sliding_minimum(indexed_seeds, shape.reach + 1)
        run_bounds = arrays.run_bounds(minimizers)
        positions = (minimizers[run_bounds[:-1]] & 0xFFFF).astype(np.int64)
        row_idx = np.searchsorted(bounds, offset + positions, "right") - 1
        first = np.maximum(offset + run_bounds[:-1], bounds[row_idx])
        last = np.minimum(
            offset + run_bounds[1:] - 1, bounds[row_idx + 1] - shape.window
        )
        seed = arrays.mix64(seeds[positions]).view(np.int64)
        yield np.column_stack([row_idx, seed, offset + positions, first, last])[
            first <= last
        ]


def _distinct_seeds(
    shape: _WindowParams, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    seed_chunks = (
        chunk[:, :2] for chunk in _iter_anchors(*arrays.from_binary(texts), shape)
    )
    deduped_chunks = (chunk[arrays.run_bounds(*chunk.T)[:-1]] for chunk in seed_chunks)
    row_idx, seed = np.vstack([np.empty((0, 2), np.int64), *deduped_chunks]).T
    bounds = np.searchsorted(row_idx, np.arange(len(texts) + 1))
    return arrays.distinct_per_row(seed.view(np.uint64), bounds)


def _iter_candidate_suffixes(
    batch: pa.RecordBatch,
    shape: _WindowParams,
    counts: DocumentFrequencyReader,
    buckets: int,
) -> Iterator[np.ndarray]:
    """Yield a batch's suffixes that may have a duplicate elsewhere, in arrays of bounded size."""
    data, bounds = arrays.from_binary(batch["text"])
    doc_ids = batch["doc_id"].to_numpy()
    checksums = _compute_checksums(data, bounds)
    contexts = sliding_window_view(
        np.pad(data, (shape.reach, shape.window)), shape.reach + shape.window
    )

    def build_suffixes(row_idx, partition_key, anchor, near, far) -> np.ndarray:
        before, after = np.hsplit(contexts[anchor], [shape.reach])
        entry = arrays.record_array(
            shape.entry,
            doc_id=doc_ids[row_idx],
            checksum=checksums[row_idx],
            anchor=anchor - bounds[row_idx],
            repeats=0,
            near=near,
            far=far,
            shared=0,
            before=before[:, ::-1] * (np.arange(shape.reach) < far[:, None]),
        )
        suffix_bytes = after * (np.arange(shape.window) < shape.window - near[:, None])
        return arrays.record_array(
            shape.suffix,
            bucket=partition_key % buckets,
            bytes=suffix_bytes,
            entry=entry,
        )

    hot_batch_size = _SUFFIXES_PER_RUN // (shape.reach + 1)
    for anchors in arrays.concat_in_batches(
        _iter_anchors(data, bounds, shape), _SUFFIXES_PER_RUN // 2
    ):
        doc_freqs = counts.of(anchors[:, 1].view(np.uint64), batch)
        row_idx, seed, anchor, first, last = anchors[
            (1 < doc_freqs) & (doc_freqs < HOT_TOKEN_FREQUENCY)
        ].T
        yield build_suffixes(row_idx, seed, anchor, anchor - last, anchor - first)

        hot_anchors = anchors[doc_freqs >= HOT_TOKEN_FREQUENCY]
        for offset in range(0, len(hot_anchors), hot_batch_size):
            row_idx, _, _, first, last = hot_anchors[offset : offset + hot_batch_size].T
            starts = arrays.concat_ranges(first, last - first + 1)
            chunk = data[starts[0] : starts[-1] + shape.window]
            zeros = np.zeros_like(starts)
            partition_key = hash_spans(chunk, starts - starts[0], zeros + shape.window)
            yield build_suffixes(
                np.repeat(row_idx, last - first + 1),
                partition_key,
                starts,
                zeros,
                zeros,
            )


def _merge_window_spans(
    entries: np.ndarray, near: np.ndarray, far: np.ndarray, shape: _WindowParams
) -> np.ndarray:
    """Merge windows starting ``near`` to ``far`` bytes before their anchors into maximal spans."""
    order = np.lexsort((entries["checksum"], entries["doc_id"]))
    doc_ids = entries["doc_id"][order]
    checksums = entries["checksum"][order]
    row_bounds = arrays.run_bounds(doc_ids, checksums)
    anchor = arrays.rows_of(row_bounds) << 32 | entries["anchor"][order]
    last_anchor = anchor + entries["repeats"][order]
    starts = anchor - far[order]
    ends = last_anchor - near[order] + shape.window
    starts, ends = arrays.merge_spans(starts, ends)
    entry_idx = row_bounds[starts >> 32]
    starts = starts & 0xFFFFFFFF
    ends = ends & 0xFFFFFFFF
    return arrays.record_array(
        _SPAN_DTYPE,
        doc_id=doc_ids[entry_idx],
        checksum=checksums[entry_idx],
        start=starts,
        end=ends,
    )


def _is_later_document(doc_ids: np.ndarray, group_bounds: np.ndarray) -> np.ndarray:
    """Return a mask of the ids that are greater than the minimum id in their group."""
    return doc_ids > np.repeat(
        np.minimum.reduceat(doc_ids, group_bounds[:-1]), np.diff(group_bounds)
    )


def _find_chain_bounds(
    entries: np.ndarray, group_ids: np.ndarray, shape: _WindowParams
) -> np.ndarray:
    """Return the bounds of chains of equal suffixes in one text, spaced at most a window apart.

    A match for any suffix in a chain covers the whole chain without gaps.
    """
    deltas = np.diff(entries["anchor"], prepend=0)
    segment_ids = np.cumsum((deltas < 0) | (deltas > shape.window))
    return arrays.run_bounds(
        group_ids, entries["doc_id"], entries["checksum"], segment_ids
    )


def _build_sorted_runs(suffixes: np.ndarray, shape: _WindowParams) -> pa.RecordBatch:
    """Build one front-coded run per bucket, keeping equal suffixes only for the earliest document.

    The others are resolved locally into duplicate spans, which are distributed evenly across the
    runs in the ``settled`` column.
    """
    entry = suffixes["entry"]
    bucket_bytes = suffixes["bucket"].astype(">u4").view(np.uint8).reshape(-1, 4)
    sort_keys = np.column_stack(
        [bucket_bytes, suffixes["bytes"], ~entry["near"], entry["far"], entry["before"]]
    )
    order = argsort_strings(sort_keys)
    group_ids = arrays.rows_of(
        arrays.run_bounds(sort_keys.view(f"S{sort_keys.shape[1]}").ravel()[order])
    )
    chain_bounds = _find_chain_bounds(entry.take(order), group_ids, shape)
    order, chain_ends = order[chain_bounds[:-1]], order[chain_bounds[1:] - 1]
    entry["repeats"][order] = entry["anchor"][chain_ends] - entry["anchor"][order]
    is_duplicate = _is_later_document(
        entry["doc_id"][order], arrays.run_bounds(group_ids[chain_bounds[:-1]])
    )
    duplicates = entry.take(order[is_duplicate])
    resolved_spans = _merge_window_spans(
        duplicates, duplicates["near"], duplicates["far"], shape
    )

    unresolved = suffixes.take(order[~is_duplicate])
    entries = unresolved["entry"]
    run_bounds = arrays.run_bounds(unresolved["bucket"])
    lengths = shape.window - entries["near"].astype(np.int64)
    entries["shared"], tails = front_encode(unresolved["bytes"], lengths, run_bounds)
    tail_bounds = arrays.lengths_to_bounds(lengths - entries["shared"])[run_bounds]
    resolved_bounds = (
        np.arange(len(run_bounds)) * len(resolved_spans) // (len(run_bounds) - 1)
    )
    return pa.record_batch(
        {
            "bucket": unresolved["bucket"][run_bounds[:-1]].astype(np.int64),
            "entries": compress_column(arrays.to_binary(entries, run_bounds)),
            "tails": compress_column(arrays.to_binary(tails, tail_bounds)),
            "settled": arrays.to_binary(resolved_spans, resolved_bounds),
        }
    )


def _find_duplicate_spans(runs: pa.Table, shape: _WindowParams) -> np.ndarray:
    """Merge a bucket's runs and return the spans of windows that occur in an earlier document."""
    entries, bounds = arrays.from_binary(
        decompress_column(runs["entries"]), shape.entry
    )
    lengths = shape.window - entries["near"].astype(np.int64)
    tails = arrays.from_binary(decompress_column(runs["tails"]))[0].tobytes()
    order, right_lcps = merge_runs(entries["shared"], lengths, tails, bounds)
    entries = entries.take(order)
    left_order = argsort_strings(entries["before"])
    left_lcps = common_prefix_lengths(entries["before"][left_order])
    left_ranks = np.argsort(left_order)

    doc_ids, near, far = (entries[name].copy() for name in ("doc_id", "near", "far"))
    min_distance = np.full(len(entries), shape.window)
    max_distance = np.full(len(entries), -1)
    for distance in range(shape.reach + 1):
        candidates = np.flatnonzero((near <= distance) & (distance <= far))
        right_group_ids = np.cumsum(right_lcps < shape.window - distance)[candidates]
        left_group_ids = np.cumsum(left_lcps < distance)[left_ranks[candidates]]
        window_keys = right_group_ids << 32 | left_group_ids
        order = np.argsort(window_keys, kind="stable")
        candidates = candidates[order]
        duplicates = candidates[
            _is_later_document(
                doc_ids[candidates], arrays.run_bounds(window_keys[order])
            )
        ]
        min_distance[duplicates] = np.minimum(min_distance[duplicates], distance)
        max_distance[duplicates] = distance
    has_match = max_distance >= 0
    spans = _merge_window_spans(
        entries[has_match], min_distance[has_match], max_distance[has_match], shape
    )
    return np.concatenate([spans, arrays.from_binary(runs["settled"], _SPAN_DTYPE)[0]])


def _find_exact_duplicates(documents: DataFrame, shape: _WindowParams) -> DataFrame:
    """Return, per ``doc_id``, the checksums of texts that exactly duplicate an earlier document."""
    eligible_df = documents.filter(octet_length("text") >= shape.window)
    digest_exprs = [
        "doc_id",
        "unhex(sha2(text, 256)) AS digest",
        "crc32(text) AS checksum",
    ]
    digests_df = materialize_table(eligible_df.selectExpr(*digest_exprs), "digests")
    stats_df = digests_df.groupBy("digest").agg(
        F.min("doc_id").alias("first"), count("*").alias("rows")
    )
    duplicates_df = salted_join(
        digests_df,
        materialize_table(stats_df.filter("rows > 1"), "firsts"),
        ["digest"],
        "inner",
    )
    duplicates_by_doc = duplicates_df.filter("doc_id > first").groupBy("doc_id")
    return materialize_table(
        duplicates_by_doc.agg(collect_set("checksum").alias("copied")), "copies"
    )


def _with_duplicate_flag(documents: DataFrame, duplicates_df: DataFrame) -> DataFrame:
    is_duplicate = expr(
        "copied IS NOT NULL AND array_contains(copied, crc32(text)) IS TRUE"
    )
    return (
        lookup(documents, duplicates_df, ["doc_id"])
        .withColumn("is_copy", is_duplicate)
        .drop("copied")
    )


def _remove_spans(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        data, bounds = arrays.from_binary(batch["text"])
        spans, span_bounds = arrays.from_binary(batch["spans"], _SPAN_DTYPE)
        row_idx = arrays.rows_of(span_bounds)
        checksum_matches = (
            spans["checksum"] == _compute_checksums(data, bounds)[row_idx]
        )
        spans = spans[checksum_matches]
        row_idx = row_idx[checksum_matches]
        duplicate_idx = np.flatnonzero(batch["is_copy"])
        starts, ends = arrays.merge_spans(
            np.append(row_idx << 32 | spans["start"], duplicate_idx << 32),
            np.append(
                row_idx << 32 | spans["end"],
                duplicate_idx << 32 | np.diff(bounds)[duplicate_idx],
            ),
        )
        row_idx = starts >> 32
        starts = starts & 0xFFFFFFFF
        ends = ends & 0xFFFFFFFF
        span_bounds = np.searchsorted(row_idx, np.arange(len(batch) + 1))
        deduped_bytes = np.delete(
            data, arrays.concat_ranges(bounds[row_idx] + starts, ends - starts)
        )
        deduped_bounds = bounds - arrays.lengths_to_bounds(ends - starts)[span_bounds]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(bounds),
                "kept": arrays.to_binary(deduped_bytes, deduped_bounds),
                "removed": arrays.to_lists(
                    arrays.to_structs(start=starts, end=ends), span_bounds
                ),
            }
        )


def remove_duplicate_passages(documents: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of ``min_bytes`` that occurs in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes. Matches never cross document boundaries and are computed
    against the original input. Each output row has ``doc_id``, ``n_bytes``, the remaining bytes as
    ``kept`` (removal can split a character) and the maximal ``removed`` spans, with exclusive ends.

    Null text is treated as empty. Rows with the same id are not deduplicated against each other.
    Rows with a null id are left intact and do not affect other rows. Other columns are ignored,
    and empty input produces empty output.
    """
    if not 16 <= min_bytes <= 255:
        raise ValueError("min_bytes must be from 16 to 255.")
    shape = _WindowParams(min_bytes)
    documents = select_id_and_text(documents)
    estimated_anchors = 2 * total_bytes(documents) / (shape.reach + 2)
    n_buckets = bucket_count(
        documents.sparkSession, estimated_anchors, _ANCHORS_PER_BUCKET
    )
    with_freqs_df, freq_reader = with_document_frequencies(
        documents.filter("doc_id IS NOT NULL"),
        partial(_distinct_seeds, shape),
        estimated_anchors,
    )

    def sort_suffixes(batches: Batches) -> Batches:
        per_batch = (
            _iter_candidate_suffixes(batch, shape, freq_reader, n_buckets)
            for batch in slice_batches(batches)
        )
        candidates = chain.from_iterable(per_batch)
        return (
            _build_sorted_runs(suffixes, shape)
            for suffixes in arrays.concat_in_batches(candidates, _SUFFIXES_PER_RUN)
        )

    def merge_bucket(runs: pa.Table) -> pa.Table:
        return serialise_by_doc_id(_find_duplicate_spans(runs, shape), n_buckets)

    duplicates_df = _find_exact_duplicates(documents, shape)
    originals_df = _with_duplicate_flag(with_freqs_df, duplicates_df).filter(
        "NOT is_copy"
    )
    merged_df = map_groups(
        map_batches(originals_df, sort_suffixes, _RUNS_SCHEMA),
        ["bucket"],
        merge_bucket,
        BUCKET_PAYLOAD_SCHEMA,
    )
    spans_df = materialize_table(
        per_document(merged_df, _SPAN_DTYPE, "spans"), "repeated-spans"
    )
    flagged_df = _with_duplicate_flag(
        documents.join(spans_df, "doc_id", "left"), duplicates_df
    )
    return map_batches(flagged_df, _remove_spans, _RESULT_SCHEMA)
