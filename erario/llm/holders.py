"""Annotate each document with the document frequency of each of its fingerprints.

Most fingerprints in a corpus occur once. Identifying the repeated ones lets the exact operators
skip the rest in their expensive steps. Fingerprints are shuffled as shorter tokens, and colliding
tokens are counted together. A frequency can therefore be overestimated, but a value of 1 is exact.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2

from erario.llm.arrays import from_binary, concat_in_batches, record_array, run_bounds
from erario.llm.parcels import (
    BUCKET_PAYLOAD_SCHEMA,
    serialise_by_bucket,
    serialise_by_doc_id,
    per_document,
)
from erario.llm.tasks import (
    Batches,
    bucket_count,
    slice_batches,
    map_batches,
    map_groups,
    materialize_table,
)

# Maps texts to their distinct 64-bit fingerprints and the offsets that delimit each text.
Fingerprinter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

# Base frequency reported for hot tokens; more frequent ones get higher values.
HOT_TOKEN_FREQUENCY = 2**40

_TOKENS_PER_TASK = 2**20
_MIN_TOKENS_PER_REDUCER = 2**16
_PROBE_FRACTION = 1 / 256
_PROBE_HITS = 4
_MAX_HOT_TOKENS = 2**19

_OCCURRENCE_DTYPE = np.dtype([("mark", "<u4"), ("bucket", "<u4"), ("doc_id", "<i8")])
_FREQUENCY_DTYPE = np.dtype([("token", "<i8"), ("holders", "<u4"), ("doc_id", "<i8")])


def _fingerprints_to_tokens(fingerprints: np.ndarray, buckets: int) -> np.ndarray:
    """Pack the bucket into the high 32 bits and the fingerprint's low 32 bits into the rest."""
    bucket = ((fingerprints >> 32) * np.uint64(buckets)) >> 32
    return (bucket << 32 | fingerprints & 0xFFFFFFFF).view(np.int64)


@dataclass(frozen=True)
class DocumentFrequencyReader:
    """Executor-side reader for the ``holders`` column added by ``with_document_frequencies``."""

    buckets: int
    hot: pd.Index

    def of(self, fingerprints: np.ndarray, batch: pa.RecordBatch) -> np.ndarray:
        """Return the frequency of each fingerprint in a batch, consistent across documents."""
        tokens = _fingerprints_to_tokens(fingerprints, self.buckets)
        records, _ = from_binary(batch["holders"], _FREQUENCY_DTYPE)
        indices = (
            pc.index_in(tokens, pa.array(records["token"].copy()))
            .fill_null(-1)
            .to_numpy()
        )
        counts = np.append(records["holders"].astype(np.int64), 1)[indices]
        hot_rank = self.hot.get_indexer(tokens)
        return np.where(hot_rank >= 0, HOT_TOKEN_FREQUENCY + hot_rank, counts)


def _find_hot_tokens(
    documents: DataFrame, fingerprinter: Fingerprinter, buckets: int
) -> pd.Index:
    """Return a bounded number of the most frequent tokens, in ascending order of frequency.

    These tokens are known to be shared, so they skip the shuffle, where they would cause skew.
    Sampling only affects how a token is processed, never the final result.
    """

    def count_tokens(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            tokens = _fingerprints_to_tokens(fingerprinter(batch["text"])[0], buckets)
            yield pa.record_batch(list(np.unique_counts(tokens)), ["token", "hits"])

    sample = documents.select("text").sample(_PROBE_FRACTION, seed=0)
    partial_counts = map_batches(sample, count_tokens, "token long, hits long")
    token_counts = partial_counts.groupBy("token").agg(F.sum("hits").alias("hits"))
    frequent = materialize_table(
        token_counts.filter(col("hits") >= _PROBE_HITS), "frequent-tokens"
    )
    # Find the cut-off with a histogram. Sorting would send every partition's top rows to one task.
    frequency_bin = floor(log2("hits") * 8)
    histogram = dict(frequent.groupBy(frequency_bin).count().collect())
    bins = sorted(histogram, reverse=True)
    n_hot_bins = np.count_nonzero(
        np.cumsum([histogram[b] for b in bins]) <= _MAX_HOT_TOKENS
    )
    hot_tokens = frequent.filter(frequency_bin.isin(bins[:n_hot_bins])).toArrow()
    sorted_tokens = hot_tokens.sort_by([("hits", "ascending"), ("token", "ascending")])
    return pd.Index(sorted_tokens["token"].to_numpy())


def with_document_frequencies(
    documents: DataFrame, fingerprinter: Fingerprinter, expected_count: float
) -> tuple[DataFrame, DocumentFrequencyReader]:
    """Return ``doc_id`` and ``text`` with an added ``holders`` column, plus a reader for it.

    ``expected_count`` is the estimated total number of fingerprints. Every row counts as a
    document, including duplicates; rows with a null id are not counted.
    """
    buckets = bucket_count(documents.sparkSession, expected_count, _TOKENS_PER_TASK)
    # Every bucket sends a payload to every reducer, so limit the reducers for a small corpus.
    n_reducers = min(buckets, 1 + int(expected_count // _MIN_TOKENS_PER_REDUCER))
    docs_with_id = documents.filter("doc_id IS NOT NULL")
    hot_tokens = _find_hot_tokens(docs_with_id, fingerprinter, buckets)

    def extract_occurrences(batch: pa.RecordBatch) -> np.ndarray:
        fingerprints, bounds = fingerprinter(batch["text"])
        tokens = _fingerprints_to_tokens(fingerprints, buckets)
        is_not_hot = hot_tokens.get_indexer(tokens) < 0
        tokens = tokens[is_not_hot]
        doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(bounds))[is_not_hot]
        return record_array(
            _OCCURRENCE_DTYPE, mark=tokens, bucket=tokens >> 32, doc_id=doc_ids
        )

    def emit_occurrences(batches: Batches) -> Batches:
        for occurrences in concat_in_batches(
            map(extract_occurrences, slice_batches(batches)), _TOKENS_PER_TASK
        ):
            yield from serialise_by_bucket(
                occurrences, occurrences["bucket"]
            ).to_batches()

    def count_occurrences(payloads: pa.Table) -> pa.Table:
        occurrences, _ = from_binary(payloads["records"], _OCCURRENCE_DTYPE)
        hashes = occurrences["mark"].astype(np.int64)
        order = np.argsort(hashes)
        run_lengths = np.diff(run_bounds(hashes[order]))
        counts = np.empty(len(occurrences), np.int64)
        counts[order] = np.repeat(run_lengths, run_lengths)
        shared = np.flatnonzero(counts > 1)
        tokens = payloads["bucket"][0].as_py() << 32 | hashes[shared]
        doc_ids = occurrences["doc_id"][shared]
        records = record_array(
            _FREQUENCY_DTYPE, token=tokens, holders=counts[shared], doc_id=doc_ids
        )
        return serialise_by_doc_id(records, n_reducers)

    frequency_payloads = map_groups(
        map_batches(docs_with_id, emit_occurrences, BUCKET_PAYLOAD_SCHEMA),
        ["bucket"],
        count_occurrences,
        BUCKET_PAYLOAD_SCHEMA,
    )
    frequencies = materialize_table(
        per_document(frequency_payloads, _FREQUENCY_DTYPE, "holders"), "holders"
    )
    return documents.join(frequencies, "doc_id", "left"), DocumentFrequencyReader(
        buckets, hot_tokens
    )
