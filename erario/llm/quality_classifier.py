"""Score document quality using random-indexing word vectors.

Each token has a sparse random index vector derived from its hash. Its word vector is the sum of
its neighbours' index vectors over the whole corpus (Sahlgren, "An Introduction to Random
Indexing", 2005). This takes one pass and needs no vocabulary, as tokens are hashed into a fixed
number of slots. A document's word vectors are pooled into features, which a two-layer network
maps to a probability, calibrated by temperature scaling on held-out examples.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from erario.llm import arrays
from erario.llm.examples import sample_labelled_examples
from erario.llm.network import Network, train
from erario.llm.parcels import BUCKET_PAYLOAD_SCHEMA, serialise_by_bucket
from erario.llm.tasks import (
    Batches,
    slice_batches,
    map_batches,
    make_text_udf,
    sanitize_text,
)
from erario.llm.words import split_words_and_symbols

SLOTS = 2**16
DIMENSIONS = 32
_INDEX_ENTRIES = 2
_BUCKETS = 1024
_TOKEN_BATCH_SIZE = 2**14
_NUM_FEATURES = 3 * DIMENSIONS + 1
_CALIBRATION_FRACTION = 0.2

_CONTEXT_DTYPE = np.dtype([("slot", "<u4"), ("sums", "<f4", (DIMENSIONS,))])


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 32).astype(np.int64) % SLOTS


def _accumulate_contexts(sums: np.ndarray, texts: pa.Array) -> None:
    """Add its neighbours' index vectors to each token's slot, using separate vectors per side."""
    words = split_words_and_symbols(texts)
    hashes = words.hashes()
    row_idx = arrays.rows_of(words.bounds)
    slot_offsets = _hash_to_slots(hashes) * DIMENSIONS
    hash_bytes = hashes.view(np.uint8).reshape(-1, 8)
    same_document = row_idx[1:] == row_idx[:-1]
    left, right = slice(None, -1), slice(1, None)
    for side, (token, neighbour) in enumerate([(left, right), (right, left)]):
        for entry in range(_INDEX_ENTRIES):
            hash_byte = hash_bytes[neighbour, side * _INDEX_ENTRIES + entry]
            sign = (hash_byte.view(np.int8) >> 7 | 1) * same_document
            np.add.at(
                sums,
                slot_offsets[token] + hash_byte % DIMENSIONS,
                sign.astype(sums.dtype),
            )


def _compute_partial_contexts(batches: Batches) -> Batches:
    sums = np.zeros(SLOTS * DIMENSIONS, np.int32)
    for batch in slice_batches(batches):
        _accumulate_contexts(sums, batch["text"])
    sums = sums.reshape(SLOTS, DIMENSIONS)
    nonzero_slots = np.flatnonzero(sums.any(axis=1))
    contexts = arrays.record_array(
        _CONTEXT_DTYPE, slot=nonzero_slots, sums=sums[nonzero_slots]
    )
    yield from serialise_by_bucket(contexts, nonzero_slots % _BUCKETS).to_batches()


def _merge_partial_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Sum a bucket's partial context vectors, one batch at a time."""
    sums = np.zeros((SLOTS // _BUCKETS, DIMENSIONS))
    for batch in batches:
        contexts, _ = arrays.from_binary(batch["records"], _CONTEXT_DTYPE)
        np.add.at(sums, contexts["slot"] // _BUCKETS, contexts["sums"].astype(float))
        slots = np.arange(batch["bucket"][0].as_py(), SLOTS, _BUCKETS)
    contexts = arrays.record_array(_CONTEXT_DTYPE, slot=slots, sums=sums)
    yield from serialise_by_bucket(contexts, slots % _BUCKETS).to_batches()


def train_word_vectors(documents: DataFrame) -> np.ndarray:
    """Train one unit vector per slot on all texts. Matrix size is independent of corpus size."""
    partials_df = map_batches(
        documents.select(sanitize_text()),
        _compute_partial_contexts,
        BUCKET_PAYLOAD_SCHEMA,
    )
    totals = (
        partials_df.groupBy("bucket")
        .applyInArrow(_merge_partial_contexts, BUCKET_PAYLOAD_SCHEMA)
        .toArrow()
    )
    contexts, _ = arrays.from_binary(totals["records"], _CONTEXT_DTYPE)
    vectors = np.zeros((SLOTS, DIMENSIONS), np.float32)
    vectors[contexts["slot"]] = contexts["sums"]
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1)


def pool_word_vectors(vectors: np.ndarray, texts: pa.Array) -> np.ndarray:
    """Return each text's word-vector mean, standard deviation and RMS delta, and its log length.

    A delta is the difference between consecutive token vectors, so it captures repetition.
    """
    words = split_words_and_symbols(texts)
    slots = _hash_to_slots(words.hashes())
    sums = np.zeros((len(texts), 3, DIMENSIONS))
    for doc_sums, (start, end) in zip(sums, pairwise(words.bounds.tolist())):
        for offset in range(start, end, _TOKEN_BATCH_SIZE):
            with_next = vectors.take(
                slots[offset : min(offset + _TOKEN_BATCH_SIZE + 1, end)], axis=0
            )
            batch_vectors = with_next[:_TOKEN_BATCH_SIZE]
            deltas = with_next[1:] - with_next[:-1]
            doc_sums[0] += np.einsum("ij->j", batch_vectors)
            doc_sums[1] += np.einsum("ij,ij->j", batch_vectors, batch_vectors)
            doc_sums[2] += np.einsum("ij,ij->j", deltas, deltas)
    token_counts = np.diff(words.bounds)[:, None]
    mean = sums[:, 0] / np.maximum(token_counts, 1)
    std = np.sqrt(np.maximum(sums[:, 1] / np.maximum(token_counts, 1) - mean**2, 0))
    rms_delta = np.sqrt(sums[:, 2] / np.maximum(token_counts - 1, 1))
    return np.hstack([mean, std, rms_delta, np.log1p(token_counts)])


@dataclass(frozen=True)
class QualityModel:
    vectors: np.ndarray
    network: Network

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, computed solely from the full ``text``.

        Null text is scored as empty. All rows are kept, including duplicates. An existing
        ``score`` column is overwritten.
        """
        broadcast_model = documents.sparkSession.sparkContext.broadcast(self)

        def predict_proba(texts: pa.Array) -> pa.Array:
            features = pool_word_vectors(broadcast_model.value.vectors, texts)
            return pa.array(
                broadcast_model.value.network.probabilities(features)[:, 1].round(12)
            )

        score_udf = make_text_udf(documents.sparkSession, predict_proba, "double")
        return documents.withColumn("score", score_udf(sanitize_text()))


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 20_000,
    hidden_units: int = 32,
    steps: int = 2000,
) -> QualityModel:
    """Train word vectors on all documents, and the network on up to ``max_examples`` labelled ones.

    ``labels`` has columns ``doc_id`` and ``label``. If no label is usable, every score is 0.5.
    """
    spark = documents.sparkSession
    vectors = train_word_vectors(documents)
    broadcast_vectors = spark.sparkContext.broadcast(vectors)

    def extract_features(texts: pa.Array) -> pa.Array:
        features = pool_word_vectors(broadcast_vectors.value, texts).astype(np.float32)
        return arrays.to_binary(
            features.ravel(), np.arange(len(texts) + 1) * _NUM_FEATURES
        )

    features_df = sample_labelled_examples(documents, labels, max_examples).select(
        xxhash64("text").alias("draw"),
        "label",
        make_text_udf(spark, extract_features, "binary")(col("text")).alias("features"),
    )
    examples = features_df.toArrow().sort_by(
        [("draw", "ascending"), ("label", "ascending")]
    )
    features = arrays.from_binary(examples["features"], np.float32)[0].reshape(
        -1, _NUM_FEATURES
    )
    targets = np.eye(2)[examples["label"].to_numpy()]
    n_holdout = int(len(examples) * _CALIBRATION_FRACTION)
    network = train(features[n_holdout:], targets[n_holdout:], hidden_units, steps)
    return QualityModel(
        vectors, network.calibrated(features[:n_holdout], targets[:n_holdout])
    )
