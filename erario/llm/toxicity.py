"""k-nearest-neighbour toxicity scoring that returns the labelled neighbours as evidence.

Texts are encoded as TF-IDF vectors and compared by exact cosine similarity, using a block-max
index of the examples. A few abusive words make a long text toxic, so with the full vocabulary the
nearest examples would just be those on the same topic. Features are therefore limited to words and
stems whose frequency differs significantly between the labels (Yang and Pedersen, "A Comparative
Study on Feature Selection in Text Categorization", ICML 1997). An extra feature holds the total
word count, so a long text with one such term is not similar to a text that is full of them.

Neighbour votes are weighted by similarity. Platt scaling, fitted on the examples' leave-one-out
votes, calibrates the vote into a probability.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, log, xxhash64

from erario.llm import arrays
from erario.llm.block_max import BlockMaxIndex, SparseVectors
from erario.llm.examples import sample_labelled_examples
from erario.llm.tasks import (
    Batches,
    slice_batches,
    map_batches,
    materialize_table,
    make_text_udf,
    sanitize_text,
)
from erario.llm.words import sliding_uint64, split_normalized_words

# Stems are fixed-length byte prefixes, which keeps stemming language-independent.
_STEM_LENGTHS = np.arange(4, 9, dtype=np.uint64)
_MIN_EXAMPLES = 3
_MIN_ODDS_RATIO = 16.0
_EXPECTED_FALSE_POSITIVES = 8
_WORD_COUNT_IDF = 2.0
# A neighbour's weight is its cosine similarity raised to this power. The abstention weight is added
# to the denominator so that a few distant neighbours cannot produce a confident vote.
_WEIGHT_POWER = 4
_ABSTENTION_WEIGHT = 0.3

_RESULT_SCHEMA = (
    "score double, evidence array<struct<doc_id: long, label: int, similarity: double>>"
)


def _extract_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return term hashes per distinct word, each token's index into them, and the text bounds.

    A word's terms are the word itself and its stems. Stems longer than the word are 0 (no term).
    """
    words = split_normalized_words(texts)
    word_ids, hashes = pd.factorize(words.hashes())
    token_indices = np.empty(len(hashes), np.int64)
    token_indices[word_ids] = np.arange(len(word_ids))
    stems = sliding_uint64(words.data)[words.starts[token_indices], None] << (
        64 - 8 * _STEM_LENGTHS
    )
    stems *= words.lengths[token_indices, None] >= _STEM_LENGTHS
    return (
        np.column_stack([hashes, arrays.mix64(stems)]).view(np.int64),
        word_ids,
        words.bounds,
    )


def _count_terms(vocabulary: pd.Index, texts: pa.Array) -> SparseVectors:
    """Count vocabulary terms per text, appending the total word count to each non-empty vector."""
    hashes, word_ids, bounds = _extract_terms(texts)
    term_ids = vocabulary.get_indexer(hashes.ravel()).reshape(hashes.shape)
    positions = np.flatnonzero((term_ids >= 0).any(axis=1)[word_ids])
    rows = np.searchsorted(bounds, positions, "right") - 1
    terms = term_ids[word_ids[positions]]
    row_term_keys, counts = np.unique(
        (rows[:, None] << 32 | terms)[terms >= 0], return_counts=True
    )
    lengths = np.bincount(row_term_keys >> 32, minlength=len(texts))
    ends = np.cumsum(lengths)[lengths > 0]
    return SparseVectors(
        np.insert(row_term_keys & 0xFFFFFFFF, ends, len(vocabulary)),
        np.insert(counts, ends, np.diff(bounds)[lengths > 0]),
        arrays.lengths_to_bounds(lengths + (lengths > 0)),
    )


def _tf_idf(counts: SparseVectors, idf: np.ndarray) -> SparseVectors:
    weights = (1 + np.log(counts.weights)) * idf[counts.terms]
    rows = arrays.rows_of(counts.bounds)
    return counts._replace(
        weights=weights / np.sqrt(np.bincount(rows, weights**2))[rows]
    )


def _count_examples_per_term(batches: Batches) -> Batches:
    for batch in slice_batches(batches):
        hashes, word_ids, bounds = _extract_terms(batch["text"])
        terms, bounds = arrays.distinct_per_row(
            hashes[word_ids].ravel(), bounds * hashes.shape[1]
        )
        term_ids, unique_terms = pd.factorize(terms)
        is_toxic = np.repeat(batch["label"].to_numpy() == 1, np.diff(bounds))
        toxic_counts = np.bincount(term_ids[is_toxic], minlength=len(unique_terms))
        counts = pa.record_batch(
            {"term": unique_terms, "toxic": toxic_counts, "seen": np.bincount(term_ids)}
        )
        yield counts.filter(unique_terms != 0)


def _select_discriminative_terms(examples: DataFrame) -> pd.Index:
    """Select terms whose toxic rate differs strongly and significantly from the base rate.

    Significance is measured by a log-likelihood ratio. The threshold grows with the number of terms
    tested to correct for multiple comparisons, so only a few false positives are expected.
    """
    partial_counts = map_batches(
        examples, _count_examples_per_term, "term long, toxic long, seen long"
    )
    totals = partial_counts.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("seen").alias("seen")
    )
    terms = materialize_table(totals.filter(col("seen") >= _MIN_EXAMPLES), "terms")
    num_terms, toxic_count, total_count = terms.agg(
        count("*"), F.sum("toxic"), F.sum("seen")
    ).first()
    if not num_terms or toxic_count in (0, total_count):
        return pd.Index(np.empty(0, np.int64))
    base_rate = toxic_count / total_count

    def llr_component(observed: Column, expected_rate: float) -> Column:
        return observed * log(
            greatest(observed, lit(1)) / (col("seen") * expected_rate)
        )

    toxic_count = col("toxic")
    clean_count = col("seen") - col("toxic")
    llr = llr_component(toxic_count, base_rate) + llr_component(
        clean_count, 1 - base_rate
    )
    log_odds_ratio = log(
        (toxic_count / base_rate + 1) / (clean_count / (1 - base_rate) + 1)
    )
    is_significant = llr >= math.log(num_terms / _EXPECTED_FALSE_POSITIVES)
    has_large_effect = F.abs(log_odds_ratio) >= math.log(_MIN_ODDS_RATIO)
    selected_terms = terms.filter(is_significant & has_large_effect).select(
        "term", llr.alias("evidence")
    )
    ranked_terms = selected_terms.toArrow().sort_by(
        [("evidence", "descending"), ("term", "ascending")]
    )
    return pd.Index(ranked_terms["term"].to_numpy())


def _compute_idf(documents: DataFrame, vocabulary: pd.Index) -> np.ndarray:
    """Compute the smoothed IDF of each term over all documents."""

    def count_doc_freqs(batches: Batches) -> Batches:
        doc_freqs = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slice_batches(batches):
            terms = _count_terms(vocabulary, batch["text"]).terms
            np.add.at(doc_freqs, terms[terms < len(vocabulary)], 1)
            doc_freqs[-1] += len(batch)
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = map_batches(
        documents.select(sanitize_text()), count_doc_freqs, "term long, holders long"
    )
    totals = (
        partial_counts.groupBy("term").agg(F.sum("holders").alias("holders")).toArrow()
    )
    doc_freqs = np.zeros(len(vocabulary) + 1)
    doc_freqs[totals["term"].to_numpy()] = totals["holders"].to_numpy()
    return np.append(
        1 + np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])), _WORD_COUNT_IDF
    )


def _vectorize_examples(
    examples: DataFrame, vocabulary: pd.Index, max_postings: int
) -> pa.Table:
    """Return term counts sorted by ``doc_id``, downsampling examples to fit ``max_postings``."""

    def vectorize_batches(batches: Batches) -> Batches:
        for batch in slice_batches(batches):
            term_counts = _count_terms(vocabulary, batch["text"])
            pairs = (
                np.column_stack([term_counts.terms, term_counts.weights])
                .astype(np.int32)
                .ravel()
            )
            counts = arrays.to_binary(pairs, 2 * term_counts.bounds)
            yield batch.select(["doc_id", "label"]).append_column("counts", counts)

    vectorized = materialize_table(
        map_batches(
            examples, vectorize_batches, "doc_id long, label int, counts binary"
        ),
        "counts",
    )
    sizes = vectorized.selectExpr(
        "xxhash64(doc_id) AS draw", "length(counts) DIV 8 AS postings"
    )
    sizes = sizes.toArrow().sort_by("draw")
    excess_hashes = sizes["draw"].to_numpy()[
        np.cumsum(sizes["postings"].to_numpy()) > max_postings
    ]
    if len(excess_hashes):
        vectorized = vectorized.filter(xxhash64("doc_id") < int(excess_hashes[0]))
    return vectorized.toArrow().sort_by("doc_id")


def _compute_weighted_votes(
    labels: np.ndarray, rows: np.ndarray, similarities: np.ndarray
) -> np.ndarray:
    """Return the fraction of the total weight that comes from toxic neighbours."""
    weights = similarities**_WEIGHT_POWER
    return (weights * np.append(labels, 0)[rows]).sum(axis=1) / (
        weights.sum(axis=1) + _ABSTENTION_WEIGHT
    )


def _logistic(coefficients: np.ndarray, votes: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((coefficients[0] * votes + coefficients[1]) / 2)) / 2


def _fit_platt_scaling(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit the slope and intercept by Newton's method, using Platt's smoothed targets."""
    num_toxic = labels.sum()
    num_clean = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2)
    )
    inputs = np.column_stack([votes, np.ones(len(votes))])
    coefficients = np.zeros(2)
    for _ in range(50):
        fitted = _logistic(coefficients, votes)
        hessian = inputs.T * (fitted * (1 - fitted)) @ inputs + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, inputs.T @ (targets - fitted))
        coefficients += step / max(1, np.abs(step).max() / 4)
    return coefficients


@dataclass(frozen=True)
class ToxicityModel:
    vocabulary: pd.Index
    idf: np.ndarray
    index: BlockMaxIndex
    doc_ids: np.ndarray
    labels: np.ndarray
    neighbours: int
    curve: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseVectors:
        return _tf_idf(_count_terms(self.vocabulary, texts), self.idf)

    def _judge(self, texts: pa.Array) -> pa.Array:
        rows, similarities = self.index.nearest(self.vectors(texts), self.neighbours)
        is_match = rows >= 0
        evidence = arrays.to_structs(
            doc_id=self.doc_ids[rows[is_match]],
            label=self.labels[rows[is_match]],
            similarity=similarities[is_match],
        )
        return arrays.to_structs(
            score=_logistic(
                self.curve, _compute_weighted_votes(self.labels, rows, similarities)
            ),
            evidence=arrays.to_lists(
                evidence, arrays.lengths_to_bounds(is_match.sum(axis=1))
            ),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability of label 1, and the nearest examples as ``evidence``.

        Both depend only on the full ``text``; similarity ties are broken by lowest id. A text with
        no vocabulary terms, including a null or empty one, gets empty evidence and the same score
        as examples with no neighbours. All rows are kept, including duplicates. Existing ``score``
        and ``evidence`` columns are overwritten.
        """
        spark = documents.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        score_udf = make_text_udf(
            spark, lambda texts: broadcast_model.value._judge(texts), _RESULT_SCHEMA
        )
        scored = documents.withColumn("score", score_udf(sanitize_text()))
        return scored.withColumns(
            {name: col(f"score.{name}") for name in ("evidence", "score")}
        )


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    *,
    neighbours: int = 10,
    max_examples: int = 30_000,
    max_postings: int = 2_000_000,
) -> ToxicityModel:
    """Fit the model on a bounded sample of labelled documents, computing IDF over all documents.

    ``labels`` has ``doc_id`` and ``label`` columns. The model is broadcast to every executor and
    holds at most ``max_examples`` examples, all their discriminative terms, and at most
    ``max_postings`` (example, term) pairs. With no usable labels, every score is 0.5.
    """
    examples = sample_labelled_examples(documents, labels, max_examples)
    vocabulary = _select_discriminative_terms(examples)
    idf = _compute_idf(documents, vocabulary)
    vectorized = _vectorize_examples(examples, vocabulary, max_postings)
    pairs, bounds = arrays.from_binary(vectorized["counts"], np.int32)
    vectors = _tf_idf(
        SparseVectors(pairs[::2].astype(np.int64), pairs[1::2], bounds // 2), idf
    )
    index = BlockMaxIndex(vectors, len(idf))
    example_labels = vectorized["label"].to_numpy()

    rows, similarities = index.nearest(vectors, neighbours + 1)
    is_not_self = rows != np.arange(len(rows))[:, None]
    is_top_k = is_not_self & (np.cumsum(is_not_self, axis=1) <= neighbours)
    coefficients = _fit_platt_scaling(
        _compute_weighted_votes(example_labels, rows, similarities * is_top_k),
        example_labels,
    )
    doc_ids = vectorized["doc_id"].to_numpy()
    return ToxicityModel(
        vocabulary, idf, index, doc_ids, example_labels, neighbours, coefficients
    )
