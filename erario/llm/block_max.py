"""An inverted index for exact top-k search over sparse vectors that skips most postings.

The indexed vectors are split into blocks, and each term stores its maximum weight per block (Ding
and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes", SIGIR 2011). This gives an
upper bound on a query's similarity to any vector in a block. Blocks are scored in descending order
of upper bound, until the next bound falls below the k-th best similarity found. Only non-empty
(term, block) posting lists are stored, so index size scales with the number of postings rather
than with terms times blocks.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from erario.llm import arrays

_BLOCK_SIZE = 128
_QUERY_BATCH_SIZE = 256
_TERM_BATCH_SIZE = 4096

# A hit is packed into one integer: similarity in the high bits, inverted row index in the low bits.
_ROW_BITS = 24
_MAX_ROW_INDEX = 2**_ROW_BITS - 1
_SCORE_SCALE = 2.0**36


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout, each with distinct terms, positive weights and norm <= 1."""

    terms: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def entries(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the entries of the given rows as (position in ``rows``, term, weight) arrays."""
        lengths = self.bounds[rows + 1] - self.bounds[rows]
        indices = arrays.concat_ranges(self.bounds[rows], lengths)
        return (
            np.repeat(np.arange(len(rows)), lengths),
            self.terms[indices],
            self.weights[indices],
        )


class BlockMaxIndex:
    def __init__(self, vectors: SparseVectors, n_terms: int):
        if len(vectors.bounds) > _MAX_ROW_INDEX:
            raise ValueError(f"An index holds fewer than {_MAX_ROW_INDEX} vectors.")
        # Cluster vectors by their highest-weighted term to tighten the other blocks' upper bounds.
        nonempty_rows = np.flatnonzero(np.diff(vectors.bounds))
        weight_order = np.lexsort((-vectors.weights, arrays.rows_of(vectors.bounds)))
        top_entries = weight_order[vectors.bounds[nonempty_rows]]
        rows = nonempty_rows[
            np.lexsort((vectors.weights[top_entries], vectors.terms[top_entries]))
        ]
        self._blocks = max(-(-len(rows) // _BLOCK_SIZE), 1)
        self._rows = np.pad(rows, (0, self._blocks * _BLOCK_SIZE - len(rows))).reshape(
            -1, _BLOCK_SIZE
        )

        slots, terms, weights = vectors.entries(rows)
        list_ids = terms * self._blocks + slots // _BLOCK_SIZE
        order = np.argsort(list_ids, kind="stable")
        self._bounds = arrays.run_bounds(list_ids[order])
        self._lists = list_ids[order[self._bounds[:-1]]]
        self._term_bounds = np.searchsorted(
            self._lists, np.arange(n_terms + 1) * self._blocks
        )
        self._places = (slots % _BLOCK_SIZE).astype(np.uint8)[order]
        self._weights = weights[order]
        self._maxima = np.maximum.reduceat(self._weights, self._bounds[:-1])

    def _maxima_of(self, terms: np.ndarray) -> np.ndarray:
        """Return a dense matrix of each given term's maximum weight per block."""
        term_maxima = SparseVectors(self._lists, self._maxima, self._term_bounds)
        term_idx, list_ids, maxima = term_maxima.entries(terms)
        matrix = np.zeros((len(terms), self._blocks))
        matrix[term_idx, list_ids % self._blocks] = maxima
        return matrix

    def _score(
        self, queries: SparseVectors, rows: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        """Score each query ``rows[i]`` against the vectors in block ``blocks[i]``."""
        query_idx, terms, weights = queries.entries(rows)
        list_ids = terms * self._blocks + blocks[query_idx]
        starts, ends = (
            self._bounds[np.searchsorted(self._lists, ids)]
            for ids in (list_ids, list_ids + 1)
        )
        lengths = ends - starts
        postings = arrays.concat_ranges(starts, lengths)
        flat_indices = (
            np.repeat(query_idx * _BLOCK_SIZE, lengths) + self._places[postings]
        )
        products = np.repeat(weights, lengths) * self._weights[postings]
        return np.bincount(flat_indices, products, len(rows) * _BLOCK_SIZE).reshape(
            -1, _BLOCK_SIZE
        )

    def _best_hits(
        self, queries: SparseVectors, rows: np.ndarray, k: int
    ) -> np.ndarray:
        query_idx, terms, weights = queries.entries(rows)
        unique_terms, term_idx = np.unique_inverse(terms)
        upper_bounds = np.zeros((len(rows), self._blocks))
        for start in range(0, len(unique_terms), _TERM_BATCH_SIZE):
            maxima = self._maxima_of(unique_terms[start : start + _TERM_BATCH_SIZE])
            in_batch = (start <= term_idx) & (term_idx < start + _TERM_BATCH_SIZE)
            query_weights = np.zeros((len(rows), len(maxima)))
            query_weights[query_idx[in_batch], term_idx[in_batch] - start] = weights[
                in_batch
            ]
            upper_bounds += query_weights @ maxima * _SCORE_SCALE
        top_hits = np.zeros((len(rows), k), np.int64)
        active = np.arange(len(rows))
        for blocks in np.argsort(-upper_bounds, axis=1).T:
            max_score = upper_bounds[active, blocks[active]]
            active = active[
                (max_score > 0) & (max_score + 1 >= top_hits[active, 0] >> _ROW_BITS)
            ]
            if not len(active):
                break
            scores = np.rint(
                self._score(queries, rows[active], blocks[active]) * _SCORE_SCALE
            )
            hits = (
                scores.astype(np.int64) << _ROW_BITS
                | _MAX_ROW_INDEX - self._rows[blocks[active]]
            )
            top_hits[active] = np.sort(np.hstack([top_hits[active], hits]), axis=1)[
                :, -k:
            ]
        return top_hits[:, ::-1]

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and inner products of each query's ``k`` nearest neighbours.

        Ties break by lower row index. If fewer than ``k`` vectors share a term with a query, its
        results are padded with row -1 and similarity 0.
        """
        hits = np.zeros((len(queries.bounds) - 1, k), np.int64)
        nonempty_rows = np.flatnonzero(np.diff(queries.bounds))
        for start in range(0, len(nonempty_rows), _QUERY_BATCH_SIZE):
            rows = nonempty_rows[start : start + _QUERY_BATCH_SIZE]
            hits[rows] = self._best_hits(queries, rows, k)
        similarities = (hits >> _ROW_BITS) / _SCORE_SCALE
        return (
            np.where(similarities > 0, _MAX_ROW_INDEX - (hits & _MAX_ROW_INDEX), -1),
            similarities,
        )
