"""Front-coded runs of sorted strings, and a loser tree that merges them without decoding.

Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting", IPDPS 2020.
"""

from __future__ import annotations

import numpy as np

from erario.llm.arrays import lengths_to_bounds, rows_of

_EXHAUSTED = -1
_VACANT = 2**29


def common_prefix_lengths(strings: np.ndarray) -> np.ndarray:
    """Return each byte-matrix row's longest common prefix (LCP) length with the previous row."""
    mismatches = np.ones((len(strings), strings.shape[1] + 1), bool)
    mismatches[1:, :-1] = strings[1:] != strings[:-1]
    return mismatches.argmax(axis=1)


def argsort_strings(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix."""
    rows = np.ascontiguousarray(strings).view(f"S{strings.shape[1]}").ravel()
    return np.argsort(rows, kind="stable")


def front_encode(
    strings: np.ndarray, lengths: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each string's LCP length with its predecessor in the run, and the concatenated tails.

    ``strings`` is a byte matrix whose rows are valid up to ``lengths``. ``bounds`` delimits the
    runs, which must be sorted and non-empty.
    """
    lcps = np.minimum(
        common_prefix_lengths(strings), np.minimum(lengths, np.roll(lengths, 1))
    )
    lcps[bounds[:-1]] = 0
    positions = np.arange(strings.shape[1])
    return lcps, strings[(lcps[:, None] <= positions) & (positions < lengths[:, None])]


def merge_runs(
    lcps: np.ndarray, lengths: np.ndarray, tails: bytes, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge front-coded runs, returning the sort order and the LCP lengths in that order.

    Each tree node stores the loser of its last comparison and that loser's LCP with the winner.
    The candidate moving up the tree tracks its own LCP with the same winner. The string with the
    longer LCP sorts first, so bytes are compared only on a tie, and only past the common prefix.
    """
    n_runs = len(bounds) - 1
    tail_ends = lengths_to_bounds(lengths - lcps)[1:]
    end_offsets = tail_ends.tolist()
    base_offsets = (tail_ends - lengths).tolist()
    leaf_parents = ((rows_of(bounds) + n_runs) // 2).tolist()
    next_lcps = np.roll(lcps, -1).astype(np.int64)
    next_lcps[bounds[1:] - 1] = _EXHAUSTED
    next_lcps = next_lcps.tolist()

    losers = [0] * n_runs
    loser_lcps = [_VACANT] * n_runs
    run_heads = bounds[:-1].tolist()
    order = []
    merged_lcps = []
    candidate = 0
    lcp = _VACANT if n_runs else _EXHAUSTED
    while lcp != _EXHAUSTED:
        if lcp == _VACANT:
            candidate, lcp = run_heads.pop(), 0
            node = leaf_parents[candidate]
        else:
            order.append(candidate)
            merged_lcps.append(lcp)
            node = leaf_parents[candidate]
            lcp = next_lcps[candidate]
            candidate += 1
        while node:
            other_lcp = loser_lcps[node]
            if other_lcp > lcp:
                losers[node], candidate = candidate, losers[node]
                loser_lcps[node], lcp = lcp, other_lcp
            elif other_lcp == lcp and _EXHAUSTED < lcp < _VACANT:
                other = losers[node]
                pos = base_offsets[candidate] + lcp
                end = end_offsets[candidate]
                other_pos = base_offsets[other] + lcp
                other_end = end_offsets[other]
                while (
                    pos < end
                    and other_pos < other_end
                    and tails[pos] == tails[other_pos]
                ):
                    pos += 1
                    other_pos += 1
                loser_lcps[node] = pos - base_offsets[candidate]
                if pos < end and (
                    other_pos == other_end or tails[other_pos] < tails[pos]
                ):
                    losers[node], candidate = candidate, other
            node >>= 1
    return np.array(order, np.int64), np.array(merged_lcps, np.int64)
