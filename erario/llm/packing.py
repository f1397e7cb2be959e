"""Pack document pieces into as few training sequences as possible, without truncation.

Best-fit decreasing (Ding et al., "Fewer Truncations Improve Language Modeling", ICML 2024) is
sequential, so it is distributed over a tree. Each leaf packs a bounded, random subset of the
pieces and emits its nearly full sequences. Underfilled sequences are passed to the parent as
single items and repacked with those of its other children. The root emits all remaining sequences.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    lit,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from erario.llm.tasks import map_groups, materialize_table

_FAN_IN = 16
_FILL_RATIO_THRESHOLD = 0.999


def best_fit_decreasing(
    sizes: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset, packing largest first into the fullest bin that fits."""
    item_bins = np.empty(len(sizes), np.int64)
    item_offsets = np.empty(len(sizes), np.int64)
    free_spaces: list[int] = []
    bins_by_free_space: dict[int, list[int]] = {}
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item, size in zip(order.tolist(), sizes[order].tolist()):
        idx = bisect_left(free_spaces, size)
        if idx == len(free_spaces):
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        else:
            free_space = free_spaces[idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del bins_by_free_space[free_space], free_spaces[idx]
        item_bins[item], item_offsets[item] = bin_id, capacity - free_space
        if free_space - size not in bins_by_free_space:
            insort(free_spaces, free_space - size)
        bins_by_free_space.setdefault(free_space - size, []).append(bin_id)
    return item_bins, item_offsets


def _pack_node(
    capacity: int, passed_up: int, first_node: int, rows: pa.Table
) -> pa.Table:
    """Pack one tree node, treating each input sequence or unassigned piece as a single item."""
    rows = rows.sort_by([("sequence_id", "ascending"), ("tie_break", "ascending")])
    lengths = rows["length"].to_numpy()
    sequence_ids = rows["sequence_id"].to_numpy()
    item_idx = (
        np.arange(len(rows))
        if sequence_ids[0] < 0
        else np.unique_inverse(sequence_ids).inverse_indices
    )
    item_bins, item_offsets = best_fit_decreasing(
        np.bincount(item_idx, lengths).astype(np.int64), capacity
    )
    bins = item_bins[item_idx]

    # Best fit leaves at most one bin half empty, and two fuller bins can never be merged. If the
    # parent cannot take every underfilled bin, pass up the emptiest, which can still be improved.
    bin_loads = np.bincount(bins, lengths)
    piece_counts = np.bincount(bins)
    load_order = np.argsort(bin_loads, kind="stable")
    is_open = bin_loads < _FILL_RATIO_THRESHOLD * capacity
    is_open[
        load_order[
            np.cumsum(piece_counts[load_order]) - piece_counts[load_order] >= passed_up
        ]
    ] = False

    node = rows["node"][0].as_py()
    return pa.table(
        {
            **{name: rows[name] for name in ("piece", "length", "tie_break")},
            "node": np.full(len(rows), node // _FAN_IN),
            "sequence_id": (first_node + node) << 32 | bins,
            "offset": rows["offset"].to_numpy() + item_offsets[item_idx],
            "is_open": is_open[bins],
        }
    )


def pack(
    pieces: DataFrame, capacity: int, *, pieces_per_task: int = 20_000
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows that have a ``length`` of at most ``capacity``.

    Offsets start at 0 and leave no gaps. All columns are shuffled with their rows, so drop the
    token ids if only the layout is needed. The layout is independent of row order and
    partitioning. Duplicate rows are packed once per occurrence, and a null length is treated as 0.
    Existing ``sequence_id`` and ``offset`` columns are overwritten. Empty input produces empty
    output.
    """
    pieces = materialize_table(pieces.drop("sequence_id", "offset"), "pieces")
    num_pieces, max_length = pieces.agg(count("*"), F.max("length")).first()
    if (max_length or 0) > capacity:
        raise ValueError(
            f"A piece of {max_length} tokens does not fit a sequence of {capacity}."
        )
    num_nodes = max(math.ceil(num_pieces / pieces_per_task), 1)
    tie_break = xxhash64("*")
    pending = pieces.select(
        struct("*").alias("piece"),
        coalesce("length", lit(0)).cast("long").alias("length"),
        tie_break.alias("tie_break"),
        pmod(tie_break, lit(num_nodes)).alias("node"),
        lit(-1).cast("long").alias("sequence_id"),
        lit(0).cast("long").alias("offset"),
        lit(True).alias("is_open"),
    )
    schema = pending.schema.toNullable().toDDL()

    completed, first_node = [], 0
    while True:
        passed_up = max(pieces_per_task // _FAN_IN, 1) if num_nodes > 1 else 0
        pack_fn = partial(_pack_node, capacity, passed_up, first_node)
        packed = materialize_table(
            map_groups(pending, ["node"], pack_fn, schema), "packed"
        )
        completed.append(packed.filter("NOT is_open"))
        if num_nodes == 1:
            return reduce(DataFrame.union, completed).select(
                "piece.*", "sequence_id", "offset"
            )
        pending = packed.filter("is_open")
        first_node = first_node + num_nodes
        num_nodes = math.ceil(num_nodes / _FAN_IN)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return grouped.selectExpr(
        "sequence_id",
        "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
        "pieces.doc_id AS doc_ids",
        "pieces.length AS lengths",
    )
