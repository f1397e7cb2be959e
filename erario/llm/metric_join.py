"""Exact set similarity self-join under Jaccard distance, using recursive Voronoi partitioning.

Jacox and Samet, "Metric Space Similarity Joins", TODS 2008; Das Sarma, He and Chaudhuri,
"ClusterJoin", VLDB 2014.

A region is split by sampling a few members as pivots and assigning each set to the cell of its
nearest pivot (its home cell). By the triangle inequality, a set can be within the join radius of a
set in another cell only if that cell's pivot is at most twice the radius farther than its own. The
set is replicated to the cells in this window that precede its home cell. A final, virtual pivot is
equidistant from all sets, which keeps the space metric. It collects the sets that are far from
every real pivot, so they need not be replicated.

Cells are split recursively: by Spark while they are too large for one task, then within the task.
Regions that pivots cannot separate, such as dense clusters of near-duplicates, are divided into
tiles of bounded size.

Each matching pair is found exactly once. Replicas are flagged in the ``marks`` bitmask, and two
sets that share a flag are not compared, since they also share a cell that is home to one of them.

Members have these columns: ``region``; ``key``, the set identifier; ``node`` and ``copies``, the id
and count of the documents the set represents; ``size``; ``elements``, its 64-bit elements, which
may omit those unique to the set; and ``earlier``, the regions that take precedence for any pair
that also occurs in one of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    lit,
    min_by,
    pmod,
    struct,
    xxhash64,
)

from erario.llm import arrays
from erario.llm.tasks import map_groups, materialize_table
from erario.operators.joins import salted_join

_NUM_PIVOTS = 8
# Half the maximum distance, which is the smallest value that satisfies the triangle inequality.
_VIRTUAL_PIVOT_DISTANCE = 0.5
_LEAF_SETS = 16
# A split must leave at most this fraction of a region's pairs to compare.
_MAX_SPLIT_COST_RATIO = 0.75
# A set's weight is one unit, plus one for each full chunk of this many elements.
_ELEMENTS_PER_UNIT = 1024
_COLUMN_BATCH_SIZE = 2048
_EPSILON = 1e-9

# The two lowest bits of ``marks`` identify the side of a tile; each split level uses a higher bit.
_FIRST_SIDE, _SECOND_SIDE = 1, 2
_SPARK_LEVELS = range(2, 32)
_TASK_LEVELS = range(32, 63)

_COLUMNS = ("key", "node", "copies", "size", "elements", "earlier")


def _intersection_sizes(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute intersection sizes for all ``left`` x ``right`` pairs; undefined for self-pairs."""
    set_ids = np.union1d(left, right)
    left = np.searchsorted(set_ids, left)
    right = np.searchsorted(set_ids, right)
    elements = np.concatenate([sets[i] for i in set_ids])
    order = np.argsort(elements)
    set_idx = np.repeat(np.arange(len(set_ids)), [len(sets[i]) for i in set_ids])[order]
    bounds = arrays.run_bounds(elements[order])
    counts = np.diff(bounds)
    is_shared = counts > 1
    for side in (left, right):
        if len(side) < len(set_ids):
            is_shared &= arrays.row_sums(np.isin(set_idx, side), bounds) > 0
    set_idx = set_idx[np.repeat(is_shared, counts)]
    bounds = arrays.lengths_to_bounds(counts[is_shared])

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(bounds) - 1, _COLUMN_BATCH_SIZE):
        batch_bounds = bounds[start : start + _COLUMN_BATCH_SIZE + 1]
        incidence = np.zeros((len(set_ids), len(batch_bounds) - 1), np.float32)
        incidence[
            set_idx[batch_bounds[0] : batch_bounds[-1]], arrays.rows_of(batch_bounds)
        ] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


class _Region:
    """In-memory similarity join over the members assigned to one task."""

    def __init__(self, members: pa.Table, percent: int):
        elements, bounds = arrays.from_binary(members["elements"], np.int64)
        self.sets = np.split(elements, bounds[1:-1])
        self.sizes = members["size"].to_numpy()
        self.earlier = list(members["earlier"].to_numpy())
        self.percent = percent

    def cells(
        self, rows: np.ndarray, pivots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's home cell and a row-by-cell membership mask that includes replicas."""
        points = [*self.sets, *(self.sets[pivot] for pivot in pivots)]
        overlaps = _intersection_sizes(
            points, rows, len(self.sets) + np.arange(len(pivots))
        )
        pivot_sizes = np.array([len(self.sets[pivot]) for pivot in pivots])
        distance = 1 - overlaps / (self.sizes[rows, None] + pivot_sizes - overlaps)
        distance = np.column_stack(
            [distance, np.full(len(rows), _VIRTUAL_PIVOT_DISTANCE)]
        )
        home_cell = distance.argmin(axis=1)
        radius = 1 - self.percent / 100
        in_window = (
            distance <= distance.min(axis=1, keepdims=True) + 2 * radius + _EPSILON
        )
        return home_cell, in_window & (np.arange(len(pivots) + 1) <= home_cell[:, None])

    def _compare(self, rows: np.ndarray, flags: np.ndarray) -> np.ndarray:
        left, right = (
            np.flatnonzero(flags & side == 0) for side in (_SECOND_SIDE, _FIRST_SIDE)
        )
        is_candidate = (left[:, None] < right) & (flags[left, None] & flags[right] == 0)
        if not is_candidate.any():
            return np.empty((3, 0), np.int64)
        left, right = rows[left], rows[right]
        if any(len(self.earlier[row]) for row in rows):
            is_candidate &= _intersection_sizes(self.earlier, left, right) == 0
        overlaps = _intersection_sizes(self.sets, left, right)
        union_sizes = self.sizes[left, None] + self.sizes[right] - overlaps
        i, j = np.nonzero(is_candidate & (100 * overlaps >= self.percent * union_sizes))
        return np.stack([left[i], right[j], overlaps[i, j]])

    def links(
        self, rows: np.ndarray, flags: np.ndarray, level: int
    ) -> Iterator[np.ndarray]:
        """Yield matching pairs as (3, n) arrays: left index, right index, intersection size."""
        if len(rows) > _LEAF_SETS and level in _TASK_LEVELS:
            pivots = np.random.default_rng(level).choice(
                rows, _NUM_PIVOTS, replace=False
            )
            home_cell, membership = self.cells(rows, pivots)
            if (membership.sum(axis=0) ** 2).sum() <= _MAX_SPLIT_COST_RATIO * len(
                rows
            ) ** 2:
                for cell, in_cell in enumerate(membership.T):
                    replica_flags = (home_cell[in_cell] != cell).astype(
                        np.int64
                    ) << level
                    yield from self.links(
                        rows[in_cell], flags[in_cell] | replica_flags, level + 1
                    )
                return
        yield self._compare(rows, flags)


def _weight() -> Column:
    return expr(f"1 + length(elements) DIV {8 * _ELEMENTS_PER_UNIT}")


def _assign_cells(members: DataFrame, level: int, percent: int) -> DataFrame:
    """Add ``home`` and ``cells`` columns to members of large regions, one block at a time."""
    sample_hash = xxhash64("key", lit(level))
    pivots = (
        members.groupBy("region", pmod(sample_hash, lit(_NUM_PIVOTS)))
        .agg(min_by(struct(*members.columns), sample_hash).alias("pivot"))
        .select("pivot.*")
        .withColumn("block", expr("explode(sequence(0, blocks - 1))"))
    )

    def assign_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_pivot", "ascending"), ("key", "ascending")])
        is_pivot = block["is_pivot"].to_numpy()
        rows = np.flatnonzero(~is_pivot)
        home_cell, membership = _Region(block, percent).cells(
            rows, np.flatnonzero(is_pivot)
        )
        cells = arrays.to_lists(
            np.nonzero(membership)[1].copy(),
            arrays.lengths_to_bounds(membership.sum(axis=1)),
        )
        block_members = block.drop_columns("is_pivot").slice(0, len(rows))
        return block_members.append_column("home", [home_cell]).append_column(
            "cells", cells
        )

    with_pivots = members.withColumn("is_pivot", lit(False)).unionByName(
        pivots.withColumn("is_pivot", lit(True))
    )
    schema = f"{members.schema.toNullable().toDDL()}, home long, cells array<long>"
    return materialize_table(
        map_groups(with_pivots, ["region", "block"], assign_block, schema),
        "placed-sets",
    )


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Replicate members into tiles, one for each pair of blocks in a region."""
    paired = members.withColumn("partner", expr("explode(sequence(0, blocks - 1))"))
    side = f"CASE sign(block - partner) WHEN -1 THEN {_FIRST_SIDE} WHEN 1 THEN {_SECOND_SIDE} END"
    return paired.selectExpr(
        "region",
        "least(block, partner) * blocks + greatest(block, partner) AS tile",
        f"marks | nvl({side}, 0) AS marks",
        *_COLUMNS,
    )


def _split_into_bounded_groups(
    members: DataFrame, percent: int, max_weight: int
) -> DataFrame:
    """Partition members by ``region`` and ``tile`` into groups of at most about ``max_weight``."""
    members = members.withColumn("marks", lit(0).cast("long"))
    groups = []
    for level in _SPARK_LEVELS:
        weights = members.groupBy("region").agg(F.sum(_weight()).alias("weight"))
        large_regions = materialize_table(
            weights.filter(col("weight") > max_weight), "large-regions"
        )
        with_weights = salted_join(members, large_regions, ["region"])
        small_region_members = with_weights.filter("weight IS NULL")
        groups.append(
            small_region_members.selectExpr("region", "0L AS tile", "marks", *_COLUMNS)
        )
        if large_regions.isEmpty():
            break
        num_blocks = ceil(2 * col("weight") / max_weight)
        with_blocks = with_weights.filter("weight IS NOT NULL").withColumns(
            {"blocks": num_blocks, "block": pmod(xxhash64("key"), num_blocks)}
        )
        assigned = _assign_cells(with_blocks, level, percent)

        member_shares = assigned.select(
            "region",
            explode("cells").alias("cell"),
            (_weight() / col("weight")).alias("share"),
        )
        cell_shares = member_shares.groupBy("region", "cell").agg(
            F.sum("share").alias("share")
        )
        should_split = (F.sum(F.pow("share", 2)) <= _MAX_SPLIT_COST_RATIO) & lit(
            level + 1 in _SPARK_LEVELS
        )
        split_decisions = materialize_table(
            cell_shares.groupBy("region").agg(should_split.alias("helps")), "splits"
        )
        assigned = salted_join(assigned, split_decisions, ["region"])
        groups.append(_assign_tiles(assigned.filter("NOT helps")))
        if split_decisions.filter("helps").isEmpty():
            break
        cell_members = assigned.filter("helps").withColumn("cell", explode("cells"))
        members = cell_members.selectExpr(
            "xxhash64(region, cell) AS region",
            f"IF(cell = home, marks, marks | {1 << level}L) AS marks",
            *_COLUMNS,
        )
    return reduce(DataFrame.unionByName, groups)


def join_regions(
    members: DataFrame,
    percent: int,
    report: Callable[[pa.Table, np.ndarray], pa.Table],
    schema: str,
    sets_per_task: int,
) -> DataFrame:
    """Find the pairs within each region whose Jaccard similarity is at least ``percent``.

    Matching pairs are processed in the task that finds them. ``report`` receives a group's members
    and a (3, n) array of pairs (left index, right index, intersection size), and returns the
    output rows.
    """

    def join_group(group: pa.Table) -> pa.Table:
        flags = group["marks"].to_numpy()
        order = np.argsort(flags & _SECOND_SIDE, kind="stable")
        pairs = _Region(group, percent).links(order, flags[order], _TASK_LEVELS.start)
        return report(group, np.hstack(list(pairs)))

    groups = _split_into_bounded_groups(members, percent, sets_per_task)
    return map_groups(groups, ["region", "tile"], join_group, schema)
