"""Approximate maximum inner product search over learned partitions.

A classifier trained on a bounded sample (see ``learned_partitions``) assigns each vector to one
partition and routes each query to its most probable partitions, where all candidates are ranked
exactly. The number of probes is calibrated: sample queries are run against all rows by brute
force, and the index uses the fewest probes that reach the target recall on them.

Large partitions and their queries are split into blocks, so the work per task is bounded
regardless of data skew.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, row_number, sequence

from erario.llm import arrays
from erario.llm.learned_partitions import l2_normalise, fit_router
from erario.llm.tasks import (
    Batches,
    hash_sample,
    map_batches,
    map_groups,
    materialize_table,
)

_QUERY_BATCH_SIZE = 256
_SAMPLE_PER_PARTITION = 16
_HITS_SCHEMA = "query_id long, vec_id long, score double, partition long"


def _select_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Select ``vec_id`` and ``vector`` for finite, non-zero vectors, deduplicated by id."""
    vectors = embeddings.selectExpr(
        "cast(vec_id AS long) AS vec_id", "cast(embedding AS array<double>) AS vector"
    ).filter(
        "vec_id IS NOT NULL AND exists(vector, x -> x <> 0)"
        " AND forall(vector, x -> nvl(abs(x) < double('inf'), false))"
    )
    return vectors.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _to_matrix(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return (
        pc.list_flatten(rows["vector"])
        .to_numpy()
        .reshape(len(rows), -1 if len(rows) else 0)
    )


def _best_hits(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """Return the top ``k`` rows for each query, excluding self-matches.

    Candidates are shortlisted with a matrix product. Its rounding error depends on row position,
    so their scores are recomputed in a fixed summation order to make equal vectors tie exactly.
    """
    query_matrix = _to_matrix(queries)
    row_matrix = _to_matrix(rows)
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for start in range(0, len(queries) if len(rows) else 0, _QUERY_BATCH_SIZE):
        batch = query_matrix[start : start + _QUERY_BATCH_SIZE]
        not_self = query_ids[start : start + _QUERY_BATCH_SIZE, None] != row_ids
        approx_scores = np.where(not_self, batch @ row_matrix.T, -np.inf)
        kth = max(len(rows) - k, 0)
        tolerance = 1e-12 * np.abs(batch) @ np.abs(row_matrix).max(axis=0)
        threshold = np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance
        query_idx, row_idx = np.nonzero(
            not_self & ~(approx_scores < threshold[:, None])
        )
        scores = np.zeros(len(query_idx))
        for query_values, row_values in zip(batch.T, row_matrix.T):
            scores += query_values[query_idx] * row_values[row_idx]
        order = np.lexsort((row_ids[row_idx], -scores, query_idx))
        top_k = order[
            arrays.concat_ranges(0, np.diff(arrays.run_bounds(query_idx))) < k
        ]
        hits.append((start + query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*hits))
    partition = rows["partition"].take(row_idx)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "vec_id": row_ids[row_idx],
            "score": scores,
            "partition": partition,
        }
    )


def _top_k_hits(hits: DataFrame, k: int) -> DataFrame:
    window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return hits.withColumn("rank", row_number().over(window)).filter(col("rank") <= k)


def _counts(df: DataFrame, num_partitions: int) -> np.ndarray:
    count_table = df.groupBy("partition").count().toArrow()
    counts = np.zeros(num_partitions, np.int64)
    counts[count_table["partition"].to_numpy()] = count_table["count"].to_numpy()
    return counts


def _blocks(counts: np.ndarray, size: int) -> tuple[Column, Column]:
    """Return columns that hash a row to one block of its partition and explode it to all blocks."""
    num_blocks = lit(np.maximum(-(-counts // size), 1).tolist())[
        col("partition").cast("int")
    ]
    return pmod(F.hash("vec_id"), num_blocks), explode(sequence(lit(0), num_blocks - 1))


class PartitionIndex:
    """Approximate nearest neighbour index over ``embeddings`` (``vec_id``, ``embedding``).

    Partitions are learned from at most ``max_sample`` vectors. The number of ``probes`` is tuned
    on ``recall_queries`` of them, and ``recall`` is their measured recall against brute force.

    Vectors are excluded if they are null or zero, contain a null or non-finite value, have a null
    id, or differ from the most common dimension. For duplicate ids, the smallest vector is kept.
    Other columns are ignored. An empty index returns no results.
    """

    def __init__(
        self,
        embeddings: DataFrame,
        neighbours: int,
        *,
        min_recall: float = 0.96,
        max_sample: int = 8192,
        recall_queries: int = 256,
        rows_per_task: int = 4096,
    ):
        self.neighbours = neighbours
        self._rows_per_task = rows_per_task
        vectors = materialize_table(_select_valid_vectors(embeddings), "vectors")
        lengths = vectors.groupBy(F.size("vector").alias("length")).count()
        self._length, total = lengths.orderBy(desc("count"), "length").first() or (1, 0)
        vectors = vectors.filter(F.size("vector") == self._length)
        sample = hash_sample(vectors, "vec_id", max_sample).toArrow()

        target_partitions = min(
            round(math.sqrt(total) / 2), len(sample) // _SAMPLE_PER_PARTITION
        )
        self.partitions = max(target_partitions, 1)
        router = fit_router(
            _to_matrix(sample) if total else np.ones((1, 1)), self.partitions
        )

        def assign_partitions(batches: Batches) -> Batches:
            for batch in batches:
                partition_ids = router.logits(l2_normalise(_to_matrix(batch))).argmax(
                    axis=1
                )
                yield batch.append_column("partition", pa.array(partition_ids))

        assigned = map_batches(
            vectors,
            assign_partitions,
            "vec_id long, vector array<double>, partition long",
        )
        self._router = router
        self._rows = materialize_table(assigned, "partitioned-vectors")
        self.sizes = _counts(self._rows, self.partitions)
        self.probes, self.recall = self._fewest_probes(
            sample[:recall_queries], min_recall
        )

    def _fewest_probes(self, queries: pa.Table, min_recall: float) -> tuple[int, float]:
        k, queries = self.neighbours, queries.sort_by("vec_id")

        def brute_force_search(batches: Batches) -> Batches:
            for batch in batches:
                yield from _best_hits(queries, pa.table(batch), k).to_batches()

        ground_truth = _top_k_hits(
            map_batches(self._rows, brute_force_search, _HITS_SCHEMA), k
        ).toArrow()
        if not len(ground_truth):
            return self.partitions, 1.0
        probe_rank = np.argsort(
            np.argsort(-self._router.logits(l2_normalise(_to_matrix(queries))))
        )
        query_idx = np.searchsorted(
            queries["vec_id"].to_numpy(), ground_truth["query_id"].to_numpy()
        )
        recalls = np.cumsum(
            np.bincount(probe_rank[query_idx, ground_truth["partition"].to_numpy()])
        ) / len(ground_truth)
        last_probe = min(np.searchsorted(recalls, min_recall), len(recalls) - 1)
        return int(last_probe) + 1, float(recalls[last_probe])

    def _routed(self, queries: DataFrame) -> DataFrame:
        """Return one row per query and probed partition, adding probes if rows are too few."""
        router = self._router
        probes = self.probes
        sizes = self.sizes
        k = self.neighbours

        def route_queries(batches: Batches) -> Batches:
            for batch in batches:
                order = np.argsort(-router.logits(l2_normalise(_to_matrix(batch))))
                preceding_rows = np.cumsum(sizes[order], axis=1) - sizes[order]
                is_probed = (np.arange(len(sizes)) < probes) | (preceding_rows <= k)
                is_probed &= sizes[order] > 0
                bounds = arrays.lengths_to_bounds(is_probed.sum(axis=1))
                yield batch.append_column(
                    "probed", arrays.to_lists(order[is_probed], bounds)
                )

        valid_queries = _select_valid_vectors(queries).filter(
            F.size("vector") == self._length
        )
        routed = map_batches(
            valid_queries,
            route_queries,
            "vec_id long, vector array<double>, probed array<long>",
        )
        return materialize_table(routed, "queries").selectExpr(
            "vec_id", "vector", "explode(probed) partition"
        )

    def search(self, queries: DataFrame) -> DataFrame:
        """Return the approximate nearest neighbours of each query.

        Output columns are ``query_id``, one-based ``rank``, ``vec_id`` and ``score``. Queries use
        the same schema and validation rules as indexed rows, and never match their own id. The
        score is the double-precision inner product; ties are broken by the smaller id.
        """
        routed, k = self._routed(queries), self.neighbours
        row_block, all_row_blocks = _blocks(self.sizes, self._rows_per_task)
        query_block, all_query_blocks = _blocks(
            _counts(routed, self.partitions), self._rows_per_task
        )
        index_df = self._rows.select(
            "*",
            row_block.alias("rows"),
            all_query_blocks.alias("queries"),
            lit(False).alias("asks"),
        )
        query_df = routed.select(
            "*",
            all_row_blocks.alias("rows"),
            query_block.alias("queries"),
            lit(True).alias("asks"),
        )

        def rerank(group: pa.Table) -> pa.Table:
            is_query = group["asks"]
            return _best_hits(
                group.filter(is_query), group.filter(pc.invert(is_query)), k
            )

        combined = index_df.unionByName(query_df)
        hits = map_groups(
            combined, ["partition", "rows", "queries"], rerank, _HITS_SCHEMA
        )
        return _top_k_hits(hits, k).select("query_id", "rank", "vec_id", "score")
