from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from erario.llm import queries
from erario.llm.learned_partitions import partition_graph, l2_normalise, build_knn_graph
from erario.llm.nearest_neighbours import PartitionIndex
from tests.llm.corpus import make_stored_df, with_clashing_columns
from tests.support import rows, get_sample_dir


def make_embeddings_df(spark, vectors):
    return make_stored_df(
        spark, vectors, vec_id=pa.int64(), embedding=pa.list_(pa.float32())
    )


def make_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(1)
    points = rng.normal(size=(8, 16))[np.arange(count) % 8] + rng.normal(
        0, 0.3, (count, 16)
    )
    return points.astype(np.float32).astype(float)


def recall(results: list, vectors: np.ndarray, k: int) -> float:
    """Return recall@k, asserting that the scores are exact and correctly ranked."""
    hits = 0
    for query_id in range(0, len(vectors), 20):
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        neighbours = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: row.rank,
        )
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            math.isclose(row.score, scores[row.vec_id], rel_tol=1e-12)
            for row in neighbours
        )
        hits += sum(
            scores[row.vec_id] >= np.sort(scores)[-k] - 1e-12 for row in neighbours
        )
    return hits / len(results)


def test_graph_partitions_are_balanced_and_follow_clusters():
    points = l2_normalise(make_clustered_vectors(800))
    graph = build_knn_graph(points, 10)
    partition_ids = partition_graph(points, graph, 8)
    assert (
        90 <= np.bincount(partition_ids).min()
        and np.bincount(partition_ids).max() <= 110
    )
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


def test_query_meets_recall_target(spark):
    data_dir = get_sample_dir("sf0.1")
    table = pq.read_table(data_dir / "embeddings.parquet").sort_by("vec_id")
    results = queries.nearest_neighbours(spark, str(data_dir)).collect()
    assert recall(results, np.array(table["embedding"].to_pylist()), 20) >= 0.9


def test_clustered_vectors_need_few_probes_despite_many_duplicates(spark):
    vectors = make_clustered_vectors(1500) * 2.0 ** (np.arange(1500) % 2)[:, None]
    vectors[1000:] = vectors[0]
    embeddings_df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = PartitionIndex(embeddings_df, 10, max_sample=600, rows_per_task=25)
    results = index.search(embeddings_df.filter("vec_id % 20 = 0")).collect()
    assert index.sizes.sum() == 1500 and index.probes < index.partitions / 2
    assert recall(results, vectors, 10) >= 0.9


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = [(0, [1, 0]), (3, [2, 5]), (2, [2, -1]), (1, [-1, 1]), (1, [-1, 1])]
    invalid = [None, [], [0, 0], [1, None], [math.nan, 1], [math.inf, 1], [1, 1, 1]]
    embeddings_df = with_clashing_columns(
        make_embeddings_df(spark, [*valid, *enumerate(invalid, 10), (None, [9, 9])])
    )
    actual_df = PartitionIndex(embeddings_df, 20).search(
        embeddings_df.filter("vec_id = 0 OR vec_id >= 10")
    )
    assert rows(actual_df) == [(0, 1, 2, 2.0), (0, 2, 3, 2.0), (0, 3, 1, -1.0)]


def test_empty_input_returns_no_rows(spark):
    embeddings_df = make_embeddings_df(spark, [])
    assert PartitionIndex(embeddings_df, 20).search(embeddings_df).isEmpty()
