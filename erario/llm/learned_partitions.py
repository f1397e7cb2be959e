"""Learn vector space partitions from a sample and train a classifier to route any vector to them.

Follows Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor
Search", ICLR 2020: split the sample's k-NN graph into balanced partitions with a small edge cut,
then train a small network to predict which partitions contain a vector's neighbours.
"""

from __future__ import annotations

import numpy as np

from erario.llm.network import Network, train

_GRAPH_DEGREE = 15
_ROW_BATCH_SIZE = 256
_SMOOTHING_PASSES = 20
_REFINING_PASSES = 10
_MAX_IMBALANCE = 1.1
_HIDDEN_UNITS = 128
_TRAINING_STEPS = 600


def l2_normalise(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit length. All vectors must be non-zero."""
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def build_knn_graph(points: np.ndarray, degree: int) -> np.ndarray:
    """Return each point's ``degree`` nearest neighbours by inner product, including itself."""
    degree = min(degree, len(points))
    batches = np.split(points, range(_ROW_BATCH_SIZE, len(points), _ROW_BATCH_SIZE))
    return np.vstack(
        [
            np.argpartition(batch @ points.T, -degree)[:, -degree:].copy()
            for batch in batches
        ]
    )


def _spectral_bisect(
    points: np.ndarray, graph: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Split the graph into equal-sized partitions by recursive spectral bisection.

    The projection onto the first principal component is smoothed along the edges to approximate the
    graph's Fiedler vector, then split at the quantile that keeps the final partitions balanced.
    """
    labels = np.zeros(len(points), np.int64)
    stack = [(np.arange(len(points)), 0, n_partitions)]
    while stack:
        nodes, first_label, n_labels = stack.pop()
        labels[nodes] = first_label
        if n_labels == 1:
            continue
        local_idx = np.full(len(points), len(nodes))
        local_idx[nodes] = np.arange(len(nodes))
        edges = local_idx[graph[nodes]]
        internal_degree = np.maximum((edges < len(nodes)).sum(axis=1), 1)
        centred = points[nodes] - points[nodes].mean(axis=0)
        projection = centred @ np.linalg.eigh(centred.T @ centred).eigenvectors[:, -1]
        for _ in range(_SMOOTHING_PASSES):
            projection = (
                projection
                + np.append(projection, 0)[edges].sum(axis=1) / internal_degree
            )
            projection -= projection.mean()
        half = n_labels // 2
        low, high = np.split(
            nodes[np.argsort(projection, kind="stable")],
            [len(nodes) * half // n_labels],
        )
        stack += [(low, first_label, half), (high, first_label + half, n_labels - half)]
    return labels


def _count_neighbours_per_partition(
    graph: np.ndarray, labels: np.ndarray, n_partitions: int
) -> np.ndarray:
    counts = np.zeros((len(graph), n_partitions), np.float32)
    np.add.at(counts, (np.arange(len(graph))[:, None], labels[graph]), 1)
    return counts


def partition_graph(
    points: np.ndarray, graph: np.ndarray, n_partitions: int
) -> np.ndarray:
    """Return each node's partition label.

    After bisection, nodes move greedily to the partition where they have the most neighbours,
    subject to the balance constraint.
    """
    labels = _spectral_bisect(points, graph, n_partitions)
    nodes = np.arange(len(points))
    sizes = np.bincount(labels, minlength=n_partitions)
    mean_size = len(points) / n_partitions
    for _ in range(_REFINING_PASSES):
        neighbour_counts = _count_neighbours_per_partition(graph, labels, n_partitions)
        best_labels = neighbour_counts.argmax(axis=1)
        gain = neighbour_counts[nodes, best_labels] - neighbour_counts[nodes, labels]
        for node in np.argsort(-gain, kind="stable")[: np.count_nonzero(gain)]:
            source, target = labels[node], best_labels[node]
            if (
                sizes[target] + 1 <= mean_size * _MAX_IMBALANCE
                and sizes[source] - 1 >= mean_size / _MAX_IMBALANCE
            ):
                sizes[source] -= 1
                sizes[target] += 1
                labels[node] = target
    return labels


def fit_router(sample: np.ndarray, n_partitions: int) -> Network:
    """Train a classifier that maps a vector's direction to the partitions of its neighbours."""
    points = l2_normalise(sample)
    graph = build_knn_graph(points.astype(np.float32), _GRAPH_DEGREE)
    labels = partition_graph(points, graph, n_partitions)
    targets = (
        _count_neighbours_per_partition(graph, labels, n_partitions) / graph.shape[1]
    )
    return train(points, targets, _HIDDEN_UNITS, _TRAINING_STEPS)
