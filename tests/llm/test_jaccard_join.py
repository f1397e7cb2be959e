from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa

from erario.llm import holders, metric_join, queries
from erario.llm.jaccard_join import JaccardJoin
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    generate_text,
    make_stored_df,
    with_clashing_columns,
    generate_words,
)
from tests.support import (
    assert_matches_statement,
    assert_same_rows,
    rows,
    get_sample_dir,
)


def get_shingles(text: str | None) -> frozenset:
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
    )


def meets_jaccard_threshold(left: frozenset, right: frozenset) -> bool:
    return bool(left) and 100 * len(left & right) >= 80 * len(left | right)


def assert_matches_brute_force(spark, documents: list[tuple], **options) -> None:
    doc_shingles = [(doc_id, get_shingles(text)) for doc_id, text in documents]
    valid_indices = [
        i for i, (doc_id, _) in enumerate(doc_shingles) if doc_id is not None
    ]
    edges = [
        pair
        for pair in combinations(valid_indices, 2)
        if meets_jaccard_threshold(*(doc_shingles[i][1] for i in pair))
    ]
    component_ids = [doc_id for doc_id, _ in doc_shingles]
    while any(component_ids[left] != component_ids[right] for left, right in edges):
        for left, right in edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    expected_components = [
        (doc_id, len(shingles), component_ids[i], sum(i in edge for edge in edges))
        for i, (doc_id, shingles) in enumerate(doc_shingles)
    ]
    min_doc_ids = {
        doc_shingles[i][1]: doc_shingles[i][0]
        for i in sorted(valid_indices, key=lambda i: -doc_shingles[i][0])
    }
    expected_pairs = [
        (
            *sorted([min_doc_ids[left], min_doc_ids[right]]),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(min_doc_ids, 2)
        if meets_jaccard_threshold(left, right)
    ]
    join = JaccardJoin(
        with_clashing_columns(make_documents_df(spark, documents)), **options
    )
    assert_same_rows(join.components(), expected_components)
    assert_same_rows(join.pairs(), expected_pairs)


def test_edge_case_documents_match_brute_force(spark):
    chain_words = generate_words(200, 1)
    long_text = generate_text(25_000, 2)
    documents = [
        (100 - i, " ".join(chain_words[5 * i : 5 * i + 60])) for i in range(20)
    ]
    documents += [
        (1, None),
        (2, ""),
        (3, " \t\n"),
        (4, "One two"),
        (5, "one\x0bTWO "),
        (6, "one"),
    ]
    documents += [
        (7, "Él"),
        (8, "él"),
        (9, "one\xa0two"),
        (None, "one two"),
        (4, "One two"),
    ]
    # Sharing 4 of 5 shingles is exactly at the threshold; 3 of 4 is below it.
    documents += [
        (10, generate_text(9, 3)),
        (11, generate_text(8, 3)),
        (12, generate_text(7, 3)),
    ]
    documents += [
        (13, "la " * 500),
        (14, "la " * 5),
        (-5, long_text),
        (2**62, replace_words(long_text, 300, 4)),
    ]
    assert_matches_brute_force(spark, documents)


def test_finds_all_pairs_in_clusters_larger_than_one_task(spark, monkeypatch):
    monkeypatch.setattr(holders, "_PROBE_FRACTION", 0.2)
    base_text = generate_text(120, 5)
    shared_prefix = generate_text(100, 6)
    documents = [(i, replace_words(base_text, i % 4, i)) for i in range(90)]
    documents += [
        (200 + i, f"{shared_prefix} {replace_words(generate_text(30, i % 6), 1, i)}")
        for i in range(60)
    ]
    assert_matches_brute_force(spark, documents, sets_per_task=20)


def make_clustered_sets() -> list[np.ndarray]:
    """Return sliding windows over several disjoint ranges, with Jaccard distances spanning 0 to 1."""
    return [
        1000 * cluster + np.arange(start, start + 40)
        for cluster in range(6)
        for start in range(0, 120, 2)
    ]


def test_voronoi_partitioning_splits_region_and_emits_each_pair_once(spark):
    sets = make_clustered_sets()
    members_df = make_stored_df(
        spark,
        [
            (0, b"%d" % i, i, 1, len(elements), elements.tobytes(), [])
            for i, elements in enumerate(sets)
        ],
        region=pa.int64(),
        key=pa.binary(),
        node=pa.int64(),
        copies=pa.int64(),
        size=pa.int64(),
        elements=pa.binary(),
        earlier=pa.list_(pa.int64()),
    )

    def build_edge_table(group: pa.Table, edges: np.ndarray) -> pa.Table:
        left, right = np.sort(group["node"].to_numpy()[edges[:2]], axis=0)
        return pa.table(
            {"one": left, "other": right, "region": group["region"].take(edges[0])}
        )

    schema = "one long, other long, region long"
    actual = rows(
        metric_join.join_regions(
            members_df, 80, build_edge_table, schema, sets_per_task=150
        )
    )
    frozen_sets = list(map(frozenset, sets))
    expected = [
        (a, b)
        for a, b in combinations(range(360), 2)
        if meets_jaccard_threshold(frozen_sets[a], frozen_sets[b])
    ]
    assert sorted(edge[:2] for edge in actual) == expected
    assert len({region for *_, region in actual}) > 3


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])


def test_query_matches_reference_sql(spark):
    data_dir = str(get_sample_dir("sf0.01"))
    assert_matches_statement(
        queries.jaccard_join(spark, data_dir), "near_duplicate_groups", data_dir
    )
