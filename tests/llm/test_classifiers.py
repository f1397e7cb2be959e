from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from erario.llm import queries
from erario.llm.arrays import lengths_to_bounds
from erario.llm.block_max import BlockMaxIndex, SparseVectors
from erario.llm.examples import sample_labelled_examples
from erario.llm.network import train
from erario.llm.quality_classifier import fit_quality_model, train_word_vectors
from erario.llm.toxicity import fit_toxicity_model
from tests.llm.corpus import (
    make_documents_df,
    make_labels_df,
    generate_text,
    with_clashing_columns,
    generate_words,
)
from tests.support import rows, get_sample_dir

# Placeholder words for toxic terms.
INSULTS = ["grawlix", "grawlixes", "quimp", "nittle"]


def held_out(spark, query, label_col: str) -> pd.DataFrame:
    folder = get_sample_dir("sf0.1")
    scored = (
        query(spark, str(folder))
        .select("doc_id", "held_out", "score", "predicted")
        .toPandas()
    )
    assert len(scored) == 10_000 and scored.score.between(0, 1).all()
    labels = pd.read_parquet(folder / "labels.parquet").rename(
        columns={label_col: "label"}
    )
    return scored[scored.held_out].merge(labels)


@pytest.mark.parametrize(
    "query, label",
    [(queries.quality_classifier, "quality"), (queries.toxicity, "toxic")],
)
def test_held_out_predictions_are_accurate_and_calibrated(spark, query, label):
    holdout = held_out(spark, query, label)
    assert (holdout.predicted == holdout.label).groupby(
        holdout.label
    ).mean().min() > 0.85
    assert ((holdout.score - holdout.label) ** 2).mean() < 0.015
    assert abs(holdout.score.mean() - holdout.label.mean()) < 0.02


@pytest.mark.parametrize("query", [queries.quality_classifier, queries.toxicity])
def test_held_out_labels_do_not_affect_scores(spark, tmp_path, query):
    before = query(spark, str(get_sample_dir())).toPandas()
    labels = pd.read_parquet(get_sample_dir() / "labels.parquet")
    is_held_out = labels.doc_id.isin(before.doc_id[before.held_out])
    labels.loc[is_held_out, ["quality", "toxic"]] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(get_sample_dir() / "documents.parquet")
    after = query(spark, str(tmp_path)).toPandas()
    assert is_held_out.any() and np.allclose(before.score, after.score)


def test_sampled_examples_are_capped_and_deduplicated(spark):
    texts = [(i, generate_text(20, i // 2)) for i in range(40)] + [
        (0, generate_text(20, 0)),
        (None, "x"),
    ]
    labels = [(i, 0) for i in range(38)] + [
        (0, 1),
        (38, None),
        (39, 7),
        (99, 1),
        (None, 1),
    ]
    documents = make_documents_df(spark, texts)
    labels = make_labels_df(spark, labels)
    examples = rows(
        sample_labelled_examples(documents, labels, 100).select("doc_id", "label")
    )
    assert sorted(examples) == [(0, 1), (1, 0), *[(i, 0) for i in range(2, 38, 2)]]
    assert 3 <= sample_labelled_examples(documents, labels, 5).count() <= 5


def test_word_vectors_do_not_depend_on_partitioning(spark):
    documents = make_documents_df(
        spark, [(i, generate_text(50, i)) for i in range(30)] + [(30, None)]
    )
    vectors = train_word_vectors(documents.coalesce(1))
    assert vectors.any() and np.array_equal(
        vectors, train_word_vectors(documents.repartition(4))
    )


def test_temperature_scaling_calibrates_overconfident_network():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(600, 20))
    targets = np.eye(2)[(features[:, 0] + rng.normal(size=600) > 0).astype(int)]
    network = train(features[:200], targets[:200], hidden=32, steps=400)
    calibrated = network.calibrated(features[200:400], targets[200:400])
    errors = [
        ((model.probabilities(features[400:]) - targets[400:]) ** 2).mean()
        for model in (calibrated, network)
    ]
    assert calibrated.temperature > 1 and errors[0] < errors[1]


def test_quality_model_scores_full_text_and_handles_edge_cases(spark):
    junk = [" ".join(f"{word}###" for word in generate_words(40, i)) for i in range(40)]
    texts = [*[generate_text(40, i + 100) for i in range(80)], *junk]
    labels = make_labels_df(spark, [(i, int(i < 80)) for i in range(120)])
    model = fit_quality_model(
        with_clashing_columns(make_documents_df(spark, enumerate(texts))), labels
    )
    clean = generate_text(40, 999)
    noisy = generate_text(60, 5) + " ".join(junk * 15)
    edge_cases = make_documents_df(
        spark, [(1, clean), (1, clean), (None, clean), (2, noisy), (3, None), (4, "")]
    )
    scores = [
        row.score
        for row in model.score(with_clashing_columns(edge_cases))
        .sort("doc_id")
        .collect()
    ]
    assert scores[0] == scores[1] == scores[2] > 0.5 > scores[3]
    assert 0 <= scores[4] == scores[5] <= 1


def test_toxicity_model_returns_evidence_and_handles_edge_cases(spark):
    toxic = [
        f"{generate_text(30, i)} {INSULTS[i % 4]} {INSULTS[i % 3]}" for i in range(30)
    ]
    texts = [*toxic, *[generate_text(30, i + 100) for i in range(150)]]
    labels = make_labels_df(spark, [(i, int(i < 30)) for i in range(180)])
    model = fit_toxicity_model(
        with_clashing_columns(make_documents_df(spark, enumerate(texts))), labels
    )
    long_toxic_text = f"{generate_text(25_000, 7)} “GRAWLIXED”, Quimp!"
    edge_cases = [
        (1, long_toxic_text),
        (1, long_toxic_text),
        (None, "nittle quimp"),
        (2, generate_text(30, 999)),
        (3, None),
        (4, ""),
    ]
    scored = (
        model.score(with_clashing_columns(make_documents_df(spark, edge_cases)))
        .sort("doc_id")
        .collect()
    )
    assert [row.score >= 0.7 for row in scored] == [True] * 3 + [False] * 3
    assert [len(row.evidence) for row in scored] == [10] * 3 + [0] * 3
    assert all(
        example.doc_id < 30 and example.label == 1
        for row in scored
        for example in row.evidence
    )


def test_toxicity_model_covers_large_toxic_vocabulary(spark):
    # Synthetic toxic vocabularies for 50 languages, 100 words each.
    vocabularies = [
        " ".join(f"{100 * language + i:04d}x" for i in range(100))
        for language in range(50)
    ]
    rng = np.random.default_rng(0)
    texts = [
        " ".join(rng.permutation(vocabularies[i % 50].split())) for i in range(400)
    ]
    texts += [generate_text(1000, i + 1000) for i in range(800)]
    labels = make_labels_df(spark, [(i, int(i < 400)) for i in range(len(texts))])
    model = fit_toxicity_model(make_documents_df(spark, enumerate(texts)), labels)
    scored = model.score(
        make_documents_df(spark, enumerate([*vocabularies, generate_text(1000, 1)]))
    ).sort("doc_id")
    assert [row.score >= 0.7 for row in scored.collect()] == [True] * 50 + [False]


@pytest.mark.parametrize("fit", [fit_quality_model, fit_toxicity_model])
def test_empty_training_data_gives_neutral_score(spark, fit):
    model = fit(make_documents_df(spark, []), make_labels_df(spark, []))
    assert model.score(make_documents_df(spark, [])).isEmpty()
    assert model.score(make_documents_df(spark, [(1, "text")])).first().score == 0.5


def to_sparse_vectors(matrix: np.ndarray) -> SparseVectors:
    row_indices, terms = np.nonzero(matrix)
    return SparseVectors(
        terms, matrix[row_indices, terms], lengths_to_bounds((matrix > 0).sum(axis=1))
    )


def test_block_max_index_is_exact_for_large_vocabulary():
    rng = np.random.default_rng(5)
    matrix = rng.random((500, 10_000)) * (rng.random((500, 10_000)) < 0.02)
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    neighbors, _ = BlockMaxIndex(to_sparse_vectors(matrix), 10_000).nearest(
        to_sparse_vectors(matrix), 5
    )
    assert np.array_equal(neighbors, np.argsort(-matrix @ matrix.T, axis=1)[:, :5])


def test_block_max_index_is_exact_and_skips_blocks(monkeypatch):
    rng = np.random.default_rng(4)
    matrix = rng.integers(1, 3, (4000, 60)) * (rng.random((4000, 60)) < 0.03)
    matrix = matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)
    index = BlockMaxIndex(to_sparse_vectors(matrix), 60)
    query_vectors = matrix[:300]
    scored_blocks = []
    original_score = index._score
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_blocks.extend(args[1]) or original_score(*args),
    )
    neighbors, similarities = index.nearest(to_sparse_vectors(query_vectors), 7)

    exact_similarities = query_vectors @ matrix.T
    expected = np.argsort(-exact_similarities.round(9), axis=1, kind="stable")[:, :7]
    assert np.allclose(
        similarities, np.take_along_axis(exact_similarities, expected, axis=1)
    )
    assert np.array_equal(neighbors, np.where(similarities > 0, expected, -1))
    assert len(scored_blocks) < 0.7 * len(query_vectors) * index._blocks
