from __future__ import annotations

import shutil

import pandas as pd
import pytest

import corpus_pipeline
from erario.llm import queries
from erario.sources.workspace import materialize
from tests.llm.corpus import replace_words, generate_text, with_clashing_columns
from tests.support import get_sample_dir

BOILERPLATE = "Subscribe to our letter for more like this"


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Return a directory with the sample documents plus injected test cases (IDs 5000 and above)."""
    corpus_dir = tmp_path_factory.mktemp("corpus")
    sample_dir = get_sample_dir("sf0.01")
    for name in ("labels", "benchmark"):
        shutil.copy(sample_dir / f"{name}.parquet", corpus_dir)
    benchmark_text = min(
        pd.read_parquet(sample_dir / "benchmark.parquet").text, key=len
    )
    # Synthetic test data, including the insults.
    injected_texts = {
        5000: generate_text(200, 1),
        5001: replace_words(generate_text(200, 1), 2, 2),
        5002: generate_text(200, 1),
        5003: f"{generate_text(40, 3)} you worthless pathetic clown",
        5004: f"{generate_text(80, 4)} {' '.join(benchmark_text.split())} {generate_text(30, 5)}",
        5005: None,
        5006: "",
        5007: generate_text(30_000, 6),
        **{5010 + i: f"{generate_text(50, i + 10)}\n{BOILERPLATE}" for i in range(5)},
        5015: BOILERPLATE,
        **{i: f"{generate_text(60, i)}\n{benchmark_text}" for i in range(5016, 5022)},
    }
    injected_rows = [
        *injected_texts.items(),
        (5007, injected_texts[5007]),
        (None, generate_text(30, 7)),
    ]
    injected_rows = pd.DataFrame(injected_rows, columns=["doc_id", "text"])
    documents = pd.concat(
        [pd.read_parquet(sample_dir / "documents.parquet"), injected_rows],
        ignore_index=True,
    )
    documents.astype({"doc_id": "Int64", "n_chars": "Int64"}).to_parquet(
        corpus_dir / "documents.parquet"
    )
    return str(corpus_dir)


def test_stages_remove_expected_documents_and_match_full_run(spark, folder):
    documents_df = with_clashing_columns(queries.read(spark, folder, "documents"))
    remaining_ids = [None, *range(5000, 5008), 5007, *range(5010, 5022)]
    removed_ids_by_stage = {
        "toxicity": [5003],
        "line_dedup": [5015],
        "jaccard_join": [5001, 5002, 5007],
        "decontamination": [5004, *range(5016, 5022)],
    }
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, documents_df, folder))
        assert filtered_df.dtypes == documents_df.dtypes
        for doc_id in removed_ids_by_stage[name]:
            remaining_ids.remove(doc_id)
        injected_rows = (
            filtered_df.filter("doc_id IS NULL OR doc_id >= 5000")
            .sort("doc_id")
            .collect()
        )
        assert [row.doc_id for row in injected_rows] == remaining_ids
        documents_df = filtered_df

    texts = {row.doc_id: (row.text, row.n_chars) for row in injected_rows}
    assert BOILERPLATE in texts[5010][0] and texts[5011] == (
        generate_text(50, 11),
        len(generate_text(50, 11)),
    )
    packed_df = corpus_pipeline.run(spark, folder).filter("piece = 0").select("doc_id")
    assert (
        packed_df.sort("doc_id").collect()
        == documents_df.select("doc_id").sort("doc_id").collect()
    )
    assert packed_df.count() > 700


def test_every_stage_handles_empty_input(spark, folder):
    empty_df = queries.read(spark, folder, "documents").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty_df, folder).isEmpty()
