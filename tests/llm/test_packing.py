from __future__ import annotations

import math
import random
import zlib
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from erario.llm import queries
from erario.llm.packing import best_fit_decreasing, pack, assemble_sequences
from erario.llm.tokenizing import tokenize_and_chunk, resolve_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    make_stored_df,
    with_clashing_columns,
)
from tests.support import assert_same_rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's 2024...  WE'RE e\u0301 \u0301x İΣ ΟΔΟΣ 😀\xa0a\u2003b\x1cc\x85d\0e J\u030c.",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> Word, word. WORD,. x's, 'S.",
    "x" * 5000,
]


def get_expected_token_ids(tokenizer_name: str, documents: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in documents
    ]


def count_sequences(packed: list, capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    sorted_chunks = sorted(
        packed, key=lambda row: (row.sequence_id, row.offset, row.length or 0)
    )
    for _, chunks in groupby(sorted_chunks, lambda row: row.sequence_id):
        total_length = 0
        for chunk in chunks:
            assert chunk.offset == total_length
            total_length += chunk.length or 0
        assert total_length <= capacity
    return len({row.sequence_id for row in packed})


def make_chunks_df(spark, lengths: list[int | None]):
    return make_stored_df(
        spark, enumerate(lengths), doc_id=pa.int64(), length=pa.int64()
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=40))
def test_best_fit_decreasing_matches_linear_search(sizes):
    expected: list[int] = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in expected if load + size <= 20), default=0)
        if best_load:
            expected.remove(best_load)
        expected.append(best_load + size)
    bins, _ = best_fit_decreasing(np.array(sizes, np.int64), 20)
    assert sorted(np.bincount(bins, sizes)) == sorted(expected)


def test_layout_matches_tokenizer_ids_for_edge_case_documents(spark):
    documents = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (7, generate_text(6000, 1)),
        (8, "a " * 4095),
    ]
    documents += [(9, "a " * 4096), (10, "twice"), (10, "twice")]
    expected = []
    for doc_id, token_ids in get_expected_token_ids(queries.TOKENIZER, documents):
        for chunk_index, start in enumerate(range(0, len(token_ids), 4096)):
            chunk = np.array(token_ids[start : start + 4096], "<u4")
            expected.append((doc_id, chunk_index, start, len(chunk), zlib.crc32(chunk)))
    packed = queries.build_packing_layout(
        with_clashing_columns(make_documents_df(spark, documents))
    ).collect()
    assert_same_rows([row[:5] for row in packed], expected)
    assert count_sequences(packed, 4096) == math.ceil(
        sum(row[3] for row in expected) / 4096
    )


@pytest.mark.parametrize("name", [queries.TOKENIZER, "byte_bpe_50k.json"])
def test_sequences_preserve_token_ids_of_every_document(spark, name):
    documents = [
        *enumerate(EDGE_CASE_TEXTS[:5]),
        *[(i, generate_text(i, i)) for i in range(10, 30)],
    ]
    chunks_df = tokenize_and_chunk(
        make_documents_df(spark, documents), resolve_tokenizer_path(name), 1, 200
    )
    actual = []
    for row in assemble_sequences(pack(chunks_df, 200)).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), np.cumsum(row.lengths))
        actual += [
            (doc_id, token_ids.tolist())
            for doc_id, token_ids in zip(row.doc_ids, chunks)
        ]
    assert_same_rows(actual, get_expected_token_ids(name, documents))


def test_underfilled_sequences_are_merged_hierarchically(spark):
    rng = random.Random(2)
    lengths = [min(int(rng.expovariate(1 / 60)) + 1, 1000) for _ in range(3000)] + [
        None
    ]
    chunks_df = with_clashing_columns(make_chunks_df(spark, lengths))
    packed = pack(chunks_df, 1000, pieces_per_task=150).collect()
    assert sorted(row.doc_id for row in packed) == list(range(len(lengths)))
    assert count_sequences(packed, 1000) <= math.ceil(sum(lengths[:-1]) / 1000) + 2
    assert_same_rows(pack(chunks_df.repartition(5), 1000, pieces_per_task=150), packed)


def test_chunks_over_half_capacity_get_separate_sequences(spark):
    packed = pack(make_chunks_df(spark, [6] * 200), 10, pieces_per_task=32).collect()
    assert count_sequences(packed, 10) == len(packed) == 200


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="does not fit"):
        pack(make_chunks_df(spark, [11]), 10)


def test_empty_input_returns_no_rows(spark):
    assert queries.build_packing_layout(make_documents_df(spark, [])).isEmpty()
