from __future__ import annotations

import os
import random
import re
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm import holders, queries, suffix_dedup
from erario.llm.arrays import lengths_to_bounds, concat_in_batches
from erario.llm.suffix_dedup import remove_duplicate_passages
from erario.llm.suffix_runs import front_encode, merge_runs
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_matches_statement, assert_same_rows, get_sample_dir


def brute_force_dedup(documents: list[tuple], window: int) -> list[tuple]:
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in documents]
    min_id_by_window: dict[bytes, int] = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for offset in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[offset : offset + window], doc_id)
    expected = []
    for doc_id, data in encoded:
        duplicate_mask = bytearray(len(data))
        for offset in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[offset : offset + window]] < doc_id
            ):
                duplicate_mask[offset : offset + window] = b"x" * window
        retained_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        removed_spans = [match.span() for match in re.finditer(b"x+", duplicate_mask)]
        expected.append((doc_id, len(data), retained_bytes, removed_spans))
    return expected


def assert_matches_brute_force(spark, documents: list[tuple], window: int = 50) -> None:
    result = remove_duplicate_passages(
        with_clashing_columns(make_documents_df(spark, documents)), window
    ).collect()
    actual = [
        (*row[:2], bytes(row.kept), list(map(tuple, row.removed))) for row in result
    ]
    assert_same_rows(actual, brute_force_dedup(documents, window))


def front_encode_runs(runs: list[list[bytes]]) -> tuple:
    strings = [string for run in runs for string in sorted(run)]
    width = max(map(len, strings)) + 1
    matrix = np.array(
        [list(string.ljust(width, b"\0")) for string in strings], np.uint8
    )
    lengths = np.array(list(map(len, strings)))
    bounds = lengths_to_bounds(np.array(list(map(len, runs))))
    lcp_lengths, tails = front_encode(matrix, lengths, bounds)
    return strings, lcp_lengths, lengths, tails.tobytes(), bounds


STRINGS = st.lists(st.sampled_from([0, 1, 255]), max_size=6).map(bytes)


@settings(deadline=None, database=None)
@given(st.lists(st.lists(STRINGS, min_size=1, max_size=8), min_size=1, max_size=7))
def test_loser_tree_merge_returns_sorted_order_and_lcp_lengths(runs):
    strings, *encoded = front_encode_runs(runs)
    order, lcp_lengths = merge_runs(*encoded)
    merged = [strings[i] for i in order]
    assert sorted(order) == list(range(len(strings))) and merged == sorted(strings)
    assert list(lcp_lengths) == [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *merged], merged)
    ]


def test_common_prefix_is_not_reencoded_or_reread():
    class CountingBytes(bytes):
        reads = 0

        def __getitem__(self, index):
            self.reads += 1
            return super().__getitem__(index)

    runs = [
        [b"p" * 200 + b"%03d" % number for number in range(run, 400, 4)]
        for run in range(4)
    ]
    _, lcp_lengths, lengths, tails, bounds = front_encode_runs(runs)
    tracked_tails = CountingBytes(tails)
    merge_runs(lcp_lengths, lengths, tracked_tails, bounds)
    assert len(tails) < 4 * 200 + 400 * 3
    assert tracked_tails.reads < 3 * 2 * 200 + 400 * 12


@pytest.fixture(params=["no hot seeds", "hot seeds"])
def any_heat(request, monkeypatch) -> None:
    monkeypatch.setattr(holders, "_PROBE_FRACTION", float(request.param == "hot seeds"))


@pytest.mark.usefixtures("any_heat")
def test_edge_case_documents_match_brute_force(spark):
    passage = generate_text(60, 1)
    long_text = generate_text(30_000, 2)
    ascii_only = passage.encode("ascii", "ignore").decode()
    documents = [
        (i + 100, f"{generate_text(9, i)} {replace_words(passage, i % 3, i)} {i}")
        for i in range(30)
    ]
    documents += [
        (1, None),
        (2, ""),
        (3, "short"),
        (None, passage),
        (-(2**63), ascii_only),
    ]
    documents += [
        (4, f"<{ascii_only[:49]}>"),
        (5, f"[{ascii_only[7:57]}]"),
        (6, ascii_only[60:160]),
    ]
    documents += [
        (7, "x" * 30),
        (8, "x" * 30),
        (9, "x" * 49),
        (10, "x" * 400),
        (11, "y" + "x" * 50),
    ]
    documents += [
        (12, "ab" * 90),
        (12, "ab" * 90),
        (13, "ba" * 40),
        (13, "c" * 90),
        (14, "\0" * 70),
    ]
    documents += [
        (15, "\0" * 55 + "!"),
        (16, long_text),
        (2**63 - 1, f"é{long_text[60_000:130_000]}😀"),
    ]
    documents += [(i, generate_text(20, 9)) for i in (17, 17, 18, 19, None)] + [
        (19, None),
        (19, generate_text(20, 8)),
    ]
    for period in (49, 50, 51):
        pattern = generate_text(30, period).encode("ascii", "ignore").decode()[:period]
        documents += [(period, (pattern * 3)[9:59]), (1000 + period, pattern * 9)]
    assert_matches_brute_force(spark, documents)


@pytest.mark.usefixtures("any_heat")
def test_random_low_entropy_texts_match_brute_force(spark):
    rng = random.Random(3)
    documents = [
        (i, "".join(rng.choices("a\0", k=rng.randrange(400)))) for i in range(150)
    ]
    assert_matches_brute_force(spark, documents, window=17)


def test_periodic_text_emits_few_suffixes_instead_of_one_per_byte():
    window_params = suffix_dedup._WindowParams(50)
    text = "ab" * 500_000
    batch = pa.record_batch({"doc_id": [1], "text": [text]})
    seed_counts = SimpleNamespace(of=lambda seeds, _: np.full(len(seeds), 2))
    suffix_batches = concat_in_batches(
        suffix_dedup._iter_candidate_suffixes(
            batch, window_params, seed_counts, buckets=8
        ),
        1,
    )
    assert (
        sum(
            suffix_dedup._build_sorted_runs(suffixes, window_params).nbytes
            for suffixes in suffix_batches
        )
        < len(text) / 50
    )


def test_empty_input_returns_no_rows(spark):
    assert_matches_brute_force(spark, [])


def test_query_matches_reference_sql(spark):
    data_dir = str(get_sample_dir())
    assert_matches_statement(
        queries.suffix_dedup(spark, data_dir), "repeated_passages", data_dir
    )
