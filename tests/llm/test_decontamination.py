from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm import decontamination
from erario.llm.arrays import lengths_to_bounds
from erario.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    find_contamination,
    smith_waterman,
)
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    make_stored_df,
    with_clashing_columns,
    generate_words,
)
from tests.support import rows


def make_benchmark_df(spark, items):
    return with_clashing_columns(
        make_stored_df(spark, items, item_id=pa.int64(), text=pa.string())
    )


def reference_alignment_score(item: list[int], passage: list[int]) -> int:
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_word in enumerate(item, 1):
        for j, passage_word in enumerate(passage, 1):
            diag_score = scores[i - 1, j - 1] + (
                MATCH if item_word == passage_word else -MISMATCH
            )
            gap_score = max(scores[i - 1, j], scores[i, j - 1]) - GAP
            scores[i, j] = max(0, diag_score, gap_score)
    return scores.max()


WORDS = st.lists(st.integers(0, 3), min_size=1, max_size=14)


@settings(deadline=None, database=None)
@given(WORDS, WORDS)
def test_smith_waterman_matches_reference_implementation(item, passage):
    (score,), (start,), (end,) = smith_waterman(np.array([item]), np.array([passage]))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


@pytest.mark.usefixtures("any_size")
def test_flags_edited_copies_but_not_clean_documents(spark):
    item = generate_words(40, 1)
    short_item = generate_words(5, 2)
    # Synthetic leaks: copies of an item with word substitutions, insertions and deletions.
    with_substitutions = [word if i % 4 else "other" for i, word in enumerate(item)]
    with_gaps = [*item[:10], "quite", "so", *item[10:20], *item[23:]]
    leaks = [
        item,
        with_substitutions,
        with_gaps,
        item[5:22],
        short_item,
        [f"“{word.upper()}”,\n" for word in item],
    ]
    documents = [
        (i, f"{generate_text(50, i + 10)} {' '.join(leak)} end")
        for i, leak in enumerate(leaks)
    ]
    documents += [documents[0], (6, f"{generate_text(25_000, 3)} {' '.join(item)}")]
    documents += [
        (10, " ".join(item[:6])),
        (11, " ".join(reversed(item))),
        (12, generate_text(300, 4)),
    ]
    documents += [
        (13, " ".join(short_item[:4])),
        (14, None),
        (15, ""),
        (None, " ".join(item)),
    ]
    items = [
        (7, " ".join(item)),
        (9, " ".join(item)),
        (8, " ".join(short_item)),
        (1, None),
        (2, "end"),
    ]
    results = find_contamination(
        with_clashing_columns(make_documents_df(spark, documents)),
        make_benchmark_df(spark, items),
    ).collect()

    flagged = sorted(
        (row.doc_id, row.item_id, row.n_items) for row in results if row.contaminated
    )
    assert flagged == [
        (doc_id, 8 if doc_id == 4 else 7, 1) for doc_id in [0, *range(7)]
    ]
    spans = {row.doc_id: (row.score, row.word_start, row.word_end) for row in results}
    assert (spans[0], spans[6], spans[14]) == (
        (1, 50, 90),
        (1, 25_000, 25_040),
        (0, None, None),
    )
    assert spans[2] == ((37 * MATCH - 5 * GAP) / (40 * MATCH), 50, 89)
    assert len(results) == len(documents)


def test_flags_widely_leaked_passage_but_not_common_phrase(spark):
    phrase = "which of the following statements about it is true"
    leaked = generate_text(14, 1)
    items = [
        (1, f"{leaked} {generate_text(40, 3)}"),
        (2, f"{phrase} {generate_text(30, 2)}"),
    ]
    documents = [
        (i, f"{generate_text(20, i + 9)} {leaked if i < 60 else phrase}")
        for i in range(120)
    ]
    result_df = find_contamination(
        make_documents_df(spark, documents), make_benchmark_df(spark, items)
    )
    assert sorted(
        rows(result_df.filter("score > 0.15").select("doc_id", "contaminated"))
    ) == [(i, True) for i in range(60)]


@pytest.mark.parametrize("copies", [21, 2000])
def test_flags_edited_leak_regardless_of_copy_count(spark, copies):
    items = [generate_words(40, 1), generate_words(40, 2), generate_words(3, 3)]
    # Synthetic leaks: a reworded item, one with a single intact seed, and a verbatim short item.
    leaks = [
        [word if i % 4 else "other" for i, word in enumerate(items[0])],
        [word if i % 3 or not i else "other" for i, word in enumerate(items[1])],
        items[2],
    ]
    texts = [
        f"{generate_text(20, i + 9)} {' '.join(leaks[i % 3])}"
        for i in range(3 * copies)
    ]
    result_df = find_contamination(
        make_documents_df(spark, enumerate(texts)),
        make_benchmark_df(spark, enumerate(map(" ".join, items))),
    )
    flagged = sorted(rows(result_df.filter("contaminated").select("doc_id", "item_id")))
    assert flagged == [(i, i % 3) for i in range(3 * copies)]


@settings(deadline=None, database=None)
@given(WORDS, st.lists(WORDS, min_size=1, max_size=4))
def test_alignment_score_never_exceeds_upper_bound(item, passages):
    may_match = np.isin(np.concatenate(passages), item)
    bounds = lengths_to_bounds([*map(len, passages)])
    for passage, upper_bound in zip(
        passages, decontamination.score_upper_bounds(may_match, bounds)
    ):
        assert (
            reference_alignment_score(item, passage)
            <= upper_bound
            <= MATCH * np.isin(passage, item).sum()
        )


def test_empty_tables(spark):
    text = generate_text(20, 1)
    assert find_contamination(
        make_documents_df(spark, []), make_benchmark_df(spark, [(1, text)])
    ).isEmpty()
    result_df = find_contamination(
        make_documents_df(spark, [(1, text)]), make_benchmark_df(spark, [])
    )
    assert rows(result_df) == [(1, False, 0, 0.0, None, None, None)]
