from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from erario.llm import queries
from erario.llm.line_dedup import drop_recurring_lines, find_recurring_lines
from erario.sources import workspace
from tests.llm.corpus import (
    make_documents_df,
    replace_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, rows, get_sample_dir

# Synthetic names for the footer's variable field.
NAMES = "Ada Bo Cy Di Ed Flo Gus Hal".split()


def make_footer(index: int) -> str:
    return f"Last edited on {index + 1}/5/2020 by {NAMES[index]} for the editors"


def brute_force_dedup(documents: list[tuple]) -> list[tuple]:
    min_id_by_text = {text: doc_id for doc_id, text in sorted(documents, reverse=True)}
    fields_by_line = {}
    for text in min_id_by_text:
        for line_no, line in enumerate(text.split("\n")):
            words = re.findall(r"[^ \t\r]+", line)
            if tokens := [
                "<*>" if re.search("[0-9@]|://", word) else word for word in words
            ]:
                leaf_key = (len(tokens), *tokens[:2])
                fields_by_line[text, line_no] = [
                    (leaf_key, *field) for field in enumerate(tokens)
                ]
    support = Counter(field for fields in fields_by_line.values() for field in fields)
    templates = {}
    doc_ids_by_template = defaultdict(set)
    for (text, line_no), fields in fields_by_line.items():
        typical_support = sorted(map(support.get, fields))[
            -math.ceil(len(fields) * 7 / 10)
        ]
        template = [
            f[-1] if support[f] >= max(5, typical_support / 2) else "<*>"
            for f in fields
        ]
        if typical_support >= 5 and any(map(str.isalpha, "".join(template))):
            templates[text, line_no] = tuple(template)
            doc_ids_by_template[tuple(template)].add(min_id_by_text[text])
    expected = []
    for doc_id, text in documents:
        numbered_lines = enumerate(text.split("\n"))
        doc_lines = [
            (line, doc_ids_by_template[templates.get((text, line_no))])
            for line_no, line in numbered_lines
        ]
        retained_lines = [
            line
            for line, ids in doc_lines
            if len(ids) < 5 or min(ids) == min_id_by_text[text]
        ]
        expected.append(
            (
                doc_id,
                "\n".join(retained_lines),
                len(doc_lines),
                len(doc_lines) - len(retained_lines),
            )
        )
    return expected


def test_query_matches_brute_force(spark):
    data_dir = get_sample_dir("sf0.01")
    columns = pq.read_table(data_dir / "documents.parquet").to_pydict()
    expected = brute_force_dedup(list(zip(columns["doc_id"], columns["text"])))
    assert sum(row[-1] for row in expected) > 100
    assert_same_rows(queries.line_dedup(spark, str(data_dir)), expected)


def test_variable_fields_become_wildcards(spark):
    documents = [
        (i, f"{make_footer(i)}\nLast edited {generate_text(7, i)}\n{i} | 5")
        for i in range(8)
    ]
    actual_df = find_recurring_lines(make_documents_df(spark, documents))
    template = "Last edited on <*> by <*> for the editors"
    expected = [(i, 0, template, 8, i == 0) for i in range(8)]
    assert_same_rows(actual_df.drop("text_key"), expected)


@pytest.mark.usefixtures("any_size")
def test_removes_only_boilerplate_from_edge_case_documents(spark):
    bodies = [
        f"{generate_text(12, i)}\n\n \n{generate_text(5, i + 50)}" for i in range(6)
    ]
    long_text = generate_text(30_000, 7)
    duplicate_text = generate_text(20, 8)
    cases = [
        (0, f"{bodies[0]}\n{make_footer(0)}", f"{bodies[0]}\n{make_footer(0)}", 5, 0)
    ]
    cases += [
        (i, f"{make_footer(i)}\r\n{bodies[i]}", bodies[i], 5, 1) for i in (1, 2, 3, 3)
    ]
    cases += [
        (None, f"{bodies[4]}\n{make_footer(4)}", bodies[4], 5, 1),
        (5, make_footer(5), "", 1, 1),
    ]
    cases += [
        (6, f"{long_text}\n{make_footer(6)}\n{make_footer(7)}", long_text, 3, 2),
        (7, None, None, 0, 0),
    ]
    cases += [
        (8, "", "", 1, 0),
        *[(10 + i, duplicate_text, duplicate_text, 1, 0) for i in range(9)],
    ]
    documents_df = with_clashing_columns(
        make_documents_df(spark, [case[:2] for case in cases])
    )
    result_df = drop_recurring_lines(
        documents_df.withColumn("n_lines", documents_df.text)
    )
    assert result_df.columns == [*documents_df.columns, "n_lines", "n_dropped"]
    assert_same_rows(
        result_df.select("doc_id", "text", "n_lines", "n_dropped", "row"),
        [(doc_id, *expected, "extra") for doc_id, _, *expected in cases],
    )


def test_keep_first_false_also_drops_first_occurrence(spark):
    documents_df = make_documents_df(
        spark, [(i, f"{NAMES[i]}\n{make_footer(i)}") for i in range(5)]
    )
    cleaned_df = drop_recurring_lines(documents_df, keep_first=False)
    assert rows(cleaned_df.select("text")) == [(name,) for name in NAMES[:5]]


def test_spare_copies_removes_only_boilerplate_from_near_duplicates(spark):
    article = "\n".join(generate_text(40, i) for i in range(4))
    bodies = [generate_text(30, i + 9) for i in range(7)] + [
        replace_words(article, 1, i) for i in range(7)
    ]
    texts = [f"{body}\n{make_footer(i % 8)}" for i, body in enumerate(bodies)]
    cleaned_df = drop_recurring_lines(
        make_documents_df(spark, enumerate(texts)), spare_copies=True
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text"), enumerate([texts[0], *bodies[1:]])
    )


def test_spare_copies_drops_shared_lines_below_near_duplicate_threshold(spark):
    texts, expected = [], []
    for n_shared in (50, 60, 70, 85):
        notice = f"{generate_text(25, n_shared)}\n{generate_text(n_shared - 25, n_shared + 1)}"
        bodies = [generate_text(100 - n_shared, 100 * n_shared + i) for i in range(30)]
        texts += [f"{notice}\n{text}" for text in bodies]
        expected += [f"{notice}\n{bodies[0]}", *bodies[1:]]
    cleaned_df = drop_recurring_lines(
        make_documents_df(spark, enumerate(texts)), spare_copies=True
    )
    assert_same_rows(cleaned_df.select("doc_id", "text"), enumerate(expected))


def test_spare_copies_ignores_similarity_from_dropped_lines(spark):
    global_boilerplate = generate_text(150, 1)
    site_boilerplate = generate_text(30, 2)
    short_bodies = [generate_text(12, i + 10) for i in range(12)]
    texts = [f"{global_boilerplate}\n{text}" for text in short_bodies[:6]]
    texts += [
        f"{global_boilerplate}\n{site_boilerplate}\n{text}" for text in short_bodies[6:]
    ]
    long_bodies = [generate_text(200, i + 50) for i in range(5)]
    texts += [f"{global_boilerplate}\n{text}" for text in long_bodies]
    cleaned_df = drop_recurring_lines(
        make_documents_df(spark, enumerate(texts)), spare_copies=True
    )
    expected = [
        texts[0],
        *short_bodies[1:6],
        f"{site_boilerplate}\n{short_bodies[6]}",
        *short_bodies[7:],
        *long_bodies,
    ]
    assert_same_rows(cleaned_df.select("doc_id", "text"), enumerate(expected))


def test_only_dropped_lines_remain_in_shared_folder(spark, tmp_path, monkeypatch):
    documents_df = make_documents_df(
        spark, [(i, f"{generate_text(30, i)}\n{make_footer(i)}") for i in range(6)]
    )
    monkeypatch.setattr(workspace, "shared_folder", lambda _: str(tmp_path))
    cleaned_df = drop_recurring_lines(documents_df, spare_copies=True)
    assert [path.name.rpartition("-")[0] for path in tmp_path.glob("*/*")] == [
        "dropped-lines"
    ]
    assert rows(cleaned_df.select("n_dropped")) == [(0,), *[(1,)] * 5]


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(make_documents_df(spark, [])).isEmpty()
