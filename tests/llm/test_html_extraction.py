"""Tests for HTML text extraction. All pages are synthetic, and some are intentionally malformed."""

from __future__ import annotations

import html
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm import queries
from erario.llm.html_blocks import FURNITURE, extract_text_blocks
from erario.llm.html_extraction import extract_main_text, suffix_classes
from tests.llm.corpus import generate_text, make_stored_df, with_clashing_columns
from tests.support import assert_same_rows, get_sample_dir, measure_shuffle


def run_extraction(spark, pages, **options):
    pages_df = make_stored_df(
        spark, pages, page_id=pa.int64(), url=pa.string(), html=pa.string()
    )
    return extract_main_text(with_clashing_columns(pages_df), **options).select(
        "page_id", "text"
    )


def load_sample_pages() -> list[tuple]:
    return list(
        zip(
            *pq.read_table(get_sample_dir("sf0.1") / "pages.parquet")
            .to_pydict()
            .values()
        )
    )


def get_expected_article(page: str) -> str:
    article_html = page.partition("<article>")[2].partition("</article>")[0]
    blocks = (
        " ".join(html.unescape(text).split())
        for text in re.split("<[^>]*>", article_html)
    )
    return "\n".join(filter(None, blocks))


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a  <b>b</b>c\n&amp;lt; &#233;&nbsp;x<p>1 < 2<br>3",
            ["a bc &lt; é x", "1 < 2", "3"],
        ),
        (
            "<TITLE>t</TITLE><script>'</p>'</script><!-- <p>c --><style>p{}</style>a",
            ["a"],
        ),
        ("<p title='a > b'>x</i></div>y<!-- never closed <p>z", ["x", "y"]),
        ("<header>h</header><nav><ul><li>a<li>b</nav><p>text<footer>f", ["text"]),
        (
            "<div class='has-sidebar'>a<div id=side_sidebar><div>b</div>c</div>d</div>",
            ["a", "d"],
        ),
        (
            "x<article><header><h1>t</h1></header>a<form>f</form><p hidden>h</article>y",
            ["t", "a"],
        ),
        (
            "<main><p>a<section class=comments><article>c</article></section></main>",
            ["a"],
        ),
        (
            "<div><a href=/>Home</a> | <a href=/b>More</a></div><p>see <a>this</a>",
            ["see this"],
        ),
        ("<p>a <span class=ad>buy <b>now</span>b<svg><path d='1'/></svg> c", ["a b c"]),
        ("<form><div class=sidebar-left>s<main>a</main>s</div></form>", ["a"]),
        ("<table><tr><td>a<td>b<tr><td>c</table>", ["a", "b", "c"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
        ("<div>" * 20_000 + "deep" + "</span>" * 20_000 + "<a b='" * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:30],
)
def test_extracts_content_blocks(page, expected):
    assert [
        block.text for block in extract_text_blocks(page) if block.zone != FURNITURE
    ] == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.integers(1, 9))
def test_suffix_classes_group_positions_by_ngram(tokens, depth):
    order, bounds = suffix_classes(np.array(tokens, np.uint64), depth)
    groups = [order[start:end] for start, end in zip(bounds, bounds[1:])]
    ngram_sets = [{tuple(tokens[i : i + depth]) for i in group} for group in groups]
    assert sorted(order) == list(range(len(tokens)))
    assert all(len(ngrams) == 1 for ngrams in ngram_sets) and len(
        set().union(*ngram_sets)
    ) == len(ngram_sets)


@pytest.mark.parametrize("volume_bytes", [2**20, 12_000])
def test_detects_unmarked_boilerplate_by_repetition(spark, volume_bytes):
    pages, expected = [], []
    for i in range(60):
        article = [
            generate_text(6, i),
            generate_text(60, i + 100),
            *[generate_text(12, 999)] * (i % 10 == 0),
        ]
        page = (
            f"<div class=a>Home</div><div class=b>{generate_text(10, 500 + i % 3)}</div><div class=c>"
            f"<p>{'<p>'.join(article)}<p>{generate_text(15, 600)} {i}</div><div>{generate_text(20, 601)}</div>"
        )
        pages.append((i, f"http://one.org/{i}", page))
        expected.append((i, "\n".join(article)))
    pages.append((60, "http://two.org/", f"<div>{generate_text(20, 601)}</div>"))
    expected.append((60, generate_text(20, 601)))
    assert_same_rows(run_extraction(spark, pages, volume_bytes=volume_bytes), expected)


@pytest.mark.parametrize("volume_bytes", [2**20, 20_000, 1])
def test_removes_large_ad_pool_for_any_shard_size(spark, volume_bytes):
    pages = []
    for i in range(200):
        # Each ad appears on two pages, with a different last word on each.
        ad_html = f"<div class=b>{generate_text(20, 1000 + i % 100)} {i}</div>"
        pages.append(
            (
                i,
                f"http://one.org/{i}",
                f"{ad_html}<div class=c>{generate_text(60, i)}</div>",
            )
        )
    actual_df = run_extraction(spark, pages, volume_bytes=volume_bytes)
    assert_same_rows(actual_df, [(i, generate_text(60, i)) for i in range(200)])


def test_sharding_a_host_adds_limited_shuffle_overhead(spark):
    pages = [(i, "http://one.org", f"<p>{generate_text(2000, i)}") for i in range(60)]
    unsharded_df, sharded_df = (
        run_extraction(spark, pages, volume_bytes=size) for size in (2**30, 100_000)
    )
    assert measure_shuffle(sharded_df, "shuffleBytesWritten") < 2 * measure_shuffle(
        unsharded_df, "shuffleBytesWritten"
    )
    assert_same_rows(sharded_df, unsharded_df)


@pytest.mark.parametrize("volume_bytes", [2**20, 1])
def test_keeps_template_slot_when_texts_share_no_full_ngram(spark, volume_bytes):
    notes = [f"{generate_text(7, 1000 + i % 50)} {i}" for i in range(200)]
    pages = [
        (
            i,
            "http://one.org",
            f"<div class=b>{note}</div><div class=c>{generate_text(60, i)}</div>",
        )
        for i, note in enumerate(notes)
    ]
    expected = [(i, f"{note}\n{generate_text(60, i)}") for i, note in enumerate(notes)]
    assert_same_rows(run_extraction(spark, pages, volume_bytes=volume_bytes), expected)


def test_handles_edge_case_pages(spark):
    long_text = generate_text(40_000, 1)
    duplicate_text = generate_text(30, 2)
    notice = "<p>Tell your friends about us"
    cases = [(1, None, None, ""), (2, "", "", ""), (3, None, "plain", "plain")]
    cases += [
        (None, "http://a.org", f"<p>{long_text}", long_text),
        *[(4, "http://b.org", "<p>x", "x")] * 2,
    ]
    cases += [
        (i, "http://c.org", f"<article>{duplicate_text}</article>", duplicate_text)
        for i in range(10, 20)
    ]
    cases += [
        (
            i,
            "http://d.org",
            f"<article><p>{generate_text(20, i)}{notice}</article>",
            generate_text(20, i),
        )
        for i in range(20, 30)
    ]
    skewed_texts = [generate_text(60, 3)] * 9 + [generate_text(60, 4)]
    cases += [
        (i, "http://e.org", f"<p>{text}", text)
        for i, text in enumerate(skewed_texts, 30)
    ]
    actual_df = run_extraction(spark, [case[:3] for case in cases])
    assert_same_rows(actual_df, [(case[0], case[3]) for case in cases])


def test_handles_shards_without_pages_or_text(spark):
    pages = [
        (i, "http://a.org", f"<p>{generate_text(30, i)}<p>{generate_text(9, 999)}")
        for i in range(300)
    ]
    pages += [(i, "http://b.org", None) for i in range(300, 310)]
    expected = [(i, generate_text(30, i) if i < 300 else "") for i in range(310)]
    assert_same_rows(run_extraction(spark, pages, volume_bytes=1), expected)


def test_empty_input_returns_no_rows(spark):
    assert run_extraction(spark, []).isEmpty()


def test_query_returns_article_text(spark):
    expected = [
        (*key, get_expected_article(page), len(get_expected_article(page)))
        for *key, page in load_sample_pages()
    ]
    actual = queries.html_extraction(spark, str(get_sample_dir("sf0.1"))).collect()
    assert_same_rows([row[:4] for row in actual], expected)

    # On a host with many pages, repetition detects all boilerplate, leaving none for the markup rules.
    largest_host = Counter(row.url.split("/")[2] for row in actual).most_common(1)[0][0]
    assert all(
        row.n_repeated and not row.n_declared
        for row in actual
        if f"/{largest_host}/" in row.url
    )


def test_extracts_articles_without_semantic_markup(spark):
    def obfuscate_markup(page: str) -> str:
        for tag, replacement in {
            "nav": "x-a",
            "article": "x-b",
            "footer": "x-c",
            "a": "span",
        }.items():
            page = re.sub(rf"(</?){tag}\b", rf"\1{replacement}", page)
        return page.replace('class="ad"', 'class="d"')

    pages = load_sample_pages()
    text_by_id = dict(
        run_extraction(
            spark, [(*key, obfuscate_markup(page)) for *key, page in pages]
        ).collect()
    )
    expected = {
        (page_id, line)
        for page_id, _, page in pages
        for line in get_expected_article(page).split("\n")
    }
    actual = {
        (page_id, line)
        for page_id, text in text_by_id.items()
        for line in text.split("\n")
    }
    matched_chars, actual_chars, expected_chars = (
        sum(len(line) for _, line in lines)
        for lines in (actual & expected, actual, expected)
    )
    # On hosts with a dozen pages most ads occur only once, so repetition cannot detect them all.
    assert matched_chars / actual_chars > 0.95 and matched_chars / expected_chars > 0.98
