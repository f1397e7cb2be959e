"""Tests for URL filtering. All URLs are synthetic."""

from __future__ import annotations

import random

import pyarrow as pa
from pyspark.sql.functions import col

from erario.llm import url_filter
from erario.llm.queries import URL_RULES
from erario.llm.url_filter import has_spam_word, classify_urls
from tests.llm.corpus import make_stored_df, with_clashing_columns, generate_words
from tests.support import assert_same_rows, make_df


def run_url_filter(spark, pages: list[tuple], rules=(), **options):
    pages_df = make_stored_df(
        spark, pages, page_id=pa.int64(), url=pa.string(), bad=pa.bool_()
    )
    return classify_urls(with_clashing_columns(pages_df), col("bad"), rules, **options)


def test_applies_longest_matching_rule(spark):
    cases = {
        "https://A.Example.COM/en/x?q#f": (
            "a.example.com",
            "/en/x",
            "example.com/en/",
            "block",
        ),
        "x://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://example.com/EN/x": ("example.com", "/EN/x", "com/", "allow"),
        "http://myexample.com/en/x": ("myexample.com", "/en/x", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://É.net/es/?to=http://a.org/": ("É.net", "/es/", "net/es/", "block"),
        "http://net/fr/\n1": ("net", "/fr/\n1", "net/fr/", "block"),
        "http://a.net/fr": ("a.net", "/fr", None, "allow"),
        "http://a.org" + "/x" * 20_000: ("a.org", "/x" * 20_000, None, "allow"),
        "example.com/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = [(i, url, None) for i, url in enumerate(cases)]
    pages += [pages[0], (None, "", None)]
    result_df = run_url_filter(spark, pages, URL_RULES, max_depth=2)
    expected = [(page_id, *cases[url]) for page_id, url, _ in pages]
    assert_same_rows(
        result_df.select("page_id", "host", "path", "rule", "verdict"), expected
    )
    assert result_df.filter("host = 'a.org'").first().template == "/*/*/**"


def test_templates_generalise_merge_and_classify_unlabelled_urls(spark):
    labels = {}
    for i, name in enumerate(dict.fromkeys(generate_words(60, 1))):
        labels[f"http://a.org/news/{i}"] = i == 0
        labels[f"http://a.org/sport/{i}"] = i == 1
        labels[f"http://b.org/docs/{name}"] = False
        labels[f"http://b.org/user/{name}/offer-{i}"] = i > 0
    labels |= {
        "http://b.org/user/newcomer/offer-999": None,
        "http://b.org/docs/0fa3bc12": None,
    }
    labels |= {"http://c.org/alone": True, "http://d.org/unknown": None}
    urls = list(labels)
    result = run_url_filter(
        spark, [(i, url, labels[url]) for i, url in enumerate(urls)]
    ).collect()
    actual = {urls[row.page_id]: (row.template, row.verdict) for row in result}

    assert (
        actual["http://a.org/news/0"]
        == actual["http://a.org/sport/7"]
        == ("/*/{n}", "allow")
    )
    assert actual["http://b.org/user/newcomer/offer-999"] == (
        "/user/*/offer-{n}",
        "block",
    )
    assert actual["http://b.org/docs/0fa3bc12"] == ("/docs/*", "allow")
    assert (
        actual["http://c.org/alone"][1] == actual["http://d.org/unknown"][1] == "allow"
    )
    assert {verdict for url, (_, verdict) in actual.items() if "/user/" in url} == {
        "block"
    }


def test_distinguishes_path_branches_at_any_depth(spark):
    pages, expected = [], []
    for host, prefix in {"a.org": "/a/b/c/d/e/f", "b.org": "/x" * 5000}.items():
        for category, is_spam in {"casino": True, "news": False}.items():
            pages += [
                (i, f"http://{host}{prefix}/{category}/{i}", is_spam) for i in range(10)
            ]
            expected += [
                (f"{prefix}/{category}/{{n}}", "block" if is_spam else "allow")
            ] * 10
    assert_same_rows(
        run_url_filter(spark, pages).select("template", "verdict"), expected
    )


def test_single_task_and_level_by_level_templates_match(spark, monkeypatch):
    rng, pages = random.Random(1), []
    for i in range(600):
        path = "/".join(rng.choices("pqrs", [8, 8, 4, 1], k=rng.randint(1, 3)))
        label = rng.choice([None, "r" in path, "r" in path, False])
        pages.append((i, f"http://a.org/a/b/c/d/e/{path}", label))
    single_task_rows = run_url_filter(spark, pages).collect()
    monkeypatch.setattr(url_filter, "_BRANCH_BYTES", 0)
    assert sorted(run_url_filter(spark, pages).collect()) == sorted(single_task_rows)


def test_has_spam_word_matches_whole_words_only(spark):
    urls_df = make_df(
        spark, url=["http://Best-CASINO.org/", "http://roads.org/alphabets", None]
    )
    assert [row[0] for row in urls_df.select(has_spam_word(urls_df.url)).collect()] == [
        True,
        False,
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []).isEmpty()
