from __future__ import annotations

import json
import random
import re
from itertools import islice
from pathlib import Path

import pytest

from erario.categories import crosswalk
from erario.categories.annex import build_place_catalogue
from erario.categories.lookup_files import COVERAGE, LOOKUP, UNMATCHED, CategoryFiles
from tests.support import (
    assert_same_rows,
    make_df,
    make_income_line,
    rows,
    make_string_df,
)


def build_reference_catalogue(pages: list[str | None]) -> list[tuple]:
    text = re.sub(
        r"\s+",
        " ",
        " ".join(page for page in pages if page is not None),
        flags=re.ASCII,
    )
    _, *segments = re.split(r"(?:^| )[0-9]{1,4} ([0-9]{6}) ", text)
    places = {}
    for ubigeo, body in zip(segments[::2], segments[1::2]):
        categories = [
            word for word in re.findall("[A-Z]+", body) if word in list("ABCDEFG")
        ]
        if categories:
            names = (
                body.partition(" NRO UBIGEO")[0].strip(" ").removesuffix(categories[-1])
            )
            places[ubigeo] = (categories[-1], names.strip(" ").replace("�", "N"))
    places["160405"] = ("G", places.get("160405", ("", ""))[1])
    return [(ubigeo, *entry) for ubigeo, entry in places.items()]


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("longest_page", [2, 30])
def test_per_page_parsing_matches_full_text_parsing(spark, longest_page):
    # Synthetic data: random numbers, codes and words, with page breaks between arbitrary tokens.
    rng = random.Random(longest_page)
    words = [
        "A",
        "G",
        "H",
        "SAN",
        "VILLA",
        "ÑA",
        "(B)",
        "PE�A",
        "NRO UBIGEO",
        "12345",
        "7",
        "",
    ]

    def generate_tokens():
        while True:
            if rng.random() < 0.4:
                yield str(rng.randrange(10_000))
                yield f"{160_000 + rng.randrange(900):06d}"
            else:
                yield rng.choice(words)

    tokens = generate_tokens()
    pages = [
        None if size < 0 else rng.choice([" ", "\n", " \t"]).join(islice(tokens, size))
        for size in rng.choices(range(-1, longest_page + 1), k=6000 // longest_page)
    ]
    pages_df = make_df(
        spark, page_no=[3 * i for i in range(len(pages))], page_text=pages
    )
    assert_same_rows(
        build_place_catalogue(pages_df.repartition(3)), build_reference_catalogue(pages)
    )


def read_output_lines(output_dir: str) -> list[str]:
    part_files = sorted(Path(output_dir).glob("part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def test_refresh_sorts_lookup_by_unit_and_reuses_stored_catalogue(spark, layer):
    store = CategoryFiles(layer)
    lines = [make_income_line(sec_ejec="10"), make_income_line(sec_ejec="9")]
    income_df = make_string_df(
        spark, [*lines, make_income_line(sec_ejec="8", distrito_ejecutora="2")]
    )
    with pytest.raises(FileNotFoundError):
        store.refresh(income_df)

    initial_df = store.refresh(
        income_df, make_df(spark, page_no=[1], page_text=['1 010101 "LA, UNO" B'])
    )
    assert read_output_lines(layer.path(LOOKUP)) == ["SecEjec,Categoria", "9,B", "10,B"]
    assert read_output_lines(layer.path(UNMATCHED))[1:] == [
        "8,010102,MUNICIPALIDAD DE PRUEBA,not_listed"
    ]
    assert json.loads(Path(layer.root, COVERAGE).read_text())["unmatched"] == 1
    assert rows(store.catalogue()) == [
        ("010101", "B", '"LA, UNO"'),
        ("160405", "G", ""),
    ]
    assert_same_rows(store.refresh(income_df), initial_df)


def test_lookup_merge_round_trips_and_is_idempotent(spark, layer):
    store = CategoryFiles(layer)
    existing_df = make_df(
        spark, sec_ejec=[1, 2, 3, 2**40], categoria=["A", "", 'A,"B"\n', "C"]
    )
    updates_df = make_df(spark, sec_ejec=[1, 5], categoria=["B", "G"])
    merged_df = store.merge(existing_df, updates_df)
    assert_same_rows(store.lookup(), merged_df.select("sec_ejec", "categoria"))
    remerged_df = crosswalk.merge_categories(store.lookup(), updates_df)
    assert rows(remerged_df.select("action").distinct()) == [("kept",), ("unchanged",)]
