from __future__ import annotations

import json
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from erario.bronze import blocks, queries
from erario.bronze.store import BronzeStore, ExistingModulePolicy
from erario.schemas import BRONZE_TABLES
from erario.sources.downloads import read_downloads
from erario.sources.merged import MergedTable
from tests.landing import (
    EDGE_CASE_FILES,
    get_all_files,
    make_zip,
    group_by_module,
    make_landing_file,
    make_landing_table,
    parse_csv,
)
from tests.support import (
    assert_same_rows,
    get_modification_times,
    rows,
    load_sample_table,
    write_sources,
)


def entry(name: str, source: str | None, layer: str = "bronze") -> dict:
    metadata = {"row_count": 5, "file_size": 50, "recorded_at": "2026-01-01T00:00:00"}
    return {"entry_name": name, "layer": layer, "source_name": source, **metadata}


EDGE_CASE_ENTRIES = [
    entry("odd_again", "odd"),
    entry("odd_token", "odd"),
    entry("ODD_QUOTES", "odd"),
    entry("odd_windows", None),
    entry("odd_blank", "odd", layer="stage"),
]


@pytest.fixture(scope="module")
def landing_dir(tmp_path_factory) -> str:
    extra_rows = {
        "landing_files": EDGE_CASE_FILES,
        "manifest_entries": EDGE_CASE_ENTRIES,
    }
    return write_sources(tmp_path_factory.mktemp("landing"), extra_rows)


@pytest.fixture
def store(spark, tmp_path) -> BronzeStore:
    return BronzeStore(spark, str(tmp_path / "bronze"))


def write_landing_sources(tmp_path: Path, files: list[dict]) -> str:
    return write_sources(
        tmp_path / "sources", {"landing_files": files}, sample_rows=False
    )


def ingest(
    store: BronzeStore, files: list[dict], if_exists=ExistingModulePolicy.REPLACE
):
    formats = sorted({file["file_format"] for file in files})
    return store.ingest(
        store.spark.createDataFrame(make_landing_table(files)), formats, if_exists
    )


def test_csv_ingest_matches_reference_parser(spark, landing_dir):
    expected = []
    for module, versions in group_by_module(get_all_files()).items():
        parsed = parse_csv(versions[-1]["content"])
        cells = [cell for row in parsed.rows for cell in row]
        file_stats = (
            parsed.charset,
            len(parsed.header),
            len(parsed.rows),
            parsed.dropped,
        )
        cell_stats = (cells.count(None), sum(len(cell or "") for cell in cells))
        expected.append((*module, versions[-1]["file_id"], *file_stats, *cell_stats))
    assert_same_rows(queries.bronze_ingest(spark, landing_dir), expected)


def test_income_modules_are_unioned_by_column_name(spark, landing_dir):
    union_df = queries.landing_income_union(spark, landing_dir)
    expected = [
        (module, *map(record.get, union_df.columns[1:]))
        for (_, module), versions in group_by_module(get_all_files()).items()
        if module.startswith("income_lines")
        for record in parse_csv(versions[-1]["content"]).records()
    ]
    assert_same_rows(union_df, expected)


def test_ingest_skips_modules_already_in_manifest(spark, landing_dir):
    entries = load_sample_table("manifest_entries").to_pylist() + EDGE_CASE_ENTRIES
    existing = {
        (e["source_name"], e["entry_name"]): e
        for e in entries
        if e["layer"] == "bronze"
    }
    expected = [
        (*module, "kept", metadata["row_count"])
        for module, metadata in existing.items()
    ]
    expected += [
        (*module, "loaded", len(parse_csv(versions[-1]["content"]).rows))
        for module, versions in group_by_module(get_all_files()).items()
        if module not in existing
    ]
    assert_same_rows(queries.bronze_ingest_skip_existing(spark, landing_dir), expected)


def test_redeliveries_are_compared_as_multisets(spark, landing_dir):
    expected = []
    for module, versions in group_by_module(get_all_files()).items():
        if len(versions) > 1:
            old, new = (
                Counter(parse_csv(file["content"]).rows) for file in versions[-2:]
            )
            counts = [counter.total() for counter in (old, new, new - old, old - new)]
            changed_with_same_count = old.total() == new.total() and old != new
            file_ids = [file["file_id"] for file in versions[-2:]]
            expected.append((*module, *file_ids, *counts, changed_with_same_count))
    assert ("odd", "odd_again", 108, 109, 4, 4, 2, 2, True) in expected
    assert_same_rows(queries.module_redelivery_diff(spark, landing_dir), expected)


def test_zip_ingest_loads_csv_members_and_reports_corrupt_archives(spark, tmp_path):
    content = b"a;b\n1;2\n3\n"
    # Synthetic data: one archive is truncated, and one has a member with a bad checksum.
    files = [
        make_landing_file(
            1,
            "z_one",
            make_zip({"in/only.csv": content, "note.txt": b"x", "NO.CSV": content}),
            "zip",
        ),
        make_landing_file(
            2, "z_two", make_zip({"a.v2.csv": content, "in/b.csv": b""}), "zip"
        ),
        make_landing_file(3, "z_none", make_zip({"note.txt": b"x"}), "zip"),
        make_landing_file(4, "z_cut", make_zip({"a.csv": content}), "zip"),
        make_landing_file(5, "z_cut", make_zip({"a.csv": content})[:-30], "zip", day=2),
        make_landing_file(
            6,
            "z_sum",
            make_zip({"a.csv": content, "n": b"good"}).replace(b"good", b"evil"),
            "zip",
        ),
    ]
    assert rows(
        queries.bronze_zip_ingest(spark, write_landing_sources(tmp_path, files))
    ) == [
        ("z", "z_cut", None, "unreadable", None, None, None, None),
        ("z", "z_one", "in/only.csv", "loaded", "z_one", 2, 1, 1),
        ("z", "z_sum", None, "unreadable", None, None, None, None),
        ("z", "z_two", "a.v2.csv", "loaded", "z_two_a.v2", 2, 1, 1),
        ("z", "z_two", "in/b.csv", "loaded", "z_two_b", 0, 0, 0),
    ]


def test_dictionary_load_matches_reference_parser(spark, tmp_path, caplog):
    record = {
        "variable": 'a"\\\nñ😀',
        "tipo_dato": "NA",
        "descripcion": "",
        "extra": [1],
    }
    valid_json = json.dumps(
        {"records": [record, {}, record, None], "result": {"resource_id": "r"}}
    )
    # Synthetic data: the last five documents are not valid JSON.
    documents = [
        valid_json,
        '{"records": [{"variable": null}], "result": "none"}',
        '{"records": []}',
    ]
    documents += [
        "{}",
        "[]",
        valid_json[:-1],
        valid_json + "x",
        valid_json + "," + valid_json,
        "{'records': [{}]}",
        "",
    ]
    files = [
        make_landing_file(200 + n, f"d_{n}", text.encode(), "json")
        for n, text in enumerate(documents)
    ]
    files += [
        make_landing_file(100, "d_5", valid_json.encode(), "json"),
        *get_all_files(),
    ]

    expected = []
    for module, versions in group_by_module(files, "json").items():
        try:
            document = json.loads(versions[-1]["content"]) or {}
        except ValueError:
            continue
        result = document.get("result")
        resource_id = result.get("resource_id") if isinstance(result, dict) else None
        for position, fields in enumerate(document.get("records", []), 1):
            values = map((fields or {}).get, ["variable", "tipo_dato", "descripcion"])
            expected.append((*module, position, resource_id, *values))
    assert_same_rows(
        queries.bronze_dictionary_load(spark, write_landing_sources(tmp_path, files)),
        expected,
    )
    assert "could not be read" in caplog.text


def test_module_round_trip_preserves_header_and_rows(store):
    ingest(store, EDGE_CASE_FILES)
    for file in EDGE_CASE_FILES[3:6]:
        parsed, stored_df = parse_csv(file["content"]), store.read_module(
            "odd", file["module_name"]
        )
        assert stored_df.dtypes == [(name, "string") for name in parsed.header]
        assert_same_rows(stored_df, parsed.rows)
    part_file = next(Path(store.root).glob("loads/*/kind=row/*/part-*"))
    assert pq.read_metadata(part_file).row_group(0).column(0).compression == "ZSTD"


def test_ingest_replaces_only_reloaded_modules(store):
    ingest(
        store,
        [
            make_landing_file(1, "tax_years_a", b"x\n1\n2\n"),
            make_landing_file(2, "tax_years_b", b"X,y\n3,4\n"),
        ],
    )
    signatures_before = store.signatures()
    ingest(store, [make_landing_file(1, "tax_years_a", b"z\n5\n")])
    df = store.read_table("tax_years")
    assert sorted(df.columns) == ["module_name", "x", "y", "z"]
    assert rows(df.select("x", "y", "z")) == [("3", "4", None), (None, None, "5")]
    assert rows(store.manifest().select("row_count", "file_size")) == [(1, 4), (1, 8)]
    assert store.signatures() != signatures_before
    assert not [path for path in store.superseded() if "load_id" in path]
    ingest(store, [make_landing_file(3, "tax_years_b", b"z\n6\n")])
    assert len([path for path in store.superseded() if "load_id" in path]) == 1


def test_ingest_resumes_after_failure_and_is_idempotent(store, monkeypatch):
    files = [
        make_landing_file(1, "tax_years_a", b"x\n1\n"),
        make_landing_file(2, "tax_years_b", b"x\n2\n"),
    ]
    ingest(store, files[:1], ExistingModulePolicy.SKIP)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MergedTable, "merge", lambda *_: 1 / 0)
        ingest(store, files, ExistingModulePolicy.SKIP)
    assert rows(store.read_table("tax_years", ["x"])) == [("tax_years_a", "1")]

    assert rows(
        ingest(store, files, ExistingModulePolicy.SKIP).entries.select("file_id")
    ) == [(2,)]
    assert rows(store.read_table("tax_years", ["x"]).select("x")) == [("1",), ("2",)]
    mtimes_before = get_modification_times(store.root)
    assert ingest(store, files, ExistingModulePolicy.SKIP).entries.isEmpty()
    assert get_modification_times(store.root) == mtimes_before


@pytest.mark.usefixtures("nothing_is_small")
def test_large_file_is_split_across_tasks(store, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 10_000)
    content = b"n\n" + b"".join(b"%d\n" % number for number in range(20_000))
    assert (
        ingest(store, [make_landing_file(1, "tax_years_big", content)])
        .entries.first()
        .row_count
        == 20_000
    )
    assert len(list(Path(store.root).glob("loads/*/kind=row/*/part-*"))) > 2


TEXTS = {
    "utf8": b'\xef\xbb\xbf\r\n"a;x";b;c\r\n' + "ñ;NA;😀\r\n\r\n1\n".encode() * 50,
    "windows": b"a,b\n" + b"1,2\n" * 200 + b"\xf1,\x80",
    "long_lines": b"\n" * 150 + b"h" * 250 + b"\n" + b"x" * 500 + b"\ny",
}


@pytest.mark.parametrize("inline_bytes", [0, 10**6], ids=["streamed", "inline"])
def test_multi_block_files_and_zip_members_match_reference_parser(
    spark, store, tmp_path, monkeypatch, inline_bytes
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 33)
    monkeypatch.setattr(blocks, "SPLIT_BYTES", 100)
    source_dir = tmp_path / "down loads" / "odd"
    source_dir.mkdir(parents=True)
    for name, content in TEXTS.items():
        (source_dir / f"{name}.csv").write_bytes(content)
    archive = make_zip({f"{name}.csv": content for name, content in TEXTS.items()})
    (source_dir / "100% ñ.zip").write_bytes(archive)
    # Synthetic data: one archive has a corrupt last member, and the other is not a valid ZIP file.
    (source_dir / "damaged.zip").write_bytes(archive.replace(b"x\ny", b"x\nz"))
    (source_dir / "tiny.zip").write_bytes(b"PK")

    load = store.ingest(read_downloads(spark, str(source_dir.parent), inline_bytes))
    assert rows(load.unreadable.select("module_name")) == [("damaged",), ("tiny",)]
    entries = load.entries.collect()
    assert len(entries) == 2 * len(TEXTS)
    for entry in entries:
        content = TEXTS[entry.member_name.removesuffix(".csv") or entry.module_name]
        parsed = parse_csv(content)
        assert (entry.charset, entry.header) == (parsed.charset, parsed.header)
        assert (entry.dropped_rows, entry.file_size) == (parsed.dropped, len(content))
        stored_df = store.read_module("odd", entry.module_name, entry.member_name)
        assert_same_rows(stored_df, parsed.rows)


def test_ingests_files_from_download_directory(spark, store, tmp_path):
    source_dir = tmp_path / "downloads" / "tax"
    source_dir.mkdir(parents=True)
    (source_dir / "tax_years_año 2026.csv").write_bytes(b"x\n1\n")
    (source_dir / "tax_status.zip").write_bytes(make_zip({"s.csv": b"y\n2\n3\n"}))
    (source_dir / "readme.txt").write_text("not data")
    entries_df = store.ingest(read_downloads(spark, str(source_dir.parent))).entries
    assert rows(entries_df.select("source_name", "module_name", "row_count")) == [
        ("tax", "tax_status", 2),
        ("tax", "tax_years_año 2026", 1),
    ]


def test_schema_drift_reports_missing_and_unknown_columns(spark, tmp_path):
    files = [
        make_landing_file(
            1, "tax_years_a", b"ANO_APLICACION,nueva,NUEVA\n1,2,3\n4,5,6\n"
        ),
        make_landing_file(
            2, "tax_years_b", b"ano_aplicacion,ano_aplicacion_fin\n1,2\n"
        ),
        make_landing_file(3, "other", b"x\n1\n"),
    ]
    assert rows(
        queries.landing_schema_drift(spark, write_landing_sources(tmp_path, files))
    ) == [
        ("tax_years", "ano_aplicacion_fin", "missing", 1, 2, "tax_years_a"),
        ("tax_years", "ano_aplicacion_inicio", "missing", 2, 3, "tax_years_a"),
        ("tax_years", "nueva", "unknown", 1, 2, "tax_years_a"),
    ]


@pytest.mark.parametrize("fixture", ["untidy_dir", "empty_dir"])
def test_table_inventory_matches_parquet_metadata(spark, request, fixture):
    expected = []
    source_dir = request.getfixturevalue(fixture)
    for name in BRONZE_TABLES:
        path = Path(source_dir) / f"{name}.parquet"
        metadata = pq.read_metadata(path)
        expected.append(
            (name, metadata.num_columns, metadata.num_rows, 1, path.stat().st_size)
        )
    assert_same_rows(queries.bronze_table_inventory(spark, source_dir), expected)
