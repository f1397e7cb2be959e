from __future__ import annotations

import json
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from erario import cli
from erario.gold.export import MANIFEST, export_gold
from erario.plans import queries
from erario.plans.lakehouse import Lakehouse
from erario.schemas import BRONZE_TABLES
from erario.sources.layer import Layer
from tests.landing import (
    make_landing_file,
    get_expected_landed_rows,
    make_landing_table,
)
from tests.odd_rows import EDGE_CASE_ROWS
from tests.support import (
    assert_matches_statement,
    assert_result_types,
    assert_same_rows,
    rows,
    load_sample_table,
    make_tables,
    write_sources,
)


def write_extended_sources(
    output_dir: Path, existing_modules: set[tuple] = frozenset()
) -> str:
    """Write the sample tables with the edge-case rows and landed module rows appended."""
    landed_rows = get_expected_landed_rows(
        load_sample_table("landing_files").to_pylist(), existing_modules
    )
    return write_sources(
        output_dir,
        {
            name: EDGE_CASE_ROWS[name] + landed_rows.get(name, [])
            for name in EDGE_CASE_ROWS
        },
    )


@pytest.fixture
def lakehouse(spark, untidy_dir, tmp_path, monkeypatch) -> Lakehouse:
    """Create an empty lakehouse and patch the queries to use it instead of one in the workspace."""
    empty_lakehouse = Lakehouse(spark, untidy_dir, str(tmp_path / "lake"))
    monkeypatch.setattr(queries, "new_lakehouse", lambda *_, **__: empty_lakehouse)
    return empty_lakehouse


def get_table_versions(layer: Layer) -> dict[str, int]:
    return {name: int(path[-8:]) for name, path in layer.paths().items()}


def test_only_stale_or_missing_stage_tables_are_rebuilt(spark, lakehouse):
    ingest_files(
        lakehouse, make_landing_file(1, "tax_years_new", b"ANO_APLICACION\n2040")
    )
    assert lakehouse.build_stage(skip_unchanged=True) == list(BRONZE_TABLES)
    entry = lakehouse.stage.manifest().filter("entry_name = 'tax_years'").first()
    assert entry.row_count == lakehouse.stage.read("tax_years").count()
    assert entry.bronze_row_count_total == 1 and entry.file_size > 0

    ingest_files(
        lakehouse, make_landing_file(2, "tax_years_new", b"ANO_APLICACION\n2041")
    )
    lakehouse.stage.clear(keep=set(BRONZE_TABLES) - {"tax_forms"})
    assert lakehouse.build_stage(skip_unchanged=True) == ["tax_forms", "tax_years"]
    new_years_df = lakehouse.stage.read("tax_years").filter(
        "ano_aplicacion IN (2040, 2041)"
    )
    assert rows(new_years_df) == [(2041, None, None)]


def ingest_files(lakehouse: Lakehouse, *files: dict) -> None:
    formats = sorted({file["file_format"] for file in files})
    lakehouse.ingest(
        lakehouse.spark.createDataFrame(make_landing_table(list(files))),
        formats=formats,
    )


def update(lakehouse: Lakehouse) -> list[str]:
    lakehouse.build_stage(skip_unchanged=True)
    rebuilt_tables = lakehouse.build_star("legacy", skip_unchanged=True)
    return rebuilt_tables + lakehouse.build_gold(skip_unchanged=True)


def to_csv_bytes(record: dict) -> bytes:
    return f"{','.join(record)}\n{','.join(record.values())}\n".encode()


def test_survey_questions_are_derived_per_edition(spark, tmp_path, caplog):
    survey_key = {"anio": "2021", "ccdd": "1", "ccpp": "2", "ccdi": "3"}
    new_edition_csv = "Año,CCDD,ccpp,ccdi,ccdi,P021,nueva\n2030,1,2,3,9,SI,1.5\n2030.0,01,2,3,9,SI,1.5\n"
    new_edition_csv += "2030,1,2,4,9,,2\n"
    files = [
        make_landing_file(1, "survey_2030", new_edition_csv.encode()),
        make_landing_file(
            2, "survey_late_copy", b"anio,ccdd,ccpp,ccdi,nueva\n2030,1,2,3,1.5\n"
        ),
        make_landing_file(3, "survey_undated", b"ccdd,ccpp,ccdi,nueva\n1,2,3,1\n"),
        make_landing_file(4, "survey_silent", b"anio,ccdd,ccpp,ccdi\n2031,1,2,3\n"),
    ]
    source_rows = {
        "survey_early": [{**survey_key, "p021": "1"}],
        "landing_files": files,
    }
    actual_df = queries.survey_editions_build(
        spark, write_sources(tmp_path, source_rows, sample_rows=False)
    )
    assert rows(
        actual_df.filter("anio > 2021 OR nombre_campo IN ('p021', 'nueva')")
    ) == [
        (2021, "p021", 1, 1, 1, 1, Decimal("1.00")),
        (2030, "P021", 2, 2, 2, 1, None),
        (2030, "nueva", 3, 2, 2, 0, Decimal("5.00")),
    ]
    assert "no year column and give no facts: survey_undated" in caplog.text
    assert_result_types(actual_df, "survey_editions_build")


def test_update_categories_accepts_csv_source(spark, tmp_path):
    source_dir = write_sources(tmp_path / "sources", {}, sample_rows=False)
    Path(source_dir, "unit_categories.csv").write_text(
        "SecEjec,Categoria\n7.0, b \n7,C\nx,A\n"
    )
    changes_df = Lakehouse(
        spark, source_dir, str(tmp_path / "lake")
    ).update_categories()
    assert rows(changes_df) == [(7, "B", "B", "kept")]


def test_update_categories_upserts_into_lookup(lakehouse):
    changes_df = lakehouse.update_categories()
    assert_matches_statement(changes_df, "unit_category_upsert", lakehouse.source_dir)
    assert_same_rows(
        lakehouse.categories.lookup(), changes_df.select("sec_ejec", "categoria")
    )
    assert (
        lakehouse.update_categories()
        .filter("action IN ('inserted', 'updated')")
        .isEmpty()
    )


def test_missing_upstream_layer_raises(lakehouse):
    with pytest.raises(FileNotFoundError, match="no finished silver layer"):
        lakehouse.build_gold()
    with pytest.raises(FileNotFoundError, match="no finished gold layer"):
        lakehouse.export()


def test_layer_failure_aborts_pipeline(lakehouse, monkeypatch):
    monkeypatch.setattr(lakehouse, "ingest", lambda *_, **__: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        lakehouse.run("drop")
    assert not lakehouse.stage.paths()


@pytest.mark.parametrize("clear", [False, True])
def test_reexport_removes_stale_files(spark, tmp_path, caplog, clear):
    initial_gold = make_tables(
        spark, gold_calendar=spark.range(2), mart_survey=spark.range(1)
    )
    export_gold(initial_gold, str(tmp_path))
    duplicates_df = spark.range(9, numPartitions=3).selectExpr("id % 3 AS id")
    updated_gold = make_tables(
        spark, gold_calendar=duplicates_df, gold_years=spark.range(0)
    )
    counts_df = export_gold(updated_gold, str(tmp_path), clear=clear).select(
        "file_name", "row_count"
    )
    assert "Skipping mart_survey" in caplog.text

    expected = [("gold_calendar.parquet", 9), ("gold_years.parquet", 0)]
    manifest_entries = json.loads((tmp_path / MANIFEST).read_text())["tables"]
    assert rows(counts_df) == expected
    assert [
        (entry["file_name"], entry["row_count"]) for entry in manifest_entries
    ] == expected
    exported_tables = [
        (path.name, pq.read_table(path)) for path in sorted(tmp_path.glob("*.parquet"))
    ]
    assert [(name, len(table["id"])) for name, table in exported_tables] == expected


def test_cli_requires_explicit_unit_mode(capsys):
    with pytest.raises(SystemExit):
        cli.main(["sources", "lake", "silver"])
    assert "needs --mode" in capsys.readouterr().err
