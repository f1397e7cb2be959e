from __future__ import annotations

import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, raise_error

from erario.bronze.store import BronzeStore
from erario.quality import checks, modules, queries, sketches
from erario.quality.reports import QualityReports, build_table_report
from erario.quality.rules import CRITERIA, is_numeric
from tests.landing import make_zip, make_landing_file, make_landing_table
from tests.support import (
    get_modification_times,
    get_executed_plan,
    make_df,
    rows,
    run_statement,
    make_tables,
)


@pytest.fixture
def reports(spark, tmp_path) -> QualityReports:
    return QualityReports(spark, str(tmp_path / "quality"))


def test_accuracy_handles_outliers_constants_and_small_samples(spark):
    df = make_df(
        spark,
        monto=["1"] * 19 + ["1000"],
        saldo=["0.1"] * 20,
        importe=["1", "1e9", "x", "1e999"] + [None] * 16,
        sec=[f"{10**15 + i % 2}" for i in range(20)],
    )
    scores_df = checks.accuracy(checks.ValueCounts.of({"t": df}, is_numeric))
    assert rows(
        scores_df.selectExpr("column_name", "parsed", "outliers", "round(stddev, 1)")
    ) == [
        ("importe", 2, 0, 707106780.5),
        ("monto", 20, 1, 223.4),
        ("saldo", 20, 0, 0.0),
        ("sec", 20, 0, 0.5),
    ]


def test_accuracy_handles_extreme_values(spark):
    df = make_df(spark, monto=["1"] * 19 + ["1e200"], saldo=["0"] * 19 + ["1e-200"])
    scores_df = checks.accuracy(checks.ValueCounts.of({"t": df}, is_numeric)).sort(
        "column_name"
    )
    for row, extreme in zip(scores_df.collect(), [1e200, 1e-200], strict=True):
        assert (row.outliers, row.score) == (1, 95)
        assert (row.mean / extreme, row.stddev / extreme) == pytest.approx(
            (0.05, 0.05**0.5)
        )


def test_optional_columns_are_scored_only_when_all_columns_are_optional(spark):
    sparse = ["x"] + [None] * 9
    tables = {
        "mixed": make_df(spark, a=sparse, b=["x"] * 10),
        "sparse": make_df(spark, a=sparse),
    }
    assert rows(
        checks.completeness(tables).select("table_name", "scored", "worst_rank")
    ) == [
        ("mixed", False, None),
        ("mixed", True, None),
        ("sparse", True, 1),
    ]


def test_all_value_checks_share_one_scan(spark, untidy_dir):
    income = spark.read.parquet(f"{untidy_dir}/income_lines.parquet")
    value_checks = [
        "accuracy",
        "consistency",
        "reasonableness",
        "timeliness",
        "validity",
    ]
    assert (
        get_executed_plan(
            checks.run_scored_checks({"income": income}, value_checks)
        ).count("FileScan")
        == 1
    )
    assert (
        get_executed_plan(checks.timeliness({"income": income})).count("FileScan") == 1
    )
    assert (
        get_executed_plan(checks.run_scored_checks({"income": income})).count(
            "FileScan"
        )
        == 3
    )


def test_resumed_profiling_skips_completed_reports(spark, reports):
    tables = make_tables(
        spark, first=make_df(spark, anio=["2021", "21"]), second=make_df(spark, x=["1"])
    )
    assert reports.profile(tables.only(["first"]), inputs={"first": "a"}) == ["first"]
    report_path = Path(reports.path("first"))
    written_at = get_modification_times(reports.folder)[report_path]

    assert reports.profile(tables, skip_existing=True) == ["second"]
    assert reports.profile(tables, skip_existing=True, inputs={"first": "a"}) == []
    assert get_modification_times(reports.folder)[report_path] == written_at
    reports_df = reports.read().select(
        "table_name", "run", "row_count", "overall_score"
    )
    assert rows(reports_df) == [("first", 1, 2, 81.25), ("second", 2, 1, 100.0)]
    assert reports.profile(tables, skip_existing=True, inputs={"first": "b"}) == [
        "first"
    ]


def test_criterion_that_raises_scores_zero_without_aborting_other_checks(
    spark, reports, monkeypatch
):
    original_uniqueness = checks.uniqueness
    error_expr = raise_error(lit("<disk on fire>")).cast("double")
    monkeypatch.setattr(
        checks,
        "uniqueness",
        lambda t: original_uniqueness(t).withColumn("score", error_expr),
    )
    reports.profile(make_tables(spark, only=make_df(spark, **{"it's a.b": ["1"]})))

    summary = json.loads(Path(reports.folder, "summary.json").read_text())
    assert summary["tables"][0]["scores"] == dict.fromkeys(CRITERIA, 100.0) | {
        "uniqueness": 0.0
    }
    assert (summary["average_score"], summary["tables_passed"]) == (87.5, 1)
    assert "&lt;disk on fire&gt;" in Path(reports.folder, "summary.html").read_text()

    monkeypatch.undo()
    tables = make_tables(spark, only=make_df(spark, x=["1"]))
    assert reports.profile(tables, skip_existing=True) == ["only"]
    assert reports.read().first().overall_score == 100


def test_batched_module_scores_match_individual_reports(
    spark, layer, tmp_path, monkeypatch
):
    csv_rows = "".join(f"{2020 + i};1;{i};;0101{i}\n" for i in range(19))
    dirty_csv = f"Año;MONTO;ccdd;tipo;ubigeo\n{csv_rows}x;1e200;-1;  ;\n".encode()
    wide_csv = (
        ",".join(f"monto{i}" for i in range(11)) + "\n" + ("1," * 10 + "1\n") * 20
    )
    members = {
        "a.csv": f"{wide_csv}{'1,' * 10}-99".encode(),
        "b.csv": b"id,x\n",
        "c.csv": b"",
    }
    # Synthetic test data: the last archive is deliberately corrupt.
    files = [
        make_landing_file(1, "m_dirty", dirty_csv),
        make_landing_file(2, "m_members", make_zip(members), "zip"),
        make_landing_file(3, "m_twice", b"id,id\n1,\n"),
        make_landing_file(
            4, "m_words", b'{"records": [{"variable": "v", "tipo_dato": ""}]}', "json"
        ),
        make_landing_file(5, "m_no_words", b"{}", "json"),
        make_landing_file(6, "m_damaged", b"PK", "zip"),
    ]
    store = BronzeStore(spark, str(tmp_path / "bronze"))
    reports = modules.ModuleReports(layer)
    store.ingest(spark.createDataFrame(make_landing_table(files)))
    with monkeypatch.context() as patch:
        patch.setattr(
            modules, "_uniqueness", lambda *_: spark.sql("SELECT no_such_column")
        )
        reports.profile(store)
    failed_report = reports.read().filter("module_name = 'm_twice'").first()
    assert (
        failed_report.uniqueness,
        failed_report.integrity,
        failed_report.column_count,
    ) == (0, 50, 2)

    reports.profile(store, skip_existing=True)
    batched_reports = {
        (row.module_name, row.member_name): row for row in reports.read().collect()
    }
    assert batched_reports.pop(("m_twice", "")).uniqueness == 100
    assert batched_reports.pop(("m_members", "c.csv")).column_count == 0
    assert len(batched_reports) == 4
    for (module, member), report in batched_reports.items():
        table_report = build_table_report(
            module, store.read_module("m", module, member).drop("resource_id")
        )
        expected = [criterion["score"] for criterion in table_report["criteria"]]
        assert [report[name] for name in CRITERIA] == pytest.approx(expected)
        assert report.column_count == table_report["column_count"]
        assert len(report.checks) == sum(
            criterion["checks"] for criterion in table_report["criteria"]
        )

    monkeypatch.setattr(
        modules, "module_reports", lambda *_: pytest.fail("profiled again")
    )
    reports.profile(store, skip_existing=True)
    assert reports.read().count() == 6


def test_cardinality_estimates_are_within_five_percent(spark):
    columns = {
        "key": [str(number) for number in range(60_000)],
        "code": [f"{number % 900:0{number % 7}d}" for number in range(60_000)],
        "blank": ["", None] * 30_000,
        "nothing": pa.nulls(60_000, pa.string()),
    }
    profile = sketches.estimate_column_cardinalities(
        {"t": make_df(spark, **columns).repartition(4)}
    )
    for _, name, non_null_count, estimate in profile.collect():
        values = pa.array(columns[name]).drop_null().to_pylist()
        assert non_null_count == len(values)
        assert abs(estimate - len(set(values))) <= 0.05 * len(set(values))
        assert estimate <= non_null_count


def test_cardinality_estimates_cover_every_bronze_column(spark, untidy_dir):
    _, completeness = run_statement("quality_completeness", untidy_dir)
    expected = [
        (table, column, total - nulls)
        for table, column, total, nulls, *_ in completeness
    ]
    profile = queries.approx_column_cardinality(spark, untidy_dir)
    assert rows(profile.drop("distinct_estimate")) == rows(expected)


def assert_near_rank(value: Decimal, amounts: list[Decimal], quantile: float) -> None:
    ranks = [rank for rank, amount in enumerate(sorted(amounts), 1) if amount == value]
    assert any(
        abs(rank - quantile * len(amounts)) <= 0.001 * len(amounts) + 1
        for rank in ranks
    )


@pytest.mark.parametrize("largest", [10**8, 10**18])
def test_quantile_estimates_are_input_values_within_rank_tolerance(spark, largest):
    rng = random.Random(4)
    amounts = [Decimal(rng.randrange(-100, largest)) / 100 for _ in range(30_000)]
    df = make_df(
        spark, group=[1] * 30_000, amount=pa.array(amounts, pa.decimal128(18, 2))
    )
    quantiles = {"p50": 0.5, "p99": 0.99}
    result = sketches.estimate_amount_quantiles(
        df.repartition(4), ["group"], "amount", quantiles
    ).first()
    assert result.line_count == 30_000
    for name, quantile in quantiles.items():
        assert_near_rank(result[name], amounts, quantile)


def test_amount_quantiles_match_staged_income_lines(spark, untidy_dir):
    columns, lines = run_statement("stage_income", untidy_dir)
    groups = {}
    for line in (dict(zip(columns, values)) for values in lines):
        if None not in (key := (line["ano_doc"], line["rubro"])):
            groups.setdefault(key, []).append(line["monto_recaudado"])
    result = queries.approx_amount_quantiles(spark, untidy_dir).collect()
    assert {row[:2]: row.line_count for row in result} == {
        key: len(v) for key, v in groups.items()
    }
    for row in result:
        for value, quantile in zip(row[3:], (0.5, 0.9, 0.99)):
            assert_near_rank(value, groups[row[:2]], quantile)
