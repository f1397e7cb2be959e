from __future__ import annotations

import re

import pytest

from erario.gold import marts
from erario.operators import joins
from erario.silver import conflicts, queries, stage, unit_history
from erario.silver.quarantine import quarantine_rejects
from erario.silver.star import DirectStarSchema, check_unique_keys
from erario.silver.surveys import Filings
from erario.silver.units import UnitMode
from erario.sources.tables import read_tables
from tests.support import (
    get_modification_times,
    get_executed_plan,
    make_df,
    make_income_line,
    rows,
    make_tables,
    make_string_df,
)


def test_staging_requires_income_and_skips_missing_survey(spark, untidy_dir, caplog):
    bronze = read_tables(spark, untidy_dir)
    with pytest.raises(FileNotFoundError, match="income_lines"):
        stage.select_tables_to_stage(bronze.only(set(bronze) - {"income_lines"}))
    assert (
        len(stage.select_tables_to_stage(bronze.only(set(bronze) - {"survey_late"})))
        == 7
    )
    assert "Skipping survey_late" in caplog.text


def test_rejected_rows_are_quarantined_with_raw_values(spark, layer):
    lines = [
        make_income_line(),
        make_income_line(rubro="99999", monto_pia="s/d", mes_doc="1.0"),
    ]
    quarantine_rejects(
        make_tables(spark, income_lines=make_string_df(spark, lines)), layer
    )
    (quarantined_row,) = layer.read("income_lines").collect()
    metadata = {
        "table_name": "income_lines",
        "rejected_columns": ["rubro", "monto_pia"],
    }
    assert quarantined_row.asDict() == lines[1] | metadata


def test_question_columns_are_unpivoted_per_edition(spark):
    editions = {
        "first": make_df(spark, anio=[2021], **{"p.1": ["a"], "q" * 120: ["b"]}),
        "bare": make_df(spark, anio=[2022]),
        "wide": make_string_df(
            spark, [{"anio": "2023", **{f"w{i}": None for i in range(1500)}}]
        ),
    }
    expected = [(2021, "p.1", "a"), (2021, "q" * 100, "b")]
    expected += [(2023, f"w{i}", "") for i in range(1500)]
    assert rows(Filings.of(make_tables(spark, **editions)).answers(["anio"])) == rows(
        expected
    )
    with pytest.raises(ValueError, match="no question column"):
        Filings.of(make_tables(spark, bare=editions["bare"])).answers()


def test_edition_without_year_produces_no_facts(spark, empty_dir, caplog):
    place = {"CCDD": "1", "Ccpp": "2", "ccdi": "3"}
    editions = {
        "survey_early": make_string_df(spark, [{**place, "p1": "undated"}]),
        "survey_late": make_string_df(spark, [{"AÑO": "2024", **place, "p1": "dated"}]),
    }
    bronze = make_tables(spark, **{**read_tables(spark, empty_dir), **editions})
    star = DirectStarSchema(bronze, "drop")
    assert rows(star["fact_survey"]) == [(2024, 1, "", 1)]
    assert rows(star["dim_place"]) == [(1, 2, 3, 1, "1", "2", "3")]
    assert "Skipping survey_early" in caplog.text


def test_place_dimension_does_not_require_surveys(spark, untidy_dir):
    bronze = read_tables(spark, untidy_dir).only(["income_lines", "tax_offices"])
    assert not DirectStarSchema(bronze, "legacy")["dim_place"].isEmpty()


def test_unknown_unit_mode_raises(spark, untidy_dir):
    with pytest.raises(ValueError, match="merge"):
        DirectStarSchema(read_tables(spark, untidy_dir), "merge")


@pytest.mark.parametrize("codes, ids", [([1, 1], [1, 2]), ([1, 2], [1, 1])])
def test_duplicate_dimension_key_raises(spark, codes, ids):
    with pytest.raises(ValueError, match="dim_rubro"):
        check_unique_keys(
            make_tables(spark, dim_rubro=make_df(spark, rubro=codes, id_rubro=ids))
        )


def test_fact_income_parses_once_and_does_not_shuffle_name_columns(
    spark, untidy_dir, configure
):
    configure({"spark.sql.debug.maxToStringFields": "1000"})
    plan = get_executed_plan(queries.fact_income(spark, untidy_dir))
    (shuffle,) = re.findall(r"Exchange hashpartitioning.*", plan)
    assert "_nombre" not in shuffle
    assert not re.search(r"Filter .*RLIKE", plan)


def test_unit_history_resumes_after_failure_and_merges_late_arriving_modules(
    spark, tmp_path, monkeypatch
):
    history = unit_history.UnitHistory(spark, str(tmp_path))
    unit_records = map(str.split, ["m1 9 A", "m2 9 B", "m2 5 C", "m3 9 B", "m3 1 D"])
    income = make_string_df(
        spark,
        [
            make_income_line(
                module_name=module,
                sec_ejec=code,
                ejecutora_nombre=f"MUNICIPALIDAD {name}",
            )
            for module, code, name in unit_records
        ],
    )
    original_merge = unit_history.merge_module

    def fail_on_third_module(*args, **kwargs):
        merged_df = original_merge(*args, **kwargs)
        return merged_df.filter("assert_true(last_module < 'm3', 'stop') IS NULL")

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stop"):
        patch.setattr(unit_history, "merge_module", fail_on_third_module)
        history.merge_new_modules(income)
    partial_df = history.read().drop("ejecutora_nombre")
    assert rows(partial_df) == [(5, 2, "m2", "m2", 0), (9, 1, "m1", "m2", 1)]

    resumed_df = history.merge_new_modules(income).drop("ejecutora_nombre")
    assert rows(resumed_df) == [
        (1, 3, "m3", "m3", 0),
        (5, 2, "m2", "m2", 0),
        (9, 1, "m1", "m3", 1),
    ]
    mtimes_before = get_modification_times(tmp_path)
    history.merge_new_modules(income)
    assert get_modification_times(tmp_path) == mtimes_before

    late_income = make_string_df(
        spark, [make_income_line(module_name="m0", sec_ejec="2")]
    )
    merged_df = history.merge_new_modules(income.union(late_income)).filter(
        "sec_ejec = 2"
    )
    assert rows(merged_df.select("id_ejecutora", "first_module")) == [(4, "m0")]


def test_filing_conflicts_compare_untruncated_questions_and_answers(spark):
    question_a = "q" * 100 + "1"
    question_b = "q" * 100 + "2"
    filing = {"anio": "2021", "idmunici": "7", question_a: "yes"}
    edition = make_string_df(
        spark, [{**filing, question_b: "x" * 300 + suffix} for suffix in "ab"]
    )
    conflicts_df = conflicts.find_conflicting_filings(
        Filings.of(make_tables(spark, survey_early=edition))
    )
    assert rows(conflicts_df) == [
        ("7", 2021, question_b, 2, "x" * 300 + "a", "x" * 300 + "b")
    ]


def test_name_conflicts_include_classifiers_and_unknown_member(spark):
    overrides = {
        "sector_nombre": "OTRO",
        "subgenerica_nombre": None,
        "especifica_det_nombre": "A",
    }
    lines = [
        make_income_line(sector="0"),
        *[make_income_line(sector="0", **overrides)] * 2,
    ]
    assert rows(
        conflicts.find_conflicting_names(
            stage.get_municipal_lines(make_string_df(spark, lines))
        )
    ) == [
        ("especifica", "1.1", 2, "NOMBRE / A", "NOMBRE / A", 3),
        ("generica", "1.1.1", 2, "NOMBRE / NOMBRE / NOMBRE", "NOMBRE / ? / NOMBRE", 3),
        ("sector", "0", 2, "Desconocido", "OTRO", 3),
    ]


@pytest.mark.usefixtures("nothing_is_small")
def test_hot_key_detection_does_not_recompute_large_facts(
    spark, untidy_dir, monkeypatch
):
    calls, original_fn = [], joins._frequent_keys
    monkeypatch.setattr(
        joins, "_frequent_keys", lambda *args: calls.append(args) or original_fn(*args)
    )
    star = DirectStarSchema(read_tables(spark, untidy_dir), UnitMode.LEGACY)
    star.fetch("fact_survey", "fact_tax_answers")
    marts.property_tax(star)
    assert not [keys for _, keys in calls if "valor" in keys]
    (tax_fact,) = [df for df, keys in calls if keys == ["id_ejecutora"]]
    assert "Exchange" not in get_executed_plan(tax_fact)
