"""Test the gold marts and reports on a small synthetic dataset with hand-computed results."""

from __future__ import annotations

from decimal import Decimal

import pytest

from erario.gold import income_reports, municipal_reports, queries
from erario.gold.relationships import check_relationships
from erario.plans.lakehouse import Lakehouse
from erario.schemas import AMOUNT_COLUMNS
from erario.sources.tables import Tables
from tests.landing import make_zip, make_landing_file
from tests.support import (
    assert_result_types,
    assert_same_rows,
    make_income_line,
    write_sources,
)

A, B, C = (f"MUNICIPALIDAD {name}" for name in "ABC")
DEBT = f"{municipal_reports.DEBT_WORD} total"
DEPARTMENTS = {"1": "NORTE", "2": "SUR", "3": None}


def make_unit_income_line(
    unit_id: str, name: str, department: str, month: str, *amounts: str
) -> dict:
    return make_income_line(
        sec_ejec=unit_id,
        ejecutora_nombre=name,
        departamento_ejecutora=department,
        departamento_ejecutora_nombre=DEPARTMENTS[department],
        mes_doc=month,
        **dict(zip(["monto_pia", "monto_pim", "monto_recaudado"], amounts)),
    )


def make_tax_answer(unit_id: str, answer_id: str, **values: str) -> dict:
    key = {
        "ano_aplicacion": "2022",
        "periodo": "1",
        "formulario_id": "1",
        "pregunta_id": "1",
    }
    return {**key, "sec_ejec": unit_id, "respuesta_id": answer_id, **values}


def status(file_id: int, day: int, csv_rows: str) -> dict:
    content = make_zip(
        {"s.csv": f"SEC_EJEC,Ano_Aplicacion,periodo,estado\n{csv_rows}".encode()}
    )
    return make_landing_file(file_id, f"tax_status_{file_id}", content, "zip", day)


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write the source tables for three units and return their directory.

    A changes department, B has a zero modified budget (PIM), and C has a null
    department name and an invalid month.
    """
    survey_key = {"anio": "2022", "ccdd": "1", "ccpp": "1", "ccdi": "1"}
    question = {"formulario_id": "1", "pregunta_id": "1", "tipo_cuestionario_id": "1"}
    source_rows = {
        "income_lines": [
            make_unit_income_line("10", A, "1", "1", "80", "100", "25.505"),
            make_unit_income_line("10.0", A, "1", "01", "80", "1e2", "25.51"),
            make_unit_income_line("10", A, "2", "2", "0", "100", "24.49"),
            make_unit_income_line("20", B, "1", "1", "5", "0", "50"),
            make_unit_income_line("30", C, "3", "13", "7", "4", "-1"),
        ],
        "unit_categories": [{"sec_ejec": "10", "categoria": " a"}],
        "tax_years": [{"ano_aplicacion": "2022"}],
        "tax_forms": [{"formulario_id": "1", "titulo": "FORM"}],
        "tax_questions": [{**question, "descripcion": DEBT}],
        "tax_answers": [
            make_tax_answer("10", "1", respuesta_decimal="1.005", respuesta_entero="9"),
            make_tax_answer("10", "2", respuesta_entero="3"),
            make_tax_answer("20", "1", respuesta_texto="none"),
        ],
        "survey_late": [{**survey_key, "p021": " si ", "p022": "1.0", "p023": "2"}],
        "landing_files": [
            status(1, 2, "10,2022,1,OPEN\n10,2022.0,1,CLOSED\nx,2022,1,LOST\n"),
            status(2, 1, "10,2022,1,ABSENT\n99,2022,1,\n"),
            status(3, 3, "10,2022,1,\n"),
        ],
    }
    return write_sources(
        tmp_path_factory.mktemp("sources"), source_rows, sample_rows=False
    )


@pytest.fixture(scope="module")
def gold(spark, folder, tmp_path_factory) -> Tables:
    lakehouse = Lakehouse(spark, folder, str(tmp_path_factory.mktemp("lake")))
    lakehouse.build_silver("legacy")
    lakehouse.build_gold()
    return lakehouse.gold.tables()


def test_income_by_geography(gold):
    columns = [
        "anio_mes",
        "departamento",
        *AMOUNT_COLUMNS,
        "pct_ejecucion",
        "brecha",
        "var_pia_pim",
    ]
    expected = [
        (202201, "NORTE", 85, 100, Decimal("75.51"), 0.7551, Decimal("24.49"), 15),
        (202202, "SUR", 0, 100, Decimal("24.49"), 0.2449, Decimal("75.51"), 100),
        (202213, None, 7, 4, Decimal("-1.00"), -0.25, Decimal("5.00"), -3),
    ]
    assert_same_rows(gold["mart_income_geo"].select(columns), expected)


def test_income_by_classifier(gold):
    expected = [
        (2022, *["NOMBRE"] * 4, 92, 204, Decimal("99.00"), 99 / 204, Decimal("105.00"))
    ]
    assert_same_rows(gold["mart_income_classifier"], expected)


def test_income_by_unit_has_row_per_department_and_null_ratio_for_zero_budget(gold):
    mart_df = gold["mart_income_unit"]
    actual_df = mart_df.select(
        "ejecutora", "departamento", "categoria", "pct_ejecucion"
    )
    expected = [
        (A, "NORTE", "A", 0.2551),
        (A, "SUR", "A", 0.2449),
        (B, "NORTE", "", None),
    ]
    assert_same_rows(actual_df, [*expected, (C, None, "", -0.25)])


def test_tax_answer_value_falls_back_from_decimal_to_integer(gold):
    text_columns = ["municipalidad", "formulario_titulo", "pregunta_descripcion"]
    assert_same_rows(
        gold["mart_property_tax"].select(*text_columns, "valor_numerico"),
        [(A, "FORM", DEBT, Decimal(value)) for value in ("1.01", "3.00")]
        + [(B, "FORM", DEBT, None)],
    )


def test_survey_answers_are_parsed_into_numbers_and_affirmative_flags(gold):
    answers_df = gold["mart_survey"].select(
        "valor_texto", "valor_numerico", "es_afirmativo"
    )
    answered_rows = [
        (" si ", None, True),
        ("1.0", Decimal("1.00"), True),
        ("2", Decimal("2.00"), False),
    ]
    assert_same_rows(answers_df, answered_rows + [("", None, False)] * 98)
    assert_same_rows(
        municipal_reports.question_totals(gold["mart_survey"]).filter(
            "nombre_campo = 'p022'"
        ),
        [(2022, "p022", 1, 1, 1, 1, Decimal("1.00"))],
    )


def test_top_units_ranks_unit_department_pairs_and_breaks_ties_by_name(gold):
    def get_ranking(df) -> list[tuple]:
        ranked_rows = income_reports.top_units(df).sort("position").collect()
        return [(row.ejecutora, row.departamento) for row in ranked_rows]

    mart_df = gold["mart_income_unit"]
    assert get_ranking(mart_df) == [(B, "NORTE"), (A, "NORTE"), (A, "SUR"), (C, None)]
    tied_df = mart_df.withColumn("monto_recaudado", mart_df.monto_recaudado * 0)
    assert get_ranking(tied_df) == [(A, "NORTE"), (A, "SUR"), (B, "NORTE"), (C, None)]


def test_income_reports(gold):
    assert_same_rows(
        income_reports.top_unit_years(gold["mart_income_unit"], 2),
        [
            (1, 2022, 20, B, "NORTE", Decimal("50.00")),
            (2, 2022, 10, A, "NORTE", Decimal("25.51")),
        ],
    )
    expected_departments = [
        ("NORTE", 1, 85, 100, Decimal("75.51"), 0.7551),
        ("SUR", 2, 0, 100, Decimal("24.49"), 0.2449),
        (None, 3, 7, 4, Decimal("-1.00"), -0.25),
    ]
    assert_same_rows(
        income_reports.execution_by_department(gold["mart_income_geo"]),
        expected_departments,
    )


def test_tax_and_survey_reports(gold):
    tax_df, survey_df = gold.fetch("mart_property_tax", "mart_survey")
    assert_same_rows(
        municipal_reports.top_debtors(tax_df), [(1, A, 2.005), (2, B, None)]
    )
    assert_same_rows(municipal_reports.forms_filed(tax_df), [(A, "FORM"), (B, "FORM")])
    assert_same_rows(
        municipal_reports.survey_coverage(survey_df), [("NORTE", 101, 2, 2 / 101)]
    )
    expected_services = [("NORTE", "p021", 1, 1), ("NORTE", "p022", 1, 2)]
    assert_same_rows(municipal_reports.service_counts(survey_df), expected_services)


def test_invalid_month_violates_calendar_referential_integrity(gold):
    checks_df = check_relationships(gold)
    assert checks_df.count() == 7
    assert_same_rows(
        checks_df.filter("NOT intact"),
        [
            (
                "mart_income_geo",
                "gold_calendar",
                "anio_mes",
                3,
                1,
                1,
                Decimal("-1.00"),
                10,
                False,
            )
        ],
    )


def test_filing_status_uses_latest_archive_with_non_null_status(spark, folder):
    actual_df = queries.tax_filing_status(spark, folder)
    expected = [
        (10, 2022, 1, A, "A", "CLOSED", 4, 2),
        (20, 2022, 1, B, "", None, 0, 1),
        (99, 2022, 1, None, None, None, 1, 0),
    ]
    assert_same_rows(actual_df, expected)
    assert_result_types(actual_df, "tax_filing_status")
