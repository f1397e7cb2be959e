"""Synthetic test rows covering invalid data and edge cases."""

from __future__ import annotations

from erario.schemas import (
    INCOME_LINES,
    TAX_ANSWERS,
    TAX_OFFICES,
    TAX_QUESTIONS,
    TAX_YEARS,
)
from tests.support import make_income_line

DUPLICATE_UNIT_NAME = "MUNICIPALIDAD DISTRITAL DE SANTA ROSA"
# Two distinct codes that collide when cast to double.
LARGE_CODES = ("9007199254740992", "9007199254740993")


def _make_records(columns: list[str], *rows: tuple) -> list[dict]:
    return [dict(zip(columns, row)) for row in rows]


INCOME = [
    *[make_income_line(**{column: None}) for column in INCOME_LINES.columns],
    make_income_line(),
    make_income_line(
        ano_doc="2.022e3", mes_doc=" 01 ", module_name="income_lines_2023"
    ),
    make_income_line(rubro_nombre="OTRO NOMBRE"),
    make_income_line(sector_nombre="AB", pliego_nombre=""),
    make_income_line(sector_nombre="A", pliego_nombre="B"),
    make_income_line(ano_doc="21", mes_doc="21"),
    make_income_line(ano_doc="20", mes_doc="121"),
    make_income_line(ano_doc="20", mes_doc="22"),
    make_income_line(ano_doc="0", mes_doc="0"),
    make_income_line(ano_doc="2021", mes_doc="101"),
    make_income_line(
        ano_doc="2018", mes_doc="13", monto_pim="0", monto_recaudado="-1.005"
    ),
    make_income_line(rubro="99999", monto_pia="1,5", monto_recaudado="1e30"),
    make_income_line(
        sector="0", sector_nombre="AAA", pliego=" ", pliego_nombre="EN BLANCO"
    ),
    make_income_line(sector="sin nombre", sector_nombre=None),
    make_income_line(distrito_ejecutora="103", departamento_ejecutora_nombre=None),
    make_income_line(
        sec_ejec="20",
        ejecutora_nombre=DUPLICATE_UNIT_NAME,
        departamento_ejecutora_nombre=" Lima ",
    ),
    make_income_line(
        sec_ejec="21", ejecutora_nombre=DUPLICATE_UNIT_NAME, distrito_ejecutora="2"
    ),
    make_income_line(
        sec_ejec="21", ejecutora_nombre=DUPLICATE_UNIT_NAME, departamento_ejecutora="77"
    ),
    make_income_line(sec_ejec="22", ejecutora_nombre=DUPLICATE_UNIT_NAME.lower() + " "),
    make_income_line(
        sec_ejec="22",
        ejecutora_nombre="municipalidad z",
        module_name="income_lines_2024",
    ),
    make_income_line(sec_ejec="23", ejecutora_nombre="MUNICIPALIDAD Z"),
    make_income_line(
        sec_ejec="24", ejecutora_nombre="municipalidad �", provincia_ejecutora=None
    ),
    make_income_line(
        sec_ejec="25", ejecutora_nombre="Mancomunidad de la Municipalidad"
    ),
    make_income_line(sec_ejec="26", nivel_gobierno_nombre="GOBIERNO NACIONAL"),
    *[make_income_line(sec_ejec=f"{code}.0") for code in LARGE_CODES],
]

EDGE_CASE_ROWS = {
    "income_lines": INCOME,
    "tax_offices": _make_records(
        TAX_OFFICES.columns,
        ("5", "2022", "88", None, "1", "P", "1", "D", "MUNICIPALIDAD Z"),
        ("6", "2022", "88", "B", "1", None, "1", None, None),
        ("7", "2022", None, None, None, None, None, None, ""),
        ("abc", None),
    ),
    "tax_answers": _make_records(
        TAX_ANSWERS.columns,
        ("21", "2022", "1", "1", "902", "1", None, "10.005", "7"),
        ("21", "2022.0", "1", "1", "902", "1", None, "10.01", "7.9"),
        ("21", "2022", "1", "1", "902", "1", "12", None, "3"),
        ("20", "2022", "1", "1", "904", "1", None, None, "98765432101"),
        ("6", "2022", "1", "1", "906", "1", None, "0", "5"),
        ("8", "2022", "1", "1", "907", "1", None, "-4"),
        ("8", "1990", "1", "1", "902", "1"),
        ("8", "2022", None, "404", "902", "1"),
        (None, "2022", "1", "1", "902", "1"),
        (None, "2022", "1", "1", "902", "1", "otra"),
    ),
    "tax_questions": _make_records(
        TAX_QUESTIONS.columns,
        ("1", "0", "901", "a question numbered like no parent", "1"),
        ("1", "901", None, None, "1"),
        ("1", "902", "901", "deuda", "1"),
        ("1", "903", "904", "cycle", "1"),
        ("1", "904", "903", "deuda in a cycle", "1"),
        ("1", "905", "905", "its own parent", "1"),
        ("1", "906", "903", "Deuda below a cycle", "1"),
        ("1", "907", "999", "deuda of an orphan", "1"),
        ("1", "908", "901", "no kind", None),
    ),
    "tax_forms": [{"formulario_id": "1.0"}, {"titulo": "no id"}],
    "tax_years": _make_records(
        TAX_YEARS.columns, ("2022", None, None), ("2101", "x", "0")
    ),
    "survey_early": [
        {
            "anio": "2021",
            "ccdd": "1.0",
            "ccpp": "1",
            "ccdi": "1",
            "p001": "0.999",
            "p002": "SÍ",
        },
        {
            "anio": "2021",
            "ccdd": "1",
            "ccpp": "1",
            "ccdi": "1",
            "p001": "0.999",
            "p002": "SÍ",
        },
        {
            "anio": "2021",
            "ccdd": "26",
            "ccpp": "1",
            "ccdi": "1",
            "p001": "ñ" * 300 + "a",
        },
        {"anio": "21", "ccdd": "26", "ccpp": "1", "ccdi": "1", "p001": "ñ" * 300 + "b"},
        {"anio": "2021-05", "ubigeo": "1234567", "p002": "😀", "p029_tipo": " "},
        {"p002": "�", "p007_monto": "-1e-3", "p018_anio": "+199"},
    ],
    "survey_late": [
        {"anio": "2024", "ccdd": "90", "ccpp": "07", "ccdi": "1", "p021": " x "},
        {},
    ],
    "unit_categories": _make_records(
        ["sec_ejec", "categoria"],
        ("20", " b "),
        ("20.0", "A"),
        ("21", " "),
        (None, "A"),
        ("9", None),
    ),
    "annex_pages": [{"page_no": 1000, "page_text": "9999 010101 LA ULTIMA A B"}],
}
