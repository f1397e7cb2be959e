"""Schemas of the eight bronze tables: their columns and the target types of their raw strings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from erario.functions.numbers import MONEY

TEXT = "string"


@dataclass(frozen=True)
class TableSpec:
    """A table's columns and target types, and the defaults used to fill nulls after cleaning."""

    types: Mapping[str, str]
    defaults: Mapping[str, int | str] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def typed_columns(self) -> dict[str, str]:
        return {
            name: data_type
            for name, data_type in self.types.items()
            if data_type != TEXT
        }


def _code_and_name_types(data_type: str, *codes: str) -> dict[str, str]:
    """Map each code column to ``data_type``, followed by its ``_nombre`` column as a string."""
    columns = {}
    for code in codes:
        columns[code] = data_type
        columns[f"{code}_nombre"] = TEXT
    return columns


def with_name_columns(codes: Sequence[str]) -> tuple[str, ...]:
    """Return the code columns followed by their ``_nombre`` columns."""
    return (*codes, *[f"{code}_nombre" for code in codes])


# Lineage column that identifies an income line's source module; it is not part of the record.
MODULE_COLUMN = "module_name"

AMOUNT_COLUMNS = ("monto_pia", "monto_pim", "monto_recaudado")
INCOME_PLACE_COLUMNS = (
    "departamento_ejecutora",
    "provincia_ejecutora",
    "distrito_ejecutora",
)
OFFICE_PLACE_COLUMNS = ("departamento", "provincia", "distrito")
SURVEY_PLACE_COLUMNS = ("ccdd", "ccpp", "ccdi")
GENERIC_CLASS_COLUMNS = ("generica", "subgenerica", "subgenerica_det")
SPECIFIC_CLASS_COLUMNS = ("especifica", "especifica_det")
FORM_TEXT_COLUMNS = (
    "titulo",
    "sub_titulo",
    "abreviatura",
    "clasificacion",
    "tipo_formulario",
)
ANSWER_KEY = (
    "sec_ejec",
    "ano_aplicacion",
    "periodo",
    "formulario_id",
    "pregunta_id",
    "respuesta_id",
)
ANSWER_VALUE_COLUMNS = (
    "respuesta_texto",
    "respuesta_decimal",
    "respuesta_entero",
    "respuesta_fecha",
)

INCOME_LINES = TableSpec(
    {
        "ano_doc": "smallint",
        "mes_doc": "smallint",
        **_code_and_name_types(TEXT, "nivel_gobierno", "sector", "pliego"),
        "sec_ejec": "bigint",
        **_code_and_name_types("bigint", "ejecutora"),
        **_code_and_name_types(
            "smallint", *INCOME_PLACE_COLUMNS, "fuente_financiamiento", "rubro"
        ),
        **_code_and_name_types(TEXT, "tipo_recurso"),
        **_code_and_name_types(
            "smallint", *GENERIC_CLASS_COLUMNS, *SPECIFIC_CLASS_COLUMNS
        ),
        "monto_pia": "bigint",
        "monto_pim": "bigint",
        "monto_recaudado": MONEY,
    },
    defaults=dict.fromkeys(AMOUNT_COLUMNS, 0),
)

TAX_ANSWERS = TableSpec(
    {
        "sec_ejec": "bigint",
        "ano_aplicacion": "smallint",
        "periodo": "smallint",
        "formulario_id": "smallint",
        "pregunta_id": "smallint",
        "respuesta_id": "smallint",
        "respuesta_texto": TEXT,
        "respuesta_decimal": MONEY,
        "respuesta_entero": "int",
        "respuesta_fecha": TEXT,
    }
)

TAX_OFFICES = TableSpec(
    {
        "sec_ejec": "bigint",
        "ano_aplicacion": "smallint",
        **_code_and_name_types("smallint", *OFFICE_PLACE_COLUMNS),
        "municipalidad_nombre": TEXT,
    },
    defaults={"municipalidad_nombre": ""},
)

TAX_QUESTIONS = TableSpec(
    {
        "formulario_id": "smallint",
        "pregunta_id": "smallint",
        "pregunta_padre_id": "smallint",
        "descripcion": TEXT,
        "tipo_cuestionario_id": "smallint",
    },
    defaults={"pregunta_padre_id": 0, "descripcion": ""},
)

TAX_FORMS = TableSpec(
    {"formulario_id": "smallint", **dict.fromkeys(FORM_TEXT_COLUMNS, TEXT)},
    defaults=dict.fromkeys(FORM_TEXT_COLUMNS, ""),
)

TAX_YEARS = TableSpec(
    dict.fromkeys(
        ("ano_aplicacion", "ano_aplicacion_inicio", "ano_aplicacion_fin"), "smallint"
    )
)

# The fixed columns of the annual municipal survey. An edition may omit some of them, and any
# additional column is treated as a question.
SURVEY = TableSpec(
    {
        "anio": "smallint",
        "idmunici": TEXT,
        **dict.fromkeys(SURVEY_PLACE_COLUMNS, "smallint"),
        **dict.fromkeys(
            ("ubigeo", "departamento", "provincia", "distrito", "tipomuni"), TEXT
        ),
    }
)
SURVEY_TABLES = ("survey_early", "survey_late")
# Staging table for the landed survey modules that are treated as separate editions.
LANDED_EDITIONS = "survey_editions"

BRONZE_TABLES: Mapping[str, TableSpec] = {
    "income_lines": INCOME_LINES,
    "tax_answers": TAX_ANSWERS,
    "tax_offices": TAX_OFFICES,
    "tax_questions": TAX_QUESTIONS,
    "tax_forms": TAX_FORMS,
    "tax_years": TAX_YEARS,
    **dict.fromkeys(SURVEY_TABLES, SURVEY),
}

# Maps publishers' alternative header spellings (lowercased) to bronze column names.
HEADER_ALIASES = {"año": "anio"}


def canonical_name(header: str) -> str:
    """Normalize a source header to its bronze column name, ignoring case."""
    return HEADER_ALIASES.get(header.lower(), header.lower())


def question_columns(columns: list[str]) -> list[str]:
    """Return the columns of a survey edition that hold answers."""
    return [name for name in columns if canonical_name(name) not in SURVEY.types]
