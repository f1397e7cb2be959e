"""Builders for the conformed dimensions, except for budget units.

Duplicate input rows do not affect any builder, so they can read a few repaired bronze columns
directly, without waiting for the wide shuffle that deduplicates the stage tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, count, explode, lit

from erario.operators.joins import lookup
from erario.operators.numbering import with_row_number
from erario.operators.reshape import union_tables
from erario.operators.survivors import min_row_per_key
from erario.schemas import (
    FORM_TEXT_COLUMNS,
    GENERIC_CLASS_COLUMNS,
    INCOME_LINES,
    INCOME_PLACE_COLUMNS,
    OFFICE_PLACE_COLUMNS,
    SPECIFIC_CLASS_COLUMNS,
    SURVEY_PLACE_COLUMNS,
    TAX_YEARS,
    TEXT,
    with_name_columns,
)
from erario.silver.surveys import ANSWER_COLUMNS, PLACE_NAMES, Filings
from erario.sources.tables import create_literal_df
from erario.sources.workspace import coalesce_if_tiny, materialize

PLACE_KEY = ("codigo_departamento", "codigo_provincia", "codigo_distrito")

# Maps each income line classifier to its code columns.
CLASSIFIERS = {
    "nivel_gobierno": ("nivel_gobierno",),
    "sector": ("sector",),
    "pliego": ("pliego",),
    "rubro": ("rubro",),
    "tipo_recurso": ("tipo_recurso",),
    "fuente_financiamiento": ("fuente_financiamiento",),
    "generica": GENERIC_CLASS_COLUMNS,
    "especifica": SPECIFIC_CLASS_COLUMNS,
}

# The columns of an income line that each dimension reads.
INCOME_COLUMN_GROUPS = (
    ("ano_doc", "mes_doc"),
    ("sec_ejec", "ejecutora", "ejecutora_nombre", "departamento_ejecutora_nombre"),
    with_name_columns(INCOME_PLACE_COLUMNS),
    *map(with_name_columns, CLASSIFIERS.values()),
)

# Most municipal lines have no sector or budget holder, so they map to this unknown member.
UNKNOWN_CODE = "0"
UNKNOWN_NAME = "Desconocido"
CLASSIFIERS_WITH_UNKNOWN_MEMBER = ("sector", "pliego")

UNKNOWN_TIME_KEY = 0
_TIME_PARTS = ("dia", "hora", "minuto", "segundo")
_TAX_YEAR_DATES = ("fecha_cierre", "fecha_pres_oficio", "fecha_ini_cierre", "fecha_ing")

_NUMBER_SLOTS = ("number_1", "number_2", "number_3")
_NAME_SLOTS = ("name_1", "name_2", "name_3")
_CODE_SLOTS = ("text_code", *_NUMBER_SLOTS)


def _deduplicate_members(
    candidates: Sequence[DataFrame], key: Sequence[str], details: Sequence[str]
) -> DataFrame:
    """Materialize the first row per key, ordered by ``source`` and then by ``details``."""
    distinct_candidates = coalesce_if_tiny(union_tables(candidates)).distinct()
    # Duplicates cannot affect a minimum, so without the count Spark drops distinct() and sorts every row.
    members = min_row_per_key(
        distinct_candidates, key, ["source", *details], count("*").alias("offers")
    )
    return materialize(members, "members").drop("offers")


def _get_slot_mapping(classifier: str) -> dict[str, str]:
    """Map the generic columns (slots) shared by all classifiers to this one's income columns."""
    code_columns = CLASSIFIERS[classifier]
    code_slots = (
        ("text_code",) if INCOME_LINES.types[code_columns[0]] == TEXT else _NUMBER_SLOTS
    )
    name_columns = [f"{column}_nombre" for column in code_columns]
    return dict(zip(code_slots, code_columns)) | dict(zip(_NAME_SLOTS, name_columns))


def _candidate_member_sql(classifier: str) -> str:
    """Return the SQL struct for a candidate member. Single-code classifiers also require a name."""
    slot_mapping = _get_slot_mapping(classifier)
    code_columns = CLASSIFIERS[classifier]
    required_columns = code_columns if len(code_columns) > 1 else slot_mapping.values()
    numeric_defaults = dict.fromkeys(_NUMBER_SLOTS, "smallint(NULL)")
    slot_exprs = (
        dict.fromkeys((*_CODE_SLOTS, *_NAME_SLOTS), "string(NULL)")
        | numeric_defaults
        | slot_mapping
    )
    fields = [f"{expr} AS {slot}" for slot, expr in slot_exprs.items()]
    is_complete_sql = " AND ".join(
        f"{column} IS NOT NULL" for column in required_columns
    )
    return f"struct('{classifier}' AS classifier, {is_complete_sql} AS complete, {', '.join(fields)})"


def build_classifier_members(
    income: DataFrame, classifiers: Sequence[str]
) -> DataFrame:
    """Build the classifiers' members, with surrogate keys, in one pass over the income lines."""
    exploded = income.selectExpr(
        f"inline(array({', '.join(map(_candidate_member_sql, classifiers))}))"
    )
    candidates = (
        exploded.filter("complete").drop("complete").withColumn("source", lit(1))
    )
    unknown_members = create_literal_df(
        income.sparkSession,
        [
            {
                "classifier": name,
                "text_code": UNKNOWN_CODE,
                "name_1": UNKNOWN_NAME,
                "source": 0,
            }
            for name in CLASSIFIERS_WITH_UNKNOWN_MEMBER
            if name in classifiers
        ],
        "classifier string, text_code string, name_1 string, source int",
    )
    members = _deduplicate_members(
        [candidates, unknown_members], ["classifier", *_CODE_SLOTS], _NAME_SLOTS
    )
    return with_row_number(members, "id", _CODE_SLOTS, ["classifier"])


def build_classifier_dimension(members: DataFrame, classifier: str) -> DataFrame:
    """Build one classifier's dimension, using the column names of the income lines."""
    select_exprs = [
        f"{slot} AS {column}" for slot, column in _get_slot_mapping(classifier).items()
    ]
    select_exprs.insert(len(CLASSIFIERS[classifier]), f"id AS id_{classifier}")
    return members.filter(col("classifier") == classifier).selectExpr(*select_exprs)


def build_code_listing(members: DataFrame) -> DataFrame:
    """List the members of single-code classifiers in long format."""
    return members.selectExpr(
        "classifier AS dimension",
        "coalesce(text_code, CAST(number_1 AS string)) AS code",
        "id",
        "name_1 AS name",
    )


def build_time_dimension(
    income: DataFrame, tax_years: DataFrame, filings: Filings
) -> DataFrame:
    """Combine income months (YYYYMM), tax and survey years (YYYY), and an unknown member."""
    unknown_member = create_literal_df(
        income.sparkSession,
        [
            {
                "source": 0,
                **dict.fromkeys(("id_tiempo", "anio", "mes"), UNKNOWN_TIME_KEY),
            }
        ],
        "source int, id_tiempo int, anio smallint, mes smallint",
    )
    month_members = income.selectExpr(
        "1 AS source",
        "ano_doc * 100 + mes_doc AS id_tiempo",
        "ano_doc AS anio",
        "mes_doc AS mes",
    )
    tax_year_values = tax_years.select(explode(array(*TAX_YEARS.columns)))
    years = filings.rows.select("anio").union(tax_year_values)
    year_members = years.selectExpr("2 AS source", "int(anio) AS id_tiempo", "anio")

    members = _deduplicate_members(
        [unknown_member, month_members, year_members], ["id_tiempo"], ["anio", "mes"]
    )
    time_part_exprs = [
        f"smallint(IF(source = 0, {UNKNOWN_TIME_KEY}, NULL)) AS {part}"
        for part in _TIME_PARTS
    ]
    return members.filter("id_tiempo IS NOT NULL").selectExpr(
        "id_tiempo", "anio", "mes", *time_part_exprs
    )


def build_place_dimension(
    income: DataFrame, offices: DataFrame, filings: Filings
) -> DataFrame:
    """Build one row per place, preferring names from income, then tax offices, then surveys."""
    candidates = [
        income.select(lit(0), *with_name_columns(INCOME_PLACE_COLUMNS)),
        offices.select(lit(1), *with_name_columns(OFFICE_PLACE_COLUMNS)),
        filings.rows.select(col("edition") + 2, *SURVEY_PLACE_COLUMNS, *PLACE_NAMES),
    ]
    candidates = [df.toDF("source", *PLACE_KEY, *PLACE_NAMES) for df in candidates]
    members = _deduplicate_members(candidates, PLACE_KEY, PLACE_NAMES).dropna(
        subset=list(PLACE_KEY)
    )
    numbered = with_row_number(members, "id_ubigeo", PLACE_KEY)
    return numbered.select(*PLACE_KEY, "id_ubigeo", *PLACE_NAMES)


def build_tax_year_dimension(tax_years: DataFrame) -> DataFrame:
    """Build the questionnaire year dimension. Dates are absent at source and use the unknown time key."""
    range_columns = ["ano_aplicacion_inicio", "ano_aplicacion_fin"]
    members = min_row_per_key(
        tax_years.dropna(subset=["ano_aplicacion"]), ["ano_aplicacion"], range_columns
    )
    return with_row_number(
        members, "id_anio_aplicacion", ["ano_aplicacion"]
    ).selectExpr(
        "ano_aplicacion",
        "id_anio_aplicacion",
        *[f"coalesce(int({column}), 0) AS {column}" for column in range_columns],
        *[f"{UNKNOWN_TIME_KEY} AS {column}" for column in _TAX_YEAR_DATES],
    )


def build_tax_form_dimension(tax_forms: DataFrame) -> DataFrame:
    """Build the questionnaire form dimension. A form's five text columns come from one source row."""
    members = min_row_per_key(
        tax_forms.dropna(subset=["formulario_id"]), ["formulario_id"], FORM_TEXT_COLUMNS
    )
    return (
        with_row_number(members, "id_formulario", ["formulario_id"])
        .select("formulario_id", "id_formulario", *FORM_TEXT_COLUMNS)
        .withColumnRenamed("sub_titulo", "subtitulo")
    )


def build_tax_question_dimension(
    tax_questions: DataFrame, dim_tax_form: DataFrame
) -> DataFrame:
    """Build the question dimension for known forms, including each form's surrogate key."""
    key = ["formulario_id", "pregunta_id"]
    attributes = ["pregunta_padre_id", "descripcion", "tipo_cuestionario_id"]
    valid_questions = tax_questions.dropna(subset=[*key, "tipo_cuestionario_id"])
    members = min_row_per_key(valid_questions, key, attributes)
    form_keys = dim_tax_form.select("formulario_id", "id_formulario")
    members = lookup(members, form_keys, ["formulario_id"], "inner")
    numbered = with_row_number(members, "id_pregunta", ["id_formulario", "pregunta_id"])
    return numbered.select(*key, "id_pregunta", "id_formulario", *attributes)


def count_survey_values(filings: Filings) -> DataFrame:
    """Count the occurrences of each survey question-answer pair."""
    return materialize(
        filings.answers().groupBy(*ANSWER_COLUMNS).count(), "survey-values"
    )


def build_survey_value_dimension(value_counts: DataFrame) -> DataFrame:
    """Assign surrogate keys to question-answer pairs. Free text makes the dimension grow with the data."""
    members = value_counts.select(*ANSWER_COLUMNS)
    return with_row_number(
        members, "id_pregunta", ANSWER_COLUMNS, kind="bigint"
    ).selectExpr(
        *ANSWER_COLUMNS,
        "id_pregunta",
        "nombre_campo AS descripcion",
        "'' AS metadata",
        "CAST(NULL AS int) AS id_padre",
    )
