"""The income, property-tax and survey fact tables.

Each is built in two steps. First, left joins add surrogate keys to every staged row, producing
*keyed* rows. The fact then keeps the keyed rows that have all required keys and the audit counts
the rest, so the two are always consistent.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if

from erario.functions.text import any_null
from erario.operators.joins import lookup, salted_join
from erario.schemas import (
    AMOUNT_COLUMNS,
    ANSWER_VALUE_COLUMNS,
    INCOME_PLACE_COLUMNS,
    SURVEY_PLACE_COLUMNS,
)
from erario.silver.dimensions import (
    CLASSIFIERS,
    PLACE_KEY,
    UNKNOWN_CODE,
    CLASSIFIERS_WITH_UNKNOWN_MEMBER,
)
from erario.silver.surveys import Filings

ANY_CHECK = "any"


@dataclass(frozen=True)
class FactSpec:
    """A fact table's output columns and the named not-null checks applied to its keyed rows."""

    name: str
    columns: Sequence[str]
    checks: Mapping[str, Sequence[str]]
    tolerated: Sequence[str] = ()

    def is_lost(self, *, apart_from: Sequence[str] = ()) -> Column:
        """Return whether a keyed row fails a check that excludes it from the fact table."""
        ignored_checks = {*self.tolerated, *apart_from}
        required_groups = [
            columns
            for check, columns in self.checks.items()
            if check not in ignored_checks
        ]
        return any_null(*[column for columns in required_groups for column in columns])

    def rows(self, keyed_df: DataFrame) -> DataFrame:
        return keyed_df.filter(~self.is_lost()).select(*self.columns)

    def audit(self, keyed_df: DataFrame) -> DataFrame:
        """Count the keyed rows that fail each check, and those dropped for any reason."""
        failure_conditions = {
            check: any_null(*columns) for check, columns in self.checks.items()
        }
        failure_conditions[ANY_CHECK] = self.is_lost()
        count_exprs = [
            count_if(condition).alias(check)
            for check, condition in failure_conditions.items()
        ]
        return (
            keyed_df.agg(count("*").alias("rows_checked"), *count_exprs)
            .unpivot(
                "rows_checked", list(failure_conditions), "check_name", "rows_failed"
            )
            .selectExpr(
                f"'{self.name}' AS fact_name",
                "check_name",
                "rows_checked",
                "rows_failed",
            )
        )


INCOME_FACT = FactSpec(
    "fact_income",
    columns=(
        "id_tiempo",
        "id_nivel_gobierno",
        "id_sector",
        "id_pliego",
        "id_ejecutora",
        "id_ubigeo",
        "id_rubro",
        "id_tipo_recurso",
        "id_generica",
        "id_especifica",
        *AMOUNT_COLUMNS,
    ),
    checks={
        "period": ["id_tiempo"],
        "nivel_gobierno": ["id_nivel_gobierno"],
        "rubro": ["id_rubro"],
        "tipo_recurso": ["id_tipo_recurso"],
        "unit": ["id_ejecutora"],
        "place": ["id_ubigeo"],
        "generica": ["id_generica"],
        "especifica": ["id_especifica"],
        "sector": ["id_sector"],
        "pliego": ["id_pliego"],
    },
    tolerated=CLASSIFIERS_WITH_UNKNOWN_MEMBER,
)
INCOME_CLASSIFIERS = tuple(name for name in CLASSIFIERS if name in INCOME_FACT.checks)

TAX_ANSWERS_FACT = FactSpec(
    "fact_tax_answers",
    columns=(
        "id_ejecutora",
        "id_anio_aplicacion",
        "periodo",
        "id_formulario",
        "id_pregunta",
        "respuesta_id",
        *ANSWER_VALUE_COLUMNS,
    ),
    checks={
        "period": ["periodo", "respuesta_id"],
        "unit": ["id_ejecutora"],
        "year": ["id_anio_aplicacion"],
        "form": ["id_formulario"],
        "question": ["id_pregunta"],
    },
)

SURVEY_FACT = FactSpec(
    "fact_survey",
    columns=("id_tiempo", "id_ubigeo", "tipomuni", "id_pregunta"),
    checks={"period": ["id_tiempo"], "place": ["id_ubigeo"]},
)


def _with_place_key(
    df: DataFrame,
    join_keys: Sequence[str],
    dim_place: DataFrame,
    probe: DataFrame | None = None,
) -> DataFrame:
    places = dim_place.select(*PLACE_KEY, "id_ubigeo").toDF(*join_keys, "id_ubigeo")
    return salted_join(df, places, join_keys, probe=probe)


def with_income_keys(
    lines: DataFrame, dim_place: DataFrame, classifier_dims: Mapping[str, DataFrame]
) -> DataFrame:
    """Select codes and amounts from staged income lines and add all surrogate keys but the unit's."""
    keyed_df = projected_df = lines.fillna(
        UNKNOWN_CODE, subset=list(CLASSIFIERS_WITH_UNKNOWN_MEMBER)
    ).selectExpr(
        "ano_doc * 100 + mes_doc AS id_tiempo",
        "sec_ejec",
        *INCOME_PLACE_COLUMNS,
        *[column for name in classifier_dims for column in CLASSIFIERS[name]],
        *AMOUNT_COLUMNS,
    )
    for name, dimension in classifier_dims.items():
        dimension_keys = dimension.select(*CLASSIFIERS[name], f"id_{name}")
        keyed_df = salted_join(
            keyed_df, dimension_keys, CLASSIFIERS[name], probe=projected_df
        )
    return _with_place_key(
        keyed_df, INCOME_PLACE_COLUMNS, dim_place, probe=projected_df
    )


def with_tax_answer_keys(
    answers: DataFrame,
    dim_tax_year: DataFrame,
    dim_tax_form: DataFrame,
    dim_tax_question: DataFrame,
) -> DataFrame:
    """Add the year, form and question surrogate keys to staged property-tax answers."""
    for dimension, natural_key, surrogate_key in (
        (dim_tax_year, ["ano_aplicacion"], "id_anio_aplicacion"),
        (dim_tax_form, ["formulario_id"], "id_formulario"),
        (dim_tax_question, ["formulario_id", "pregunta_id"], "id_pregunta"),
    ):
        answers = lookup(
            answers, dimension.select(*natural_key, surrogate_key), natural_key
        )
    return answers


def with_filing_keys(filings: DataFrame, dim_place: DataFrame) -> DataFrame:
    """Add the time and place keys to survey filings before they are unpivoted into answers."""
    with_time_key = filings.withColumn("id_tiempo", col("anio").cast("int"))
    return _with_place_key(with_time_key, SURVEY_PLACE_COLUMNS, dim_place)


def unpivot_survey_answers(
    keyed_filings: DataFrame, questions: Sequence[str]
) -> DataFrame:
    """Unpivot valid filings into survey fact rows, with question and answer still as text."""
    valid_filings = Filings(keyed_filings.filter(~SURVEY_FACT.is_lost()), questions)
    return valid_filings.answers(keep=["id_tiempo", "id_ubigeo", "tipomuni"])
