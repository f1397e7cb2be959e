"""Normalize the wide municipal survey, whose schema changes between editions."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from erario.functions.text import pack_columns, value_at_sql
from erario.operators.repair import repair
from erario.operators.reshape import unpivot_cells, union_tables
from erario.schemas import (
    LANDED_EDITIONS,
    SURVEY,
    SURVEY_PLACE_COLUMNS,
    question_columns,
)
from erario.sources.tables import Tables, create_literal_df

log = logging.getLogger(__name__)

# Maximum lengths of a question name and an answer in the question dimension.
NAME_WIDTH = 100
VALUE_WIDTH = 300

ANSWER_COLUMNS = ("nombre_campo", "valor")
PLACE_NAMES = ("departamento", "provincia", "distrito")


def _build_fixed_columns_sql(columns: Sequence[str]) -> list[str]:
    """Return a SQL cast for each fixed column. A missing place name falls back to its code."""
    fallbacks = {
        name: code
        for name, code in zip(PLACE_NAMES, SURVEY_PLACE_COLUMNS)
        if code in columns
    }
    source_exprs = {**fallbacks, "tipomuni": "''", **{name: name for name in columns}}
    return [
        f"CAST({source_exprs.get(name, 'NULL')} AS {data_type}) AS {name}"
        for name, data_type in SURVEY.types.items()
    ]


def clean_editions(landed_df: DataFrame) -> DataFrame:
    """Cast bronze rows from any number of editions and fill missing columns with fallbacks."""
    fallbacks = {**dict(zip(PLACE_NAMES, SURVEY_PLACE_COLUMNS)), "tipomuni": "''"}
    filled_columns = {
        name: expr(f"IF(array_contains(missing, '{name}'), string({fallback}), {name})")
        for name, fallback in fallbacks.items()
    }
    return repair(landed_df, SURVEY).withColumns(filled_columns).drop("missing")


@dataclass(frozen=True)
class Filings:
    """Filings from all survey editions in a common schema.

    ``rows`` has the fixed columns, the ``edition`` index and an ``answers`` array, which aligns
    with ``questions`` starting at the row's ``first_question`` offset. Landed editions can be too
    numerous for that list, so their rows have their own ``questions`` column.
    """

    rows: DataFrame
    questions: Sequence[str]

    @classmethod
    def of(cls, editions: Tables) -> Filings:
        """Union the editions, inferring each one's questions from its schema."""
        placeholder = {
            "no edition": create_literal_df(editions.spark, [], "anio smallint")
        }
        dfs, questions = [], []
        for index, (name, edition_df) in enumerate((editions or placeholder).items()):
            if name == LANDED_EDITIONS:
                index_columns = {
                    "edition": lit(index),
                    "first_question": lit(None).cast("int"),
                }
                dfs.append(edition_df.withColumns(index_columns))
                continue
            if "anio" not in edition_df.columns:
                log.warning(
                    "Skipping %s in the survey fact: it has no year column", name
                )
            edition_questions = question_columns(edition_df.columns)
            dfs.append(
                edition_df.select(
                    *map(expr, _build_fixed_columns_sql(edition_df.columns)),
                    lit(index).alias("edition"),
                    lit(len(questions) if edition_questions else None).alias(
                        "first_question"
                    ),
                    pack_columns(edition_questions).alias("answers"),
                )
            )
            questions += edition_questions
        return cls(union_tables(dfs), questions)

    def whole_answers(self, keep: Sequence[str] = ()) -> DataFrame:
        """Unpivot to one row per filing and question in its edition; null answers become ''."""
        name_sql = value_at_sql(self.questions, "first_question + column_index")
        has_questions = "first_question IS NOT NULL"
        id_columns = [*keep, "first_question"]
        if "questions" in self.rows.columns:
            name_sql = f"nvl(questions[column_index], {name_sql})"
            has_questions = "size(answers) > 0"
            id_columns.append("questions")
        elif not self.questions:
            raise ValueError("The survey tables have no question column")
        return unpivot_cells(
            self.rows.filter(has_questions), id_columns, "answers"
        ).selectExpr(
            *keep, f"{name_sql} AS nombre_campo", "coalesce(value, '') AS valor"
        )

    def answers(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return ``whole_answers`` truncated to the column widths of the question dimension."""
        return self.whole_answers(keep).selectExpr(
            *keep,
            f"left(nombre_campo, {NAME_WIDTH}) AS nombre_campo",
            f"left(valor, {VALUE_WIDTH}) AS valor",
        )
