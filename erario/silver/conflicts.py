"""Reports on source data conflicts that the star schema does not flag."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    expr,
    min_by,
    sha2,
    struct,
    to_json,
    when,
)

from erario.functions.measures import answer_value, money_sum
from erario.functions.text import any_null, digest
from erario.operators.joins import salted_join
from erario.operators.survivors import find_duplicate_keys
from erario.schemas import ANSWER_KEY, MODULE_COLUMN
from erario.silver.dimensions import (
    CLASSIFIERS,
    UNKNOWN_CODE,
    UNKNOWN_NAME,
    CLASSIFIERS_WITH_UNKNOWN_MEMBER,
)
from erario.silver.surveys import Filings
from erario.sources.workspace import materialize


def find_conflicting_answers(staged_answers: DataFrame) -> DataFrame:
    """Find answer keys that still have multiple values after exact duplicates are removed."""
    conflicts = find_duplicate_keys(
        staged_answers,
        ANSWER_KEY,
        F.min(answer_value()).alias("min_value"),
        F.max(answer_value()).alias("max_value"),
        F.max(any_null(*ANSWER_KEY)).alias("incomplete"),
    )
    complete_keys = conflicts.filter("NOT incomplete").drop("incomplete")
    return complete_keys.withColumnRenamed("rows", "versions")


def find_conflicting_filings(filings: Filings) -> DataFrame:
    """Find questions with conflicting answers from the same municipality and year.

    The survey fact keeps every such filing, so its reports double-count these municipalities.
    Whole filings are compared by hash first, and only those that differ are unpivoted.
    """
    key = ["idmunici", "anio"]
    versions = filings.rows.select(
        *key, "edition", sha2(to_json("answers"), 256)
    ).distinct()
    refiled_keys = materialize(
        find_duplicate_keys(versions, key).select(*key), "refiled"
    )
    candidate_filings = Filings(
        salted_join(filings.rows, refiled_keys, key, "left_semi"), filings.questions
    )
    conflicts = find_duplicate_keys(
        candidate_filings.whole_answers(keep=key).distinct(),
        [*key, "nombre_campo"],
        F.min("valor").alias("least_answer"),
        F.max("valor").alias("greatest_answer"),
    )
    return conflicts.withColumnRenamed("rows", "answers")


def find_conflicting_names(municipal_lines: DataFrame) -> DataFrame:
    """Find codes and classes with multiple names, counting lines before deduplication.

    ``shown_name`` is the name used in the dimension: the first in sort order, or the unknown
    member's name. It is not necessarily the most frequent one. Class levels are formatted as
    ``1.2.3`` and their names as ``a / b / c``, with ``?`` for a null. Unnamed lines are excluded.
    """

    def build_stack_row_sql(dimension: str, code_columns: tuple[str, ...]) -> str:
        code_sql = " || '.' || ".join(f"string({column})" for column in code_columns)
        return f"'{dimension}', {code_sql}, array({', '.join(f'{column}_nombre' for column in code_columns)})"

    stack_args = ", ".join(
        build_stack_row_sql(*classifier) for classifier in CLASSIFIERS.items()
    )
    code_names = municipal_lines.selectExpr(
        f"stack({len(CLASSIFIERS)}, {stack_args}) AS (dimension, code, levels)"
    )
    name_counts = code_names.groupBy("dimension", "code", "levels").count()
    nulls_last = expr("transform(levels, name -> (name IS NULL, name))")
    full_name = array_join("levels", " / ", "?")
    conflicts = find_duplicate_keys(
        name_counts.filter(
            "IF(code IS NULL OR size(array_compact(levels)) = 0, 0, count) > 0"
        ),
        ["dimension", "code"],
        min_by(full_name, nulls_last).alias("shown_name"),
        min_by(full_name, struct(-col("count"), nulls_last)).alias("commonest_name"),
        F.sum("count").alias("line_count"),
    )
    is_unknown = col("dimension").isin(*CLASSIFIERS_WITH_UNKNOWN_MEMBER) & (
        col("code") == UNKNOWN_CODE
    )
    shown_name = when(is_unknown, UNKNOWN_NAME).otherwise(col("shown_name"))
    return conflicts.withColumn("shown_name", shown_name).withColumnRenamed(
        "rows", "names"
    )


def compute_module_overlap(municipal_lines: DataFrame) -> DataFrame:
    """Aggregate distinct lines by year and by the first and last module that contain them.

    Different first and last modules indicate redelivered lines. A first module from a later year
    indicates late-arriving lines that changed a year that was already reported.
    """
    retained_columns = ["ano_doc", "monto_recaudado"]
    other_columns_hash = digest(
        municipal_lines.drop(MODULE_COLUMN, *retained_columns).columns
    )
    module_ranges = municipal_lines.groupBy(*retained_columns, other_columns_hash).agg(
        F.min(MODULE_COLUMN).alias("first_module"),
        F.max(MODULE_COLUMN).alias("last_module"),
    )
    return module_ranges.groupBy("ano_doc", "first_module", "last_module").agg(
        count("*").alias("line_count"),
        money_sum("monto_recaudado").alias("monto_recaudado"),
    )
