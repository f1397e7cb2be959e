"""The hierarchy of the property-tax questionnaire, whose parent links may be broken."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_join,
    col,
    collect_list,
    element_at,
    size,
    sort_array,
    struct,
    when,
)

from erario.operators.hierarchy import find_ancestors
from erario.operators.joins import lookup
from erario.sources.workspace import materialize

ROOT_PARENT_ID = 0


def get_question_ancestors(dim_tax_question: DataFrame) -> DataFrame:
    """Pair each question with itself and with each of its ancestors in the same form.

    ``id_pregunta`` is the question; the other columns describe its ancestor ``distance`` levels up.
    """
    columns = ["formulario_id", "pregunta_id", "pregunta_padre_id"]
    questions = materialize(
        dim_tax_question.select("id_pregunta", *columns), "questions"
    )
    parents = questions.filter(col("pregunta_id") != ROOT_PARENT_ID).selectExpr(
        "formulario_id", "pregunta_id AS pregunta_padre_id", "id_pregunta AS parent"
    )
    edges = lookup(questions, parents, ["formulario_id", "pregunta_padre_id"])
    ancestor_pairs = find_ancestors(edges.selectExpr("id_pregunta AS node", "parent"))
    ancestors = lookup(
        ancestor_pairs,
        questions.withColumnRenamed("id_pregunta", "ancestor"),
        ["ancestor"],
    )
    return ancestors.selectExpr("node AS id_pregunta", "distance", *columns)


def build_question_hierarchy(dim_tax_question: DataFrame) -> DataFrame:
    """Return each question's root, depth and path, or an orphan or cycle status if it has no root.

    Each ancestor chain is collected into one array; question ids are 16-bit, which bounds its length.
    """
    ancestor_struct = struct("distance", "pregunta_id", "pregunta_padre_id")
    ancestor_chains = (
        get_question_ancestors(dim_tax_question)
        .groupBy("id_pregunta", "formulario_id")
        .agg(sort_array(collect_list(ancestor_struct), asc=False).alias("chain"))
    )
    path_ids = col("chain.pregunta_id")
    top_parent_id = col("chain.pregunta_padre_id")[0]
    is_rooted = top_parent_id == ROOT_PARENT_ID
    unrooted_status = when(array_contains(path_ids, top_parent_id), "cycle").otherwise(
        "orphan"
    )
    return ancestor_chains.select(
        "formulario_id",
        element_at(path_ids, -1).alias("pregunta_id"),
        when(is_rooted, "rooted").otherwise(unrooted_status).alias("status"),
        when(is_rooted, path_ids[0]).alias("root_id"),
        when(is_rooted, size(path_ids) - 1).alias("depth"),
        when(is_rooted, array_join(path_ids.cast("array<string>"), "/")).alias("path"),
    )
