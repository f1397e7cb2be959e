"""A unit dimension with stable surrogate keys, maintained by incremental upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from erario.operators.joins import lookup
from erario.operators.numbering import with_row_number
from erario.operators.reshape import union_tables
from erario.silver.stage import get_municipal_lines
from erario.sources.merged import MergedTable
from erario.sources.tables import create_literal_df
from erario.sources.workspace import coalesce_if_tiny, materialize

# Besides the units, the table has one marker row per merged module, with only merged_module set.
_SCHEMA = """
    sec_ejec bigint, id_ejecutora bigint, ejecutora_nombre string,
    first_module string, last_module string, name_changes int, merged_module string
"""


def merge_module(known: DataFrame, offers: DataFrame, highest_id: int) -> DataFrame:
    """Return the rows to upsert for one module's incoming units (``offers``).

    Units already in ``known`` take the incoming name; new units get ids after ``highest_id``.
    """
    names_df = offers.selectExpr(
        "sec_ejec", "module_name", "ejecutora_nombre AS offered_name"
    )
    updates_df = lookup(known, names_df, ["sec_ejec"], "inner").selectExpr(
        "sec_ejec",
        "id_ejecutora",
        "offered_name AS ejecutora_nombre",
        "first_module",
        "module_name AS last_module",
        "name_changes + IF(offered_name <> ejecutora_nombre, 1, 0) AS name_changes",
    )
    new_units_df = lookup(offers, known, ["sec_ejec"], "left_anti")
    inserts_df = with_row_number(
        new_units_df, "arrival", ["sec_ejec"], kind="bigint"
    ).selectExpr(
        "sec_ejec",
        f"{highest_id} + arrival AS id_ejecutora",
        "ejecutora_nombre",
        "module_name AS first_module",
        "module_name AS last_module",
        "0 AS name_changes",
    )
    return updates_df.unionByName(inserts_df)


class UnitHistory:
    """The persisted unit table. Each merge writes only that module's units and its marker row."""

    def __init__(self, spark: SparkSession, root: str):
        self._table = MergedTable(spark, root, _SCHEMA, ["sec_ejec", "merged_module"])

    def read(self) -> DataFrame:
        return self._table.read().filter("merged_module IS NULL").drop("merged_module")

    def merge_new_modules(self, income_lines: DataFrame) -> DataFrame:
        """Merge all unprocessed modules in name order and return the updated table.

        A restart resumes where the last run stopped. A late-arriving module is merged after
        those already in the table, regardless of its name.
        """
        merged_df = (
            self._table.read().selectExpr("merged_module AS module_name").dropna()
        )
        names_df = get_municipal_lines(income_lines).select(
            "module_name", "sec_ejec", "ejecutora_nombre"
        )
        min_name = F.min("ejecutora_nombre").alias("ejecutora_nombre")
        incoming_df = (
            names_df.distinct().groupBy("module_name", "sec_ejec").agg(min_name)
        )
        # Sort so that reading one module can skip the data of the others.
        pending_df = lookup(incoming_df, merged_df, ["module_name"], "left_anti").sort(
            "module_name", "sec_ejec"
        )
        pending_df = materialize(pending_df, "offers").filter("sec_ejec IS NOT NULL")

        highest_id, stored_df = 0, self._table.read()
        for (module,) in (
            pending_df.select("module_name")
            .distinct()
            .sort("module_name")
            .toLocalIterator()
        ):
            highest_id = max(
                highest_id, stored_df.agg(F.max("id_ejecutora")).first()[0] or 0
            )
            module_df = pending_df.filter(col("module_name") == module)
            keys_df = module_df.selectExpr("sec_ejec", "string(NULL) AS merged_module")
            existing_df = self._table.read(among=keys_df)
            marker_df = create_literal_df(
                pending_df.sparkSession, [{"merged_module": module}], _SCHEMA
            )
            changes_df = union_tables(
                [marker_df, merge_module(existing_df, module_df, highest_id)]
            )
            stored_df = self._table.merge(coalesce_if_tiny(changes_df))
        return self.read()
