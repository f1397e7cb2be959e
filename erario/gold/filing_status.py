"""Report the tax authority's status and the answer count for each property-tax filing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, struct

from erario.functions.text import any_null
from erario.operators.joins import lookup
from erario.operators.repair import repair
from erario.operators.reshape import union_tables
from erario.schemas import TEXT, TableSpec

STATUS_MODULES = "tax_status"
STATUS_LINES = TableSpec(
    {
        "sec_ejec": "bigint",
        "ano_aplicacion": "smallint",
        "periodo": "smallint",
        "estado": TEXT,
    }
)

_FILING_KEY = ("sec_ejec", "anio", "periodo")


def filing_status(
    status_lines: DataFrame, answers: DataFrame, dim_unit: DataFrame
) -> DataFrame:
    """Return one row per filing found in the status lines, the property-tax mart, or both.

    ``status_lines`` holds raw strings plus the source archive's ``downloaded_at`` and ``file_id``.
    Each filing takes its status from the latest archive that has a non-null status for it.
    Conflicts within an archive resolve to the minimum status.
    """
    typed_lines = repair(status_lines, STATUS_LINES).withColumnRenamed(
        "ano_aplicacion", "anio"
    )
    status_by_archive = (
        typed_lines.groupBy(
            *_FILING_KEY, struct("downloaded_at", "file_id").alias("archive")
        )
        .agg(
            F.min("estado").alias("estado"),
            count_if(~any_null(*_FILING_KEY)).alias("lines"),
        )
        .filter("lines > 0")
    )
    combined = union_tables(
        [status_by_archive, answers.selectExpr(*_FILING_KEY, "1 AS answer")]
    )
    filings = combined.groupBy(*_FILING_KEY).agg(
        expr("max_by(estado, archive) FILTER (WHERE estado IS NOT NULL) AS estado"),
        expr("coalesce(sum(lines), 0) AS status_lines"),
        count("answer").alias("answers"),
    )
    units = dim_unit.selectExpr(
        "sec_ejec", "ejecutora_nombre AS municipalidad", "categoria"
    )
    return lookup(filings, units, ["sec_ejec"]).select(
        *_FILING_KEY, "municipalidad", "categoria", "estado", "status_lines", "answers"
    )
