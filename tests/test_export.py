from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from erario.gold.export import MANIFEST
from erario.plans.lakehouse import Lakehouse
from erario.sources import files
from tests.support import assert_same_rows, rows


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize("count", [0, 500])
def test_columnar_export_of_large_tables_preserves_schema(
    spark, tmp_path, monkeypatch, count
):
    monkeypatch.delattr(files, "write_parquet_file")
    source_df = spark.range(count, numPartitions=3).selectExpr(
        "id DIV 2 AS id",
        "smallint(2020) AS anio",
        "tinyint(NULL) AS mes",
        "IF(id % 10 < 2, NULL, concat('ñ', id DIV 4)) AS valor_texto",
        "string(NULL) AS categoria",
        "CAST((id DIV 2) / -8 AS decimal(18,2)) AS valor_numerico",
        "CAST(1e30 AS decimal(38,2)) AS total",
        "id < 100 AS es_afirmativo",
        "DATE '2020-02-01' AS fecha",
    )
    lakehouse = Lakehouse(spark, str(tmp_path), str(tmp_path / "a lakehouse"))

    def write_mart(build):
        assert build.is_due("mart_survey", {})
        build.write("mart_survey", source_df)

    lakehouse.gold.rebuild(write_mart)
    manifest_df = lakehouse.export().select("file_name", "row_count")
    assert rows(manifest_df) == [("mart_survey.parquet", count)]

    export_path = Path(lakehouse.export_dir, "mart_survey.parquet")
    assert sorted(path.name for path in export_path.parent.iterdir()) == [
        MANIFEST,
        export_path.name,
    ]
    gold_part_file = next(Path(lakehouse.gold.path("mart_survey")).glob("part-*"))
    assert pq.read_schema(export_path) == pq.read_schema(gold_part_file)
    row_groups = pq.read_metadata(export_path).to_dict()["row_groups"]
    assert all(
        column["compression"] == "SNAPPY"
        for group in row_groups
        for column in group["columns"]
    )
    exported_df = spark.read.parquet(str(export_path))
    assert exported_df.dtypes == source_df.dtypes
    assert_same_rows(exported_df, source_df)
