from __future__ import annotations

from erario.bronze import blocks
from erario.bronze.inventory import column_statistics
from erario.bronze.store import BronzeStore
from erario.sources import workspace
from erario.sources.downloads import read_downloads
from tests.support import rows


def test_ingest_task_count_scales_with_input_size(
    spark, tmp_path, monkeypatch, configure
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 500)
    monkeypatch.setattr(workspace, "TASK_BYTES", 8000, raising=False)
    configure({"spark.sql.shuffle.partitions": "1"})
    configure({"spark.sql.adaptive.coalescePartitions.minPartitionSize": "1"})
    csv_path = tmp_path / "downloads" / "income" / "year.csv"
    csv_path.parent.mkdir(parents=True)
    csv_path.write_text("a,b\n" + "".join(f"{i:05},{i % 7}\n" for i in range(5000)))

    original_conf = spark.conf.getAll
    store = BronzeStore(spark, str(tmp_path / "bronze"))
    store.ingest(read_downloads(spark, str(tmp_path / "downloads")), ["csv"])
    stats_df = column_statistics(
        store.read_columns(store.manifest(), ["a", "b"], ["module_name"])
    )
    assert rows(stats_df) == [
        ("year", "a", 5000, 0, 5000, 25_000),
        ("year", "b", 5000, 0, 7, 5000),
    ]
    assert len(list(tmp_path.glob("bronze/loads/*/kind=row/*/part-*"))) >= 3
    assert spark.conf.getAll == original_conf
