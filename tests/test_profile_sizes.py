from __future__ import annotations

import gzip
import json
from pathlib import Path

import pytest

from erario.bronze.store import BronzeStore
from erario.operators import repeats
from erario.quality import checks
from erario.quality.modules import ModuleReports
from tests.support import make_df, rows, measure_shuffle


@pytest.mark.usefixtures("nothing_is_small")
def test_uniqueness_shuffles_digests_only_for_duplicate_rows(spark):
    df = make_df(spark, code=[str(i % 1000) for i in range(1010)])
    result = checks.uniqueness({"codes": df}).drop("score")
    assert measure_shuffle(result, "shuffleRecordsWritten") < 200
    assert rows(result) == [("codes", 1010, 1000, 10)]


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("words", [1, repeats.FILTER_WORDS])
def test_uniqueness_is_exact_with_hash_collisions_and_saturated_filter(
    spark, monkeypatch, words
):
    monkeypatch.setattr(repeats, "FILTER_WORDS", words)
    # Spark's hash skips nulls, so the hashes of the first two rows collide.
    pairs = [("1", None), (None, "1"), (None, None), (None, None)]
    pairs += [(str(i % 400), "") for i in range(700)]
    df = make_df(spark, **dict(zip(["count", "a.b"], map(list, zip(*pairs)))))
    result = checks.uniqueness({"full": df, "none": df.limit(0)}).drop("score")
    assert rows(result) == [("full", 704, 403, 301), ("none", 0, 0, 0)]


def test_module_reports_are_stored_compressed(spark, untidy_dir, tmp_path, layer):
    store = BronzeStore(spark, str(tmp_path / "bronze"))
    reports = ModuleReports(layer)
    store.ingest(spark.read.parquet(f"{untidy_dir}/landing_files.parquet"), ["csv"])
    reports.profile(store)

    compressed = b"".join(
        part.read_bytes() for part in Path(layer.path("reports")).glob("part-*")
    )
    decompressed = gzip.decompress(compressed)
    assert len(compressed) < len(decompressed) / 4
    module_names = [
        (json.loads(line)["module_name"],) for line in decompressed.splitlines()
    ]
    assert rows(module_names) == rows(store.manifest().select("module_name"))
    assert rows(module_names) == rows(reports.read().select("module_name"))
