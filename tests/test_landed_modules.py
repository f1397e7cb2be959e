from __future__ import annotations

from erario.plans.lakehouse import Lakehouse
from tests.support import rows, measure_shuffle


def test_scanning_table_with_landed_modules_does_not_shuffle(
    spark, untidy_dir, tmp_path, request
):
    lakehouse = Lakehouse(spark, untidy_dir, str(tmp_path))
    lakehouse.ingest(formats=["csv"])
    expected = rows(lakehouse.bronze_tables()["income_lines"])
    assert len(expected) > lakehouse.sources()["income_lines"].count()

    request.getfixturevalue("nothing_is_small")
    combined_df = lakehouse.bronze_tables()["income_lines"]
    assert measure_shuffle(combined_df, "shuffleRecordsWritten") == 0
    assert rows(combined_df) == expected
