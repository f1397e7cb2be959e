from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from erario.llm import arrays, tasks
from tests.support import rows


def make_long_texts_df(spark):
    return spark.range(200, numPartitions=1).selectExpr(
        "id", "repeat('x', 100000) AS text"
    )


def collect_batch_sizes(texts_df) -> list[int]:
    def measure_batches(batches):
        for batch in batches:
            yield pa.record_batch(
                {"bytes": [pc.sum(pc.binary_length(batch["text"])).as_py()]}
            )

    return [
        row.bytes
        for row in tasks.map_batches(texts_df, measure_batches, "bytes long").collect()
    ]


def test_map_batches_limits_batch_size_without_truncating_texts(spark):
    sizes = collect_batch_sizes(make_long_texts_df(spark))
    assert sum(sizes) == 20_000_000 and max(sizes) <= tasks.BATCH_BYTES + 100_000


def test_map_batches_respects_session_batch_limit(spark, configure):
    configure({tasks.BATCH_BYTES_CONF: "32m"})
    assert collect_batch_sizes(make_long_texts_df(spark)) == [20_000_000]


def test_map_groups_passes_multi_batch_group_as_one_table(spark):
    def measure_group(group):
        content, bounds = arrays.from_binary(group["content"], np.uint8)
        return pa.table({"bytes": [len(content)], "texts": [len(bounds) - 1]})

    input_df = make_long_texts_df(spark).selectExpr(
        "id DIV 200 AS key", "binary(text) AS content"
    )
    sizes_df = tasks.map_groups(
        input_df, ["key"], measure_group, "bytes long, texts long"
    )
    assert rows(sizes_df) == [(20_000_000, 200)]


def test_text_udf_returns_value_for_every_row_across_batches(spark):
    length_udf = tasks.make_text_udf(
        spark, lambda texts: pc.binary_length(texts), "int"
    )
    assert (
        rows(make_long_texts_df(spark).select(length_udf("text"))) == [(100_000,)] * 200
    )
