from __future__ import annotations

from functools import partial

from erario.llm import holders, jaccard_join, parcels
from tests.llm.corpus import make_documents_df, generate_text


def test_shuffled_row_count_is_not_quadratic_in_partition_count(
    spark, configure, monkeypatch
):
    row_counts = []

    def spy_per_document(df, *args):
        row_counts.append(df.count())
        return parcels.per_document(df, *args)

    monkeypatch.setattr(holders, "per_document", spy_per_document)
    configure({"spark.sql.shuffle.partitions": "50"})
    documents = make_documents_df(
        spark, [(i, generate_text(100, i % 100)) for i in range(200)]
    )
    result_df, _ = holders.with_document_frequencies(
        documents, partial(jaccard_join._distinct_shingles, 5), 20_000
    )
    assert row_counts[0] <= 100
    assert result_df.filter("holders IS NOT NULL").count() == 200
