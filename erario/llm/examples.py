"""Bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, struct

from erario.llm.tasks import (
    hash_sample,
    select_id_and_text,
    materialize_table,
    make_text_udf,
    sanitize_text,
)
from erario.llm.words import hash_ngrams, split_on_whitespace


def _minhash(texts: pa.Array) -> pa.Array:
    """Compute one MinHash per text. Exact duplicates always match; near-duplicates usually do."""
    words = split_on_whitespace(texts)
    shingles, bounds = hash_ngrams(words.hashes(), words.bounds, 5, short_as_one=True)
    min_hashes = np.zeros(len(texts), np.uint64)
    has_words = np.diff(bounds) > 0
    min_hashes[has_words] = np.minimum.reduceat(shingles, bounds[:-1][has_words])
    return pa.array(min_hashes.view(np.int64))


def sample_labelled_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return ``doc_id``, ``label`` and ``text`` for up to ``max_examples`` hash-sampled documents.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, and
    conflicting labels for a document resolve to 1. Examples are deduplicated by MinHash within each
    label so that heavily duplicated documents are not overweighted.
    """
    documents = select_id_and_text(documents).select("doc_id", sanitize_text())
    doc_labels = labels.selectExpr(
        "cast(doc_id AS long) AS doc_id", "cast(label AS int) AS label"
    )
    doc_labels = (
        doc_labels.filter("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    matched_labels = doc_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    sampled_labels = hash_sample(matched_labels, "doc_id", max_examples)
    minhash = make_text_udf(documents.sparkSession, _minhash, "long")(col("text"))
    examples = documents.join(broadcast(sampled_labels), "doc_id").withColumn(
        "family", minhash
    )
    deduped = examples.groupBy("family", "label").agg(
        F.min(struct("doc_id", "text")).alias("first")
    )
    return materialize_table(
        deduped.select("first.doc_id", "label", "first.text"), "examples"
    )
