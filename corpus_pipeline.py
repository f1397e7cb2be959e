"""Pipeline that cleans raw documents and packs them into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and
``sf_dir`` is the source directory containing the labels and the benchmark. Every stage except the
last preserves its input columns, regardless of their names, and returns empty output for empty
input. Only ``doc_id`` and ``text`` are read, so nulls in other columns pass through. Rows with a
null id cannot be identified, so the two stages that filter by id keep them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, length, lit, row_number, struct, when, xxhash64

from erario.llm import queries
from erario.llm.decontamination import find_contamination
from erario.llm.jaccard_join import JaccardJoin
from erario.llm.line_dedup import drop_recurring_lines
from erario.llm.tasks import materialize_table
from erario.operators.joins import lookup
from erario.sources import workspace


def _wrap_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting the full row in a struct to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("row"))


def _exclude_documents(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    return lookup(
        docs,
        materialize_table(excluded_docs.select("doc_id"), "unwanted"),
        ["doc_id"],
        "left_anti",
    )


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a model trained on the labels in ``sf_dir``. Keep empty texts."""
    scored = queries.train_toxicity_model(spark, sf_dir).score(_wrap_rows(docs))
    return scored.filter(col("score") < queries.TOXICITY_THRESHOLD).select("row.*")


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop recurring lines and any documents left blank as a result. Keep null and empty texts.

    Lines from near-duplicates and benchmark items are preserved so that the next two stages can
    still detect them.
    """
    benchmark = queries.read(spark, sf_dir, "benchmark")
    cleaned = drop_recurring_lines(
        _wrap_rows(docs), spare_copies=True, spared_texts=benchmark
    )
    cleaned = cleaned.filter((col("n_dropped") == 0) | col("text").rlike(r"\S"))
    row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        cleaned_length = length("text").cast(docs.schema["n_chars"].dataType)
        n_chars = when(col("n_dropped") > 0, cleaned_length).otherwise(
            col("row.n_chars")
        )
        row = row.withField("n_chars", n_chars)
    return cleaned.select(row.alias("row")).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, and deduplicate rows by id and text.

    Documents without words are never treated as near-duplicates.
    """
    components = JaccardJoin(docs, shingle_words=5, percent=80).components()
    docs_with_id = _wrap_rows(docs).filter("doc_id IS NOT NULL")
    canonical_docs = _exclude_documents(
        docs_with_id, components.filter("component_id <> doc_id")
    )
    dedup_window = Window.partitionBy("doc_id", xxhash64("text")).orderBy(lit(0))
    deduplicated = canonical_docs.withColumn(
        "nth", row_number().over(dedup_window)
    ).filter("nth = 1")
    return deduplicated.select("row.*").union(docs.filter("doc_id IS NULL"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark in ``sf_dir``."""
    contamination = find_contamination(docs, queries.read(spark, sf_dir, "benchmark"))
    return _exclude_documents(
        _wrap_rows(docs), contamination.filter("contaminated")
    ).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. A null or empty text yields a single end token."""
    return queries.build_packing_layout(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``.

    Each stage's output is written to the shared directory as Parquet and read back. Its
    intermediate tables are deleted as soon as the stage finishes.
    """
    docs = queries.read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = workspace.allocate_temp_path(spark, name)
        with workspace.step(spark):
            stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
