"""Queries that run each operator with production settings on the full tables of a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, expr, length

from erario.llm.decontamination import find_contamination
from erario.llm.html_extraction import extract_main_text
from erario.llm.jaccard_join import JaccardJoin
from erario.llm.line_dedup import drop_recurring_lines
from erario.llm.nearest_neighbours import PartitionIndex
from erario.llm.packing import pack
from erario.llm.quality_classifier import fit_quality_model
from erario.llm.suffix_dedup import remove_duplicate_passages
from erario.llm.tokenizing import tokenize_and_chunk, resolve_tokenizer_path
from erario.llm.toxicity import ToxicityModel, fit_toxicity_model
from erario.llm.url_filter import Rule, has_spam_word, classify_urls

URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
NEIGHBOURS, QUERY_EVERY = 20, 20
QUALITY_THRESHOLD, TOXICITY_THRESHOLD = 0.5, 0.7

# Hold out the labels of a third of the documents from training, to evaluate model accuracy.
_HOLDOUT_CONDITION = "crc32(cast(cast(doc_id AS string) AS binary)) % 3 = 1"


def read(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table_name}.parquet")


def _load_training_labels(
    spark: SparkSession, folder: str, label_col: str
) -> DataFrame:
    labels = read(spark, folder, "labels").filter(f"NOT ({_HOLDOUT_CONDITION})")
    return labels.select("doc_id", col(label_col).alias("label"))


def _select_predictions(
    scored_df: DataFrame, threshold: float, *extra_cols: str
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id",
        expr(_HOLDOUT_CONDITION).alias("held_out"),
        "score",
        predicted,
        *extra_cols,
    )


def train_toxicity_model(spark: SparkSession, folder: str) -> ToxicityModel:
    """Train a toxicity model on a folder's documents and labels, excluding held-out labels."""
    labels = _load_training_labels(spark, folder, "toxic")
    return fit_toxicity_model(read(spark, folder, "documents"), labels)


def build_packing_layout(
    documents: DataFrame, tokenizer_folder: str | None = None
) -> DataFrame:
    """Return each document chunk's packed position, with a checksum in place of its token ids."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER, tokenizer_folder)
    chunks_df = tokenize_and_chunk(
        documents, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS
    )
    return pack(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def suffix_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 50-byte substrings that occur in earlier documents and summarise each result."""
    return remove_duplicate_passages(
        read(spark, folder, "documents"), min_bytes=50
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "cast(size(removed) AS long) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def url_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each page's URL. Pages are unlabelled, so spam words serve as weak labels."""
    return classify_urls(
        read(spark, folder, "pages"), has_spam_word(col("url")), URL_RULES
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove boilerplate lines from each document and report total and removed line counts."""
    return drop_recurring_lines(
        read(spark, folder, "documents").select("doc_id", "text")
    )


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all document chunks into 4,096-token sequences and return their positions."""
    return build_packing_layout(read(spark, folder, "documents"))


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth vector, find the top 20 among all vectors by inner product."""
    embeddings = read(spark, folder, "embeddings")
    queries = embeddings.filter(col("vec_id") % QUERY_EVERY == 0)
    return PartitionIndex(embeddings, NEIGHBOURS).search(queries)


def jaccard_join(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents (Jaccard similarity of at least 0.8 on 5-word shingles)."""
    documents = read(spark, folder, "documents")
    return JaccardJoin(documents, shingle_words=5, percent=80).components()


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    documents = read(spark, folder, "documents")
    model = fit_quality_model(
        documents, _load_training_labels(spark, folder, "quality")
    )
    return _select_predictions(model.score(documents), QUALITY_THRESHOLD)


def decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Flag documents that contain a benchmark item and report the best-aligned item."""
    return find_contamination(
        read(spark, folder, "documents"), read(spark, folder, "benchmark")
    )


def html_extraction(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text and count the boilerplate blocks removed."""
    extracted_df = extract_main_text(read(spark, folder, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "n_repeated", "n_declared"
    )


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic, with labelled examples as evidence."""
    scored_df = train_toxicity_model(spark, folder).score(
        read(spark, folder, "documents")
    )
    return _select_predictions(scored_df, TOXICITY_THRESHOLD, "evidence")
