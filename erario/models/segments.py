"""Segment municipalities by their survey answers using k-means clustering."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, count, expr, lit

from erario.functions.measures import is_affirmative_sql
from erario.functions.text import quote_identifier
from erario.schemas import question_columns
from erario.sources.layer import Layer
from erario.sources.tables import run_concurrently
from erario.sources.workspace import materialize

SEGMENT_TABLE = "segment_profiles"

_PROFILES_PER_TASK = 4_000
_MAX_TASKS = 20_000
# k-means|| initialization finds small clusters but, unlike random, is sensitive to outliers.
_INIT_MODES = ("k-means||", "random", "random", "random")


def build_answer_profiles(survey: DataFrame) -> DataFrame:
    """Compute each municipality's ``filings`` count and affirmative answer rate per question."""
    questions = question_columns(survey.columns)
    answers_sql = ", ".join(map(quote_identifier, questions))
    flags_sql = f"transform(array({answers_sql}), answer -> {is_affirmative_sql('answer')}) AS yes"
    rates_sql = ", ".join(
        f"sum(int(yes[{i}])) / count(*)" for i in range(len(questions))
    )
    return (
        survey.dropna(subset=["idmunici"])
        .selectExpr("idmunici", flags_sql)
        .groupBy("idmunici")
        .agg(expr("count(*) AS filings"), expr(f"array({rates_sql}) AS profile"))
    )


def _fit_best_model(vectors: DataFrame, num_segments: int) -> KMeansModel:
    """Return the best of several restarts, since a single run often ends in a poor local optimum."""

    def fit(seed: int) -> KMeansModel:
        # maxIter is effectively unlimited, so training stops only on convergence.
        kmeans = KMeans(
            k=num_segments, seed=seed, initMode=_INIT_MODES[seed], maxIter=2**31 - 1
        )
        return kmeans.fit(vectors)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        # Round the cost: its last digits depend on task order and must not break ties.
        non_empty_clusters = sum(size > 0 for size in model.summary.clusterSizes)
        return non_empty_clusters, -float(f"{model.summary.trainingCost:.8e}")

    return max(
        run_concurrently(vectors.sparkSession, fit, range(len(_INIT_MODES))),
        key=score_model,
    )


def _assign_segments(profiles: DataFrame, num_segments: int) -> DataFrame:
    num_municipalities = profiles.count()
    if not num_municipalities:
        return profiles.withColumn("segment", lit(1))
    # Seeded initialization samples by position, so partitioning and row order must be deterministic.
    num_partitions = min(num_municipalities // _PROFILES_PER_TASK + 1, _MAX_TASKS)
    vectors = (
        profiles.repartition(num_partitions, "idmunici")
        .sortWithinPartitions("idmunici")
        .withColumn("features", array_to_vector("profile"))
        .persist()
    )
    try:
        assignments = _fit_best_model(vectors, num_segments).transform(vectors)
        return materialize(
            assignments.selectExpr(*profiles.columns, "prediction + 1 AS segment")
        )
    finally:
        vectors.unpersist()


def segment_municipalities(
    survey: DataFrame, layer: Layer, num_segments: int = 5
) -> DataFrame:
    """Return each municipality's segment and its distance from the segment centroid.

    Also writes the size and mean profile of every segment to ``layer``.
    """
    assignments = _assign_segments(
        materialize(build_answer_profiles(survey), "profiles"), num_segments
    )
    centroids = assignments.groupBy("segment").agg(
        count("*").alias("municipalities"),
        lit(question_columns(survey.columns)).alias("questions"),
        vector_to_array(Summarizer.mean(array_to_vector("profile"))).alias(
            "mean_profile"
        ),
    )
    centroids = layer.write(SEGMENT_TABLE, centroids).select("segment", "mean_profile")
    squared_diffs_sql = "zip_with(profile, mean_profile, (share, mean) -> (share - mean) * (share - mean))"
    # Safe to broadcast: there is only one row per segment.
    return assignments.join(broadcast(centroids), "segment").selectExpr(
        "idmunici",
        "filings",
        "segment",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (total, square) -> total + square)) AS distance",
    )
