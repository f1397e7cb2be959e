"""Predict categories for units missing from the manually maintained category list.

Categories rank municipalities by size, which is reflected in the number and amounts of a unit's
income lines. On a log scale these features are approximately normal within each category, so
Gaussian naive Bayes is a good fit. It also trains deterministically in a single aggregation.
"""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    isnull,
    lit,
    log,
    log1p,
    when,
)

from erario.operators.joins import lookup
from erario.sources.workspace import materialize

CATEGORIES = tuple("ABCDEFG")
HOLDOUT_MODULUS = 5


def _mean_log_amount(amount_col: str) -> Column:
    """Average log1p of the positive amounts, using decimals to be independent of row order."""
    log_amount = when(col(amount_col) > 0, log1p(amount_col)).cast("decimal(8,6)")
    return coalesce(avg(log_amount).cast("double"), lit(0.0))


def build_unit_examples(staged_income: DataFrame, categories: DataFrame) -> DataFrame:
    """Build one row per unit with ``features``, ``label`` and its dataset split (``role``)."""
    features = array(
        _mean_log_amount("monto_recaudado"),
        _mean_log_amount("monto_pim"),
        log(count("*")),
    )
    units = staged_income.groupBy("sec_ejec").agg(features.alias("features"))
    labels = categories.filter(col("categoria").isin(*CATEGORIES))
    labelled = lookup(
        units, labels.selectExpr("sec_ejec", "categoria AS label"), ["sec_ejec"]
    )
    split = (
        when(isnull("label"), "unlabelled")
        .when(col("sec_ejec") % HOLDOUT_MODULUS == 0, "test")
        .otherwise("train")
    )
    return materialize(labelled.withColumn("role", split), "examples").dropna(
        subset=["sec_ejec"]
    )


def _get_training_labels(examples: DataFrame) -> list[str]:
    """Return the distinct training labels, most frequent first."""
    counts = examples.filter("role = 'train'").groupBy("label").count().collect()
    return [
        label
        for label, _ in sorted(counts, key=lambda row: (-row["count"], row["label"]))
    ]


def predict_categories(examples: DataFrame) -> DataFrame:
    """Fit on the ``train`` split and add a ``predicted`` category to every unit."""
    labels = _get_training_labels(examples)
    output_cols = ["sec_ejec", "label", "role"]
    if len(labels) < 2:
        constant_prediction = lit(labels[0] if labels else None).cast("string")
        return examples.select(*output_cols, constant_prediction.alias("predicted"))

    vectors = examples.withColumn("features", array_to_vector("features"))
    label_index = array_position(lit(labels), col("label")) - 1
    training = vectors.filter("role = 'train'").withColumn("target", label_index)
    classifier = NaiveBayes(modelType="gaussian", labelCol="target", probabilityCol="")
    predicted = lit(labels)[col("prediction").cast("int")]
    return (
        classifier.fit(training)
        .transform(vectors)
        .select(*output_cols, predicted.alias("predicted"))
    )


def evaluate(predictions: DataFrame) -> dict:
    """Compute test-set accuracy for the model and for a majority-class baseline."""
    majority_label = next(iter(_get_training_labels(predictions)), None)
    metrics = predictions.filter("role = 'test'").agg(
        count("*").alias("test_units"),
        avg((col("label") == col("predicted")).cast("int")).alias("accuracy"),
        avg((col("label") == lit(majority_label)).cast("int")).alias(
            "baseline_accuracy"
        ),
    )
    return metrics.first().asDict()
