from __future__ import annotations

import json
import math
import random
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql.functions import expr

from erario.models import category_model, forecast, queries, segments
from erario.silver.stage import stage_income_without_names
from erario.silver.units import resolve_unit_categories
from erario.sources.tables import read_tables
from erario.sources.workspace import materialize
from tests.support import make_income_line, rows, get_sample_dir, make_string_df


@pytest.fixture(scope="module")
def sample(spark):
    return read_tables(spark, str(get_sample_dir("sf0.01")))


@pytest.fixture(scope="module")
def income(sample):
    return materialize(stage_income_without_names(sample["income_lines"]))


def test_category_model_beats_baseline_without_label_leakage(sample, income):
    def predict(lines, categories):
        return category_model.predict_categories(
            category_model.build_unit_examples(lines, categories)
        )

    categories = resolve_unit_categories(sample["unit_categories"])
    predictions = predict(income, categories)
    scores = category_model.evaluate(predictions)
    assert scores["test_units"] >= 20
    assert scores["accuracy"] >= scores["baseline_accuracy"] + 0.1

    mislabeled = categories.withColumn(
        "categoria", expr("IF(sec_ejec % 5 = 0, 'A', categoria)")
    )
    assert rows(
        predict(income.repartition(3), mislabeled)["sec_ejec", "predicted"]
    ) == rows(predictions["sec_ejec", "predicted"])


def test_category_model_recovers_synthetic_labels_for_test_and_unlabeled_units(spark):
    rng = random.Random(7)
    true_labels = {code: "ACG"[code % 3] for code in range(1, 91)}
    base_amounts = {"A": 10**6, "C": 10**4, "G": 10**2}
    lines = [
        make_income_line(sec_ejec=str(code), monto_pim=amount, monto_recaudado=amount)
        for code, category in true_labels.items()
        for factor in (rng.uniform(1, 3), rng.uniform(1, 3), -1, None)
        for amount in [factor and f"{base_amounts[category] * factor:.2f}"]
    ]
    label_rows = [
        {"sec_ejec": f"{code}.0", "categoria": true_labels[code]}
        for code in range(1, 81)
    ]
    examples = category_model.build_unit_examples(
        stage_income_without_names(make_string_df(spark, lines)),
        resolve_unit_categories(make_string_df(spark, label_rows)),
    )
    predictions = category_model.predict_categories(examples)
    assert dict(predictions.select("sec_ejec", "predicted").collect()) == true_labels
    role_counts = dict(predictions.groupBy("role").count().collect())
    assert role_counts == {"train": 64, "test": 16, "unlabelled": 10}


@pytest.mark.parametrize(
    "listed, possible",
    [
        ({"5": "A", "1": "Z"}, {None}),
        ({"1": " b "}, {"B"}),
        ({"1": "B", "2": "C"}, {"B", "C"}),
    ],
)
def test_category_model_handles_minimal_training_data(spark, listed, possible):
    lines = make_string_df(
        spark, [make_income_line(sec_ejec=code) for code in ("1", "2", "5", None)]
    )
    categories = make_string_df(
        spark, [{"sec_ejec": k, "categoria": v} for k, v in listed.items()]
    )
    examples = category_model.build_unit_examples(
        stage_income_without_names(lines), resolve_unit_categories(categories)
    )
    predictions = category_model.predict_categories(examples).collect()
    assert len(predictions) == 3
    assert {row.predicted for row in predictions} <= possible


def test_forecast_beats_prior_year_baseline_without_lookahead(income):
    forecasts = forecast.forecast_year(income, 2025)
    errors = forecast.evaluate(forecasts)
    assert errors["forecast_error"] < errors["baseline_error"]
    history_only_forecasts = forecast.forecast_year(
        income.filter("ano_doc < 2025").repartition(3), 2025
    )
    assert rows(history_only_forecasts.drop("actual")) == rows(forecasts.drop("actual"))


def test_forecast_recovers_seasonality_and_trend_despite_outliers_and_invalid_rows(
    spark,
):
    def make_line(department, year, month, amount):
        values = {
            "departamento_ejecutora": department,
            "ano_doc": year,
            "mes_doc": month,
        }
        return make_income_line(
            **{k: str(v) for k, v in values.items()}, monto_recaudado=str(amount)
        )

    lines = [
        make_line(1, 2021 + offset, m, 1000 * m * 2**offset)
        for offset in range(5)
        for m in range(1, 13)
    ]
    lines += [
        make_line(1, 2022, 3, 10**12),
        make_line(1, 2024, 13, 5),
        make_line(2, 2024, 1, -5),
    ]
    lines += [make_line(3, 2025, 1, 5), make_line("none", 2024, 1, 5)]
    forecasts = forecast.forecast_year(
        stage_income_without_names(make_string_df(spark, lines)), 2025
    ).collect()
    assert {row.departamento_ejecutora for row in forecasts} == {1, 2} and len(
        forecasts
    ) == 24
    for row in forecasts:
        expected = 16_000 * row.mes if row.departamento_ejecutora == 1 else 0
        assert row.actual == Decimal(expected)
        assert math.isclose(row.forecast, expected, rel_tol=1e-6)


def test_segmentation_recovers_synthetic_clusters_regardless_of_row_order(spark, layer):
    rng = random.Random(6)
    filings = []
    for municipality_id in [*range(150), *range(50)]:
        yes_flags = [
            rng.random() < (0.95 if i % 5 == municipality_id % 5 else 0.05)
            for i in range(30)
        ]
        texts = [" x " if is_yes else rng.choice(["SÍ", None]) for is_yes in yes_flags]
        answers = {f"p{i}": text for i, text in enumerate(texts)}
        filings.append({"idmunici": str(municipality_id), **answers})
    edition = make_string_df(spark, [*filings, {"idmunici": None, "p0": "1"}])
    result = segments.segment_municipalities(edition, layer).collect()

    grouped_filings = [
        [f for f in filings if f["idmunici"] == row.idmunici] for row in result
    ]
    assert len(result) == 150 and [row.filings for row in result] == list(
        map(len, grouped_filings)
    )
    flags = [
        [[f[f"p{i}"] == " x " for i in range(30)] for f in group]
        for group in grouped_filings
    ]
    profiles = np.array([np.mean(per_filing, axis=0) for per_filing in flags])
    assignments = np.array([row.segment - 1 for row in result])
    centroids = np.array(
        [profiles[assignments == segment].mean(0) for segment in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert np.allclose(
        [row.distance for row in result], distances[np.arange(150), assignments]
    )
    assert (distances.argmin(1) == assignments).all()
    assert (
        sum(row.distance**2 for row in result)
        < 0.85 * ((profiles - profiles.mean(0)) ** 2).sum()
    )

    stored_segments = layer.read(segments.SEGMENT_TABLE).orderBy("segment").collect()
    assert [row.municipalities for row in stored_segments] == np.bincount(
        assignments
    ).tolist()
    assert np.allclose([row.mean_profile for row in stored_segments], centroids)
    rerun_df = segments.segment_municipalities(edition.repartition(7), layer)
    assert rows(rerun_df.drop("distance")) == rows(row[:3] for row in result)


def test_sample_segments_are_balanced(spark):
    # A poor local optimum puts over half of the sample's municipalities into one segment.
    segments_df = queries.municipality_segments(spark, str(get_sample_dir("sf0.01")))
    sizes = [size for _, size in segments_df.groupBy("segment").count().collect()]
    assert len(sizes) == 5 and max(sizes) < 2 * min(sizes)


def test_segmentation_handles_fewer_municipalities_than_segments(spark, layer):
    edition = make_string_df(
        spark, [{"idmunici": "a", "p1": "1"}, {"idmunici": "b", "p1": "1"}]
    )
    assert rows(segments.segment_municipalities(edition, layer)) == [
        ("a", 1, 1, 0),
        ("b", 1, 1, 0),
    ]


@pytest.mark.parametrize(
    "query",
    [
        queries.unit_category_model,
        queries.income_forecast,
        queries.municipality_segments,
    ],
)
def test_models_return_no_rows_for_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


def test_model_reports_are_stored(spark, tmp_path):
    for query in (queries.unit_category_model, queries.income_forecast):
        query(spark, str(get_sample_dir()), report_dir=str(tmp_path))
    reports = {path.stem: json.loads(path.read_text()) for path in tmp_path.iterdir()}
    assert 0 <= reports["unit_category_model"]["accuracy"] <= 1
    assert reports["income_forecast"]["forecast_error"] > 0
