from __future__ import annotations

from decimal import Decimal

from erario.gold.municipal_reports import question_totals
from tests.support import assert_same_rows, make_df, measure_shuffle


def test_question_totals_do_not_shuffle_one_row_per_place(spark):
    mart = spark.range(6400, numPartitions=2).selectExpr(
        "2022 AS anio",
        "'p001' AS nombre_campo",
        "int(id % 3200) AS id_ubigeo",
        "string(id % 2) AS valor_texto",
        "id % 2 = 1 AS es_afirmativo",
        "CAST(id % 2 AS decimal(18,2)) AS valor_numerico",
    )
    totals = question_totals(mart)
    assert measure_shuffle(totals, "shuffleRecordsWritten") < 200
    assert_same_rows(totals, [(2022, "p001", 6400, 3200, 2, 3200, Decimal("3200.00"))])


def test_question_totals_exclude_nulls_from_distinct_counts(spark):
    mart = make_df(
        spark,
        anio=[None, 2022, 2022, 2022, 2022, 2022, 2022],
        nombre_campo=[None, *["p001"] * 6],
        id_ubigeo=[None, -1, 63, 63, 0, 64, None],
        valor_texto=[None, "", "1", "1", "2.5", None, "SI"],
        es_afirmativo=[None, False, True, True, False, None, True],
        valor_numerico=[None, None, Decimal(1), Decimal(1), Decimal("2.5"), None, None],
    )
    expected = [
        (None, None, 1, 0, 0, 0, None),
        (2022, "p001", 6, 4, 4, 3, Decimal("4.50")),
    ]
    assert_same_rows(question_totals(mart), expected)
