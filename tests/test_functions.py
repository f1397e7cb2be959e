from __future__ import annotations

import itertools
import math
import random
import re
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql.functions import expr

from erario.functions.measures import is_affirmative_sql
from erario.functions.numbers import (
    MONEY,
    is_negative_sql,
    leading_integer_sql,
    parse_number_sql,
)
from erario.functions.text import digest, literal_sql, place_code
from tests.support import make_df

INTEGER_BITS = {"smallint": 16, "int": 32, "bigint": 64}
NUMERIC_STRINGS = [
    *"07 2021.0 2.021e3 +5 -0.9 1. .5 1.e2 . - e5 1e 1,5 abc NaN Infinity 5d 0x10 ٣ 1_0".split(),
    *"32767.9 32768 -32768.9 -32769 2147483648 9007199254740993.0 9.223372036854775807e18".split(),
    *"9223372036854775808 -9223372036854775808.9 1.005 -1.005 1.00499 0e99 1e-400 1e400".split(),
    *["", " ", " 1 ", "\t1\n", "1 1", "9999999999999999.994", "9999999999999999.995"],
    *[
        "0." + "9" * 45,
        "9" * 45 + "e-44",
        "1.004" + "9" * 45,
        "0" * 50 + "12.5",
        "9" * 19 + ".9",
    ],
]


def parse_exact_value(text: str, data_type: str) -> int | Decimal | float | None:
    if not re.fullmatch(
        r"\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*", text, flags=re.ASCII
    ):
        return None
    if data_type == "double":
        return float(text) if math.isfinite(float(text)) else None
    value = Fraction(Decimal(text.strip()))
    if data_type == MONEY:
        cents = int(abs(value) * 100 + Fraction(1, 2)) * (-1 if value < 0 else 1)
        return Decimal(cents) / 100 if abs(cents) < 10**18 else None
    limit = 2 ** (INTEGER_BITS[data_type] - 1)
    return int(value) if -limit <= int(value) < limit else None


def evaluate(spark, inputs: list, expression: str) -> dict:
    return dict(
        make_df(spark, text=inputs)
        .repartition(2)
        .selectExpr("text", expression)
        .collect()
    )


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("kind", [*INTEGER_BITS, MONEY, "double"])
def test_parse_number_matches_exact_arithmetic(spark, configure, kind, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    rng = random.Random(1)
    fuzz_inputs = [
        "".join(rng.choices("0015999..e-+ ", k=rng.randint(1, 6))) for _ in range(3000)
    ]
    number_formats = itertools.product((1, 18, 25), (2, 19), (-25, -9, 0))
    boundary_inputs = [
        f"{'9' * int_digits}.{'9' * frac_digits}e{exponent}"
        for int_digits, frac_digits, exponent in number_formats
    ]
    inputs = NUMERIC_STRINGS + fuzz_inputs + boundary_inputs
    expected = {text: parse_exact_value(text, kind) for text in inputs}
    assert evaluate(spark, inputs, parse_number_sql("text", kind)) == expected


@pytest.mark.parametrize("kind", ["bigint", MONEY])
def test_extreme_exponents_do_not_fail_or_hang(spark, kind):
    expected = {
        "1e-999999999": 0,
        "1e-99999999999": 0,
        "0e999999999": 0,
        "1e999999999": None,
    }
    assert evaluate(spark, list(expected), parse_number_sql("text", kind)) == expected


def test_is_negative_checks_sign_before_rounding(spark):
    expected = {
        "-1e-400": True,
        " -.001": True,
        "-0.0": False,
        "-0e1": False,
        "-1,5": False,
    }
    assert evaluate(spark, list(expected), is_negative_sql("text")) == expected


def test_leading_integer(spark):
    expected = {
        "2021-05": 2021,
        " 2021": 202,
        "01": 1,
        "-7": -7,
        "1.0": None,
        "2.021e3": None,
    }
    assert evaluate(spark, list(expected), leading_integer_sql("text")) == expected


def test_affirmative_answers(spark):
    affirmative = ["1", "1.0", "0.999", " x ", "si", "Verdadero"]
    non_affirmative = ["SÍ", "1.005", "2", "", None]
    expected = dict.fromkeys(affirmative, True) | dict.fromkeys(non_affirmative, False)
    assert (
        evaluate(spark, affirmative + non_affirmative, is_affirmative_sql("text"))
        == expected
    )


def test_digest_distinguishes_nulls_empty_strings_and_column_boundaries(spark):
    left, right = zip(
        *itertools.product([None, "", "a", "aa", "ÿ", "þ", "�"], repeat=2)
    )
    pairs_df = make_df(spark, left=list(left) * 2, right=list(right) * 2).repartition(2)
    assert pairs_df.select(digest(["left", "right"])).distinct().count() == len(left)


def test_place_code_truncates_long_codes_only_when_requested(spark):
    codes = [place_code("a", "b", "c", cut=truncate) for truncate in (True, False)]
    assert make_df(spark, a=[5], b=[1], c=[103]).select(*codes).first() == (
        "050110",
        "0501103",
    )


def test_literal_sql_escapes_quotes_and_backslashes(spark):
    text = "it's a \\ `name`"
    assert spark.range(1).select(expr(literal_sql(text))).first()[0] == text
