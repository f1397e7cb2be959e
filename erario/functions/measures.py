"""Business measures shared by marts, reports and streams."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, try_divide

from erario.functions.numbers import MONEY, parse_number_sql
from erario.functions.text import literal_sql

# Values that mean "yes" in the municipal survey, trimmed and uppercased.
AFFIRMATIVE_WORDS = ("SI", "X", "TRUE", "VERDADERO", "S")


def money_sum(column: Column | str) -> Column:
    return F.sum(column).cast(MONEY)


def amount_sums() -> list[Column]:
    """Return exact sums of opening budget, modified budget and collections, keeping column names."""
    return [
        F.sum("monto_pia").alias("monto_pia"),
        F.sum("monto_pim").alias("monto_pim"),
        money_sum("monto_recaudado").alias("monto_recaudado"),
    ]


def ratio(numerator: str, denominator: str) -> Column:
    """Divide two columns in double precision, returning null if the denominator is zero."""
    return try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def execution_ratio() -> Column:
    """Return the collected amount as a fraction of the modified budget."""
    return ratio("monto_recaudado", "monto_pim")


def collection_gap() -> Column:
    """Return the modified budget minus the collected amount."""
    return (col("monto_pim") - col("monto_recaudado")).cast(MONEY)


def percent(
    numerator: Column | str, denominator: Column | str, *, if_empty: float
) -> Column:
    numerator = col(numerator) if isinstance(numerator, str) else numerator
    return coalesce(try_divide(numerator * 100.0, denominator), lit(float(if_empty)))


def answer_value() -> Column:
    """Return a property-tax answer's decimal value, falling back to its integer value."""
    return coalesce("respuesta_decimal", col("respuesta_entero").cast(MONEY))


def is_affirmative_sql(expr: str) -> str:
    """Return SQL that checks if a survey answer is an affirmative word or rounds to 1.00."""
    words_sql = ", ".join(map(literal_sql, AFFIRMATIVE_WORDS))
    return f"coalesce(upper(trim({expr})) IN ({words_sql}) OR {parse_number_sql(expr, MONEY)} = 1, false)"
