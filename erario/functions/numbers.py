"""Parse loosely formatted numeric strings exactly and without raising errors.

A number is an optional sign, ASCII digits with an optional decimal point, and an optional exponent,
with any surrounding whitespace: ``07``, ``2021.0`` and ``2.021e3`` are all valid. Spark's casts are
more permissive (``5d``, ``NaN``, non-ASCII digits) and incur the cost of an exception for every
rejected value, so each cast here is guarded by a format check.
"""

from __future__ import annotations

MONEY = "decimal(18,2)"
MONEY_TOTAL = "decimal(38,2)"

_NUMBER_PATTERN = (
    r"r'\A\s*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\s*+\z'"
)
_NEGATIVE_PATTERN = r"r'\A\s*+-[0.]*+[1-9]'"
_PADDED_INTEGER_PATTERN = r"r'\A *+[+-]?[0-9]++ *+\z'"

# Decimal casts reject 0e99 and cannot handle 1e-999999999; both are zero in every target type.
_ZERO_OR_UNDERFLOW_PATTERN = r"(?s)\A(?:[^1-9eE]*+[eE]|[^eE]*+[eE]-0*+[0-9]{6}).*"
# A digit after 19 nines exceeds every target type's precision, but could cause a rounding carry.
_ROUNDING_CARRY_PATTERN = r"((?:9\.?){19})[0-9]"


def is_number_sql(expr: str) -> str:
    return f"({expr} RLIKE {_NUMBER_PATTERN})"


def is_negative_sql(expr: str) -> str:
    """Return SQL that checks for a negative number of any magnitude."""
    return f"({expr} RLIKE {_NEGATIVE_PATTERN} AND {is_number_sql(expr)})"


def parse_number_sql(expr: str, data_type: str) -> str:
    """Return SQL that parses ``expr`` as ``data_type``, yielding null if invalid or out of range.

    Integer types truncate toward zero and money rounds half away from zero. Neither uses an
    intermediate double, so 64-bit codes keep full precision.
    """
    if data_type == "double":
        value = f"CAST({expr} AS double)"
        is_finite = f"abs({value}) < CAST('Infinity' AS double)"
        return f"CASE WHEN {is_number_sql(expr)} THEN CASE WHEN {is_finite} THEN {value} END END"
    sanitised = f"regexp_replace({expr}, r'{_ZERO_OR_UNDERFLOW_PATTERN}|{_ROUNDING_CARRY_PATTERN}', r'$1\\0')"
    if data_type == MONEY:
        amount = (
            f"IF(contains({expr}, 'e') OR contains({expr}, 'E'), {sanitised}, {expr})"
        )
        return f"CASE WHEN {is_number_sql(expr)} THEN try_cast({amount} AS {MONEY}) END"
    decimal_value = f"try_cast({sanitised} AS decimal(38,19))"
    is_all_digits = f"{expr} <> '' AND trim(LEADING '0123456789' FROM {expr}) = ''"
    return (
        f"try_cast(CASE WHEN {is_all_digits} THEN try_cast({expr} AS bigint)"
        f" WHEN {is_number_sql(expr)} THEN try_cast({decimal_value} AS bigint) END AS {data_type})"
    )


def leading_integer_sql(expr: str) -> str:
    """Return SQL that parses the first four characters as an integer: ``2021-05`` yields 2021."""
    prefix = f"left({expr}, 4)"
    return f"CASE WHEN {prefix} RLIKE {_PADDED_INTEGER_PATTERN} THEN CAST({prefix} AS int) END"
