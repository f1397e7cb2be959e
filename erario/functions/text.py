"""Expression helpers for strings, codes and null handling."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    greatest,
    length,
    lit,
    lpad,
    trim,
    upper,
)


def quote_identifier(name: str) -> str:
    """Quote a column name so Spark treats it literally, including dots and spaces."""
    return "`" + name.replace("`", "``") + "`"


def literal_sql(value: int | str) -> str:
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(value)


def value_at_sql(values: Iterable[str], index: str) -> str:
    """Return SQL that selects the string at a zero-based ``index`` in ``values``."""
    return (
        f"CAST(array({', '.join(map(literal_sql, values))}) AS array<string>)[{index}]"
    )


def normalise_text(text: Column | str) -> Column:
    """Trim surrounding spaces and convert to uppercase."""
    return upper(trim(text))


def any_null(*columns: str) -> Column:
    """Return a predicate that is true if any of the columns is null.

    This is deliberately a single predicate. Spark splits ``a IS NOT NULL AND b IS NOT NULL``
    and pushes each condition down below type repair, causing each column to be parsed again.
    """
    return expr(
        f"greatest(false, {', '.join(f'{quote_identifier(name)} IS NULL' for name in columns)})"
    )


def digest(columns: Sequence[str]) -> Column:
    """Return a 32-byte SHA-256 hash of the columns for comparing rows by value.

    The null marker and separator bytes never occur in UTF-8, so the hash input is unambiguous.
    """
    values_sql = ", ".join(
        f"coalesce(string({quote_identifier(name)}), string(X'FE'))" for name in columns
    )
    return expr(f"unhex(sha2(concat_ws(string(X'FF'), {values_sql}), 256))")


def pack_columns(columns: Sequence[str]) -> Column:
    """Pack the columns into a string array so downstream plans do not grow with the column count.

    The identity lambda excludes this projection from whole-stage code generation, where a
    hundred columns would make the generated method too large for the JVM to compile.
    """
    values_sql = ", ".join(f"string({quote_identifier(name)})" for name in columns)
    return expr(f"transform(CAST(array({values_sql}) AS array<string>), cell -> cell)")


def place_code(department: str, province: str, district: str, *, cut: bool) -> Column:
    """Build the ubigeo by concatenating the three codes, each zero-padded to two characters.

    If ``cut`` is true, longer codes are truncated to two characters, giving the fixed width that
    reports expect. Otherwise they are left intact so they cannot collide with another location.
    """
    codes = [col(name).cast("string") for name in (department, province, district)]
    widths = [lit(2) if cut else greatest(length(code), lit(2)) for code in codes]
    return concat(*[lpad(code, width, "0") for code, width in zip(codes, widths)])
