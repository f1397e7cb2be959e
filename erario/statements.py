"""Reference SQL statements for validating query results with DuckDB.

Each package keeps its statements in a ``sql`` folder. A ``-- uses: a, b`` line declares the other
statements that a file reads as tables, and the ``number(column AS type)`` macro leniently parses
text as a number of that type.
"""

from __future__ import annotations

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
_NUMBER_PATTERN = r"\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*"


def _expand_number_macro(shorthand: re.Match) -> str:
    column, sql_type = shorthand.groups()
    cast_expr = {
        "double": f"try_cast({column} AS double)",
        "money": f"try_cast({column} AS decimal(18, 2))",
    }.get(
        sql_type,
        f"try_cast(trunc(try_cast({column} AS decimal(38, 12))) AS {sql_type})",
    )
    return f"CASE WHEN regexp_full_match({column}, '{_NUMBER_PATTERN}') THEN {cast_expr} END"


def _load_sql(name: str) -> str:
    return re.sub(
        r"\bnumber\((\w+) AS (\w+)\)",
        _expand_number_macro,
        _SQL_FILES[name].read_text(encoding="utf-8"),
    )


def _resolve_dependency_order(name: str) -> list[str]:
    order = []
    for line in re.findall(r"^-- uses: (.*)$", _load_sql(name), flags=re.MULTILINE):
        for dependency in line.split(", "):
            order += _resolve_dependency_order(dependency)
    return list(dict.fromkeys([*order, name]))


def has_statement(name: str) -> bool:
    return name in _SQL_FILES


def build_statement(name: str) -> str:
    """Build one query over the source tables, with the statement and its dependencies as CTEs."""
    ctes = [
        f"{cte_name} AS MATERIALIZED (\n{_load_sql(cte_name)})"
        for cte_name in _resolve_dependency_order(name)
    ]
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
