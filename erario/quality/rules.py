"""Data quality rules. Bronze is untyped, so rules are matched to columns by column name."""

from __future__ import annotations

from dataclasses import dataclass

from erario.functions.numbers import (
    is_negative_sql,
    leading_integer_sql,
    parse_number_sql,
)
from erario.functions.text import literal_sql

CRITERIA = (
    "accuracy",
    "completeness",
    "consistency",
    "integrity",
    "reasonableness",
    "timeliness",
    "uniqueness",
    "validity",
)

# Lowercase substrings used to infer a column's role from its name.
NUMERIC_NAME_KEYWORDS = "monto pia pim recaudado importe saldo anio año ano mes cod sec rubro pliego".split()
YEAR_NAME_KEYWORDS = "anio año ano year".split()
CODE_NAME_KEYWORDS = "cod rubro pliego sector tipo".split()
IDENTIFIER_NAME_KEYWORDS = "id codigo ubigeo sec_ejec ccdd ccpp ccdi".split()

# Thresholds and inclusive ranges for the quality criteria.
PASS_SCORE = 70
OPTIONAL_NULL_PERCENT = 85
MAX_WORST_COLUMNS = 7
OUTLIER_STDDEVS = 3
MIN_VALUES_FOR_OUTLIERS = 3
MAX_SCORED_NUMERIC_COLUMNS = 10
MAX_VIOLATION_SAMPLES = 5
WELL_FORMED_YEARS = (1900, 2100)
TIMELY_YEARS = (2000, 2030)
PLACE_CODE_RANGES = {"ccdd": (1, 25), "ccpp": (1, 99), "ccdi": (1, 99)}


@dataclass(frozen=True)
class ColumnRole:
    """A predicate that matches a lowercased column name to keywords, by substring or exactly."""

    pieces: tuple[str, ...]
    whole: bool = False

    def __call__(self, column: str) -> bool:
        name = column.lower()
        return any(
            keyword == name if self.whole else keyword in name
            for keyword in self.pieces
        )

    def sql(self, column: str) -> str:
        """Return the equivalent SQL predicate, for column names stored as values in ``column``."""
        func = "equal_null" if self.whole else "contains"
        conditions = (
            f"{func}(lower({column}), {literal_sql(keyword)})"
            for keyword in self.pieces
        )
        return f"({' OR '.join(conditions)})"


def name_contains(keywords: list[str]) -> ColumnRole:
    return ColumnRole(tuple(keywords))


def name_is(name: str) -> ColumnRole:
    return ColumnRole((name,), whole=True)


is_numeric = name_contains(NUMERIC_NAME_KEYWORDS)
is_year = name_contains(YEAR_NAME_KEYWORDS)
is_code = name_contains(CODE_NAME_KEYWORDS)
is_identifier = name_contains(IDENTIFIER_NAME_KEYWORDS)


def leading_int_in_range_sql(text_sql: str, bounds: tuple[int, int]) -> str:
    """Return SQL that checks a string's leading integer is within bounds (null if it has none)."""
    return f"({leading_integer_sql(text_sql)} BETWEEN {bounds[0]} AND {bounds[1]})"


@dataclass(frozen=True)
class Rule:
    """A SQL condition that every non-null ``value`` should satisfy in columns matching ``role``."""

    criterion: str
    check_name: str
    role: ColumnRole
    condition: str
    only_when_broken: bool = False


_WELL_FORMED_YEAR = leading_int_in_range_sql("value", WELL_FORMED_YEARS)
_TIMELY_YEAR = leading_int_in_range_sql("value", TIMELY_YEARS)

VALUE_RULES = (
    Rule("consistency", "year", is_year, _WELL_FORMED_YEAR),
    *[
        Rule(
            "consistency",
            "code_range",
            name_is(name),
            leading_int_in_range_sql("value", bounds),
        )
        for name, bounds in PLACE_CODE_RANGES.items()
    ],
    Rule(
        "reasonableness", "not_negative", is_numeric, f"NOT {is_negative_sql('value')}"
    ),
    Rule(
        "reasonableness",
        "not_blank",
        is_code,
        "trim(value) <> ''",
        only_when_broken=True,
    ),
    Rule("reasonableness", "year_range", is_year, _TIMELY_YEAR),
    Rule("timeliness", "year_range", is_year, _TIMELY_YEAR),
    Rule(
        "validity",
        "numeric",
        is_numeric,
        f"{parse_number_sql('value', 'double')} IS NOT NULL",
    ),
    Rule(
        "validity",
        "ubigeo",
        name_contains(["ubigeo"]),
        r"value RLIKE r'\A[0-9]{1,6}\z'",
    ),
    Rule("validity", "year", is_year, _WELL_FORMED_YEAR),
)


def get_rules_for_criteria(*criteria: str) -> list[Rule]:
    return [rule for rule in VALUE_RULES if rule.criterion in criteria]
