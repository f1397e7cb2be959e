"""Build the star schema's dimensions and facts from their dependencies and write them."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import col, count_if

from erario.operators.joins import broadcast_hot_keys_join, salted_join
from erario.operators.reshape import union_tables
from erario.operators.survivors import find_duplicate_keys
from erario.schemas import BRONZE_TABLES, LANDED_EDITIONS, SURVEY_TABLES
from erario.silver import dimensions, facts, stage, units
from erario.silver.dimensions import CLASSIFIERS
from erario.silver.surveys import ANSWER_COLUMNS, Filings
from erario.silver.units import UnitMode
from erario.sources.layer import Layer
from erario.sources.published import Build, get_checksums
from erario.sources.tables import Tables, run_concurrently
from erario.sources.workspace import (
    fits_broadcast,
    materialize,
    materialize_for_size_check,
)

log = logging.getLogger(__name__)

CLASSIFIER_TABLES = {name: f"dim_{name}" for name in CLASSIFIERS} | {
    "generica": "dim_generic_class",
    "especifica": "dim_specific_class",
}

# Maps each published dimension to its (natural key, surrogate key).
DIMENSION_KEYS = {
    "dim_time": (("anio", "mes"), "id_tiempo"),
    "dim_unit": (("sec_ejec",), "id_ejecutora"),
    "dim_place": (dimensions.PLACE_KEY, "id_ubigeo"),
    "dim_survey_value": (ANSWER_COLUMNS, "id_pregunta"),
    "dim_tax_year": (("ano_aplicacion",), "id_anio_aplicacion"),
    "dim_tax_form": (("formulario_id",), "id_formulario"),
    "dim_tax_question": (("formulario_id", "pregunta_id"), "id_pregunta"),
    **{
        table: (CLASSIFIERS[name], f"id_{name}")
        for name, table in CLASSIFIER_TABLES.items()
    },
}
FACT_TABLES = (
    facts.INCOME_FACT.name,
    facts.TAX_ANSWERS_FACT.name,
    facts.SURVEY_FACT.name,
)
PUBLISHED_TABLES = (*DIMENSION_KEYS, *FACT_TABLES)

_EDITION_SOURCES = (*SURVEY_TABLES, LANDED_EDITIONS)
_UNIT_SOURCES = ("income_lines", "tax_offices", "tax_answers", "mode")

# Dependencies of each published table: stage tables, dimensions, the unit mode and the lookup.
SOURCES = {
    "dim_time": ("income_lines", "tax_years", *_EDITION_SOURCES),
    "dim_unit": (*_UNIT_SOURCES, "unit_categories"),
    "dim_place": ("income_lines", "tax_offices", *_EDITION_SOURCES),
    "dim_survey_value": _EDITION_SOURCES,
    "dim_tax_year": ("tax_years",),
    "dim_tax_form": ("tax_forms",),
    "dim_tax_question": ("tax_questions", "tax_forms"),
    **dict.fromkeys(CLASSIFIER_TABLES.values(), ("income_lines",)),
    "fact_income": (
        "income_lines",
        "unit_keys",
        "dim_place",
        *CLASSIFIER_TABLES.values(),
    ),
    "fact_tax_answers": (
        "tax_answers",
        "unit_keys",
        "dim_tax_year",
        "dim_tax_form",
        "dim_tax_question",
    ),
    "fact_survey": (*_EDITION_SOURCES, "dim_place", "dim_survey_value"),
}


class StarSchema(Tables):
    """Dimensions and facts over stage tables, each built on demand along with its dependencies.

    Only legacy mode uses the ``unit_categories`` table of ``lookups``.
    """

    def __init__(self, stage_tables: Tables, lookups: Tables, mode: UnitMode | str):
        self.mode = UnitMode(mode)
        self.stage = stage_tables
        self._editions = stage_tables.only(_EDITION_SOURCES)
        self._lookups = lookups
        super().__init__(
            stage_tables.spark,
            {
                "dim_time": self._time,
                "dim_unit": self._unit,
                "dim_place": self._place,
                "dim_survey_value": lambda: dimensions.build_survey_value_dimension(
                    self["answers"]
                ),
                "dim_tax_year": lambda: dimensions.build_tax_year_dimension(
                    self.stage["tax_years"]
                ),
                "dim_tax_form": lambda: dimensions.build_tax_form_dimension(
                    self.stage["tax_forms"]
                ),
                "dim_tax_question": self._tax_question,
                **{
                    table: partial(self._classifier, name)
                    for name, table in CLASSIFIER_TABLES.items()
                },
                "fact_income": lambda: facts.INCOME_FACT.rows(self["keyed_income"]),
                "fact_tax_answers": self._fact_tax_answers,
                "fact_survey": self._fact_survey,
                # Intermediate tables, which are not published.
                "income_members": self._income_members,
                "classifiers": self._classifiers,
                "units": self._units,
                "unit_keys": self._unit_keys,
                "keyed_income": self._keyed_income,
                "keyed_tax_answers": self._keyed_tax_answers,
                "keyed_filings": lambda: facts.with_filing_keys(
                    self._filing_rows(), self["dim_place"]
                ),
                "answers": lambda: dimensions.count_survey_values(self._filings),
                "survey_answers": self._survey_answers,
            },
        )

    def survey_answers_with(self, dimension_df: DataFrame) -> DataFrame:
        """Join survey answers to ``dimension_df``. The join key is skewed toward yes/no variants."""
        answers_df = self["survey_answers"]
        counts_df = self["answers"]
        return broadcast_hot_keys_join(
            answers_df, dimension_df, ANSWER_COLUMNS, counts=counts_df
        )

    def _income_members(self) -> DataFrame:
        """Return the income rows used to build dimensions, where duplicates are harmless."""
        return self.stage["income_lines"]

    def _income_rows(self) -> DataFrame:
        """Return the source rows for the income fact.

        This method, ``_answer_rows`` and ``_filing_rows`` must all return deduplicated rows.
        """
        return self.stage["income_lines"]

    def _answer_rows(self) -> DataFrame:
        return self.stage["tax_answers"]

    def _filing_rows(self) -> DataFrame:
        return self._filings.rows

    @cached_property
    def _filings(self) -> Filings:
        return Filings.of(self._editions)

    def _time(self) -> DataFrame:
        years_df, *_ = self.stage.fetch("tax_years", "income_lines", *self._editions)
        return dimensions.build_time_dimension(
            self["income_members"], years_df, self._filings
        )

    def _place(self) -> DataFrame:
        offices_df, *_ = self.stage.fetch(
            "tax_offices", "income_lines", *self._editions
        )
        return dimensions.build_place_dimension(
            self["income_members"], offices_df, self._filings
        )

    def _tax_question(self) -> DataFrame:
        return dimensions.build_tax_question_dimension(
            self.stage["tax_questions"], self["dim_tax_form"]
        )

    def _classifiers(self) -> DataFrame:
        return dimensions.build_classifier_members(
            self["income_members"], list(CLASSIFIERS)
        )

    def _classifier(self, name: str) -> DataFrame:
        return dimensions.build_classifier_dimension(self["classifiers"], name)

    def _units(self) -> DataFrame:
        tax_dfs = self.stage.fetch("tax_offices", "tax_answers")
        units_df = units.consolidate_units(self["income_members"], *tax_dfs)
        return (
            materialize(units_df, "units") if self.mode is UnitMode.REMAP else units_df
        )

    def _unit(self) -> DataFrame:
        if self.mode is not UnitMode.LEGACY:
            return units.build_unit_dimension_by_name(self["units"])
        categories_df = units.resolve_unit_categories(self._lookups["unit_categories"])
        return units.build_unit_dimension(self["units"], categories_df)

    def _unit_keys(self) -> DataFrame:
        """Map each unit code to the surrogate key used by its fact rows.

        Unit names are left out so that only the size of the keys decides if facts need a shuffle.
        """
        keys_df = self["dim_unit"]
        if self.mode is UnitMode.REMAP:
            keys_by_name_df = keys_df.select("ejecutora_nombre", "id_ejecutora")
            keys_df = salted_join(self["units"], keys_by_name_df, ["ejecutora_nombre"])
        return materialize_for_size_check(
            keys_df.select("sec_ejec", "id_ejecutora"), "unit-keys"
        )

    def _with_unit(self, keyed_df: DataFrame, stage_table: str) -> DataFrame:
        """Add the unit surrogate key. This join may shuffle, so it runs last, on narrow rows."""
        return salted_join(
            keyed_df, self["unit_keys"], ["sec_ejec"], probe=self.stage[stage_table]
        )

    def _keyed_income(self) -> DataFrame:
        table_names = [CLASSIFIER_TABLES[name] for name in facts.INCOME_CLASSIFIERS]
        _, places_df, *classifier_dfs = self.fetch(
            "unit_keys", "dim_place", *table_names
        )
        classifiers_by_name = dict(zip(facts.INCOME_CLASSIFIERS, classifier_dfs))
        keyed_df = facts.with_income_keys(
            self._income_rows(), places_df, classifiers_by_name
        )
        return self._with_unit(keyed_df, "income_lines")

    def _keyed_tax_answers(self) -> DataFrame:
        _, *dim_dfs = self.fetch(
            "unit_keys", "dim_tax_year", "dim_tax_form", "dim_tax_question"
        )
        return self._with_unit(
            facts.with_tax_answer_keys(self._answer_rows(), *dim_dfs), "tax_answers"
        )

    def _fact_tax_answers(self) -> DataFrame:
        """Build the tax answers fact, materializing it if ``dim_unit`` is too large to broadcast.

        In that case, a join to ``dim_unit`` first scans the fact for hot keys.
        """
        fact_df = facts.TAX_ANSWERS_FACT.rows(self["keyed_tax_answers"])
        return (
            fact_df
            if fits_broadcast(self["dim_unit"])
            else materialize(fact_df, "tax-fact")
        )

    def _survey_answers(self) -> DataFrame:
        return facts.unpivot_survey_answers(
            self["keyed_filings"], self._filings.questions
        )

    def _fact_survey(self) -> DataFrame:
        _, dimension_df = self.fetch("survey_answers", "dim_survey_value")
        return self.survey_answers_with(dimension_df).select(*facts.SURVEY_FACT.columns)


class DirectStarSchema(StarSchema):
    """A star schema built directly from bronze, for ad hoc use without persisted stage tables.

    Only the fact inputs are deduplicated, since duplicates do not affect the dimensions.
    """

    def __init__(self, bronze: Tables, mode: UnitMode | str):
        super().__init__(
            bronze.only(BRONZE_TABLES).each(stage.clean_table), bronze, mode
        )

    def _income_rows(self) -> DataFrame:
        return stage.deduplicate_without_names(super()._income_rows())

    def _answer_rows(self) -> DataFrame:
        return super()._answer_rows().distinct()

    def _filing_rows(self) -> DataFrame:
        return super()._filing_rows().distinct()


class IncomeStarSchema(DirectStarSchema):
    """A star schema for ad hoc income queries; the income dimensions share one scan of bronze.

    ``only_units`` is a predicate on the unit dimension. It restricts the income fact to lines with
    the matching units' own codes before any shuffle. Dimensions and their keys are not filtered.
    """

    def __init__(
        self, bronze: Tables, mode: UnitMode | str, only_units: Column | None = None
    ):
        super().__init__(bronze, mode)
        self._bronze = bronze
        self._only_units = only_units

    def _income_members(self) -> DataFrame:
        return stage.get_distinct_income_groups(
            self._bronze["income_lines"], dimensions.INCOME_COLUMN_GROUPS
        )

    def _income_rows(self) -> DataFrame:
        lines_df = self.stage["income_lines"]
        if self._only_units is not None:
            codes_df = materialize_for_size_check(
                self["dim_unit"].filter(self._only_units).select("sec_ejec")
            )
            lines_df = salted_join(lines_df, codes_df, ["sec_ejec"], "left_semi")
        return stage.deduplicate_without_names(lines_df)


def check_unique_keys(tables: Tables) -> None:
    """Raise if a dimension has duplicate natural or surrogate keys, which would fan out facts."""

    def select_keys(name: str) -> DataFrame:
        natural_key, surrogate_key = DIMENSION_KEYS[name]
        keys_sql = f"array(to_json(struct({', '.join(natural_key)})), to_json(struct({surrogate_key})))"
        return tables[name].selectExpr(
            f"'{name}' AS dimension", f"explode({keys_sql}) AS key"
        )

    keys_df = union_tables(map(select_keys, tables.only(DIMENSION_KEYS)))
    duplicate = find_duplicate_keys(keys_df, ["dimension", "key"]).first()
    if duplicate:
        raise ValueError(
            f"{duplicate.dimension} holds the key {duplicate.key} {duplicate.rows} times"
        )


def write_fact(
    fact: facts.FactSpec, keyed_df: DataFrame, layer: Layer | Build
) -> dict[str, int]:
    """Write a fact keyed by unit and return its dropped-row counts, observed in the same pass.

    ``lost_to_unit_mode`` counts rows missing only their unit key, as happens in drop mode.
    """
    is_unit_dropped = col("sec_ejec").isNotNull() & col("id_ejecutora").isNull()
    observation = Observation()
    observed_df = keyed_df.observe(
        observation,
        count_if(fact.is_lost()).alias("lost"),
        count_if(is_unit_dropped & ~fact.is_lost(apart_from=["unit"])).alias(
            "lost_to_unit_mode"
        ),
    )
    layer.write(fact.name, fact.rows(observed_df))
    metrics = observation.get
    level = logging.WARNING if metrics["lost_to_unit_mode"] else logging.INFO
    message = "%s loses %d staged rows, %d of them to the unit mode"
    log.log(level, message, fact.name, metrics["lost"], metrics["lost_to_unit_mode"])
    return metrics


def write_star(star: StarSchema, inputs: Mapping[str, object], build: Build) -> None:
    """Write the dimensions, validate their keys, and then write the facts that reference them.

    ``inputs`` holds fingerprints of the stage tables and the lookup. Up-to-date tables are skipped.
    """
    fingerprints = {**inputs, "mode": star.mode.value}

    def is_stale(name: str) -> bool:
        return build.is_due(
            name, {source: fingerprints.get(source) for source in SOURCES[name]}
        )

    stale_dimensions = list(filter(is_stale, DIMENSION_KEYS))
    run_concurrently(
        star.spark, lambda name: build.write(name, star[name]), stale_dimensions
    )
    for name in DIMENSION_KEYS:
        star.provide(name, build.read(name))
    if stale_dimensions:
        check_unique_keys(star.only(stale_dimensions))

    fingerprints |= get_checksums(build.entries)
    # In remap mode, codes missing from the dimension still map to one of its units.
    remap_sources = _UNIT_SOURCES if star.mode is UnitMode.REMAP else ()
    fingerprints["unit_keys"] = [
        fingerprints.get(source) for source in ("dim_unit", *remap_sources)
    ]
    writers = {
        "fact_income": lambda: write_fact(
            facts.INCOME_FACT, star["keyed_income"], build
        ),
        "fact_tax_answers": lambda: write_fact(
            facts.TAX_ANSWERS_FACT, star["keyed_tax_answers"], build
        ),
        "fact_survey": lambda: build.write("fact_survey", star["fact_survey"]),
    }
    run_concurrently(
        star.spark, lambda name: writers[name](), filter(is_stale, writers)
    )
