from __future__ import annotations

import pytest

from erario.operators import repeats
from erario.schemas import INCOME_LINES
from erario.silver import dimensions, stage
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    make_income_line,
    measure_shuffle,
    make_tables,
    make_string_df,
)

pytestmark = pytest.mark.usefixtures("nothing_is_small")


def test_staging_shuffles_only_duplicate_lines(spark):
    lines = [make_income_line(monto_pia=str(i)) for i in range(1000)]
    lines += [
        make_income_line(monto_pia=f"{i}.0", module_name="other") for i in range(10)
    ]
    staged_df = stage.build_stage_table("income_lines", make_string_df(spark, lines))
    assert measure_shuffle(staged_df, "shuffleRecordsWritten") <= 20
    assert_same_rows(staged_df.select("monto_pia"), [(i,) for i in range(1000)])


def test_staging_keeps_lines_that_differ_in_any_column(spark):
    line = make_income_line()
    lines = [
        line,
        line,
        *({**line, name: f"{line[name]}2"} for name in INCOME_LINES.columns),
    ]
    assert (
        stage.build_stage_table("income_lines", make_string_df(spark, lines)).count()
        == 37
    )


def test_stage_report_does_not_shuffle_non_municipal_lines(spark):
    lines = [
        make_income_line(ejecutora_nombre="MINISTERIO", monto_pia=str(i))
        for i in range(1000)
    ]
    raw_df = make_string_df(spark, lines + lines[:5])
    bronze = make_tables(spark, income_lines=raw_df)
    report = stage.build_stage_report(bronze, bronze.each(stage.build_stage_table))
    assert measure_shuffle(report, "shuffleRecordsWritten") < 500
    assert_same_rows(report, [("income_lines", 1005, 5, 1000, 0)])


@pytest.mark.parametrize("words", [1, repeats.FILTER_WORDS])
def test_deduplication_is_exact_with_hash_collisions_and_saturated_filter(
    spark, monkeypatch, words
):
    monkeypatch.setattr(repeats, "FILTER_WORDS", words)
    # Spark's hash skips nulls, so the hashes of the first two rows collide.
    pairs = [(1, None), (None, 1), (None, None), (None, None)]
    pairs += [(i % 400, 0) for i in range(700)]
    df = make_df(spark, **dict(zip(["a.b", "c d"], map(list, zip(*pairs)))))
    deduplicated_df = repeats.deduplicate_rows(df)
    assert deduplicated_df.schema == df.schema
    assert_same_rows(deduplicated_df, set(pairs))
    assert repeats.deduplicate_rows(df.limit(0)).isEmpty()


def test_dimension_candidates_are_deduplicated_before_sorting(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        dimensions, "materialize", lambda df, _: materialized.append(df) or df
    )
    lines = stage.clean_table(
        "income_lines", make_string_df(spark, [make_income_line()] * 3)
    )
    dimensions.build_classifier_members(lines, ["rubro"])
    assert "HashAggregate" in get_executed_plan(materialized[0]).rpartition("Sort ")[2]
