from __future__ import annotations

import random
import statistics

import pytest
from pyspark.sql.functions import desc, spark_partition_id

from erario.operators import joins
from erario.operators.components import connected_components
from erario.operators.hierarchy import find_ancestors
from erario.operators.joins import lookup, broadcast_hot_keys_join, salted_join
from erario.operators.numbering import with_row_number, top_n
from erario.operators.ranking import exact_medians, with_rank
from erario.operators.repair import conform_to_spec, find_rejected_rows, repair
from erario.operators.survivors import min_row_per_key
from erario.schemas import TableSpec
from erario.sources.workspace import materialize
from tests.support import (
    assert_same_rows,
    get_executed_plan,
    make_df,
    rows,
    make_string_df,
)

SPEC = TableSpec(
    {"anio": "smallint", "total": "bigint", "note": "string"},
    defaults={"total": 0, "note": ""},
)


def make_skewed_df(spark, num_rows: int):
    """Return a DataFrame in which a third of the rows have key 0."""
    return spark.range(num_rows, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, 0, id) AS key"
    )


def test_repair_matches_names_fills_defaults_and_keeps_extra_columns(spark):
    raw_df = make_string_df(spark, [{"AÑO": "2.021e3", "Total": "x", "a.b c": " 1 "}])
    repaired_df = repair(conform_to_spec(raw_df, SPEC), SPEC)
    assert repaired_df.first().asDict() == {
        "anio": 2021,
        "total": 0,
        "a.b c": " 1 ",
        "note": "",
    }


def test_rejected_rows_list_invalid_columns(spark):
    raw_df = make_df(
        spark, anio=["2021.9", "99999", None, " "], total=["1", "1,5", None, "1"]
    )
    expected = [(" ", "1", ["anio"]), ("99999", "1,5", ["anio", "total"])]
    assert rows(find_rejected_rows(raw_df, SPEC)) == expected


def test_min_row_per_key_selects_one_whole_row_with_nulls_last(spark):
    df = make_df(
        spark, key=[1, 1, 1, 2], a=[None, "b", "b", None], b=["a", None, "z", None]
    )
    assert rows(min_row_per_key(df, ["key"], ["a", "b"])) == [
        (1, "b", "z"),
        (2, None, None),
    ]


@pytest.mark.usefixtures("any_size")
def test_row_numbers_are_consecutive_and_restart_per_group(spark):
    values = random.Random(1).sample(range(10**6), 600)
    groups = [("hot", "hot", "cold", None)[value % 4] for value in values]
    df = make_df(spark, group=groups, value=values).repartition(5)
    expected = [
        (
            group,
            value,
            1 + sum(g == group and v > value for g, v in zip(groups, values)),
        )
        for group, value in zip(groups, values)
    ]
    assert_same_rows(with_row_number(df, "n", [desc("value")], ["group"]), expected)


@pytest.mark.usefixtures("nothing_is_small")
def test_row_numbering_uses_multiple_tasks_for_large_tables(spark):
    numbered_df = with_row_number(spark.range(5000), "n", ["id"])
    assert numbered_df.filter("n <> id + 1").isEmpty()
    assert len([path for path in numbered_df.inputFiles() if "/ranges-" in path]) > 2


@pytest.mark.usefixtures("any_size")
def test_top_n_returns_up_to_n_numbered_rows(spark):
    assert rows(top_n(spark.range(100, numPartitions=4), 2, [desc("id")])) == [
        (1, 99),
        (2, 98),
    ]
    assert rows(top_n(spark.range(3, numPartitions=3), 9, [desc("id")])) == [
        (1, 2),
        (2, 1),
        (3, 0),
    ]


@pytest.mark.usefixtures("any_size")
def test_ranks_and_medians_with_many_ties(spark):
    rng = random.Random(2)
    values = {
        "tied": [rng.choice([0.0, 0.0, rng.random()]) for _ in range(200)],
        "odd": [3.0, 1.0, None, 2.0],
        "even": [1.0, 4.0],
        "empty": [None],
    }
    pairs = [(group, value) for group in values for value in values[group]]
    df = make_df(spark, group=[g for g, _ in pairs], value=[v for _, v in pairs])
    non_null = {group: [v for v in values[group] if v is not None] for group in values}

    medians = [
        (g, len(values[g]), statistics.median(v) if v else None)
        for g, v in non_null.items()
    ]
    assert_same_rows(exact_medians(df, "value", ["group"]), medians)
    ranks = [
        (g, v, 1 + sum(other > v for other in non_null[g]))
        for g in non_null
        for v in non_null[g]
    ]
    assert_same_rows(with_rank(df.dropna(), "rank", "value", ["group"]), ranks)


@pytest.mark.usefixtures("any_size")
def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(3)
    chain = rng.sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), (7, 7), (999, 999)]
    edges += [(500, leaf) for leaf in range(400, 500)]
    edges += [(rng.randrange(200, 300), rng.randrange(200, 300)) for _ in range(60)]

    components = {node: {node} for edge in edges for node in edge}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(members))
        for node, members in components.items()
        if node != min(members)
    ]
    edges_df = make_df(spark, one=[a for a, _ in edges], other=[b for _, b in edges])
    assert_same_rows(connected_components(edges_df), expected)


def test_find_ancestors_has_no_depth_limit_and_terminates_on_cycles(spark):
    parents = {node: node - 1 for node in range(1, 130)} | {0: None}
    parents |= {200: 201, 201: 202, 202: 200, 203: 200, 300: 300}
    expected = []
    for node in parents:
        chain = [node]
        while parents[chain[-1]] not in (None, *chain):
            chain.append(parents[chain[-1]])
        expected += [
            (node, ancestor, distance) for distance, ancestor in enumerate(chain)
        ]
    edges_df = make_df(spark, node=list(parents), parent=list(parents.values()))
    assert_same_rows(find_ancestors(edges_df), expected)


def test_small_lookup_uses_broadcast_join(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = materialize(spark.range(100).toDF("key"))
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup(make_skewed_df(spark, 100), lookup_df, ["key"])
    )


@pytest.mark.usefixtures("nothing_is_small")
def test_large_lookup_uses_adaptive_skew_join(spark, configure):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "40",
        }
    )
    lookup_df = materialize(
        spark.range(30_000).selectExpr("id AS key", "id * 2 AS found")
    )
    plan = get_executed_plan(lookup(make_skewed_df(spark, 30_000), lookup_df, ["key"]))
    assert "skew=true" in plan and "Broadcast" not in plan


@pytest.mark.usefixtures("nothing_is_small")
@pytest.mark.parametrize(
    "hot_key, how", [("0", "left"), ("0", "inner"), ("NULL", "left")]
)
def test_salted_join_distributes_hot_key_without_adaptive_execution(
    spark, configure, monkeypatch, hot_key, how
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "40"}
    )
    monkeypatch.setattr(joins, "ROWS_PER_PIECE", 1000)
    facts_df = make_skewed_df(spark, 30_000).selectExpr(
        "id", f"IF(key = 0, {hot_key}, key) AS key"
    )
    lookup_df = spark.range(20_000).selectExpr("id AS key", "id * 2 AS found")
    joined_df = salted_join(facts_df, lookup_df, ["key"], how)
    assert_same_rows(joined_df, facts_df.join(lookup_df, "key", how))
    assert (
        max(
            size
            for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 5000
    )


@pytest.mark.usefixtures("any_size")
def test_broadcast_hot_keys_join_matches_inner_join(spark):
    facts_df = make_skewed_df(spark, 3000).selectExpr("id", "nullif(key, 5) AS key")
    lookup_df = spark.range(2000).selectExpr("id AS key", "id * 2 AS found")
    assert_same_rows(
        broadcast_hot_keys_join(facts_df, lookup_df, ["key"]),
        facts_df.join(lookup_df, "key"),
    )
