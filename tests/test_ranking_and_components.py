"""Tests comparing distributed ranking and connected components with brute-force results."""

import statistics
from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from candlemill.operators.components import connected_components
from candlemill.operators.ranking import middle_values, with_row_number
from tests import brute_force
from tests.comparing import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


def test_row_numbers_match_window_function_when_skewed_group_spans_range_partitions(
    spark,
):
    df = spark.range(3000).selectExpr(
        "id", "IF(id % 10 < 7, 0, id % 50) AS team", "hash(id) % 20 AS score"
    )
    expected_df = df.selectExpr(
        "id",
        "bigint(row_number() OVER (PARTITION BY team ORDER BY score DESC, id)) AS position",
        "count(*) OVER (PARTITION BY team) AS group_rows",
    )
    assert collect_sorted_rows(
        with_row_number(df, ["team"], [F.desc("score"), "id"]), *expected_df.columns
    ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("count", [1, 2, 101, 102])
def test_middle_values_give_exact_median(spark, count):
    df = spark.range(count).selectExpr("id", "double(hash(id) % 1000) AS value")
    middle = [
        value for (value,) in collect_sorted_rows(middle_values(df, "value", "id"))
    ]
    assert statistics.mean(middle) == statistics.median(
        value for (value,) in collect_sorted_rows(df, "value")
    )


@pytest.mark.parametrize("piece_edges", [50, 1_000_000])
def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(
    spark, piece_edges
):
    rng = Random(3)
    chain_edges = list(pairwise(f"chain{index:04}" for index in range(400)))
    star_edges = [(f"spoke{index}", "hub") for index in range(600)]
    random_edges = [
        (f"n{rng.randrange(400)}", f"n{rng.randrange(400)}") for _ in range(300)
    ]
    edges = [
        *chain_edges,
        *star_edges,
        *random_edges,
        *random_edges[:9],
        ("alone", "alone"),
        ("", "é"),
    ]

    labels = collect_sorted_rows(
        connected_components(
            spark.createDataFrame(edges, "a string, b string"), piece_edges
        )
    )
    nodes_by_component = defaultdict(set)
    for node, component in labels:
        nodes_by_component[component].add(node)
    assert {
        frozenset(nodes) for nodes in nodes_by_component.values()
    } == brute_force.components(edges)
    assert len(labels) == sum(map(len, nodes_by_component.values()))
