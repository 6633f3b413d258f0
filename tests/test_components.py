"""Connected components on shapes that are hard for label passing."""

from __future__ import annotations

import random

import pytest

from feedmill.operators.components import NotConverged, connected_components


def _components(spark, nodes, edges):
    node_df = spark.createDataFrame([(n,) for n in nodes], "node string")
    edge_df = spark.createDataFrame(edges, "src string, dst string")
    return {r.node: r.component for r in connected_components(node_df, edge_df, max_rounds=40).collect()}


def test_long_chain_in_shuffled_name_order(spark):
    names = [f"n{i:05d}" for i in range(10_000)]
    order = names[:]
    random.Random(1).shuffle(order)
    got = _components(spark, names, list(zip(order, order[1:])))
    assert set(got.values()) == {"n00000"} and len(got) == 10_000


def test_long_chain_with_alternating_names(spark):
    order = [n for i in range(1_000) for n in (f"a{i:04d}", f"z{999 - i:04d}")]
    got = _components(spark, order, list(zip(order, order[1:])))
    assert set(got.values()) == {"a0000"}


def test_single_nodes_self_links_and_null_ends(spark):
    edges = [("a", "a"), ("b", None), ("d", "c"), ("c", "d"), ("c", "d")]
    assert _components(spark, ["a", "b", "c", "d"], edges) == {"a": "a", "b": "b", "c": "c", "d": "c"}


def test_unfinished_result_is_an_error(spark):
    chain = [(f"n{i * 7919 % 997:04d}", f"n{(i + 1) * 7919 % 997:04d}") for i in range(900)]
    nodes = spark.createDataFrame([("n0000",)], "node string")
    with pytest.raises(NotConverged):
        connected_components(nodes, spark.createDataFrame(chain, "src string, dst string"), max_rounds=1).collect()
