"""Attention over the gauge graph, on a small graph worked out by hand."""

from __future__ import annotations

import math

import pytest
from tideline.operators.spatial import neighbor_attention


@pytest.fixture
def graph(spark):
    nodes = spark.createDataFrame([("a", 0, [1.0, 0.0]), ("b", 0, [0.0, 1.0]), ("c", 0, [1.0, 1.0])],
                                  "station string, hour int, x array<double>")
    return nodes, spark.createDataFrame([("a", "b"), ("b", "a")], "src string, dst string")


def test_one_hop_weighs_neighbours_by_likeness(graph):
    mixed = {r.station: r.x for r in neighbor_attention(*graph, hops=1).collect()}
    own = math.exp(1 / math.sqrt(2)) / (math.exp(1 / math.sqrt(2)) + 1)
    assert mixed["a"] == pytest.approx([own, 1 - own])
    assert mixed["b"] == pytest.approx([1 - own, own])
    assert mixed["c"] == pytest.approx([1.0, 1.0])


def test_the_plan_does_not_grow_with_the_hops(graph):
    joins = [neighbor_attention(*graph, hops=h)._jdf.queryExecution().optimizedPlan().toString().count("Join")
             for h in (2, 4)]
    assert joins[0] == joins[1] > 0


def test_a_hop_looks_links_up_once(graph):
    assert neighbor_attention(*graph, hops=1)._jdf.queryExecution().optimizedPlan().toString().count("Join") == 1
