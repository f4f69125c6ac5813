"""Connected components against a brute-force closure on a small made-up
graph, and the affiliation job's component sizes."""

from __future__ import annotations

import pytest

from quillstack.operators import graph


def brute_force(groups: list[list[str]]) -> dict[str, str]:
    nodes = {x for g in groups for x in g}
    comp = {n: {n} for n in nodes}
    changed = True
    while changed:
        changed = False
        for g in groups:
            merged = set().union(*(comp[x] for x in g))
            for x in merged:
                if comp[x] != merged:
                    comp[x] = merged
                    changed = True
    return {n: min(comp[n]) for n in nodes}


def test_components_match_brute_force(spark):
    groups = [["d", "a"], ["b"], ["e", "f", "g"], ["g", "h"], ["c", "a"], ["x", "y"], ["z"], ["y", "h"]]
    df = spark.createDataFrame([(g,) for g in groups], "items array<string>")
    nodes = df.selectExpr("explode(items) AS node")
    got = {r["node"]: r["component"] for r in graph.connected_components(nodes, graph.star_edges(df, "items")).collect()}
    assert got == brute_force(groups)


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(1000).selectExpr("(id * 7919) % 1009 AS src", "((id + 1) * 7919) % 1009 AS dst")
    nodes = edges.selectExpr("src AS node").union(edges.selectExpr("dst"))
    got = graph.connected_components(nodes, edges).collect()
    assert len(got) == 1001
    assert {r["component"] for r in got} == {min(r["node"] for r in got)}


def test_components_of_no_edges(spark):
    none = spark.createDataFrame([], "src long, dst long")
    got = graph.connected_components(spark.range(3).selectExpr("id AS node"), none).collect()
    assert sorted(map(tuple, got)) == [(0, 0), (1, 1), (2, 2)]


@pytest.mark.parametrize("hubs", [1, 4, 2000])
def test_nodes_with_many_edges(spark, monkeypatch, hubs):
    monkeypatch.setattr(graph, "HUBS", hubs)
    groups = [[f"{centre}", f"leaf {centre} {i}"] for centre in "amz" for i in range(60)] + [["leaf a 1", "leaf z 1"], ["b", "c"]]
    df = spark.createDataFrame([(g,) for g in groups], "items array<string>")
    nodes = df.selectExpr("explode(items) AS node")
    got = {r["node"]: r["component"] for r in graph.connected_components(nodes, graph.star_edges(df, "items")).collect()}
    assert got == brute_force(groups)
