"""Graph iterations against brute-force Python versions on the same edges."""

import os
from collections import deque

import numpy as np
import pytest

from linework.operators.friends import friend_edges
from linework.operators.graph import connected_components, graph_nodes, hop_distances, pagerank
from linework.plans import runs
from linework.sources import parse
from linework.sources.tables import read_table


def _graph(spark, tables_dir):
    lists = parse.valid(parse.parse_friend_lists(read_table(spark, tables_dir, "friend_lists")))
    edges = friend_edges(lists)
    nodes = graph_nodes(lists, edges)
    return ([r[0] for r in nodes.collect()], [(r[0], r[1]) for r in edges.collect()])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_components_match_union_find(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    nodes, edges = _graph(spark, d)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    want = {n: (min(ms), len(ms)) for ms in members.values() for n in ms}
    got = {r["person"]: (r["component"], r["size"]) for r in runs.friend_graph_components(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_hop_distances_match_bfs(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    nodes, edges = _graph(spark, d)
    adj = {}
    for a, b in edges:
        adj.setdefault(a, []).append(b)
    want = {}
    if "star1" in set(nodes):
        want = {"star1": 0}
        queue = deque(["star1"])
        while queue:
            x = queue.popleft()
            for y in adj.get(x, []):
                if y not in want:
                    want[y] = want[x] + 1
                    queue.append(y)
    got = {r["person"]: r["hops"] for r in runs.friend_hop_distances(spark, d).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    nodes, edges = _graph(spark, d)
    index = {n: i for i, n in enumerate(sorted(nodes))}
    n = len(index)
    out = np.zeros(n)
    for a, _ in edges:
        out[index[a]] += 1
    r = np.full(n, 1.0 / n)
    for _ in range(500):
        nxt = np.zeros(n)
        for a, b in edges:
            nxt[index[b]] += r[index[a]] / out[index[a]]
        nxt = 0.15 / n + 0.85 * (nxt + r[out == 0].sum() / n)
        r = nxt
    got = {row["person"]: row["rank"] for row in runs.friend_pagerank(spark, d).collect()}
    assert set(got) == set(index)
    for node, i in index.items():
        assert abs(got[node] - r[i]) <= 1e-3 * r[i]


def test_small_graph_by_hand(spark):
    lists = spark.createDataFrame([("a", ["b"]), ("b", ["c"]), ("d", []), ("e", ["e"])],
                                  "person string, friends array<string>")
    edges = friend_edges(lists)
    nodes = graph_nodes(lists, edges)
    comps = {r[0]: (r[1], r[2]) for r in connected_components(nodes, edges).collect()}
    assert comps == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 1), "e": ("e", 1)}
    hops = {r[0]: r[1] for r in hop_distances(nodes, edges, "b").collect()}
    assert hops == {"b": 0, "c": 1}
    ranks = {r[0]: r[1] for r in pagerank(nodes, edges).collect()}
    assert abs(sum(ranks.values()) - 1.0) < 1e-9


def test_long_chain_is_one_component(spark):
    from linework.operators.graph import connected_components

    edges = spark.range(2000).selectExpr("lpad(id, 5, '0') AS person", "lpad(id + 1, 5, '0') AS friend")
    nodes = spark.range(2002).selectExpr("lpad(id, 5, '0') AS node")
    sizes = {(r.component, r["size"]) for r in connected_components(nodes, edges).collect()}
    assert sizes == {("00000", 2001), ("02001", 1)}


def test_pagerank_reads_links_in_place(spark, monkeypatch):
    from linework.operators import graph

    plans = []

    def noted(frame, name, store=graph.stored):
        plans.append(frame._jdf.queryExecution().executedPlan().toString())
        return store(frame, name)

    monkeypatch.setattr(graph, "stored", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        nodes = spark.createDataFrame([("a",), ("b",), ("c",)], "node string")
        edges = spark.createDataFrame([("a", "b"), ("b", "a"), ("a", "c")], "person string, friend string")
        assert pagerank(nodes, edges, tol=0.5).count() == 3
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    rounds = [plan for plan in plans if "hashpartitioning(src" in plan]
    assert rounds and all(plan.count("hashpartitioning(src") == 1 for plan in rounds)
