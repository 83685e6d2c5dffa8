"""Label propagation and the holdout evaluation against plain Python versions."""

import os
from collections import Counter, defaultdict

import pytest
from linework.operators.graph import communities
from linework.sources.parse import interaction_records


def test_communities_match_plain_label_propagation(spark):
    edges = [("a", "b"), ("b", "a"), ("b", "c"), ("c", "a"), ("d", "e"), ("e", "f"), ("f", "d"), ("c", "d"), ("g", "g")]
    labels = {n: n for e in edges for n in e} | {"alone": "alone"}
    for _ in range(3):
        votes = defaultdict(Counter)
        for x, y in edges:
            if x != y:
                votes[x][labels[y]] += 1
                votes[y][labels[x]] += 1
        labels = {n: min(votes[n], key=lambda m: (-votes[n][m], m)) if votes[n] else label for n, label in labels.items()}
    got = communities(spark.createDataFrame([(n,) for n in labels], "node string"),
                      spark.createDataFrame(edges, "person string, friend string"), rounds=3).collect()
    assert {r.person: r.community for r in got} == labels
    assert all(r["size"] == Counter(labels.values())[r.community] for r in got)
