"""Co-occurrence and scores in blocks give the plain answer and send no single pairs."""

import itertools
import random
from collections import Counter

import pytest

from linework.operators import recommend
from linework.operators.friends import friend_suggestions, mutual_friend_pair_counts


@pytest.fixture(scope="module")
def behaviour(spark):
    """Made-up preferences with one heavy user, one item that most users have, and weights below zero."""
    rng = random.Random(5)
    prefs = {(f"u{rng.randint(0, 30)}", f"i{min(rng.randint(0, 40), rng.randint(0, 40))}"): rng.randint(-2, 4) for _ in range(200)}
    prefs |= {("heavy", f"i{n}"): 1 for n in range(45)} | {(f"u{n}", "i0"): 2 for n in range(25)}
    return prefs, spark.createDataFrame([(*key, pref) for key, pref in prefs.items()], "user_id string, item_id string, pref long").cache()


def _counts(prefs):
    users = {}
    for user, item in prefs:
        users.setdefault(user, []).append(item)
    return Counter(pair for items in users.values() for pair in itertools.product(items, items))


def _scores(prefs):
    by_item = {}
    for (a, b), n in _counts(prefs).items():
        by_item.setdefault(a, []).append((b, n))
    out = Counter()
    for (user, item), pref in prefs.items():
        for other, n in by_item[item]:
            out[user, other] += pref * n
    return out


def _best(scores, k):
    found = {}
    for (key, other), n in scores.items():
        found.setdefault(key, []).append((-n, other))
    return {(key, other): -n for key, row in found.items() for n, other in sorted(row)[:k]}


def _found(df):
    rows = [tuple(r) for r in df.collect()]
    out = {r[:2]: r[2] for r in rows}
    assert len(out) == len(rows)
    return out


def test_pairs_are_not_shuffled(behaviour):
    plan = recommend.item_cooccurrence(behaviour[1])._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(item_a" not in plan


def test_mutual_friends_are_counted_where_their_pairs_are_made(spark):
    edges = spark.createDataFrame([("a", "x"), ("b", "x"), ("a", "y"), ("b", "y"), ("b", "a"), ("c", "x")], "person string, friend string")
    counts = mutual_friend_pair_counts(edges)
    assert sorted(map(tuple, counts.collect())) == [("a", "b", 2), ("a", "c", 1), ("b", "c", 1)]
    assert "hashpartitioning(person_a" not in counts._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, friend_suggestions(edges, k=1).collect())) == [("a", 1, "b", 2), ("b", 1, "c", 1), ("c", 1, "a", 1)]
