"""Approximate queries against exact brute-force answers; learned and MinHash lists by accuracy."""

import math
import os
from collections import defaultdict

import duckdb
import pytest
from linework.plans import runs
from linework.sources.tables import table_path

SCALES = ["sf0.001", "odd"]


def _duck(tables_dir, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("access_lines", "traffic_lines", "order_lines", "interaction_lines"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(tables_dir, name)}')")
    return con.execute(sql).fetchall()


ACCESS_KEYED = """
WITH lines AS (SELECT DISTINCT line_id, ingested_at, regexp_replace(line, '\\r$', '') AS t FROM access_lines)
SELECT line_id, ingested_at, split_part(t, ' ', 1) AS ip FROM lines WHERE NOT regexp_matches(t, '^ +$')
"""


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_ips_per_day_within_two_percent(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    exact = dict(_duck(d, f"SELECT CAST(ingested_at AS DATE), COUNT(DISTINCT ip) FROM ({ACCESS_KEYED}) GROUP BY 1"))
    got = {r[0]: r[1] for r in runs.approx_distinct_ips_per_day(spark, d).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n, (day, got[day], n)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    hits = dict(_duck(d, f"SELECT ip, COUNT(DISTINCT line_id) FROM ({ACCESS_KEYED}) GROUP BY ip"))
    n = sum(hits.values())
    got = dict(runs.approx_heavy_hitter_ips(spark, d).collect())
    for ip, h in hits.items():
        if h >= 0.01 * n:
            assert ip in got
        if h < 0.005 * n:
            assert ip not in got
    for ip, e in got.items():
        assert abs(e - hits[ip]) <= 0.001 * n


def _rank_ok(sorted_values, value, q):
    m = len(sorted_values)
    target, slack = math.ceil(q * m), math.ceil(0.01 * m)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if v == value]
    return any(abs(r - target) <= slack for r in ranks)


@pytest.mark.parametrize("scale", SCALES)
def test_order_price_quantiles(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    prices = sorted(r["price"] for r in runs.order_lines_ingest(spark, d).collect())
    for r in runs.approx_order_price_quantiles(spark, d).collect():
        assert _rank_ok(prices, r["price"], r["q"]), r


@pytest.mark.parametrize("scale", SCALES)
def test_phone_total_quantiles(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    totals = {}
    for r in runs.phone_traffic_prefix_partition_job(spark, d).collect():
        totals.setdefault(r["bucket"], []).append(r["total"])
    for r in runs.approx_phone_total_quantiles(spark, d).collect():
        assert _rank_ok(sorted(totals[r["bucket"]]), r["value"], r["q"]), r


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_users_per_item_within_five_percent(spark, data_root, scale):
    d = os.path.join(data_root, scale)
    exact = {r["item_id"]: r["users"] for r in runs.item_popularity(spark, d).collect()}
    got = {r["item_id"]: r["users"] for r in runs.approx_distinct_users_per_item(spark, d).collect()}
    assert set(got) == set(exact)
    for item, n in exact.items():
        assert abs(got[item] - n) <= 0.05 * n


def test_minhash_estimates_track_exact_jaccard(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    users = {}
    for r in runs.preference_vector_entries(spark, d).collect():
        users.setdefault(r["item_id"], set()).add(r["user_id"])
    got = runs.approx_similar_items_minhash(spark, d).collect()
    assert got
    errors = []
    for r in got:
        a, b = users[r["item_id"]], users[r["similar_item"]]
        errors.append(abs(r["jaccard"] - len(a & b) / len(a | b)))
    assert sum(errors) / len(errors) < 0.08
    # Items with identical user sets (exact Jaccard 1) must find each other.
    by_set = {}
    for item, s in users.items():
        by_set.setdefault(frozenset(s), []).append(item)
    found = {(r["item_id"], r["similar_item"]) for r in got}
    twins = [(a, b) for group in by_set.values() if 1 < len(group) <= 11 for a in group for b in group if a != b]
    assert all(p in found for p in twins)


def test_similar_items_finds_the_pairs_of_an_exact_comparison(spark, data_root):
    d = os.path.join(data_root, "sf0.01")
    users, items = defaultdict(set), defaultdict(set)
    for r in runs.preference_vector_entries(spark, d).collect():
        users[r["item_id"]].add(r["user_id"])
        items[r["user_id"]].add(r["item_id"])
    exact = defaultdict(dict)
    for a, own in users.items():
        for b in set().union(*(items[u] for u in own)) - {a}:
            similarity = len(own & users[b]) / len(own | users[b])
            if similarity >= 0.1:
                exact[a][b] = similarity
    got = defaultdict(list)
    for r in runs.approx_similar_items_minhash(spark, d).collect():
        assert r["jaccard"] == pytest.approx(exact[r["item_id"]][r["similar_item"]])
        got[r["item_id"]].append(r["jaccard"])
    wanted = {a: sorted(s.values(), reverse=True)[:10] for a, s in exact.items() if s}
    assert sum(map(len, got.values())) >= 0.99 * sum(map(len, wanted.values()))
    assert sum(max(got[a], default=0) == pytest.approx(w[0]) for a, w in wanted.items()) >= 0.99 * len(wanted)


def test_learned_recommendations_recover_held_out_items(spark):
    """Two made-up user groups each touch a random 60% of their own 20-item catalogue.

    The model sees only those records; the items a user has not touched yet from their own
    group's catalogue are the held-out answers, and most recommendations should be among them.
    """
    import random

    from linework.operators.factor import learned_recommendations

    rng = random.Random(3)
    rows, own = [], {}
    for g in range(2):
        items = [f"g{g}i{j}" for j in range(20)]
        for u in range(30):
            user = f"g{g}u{u}"
            own[user] = set(items)
            rows += [(user, it, rng.randint(1, 4)) for it in rng.sample(items, 12)]
    prefs = spark.createDataFrame(rows, "user_id string, item_id string, pref bigint")
    recs = learned_recommendations(prefs, k=10).collect()
    assert recs
    in_group = sum(1 for r in recs if r["item_id"] in own[r["user_id"]])
    assert in_group / len(recs) > 0.9
    ranks = {}
    for r in recs:
        ranks.setdefault(r["user_id"], []).append(r["rank"])
    assert all(sorted(v) == list(range(1, len(v) + 1)) and len(v) <= 10 for v in ranks.values())


def test_best_items_of_factors_match_all_products(spark, monkeypatch):
    import numpy as np

    from linework.operators import factor

    rng = np.random.default_rng(1)
    users, items = rng.random((30, 4)), rng.random((50, 4)) * rng.random((50, 1)) ** 3
    frames = [spark.createDataFrame([(i, row.tolist()) for i, row in enumerate(x)], "id int, features array<float>") for x in (users, items)]
    for name, size in (("ITEMS_AT_ONCE", 7), ("USERS_AT_ONCE", 4), ("ITEMS_PER_BLOCK", 20), ("USERS_PER_BLOCK", 20)):
        monkeypatch.setattr(factor, name, size)
    got = {(r["u"], r["rank"]): r["i"] for r in factor.best_items(*frames, k=5).collect()}
    best = np.argsort(-(users @ items.T), axis=1)[:, :5]
    assert got == {(u, place + 1): int(i) for u, row in enumerate(best) for place, i in enumerate(row)}
