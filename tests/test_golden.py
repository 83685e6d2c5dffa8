"""Small hand-built inputs with known answers, including odd lines."""

from pyspark.sql import functions as F

from linework.operators import friends, logs, recommend, traffic
from linework.plans import jobs
from linework.sources import parse


def _lines(spark, rows, id_col="line_id", extra=None):
    extra = extra or {}
    data = [(i + 1, line, *[v(i) for v in extra.values()]) for i, line in enumerate(rows)]
    schema = f"{id_col} bigint, line string" + "".join(f", {k} string" for k in extra)
    return spark.createDataFrame(data, schema)


def test_ip_hits_keys_and_blank_lines(spark):
    rows = ["10.0.0.1 GET /a", "10.0.0.2 GET /b\r", "10.0.0.1 POST /c", "", "   ", " 10.0.0.3 GET /d",
            "x\ty z", "-"]
    got = dict(logs.ip_hit_counts(_lines(spark, rows)).collect())
    assert got == {"10.0.0.1": 2, "10.0.0.2": 1, "": 2, "x\ty": 1, "-": 1}


def test_ip_hits_count_each_line_id_once(spark):
    df = spark.createDataFrame([(1, "a x"), (1, "a x"), (2, "a y")], "line_id bigint, line string")
    assert dict(logs.ip_hit_counts(df).collect()) == {"a": 2}


def test_distinct_dates_compare_exact_text(spark):
    rows = ["2024-03-01 a", "2024-03-02 b", "2024-03-01 c", "2024-3-1 d", "\tat x", "  "]
    got = {r[0] for r in logs.distinct_dates(_lines(spark, rows)).collect()}
    assert got == {"2024-03-01", "2024-03-02", "2024-3-1", "\tat"}


def test_normalized_dates(spark):
    rows = ["2026-10-05 a", "2026-10-5 b", "05-OCT-2026 c", "2026/10/05 d", "2026-10-05T09:12:44Z e",
            "2026-11-31 bad", "2026-13-01 bad"]
    got = [tuple(r) for r in logs.normalized_date_counts(_lines(spark, rows)).collect()]
    assert len(got) == 1 and got[0][1:] == (5, 5)


def _traffic(spark, rows):
    return _lines(spark, rows, "record_id", {"source_file": lambda i: "traffic/20261001/gw.dat"})


def test_traffic_totals_buckets_and_sort(spark, tmp_dir):
    rows = ["13300000001 10 5", "13800000002 10 9", "13300000001 2 7", "15900000003 10 9 extra",
            "133 1", "133 x 2", "133  1 2", "", "+8613300000001 1 1\r", "12 3 4"]
    parsed = parse.parse_traffic(_traffic(spark, rows))
    reasons = {r["line"]: r["reason"] for r in parse.quarantine(parsed, "line").collect()}
    assert reasons == {"133 1": "too_few_fields", "133 x 2": "bad_up", "133  1 2": "bad_up",
                       "": "too_few_fields"}
    by_prefix = {r["phone"]: (r["bucket"], r["up"], r["down"], r["total"])
                 for r in traffic.phone_traffic_by_prefix(parse.valid(parsed)).collect()}
    assert by_prefix["13300000001"] == (0, 12, 12, 24)
    assert by_prefix["13800000002"] == (3, 10, 9, 19)
    assert by_prefix["15900000003"] == (4, 10, 9, 19)
    assert by_prefix["+8613300000001"][0] == 4 and by_prefix["12"][0] == 4
    out = jobs.phone_traffic_sort_job(_traffic(spark, rows[:4]), f"{tmp_dir}/sorted")
    ordered = [(r["position"], r["phone"], r["up"], r["down"], r["total"]) for r in out.orderBy("position").collect()]
    assert ordered == [(1, "13300000001", 2, 7, 9), (2, "13800000002", 10, 9, 19),
                       (3, "15900000003", 10, 9, 19), (4, "13300000001", 10, 5, 15)]


def test_mutual_friends_golden(spark):
    rows = ["P:Q,R,S", "Q:R,S", "R:P", "S:Q,R", "S:R,,", "no colon here"]
    lists = parse.valid(parse.parse_friend_lists(_lines(spark, rows)))
    edges = friends.friend_edges(lists)
    inverted = {r[0]: r[1] for r in friends.friend_inverted_lists(edges).collect()}
    assert inverted == {"P": ["R"], "Q": ["P", "S"], "R": ["P", "Q", "S"], "S": ["P", "Q"]}
    mutual = {(r[0], r[1]): r[2] for r in friends.mutual_friends(edges).collect()}
    assert mutual == {("P", "Q"): ["R", "S"], ("P", "S"): ["Q", "R"], ("Q", "S"): ["R"]}
    all_pairs = friends.mutual_friends_all_pairs(edges).collect()
    assert len(all_pairs) == 10
    merged = {r[0]: (r[1], r[2]) for r in friends.friend_lists_merged(lists).collect()}
    assert merged["S"] == (["Q", "R"], 2)


def test_recommender_golden(spark):
    rows = ["user,item,action,day", "u1,i1,0,d1", "u1,i1,0,d1", "u1,i1,0,d2", "u1,i2,2,d1", "u2,i2,0,d1",
            "u2,i3,1,d1", "u3,i3,3,d1", "u4,i4,0,d1", "u5,i5"]
    df = spark.createDataFrame([(i + 1, "a.csv", 0 if i == 0 else i * 10, line) for i, line in enumerate(rows)],
                               "line_id bigint, file_name string, byte_offset bigint, line string")
    records = parse.interaction_records(df)
    assert records.count() == 7
    prefs = recommend.user_item_preferences(records)
    p = {(r[0], r[1]): r[2] for r in prefs.collect()}
    assert p[("u1", "i1")] == 2 and p[("u1", "i2")] == 3
    cooc = {(r[0], r[1]): r[2] for r in recommend.item_cooccurrence(prefs).collect()}
    assert cooc == {("i1", "i1"): 1, ("i2", "i2"): 2, ("i3", "i3"): 2, ("i4", "i4"): 1,
                    ("i1", "i2"): 1, ("i2", "i1"): 1, ("i2", "i3"): 1, ("i3", "i2"): 1}
    top = recommend.recommend_top_k(recommend.recommendation_scores(prefs, recommend.item_cooccurrence(prefs)), 2)
    got = {}
    for r in top.orderBy("user_id", "rank").collect():
        got.setdefault(r["user_id"], []).append((r["item_id"], r["score"]))
    assert got == {"u1": [("i2", 8), ("i1", 5)], "u2": [("i3", 5), ("i2", 4)],
                   "u3": [("i3", 8), ("i2", 4)], "u4": [("i4", 1)]}
    line = jobs.recommendation_list_line(top.where(F.col("user_id") == "u1")).first()["value"]
    assert line == "u1\ti2:8.0,i1:5.0,"
