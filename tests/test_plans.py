"""Physical plans stay on the JVM, avoid pair-everything joins and prune the scan."""

import os

import pytest
from pyspark.sql import functions as F

from linework.functions.lines import bracket_event_time, strip_cr
from linework.plans import runs

PLAIN_QUERIES = [
    "ip_daily_hits", "top_ips", "ip_first_last_seen", "ip_hits_by_server", "access_redelivery_report",
    "dated_line_counts", "normalized_date_counts", "phone_traffic_top_k_per_bucket",
    "phone_traffic_bucket_summary", "phone_traffic_by_source_day", "order_top_products",
    "order_price_summary", "friend_inverted_lists", "mutual_friends_all_pairs",
    "mutual_friend_pair_counts", "reciprocal_friendships", "mutual_friends_of_reciprocal_pairs",
    "friend_lists_merged", "friend_degrees", "friend_suggestions", "user_preference_vectors",
    "item_cooccurrence", "recommendation_scores", "recommendation_lists", "recommend_top_k_unseen",
    "item_similar_items", "item_popularity", "user_action_counts", "interaction_repeat_report",
    "approx_distinct_ips_per_day", "approx_phone_total_quantiles", "approx_similar_items_minhash",
]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", PLAIN_QUERIES)
def test_no_python_rows_and_no_cartesian_products(spark, data_root, name):
    plan = _plan(getattr(runs, name)(spark, os.path.join(data_root, "sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, f"{name}: {node}"


@pytest.mark.parametrize("name", ["phone_traffic_top_k_per_bucket", "friend_suggestions",
                                  "item_similar_items", "recommendation_lists"])
def test_top_k_limits_each_group_before_the_shuffle(spark, data_root, name):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(getattr(runs, name)(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    plan = _plan(runs.ip_daily_hits(spark, os.path.join(data_root, "sf0.001")))
    assert "ReadSchema: struct<line_id:bigint,line:string>" in plan


def test_time_stamps_take_one_regular_expression(spark):
    lines = spark.createDataFrame([("a [10/oct/2023:13:55:36 -0700] x",), ("a [30/Feb/2023:13:55:36 -0700]",), ("a [10/Oct/2023]",), (None,)], "line string")
    read = lines.select(F.unix_seconds(bracket_event_time(strip_cr("line"))).alias("at"))
    assert [r.at for r in read.collect()] == [1696971336, None, None, None]
    assert read._jdf.queryExecution().optimizedPlan().toString().lower().count("regexp") <= 1
