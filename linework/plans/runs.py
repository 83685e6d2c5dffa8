"""Every job and query, run against a folder of raw line tables.

Each function takes a SparkSession and the folder holding the tables (one
``<name>.parquet`` per table) and returns the result as a DataFrame. Jobs that write files
write them to a new folder under ``spark.checkpoint.dir``; the shared folder is what a cluster
names for durable intermediate data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.functions.lines import parent_folder
from linework.operators import friends, logs, orders, recommend, traffic
from linework.operators.score_blocks import scores_from_preferences
from linework.operators.evaluate import holdout_evaluation
from linework.operators.graph import communities
from linework.plans import jobs
from linework.session import durable, scratch_path, stored
from linework.sources import parse
from linework.sources.tables import read_table
from linework.sources.textio import (
    escape_id,
    read_keyed_records,
    union_tagged_text,
    write_keyed_text,
    write_sorted_lines,
)


def _t(spark: SparkSession, tables_dir: str, name: str, *cols: str) -> DataFrame:
    return read_table(spark, tables_dir, name, list(cols) or None)


def _traffic_records(spark, tables_dir):
    lines = _t(spark, tables_dir, "traffic_lines", "record_id", "source_file", "line")
    return parse.valid(parse.parse_traffic(lines))


def _order_records(spark, tables_dir):
    lines = _t(spark, tables_dir, "order_lines", "line_id", "source_file", "line")
    return parse.valid(parse.parse_orders(lines))


def _friend_lists(spark, tables_dir):
    return parse.valid(parse.parse_friend_lists(_t(spark, tables_dir, "friend_lists", "line_id", "line")))


def _edges(spark, tables_dir):
    return friends.friend_edges(_friend_lists(spark, tables_dir))


def _interaction_records(spark, tables_dir):
    return parse.interaction_records(_t(spark, tables_dir, "interaction_lines", "byte_offset", "line"))


def _prefs(spark, tables_dir):
    return recommend.user_item_preferences(_interaction_records(spark, tables_dir))


def _scored(spark, tables_dir, k=None):
    """Scores from preferences that are computed once and kept."""
    return scores_from_preferences(stored(_prefs(spark, tables_dir), "preferences"), k)


# ---------------------------------------------------------------- the eight jobs

def access_log_ip_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "ip-hits")
    return jobs.access_log_ip_hits_job(_t(spark, tables_dir, "access_lines"), f"{out}/hits")


def app_log_distinct_dates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "distinct-dates")
    return jobs.app_log_distinct_dates_job(_t(spark, tables_dir, "app_log_lines"), f"{out}/dates")


def phone_traffic_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "traffic-totals")
    return jobs.phone_traffic_totals_job(_t(spark, tables_dir, "traffic_lines"), f"{out}/totals",
                                         f"{out}/quarantine")


def phone_traffic_sort_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "traffic-sort")
    return jobs.phone_traffic_sort_job(_t(spark, tables_dir, "traffic_lines"), f"{out}/sorted",
                                       f"{out}/quarantine")


def phone_traffic_prefix_partition_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "traffic-buckets")
    return jobs.phone_traffic_prefix_partition_job(_t(spark, tables_dir, "traffic_lines"),
                                                   f"{out}/buckets", f"{out}/quarantine")


def order_max_price_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "order-max")
    return jobs.order_max_price_job(_t(spark, tables_dir, "order_lines"), f"{out}/max",
                                    f"{out}/quarantine")


def mutual_friends_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "mutual-friends")
    return jobs.mutual_friends_job(_t(spark, tables_dir, "friend_lists"), f"{out}/pairs",
                                   f"{out}/inverted", f"{out}/quarantine")


def item_recommendation_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "recommend")
    return jobs.item_recommendation_job(_t(spark, tables_dir, "interaction_lines"),
                                        f"{out}/lists", f"{out}/quarantine")


# ---------------------------------------------------------------- access and application logs

def ip_daily_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.ip_daily_hits(_t(spark, tables_dir, "access_lines", "line_id", "line"))


def top_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.top_ips(_t(spark, tables_dir, "access_lines", "line_id", "line"))


def ip_first_last_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.ip_first_last_seen(_t(spark, tables_dir, "access_lines"))


def ip_hits_by_server(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.ip_hits_by_server(_t(spark, tables_dir, "access_lines", "line_id", "log_file", "line"))


def access_redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.access_redelivery_report(_t(spark, tables_dir, "access_lines", "line_id", "log_file", "line"))


def dated_line_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.dated_line_counts(_t(spark, tables_dir, "app_log_lines", "host", "line"))


def normalized_date_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return logs.normalized_date_counts(_t(spark, tables_dir, "app_log_lines", "line"))


# ---------------------------------------------------------------- traffic

def phone_traffic_top_k_per_bucket(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.phone_traffic_top_k_per_bucket(_traffic_records(spark, tables_dir))


def phone_traffic_bucket_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.phone_traffic_bucket_summary(_traffic_records(spark, tables_dir))


def phone_traffic_by_source_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return traffic.phone_traffic_by_source_day(_traffic_records(spark, tables_dir))


# ---------------------------------------------------------------- orders

def order_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_top_products(_order_records(spark, tables_dir))


def order_price_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orders.order_price_summary(_order_records(spark, tables_dir))


# ---------------------------------------------------------------- friend graph

def friend_inverted_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends.friend_inverted_lists(_edges(spark, tables_dir))


def mutual_friends_all_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends.mutual_friends_all_pairs(_edges(spark, tables_dir))


def mutual_friend_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends.mutual_friend_pair_counts(_edges(spark, tables_dir))


def reciprocal_friendships(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends.reciprocal_friendships(_edges(spark, tables_dir))


def mutual_friends_of_reciprocal_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends.mutual_friends_of_reciprocal_pairs(_edges(spark, tables_dir))


def friend_lists_merged(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "friend-lists")
    return jobs.friend_lists_merged_job(_t(spark, tables_dir, "friend_lists", "line_id", "line"),
                                        f"{out}/merged", f"{out}/quarantine")


def friend_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    lists = _friend_lists(spark, tables_dir)
    return friends.friend_degrees(lists, friends.friend_edges(lists))


def friend_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return friends.friend_suggestions(_edges(spark, tables_dir))


# ---------------------------------------------------------------- recommender stages and stats

def user_preference_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.user_preference_vectors(_prefs(spark, tables_dir))


def preference_vector_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.preference_vector_entries(recommend.user_preference_vectors(_prefs(spark, tables_dir)))


def item_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.item_cooccurrence(_prefs(spark, tables_dir))


def recommendation_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _scored(spark, tables_dir)


def recommendation_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.recommendation_lists(recommend.recommend_top_k(_scored(spark, tables_dir, k=10)))


def recommend_top_k_unseen(spark: SparkSession, tables_dir: str) -> DataFrame:
    prefs = stored(_prefs(spark, tables_dir), "preferences")
    return recommend.recommend_top_k_unseen(scores_from_preferences(prefs, k=10, unseen=True), prefs)


def item_similar_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.item_similar_items(stored(recommend.item_cooccurrence(_prefs(spark, tables_dir), best=10), "similar-items"))


def item_popularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.item_popularity(_interaction_records(spark, tables_dir))


def user_action_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recommend.user_action_counts(_interaction_records(spark, tables_dir))


def interaction_repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _t(spark, tables_dir, "interaction_lines", "line_id", "file_name", "byte_offset", "line")
    return recommend.interaction_repeat_report(parse.parse_interactions(lines))


def scan_keyed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the co-occurrence counts as ``a:b TAB n`` text, then read that text back."""
    path = scratch_path(spark, "cooc-text") + "/cooc"
    cooc = stored(recommend.item_cooccurrence(_prefs(spark, tables_dir)), "cooccurrence")
    key = F.concat(escape_id("item_a"), F.lit(":"), escape_id("item_b"))
    write_keyed_text(cooc.withColumn("key", key), path, ["key"], ["n_users"], compression="gzip")
    return read_keyed_records(spark, path, "item_a string, item_b string", "n_users bigint")


def union_tagged_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write preference vectors to 'prefs' and co-occurrence to 'cooc', read both as one."""
    base = scratch_path(spark, "stages")
    prefs = stored(_prefs(spark, tables_dir), "preferences")
    entries = F.transform(F.sort_array(F.collect_list(F.struct("item_id", "pref"))),
                          lambda e: F.concat(escape_id(e["item_id"]), F.lit(":"),
                                             e["pref"].cast("string"), F.lit(",")))
    vectors = prefs.groupBy("user_id").agg(
        F.concat(F.col("user_id"), F.lit("\t"), F.array_join(entries, "")).alias("value"))
    write_sorted_lines(vectors, f"{base}/prefs", F.col("value"), [F.asc("user_id")])
    cooc = stored(recommend.item_cooccurrence(prefs), "cooccurrence")
    key = F.concat(escape_id("item_a"), F.lit(":"), escape_id("item_b"))
    write_keyed_text(cooc.withColumn("key", key), f"{base}/cooc", ["key"], ["n_users"], compression="gzip")
    return union_tagged_text(spark, f"{base}/prefs", f"{base}/cooc")


# ---------------------------------------------------------------- validation and ingest

def traffic_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _t(spark, tables_dir, "traffic_lines", "record_id", "source_file", "line")
    return parse.quarantine(parse.parse_traffic(lines), "record_id", "source_file", "line")


def order_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _t(spark, tables_dir, "order_lines", "line_id", "source_file", "line")
    return parse.quarantine(parse.parse_orders(lines), "line_id", "source_file", "line")


def interaction_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _t(spark, tables_dir, "interaction_lines", "line_id", "file_name", "byte_offset", "line")
    return parse.quarantine(parse.parse_interactions(lines), "line_id", "file_name", "byte_offset", "line")


def friend_line_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = _t(spark, tables_dir, "friend_lists", "line_id", "line")
    return parse.quarantine(parse.parse_friend_lists(lines), "line_id", "line")


# ---------------------------------------------------------------- approximate answers

def approx_distinct_ips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.operators.approx import approx_distinct_per_group, utc_day

    keyed = logs.keyed_access_lines(_t(spark, tables_dir, "access_lines", "line_id", "ingested_at", "line"),
                                    "ingested_at")
    return approx_distinct_per_group(keyed.withColumn("day", utc_day("ingested_at")), "day", "ip",
                                     "distinct_ips")


def approx_heavy_hitter_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.operators.approx import heavy_hitters

    keyed = logs.keyed_access_lines(_t(spark, tables_dir, "access_lines", "line_id", "line"))
    return heavy_hitters(keyed, "ip").select("ip", "est_hits")


def approx_phone_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.operators.approx import phone_total_quantiles

    return phone_total_quantiles(_traffic_records(spark, tables_dir))


def approx_order_price_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.operators.approx import approx_quantiles

    return approx_quantiles(_order_records(spark, tables_dir), "price",
                            (0.01, 0.25, 0.5, 0.75, 0.99), out="price").select("q", "price")


def approx_distinct_users_per_item(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.operators.approx import approx_distinct_per_group

    lines = _t(spark, tables_dir, "interaction_lines", "byte_offset", "line")
    kept = parse.valid(parse.parse_interactions(lines))
    return approx_distinct_per_group(kept, "item_id", "user_id", "users")


def approx_similar_items_minhash(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.operators.similarity import similar_items

    return similar_items(_prefs(spark, tables_dir).select("item_id", "user_id"))


def learned_item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.operators.factor import learned_recommendations

    return learned_recommendations(_prefs(spark, tables_dir))


# ---------------------------------------------------------------- iterative graph queries

def friend_graph_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.operators.graph import connected_components, graph_nodes

    lists = _friend_lists(spark, tables_dir)
    edges = friends.friend_edges(lists)
    comps = connected_components(graph_nodes(lists, edges), edges)
    return comps.select(F.col("node").alias("person"), "component", "size")


def friend_pagerank(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.operators.graph import graph_nodes, pagerank

    lists = _friend_lists(spark, tables_dir)
    edges = durable(friends.friend_edges(lists))
    return pagerank(graph_nodes(lists, edges), edges).select(F.col("node").alias("person"), "rank")


def friend_hop_distances(spark: SparkSession, tables_dir: str, seed: str = "star1") -> DataFrame:
    from linework.operators.graph import graph_nodes, hop_distances

    lists = _friend_lists(spark, tables_dir)
    edges = friends.friend_edges(lists)
    return hop_distances(graph_nodes(lists, edges), edges, seed).select(
        F.col("node").alias("person"), F.col("hops").cast("int").alias("hops"))


# ---------------------------------------------------------------- ingest and incremental merges

def traffic_records_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans.ingest import traffic_records_ingest as ingest

    out = scratch_path(spark, "traffic-ingest")
    return ingest(_t(spark, tables_dir, "traffic_lines"), f"{out}/records", f"{out}/quarantine")


def order_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans.ingest import order_lines_ingest as ingest

    out = scratch_path(spark, "order-ingest")
    return ingest(_t(spark, tables_dir, "order_lines"), f"{out}/lines", f"{out}/quarantine")


def access_lines_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans.ingest import access_lines_ingest as ingest

    return ingest(_t(spark, tables_dir, "access_lines"), scratch_path(spark, "access-ingest"))


def ip_hits_incremental_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans.incremental import ip_hits_incremental_merge as merge

    return merge(_t(spark, tables_dir, "access_lines"), scratch_path(spark, "ip-hits-merge"))


def phone_traffic_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.plans.incremental import phone_traffic_totals_upsert as upsert

    return upsert(_t(spark, tables_dir, "traffic_lines"), scratch_path(spark, "traffic-upsert"))


def access_sessions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visits of each client address, apart by more than thirty minutes without a line."""
    out = scratch_path(spark, "access-sessions")
    return jobs.access_sessions_job(_t(spark, tables_dir, "access_lines"), f"{out}/visits", f"{out}/quarantine")


def access_path_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests, clients, errors and bytes of each requested path."""
    return jobs.access_path_report_job(_t(spark, tables_dir, "access_lines"), f"{scratch_path(spark, 'access-paths')}/quarantine")


def phone_traffic_totals_compare(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each phone's totals before 16 October 2026 and from that day on, read back from text outputs."""
    out = scratch_path(spark, "phone-totals")
    lines = _t(spark, tables_dir, "traffic_lines")
    early = F.coalesce(parent_folder("source_file") < "20261016", F.lit(False))
    jobs.phone_traffic_totals_job(lines.where(early), f"{out}/before")
    jobs.phone_traffic_totals_job(lines.where(~early), f"{out}/after")
    return jobs.compare_phone_totals(spark, f"{out}/before", f"{out}/after")


def recommendation_holdout_evaluation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hits of lists made from behaviour before 25 October 2026 among what users did from then on."""
    return holdout_evaluation(_interaction_records(spark, tables_dir), "2026-10-25")


def friend_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Close-knit groups of the friend graph, after ten rounds of label propagation."""
    lists = _friend_lists(spark, tables_dir)
    edges = durable(friends.friend_edges(lists))
    nodes = lists.select(F.col("person").alias("node")).union(edges.select("friend")).distinct()
    return communities(nodes, edges)


# ---------------------------------------------------------------- streams over a table folder

def _stream_source(spark: SparkSession, tables_dir: str, name: str):
    from linework.sources.tables import table_path
    from linework.streaming.streams import read_stream

    return read_stream(spark, table_path(tables_dir, name) + "*")


def _await(*queries) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


CATCH_UP = {"availableNow": True}


def streaming_ip_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.streaming import streams

    out = scratch_path(spark, "stream-ip-hits")
    _await(streams.start_ip_hits(_stream_source(spark, tables_dir, "access_lines"), f"{out}/table",
                                 f"{out}/checkpoint", CATCH_UP))
    return streams.read_ip_hits(spark, f"{out}/table")


def streaming_ip_hourly_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.streaming import streams

    out = scratch_path(spark, "stream-hourly")
    _await(streams.start_hourly_hits(_stream_source(spark, tables_dir, "access_lines"), f"{out}/table",
                                     f"{out}/checkpoint", CATCH_UP))
    return streams.read_hourly_hits(spark, f"{out}/table")


def streaming_ip_hourly_hits_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.streaming import streams

    out = scratch_path(spark, "stream-hourly-closed")
    _await(streams.start_hourly_hits(_stream_source(spark, tables_dir, "access_lines"),
                                     f"{out}/table", f"{out}/checkpoint", CATCH_UP))
    return streams.read_closed_hourly_hits(spark, f"{out}/table")


def streaming_late_access_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.streaming import streams

    out = scratch_path(spark, "stream-late")
    _await(streams.start_late_lines(_stream_source(spark, tables_dir, "access_lines"), f"{out}/table",
                                    f"{out}/checkpoint", CATCH_UP))
    return streams.read_late_lines(spark, f"{out}/table")


def streaming_distinct_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.streaming import streams

    out = scratch_path(spark, "stream-dates")
    _await(*streams.start_distinct_dates(_stream_source(spark, tables_dir, "app_log_lines"),
                                         f"{out}/table", f"{out}/checkpoint", CATCH_UP))
    return streams.read_distinct_dates(spark, f"{out}/table")


def streaming_phone_traffic_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.streaming import streams

    out = scratch_path(spark, "stream-traffic")
    _await(*streams.start_traffic_totals(_stream_source(spark, tables_dir, "traffic_lines"),
                                         f"{out}/table", f"{out}/quarantine", f"{out}/checkpoint",
                                         CATCH_UP))
    return streams.read_traffic_totals(spark, f"{out}/table").select("phone", "up", "down", "total")


def streaming_dedup_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.streaming import streams

    out = scratch_path(spark, "stream-records")
    _await(streams.start_dedup_interactions(_stream_source(spark, tables_dir, "interaction_lines"),
                                            f"{out}/table", f"{out}/checkpoint", CATCH_UP))
    return spark.read.parquet(f"{out}/table")


def streaming_item_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from linework.streaming import streams

    out = scratch_path(spark, "stream-recommend")
    _await(streams.start_recommendations(_stream_source(spark, tables_dir, "interaction_lines"),
                                         f"{out}/table", f"{out}/checkpoint", CATCH_UP))
    return streams.read_recommendations(spark, f"{out}/table")
