"""Complete batch jobs: read a raw line table, compute, write text results and quarantines.

Each job returns its result as a DataFrame. The result is checkpointed once into the shared
``spark.checkpoint.dir`` folder and both the text output and the returned frame read from
that copy, so the input is scanned once per job and a lost executor recomputes from the
checkpoint, not from the raw lines. Errors are never swallowed: a failed write raises.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.operators import friends, logs, orders, recommend, traffic
from linework.operators.score_blocks import scores_from_preferences
from linework.operators.indexing import number_rows
from linework.operators.traffic import traffic_sort_order
from linework.session import durable, stored
from linework.sources import parse
from linework.sources.textio import (
    escape_id,
    read_keyed_records,
    write_keyed_text,
    write_partitioned_text,
    write_sorted_lines,
)


def _write_quarantine(rejected: DataFrame, path: str | None) -> None:
    if path:
        rejected.write.mode("overwrite").parquet(path)


def access_log_ip_hits_job(access: DataFrame, output_path: str) -> DataFrame:
    """Count access-log lines per client token; write ``ip TAB hits`` lines in ip order."""
    result = durable(logs.ip_hit_counts(access))
    write_keyed_text(result, output_path, ["ip"], ["hits"])
    return result


def app_log_distinct_dates_job(app_log: DataFrame, output_path: str) -> DataFrame:
    """Distinct leading date tokens of application log lines, one per line, in order."""
    result = durable(logs.distinct_dates(app_log))
    write_sorted_lines(result, output_path, F.col("date"), [F.asc("date")])
    return result


def phone_traffic_totals_job(traffic_lines: DataFrame, output_path: str,
                             quarantine_path: str | None = None) -> DataFrame:
    """Per-phone totals as ``phone TAB up TAB down TAB total`` lines in phone order."""
    parsed = parse.parse_traffic(traffic_lines.select("record_id", "source_file", "line"))
    _write_quarantine(parse.quarantine(parsed, "record_id", "source_file", "line"), quarantine_path)
    result = durable(traffic.phone_traffic_totals(parse.valid(parsed)))
    write_keyed_text(result, output_path, ["phone"], ["up", "down", "total"])
    return result


def phone_traffic_prefix_partition_job(traffic_lines: DataFrame, output_path: str,
                                       quarantine_path: str | None = None) -> DataFrame:
    """Per-phone totals written to one ``bucket=N`` folder per prefix bucket, phone-ordered."""
    parsed = parse.parse_traffic(traffic_lines.select("record_id", "source_file", "line"))
    _write_quarantine(parse.quarantine(parsed, "record_id", "source_file", "line"), quarantine_path)
    result = durable(traffic.phone_traffic_by_prefix(parse.valid(parsed)))
    line = F.concat_ws("\t", "phone", F.col("up").cast("string"), F.col("down").cast("string"),
                       F.col("total").cast("string"))
    write_partitioned_text(result, output_path, "bucket", "phone", line)
    return result


def phone_traffic_sort_job(traffic_lines: DataFrame, output_path: str,
                           quarantine_path: str | None = None) -> DataFrame:
    """Every valid record in (up asc, down desc, phone, record_id) order, with its position.

    The records are range-partitioned on the full sort key and checkpointed, so partition i
    holds the i-th slice of the order. Positions are each partition's offset (from a count of
    rows per partition, one small row per partition) plus the row's index inside it; no step
    moves the whole table into one task.
    """
    parsed = parse.parse_traffic(traffic_lines.select("record_id", "source_file", "line"))
    _write_quarantine(parse.quarantine(parsed, "record_id", "source_file", "line"), quarantine_path)
    records = (parse.valid(parsed)
               .select("record_id", "phone", "up", "down", (F.col("up") + F.col("down")).alias("total")))
    order = traffic_sort_order()
    ranged = durable(records.repartitionByRange(*order).sortWithinPartitions(*order))
    numbered = number_rows(ranged, "position", start=1)
    result = numbered.select(F.col("position").cast("bigint").alias("position"),
                             "record_id", "phone", "up", "down", "total")
    line = F.concat_ws("\t", "phone", F.col("up").cast("string"), F.col("down").cast("string"),
                       F.col("total").cast("string"))
    ranged.select(line.alias("value")).write.mode("overwrite").text(output_path)
    return result


def order_max_price_job(order_lines: DataFrame, output_path: str,
                        quarantine_path: str | None = None) -> DataFrame:
    """Highest line price per order as ``order_id TAB max_price`` lines in order_id order."""
    parsed = parse.parse_orders(order_lines.select("line_id", "source_file", "line"))
    _write_quarantine(parse.quarantine(parsed, "line_id", "source_file", "line"), quarantine_path)
    result = durable(orders.order_max_price(parse.valid(parsed)))
    write_keyed_text(result, output_path, ["order_id"], ["max_price"])
    return result


def mutual_friends_job(friend_lists: DataFrame, output_path: str, inverted_path: str,
                       quarantine_path: str | None = None) -> DataFrame:
    """Common friends per pair as ``a-b TAB f1,f2`` lines, inverted lists as a side output."""
    parsed = parse.parse_friend_lists(friend_lists.select("line_id", "line"))
    _write_quarantine(parse.quarantine(parsed, "line_id", "line"), quarantine_path)
    edges = durable(friends.friend_edges(parse.valid(parsed)))
    inverted = friends.friend_inverted_lists(edges)
    write_sorted_lines(inverted, inverted_path,
                       F.concat_ws("\t", "friend", F.array_join("listed_by", ",")), [F.asc("friend")])
    result = durable(friends.mutual_friends(edges))
    line = F.concat(F.col("person_a"), F.lit("-"), F.col("person_b"), F.lit("\t"),
                    F.array_join("friends", ","))
    write_sorted_lines(result, output_path, line, [F.asc("person_a"), F.asc("person_b")])
    return result


def recommendation_list_line(top: DataFrame) -> DataFrame:
    """(user_id, value) with value ``user TAB item:score,item:score,`` in rank order."""
    entries = F.transform(F.sort_array(F.collect_list(F.struct("rank", "item_id", "score"))),
                          lambda e: F.concat(escape_id(e["item_id"]), F.lit(":"),
                                             e["score"].cast("string"), F.lit(".0,")))
    return (top.groupBy("user_id")
            .agg(F.concat(F.col("user_id"), F.lit("\t"), F.array_join(entries, "")).alias("value")))


def write_recommendation_lists(top: DataFrame, path: str) -> None:
    """Write one ``user TAB item:score,...`` line per user, users in ascending order."""
    write_sorted_lines(recommendation_list_line(top), path, F.col("value"), [F.asc("user_id")])


def item_recommendation_job(interaction_lines: DataFrame, output_path: str,
                            quarantine_path: str | None = None, k: int = 10,
                            stages_path: str | None = None) -> DataFrame:
    """Raw behaviour CSV to each user's ``k`` best items by co-occurrence.

    With ``stages_path`` the distinct records, preferences, co-occurrence and scores are kept
    as Parquet folders there (see :mod:`linework.plans.resume` for restarting from them).
    """
    if stages_path:
        from linework.plans.resume import run_recommender_stages
        return run_recommender_stages(interaction_lines, stages_path, output_path,
                                      quarantine_path=quarantine_path, k=k)
    lines = interaction_lines.select("line_id", "file_name", "byte_offset", "line")
    parsed = parse.parse_interactions(lines)
    _write_quarantine(parse.quarantine(parsed, "line_id", "file_name", "byte_offset", "line"),
                      quarantine_path)
    records = parse.interaction_records(lines)
    scores = scores_from_preferences(stored(recommend.user_item_preferences(records), "preferences"), k)
    result = durable(recommend.recommend_top_k(scores, k))
    write_recommendation_lists(result, output_path)
    return result


def friend_lists_merged_job(friend_lists: DataFrame, table_path: str,
                            quarantine_path: str | None = None) -> DataFrame:
    """Write the merged adjacency table (person, friends, lines); quarantine colon-less lines."""
    parsed = parse.parse_friend_lists(friend_lists.select("line_id", "line"))
    _write_quarantine(parse.quarantine(parsed, "line_id", "line"), quarantine_path)
    merged = friends.friend_lists_merged(parse.valid(parsed))
    merged.write.mode("overwrite").parquet(table_path)
    return friend_lists.sparkSession.read.parquet(table_path)


def access_sessions_job(access: DataFrame, table_path: str, quarantine_path: str | None = None) -> DataFrame:
    """Write each address's visits as a table; lines without a readable time go to the quarantine."""
    parsed = parse.parse_stamped(access.select("line_id", "log_file", "line"))
    _write_quarantine(parse.quarantine(parsed, "line_id", "log_file", "line"), quarantine_path)
    logs.visits(parse.valid(parsed)).write.mode("overwrite").parquet(table_path)
    return access.sparkSession.read.parquet(table_path)


def access_path_report_job(access: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Requests, clients, errors and bytes per path; lines without a readable request go to the quarantine."""
    parsed = parse.parse_requests(access.select("line_id", "log_file", "line"))
    _write_quarantine(parse.quarantine(parsed, "line_id", "log_file", "line"), quarantine_path)
    return logs.path_report(parse.valid(parsed))


def compare_phone_totals(spark: SparkSession, before_path: str, after_path: str) -> DataFrame:
    """Two outputs of the phone totals job side by side, with the change of each phone's total."""
    values = ["up", "down", "total"]
    before, after = (read_keyed_records(spark, path, "phone string", ", ".join(f"{v}_{when} bigint" for v in values))
                     for path, when in ((before_path, "before"), (after_path, "after")))
    change = F.coalesce("total_after", F.lit(0)) - F.coalesce("total_before", F.lit(0))
    return before.join(after, "phone", "full").withColumn("change", change)
