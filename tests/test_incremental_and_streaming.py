"""Incremental merges and streams: reruns, stops and re-sent rows never change the result."""

import os
import shutil

from pyspark.sql import functions as F

from linework.operators import logs, traffic
from linework.plans.incremental import ip_hits_incremental_merge, phone_traffic_totals_upsert
from linework.plans.ingest import access_lines_ingest
from linework.plans.ledger import open_ledger
from linework.sources import parse
from linework.sources.tables import read_table


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ip_merge_is_idempotent_and_resumable(spark, data_root, tmp_dir):
    access = read_table(spark, os.path.join(data_root, "sf0.001"), "access_lines")
    want = _rows(logs.ip_hit_counts(access))
    early = access.where(F.col("ingested_at") < F.lit("2026-10-10").cast("timestamp"))
    ip_hits_incremental_merge(early, f"{tmp_dir}/t")
    # A stop in the middle of the next batch: its ledger was written, its delta never committed.
    full = ip_hits_incremental_merge(access, f"{tmp_dir}/t")
    assert _rows(full.select("ip", "hits")) == want
    again = ip_hits_incremental_merge(access, f"{tmp_dir}/t")
    assert _rows(again) == _rows(full)


def test_ledger_is_read_in_place_and_ignores_stopped_commits(spark, tmp_dir):
    rows = spark.range(1000).withColumn("ip", F.lit("x"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        with open_ledger(spark, f"{tmp_dir}/ledger", rows.schema, "id", buckets=4) as ledger:
            ledger.add(rows.where("id < 500"), "a~1")
            ledger.add(rows, "b~stopped")
        with open_ledger(spark, f"{tmp_dir}/ledger", rows.schema, "id", buckets=16) as ledger:
            ledger.add(rows.where("id >= 900"), "b~2")
            left = ledger.unseen(rows, ["a~1", "b~2"])
            assert _rows(left.select("id")) == [(i,) for i in range(500, 900)]
            plan = left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    # The only exchange is that of the new rows.
    assert plan.count("Exchange") == 1 and "SelectedBucketsCount: 4 out of 4" in plan


def test_ip_merge_counts_a_line_resent_on_a_later_day_once(spark, tmp_dir):
    rows = [(1, "/logs/s/a.log", "2026-10-01 10:00:00", "1.1.1.1 x"),
            (1, "/logs/s/a.log", "2026-10-03 10:00:00", "1.1.1.1 x"),
            (2, "/logs/s/a.log", "2026-10-02 10:00:00", "1.1.1.1 y")]
    df = (spark.createDataFrame(rows, "line_id bigint, log_file string, ts string, line string")
          .withColumn("ingested_at", F.col("ts").cast("timestamp")).drop("ts"))
    got = ip_hits_incremental_merge(df, f"{tmp_dir}/t").collect()
    assert [(r["ip"], r["hits"]) for r in got] == [("1.1.1.1", 2)]


def test_traffic_upsert_matches_totals(spark, data_root, tmp_dir):
    lines = read_table(spark, os.path.join(data_root, "odd"), "traffic_lines")
    want = _rows(traffic.phone_traffic_totals(parse.valid(parse.parse_traffic(lines))))
    got = phone_traffic_totals_upsert(lines, f"{tmp_dir}/t")
    assert _rows(got.select("phone", "up", "down", "total")) == want
    assert _rows(phone_traffic_totals_upsert(lines, f"{tmp_dir}/t")) == _rows(got)


def _split_into_files(spark, df, folder, parts, order="line_id"):
    from pyspark.sql import Window

    ordered = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order, "line_id")))
    for p in range(1, parts + 1):
        ordered.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part{p}")


def test_closed_hours_are_final_counts(spark, data_root):
    from linework.plans import runs

    d = os.path.join(data_root, "sf0.01")
    closed = {(r["ip"], r["window_start"]): r["hits"] for r in runs.streaming_ip_hourly_hits_closed(spark, d).collect()}
    final = {(r["ip"], r["window_start"]): r["hits"] for r in runs.streaming_ip_hourly_hits(spark, d).collect()}
    assert closed
    assert all(final[k] == v for k, v in closed.items())
    latest_closed = max(k[1] for k in closed)
    assert all(k in closed for k in final if k[1] < latest_closed)


def test_hits_are_kept_when_each_delivery_holds_only_new_lines(spark, data_root, tmp_dir):
    access = read_table(spark, os.path.join(data_root, "odd"), "access_lines")
    border = F.lit("2026-10-20 12:00:00").cast("timestamp")
    for part in (access.where(F.col("ingested_at") >= border), access.where(F.col("ingested_at") < border)):
        got = ip_hits_incremental_merge(part, f"{tmp_dir}/t")
    assert _rows(got.select("ip", "hits")) == _rows(logs.ip_hit_counts(access))
    again = ip_hits_incremental_merge(access.limit(200), f"{tmp_dir}/t")
    assert _rows(again.select("ip", "hits")) == _rows(logs.ip_hit_counts(access))


def test_late_file_of_an_applied_day_is_added_once(spark, tmp_dir):
    # Made-up usage lines; the second file arrives after its day was merged.
    def lines(*rows):
        return spark.createDataFrame(rows, "record_id long, source_file string, line string")

    first = lines((1, "traffic/20261001/a.dat", "13300000001 1 2"), (2, "traffic/20261001/a.dat", "bad"))
    late = lines((3, "traffic/20261001/b.dat", "13300000001 5 6"), (4, "traffic/20261001/b.dat", "worse"))
    both = ("13300000001", 6, 8, 14, 2)
    for delivery, expected in ((first, ("13300000001", 1, 2, 3, 1)), (late, both), (late, both), (first, both)):
        got = phone_traffic_totals_upsert(delivery, f"{tmp_dir}/t")
        assert [tuple(r) for r in got.collect()] == [expected]
    assert sorted(r.record_id for r in spark.read.parquet(f"{tmp_dir}/t/_quarantine/*").collect()) == [2, 4]


def test_access_ingest_keeps_a_days_rows_when_some_are_sent_again(spark, tmp_dir):
    # Made-up log lines; file c has no day in its name.
    def lines(*rows):
        return spark.createDataFrame([(i, f"/logs/s/{f}.log", f"1.1.1.{i} x") for i, f in rows], "line_id long, log_file string, line string").withColumn(
            "ingested_at", F.lit("2026-10-05").cast("timestamp"))

    first = lines((1, "a_20261001"), (2, "a_20261001"), (3, "b_20261002"), (4, "c"), (5, "c"))
    later = lines((2, "a_20261001"), (6, "a_20261001"), (4, "c"))
    for delivery, expected in ((first, [1, 2, 3, 4, 5]), (later, [1, 2, 3, 4, 5, 6]), (later, [1, 2, 3, 4, 5, 6]), (first, [1, 2, 3, 4, 5, 6])):
        got = access_lines_ingest(delivery, f"{tmp_dir}/t").collect()
        assert sorted((r.line_id, r.ip) for r in got) == [(i, f"1.1.1.{i}") for i in expected]


def test_a_corrected_record_leaves_the_quarantine(spark, tmp_dir):
    from linework.plans.ingest import traffic_records_ingest

    # Made-up records: the second is sent again in a readable form.
    def deliver(*lines):
        rows = spark.createDataFrame([(i, "traffic/20261001/a.dat", line) for i, line in enumerate(lines)], "record_id long, source_file string, line string")
        return traffic_records_ingest(rows, f"{tmp_dir}/table", f"{tmp_dir}/rejected").count()

    assert deliver("13300000001 1 2", "13300000001 one 2") == 1
    assert spark.read.parquet(f"{tmp_dir}/rejected").count() == 1
    assert deliver("13300000001 1 2", "13300000001 1 2") == 2
    assert spark.read.parquet(f"{tmp_dir}/rejected/day=20261001").count() == 0
