"""Text readers and writers: exact round trips, key order across files, bucket folders."""

import os

import pytest
from pyspark.sql import functions as F

from linework.plans import jobs
from linework.sources.textio import (
    escape_id,
    read_keyed_records,
    read_keyed_text,
    scan_text_lines,
    unescape_id,
    write_keyed_text,
    write_partitioned_text,
)


def _read_lines_in_file_order(folder):
    out = []
    for name in sorted(os.listdir(folder)):
        if name.startswith(("_", ".")):
            continue
        with open(os.path.join(folder, name), encoding="utf-8") as fh:
            out += fh.read().split("\n")[:-1]
    return out


def test_composite_keys_round_trip_with_separators(spark, tmp_dir):
    ids = [("a", "b"), ("x:y", "p,q"), ("100%", "a+b"), ("tab\there", " sp "), ("", "ü✓")]
    df = spark.createDataFrame([(a, b, i) for i, (a, b) in enumerate(ids)], "a string, b string, n bigint")
    key = F.concat(escape_id("a"), F.lit(":"), escape_id("b"))
    write_keyed_text(df.withColumn("key", key), f"{tmp_dir}/kv", ["key"], ["n"])
    back = read_keyed_text(spark, f"{tmp_dir}/kv").select(
        unescape_id(F.substring_index("key", ":", 1)).alias("a"),
        unescape_id(F.substring_index("key", ":", -1)).alias("b"), F.col("value").cast("bigint"))
    assert sorted(tuple(r) for r in back.collect()) == sorted((a, b, i) for i, (a, b) in enumerate(ids))


def test_keyed_text_is_in_key_order_across_files(spark, tmp_dir):
    df = spark.range(0, 2000).select(F.format_string("k%05d", (F.col("id") * 7919) % 2000).alias("k"),
                                     F.col("id").alias("v")).repartition(7)
    write_keyed_text(df, f"{tmp_dir}/ordered", ["k"], ["v"])
    keys = [line.split("\t")[0] for line in _read_lines_in_file_order(f"{tmp_dir}/ordered")]
    assert keys == sorted(keys) and len(keys) == 2000


def test_overwrite_leaves_no_stale_files(spark, tmp_dir):
    big = spark.range(0, 100).select(F.col("id").cast("string").alias("k"), F.lit(1).alias("v")).repartition(5)
    write_keyed_text(big, f"{tmp_dir}/out", ["k"], ["v"])
    write_keyed_text(big.limit(3).coalesce(1), f"{tmp_dir}/out", ["k"], ["v"])
    assert len(scan_text_lines(spark, f"{tmp_dir}/out").collect()) == 3


@pytest.mark.parametrize("partitioned", [False, True])
def test_a_failed_write_leaves_the_earlier_output(spark, tmp_dir, partitioned):
    def write(rows, value):
        rows = rows.select((F.col("id") % 3).cast("int").alias("bucket"), F.format_string("%03d", "id").alias("k"), value.alias("v"))
        if partitioned:
            write_partitioned_text(rows, f"{tmp_dir}/out", "bucket", "k", F.concat("k", F.lit(" "), "v"))
        else:
            write_keyed_text(rows, f"{tmp_dir}/out", ["k"], ["v"])

    def lines():
        return sorted(r.line for r in scan_text_lines(spark, f"{tmp_dir}/out").select("line").collect())

    write(spark.range(100), F.lit("old"))
    first = lines()
    stops = F.when(F.col("id") == 90, F.raise_error(F.lit("stopped part way")).cast("string")).otherwise(F.lit("new"))
    with pytest.raises(Exception, match="stopped part way"):
        write(spark.range(0, 100, 1, 4), stops)
    assert lines() == first and len(first) == 100
    assert os.listdir(tmp_dir) == ["out"]

    write(spark.range(1), F.lit("new"))
    assert len(lines()) == 1 and lines()[0].endswith("new")
    kept = [d for d in os.listdir(tmp_dir) if d.startswith("_out.before-")]
    assert len(kept) == 1 and len(os.listdir(tmp_dir)) == 2


def test_records_are_read_by_key_and_value_schemas(spark, tmp_dir):
    rows = [("x:y", 7, 1.5, "ü"), ("100%\t", -1, None, ""), ("", 0, 2.0, "a b")]
    df = spark.createDataFrame(rows, "name string, day int, price double, note string")
    key = F.concat(escape_id("name"), F.lit(":"), F.col("day").cast("string"))
    write_keyed_text(df.withColumn("key", key), f"{tmp_dir}/kv", ["key"], ["price", "note"])
    back = read_keyed_records(spark, f"{tmp_dir}/kv", "name string, day int", "price double, note string")
    assert back.dtypes == df.dtypes and set(map(tuple, back.collect())) == set(rows)

    spark.createDataFrame([("a\tb\t1\t2",), ("short\t1",), ("",)], "value string").write.text(f"{tmp_dir}/raw")
    raw = read_keyed_records(spark, f"{tmp_dir}/raw", "k string", "m bigint, n bigint").collect()
    assert sorted(map(tuple, raw), key=str) == [("a\tb", 1, 2), (None, None, None), (None, None, None)]


def test_bucket_folders_hold_only_their_phones_in_order(spark, tmp_dir):
    rows = [(b, f"1{b}{i:04d}", f"line{b}-{i:04d}") for b in range(5) for i in range(50, 0, -1)]
    df = spark.createDataFrame(rows, "bucket int, phone string, text string")
    write_partitioned_text(df, f"{tmp_dir}/buckets", "bucket", "phone", F.col("phone"))
    for b in range(5):
        phones = _read_lines_in_file_order(f"{tmp_dir}/buckets/bucket={b}")
        assert phones == sorted(phones) and len(phones) == 50
        assert all(p.startswith(f"1{b}") for p in phones)


def test_sort_job_files_follow_position(spark, tmp_dir):
    rows = [(i, "traffic/20261001/g.dat", f"1330000{i % 13:04d} {i % 7} {i % 11}") for i in range(1, 400)]
    df = spark.createDataFrame(rows, "record_id bigint, source_file string, line string").repartition(4)
    result = jobs.phone_traffic_sort_job(df, f"{tmp_dir}/sorted")
    expected = [f"{r['phone']}\t{r['up']}\t{r['down']}\t{r['total']}" for r in result.orderBy("position").collect()]
    assert _read_lines_in_file_order(f"{tmp_dir}/sorted") == expected
    positions = sorted(r[0] for r in result.select("position").collect())
    assert positions == list(range(1, 400))


def test_compressed_text_reads_like_plain_text(spark, tmp_dir):
    rows = spark.createDataFrame([(f"k{i:04d}", i) for i in range(500)], "key string, n long")
    write_keyed_text(rows, f"{tmp_dir}/packed", ["key"], ["n"], compression="gzip")
    assert sorted(map(tuple, read_keyed_records(spark, f"{tmp_dir}/packed", "key string", "n long").collect())) == sorted(map(tuple, rows.collect()))
    assert all(f.endswith(".gz") for f in os.listdir(f"{tmp_dir}/packed") if f.startswith("part-"))
