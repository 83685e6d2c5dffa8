"""Operators over parsed phone usage records (phone, up, down).

Totals are exact 64-bit sums; Spark's ANSI mode raises on overflow instead of wrapping.
Every aggregate plans a partial (map-side) sum, so a phone holding many records is combined
in each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.functions.lines import prefix_bucket


def phone_traffic_totals(records: DataFrame) -> DataFrame:
    """(phone, up, down, total) summed over each phone's valid records."""
    return (records.groupBy("phone")
            .agg(F.sum("up").alias("up"), F.sum("down").alias("down"))
            .withColumn("total", F.col("up") + F.col("down")))


def phone_traffic_by_prefix(records: DataFrame) -> DataFrame:
    """(bucket, phone, up, down, total): totals with the bucket of the phone's prefix."""
    totals = phone_traffic_totals(records)
    return totals.select(prefix_bucket("phone").alias("bucket"), "phone", "up", "down", "total")


def phone_traffic_by_source_day(records: DataFrame) -> DataFrame:
    """(day, phone, up, down, total, records) per day folder of the source file."""
    return (records.groupBy("day", "phone")
            .agg(F.sum("up").alias("up"), F.sum("down").alias("down"),
                 F.count(F.lit(1)).alias("records"))
            .select("day", "phone", "up", "down", (F.col("up") + F.col("down")).alias("total"),
                    "records"))


def phone_traffic_bucket_summary(records: DataFrame) -> DataFrame:
    """(bucket, phones, records, up, down, total) per prefix bucket."""
    per_phone = (records.groupBy("phone")
                 .agg(F.sum("up").alias("up"), F.sum("down").alias("down"),
                      F.count(F.lit(1)).alias("records")))
    return (per_phone.groupBy(prefix_bucket("phone").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("phones"), F.sum("records").cast("bigint").alias("records"),
                 F.sum("up").alias("up"), F.sum("down").alias("down"))
            .withColumn("total", F.col("up") + F.col("down")))


def phone_traffic_top_k_per_bucket(records: DataFrame, k: int = 10) -> DataFrame:
    """(bucket, rank, phone, total, up, down): each bucket's ``k`` phones with the largest total.

    The rank filter lets Spark insert a per-partition group limit before the shuffle, so a
    bucket holding half of all phones still sends only k rows per task to its final sort.
    """
    totals = phone_traffic_by_prefix(records)
    w = Window.partitionBy("bucket").orderBy(F.desc("total"), F.asc("phone"))
    return (totals.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k)
                  .select("bucket", "rank", "phone", "total", "up", "down"))


def traffic_sort_order():
    """Sort order of the traffic sort: upload ascending, download descending, then phone and
    record_id ascending so the order is total."""
    return [F.asc("up"), F.desc("down"), F.asc("phone"), F.asc("record_id")]
