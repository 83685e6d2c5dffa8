"""Ingest jobs: raw line tables to typed Parquet tables plus quarantines.

Typed tables are written partitioned by day with dynamic partition overwrite, so a rerun
replaces exactly the day partitions it writes and leaves other days alone. Access lines, of which
a delivery may hold only some of a day's, are added to what the table has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.sources import parse
from linework.sources.textio import list_subdirs


def _write_days(df: DataFrame, path: str, day_col: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
       .partitionBy(day_col).parquet(path))


def _replace_quarantine(parsed: DataFrame, path: str, *columns: str) -> None:
    """Write the rejected lines of every delivered day; a day that has none any more gets an empty folder."""
    spark, rejected = parsed.sparkSession, parse.quarantine(parsed, *columns, "day")
    stale = {d.split("=", 1)[1] for d in list_subdirs(spark, path) if d.startswith("day=")}
    if stale:
        mended = parsed.groupBy("day").agg(F.count("reason").alias("rejects")).where("rejects = 0")
        for row in mended.where(F.col("day").isin(sorted(stale))).collect():
            rejected.where("false").drop("day").write.mode("overwrite").parquet(f"{path.rstrip('/')}/day={row.day}")
    _write_days(rejected, path, "day")


def traffic_records_ingest(traffic_lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Typed (record_id, phone, up, down, day) table and its quarantine, both partitioned by day folder."""
    parsed = parse.parse_traffic(traffic_lines.select("record_id", "source_file", "line"))
    _replace_quarantine(parsed, quarantine_path, "record_id", "source_file", "line")
    records = parse.valid(parsed).select("record_id", "phone", "up", "down", "day")
    _write_days(records, table_path, "day")
    return traffic_lines.sparkSession.read.schema(records.schema).parquet(table_path)


def order_lines_ingest(order_lines: DataFrame, table_path: str, quarantine_path: str) -> DataFrame:
    """Typed (line_id, order_id, product_id, price, extra) table."""
    parsed = parse.parse_orders(order_lines.select("line_id", "source_file", "line"))
    parse.quarantine(parsed, "line_id", "source_file", "line").write.mode("overwrite").parquet(quarantine_path)
    (parse.valid(parsed).select("line_id", "order_id", "product_id", "price", "extra")
     .write.mode("overwrite").parquet(table_path))
    return order_lines.sparkSession.read.parquet(table_path)


def access_lines_ingest(access: DataFrame, table_path: str) -> DataFrame:
    """One row per line_id: log_file, ingested_at, line (CR dropped), ip and blank.

    Partitioned by the yyyymmdd day in the log file name. Re-sent copies are identical, so
    any copy serves; the de-duplication shuffles on line_id, which spreads a hot client.
    Lines that the table holds from earlier deliveries stay, and only new ones are added, so a
    delivery may be repeated, also after a stop halfway.
    """
    spark = access.sparkSession
    keyed = parse.access_lines_keyed(access.select("line_id", "log_file", "ingested_at", "line"))
    file_day = F.regexp_extract("log_file", r"([0-9]{8})[^/]*\z", 1)
    table = (keyed.dropDuplicates(["line_id"])
             .select("line_id", "log_file", "ingested_at", F.col("text").alias("line"), "ip", "blank",
                     file_day.alias("file_day")))
    new = table
    if list_subdirs(spark, table_path):
        days = [r[0] for r in access.select(F.coalesce(file_day, F.lit(""))).distinct().collect()]
        stored = (spark.read.schema(table.schema).parquet(table_path)
                  .where(F.coalesce("file_day", F.lit("")).isin(days)).select(F.col("line_id").alias("stored_id")))
        new = table.join(stored, F.col("line_id").eqNullSafe(F.col("stored_id")), "left_anti")
    new.write.mode("append").partitionBy("file_day").parquet(table_path)
    return (spark.read.schema(table.schema).parquet(table_path)
            .select("line_id", "log_file", "ingested_at", "line", "ip", "blank"))
