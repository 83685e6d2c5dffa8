"""Idempotent incremental merges into persistent tables, one delivery at a time.

A merged table is a folder of commits. A commit first adds to the table's ledger the rows whose ids
it had not counted before, and then writes its ``delta``, the per-key changes derived from those
rows; it counts once Spark has committed the delta (``_SUCCESS``). A day's first delivery is
commit ``<day>``. Rows that arrive for the day later become ``<day>.2`` and so on, and a
replay, which has no new rows, makes no commit. Every attempt has a mark of its own, so what a
stopped one left in the ledger is never read. The current table is the sum of all deltas in
the folder, whatever the latest delivery held.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linework.operators.approx import utc_day
from linework.operators.logs import keyed_access_lines
from linework.plans.ledger import open_ledger
from linework.sources import parse
from linework.sources.textio import committed, list_subdirs, remove_own_folder


def _batch_dir(root: str, batch: str) -> str:
    return f"{root.rstrip('/')}/batch={batch}"


def _commits(spark: SparkSession, root: str) -> list[str]:
    """Folder names of all commits of the table, without ``batch=``."""
    names = [d.split("=", 1)[1] for d in list_subdirs(spark, root) if d.startswith("batch=")]
    return sorted(n for n in names if committed(spark, _batch_dir(root, n) + "/delta"))


def _label(commit: str) -> str:
    """A commit's name without the mark of the attempt that made it."""
    return commit.split("~")[0]


def _apply_batches(spark: SparkSession, root: str, days, rows_of, id_col: str, to_delta, buckets: int | None) -> None:
    """Commit what each of ``days`` adds to the table; the ledger's history is read where it lies."""
    done = _commits(spark, root)
    days = list(days)
    if not days:
        return
    with open_ledger(spark, f"{root.rstrip('/')}/_ledger", rows_of(days[0]).schema, id_col, buckets) as ledger:
        for day in days:
            earlier = sum(_label(b) == day or b.startswith(f"{day}.") for b in done)
            commit = f"{day}.{earlier + 1}" if earlier else day
            commit += f"~{uuid.uuid4().hex[:8]}"
            added = ledger.add(ledger.unseen(rows_of(day), done), commit)
            if earlier and added.isEmpty():
                continue
            to_delta(added).write.parquet(_batch_dir(root, commit) + "/delta")
            done.append(commit)


def _staged(df: DataFrame, root: str, batch_col: str):
    """Write ``df`` once, partitioned by ``batch_col``, so each batch scans only its partition.

    Returns the staged frame and its folder, a new one for this run; the run removes it when
    all batches are applied.
    """
    path = f"{root.rstrip('/')}/_staging/{uuid.uuid4().hex}"
    df.write.partitionBy(batch_col).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def _deltas(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(*[_batch_dir(root, b) + "/delta" for b in _commits(spark, root)])


def ip_hits_incremental_merge(access: DataFrame, root: str, buckets: int | None = None) -> DataFrame:
    """Fold access lines into a per-address hit table, one UTC ingestion day per batch.

    Returns (ip, hits, last_ingested_at) after every batch has been applied. A new table's ledger
    has ``buckets`` buckets; choose them so that one holds what a task can sort.
    """
    spark = access.sparkSession
    keyed = keyed_access_lines(access, "ingested_at").withColumn(
        "batch_day", F.date_format(utc_day("ingested_at"), "yyyy-MM-dd"))
    staged, staging = _staged(keyed, root, "batch_day")
    days = sorted(str(r[0]) for r in staged.select("batch_day").distinct().collect())

    def new_rows(day):
        return (staged.where(F.col("batch_day") == F.lit(day))
                .select("line_id", "ip", "ingested_at").dropDuplicates(["line_id"]))

    def to_delta(ledger):
        return ledger.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"),
                                        F.max("ingested_at").alias("last_ingested_at"))

    _apply_batches(spark, root, days, new_rows, "line_id", to_delta, buckets)
    remove_own_folder(spark, staging)
    return (_deltas(spark, root).groupBy("ip")
            .agg(F.sum("hits").cast("bigint").alias("hits"),
                 F.max("last_ingested_at").alias("last_ingested_at")))


def phone_traffic_totals_upsert(traffic_lines: DataFrame, root: str, buckets: int | None = None) -> DataFrame:
    """Merge traffic files into per-phone totals, one day folder of files per batch.

    Invalid lines are added to ``_quarantine/<day>``, each once. Returns
    (phone, up, down, total, files) after every batch has been applied.
    """
    spark = traffic_lines.sparkSession
    parsed = parse.parse_traffic(traffic_lines.select("record_id", "source_file", "line"))
    staged, staging = _staged(parsed.withColumn("batch_day", F.coalesce("day", F.lit("_no_folder"))).drop("day"),
                              root, "batch_day")
    days = sorted(str(r[0]) for r in staged.select("batch_day").distinct().collect())

    def new_rows(day):
        batch = staged.where(F.col("batch_day") == F.lit(day))
        rejected, path = parse.quarantine(batch, "record_id", "source_file", "line"), f"{root.rstrip('/')}/_quarantine/{day}"
        if committed(spark, path):
            rejected = rejected.join(spark.read.parquet(path).select("record_id"), "record_id", "left_anti")
        rejected.write.mode("append").parquet(path)
        return parse.valid(batch).select("record_id", "phone", "up", "down", "source_file")

    def to_delta(ledger):
        return ledger.groupBy("phone", "source_file").agg(F.sum("up").alias("up"), F.sum("down").alias("down"))

    _apply_batches(spark, root, days, new_rows, "record_id", to_delta, buckets)
    remove_own_folder(spark, staging)
    return (_deltas(spark, root).groupBy("phone")
            .agg(F.sum("up").alias("up"), F.sum("down").alias("down"),
                 F.count_distinct("source_file").alias("files"))
            .select("phone", "up", "down", (F.col("up") + F.col("down")).alias("total"), "files"))


def apply_ip_hits_delivery(access: DataFrame, root: str, delivery: str, buckets: int | None = None) -> None:
    """Add one delivery of access lines to the hit table; lines it has counted before change nothing."""
    def to_delta(ledger):
        return ledger.groupBy("ip").agg(F.count(F.lit(1)).alias("hits"), F.max("ingested_at").alias("last_ingested_at"))

    rows = keyed_access_lines(access, "ingested_at").select("line_id", "ip", "ingested_at").dropDuplicates(["line_id"])
    _apply_batches(access.sparkSession, root, [delivery], lambda _: rows, "line_id", to_delta, buckets)


def ip_hits_changes(spark: SparkSession, root: str) -> DataFrame:
    """(batch, ip, added, hits): what each commit of a hit table added, and the address's hits after it."""
    deltas = [spark.read.parquet(_batch_dir(root, b) + "/delta").select(F.lit(_label(b)).alias("batch"), "ip", "hits")
              for b in _commits(spark, root)]
    so_far = Window.partitionBy("ip").orderBy("batch")
    return reduce(DataFrame.unionAll, deltas).select("batch", "ip", F.col("hits").alias("added"), F.sum("hits").over(so_far).alias("hits"))
