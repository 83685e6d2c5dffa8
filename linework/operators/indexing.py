"""Consecutive row numbers over an ordered, range-partitioned frame, without a single task.

Each partition's rows are counted (one small row per partition comes back to the driver); the
running totals become a table of partition offsets, one row per partition, which is broadcast.
A row's number is its partition's offset plus its index inside the partition, read from
``monotonically_increasing_id`` (whose low 33 bits count rows within a partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.session import durable


def number_rows(ordered: DataFrame, out: str, start: int = 0) -> DataFrame:
    """Add ``out``: consecutive numbers from ``start`` in partition order, then row order.

    ``ordered`` must be checkpointed (or otherwise fixed), so partitions and their order are
    the same when counted and when numbered.
    """
    spark = ordered.sparkSession
    counts = sorted((r[0], r[1]) for r in
                    ordered.groupBy(F.spark_partition_id()).count().collect())
    offsets, running = [], start
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    table = spark.createDataFrame(offsets or [(0, start)], "_pid int, _offset bigint")
    local = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    tagged = ordered.withColumn("_pid", F.spark_partition_id()).withColumn("_local", local)
    return (tagged.join(F.broadcast(table), "_pid")
            .withColumn(out, F.col("_offset") + F.col("_local"))
            .drop("_pid", "_local", "_offset"))


def dense_ids(keys: DataFrame, key: str, id_col: str = "id") -> DataFrame:
    """(key, id) with ids 0..n-1 for the distinct values of ``key``, in ascending key order."""
    ranged = durable(keys.select(key).distinct().repartitionByRange(key).sortWithinPartitions(key))
    return number_rows(ranged, id_col).select(key, F.col(id_col).cast("int").alias(id_col))
