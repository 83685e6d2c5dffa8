"""Ledgers: which ids a merged table has counted, in files bucketed by id.

A ledger is an external table with one partition for each commit and the same buckets in all of them. New rows
are exchanged once to meet the buckets of their ids; what the ledger holds is read in place,
however long its history is. Only the files are kept. The catalog entry that tells Spark of
the buckets lives as long as the run that needs it.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linework.sources.textio import list_subdirs


class Ledger:
    """An open ledger; see :func:`open_ledger`."""

    def __init__(self, spark: SparkSession, table: str, id_col: str, buckets: int, columns: list[str]) -> None:
        self.spark, self.table, self.id_col, self.buckets, self.columns = spark, table, id_col, buckets, columns

    def rows(self, commits: list[str]) -> DataFrame:
        """The rows that the given commits added."""
        return self.spark.table(self.table).where(F.col("commit").isin(commits)).drop("commit")

    def unseen(self, rows: DataFrame, commits: list[str]) -> DataFrame:
        """The rows whose ids none of the given commits has."""
        return rows.join(self.rows(commits).select(self.id_col), self.id_col, "left_anti") if commits else rows

    def add(self, rows: DataFrame, commit: str) -> DataFrame:
        """Write ``rows`` as a new commit and return them as written."""
        dealt = rows.select(*self.columns, F.lit(commit).alias("commit")).repartition(self.buckets, self.id_col)
        dealt.write.insertInto(self.table)
        return self.rows([commit])


@contextmanager
def open_ledger(spark: SparkSession, folder: str, schema: StructType, id_col: str, buckets: int | None = None) -> Iterator[Ledger]:
    """Open the ledger in ``folder``, or begin one with the columns of ``schema``, bucketed by ``id_col``.

    A new ledger gets ``buckets`` buckets, by default as many as the session has shuffle partitions. One
    that exists keeps its own number, which is part of its folder's name.
    """
    known = [d for d in list_subdirs(spark, folder) if d.startswith("buckets=")]
    name = known[0] if known else f"buckets={buckets or spark.conf.get('spark.sql.shuffle.partitions')}"
    table, buckets = f"linework_ledger_{uuid.uuid4().hex}", int(name.split("=")[1])
    path = f"{folder.rstrip('/')}/{name}".replace("'", "\\'")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    spark.sql(f"CREATE TABLE {table} ({columns}, commit string) USING parquet PARTITIONED BY (commit) "
              f"CLUSTERED BY (`{id_col}`) SORTED BY (`{id_col}`) INTO {buckets} BUCKETS LOCATION '{path}'")
    try:
        if known:
            spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        yield Ledger(spark, table, id_col, buckets, schema.names)
    finally:
        spark.sql(f"DROP TABLE {table}")
