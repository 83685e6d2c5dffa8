"""Helpers shared by the text operators: staging, Arrow batches, row counts."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from linework.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared checkpoint folder and read it back.

    Cuts lineage, so that lost executors repeat only what follows, and fixes row order and
    generated numbers.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_by(df: DataFrame, key: str, buckets: int, name: str) -> DataFrame:
    """Like :func:`staged`, in files bucketed by ``key``: joins and groups on it read them in place.

    Every task writes a file for each bucket that it has rows of, so ``key`` should have few values in a task.
    The catalog entry that tells Spark of the buckets is dropped at once; the files stay.
    """
    spark, table = df.sparkSession, f"linework_staged_{uuid.uuid4().hex}"
    df.write.format("parquet").bucketBy(buckets, key).option("path", scratch_path(spark, name)).saveAsTable(table)
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def with_row_ids(docs: DataFrame, order: Column, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Add ``_row_id``, which differs in every row and is never null.

    It is the row's id where ids are unique; otherwise rows are numbered by ``order`` and staged,
    so that each keeps its number however often the result is read.
    """
    unclear = docs.groupBy(id_col).agg(F.count(F.lit(1)).alias("n")).where(F.col(id_col).isNull() | (F.col("n") > 1))
    if unclear.isEmpty():
        return docs.withColumn("_row_id", F.col(id_col))
    return staged(docs.orderBy(order, F.xxhash64(text)).withColumn("_row_id", F.monotonically_increasing_id()), "numbered-rows")


def map_columns(df: DataFrame, make: Callable[[], Callable[..., dict]], schema: str) -> DataFrame:
    """Apply a function of whole columns to every Arrow batch of ``df``.

    ``make`` runs once per task and returns the function, which takes one Arrow array per
    column and returns a dict of output columns in the order of ``schema``.
    """
    arrow = to_arrow_schema(df.sparkSession.createDataFrame([], schema).schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = make()
        for batch in batches:
            for out in _results(apply(*batch.columns)):
                yield pa.RecordBatch.from_arrays([_column(out[f.name], f.type) for f in arrow], schema=arrow)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(run, schema)


def _results(made):
    return [made] if isinstance(made, dict) else made


def _column(values, kind: pa.DataType) -> pa.Array:
    return values.cast(kind) if isinstance(values, pa.Array) else pa.array(values, kind)
