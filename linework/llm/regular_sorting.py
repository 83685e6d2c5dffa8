"""Exact ranks of a large table, by parallel sorting with regular sampling.

Every task sorts its own rows into a run, and a row at every so many places of each run is sampled.
As these places are regular, the samples cut all runs together into segments of nearly equal size.
Rows are exchanged so that each segment meets in one task, which merges it. The number of rows in
the segments before is added to a row's place in its own.
"""

from __future__ import annotations

from bisect import bisect_right

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.frames import map_columns, staged

SAMPLES_PER_SEGMENT = 64


def _key(value: int, tie) -> tuple:
    """Sorts by falling ``value``, then by rising ``tie`` with null last."""
    return -value, tie is None, 0 if tie is None else tie


def rank_rows(rows: DataFrame, value: str, tie: str, out: str = "rank") -> DataFrame:
    """Add ``out``: 1, 2, 3... by falling ``value`` (never null), then by rising ``tie`` with null last.

    There are as many segments as shuffle partitions. The session's driver gets SAMPLES_PER_SEGMENT
    rows for each and one more for each task, however large the table is. ``rows`` should be read
    from files, as it is read several times. Equal rows get consecutive ranks.
    """
    segments = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.desc(value), F.asc_nulls_last(tie)]
    step = max(1, rows.count() // (segments * SAMPLES_PER_SEGMENT))
    place = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    runs = rows.select(value, tie).sortWithinPartitions(*order).withColumn("_place", place)
    samples = sorted(_key(r[0], r[1]) for r in runs.where(F.col("_place") % step == 0).collect())
    borders = [samples[i * len(samples) // segments] for i in range(1, segments)] if samples else []

    def placer():
        def put(*columns):
            keys = zip(columns[at_value].to_pylist(), columns[at_tie].to_pylist())
            return dict(zip(names, columns)) | {"_segment": [bisect_right(borders, _key(*k)) for k in keys]}

        return put

    names = rows.columns
    at_value, at_tie = names.index(value), names.index(tie)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    dealt = staged(map_columns(rows, placer, f"{schema}, _segment int"), "sorted-segments")
    before = Window.orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    offsets = dealt.groupBy("_segment").count().select("_segment", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_segment").orderBy(*order))
    return (dealt.withColumn(out, inside).join(F.broadcast(offsets), "_segment")
            .withColumn(out, F.col(out) + F.col("_before")).select(*rows.columns, out))
