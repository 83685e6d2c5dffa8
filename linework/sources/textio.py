"""Readers and writers for delimited text folders.

Text outputs are folders of part files written by Spark. Writers replace the folder once the new
output is complete, so a run that fails leaves the earlier output as it was. They order lines by key across part files: a global ``orderBy`` range-partitions the rows, so part
file i holds keys below those of part file i + 1 and the files concatenated in name order are
sorted. Readers read every part file of a folder (files starting with '_' or '.' are skipped).

Composite keys such as ``item_a:item_b`` are written with each id percent-escaped for the
characters that would make the line ambiguous (``% + : , TAB CR LF``); ordinary ids are
unchanged, and :func:`unescape_id` restores the exact text.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

# Characters percent-escaped inside ids of composite keys and lists, with their escapes.
ID_ESCAPES = [("%", "%25"), ("+", "%2B"), (":", "%3A"), (",", "%2C"),
              ("\t", "%09"), ("\r", "%0D"), ("\n", "%0A")]


def escape_id(c) -> Column:
    """Percent-escape the separator characters of an id (identity for ordinary ids)."""
    out = F.col(c) if isinstance(c, str) else c
    for raw, esc in ID_ESCAPES:
        out = F.replace(out, F.lit(raw), F.lit(esc))
    return out


def unescape_id(c) -> Column:
    """Inverse of :func:`escape_id`."""
    out = F.col(c) if isinstance(c, str) else c
    return F.url_decode(out)


def scan_text_lines(spark: SparkSession, *paths: str) -> DataFrame:
    """(line): every line of the given files or folders, blank lines included.

    Only LF ends a line, so a carriage return stays part of its line.
    """
    return spark.read.option("lineSep", "\n").text(list(paths)).withColumnRenamed("value", "line")


def _as_text(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(col.cast("string"), F.lit(""))


def replace_text(df: DataFrame, path: str, *partition_cols: str, compression: str = "none") -> None:
    """Write ``df`` as text to ``path``; an output that is there stays readable until the new one is complete.

    The earlier output is then renamed to ``_<name>.before-<id>`` in the same parent folder, where it serves as a
    backup until its owner removes it. If the write fails, ``path`` is unchanged.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        df.write.partitionBy(*partition_cols).text(path, compression=compression)
        return
    parent, _, name = path.rstrip("/").rpartition("/")
    run = uuid.uuid4().hex[:12]
    beside = f"{parent}/_{name}" if parent or path.startswith("/") else f"_{name}"
    new, before = f"{beside}.new-{run}", f"{beside}.before-{run}"
    try:
        df.write.partitionBy(*partition_cols).text(new, compression=compression)
    except Exception:
        remove_own_folder(spark, new)
        raise
    _rename(spark, path, before)
    try:
        _rename(spark, new, path)
    except Exception:
        _rename(spark, before, path)
        raise


def write_sorted_lines(df: DataFrame, path: str, line: Column, order, compression: str = "none") -> None:
    """Write one line per row, in ``order`` across part files, replacing ``path``."""
    replace_text(df.orderBy(*order).select(line.alias("value")), path, compression=compression)


def write_keyed_text(df: DataFrame, path: str, key_cols, value_cols, sep: str = "\t", compression: str = "none") -> None:
    """Write ``key TAB value TAB ...`` lines in ascending key order, replacing ``path``.

    Null values are written as empty fields so later fields keep their positions. Text readers open files
    with ``compression="gzip"`` like plain ones.
    """
    parts = [_as_text(c) for c in list(key_cols) + list(value_cols)]
    write_sorted_lines(df, path, F.concat_ws(sep, *parts), [F.asc(k) for k in key_cols], compression)


def read_keyed_text(spark: SparkSession, path: str, sep: str = "\t") -> DataFrame:
    """(key, value): lines split at their last ``sep``, so keys may hold the separator."""
    lines = scan_text_lines(spark, path)
    pattern = "(?s)^(.*)" + sep + "([^" + sep + "]*)\\z"
    return lines.select(F.regexp_extract("line", pattern, 1).alias("key"),
                        F.regexp_extract("line", pattern, 2).alias("value"))


def read_keyed_records(spark: SparkSession, path: str, key: str, value: str, sep: str = "\t") -> DataFrame:
    """Lines of a key and values as typed columns, by two schemas such as ``"item_a string, item_b string"``.

    The line's last fields are the values; what stands before them is the key, which may hold ``sep``. A key of
    several columns has them escaped and joined by colons; a key of one column is taken as it is. Empty fields
    are null unless they are strings. A line with too few fields gives nulls only, and text that doesn't fit its type is an error.
    """
    keys, values = StructType.fromDDL(key).fields, StructType.fromDDL(value).fields
    pattern = "(?s)^(.*)" + f"{sep}([^{sep}]*)" * len(values) + "\\z"
    whole = F.when(F.col("line").rlike(pattern), F.col("line"))
    first = F.regexp_extract(whole, pattern, 1)
    parts = [first] if len(keys) == 1 else [unescape_id(F.get(F.split(first, ":"), i)) for i in range(len(keys))]
    parts += [F.regexp_extract(whole, pattern, i) for i in range(2, len(values) + 2)]
    typed = [p if isinstance(f.dataType, StringType) else F.nullif(p, F.lit("")).cast(f.dataType) for p, f in zip(parts, keys + values)]
    return scan_text_lines(spark, path).select(*(c.alias(f.name) for c, f in zip(typed, keys + values)))


def write_partitioned_text(df: DataFrame, path: str, bucket_col: str, sort_col: str,
                           line: Column) -> None:
    """Write one folder per bucket value, lines ordered by ``sort_col`` within each.

    A range partitioning on (bucket, sort key) gives each task a contiguous slice, so a large
    bucket is written by many tasks in order instead of by one.
    """
    dealt = df.repartitionByRange(bucket_col, sort_col).sortWithinPartitions(bucket_col, sort_col)
    replace_text(dealt.select(bucket_col, line.alias("value")), path, bucket_col)


def union_tagged_text(spark: SparkSession, *paths: str) -> DataFrame:
    """(source, line): lines of several folders as one dataset, tagged with their folder name.

    Duplicates are kept. The tag is the name of the folder directly holding each file.
    """
    lines = spark.read.option("lineSep", "\n").text(list(paths))
    return lines.select(F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2).alias("source"),
                        F.col("value").alias("line"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (HDFS, object store or local)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished: its ``_SUCCESS`` marker exists.

    Spark's output committer writes the marker only after every task's files are in place,
    so a folder without it holds a partial result and is never read as complete.
    """
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_subdirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when ``path`` does not exist)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder this run created (never call it on a caller's path)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def _rename(spark: SparkSession, source: str, target: str) -> None:
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs
    p = paths.Path(source)
    if not p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(p, paths.Path(target)):
        raise OSError(f"cannot rename {source} to {target}")
