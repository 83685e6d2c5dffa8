"""Readers for the raw line tables.

Each raw table stores text lines exactly as a job would read them from files, plus where they
came from. Readers select only the columns a job needs so the Parquet scan prunes the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw line tables and their columns.
RAW_TABLES = {
    "access_lines": ["line_id", "log_file", "ingested_at", "line"],
    "app_log_lines": ["line_id", "host", "line"],
    "traffic_lines": ["record_id", "source_file", "line"],
    "order_lines": ["line_id", "source_file", "line"],
    "friend_lists": ["line_id", "line"],
    "interaction_lines": ["line_id", "file_name", "byte_offset", "line"],
}


def table_path(base_dir: str, name: str) -> str:
    """Location of table ``name`` under ``base_dir`` (one Parquet file or folder per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str, columns=None) -> DataFrame:
    """Read table ``name`` from ``base_dir``, keeping only ``columns`` when given."""
    df = spark.read.parquet(table_path(base_dir, name))
    return df.select(*columns) if columns else df
