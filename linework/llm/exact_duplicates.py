"""Exact deduplication by content-defined chunk recipes.

Texts are cut where their own bytes say so, so equal passages give equal chunks wherever they
stand. Distinct chunks get short identifiers, checked to stand for one chunk each, and a text
becomes the ordered list of its identifiers: its recipe. Texts are equal when their recipes are.
Only digests and identifiers are shuffled; a text, however long, never leaves its scan.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.frames import map_columns, staged

MIN_CHUNK, MEAN_CHUNK, MAX_CHUNK = 4 << 10, 16 << 10, 64 << 10
_BYTE_VALUES = np.random.default_rng(5).integers(0, 1 << 32, 256, np.uint32)


def cut_points(data: bytes) -> list[int]:
    """Ends of the chunks of ``data``: where a hash of the last 16 bytes hits a fixed pattern.

    Chunks hold MIN_CHUNK to MAX_CHUNK bytes, the last one possibly fewer.
    """
    n = len(data)
    if n <= MIN_CHUNK:
        return [n]
    rolling = _BYTE_VALUES[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):
        ahead = rolling[step:].copy()
        ahead += rolling[:-step] * np.uint32(pow(0x9E3779B1, step, 1 << 32))
        rolling = ahead
    ends, last = [], 0
    for cut in (np.flatnonzero(rolling >> np.uint32(8) < (1 << 24) // MEAN_CHUNK) + 16).tolist():
        while cut - last > MAX_CHUNK:
            last += MAX_CHUNK
            ends.append(last)
        if cut - last >= MIN_CHUNK:
            last = cut
            ends.append(cut)
    while n - last > MAX_CHUNK:
        last += MAX_CHUNK
        ends.append(last)
    return ends if last == n else [*ends, n]


def chunk_digests(data: bytes) -> list[bytes]:
    """SHA-256 of each chunk in order."""
    begin, out = 0, []
    for end in cut_points(data):
        out.append(hashlib.sha256(data[begin:end]).digest())
        begin = end
    return out


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Group rows of equal text; the row with the largest id of each group is to stay.

    Returns one row per input row: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``. A null text counts as an empty one. Rows repeated with the same id count in
    ``group_size``, and exactly one row of a group is ``kept``; a null id stays only where its
    group has no other.
    """

    def digester():
        def digest(ids, texts):
            data = [t.encode("utf-8", "surrogatepass") for t in texts.to_pylist()]
            return {id_col: ids, "text_sha256": [hashlib.sha256(d).hexdigest() for d in data],
                    "chunks": pa.array([chunk_digests(d) for d in data], pa.list_(pa.binary()))}

        return digest

    id_type = docs.schema[id_col].dataType.simpleString()
    read = docs.select(id_col, F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = map_columns(read, digester, f"`{id_col}` {id_type}, text_sha256 string, chunks array<binary>")
    rows = staged(rows.withColumn("row", F.monotonically_increasing_id()), "chunk-digests")

    places = rows.select("row", F.posexplode("chunks").alias("place", "digest"))
    recipes = (places.join(_identifiers(places), "digest")
               .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("place", "id"))).getField("id").alias("recipe")))
    texts = rows.drop("chunks").join(recipes, "row")
    groups = texts.groupBy("recipe").agg(
        F.max(F.struct(F.col(id_col), F.col("row"))).alias("last"), F.count(F.lit(1)).alias("group_size"))
    return texts.join(groups, "recipe").select(
        id_col, F.col(f"last.{id_col}").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256")


def _identifiers(places: DataFrame) -> DataFrame:
    """(digest, id) of the distinct chunks: 8 bytes, or the whole digest where those are not unique."""
    short = F.substring("digest", 1, 8)
    distinct = places.select("digest").distinct()
    sharing = distinct.groupBy(short.alias("short")).agg(F.count(F.lit(1)).alias("n"), F.first("digest").alias("one"))
    alone = sharing.where("n = 1").select(F.col("one").alias("digest"), F.col("short").alias("id"))
    clashing = distinct.withColumn("short", short).join(sharing.where("n > 1"), "short", "left_semi")
    return alone.unionByName(clashing.select("digest", F.col("digest").alias("id")))
