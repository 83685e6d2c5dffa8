"""Resampling documents towards a target distribution, by importance weights of hashed n-grams.

Words are runs of digits, ASCII letters and all other characters beyond ASCII, with A-Z
lower-cased. A document's features are its single words and pairs of consecutive words, hashed
into buckets. A bucket's gain says how much more often the target texts use it than the documents
do, and a document's weight is the mean gain of its features. With Gumbel noise added, which
depends on the seed and the document's id only, the highest scores are a sample without
replacement in proportion to the exponential of the weights.
"""

from __future__ import annotations

import math
import zlib

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.frames import map_columns, staged
from linework.llm.regular_sorting import rank_rows
from linework.llm.words import text_blocks

BUCKETS = 10_000
#: The state change of CRC-32 for each byte.
_CRC = np.array([zlib.crc32(bytes([b ^ 255])) ^ 0xFF000000 for b in range(256)], np.uint32)
#: Each byte lower-cased; 0 for those that no word holds.
_LETTER = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 0 for b in range(256)], np.uint8)
_LONG_WORD = 48


def crc32_of_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, before: np.ndarray) -> np.ndarray:
    """CRC-32 of each byte range of ``data``, continued from the checksum ``before`` it."""
    order = np.argsort((starts - ends).clip(-_LONG_WORD - 1), kind="stable")
    at, state = starts[order], ~before[order]
    left = np.searchsorted((starts - ends)[order].clip(-_LONG_WORD - 1), -np.arange(_LONG_WORD + 1), side="left")
    for step in range(_LONG_WORD):
        n = left[step]
        if not n:
            break
        state[:n] = _CRC[(state[:n] ^ data[at[:n] + step]) & 255] ^ (state[:n] >> 8)
    out = np.empty_like(state)
    out[order] = ~state
    for i in order[: left[_LONG_WORD]]:
        out[i] = zlib.crc32(data[starts[i] + _LONG_WORD : ends[i]].tobytes(), int(out[i]))
    return out


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all words and of all pairs, and the number of words before each text and after the last.

    The pair at a place consists of its word and the next one; at a text's last word it is -1.
    """
    data = _LETTER[np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)]
    edge = np.flatnonzero((data[1:] > 0) != (data[:-1] > 0)) + 1
    if data[0]:
        edge = np.concatenate(([0], edge))
    starts, ends = edge[0::2], edge[1::2]
    first = np.searchsorted(starts, np.cumsum([0] + [len(t) + 1 for t in texts]))
    words = crc32_of_ranges(data, starts, ends, np.zeros(len(starts), np.uint32))
    space = ~words[:-1]
    space = ~(_CRC[(space ^ 32) & 255] ^ (space >> 8))
    pairs = np.full(len(words), -1, np.int64)
    pairs[:-1] = crc32_of_ranges(data, starts[1:], ends[1:], space) % BUCKETS
    pairs[first[1:][first[1:] > 0] - 1] = -1
    return (words % BUCKETS).astype(np.int64), pairs, first


def bucket_counts(texts: DataFrame, text: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket; only BUCKETS sums leave the tasks."""

    def counter():
        def count(column):
            total = np.zeros(BUCKETS, np.int64)
            for _, run in text_blocks(t.as_py() for t in column):
                words, pairs, _ = features(run)
                total += np.bincount(words, minlength=BUCKETS) + np.bincount(pairs[pairs >= 0], minlength=BUCKETS)
            used = np.flatnonzero(total)
            return {"bucket": used, "n": total[used]}

        return count

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in map_columns(texts.select(text), counter, "bucket int, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(docs: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of each bucket's smoothed share in the target over that in the documents."""
    s, t = float(docs.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((a + 1.0) * s / ((b + 1.0) * t))) for a, b in zip(target.tolist(), docs.tolist())], np.int64)


def weigh_documents(docs: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``id_col``, ``n_words``, ``n_features`` and ``weight``, the floored mean gain of each whole text's features."""
    table = docs.sparkSession.sparkContext.broadcast(gains)

    def scorer():
        def score(ids, column):
            n_words, weights = [], []
            for _, run in text_blocks(t.as_py() for t in column):
                words, pairs, first = features(run)
                gain = table.value[words] + np.where(pairs >= 0, table.value[pairs], 0)
                total = np.concatenate(([0], np.cumsum(gain)))
                n = np.diff(first)
                n_words += n.tolist()
                weights += ((total[first[1:]] - total[first[:-1]]) // np.maximum(2 * n - 1, 1)).tolist()
            return {id_col: ids, "n_words": n_words, "n_features": [max(2 * n - 1, 0) for n in n_words], "weight": weights}

        return score

    kind = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs.select(id_col, text), scorer, f"`{id_col}` {kind}, n_words long, n_features long, weight long")


def gumbel_noise(seed: int, id_col: str):
    """Thousandths of Gumbel noise, floored, from a hash of the seed and the id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    share = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


def resample(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Draw ``percent`` of the documents with at least ``min_words`` words, most of them like the target texts.

    Returns every row's ``id_col``, ``n_features``, ``weight``, ``score`` and ``rank``: 1, 2, 3... for the
    drawn rows by falling score, then rising id, and null for the others. A null or empty text has no
    features and weight 0. Rows that share an id share their noise, and each may be drawn; a null id
    comes after others of the same score. An empty target leaves all gains to the documents' own counts.
    """
    gains = bucket_gains(bucket_counts(docs, text), bucket_counts(target, text))
    scored = weigh_documents(docs, gains, id_col, text).withColumn("score", F.col("weight") + gumbel_noise(seed, id_col))
    scored = staged(scored, "importance-scores")
    long_enough = F.col("n_words") >= min_words
    ranked = rank_rows(scored.where(long_enough), "score", id_col)
    drawn = scored.where(long_enough).count() * percent // 100
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long").alias("rank")
    columns = [id_col, "n_features", "weight", "score"]
    return ranked.select(*columns, rank).union(scored.where(~long_enough).select(*columns, F.lit(None).cast("long")))
