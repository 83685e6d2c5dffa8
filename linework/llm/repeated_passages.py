"""Substring deduplication: find and remove passages that occur more than once.

A passage is any run of ``min_words`` words. Level-wise doubling finds the repeated ones: short
windows that occur once can't be part of a repeated passage and go; the others are extended to
twice their length and counted again, until the windows have ``min_words`` words.

The first level needs no row for every word. From each passage it takes the short window with the
least hash. Equal passages choose the same one, and neighbouring passages mostly share it, so
about one window in fourteen is looked at.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.frames import map_columns, staged
from linework.llm.words import hash_windows, hash_words, split_words, text_blocks


def _sliding_least(keys: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` consecutive keys."""
    have = 1
    while have < width:
        step = min(have, width - have)
        keys = np.minimum(keys[:-step], keys[step:])
        have += step
    return keys


def seeds(texts: list[bytes], min_words: int) -> dict[str, np.ndarray]:
    """Runs of neighbouring passages that share their least short window.

    ``row`` is the text, ``start`` and ``count`` the run's passages by their first words, ``short``
    the hash of the shared window and ``double`` that of its extension to twice the length, to the
    side where every passage of the run has the words for it. ``short`` differs for the two sides.
    """
    width = -(-min_words // 4)
    block = split_words(texts)
    words = hash_words(block)
    short, double = hash_windows(words, width), hash_windows(words, 2 * width)
    n = len(words) - min_words + 1
    if n <= 0:
        return {k: np.zeros(0, np.int64) for k in ("row", "start", "count", "short", "double")}
    place = np.arange(len(short), dtype=np.uint64)
    least = _sliding_least((short >> np.uint64(32) << np.uint64(32)) | place, min_words - width + 1)
    seed = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.arange(n)
    row = np.searchsorted(block.first, first, "right") - 1
    whole = first + min_words <= block.first[row + 1]
    to_left = seed + 2 * width > first + min_words
    run = (seed * 2 + to_left) * 2 + whole
    begin = np.flatnonzero(np.append(True, (run[1:] != run[:-1]) | (row[1:] != row[:-1])))
    count = np.diff(np.append(begin, n))
    begin, count = begin[whole[begin]], count[whole[begin]]
    seed = seed[begin]
    return {"row": row[begin], "start": begin - block.first[row[begin]], "count": count,
            "short": (short[seed] + to_left[begin]).view(np.int64), "double": double[seed - width * to_left[begin]].view(np.int64)}


def _repeated(rows: DataFrame, *key: str) -> DataFrame:
    """The rows whose key occurs at least twice."""
    often = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    return rows.join(often, list(key), "left_semi")


def _covered(n_words: int, starts: np.ndarray, min_words: int) -> np.ndarray:
    """Which words lie in a passage that begins at one of ``starts``."""
    change = np.zeros(n_words + min_words + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + min_words, -1)
    return np.cumsum(change[:n_words]) > 0


def remove_repeated_passages(docs: DataFrame, min_words: int = 50, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Remove every word that lies in a repeated passage of ``min_words`` words (at least 8).

    Passages are compared on the input as it is, within and across texts, and all their
    occurrences go. Returns one row per input row: ``id_col``, ``text`` (unchanged if nothing was
    removed, else the words left, joined by single spaces), ``n_words`` and ``n_removed``. Null and
    empty texts have no words. Ids must be unique: rows repeated in full lose their whole text if
    it is long enough, rows that share an id but not their text share what is removed, and rows
    without an id are neither searched nor changed.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    everything = docs.select(F.col(id_col).alias("id"), body.alias("text"))
    rows, without_id = everything.where("id IS NOT NULL"), everything.where("id IS NULL")
    kind = docs.schema[id_col].dataType.simpleString()
    same = rows.select("id", F.unhex(F.sha2("text", 256)).alias("content"))
    groups = same.groupBy("content").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("n")).where("n > 1")
    copies = staged(same.join(groups.select("content", F.col("id").alias("one")), "content")
                    .select("id", (F.col("id") == F.col("one")).alias("is_first")).distinct(), "copies")

    def seeder():
        def find(ids, texts):
            for at, run in text_blocks(texts.to_pylist()):
                found = seeds(run, min_words)
                yield {"id": ids.take(found.pop("row") + at), **found}

        return find

    short = map_columns(rows, seeder, f"id {kind}, start int, count int, short long, double long")
    doubled = _repeated(staged(_repeated(short, "short").drop("short"), "repeated-seeds"), "double")
    spans = doubled.join(copies.where("NOT is_first"), "id", "left_anti").groupBy("id").agg(
        F.collect_list(F.struct("start", "count")).alias("spans"))
    spans = staged(spans, "passage-spans")

    def hasher():
        def find(ids, texts, found):
            lists = found.to_pylist()
            for at, run in text_blocks(texts.to_pylist()):
                block = split_words(run)
                one, two = (hash_windows(hash_words(block, s), min_words, s).view(np.int64) for s in (1, 2))
                rows, starts = [], []
                for i in range(len(run)):
                    begin, end = block.words_of(i)
                    start = np.concatenate([np.arange(s["start"], s["start"] + s["count"]) for s in lists[at + i]])
                    start = start[start + min_words <= end - begin]
                    rows.append(np.full(len(start), at + i))
                    starts.append(start)
                row, start = np.concatenate(rows), np.concatenate(starts)
                place = start + block.first[row - at]
                yield {"id": ids.take(row), "start": start, "one": one[place], "two": two[place]}

        return find

    passages = map_columns(rows.join(spans, "id"), hasher, f"id {kind}, start int, one long, two long")
    repeated = _repeated(passages, "one", "two").groupBy("id").agg(F.collect_list("start").alias("starts"))
    marks = repeated.join(copies.select("id", F.lit(True).alias("copied")), "id", "full")

    def remover():
        def remove(ids, texts, found, copied):
            out: dict[str, list] = {"text": [], "n_words": [], "n_removed": []}
            for body, starts, all_of_it in zip(texts.to_pylist(), found.to_pylist(), copied.to_pylist()):
                words = body.encode("utf-8", "surrogatepass").split()
                n = len(words)
                if all_of_it and n >= min_words:
                    body, kept = "", 0
                elif starts:
                    starts = np.array([s for s in starts if s + min_words <= n], np.int64)
                    left = np.flatnonzero(~_covered(n, starts, min_words)).tolist()
                    kept = len(left)
                    if kept < n:
                        body = b" ".join([words[i] for i in left]).decode("utf-8", "surrogatepass")
                else:
                    kept = n
                out["text"].append(body)
                out["n_words"].append(n)
                out["n_removed"].append(n - kept)
            return {id_col: ids, **out}

        return remove

    marked = rows.join(marks, "id", "left").select("id", "text", "starts", "copied")
    unmarked = without_id.selectExpr("id", "text", "CAST(NULL AS ARRAY<INT>) AS starts", "CAST(NULL AS BOOLEAN) AS copied")
    return map_columns(marked.union(unmarked), remover,
                       f"`{id_col}` {kind}, text string, n_words long, n_removed long")
