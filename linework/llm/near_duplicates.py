"""Near-duplicate groups by MinHash: banded universal hash minima, checked on full shingle sets.

Documents whose sets of word shingles have a Jaccard similarity of at least ``similarity`` are
linked, and groups are what links connect. Documents with equal sets are one class from the
start. Classes that share a band are candidates. To avoid all pairs of a large group, members of
a band are first compared with the band's least member, its leader; what that already connects
needs no further comparison. If a band is not all connected, its members also meet the most typical
of them, whose shingles are the most used: texts that each depart from one original in their own way
are closer to what is nearest to the original than to each other. Of the others, those are compared
that can still be linked: with the rarest shingles first, similar sets must share one of their first
few, and enough behind it. So no link is lost, and a large group gives few pairs. Such
candidates pass if their signatures agree often enough, and every link is checked on full sets.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.components import connected_components
from linework.llm.frames import map_columns, staged
from linework.llm.words import hash_windows, hash_words, split_words, text_blocks

MINIMA, BANDS, ROWS = 128, 24, 4


def shingle_sets(texts: list[str | None], width: int) -> list[np.ndarray]:
    """Each text's sorted distinct hashes of ``width`` consecutive words, with A-Z lower-cased.

    A text of fewer words has its whole word sequence as the only shingle, an empty one none.
    """
    out = []
    for _, run in text_blocks(texts):
        block = split_words(run, lower=True)
        words = hash_words(block)
        shingles = hash_windows(words, width)
        for i in range(len(run)):
            begin, end = block.words_of(i)
            if end - begin >= width:
                out.append(np.unique(shingles[begin : end - width + 1]))
            else:
                out.append(hash_windows(words[begin:end], end - begin, seed=end - begin) if end > begin else words[:0])
    return out


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MINIMA universal hash minima of each set; all sets must have members."""
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 1 << 63, MINIMA, np.uint64) * np.uint64(2) + np.uint64(1)
    terms = rng.integers(0, 1 << 64, MINIMA, np.uint64)
    out = np.empty((len(sets), MINIMA), np.uint32)
    begin = 0
    while begin < len(sets):
        end, size = begin, 0
        while end < len(sets) and (size < 100_000 or end == begin):
            size += len(sets[end])
            end += 1
        values = np.concatenate(sets[begin:end])
        offsets = np.cumsum([0] + [len(s) for s in sets[begin : end - 1]])
        for j in range(MINIMA):
            hashed = ((values * factors[j] + terms[j]) >> np.uint64(32)).astype(np.uint32)
            out[begin:end, j] = np.minimum.reduceat(hashed, offsets)
        begin = end
    return out


def _describe(width: int):
    def make():
        def describe(ids, texts):
            sets = shingle_sets(texts.to_pylist(), width)
            full = [i for i, s in enumerate(sets) if len(s)]
            minima = signatures([sets[i] for i in full])
            rows = minima[:, : BANDS * ROWS].reshape(-1, ROWS).astype(np.uint64)
            bands = hash_windows(rows.ravel(), ROWS)[::ROWS].reshape(-1, BANDS) if full else np.zeros((0, BANDS), np.uint64)
            bands = (bands + np.arange(BANDS, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)).view(np.int64)
            bits = np.packbits((minima & 1).astype(np.uint8), axis=1).view(np.int64)
            at = np.full(len(sets), -1)
            at[full] = np.arange(len(full))
            pick = lambda values: [values[k].tolist() if k >= 0 else None for k in at]
            return {"id": ids, "n_shingles": [len(s) for s in sets],
                    "set_key": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                    "bands": pa.array(pick(bands), pa.list_(pa.int64())), "sketch": pa.array(pick(bits), pa.list_(pa.int64()))}

        return describe

    return make


def _alike(a: str, b: str, percent: int):
    """Whether two classes can reach the similarity, by set sizes and by one bit of every minimum.

    A minimum's bit differs with half the chance that the minima differ; the limit lies more than
    five standard deviations above what the least similarity gives.
    """
    chance = (1 - percent / 100) / 2
    limit = int(MINIMA * chance + 5.5 * (MINIMA * chance * (1 - chance)) ** 0.5)
    x, y = F.col(a), F.col(b)
    differ = sum(F.bit_count(x.sketch[i].bitwiseXOR(y.sketch[i])) for i in range(MINIMA // 64))
    return (100 * F.least(x.n_shingles, y.n_shingles) >= percent * F.greatest(x.n_shingles, y.n_shingles)) & (differ <= limit)


def _linked(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (u, v) with ``linked``: whether their full sets are similar enough."""

    def make():
        def compare(u, v, left, right):
            linked = []
            for a, b in zip(shingle_sets(left.to_pylist(), width), shingle_sets(right.to_pylist(), width)):
                both = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            return {"u": u, "v": v, "linked": linked}

        return compare

    kind = texts.schema["id"].dataType.simpleString()
    with_texts = (pairs.join(texts.select(F.col("id").alias("u"), F.col("text").alias("left")), "u")
                  .join(texts.select(F.col("id").alias("v"), F.col("text").alias("right")), "v"))
    return map_columns(with_texts.select("u", "v", "left", "right"), make, f"u {kind}, v {kind}, linked boolean")


def _first_shingles(members: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """(id, size, typical, term, place): the shingles by which a member can meet a similar one.

    Every set is ordered by how many members use a shingle, rarest first; ``place`` counts from 0. A set of
    ``size`` shingles must share one of its first few with a similar one, and only these are returned.
    ``typical`` is higher for members whose shingles more others use.
    """

    def make():
        return lambda ids, column: {"id": ids, "terms": pa.array([s.view(np.int64) for s in shingle_sets(column.to_pylist(), width)], pa.list_(pa.int64()))}

    kind = texts.schema["id"].dataType.simpleString()
    sets = staged(map_columns(texts.join(members, "id", "left_semi"), make, f"id {kind}, terms array<long>"), "member-shingles")
    used = sets.select("id", F.size("terms").alias("size"), F.explode("terms").alias("term"))
    uses = used.groupBy("term").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    place = F.row_number().over(Window.partitionBy("id").orderBy(F.coalesce("uses", F.lit(1)), "term")) - 1
    typical = F.avg(F.log(F.coalesce("uses", F.lit(1)))).over(Window.partitionBy("id"))
    first = (used.join(uses, "term", "left").withColumn("place", place).withColumn("typical", typical)
             .where(F.col("uses").isNotNull() & (100 * (F.col("size") - F.col("place")) >= percent * F.col("size")))
             .select("id", "size", "typical", "term", "place"))
    return staged(first, "first-shingles")


def _typical_pairs(members: DataFrame, first: DataFrame, banded: DataFrame) -> DataFrame:
    """Pairs (u, v) of every member with the most typical one of each of its bands, if their roots differ."""
    known = members.join(first.groupBy("id").agg(F.first("typical").alias("typical")), "id")
    met = banded.join(known, "id").select("band", "id", "root", "typical")
    best = met.groupBy("band").agg(F.max(F.struct("typical", "id", "root")).alias("best"))
    return (met.join(best, "band").where(F.col("root") != F.col("best.root"))
            .select(F.col("id").alias("u"), F.col("best.id").alias("v")).distinct())


def _crossing(members: DataFrame, first: DataFrame, percent: int) -> DataFrame:
    """Pairs (u, v) of ``members`` with different roots that can still be similar, by their rarest shingles.

    If the first shingle that two sets share stands at ``place`` in one of them, they share no more than what
    stands from there on, so most pairs fall away in the join itself. ``members`` has id, root and ``apart``; a
    pair needs at least one member that is apart.
    """
    first = first.join(members, "id")
    other = first.where("apart").select("term", *(F.col(c).alias(f"other_{c}") for c in ("id", "root", "size", "place")))
    shared = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place"))
    possible = 100 * shared >= percent * (F.col("size") + F.col("other_size") - shared)
    return (first.join(other, (first.term == other.term) & (F.col("root") != F.col("other_root")) & possible)
            .select(F.greatest("id", "other_id").alias("u"), F.least("id", "other_id").alias("v")).distinct())


def near_duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80,
                          id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the least id of the row's group, whose row is ``kept``. Rows without words
    (null, empty or blank texts) are groups of their own. Rows repeated with one id share their
    group, and their texts must be equal. A null id is never a group's least id unless alone.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text).alias("text"))
    kind = docs.schema[id_col].dataType.simpleString()
    sets = staged(map_columns(rows, _describe(width), f"id {kind}, n_shingles long, set_key binary, "
                                                      "bands array<long>, sketch array<long>"), "shingle-sets")
    classes = sets.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("id").alias("id"), *(F.first(c).alias(c) for c in ("n_shingles", "sketch", "bands")))
    banded = classes.where("id IS NOT NULL").select("id", F.explode("bands").alias("band"))
    leaders = banded.groupBy("band").agg(F.min("id").alias("leader"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    members = staged(banded.join(leaders, "band").where("id != leader").select(F.col("id").alias("u"), F.col("leader").alias("v"))
                     .distinct(), "band-members")
    candidates = members.select("u").union(members.select("v")).distinct().select(F.col("u").alias("id"))
    texts = staged(rows.join(candidates.hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")
    compared = staged(_linked(members, texts, width, percent), "leader-links")
    roots = connected_components(compared.where("linked").select("u", "v"))

    apart = F.coalesce("root", "u") != F.coalesce("leader_root", "v")
    rooted = (compared.join(roots.select("u", F.col("v").alias("root")), "u", "left")
              .join(roots.select(F.col("u").alias("v"), F.col("v").alias("leader_root")), "v", "left")
              .select("u", "v", F.coalesce("root", "u").alias("root"), apart.alias("apart")))
    mixed = rooted.groupBy("v").agg(F.count(F.lit(1)).alias("n"), F.max("apart").alias("any")).where("any AND n > 1").select("v")
    open_members = staged(rooted.join(mixed, "v", "left_semi").groupBy(F.col("u").alias("id")).agg(F.first("root").alias("root"), F.max("apart").alias("apart")),
                          "open-members")
    first = _first_shingles(open_members, texts, width, percent)
    typical = _linked(_typical_pairs(open_members, first, banded), texts, width, percent).where("linked").select("u", "v")
    roots = connected_components(roots.union(typical))
    still_open = staged(open_members.join(roots.withColumnRenamed("u", "id"), "id", "left").select("id", F.coalesce("v", "id").alias("root"), "apart"),
                        "open-members")
    crossing = _crossing(still_open, first, percent)
    looks = classes.select("id", F.struct("n_shingles", "sketch").alias("look"))
    alike = (crossing.join(looks.select(F.col("id").alias("u"), F.col("look").alias("one")), "u")
             .join(looks.select(F.col("id").alias("v"), F.col("look").alias("other")), "v")
             .where(_alike("one", "other", percent)).select("u", "v"))
    more = staged(_linked(alike, texts, width, percent).where("linked").select("u", "v"), "crossing-links")
    roots = connected_components(roots.union(more))

    group = (classes.select("set_key", F.col("id").alias("u")).join(roots, "u", "left")
             .select("set_key", F.coalesce("v", "u").alias("root")))
    component = F.coalesce("root", "id")
    return (sets.select("id", "n_shingles", "set_key").join(group, "set_key", "left")
            .select(F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
                    F.col("id").eqNullSafe(component).alias("kept")))
