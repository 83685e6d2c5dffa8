"""SimHash fingerprints of texts, and a search for fingerprints within a Hamming radius.

Every term of a text, two consecutive words, is hashed to 64 bits that vote on the fingerprint's
bits, for a one or against it, with the term's length as weight: long terms are rarer and say
more. Similar texts share most terms and therefore most bits.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.frames import map_columns
from linework.llm.words import hash_windows, hash_words, split_words, text_blocks

BITS = 64


def simhash(texts: list[str | None]) -> np.ndarray:
    """The 64-bit fingerprint of each text; texts without words have 0."""
    out = np.zeros(len(texts), np.uint64)
    for at, run in text_blocks(texts):
        block = split_words(run)
        words = hash_words(block)
        pairs = hash_windows(words, 2)
        length = (block.ends - block.starts).astype(np.float32)
        for i in range(len(run)):
            begin, end = block.words_of(i)
            if end - begin > 1:
                terms, weight = pairs[begin : end - 1], length[begin : end - 1] + length[begin + 1 : end]
            else:
                terms, weight = words[begin:end], length[begin:end]
            votes = np.zeros(BITS)
            for part in range(0, len(terms), 1 << 16):
                some = terms[part : part + (1 << 16)]
                bits = np.unpackbits(some.view(np.uint8).reshape(-1, 8), axis=1).astype(np.float32)
                votes += 2 * (weight[part : part + (1 << 16)] @ bits) - weight[part : part + (1 << 16)].sum()
            out[at + i] = np.packbits(votes > 0).view(np.uint64)[0]
    return out


def fingerprints(rows: DataFrame, **texts: str) -> DataFrame:
    """``rows`` without its text columns but with their fingerprints, as ``new_name="text column"``.

    A null text counts as an empty one. Equal texts of a batch are hashed once.
    """
    kept = [c for c in rows.columns if c not in texts.values()]

    def hasher():
        def fingerprint(*columns):
            values = [c.to_pylist() for c in columns[len(kept):]]
            distinct = list({t: None for column in values for t in column})
            known = dict(zip(distinct, simhash(distinct).view(np.int64).tolist()))
            return dict(zip(kept, columns)) | {name: [known[t] for t in column] for name, column in zip(texts, values)}

        return fingerprint

    schema = [f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in kept] + [f"`{name}` long" for name in texts]
    return map_columns(rows.select(*kept, *texts.values()), hasher, ", ".join(schema))


def likeness(a, b):
    """Share of equal bits of two fingerprints, as a column expression."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def within_radius(queries: DataFrame, known: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """All pairs of a query's and a known ``fingerprint`` that differ in at most ``radius`` bits.

    The bits are cut into ``blocks`` blocks. Two fingerprints within the radius agree in at least
    ``blocks - radius`` whole blocks, so there is one table for every choice of so many blocks, with
    those moved to the front as its key. Both sides are reduced to distinct fingerprints first;
    members follow from a join on ``fingerprint``. Returns ``query``, ``fingerprint``, ``distance``.
    """
    edges = [round(i * BITS / blocks) for i in range(blocks + 1)]
    masks = []
    for chosen in combinations(range(blocks), blocks - radius):
        mask = sum((1 << edges[b + 1]) - (1 << edges[b]) for b in chosen)
        masks.append(mask - (1 << BITS) if mask >> (BITS - 1) else mask)

    def tables(side: DataFrame, name: str) -> DataFrame:
        keys = F.array(*(F.col(name).bitwiseAND(F.lit(m)) for m in masks))
        return side.select(F.col("fingerprint").alias(name)).where(f"{name} IS NOT NULL").distinct().select(name, F.posexplode(keys).alias("table", "key"))

    distance = F.bit_count(F.col("query").bitwiseXOR(F.col("known"))).alias("distance")
    return (tables(queries, "query").join(tables(known, "known"), ["table", "key"])
            .select("query", F.col("known").alias("fingerprint"), distance).where(F.col("distance") <= radius).distinct())


def with_next(docs: DataFrame, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Each row with the text of the next one by falling id; the first one follows the last.

    Ids are dealt into ranges, one per task. The first row of each range is also sent to the range
    before it, so that neighbours always meet and each text moves once. Rows without an id come
    last in the range of the lowest ids; a null text counts as an empty one.
    """
    n = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    borders = sorted(set(docs.approxQuantile(id_col, [i / n for i in range(1, n)], 0.1 / n)))
    place = F.lit(0)
    if borders:
        place = F.size(F.filter(F.array(*map(F.lit, borders)), lambda b: b > F.coalesce(F.col(id_col), F.lit(borders[0]))))
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), place.alias("range"))
    firsts = sorted((r.range, r.first) for r in rows.groupBy("range").agg(F.max("id").alias("first")).collect())
    if not firsts:
        return rows.select("id", "text", F.col("text").alias("next_text"))
    before = {first: firsts[i - 1][0] for i, (_, first) in enumerate(firsts)}
    guest = F.create_map(*(F.lit(x) for pair in before.items() for x in pair))[F.col("id")]
    own = F.struct(F.col("range"), F.lit(False).alias("guest"))
    sent = rows.select("id", "text", F.explode(F.array_compact(F.array(
        own, F.when(guest.isNotNull(), F.struct(guest.alias("range"), F.lit(True).alias("guest")))))).alias("at"))
    order = Window.partitionBy("at.range").orderBy("at.guest", F.desc("id"))
    return (sent.withColumn("next_text", F.lead("text").over(order)).where("NOT at.guest")
            .select(F.col("id").alias(id_col), "text", "next_text"))
