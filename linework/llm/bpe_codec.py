"""BPE encoding and decoding through a table of distinct words.

The tokenizers handled here drop white space, so a text's ids are those of its words in order.
Documents are split in Spark tasks into blocks: each keeps its distinct words once, and its texts
as word numbers. The words of all blocks meet by hash; each distinct word is encoded once and its
ids go back to the blocks that hold it, where the word numbers put them in their places. Blocks are
stored by bucket and wait in place for their words, so only words and their ids are exchanged. Decoding
looks up the piece of every id.
"""

from __future__ import annotations

import uuid
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from linework.llm.frames import map_columns, staged_by
from linework.llm.vocabulary import read_json
from linework.llm.words import text_blocks

BLOCK_BYTES = 6 << 20
# Encoded words that a task remembers; then it starts anew, so that its memory doesn't grow with the corpus.
KNOWN_WORDS = 100_000


def _tokenizer(source: str):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(source)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


@lru_cache(1)
def _decoder(source: str):
    """A function from an array of ids to their text: the pieces joined, or what the tokenizer's own decoder makes."""
    model = _tokenizer(source)
    if model.decoder is not None:
        return lambda ids: model.decode(ids.tolist(), skip_special_tokens=False)
    pieces = [model.id_to_token(i) or "" for i in range(max(model.get_vocab().values()) + 1)]
    return lambda ids: " ".join([pieces[i] for i in ids.tolist()])


def _squeeze(numbers: np.ndarray) -> bytes:
    """Compress word numbers with equal bytes of all numbers together."""
    planes = numbers.astype("<u4").view(np.uint8).reshape(-1, 4).T
    return pa.Codec("zstd", compression_level=9).compress(planes.tobytes(), asbytes=True)


def _expand(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel()


def word_blocks(docs: DataFrame, id_col: str, buckets: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per block of documents: their ids, word counts and word numbers, and the block's words.

    A block holds about ``block_bytes`` of text, or one longer text, which bounds a task's memory.
    Frequent words have low numbers. ``words`` has the distinct words of each hash bucket in the
    order of their numbers, compressed; ``places`` has the bucket of every number.
    """

    def splitter():
        def split(ids, texts):
            for begin, run in text_blocks((text.as_py() for text in texts), block_bytes):
                yield number_words(ids.slice(begin, len(run)), run)

        def number_words(ids, texts):
            known: dict[bytes, int] = {}
            found, sizes = [], []
            for text in texts:
                words = text.split()
                sizes.append(len(words))
                found.append(np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint32, len(words)))
            numbers, words = np.concatenate(found), list(known)
            known.clear()
            found.clear()
            by_use = np.argsort(-np.bincount(numbers, minlength=len(words)), kind="stable")
            rank = np.empty(len(words), np.uint32)
            rank[by_use] = np.arange(len(words), dtype=np.uint32)
            words = [words[i] for i in by_use.tolist()]
            places = np.array([zlib.crc32(w) % buckets for w in words], np.uint32)
            lists: list[list[bytes]] = [[] for _ in range(buckets)]
            for word, bucket in zip(words, places.tolist()):
                lists[bucket].append(word)
            return {"block": [uuid.uuid4().hex], "ids": pa.array([ids.to_pylist()], pa.list_(ids.type)), "sizes": [sizes],
                    "numbers": [_squeeze(rank[numbers])], "n_words": [len(words)], "places": [_squeeze(places)],
                    "words": [[zlib.compress(b"\n".join(x)) if x else None for x in lists]]}

        return split

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs, splitter, f"block string, ids array<{id_type}>, sizes array<int>, numbers binary, "
                                       "n_words int, places binary, words array<binary>")


def encode_words(blocks: DataFrame, tokenizer, buckets: int) -> DataFrame:
    """Encode each distinct word once, or again after many others; give every block the ids of its words, bucket by bucket."""

    def encoder():
        encode = _tokenizer(tokenizer.value).encode_batch_fast
        known: dict[bytes, bytes] = {}
        current = [None]

        def answer(block, bucket, words):
            sizes, ids = [], []
            for b, packed in zip(bucket.to_pylist(), words.to_pylist()):
                if b != current[0] or len(known) > KNOWN_WORDS:
                    known.clear()
                    current[0] = b
                row = zlib.decompress(packed).split(b"\n")
                fresh = [w for w in row if w not in known]
                texts = [w.decode("utf-8", "surrogatepass") for w in fresh]
                known.update(zip(fresh, (np.array(e.ids, "<u4").tobytes() for e in encode(texts, add_special_tokens=False))))
                found = [known[w] for w in row]
                sizes.append(_squeeze(np.array([len(f) // 4 for f in found], np.uint32)))
                ids.append(_squeeze(np.frombuffer(b"".join(found), "<u4")))
            return {"block": block, "bucket": bucket, "sizes": sizes, "word_ids": ids}

        return answer

    words = blocks.select("block", F.posexplode("words").alias("bucket", "words")).where("words IS NOT NULL")
    met = words.repartitionById(buckets, F.col("bucket")).sortWithinPartitions("bucket")
    return map_columns(met, encoder, "block string, bucket int, sizes binary, word_ids binary")


def encode_documents(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text: str = "text",
                     block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Encode whole texts without added special tokens, and decode the ids again.

    Returns one row per input row: ``id_col``, ``ids`` (little-endian unsigned 32-bit) and
    ``decoded``, in which special tokens stay. Null and empty texts have no ids and decode to an
    empty text; repeated rows are encoded each. Every block is a file of about a third of
    ``block_bytes``, and a task needs about ten times ``block_bytes`` of memory: large corpora want larger blocks.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tokenizer = spark.sparkContext.broadcast(read_json(tokenizer_path))
    body = docs.select(id_col, F.coalesce(F.col(text), F.lit("")).alias("text"))
    blocks = staged_by(word_blocks(body, id_col, buckets, block_bytes), "block", buckets, "word-blocks")
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"`{id_col}` {id_type}, ids binary, decoded string"
    arrow = to_arrow_schema(spark.createDataFrame([], schema).schema)

    def put_back(block: pa.Table, answers: pa.Table) -> pa.Table:
        decode = _decoder(tokenizer.value)
        row = {name: block[name][0].as_py() for name in block.column_names}
        begins, counts, ids = _word_ids(row["n_words"], _expand(row["places"], row["n_words"]), answers, buckets)
        at = _expand(row["numbers"], sum(row["sizes"]))
        parts, stop = [], 0
        for first in range(0, len(row["ids"]), 500):
            found, texts = [], []
            for size in row["sizes"][first : first + 500]:
                words, stop = at[stop : stop + size], stop + size
                n = counts[words]
                inside = np.arange(int(n.sum())) - np.repeat(np.cumsum(n) - n, n)
                tokens = ids[np.repeat(begins[words], n) + inside]
                found.append(tokens.tobytes())
                texts.append(decode(tokens))
            parts.append(pa.RecordBatch.from_arrays([pa.array(x, f.type) for x, f in zip((row["ids"][first : first + 500], found, texts), arrow)], schema=arrow))
        return pa.Table.from_batches(parts, arrow)

    answers = encode_words(blocks, tokenizer, buckets)
    return blocks.drop("words").groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(put_back, schema)


def _word_ids(n_words: int, places: np.ndarray, answers: pa.Table, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where each of a block's words begins in the ids of all its words, how many ids it has, and those ids."""
    in_bucket = np.bincount(places, minlength=buckets).tolist()
    listed, ids = [np.zeros(0, "<u4")], [np.zeros(0, "<u4")]
    for a in answers.sort_by("bucket").to_pylist():
        listed.append(_expand(a["sizes"], in_bucket[a["bucket"]]))
        ids.append(_expand(a["word_ids"], int(listed[-1].sum())))
    sizes = np.concatenate(listed)
    order = np.argsort(places, kind="stable")
    begins, counts = np.empty(n_words, np.int64), np.empty(n_words, np.int64)
    counts[order], begins[order] = sizes, np.cumsum(sizes, dtype=np.int64) - sizes
    return begins, counts, np.concatenate(ids)
