"""Best-fit packing of tokenized documents into sequences of fixed length.

Bounded-space online best-fit: pieces arrive one by one and go into the open sequence with the
least free space that still holds them. Free spaces are kept as the set bits of one integer, so
the best fit is found with a shift and a mask. A fixed number of sequences is open at a time;
when one more is needed, the fullest closes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.frames import map_columns, staged
from linework.llm.vocabulary import SPLIT_PATTERN, ByteVocabulary, read_json

PIECES_PER_TASK = 1_000_000


class OpenSequences:
    """The open sequences of one task, found by their free space."""

    def __init__(self, capacity: int, most_open: int) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0
        self.n_open = self.n_made = 0

    def place(self, length: int) -> tuple[int, int]:
        """Put a piece into its best fit; return the sequence's number and the piece's offset."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            if self.n_open == self.most_open:
                self._take((self.spaces & -self.spaces).bit_length() - 1)
            number, space = self.n_made, self.capacity
            self.n_made += 1
        if space > length:
            self.by_space[space - length].append(number)
            self.spaces |= 1 << (space - length)
            self.n_open += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        number = self.by_space[space].pop()
        if not self.by_space[space]:
            self.spaces ^= 1 << space
        self.n_open -= 1
        return number


def pieces(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
           id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Tokenize whole texts, end each with ``end_id`` and cut the longer ones.

    Returns ``id_col``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit).
    Of a longer document the first piece takes what is left over, all others are full.
    """
    source = docs.sparkSession.sparkContext.broadcast(read_json(tokenizer_path))

    def cutter():
        import tiktoken
        from tokenizers import Tokenizer

        vocabulary = ByteVocabulary(source.value)
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ids,
                                     special_tokens=vocabulary.special)

        def encode(body):
            try:
                return encoding.encode_to_numpy(body, allowed_special="all")
            except ValueError:
                # tiktoken gives up on about a million white-space characters in a row; the slower library doesn't.
                return np.array(Tokenizer.from_str(source.value).encode(body, add_special_tokens=False).ids, np.uint32)

        def cut(doc_ids, texts):
            rows, numbers, starts, lengths, ids = [], [], [], [], []
            for row, body in enumerate(texts.to_pylist()):
                tokens = np.append(encode(body), end_id).astype("<u4")
                first = (len(tokens) - 1) % length + 1
                for n, end in enumerate(range(first, len(tokens) + 1, length)):
                    start = max(0, end - length)
                    rows.append(row)
                    numbers.append(n)
                    starts.append(start)
                    lengths.append(end - start)
                    ids.append(tokens[start:end].tobytes())
            return {id_col: doc_ids.take(pa.array(rows, pa.int64())), "piece": numbers, "start": starts, "length": lengths, "ids": ids}

        return cut

    id_type = docs.schema[id_col].dataType.simpleString()
    return map_columns(docs.select(id_col, F.coalesce(F.col(text), F.lit("")).alias("text")), cutter,
                       f"`{id_col}` {id_type}, piece int, start long, length long, ids binary")


def pack(cut: DataFrame, capacity: int = 2048, most_open: int = 4096, id_col: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Rows arrive in hash order, so every Arrow batch has long and short pieces; the longer ones of
    a batch are placed first. A task packs about a million rows, since every task ends with some
    sequences part full. ``cut`` must be fixed (staged).
    """

    def packer():
        task = TaskContext.get().partitionId() << 40
        bins = OpenSequences(capacity, most_open)

        def place(*columns):
            lengths = columns[lengths_at].to_pylist()
            numbers, offsets = [0] * len(lengths), [0] * len(lengths)
            for i in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
                number, offsets[i] = bins.place(lengths[i])
                numbers[i] = task + number
            return dict(zip(names, columns)) | {"sequence_id": numbers, "offset": offsets}

        return place

    names = cut.columns
    lengths_at = names.index("length")
    order = F.xxhash64(id_col, "piece")
    tasks = max(1, round(cut.count() / PIECES_PER_TASK))
    mixed = cut.repartition(tasks, order).sortWithinPartitions(order)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    return map_columns(mixed, packer, f"{schema}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 0,
                   id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Place every document in sequences of at most ``length`` tokens.

    One row per piece: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``, ``sequence_id``
    and ``offset``. The ids themselves are :func:`pieces`, joined on ``id_col`` and ``piece``.
    Null and empty texts are one piece of one token; repeated rows are packed each.
    """

    cut = pieces(docs, tokenizer_path, length, end_id, id_col, text)
    sums = staged(cut.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), "pieces")
    return pack(sums, length, id_col=id_col)
