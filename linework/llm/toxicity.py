"""Toxicity scores from two class-conditional Kneser-Ney models.

One model is fitted to toxic and one to ordinary texts. Both predict a byte from those before it in its word
and share the counts they back off to, so an expression that neither has seen says nothing, while
one seen in one class only says much, also in parts (stems and prefixes). A word's evidence is
the difference of the two log-likelihoods, divided by the word's length. A few toxic words make
a long text toxic, so a text is judged by its strongest words, not by its average word.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.llm.frames import map_columns
from linework.llm.words import split_words, text_blocks

ORDER = 8
DISCOUNT = 2
STRONGEST = 3
# Text scored at once; a task needs about a hundred times as much memory for it.
SCORED_BYTES = 1 << 18


def _grams(texts: list[bytes]):
    """Each byte with the ORDER - 1 before it in its word, as one integer; and the words.

    A word ends with the white space behind it. Places before a word count as spaces.
    """
    block = split_words(texts, lower=True)
    data = np.where((block.data >= 9) & (block.data <= 13), 32, block.data).astype(np.uint64)
    place = np.arange(len(data))
    begin = np.zeros(len(data), np.int64)
    begin[block.starts] = block.starts
    inside = place - np.maximum.accumulate(begin)
    grams = data.copy()
    for back in range(1, ORDER):
        before = np.where(inside[back:] >= back, data[:-back], np.uint64(32))
        grams[back:] |= before << np.uint64(8 * back)
        grams[:back] |= np.uint64(32 << 8 * back)
    return block, grams


class Lookup:
    """A read-only map from integers to numbers, grouped by hash so that whole arrays are looked up at once."""

    def __init__(self, keys: np.ndarray, values: np.ndarray) -> None:
        self.bits = int(len(keys)).bit_length() + 2
        where = self._where(keys)
        order = np.argsort(where, kind="stable")
        self.keys, self.values = np.append(keys[order], np.uint64(0)), np.append(values[order], 0).astype(np.float32)
        self.first = np.searchsorted(where[order], np.arange((1 << self.bits) + 1)).astype(np.int32)
        self.longest = int(np.diff(self.first).max()) if len(keys) else 0

    def _where(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Values (0 where missing) and which keys were found."""
        where = self._where(keys)
        at, end = self.first[where], self.first[where + 1]
        place = np.full(len(keys), len(self.keys) - 1)
        left = np.flatnonzero(at < end)
        for step in range(self.longest):
            here = at[left] + step
            hit = self.keys[here] == keys[left]
            place[left[hit]] = here[hit]
            left = left[~hit & (here + 1 < end[left])]
        return self.values[place], place < len(self.keys) - 1


@dataclass
class Model:
    """Log-likelihood differences (toxic minus ordinary) and the calibration of a text's score."""

    seen: Lookup
    contexts: Lookup
    weights: np.ndarray

    def evidence(self, texts: list[str | None]) -> np.ndarray:
        """Each text's strongest words' evidence, falling, 0 where words are missing."""
        out = np.zeros((len(texts), STRONGEST))
        for at, run in text_blocks(texts, SCORED_BYTES):
            block, grams = _grams(run)
            if not len(block.starts):
                continue
            value, found = self.seen.get(grams)
            value[~found] = self.contexts.get(grams[~found] >> np.uint64(8))[0]
            total = np.concatenate(([0.0], np.cumsum(value, dtype=np.float64)))
            words = (total[block.ends + 1] - total[block.starts]) / (block.ends + 1 - block.starts)
            for i in range(len(run)):
                begin, end = block.words_of(i)
                best = np.sort(words[begin:end])[::-1][:STRONGEST]
                out[at + i, : len(best)] = np.maximum(best, 0)
        return out

    def score(self, texts: list[str | None]) -> np.ndarray:
        """The chance, 0 to 1, that each text is toxic."""
        return 1 / (1 + np.exp(-(self.evidence(texts) @ self.weights[1:] + self.weights[0])))


def kneser_ney(grams: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[Lookup, Lookup]:
    """Log-likelihood differences of seen byte sequences, and of their contexts before unseen bytes."""
    order = np.argsort(grams)
    grams, counts = grams[order], np.stack((toxic[order], ordinary[order])).astype(np.float64)
    contexts, which = np.unique(grams >> np.uint64(8), return_inverse=True)
    endings, ending = np.unique(grams & np.uint64((1 << 8 * (ORDER - 1)) - 1), return_inverse=True)
    stems, stem = np.unique(endings >> np.uint64(8), return_inverse=True)
    preceded = np.bincount(ending)
    shared = (preceded / np.bincount(stem, preceded)[stem])[ending]
    logs, left_over = [], []
    for count in counts:
        total = np.bincount(which, count)
        certain = np.maximum(count - DISCOUNT, 0)
        rest = np.where(total > 0, 1 - np.bincount(which, certain) / np.maximum(total, 1), 1)
        logs.append(np.log(certain / np.maximum(total, 1)[which] + rest[which] * shared))
        left_over.append(np.log(rest))
    return Lookup(grams, logs[0] - logs[1]), Lookup(contexts, left_over[0] - left_over[1])


def calibrate(evidence: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with classes weighted alike, by Newton's method."""
    x = np.column_stack((np.ones(len(evidence)), evidence))
    importance = np.where(toxic, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (~toxic).sum()))
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (importance * (toxic - p)) - 1e-3 * weights
        bend = (x * (importance * p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(x.shape[1])
        weights += np.linalg.solve(bend, slope)
    return weights


def fit(docs: DataFrame, labels: DataFrame, texts_per_class: int = 4000, id_col: str = "doc_id",
        text: str = "text", label: str = "toxic") -> Model:
    """Fit to at most ``texts_per_class`` labelled texts of each class, chosen by a hash of their ids.

    Half of them give the counts, the other half calibrates the score. Rows without a label are
    left out; without any toxic or ordinary text every score is 0.5.
    """
    picked = None
    for value in (1, 0):
        some = (labels.where(F.col(label) == value).select(id_col, F.col(label).cast("boolean").alias("toxic"),
                                                          F.xxhash64(id_col).alias("turn"))
                .orderBy("turn", id_col).limit(texts_per_class))
        picked = some if picked is None else picked.union(some)
    sample = docs.select(id_col, text).join(F.broadcast(picked), id_col).where(F.col(text).isNotNull())

    def counter():
        def count(texts, toxic):
            marks = np.array(toxic.to_pylist(), bool)
            for at, run in text_blocks(texts.to_pylist()):
                _, grams = _grams(run)
                in_toxic = np.repeat(marks[at : at + len(run)], [len(t) + 1 for t in run])
                found, which = np.unique(grams, return_inverse=True)
                yield {"gram": found.view(np.int64), "toxic": np.bincount(which, in_toxic).astype(np.int64),
                       "ordinary": np.bincount(which, ~in_toxic).astype(np.int64)}

        return count

    counted = map_columns(sample.where("turn % 2 = 0").select(text, "toxic"), counter, "gram long, toxic long, ordinary long")
    table = counted.groupBy("gram").agg(F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")).toArrow()
    grams, toxic, ordinary = (np.asarray(table.column(c).combine_chunks()) for c in ("gram", "toxic", "ordinary"))
    if not len(grams):
        return Model(Lookup(grams.view(np.uint64), toxic), Lookup(grams.view(np.uint64), toxic), np.zeros(STRONGEST + 1))
    model = Model(*kneser_ney(grams.astype(np.int64).view(np.uint64), toxic, ordinary), np.zeros(STRONGEST + 1))
    source = docs.sparkSession.sparkContext.broadcast(model)
    measured = map_columns(sample.where("turn % 2 != 0").select(text, "toxic"), lambda: lambda texts, toxic: {
        "evidence": pa.array(source.value.evidence(texts.to_pylist()).tolist(), pa.list_(pa.float64())), "toxic": toxic},
        "evidence array<double>, toxic boolean").toArrow()
    marks = np.array(measured.column("toxic").to_pylist(), bool)
    if marks.any() and not marks.all():
        model.weights = calibrate(np.array(measured.column("evidence").to_pylist()), marks)
    return model


def score_toxicity(docs: DataFrame, model: Model, text: str = "text", keep: list[str] | None = None, out: str = "score") -> DataFrame:
    """The columns ``keep`` (``doc_id`` unless given) of every row and its score as ``out``, from its whole text.

    Null and empty texts have no evidence and get the score of a text without strong words.
    """
    source = docs.sparkSession.sparkContext.broadcast(model)
    keep = keep or ["doc_id"]
    schema = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in keep)
    return map_columns(docs.select(*keep, F.col(text).alias("_text")), lambda: lambda *columns: dict(zip(keep, columns)) | {
        out: source.value.score(columns[-1].to_pylist())}, f"{schema}, {out} double")
