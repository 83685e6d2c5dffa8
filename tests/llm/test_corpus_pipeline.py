"""The corpus stages on rows that share an id, have none, or are repeated in full."""

import numpy as np
import pytest

import corpus_pipeline as corpus

# Made-up texts of random words.
RNG = np.random.default_rng(3)
BODY, OTHER, PASSAGE = (" ".join(f"w{n}" for n in RNG.integers(0, 10_000, size)) for size in (200, 200, 60))


def run(spark, stage, rows):
    docs = spark.createDataFrame([(i, t, len(t or "")) for i, t in rows], "doc_id long, text string, n_chars long").repartition(3)
    return sorted(((r.doc_id, r.text) for r in stage(spark, docs, "").collect()), key=str)


@pytest.mark.parametrize("stage", [corpus.drop_copies, corpus.drop_near_copies])
def test_one_row_of_each_group_stays(spark, stage):
    rows = [(1, BODY), (1, BODY), (None, BODY), (2, OTHER), (2, "alone"), (None, "no id"), (None, "no id")]
    assert run(spark, stage, rows) == sorted([(1, BODY), (2, OTHER), (2, "alone"), (None, "no id")], key=str)


def test_near_copies_without_ids(spark):
    rows = [(None, BODY + " end"), (7, BODY), (7, OTHER), (None, OTHER + " end")]
    assert run(spark, corpus.drop_near_copies, rows) == sorted([(7, BODY), (7, OTHER)], key=str)


def test_passages_go_from_rows_that_share_an_id_or_have_none(spark):
    rows = [(1, "a " + PASSAGE), (1, "b " + PASSAGE), (None, "c " + PASSAGE), (None, "d"), (1, "e")]
    assert run(spark, corpus.drop_repeated_passages, rows) == sorted([(1, "a"), (1, "b"), (None, "c"), (None, "d"), (1, "e")], key=str)


def test_extra_columns_keep_their_values(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").limit(40).selectExpr("*", "7 AS score", "8 AS left", "9 AS row_id")
    for stage in (corpus.drop_toxic, corpus.drop_copies, corpus.drop_near_copies, corpus.drop_repeated_passages):
        docs = stage(spark, docs, f"{data_root}/sf0.001").checkpoint()
        assert {(r.score, r.left, r.row_id) for r in docs.collect()} == {(7, 8, 9)}
