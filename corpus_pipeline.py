"""A training corpus from raw documents: five stages, each over all that the one before kept."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm.exact_duplicates import duplicate_groups
from linework.llm.frames import staged, with_row_ids
from linework.llm.near_duplicates import near_duplicate_groups
from linework.llm.packing import pack_documents
from linework.llm.repeated_passages import remove_repeated_passages
from linework.llm.toxicity import fit, score_toxicity
from linework.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below 0.7."""
    model = fit(docs, read_table(spark, sf_dir, "labels", ["doc_id", "toxic"]))
    return score_toxicity(docs, model, keep=docs.columns, out="_toxicity").where("_toxicity < 0.7").drop("_toxicity")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts, with an id if any has one."""
    rows = with_row_ids(docs, F.asc_nulls_first("doc_id"))
    dropped = duplicate_groups(rows, id_col="_row_id").where("NOT kept").select("_row_id")
    return rows.join(dropped, "_row_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles, with an id if any has one."""
    rows = with_row_ids(docs, F.asc_nulls_last("doc_id"))
    dropped = near_duplicate_groups(rows, id_col="_row_id").where("NOT kept").select("_row_id")
    return rows.join(dropped, "_row_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, without passages of 50 words that occur more than once."""
    rows = with_row_ids(docs, F.asc_nulls_last("doc_id"))
    left = remove_repeated_passages(rows, id_col="_row_id").where("n_removed > 0").select("_row_id", F.col("text").alias("_left"))
    text = F.coalesce("_left", "text")
    return (rows.join(left, "_row_id", "left").withColumn("n_chars", F.when(F.col("_left").isNull(), F.col("n_chars"))
                                                         .otherwise(F.char_length("_left").cast("long")))
            .withColumn("text", text).select(*docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("repeated passages", drop_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written as Parquet and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
