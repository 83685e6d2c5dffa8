"""The text operators over a folder of tables, each with its production settings.

Functions take a SparkSession and the folder that holds ``documents``, ``labels`` and ``benchmark``, or
one prepared table. They work on whole tables and whole texts, and return a digest of the
operator's output: ids, counts and hashes instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linework.llm import chat
from linework.llm.bpe_codec import encode_documents
from linework.llm.exact_duplicates import duplicate_groups
from linework.llm.fingerprints import fingerprints, likeness
from linework.llm.importance import resample
from linework.llm.manifest import document_manifest
from linework.llm.near_duplicates import near_duplicate_groups
from linework.llm.packing import pack_documents
from linework.llm.repeated_passages import remove_repeated_passages
from linework.llm.secret_scan import find_secrets
from linework.llm.sharding import balanced_shards
from linework.llm.token_counts import count_tokens
from linework.llm.toxicity import fit, score_toxicity
from linework.sources.tables import read_table


def _documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents", ["doc_id", "text"])


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words left of each document once every passage of 35 words that occurs again is removed."""
    left = remove_repeated_passages(_documents(spark, tables_dir), min_words=35)
    words = F.array_join(F.filter(F.split("text", r"[\x20\x09-\x0D]+"), lambda w: w != ""), " ")
    return left.select("doc_id", "n_words", "n_removed", F.sha2(words, 256).alias("kept_sha256"))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eight shards of nearly equal bytes; equal texts share a shard."""
    return balanced_shards(_documents(spark, tables_dir), 8).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their four-word shingles."""
    return near_duplicate_groups(_documents(spark, tables_dir), width=4, percent=80)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in training sequences of 2048 tokens."""
    return pack_documents(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"))


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts and the row that stays of each."""
    return duplicate_groups(_documents(spark, tables_dir))


def compared_fingerprints(rows: DataFrame) -> DataFrame:
    """Fingerprints of ``text``, and how like they are to those of ``edited`` and ``next_text``."""
    described = rows.select("doc_id", F.char_length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                            "text", "next_text", "edited")
    made = fingerprints(described, own="text", edited_one="edited", next_one="next_text")
    text = lambda c: F.lpad(F.lower(F.hex(c)), 16, "0")
    return made.select("doc_id", "n_chars", "edited_sha256", text("own").alias("fingerprint"), text("edited_one").alias("edited_fingerprint"),
                       likeness(F.col("own"), F.col("edited_one")).alias("near_edited"),
                       likeness(F.col("own"), F.col("next_one")).alias("near_next"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of each document, and whether they exceed a context of 1024."""
    counts = count_tokens(_documents(spark, tables_dir), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of each document, by models that never saw the labels of a third of the rows."""
    docs = _documents(spark, tables_dir)
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = fit(docs, read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]).where(~held_out))
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def encoded_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hashes of each document's ids and of the text they decode to."""
    return encode_documents(_documents(spark, tables_dir), _tokenizer("word_bpe_49k.json")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def formatted_conversations(conversations: DataFrame) -> DataFrame:
    """Conversations as training text, read back from it."""
    made = chat.format_conversations(chat.canonical_turns(conversations))
    turns = F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return (made.withColumn("turns", chat.read_turns(F.col("formatted"))).withColumn("loss", chat.loss_text(F.col("segments")))
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                    F.char_length("loss").cast("long").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
                    F.char_length("formatted").cast("long").alias("formatted_chars")))


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A quarter of the documents, drawn towards the words of the benchmark texts."""
    return resample(_documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark", ["text"]), percent=25, min_words=20, seed=7)


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of each document: how many of the three basic kinds, and where all of them stand."""
    basic = ["assign", "access", "hex"]
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of_kind = lambda *kinds: F.filter("secrets", lambda s: s.kind.isin(*kinds))
    return find_secrets(_documents(spark, tables_dir)).select(
        "doc_id", *(F.size(of_kind(k)).cast("long").alias(f"n_{k}") for k in basic),
        F.sha2(listed(of_kind(*basic)), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def checked_manifest(documents: DataFrame) -> DataFrame:
    """The documents' Merkle manifest, and which rows still belong to it with the text ``found``."""
    return document_manifest(documents, ["doc_id", "source", "lang", "n_chars", "text"], found="found")
