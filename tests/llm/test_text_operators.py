"""The text operators against plain Python on small, odd tables."""

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from linework.llm import chat, near_duplicates
from linework.llm.bpe_codec import encode_documents
from linework.llm.components import connected_components
from linework.llm.exact_duplicates import chunk_digests, duplicate_groups
from linework.llm.fingerprints import within_radius, with_next
from linework.llm.near_duplicates import near_duplicate_groups
from linework.llm.packing import pack_documents
from linework.llm.repeated_passages import remove_repeated_passages
from linework.llm.sharding import balanced_shards, difference
from linework.llm.token_counts import TokenCounter, count_tokens
from linework.llm.toxicity import fit, score_toxicity
from linework.llm.vocabulary import read_json

RNG = np.random.default_rng(11)
WORDS = ["".join(RNG.choice(list("abcdeéß漢"), 4)) for _ in range(300)]


def prose(n):
    return " ".join(RNG.choice(WORDS, n))


PASSAGE = prose(60)
LONG = prose(9000)
# Made-up texts: null, empty, blank, repeated, nearly repeated, sharing a passage, very long.
TEXTS = [None, "", " \t\n", "one", "one", LONG, LONG, LONG + " end", prose(80) + " " + PASSAGE, PASSAGE + "\n" + prose(70), PASSAGE,
         "It's <|endoftext|> we'll  \n\n 'RE 12 ''s", "same word " * 90, *(prose(120) for _ in range(30))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, id string, n long").repartition(3).checkpoint()


@pytest.fixture(scope="module")
def tokenizers():
    return os.environ["TOKENIZER_DIR"]


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages(docs):
    windows = Counter(tuple(w[i : i + 35]) for w in map(words_of, TEXTS) for i in range(len(w) - 34))
    got = by_id(remove_repeated_passages(docs, 35))
    for i, text in enumerate(TEXTS):
        words = words_of(text)
        gone = {j for s in range(len(words) - 34) if windows[tuple(words[s : s + 35])] > 1 for j in range(s, s + 35)}
        assert (got[i].n_words, got[i].n_removed) == (len(words), len(gone))
        assert words_of(got[i].text) == [w for j, w in enumerate(words) if j not in gone]


def test_near_duplicates_match_all_pairs(docs):
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in map(words_of, TEXTS)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    got = by_id(near_duplicate_groups(docs))
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)}


def test_near_duplicates_around_the_limit(spark):
    # Made-up copies of one text, each with its own changes: most pairs have similarities of 0.6 to 0.9.
    base, rng = prose(150).split(), np.random.default_rng(2)
    texts = []
    for changes in rng.integers(0, 9, 250):
        words = list(base)
        for at in rng.integers(0, len(words), changes):
            words[at] = f"new{rng.integers(1_000_000)}"
        texts.append(" ".join(words))
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} for w in map(str.split, texts)]
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j in range(i):
            if group[i] != group[j] and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    assert 1 < len(set(group)) < 200
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {i: r.component_id for i, r in by_id(near_duplicate_groups(docs)).items()} == dict(enumerate(group))


def test_copies_of_one_original_give_few_pairs(spark, monkeypatch):
    # Made-up copies, each with its own changes: they are similar to the original, whose id is the largest, but not to each other.
    base, n = [f"word{i * i % 211}" for i in range(200)], 80
    texts = []
    for i in range(n):
        words = list(base)
        for at in np.random.default_rng(i).choice(np.arange(5, 195, 10), 4, replace=False):
            words[at] = f"new{i}of{at}"
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate([*texts, " ".join(base)])), "doc_id long, text string")
    crossing, found = near_duplicates._crossing, []

    def counted(*args):
        pairs = crossing(*args)
        found.append(pairs.count())
        return pairs

    monkeypatch.setattr(near_duplicates, "_crossing", counted)
    assert {r.component_id for r in near_duplicate_groups(docs).collect()} == {0}
    assert found[0] < n


def test_components_of_a_chain(spark):
    edges = spark.range(1, 100).selectExpr("id AS u", "id - 1 AS v")
    assert {(r.u, r.v) for r in connected_components(edges).collect()} == {(i, 0) for i in range(1, 100)}


def test_exact_duplicates(docs):
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[t or ""].append(i)
    got = by_id(duplicate_groups(docs))
    for text, ids in groups.items():
        for i in ids:
            assert (got[i].keep_id, got[i].group_size, got[i].kept) == (max(ids), len(ids), i == max(ids))
            assert got[i].text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_chunks_follow_the_content():
    data = LONG.encode() * 6
    moved = set(chunk_digests(b"something new " + data))
    assert len(moved.intersection(chunk_digests(data))) > len(moved) / 2


def test_shards_are_even_and_keep_groups(docs):
    rows = by_id(balanced_shards(docs, 4))
    assert len(rows) == len(TEXTS)
    assert rows[5].shard == rows[6].shard and rows[0].shard == rows[1].shard
    slots = defaultdict(list)
    for i, r in rows.items():
        assert (r.size, r.text_crc32) == (len((TEXTS[i] or "").encode()) + 1, zlib.crc32((TEXTS[i] or "").encode()))
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_shards_hold_equal_bytes_over_many_tasks_and_batches(spark):
    text = F.concat(F.col("id").cast("string"), F.repeat(F.lit("é"), (F.col("id") * 7919 % 211).cast("int")))
    many = spark.range(120_000).select(F.col("id").alias("doc_id"), text.alias("text"))
    sizes = balanced_shards(many, 8).groupBy("shard").agg(F.sum("size").alias("bytes"), F.count("*").alias("n"), F.max("slot").alias("last")).collect()
    assert len(sizes) == 8 and sum(r.n for r in sizes) == 120_000 and all(r.last == r.n - 1 for r in sizes)
    assert sum(r.bytes for r in sizes) == many.agg(F.sum(F.octet_length("text") + 1)).first()[0]
    assert max(r.bytes for r in sizes) - min(r.bytes for r in sizes) <= 500


def test_differencing_balances_better_than_its_parts():
    weights = [int(x) for x in RNG.integers(1, 1000, 200)]
    sums = [0] * 8
    for w, slots in zip(weights, difference([[w] + [0] * 7 for w in weights])):
        sums[slots[0]] += w
    assert sum(sums) == sum(weights) and max(sums) - min(sums) <= 10


def test_tokens_packing_and_codec_match_the_library(docs, tokenizers):
    from tokenizers import Tokenizer

    bytewise, wordwise = (os.path.join(tokenizers, n) for n in ("byte_bpe_50k.json", "word_bpe_49k.json"))
    model = Tokenizer.from_file(bytewise)
    ids = [model.encode(t or "", add_special_tokens=False).ids for t in TEXTS]
    assert {i: r.n_tokens for i, r in by_id(count_tokens(docs, bytewise)).items()} == dict(enumerate(map(len, ids)))

    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in pack_documents(docs, bytewise).collect():
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    for i, tokens in enumerate(ids):
        tokens = np.array([*tokens, 0], "<u4")
        parts = sorted(pieces[i], key=lambda r: r.piece)
        assert [r.start for r in parts] == [0, *np.cumsum([r.length for r in parts])[:-1]]
        assert all(zlib.crc32(tokens[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in parts)
        assert sum(r.length for r in parts) == len(tokens)
    for placed in sequences.values():
        ends = [o + n for o, n in sorted(placed)]
        assert [o for o, _ in sorted(placed)] == [0, *ends[:-1]] and ends[-1] <= 2048

    model = Tokenizer.from_file(wordwise)
    model.no_truncation()
    model.no_padding()
    for i, r in by_id(encode_documents(docs, wordwise)).items():
        expected = model.encode(TEXTS[i] or "", add_special_tokens=False).ids
        assert np.frombuffer(bytes(r.ids), "<u4").tolist() == expected
        assert r.decoded == model.decode(expected, skip_special_tokens=False)


def test_packing_of_very_long_white_space(spark, tokenizers):
    from tokenizers import Tokenizer

    path, text = os.path.join(tokenizers, "byte_bpe_50k.json"), "one" + " " * 1_200_000 + "two"
    ids = np.array([*Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids, 0], "<u4")
    parts = pack_documents(spark.createDataFrame([(1, text), (2, "three")], "doc_id long, text string"), path).where("doc_id = 1").collect()
    assert sum(r.length for r in parts) == len(ids)
    assert all(zlib.crc32(ids[r.start : r.start + r.length].tobytes()) == r.ids_crc32 for r in parts)


def test_token_counts_of_random_signs(tokenizers):
    from tokenizers import Tokenizer

    path = os.path.join(tokenizers, "byte_bpe_50k.json")
    parts = ["'", "s", "re", "ll", "v", " ", "\n", "\t", "1", "é", "!", "漢", "ing", "\xa0", "<|endoftext|>"]
    texts = ["".join(RNG.choice(parts, int(n))) for n in RNG.integers(0, 40, 2000)]
    assert TokenCounter(read_json(path)).count(texts).tolist() == [
        len(e) for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]


def test_next_text_and_radius_search(spark, docs):
    got = {r.doc_id: (r.text, r.next_text) for r in with_next(docs).collect()}
    assert got == {i: (t or "", TEXTS[i - 1] or "") for i, t in enumerate(TEXTS)}
    known = [int(x) for x in RNG.integers(-(1 << 62), 1 << 62, 50)]
    asked = [k ^ (1 << int(a)) ^ (1 << int(b)) for k, (a, b) in zip(known, RNG.integers(0, 62, (50, 2)))] + [known[0] ^ 0b11111]
    frame = lambda values: spark.createDataFrame([(v,) for v in values], "fingerprint long")
    found = {(r["query"], r.fingerprint) for r in within_radius(frame(asked), frame(known)).collect()}
    assert found == {(a, k) for a in asked for k in known if bin((a ^ k) & ((1 << 64) - 1)).count("1") <= 3}


def test_toxicity_on_held_out_texts(spark):
    # Made-up labels: a text is toxic if it has one of two made-up insults.
    texts = [prose(60) + (f" {('snorvel', 'plaggit')[i % 2]} " if i % 3 == 0 else " ") + prose(60) for i in range(900)]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)] + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)] + [(900, 1)], "doc_id long, toxic int")
    got = by_id(score_toxicity(docs, fit(docs, labels)))
    assert np.mean([(got[i].score >= 0.7) == (i % 3 == 0) for i in range(600, 900)]) > 0.97
    assert got[900].score == got[901].score < 0.5


def test_chat_layouts_and_control_strings(spark):
    # Made-up turns; the texts hold control strings of several templates.
    odd = "<|end|> \\ [INST] </s> <|turn|>\\<|text|>"
    nested = spark.createDataFrame([(1, [("user", odd), ("assistant", odd + "\n"), (None, None)]), (2, None)],
                                   "conv_id long, messages array<struct<role:string,content:string>>")
    pairs = spark.createDataFrame([(1, odd, "yes", "unused")], "conv_id long, prompt string, response string, text string")
    made = chat.format_conversations(chat.canonical_turns(nested)).select(
        chat.read_turns(chat.F.col("formatted")).alias("turns"), chat.loss_text(chat.F.col("segments")).alias("loss")).collect()
    assert [[tuple(t) for t in r.turns] for r in made] == [[("user", odd), ("assistant", odd + "\n"), ("", "")]]
    assert made[0].loss == odd + "\n"
    assert chat.canonical_turns(pairs).count() == 2
    with pytest.raises(ValueError):
        chat.canonical_turns(spark.range(1).selectExpr("id AS conv_id", "'a' AS body"))


def test_empty_table(docs, tokenizers):
    none, path = docs.where("doc_id < 0"), os.path.join(tokenizers, "byte_bpe_50k.json")
    for result in (remove_repeated_passages(none), near_duplicate_groups(none), duplicate_groups(none), balanced_shards(none),
                   pack_documents(none, path), encode_documents(none, path.replace("byte_bpe_50k", "word_bpe_49k")), with_next(none)):
        assert result.count() == 0
