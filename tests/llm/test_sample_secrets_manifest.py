"""Importance resampling, secret scans and the Merkle manifest against plain Python."""

import hashlib
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from linework.llm import queries
from linework.llm.automaton import Automaton
from linework.llm.importance import resample
from linework.llm.manifest import document_manifest
from linework.llm.regular_sorting import rank_rows
from linework.llm.secret_scan import RULES, Rule, Scanner, find_secrets
from linework.sources.tables import read_table

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def in_order(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x or 0) for x in r))


def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().translate(bytes.maketrans(UPPER.encode(), UPPER.lower().encode())))
    return len(words), [zlib.crc32(f) % 10_000 for f in words + [a + b" " + b for a, b in zip(words, words[1:])]]


def expected_sample(docs, target, percent=25):
    described = [(i, *features(text)) for i, text in docs]
    in_docs, in_target = [0] * 10_000, [0] * 10_000
    for counts, found in ((in_docs, [f for _, _, f in described]), (in_target, [features(t)[1] for t in target])):
        for b in (b for f in found for b in f):
            counts[b] += 1
    s, t = sum(in_docs) + 10_000, sum(in_target) + 10_000
    gains = [math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(in_docs, in_target)]
    out, long_enough = [], []
    for i, n_words, found in described:
        weight = sum(gains[b] for b in found) // max(1, len(found))
        h = int(sha(f"7:{'' if i is None else i}")[:8], 16)
        out.append([i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None])
        if n_words >= 20:
            long_enough.append(out[-1])
    long_enough.sort(key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for rank, row in enumerate(long_enough[: percent * len(long_enough) // 100], 1):
        row[4] = rank
    return in_order(map(tuple, out))


def test_sample_of_odd_tables(spark, data_root):
    tables = f"{data_root}/odd"
    docs, target = read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark")
    expected = expected_sample([(r.doc_id, r.text) for r in docs.collect()], [r.text for r in target.collect()])
    assert in_order(map(tuple, queries.target_sample(spark, tables).collect())) == expected


def test_sample_of_odd_rows(spark):
    body = " ".join(f"Wort{i} é漢" for i in range(12))
    rows = [(None, body), (None, None), (1, ""), (2, "x" * 5000 + " y"), (3, body), (3, body), (4, body.upper()), (5, "short one")]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in rows], "doc_id long, text string, weight string")
    for target in ([body, None], []):
        frame = spark.createDataFrame([(t,) for t in target], "text string")
        assert in_order(map(tuple, resample(docs, frame, percent=60).collect())) == expected_sample(rows, target, percent=60)
    assert resample(docs.where("false"), docs).count() == 0


def test_ranks_of_many_ties(spark):
    rows = spark.range(20_000).selectExpr("pmod(hash(id), 3) AS score", "id DIV 2 AS id").repartition(7).checkpoint()
    ranked = sorted(rank_rows(rows, "score", "id").collect(), key=lambda r: r["rank"])
    assert [r["rank"] for r in ranked] == list(range(1, 20_001))
    assert [(-r.score, r.id) for r in ranked] == sorted((-r.score, r.id) for r in ranked)


# The rules as ordinary expressions, with the group that holds the secret.
EXPRESSIONS = {
    "assign": (r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1),
    "access": ("AKIA[A-Z0-9]+", 0), "hex": ("[0-9a-f]+", 0), "github": ("gh[opsu]_[A-Za-z0-9]+", 0),
    "slack": ("xox[abprs]-[A-Za-z0-9-]+", 0), "google": ("AIza[A-Za-z0-9_-]+", 0)}


def expected_secrets(text):
    found = []
    for order, rule in enumerate(RULES):
        expression, group = EXPRESSIONS[rule.kind]
        found += [(m.start(), order, m.end(), rule.kind) for m in re.finditer(expression, text or "") if len(m[group]) >= rule.least]
    return [(a, b, kind) for a, _, b, kind in sorted(found)]


def test_secrets_of_random_texts():
    # Made-up texts from parts of secrets, with none of them real.
    rng = random.Random(5)
    parts = ["token", "Secret=", "pass", "password", '"', "'", " ", ":", "=", "=", "AKIA", "AKIAABCDEFGH12", "0123456789abcdef", "deadbeef", "\n",
             "é", "漢", ",", "x", "abcdefgh", "api_key", "apikey", "ghp_", "xoxb-", "AIza", "Z9", "-", "_", "secret: "]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(60))) for _ in range(4000)] + ["", "a" * 200_000 + "token=abcdefghij"]
    assert Scanner(RULES).scan([t.encode() for t in texts]) == [expected_secrets(t) for t in texts]


def test_secrets_of_odd_tables(spark, data_root):
    docs = read_table(spark, f"{data_root}/odd", "documents")
    expected = []
    for r in docs.collect():
        spans = expected_secrets(r.text)
        basic = [f"{k}:{a}:{b}" for a, b, k in spans if k in ("assign", "access", "hex")]
        expected.append((r.doc_id, *(sum(s.startswith(k) for s in basic) for k in ("assign", "access", "hex")), sha(",".join(basic)),
                         ",".join(f"{k}:{a}:{b}" for a, b, k in spans)))
    got = in_order(map(tuple, queries.secret_spans(spark, f"{data_root}/odd").collect()))
    assert got == in_order(expected) and any(r[1] for r in got)
    assert find_secrets(docs.where("false")).count() == 0


def test_automaton_is_minimal_and_rules_stay_within_lines():
    assert len(Automaton([b"ab|cb", b"x{2,3}"]).table) == 7
    assert Automaton([b"a(?i:b)?c*"]).longest(b"xaBccd", 1) == 5
    with pytest.raises(ValueError):
        Scanner((Rule("lines", b"[a\n]", 3),))


def expected_manifest(rows):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"

    def climb(nodes, members):
        while len(nodes) > 1:
            runs = range(0, len(nodes), 16)
            for at in runs:
                run = nodes[at : at + 16]
                for i, below in enumerate(members[at : at + 16]):
                    for row in below:
                        proofs[row].append(("".join(run[:i]), "".join(run[i + 1 :])))
            nodes, members = [sha("".join(nodes[at : at + 16])) for at in runs], [sum(members[at : at + 16], []) for at in runs]
        return nodes[0], members[0]

    proofs, leaves, groups = [[] for _ in rows], [], {}
    for i, (*head, text, found) in enumerate(rows):
        leaves.append([sha("".join(map(field, (*head, t)))) for t in (text, found)])
        groups.setdefault(head[1], []).append(i)
    trees = []
    for name in sorted(groups, key=lambda n: (n is not None, (n or "").encode())):
        members = sorted(groups[name], key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaves[i][0]))
        trees.append(climb([leaves[i][0] for i in members], [[i] for i in members]))
    subroots = {i: node for node, members in trees for i in members}
    root = climb([node for node, _ in trees], [members for _, members in trees])[0]
    out = []
    for i, (leaf, node) in enumerate(leaves):
        for before, behind in proofs[i]:
            node = sha(before + node + behind)
        out.append((rows[i][0], leaf, subroots[i], root, sha("".join(a + b for a, b in proofs[i])), node, node == root))
    return in_order(out)


@pytest.mark.parametrize("n", [1, 16, 40, 9000])
def test_manifest_and_found_texts(spark, n):
    # 9,000 rows give one source more than one superblock.
    names = [None, "", "é", "a"]
    rows = [(i or None, names[i % 4] if i % 5 == 0 else "large", None, i, f"Text {i % 7}" if i % 3 else None) for i in range(n)]
    rows = [(*r, r[-1] and (r[-1].lower() if r[3] % 4 == 0 else r[-1])) for r in rows + rows[:1]]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string, found string")
    assert in_order(map(tuple, document_manifest(docs, found="found").collect())) == expected_manifest(rows)


def test_manifest_without_rows_or_changes(spark):
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.lit("s").alias("source"), F.lit("t").alias("text"), F.lit(1).alias("tree"))
    assert {r.verified for r in document_manifest(docs).collect()} == {True}
    assert document_manifest(docs.where("false")).count() == 0
