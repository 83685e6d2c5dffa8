"""Merkle manifest of a dataset: one root hash, and for every row a proof that it belongs to it.

Every row is a leaf. Each group of rows (a source) is a tree whose subroot is hashed into the root with those of
the other groups. On each level, runs of FANOUT nodes become one node. Trees are cut into
superblocks of SPAN leaves. Upwards, each superblock is reduced to its top node; these are the
leaves of the next tier, until one node is left. Downwards, each superblock's nodes are
cogrouped with the nodes outside it that its proofs need, so that one task at a time finishes a
superblock's levels, joins the two halves of each proof and folds rows up to the root. However many rows a
source has, a task never holds more of it than a superblock.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linework.llm.frames import staged
from linework.operators.indexing import number_rows
from linework.session import durable

FANOUT, LEVELS = 16, 3
SPAN = FANOUT**LEVELS
#: Groups whose first places are sent to every task; more are joined.
BROADCAST_GROUPS = 10_000


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_hash(*columns: Column) -> Column:
    """SHA-256 over the columns: each value's UTF-8 length, a colon and the value, or a dash for null."""
    parts = []
    for c in columns:
        text = c.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def placed(nodes: DataFrame, *order: Column) -> DataFrame:
    """Add ``place``, each node's place in its ``tree`` from 0, and ``size``, the tree's number of nodes."""
    ranged = durable(nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order))
    numbered = number_rows(ranged, "at")
    trees = durable(numbered.groupBy("tree").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("size")))
    if trees.count() <= BROADCAST_GROUPS:
        trees = F.broadcast(trees)
    return numbered.join(trees, "tree").withColumn("place", F.col("at") - F.col("first")).drop("at", "first")


def _runs_hashed(nodes: Column) -> Column:
    """One node for every FANOUT of ``nodes``."""
    last = F.floor((F.size(nodes) - 1) / FANOUT).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.sha2(F.array_join(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)), ""), 256))


def tops(nodes: DataFrame) -> DataFrame:
    """The top node of each superblock, with its place among those of its tree.

    A tree of one superblock is reduced until one node is left, others by all LEVELS.
    """
    block = F.floor(F.col("place") / SPAN).alias("place")
    made = nodes.groupBy("tree", block).agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "node"))).alias("nodes"))
    made = made.withColumn("nodes", F.col("nodes.node"))
    for _ in range(LEVELS):
        made = made.withColumn("nodes", F.when((F.size("nodes") > 1) | (F.col("size") > SPAN), _runs_hashed(F.col("nodes"))).otherwise(F.col("nodes")))
    return made.select("tree", "place", F.ceil(F.col("size") / SPAN).alias("size"), F.col("nodes")[0].alias("node"))


def local_levels(nodes: list[str], whole_tree: bool) -> list[list[str]]:
    """A superblock's nodes level by level, without its top node."""
    levels = []
    for _ in range(LEVELS):
        if len(nodes) == 1 and whole_tree:
            break
        levels.append(nodes)
        nodes = [digest("".join(nodes[i : i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
    return levels


def siblings(levels: list[list[str]], place: int) -> list[tuple[str, str]]:
    """For each level, the nodes of the run at ``place`` before and behind the one that leads to it."""
    out = []
    for nodes in levels:
        begin = place - place % FANOUT
        out.append(("".join(nodes[begin:place]), "".join(nodes[place + 1 : begin + FANOUT])))
        place //= FANOUT
    return out


def fold(node: str, path) -> str:
    """The root that follows from a node and its siblings up to the root."""
    for before, behind in path:
        node = digest(before + node + behind)
    return node


_PATH = "array<struct<before string, behind string>>"


def _exchange(nodes: DataFrame, outer: DataFrame, finish: Callable[[pd.DataFrame, list, Callable], pd.DataFrame], schema: str) -> DataFrame:
    """Cogroup each superblock's ``nodes`` with its top node's path in ``outer`` and apply ``finish``.

    ``finish`` gets the superblock's nodes in order, its levels, and its top node's path.
    """

    def meet(own: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("place", ignore_index=True)
        path = [(step["before"], step["behind"]) for step in above["path"].iloc[0]]
        return finish(own, local_levels(own["node"].tolist(), int(own["size"].iloc[0]) <= SPAN), path)

    keyed = nodes.withColumn("block", F.floor(F.col("place") / SPAN))
    above = outer.select("tree", F.col("place").alias("block"), "path")
    return keyed.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInPandas(meet, schema)


def _paths(own: pd.DataFrame, levels: list, path: list) -> pd.DataFrame:
    """The path to the root of every node of a superblock, for the superblocks below them."""
    made = [[{"before": a, "behind": b} for a, b in siblings(levels, i) + path] for i in range(len(own))]
    return pd.DataFrame({"tree": own["tree"], "place": own["place"], "path": made})


def climb(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and the tiers of top nodes above them, up to one node for each tree."""
    tiers = [nodes, staged(tops(nodes), "tree-tops")]
    while not tiers[-1].where("size > 1").isEmpty():
        tiers.append(staged(tops(tiers[-1]), "tree-tops"))
    return tiers


def descend(tiers: list[DataFrame], paths: DataFrame) -> DataFrame:
    """From the paths of the highest tier's nodes, those of the nodes just above the lowest tier's superblocks."""
    for nodes in reversed(tiers[1:-1]):
        paths = staged(_exchange(nodes, paths, _paths, f"tree string, place long, path {_PATH}"), "tree-paths")
    return paths


def document_manifest(docs: DataFrame, columns: list[str] | None = None, group: str = "source", id_col: str = "doc_id",
                      text: str = "text", found: str | None = None) -> DataFrame:
    """Every row's place in the manifest, and whether the text found later still belongs to it.

    A leaf is the hash of ``columns`` (all but ``found`` unless given). Leaves ascend by ``id_col`` in their ``group``, and
    groups by name, null first. ``found`` is a column with the text as it is read when the manifest is checked.
    Returns ``id_col``, ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (over all siblings, lowest level first),
    ``folded_root`` (from the found text and the siblings) and ``verified``. Null ids come first; equal rows
    are leaves of their own; an empty table has an empty manifest.
    """
    columns = columns or [c for c in docs.columns if c != found]
    node, changed = leaf_hash(*(F.col(c) for c in columns)), F.lit(None).cast("string")
    if found:
        changed = F.when(~F.col(found).eqNullSafe(F.col(text)), leaf_hash(*(F.col(found if c == text else c) for c in columns)))
    named = F.concat(F.lit("="), F.col(group).cast("string"))
    hashed = staged(docs.select(F.col(id_col).alias("id"), F.coalesce(named, F.lit("")).alias("tree"), node.alias("node"), changed.alias("found")), "hashed-rows")
    leaves = staged(placed(hashed, F.asc_nulls_first("id"), F.asc("node")), "leaves")
    tiers = climb(leaves)

    subroots = tiers[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node")
    upper = climb(staged(placed(subroots, F.asc("group")), "subroots"))
    root = F.lit((upper[-1].first() or {"node": None})["node"]).cast("string")
    top = upper[-1].select("tree", "place", F.expr(f"CAST(array() AS {_PATH})").alias("path"))

    def group_paths(own: pd.DataFrame, levels: list, path: list) -> pd.DataFrame:
        return _paths(own, levels, path).assign(tree=own["group"], place=0, subroot=own["node"])

    groups = staged(_exchange(upper[0], descend(upper, top), group_paths, f"tree string, place long, path {_PATH}, subroot string"), "group-paths")
    subroot_of = groups.select("tree", "subroot")
    if subroot_of.count() <= BROADCAST_GROUPS:
        subroot_of = F.broadcast(subroot_of)

    kind = docs.schema[id_col].dataType.simpleString()
    proved = _exchange(leaves, descend(tiers, groups.drop("subroot")), _proofs, f"id {kind}, tree string, leaf string, proof_sha256 string, folded_root string")
    return proved.join(subroot_of, "tree").select(
        F.col("id").alias(id_col), "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))


def _proofs(own: pd.DataFrame, levels: list, path: list) -> pd.DataFrame:
    """Join every leaf's proof and fold the leaf found for it up to the root."""
    above = "".join(a + b for a, b in path)
    known: dict[tuple[int, str], str] = {}
    proofs, roots = [], []
    for i, (leaf, found) in enumerate(zip(own["node"], own["found"])):
        steps = siblings(levels, i)
        proofs.append(digest("".join(a + b for a, b in steps) + above))
        parent = i // FANOUT, fold(found or leaf, steps[:1])
        if parent not in known:
            known[parent] = fold(parent[1], steps[1:] + path)
        roots.append(known[parent])
    return pd.DataFrame({"id": own["id"], "tree": own["tree"], "leaf": own["node"], "proof_sha256": proofs, "folded_root": roots})
