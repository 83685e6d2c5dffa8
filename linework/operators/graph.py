"""Iterative graph algorithms over the friend graph: components, PageRank, hop distances.

Each iteration is a few joins and aggregations over edge and vertex tables. Vertex state is
checkpointed every iteration into the shared checkpoint folder, so plans stay short and a
lost executor recomputes one iteration, not the whole history. Only scalars (a change count,
a dangling-rank sum) are brought to the driver to decide when to stop.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linework.operators.indexing import dense_ids
from linework.plans.ledger import open_ledger
from linework.session import durable, scratch_path, stored


def graph_nodes(lists: DataFrame, edges: DataFrame) -> DataFrame:
    """(node): every person with a kept line and every friend named."""
    return (lists.select(F.col("person").alias("node"))
            .unionByName(edges.select(F.col("friend").alias("node"))).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component, size): components ignoring direction, labelled by their least id.

    Each round hangs every region under its least neighbouring region, follows those links to
    their ends and merges the regions on the way. At least every second region that still has a
    neighbour goes, so long chains take few rounds; the loop ends when no region has one.
    """
    pairs = edges.select(F.col("person").alias("a"), F.col("friend").alias("b"))
    borders = durable(pairs.union(pairs.select("b", "a")).where("a != b").distinct())
    labels = durable(nodes.select("node", F.col("node").alias("label")))
    while not borders.isEmpty():
        parents = _roots(borders.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("root")))
        labels = durable(labels.join(parents.withColumnRenamed("a", "label"), "label", "left")
                         .select("node", F.coalesce("root", "label").alias("label")))
        borders = durable(borders.join(parents, "a").select(F.col("root").alias("x"), "b")
                          .join(parents.withColumnRenamed("a", "b"), "b")
                          .select(F.col("x").alias("a"), F.col("root").alias("b")).where("a != b").distinct())
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select("node", F.col("label").alias("component"), "size")


def _roots(parents: DataFrame) -> DataFrame:
    """Follow (a, root) links to their ends, doubling the distance each round."""
    while True:
        above = parents.select(F.col("a").alias("root"), F.col("root").alias("above"))
        further = durable(parents.join(above, "root").select("a", F.col("above").alias("root"), (F.col("above") != F.col("root")).alias("moved")))
        parents = further.drop("moved")
        if further.where("moved").isEmpty():
            return parents


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-5,
             checkpoint_every: int = 1) -> DataFrame:
    """(node, rank): the PageRank vector (sum 1), dangling rank spread over all nodes.

    Iterates until no node's rank changes by more than ``tol`` relative to its value. Links are kept with
    numbers for nodes, in files bucketed by source, and each round reads them in place; only ranks and their
    sums for each target are exchanged. Each round's ranks are cached; every ``checkpoint_every`` rounds they are
    written to the checkpoint folder, which bounds the lineage a lost executor has to replay.
    """
    ids = stored(dense_ids(nodes, "node", "id"), "node-numbers")
    n = ids.count()
    source, target = (ids.select(F.col("node").alias(c), F.col("id").alias(i)) for c, i in (("person", "src"), ("friend", "dst")))
    numbered = edges.join(source, "person").join(target, "friend").select("src", "dst")
    with open_ledger(ids.sparkSession, scratch_path(ids.sparkSession, "links"), numbered.schema, "src") as ledger:
        links = ledger.add(numbered, "all")
        out = links.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).cast("int").alias("out"))
        state = stored(ids.join(out, "id", "left").select("id", F.coalesce("out", F.lit(0)).alias("out"), F.lit(1.0 / n if n else 0.0).alias("rank")), "ranks")
        dangling = state.where(F.col("out") == 0).agg(F.sum("rank")).first()[0] or 0.0
        for step in count():
            shares = state.where("out > 0").select(F.col("id").alias("src"), (F.col("rank") / F.col("out")).alias("share"))
            contrib = links.join(shares, "src").groupBy(F.col("dst").alias("id")).agg(F.sum("share").alias("c"))
            base = (1.0 - damping) / max(n, 1) + damping * dangling / max(n, 1)
            new = (state.join(contrib, "id", "left")
                   .select("id", "out",
                           (F.lit(base) + F.lit(damping) * F.coalesce("c", F.lit(0.0))).alias("rank"),
                           F.col("rank").alias("old")))
            new = stored(new, "ranks") if step % checkpoint_every == checkpoint_every - 1 else new.cache()
            stats = new.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank")).alias("delta"),
                            F.sum(F.when(F.col("out") == 0, F.col("rank"))).alias("dangling")).first()
            dangling = stats["dangling"] or 0.0
            state.unpersist()
            state = new.drop("old")
            if stats["delta"] is None or stats["delta"] < tol:
                break
        return stored(state.join(ids, "id").select("node", "rank"), "ranks")


def hop_distances(nodes: DataFrame, edges: DataFrame, seed: str) -> DataFrame:
    """(node, hops): least number of directed edges from ``seed`` to each reachable node.

    Breadth-first search: each round expands only the newest frontier and drops nodes
    already reached, so total work is proportional to the reachable edges.
    """
    links = durable(edges.select(F.col("person").alias("src"), F.col("friend").alias("dst")))
    visited = durable(nodes.where(F.col("node") == F.lit(seed)).select("node", F.lit(0).alias("hops")))
    frontier = visited
    for depth in count(1):
        reached = (frontier.select(F.col("node").alias("src")).join(links, "src")
                   .select(F.col("dst").alias("node")).distinct()
                   .join(visited.select("node"), "node", "left_anti"))
        frontier = durable(reached.select("node", F.lit(depth).alias("hops")))
        if frontier.limit(1).count() == 0:
            break
        visited = durable(visited.unionByName(frontier))
    return visited


def communities(nodes: DataFrame, edges: DataFrame, rounds: int = 10) -> DataFrame:
    """(person, community, size): groups by synchronous label propagation.

    Every node starts with its own id as label. In each round all nodes take the label most frequent
    among their neighbours, the smallest on ties; a neighbour linked both ways counts twice.
    """
    ends = edges.where(F.col("person") != F.col("friend"))
    links = durable(ends.select(F.col("person").alias("to"), F.col("friend").alias("node"))
                    .unionAll(ends.select(F.col("friend").alias("to"), F.col("person").alias("node"))))
    labels = durable(nodes.select("node", F.col("node").alias("label")))
    for _ in range(rounds):
        votes = links.join(labels, "node").groupBy("to", "label").agg(F.count(F.lit(1)).alias("n"))
        chosen = votes.groupBy(F.col("to").alias("node")).agg(F.min(F.struct(-F.col("n"), "label")).label.alias("chosen"))
        labels = durable(labels.join(chosen, "node", "left").select("node", F.coalesce("chosen", "label").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("node").alias("person"), F.col("label").alias("community"), "size")
