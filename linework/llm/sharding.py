"""Sharding by Karmarkar-Karp differencing: byte-balanced shards of indivisible groups.

Documents with equal texts form a group that must stay in one shard. Every task starts from one
partial partition per group (its bytes in one of ``k`` slots, the rest empty) and repeatedly
combines the two partial partitions with the largest spread, the heavy slots of one onto the
light slots of the other. A task carries its result from batch to batch as one more partial
partition. The tasks' results, ``k`` sums each, are combined in the same way on the driver, whose work depends on the number of tasks and not on the data.
"""

from __future__ import annotations

import heapq

from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.llm.frames import map_columns, staged


def difference(parts: list[list[int]]) -> list[list[int]]:
    """Combine partial partitions of ``k`` slots into one; return each one's slot mapping.

    ``parts[i][j]`` is the weight in slot ``j`` of partition ``i``; the result's ``[i][j]`` is the
    slot of the combined partition that receives it.
    """
    k = len(parts[0])
    heap = []
    for i, sums in enumerate(parts):
        order = sorted(range(k), key=lambda j: -sums[j])
        heap.append((sums[order[-1]] - sums[order[0]], i, [sums[j] for j in order], order))
    heapq.heapify(heap)
    orders = {i: order for _, i, _, order in heap}
    joined = []
    while len(heap) > 1:
        _, left, a, _ = heapq.heappop(heap)
        _, right, b, _ = heap[0]
        sums = [x + y for x, y in zip(a, reversed(b))]
        order = sorted(range(k), key=lambda j: -sums[j])
        sums = [sums[j] for j in order]
        node = len(parts) + len(joined)
        joined.append((left, right, order))
        heapq.heapreplace(heap, (sums[-1] - sums[0], node, sums, None))
    place = {heap[0][1]: list(range(k))}
    for node in range(len(parts) + len(joined) - 1, len(parts) - 1, -1):
        left, right, order = joined[node - len(parts)]
        here = place.pop(node)
        target = [0] * k
        for j, source in enumerate(order):
            target[source] = here[j]
        place[left], place[right] = target, target[::-1]
    out = []
    for i in range(len(parts)):
        slots = [0] * k
        for j, source in enumerate(orders[i]):
            slots[source] = place[i][j]
        out.append(slots)
    return out


def balanced_shards(docs: DataFrame, n_shards: int = 8, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Assign every row to a shard so that shards hold nearly equal bytes and equal texts stay together.

    Returns one row per input row: ``id_col``, ``size`` (UTF-8 bytes plus 1), ``text_crc32``,
    ``shard`` and ``slot`` (the row's place in its shard, gapless from 0). A null text counts as
    an empty one; repeated rows are rows of one group; an empty table gives an empty result.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(id_col), (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"), F.unhex(F.sha2(body, 256)).alias("content"))

    def packer():
        task = TaskContext.get().partitionId()
        carried = [0] * n_shards

        def assign(contents, weights):
            w = weights.to_pylist()
            *slots, own = difference([*([x] + [0] * (n_shards - 1) for x in w), carried])
            part = [own.index(s[0]) for s in slots]
            for p, x in zip(part, w):
                carried[p] += x
            return {"content": contents, "task": [task] * len(w), "part": part, "weight": w}

        return assign

    groups = rows.groupBy("content").agg(F.sum("size").alias("weight"))
    parts = staged(map_columns(groups, packer, "content binary, task int, part int, weight long"), "shard-groups")
    sums: dict[int, list[int]] = {}
    for r in parts.groupBy("task", "part").agg(F.sum("weight").alias("weight")).collect():
        sums.setdefault(r.task, [0] * n_shards)[r.part] = r.weight
    tasks = sorted(sums)
    slots = difference([sums[t] for t in tasks]) if tasks else []
    mapping = docs.sparkSession.createDataFrame(
        [(t, j, shard) for t, s in zip(tasks, slots) for j, shard in enumerate(s)], "task int, part int, shard int")
    placed = parts.join(F.broadcast(mapping), ["task", "part"]).select("content", "shard")
    return number_slots(staged(rows.join(placed, "content").drop("content"), "shard-rows"), id_col)


def number_slots(rows: DataFrame, id_col: str) -> DataFrame:
    """Number the rows of each shard from 0 without gathering a shard in one task.

    Rows are dealt into as many buckets as there are shuffle partitions; each bucket is numbered
    by itself, after the rows of the shard's earlier buckets.
    """
    buckets = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(id_col, "size", "text_crc32"), F.lit(buckets)).cast("int"))
    counts = rows.groupBy("shard", "_bucket").count()
    before = Window.partitionBy("shard").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("shard", "_bucket").orderBy(id_col, "text_crc32"))
    return (rows.withColumn("_n", inside).join(offsets, ["shard", "_bucket"])
            .select(id_col, "size", "text_crc32", "shard", (F.col("_before") + F.col("_n") - 1).alias("slot")))
