"""Recommendations from a low-rank factor model (alternating least squares, implicit feedback).

Preferences P[u, i] (summed action weights) are confidence values for implicit feedback.
Spark ML's ALS fits user and item factors with distributed blocks; ids are mapped to dense
integers by :func:`linework.operators.indexing.dense_ids`. Each user's best items are then searched in blocks
of users and items. A score is at most the product of both factors' lengths, so a block's items are read from
the longest factor down, until the next ones cannot be among a user's best.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.indexing import dense_ids
from linework.session import ensure_checkpoint_dir, stored

# Users and items that meet in a task at most, on average, and users that are worth a task of their own.
USERS_PER_BLOCK = 500_000
ITEMS_PER_BLOCK = 1_000_000
USERS_WORTH_A_TASK = 10_000
# Users and items whose scores are made at once.
USERS_AT_ONCE = 512
ITEMS_AT_ONCE = 2048


def _vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids, factors and their lengths, the longest factor first."""
    factors = np.concatenate([c.flatten().to_numpy() for c in table["features"].chunks] or [np.zeros(0, np.float32)])
    factors = factors.reshape(table.num_rows, -1) if table.num_rows else factors.reshape(0, 1)
    lengths = np.linalg.norm(factors.astype(np.float64), axis=1)
    order = np.argsort(-lengths, kind="stable")
    return table["id"].to_numpy()[order], factors[order], lengths[order]


def _searcher(k: int):
    """The function that finds the ``k`` best items of a block for each of its users."""

    def search(users: pa.Table, items: pa.Table) -> pa.Table:
        (user, of_user, reach), (item, of_item, lengths) = _vectors(users), _vectors(items)
        found = [(np.zeros(0, np.int32), np.zeros(0, np.int32), np.zeros(0, np.float32))]
        for low in range(0, len(user) if len(item) else 0, USERS_AT_ONCE):
            mine = slice(low, low + USERS_AT_ONCE)
            n = len(user[mine])
            place, score = np.zeros((n, 0), np.int64), np.zeros((n, 0), np.float32)
            open_ = np.arange(n)
            for at in range(0, len(item), ITEMS_AT_ONCE):
                if at >= k:
                    # Rounded scores may exceed the bound by a little.
                    open_ = open_[reach[mine][open_] * lengths[at] * 1.00001 >= score[open_].min(axis=1)]
                if not len(open_):
                    break
                new = of_user[mine][open_] @ of_item[at : at + ITEMS_AT_ONCE].T
                if new.shape[1] > k:
                    best = np.argpartition(-new, k - 1, axis=1)[:, :k]
                    new = np.take_along_axis(new, best, axis=1)
                else:
                    best = np.broadcast_to(np.arange(new.shape[1]), new.shape)
                places, scores = np.hstack((place[open_], best + at)), np.hstack((score[open_], new))
                kept = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                if kept.shape[1] > place.shape[1]:
                    place, score = (np.zeros((n, kept.shape[1]), x.dtype) for x in (place, score))
                place[open_], score[open_] = np.take_along_axis(places, kept, axis=1), np.take_along_axis(scores, kept, axis=1)
            found.append((np.repeat(user[mine], place.shape[1]), item[place.ravel()], score.ravel()))
        return pa.table(dict(zip(("u", "i", "score"), map(np.concatenate, zip(*found)))))

    return search


def best_items(users: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """(u, i, score, rank): the ``k`` items with the largest products of factors for every user, ties by item.

    Both tables have the columns id and features.
    """
    n_users, n_items = users.count(), items.count()
    fewest = min(-(-n_users // USERS_WORTH_A_TASK), 2 * users.sparkSession.sparkContext.defaultParallelism)
    rows, columns = max(1, -(-n_users // USERS_PER_BLOCK), fewest), max(1, -(-n_items // ITEMS_PER_BLOCK))

    def dealt(df, own, n_own, other, n_other):
        return df.select((F.col("id") % n_own).alias(own), F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other), "id", "features")

    found = (dealt(users, "row", rows, "column", columns).groupBy("row", "column")
             .cogroup(dealt(items, "column", columns, "row", rows).groupBy("row", "column"))
             .applyInArrow(_searcher(k), "u int, i int, score float"))
    w = Window.partitionBy("u").orderBy(F.desc("score"), "i")
    return found.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def learned_recommendations(prefs: DataFrame, k: int = 10, rank: int = 16, max_iter: int = 10,
                            reg: float = 0.05, alpha: float = 2.0, seed: int = 7) -> DataFrame:
    """(user_id, rank, item_id, score): each user's ``k`` highest-scoring items under the model."""
    from pyspark.ml.recommendation import ALS

    ensure_checkpoint_dir(prefs.sparkSession)
    users = dense_ids(prefs, "user_id", "u")
    items = dense_ids(prefs, "item_id", "i")
    ratings = (prefs.join(users, "user_id").join(items, "item_id")
               .select("u", "i", F.col("pref").cast("float").alias("r")))
    model = ALS(userCol="u", itemCol="i", ratingCol="r", implicitPrefs=True, rank=rank,
                maxIter=max_iter, regParam=reg, alpha=alpha, seed=seed, nonnegative=True,
                coldStartStrategy="drop", checkpointInterval=5).fit(ratings)
    recs = best_items(stored(model.userFactors, "user-factors"), stored(model.itemFactors, "item-factors"), k)
    return (recs.join(users, "u").join(items, "i")
            .select("user_id", "rank", "item_id", F.col("score").cast("double").alias("score")))
