"""Item co-occurrence recommender and the statistics around it.

Definitions, over distinct valid behaviour records (user_id, item_id, action):
    P[u, i]  sum of (action + 1) over user u's records for item i
    C[i, j]  number of users with a P entry for both i and j, i = j included
    S[u, j]  sum over i of P[u, i] * C[i, j]  (exact 64-bit integers)
Each user's recommendations are the items j with the largest S[u, j], ties by item_id.

Tables are long-form (one row per user and item, or item pair). Co-occurrence is counted in blocks of
items (:mod:`linework.operators.pair_blocks`); the joins (users' item pairs, and preferences times
co-occurrence) split large groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.pair_blocks import count_pairs_in_blocks
from linework.operators.skew import DEFAULT_SLICE_ROWS, blocked_join, pairs_within_groups

# Rating weight of a behaviour record: the action code plus one, unchecked.
ACTION_WEIGHT_OFFSET = 1


def action_weights(records: DataFrame) -> DataFrame:
    """(user_id, item_id, weight) with weight = action + 1."""
    return records.select("user_id", "item_id",
                          (F.col("action") + ACTION_WEIGHT_OFFSET).cast("bigint").alias("weight"))


def user_item_preferences(records: DataFrame) -> DataFrame:
    """(user_id, item_id, pref): P, the summed weights per user and item."""
    return (action_weights(records).groupBy("user_id", "item_id")
            .agg(F.sum("weight").alias("pref")))


def user_preference_vectors(prefs: DataFrame) -> DataFrame:
    """(user_id, prefs): each user's preferences packed as a map from item to weight."""
    entries = F.sort_array(F.collect_list(F.struct("item_id", "pref")))
    return prefs.groupBy("user_id").agg(F.map_from_entries(entries).alias("prefs"))


def preference_vector_entries(vectors: DataFrame) -> DataFrame:
    """(user_id, item_id, pref): packed vectors flattened back to one row per entry."""
    return vectors.select("user_id", F.explode("prefs").alias("item_id", "pref"))


def item_cooccurrence(prefs: DataFrame, slice_rows: int = DEFAULT_SLICE_ROWS, best: int | None = None) -> DataFrame:
    """(item_a, item_b, n_users): C over ordered pairs, the diagonal included.

    Items are dealt into blocks that meet their users' whole lists, so that a task counts about
    (``slice_rows`` / 2) squared pairs and none are sent. With ``best``, only the diagonal and each item_a's
    ``best`` largest counts with others are returned, ties by item_b.
    """
    return count_pairs_in_blocks(prefs, "user_id", "item_id", ("item_a", "item_b", "n_users"), max(1, slice_rows ** 2 // 4), best)


def score_contributions(prefs: DataFrame, cooc: DataFrame,
                        slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """(user_id, via_item, item_id, contribution): P[u, i] * C[i, j] for every i, j.

    A join on the shared item; items of very many users or partners are split into blocks.
    """
    p = prefs.select("user_id", F.col("item_id").alias("via_item"), "pref")
    c = cooc.select(F.col("item_a").alias("via_item"), F.col("item_b").alias("item_id"), "n_users")
    joined = blocked_join(p, c, "via_item", "user_id", "item_id", slice_rows)
    return joined.select("user_id", "via_item", "item_id",
                         (F.col("pref") * F.col("n_users")).alias("contribution"))


def recommendation_scores(prefs: DataFrame, cooc: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """(user_id, item_id, score): S, as a matrix product in blocks.

    With ``slice_rows`` every single product is a row of a join, and items of more users or partners are split.
    """
    if slice_rows is None:
        from linework.operators.score_blocks import recommendation_scores_in_blocks
        return recommendation_scores_in_blocks(prefs, cooc)
    return (score_contributions(prefs, cooc, slice_rows).groupBy("user_id", "item_id")
            .agg(F.sum("contribution").alias("score")))


def recommend_top_k(scores: DataFrame, k: int = 10) -> DataFrame:
    """(user_id, rank, item_id, score): each user's ``k`` best items, ties by item_id.

    The rank filter becomes a per-partition group limit before the shuffle.
    """
    w = Window.partitionBy("user_id").orderBy(F.desc("score"), F.asc("item_id"))
    return (scores.withColumn("rank", F.row_number().over(w).cast("int"))
                  .where(F.col("rank") <= k)
                  .select("user_id", "rank", "item_id", "score"))


def recommend_top_k_unseen(scores: DataFrame, prefs: DataFrame, k: int = 10) -> DataFrame:
    """Like :func:`recommend_top_k`, among items the user has not touched and with S > 0."""
    fresh = (scores.where(F.col("score") > 0)
             .join(prefs.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti"))
    return recommend_top_k(fresh, k)


def recommendation_lists(top: DataFrame) -> DataFrame:
    """(user_id, items): one ordered array of (rank, item_id, score) structs per user."""
    return (top.groupBy("user_id")
            .agg(F.sort_array(F.collect_list(F.struct("rank", "item_id", "score"))).alias("items")))


def recommend(records: DataFrame, k: int = 10) -> DataFrame:
    """The whole recommender: distinct records to each user's top ``k`` items."""
    prefs = user_item_preferences(records)
    return recommend_top_k(recommendation_scores(prefs, item_cooccurrence(prefs)), k)


def item_similar_items(cooc: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, similar_item, n_users, item_users): the ``k`` items most co-touched."""
    diagonal = (cooc.where(F.col("item_a") == F.col("item_b"))
                .select(F.col("item_a").alias("item_id"), F.col("n_users").alias("item_users")))
    w = Window.partitionBy("item_id").orderBy(F.desc("n_users"), F.asc("similar_item"))
    top = (cooc.where(F.col("item_a") != F.col("item_b"))
           .select(F.col("item_a").alias("item_id"), F.col("item_b").alias("similar_item"), "n_users")
           .withColumn("rank", F.row_number().over(w).cast("int"))
           .where(F.col("rank") <= k))
    return (top.join(diagonal, "item_id")
            .select("item_id", "rank", "similar_item", "n_users", "item_users"))


def item_popularity(records: DataFrame) -> DataFrame:
    """(item_id, users, weight, buyers): distinct users, summed weight and buyers (action 3)."""
    return (records.groupBy("item_id")
            .agg(F.count_distinct("user_id").alias("users"),
                 F.sum(F.col("action") + ACTION_WEIGHT_OFFSET).cast("bigint").alias("weight"),
                 F.count_distinct(F.when(F.col("action") == 3, F.col("user_id"))).alias("buyers")))


def user_action_counts(records: DataFrame) -> DataFrame:
    """(user_id, action, records, items) per user and behaviour type."""
    return (records.groupBy("user_id", F.col("action").cast("int").alias("action"))
            .agg(F.count(F.lit(1)).alias("records"), F.count_distinct("item_id").alias("items")))


def interaction_repeat_report(parsed: DataFrame) -> DataFrame:
    """(line, copies, files): behaviour line texts found on more than one row.

    ``parsed`` is the output of :func:`linework.sources.parse.parse_interactions` (headers
    removed, one trailing CR dropped); invalid lines are reported like valid ones.
    """
    return (parsed.groupBy(F.col("text").alias("line"))
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("file_name").alias("files"))
            .where(F.col("copies") > 1))


def user_item_pairs(prefs: DataFrame) -> DataFrame:
    """(user_id, item_a, item_b): every ordered pair of a user's items, an item with itself too.

    Built from the half with item_a <= item_b plus its mirror, so the self-join emits each
    unordered pair once.
    """
    half = pairs_within_groups(prefs.select("user_id", "item_id"), "user_id", "item_id",
                               left_name="item_a", right_name="item_b", strict=False)
    mirror = half.where(F.col("item_a") != F.col("item_b")).select(
        "user_id", F.col("item_b").alias("item_a"), F.col("item_a").alias("item_b"))
    return half.unionByName(mirror)
