"""Operators over the directed friend graph.

Input is a parsed friend-list table (person, friends array) from
:func:`linework.sources.parse.parse_friend_lists`, restricted to valid lines. Friendship is
directed: a person listing a friend adds the edge person -> friend only. Edges form a set, so a
repeated name, a repeated line or a person split over several lines adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linework.operators.pair_blocks import count_pairs_in_blocks
from linework.operators.skew import pairs_within_groups
from linework.session import stored


def friend_edges(lists: DataFrame) -> DataFrame:
    """(person, friend): the distinct directed edges, self-edges included."""
    return (lists.select("person", F.explode("friends").alias("friend")).distinct())


def people(lists: DataFrame) -> DataFrame:
    """(person): everyone who has a kept line, even with an empty list."""
    return lists.select("person").distinct()


def friend_lists_merged(lists: DataFrame) -> DataFrame:
    """(person, friends, lines): each person's sorted distinct names over all their lines."""
    return (lists.groupBy("person")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.array_sort(F.array_distinct(F.flatten(F.collect_list("friends")))).alias("friends"))
            .select("person", "friends", "lines"))


def friend_inverted_lists(edges: DataFrame) -> DataFrame:
    """(friend, listed_by): the sorted people listing each friend id."""
    return edges.groupBy("friend").agg(F.sort_array(F.collect_list("person")).alias("listed_by"))


def shared_friend_pairs(edges: DataFrame) -> DataFrame:
    """(person_a, person_b, friend) for every friend both list, person_a < person_b.

    A self-join on the friend; widely listed friends are split into blocks so their pairs
    spread over many tasks (see :mod:`linework.operators.skew`).
    """
    return pairs_within_groups(edges, "friend", "person", left_name="person_a",
                               right_name="person_b", strict=True)


def mutual_friends(edges: DataFrame) -> DataFrame:
    """(person_a, person_b, friends): common friends of each pair, person_a < person_b."""
    return (shared_friend_pairs(edges)
            .groupBy("person_a", "person_b")
            .agg(F.sort_array(F.collect_list("friend")).alias("friends")))


def mutual_friend_pair_counts(edges: DataFrame) -> DataFrame:
    """(person_a, person_b, common): how many friends each pair both list, without the lists.

    Pairs are counted where they are made, in blocks of people.
    """
    return count_pairs_in_blocks(stored(edges, "friend-edges"), "friend", "person", ("person_a", "person_b", "common")).where("person_a < person_b")


def mutual_friends_all_pairs(edges: DataFrame) -> DataFrame:
    """Common friends for ordered pairs in both directions, plus each person with themself.

    Built from the unordered result by mirroring it, instead of a second self-join.
    """
    once = mutual_friends(edges)
    mirrored = once.select(F.col("person_b").alias("person_a"), F.col("person_a").alias("person_b"),
                           "friends")
    own = (edges.groupBy("person")
           .agg(F.sort_array(F.collect_list("friend")).alias("friends"))
           .select(F.col("person").alias("person_a"), F.col("person").alias("person_b"), "friends"))
    return once.unionByName(mirrored).unionByName(own)


def reciprocal_friendships(edges: DataFrame) -> DataFrame:
    """(person_a, person_b): pairs of different people who list each other, a < b."""
    e = edges.where(F.col("person") != F.col("friend"))
    forward = e.where(F.col("person") < F.col("friend")).select(
        F.col("person").alias("person_a"), F.col("friend").alias("person_b"))
    backward = e.where(F.col("person") > F.col("friend")).select(
        F.col("friend").alias("person_a"), F.col("person").alias("person_b"))
    return forward.join(backward, ["person_a", "person_b"], "left_semi")


def mutual_friends_of_reciprocal_pairs(edges: DataFrame) -> DataFrame:
    """(person_a, person_b, friends) for reciprocal pairs: names other than a and b both list.

    Only the reciprocal pairs are expanded (by person_a's list, then checked against
    person_b's edges), so the cost follows the number of reciprocal pairs, not all pairs.
    """
    pairs = reciprocal_friendships(edges)
    a_lists = pairs.join(edges.withColumnRenamed("person", "person_a"), "person_a")
    b_edges = edges.select(F.col("person").alias("person_b"), "friend")
    common = (a_lists.join(b_edges, ["person_b", "friend"], "left_semi")
              .where((F.col("friend") != F.col("person_a")) & (F.col("friend") != F.col("person_b"))))
    return (common.groupBy("person_a", "person_b")
            .agg(F.sort_array(F.collect_list("friend")).alias("friends")))


def friend_degrees(lists: DataFrame, edges: DataFrame) -> DataFrame:
    """(person, out_degree, in_degree) for every id that is a person or a friend."""
    outs = edges.groupBy("person").agg(F.count(F.lit(1)).alias("o"))
    ins = edges.groupBy(F.col("friend").alias("person")).agg(F.count(F.lit(1)).alias("i"))
    ids = people(lists).unionByName(edges.select(F.col("friend").alias("person"))).distinct()
    return (ids.join(outs, "person", "left").join(ins, "person", "left")
            .select("person", F.coalesce("o", F.lit(0)).cast("bigint").alias("out_degree"),
                    F.coalesce("i", F.lit(0)).cast("bigint").alias("in_degree")))


def friend_suggestions(edges: DataFrame, k: int = 10) -> DataFrame:
    """(person, rank, candidate, common): up to ``k`` people each person does not list yet.

    Candidates share at least one listed friend; they rank by shared friends, then id. Whoever lists n people
    has the ``k`` best others among the n + ``k`` with most shared friends, so no more are kept of each.
    """
    edges = stored(edges, "friend-edges")
    enough = edges.groupBy("person").agg((F.count(F.lit(1)) + k).alias("enough"))
    both = count_pairs_in_blocks(edges.join(enough, "person"), "friend", "person", ("person", "candidate", "common"),
                                 best="enough").where("person != candidate")
    listed = edges.select("person", F.col("friend").alias("candidate"))
    fresh = both.join(listed, ["person", "candidate"], "left_anti")
    w = Window.partitionBy("person").orderBy(F.desc("common"), F.asc("candidate"))
    return (fresh.withColumn("rank", F.row_number().over(w).cast("int"))
                 .where(F.col("rank") <= k)
                 .select("person", "rank", "candidate", "common"))
