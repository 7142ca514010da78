"""Build the follow graph between members, the accounts with a non-deleted ``users`` row."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nightkeep.functions.dates import to_day
from nightkeep.functions.flags import is_not_deleted
from nightkeep.operators.joins import lookup, union_by_name, prevent_broadcast


def get_members(users: DataFrame) -> DataFrame:
    """Return the distinct ``uid`` values of non-deleted accounts."""
    return (
        users.filter(is_not_deleted())
        .select("uid")
        .filter("uid IS NOT NULL")
        .distinct()
    )


def build_edges(users: DataFrame, follow: DataFrame) -> DataFrame:
    """Return distinct active ``src`` to ``dst`` follows between members, excluding self-loops."""
    return _get_member_follows(users, follow).distinct()


def build_undirected_edges(users: DataFrame, follow: DataFrame) -> DataFrame:
    """Return one row per adjacent member pair (``low`` < ``high``), with a flag per direction."""
    return (
        _get_member_follows(users, follow)
        .groupBy(
            F.least("src", "dst").alias("low"), F.greatest("src", "dst").alias("high")
        )
        .agg(
            F.expr("bool_or(src < dst)").alias("low_follows"),
            F.expr("bool_or(src > dst)").alias("high_follows"),
        )
    )


def get_mutual_follows(users: DataFrame, follow: DataFrame) -> DataFrame:
    """Return the ``low`` and ``high`` uid pairs of members who follow each other."""
    return (
        build_undirected_edges(users, follow)
        .filter("low_follows AND high_follows")
        .select("low", "high")
    )


def live_follow_counts(users: DataFrame, follow: DataFrame) -> DataFrame:
    """Return each member's following, follower and mutual-follow counts among other members."""
    endpoints = build_undirected_edges(users, follow).selectExpr(
        "stack(2, low, low_follows, high_follows, high, high_follows, low_follows)"
        " AS (uid, follows, is_followed)"
    )
    return (
        union_by_name(get_members(users), endpoints)
        .groupBy("uid")
        .agg(
            F.count_if("follows").alias("n_following"),
            F.count_if("is_followed").alias("n_followers"),
            F.expr("count_if(follows AND is_followed)").alias("n_mutual"),
        )
    )


def follower_history(follow: DataFrame) -> DataFrame:
    """Return each account's end-of-day follower count for the days when it changed.

    An active row covers every day from its start date; a deleted row ends the day before deletion.
    Rows become +1 and -1 deltas, summed per day before each running total, so both windows hold at
    most one row per day. The first merges a pair's overlapping intervals, and the second sums
    across pairs.
    """
    intervals = follow.select(
        "following_uid",
        "uid",
        to_day("reg_dt").alias("first_day"),
        to_day("del_dt").alias("end_day"),
        is_not_deleted().alias("is_open"),
    ).filter("is_open OR end_day > first_day")
    deltas = intervals.selectExpr(
        "following_uid",
        "uid",
        "stack(2, first_day, 1, if(is_open, NULL, end_day), -1) AS (change_day, step)",
    ).dropna()
    pair_window = Window.partitionBy("following_uid", "uid").orderBy("change_day")
    account_window = Window.partitionBy("following_uid").orderBy("change_day")
    return (
        deltas.groupBy("following_uid", "uid", "change_day")
        .agg(F.sum("step").alias("step"))
        .withColumn("covering", F.sum("step").over(pair_window))
        .groupBy("following_uid", "change_day")
        .agg(
            F.expr("sum(int(covering > 0) - int(covering - step > 0))").alias(
                "net_change"
            )
        )
        .filter("net_change != 0")
        .select(
            "following_uid",
            "change_day",
            F.sum("net_change").over(account_window).alias("n_followers"),
            "net_change",
        )
    )


def _get_member_follows(users: DataFrame, follow: DataFrame) -> DataFrame:
    edges = follow.filter(is_not_deleted()).selectExpr(
        "uid AS src", "following_uid AS dst"
    )
    edges = edges.filter("src != dst")
    for endpoint in ("src", "dst"):
        edges = lookup(
            edges,
            prevent_broadcast(get_members(users).toDF(endpoint)),
            endpoint,
            "left_semi",
        )
    return edges
