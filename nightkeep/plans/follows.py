"""Reports on the follow graph. A member is an account with a non-deleted ``users`` row."""

from pyspark.sql import DataFrame, SparkSession

from nightkeep.operators import follows, graph, suggestions
from nightkeep.sizing import get_sized_session, read_sized_tables
from nightkeep.sources.scratch import ScratchSpace, temporary_scratch
from nightkeep.sources.warehouse import Warehouse


def live_follow_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count following, followers and mutual follows among members, excluding self-follows."""
    return follows.live_follow_counts(
        *_read_users_and_follow(spark, data_dir, output_dir)
    )


def follower_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill each account's end-of-day follower count from follows and unfollows."""
    return follows.follower_history(
        Warehouse(spark, data_dir, output_dir).read("follow")
    )


def follow_components(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute connected components to find members disconnected from the main community."""
    users, follow = _read_users_and_follow(spark, data_dir, output_dir)
    return graph.connected_components(
        follows.get_members(users), follows.build_undirected_edges(users, follow)
    )


def follow_influence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = 20,
    damping: float = 0.85,
) -> DataFrame:
    """Score members by PageRank, which is harder to inflate than the follower counter."""
    users, follow = _read_users_and_follow(spark, data_dir, output_dir)
    edges = follows.build_edges(users, follow)
    return graph.page_rank(follows.get_members(users), edges, iterations, damping)


def friend_circles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iterations: int = 10,
) -> DataFrame:
    """Detect communities of members by label propagation over mutual follows."""
    users, follow = _read_users_and_follow(spark, data_dir, output_dir)
    mutual_follows = follows.get_mutual_follows(users, follow)
    return graph.label_circles(follows.get_members(users), mutual_follows, iterations)


def follow_suggestions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, top: int = 5
) -> DataFrame:
    """Suggest to each member the accounts most followed by the accounts that they follow.

    Two-hop paths far outnumber edges, so they are counted first to set the number of tasks.
    """
    tables = read_sized_tables(
        Warehouse(spark, data_dir, output_dir), "users", "follow"
    )
    live_edges = follows.build_edges(*tables.values())
    with temporary_scratch(live_edges.sparkSession, "edges") as edge_scratch:
        edges, n_edges = edge_scratch.save_counted(live_edges)
        session = get_sized_session(
            spark, n_edges + suggestions.count_listed_paths(edges, n_edges)
        )
        with temporary_scratch(session, "suggestions") as scratch:
            top_suggestions = suggestions.suggest_follows(
                scratch.adopt(edges), top, n_edges, scratch
            )
            return ScratchSpace(spark, "suggestions").save(top_suggestions)


def _read_users_and_follow(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    tables = Warehouse(spark, data_dir, output_dir).read_many("users", "follow")
    return tables["users"], tables["follow"]
