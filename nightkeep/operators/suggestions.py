"""Follow suggestions, ranked by how many of a user's followees follow each candidate.

Enumerating every two-hop path user -> via -> candidate is quadratic for a *hub*, an account with
high in-degree and out-degree. Paths through hubs are therefore counted without materializing them:

* A candidate with no non-hub path matters only if it is in the user's top results by hub paths
  alone. Users who follow the same set of hubs share one *shortlist* of those candidates.
* Shortlists are computed in memory per tile (a block of hub sets by a block of candidates). Each
  tile emits only its top candidates.
* Users who already follow most of the shortlist get an individual one, so the result is exact.
"""

from collections import defaultdict

import numpy as np
import pyarrow
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.operators.joins import lookup, union_by_name
from nightkeep.operators.ranking import top_per_key
from nightkeep.shipping import ship_package
from nightkeep.sources.scratch import ScratchSpace
from nightkeep.threads import run_concurrently

SHORTLIST_MARGIN = 10
SETS_PER_TILE = 1024
CANDIDATES_PER_TILE = 32_768
# Paths through a non-hub account are salted into grid cells sized for CELL_SIDE**2 paths each.
CELL_SIDE = 1024
PAIR_KEY = ["uid", "suggested_uid"]


def suggest_follows(
    edges: DataFrame, top: int, hub_paths: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each user's ``top`` candidates, ranked by how many followees follow them.

    ``edges`` must be distinct and is read several times. ``hub_paths`` is the path count above
    which an account is treated as a hub; it affects performance but never the result. Setting it
    to the edge count keeps the number of hubs below the square root of that count.
    """
    follows = edges.toDF("uid", "via")
    second_hop = edges.toDF("via", "suggested_uid")
    skewed = scratch.save(_find_skewed_accounts(edges, hub_paths))
    n_hubs, n_salted = skewed.selectExpr(
        "count_if(is_hub)", "count_if(NOT is_hub)"
    ).first()
    hubs = skewed.filter("is_hub").select("via")
    non_hub_follows = lookup(follows, hubs, "via", "left_anti") if n_hubs else follows
    paths = (
        _join_paths_salted(non_hub_follows, second_hop, skewed)
        if n_salted
        else non_hub_follows.join(second_hop, "via")
    )
    if n_hubs:
        scores = _score_candidates_with_hubs(
            paths, follows, second_hop, hubs, top, scratch
        )
    else:
        scores = paths.groupBy(*PAIR_KEY).agg(F.count("*").alias("n_shared"))
    top_candidates = _select_top_candidates(_not_followed(scores, follows), "uid", top)
    return top_candidates.select("uid", "place", "suggested_uid", "n_shared")


def count_listed_paths(edges: DataFrame, hub_paths: int) -> float:
    """Count the paths that ``suggest_follows`` materializes: all except those through hubs."""
    non_hubs = _compute_account_path_stats(edges, hub_paths).filter("NOT is_hub")
    return non_hubs.agg(F.sum("n_paths")).first()[0] or 0


def _select_top_candidates(scores: DataFrame, key: str, length: int) -> DataFrame:
    return top_per_key(scores, key, [F.desc("n_shared"), "suggested_uid"], length)


def _not_followed(pairs: DataFrame, follows: DataFrame) -> DataFrame:
    return pairs.filter("uid != suggested_uid").join(
        follows.toDF(*PAIR_KEY), PAIR_KEY, "left_anti"
    )


def _find_skewed_accounts(edges: DataFrame, hub_paths: int) -> DataFrame:
    """Return hubs and any other accounts with too many paths for one salt grid cell."""
    return _compute_account_path_stats(edges, hub_paths).filter(
        f"is_hub OR n_paths > {CELL_SIDE**2}"
    )


def _compute_account_path_stats(edges: DataFrame, hub_paths: int) -> DataFrame:
    """Compute each account's path count, hub flag and salt grid dimensions."""
    return (
        edges.selectExpr("stack(2, src, true, dst, false) AS (via, outgoing)")
        .groupBy("via")
        .agg(
            F.count_if("outgoing").alias("n_out"),
            F.expr("count_if(NOT outgoing) AS n_in"),
        )
        .selectExpr(
            "via",
            f"n_out > {SHORTLIST_MARGIN} AND double(n_in) * n_out > {hub_paths} AS is_hub",
            f"ceil(n_in / {CELL_SIDE}) AS n_rows",
            f"ceil(n_out / {CELL_SIDE}) AS n_columns",
            "double(n_in) * n_out AS n_paths",
        )
    )


def _salt_and_replicate(
    df: DataFrame, key: str, salt_axis: dict[str, Column], other: dict[str, Column]
) -> DataFrame:
    """Hash each row to a bucket on ``salt_axis`` and replicate it across the ``other`` axis."""
    salt_columns = {
        name: F.pmod(F.xxhash64(key), size) for name, size in salt_axis.items()
    }
    first_bucket = F.lit(0).cast("long")
    replica_columns = {
        name: F.explode(F.sequence(first_bucket, size - 1))
        for name, size in other.items()
    }
    return df.withColumns(salt_columns | replica_columns)


def _join_paths_salted(
    follows: DataFrame, second_hop: DataFrame, skewed: DataFrame
) -> DataFrame:
    """Join on ``via`` with salting to spread output skew, which Spark's planner cannot detect."""
    row_axis, column_axis = (
        {axis: F.coalesce(f"n_{axis}s", F.lit(1))} for axis in ("row", "column")
    )
    join_keys = ["via", "row", "column"]
    n_partitions = int(follows.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def salt_and_repartition(
        edges: DataFrame, key: str, salt_axis: dict, other: dict
    ) -> DataFrame:
        with_grid_size = lookup(edges, skewed.filter("NOT is_hub"), "via")
        return (
            _salt_and_replicate(with_grid_size, key, salt_axis, other)
            .select(key, *join_keys)
            .repartition(n_partitions, *join_keys)
        )

    followers = salt_and_repartition(follows, "uid", row_axis, column_axis)
    return followers.join(
        salt_and_repartition(second_hop, "suggested_uid", column_axis, row_axis),
        join_keys,
    )


def _score_candidates_with_hubs(
    paths: DataFrame,
    follows: DataFrame,
    second_hop: DataFrame,
    hubs: DataFrame,
    top: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Compute exact ``n_shared`` scores for a superset of each user's ``top`` candidates."""

    def aggregate_hubs(edges: DataFrame, key: str, output_column: str) -> DataFrame:
        grouped = lookup(edges, hubs, "via", "left_semi").groupBy(key)
        return scratch.save(
            grouped.agg(F.sort_array(F.collect_list("via")).alias(output_column))
        )

    followers, candidates = run_concurrently(
        paths.sparkSession,
        lambda: aggregate_hubs(follows, "uid", "hubs"),
        lambda: aggregate_hubs(second_hop, "suggested_uid", "hub_fans"),
    )
    top_hub_candidates = _select_top_hub_candidates(
        followers, candidates, follows, top, scratch
    )
    pairs = (
        union_by_name(paths, top_hub_candidates)
        .groupBy(*PAIR_KEY)
        .agg(F.count("via").alias("n_listed"))
    )
    return lookup(
        lookup(pairs, candidates, "suggested_uid"), followers, "uid"
    ).selectExpr(
        *PAIR_KEY,
        "n_listed + zeroifnull(array_size(array_intersect(hubs, hub_fans))) AS n_shared",
    )


def _select_top_hub_candidates(
    followers: DataFrame,
    candidates: DataFrame,
    follows: DataFrame,
    top: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Select each follower's ``top`` candidates by hub paths only, excluding self and followees."""
    shortlist_size = top + SHORTLIST_MARGIN
    hub_sets = followers.groupBy("hubs").agg(F.min("uid").alias("uid"))
    # Candidates followed by the same hubs tie, so only the smallest uids can be shortlisted.
    pruned_candidates = top_per_key(
        candidates, "hub_fans", ["suggested_uid"], shortlist_size
    )
    shortlists = (
        _build_shortlists(hub_sets, pruned_candidates, shortlist_size)
        .join(hub_sets, "uid")
        .drop("uid")
    )
    user_shortlists = scratch.save(
        lookup(followers, shortlists, "hubs", "inner")
        .join(
            follows.toDF(*PAIR_KEY).withColumn("is_followed", F.lit(True)),
            PAIR_KEY,
            "left",
        )
        .selectExpr(
            *PAIR_KEY,
            "place",
            "is_followed IS NULL AND uid != suggested_uid AS is_free",
        )
    )
    top_candidates = top_per_key(
        user_shortlists.filter("is_free"), "uid", ["place"], top
    ).select(PAIR_KEY)
    is_exhausted = (F.count("*") == shortlist_size) & (F.count_if("is_free") < top)
    fallback_uids = (
        user_shortlists.groupBy("uid")
        .agg(is_exhausted.alias("is_used_up"))
        .filter("is_used_up")
    )
    fallback_users, n_fallback_users = scratch.save_counted(
        followers.join(fallback_uids, "uid", "left_semi")
    )
    if not n_fallback_users:
        return top_candidates
    excluded = (
        follows.toDF(*PAIR_KEY)
        .join(fallback_users, "uid", "left_semi")
        .union(fallback_users.select("uid", "uid"))
    )
    return top_candidates.union(
        _build_shortlists(fallback_users, candidates, top, excluded).select(PAIR_KEY)
    )


def _build_shortlists(
    users: DataFrame,
    candidates: DataFrame,
    length: int,
    excluded: DataFrame | None = None,
) -> DataFrame:
    """Return the top candidates per ``uid`` by shared ``hubs``, omitting ``excluded`` pairs."""
    ship_package(users.sparkSession)
    n_users, n_candidates = run_concurrently(
        users.sparkSession, users.count, candidates.count
    )
    row_axis = {"row": F.lit(-(-n_users // SETS_PER_TILE))}
    column_axis = {"column": F.lit(-(-n_candidates // CANDIDATES_PER_TILE))}
    users = _salt_and_replicate(users, "uid", row_axis, column_axis)
    if excluded is not None:
        per_tile = _salt_and_replicate(
            excluded, "suggested_uid", column_axis, {}
        ).groupBy("uid", "column")
        exclusion_lists = per_tile.agg(F.collect_list("suggested_uid").alias("barred"))
        users = users.join(exclusion_lists, ["uid", "column"], "left")

    def score_tile(
        user_block: pyarrow.Table, candidate_block: pyarrow.Table
    ) -> pyarrow.Table:
        return _select_top_in_tile(user_block, candidate_block, length)

    scores = (
        users.groupBy("row", "column")
        .cogroup(
            _salt_and_replicate(
                candidates, "suggested_uid", column_axis, row_axis
            ).groupBy("row", "column")
        )
        .applyInArrow(score_tile, "uid long, suggested_uid long, n_shared long")
    )
    return _select_top_candidates(scores, "uid", length)


def _select_top_in_tile(
    user_block: pyarrow.Table, candidate_block: pyarrow.Table, length: int
) -> pyarrow.Table:
    candidate_block = candidate_block.sort_by("suggested_uid")
    uids = candidate_block["suggested_uid"].to_numpy()
    hub_lists = candidate_block["hub_fans"].combine_chunks()
    hub_edges = pyarrow.table(
        {"hub": hub_lists.flatten(), "place": hub_lists.value_parent_indices()}
    )
    per_hub = hub_edges.group_by("hub", use_threads=False).aggregate(
        [("place", "list")]
    )
    indices_by_hub = defaultdict(lambda: np.empty(0, np.int64))
    for hub, indices in zip(per_hub["hub"].to_pylist(), per_hub["place_list"]):
        indices_by_hub[hub] = indices.values.to_numpy()

    results = [np.empty((3, 0), np.int64)]
    for user in user_block.to_pylist():
        scores = np.zeros(len(uids), np.int64)
        for hub in user["hubs"]:
            scores[indices_by_hub[hub]] += 1
        if excluded := user.get("barred"):
            scores[np.isin(uids, excluded)] = 0
        indices = np.flatnonzero(scores)
        if len(indices) > length:
            indices = indices[
                np.argpartition(indices - scores[indices] * len(uids), length)[:length]
            ]
        results.append(
            np.array(
                [np.full(len(indices), user["uid"]), uids[indices], scores[indices]]
            )
        )
    return pyarrow.table(dict(zip([*PAIR_KEY, "n_shared"], np.hstack(results))))
