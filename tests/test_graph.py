"""Tests for graph operators on topologies missing from the sample tables: long chains and hubs."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from nightkeep.operators import graph, propagation, suggestions
from nightkeep.sources.scratch import create_local_df, temporary_scratch
from tests.support import to_multiset

N_USERS = 150
HUBS = [0, 1, 2, 3]


@pytest.fixture(scope="module")
def hub_graph() -> set[tuple[int, int]]:
    """Build sparse edges, four hubs linked to half the users, and one user following nearly all."""
    rng = random.Random(4)
    edges = {(rng.randrange(120), rng.randrange(N_USERS)) for _ in range(250)}
    for hub in HUBS:
        edges |= {(hub, uid) for uid in range(N_USERS) if rng.random() < 0.5}
        edges |= {(uid, hub) for uid in range(140) if rng.random() < 0.5}
    edges |= {(9, uid) for uid in range(N_USERS - 7)}
    return {(src, dst) for src, dst in edges if src != dst}


def create_users_df(spark, count):
    return spark.range(count).toDF("uid")


def test_long_chain_forms_one_connected_component(spark):
    edges = [(n, n + 1) for n in range(299)] + [(300, 301)]
    components_df = graph.connected_components(
        create_users_df(spark, 303),
        create_local_df(spark, edges, "low long, high long"),
    )
    expected = [(uid, 0, 300) for uid in range(300)] + [
        (300, 300, 2),
        (301, 300, 2),
        (302, 302, 1),
    ]
    assert to_multiset(components_df) == to_multiset(expected)


def test_page_rank_with_sharded_sources_matches_reference(
    spark, hub_graph, monkeypatch
):
    monkeypatch.setattr(propagation, "MIN_SHARD_LINKS", 1)
    out_degree = Counter(src for src, _ in hub_graph)
    scores = [1 / N_USERS] * N_USERS
    for _ in range(7):
        dangling_mass = sum(
            score for uid, score in enumerate(scores) if uid not in out_degree
        )
        contribs = [0.0] * N_USERS
        for src, dst in hub_graph:
            contribs[dst] += scores[src] / out_degree[src]
        scores = [
            0.2 / N_USERS + 0.8 * (contrib + dangling_mass / N_USERS)
            for contrib in contribs
        ]

    edges_df = create_local_df(spark, list(hub_graph), "src long, dst long")
    ranked_df = graph.page_rank(
        create_users_df(spark, N_USERS), edges_df, iterations=7, damping=0.8
    )
    actual = [row.influence for row in ranked_df.orderBy("uid").collect()]
    assert actual == pytest.approx(scores, rel=1e-12)
    assert sum(actual) == pytest.approx(1)


def compute_expected_suggestions(edges):
    following = defaultdict(set)
    for src, dst in edges:
        following[src].add(dst)
    for uid in list(following):
        path_counts = Counter(
            candidate for via in following[uid] for candidate in following[via]
        )
        candidates = path_counts.keys() - following[uid] - {uid}
        top_candidates = sorted(
            (-path_counts[candidate], candidate) for candidate in candidates
        )[:5]
        yield from (
            (uid, rank, candidate, -n)
            for rank, (n, candidate) in enumerate(top_candidates, start=1)
        )


def run_suggest_follows(spark, edges, hub_paths):
    edges_df = create_local_df(spark, list(edges), "src long, dst long")
    with temporary_scratch(spark, "trial") as scratch:
        return to_multiset(
            suggestions.suggest_follows(scratch.save(edges_df), 5, hub_paths, scratch)
        )


@pytest.mark.parametrize("hub_paths", [0, 2000, 10**9])
def test_suggestions_are_exact_for_any_hub_threshold(
    spark, hub_graph, monkeypatch, hub_paths
):
    for setting in ("SETS_PER_TILE", "CANDIDATES_PER_TILE", "CELL_SIDE"):
        monkeypatch.setattr(suggestions, setting, 7)
    assert run_suggest_follows(spark, hub_graph, hub_paths) == to_multiset(
        compute_expected_suggestions(hub_graph)
    )


@pytest.mark.parametrize("n_hubs", [40, 100])
def test_paths_through_overlapping_hubs_are_not_enumerated(spark, monkeypatch, n_hubs):
    rng = random.Random(n_hubs)
    users = range(1000, 1800)
    edges = {(hub, uid) for hub in range(n_hubs) for uid in rng.sample(users, 200)}
    edges |= {
        (uid, hub) for uid in users for hub in rng.sample(range(n_hubs), n_hubs // 4)
    }
    original_not_followed = suggestions._not_followed
    row_counts = []

    def spy_not_followed(scores_df, follows_df):
        row_counts.append(scores_df.count())
        return original_not_followed(scores_df, follows_df)

    monkeypatch.setattr(suggestions, "_not_followed", spy_not_followed)
    assert run_suggest_follows(spark, edges, hub_paths=10_000) == to_multiset(
        compute_expected_suggestions(edges)
    )
    assert row_counts[0] <= 5 * len(users) + n_hubs**2


def test_salted_join_spreads_skewed_account_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "CELL_SIDE", 20)
    edges_df = spark.range(1, 301).selectExpr(
        "stack(2, id, 0L, 0L, id + 1000) AS (src, dst)"
    )
    skewed_df = suggestions._find_skewed_accounts(edges_df, hub_paths=10**9)
    hop_dfs = (edges_df.toDF("uid", "via"), edges_df.toDF("via", "suggested_uid"))
    partition_counts_df = (
        suggestions._join_paths_salted(*hop_dfs, skewed_df)
        .groupBy(F.spark_partition_id())
        .count()
    )
    sizes = [row["count"] for row in partition_counts_df.collect()]
    assert sum(sizes) == 300**2 and max(sizes) < sum(sizes) / 4
