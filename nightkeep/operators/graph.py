"""Iterative algorithms on the follow graph.

These run eagerly and return a DataFrame materialized under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightkeep.operators.joins import lookup, union_by_name
from nightkeep.operators.propagation import propagate
from nightkeep.sources.scratch import create_local_df, materialize, temporary_scratch

POINTER_JUMPS = 2


def connected_components(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each member's component, identified by its smallest uid, and the component size.

    Uses graph contraction: every vertex merges into a nearby vertex with a low hash, and the edges
    between merged vertices form the next, smaller graph. Ordering by hash rather than by uid keeps
    the iteration count logarithmic even for one long chain of consecutive uids.
    """
    with temporary_scratch(members.sparkSession, "components") as scratch:
        remaining, n_edges = scratch.save_counted(edges.select("low", "high"))
        merge_maps = []
        while n_edges:
            merge_map = scratch.save(_merges(remaining))
            merge_maps.append(merge_map)
            remaining, n_edges = scratch.save_counted(
                _contract_edges(remaining, merge_map)
            )

        # Resolve roots in reverse order so each join is no larger than that iteration's graph.
        roots = members.select("uid", F.col("uid").alias("root")).limit(0)
        for merge_map in reversed(merge_maps):
            resolved = lookup(merge_map, roots.withColumnRenamed("uid", "into"), "into")
            roots = resolved.select("uid", F.coalesce("root", "into").alias("root"))
        member_roots = scratch.save(
            members.join(roots, "uid", "left").withColumn(
                "root", F.coalesce("root", "uid")
            )
        )
        components = member_roots.groupBy("root").agg(
            F.min("uid").alias("component_id"), F.count("*").alias("component_size")
        )
        return materialize(
            lookup(member_roots, components, "root").drop("root"), "components"
        )


def page_rank(
    members: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each member's PageRank ``influence``, initialized uniformly, and ``n_followers``.

    The evenly redistributed score, from teleportation and dangling vertices (members who follow
    nobody), is held by a virtual vertex with a null uid. It has an edge to every member and gets a
    copy of any score sent to a dangling vertex, so iterations need no global aggregation.
    """
    spark = members.sparkSession
    with temporary_scratch(spark, "influence") as scratch:
        members, n_members = scratch.save_counted(members)
        edges = scratch.save(edges)
        out_weights = edges.groupBy("src").agg((damping / F.count("*")).alias("weight"))
        from_virtual = members.select(
            F.col("uid").alias("dst"), F.lit(1 / max(n_members, 1))
        )
        to_members = union_by_name(
            lookup(edges, out_weights, "src"), from_virtual.toDF("dst", "weight")
        )
        to_dangling = lookup(
            to_members, out_weights.selectExpr("src AS dst"), "dst", "left_anti"
        )
        # A zero-weight self-loop retains the virtual vertex when there are no dangling vertices.
        to_virtual = (
            union_by_name(
                to_dangling, create_local_df(spark, [(0.0,)], "weight double")
            )
            .groupBy("src")
            .agg((damping * F.sum("weight")).alias("weight"))
        )

        def update_scores(messages: DataFrame) -> DataFrame:
            teleport_mass = F.when(F.isnull("dst"), 1 - damping).otherwise(0.0)
            score = F.sum(F.col("weight") * F.col("influence")) + teleport_mass
            return messages.groupBy("dst").agg(score).toDF("uid", "influence")

        def init_scores(weighted_edges: DataFrame) -> DataFrame:
            return update_scores(
                weighted_edges.filter("src IS NULL").withColumn("influence", F.lit(1.0))
            )

        scores = propagate(
            union_by_name(to_members, to_virtual),
            init_scores,
            update_scores,
            iterations,
            scratch,
        )
        follower_counts = edges.groupBy(F.col("dst").alias("uid")).count()
        ranked = scores.filter("uid IS NOT NULL").join(follower_counts, "uid", "left")
        return materialize(
            ranked.select(
                "uid", "influence", F.zeroifnull("count").alias("n_followers")
            ),
            "influence",
        )


def label_circles(
    members: DataFrame, mutual_follows: DataFrame, iterations: int
) -> DataFrame:
    """Return each member's community (circle) and its size, using synchronous label propagation.

    In each iteration a vertex takes the most frequent label among itself and its neighbours,
    breaking ties by smallest label. Isolated members never change and are excluded from iteration.
    """

    def init_labels(edges: DataFrame) -> DataFrame:
        return edges.filter("src = dst").selectExpr("src AS uid", "src AS circle_id")

    def update_labels(messages: DataFrame) -> DataFrame:
        votes = messages.groupBy("dst", "circle_id").agg(
            (-F.count("*")).alias("against")
        )
        top_label = F.min(F.struct("against", "circle_id"))["circle_id"]
        return votes.groupBy("dst").agg(top_label).toDF("uid", "circle_id")

    with temporary_scratch(members.sparkSession, "circles") as scratch:
        edges = mutual_follows.selectExpr(
            "stack(4, low, high, high, low, low, low, high, high) AS (src, dst)"
        ).distinct()
        labels = propagate(edges, init_labels, update_labels, iterations, scratch)
        circles = members.join(labels, "uid", "left").withColumn(
            "circle_id", F.coalesce("circle_id", "uid")
        )
        sizes = labels.groupBy("circle_id").agg(F.count("*").alias("circle_size"))
        return materialize(
            lookup(circles, sizes, "circle_id").fillna(1, "circle_size"), "circles"
        )


def _merges(edges: DataFrame) -> DataFrame:
    """Map each ``uid`` with an edge to the vertex it merges ``into``, which may be itself.

    Each vertex points to the lowest-hash vertex among itself and its neighbours. A few rounds of
    pointer jumping cost vertex joins but save full iterations over the much larger edge set.
    """
    # Applying the same null filter as lookup lets all uses of the pointers reuse one shuffle.
    pointers = (
        edges.selectExpr(
            "explode(array(low, high)) AS uid",
            "if(xxhash64(low) <= xxhash64(high), low, high) AS lower",
        )
        .filter("uid IS NOT NULL")
        .groupBy("uid")
        .agg(F.min_by("lower", F.xxhash64("lower")).alias("into"))
    )
    merge_map = pointers
    for _ in range(POINTER_JUMPS):
        next_hops = lookup(merge_map, pointers.toDF("into", "next"), "into")
        merge_map = next_hops.select("uid", F.col("next").alias("into"))
    return merge_map


def _contract_edges(edges: DataFrame, merge_map: DataFrame) -> DataFrame:
    for endpoint in ("low", "high"):
        edges = lookup(edges, merge_map.toDF(endpoint, f"new_{endpoint}"), endpoint)
    return (
        edges.filter("new_low != new_high")
        .selectExpr(
            "least(new_low, new_high) AS low", "greatest(new_low, new_high) AS high"
        )
        .distinct()
    )
