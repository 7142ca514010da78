"""Pregel-style iterative message passing along graph edges."""

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.sources.scratch import ScratchSpace

STEPS_PER_CHECKPOINT = 5
MIN_SHARD_LINKS = 100_000


def propagate(
    edges: DataFrame,
    start: Callable[[DataFrame], DataFrame],
    aggregate_messages: Callable[[DataFrame], DataFrame],
    iterations: int,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the state of all vertices after ``iterations`` synchronous steps.

    ``edges`` has ``src`` and ``dst`` columns; null is a valid vertex ID. The state has one row per
    ``uid``, and ``start`` initializes it from the edges. Each step joins every edge to the state of
    its ``src``, and ``aggregate_messages`` reduces the resulting messages to the next state.

    Edges are partitioned, sorted and cached once; only states and messages are shuffled after that.
    A source vertex with more edges than an average partition is sharded, and its state is
    replicated to each shard. Edges and states are checkpointed in ``scratch``, so losing an
    executor means recomputing at most ``STEPS_PER_CHECKPOINT`` steps.
    """
    edges, n_edges = scratch.save_counted(edges)
    n_partitions = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shard_size = max(MIN_SHARD_LINKS, math.ceil(n_edges / n_partitions))
    # Safe to collect: fewer than n_partitions source vertices can exceed the shard size.
    hot_degrees = dict(
        edges.groupBy("src").count().filter(F.col("count") > shard_size).collect()
    )
    n_hot_shards = math.ceil(max(hot_degrees.values(), default=1) / shard_size)

    def get_shard_count(vertex: Column) -> Column:
        is_hot = F.when(vertex.isNull(), None in hot_degrees).otherwise(
            vertex.isin(*hot_degrees.keys() - {None})
        )
        return F.when(is_hot, n_hot_shards).otherwise(1)

    def build_key(vertex_col: str, shard: Column) -> Column:
        return F.struct(F.col(vertex_col).alias("uid"), shard.alias("shard"))

    partitioned_edges = (
        edges.withColumn(
            "sender",
            build_key("src", F.pmod(F.hash("dst"), get_shard_count(F.col("src")))),
        )
        .drop("src")
        .repartition(n_partitions, "sender")
        .sortWithinPartitions("sender")
        .persist()
    )
    shard_ids = F.explode(F.sequence(F.lit(0), get_shard_count(F.col("uid")) - 1))
    sender_key = build_key("uid", F.col("shard"))
    try:
        partitioned_edges.count()
        state = start(edges)
        for step in range(1, iterations + 1):
            replicated_state = state.withColumn("shard", shard_ids).withColumn(
                "sender", sender_key
            )
            state = aggregate_messages(
                partitioned_edges.join(replicated_state, "sender")
            )
            if step % STEPS_PER_CHECKPOINT == 0 or step == iterations:
                state = scratch.save(state)
        return state
    finally:
        partitioned_edges.unpersist()
