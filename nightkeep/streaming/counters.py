"""Streaming jobs that update counters incrementally as child rows arrive between nightly runs.

State holds one entry per counted child, keyed by parent and child, which spreads a hot parent key
across all partitions. As in the nightly recount, inactive rows neither increment nor decrement a
counter. Only ``stream_like_withdrawals``, which reads a change log, can decrement one.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightkeep.functions.dates import to_day
from nightkeep.operators import change_logs, counters
from nightkeep.operators.combiners import distinct
from nightkeep.sources.scratch import temporary_scratch
from nightkeep.sources.warehouse import Warehouse
from nightkeep.streaming.runtime import Arrivals, StreamJob
from nightkeep.streaming.upserts import (
    UpsertTable,
    upsert_streaming_aggregate,
    read_latest,
)

DAILY_PUSHES = "daily_pushes"
PUSH_KEY = ("uid", "push_day")
LIKE_STATES = "like_states"
LIKE_BALANCES = "like_balances"
WITHDRAWN_LIKES = replace(counters.LIKES, column="withdrawn_cnt")


def stream_activity_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    arrivals: Arrivals = Arrivals(),
) -> DataFrame:
    """Maintain each post's like and reply counts from the like and reply streams."""
    return _stream_counters(
        Warehouse(spark, data_dir, output_dir), "activity", arrivals
    )


def stream_user_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    arrivals: Arrivals = Arrivals(),
) -> DataFrame:
    """Maintain each user's post, following and follower counts from the post and follow streams."""
    return _stream_counters(Warehouse(spark, data_dir, output_dir), "users", arrivals)


def stream_content_likes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    arrivals: Arrivals = Arrivals(),
) -> DataFrame:
    """Maintain each article's distinct liker count from the stream of article likes."""
    return _stream_counters(
        Warehouse(spark, data_dir, output_dir), "app_content", arrivals
    )


def stream_push_fatigue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    arrivals: Arrivals = Arrivals(),
) -> DataFrame:
    """Count distinct pushes per user and calendar day. Late pushes count toward their send date."""
    job = StreamJob(Warehouse(spark, data_dir, output_dir), "push_fatigue", arrivals)
    pushes_df = job.sources("push_fatigue")["push_fatigue"]
    daily_pushes_df = (
        distinct(pushes_df.dropna())
        .groupBy("uid", to_day("sent_at").alias("push_day"))
        .agg(
            F.count("*").alias("n_pushes"),
            F.min("sent_at").alias("first_sent_at"),
            F.max("sent_at").alias("last_sent_at"),
        )
    )
    return upsert_streaming_aggregate(job, DAILY_PUSHES, daily_pushes_df, PUSH_KEY)


def stream_like_withdrawals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    arrivals: Arrivals = Arrivals(),
) -> DataFrame:
    """Maintain each post's active and withdrawn like counts from the like change log.

    A like's highest version determines its state, regardless of arrival order. Each micro-batch is
    compared with the stored state of the affected likes, and the deltas are added to the counts.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    job = StreamJob(warehouse, "like_withdrawals", arrivals)
    changes_df = change_logs.extract_like_states(
        job.sources("activity_like_log")["activity_like_log"]
    )
    states_table = UpsertTable(
        warehouse, LIKE_STATES, changes_df.schema, change_logs.latest_states
    )
    delta_schema = change_logs.compute_like_deltas(changes_df, changes_df).schema
    balances_table = UpsertTable(
        warehouse, LIKE_BALANCES, delta_schema, add_up_balances
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_scratch(spark, "like-writes") as scratch:
            updates_df = scratch.save(change_logs.latest_states(batch_df))
            # IDs increase over time, so a range filter lets the scan skip most stored likes.
            in_id_range = F.col("id").between(
                *updates_df.agg(F.min("id"), F.max("id")).first()
            )
            stored_df = warehouse.read(LIKE_STATES).filter(in_id_range)
            previous_df = stored_df.join(
                updates_df, list(change_logs.LIKE_KEY), "left_semi"
            )
            # Upsert the counts first: a replay needs the old states to recompute the deltas.
            balances_table.upsert(
                change_logs.compute_like_deltas(previous_df, updates_df), batch_id
            )
            states_table.upsert(updates_df, batch_id)

    job.run(likes=changes_df.writeStream.foreachBatch(upsert_batch))
    return current_balances(warehouse)


def get_counts_table_name(parent: str) -> str:
    """Return the name of the table that stores streaming child counts for ``parent``."""
    return f"{parent}_tallies"


def current_counters(warehouse: Warehouse, parent: str) -> DataFrame:
    """Return one row per ``parent`` key with its current streaming counts."""
    specs = counters.COUNTERS_BY_TABLE[parent]
    counts_df = read_latest(
        warehouse, get_counts_table_name(parent), [counters.get_parent_key(specs)]
    )
    return counters.counts_per_parent(warehouse.read(parent), counts_df, specs)


def current_balances(warehouse: Warehouse) -> DataFrame:
    """Return active and withdrawn like counts per post. Both are 0 for inactive posts."""
    balances_df = add_up_balances(warehouse.read(LIKE_BALANCES))
    specs = (counters.LIKES, WITHDRAWN_LIKES)
    return counters.counts_per_parent(warehouse.read("activity"), balances_df, specs)


def add_up_balances(changes: DataFrame) -> DataFrame:
    """Sum the stored deltas for each post."""
    return changes.groupBy("id").agg(
        *(F.sum(name).alias(name) for name in changes.columns[1:])
    )


def _stream_counters(
    warehouse: Warehouse, parent: str, arrivals: Arrivals
) -> DataFrame:
    """Upsert child counts for each micro-batch. The parent join is deferred to read time."""
    specs = counters.COUNTERS_BY_TABLE[parent]
    job = StreamJob(warehouse, f"{parent}_counters", arrivals)
    streams = job.sources(*{spec.child for spec in specs})
    counts_df = counters.tally(counters.get_child_tables(specs, streams))
    upsert_streaming_aggregate(
        job, get_counts_table_name(parent), counts_df, [counters.get_parent_key(specs)]
    )
    return current_counters(warehouse, parent)
