"""Read the current output of the streaming jobs, whether or not they are running."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from nightkeep.operators import counters, early_likes
from nightkeep.operators.change_logs import latest_states
from nightkeep.sources.warehouse import Warehouse
from nightkeep.streaming import counters as counter_streams
from nightkeep.streaming import feed as feed_streams
from nightkeep.streaming import posts as post_streams
from nightkeep.streaming.upserts import newest, read_latest

# Streaming tables are stored as per-batch changes. These functions merge them into current rows.
MERGE_FUNCTIONS = {
    **{
        counter_streams.get_counts_table_name(parent): partial(
            newest, key=[counters.get_parent_key(specs)]
        )
        for parent, specs in counters.COUNTERS_BY_TABLE.items()
    },
    counter_streams.DAILY_PUSHES: partial(newest, key=counter_streams.PUSH_KEY),
    counter_streams.LIKE_STATES: latest_states,
    counter_streams.LIKE_BALANCES: counter_streams.add_up_balances,
    post_streams.USER_STREAKS: partial(newest, key=["uid"]),
    post_streams.EARLY_LIKES: early_likes.one_per_like,
    feed_streams.LATEST_LISTINGS: feed_streams.latest_per_code,
}
RESULT_READERS = {
    "stream_activity_counters": partial(
        counter_streams.current_counters, parent="activity"
    ),
    "stream_user_counters": partial(counter_streams.current_counters, parent="users"),
    "stream_content_likes": partial(
        counter_streams.current_counters, parent="app_content"
    ),
    "stream_like_withdrawals": counter_streams.current_balances,
    "stream_push_fatigue": partial(
        read_latest, name=counter_streams.DAILY_PUSHES, key=counter_streams.PUSH_KEY
    ),
    "stream_streaks": partial(read_latest, name=post_streams.USER_STREAKS, key=["uid"]),
    "stream_activity_ingest": post_streams.landed_posts,
    "stream_early_likes": post_streams.current_early_likes,
    "stream_feed_products": feed_streams.current_listings,
}


def show_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, name: str
) -> DataFrame:
    """Return the result of the named streaming job as of its last committed micro-batch."""
    if name not in RESULT_READERS:
        raise ValueError(
            f"{name!r} is none of the streaming jobs: {', '.join(RESULT_READERS)}"
        )
    return RESULT_READERS[name](Warehouse(spark, data_dir, output_dir))
