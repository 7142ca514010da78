"""Streaming jobs for posts: streaks, date-partitioned ingestion and first-hour likes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightkeep.functions.dates import to_day
from nightkeep.operators import early_likes, streaks
from nightkeep.operators.combiners import distinct
from nightkeep.operators.joins import union_by_name
from nightkeep.schemas import ACTIVITY, POST_DAY
from nightkeep.sources.day_folders import (
    POSTS_BY_DAY,
    POSTS_QUARANTINE,
    read_posts_by_day,
)
from nightkeep.sources.folders import Folder
from nightkeep.sources.scratch import temporary_scratch
from nightkeep.sources.warehouse import Warehouse
from nightkeep.streaming.runtime import Arrivals, StreamJob
from nightkeep.streaming.upserts import (
    UpsertTable,
    upsert_streaming_aggregate,
    with_batch_id,
)

USER_STREAKS = "user_streaks"
EARLY_LIKES = "early_likes"
SEEN_HOURS_AND_LIKES = "seen_hours_and_likes"


def stream_streaks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    arrivals: Arrivals = Arrivals(),
) -> DataFrame:
    """Maintain each user's latest and longest streak, merging streaks when late posts fill gaps."""
    job = StreamJob(Warehouse(spark, data_dir, output_dir), "streaks", arrivals)
    summary_df = streaks.summarize_streaks(job.sources("activity")["activity"])
    return upsert_streaming_aggregate(job, USER_STREAKS, summary_df, ["uid"])


def stream_activity_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    arrivals: Arrivals = Arrivals(),
    files_per_day: int = 4,
) -> DataFrame:
    """Deduplicate posts and write them partitioned by day, so a streak reset reads one partition.

    Rows missing an ID, author or timestamp are quarantined without deduplication. Each micro-batch
    uses at most ``files_per_day`` tasks to write a day's partition. Returns row and user counts for
    each day and for the quarantine.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    job = StreamJob(warehouse, "activity_ingest", arrivals)
    posts_df = job.sources("activity")["activity"]
    is_valid = F.expr("id IS NOT NULL AND uid IS NOT NULL AND reg_dt IS NOT NULL")
    valid_df = distinct(posts_df.filter(is_valid)).withColumn(
        POST_DAY, to_day("reg_dt")
    )
    valid_df = valid_df.repartition(
        POST_DAY, F.pmod(F.hash("id", "reg_dt"), F.lit(files_per_day))
    )
    invalid_df = posts_df.filter(~is_valid)
    posts_path = warehouse.path_of(POSTS_BY_DAY)
    quarantine_path = warehouse.path_of(POSTS_QUARANTINE)
    job.run(
        by_day=valid_df.writeStream.format("parquet")
        .partitionBy(POST_DAY)
        .option("path", posts_path),
        quarantine=invalid_df.writeStream.format("parquet").option(
            "path", quarantine_path
        ),
    )
    return landed_posts(warehouse)


def stream_early_likes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    arrivals: Arrivals = Arrivals(),
    salts: int = early_likes.N_SALTS,
) -> DataFrame:
    """Count each post's first-hour likes, whether the post or the like arrives first.

    One query reduces each micro-batch of posts to ``first_hours`` windows. A second joins those to
    the likes and stores the matches. Likes in hot windows are salted across ``salts`` keys.

    There is no watermark, so both sides are retained indefinitely. They are stored in a Parquet
    table, which is many times smaller than the state of a stream-stream join.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    job = StreamJob(warehouse, "early_likes", arrivals)
    posts_df, likes_df = job.sources("activity", "activity_like").values()

    windows_path = job.path_of("first_hours")
    Folder(spark, windows_path).create()

    def append_windows(batch_df: DataFrame, _: int) -> None:
        """Append first-hour windows. Duplicates from a replayed batch match no additional likes."""
        early_likes.first_hours(batch_df).write.parquet(windows_path, mode="append")

    windows_df = job.files(windows_path, early_likes.first_hours(posts_df).schema)
    events_df = union_by_name(windows_df, early_likes.filter_valid_likes(likes_df))
    state_schema = with_batch_id(events_df, 0).schema
    state_table = UpsertTable(
        warehouse, SEEN_HOURS_AND_LIKES, state_schema, merge=lambda df: df
    )
    match_schema = early_likes.match(windows_df, likes_df, salts).schema
    matches_table = UpsertTable(
        warehouse, EARLY_LIKES, match_schema, early_likes.one_per_like
    )

    def upsert_matches(batch_df: DataFrame, batch_id: int) -> None:
        """Upsert new matches. Rows carry their batch ID so a replay treats the same rows as new."""
        state_table.upsert(with_batch_id(batch_df, batch_id), batch_id)
        is_new = F.col("batch_id") == batch_id
        with temporary_scratch(spark, "viral-hours") as scratch:
            matches_table.upsert(
                early_likes.find_new_matches(
                    state_table.read(), is_new, salts, scratch
                ),
                batch_id,
            )

    job.run_chained(
        first_hours=posts_df.writeStream.foreachBatch(append_windows),
        matches=events_df.writeStream.foreachBatch(upsert_matches),
    )
    return current_early_likes(warehouse)


def landed_posts(warehouse: Warehouse) -> DataFrame:
    """Count ingested rows and distinct users for each day and for the quarantine."""
    spark = warehouse.spark
    quarantined_df = spark.read.schema(ACTIVITY).parquet(
        warehouse.path_of(POSTS_QUARANTINE)
    )
    ingested_df = union_by_name(
        read_posts_by_day(spark, warehouse.path_of(POSTS_BY_DAY)), quarantined_df
    )
    destination = F.coalesce(F.col(POST_DAY).cast("string"), F.lit("quarantine"))
    return ingested_df.groupBy(destination.alias("destination")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("uid").alias("n_users")
    )


def current_early_likes(warehouse: Warehouse) -> DataFrame:
    """Deduplicate the stored matches and aggregate early likes per post."""
    return early_likes.aggregate_per_post(
        early_likes.one_per_like(warehouse.read(EARLY_LIKES))
    )
