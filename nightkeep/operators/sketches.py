"""Approximate aggregations using mergeable sketches, so tasks shuffle small summaries, not rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightkeep.functions.dates import to_day
from nightkeep.functions.flags import is_not_deleted
from nightkeep.operators.engagement import get_active_posts
from nightkeep.operators.joins import lookup, union_by_name

# HyperLogLog's standard error is about 1% with 2^13 buckets and half that with 2^15. Per-post
# sketches far outnumber daily ones. Low-cardinality sketches stay small and nearly exact.
POST_LOG_BUCKETS = 13
DAY_LOG_BUCKETS = 15
# The relative rank error of a quantile is at most 1 / 4000.
QUANTILE_ACCURACY = 4000
# The error in a key's estimated row count is below 0.1% of the total row count.
TRACKED_KEYS = 3000
TASKS_PER_MERGE = 256


def estimate_author_reach(
    activity: DataFrame, likes: DataFrame, replies: DataFrame
) -> DataFrame:
    """Estimate how many distinct users liked or replied to each author's non-deleted posts."""
    reactions = union_by_name(
        *(
            df.filter(is_not_deleted()).select("activity_id", "uid")
            for df in (likes, replies)
        )
    )
    audience_sketches = (
        reactions.dropna()
        .groupBy(F.col("activity_id").alias("id"))
        .agg(F.hll_sketch_agg("uid", POST_LOG_BUCKETS).alias("audience"))
    )
    return (
        lookup(get_active_posts(activity), audience_sketches, "id", "inner")
        .groupBy("uid")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("audience")).alias("reach"))
    )


def estimate_active_users(activity: DataFrame, windows: Sequence[int]) -> DataFrame:
    """Estimate distinct posters over trailing ``windows`` (in days) for each day with a post."""
    daily_sketches = (
        activity.filter("uid IS NOT NULL AND reg_dt IS NOT NULL")
        .groupBy(to_day("reg_dt").alias("day"))
        .agg(F.hll_sketch_agg("uid", DAY_LOG_BUCKETS).alias("posters"))
    )
    estimates = (
        F.expr(
            f"hll_sketch_estimate(hll_union_agg(posters) FILTER (WHERE age < {days}))"
        ).alias(f"users_{days}d")
        for days in windows
    )
    return (
        daily_sketches.withColumn(
            "age", F.explode(F.sequence(F.lit(0), F.lit(max(windows) - 1)))
        )
        .groupBy(F.date_add("day", F.col("age")).alias("activity_day"))
        .agg(F.min("age").alias("youngest"), *estimates)
        .filter("youngest = 0")
        .drop("youngest")
    )


def estimate_counter_quantiles(
    name: str, df: DataFrame, columns: Sequence[str], percents: Sequence[int]
) -> DataFrame:
    """Estimate percentiles of each column over non-deleted rows in a single scan."""
    probabilities = [percent / 100 for percent in percents]
    summaries = (
        F.struct(
            F.lit(f"{name}.{column}").alias("counter_name"),
            F.count(column).alias("n_values"),
            F.percentile_approx(column, probabilities, QUANTILE_ACCURACY).alias(
                "estimates"
            ),
        )
        for column in columns
    )
    estimates_by_percent = F.map_from_arrays(F.lit(list(percents)), "estimates")
    return (
        df.filter(is_not_deleted())
        .agg(F.array(*summaries).alias("summaries"))
        .select(F.inline("summaries"))
        .select(
            "counter_name",
            "n_values",
            F.explode(estimates_by_percent).alias("pct", "estimate"),
        )
        .select("counter_name", "pct", "n_values", "estimate")
    )


def find_hot_keys(name: str, df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Find values of ``column`` that account for roughly ``min_share`` or more of non-deleted rows.

    Every value at or above the threshold is returned, and none below half of it.
    """
    max_tracked_keys = max(TRACKED_KEYS, round(30 / min_share))
    # Merge in two stages so that no single task receives a sketch from every partition.
    merged_sketch = (
        df.filter(is_not_deleted() & F.col(column).isNotNull())
        .groupBy(F.floor(F.spark_partition_id() / TASKS_PER_MERGE))
        .agg(
            F.expr(f"approx_top_k_accumulate({column}, {max_tracked_keys}) AS sketch"),
            F.count("*").alias("n_rows"),
        )
        .groupBy(F.lit(f"{name}.{column}").alias("child_column"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_tracked_keys}) AS sketch"),
            F.sum("n_rows").alias("n_rows"),
        )
    )
    top_k_expr = f"approx_top_k_estimate(sketch, {round(2 / min_share)})"
    return (
        merged_sketch.selectExpr("child_column", "n_rows", f"inline({top_k_expr})")
        .filter(F.col("count") >= F.col("n_rows") * (0.75 * min_share))
        .selectExpr(
            "child_column", "item AS key_value", "count AS estimated_rows", "n_rows"
        )
    )
