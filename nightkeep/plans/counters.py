"""Jobs that recompute and audit the denormalized counters.

With ``comparison="case_blind"``, a full recount also treats rows flagged ``'n'`` or ``'N '`` as
active.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from nightkeep import defaults
from nightkeep.functions.comparison import StringComparison
from nightkeep.operators import counters
from nightkeep.operators.joins import union_by_name
from nightkeep.plans import steps
from nightkeep.sources.scratch import temporary_scratch
from nightkeep.sources.warehouse import Version, Warehouse
from nightkeep.threads import map_concurrently

EXACT = StringComparison.EXACT


def recount_activity_likes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    comparison: str = EXACT,
) -> DataFrame:
    """Set ``like_cnt`` to the count of distinct active like ids, or 0 for deleted posts."""
    return _recount_and_publish(
        Warehouse(spark, data_dir, output_dir), comparison, counters.LIKES
    )


def recount_activity_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    comparison: str = EXACT,
) -> DataFrame:
    """Set ``reply_cnt`` to the count of distinct active reply ids, or 0 for deleted posts."""
    return _recount_and_publish(
        Warehouse(spark, data_dir, output_dir), comparison, counters.REPLIES
    )


def recount_content_likes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    comparison: str = EXACT,
) -> DataFrame:
    """Set ``like_cnt`` to the count of users with an active like, or 0 for deleted articles."""
    return _recount_and_publish(
        Warehouse(spark, data_dir, output_dir), comparison, counters.ARTICLE_LIKERS
    )


def recount_user_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    comparison: str = EXACT,
) -> DataFrame:
    """Set ``activity_num`` to the count of distinct active posts, or 0 for deleted users."""
    return _recount_and_publish(
        Warehouse(spark, data_dir, output_dir), comparison, counters.POSTS
    )


def recount_follows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    comparison: str = EXACT,
) -> DataFrame:
    """Recompute each user's ``following_num`` and ``follower_num`` from distinct active follows.

    Only the follow's own soft-delete flag is checked, so self-follows and follows involving
    deleted or unknown accounts are included.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return _recount_and_publish(
        warehouse, comparison, counters.FOLLOWING, counters.FOLLOWERS
    )


def recount_following(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    comparison: str = EXACT,
) -> DataFrame:
    """Recompute only ``following_num``, the count of distinct accounts each user follows."""
    return _recount_and_publish(
        Warehouse(spark, data_dir, output_dir), comparison, counters.FOLLOWING
    )


def recount_followers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    comparison: str = EXACT,
) -> DataFrame:
    """Recompute only ``follower_num``, the count of each user's distinct followers."""
    return _recount_and_publish(
        Warehouse(spark, data_dir, output_dir), comparison, counters.FOLLOWERS
    )


def recount_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    comparison: str = EXACT,
) -> DataFrame:
    """Recompute all six counters with one write per table and return the published values."""
    warehouse, comparison = Warehouse(spark, data_dir, output_dir), StringComparison(
        comparison
    )

    def stage_recount(table: str) -> Version:
        return steps.recount(
            warehouse, *counters.COUNTERS_BY_TABLE[table], comparison=comparison
        )

    staged = [
        future.result()
        for future in map_concurrently(
            spark, stage_recount, counters.COUNTERS_BY_TABLE
        ).values()
    ]
    published = {
        version.table: steps.publish_and_read(warehouse, version) for version in staged
    }
    return union_by_name(
        *(
            counters.unpivot_counters(published[t], specs)
            for t, specs in counters.COUNTERS_BY_TABLE.items()
        )
    )


def recount_counters_case_blind(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute all six counters, emulating a collation that ignores case and trailing spaces."""
    return recount_counters(
        spark, data_dir, output_dir, comparison=StringComparison.CASE_BLIND
    )


def recount_activity_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: datetime | None = None,
    run_ts: datetime = defaults.RUN_TS,
) -> DataFrame:
    """Recompute only the post counters whose likes or replies changed at or after ``since``.

    ``run_ts`` is published with the table as the next run's ``since``, so a failed write does not
    advance the watermark. It must not be later than the snapshot time. Late-arriving rows with
    older timestamps are handled by the full recount.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    since = since or _read_watermark(warehouse) or defaults.PREVIOUS_RECOUNT
    tables = warehouse.read_many("activity", "activity_like", "reply")
    child_tables = counters.get_child_tables(
        counters.COUNTERS_BY_TABLE["activity"], tables
    )
    with temporary_scratch(spark, "touched") as scratch:
        # Materialize both so the planner has accurate sizes when deciding whether to shuffle the
        # large tables.
        changed_keys = scratch.save(counters.find_changed_keys(child_tables, since))
        counts = scratch.save(
            counters.touched_counts(tables["activity"], child_tables, changed_keys)
        )
        staged = steps.stage_update(
            warehouse,
            "activity",
            lambda activity: counters.merge_counts(activity, counts, "id"),
            {f"{counter.column}_changed": [counter.column] for counter in child_tables},
        )
    return steps.publish_and_read(
        warehouse, staged.noting(next_since=run_ts.isoformat())
    )


def counter_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the stored and actual values of every counter that is out of sync with its child rows."""
    child_table_names = {
        counter.child
        for specs in counters.COUNTERS_BY_TABLE.values()
        for counter in specs
    }
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = warehouse.read_many(*child_table_names | counters.COUNTERS_BY_TABLE.keys())
    return union_by_name(
        *(
            counters.drift(tables[parent], counters.get_child_tables(specs, tables))
            for parent, specs in counters.COUNTERS_BY_TABLE.items()
        )
    )


def _recount_and_publish(
    warehouse: Warehouse, comparison: str, *specs: counters.CounterSpec
) -> DataFrame:
    staged = steps.recount(warehouse, *specs, comparison=StringComparison(comparison))
    return steps.publish_and_read(warehouse, staged)


def _read_watermark(warehouse: Warehouse) -> datetime | None:
    for version in warehouse.ancestry("activity"):
        if "next_since" in version.notes:
            return datetime.fromisoformat(version.notes["next_since"])
    return None
