"""Purge deleted accounts from all application tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from nightkeep.functions.flags import NO, YES
from nightkeep.operators import counters
from nightkeep.operators.changes import TrackedUpdate
from nightkeep.operators.joins import lookup, union_by_name
from nightkeep.plans.nightly import COUNT_COLUMNS, COUNTS_SCHEMA
from nightkeep.sources.scratch import create_local_df, temporary_scratch
from nightkeep.sources.warehouse import Version, Warehouse
from nightkeep.threads import map_concurrently

# Account id columns per table, in publish order. Posts and users are published last because a
# rerun needs them to determine which rows still have to be purged from the other tables.
ACCOUNT_COLUMNS = {
    "activity_like": ("uid",),
    "reply": ("uid",),
    "follow": ("uid", "following_uid"),
    "content_like": ("uid",),
    "push_fatigue": ("uid",),
    "app_content": (),
    "activity": ("uid",),
    "users": ("uid",),
}
REACTION_TABLES = ("activity_like", "reply")


def purge_deleted_users(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Purge soft-deleted accounts and their dependent rows, then recompute the counters.

    An account is purged if it has a row flagged ``'Y'`` and none flagged ``'N'``. If this removes
    all rows of a post, the delete cascades to its likes and replies. Nothing is published until
    all eight tables are staged and verified. Earlier versions and the snapshot still contain the
    purged rows.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    source_tables = warehouse.read_many(*ACCOUNT_COLUMNS)
    with temporary_scratch(spark, "erasure") as scratch:
        erased_accounts = scratch.save(_find_erased_accounts(source_tables["users"]))
        erased_posts = scratch.save(
            _find_erased_posts(source_tables["activity"], erased_accounts)
        )
        staged_versions, staged_tables = {}, {}

        def stage_purged_table(table: str) -> Version:
            df = source_tables[table]
            for column in ACCOUNT_COLUMNS[table]:
                df = lookup(df, erased_accounts.toDF(column), column, "left_anti")
            if table in REACTION_TABLES:
                df = lookup(df, erased_posts, "activity_id", "left_anti")
            version = _stage_recounted(warehouse, table, df, staged_tables)
            n_before = source_tables[table].count()
            n_after = warehouse.open(version).count()
            return version.noting(rows_before=n_before, rows_after=n_after)

        leaf_tables = [
            table
            for table in ACCOUNT_COLUMNS
            if table not in counters.COUNTERS_BY_TABLE
        ]
        for batch in (leaf_tables, ["app_content", "activity"], ["users"]):
            for table, future in map_concurrently(
                spark, stage_purged_table, batch
            ).items():
                staged_versions[table] = future.result()
                staged_tables[table] = warehouse.open(staged_versions[table])
        _verify_erasure(staged_tables, erased_accounts)
    published = [warehouse.publish(staged_versions[table]) for table in ACCOUNT_COLUMNS]
    report_rows = [
        (version.table, *(version.notes[name] for name in COUNT_COLUMNS))
        for version in published
    ]
    return create_local_df(spark, report_rows, f"table_name string, {COUNTS_SCHEMA}")


def _find_erased_accounts(users: DataFrame) -> DataFrame:
    users_with_valid_flag = users.filter(F.col("del_yn").isin(YES, NO))
    account_status = users_with_valid_flag.groupBy("uid").agg(
        F.bool_and(F.col("del_yn") == YES).alias("is_erased")
    )
    return account_status.filter("is_erased").select("uid")


def _find_erased_posts(activity: DataFrame, erased_accounts: DataFrame) -> DataFrame:
    flagged_posts = lookup(
        activity.select("id", "uid"),
        erased_accounts.withColumn("mark", F.lit(True)),
        "uid",
    )
    post_status = flagged_posts.groupBy("id").agg(
        F.bool_and(F.isnotnull("mark")).alias("is_gone")
    )
    return post_status.filter("is_gone").select(F.col("id").alias("activity_id"))


def _stage_recounted(
    warehouse: Warehouse, table: str, df: DataFrame, tables: Mapping[str, DataFrame]
) -> Version:
    if table not in counters.COUNTERS_BY_TABLE:
        return warehouse.stage(table, df).noting(rows_changed=0)
    child_tables = counters.get_child_tables(counters.COUNTERS_BY_TABLE[table], tables)
    observation = Observation()
    tracked_columns = {
        f"{counter.column}_changed": [counter.column] for counter in child_tables
    }
    update = TrackedUpdate(
        df, lambda parent: counters.recount(parent, child_tables), tracked_columns
    )
    return warehouse.stage(table, update.observed(observation)).noting(
        **observation.get
    )


def _verify_erasure(
    tables: Mapping[str, DataFrame], erased_accounts: DataFrame
) -> None:
    account_refs = (
        tables[table].select(F.col(column).alias("uid"))
        for table, columns in ACCOUNT_COLUMNS.items()
        for column in columns
    )
    if (
        n_remaining := union_by_name(*account_refs)
        .distinct()
        .join(erased_accounts, "uid")
        .count()
    ):
        raise RuntimeError(
            f"{n_remaining} erased accounts remain, so nothing was published"
        )
