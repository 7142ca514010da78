"""Archive old soft-deleted likes to shrink the largest table."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightkeep import defaults
from nightkeep.functions.dates import to_day, timestamp_ntz_literal
from nightkeep.functions.flags import YES
from nightkeep.plans.steps import stage_with_row_count
from nightkeep.sources.warehouse import Warehouse
from nightkeep.threads import run_concurrently

LIKES_TABLE = "activity_like"
ARCHIVE_TABLE = "activity_like_archive"
PARTITION_COLUMN = "del_day"


def archive_deleted_likes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: datetime = defaults.ARCHIVE_CUTOFF,
) -> DataFrame:
    """Move likes soft-deleted before ``cutoff`` to an archive partitioned by deletion date.

    The likes table is replaced only after the archive is published. Its metadata records the
    archive's write count, so later runs know which archived rows have been removed from it. Rows
    still in both tables, after a failure between the two publishes or because they were archived
    from an earlier snapshot, are not archived again. Returns the row count per destination.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    likes = warehouse.read(LIKES_TABLE)
    should_archive = (
        (F.col("del_yn") == YES) & (F.col("del_dt") < timestamp_ntz_literal(cutoff))
    ).eqNullSafe(True)
    to_archive = likes.filter(should_archive).withColumn(
        PARTITION_COLUMN, to_day("del_dt")
    )
    n_already_archived = 0
    previous_archive = warehouse.latest(ARCHIVE_TABLE)
    if previous_archive and (
        uncommitted_folders := previous_archive.folders[
            _count_committed_writes(warehouse) :
        ]
    ):
        first_day = to_archive.agg(F.min(PARTITION_COLUMN)).first()[0]
        already_archived = warehouse.open(
            replace(previous_archive, folders=uncommitted_folders)
        )
        already_archived = already_archived.filter(
            F.col(PARTITION_COLUMN) >= F.lit(first_day)
        )
        n_already_archived = to_archive.intersectAll(already_archived).count()
        to_archive = to_archive.exceptAll(already_archived)

    # Rebalance to write few files per day and to split days that are too large for one task.
    rebalanced = to_archive.hint("rebalance", PARTITION_COLUMN)
    (staged_archive, n_archived), (staged_likes, n_retained), n_likes = (
        run_concurrently(
            spark,
            lambda: stage_with_row_count(
                warehouse, ARCHIVE_TABLE, rebalanced, PARTITION_COLUMN
            ),
            lambda: stage_with_row_count(
                warehouse, LIKES_TABLE, likes.filter(~should_archive)
            ),
            likes.count,
        )
    )
    if n_already_archived + n_archived + n_retained != n_likes:
        raise RuntimeError(
            f"{n_already_archived + n_archived} archived and {n_retained} kept are not {n_likes}"
        )
    staged_archive = staged_archive.noting(rows_added=n_archived)
    n_writes = len(
        warehouse.publish(
            previous_archive.plus(staged_archive)
            if previous_archive
            else staged_archive
        ).folders
    )
    warehouse.publish(
        staged_likes.noting(
            rows_before=n_likes, rows_after=n_retained, archive_writes=n_writes
        )
    )

    daily_counts = (
        warehouse.read(ARCHIVE_TABLE)
        .groupBy(F.col(PARTITION_COLUMN).cast("string"))
        .count()
    )
    retained_count = warehouse.read(LIKES_TABLE).selectExpr("'kept'", "count(*)")
    return daily_counts.union(retained_count).toDF("destination", "n_rows")


def _count_committed_writes(warehouse: Warehouse) -> int:
    """Count the leading archive writes whose rows were all removed from the current likes table."""
    for version in warehouse.ancestry(LIKES_TABLE):
        is_superseded = version.notes["snapshot"] != warehouse.snapshot_id(LIKES_TABLE)
        if is_superseded or "extracted" in version.notes:
            break
        if "archive_writes" in version.notes:
            return version.notes["archive_writes"]
    return 0
