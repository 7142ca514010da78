"""Jobs to inspect, restore and expire published table versions."""

import json
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from nightkeep.plans.steps import publish_and_read
from nightkeep.sources.scratch import create_local_df
from nightkeep.sources.warehouse import Warehouse
from nightkeep.streaming.results import MERGE_FUNCTIONS


def show_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, table: str
) -> DataFrame:
    """Return a table's current contents, for inspection or export as plain Parquet."""
    df = Warehouse(spark, data_dir, output_dir).read(table)
    return MERGE_FUNCTIONS[table](df) if table in MERGE_FUNCTIONS else df


def table_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str,
    last: int = 20
) -> DataFrame:
    """List a table's latest versions, each with the metrics of the job that published it."""
    versions = islice(Warehouse(spark, data_dir, output_dir).history(table), last)
    rows = [(version.number, json.dumps(version.notes)) for version in versions]
    return create_local_df(spark, rows, "version int, notes string")


def restore_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    table: str,
    version: int
) -> DataFrame:
    """Roll back a table by republishing an earlier version; version 0 is the snapshot.

    No job relists goods, so use this to recover after a bad feed was propagated. Progress markers,
    such as the incremental recount's watermark, are rolled back with the data.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    restored = (
        warehouse.version(table, version).unchanged().noting(restored_version=version)
    )
    return publish_and_read(warehouse, restored)


def expire_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, keep: int = 2
) -> DataFrame:
    """Expire all but each table's latest ``keep`` versions, and list the unreferenced folders.

    Earlier runs wrote these folders, so they are not deleted here: pass the list to the storage
    cleanup process. A folder whose ``state`` is ``unpublished`` may belong to a write in progress.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    warehouse.expire(warehouse.stored_tables(), keep)
    schema = "folder string, state string, n_bytes long"
    return create_local_df(spark, warehouse.spare_folders(), schema)
