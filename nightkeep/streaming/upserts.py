"""Exactly-once upserts of micro-batch changes into a warehouse table."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightkeep.sources.warehouse import Version, Warehouse
from nightkeep.streaming.runtime import StreamJob

FOLDERS_PER_MERGE = 16


class UpsertTable:
    """Merge-on-read table: each batch appends a folder, and ``merge`` yields one row per key.

    Write cost scales with the changed rows, not the table size. Tiered compaction merges every
    16 folders of a tier into one, which keeps the folder count low. Folders that this run wrote
    and then compacted are deleted 16 batches later, when their readers should have finished.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        schema: StructType,
        merge: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._warehouse = warehouse
        self._name = name
        self._merge = merge
        if not warehouse.latest(name):
            warehouse.publish(Version(name, schema, notes={"batch_id": -1}))

    def read(self) -> DataFrame:
        """Return the merged table as of the last committed batch."""
        return self._merge(self._warehouse.read(self._name))

    def upsert(self, changes_df: DataFrame, batch_id: int) -> None:
        """Commit a batch with its id. Skip the write if the batch is replayed after a restart."""
        latest = self._warehouse.latest(self._name)
        if batch_id < latest.notes["batch_id"]:
            raise RuntimeError(
                f"{self._name} is ahead of its stream, whose checkpoint was lost"
            )
        if batch_id == latest.notes["batch_id"]:
            # The batch must still run, or the stream's state would not advance past it.
            changes_df.write.format("noop").mode("append").save()
            return
        n_retained = len(latest.folders) - _count_folders_to_compact(batch_id + 1)
        if folders_to_compact := latest.folders[n_retained:]:
            existing_df = self._warehouse.open(
                replace(latest, folders=folders_to_compact)
            )
            changes_df = self._merge(changes_df.unionByName(existing_df))
        staged = self._warehouse.stage(self._name, changes_df).noting(batch_id=batch_id)
        self._warehouse.publish(
            replace(latest, folders=latest.folders[:n_retained]).plus(staged)
        )
        if folders_to_compact:
            self._warehouse.expire([self._name], keep=FOLDERS_PER_MERGE)


def upsert_streaming_aggregate(
    job: StreamJob, name: str, aggregate_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Run a streaming aggregate, upsert its changed rows into a table and return that table."""
    schema = with_batch_id(aggregate_df, 0).schema
    table = UpsertTable(job.warehouse, name, schema, partial(newest, key=key))
    writer = aggregate_df.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, batch_id: table.upsert(
            with_batch_id(batch_df, batch_id), batch_id
        )
    )
    job.run(**{name: writer})
    return read_latest(job.warehouse, name, key)


def with_batch_id(rows: DataFrame, batch_id: int) -> DataFrame:
    """Add a ``batch_id`` column identifying the source micro-batch."""
    return rows.withColumn("batch_id", F.lit(batch_id).cast("long"))


def read_latest(warehouse: Warehouse, name: str, key: Sequence[str]) -> DataFrame:
    """Read the latest row per key from a table written by ``upsert_streaming_aggregate``."""
    return newest(warehouse.read(name), key).drop("batch_id")


def newest(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``batch_id``."""
    value_columns = (column for column in rows.columns if column not in key)
    return rows.groupBy(*key).agg(
        *(F.max_by(c, "batch_id").alias(c) for c in value_columns)
    )


def _count_folders_to_compact(n_batches: int) -> int:
    """Count the recent folders to compact with the ``n_batches``-th batch, across all full tiers."""
    n_folders = 0
    while n_batches % FOLDERS_PER_MERGE == 0:
        n_batches //= FOLDERS_PER_MERGE
        n_folders += FOLDERS_PER_MERGE - 1
    return n_folders
