"""Shared runtime for streaming jobs: file sources, checkpoints and query execution."""

import math
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from nightkeep import schemas
from nightkeep.operators.joins import union_by_name
from nightkeep.sources.folders import Folder, Journal
from nightkeep.sources.warehouse import Version, Warehouse, snapshot_path
from nightkeep.threads import map_concurrently

STATE_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
# Late data is always accepted, so state is never evicted. Use RocksDB to keep it off the heap.
STATE_SETTINGS = {
    STATE_PROVIDER: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}
BACKFILL_BATCHES = 3

# Spark config is session-wide, so query startup must be serialized across threads.
_QUERY_START_LOCK = threading.Lock()


@dataclass(frozen=True)
class Arrivals:
    """Source config for a job that streams Parquet files from ``<inbox_dir>/<table>/``.

    If ``backfill`` is set or ``inbox_dir`` is omitted, the snapshot tables are streamed too.
    ``every`` is a trigger interval, such as ``"1 minute"``. If set, the job polls until stopped.
    """

    inbox_dir: str | None = None
    files_per_batch: int = 1000
    backfill: bool = False
    every: str | None = None


class StreamJob:
    """Manages the sources and checkpoints of a streaming job.

    By default, a run processes all available files in micro-batches and exits. Rerunning with
    the same ``output_dir`` resumes from the last committed batch, including after a failure.
    """

    def __init__(self, warehouse: Warehouse, name: str, arrivals: Arrivals) -> None:
        self.warehouse = warehouse
        self._spark = warehouse.spark
        self._name = name
        self._arrivals = arrivals
        self._backfills = arrivals.backfill or not arrivals.inbox_dir

    def sources(self, *tables: str) -> dict[str, DataFrame]:
        """Return a streaming DataFrame for each table, using its declared schema."""
        futures = map_concurrently(self._spark, self._source, tables)
        streams = {table: future.result() for table, future in futures.items()}
        self._pin_origins()
        return streams

    def files(
        self, path: str, schema: StructType, files_per_batch: int | None = None
    ) -> DataFrame:
        """Stream the Parquet files in a directory, regardless of file age."""
        reader = self._spark.readStream.schema(schema).options(
            maxFilesPerTrigger=files_per_batch or self._arrivals.files_per_batch,
            maxFileAge="36500d",
        )
        return reader.parquet(path).select(*schema.names)

    def path_of(self, name: str) -> str:
        """Return a path under this job's state directory."""
        return self.warehouse.path_of(f"streams/{self._name}/{name}")

    def run(self, **writers: DataStreamWriter) -> None:
        """Run queries concurrently until all finish or one fails, with one checkpoint per name."""
        interval, queries = self._arrivals.every, []
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        try:
            with _QUERY_START_LOCK, _default_state_settings(self._spark):
                for name, writer in writers.items():
                    checkpoint = self.path_of(f"checkpoints/{name}")
                    queries.append(
                        writer.trigger(**trigger).start(checkpointLocation=checkpoint)
                    )
            running = queries
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def run_chained(self, **writers: DataStreamWriter) -> None:
        """Run dependent queries so that each consumes all output of the previous one."""
        if self._arrivals.every:
            self.run(**writers)
        else:
            for name, writer in writers.items():
                self.run(**{name: writer})

    def _pin_origins(self) -> None:
        """Record the source config and reject changes, which would invalidate the checkpoint."""
        inbox_dir = self._arrivals.inbox_dir
        source_config = {
            "inbox": inbox_dir and Folder(self._spark, inbox_dir).uri,
            "backfill": self._backfills,
        }
        journal = Journal(self._spark, self.path_of("_origins"))
        _, saved_config = next(journal.newest_first(), (0, None))
        if saved_config is None:
            journal.add(source_config)
        elif saved_config != source_config:
            raise ValueError(
                f"this stream was begun with {saved_config}; use a new output folder"
            )

    def _source(self, table: str) -> DataFrame:
        streams, schema = [], schemas.INPUTS[table]
        if self._backfills:
            backfill = self._backfill(table)
            n_files = len(self.warehouse.open(backfill).inputFiles())
            files_per_batch = min(
                self._arrivals.files_per_batch, max(1, n_files // BACKFILL_BATCHES)
            )
            streams.append(self.files(backfill.folders[0], schema, files_per_batch))
        if self._arrivals.inbox_dir:
            inbox_path = f"{self._arrivals.inbox_dir}/{table}"
            self._check_files(table, inbox_path)
            streams.append(self.files(inbox_path, schema))
        return union_by_name(*streams)

    def _check_files(self, table: str, inbox_path: str) -> None:
        """Validate one inbox file, if any exist, against the declared schema."""
        try:
            schemas.validate_schema(table, self._spark.read.parquet(inbox_path).schema)
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise

    def _backfill(self, table: str) -> Version:
        """Return the table version to backfill from, pinned so restarts read the same files.

        A snapshot with enough files is streamed in place. Other tables are first split into files.
        """
        warehouse = self.warehouse
        name = f"backfill_{table}"
        snapshot_id = warehouse.snapshot_id(table)
        if pinned_version := warehouse.latest(name):
            # When an inbox is configured, a newer snapshot only supplies the static tables.
            pinned_snapshot_id = pinned_version.notes.get("source")
            if pinned_snapshot_id != snapshot_id and not self._arrivals.inbox_dir:
                raise ValueError(f"this backfill was begun from {pinned_snapshot_id}")
            return pinned_version
        df = warehouse.read(table)
        if (
            not warehouse.current(table).number
            and len(df.inputFiles()) >= BACKFILL_BATCHES
        ):
            source_path = snapshot_path(warehouse.data_dir, table)
            return warehouse.publish(
                Version(name, df.schema, (source_path,)).noting(source=snapshot_id)
            )
        records_per_file = math.ceil(df.count() / BACKFILL_BATCHES)
        staged = warehouse.stage(name, df, maxRecordsPerFile=records_per_file)
        return warehouse.publish(staged.noting(source=snapshot_id))


@contextmanager
def _default_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state configs. Each query copies them at startup."""
    defaults = {} if spark.conf.get(STATE_PROVIDER, None) else dict(STATE_SETTINGS)
    if spark.sparkContext.master.startswith("local"):
        # Each state partition has its own state store, and these partitions are never coalesced.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
