"""Versioned Parquet tables with atomic commits.

Parquet cannot be updated in place, and a failed overwrite loses the existing data. New rows are
therefore *staged* in a separate folder and *published* by appending a small commit record that
lists the table's folders. Readers use the latest record and never see a partial write::

    data_dir/users.parquet                    read-only snapshot
    output_dir/users/write=<id>/              data files from one write
    output_dir/users/_versions/<number>.json  folders, schema and job metadata (notes)
    output_dir/users/_expired/<number>.json   highest version number that is no longer readable
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass, field, replace
from itertools import takewhile
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from nightkeep import schemas
from nightkeep.sources.folders import Folder, Journal, NewFolder
from nightkeep.sources.scratch import create_local_df, new_scratch_path
from nightkeep.threads import map_concurrently

log = logging.getLogger(__name__)

# The trailing "w" stops partition discovery from inferring a numeric type for the write ID.
WRITE_PREFIX = "write=w"


def snapshot_path(data_dir: str, table: str) -> str:
    """Return the path of a snapshot table, which may be a single file or a folder."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Validate a snapshot table's stored schema, then read it with its declared schema."""
    path = snapshot_path(data_dir, table)
    df = spark.read.parquet(path)
    declared_schema = schemas.validate_schema(table, df.schema)
    return (
        df
        if declared_schema == df.schema
        else spark.read.schema(declared_schema).parquet(path)
    )


@dataclass(frozen=True)
class Version:
    """Metadata for one table version. ``number`` is 0 until it is published."""

    table: str
    schema: StructType
    folders: tuple[str, ...] = ()
    includes_snapshot: bool = False
    partition_by: str | None = None
    notes: Mapping[str, Any] = field(default_factory=dict)
    number: int = 0

    def noting(self, **notes: Any) -> "Version":
        """Return a copy with additional notes, which are published atomically with the data."""
        return replace(self, notes={**self.notes, **notes})

    def plus(self, staged: "Version") -> "Version":
        """Return a version that appends the staged rows to this one without rewriting data."""
        folders = self.folders + staged.folders
        return replace(
            staged, folders=folders, includes_snapshot=self.includes_snapshot
        )

    def unchanged(self) -> "Version":
        """Return an unpublished copy with the same data and no notes."""
        return replace(self, notes={}, number=0)


class Warehouse:
    """A base snapshot in ``data_dir`` and the versions published on top of it in ``output_dir``.

    A version of an input table is valid only for its source snapshot, so a job given a newer
    snapshot, at the same path or another, starts from that snapshot. Each table supports one writer
    at a time. ``output_dir`` defaults to a new folder under ``spark.checkpoint.dir``.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ) -> None:
        self.spark = spark
        self.data_dir = Folder(spark, str(data_dir)).uri
        self.output_dir = (
            Folder(spark, str(output_dir)).uri
            if output_dir
            else new_scratch_path(spark, "tables")
        )
        self._snapshot: dict[str, DataFrame] = {}
        self._snapshot_ids: dict[str, str] = {}
        self._ended_writes: dict[NewFolder, str] = {}

    def snapshot_id(self, table: str) -> str:
        """Return the table's snapshot ID: its folder and a file fingerprint cached on first use."""
        if table not in schemas.INPUTS:
            return self.data_dir
        if table not in self._snapshot_ids:
            fingerprint = Folder(self.spark, self.data_dir).fingerprint(
                f"{table}.parquet"
            )
            self._snapshot_ids[table] = f"{self.data_dir}#{fingerprint}"
        return self._snapshot_ids[table]

    def read(self, table: str) -> DataFrame:
        """Read the table's current version. Later versions do not affect the returned DataFrame."""
        return self.open(self.current(table))

    def read_many(self, *tables: str) -> dict[str, DataFrame]:
        """Return DataFrames by table name, listing files and validating schemas concurrently."""
        futures = map_concurrently(self.spark, self.read, tables)
        return {table: future.result() for table, future in futures.items()}

    def open(self, version: Version) -> DataFrame:
        """Read a staged or published version as a DataFrame."""
        if not version.folders:
            if version.includes_snapshot:
                return self._snapshot_of(version.table)
            return create_local_df(self.spark, [], version.schema)
        reader = self.spark.read.schema(version.schema)
        if version.partition_by:
            reader = reader.option("basePath", self.path_of(version.table))
            return reader.parquet(*version.folders).drop("write")
        df = reader.parquet(*version.folders)
        if version.includes_snapshot:
            return self._snapshot_of(version.table).unionByName(df)
        return df

    def history(self, table: str) -> Iterator[Version]:
        """Yield all published versions, newest first, regardless of their source snapshot."""
        for version_num, record in self._journal(table).newest_first():
            yield Version(
                table,
                StructType.fromJson(record["schema"]),
                tuple(record["folders"]),
                record["includes_snapshot"],
                record["partition_by"],
                record["notes"],
                version_num,
            )

    def ancestry(self, table: str) -> Iterator[Version]:
        """Like ``history``, but skip versions rolled back by a restore."""
        max_version_num = None
        for version in self.history(table):
            if max_version_num is None or version.number <= max_version_num:
                yield version
                max_version_num = version.notes.get("restored_version")

    def latest(self, table: str) -> Version | None:
        """Return the latest published version, or ``None`` if there is none."""
        return next(self.history(table), None)

    def current(self, table: str) -> Version:
        """Return the version that ``read`` uses."""
        latest = self.latest(table)
        if table not in schemas.INPUTS:
            if latest is None:
                raise LookupError(
                    f"no table {table} has been published in {self.output_dir}"
                )
            return latest
        if latest and latest.notes["snapshot"] == self.snapshot_id(table):
            return latest
        return self.version(table, 0)

    def version(self, table: str, version_num: int) -> Version:
        """Look up a published version by number. Version 0 is the snapshot."""
        if version_num == 0:
            return Version(
                table, self._snapshot_of(table).schema, includes_snapshot=True
            )
        for version in self._readable(table):
            if version.number == version_num:
                base_snapshot_id = version.notes["snapshot"]
                if version.includes_snapshot and base_snapshot_id != self.snapshot_id(
                    table
                ):
                    raise ValueError(f"that version extends {base_snapshot_id}")
                return version
        raise LookupError(f"{self.path_of(table)} has no version {version_num}")

    def stage(
        self, table: str, df: DataFrame, partition_by: str | None = None, **options: Any
    ) -> Version:
        """Write ``df`` without making it visible to readers. It may derive from the same table."""
        folder = NewFolder(self.spark, self.path_of(table), WRITE_PREFIX)
        try:
            df.write.options(**options).parquet(folder.uri, partitionBy=partition_by)
        finally:
            self._ended_writes[folder] = table
        return Version(table, df.schema, (folder.uri,), partition_by=partition_by)

    def publish(self, version: Version) -> Version:
        """Commit a staged version as the table's current version and log its notes."""
        tagged_version = version.noting(snapshot=self.snapshot_id(version.table))
        version_num = self._journal(version.table).add(
            {
                "notes": tagged_version.notes,
                "folders": version.folders,
                "includes_snapshot": version.includes_snapshot,
                "partition_by": version.partition_by,
                "schema": version.schema.jsonValue(),
            }
        )
        log.info(
            "published %s version %d: %s",
            self.path_of(version.table),
            version_num,
            version.notes,
        )
        return replace(tagged_version, number=version_num)

    def overwrite(self, table: str, df: DataFrame, **notes: Any) -> Version:
        """Replace the table's contents with ``df``."""
        return self.publish(self.stage(table, df).noting(**notes))

    def append(self, table: str, df: DataFrame, **notes: Any) -> Version:
        """Append ``df`` atomically, creating the table if it does not exist."""
        previous = (
            self.current(table) if table in schemas.INPUTS else self.latest(table)
        )
        if previous and previous.schema.simpleString() != df.schema.simpleString():
            raise schemas.SchemaError(
                f"rows for {table} must be {previous.schema.simpleString()}"
            )
        staged = self.stage(table, df, previous and previous.partition_by).noting(
            **notes
        )
        return self.publish(previous.plus(staged) if previous else staged)

    def truncate(self, table: str, **notes: Any) -> Version:
        """Remove all rows from the table, preserving its schema."""
        return self.overwrite(table, self.read(table).limit(0), **notes)

    def expire(self, tables: Iterable[str], keep: int) -> int:
        """Expire all but the latest ``keep`` versions of each table and return the bytes freed.

        Only folders written by this instance are deleted: those of expired versions and of writes
        that ended without being published. ``spare_folders`` lists orphans left by other runs.
        """
        if keep < 1:
            raise ValueError("at least one version must be kept")
        tables, n_expired, bytes_freed = set(tables), 0, 0
        for table in tables:
            prev_cutoff = self.expired_through(table)
            cutoff = len(self._journal(table)) - keep
            if cutoff > prev_cutoff:
                self._journal(table, "_expired").add({"through": cutoff})
                n_expired += cutoff - prev_cutoff
        referenced = self._writes_in(self._readable)
        for folder, table in list(self._ended_writes.items()):
            if table in tables and folder.uri not in referenced:
                bytes_freed += folder.remove()
                del self._ended_writes[folder]
        log.info("expired %d versions and freed %d bytes", n_expired, bytes_freed)
        return bytes_freed

    def expired_through(self, table: str) -> int:
        """Return the table's highest expired version number, or 0 if none has expired."""
        _, record = next(
            self._journal(table, "_expired").newest_first(), (0, {"through": 0})
        )
        return record["through"]

    def spare_folders(self) -> list[tuple[str, str, int]]:
        """Return (URI, reason, size) for each data folder that no readable version references."""
        referenced = self._writes_in(self._readable)
        published = self._writes_in(self.history)
        folders = (
            Folder(self.spark, f"{self.path_of(table)}/{name}")
            for table in self.stored_tables()
            for name in Folder(self.spark, self.path_of(table)).names()
            if name.startswith(WRITE_PREFIX)
        )
        return [
            (
                folder.uri,
                "expired" if folder.uri in published else "unpublished",
                folder.n_bytes(),
            )
            for folder in folders
            if folder.uri not in referenced
        ]

    def stored_tables(self) -> list[str]:
        """List the names of all entries in ``output_dir``."""
        return Folder(self.spark, self.output_dir).names()

    def path_of(self, name: str) -> str:
        """Return the output path for a table or other stored state."""
        return f"{self.output_dir}/{name}"

    def _journal(self, table: str, subdir: str = "_versions") -> Journal:
        return Journal(self.spark, f"{self.path_of(table)}/{subdir}")

    def _readable(self, table: str) -> Iterator[Version]:
        cutoff = self.expired_through(table)
        return takewhile(lambda version: version.number > cutoff, self.history(table))

    def _writes_in(self, get_versions: Callable[[str], Iterator[Version]]) -> set[str]:
        """Return data folders fully or partly referenced by these versions, across all tables."""
        return {
            uri
            for table in self.stored_tables()
            for version in get_versions(table)
            for folder in version.folders
            for uri in (folder, folder.rpartition("/")[0])
        }

    def _snapshot_of(self, table: str) -> DataFrame:
        if table not in self._snapshot:
            # Capture the snapshot ID before reading, so a refresh in between invalidates the result.
            self.snapshot_id(table)
            self._snapshot[table] = read_table(self.spark, self.data_dir, table)
        return self._snapshot[table]
