"""JDBC access to the app's database. Hosts and credentials are never hardcoded or logged."""

import logging
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from functools import cached_property
from itertools import accumulate, pairwise

from py4j.java_gateway import JavaObject
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from nightkeep.sources.scratch import temporary_scratch

log = logging.getLogger(__name__)

SETTINGS_PREFIX = "spark.nightkeep.jdbc."
LOAD_ATTEMPTS = 3
KEYS_PER_TRANSACTION = 50_000
BUCKETS_PER_CONNECTION = 4
BUCKET_SPLITS = 64
# Per-dialect casts that make comparisons sensitive to case and trailing spaces. For other dialects,
# a dot is appended so that trailing spaces are not treated as padding.
BINARY_CAST_BY_DIALECT = {
    "mariadb": "CAST({} AS BINARY)",
    "mysql": "CAST({} AS BINARY)",
    "sqlserver": "CAST(CAST({} AS NVARCHAR(4000)) AS VARBINARY(8000))",
}


class Database:
    """A JDBC database client that opens at most ``connections`` connections per scan or load.

    ``options`` are Spark JDBC options, such as ``user`` and ``password``. ``names`` maps logical
    table names to physical ones where they differ. ``writers`` lowers the connection limit for
    loads, for databases where concurrent inserts cause contention.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        options: Mapping[str, str] | None = None,
        connections: int = 8,
        names: Mapping[str, str] | None = None,
        writers: int | None = None,
    ) -> None:
        self._spark = spark
        self._url = url
        self._options = dict(options or {})
        self._names = dict(names or {})
        self._writers = writers
        self.connections = connections
        timezone_cls = spark._jvm.java.util.TimeZone
        if not timezone_cls.getDefault().hasSameRules(timezone_cls.getTimeZone("UTC")):
            log.warning(
                "JDBC passes times through the JVM's zone; run with -Duser.timezone=UTC"
            )

    @classmethod
    def from_settings(cls, spark: SparkSession) -> "Database | None":
        """Create a client for ``spark.nightkeep.jdbc.url``, or return None if it is not set.

        ``connections``, ``table.<name>`` and any other JDBC options use the same prefix.
        """
        options = {
            name.removeprefix(SETTINGS_PREFIX): spark.conf.get(name)
            for name in spark.conf.getAll
            if name.startswith(SETTINGS_PREFIX)
        }
        if "url" not in options:
            return None
        table_options = [name for name in options if name.startswith("table.")]
        names = {
            name.removeprefix("table."): options.pop(name) for name in table_options
        }
        url = options.pop("url")
        connections = int(options.pop("connections", 8))
        return cls(spark, url, options, connections, names)

    def with_names(self, names: Mapping[str, str]) -> "Database":
        """Return a copy in which each key of ``names`` is an alias for the table it maps to."""
        merged_names = self._names | {
            table: self._own_name(name) for table, name in names.items()
        }
        return Database(
            self._spark,
            self._url,
            self._options,
            self.connections,
            merged_names,
            self._writers,
        )

    def read(self, table: str, schema: StructType, split_by: str) -> DataFrame:
        """Scan a table, with one connection per range of the integer column ``split_by``.

        The ranges have similar row counts regardless of the value distribution. The outer ranges
        are unbounded and the first includes nulls, so each row is read exactly once.
        """
        table = self._own_name(table)
        column = self._quote(split_by)
        predicates = ["1 = 1"]
        if bounds := self._even_cuts(table, column):
            inner = (
                f"{column} >= {low} AND {column} < {high}"
                for low, high in pairwise(bounds)
            )
            first = f"{column} < {bounds[0]} OR {column} IS NULL"
            last = f"{column} >= {bounds[-1]}"
            predicates = [first, *inner, last]
        options = self._source_options(table) | {"customSchema": schema.toDDL()}
        df = self._spark.read.jdbc(
            self._url, table, predicates=predicates, properties=options
        )
        return df.select(*(F.col(c).alias(c, metadata={}) for c in schema.names))

    def replace_rows(self, table: str, df: DataFrame, **options: str) -> int:
        """Overwrite a table, preserving its definition, or create it. Returns the row count.

        A task that commits and then loses its executor is retried and inserts duplicates.
        The row count is therefore validated after the load, which is retried on a mismatch.
        """
        table = self._own_name(table)
        expected_count = df.count()
        for _ in range(LOAD_ATTEMPTS):
            self._write(table, df, "overwrite", **options)
            actual_count = self._count(table)
            if actual_count == expected_count:
                return actual_count
            log.warning(
                "%s holds %d rows after loading %d", table, actual_count, expected_count
            )
        raise RuntimeError(
            f"{table} could not be loaded exactly in {LOAD_ATTEMPTS} attempts"
        )

    def append_rows(self, table: str, df: DataFrame) -> int:
        """Append ``df`` atomically through a staging table. Returns the inserted row count."""
        columns = ", ".join(map(self._quote, df.columns))
        with self._work_table(df) as staging:
            target = self._own_name(table)
            return self._execute(
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging}"
            )

    def swap_rows(self, table: str, df: DataFrame) -> int:
        """Replace all rows of an existing table in one transaction. Returns the new row count."""
        columns = ", ".join(map(self._quote, df.columns))
        target = self._own_name(table)
        with self._work_table(df) as staging:
            insert_sql = (
                f"INSERT INTO {target} ({columns}) SELECT {columns} FROM {staging}"
            )
            return self._execute(f"DELETE FROM {target}", insert_sql)

    def ensure_index(self, table: str, column: str) -> None:
        """Index a column unless it is already an index's leading column. Updates by key need it."""
        table = self._own_name(table)
        with self._connection() as connection:
            metadata = connection.getMetaData()
            stored_name = (
                table.upper() if metadata.storesUpperCaseIdentifiers() else table
            )
            schema, _, name = stored_name.rpartition(".")
            index_info = metadata.getIndexInfo(None, schema or None, name, False, True)
            while index_info.next():
                if index_info.getInt("ORDINAL_POSITION") == 1:
                    if index_info.getString("COLUMN_NAME") == column:
                        return
        self._execute(
            f"CREATE INDEX {_generate_unique_name()} ON {table} ({self._quote(column)})"
        )

    def truncate(self, table: str) -> int:
        """Truncate a table. Returns its previous row count."""
        n_rows = self._count(self._own_name(table))
        self._execute(f"TRUNCATE TABLE {self._own_name(table)}")
        return n_rows

    def update_by_key(self, table: str, key: str, updates_df: DataFrame) -> int:
        """Apply ``updates_df`` to the rows that match on ``key``. Returns the updated row count.

        Executors load the updates into a staging table. The database applies them in short
        concurrent transactions, one per key range, so with an index on the key each scans only its
        own range. No other row or column is written, and the update is idempotent. A string key
        must match exactly, regardless of the database's collation.
        """
        string_columns = [
            name for name, dtype in updates_df.dtypes if dtype == "string"
        ]
        width_exprs = (F.max(F.octet_length(name)) for name in string_columns)
        n_keys, *widths = updates_df.agg(F.count("*"), *width_exprs).first()
        if not n_keys:
            return 0
        partitioned_df = updates_df.repartitionByRange(
            math.ceil(n_keys / KEYS_PER_TRANSACTION), key
        )
        # Spark maps strings to a LOB type by default, which cannot be indexed or compared.
        column_types = ", ".join(
            f"{name} VARCHAR({width or 1})"
            for name, width in zip(string_columns, widths)
        )
        options = {"createTableColumnTypes": column_types} if column_types else {}
        columns = [self._quote(name) for name in updates_df.columns if name != key]
        is_string_key = key in string_columns
        table, key, batch_no = (
            self._own_name(table),
            self._quote(key),
            self._quote("batch_no"),
        )
        join_condition = f"w.{key} = {table}.{key}"
        if is_string_key:
            exact_expr = BINARY_CAST_BY_DIALECT.get(
                self._url.split(":")[1], "({} || '.')"
            ).format
            join_condition += (
                f" AND {exact_expr(f'w.{key}')} = {exact_expr(f'{table}.{key}')}"
            )

        with (
            temporary_scratch(self._spark, "key-ranges") as scratch,
            self._work_table(
                scratch.save(
                    partitioned_df.withColumn("batch_no", F.spark_partition_id())
                ),
                **options,
            ) as staging,
        ):
            self._execute(
                f"CREATE INDEX {staging}_key ON {staging} ({batch_no}, {key})"
            )

            def update_batch(batch_id: int, low: int | str, high: int | str) -> int:
                batch_clause = f"FROM {staging} w WHERE w.{batch_no} = {batch_id}"
                match_clause = f"{batch_clause} AND {join_condition}"
                assignments = ", ".join(
                    f"{c} = (SELECT MAX(w.{c}) {match_clause})" for c in columns
                )
                predicate = f"{key} IN (SELECT w.{key} {batch_clause}) AND "
                predicate += (
                    f"EXISTS (SELECT 1 {match_clause})"
                    if is_string_key
                    else _range_predicate(key, low, high)
                )
                return self._execute(
                    f"UPDATE {table} SET {assignments} WHERE {predicate}"
                )

            batches = self._rows(
                f"SELECT {batch_no}, MIN({key}) AS low, MAX({key}) AS high FROM {staging}"
                f" GROUP BY {batch_no}"
            )
            with ThreadPoolExecutor(self._writers or self.connections) as pool:
                return sum(pool.map(update_batch, *zip(*batches)))

    def zero_without_key(self, table: str, key: str, columns: Sequence[str]) -> int:
        """Set ``columns`` to 0 on null-key rows, unless already 0. Returns the updated row count."""
        quoted_columns = [self._quote(column) for column in columns]
        assignments = ", ".join(f"{column} = 0" for column in quoted_columns)
        needs_update = " OR ".join(
            f"COALESCE({column}, 1) <> 0" for column in quoted_columns
        )
        return self._execute(
            f"UPDATE {self._own_name(table)} SET {assignments}"
            f" WHERE {self._quote(key)} IS NULL AND ({needs_update})"
        )

    def _own_name(self, table: str) -> str:
        return self._names.get(table, table)

    def _quote(self, column: str) -> str:
        return f"{self._quote_mark}{column}{self._quote_mark}"

    @cached_property
    def _quote_mark(self) -> str:
        with self._connection() as connection:
            return connection.getMetaData().getIdentifierQuoteString()

    def _source_options(self, table: str) -> dict[str, str]:
        defaults = {
            "fetchsize": "10000",
            "batchsize": "10000",
            "preferTimestampNTZ": "true",
        }
        overrides = {
            "url": self._url,
            "dbtable": table,
            "numPartitions": str(self.connections),
        }
        return defaults | self._options | overrides

    def _rows(self, query: str) -> list[tuple]:
        options = self._source_options(f"({query}) answer")
        return self._spark.read.format("jdbc").options(**options).load().collect()

    def _count(self, table: str) -> int:
        return self._rows(f"SELECT COUNT(*) AS n FROM {table}")[0][0]

    def _even_cuts(self, table: str, column: str) -> list[int]:
        """Compute partition bounds that split the rows evenly into one range per connection.

        The database counts rows per bucket, and oversized buckets are subdivided and recounted
        until none remain. An outlier thus costs one extra query instead of collapsing parallelism.
        """
        stats_sql = f"SELECT MIN({column}) AS low, MAX({column}) AS high, COUNT({column}) AS n FROM"
        [(_, _, total)] = buckets = self._rows(f"{stats_sql} {table}")
        if not total or self.connections == 1:
            return []
        max_bucket_rows = total / (BUCKETS_PER_CONNECTION * self.connections)
        while oversized := [
            (low, high, n)
            for low, high, n in buckets
            if n > max_bucket_rows and low < high
        ]:
            low, high, _ = map(int, oversized[0])
            bounds = sorted(
                {low + (high - low) * n // BUCKET_SPLITS for n in range(BUCKET_SPLITS)}
            )
            cases = " ".join(
                f"WHEN {column} <= {bound} THEN {n}" for n, bound in enumerate(bounds)
            )
            bucket_sql = (
                f"SELECT {column}, CASE {cases} ELSE -1 END AS part_no FROM {table}"
            )
            buckets.remove(oversized[0])
            buckets += self._rows(
                f"{stats_sql} ({bucket_sql} WHERE {_range_predicate(column, low, high)}) finer GROUP BY part_no"
            )
        buckets.sort()
        cumulative_counts = list(accumulate(n for _, _, n in buckets))
        split_offsets = (
            total * n / self.connections for n in range(1, self.connections)
        )
        return [
            buckets[bisect_right(cumulative_counts, offset)][0]
            for offset in split_offsets
        ]

    def _write(self, table: str, df: DataFrame, mode: str, **options: str) -> None:
        writer = df.write.options(**self._source_options(table) | options)
        writers = self._writers or self.connections
        writer.save(format="jdbc", mode=mode, truncate="true", numPartitions=writers)

    def _execute(self, *statements: str) -> int:
        """Run statements in one transaction. Returns the last statement's affected row count."""
        with self._connection() as connection:
            connection.setAutoCommit(False)
            try:
                counts = [
                    connection.createStatement().executeUpdate(sql)
                    for sql in statements
                ]
                connection.commit()
            except Py4JJavaError:
                connection.rollback()
                raise
            return counts[-1]

    @contextmanager
    def _work_table(self, df: DataFrame, **options: str) -> Iterator[str]:
        """Load ``df`` into a new staging table, yield its name, and drop it on exit."""
        staging = _generate_unique_name()
        try:
            self.replace_rows(staging, df, **options)
            yield staging
        finally:
            try:
                self._execute(f"DROP TABLE {staging}")
            except Py4JJavaError:
                log.warning("the work table %s could not be dropped", staging)

    @contextmanager
    def _connection(self) -> Iterator[JavaObject]:
        java = self._spark._jvm.java
        properties = java.util.Properties()
        for name, value in self._options.items():
            properties.setProperty(name, value)
        connection = java.sql.DriverManager.getConnection(self._url, properties)
        try:
            yield connection
        finally:
            connection.close()


def _generate_unique_name() -> str:
    return f"nightkeep_{uuid.uuid4().hex[:16]}"


def _range_predicate(column: str, low: int, high: int) -> str:
    return f"{column} >= {int(low)} AND {column} <= {int(high)}"


@contextmanager
def embedded_database(spark: SparkSession) -> Iterator[Database]:
    """Yield a new embedded in-memory Derby database and drop it on exit. It opens no port.

    Executors in other processes cannot access it, so it only supports local sessions.
    """
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SETTINGS_PREFIX}url to a database that all executors can reach"
        )
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    url = f"jdbc:derby:memory:nightkeep_{uuid.uuid4().hex}"
    java.sql.DriverManager.getConnection(f"{url};create=true").close()
    try:
        yield Database(spark, url, connections=4, writers=1)
    finally:
        # Derby signals a successful drop by throwing an exception.
        with suppress(Py4JJavaError):
            java.sql.DriverManager.getConnection(f"{url};drop=true")
