"""Partition sizing by row count, for jobs that group or sort about as many rows as they read.

Spark splits scans by compressed size and shuffles into a fixed number of partitions. Narrow rows
are many times larger in memory, so a single task can need gigabytes. This module scales the task
count with the row count instead. Unlike ``repartition``, this also applies to scans, and it
preserves the partial aggregation that shrinks a hot key before the shuffle.
"""

import math

from pyspark.sql import DataFrame, SparkSession

from nightkeep.operators.joins import union_by_name
from nightkeep.sources.warehouse import Warehouse

ROWS_PER_TASK = 1_000_000


def get_sized_session(spark: SparkSession, n_rows: float) -> SparkSession:
    """Return a session that scans and shuffles ``n_rows`` with about ``ROWS_PER_TASK`` per task.

    Returns ``spark`` itself if it has enough parallelism. Otherwise returns a copy, so that other
    jobs keep their settings; use ``Scratch.adopt`` to move a result back to the original session.
    """
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if n_tasks <= min(shuffle_partitions, spark.sparkContext.defaultParallelism):
        return spark
    session = spark.newSession()
    for name in spark.conf.getAll:
        if session.conf.get(name, None) != (value := spark.conf.get(name)):
            session.conf.set(name, value)
    session.conf.set("spark.sql.files.minPartitionNum", n_tasks)
    session.conf.set("spark.sql.shuffle.partitions", n_tasks)
    # AQE coalescing also uses compressed size, and does not account for join fan-out.
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return session


def read_sized_tables(warehouse: Warehouse, *names: str) -> dict[str, DataFrame]:
    """Read tables like ``Warehouse.read_many``, in a session sized for their total row count."""
    tables = warehouse.read_many(*names)
    n_rows = union_by_name(*(df.select() for df in tables.values())).count()
    session = get_sized_session(warehouse.spark, n_rows)
    if session is warehouse.spark:
        return tables
    return Warehouse(session, warehouse.data_dir, warehouse.output_dir).read_many(
        *names
    )
