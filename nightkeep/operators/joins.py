"""Skew-tolerant helpers for combining DataFrames by key.

When only aggregates are needed, operators call ``union_by_name`` and group once, so partial
aggregation reduces hot keys before the shuffle. When rows must be preserved, they use ``lookup``.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPLITS_PER_CORE = 4


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    rows: DataFrame, per_key: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a table with one or a few rows per key.

    Null keys never match. Adaptive query execution splits a skewed partition only if both join
    sides come directly from a shuffle, which an aggregate already partitioned by the key does not.
    Null-safe equality forces a separate shuffle of the lookup side, enabling the split.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_matched_{key}" for key in keys}
    has_key = " AND ".join(f"`{key}` IS NOT NULL" for key in keys)
    lookup_table = per_key.filter(has_key).withColumnsRenamed(key_aliases)
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(lookup_table, conditions, how).drop(*key_aliases.values())


def prevent_broadcast(rows: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that ``rows`` is shuffled regardless of its estimated size.

    Spark chooses a broadcast by compressed size. IDs, ranks and small counts compress so well that
    a table under the threshold can take hundreds of megabytes once collected and hashed.
    """
    return rows.hint("merge")


def flag_not_in(
    rows: DataFrame, key: str, values: DataFrame, flag_col: str
) -> DataFrame:
    """Add the boolean column ``flag_col``, true where SQL's ``key NOT IN (values)`` holds.

    ``values`` has one column. If it is empty, every row is flagged, even those with a null key.
    If it contains a null, no row is flagged. Spark's own ``NOT IN`` broadcasts the values
    regardless of size; this uses a regular join and a scalar subquery instead.
    """
    values = values.toDF(key)
    has_null = values.agg(F.bool_or(F.col(key).isNull())).scalar()
    joined = lookup(rows, values.distinct().withColumn(flag_col, F.lit(False)), key)
    is_unmatched = F.col(key).isNotNull() & F.col(flag_col).isNull()
    return joined.withColumn(flag_col, has_null.isNull() | (~has_null & is_unmatched))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Rebalance a scan before expensive per-row work if it is too small to keep all cores busy.

    A scan with many splits per core is already balanced and is not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = rows.rdd.getNumPartitions() < SPLITS_PER_CORE * cores
    return rows.hint("rebalance") if is_small else rows
