"""SQL-style ``UPDATE`` for DataFrames, preserving all rows and any unassigned columns."""

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.operators.joins import lookup


class KeyedUpdate(NamedTuple):
    """Column assignments that may reference ``source``, which has at most one row per key."""

    source: DataFrame
    assignments: Mapping[str, Column]


def update_where(df: DataFrame, condition: Column, **assignments: Column) -> DataFrame:
    """Set columns on the rows where ``condition`` is true."""
    return df.withColumns(
        {
            name: F.when(condition, value).otherwise(F.col(name))
            for name, value in assignments.items()
        }
    )


def update_from(df: DataFrame, key: str, *updates: KeyedUpdate) -> DataFrame:
    """Apply all updates in one pass; a source's columns are null for rows with no matching key.

    The narrow sources are joined to each other first, so the wide table is shuffled at most once.
    """
    sources = reduce(
        lambda left, right: left.join(right, key, "full"),
        (update.source for update in updates),
    )
    assignments = {
        name: value for update in updates for name, value in update.assignments.items()
    }
    source_columns = [name for name in sources.columns if name != key]
    return lookup(df, sources, key).withColumns(assignments).drop(*source_columns)
