"""Rank rows within a key without shuffling all rows for that key to a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightkeep.operators.joins import lookup
from nightkeep.sources.scratch import ScratchSpace


def top_per_key(
    df: DataFrame, key: str, order_by: Sequence[str | Column], top: int
) -> DataFrame:
    """Return the first ``top`` rows per key, numbered from 1 in ``place``.

    Each task keeps only its local top rows before the shuffle, which limits skew from hot keys.
    """
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= top)


def rank_per_key(
    df: DataFrame, key: str, order_by: Sequence[str | Column], scratch: ScratchSpace
) -> DataFrame:
    """Number the rows of each non-null key from 1 in ``rank``. Suited to a few very large groups.

    Rows are range-partitioned, sorted and saved with their position in each partition. A row's
    rank is its position within its key in that partition plus the key's row count in earlier ones.
    """
    indexed = scratch.save(
        df.repartitionByRange(key, *order_by)
        .sortWithinPartitions(key, *order_by)
        .withColumns(
            {"_part": F.spark_partition_id(), "_nth": F.monotonically_increasing_id()}
        )
    )
    cumulative_count = F.sum("_size").over(Window.partitionBy(key).orderBy("_part"))
    offsets = (
        indexed.groupBy(key, "_part")
        .agg(F.count("*").alias("_size"), F.max("_nth").alias("_last"))
        .select(key, "_part", (cumulative_count - F.col("_last")).alias("_offset"))
    )
    ranked = lookup(indexed, offsets, [key, "_part"]).withColumn(
        "rank", F.expr("_nth + _offset")
    )
    return ranked.drop("_part", "_nth", "_offset")
