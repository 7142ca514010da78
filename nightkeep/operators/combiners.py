"""Map-side combiners that reduce key skew before a streaming shuffle.

Streaming deduplication and joins have no partial aggregation or adaptive skew handling, so all
rows for a hot key would reach one task. These functions pre-aggregate each Arrow batch within its
input partition. This needs no shuffle or state, and group size is bounded by the batch size.
"""

from collections.abc import Iterator, Sequence

import pyarrow
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructField, StructType


def distinct(df: DataFrame) -> DataFrame:
    """Deduplicate a batch or streaming DataFrame, dropping most duplicates before the shuffle."""
    return (combine_by_key(df, df.columns) if df.isStreaming else df).dropDuplicates()


def combine_by_key(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate each Arrow batch and collect non-key columns into parallel arrays per ``key``."""
    key = list(key)
    value_columns = [name for name in df.columns if name not in key]
    array_fields = (
        StructField(name, ArrayType(df.schema[name].dataType)) for name in value_columns
    )
    schema = StructType([*(df.schema[name] for name in key), *array_fields])

    def combine(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        for batch in batches:
            table = (
                pyarrow.table(batch)
                .group_by(key + value_columns, use_threads=False)
                .aggregate([])
            )
            if value_columns:
                groups = table.group_by(key, use_threads=False)
                table = groups.aggregate([(name, "list") for name in value_columns])
            yield from table.rename_columns(key + value_columns).to_batches()

    return df.mapInArrow(combine, schema)
