"""Row-level change metrics for table updates."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

_OLD_VALUES = "_stored"
_DIGEST_LENGTH = 64


def hash_long_texts(df: DataFrame) -> DataFrame:
    """Replace long strings with their SHA-256 hash to reduce shuffle size when comparing rows."""

    def hash_if_long(index: int, name: str, dtype: str) -> Column:
        value = df[index]
        if dtype != "string":
            return value
        is_long = F.octet_length(value) >= _DIGEST_LENGTH
        return F.when(is_long, F.sha2(value, 256)).otherwise(value).alias(name)

    return df.select(
        *(hash_if_long(index, *column) for index, column in enumerate(df.dtypes))
    )


def compare_tables(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return a single row with ``rows_before``, ``rows_after`` and ``rows_changed``.

    Changed rows are those in ``after EXCEPT ALL before``: duplicates count and comparison is
    null-safe. Removed rows and columns are not changes. Each table is scanned and shuffled once.
    """
    before = before.drop(*set(before.columns) - set(after.columns))
    aliases = [f"c{index}" for index in range(len(before.columns))]
    combined = before.withColumn("_is_after", F.lit(False)).unionByName(
        after.withColumn("_is_after", F.lit(True))
    )
    row_counts = (
        hash_long_texts(combined.toDF(*aliases, "is_after"))
        .groupBy(*aliases)
        .agg(
            F.count_if(~F.col("is_after")).alias("old"),
            F.count_if("is_after").alias("new"),
        )
    )
    return row_counts.selectExpr(
        "coalesce(sum(old), 0) AS rows_before",
        "coalesce(sum(new), 0) AS rows_after",
        "coalesce(sum(greatest(new - old, 0)), 0) AS rows_changed",
    )


class TrackedUpdate:
    """A table update that collects row-level change metrics without an extra shuffle.

    ``column_groups`` maps metric names to columns that ``update`` may assign. Each row carries
    their old values in a struct, which is null for inserted rows. The metrics are ``rows_before``,
    ``rows_after``, ``rows_added``, ``rows_changed`` and a changed-row count for each group.
    """

    def __init__(
        self,
        before: DataFrame,
        update: Callable[[DataFrame], DataFrame],
        column_groups: Mapping[str, Sequence[str]],
    ) -> None:
        self._watched = column_groups
        self._columns = [column for group in column_groups.values() for column in group]
        self._rows = update(before.withColumn(_OLD_VALUES, F.struct(*self._columns)))

    def counts(self) -> DataFrame:
        """Return only the metrics, as a single row. Untracked columns are pruned from the scan."""
        return self._rows.agg(*self._metrics())

    def observed(self, observation: Observation) -> DataFrame:
        """Return the updated table. Writing it records the metrics in ``observation``."""
        return self._rows.observe(observation, *self._metrics()).drop(_OLD_VALUES)

    def _metrics(self) -> list[Column]:
        def any_changed(columns: Sequence[str]) -> str:
            return " OR ".join(
                f"{name} IS DISTINCT FROM {_OLD_VALUES}.{name}" for name in columns
            )

        conditions = {
            "rows_before": f"{_OLD_VALUES} IS NOT NULL",
            "rows_after": "true",
            "rows_added": f"{_OLD_VALUES} IS NULL",
            "rows_changed": f"{_OLD_VALUES} IS NULL OR {any_changed(self._columns)}",
        }
        for name, group in self._watched.items():
            conditions[name] = f"{_OLD_VALUES} IS NOT NULL AND ({any_changed(group)})"
        return [
            F.expr(f"count_if({condition})").alias(name)
            for name, condition in conditions.items()
        ]
