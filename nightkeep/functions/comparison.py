"""String comparison modes for flags and codes."""

from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.functions.flags import NO, is_no_variant


class StringComparison(StrEnum):
    """Compare exactly, or ignore case and trailing spaces as many databases do by default."""

    EXACT = "exact"
    CASE_BLIND = "case_blind"

    def key(self, column: str) -> Column:
        """Return a comparison key shared by all strings that are equal in this mode."""
        return (
            F.col(column)
            if self is StringComparison.EXACT
            else F.lower(F.rtrim(column))
        )

    def with_plain_flags(self, df: DataFrame) -> DataFrame:
        """Normalize ``del_yn`` to ``'N'`` wherever it equals ``'N'`` in this mode."""
        if self is StringComparison.EXACT:
            return df
        flag = F.col("del_yn")
        return df.withColumn("del_yn", F.when(is_no_variant(flag), NO).otherwise(flag))
