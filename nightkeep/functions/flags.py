"""Helpers for the app's Y/N flags, ``del_yn`` and ``sale_yn``, which use exact comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F

YES = "Y"
NO = "N"


def is_not_deleted() -> Column:
    """Check that a row is not soft-deleted. Null, ``'n'`` and ``'N '`` do not count as active."""
    return F.col("del_yn") == NO


def is_no_variant(flag: Column) -> Column:
    """Check whether a flag differs from ``'N'``, but only by case or trailing spaces."""
    return F.coalesce((flag != NO) & flag.rlike(r"\A[Nn] *\z"), F.lit(False))
