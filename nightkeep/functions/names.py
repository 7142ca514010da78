"""Column expressions for product name matching."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_name(name: str | Column) -> Column:
    """Remove spaces and lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(name, string.ascii_uppercase + " ", string.ascii_lowercase)


def trigrams(name: str | Column) -> Column:
    """Return the distinct trigrams (three consecutive code points) in ``name``."""
    return F.array_distinct(F.regexp_extract_all(name, F.lit(r"(?s)(?=(...))."), 1))
