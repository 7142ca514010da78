"""Corpus table access and the document conventions shared by all operators.

Operators read ``doc_id`` and ``text`` without assuming either is clean: null text is treated as
empty, and IDs may be null or duplicated. Results are joined back to source rows on ``doc_key``.
"""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nightkeep.operators.ranking import top_per_key
from nightkeep.sources.warehouse import snapshot_path


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table: ``documents``, ``labels``, ``pages`` or ``embeddings``."""
    return spark.read.parquet(snapshot_path(data_dir, table))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def select_texts(documents_df: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and ``text`` with nulls replaced by empty strings."""
    return documents_df.select(
        F.col("doc_id").cast("long"), text_or_empty().alias("text")
    )


def doc_key() -> Column:
    """Build a non-null join key from the document ID and a hash of its text."""
    return F.concat_ws(
        ":", F.col("doc_id").cast("long"), F.xxhash64(text_or_empty())
    ).alias("doc_key")


def filter_by_doc_keys(documents_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one row of ``documents_df``, with all columns, per ``doc_key`` in ``keys_df``."""
    keyed_df = documents_df.select(doc_key(), F.struct("*").alias("row"))
    tiebreaker = F.to_json(F.col("row").dropFields("text"))
    deduped_df = top_per_key(keyed_df, "doc_key", [tiebreaker], 1)
    return deduped_df.join(keys_df.select("doc_key"), "doc_key", "left_semi").select(
        "row.*"
    )


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = F.octet_length(text) == F.length(text)
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(is_ascii, F.lower(text)).otherwise(translated)
