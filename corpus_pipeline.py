"""Pipeline that converts raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the data directory. Every
stage except the last preserves its input columns.
"""

from pyspark.sql import DataFrame, SparkSession

from nightkeep.llm.corpus import read_corpus_table
from nightkeep.llm.exact_dedup import drop_exact_duplicates
from nightkeep.llm.near_dedup import drop_near_duplicates
from nightkeep.llm.quality import co_train
from nightkeep.llm.queries import DEDUP_KEEP_POLICY, build_packed_pieces
from nightkeep.llm.secret_scan import redact_secrets
from nightkeep.sources.scratch import materialize


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the co-trained classifier, including null and blank texts."""
    return co_train(docs, read_corpus_table(spark, sf_dir, "labels")).keep(docs)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest ID."""
    return drop_exact_duplicates(docs, keep=DEDUP_KEEP_POLICY)


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest ID in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets. No rows are dropped, and rows without secrets are unchanged."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and return its chunks with their token IDs and sequence positions."""
    return build_packed_pieces(docs)


STAGES = [
    ("quality", keep_good),
    ("exact_dedup", keep_one_copy),
    ("near_dedup", keep_one_near_copy),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, each result stored under ``spark.checkpoint.dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
