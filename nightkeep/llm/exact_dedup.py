"""Exact deduplication via a tree merge of sorted digest runs, using only built-in functions.

Each input partition becomes a *run*: its sorted distinct digests, each with a count and a preferred
row. Each round merges the runs whose IDs differ only in their last base-``fan_in`` digit, as in a
binomial tree. A merged run is partitioned into ``fan_in`` times as many digest ranges as before,
so no task holds more than one partition's worth of data, even at the root. A digest appears at
most ``fan_in`` times per merge, regardless of how many duplicates its text has.

At every level, entries merge only if their SHA-256, length and a second, independent hash match.
The full texts in each resulting group are then compared to rule out hash collisions.
"""

from collections.abc import Callable
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.llm.corpus import ascii_lower, doc_key, filter_by_doc_keys, select_texts
from nightkeep.operators.joins import lookup
from nightkeep.sources.scratch import materialize, temporary_scratch

FAN_IN = 8
PREFIX_BYTES = 4
ENTRY_COLUMNS = ("digest", "n_bytes", "checksum")


def exact_duplicates(
    documents_df: DataFrame,
    *,
    normalize: Callable[[Column], Column] = ascii_lower,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = FAN_IN,
    compare_texts: bool = True,
) -> DataFrame:
    """Group rows whose texts are equal after ``normalize``, and mark one row per group to keep.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` (binary SHA-256 of the
    normalized text) and ``doc_key`` for each input row. Null text is treated as empty. ``keep``
    selects the smallest or largest ID, with null IDs ranked last; only one copy of a repeated row
    is kept. Other columns are ignored, and empty input returns an empty result. If
    ``compare_texts`` is false, the hash collision check is skipped and no text is shuffled.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    texts = select_texts(documents_df).select("doc_id", doc_key(), "text")
    normalized_text = normalize(F.col("text"))
    # Bitwise NOT reverses the ID order without risk of overflow.
    rank = F.col("doc_id") if keep == "smallest" else F.bitwise_not("doc_id")
    sort_key = F.struct(
        F.isnull("doc_id").alias("lacks_id"),
        rank.alias("rank"),
        "doc_key",
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
    )
    with temporary_scratch(documents_df.sparkSession, "digests") as scratch:
        hashed_df = scratch.save(
            texts.withColumn("text", normalized_text).select(
                F.spark_partition_id().alias("run"),
                sort_key.alias("claim"),
                *_hashes(F.col("text")),
            )
        )
        runs_df = _merge(
            hashed_df.withColumns({"best": F.col("claim"), "group_size": F.lit(1)}),
            "run",
        )
        n_runs = hashed_df.agg(F.zeroifnull(F.max("run")) + 1).first()[0]
        merged_df = _merge_tree(runs_df, n_runs, fan_in)
        # Join back through the runs to avoid skew: large groups stay split by input partition.
        run_groups_df = runs_df.select("run", *ENTRY_COLUMNS).join(
            merged_df, list(ENTRY_COLUMNS)
        )
        groups_df = materialize(
            hashed_df.join(run_groups_df, ["run", *ENTRY_COLUMNS]), "exact-duplicates"
        )
    if compare_texts:
        groups_df = _resolve_hash_collisions(
            groups_df, texts.drop("doc_id"), normalized_text
        )
    return groups_df.select(
        "claim.doc_id",
        F.col("best.doc_id").alias("keep_id"),
        "group_size",
        (F.col("claim.row") == F.col("best.row")).alias("kept"),
        "digest",
        "claim.doc_key",
    )


def drop_exact_duplicates(documents_df: DataFrame, **options: object) -> DataFrame:
    """Return the rows that ``exact_duplicates`` keeps, preserving all input columns."""
    return filter_by_doc_keys(
        documents_df, exact_duplicates(documents_df, **options).filter("kept")
    )


def _hashes(text: Column) -> list[Column]:
    values = (F.unhex(F.sha2(text, 256)), F.octet_length(text), F.xxhash64(text))
    return [value.alias(name) for value, name in zip(values, ENTRY_COLUMNS)]


def _merge_tree(runs_df: DataFrame, n_runs: int, fan_in: int) -> DataFrame:
    prefix = F.conv(F.hex(F.substring("digest", 1, PREFIX_BYTES)), 16, 10).cast("long")
    n_merged = 1
    while n_merged < n_runs:
        n_merged *= fan_in
        keyed_df = runs_df.withColumns(
            {
                "run": F.floor(F.col("run") / fan_in),
                "range": F.shiftright(prefix * n_merged, 8 * PREFIX_BYTES),
            }
        )
        runs_df = _merge(keyed_df.repartition("run", "range"), "run", "range")
    return runs_df.select(*ENTRY_COLUMNS, "best", "group_size")


def _merge(entries_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Merge matching entries, keeping the minimum ``best``. The struct forces a sort aggregate."""
    return entries_df.groupBy(*partition_cols, *ENTRY_COLUMNS).agg(
        F.min("best").alias("best"), F.sum("group_size").alias("group_size")
    )


def _resolve_hash_collisions(
    groups_df: DataFrame, texts: DataFrame, normalized_text: Column
) -> DataFrame:
    """Verify that each group has one distinct text, and regroup by text if hashes collided."""
    duplicates_df = groups_df.filter("group_size > 1").withColumn(
        "doc_key", F.col("claim.doc_key")
    )
    group_lookup_df = duplicates_df.select(
        "doc_key", F.col("best.row").alias("group")
    ).distinct()
    group_texts_df = lookup(texts, group_lookup_df, "doc_key", "inner").withColumn(
        "text", normalized_text
    )
    text_counts_df = group_texts_df.groupBy("group").agg(
        F.count_distinct("text").alias("n_texts")
    )
    if text_counts_df.filter("n_texts > 1").isEmpty():
        return groups_df
    text_lookup_df = group_texts_df.select("doc_key", "text").distinct()
    duplicates_df = lookup(
        duplicates_df.drop("best", "group_size"), text_lookup_df, "doc_key"
    )
    text_stats_df = duplicates_df.groupBy("text").agg(
        F.min("claim").alias("best"), F.count("*").alias("group_size")
    )
    regrouped_df = lookup(duplicates_df, text_stats_df, "text").select(
        groups_df.columns
    )
    return groups_df.filter("group_size = 1").union(regrouped_df)
