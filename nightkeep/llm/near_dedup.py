"""Cluster near duplicates with Order MinHash and banded alignment (see ``order_minhash``).

Texts with a matching sketch share a *bucket*. A cluster (``class`` in column names) is a connected
component of similar texts that share buckets. The result is the same as aligning every pair in
each bucket, but the pairs are never enumerated:

1. Texts with identical words are deduplicated.
2. Each text is aligned with the most central text of each of its buckets. This resolves a group of
   near-identical texts of any size in linear time.
3. Buckets that still span multiple clusters are split into tiles of bounded size, where bitmaps
   filter out dissimilar pairs with no false negatives. Only the remaining pairs are aligned. Before
   a bucket is split, texts that overlap too little with all other clusters combined (for example,
   in a single passage) are pruned.
"""

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from nightkeep.llm.batches import (
    Columns,
    from_binary,
    split_by_offsets,
    map_slices,
    to_binary,
)
from nightkeep.llm.corpus import doc_key, filter_by_doc_keys, select_texts
from nightkeep.llm.order_minhash import (
    ROUNDING_TOLERANCE,
    OrderMinHash,
    label_occurrences,
    parity_bitmap,
    parity_words,
)
from nightkeep.llm.words import hash_words, split_lowercase_words
from nightkeep.operators.graph import connected_components
from nightkeep.operators.joins import lookup, union_by_name
from nightkeep.sources.scratch import ScratchSpace, materialize, temporary_scratch

TILE_SIZE = 1024
# Words are only compared within a pair of texts, so 32 bits of each hash are enough.
WORD = np.dtype("<u4")
MEMBER_COLUMNS = ("uid", "component_id", "length", "parity")


def near_duplicates(
    documents: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size``, ``kept`` and ``doc_key`` for each row.

    ``class_id`` is the smallest ``doc_id`` in the cluster, and only that row is marked ``kept``
    (a single copy, if it is duplicated). A row with a null id is kept only if no row in its cluster
    has an id. Case and the amount of whitespace are ignored, so null, empty and blank texts form
    one cluster. A text shorter than a shingle matches only texts with identical words. Other
    columns are ignored; empty input yields no rows.
    """
    texts = select_texts(documents).select("doc_id", doc_key(), "text")
    with temporary_scratch(documents.sparkSession, "sketches") as scratch:
        sketches = scratch.save(_compute_sketches(texts, method))
        distinct_sketches = scratch.save(
            sketches.groupBy("digest")
            .agg(
                F.min("claim").alias("claim"),
                F.first("buckets").alias("buckets"),
                F.count("*").alias("copies"),
            )
            .select("*", "claim.uid")
        )
        candidates = scratch.save(_find_candidates(distinct_sketches, texts, method))
        clusters = _cluster_candidates(candidates, method, tile_size, scratch)

        clustered = distinct_sketches.join(clusters, "uid", "left").withColumn(
            "component_id", F.coalesce("component_id", "uid")
        )
        cluster_stats = clustered.groupBy("component_id").agg(
            F.min("claim").alias("best"), F.sum("copies").alias("class_size")
        )
        per_digest = lookup(clustered, cluster_stats, "component_id").select(
            "digest", "best", "class_size"
        )
        result = lookup(sketches, per_digest, "digest").select(
            "claim.doc_id",
            F.col("best.doc_id").alias("class_id"),
            "class_size",
            (F.col("claim.uid") == F.col("best.uid")).alias("kept"),
            "claim.doc_key",
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    documents: DataFrame, method: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Return the rows that ``near_duplicates`` marks as kept, with all their columns."""
    return filter_by_doc_keys(
        documents, near_duplicates(documents, method).filter("kept")
    )


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, offsets = hash_words(split_lowercase_words(texts))
    return hashes.astype(WORD), offsets


def _iter_shingles(words: pa.Array, method: OrderMinHash) -> Iterator[np.ndarray]:
    return map(method.shingles, split_by_offsets(*from_binary(words, WORD)))


def _compute_sketches(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Compute each row's word ``digest``, ``buckets`` and ``claim`` (sort key; lowest is kept)."""

    def sketch_texts(batch: pa.RecordBatch) -> Columns:
        words = split_by_offsets(*hash_words(split_lowercase_words(batch["text"])))
        return {
            "digest": [xxh3_128_digest(hashes.tobytes()) for hashes in words],
            "buckets": [method.sketch(method.shingles(hashes)) for hashes in words],
        }

    schema = "doc_id long, doc_key string, digest binary, buckets array<long>"
    uid = F.monotonically_increasing_id().alias("uid")
    sort_key = F.struct(F.isnull("doc_id").alias("lacks_id"), "doc_id", "doc_key", uid)
    return map_slices(texts, sketch_texts, schema).select(
        "digest", "buckets", sort_key.alias("claim")
    )


def _find_candidates(
    distinct_sketches: DataFrame, texts: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Return texts that share a bucket, with their shared ``buckets`` and comparison features.

    ``reach`` is the total size of a text's shared buckets. It measures centrality and is highest
    for the text that the others were copied from.
    """
    members = distinct_sketches.select("uid", F.explode("buckets").alias("bucket"))
    shared_buckets = members.groupBy("bucket").count().filter("count > 1")
    candidates = (
        lookup(members, shared_buckets, "bucket", "inner")
        .groupBy("uid")
        .agg(F.collect_list("bucket").alias("buckets"), F.sum("count").alias("reach"))
        .join(distinct_sketches.select("uid", "claim.doc_key"), "uid")
    )

    def compute_features(batch: pa.RecordBatch) -> Columns:
        words = to_binary(*_words(batch["text"]))
        shingles = list(_iter_shingles(words, method))
        return {
            "words": words,
            "length": [len(hashes) for hashes in shingles],
            "parity": [parity_bitmap(hashes) for hashes in shingles],
        }

    with_text = (
        texts.drop("doc_id").dropDuplicates(["doc_key"]).join(candidates, "doc_key")
    )
    schema = "uid long, reach long, buckets array<long>, length long, parity binary, words binary"
    return map_slices(with_text, compute_features, schema)


def _cluster_candidates(
    suspects: DataFrame, method: OrderMinHash, tile_size: int, scratch: ScratchSpace
) -> DataFrame:
    """Cluster the candidates and return the ``uid`` and ``component_id`` of each."""
    members = suspects.select("uid", "reach", F.explode("buckets").alias("bucket"))
    centres = members.groupBy("bucket").agg(
        F.max(F.struct("reach", "uid"))["uid"].alias("high")
    )
    centre_pairs = lookup(members, centres, "bucket").select(
        F.col("uid").alias("low"), "high"
    )
    edges = _similar(centre_pairs.filter("low != high").distinct(), suspects, method)
    clusters = connected_components(suspects.select("uid"), edges).drop(
        "component_size"
    )

    members = suspects.join(clusters, "uid").select(
        *MEMBER_COLUMNS, F.explode("buckets").alias("bucket")
    )
    # Skip two-member buckets: one member is the centre, so the pair has already been compared.
    unresolved = scratch.save(_find_unresolved_members(members).filter("n_members > 2"))
    is_large_bucket = F.col("n_members") > tile_size
    if not unresolved.filter(is_large_bucket).isEmpty():
        pruned = _prune_large_buckets(
            unresolved, is_large_bucket, suspects, method, scratch
        )
        unresolved = _find_unresolved_members(scratch.save(pruned))
    candidate_pairs = _generate_candidate_pairs(_tiles(unresolved, tile_size), method)
    edges, n_edges = scratch.save_counted(_similar(candidate_pairs, suspects, method))
    if not n_edges:
        return clusters
    cluster_edges = edges.selectExpr(
        "low_class AS low", "high_class AS high"
    ).distinct()
    cluster_vertices = cluster_edges.selectExpr(
        "explode(array(low, high)) AS uid"
    ).distinct()
    merged = connected_components(cluster_vertices, cluster_edges).selectExpr(
        "uid AS component_id", "component_id AS merged_id"
    )
    return lookup(clusters, merged, "component_id").select(
        "uid", F.coalesce("merged_id", "component_id").alias("component_id")
    )


def _similar(pairs: DataFrame, suspects: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the (``low``, ``high``) pairs whose texts align. ``high`` may be a skewed join key."""

    def align_pairs(batch: pa.RecordBatch) -> Columns:
        shingles = (
            _iter_shingles(batch[f"{side}_words"], method) for side in ("low", "high")
        )
        return {"similar": list(map(method.are_similar, *shingles))}

    schema = ", ".join([*(f"{name} long" for name in pairs.columns), "similar boolean"])
    # Join on the skewed key last: rows are wide by then, so Spark can size its skew splits.
    for side in ("low", "high"):
        pairs = lookup(
            pairs, suspects.select("uid", "words").toDF(side, f"{side}_words"), side
        )
    return map_slices(pairs, align_pairs, schema).filter("similar").drop("similar")


def _find_unresolved_members(members: DataFrame) -> DataFrame:
    """Return the members of buckets that span multiple clusters, with per-bucket statistics."""
    cluster_stats = members.groupBy("bucket", "component_id").agg(
        F.count("*").alias("count"), F.min("length").alias("shortest")
    )
    bucket_stats = cluster_stats.groupBy("bucket").agg(
        F.sum("count").alias("n_members"),
        F.max(F.struct("count", "component_id")).alias("largest"),
        F.min("shortest").alias("shortest"),
    )
    return lookup(
        members, bucket_stats.filter("n_members > largest.count"), "bucket", "inner"
    )


def _prune_large_buckets(
    unsettled: DataFrame,
    is_large_bucket: Column,
    suspects: DataFrame,
    method: OrderMinHash,
    scratch: ScratchSpace,
) -> DataFrame:
    """Drop members of large buckets that cannot be similar to any text in another cluster.

    A text's match count is bounded by the number of shingles that its cluster shares with other
    clusters in the large buckets.
    """

    def extract_shingles(batch: pa.RecordBatch) -> Columns:
        labelled = map(label_occurrences, _iter_shingles(batch["words"], method))
        return {"shingles": [hashes.view(np.int64) for hashes in labelled]}

    large_bucket_members = (
        unsettled.filter(is_large_bucket).select("uid", "component_id").distinct()
    )
    member_words = suspects.select("uid", "words").join(large_bucket_members, "uid")
    shingles = (
        map_slices(
            member_words, extract_shingles, "component_id long, shingles array<long>"
        )
        .select("component_id", F.explode("shingles").alias("shingle"))
        .distinct()
    )
    exclusive = (
        shingles.groupBy("shingle")
        .agg(
            F.min("component_id").alias("component_id"), F.count("*").alias("n_classes")
        )
        .filter("n_classes = 1")
    )
    signed = union_by_name(
        shingles.withColumn("sign", F.lit(1)), exclusive.withColumn("sign", F.lit(-1))
    )
    shared_counts = scratch.save(
        signed.groupBy("component_id").agg(F.sum("sign").alias("n_shared"))
    )
    min_other_length = F.greatest("shortest", method.similarity * F.col("length"))
    min_matches = (
        method.matched_share * (F.col("length") + min_other_length) - ROUNDING_TOLERANCE
    )
    is_candidate = ~is_large_bucket | (F.col("n_shared") >= min_matches)
    return (
        lookup(unsettled, shared_counts, "component_id")
        .filter(is_candidate)
        .select(*MEMBER_COLUMNS, "bucket")
    )


def _tiles(unsettled: DataFrame, tile_size: int) -> DataFrame:
    """Split each bucket into tiles pairing all its texts with those outside its largest cluster."""
    n_columns = F.ceil(F.col("n_members") / tile_size)
    n_rows = F.ceil((F.col("n_members") - F.col("largest.count")) / tile_size)
    row_index, column_index = (
        F.pmod(F.xxhash64("uid"), n) for n in (n_rows, n_columns)
    )
    is_outside_largest = F.col("component_id") != F.col("largest.component_id")

    def cell_id(row: Column, column: Column) -> Column:
        return row * n_columns + column

    column_cells = F.sequence(
        column_index, cell_id(n_rows - 1, column_index), n_columns
    )
    row_cells = F.sequence(
        cell_id(row_index, F.lit(0)), cell_id(row_index, n_columns - 1)
    )
    cells = F.when(
        is_outside_largest, F.array_union(column_cells, row_cells)
    ).otherwise(column_cells)
    member = F.struct(
        *MEMBER_COLUMNS,
        is_outside_largest.alias("is_outsider"),
        (is_outside_largest & (F.floor(F.col("cell") / n_columns) == row_index)).alias(
            "in_row"
        ),
        (F.col("cell") % n_columns == column_index).alias("in_column"),
    )
    exploded = unsettled.withColumn("cell", F.explode(cells))
    return (
        exploded.groupBy("bucket", "cell")
        .agg(F.collect_list(member).alias("tile"))
        .select("tile")
    )


def _generate_candidate_pairs(tiles: DataFrame, method: OrderMinHash) -> DataFrame:
    """Return the cross-cluster pairs that pass the length and parity bitmap filters."""

    def prefilter_tiles(batch: pa.RecordBatch) -> Columns:
        members = batch["tile"].flatten()
        fields = [column.to_numpy(zero_copy_only=False) for column in members.flatten()]
        records = np.rec.fromarrays(fields, names=members.type.names).view(np.ndarray)
        offsets = batch["tile"].offsets.to_numpy()
        unique_pairs = {
            p
            for tile in split_by_offsets(records, offsets - offsets[0])
            for p in _prefilter_tile_pairs(tile, method)
        }
        pairs = np.array(list(unique_pairs), np.int64).reshape(-1, 4)
        return dict(zip(("low", "low_class", "high", "high_class"), pairs.T))

    schema = "low long, low_class long, high long, high_class long"
    return map_slices(tiles, prefilter_tiles, schema).distinct()


def _prefilter_tile_pairs(
    tile: np.ndarray, method: OrderMinHash
) -> Iterator[tuple[int, int, int, int]]:
    column_members = tile[tile["in_column"]]
    uids, cluster_ids, lengths = (
        column_members[name].copy() for name in ("uid", "component_id", "length")
    )

    def xor_fold(parity: bytes, size: int) -> np.ndarray:
        return np.bitwise_xor.reduce(np.frombuffer(parity, np.uint64).reshape(-1, size))

    @cache
    def get_bitmaps(size: int) -> np.ndarray:
        folded = np.zeros((len(column_members), size), np.uint64)
        for index, parity in enumerate(column_members["parity"]):
            if len(parity) >= folded[index].nbytes:
                folded[index] = xor_fold(parity, size)
        return folded

    for uid, cluster_id, length, parity, *_ in tile[tile["in_row"]].tolist():
        min_matches = method.matches_needed(length, lengths)
        is_new_pair = (cluster_ids != cluster_id) & (
            ~column_members["is_outsider"] | (uids > uid)
        )
        indices = np.flatnonzero(
            is_new_pair & (np.minimum(length, lengths) >= min_matches)
        )
        if len(indices):
            size = parity_words(method.shortest_partner(length))
            hamming_distances = np.bitwise_count(
                get_bitmaps(size)[indices] ^ xor_fold(parity, size)
            ).sum(axis=1)
            for index in indices[
                hamming_distances <= (length + lengths - 2 * min_matches)[indices]
            ]:
                yield uid, cluster_id, uids[index], cluster_ids[index]
