"""Cosine nearest-neighbour search using one-bit quantization (Gao and Long, SIGMOD 2024).

Each unit vector is randomly rotated and quantized to the sign of each coordinate. Together with one
scalar, the cosine between the vector and its code, this gives an unbiased estimate of the inner
product with any query, plus an error bound. The exact cosine is computed only for vectors whose
upper bound is at least the lowest exact score among the query's top candidates.

Each query block is compared with each index block in a task of bounded size, which emits only its
top k results per query. Nothing is broadcast, and rows are hash-partitioned into blocks by id, so
large groups of identical vectors do not cause skew.
"""

import math
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.llm.batches import Columns, from_binary, map_slices
from nightkeep.operators.ranking import top_per_key
from nightkeep.sources.scratch import materialize

BLOCK_VALUES = 1 << 24
MIN_BLOCK_ROWS = 2048
QUERIES_PER_MATMUL = 128


@dataclass(frozen=True)
class BinaryQuantizer:
    """Quantizer that encodes vectors as sign bits after a random rotation.

    A code has one bit per dimension, but at least ``min_bits``: short vectors are zero-padded
    before rotation, which tightens the error bound. ``margin`` is the bound in standard errors.
    """

    min_bits: int = 256
    margin: float = 2.5
    seed: int = 0

    def rotate(self, vectors: np.ndarray) -> np.ndarray:
        """Normalize the vectors to unit length and apply the random rotation."""
        dimensions = vectors.shape[1]
        bits = 64 * -(-max(dimensions, self.min_bits) // 64)
        return (vectors / _norms(vectors)[:, None]) @ _random_rotation(
            dimensions, bits, self.seed
        )

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's packed sign bits and its cosine similarity to that code."""
        rotated = self.rotate(vectors)
        alignment = np.abs(rotated).sum(axis=1) / np.sqrt(rotated.shape[1])
        return np.packbits(rotated > 0, axis=1), alignment

    def estimators(
        self, codes: np.ndarray, alignment: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the estimator matrix and the error bound for each row.

        The dot product of a row with a rotated query estimates the cosine similarity.
        """
        signs = 2 * np.unpackbits(codes, axis=1).astype(np.float32) - 1
        bits = signs.shape[1]
        signs /= (np.sqrt(bits) * alignment)[:, None]
        return signs, self.margin * np.sqrt(
            np.maximum(alignment**-2 - 1, 0) / (bits - 1)
        )


def build_index(
    vectors: DataFrame, quantizer: BinaryQuantizer = BinaryQuantizer()
) -> DataFrame:
    """Return each valid vector with its quantized ``code`` and ``alignment``."""

    def encode_vectors(batch: pa.RecordBatch) -> Columns:
        packed = np.empty(len(batch), object)
        alignment = np.empty(len(batch))
        dimensions = batch["dimensions"].to_numpy()
        for size in np.unique(dimensions):
            rows = np.flatnonzero(dimensions == size)
            codes, alignment[rows] = quantizer.encode(
                _to_scaled_matrix(batch["embedding"].take(rows))
            )
            packed[rows] = np.array([code.tobytes() for code in codes], object)
        return {"code": packed, "alignment": alignment}

    valid_vectors = _filter_valid_vectors(vectors)
    schema = (
        f"{valid_vectors.schema.toNullable().toDDL()}, code binary, alignment double"
    )
    return map_slices(valid_vectors, encode_vectors, schema)


def nearest_neighbours(
    queries: DataFrame,
    vectors: DataFrame,
    top_k: int,
    quantizer: BinaryQuantizer = BinaryQuantizer(),
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Index ``vectors`` and ``search`` them. Both inputs need ``vec_id`` and ``embedding``."""
    index = materialize(build_index(vectors, quantizer), "vector-index")
    return search(queries, index, top_k, quantizer, block_values)


def search(
    queries: DataFrame,
    index: DataFrame,
    top_k: int,
    quantizer: BinaryQuantizer = BinaryQuantizer(),
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return the ``top_k`` nearest neighbours of each query.

    The output has ``query_id``, ``rank``, ``vec_id`` and the exact cosine ``score``. Ties are
    broken by the smaller id, and a query never matches its own id. ``quantizer`` must match the one
    used to build the index. A block holds at most about ``block_values`` coordinates.

    Rows with a null id are dropped, as are vectors that are null, empty, all zero or contain a null
    or non-finite value. Only vectors of the same dimension are compared. Duplicate rows count once;
    different vectors with the same id are separate candidates, but share one result list when used
    as queries. Other columns are ignored.
    """
    if top_k < 1:
        raise ValueError("top must be positive")
    queries = _filter_valid_vectors(queries)
    n_vectors, max_dimensions = index.agg(
        F.count("*"), F.zeroifnull(F.max("dimensions"))
    ).first()
    # Each side is replicated once per block of the other, so use the largest blocks that fit in a
    # task, unless that would leave cores idle.
    block_rows = max(1, block_values // max(max_dimensions, quantizer.min_bits))
    cores = min(
        index.sparkSession.sparkContext.defaultParallelism, n_vectors // MIN_BLOCK_ROWS
    )
    n_query_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_index_blocks = max(1, math.ceil(n_vectors / block_rows), cores // n_query_blocks)

    def assign_tiles(
        df: DataFrame, block_col: str, n_blocks: int, other_col: str, n_other: int
    ) -> DataFrame:
        df = df.withColumn(
            block_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
        )
        return df.withColumn(
            other_col, F.explode(F.sequence(F.lit(0), F.lit(n_other - 1)))
        )

    def search_tile(query_block: pa.Table, index_block: pa.Table) -> pa.Table:
        matches = (
            _search_block(query_block, index_block, top_k, quantizer)
            if len(query_block) and len(index_block)
            else []
        )
        rows = np.array(
            matches, [("query_id", np.int64), ("vec_id", np.int64), ("score", float)]
        )
        return pa.table({name: rows[name] for name in rows.dtype.names})

    tile_keys = ("dimensions", "query_block", "index_block")
    query_blocks = assign_tiles(
        queries, "query_block", n_query_blocks, "index_block", n_index_blocks
    )
    index_blocks = assign_tiles(
        index, "index_block", n_index_blocks, "query_block", n_query_blocks
    )
    candidates = (
        query_blocks.groupBy(*tile_keys)
        .cogroup(index_blocks.groupBy(*tile_keys))
        .applyInArrow(search_tile, "query_id long, vec_id long, score double")
    )
    top_matches = top_per_key(
        candidates, "query_id", [F.desc("score"), "vec_id"], top_k
    )
    return top_matches.select(
        "query_id", F.col("place").alias("rank"), "vec_id", "score"
    )


def _search_block(
    query_block: pa.Table, index_block: pa.Table, top_k: int, quantizer: BinaryQuantizer
) -> list[tuple[int, int, float]]:
    ids = index_block["vec_id"].to_numpy()
    vectors = _to_scaled_matrix(index_block["embedding"].combine_chunks())
    packed = from_binary(index_block["code"].combine_chunks(), np.uint8)[0].reshape(
        len(index_block), -1
    )
    estimators, error_bounds = quantizer.estimators(
        packed, index_block["alignment"].to_numpy()
    )
    norms = _norms(vectors)

    def cosine_similarity(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        # Unlike a matrix product, row-wise sums give identical vectors exactly the same score.
        return (vectors[rows] * query).sum(axis=1) / (norms[rows] * _norms(query))

    matches = []
    for batch in query_block.to_batches(QUERIES_PER_MATMUL):
        queries = _to_scaled_matrix(batch["embedding"])
        upper_bounds = quantizer.rotate(queries).astype(np.float32) @ estimators.T
        upper_bounds += error_bounds.astype(np.float32)
        for query_id, query, upper_bound in zip(
            batch["vec_id"].to_pylist(), queries, upper_bounds
        ):
            is_candidate = ids != query_id
            if np.count_nonzero(is_candidate) > top_k:
                upper_bound[~is_candidate] = -np.inf
                top_candidates = np.argpartition(upper_bound, -top_k)[-top_k:]
                upper_bound[top_candidates] = np.inf
                is_candidate = (
                    upper_bound >= cosine_similarity(query, top_candidates).min()
                )
            rows = np.flatnonzero(is_candidate)
            scores = cosine_similarity(query, rows)
            top_indices = np.lexsort((ids[rows], -scores))[:top_k]
            matches += [
                (query_id, *pair)
                for pair in zip(ids[rows[top_indices]], scores[top_indices])
            ]
    return matches


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    def is_finite(value: Column) -> Column:
        return value.isNotNull() & (F.abs(value) < float("inf"))

    is_valid = F.forall("embedding", is_finite) & F.exists(
        "embedding", lambda value: value != 0
    )
    df = vectors.select(F.col("vec_id").cast("long"), "embedding")
    valid_vectors = df.filter(F.col("vec_id").isNotNull() & is_valid).distinct()
    return valid_vectors.withColumn("dimensions", F.size("embedding"))


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two so no square overflows."""
    values = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors * vectors).sum(axis=-1))


@lru_cache(maxsize=4)
def _random_rotation(dimensions: int, bits: int, seed: int) -> np.ndarray:
    """Return the first ``dimensions`` rows of a uniformly random ``bits`` x ``bits`` rotation."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dimensions)))
    return (q * np.sign(np.diag(r))).T
