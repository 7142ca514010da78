"""Pack documents into training sequences using best-fit decreasing bin packing.

Only documents longer than the context window are split, into full-window chunks and a remainder.
Chunks are hash-partitioned into pools, and Spark sorts each pool by descending length. A task then
streams over the chunks and assigns each to the open sequence with the smallest sufficient capacity.
Pool size has little effect on padding once a pool holds a few thousand chunks.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nightkeep.llm.batches import Columns, columns_by_name, map_partitions
from nightkeep.llm.tokenizing import TOKEN_ID_DTYPE, tokenize

DOCUMENTS_PER_POOL = 4096
SEQUENCES_PER_POOL = 1 << 32
PIECE_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
    "ids binary"
)


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str,
    *,
    window: int,
    end_id: int,
    documents_per_pool: int = DOCUMENTS_PER_POOL,
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and ``pack`` the token ids.

    Null or empty text produces one chunk containing only ``end_id``. Extra columns are ignored.
    """
    pools = max(1, -(-documents.count() // documents_per_pool))
    return pack(tokenize(documents, tokenizer_path, end_id), window, pools)


def pack(tokenized: DataFrame, window: int, pools: int) -> DataFrame:
    """Split ``ids`` into chunks and return one row per chunk with its ``sequence_id`` and ``offset``.

    ``start`` is the chunk's token offset in its document, and ``doc_tokens`` is the document's token
    count. Duplicate rows and rows with a null ``doc_id`` are packed too; rows without token ids and
    empty inputs produce no chunks. Length ties are broken by ``doc_id``. The result is independent
    of input partitioning, so task retries are deterministic. Sequence ids are unique but not
    consecutive.
    """
    if window < 1 or pools < 1:
        raise ValueError("window and pools must be positive")
    n_partitions = min(
        pools, int(tokenized.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    sorted_chunks = (
        _chunk_documents(tokenized, window)
        .withColumn("pool", F.pmod(F.xxhash64("doc_id", "start", "ids"), F.lit(pools)))
        .repartitionById(n_partitions, F.col("pool").cast("int"))
        .sortWithinPartitions(
            "pool", F.desc("length"), "doc_id", "start", "doc_tokens", "ids"
        )
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        current_pool = windows = None
        for batch in batches:
            placements = []
            for pool, length in zip(
                batch["pool"].to_pylist(), batch["length"].to_pylist()
            ):
                if pool != current_pool:
                    current_pool = pool
                    windows = OpenWindows(window, pool * SEQUENCES_PER_POOL)
                placements.append(windows.place(length))
            sequence_ids, offsets = zip(*placements)
            yield {
                **columns_by_name(batch),
                "sequence_id": sequence_ids,
                "offset": offsets,
            }

    return map_partitions(sorted_chunks, pack_partition, PIECE_SCHEMA)


def assemble_sequences(chunks: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``n_tokens`` (excluding padding) and ``ids``.

    A sequence is padded to ``window`` tokens unless its length is a power of two.
    """
    sequences = chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.expr("listagg(ids) WITHIN GROUP (ORDER BY offset)").alias("ids"),
    )
    pad_bytes = F.lit(pad_id.to_bytes(TOKEN_ID_DTYPE.itemsize, "little"))
    padded_ids = F.rpad("ids", window * TOKEN_ID_DTYPE.itemsize, pad_bytes)
    return sequences.withColumn(
        "ids", F.when(F.bit_count("n_tokens") == 1, F.col("ids")).otherwise(padded_ids)
    )


class OpenWindows:
    """A segment tree of one pool's partially filled sequences, indexed by remaining capacity.

    A leaf stores its own index if some sequence has exactly that capacity left, and 0 otherwise. An
    internal node stores the maximum of its subtree, so a single descent finds the best fit.
    """

    def __init__(self, window: int, first_id: int) -> None:
        self._window = window
        self._next_id = first_id
        self._leaves = 1 << (window - 1).bit_length()
        self._most_room = [0] * (2 * self._leaves)
        self._with_room: dict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a chunk to the best-fit sequence or a new one; return ``(sequence_id, offset)``."""
        if self._most_room[1] >= length:
            capacity = self._least_room_for(length)
            sequence_id = self._with_room[capacity].pop()
            self._refresh(capacity)
        else:
            capacity = self._window
            sequence_id = self._next_id
            self._next_id += 1
        if capacity > length:
            self._with_room[capacity - length].append(sequence_id)
            self._refresh(capacity - length)
        return sequence_id, self._window - capacity

    def _least_room_for(self, length: int) -> int:
        node = 1
        while node < self._leaves:
            node = 2 * node if self._most_room[2 * node] >= length else 2 * node + 1
        return node - self._leaves

    def _refresh(self, capacity: int) -> None:
        tree = self._most_room
        node = self._leaves + capacity
        tree[node] = capacity if self._with_room[capacity] else 0
        while node := node // 2:
            tree[node] = max(tree[2 * node], tree[2 * node + 1])


def _chunk_documents(tokenized: DataFrame, window: int) -> DataFrame:
    non_empty_docs = tokenized.select(
        F.col("doc_id").cast("long"),
        (F.octet_length("ids") / TOKEN_ID_DTYPE.itemsize)
        .cast("long")
        .alias("doc_tokens"),
        "ids",
    ).filter("doc_tokens > 0")
    start = F.col("start")
    doc_tokens = F.col("doc_tokens")
    first_byte = (start * TOKEN_ID_DTYPE.itemsize + 1).cast("int")
    return non_empty_docs.withColumn(
        "start", F.explode(F.sequence(F.lit(0), doc_tokens - 1, F.lit(window)))
    ).withColumns(
        {
            "length": F.least(doc_tokens - start, F.lit(window)),
            "ids": F.substring("ids", first_byte, window * TOKEN_ID_DTYPE.itemsize),
        }
    )
