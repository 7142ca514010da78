"""Read and write a tokenized corpus as bit-packed binary files, in ascending ``doc_id`` order::

    shards/*.tokens   token ids in the ``bit_packing`` format
    documents/        Parquet: each document's shard, offset within the shard and token count
    manifest/         Parquet, written last: each shard and its global token offset

Tasks write their shards in parallel. Each task attempt uses unique file names, and only the
attempt that Spark commits is listed, so a lost executor leaves at most unreferenced files.
The directory must be accessible to PyArrow: a shared mount, HDFS or an object store.
"""

import json
import uuid
from collections.abc import Iterator
from itertools import chain, count, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightkeep.llm.batches import (
    Columns,
    lengths_to_offsets,
    columns_by_name,
    map_partitions,
    to_binary,
)
from nightkeep.llm.bit_packing import ShardReader, ShardWriter, required_bit_width
from nightkeep.llm.corpus import select_texts
from nightkeep.llm.tokenizing import library_encoder, broadcast_tokenizer
from nightkeep.sources.folders import Folder

SHARD_IDS = 1 << 27
IDS_PER_READ = 1 << 20
INDEX_SCHEMA = "doc_id long, shard string, position long, n_tokens long"


def write_token_files(
    documents: DataFrame,
    tokenizer_path: str,
    output_dir: str,
    *,
    end_id: int,
    shard_ids: int = SHARD_IDS,
) -> None:
    """Tokenize each full text, append ``end_id`` and write the token ids to a new directory.

    A null or empty text produces only ``end_id``. Rows with a null ``doc_id`` sort first, and rows
    with a duplicate ``doc_id`` are all written, ordered by text. Other columns are ignored, and
    empty input produces no shards. A shard rolls over at a document boundary soon after it reaches
    ``shard_ids`` tokens.
    """
    spark = documents.sparkSession
    corpus_dir = Folder(spark, output_dir).uri
    definition = broadcast_tokenizer(spark, tokenizer_path)
    bit_width = required_bit_width(
        max(end_id, _max_token_id(json.loads(definition.value)))
    )

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filesystem, shard_dir = _resolve_shard_dir(corpus_dir)
        for seq_no, first_batch in zip(count(), batches):
            # File names sort in corpus order.
            name = f"{TaskContext.get().partitionId():08d}-{seq_no:06d}-{uuid.uuid4().hex}.tokens"
            filesystem.create_dir(shard_dir)
            with filesystem.open_output_stream(f"{shard_dir}/{name}") as stream:
                writer = ShardWriter(stream, bit_width)
                for batch in chain([first_batch], batches):
                    ids, offsets = library_encoder(definition.value).encode(
                        batch["text"], end_id
                    )
                    yield {
                        "doc_id": batch["doc_id"],
                        "shard": [name] * len(batch),
                        "position": writer.n_ids + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                    }
                    writer.append(ids)
                    if writer.n_ids >= shard_ids:
                        break
                writer.finish()

    sorted_texts = (
        select_texts(documents)
        .repartitionByRange("doc_id", F.substring("text", 1, 16))
        .sortWithinPartitions("doc_id", "text")
    )
    map_partitions(sorted_texts, write_shards, INDEX_SCHEMA).write.parquet(
        f"{corpus_dir}/documents"
    )
    # An unpartitioned window is safe here because there is only one row per shard.
    running_total = F.sum("n_ids").over(Window.orderBy("shard"))
    sizes = (
        _read_index(spark, corpus_dir)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("n_ids"))
    )
    manifest = sizes.withColumn("ids_before", running_total - F.col("n_ids"))
    manifest.write.parquet(f"{corpus_dir}/manifest")


def read_token_files(
    spark: SparkSession, corpus_dir: str, predicate: Column | None = None
) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids``.

    ``predicate`` may filter on the first three columns. Only the blocks that contain matching
    documents are read.
    """
    corpus_dir = Folder(spark, corpus_dir).uri
    manifest = spark.read.parquet(f"{corpus_dir}/manifest")
    index = _read_index(spark, corpus_dir).join(manifest, "shard")
    index = index.withColumn("start", F.col("ids_before") + F.col("position"))
    filtered_index = index if predicate is None else index.filter(predicate)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        filesystem, shard_dir = _resolve_shard_dir(corpus_dir)
        for chunk in chain.from_iterable(map(_coalesce_reads, batches)):
            offsets = lengths_to_offsets(chunk["n_tokens"].to_numpy())
            with filesystem.open_input_file(
                f"{shard_dir}/{chunk['shard'][0].as_py()}"
            ) as file:
                ids = ShardReader(file).read(
                    chunk["position"][0].as_py(), int(offsets[-1])
                )
            yield {**columns_by_name(chunk), "ids": to_binary(ids, offsets)}

    # The index is tiny compared with the token data, so derive parallelism from the shard count.
    n_tasks = max(1, manifest.count())
    sorted_index = filtered_index.repartitionByRange(
        n_tasks, "start"
    ).sortWithinPartitions("start")
    schema = "doc_id long, start long, n_tokens long, ids binary"
    return map_partitions(sorted_index, read_shards, schema)


def _coalesce_reads(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Group index rows into contiguous chunks that each need a single read of bounded size."""
    start, size, shard = (
        part[name].to_numpy() for name in ("start", "n_tokens", "ids_before")
    )
    is_boundary = (np.diff(start) != size[:-1]) | (np.diff(shard) != 0)
    split_points = (
        np.flatnonzero(is_boundary | (np.diff(start // IDS_PER_READ) != 0)) + 1
    )
    return (
        part[first:end]
        for first, end in pairwise([0, *split_points.tolist(), len(part)])
    )


def _read_index(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{corpus_dir}/documents")


def _resolve_shard_dir(corpus_dir: str) -> tuple[fs.FileSystem, str]:
    # Hadoop does not escape local paths, so PyArrow must not parse them as URIs.
    return fs.FileSystem.from_uri(f"{corpus_dir.removeprefix('file:')}/shards")


def _max_token_id(config: dict) -> int:
    vocabulary = config["model"]["vocab"]
    ids = vocabulary.values() if isinstance(vocabulary, dict) else [len(vocabulary) - 1]
    return max([*ids, *(token["id"] for token in config["added_tokens"])])
