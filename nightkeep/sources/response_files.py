"""Read and write vendor responses as ``<folder>/run_id=<run>/<response_id>.json`` files."""

import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightkeep.sources.folders import Folder


def save_response_files(responses_df: DataFrame, path: str) -> int:
    """Write each non-empty body to its own file, byte for byte, and return the file count.

    Spark's text writer would append a newline, so executors write the files directly. Each file
    is written under a hidden temporary name and then renamed, making task retries idempotent.
    """
    output_folder = Folder(responses_df.sparkSession, path)
    output_folder.create()
    scheme, _, location = re.sub(r"^s3[an]:", "s3:", output_folder.uri).partition(":")
    target_uri = f"{scheme}:{quote(location, safe='/:@')}"

    def write_partition(
        batches: Iterator[pyarrow.RecordBatch],
    ) -> Iterator[pyarrow.RecordBatch]:
        fs, root = pyarrow.fs.FileSystem.from_uri(target_uri)
        created_dirs = set()
        for batch in batches:
            for run_id, response_id, body in zip(*batch.columns):
                run_dir = f"{root}/run_id={quote(run_id.as_py(), safe='')}"
                if run_dir not in created_dirs:
                    fs.create_dir(run_dir)
                    created_dirs.add(run_dir)
                temp_path = f"{run_dir}/_pending-{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(body.as_buffer())
                fs.move(temp_path, f"{run_dir}/{response_id}.json")
            yield pyarrow.record_batch({"n_files": [batch.num_rows]})

    bodies_df = responses_df.filter("body != ''").select(
        "run_id", "response_id", "body"
    )
    file_counts_df = bodies_df.mapInArrow(write_partition, "n_files long")
    return file_counts_df.agg(F.zeroifnull(F.sum("n_files"))).first()[0]


def read_response_files(spark: SparkSession, path: str) -> DataFrame:
    """Read response files as ``feed_responses`` rows, one per file regardless of line count.

    ``fetched_at`` is the file's modification time. Filtering on ``run_id`` prunes the scan to
    that run's files.
    """
    files_df = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    # The run ID is URL-encoded twice: once in the folder name and again in the file's URL.
    encoded_run_id = F.regexp_extract(
        "_metadata.file_path", r"/run_id=([^/]*)/[^/]+$", 1
    )
    return files_df.select(
        F.substring_index("_metadata.file_name", ".", 1)
        .cast("long")
        .alias("response_id"),
        F.url_decode(F.url_decode(encoded_run_id)).alias("run_id"),
        F.col("_metadata.file_modification_time")
        .cast("timestamp_ntz")
        .alias("fetched_at"),
        F.col("value").alias("body"),
    )
