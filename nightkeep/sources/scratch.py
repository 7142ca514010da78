"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table truncates lineage, protects against executor loss and gives the planner
accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import pyarrow
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from nightkeep.sources.folders import NewFolder


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """An unused path under ``spark.checkpoint.dir``, which a cluster must set."""
    return _new_scratch_folder(spark, label).uri


def _new_scratch_folder(spark: SparkSession, label: str) -> NewFolder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="nightkeep-"))
        checkpoint_dir = sc.getCheckpointDir()
    return NewFolder(spark, checkpoint_dir, f"nightkeep-{label}-")


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new scratch folder and read it back. The folder is not cleaned up."""
    return ScratchSpace(df.sparkSession, label).save(df)


class ScratchSpace:
    """A dedicated folder for the intermediate tables of one computation."""

    def __init__(self, spark: SparkSession, label: str) -> None:
        self._spark = spark
        self.folder = _new_scratch_folder(spark, label)
        self.path = self.folder.uri

    def save(self, df: DataFrame) -> DataFrame:
        """Write ``df`` to Parquet and read it back."""
        path = f"{self.path}/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return self._spark.read.schema(df.schema).parquet(path)

    def save_counted(self, df: DataFrame) -> tuple[DataFrame, int]:
        """Like ``save``, but also return the row count without an extra scan."""
        observation = Observation()
        saved_df = self.save(df.observe(observation, F.count("*").alias("n_rows")))
        return saved_df, observation.get["n_rows"]

    def adopt(self, df: DataFrame) -> DataFrame:
        """Return ``df`` bound to this session. If another session owns it, that one writes it."""
        return df if df.sparkSession is self._spark else self.save(df)


@contextmanager
def temporary_scratch(spark: SparkSession, label: str) -> Iterator[ScratchSpace]:
    """Yield a ``ScratchSpace`` that is deleted on exit. Materialize results elsewhere first."""
    scratch = ScratchSpace(spark, label)
    try:
        yield scratch
    finally:
        scratch.folder.remove()


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame with known size statistics, without starting a Python worker."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    if not rows:
        return spark.range(0).select(
            *(F.lit(None).cast(f.dataType).alias(f.name) for f in schema)
        )
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pyarrow.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
