"""Readers for posts partitioned as ``<folder>/reg_day=<day>/`` and a sibling quarantine folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from nightkeep.functions.dates import to_day
from nightkeep.schemas import ACTIVITY, POST_DAY
from nightkeep.sources.folders import Folder

POSTS_BY_DAY = "activity_by_day"
POSTS_QUARANTINE = "activity_quarantine"


def read_posts_by_day(spark: SparkSession, posts_dir: str) -> DataFrame:
    """Read ``activity`` rows with the day as the last column. Filtering on it prunes partitions."""
    schema = StructType([*ACTIVITY.fields, StructField(POST_DAY, DateType())])
    return spark.read.schema(schema).parquet(posts_dir)


def read_all_posts(spark: SparkSession, posts_dir: str) -> DataFrame:
    """Read both partitioned and quarantined posts, as a post without an id still has an author."""
    posts = read_posts_by_day(spark, posts_dir)
    parent_dir = Folder(spark, f"{posts_dir}/..")
    if not parent_dir.has(POSTS_QUARANTINE):
        return posts
    quarantined_df = spark.read.schema(ACTIVITY).parquet(
        f"{parent_dir.uri}/{POSTS_QUARANTINE}"
    )
    return posts.unionByName(quarantined_df.withColumn(POST_DAY, to_day("reg_dt")))
