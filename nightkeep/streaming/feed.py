"""Streaming ingestion of vendor feed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightkeep import schemas
from nightkeep.operators import feed
from nightkeep.operators.joins import repartition_if_small
from nightkeep.sources.warehouse import Warehouse
from nightkeep.streaming.runtime import Arrivals, StreamJob
from nightkeep.streaming.upserts import UpsertTable

LATEST_LISTINGS = "latest_listings"
RESPONSES_QUARANTINE = "feed_quarantine"
LISTED_FIELDS = ("goodsName", "salePrice", "discountPrice")


def stream_feed_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    arrivals: Arrivals = Arrivals(),
) -> DataFrame:
    """Maintain the latest listing for each product and quarantine invalid responses.

    Listings are ordered by run, response and position rather than arrival time, so a late-arriving
    page from an older run never overwrites a newer listing.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    job = StreamJob(warehouse, "feed_products", arrivals)
    responses_df = job.sources("feed_responses")["feed_responses"]
    schema = _select_listed_codes(_parse_listings(responses_df)).schema
    products_table = UpsertTable(warehouse, LATEST_LISTINGS, schema, latest_per_code)
    quarantine_table = UpsertTable(
        warehouse, RESPONSES_QUARANTINE, schemas.FEED_RESPONSES, merge=lambda rows: rows
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        listings_df = _parse_listings(repartition_if_small(batch_df)).persist()
        try:
            products_table.upsert(
                latest_per_code(_select_listed_codes(listings_df)), batch_id
            )
            invalid_df = listings_df.filter(F.col("status") == feed.INVALID)
            quarantine_table.upsert(
                invalid_df.select(*schemas.FEED_RESPONSES.names), batch_id
            )
        finally:
            listings_df.unpersist()

    job.run(products=responses_df.writeStream.foreachBatch(upsert_batch))
    return current_listings(warehouse)


def current_listings(warehouse: Warehouse) -> DataFrame:
    """Return each product's latest stored listing and the first and last runs it appeared in."""
    return latest_per_code(warehouse.read(LATEST_LISTINGS)).selectExpr(
        "goods_code",
        "listing.goodsName AS goods_name",
        "listing.salePrice AS sale_price",
        "listing.discountPrice AS discount_price",
        "first_run_id",
        "listing.run_id AS last_run_id",
    )


def _parse_listings(responses_df: DataFrame) -> DataFrame:
    return feed.listings(responses_df, ("goodsCode", *LISTED_FIELDS))


def _select_listed_codes(listings_df: DataFrame) -> DataFrame:
    return listings_df.filter("goodsCode IS NOT NULL").select(
        F.col("goodsCode").alias("goods_code"),
        F.col("run_id").alias("first_run_id"),
        F.struct("run_id", "response_id", "place", *LISTED_FIELDS).alias("listing"),
    )


def latest_per_code(rows: DataFrame) -> DataFrame:
    """Return the latest listing and earliest run ID for each product code."""
    return rows.groupBy("goods_code").agg(
        F.min("first_run_id").alias("first_run_id"), F.max("listing").alias("listing")
    )
