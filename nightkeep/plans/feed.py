"""Jobs that load the vendor's responses and report on their quality and history."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from nightkeep.operators import feed, feed_history
from nightkeep.operators.joins import repartition_if_small
from nightkeep.plans import steps
from nightkeep.sources.response_files import read_response_files, save_response_files
from nightkeep.sources.scratch import materialize
from nightkeep.sources.warehouse import Warehouse

PRICE_HISTORY = "product_price_history"


def load_feed(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_id: str | None = None,
) -> DataFrame:
    """Overwrite the staging table with one typed row per product in a run, by default the latest.

    Invalid responses are logged as errors and responses without products as warnings. Both are
    also recorded, with their bodies, in the ``feed_issues`` table.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    return steps.publish_and_read(
        warehouse, steps.load_feed(warehouse, run_id).products
    )


def feed_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify every saved response as ok, empty or invalid, and count its products."""
    responses = _read_responses(Warehouse(spark, data_dir, output_dir))
    return feed.with_status(responses).select(
        "run_id", "response_id", "status", "n_products"
    )


def feed_field_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report vendor schema drift and values lost in type conversion, per run and field."""
    return feed.field_quality(_read_responses(Warehouse(spark, data_dir, output_dir)))


def feed_run_health(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Summarize each run, including the fraction of codes dropped since the previous valid run."""
    return feed_history.compute_run_health(
        *_load_valid_run_prices(Warehouse(spark, data_dir, output_dir))
    )


def feed_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List the products added, removed or repriced between consecutive valid runs."""
    return feed_history.diff_consecutive_runs(
        *_load_valid_run_prices(Warehouse(spark, data_dir, output_dir))
    )


def product_price_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each product's price history, with the range of valid runs each price applied to."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    history = feed_history.build_price_history(*_load_valid_run_prices(warehouse))
    return warehouse.open(warehouse.overwrite(PRICE_HISTORY, history))


def scan_feed_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    folder: str | None = None,
) -> DataFrame:
    """Report the size and SHA-256 of every response file under ``folder``.

    If ``folder`` is omitted, export the responses table to files first and return the manifest
    of that export.
    """
    if folder is None:
        warehouse = Warehouse(spark, data_dir, output_dir)
        folder = warehouse.path_of(f"response_files/{uuid.uuid4().hex}")
        save_response_files(_read_responses(warehouse), folder)
    return read_response_files(spark, folder).selectExpr(
        "response_id",
        "run_id",
        "bigint(octet_length(body)) AS n_bytes",
        "sha2(body, 256) AS body_sha256",
    )


def import_response_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, folder: str
) -> DataFrame:
    """Publish the response files under ``folder`` as the ``feed_responses`` table."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return warehouse.open(
        warehouse.overwrite("feed_responses", read_response_files(spark, folder))
    )


def _read_responses(warehouse: Warehouse) -> DataFrame:
    return repartition_if_small(warehouse.read("feed_responses"))


def _load_valid_run_prices(warehouse: Warehouse) -> tuple[DataFrame, list[str]]:
    """Parse all runs once and return prices by run and code, plus one valid run id per night."""
    listings = feed.listings(_read_responses(warehouse), feed_history.PRICE_FIELDS)
    run_prices = materialize(
        feed_history.aggregate_by_run_and_code(listings), "run-prices"
    )
    return run_prices, sorted(
        row.run_id for row in feed_history.get_valid_runs(run_prices).collect()
    )
