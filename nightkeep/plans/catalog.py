"""Jobs that sync the shop's catalog with the vendor feed and report discrepancies."""

from datetime import date, datetime, time
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightkeep import defaults
from nightkeep.functions.comparison import StringComparison
from nightkeep.operators import catalog, feed, feed_history, recoding
from nightkeep.operators.feed import BadFeedPolicy
from nightkeep.operators.joins import repartition_if_small
from nightkeep.plans import steps
from nightkeep.sources.scratch import materialize, temporary_scratch
from nightkeep.sources.warehouse import Warehouse

REPLAYED_RUNS = "replayed_runs"


def delist_missing_goods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delist goods whose code is missing from the staging table."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    return steps.publish_and_read(warehouse, steps.delist_missing_goods(warehouse))


def insert_new_goods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_ts: datetime = defaults.RUN_TS,
) -> DataFrame:
    """Append staged products with new codes to the catalog, off sale and timestamped ``run_ts``."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    staged = steps.insert_new_goods(warehouse, steps.NightlyParams(run_ts=run_ts))
    return steps.publish_and_read(warehouse, staged)


def sync_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_ts: datetime = defaults.RUN_TS,
    on_bad_feed: str = BadFeedPolicy.SKIP,
    run_id: str | None = None,
    comparison: str = StringComparison.EXACT,
) -> DataFrame:
    """Update the staging table and catalog from a feed run, by default the latest.

    A run with an invalid response or no products makes listed goods appear missing. With ``skip``,
    such a run leaves both tables unchanged; ``propagate`` continues with the rows that loaded.
    """
    params = steps.NightlyParams(
        run_ts=run_ts,
        on_bad_feed=on_bad_feed,
        run_id=run_id,
        comparison=StringComparison(comparison),
    )
    return _sync_and_publish(Warehouse(spark, data_dir, output_dir), params)


def sync_catalog_case_blind(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_ts: datetime = defaults.RUN_TS,
) -> DataFrame:
    """Sync the catalog, ignoring case and trailing spaces when matching codes.

    This avoids delisting and reinserting manually entered codes. Stored codes are not normalized.
    """
    options = {"run_ts": run_ts, "comparison": StringComparison.CASE_BLIND}
    return sync_catalog(spark, data_dir, output_dir, **options)


def sync_catalog_unguarded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_ts: datetime = defaults.RUN_TS,
    on_bad_feed: str = BadFeedPolicy.PROPAGATE,
    run_id: str | None = None,
) -> DataFrame:
    """Sync a run that fails feed validation, by default the latest invalid run.

    Goods listed only in its invalid responses are delisted, and an empty feed delists everything.
    Falls back to the latest run if all runs are valid.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    if run_id is None:
        runs = feed.summarize_runs(
            repartition_if_small(warehouse.read("feed_responses"))
        )
        latest_invalid_run_id = F.max(F.when(~feed.is_sound(), F.col("run_id")))
        run_id = runs.agg(F.coalesce(latest_invalid_run_id, F.max("run_id"))).first()[0]
    return _sync_and_publish(
        warehouse,
        steps.NightlyParams(run_ts=run_ts, on_bad_feed=on_bad_feed, run_id=run_id),
    )


def replay_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sync_time: time = defaults.RUN_TS.time(),
) -> DataFrame:
    """Backfill the catalog after missed syncs, as if every valid saved run were synced in order.

    Each run's rows are timestamped with ``sync_time`` on its first fetch date. ``replayed_runs``
    records which runs were applied or skipped. The replay is idempotent.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    tables = warehouse.read_many("goods", "feed_responses")
    responses = repartition_if_small(tables["feed_responses"])
    with temporary_scratch(spark, "replay") as scratch:
        listings = scratch.save(feed.listings(responses, ["goodsCode"]).drop("body"))
        staged_runs = warehouse.stage(
            REPLAYED_RUNS, feed_history.build_replay_schedule(listings, sync_time)
        )
        schedule = warehouse.open(staged_runs)
        inserts = feed_history.get_replay_inserts(
            tables["goods"], responses, listings, schedule, scratch
        )
        staged_goods = steps.stage_update(
            warehouse,
            "goods",
            lambda goods: feed_history.replay(goods, listings, schedule, inserts),
            {"rows_delisted": ["sale_yn"]},
        )
    replayed_goods = steps.publish_and_read(warehouse, staged_goods)
    warehouse.publish(staged_runs)
    return replayed_goods


def upsert_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_ts: datetime = defaults.RUN_TS,
) -> DataFrame:
    """Upsert staged products: update prices, delist missing goods and insert each new code once."""
    warehouse = Warehouse(spark, data_dir, output_dir)
    products = warehouse.read_many("goods", "feed_products")["feed_products"]
    staged = steps.stage_update(
        warehouse,
        "goods",
        lambda goods: catalog.upsert_goods(goods, products, run_ts),
        {"rows_repriced": catalog.PRICE_COLUMNS, "rows_delisted": ["sale_yn"]},
    )
    return steps.publish_and_read(warehouse, staged)


def preview_catalog_sync(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count the goods each saved run would delist and insert under each bad-feed policy."""
    tables = Warehouse(spark, data_dir, output_dir).read_many("goods", "feed_responses")
    listings = feed.listings(
        repartition_if_small(tables["feed_responses"]), ["goodsCode"]
    )
    return feed_history.preview_sync(tables["goods"], listings)


def missing_goods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List catalog rows whose code is missing from the staging table."""
    return catalog.get_missing_goods(
        *_read_goods_and_staging(spark, data_dir, output_dir)
    ).select("goods_code", "goods_name", "brand_name", "sale_yn", "del_yn", "buy_cnt")


def new_goods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List staged products that are not yet in the catalog."""
    return catalog.get_new_products(
        *_read_goods_and_staging(spark, data_dir, output_dir)
    ).select(
        "goodsCode",
        "goodsName",
        "brandName",
        "salePrice",
        "discountPrice",
        "discountRate",
    )


def catalog_price_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find goods on sale whose prices differ from the feed. The sync never updates prices."""
    return catalog.get_price_drift(
        *_read_goods_and_staging(spark, data_dir, output_dir)
    )


def relist_candidates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List goods that are off sale but present in the feed. No job relists them."""
    return catalog.relist_candidates(
        *_read_goods_and_staging(spark, data_dir, output_dir)
    )


def lookalike_codes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """List catalog codes that fail to match the feed only because of case or trailing spaces.

    A sync delists these goods and reinserts them with the vendor's spelling.
    """
    return catalog.lookalike_codes(
        *_read_goods_and_staging(spark, data_dir, output_dir)
    )


def expiring_goods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    as_of: date = defaults.AS_OF,
    within_days: int = 180,
) -> DataFrame:
    """List goods on sale that the vendor will soon discontinue. The catalog has no end date."""
    tables = _read_goods_and_staging(spark, data_dir, output_dir)
    return catalog.expiring_goods(*tables, as_of, within_days)


def match_recoded_goods(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Fuzzy-match missing goods to new products of the same brand by name similarity."""
    unmatched = recoding.get_unmatched_names(
        *_read_goods_and_staging(spark, data_dir, output_dir)
    )
    threshold = Fraction(min_similarity).limit_denominator(10_000)
    with temporary_scratch(spark, "recoding") as scratch:
        return materialize(
            recoding.match_recoded(unmatched, threshold, scratch), "recoded"
        )


def _sync_and_publish(warehouse: Warehouse, night: steps.NightlyParams) -> DataFrame:
    # Validate both schemas before writing anything.
    warehouse.read_many("goods", "feed_responses")
    staged_feed = steps.load_feed(warehouse, night.run_id)
    if staged_feed.is_refused_by(night):
        return warehouse.read("goods")
    staged_goods = steps.sync_goods(warehouse, staged_feed, night)
    warehouse.publish(staged_feed.products)
    return steps.publish_and_read(warehouse, staged_goods)


def _read_goods_and_staging(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> tuple[DataFrame, DataFrame]:
    tables = Warehouse(spark, data_dir, output_dir).read_many("goods", "feed_products")
    return tables["goods"], tables["feed_products"]
