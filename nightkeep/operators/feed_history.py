"""Analyze multiple vendor runs in a fixed number of passes, regardless of the run count.

The inputs are ``listings`` or their ``aggregate_by_run_and_code`` summary. Only the list of run
IDs, with one entry per night, is ever held in memory.
"""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightkeep.functions.dates import to_day
from nightkeep.functions.flags import NO
from nightkeep.operators.catalog import (
    FEED_FIELD_MAPPING,
    to_catalog_rows,
    get_new_products,
)
from nightkeep.operators.feed import BadFeedPolicy, is_sound, run_totals
from nightkeep.operators.feed import listings as listings_of
from nightkeep.operators.joins import lookup, union_by_name
from nightkeep.operators.updates import KeyedUpdate, update_from
from nightkeep.sources.scratch import ScratchSpace, create_local_df

PRICE_FIELDS = ("goodsCode", "salePrice", "discountPrice", "discountRate")


def aggregate_by_run_and_code(listings: DataFrame) -> DataFrame:
    """Compute totals and the last listed ``prices`` per run and ``goods_code``, including null."""
    latest = F.max(
        F.struct("response_id", "place", "salePrice", "discountPrice", "discountRate")
    )
    prices = F.struct(
        latest["salePrice"].alias("sale_price"),
        latest["discountPrice"].alias("discount_price"),
        latest["discountRate"].alias("discount_rate"),
    )
    return listings.groupBy("run_id", F.col("goodsCode").alias("goods_code")).agg(
        *run_totals(), prices.alias("prices")
    )


def get_valid_runs(summary: DataFrame) -> DataFrame:
    """Return the IDs of the runs in ``summary`` that have products and no invalid responses."""
    totals = (F.sum(name).alias(name) for name in ("invalid_responses", "n_products"))
    return summary.groupBy("run_id").agg(*totals).filter(is_sound()).select("run_id")


def compute_run_health(summary: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    """Return each run's totals and count of codes dropped since the previous run in ``run_ids``.

    A valid run can still drop far too many codes if the vendor's list was silently truncated.
    """
    prev_run_id = F.array_max(
        F.filter(_run_ids_literal(run_ids), lambda run_id: run_id < F.col("run_id"))
    )
    code_window = Window.partitionBy("goods_code").orderBy("run_id")
    prior_window = code_window.rowsBetween(Window.unboundedPreceding, -1)
    last_listed = F.max(F.when(F.col("run_id").isin(*run_ids), F.col("run_id"))).over(
        prior_window
    )
    has_code = F.col("goods_code").isNotNull()
    subtotals = (
        summary.withColumn("last_listed", last_listed)
        .groupBy("run_id", "last_listed")
        .agg(
            *(
                F.sum(c).alias(c)
                for c in ("invalid_responses", "empty_responses", "n_products")
            ),
            F.sum(F.when(has_code, 0).otherwise(F.col("n_products"))).alias(
                "n_codeless"
            ),
            F.count_if(has_code).alias("n_codes"),
        )
    )
    totals = (
        subtotals.withColumn("compared_with", prev_run_id)
        .groupBy("run_id", "compared_with")
        .agg(
            *(
                F.sum(c).alias(c)
                for c in subtotals.drop("run_id", "last_listed").columns
            ),
            F.expr("sum(if(last_listed = compared_with, n_codes, 0))").alias("n_kept"),
        )
    )
    baseline_counts = totals.selectExpr(
        "run_id AS compared_with", "n_codes AS n_before"
    )
    return totals.join(baseline_counts, "compared_with", "left").select(
        "run_id",
        is_sound().alias("is_sound"),
        "invalid_responses",
        "empty_responses",
        "n_products",
        "n_codeless",
        "n_codes",
        "compared_with",
        F.expr("n_before - n_kept").alias("n_dropped"),
        F.expr("try_divide(n_before - n_kept, n_before)").alias("dropped_share"),
    )


def build_price_history(summary: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    """Build an SCD Type 2 history: one row per code and span of consecutive runs at equal prices."""
    code_window = Window.partitionBy("goods_code").orderBy("run_no")
    is_unchanged = (F.lag("run_no").over(code_window) == F.col("run_no") - 1) & (
        F.lag("prices").over(code_window) == F.col("prices")
    )
    return (
        _filter_and_number_runs(summary, run_ids)
        .withColumn("starts", ~F.coalesce(is_unchanged, F.lit(False)))
        .withColumn("stretch", F.count_if("starts").over(code_window))
        .groupBy("goods_code", "stretch", "prices")
        .agg(F.min("run_no").alias("first_no"), F.max("run_no").alias("last_no"))
        .select(
            "goods_code",
            F.get(_run_ids_literal(run_ids), F.col("first_no")).alias("valid_from"),
            F.get(_run_ids_literal(run_ids), F.col("last_no") + 1).alias("valid_to"),
            "prices.*",
            F.expr("bigint(last_no - first_no + 1)").alias("n_runs"),
        )
    )


def diff_consecutive_runs(summary: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    """Return the codes added, removed or repriced between consecutive runs in ``run_ids``."""
    code_window = Window.partitionBy("goods_code").orderBy("run_no")
    run_no, prices = F.col("run_no"), F.col("prices")
    listed = _filter_and_number_runs(summary, run_ids).withColumn(
        "prices", prices.dropFields("discount_rate")
    )
    in_prev_run = F.lag(run_no).over(code_window) == run_no - 1
    listed = listed.withColumns(
        {
            "earlier": F.when(in_prev_run, F.lag(prices).over(code_window)),
            "stays": F.lead(run_no).over(code_window).eqNullSafe(run_no + 1),
        }
    )
    upsert_row = (run_no, F.col("earlier"), prices)
    removal_row = (run_no + 1, F.when(~F.col("stays"), prices), F.lit(None))
    transitions = listed.select(
        "goods_code",
        F.stack(F.lit(2), *upsert_row, *removal_row).alias("run_no", "old", "new"),
    )
    kind = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("repriced")
    )
    return transitions.filter(
        run_no.between(1, len(run_ids) - 1) & ~F.expr("old <=> new")
    ).select(
        F.get(_run_ids_literal(run_ids), run_no).alias("run_id"),
        "goods_code",
        kind.alias("change_kind"),
        *(
            F.col(f"{side}.{price}").alias(f"{side}_{price}")
            for price in ("sale_price", "discount_price")
            for side in ("old", "new")
        ),
    )


def preview_sync(goods: DataFrame, listings: DataFrame) -> DataFrame:
    """Count the rows that syncing each run on its own would delist and insert, per bad-feed policy.

    The delisted count is the rows eligible for delisting minus those the run lists, which avoids
    a cross join between runs and the catalog.
    """
    code = F.col("goods_code")
    n_delistable = F.count_if(
        code.isNotNull() & ~F.col("sale_yn").eqNullSafe(NO)
    ).alias("can_delist")
    catalog_stats = goods.agg(
        F.struct(n_delistable, F.bool_or(code.isNull()).alias("has_null"))
    ).scalar()
    code_totals = listings.groupBy(
        "run_id", F.col("goodsCode").alias("goods_code")
    ).agg(*run_totals())
    is_unknown = code.isNotNull() & F.isnull("can_delist")
    runs = (
        code_totals.join(
            goods.groupBy("goods_code").agg(n_delistable), "goods_code", "left"
        )
        .groupBy("run_id")
        .agg(
            F.sum("invalid_responses").alias("invalid_responses"),
            F.sum("n_products").alias("n_products"),
            F.bool_or(code.isNull() & (F.col("n_products") > 0)).alias("has_null"),
            F.zeroifnull(F.sum("can_delist")).alias("spared"),
            F.zeroifnull(F.sum(F.when(is_unknown, F.col("n_products")))).alias(
                "n_unknown"
            ),
        )
        .withColumn("catalog", catalog_stats)
    )
    n_delisted = F.when(F.col("has_null"), 0).otherwise(
        F.col("catalog.can_delist") - F.col("spared")
    )
    n_inserted = (
        F.when(F.isnull("catalog.has_null"), F.col("n_products"))
        .when(F.col("catalog.has_null"), 0)
        .otherwise(F.col("n_unknown"))
    )
    is_applied = is_sound() | (F.col("on_bad_feed") == BadFeedPolicy.PROPAGATE.value)
    return runs.withColumn(
        "on_bad_feed", F.explode(F.lit([p.value for p in BadFeedPolicy]))
    ).select(
        "run_id",
        "on_bad_feed",
        "invalid_responses",
        "n_products",
        is_applied.alias("applied"),
        F.when(is_applied, n_delisted).otherwise(0).alias("delisted"),
        F.when(is_applied, n_inserted).otherwise(0).alias("inserted"),
    )


def build_replay_schedule(listings: DataFrame, sync_time: time) -> DataFrame:
    """Return each run's totals, its ``run_ts`` and whether it is ``applied`` during a replay."""
    first_day = to_day(F.min("fetched_at")).cast("timestamp_ntz")
    since_midnight = F.expr(f"INTERVAL '{sync_time.isoformat()}' HOUR TO SECOND")
    return (
        listings.groupBy("run_id")
        .agg(
            *run_totals(),
            F.expr("count_if(place IS NOT NULL AND goodsCode IS NULL)").alias(
                "n_codeless"
            ),
            (first_day + since_midnight).alias("run_ts"),
        )
        .withColumn("applied", is_sound())
    )


def replay(
    goods: DataFrame, listings: DataFrame, schedule: DataFrame, inserts: DataFrame
) -> DataFrame:
    """Return ``goods`` after syncing each applied run in ``schedule``.

    ``inserts`` comes from ``get_replay_inserts``. Products are never relisted and new rows start
    off sale, so the final state can be computed without applying runs sequentially. A row is
    delisted unless it appears in every run that performs delisting.
    """
    delisting_runs = schedule.filter("applied AND n_codeless = 0").select("run_id")
    run_counts = (
        lookup(listings, delisting_runs, "run_id", "left_semi")
        .groupBy(F.col("goodsCode").alias("goods_code"))
        .agg(F.size(F.collect_set("run_id")).alias("_n_spared"))
    )
    is_missing_from_run = (
        F.zeroifnull("_n_spared") < delisting_runs.agg(F.count("*")).scalar()
    )
    is_delisted = F.col("goods_code").isNotNull() & is_missing_from_run
    sale_yn = F.when(is_delisted, NO).otherwise(F.col("sale_yn"))
    updated_goods = update_from(
        goods, "goods_code", KeyedUpdate(run_counts, {"sale_yn": sale_yn})
    )
    return union_by_name(updated_goods, to_catalog_rows(inserts, F.col("run_ts")))


def get_replay_inserts(
    goods: DataFrame,
    responses: DataFrame,
    listings: DataFrame,
    schedule: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Return the products a replay inserts, with ``run_ts``, from each new code's first applied run.

    ``listings`` only needs to contain the codes. Large fields are parsed only from the
    ``responses`` that contain a product to insert.
    """
    runs = schedule.filter("applied").select("run_id", "run_ts", "n_codeless")
    products = lookup(listings.filter("place IS NOT NULL"), runs, "run_id", "inner")
    codes = products.groupBy("goodsCode").agg(F.min("run_id").alias("first_run_id"))
    # An empty catalog loads the first run in full; a null code in that run blocks later inserts.
    is_catalog_empty = goods.agg(F.count("*") == 0).scalar()
    initial_run = runs.agg(F.min(F.struct("run_id", "n_codeless"))).scalar()
    is_blocked = is_catalog_empty & (initial_run["n_codeless"] > 0)
    inserts = lookup(products, get_new_products(goods, codes), "goodsCode").filter(
        (is_catalog_empty & (F.col("run_id") == initial_run["run_id"]))
        | (~is_blocked & (F.col("run_id") == F.col("first_run_id")))
    )
    # Struct join keys match even when a field is null, which a product code can be.
    page_key = F.struct("run_id", "response_id").alias("page")
    listing_key = F.struct(page_key, "goodsCode").alias("listing")
    insert_keys = scratch.save(inserts.select(listing_key, "run_ts").distinct())
    pages = responses.select("*", page_key).join(
        insert_keys.select("listing.page"), "page", "left_semi"
    )
    full_listings = listings_of(pages, list(FEED_FIELD_MAPPING.values())).filter(
        "place IS NOT NULL"
    )
    return (
        full_listings.select("*", listing_key)
        .join(insert_keys, "listing")
        .drop("listing")
    )


def _run_ids_literal(run_ids: Sequence[str]) -> Column:
    return F.lit(list(run_ids)).cast("array<string>")


def _filter_and_number_runs(summary: DataFrame, run_ids: Sequence[str]) -> DataFrame:
    """Keep rows in ``run_ids`` with a non-null code, adding the run's index as ``run_no``."""
    run_numbers = create_local_df(
        summary.sparkSession, list(enumerate(run_ids)), "run_no int, run_id string"
    )
    numbered = summary.filter("goods_code IS NOT NULL").join(run_numbers, "run_id")
    return numbered.select("goods_code", "run_no", "prices")
