"""Reconciliation of the shop's catalog, ``goods``, with the staged vendor feed.

Codes are compared exactly by default. The nightly steps use SQL ``NOT IN`` semantics: a null code
in the subquery selects no rows, and an empty subquery selects every row.
"""

from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nightkeep.functions.comparison import StringComparison
from nightkeep.functions.dates import parse_date_lenient, timestamp_ntz_literal
from nightkeep.functions.flags import NO, YES, is_not_deleted
from nightkeep.operators.joins import flag_not_in, lookup, union_by_name
from nightkeep.operators.ranking import top_per_key
from nightkeep.operators.updates import KeyedUpdate, update_from, update_where
from nightkeep.schemas import GOODS

EXACT = StringComparison.EXACT

# Maps catalog columns to the vendor fields that populate them on insert.
FEED_FIELD_MAPPING = {
    "goods_name": "goodsName",
    "goods_code": "goodsCode",
    "goods_img_s": "goodsImgS",
    "goods_img_b": "goodsImgB",
    "limit_day": "limitDay",
    "sale_price": "salePrice",
    "discount_price": "discountPrice",
    "content": "content",
    "brand_name": "brandName",
    "brand_icon_img": "brandIconImg",
    "discount_rate": "discountRate",
}
# Defaults for inserted rows. New goods stay off sale until they are manually reviewed.
NEW_ROW_DEFAULTS = {
    "sale_yn": NO,
    "del_yn": NO,
    "del_dt": None,
    "buy_cnt": 0,
    "order_num": 0,
    "category_id": 0,
}
PRICE_COLUMNS = ("discount_price", "sale_price", "discount_rate")


def get_missing_goods(
    goods: DataFrame, feed_products: DataFrame, comparison: StringComparison = EXACT
) -> DataFrame:
    """Return the catalog rows whose code is not in the feed."""
    return (
        _flag_missing(goods, feed_products, comparison)
        .filter("_missing")
        .drop("_missing")
    )


def get_new_products(
    goods: DataFrame, feed_products: DataFrame, comparison: StringComparison = EXACT
) -> DataFrame:
    """Return feed rows whose code is not in the catalog. Soft-deleted goods count as existing."""
    keyed_feed = feed_products.withColumn("_code", comparison.key("goodsCode"))
    flagged = flag_not_in(
        keyed_feed, "_code", goods.select(comparison.key("goods_code")), "_new"
    )
    return flagged.filter("_new").drop("_new", "_code")


def to_catalog_rows(products: DataFrame, added_at: Column) -> DataFrame:
    """Map feed rows to the catalog schema, applying the defaults for new rows."""
    values = {column: F.col(field) for column, field in FEED_FIELD_MAPPING.items()}
    values |= {
        name: F.lit(v).cast(GOODS[name].dataType)
        for name, v in NEW_ROW_DEFAULTS.items()
    }
    values |= {"reg_dt": added_at, "mod_dt": added_at}
    return products.select(*(values[column].alias(column) for column in GOODS.names))


def delist_missing_goods(
    goods: DataFrame, feed_products: DataFrame, comparison: StringComparison = EXACT
) -> DataFrame:
    """Return ``goods`` with rows taken off sale if their non-null code is missing from the feed."""
    should_delist = F.col("_missing") & F.col("goods_code").isNotNull()
    flagged = _flag_missing(goods, feed_products, comparison)
    return update_where(flagged, should_delist, sale_yn=F.lit(NO)).drop("_missing")


def build_goods_inserts(
    goods: DataFrame,
    feed_products: DataFrame,
    run_ts: datetime,
    comparison: StringComparison = EXACT,
) -> DataFrame:
    """Build catalog rows from ``get_new_products``, with nulls in any extra ``goods`` columns."""
    new_products = get_new_products(goods, feed_products, comparison)
    return union_by_name(
        goods.limit(0), to_catalog_rows(new_products, timestamp_ntz_literal(run_ts))
    )


def insert_new_goods(
    goods: DataFrame, feed_products: DataFrame, run_ts: datetime
) -> DataFrame:
    """Append a row to ``goods`` for each feed row with a new code, without deduplicating."""
    return goods.unionByName(build_goods_inserts(goods, feed_products, run_ts))


def sync_goods(
    goods: DataFrame,
    feed_products: DataFrame,
    run_ts: datetime,
    comparison: StringComparison = EXACT,
) -> DataFrame:
    """Delist, then insert. Delisting leaves codes unchanged, so both steps use the same input."""
    inserts = build_goods_inserts(goods, feed_products, run_ts, comparison)
    return delist_missing_goods(goods, feed_products, comparison).unionByName(inserts)


def upsert_goods(
    goods: DataFrame, feed_products: DataFrame, run_ts: datetime
) -> DataFrame:
    """Upsert the feed into ``goods``: update prices, delist missing goods and insert new codes.

    The feed is deduplicated by code, keeping the lowest price. Unlike in the ``NOT IN`` steps,
    null codes are ignored, and a feed with no non-null codes is a no-op.
    """
    offers = to_catalog_rows(
        feed_products.filter("goodsCode IS NOT NULL"), timestamp_ntz_literal(run_ts)
    )
    prices = _deduplicate_by_code(offers, PRICE_COLUMNS).select(
        "goods_code", F.struct(*PRICE_COLUMNS).alias("_offer")
    )
    offer = F.col("_offer")
    price_changed = offer != F.struct(*PRICE_COLUMNS)
    feed_has_codes = offers.agg(F.count("*") > 0).scalar()
    should_delist = feed_has_codes & F.col("goods_code").isNotNull() & offer.isNull()
    assignments = {
        **{
            name: F.when(price_changed, offer[name]).otherwise(F.col(name))
            for name in PRICE_COLUMNS
        },
        "mod_dt": F.when(price_changed, timestamp_ntz_literal(run_ts)).otherwise(
            F.col("mod_dt")
        ),
        "sale_yn": F.when(should_delist, NO).otherwise(F.col("sale_yn")),
    }
    unmatched = lookup(
        offers, goods.select("goods_code").distinct(), "goods_code", "left_anti"
    )
    tie_breakers = tuple(
        column for column in FEED_FIELD_MAPPING if column not in PRICE_COLUMNS
    )
    return union_by_name(
        update_from(goods, "goods_code", KeyedUpdate(prices, assignments)),
        _deduplicate_by_code(unmatched, PRICE_COLUMNS + tie_breakers),
    )


def get_price_drift(goods: DataFrame, feed_products: DataFrame) -> DataFrame:
    """Return each distinct mismatch between catalog and feed prices for goods on sale."""
    on_sale = goods.filter(is_not_deleted() & (F.col("sale_yn") == YES))
    feed_prices = feed_products.selectExpr(
        "goodsCode AS goods_code",
        "salePrice AS feed_sale_price",
        "discountPrice AS feed_discount_price",
    )
    catalog_prices = on_sale.select("goods_code", "sale_price", "discount_price")
    return (
        catalog_prices.distinct()
        .join(feed_prices.distinct(), "goods_code")
        .filter(
            "NOT (sale_price <=> feed_sale_price AND discount_price <=> feed_discount_price)"
        )
        .withColumn(
            "discount_gap", F.try_subtract("feed_discount_price", "discount_price")
        )
    )


def relist_candidates(goods: DataFrame, feed_products: DataFrame) -> DataFrame:
    """Return the non-deleted catalog rows that are off sale but present in the feed."""
    feed_prices = feed_products.groupBy(F.col("goodsCode").alias("goods_code")).agg(
        F.min("discountPrice").alias("feed_discount_price")
    )
    off_sale = goods.filter(is_not_deleted() & (F.col("sale_yn") == NO))
    return lookup(off_sale, feed_prices, "goods_code", "inner").selectExpr(
        "goods_code",
        "goods_name",
        "discount_price",
        "coalesce(buy_cnt > 0, false) AS sold_before",
        "feed_discount_price",
    )


def lookalike_codes(goods: DataFrame, feed_products: DataFrame) -> DataFrame:
    """Return the catalog codes that match the feed only when ignoring case and trailing spaces.

    Each has its row count, on-sale row count and smallest matching feed code (``listed_code``).
    """

    def normalize_code(column: str) -> Column:
        return F.upper(F.rtrim(column)).alias("folded")

    feed_codes = feed_products.select(
        F.col("goodsCode").alias("goods_code"), F.lit(1).alias("listed")
    )
    missing_codes = (
        union_by_name(goods.select("goods_code", "sale_yn"), feed_codes)
        .groupBy("goods_code")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("sale_yn") == YES).alias("n_on_sale"),
            F.count("listed").alias("n_listings"),
        )
        .filter("n_listings = 0")
        .select("*", normalize_code("goods_code"))
    )
    normalized_feed = feed_codes.groupBy(normalize_code("goods_code")).agg(
        F.min("goods_code").alias("listed_code")
    )
    return lookup(missing_codes, normalized_feed, "folded", "inner").select(
        "goods_code", "listed_code", "n_rows", "n_on_sale"
    )


def expiring_goods(
    goods: DataFrame, feed_products: DataFrame, as_of: date, within_days: int
) -> DataFrame:
    """Return goods on sale whose latest feed end date is on or before ``as_of + within_days``."""
    end_dates = feed_products.groupBy(F.col("goodsCode").alias("goods_code")).agg(
        F.max(parse_date_lenient("endDate")).alias("end_day")
    )
    expirations = end_dates.withColumn("days_left", F.datediff("end_day", F.lit(as_of)))
    on_sale = goods.filter(is_not_deleted() & (F.col("sale_yn") == YES))
    return lookup(
        on_sale.select("goods_code", "goods_name", "buy_cnt"),
        expirations.filter(F.col("days_left") <= within_days),
        "goods_code",
        "inner",
    )


def _flag_missing(
    goods: DataFrame, feed_products: DataFrame, comparison: StringComparison
) -> DataFrame:
    keyed_goods = goods.withColumn("_code", comparison.key("goods_code"))
    feed_codes = feed_products.select(comparison.key("goodsCode"))
    return flag_not_in(keyed_goods, "_code", feed_codes, "_missing").drop("_code")


def _deduplicate_by_code(df: DataFrame, order_by: tuple[str, ...]) -> DataFrame:
    return top_per_key(
        df, "goods_code", [F.asc_nulls_last(c) for c in order_by], 1
    ).drop("place")
