"""DuckDB reference queries for the catalog jobs with their default parameters."""

from nightkeep.plans.feed_sql import (
    LATEST_PRODUCTS,
    LATEST_RUN,
    LISTINGS,
    RUNS,
    run_products_sql,
)

_RUN_TS = "TIMESTAMP '2024-01-16 02:30:00'"


def _new_goods_columns_sql(run_ts: str = _RUN_TS) -> str:
    return f"""
        goodsName AS goods_name, goodsCode AS goods_code, goodsImgS AS goods_img_s,
        goodsImgB AS goods_img_b, limitDay AS limit_day, salePrice AS sale_price,
        discountPrice AS discount_price, content, brandName AS brand_name,
        brandIconImg AS brand_icon_img, discountRate AS discount_rate, 'N' AS sale_yn,
        'N' AS del_yn, {run_ts} AS reg_dt, {run_ts} AS mod_dt, NULL::TIMESTAMP AS del_dt,
        0::BIGINT AS buy_cnt, 0::BIGINT AS order_num, 0::BIGINT AS category_id"""


def goods_after_delisting_sql(feed_table: str) -> str:
    """Build a query for the catalog after delisting goods missing from ``feed_table``."""
    return f"""
        SELECT * REPLACE (
            CASE WHEN goods_code IS NOT NULL AND goods_code <> ALL (SELECT goodsCode FROM {feed_table})
                 THEN 'N' ELSE sale_yn END AS sale_yn)
        FROM goods"""


def inserted_goods_sql(feed_table: str) -> str:
    """Build a query for the catalog rows inserted from ``feed_table``."""
    return f"SELECT {_new_goods_columns_sql()} FROM {feed_table} WHERE goodsCode <> ALL (SELECT goods_code FROM goods)"


LATEST_RUN_IS_VALID = (
    f"EXISTS (SELECT 1 FROM ({RUNS}) WHERE is_sound AND run_id = {LATEST_RUN})"
)

GOODS_AFTER_DELISTING = goods_after_delisting_sql("feed_products")

GOODS_AFTER_INSERTING = (
    f"SELECT * FROM goods UNION ALL {inserted_goods_sql('feed_products')}"
)

GOODS_AFTER_SYNC = f"""
    WITH loaded AS MATERIALIZED ({LATEST_PRODUCTS})
    SELECT * FROM ({goods_after_delisting_sql("loaded")} UNION ALL {inserted_goods_sql("loaded")})
    WHERE {LATEST_RUN_IS_VALID}
    UNION ALL SELECT * FROM goods WHERE NOT {LATEST_RUN_IS_VALID}"""

_NORMALIZED_CATALOG_CODE = "lower(rtrim(goods_code, ' '))"
_NORMALIZED_FEED_CODE = "lower(rtrim(goodsCode, ' '))"

GOODS_AFTER_CASE_INSENSITIVE_SYNC = f"""
    WITH loaded AS MATERIALIZED ({LATEST_PRODUCTS})
    SELECT * REPLACE (
        CASE WHEN {LATEST_RUN_IS_VALID} AND goods_code IS NOT NULL
                  AND {_NORMALIZED_CATALOG_CODE} <> ALL (SELECT {_NORMALIZED_FEED_CODE} FROM loaded)
             THEN 'N' ELSE sale_yn END AS sale_yn)
    FROM goods
    UNION ALL SELECT {_new_goods_columns_sql()} FROM loaded
    WHERE {LATEST_RUN_IS_VALID}
      AND {_NORMALIZED_FEED_CODE} <> ALL (SELECT {_NORMALIZED_CATALOG_CODE} FROM goods)"""

_LATEST_BAD_RUN = (
    f"(SELECT run_id FROM ({RUNS}) ORDER BY is_sound, run_id DESC LIMIT 1)"
)

GOODS_AFTER_UNGUARDED_SYNC = f"""
    WITH loaded AS MATERIALIZED ({run_products_sql(_LATEST_BAD_RUN)})
    {goods_after_delisting_sql("loaded")} UNION ALL {inserted_goods_sql("loaded")}"""

GOODS_AFTER_REPLAY = f"""
    WITH RECURSIVE
    sound AS MATERIALIZED (
        SELECT *, row_number() OVER (ORDER BY run_id) AS run_no FROM ({RUNS}) WHERE is_sound),
    listed AS MATERIALIZED (SELECT * FROM ({LISTINGS}) JOIN sound USING (run_id)),
    catalog AS (
        SELECT 0::BIGINT AS step, true AS is_row, * FROM goods
        UNION ALL BY NAME SELECT 0::BIGINT AS step, false AS is_row),
    states AS (
        SELECT * FROM catalog
        UNION ALL (
            SELECT * REPLACE (
                step + 1 AS step,
                CASE WHEN goods_code <> ALL (SELECT goodsCode FROM listed WHERE run_no = step + 1)
                     THEN 'N' ELSE sale_yn END AS sale_yn)
            FROM states WHERE step < (SELECT count(*) FROM sound)
            UNION ALL
            SELECT run_no, true, {_new_goods_columns_sql("run_ts")} FROM listed
            WHERE run_no - 1 IN (SELECT step FROM states)
                AND goodsCode <> ALL (SELECT goods_code FROM states WHERE is_row)))
    SELECT * EXCLUDE (step, is_row) FROM states
    WHERE is_row AND step = (SELECT count(*) FROM sound)"""

GOODS_AFTER_UPSERT = f"""
    WITH offers AS (
        SELECT DISTINCT ON (goodsCode) {_new_goods_columns_sql()} FROM feed_products
        WHERE goodsCode IS NOT NULL
        ORDER BY discountPrice, salePrice, discountRate, goodsName, goodsImgS, goodsImgB, limitDay,
                 content, brandName, brandIconImg)
    SELECT g.* REPLACE (
        if(o.goods_code IS NULL, g.sale_price, o.sale_price) AS sale_price,
        if(o.goods_code IS NULL, g.discount_price, o.discount_price) AS discount_price,
        if(o.goods_code IS NULL, g.discount_rate, o.discount_rate) AS discount_rate,
        if(o.goods_code IS NOT NULL AND (
               g.sale_price IS DISTINCT FROM o.sale_price
               OR g.discount_price IS DISTINCT FROM o.discount_price
               OR g.discount_rate IS DISTINCT FROM o.discount_rate),
           o.mod_dt, g.mod_dt) AS mod_dt,
        if(o.goods_code IS NULL AND g.goods_code IS NOT NULL AND EXISTS (FROM offers),
           'N', g.sale_yn) AS sale_yn)
    FROM goods g LEFT JOIN offers o ON o.goods_code = g.goods_code
    UNION ALL SELECT * FROM offers ANTI JOIN goods USING (goods_code)"""

SYNC_PREVIEW = f"""
    WITH listed AS MATERIALIZED (SELECT run_id, goodsCode FROM ({LISTINGS})),
    cases AS (
        SELECT *, is_sound OR on_bad_feed = 'propagate' AS applied
        FROM (SELECT *, unnest(['skip', 'propagate']) AS on_bad_feed FROM ({RUNS})))
    SELECT run_id, on_bad_feed, invalid_responses, n_products, applied,
           (SELECT count(*) FROM goods
            WHERE c.applied AND goods_code IS NOT NULL AND sale_yn IS DISTINCT FROM 'N'
                AND NOT EXISTS (
                    SELECT 1 FROM listed l
                    WHERE l.run_id = c.run_id AND (goodsCode = goods_code OR goodsCode IS NULL))
           ) AS delisted,
           (SELECT count(*) FROM listed l
            WHERE c.applied AND l.run_id = c.run_id
                AND goodsCode <> ALL (SELECT goods_code FROM goods)) AS inserted
    FROM cases c"""

MISSING_GOODS = """
    SELECT goods_code, goods_name, brand_name, sale_yn, del_yn, buy_cnt
    FROM goods WHERE goods_code <> ALL (SELECT goodsCode FROM feed_products)"""

NEW_GOODS = """
    SELECT goodsCode, goodsName, brandName, salePrice, discountPrice, discountRate
    FROM feed_products WHERE goodsCode <> ALL (SELECT goods_code FROM goods)"""

PRICE_DRIFT = """
    SELECT DISTINCT goods_code, sale_price, discount_price, salePrice AS feed_sale_price,
           discountPrice AS feed_discount_price, discountPrice - discount_price AS discount_gap
    FROM goods JOIN feed_products ON goodsCode = goods_code
    WHERE sale_yn = 'Y' AND del_yn = 'N'
        AND (sale_price IS DISTINCT FROM salePrice OR discount_price IS DISTINCT FROM discountPrice)
"""

RELIST_CANDIDATES = """
    SELECT goods_code, goods_name, discount_price, (buy_cnt > 0) IS TRUE AS sold_before,
           (SELECT min(discountPrice) FROM feed_products WHERE goodsCode = goods_code)
               AS feed_discount_price
    FROM goods
    WHERE sale_yn = 'N' AND del_yn = 'N' AND goods_code IN (SELECT goodsCode FROM feed_products)"""

LOOKALIKE_CODES = """
    SELECT goods_code,
           (SELECT min(goodsCode) FROM feed_products
            WHERE upper(rtrim(goodsCode, ' ')) = upper(rtrim(goods_code, ' '))) AS listed_code,
           n_rows, n_on_sale
    FROM (
        SELECT goods_code, count(*) AS n_rows, count(*) FILTER (sale_yn = 'Y') AS n_on_sale
        FROM goods ANTI JOIN feed_products ON goodsCode = goods_code GROUP BY goods_code)
    WHERE listed_code IS NOT NULL"""

EXPIRING_GOODS = r"""
    SELECT goods_code, goods_name, buy_cnt, end_day, (end_day - DATE '2024-01-16')::INT AS days_left
    FROM goods JOIN (
        SELECT goodsCode, max(try_strptime(
            translate(regexp_extract(endDate, '^\d{4}[-./]?\d\d[-./]?\d\d'), '-./', ''), '%Y%m%d'
        ))::DATE AS end_day
        FROM feed_products GROUP BY goodsCode) ON goodsCode = goods_code
    WHERE sale_yn = 'Y' AND del_yn = 'N' AND days_left <= 180"""


def _trigrams_sql(name: str) -> str:
    case_mapping = "'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'"
    normalized = f"translate(replace({name}, ' ', ''), {case_mapping})"
    return f"list_distinct([substring({normalized}, i, 3) FOR i IN range(1, length({normalized}) - 1)])"


RECODED_GOODS = f"""
    WITH vanished AS (
        SELECT goods_code AS old_code, brand_name AS brand, {_trigrams_sql("goods_name")} AS old_grams
        FROM goods ANTI JOIN feed_products ON goodsCode = goods_code),
    appeared AS (
        SELECT goodsCode AS new_code, brandName AS brand, {_trigrams_sql("goodsName")} AS new_grams
        FROM feed_products ANTI JOIN goods ON goodsCode = goods_code)
    SELECT old_code, new_code, max(shared / either) AS similarity
    FROM (
        SELECT old_code, new_code, len(list_intersect(old_grams, new_grams)) AS shared,
               len(old_grams) + len(new_grams) - shared AS either
        FROM vanished JOIN appeared USING (brand))
    WHERE old_code IS NOT NULL AND new_code IS NOT NULL AND shared > 0 AND 5 * shared >= 3 * either
    GROUP BY ALL"""
