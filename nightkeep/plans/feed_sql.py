"""Expected output of the feed jobs, as DuckDB reference queries."""

from nightkeep.schemas import FEED_PRODUCTS, STRING

_NUMERIC_FIELD_TYPES = {
    f.name: f.dataType.simpleString() for f in FEED_PRODUCTS if f.dataType != STRING
}


def _cast_field_sql(expr: str, field: str) -> str:
    if field not in _NUMERIC_FIELD_TYPES:
        return expr
    decimal_type = (
        _NUMERIC_FIELD_TYPES[field]
        if _NUMERIC_FIELD_TYPES[field].startswith("decimal")
        else "decimal(38,0)"
    )
    return rf"""
        CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN try_cast(try_cast({expr} AS {decimal_type}) AS {_NUMERIC_FIELD_TYPES[field]}) END"""


PAGES = """
    SELECT run_id, response_id, fetched_at, is_valid,
           CASE WHEN is_valid THEN json_extract(doc, '$.result.goodsList[*]') ELSE [] END AS items
    FROM (
        SELECT *, coalesce(
            json_extract(doc, '$.code')::VARCHAR = '"0000"'
            AND json_type(doc, '$.result') = 'OBJECT'
            AND coalesce(json_type(doc, '$.result.goodsList'), 'NULL') IN ('NULL', 'ARRAY')
            AND list_has_all(['OBJECT'], json_type(doc, '$.result.goodsList[*]')),
            false) AS is_valid
        FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM feed_responses))"""

RESPONSE_STATUS = f"""
    SELECT run_id, response_id,
           CASE WHEN NOT is_valid THEN 'invalid' WHEN len(items) > 0 THEN 'ok' ELSE 'empty' END
               AS status,
           len(items)::INT AS n_products
    FROM ({PAGES})"""

RUNS = f"""
    SELECT run_id, count(*) FILTER (NOT is_valid) AS invalid_responses,
           sum(len(items))::BIGINT AS n_products,
           invalid_responses = 0 AND n_products > 0 AS is_sound,
           min(fetched_at)::DATE + TIME '02:30:00' AS run_ts
    FROM ({PAGES}) GROUP BY run_id"""

_ITEMS = f"""
    SELECT run_id, response_id, unnest(items) AS item, generate_subscripts(items, 1) AS place
    FROM ({PAGES})"""

_JSON_PATHS = ", ".join(f"'$.{name}'" for name in FEED_PRODUCTS.names)
_COLUMNS = ", ".join(
    f"{_cast_field_sql(f'texts[{position}]', name)} AS {name}"
    for position, name in enumerate(FEED_PRODUCTS.names, start=1)
)

LISTINGS = f"""
    SELECT run_id, response_id, place, {_COLUMNS}
    FROM (SELECT *, json_extract_string(item, [{_JSON_PATHS}]) AS texts FROM ({_ITEMS}))"""

LATEST_RUN = "(SELECT max(run_id) FROM feed_responses)"


def run_products_sql(run_id_expr: str) -> str:
    """Build the staging table query for the run selected by ``run_id_expr``."""
    return f"""
        SELECT * EXCLUDE (run_id, response_id, place) FROM ({LISTINGS}) WHERE run_id = {run_id_expr}"""


LATEST_PRODUCTS = run_products_sql(LATEST_RUN)

_CAST_FAILED = " OR ".join(
    f"(key = '{name}' AND {_cast_field_sql('text', name)} IS NULL)"
    for name in _NUMERIC_FIELD_TYPES
)

FIELD_QUALITY = f"""
    WITH fields AS (
        SELECT run_id, e.key, json_extract_string(e.value, '$') AS text
        FROM ({_ITEMS}) i, json_each(i.item) e)
    SELECT run_id, key AS field_name, key IN {tuple(FEED_PRODUCTS.names)} AS is_known,
           count(*) AS n_present, any_value(n_products) - count(*) AS n_missing,
           count(*) - count(text) AS n_null, count(text) FILTER ({_CAST_FAILED}) AS n_unconvertible
    FROM fields JOIN ({RUNS}) USING (run_id)
    GROUP BY run_id, key"""

_VALID_RUNS_AND_PRICES = f"""
    sound AS MATERIALIZED (
        SELECT run_id, row_number() OVER (ORDER BY run_id) AS run_no FROM ({RUNS}) WHERE is_sound),
    prices AS MATERIALIZED (
        SELECT run_id, run_no, goodsCode AS goods_code, salePrice AS sale_price,
               discountPrice AS discount_price, discountRate AS discount_rate
        FROM ({LISTINGS}) JOIN sound USING (run_id)
        WHERE goodsCode IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY run_id, goodsCode ORDER BY response_id DESC, place DESC) = 1)"""

FEED_CHANGES = f"""
    WITH {_VALID_RUNS_AND_PRICES}
    SELECT s.run_id, coalesce(n.goods_code, o.goods_code) AS goods_code,
           CASE WHEN o.run_no IS NULL THEN 'added' WHEN n.run_no IS NULL THEN 'removed'
                ELSE 'repriced' END AS change_kind,
           o.sale_price AS old_sale_price, n.sale_price AS new_sale_price,
           o.discount_price AS old_discount_price, n.discount_price AS new_discount_price
    FROM prices o FULL JOIN prices n ON n.goods_code = o.goods_code AND n.run_no = o.run_no + 1
    JOIN sound s ON s.run_no = coalesce(n.run_no, o.run_no + 1)
    WHERE s.run_no > 1 AND (
        o.run_no IS NULL OR n.run_no IS NULL OR o.sale_price IS DISTINCT FROM n.sale_price
        OR o.discount_price IS DISTINCT FROM n.discount_price)"""

PRICE_HISTORY = f"""
    WITH {_VALID_RUNS_AND_PRICES},
    stretches AS (
        SELECT goods_code, sale_price, discount_price, discount_rate, stretch,
               min(run_id) AS valid_from, max(run_no) AS last_no, count(*) AS n_runs
        FROM (
            SELECT *, run_no - row_number() OVER (
                PARTITION BY goods_code, sale_price, discount_price, discount_rate
                ORDER BY run_no) AS stretch
            FROM prices)
        GROUP BY ALL)
    SELECT goods_code, valid_from, sound.run_id AS valid_to, sale_price, discount_price,
           discount_rate, n_runs
    FROM stretches LEFT JOIN sound ON run_no = last_no + 1"""

RUN_HEALTH = f"""
    WITH runs AS MATERIALIZED ({RUNS}),
    listed AS MATERIALIZED (SELECT run_id, goodsCode FROM ({LISTINGS})),
    codes AS (SELECT DISTINCT * FROM listed WHERE goodsCode IS NOT NULL),
    counted AS (
        SELECT run_id, is_sound, invalid_responses,
               (SELECT count(*) FROM ({RESPONSE_STATUS}) s
                WHERE s.run_id = r.run_id AND status = 'empty') AS empty_responses,
               n_products,
               (SELECT count(*) - count(goodsCode) FROM listed WHERE run_id = r.run_id)
                   AS n_codeless,
               (SELECT count(*) FROM codes WHERE run_id = r.run_id) AS n_codes,
               compared_with,
               (SELECT count(*) FROM codes WHERE run_id = compared_with) AS n_before,
               (SELECT count(*) FROM codes a JOIN codes b USING (goodsCode)
                WHERE a.run_id = compared_with AND b.run_id = r.run_id) AS n_kept
        FROM (
            SELECT *, (SELECT max(run_id) FROM runs WHERE is_sound AND run_id < own.run_id)
                AS compared_with
            FROM runs own) r)
    SELECT * EXCLUDE (n_before, n_kept),
           if(compared_with IS NULL, NULL, n_before - n_kept) AS n_dropped,
           n_dropped / nullif(n_before, 0) AS dropped_share
    FROM counted"""

RESPONSE_CHECKSUMS = """
    SELECT response_id, run_id, strlen(body) AS n_bytes, sha256(body) AS body_sha256
    FROM feed_responses WHERE body <> ''"""
