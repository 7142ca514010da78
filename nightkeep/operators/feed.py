"""Validate the vendor's saved responses and flatten them into typed product rows.

A run consists of all responses from one night. Every function parses each body only once and also
accepts a streaming DataFrame.
"""

from collections.abc import Sequence
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructField, StructType

from nightkeep.functions.json_text import parse_objects, to_number
from nightkeep.schemas import FEED_PRODUCTS, FEED_RESPONSES, STRING

# The vendor's status code for a successful call.
SUCCESS_CODE = "0000"

PRODUCT_FIELDS = tuple(FEED_PRODUCTS.names)
NUMBER_FIELDS = tuple(field.name for field in FEED_PRODUCTS if field.dataType != STRING)

OK = "ok"
EMPTY = "empty"
INVALID = "invalid"


class BadFeedPolicy(StrEnum):
    """How a catalog sync handles a run with an invalid response or no products."""

    SKIP = "skip"
    PROPAGATE = "propagate"


def with_status(responses: DataFrame) -> DataFrame:
    """Add ``status`` and ``n_products`` without parsing the full product schema.

    A response is valid if its body is a JSON object with the success code and an object
    ``result`` whose ``goodsList`` is absent, null or an array of objects only. A valid response is
    ``ok`` if it has products and ``empty`` otherwise.
    """
    return _parse_responses(
        responses, StructType([FEED_PRODUCTS["goodsCode"]]), ()
    ).drop("products")


def listings(responses: DataFrame, fields: Sequence[str] = PRODUCT_FIELDS) -> DataFrame:
    """Flatten responses into one row per product, keeping one row per empty or invalid response.

    Product rows hold the list index in ``place`` and the typed ``fields``. Other rows have nulls
    in those columns and retain the response ``body``. All rows have the response IDs and ``status``.
    """
    parsed = _parse_responses(
        responses, StructType([StructField(name, STRING) for name in fields]), fields
    )
    exploded = parsed.withColumn(
        "body", F.when(F.col("status") != OK, F.col("body"))
    ).select("*", F.posexplode_outer("products").alias("place", "product"))
    typed_columns = (
        _cast_field(F.col(f"product.{name}"), name).alias(name) for name in fields
    )
    return exploded.select(*FEED_RESPONSES.names, "status", "place", *typed_columns)


def load_feed(responses: DataFrame) -> DataFrame:
    """Build the staging table, with one row per product in the valid responses."""
    return listings(responses).filter("place IS NOT NULL").select(*PRODUCT_FIELDS)


def severity() -> Column:
    """Map the response status to a severity: error if invalid, warning if empty."""
    return F.when(F.col("status") == INVALID, "error").when(
        F.col("status") == EMPTY, "warning"
    )


def run_totals() -> list[Column]:
    """Return the aggregate expressions over ``listings`` used to validate a run."""
    return [
        F.count_if(F.col("status") == INVALID).alias("invalid_responses"),
        F.count_if(F.col("status") == EMPTY).alias("empty_responses"),
        F.count("place").alias("n_products"),
    ]


def is_sound() -> Column:
    """Check that ``run_totals`` show at least one product and no invalid responses."""
    return (F.col("invalid_responses") == 0) & (F.col("n_products") > 0)


def summarize_runs(responses: DataFrame) -> DataFrame:
    """Return one row per run with its ``invalid_responses`` and ``n_products`` counts."""
    return (
        with_status(responses)
        .groupBy("run_id")
        .agg(
            F.count_if(F.col("status") == INVALID).alias("invalid_responses"),
            F.sum("n_products").alias("n_products"),
        )
    )


def field_quality(responses: DataFrame) -> DataFrame:
    """Count present, missing, null and unconvertible values per run and field name."""
    products = _parse_responses(
        responses, MapType(STRING, STRING), NUMBER_FIELDS
    ).select("run_id", F.explode_outer("products").alias("product"))
    fields = products.filter("product IS NOT NULL").select(
        "run_id",
        F.posexplode_outer(_deduplicate_json_keys("product")).alias(
            "nth", "field_name", "text"
        ),
    )
    name, text = F.col("field_name"), F.col("text")
    cast_failed = F.coalesce(
        *(F.when(name == n, _cast_field(text, n).isNull()) for n in NUMBER_FIELDS)
    )
    counts = fields.groupBy("run_id", "field_name").agg(
        F.count_if(F.zeroifnull("nth") == 0).alias("n_leading"),
        F.count("*").alias("n_present"),
        F.count_if(text.isNull()).alias("n_null"),
        F.count_if(text.isNotNull() & cast_failed).alias("n_unconvertible"),
    )
    # Each product counts exactly once in n_leading, even if it has no fields.
    n_products = F.expr("sum(n_leading) OVER (PARTITION BY run_id)")
    return counts.select(
        "run_id",
        "field_name",
        name.isin(*PRODUCT_FIELDS).alias("is_known"),
        "n_present",
        (n_products - F.col("n_present")).alias("n_missing"),
        "n_null",
        "n_unconvertible",
    ).filter("field_name IS NOT NULL")


def _parse_responses(
    responses: DataFrame, product_type: DataType, raw_fields: Sequence[str]
) -> DataFrame:
    """Add ``status``, ``n_products`` and ``products``, which is null for an invalid response."""
    result_schema = StructType([StructField("goodsList", ArrayType(product_type))])
    body_schema = StructType(
        [StructField("code", STRING), StructField("result", result_schema)]
    )
    number_fields = [name for name in raw_fields if name in NUMBER_FIELDS]
    text_fields = [name for name in raw_fields if name not in NUMBER_FIELDS]
    products = F.col("page.result.goodsList")
    is_valid = (
        F.col("page.code").eqNullSafe(SUCCESS_CODE)
        & F.col("page.result").isNotNull()
        & (products.isNull() | F.forall(products, lambda item: item.isNotNull()))
    )
    n_products = F.zeroifnull(F.array_size(products))
    projected = responses.select(*FEED_RESPONSES.names)
    return (
        parse_objects(
            projected, "body", "page", body_schema, text_fields, number_fields
        )
        .withColumns(
            {
                "status": F.when(~is_valid, INVALID)
                .when(n_products > 0, OK)
                .otherwise(EMPTY),
                "n_products": F.when(is_valid, n_products).otherwise(0),
                "products": F.when(is_valid, products),
            }
        )
        .drop("page")
    )


def _cast_field(text: Column, field: str) -> Column:
    return (
        to_number(text, FEED_PRODUCTS[field].dataType)
        if field in NUMBER_FIELDS
        else text
    )


def _deduplicate_json_keys(map_col: str) -> Column:
    """Deduplicate the keys of a parsed JSON object, keeping the last value for each key."""
    keys = F.map_keys(map_col)
    last_entries = F.filter(
        F.map_entries(map_col),
        lambda entry, i: ~F.array_contains(
            F.slice(keys, i + 2, F.size(keys)), entry["key"]
        ),
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(
        F.col(map_col)
    )
