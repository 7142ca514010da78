"""Predict shop categories with naive Bayes over a product's name, brand, terms and prices.

The model is a table of counts per feature and category. Training is one aggregation and
prediction one join, so neither the vocabulary nor the goods need to fit on one machine.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightkeep.functions.dates import timestamp_ntz_literal
from nightkeep.operators.joins import lookup

# Pseudocount per feature, distributed across the categories in proportion to their priors.
SMOOTHING = 1.0
# Terms of use and prices are largely redundant with the brand, so each field gets this total
# weight relative to one word.
WEAK_FIELD_WEIGHT = 0.3


def mark_targets(goods: DataFrame, cutoff_date: date) -> DataFrame:
    """Return the rows with a non-null ``goods_code``, adding ``is_target``.

    A code is a target if any of its rows is unlabelled or was added on or after ``cutoff_date``.
    """
    needs_category = ~_is_labelled() | (
        F.col("reg_dt") >= timestamp_ntz_literal(cutoff_date)
    )
    codes = goods.groupBy("goods_code").agg(
        (F.count_if(needs_category) > 0).alias("is_target")
    )
    return lookup(goods, codes, "goods_code", "inner")


def predict_categories(labelled_goods: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the most likely category and its probability for each target ``goods_code``."""
    class_counts = labelled_goods.groupBy("category_id").count()
    priors = class_counts.select(
        "category_id",
        (F.col("count") / class_counts.agg(F.sum("count")).scalar()).alias("prior"),
    )
    model = (
        _build_features(labelled_goods, "category_id")
        .groupBy("feature", "category_id")
        .agg(F.count("*").alias("n_goods"))
        .transform(lookup, priors, "category_id")
        .withColumn(
            "evidence", F.log1p(F.col("n_goods") / (SMOOTHING * F.col("prior")))
        )
    )
    target_features = (
        _build_features(targets, "goods_code")
        .groupBy("goods_code", "feature")
        .agg(F.max("weight").alias("weight"))
    )
    scores = (
        lookup(target_features, model, "feature", "inner")
        .groupBy("goods_code", "category_id")
        .agg(F.expr("round(ln(max(prior)) + sum(weight * evidence), 9)").alias("score"))
    )
    relative_score = F.col("score") - F.max("score").over(
        Window.partitionBy("goods_code")
    )
    return (
        scores.withColumn("behind", relative_score)
        .groupBy("goods_code")
        .agg(
            F.expr("min(category_id) FILTER (WHERE behind = 0)").alias(
                "predicted_category"
            ),
            (1 / F.sum(F.exp("behind"))).alias("confidence"),
        )
    )


def compute_accuracy(targets: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return one row with the number of labelled (holdout) target rows and the accuracy on them."""
    labels = targets.filter(_is_labelled()).groupBy("goods_code", "category_id").count()
    return labels.join(predictions, "goods_code", "left").selectExpr(
        "zeroifnull(sum(count)) AS held_back_rows",
        "sum(if(predicted_category = category_id, count, 0)) / sum(count) AS accuracy",
    )


def _is_labelled() -> Column:
    return F.zeroifnull("category_id") > 0


def _build_features(goods: DataFrame, key_col: str) -> DataFrame:
    """Explode each goods row into rows of ``key_col``, hashed ``feature`` and ``weight``.

    Every row has the constant feature ``any``, so it gets a score for every category even if all
    other fields are null.
    """

    def extract_words(column: str) -> Column:
        words = F.regexp_extract_all(F.lower(column), F.lit(r"[\p{L}\p{M}\p{N}]+"), 0)
        return F.array_distinct(words)

    fields = {
        "any": F.lit([""]),
        "name": extract_words("goods_name"),
        "brand": F.array("brand_name"),
        "terms": extract_words("content"),
        "price": F.expr(
            "array(string(floor(log2(coalesce(sale_price, discount_price)))))"
        ),
    }
    tokens_by_field = F.create_map(
        *(arg for name, v in fields.items() for arg in (F.lit(name), v))
    )
    is_weak = F.col("field").isin("terms", "price")
    weight = F.when(
        is_weak, F.try_divide(F.lit(WEAK_FIELD_WEIGHT), F.size("tokens"))
    ).otherwise(1)
    return (
        goods.select(key_col, F.explode(tokens_by_field).alias("field", "tokens"))
        .withColumn("weight", weight)
        .selectExpr(key_col, "field", "weight", "explode(tokens) AS token")
        .filter("token IS NOT NULL")
        .select(key_col, F.xxhash64("field", "token").alias("feature"), "weight")
    )
