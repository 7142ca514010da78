"""Streak lapse prediction using logistic regression on recent posting activity.

Each user and posting day has five small integer features. Examples are aggregated by feature
combination before fitting, so posts are scanned once and the training set has a bounded size.
"""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nightkeep.functions.dates import previous_day_period, to_day, timestamp_ntz_literal
from nightkeep.operators.streaks import filter_posts_by_period

WEEK, MONTH = 7, 28
FEATURE_COLUMNS = (
    "days_known",
    "days_in_month",
    "days_in_week",
    "posted_day_before",
    "posted_twice",
)
# Added to both labels of each feature combination to keep the fit finite if one label never occurs.
PSEUDO_COUNT = 0.01


def build_lapse_examples(activity: DataFrame, forecast_day: date) -> DataFrame:
    """Return features and a ``lapsed`` label per user and posting day before ``forecast_day``."""
    posts = activity.filter(
        F.col("uid").isNotNull()
        & (F.col("reg_dt") < timestamp_ntz_literal(forecast_day))
    )
    user_window = Window.partitionBy("uid").orderBy("day_no")
    days_since_first_post = F.col("day_no") - F.min("day_no").over(user_window)

    def count_posting_days(lookback_days: int) -> Column:
        return F.count("*").over(user_window.rangeBetween(-lookback_days, -1))

    return (
        posts.groupBy("uid", to_day("reg_dt").alias("day"))
        .agg((F.min("reg_dt") < F.max("reg_dt")).cast("int").alias("posted_twice"))
        .withColumn("day_no", F.unix_date("day"))
        .withColumns(
            {
                "days_known": F.least(days_since_first_post, F.lit(MONTH)),
                "days_in_month": count_posting_days(MONTH),
                "days_in_week": count_posting_days(WEEK),
                "posted_day_before": count_posting_days(1),
                "lapsed": ~F.lead("day_no")
                .over(user_window)
                .eqNullSafe(F.col("day_no") + 1),
            }
        )
        .select("uid", "day", *FEATURE_COLUMNS, "lapsed")
    )


def predict_lapses(examples: DataFrame, forecast_day: date) -> DataFrame:
    """Predict ``lapse_probability`` for each user who posted the day before ``forecast_day``.

    ``examples`` comes from ``build_lapse_examples``. The model is trained on the days before the
    one being scored, since their labels are known.
    """
    previous_day = F.lit(forecast_day - timedelta(days=1))
    log_odds = _fit(examples.filter(F.col("day") < previous_day))
    probability = 1 / (1 + F.exp(-log_odds))
    return examples.filter(F.col("day") == previous_day).select(
        "uid", probability.alias("lapse_probability")
    )


def quality(predictions: DataFrame, activity: DataFrame, forecast_day: date) -> dict:
    """Return the user count, ROC AUC, and predicted and actual lapse rates."""
    forecast_period = previous_day_period(forecast_day + timedelta(days=1))
    post_counts = (
        filter_posts_by_period(activity, forecast_period).groupBy("uid").count()
    )
    # Safe to collect: there is only one probability per feature combination.
    outcomes = sorted(
        predictions.join(post_counts, "uid", "left")
        .groupBy("lapse_probability")
        .agg(F.count_if(F.isnull("count")), F.count("count"))
        .collect()
    )
    n_lapsed = n_retained = concordant_pairs = expected_lapses = 0
    for probability, lapsed, retained in outcomes:
        concordant_pairs += lapsed * (n_retained + retained / 2)
        expected_lapses += probability * (lapsed + retained)
        n_lapsed = n_lapsed + lapsed
        n_retained = n_retained + retained
    n_users = n_lapsed + n_retained
    return {
        "n_users": n_users,
        "area_under_roc": (
            concordant_pairs / (n_lapsed * n_retained)
            if n_lapsed and n_retained
            else None
        ),
        "predicted_share": expected_lapses / n_users if n_users else None,
        "lapsed_share": n_lapsed / n_users if n_users else None,
    }


def _feature_expressions() -> list[Column]:
    def log_odds_of_posting(count_column: str, lookback_days: int) -> Column:
        inactive_days = F.least("days_known", F.lit(lookback_days)) - F.col(
            count_column
        )
        return F.log((F.col(count_column) + 0.5) / (inactive_days + 1.5))

    return [
        log_odds_of_posting("days_in_month", MONTH),
        log_odds_of_posting("days_in_week", WEEK),
        F.log1p("days_known"),
        F.col("posted_day_before").cast("double"),
        F.col("posted_twice").cast("double"),
    ]


def _fit(examples: DataFrame) -> Column:
    """Fit the model and return the lapse log odds as an expression, or 0 for empty input."""
    # There are fewer than 30,000 feature combinations, regardless of the number of users.
    training_df = (
        examples.groupBy(*FEATURE_COLUMNS)
        .agg(F.count_if("lapsed").alias("n_lapsed"), F.count("*").alias("n_days"))
        .selectExpr(
            *FEATURE_COLUMNS,
            "stack(2, 1D, n_lapsed, 0D, n_days - n_lapsed) AS (label, n)"
        )
        .select(
            array_to_vector(F.array(*_feature_expressions())).alias("features"),
            "label",
            (F.col("n") + PSEUDO_COUNT).alias("weight"),
        )
        .repartition(1)
        .persist()
    )
    try:
        if training_df.isEmpty():
            return F.lit(0.0)
        model = LogisticRegression(weightCol="weight", regParam=1e-3, tol=1e-4).fit(
            training_df
        )
    finally:
        training_df.unpersist()
    terms = (
        float(weight) * feature
        for weight, feature in zip(model.coefficients, _feature_expressions())
    )
    return sum(terms, F.lit(model.intercept))
