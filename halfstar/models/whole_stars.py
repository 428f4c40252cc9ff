"""Model the probability that a user gives a whole-star rather than a half-star rating."""

from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.functions.dates import utc_month
from halfstar.functions.literals import double_sql
from halfstar.functions.metrics import row_count
from halfstar.functions.stars import clamp, is_whole_star
from halfstar.operators.lookup import LookupTable, lookup
from halfstar.session import run_concurrently
from halfstar.sources.scratch import materialize

# The classifier's feature keys, each with the pseudo-count used to smooth it toward the global rate.
PRIOR_RATINGS = {"user_id": 2, "movie_id": 100, "rating_month": 100}

# Log odds are quantized to this many steps per unit for training, so the data aggregates into few weighted rows.
STEPS_PER_LOG_ODDS = 10

PROBABILITY_RANGE = (1e-6, 1 - 1e-6)


def whole_star_counts(ratings: DataFrame, key: str) -> LookupTable:
    """Count all ratings (``<key>_ratings``) and whole-star ratings (``<key>_whole``) per key."""
    counts_df = ratings.groupBy(key).agg(
        row_count(f"{key}_ratings"), F.count_if(is_whole_star()).alias(f"{key}_whole")
    )
    return LookupTable.materialize(
        counts_df,
        key,
        ratings=f"coalesce(sum({key}_ratings), 0)",
        whole=f"coalesce(sum({key}_whole), 0)",
    )


def predict_whole_probability(ratings: DataFrame, df: DataFrame) -> DataFrame:
    """Add ``whole_probability`` to ``df``: the probability of a whole-star rating given the user, movie and month.

    Fits a logistic regression on the smoothed whole-star log odds per user, movie and month.
    Training uses leave-one-out counts to avoid target leakage.
    """
    train_df, scoring_df = (
        input_df.withColumn("rating_month", utc_month()) for input_df in (ratings, df)
    )
    tables = run_concurrently(
        ratings.sparkSession,
        (partial(whole_star_counts, train_df, key) for key in PRIOR_RATINGS),
    )
    total_count = tables[0].stats["ratings"]
    whole_count = tables[0].stats["whole"]
    base_rate = (whole_count + 0.5) / (total_count + 1)
    if whole_count in (0, total_count):
        return df.withColumn(
            "whole_probability", clamp(F.lit(base_rate), PROBABILITY_RANGE)
        )

    def log_odds_sql(excluded_whole: str, excluded_half: str) -> list[str]:
        return [
            f"ln(({key}_whole - {excluded_whole}) / {double_sql(base_rate)} + {prior})"
            f" - ln(({key}_ratings - {key}_whole - {excluded_half}) / {double_sql(1 - base_rate)} + {prior})"
            for key, prior in PRIOR_RATINGS.items()
        ]

    quantized_cols = [
        F.expr(
            f"rint(({odds}) * {STEPS_PER_LOG_ODDS}) / {STEPS_PER_LOG_ODDS} AS {key}_odds"
        )
        for key, odds in zip(PRIOR_RATINGS, log_odds_sql("label", "(1 - label)"))
    ]
    labeled_df = lookup(train_df, *tables).withColumn(
        "label", is_whole_star().cast("int")
    )
    weighted_df, _ = materialize(
        labeled_df.groupBy("label", *quantized_cols).agg(row_count("weight"))
    )
    features = array_to_vector(F.array(*(f"{key}_odds" for key in PRIOR_RATINGS)))
    estimator = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, tol=1e-5
    )
    model = estimator.fit(weighted_df.withColumn("features", features))

    terms = (
        f"{double_sql(weight)} * ({odds})"
        for weight, odds in zip(model.coefficients, log_odds_sql("0", "0"))
    )
    default_counts = {
        f"{key}_{suffix}": 0 for key in PRIOR_RATINGS for suffix in ("ratings", "whole")
    }
    probability = clamp(
        f"1 / (1 + exp(-({double_sql(model.intercept)} + {' + '.join(terms)})))",
        PROBABILITY_RANGE,
    )
    return (
        lookup(scoring_df, *tables)
        .fillna(default_counts)
        .select(*df.columns, probability.alias("whole_probability"))
    )
