"""Supervised models that score the latest week after training on all earlier data."""

import math
from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, expr, lit, when

from cardmart.domain import OPERATION_RESULTS
from cardmart.functions.banking import declined
from cardmart.operators.rules import is_expired
from cardmart.operators.snowflake import Snowflake
from cardmart.plans.models.features import (
    BEHAVIOUR_FEATURES,
    RESULT_FEATURES,
    feature_columns,
    first_test_day,
    with_card_context,
    with_past_declines,
)
from cardmart.sources.scratch import spilled

# Round coefficients to this many decimals so that scores do not depend on task completion order.
WEIGHT_DECIMALS = 5


def fit_probability(
    df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> Column:
    """Fit a logistic regression on the boolean `label_col` and return its probability as a column expression.

    Fall back to the smoothed base rate if either class is missing from the training data.
    """
    num_labelled, num_positive = df.agg(count(label_col), count_if(label_col)).first()
    if num_positive in (0, num_labelled):
        return lit((num_positive + 1) / (num_labelled + 2))
    training_df = df.where(col(label_col).isNotNull()).select(
        array_to_vector(array(*feature_cols)).alias("features"),
        col(label_col).cast("double").alias("label"),
    )
    model = LogisticRegression(
        regParam=0.1 / math.sqrt(num_labelled), maxIter=30, tol=1e-4
    ).fit(training_df)
    weights = [model.intercept, *model.coefficients]
    logit = " + ".join(
        f"{weight:.{WEIGHT_DECIMALS}f}D * {name}"
        for weight, name in zip(weights, ["1", *feature_cols])
    )
    return expr(f"1 / (1 + exp(-({logit})))")


def fraud_score_model(spark: SparkSession, location: str) -> DataFrame:
    """Train on investigators' fraud labels and score the latest week, to rank cases beyond rule-based alerts."""
    warehouse = Snowflake.open(spark, location)
    features = BEHAVIOUR_FEATURES | RESULT_FEATURES
    is_test = col("trans_day") >= lit(first_test_day(warehouse))
    labels = warehouse.labels.where("is_fraud IN (0, 1)").selectExpr(
        "trans_id", "is_fraud = 1 AS fraud"
    )
    df = with_card_context(
        warehouse, warehouse.cards.select("card_key", "card_dir_key")
    )
    df = df.selectExpr(
        "trans_id", "trans_date", "trans_day", *feature_columns(features)
    )
    df = spilled(
        df.join(labels, "trans_id", "left").where(is_test | col("fraud").isNotNull())
    )
    score = fit_probability(df.where(~is_test), list(features), "fraud")
    return df.where(is_test).select("trans_id", "trans_date", score.alias("score"))


def decline_model(spark: SparkSession, location: str) -> DataFrame:
    """Predict decline probabilities for the latest week, as a baseline for detecting unexpected results."""
    warehouse = Snowflake.open(spark, location)
    test_start = first_test_day(warehouse)
    is_test = col("trans_day") >= lit(test_start)
    cards = warehouse.cards.join(warehouse.accounts, "account_key", "left").select(
        "card_key", "card_dir_key", "valid_to"
    )
    df = with_card_context(warehouse, cards).withColumn("ended", is_expired("valid_to"))
    base_features = BEHAVIOUR_FEATURES | {"contract_ended": "ended"}
    history_feature_keys = {"card_declines": "card", "terminal_declines": "terminal_id"}
    history = spilled(
        df.selectExpr(
            "trans_id",
            "trans_day",
            "oper_result",
            *history_feature_keys.values(),
            *feature_columns(base_features),
        )
    )

    df = history
    for name, key in history_feature_keys.items():
        df = with_past_declines(df, history, key, test_start, name)
    feature_cols = [*base_features, *history_feature_keys]
    label = when(col("oper_result").isin(*OPERATION_RESULTS), declined()).alias(
        "declined"
    )
    df = spilled(df.select("trans_id", "trans_day", label, *feature_cols))
    probability = fit_probability(df.where(~is_test), feature_cols, "declined")
    return df.where(is_test).select(
        "trans_id", "declined", probability.alias("probability")
    )
