"""Unsupervised models of card behaviour: segmentation and anomaly detection."""

from collections import Counter

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, expr, lit, stddev_pop

from cardmart.domain import DEPOSIT, WITHDRAWAL
from cardmart.operators.skew import salted_join
from cardmart.operators.snowflake import Snowflake
from cardmart.plans.models.features import AT_NIGHT, LOG_AMOUNT
from cardmart.session import run_concurrently
from cardmart.sources.scratch import pinned

# Partial aggregates per card version, and the card-level features derived from them.
VERSION_TOTALS = {
    "uses": "count(*)",
    "amounts": f"count({LOG_AMOUNT})",
    "log_amounts": f"sum({LOG_AMOUNT})",
    "cash_uses": f"count_if(oper_type IN ('{WITHDRAWAL}', '{DEPOSIT}'))",
    "night_uses": f"count_if({AT_NIGHT})",
}
SEGMENT_FEATURES = {
    "log_count": "ln(sum(uses))",
    "mean_log_amt": "coalesce(try_divide(sum(log_amounts), sum(amounts)), 0)",
    "cash_share": "sum(cash_uses) / sum(uses)",
    "night_share": "sum(night_uses) / sum(uses)",
}
CLUSTERING_SEEDS = (1, 2, 3)

# A standard deviation below this threshold is floating-point noise in a constant feature.
MIN_SPREAD = 1e-9

# Number of equal-width time-of-day bands.
NUM_TIME_BANDS = 4
TIME_BAND = f"hour(trans_date) DIV {24 // NUM_TIME_BANDS}"

# Negative log survival function of a unit-variance logistic distribution, written to avoid overflow.
AMOUNT_SURPRISAL = "greatest(amount_z * pi() / sqrt(3), 0) + log1p(exp(-abs(amount_z * pi() / sqrt(3))))"

# Pseudo-count for each card's priors: the bank-wide time-of-day distribution and a log-amount variance of 1.
PRIOR_WEIGHT = 4


def _alias_aggregates(aggregates: dict[str, str]) -> list[Column]:
    return [expr(sql).alias(name) for name, sql in aggregates.items()]


def card_segments(spark: SparkSession, location: str, segments: int = 4) -> DataFrame:
    """Cluster cards by volume, amounts, cash use and night use, giving peer groups for limits and reviews.

    K-means is fitted on standardised features with several seeds; the model with the lowest training cost is used.
    """
    warehouse = Snowflake.open(spark, location)
    version_totals = warehouse.fact.groupBy("card_key").agg(
        *_alias_aggregates(VERSION_TOTALS)
    )
    card_features = pinned(
        warehouse.with_card(version_totals)
        .groupBy("card_dir_key")
        .agg(*_alias_aggregates(SEGMENT_FEATURES))
    )
    feature_stats = card_features.agg(
        *(array(avg(name), stddev_pop(name)) for name in SEGMENT_FEATURES)
    ).first()
    scaled_cols = [
        (col(name) - mean) / stddev
        for name, (mean, stddev) in zip(SEGMENT_FEATURES, feature_stats)
        if stddev and stddev > MIN_SPREAD
    ]
    if not scaled_cols:
        return card_features.withColumn("segment", lit(0))

    training_df = card_features.withColumn(
        "features", array_to_vector(array(*scaled_cols))
    )
    estimators = [
        KMeans(k=segments, seed=seed, tol=0.01, predictionCol="segment")
        for seed in CLUSTERING_SEEDS
    ]
    models = run_concurrently(
        spark,
        *(
            lambda estimator=estimator: estimator.fit(training_df)
            for estimator in estimators
        ),
    )
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(training_df)
        .drop("features")
    )


def card_anomaly_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score how far each transaction deviates from its card's typical amounts, times of day and cities.

    `score` is the sum of three surprisals in nats. Each uses leave-one-out card statistics, so an outlier cannot
    bias its own baseline and a card's only transaction scores low. `amount_z` is the z-score of the log amount
    for the card; its surprisal is based on the upper-tail probability.
    """
    warehouse = Snowflake.open(spark, location)
    transactions = warehouse.with_terminal(
        warehouse.with_card(warehouse.fact), "left"
    ).selectExpr(
        "trans_id",
        "trans_date",
        "card_dir_key",
        "terminal_city",
        f"{LOG_AMOUNT} AS size",
        f"{TIME_BAND} AS band",
    )
    profile_aggs = {
        "uses": "count(*)",
        "sized": "count(size)",
        "size_sum": "sum(size)",
        "size_squares": "sum(size * size)",
        **{f"band{band}": f"count_if(band = {band})" for band in range(NUM_TIME_BANDS)},
    }
    card_city_stats = transactions.groupBy(
        "card_dir_key", col("terminal_city").alias("city")
    ).agg(*_alias_aggregates(profile_aggs))
    # Window partitions are bounded: each card has one row per city.
    card_window = Window.partitionBy("card_dir_key")
    profiles = card_city_stats.withColumns(
        {"uses_here": col("uses")}
        | {name: F.sum(name).over(card_window) for name in profile_aggs}
    )

    global_counts = Counter(
        dict(map(tuple, warehouse.fact.groupBy(expr(TIME_BAND)).count().collect()))
    )
    band_priors = [
        PRIOR_WEIGHT
        * (global_counts[band] + 1)
        / (global_counts.total() + NUM_TIME_BANDS)
        for band in range(NUM_TIME_BANDS)
    ]
    band_count_sql = f"array({', '.join(f'band{band} - 1 + {prior}D' for band, prior in enumerate(band_priors))})[band]"
    squared_deviations_sql = (
        "greatest(size_squares - size * size - (sized - 1) * usual * usual, 0)"
    )
    stddev_sql = f"sqrt(({squared_deviations_sql} + {PRIOR_WEIGHT}) / (sized - 1 + {PRIOR_WEIGHT}))"
    return (
        salted_join(
            transactions,
            profiles,
            warehouse.heavy_cards,
            also=expr("terminal_city <=> city"),
        )
        .withColumn("usual", expr("try_divide(size_sum - size, sized - 1)"))
        .selectExpr(
            "trans_id",
            "card_dir_key",
            "trans_date",
            f"coalesce((size - usual) / {stddev_sql}, 0) AS amount_z",
            f"ln((uses - 1 + {PRIOR_WEIGHT}) / {band_count_sql}) AS hour_surprise",
            "IF(terminal_city IS NULL, 0, ln(uses / uses_here)) AS place_surprise",
        )
        .withColumn("amount_surprise", expr(AMOUNT_SURPRISAL))
        .withColumn("score", expr("amount_surprise + hour_surprise + place_surprise"))
    )
