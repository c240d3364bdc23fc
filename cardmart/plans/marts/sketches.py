"""Approximate metrics from mergeable sketches, whose size does not grow with the data."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    unix_date,
)

from cardmart.operators.snowflake import Snowflake
from cardmart.operators.statistics import SKETCH_BITS
from cardmart.schema import AMOUNT, TOTAL
from cardmart.sources.frames import literal_frame

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# A KLL sketch of this size is exact up to this many values; beyond that, its rank error is about 0.04%.
QUANTILE_SKETCH_SIZE = 8_000

HOT_KEY_COLUMNS = ("card_key", "terminal_key")
HOT_KEY_SHARE = 0.005


def approx_active_cards(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily, trailing 7-day and cumulative distinct cards per city, from one HLL sketch per city and day."""
    model = Snowflake.open(spark, location)
    daily_df = (
        model.with_terminal(model.with_card(model.fact))
        .groupBy("terminal_city", "trans_day")
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg("card_dir_key", SKETCH_BITS).alias("cards"),
        )
    )
    city_window = Window.partitionBy("terminal_city").orderBy(unix_date("trans_day"))
    return daily_df.select(
        "terminal_city",
        "trans_day",
        "transactions",
        hll_sketch_estimate("cards").alias("cards_day"),
        hll_sketch_estimate(
            hll_union_agg("cards").over(city_window.rangeBetween(-6, 0))
        ).alias("cards_week"),
        hll_sketch_estimate(hll_union_agg("cards").over(city_window)).alias(
            "cards_to_date"
        ),
    )


def approx_amount_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate amount quantiles per city and operation type, as a basis for transaction limits.

    The sketch stores integer kopecks, so every estimate is an amount present in the data.
    """
    model = Snowflake.open(spark, location)
    sketch = kll_sketch_agg_bigint(
        (col("amt") * 100).cast("bigint"), QUANTILE_SKETCH_SIZE
    )
    kopeck_quantiles = kll_sketch_get_quantile_bigint(
        sketch, lit(list(QUANTILES.values()))
    )
    return (
        model.with_terminal(model.fact.where("amt IS NOT NULL"))
        .groupBy("terminal_city", "oper_type")
        .agg(
            count("*").alias("amounts"),
            F.min("amt").alias("min_amt"),
            F.max("amt").alias("max_amt"),
            *(
                (kopeck_quantiles[i].cast(TOTAL) / 100).cast(AMOUNT).alias(name)
                for i, name in enumerate(QUANTILES)
            ),
        )
    )


def approx_hot_keys(
    spark: SparkSession, location: str, share: float = HOT_KEY_SHARE
) -> DataFrame:
    """Find the card and terminal keys that account for at least `share` of the fact rows and so cause data skew.

    A frequent-items pass yields a few hundred candidates with no false negatives. A second pass counts only those,
    which avoids shuffling the fact table by key.
    """
    fact_df = Snowflake.open(spark, location).fact
    total_rows = fact_df.count()
    frequent_items = fact_df.freqItems(list(HOT_KEY_COLUMNS), share / 2).first()
    candidate_rows = [
        (name, value)
        for name, values in zip(HOT_KEY_COLUMNS, frequent_items)
        for value in values
    ]
    candidates_df = literal_frame(
        spark, candidate_rows, {"column_name": "string", "key_value": "bigint"}
    )
    return (
        fact_df.unpivot([], list(HOT_KEY_COLUMNS), "column_name", "key_value")
        .join(broadcast(candidates_df), ["column_name", "key_value"])
        .groupBy("column_name", "key_value")
        .agg(
            count("*").alias("estimated_rows"),
            lit(total_rows).cast("bigint").alias("total_rows"),
        )
        .where(col("estimated_rows") / col("total_rows") >= share)
    )
