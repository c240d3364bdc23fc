"""Turnover and decline metrics by day, location and account."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    count,
    count_if,
    desc,
    expr,
    grouping_id,
    row_number,
)

from cardmart.domain import DEPOSIT, OPERATION_TYPES, PAYMENT, WITHDRAWAL
from cardmart.functions.banking import (
    declined,
    is_successful,
    sum_columns,
    time_range_measures,
    total,
    volume_measures,
)
from cardmart.operators.snowflake import Snowflake
from cardmart.schema import CARDS, TOTAL

FLOWS = {"deposits": DEPOSIT, "withdrawals": WITHDRAWAL, "payments": PAYMENT}


def turnover_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Roll up turnover and declines by day, city and operation type; `level` is the number of rolled-up columns.

    Subtotals are computed from the finest-grain aggregates to avoid replicating the fact rows for each level.
    """
    warehouse = Snowflake.open(spark, location)
    group_keys = ["trans_day", "terminal_city", "oper_type"]
    terminal_totals = warehouse.fact.groupBy(
        "terminal_key", "trans_day", "oper_type"
    ).agg(*volume_measures())
    city_totals = (
        warehouse.with_terminal(terminal_totals, "left")
        .groupBy(*group_keys)
        .agg(*sum_columns("transactions", "declines", "turnover"))
    )
    rollup_totals = city_totals.rollup(*group_keys).agg(
        bit_count(grouping_id()).alias("level"),
        *sum_columns("transactions", "declines"),
        total("turnover").alias("turnover"),
    )
    return rollup_totals.selectExpr(
        "level",
        *group_keys,
        "transactions",
        "declines",
        "turnover",
        "declines / transactions AS decline_rate",
    )


def account_daily_flow(spark: SparkSession, location: str) -> DataFrame:
    """Compute each account's daily inflows, outflows and running net flow from successful transactions."""
    warehouse = Snowflake.open(spark, location)
    transactions = warehouse.fact.where(
        is_successful()
        & col("amt").isNotNull()
        & col("oper_type").isin(*OPERATION_TYPES)
    )
    card_accounts = warehouse.cards.join(warehouse.accounts, "account_key").select(
        "card_key", "account_num"
    )
    daily_flows = (
        warehouse.look_up(transactions, CARDS, card_accounts)
        .groupBy("account_num", "trans_day")
        .agg(
            *(
                total(where=col("oper_type") == oper_type).alias(name)
                for name, oper_type in FLOWS.items()
            )
        )
        .withColumn("net_flow", expr("deposits - withdrawals - payments").cast(TOTAL))
    )
    # Window partitions are bounded: each account has one row per day.
    running_window = Window.partitionBy("account_num").orderBy("trans_day")
    return daily_flows.withColumn(
        "running_net", F.sum("net_flow").over(running_window).cast(TOTAL)
    )


def card_city_activity(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate each card's activity by city and flag the city with the most transactions as its home city."""
    warehouse = Snowflake.open(spark, location)
    card_terminal_stats = warehouse.fact.groupBy("card_key", "terminal_key").agg(
        count("*").alias("transactions"), *time_range_measures()
    )
    card_city_stats = (
        warehouse.with_terminal(warehouse.with_card(card_terminal_stats))
        .groupBy("card_dir_key", "terminal_city")
        .agg(
            *sum_columns("transactions"),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
        )
    )
    # Window partitions are bounded: each card has one row per city.
    card_window = Window.partitionBy("card_dir_key")
    rank_window = card_window.orderBy(
        desc("transactions"), desc("last_dt"), "terminal_city"
    )
    return card_city_stats.withColumns(
        {
            "share": col("transactions") / F.sum("transactions").over(card_window),
            "is_home": row_number().over(rank_window) == 1,
        }
    )


def terminal_decline_hotspots(
    spark: SparkSession, location: str, top: int = 5
) -> DataFrame:
    """Rank the terminals with the most declines in each city, to spot faulty or abused devices."""
    warehouse = Snowflake.open(spark, location)
    version_counts = warehouse.fact.groupBy("terminal_key").agg(
        count("*").alias("transactions"), count_if(declined()).alias("declines")
    )
    enriched_counts = warehouse.with_terminal(version_counts)
    terminal_counts = enriched_counts.groupBy("terminal_city", "terminal_id").agg(
        *sum_columns("transactions", "declines")
    )
    city_rates = terminal_counts.groupBy("terminal_city").agg(
        expr("sum(declines) / sum(transactions) AS city_decline_rate")
    )
    # Spark pushes the rank limit down into each task, which reduces a large city's rows before the shuffle.
    rank_window = Window.partitionBy("terminal_city").orderBy(
        desc("declines"), "transactions", "terminal_id"
    )
    ranked = terminal_counts.where("declines > 0").withColumn(
        "position", row_number().over(rank_window)
    )
    return (
        ranked.where(col("position") <= top)
        .join(city_rates, "terminal_city")
        .selectExpr(
            "terminal_city",
            "position",
            "terminal_id",
            "transactions",
            "declines",
            "declines / transactions AS decline_rate",
            "city_decline_rate",
        )
    )
