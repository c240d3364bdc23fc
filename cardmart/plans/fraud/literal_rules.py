"""Legacy definitions of the two sequence rules, used to reproduce old reports during a migration.

Both are evaluated per card version rather than per card, and both produce false positives and false negatives.
New reports should use `daily_rules`.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, count, count_if, expr, lit, when

from cardmart.domain import AMOUNT_GUESSING, CITY_HOP
from cardmart.functions.banking import time_range_measures
from cardmart.functions.clock import day_of, is_within_interval
from cardmart.functions.labels import first_matching_label
from cardmart.operators.rules import (
    GUESS_ATTEMPTS,
    GUESS_COLUMNS,
    GUESS_SPAN,
    HOP_SPAN,
    has_nearby_transaction,
)
from cardmart.operators.snowflake import Snowflake
from cardmart.operators.timeline import Timeline
from cardmart.plans.fraud.daily_rules import (
    amount_guessing_alerts,
    as_alerts,
    city_hop_alerts,
    expired_contract_alerts,
    expired_passport_alerts,
    with_cardholder,
)
from cardmart.schema import CARDHOLDER_COLUMNS, TIME_ORDER
from cardmart.sources.frames import union_all


def literal_city_hop_alerts(model: Snowflake, day: date | None) -> DataFrame:
    """Flag card versions with equal transaction counts in two cities, counting those within `HOP_SPAN` of another."""
    model = model.during(day, day, HOP_SPAN)
    facts = model.fact.select("card_key", "terminal_key", *TIME_ORDER)
    timeline = (
        Timeline.of(facts, "card_key", TIME_ORDER)
        .with_previous(["trans_date"])
        .with_next(["trans_date"])
    )
    max_trans_date = F.max("trans_date").alias("trans_date")
    nearby_transactions = model.with_terminal(
        timeline.where(has_nearby_transaction(HOP_SPAN)).rows()
    )
    city_counts = nearby_transactions.groupBy("card_key", "terminal_city").agg(
        count("*").alias("visits"), max_trans_date
    )
    tied_counts = (
        city_counts.groupBy("card_key", "visits")
        .agg(count("*").alias("cities"), max_trans_date)
        .where("cities > 1")
    )
    return as_alerts(
        with_cardholder(tied_counts.groupBy("card_key").agg(max_trans_date), model),
        CITY_HOP,
        "card_key",
    )


def literal_amount_guessing_alerts(model: Snowflake, day: date | None) -> DataFrame:
    """Flag card versions whose only activity for the day is one short sequence of decreasing amounts.

    Equivalent to the legacy rank comparison: the sequence lasts under 20 minutes, and amounts decrease between
    timestamps and are equal at tied timestamps, with nulls sorting highest. If all timestamps are distinct, the result
    must change exactly once, on the last attempt, to a value that sorts later. If any are tied, it must not change.
    """
    facts = model.during(day, day, GUESS_SPAN).fact.select(
        "card_key", *TIME_ORDER, *GUESS_COLUMNS
    )
    lagged_facts = (
        Timeline.of(facts, "card_key", TIME_ORDER)
        .with_previous(["trans_date", *GUESS_COLUMNS])
        .rows()
    )
    is_tied = expr("prev1.trans_date = trans_date")
    is_amount_ordered = when(is_tied, expr("amt <=> prev1.amt")).otherwise(
        expr("coalesce(amt < prev1.amt, amt IS NOT NULL)")
    )
    result_changed = expr("prev1 IS NOT NULL AND NOT oper_result <=> prev1.oper_result")
    result_sorts_later = expr("oper_result IS NULL OR oper_result > prev1.oper_result")
    sequence_stats = lagged_facts.groupBy("card_key").agg(
        count("*").alias("attempts"),
        *time_range_measures(),
        bool_and(col("prev1").isNull() | is_amount_ordered).alias("falling"),
        count_if(is_tied).alias("ties"),
        count_if(result_changed).alias("turns"),
        F.max(when(result_changed & result_sorts_later, col("trans_date"))).alias(
            "turned_up_at"
        ),
    )
    matches = sequence_stats.where(
        (col("attempts") >= GUESS_ATTEMPTS)
        & is_within_interval("first_dt", "last_dt", GUESS_SPAN)
        & expr(
            "falling AND IF(ties > 0, turns = 0, turns = 1 AND turned_up_at = last_dt)"
        )
    )
    return as_alerts(
        with_cardholder(matches.withColumnRenamed("last_dt", "trans_date"), model),
        AMOUNT_GUESSING,
        "card_key",
    )


def fraud_city_hop_literal(
    spark: SparkSession, location: str, day: date | None = None
) -> DataFrame:
    """Run the legacy city-hop rule, which requires two cities with equal transaction counts."""
    model = Snowflake.open(spark, location)
    return literal_city_hop_alerts(model, day or model.business_day)


def fraud_amount_guessing_literal(
    spark: SparkSession, location: str, day: date | None = None
) -> DataFrame:
    """Run the legacy amount-guessing rule, which requires the attempts to be the card's only transactions."""
    model = Snowflake.open(spark, location)
    return literal_amount_guessing_alerts(model, day or model.business_day)


def fraud_report_literal(
    spark: SparkSession, location: str, day: date | None = None
) -> DataFrame:
    """Build the full legacy daily report from the two expiry rules and the legacy sequence rules.

    Sequence alerts dated the previous evening are excluded, matching the old current-day view.
    """
    model = Snowflake.open(spark, location)
    day = day or model.business_day
    rules = (
        expired_passport_alerts,
        expired_contract_alerts,
        literal_city_hop_alerts,
        literal_amount_guessing_alerts,
    )
    alerts = union_all(
        rule(model, day).select("fraud_dt", *CARDHOLDER_COLUMNS, "fraud_type")
        for rule in rules
    )
    return alerts.where(day_of("fraud_dt") == lit(day))


def fraud_rule_migration(
    spark: SparkSession, location: str, day: date | None = None
) -> DataFrame:
    """Report, per sequence rule and card, whether the legacy definition, the current one or both raise an alert."""
    model = Snowflake.open(spark, location)
    day = day or model.business_day
    legacy_alerts = union_all(
        [
            literal_city_hop_alerts(model, day),
            literal_amount_guessing_alerts(model, day),
        ]
    )
    current_alerts = union_all(
        [city_hop_alerts(model, day), amount_guessing_alerts(model, day)]
    )
    alerts_by_column = {
        "legacy_dt": model.with_card(legacy_alerts),
        "current_dt": current_alerts,
    }
    all_alerts = union_all(
        alerts.withColumnRenamed("fraud_dt", name)
        for name, alerts in alerts_by_column.items()
    )
    flagged_cards = all_alerts.groupBy("fraud_type", "card_dir_key").agg(
        *(F.max(name).alias(name) for name in alerts_by_column)
    )
    label_conditions = {
        "legacy_only": col("current_dt").isNull(),
        "current_only": col("legacy_dt").isNull(),
    }
    return flagged_cards.withColumn(
        "flagged_by", first_matching_label(label_conditions, "both")
    )
