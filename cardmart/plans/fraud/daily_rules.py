"""Individual fraud rules evaluated for a single day, which defaults to the date of the latest transaction.

Transactions are checked against the dimension versions they reference, so a later passport renewal clears no alerts.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cardmart.domain import (
    AMOUNT_GUESSING,
    CITY_HOP,
    EXPIRED_CONTRACT,
    EXPIRED_PASSPORT,
    FRAUD_TYPES,
)
from cardmart.functions.banking import cardholder_columns
from cardmart.operators import rules
from cardmart.operators.grouping import last_row_per_group
from cardmart.operators.skew import SkewedKeys, salted_join
from cardmart.operators.snowflake import Snowflake
from cardmart.schema import ACCOUNTS, CARDS, CLIENTS, TIME_ORDER


def as_alerts(matches: DataFrame, fraud_code: str, *id_columns: str) -> DataFrame:
    """Project rule matches to the report schema. `matches` must already include the client columns."""
    label = lit(FRAUD_TYPES[fraud_code]).alias("fraud_type")
    return matches.select(
        *id_columns, col("trans_date").alias("fraud_dt"), *cardholder_columns(), label
    )


def with_cardholder(
    matches: DataFrame,
    model: Snowflake,
    skewed_keys: SkewedKeys = SkewedKeys("card_key"),
) -> DataFrame:
    """Join sequence rule matches to their linked client, dropping matches that have none.

    Rules that can match the same card many times should pass the skewed card versions as `skewed_keys`.
    """
    return salted_join(matches, model.holders().drop("card_dir_key"), skewed_keys)


def expired_passport_alerts(model: Snowflake, day: date | None) -> DataFrame:
    """Return one alert per transaction on `day` whose linked passport had expired."""
    cardholders = model.follow_holder(
        model.cards, model.accounts, model.expired_versions(CLIENTS, day)
    )
    day_model = model.during(day, day)
    return as_alerts(
        day_model.look_up(day_model.fact, CARDS, cardholders),
        EXPIRED_PASSPORT,
        "trans_id",
    )


def expired_contract_alerts(model: Snowflake, day: date | None) -> DataFrame:
    """Return one alert per transaction on `day` whose linked contract had expired."""
    cardholders = model.follow_holder(
        model.cards, model.expired_versions(ACCOUNTS, day), model.clients
    )
    day_model = model.during(day, day)
    return as_alerts(
        day_model.look_up(day_model.fact, CARDS, cardholders),
        EXPIRED_CONTRACT,
        "trans_id",
    )


def city_hop_alerts(
    model: Snowflake, day: date | None, span: timedelta = rules.HOP_SPAN
) -> DataFrame:
    """Return one alert per card for its latest city hop (a change of city within `span`) on `day`."""
    timeline = model.during(day, day, span).card_timeline(
        "trans_day", *rules.HOP_COLUMNS
    )
    hops = rules.city_hops(timeline, span).where(col("trans_day") == lit(day))
    latest_hops = last_row_per_group(
        hops.select("card_dir_key", "card_key", *TIME_ORDER),
        ["card_dir_key"],
        TIME_ORDER,
    )
    return as_alerts(
        with_cardholder(latest_hops, model), CITY_HOP, "card_dir_key", "trans_id"
    )


def amount_guessing_alerts(
    model: Snowflake,
    day: date | None,
    span: timedelta = rules.GUESS_SPAN,
    attempts: int = rules.GUESS_ATTEMPTS,
) -> DataFrame:
    """Return one alert per approved transaction on `day` that ends `attempts` decreasing amounts within `span`."""
    day_model = model.during(day, day, span)
    timeline = day_model.card_timeline("trans_day", *rules.GUESS_COLUMNS)
    matches = rules.amount_guesses(timeline, span, attempts).where(
        col("trans_day") == lit(day)
    )
    return as_alerts(
        with_cardholder(matches, model, day_model.heavy_card_versions),
        AMOUNT_GUESSING,
        "trans_id",
        "card_dir_key",
    )


def fraud_expired_passport(
    spark: SparkSession, location: str, day: date | None = None
) -> DataFrame:
    """Flag the day's transactions, including declined ones, where the client's passport had expired."""
    model = Snowflake.open(spark, location)
    return expired_passport_alerts(model, day or model.business_day)


def fraud_expired_contract(
    spark: SparkSession, location: str, day: date | None = None
) -> DataFrame:
    """Flag the day's transactions, including declined ones, where the account's contract had expired."""
    model = Snowflake.open(spark, location)
    return expired_contract_alerts(model, day or model.business_day)


def fraud_city_hop(
    spark: SparkSession, location: str, day: date | None = None
) -> DataFrame:
    """Flag cards used in two cities within an hour, reporting only each card's latest match of the day."""
    model = Snowflake.open(spark, location)
    return city_hop_alerts(model, day or model.business_day)


def fraud_amount_guessing(
    spark: SparkSession, location: str, day: date | None = None
) -> DataFrame:
    """Flag the day's approved transactions that follow three declines with decreasing amounts within 20 minutes."""
    model = Snowflake.open(spark, location)
    return amount_guessing_alerts(model, day or model.business_day)
