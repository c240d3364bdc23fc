"""Streaming jobs that raise alerts as transactions arrive.

Sequence rules use event time: a late row is inserted into its card's timeline, where it can raise or retract
an alert. Each batch therefore re-evaluates its cards, each from the day of that card's earliest new row.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr, struct

from cardmart.functions.banking import cardholder_columns
from cardmart.functions.clock import day_of
from cardmart.operators import rules
from cardmart.operators.skew import salted_join
from cardmart.operators.snowflake import Snowflake
from cardmart.plans.loading.intake import Intake
from cardmart.schema import (
    AMOUNT,
    BY_FRAUD_CODE,
    BY_FRAUD_DAY,
    CARDHOLDER_COLUMNS,
    NAME_FIELDS,
    TIMESTAMP,
    Table,
    feed_types,
)
from cardmart.sources.scratch import spilled
from cardmart.sources.store import Transaction
from cardmart.streaming.lateness import (
    Rescreening,
    is_reopened,
    quarantine_untimely_rows,
)
from cardmart.streaming.runner import replay_batches

EXPIRY_ALERTS = Table(
    "expiry_alerts",
    {
        "trans_id": "string",
        "load_ts": TIMESTAMP,
        "fraud_dt": TIMESTAMP,
        **CARDHOLDER_COLUMNS,
    },
    (BY_FRAUD_DAY, BY_FRAUD_CODE),
)
CITY_HOP_ALERTS = Table(
    "city_hop_alerts",
    {
        "card_num": "string",
        "hops": "bigint",
        "trans_id": "string",
        "fraud_dt": TIMESTAMP,
        "from_city": "string",
        "to_city": "string",
        "passport": "string",
    },
    (BY_FRAUD_DAY,),
)
AMOUNT_GUESSING_ALERTS = Table(
    "amount_guessing_alerts",
    {
        **feed_types("trans_id", "card_num"),
        "first_dt": TIMESTAMP,
        "first_amt": AMOUNT,
        "amt": AMOUNT,
        "fraud_dt": TIMESTAMP,
        **CARDHOLDER_COLUMNS,
    },
    (BY_FRAUD_DAY,),
)
HOLDER_FINDINGS = Table(
    "holder_findings",
    {
        **feed_types("trans_id", "trans_date", "card_num"),
        "finding": "string",
        "feed_value": "string",
        "stored_value": "string",
    },
)

# Maps each finding to the column compared between the feed and the warehouse, in order of precedence.
HOLDER_CHECKS = {
    "other_account": "account_num",
    "other_client": "client_id",
    "other_passport": "passport_num",
}


def raise_expiry_alerts(changes: Transaction, intake: Intake) -> None:
    """Append an alert for each expired document on an incoming transaction."""
    flagged_df = rules.flag_violations(
        intake.rows, rules.expiry_rules()
    ).withColumnRenamed("trans_date", "fraud_dt")
    changes.append(
        EXPIRY_ALERTS,
        flagged_df.select(
            "trans_id", "fraud_code", "load_ts", "fraud_dt", *cardholder_columns()
        ),
    )


def stream_expiry_alerts(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Raise expired-passport and expired-contract alerts as rows arrive, using only each row's own values."""
    alerts_df = replay_batches(spark, location, output, raise_expiry_alerts).read(
        EXPIRY_ALERTS
    )
    return alerts_df.selectExpr(
        "trans_id", "fraud_code", "load_ts", "fraud_dt", *CARDHOLDER_COLUMNS
    )


def rescreen_city_hops(changes: Transaction, intake: Intake) -> None:
    """Recompute the city-hop alerts affected by the batch: the hop count and latest hop per card and day."""
    quarantine_untimely_rows(changes, intake)
    rescreening = Rescreening(changes, intake)
    hops_df = rules.city_hops(
        rescreening.timeline([*rules.HOP_COLUMNS, "passport_num"], rules.HOP_SPAN)
    ).where(is_reopened())
    last_hop = expr(
        "max(struct(trans_date AS fraud_dt, trans_id, prev1.terminal_city AS from_city, terminal_city AS to_city, "
        "passport_num AS passport)) AS last"
    )
    daily_df = hops_df.groupBy("card_num", day_of("trans_date").alias("fraud_day")).agg(
        count("*").alias("hops"), last_hop
    )
    rescreening.replace(CITY_HOP_ALERTS, daily_df.selectExpr("*", "last.*"))


def stream_city_hop(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Detect cards used in different cities within an hour on the live feed. Return one row per card and day."""
    alerts_df = replay_batches(spark, location, output, rescreen_city_hops).read(
        CITY_HOP_ALERTS
    )
    return alerts_df.selectExpr(
        "card_num",
        "fraud_day",
        "hops",
        "trans_id",
        "fraud_dt",
        "from_city",
        "to_city",
        "passport",
    )


def rescreen_amount_guessing(changes: Transaction, intake: Intake) -> None:
    """Recompute the amount-guessing alerts affected by the batch."""
    quarantine_untimely_rows(changes, intake)
    rescreening = Rescreening(changes, intake)
    columns = [*rules.GUESS_COLUMNS, *NAME_FIELDS, "passport_num", "phone"]
    guesses_df = rules.amount_guesses(rescreening.timeline(columns, rules.GUESS_SPAN))
    first_attempt = col(f"prev{rules.GUESS_ATTEMPTS - 1}")
    alerts_df = guesses_df.where(is_reopened()).select(
        "trans_id",
        "card_num",
        first_attempt["trans_date"].alias("first_dt"),
        first_attempt["amt"].alias("first_amt"),
        "amt",
        col("trans_date").alias("fraud_dt"),
        *cardholder_columns(),
    )
    rescreening.replace(AMOUNT_GUESSING_ALERTS, alerts_df)


def stream_amount_guessing(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Detect amount guessing on the live feed, even when the attempts arrive in different batches or out of order."""
    return (
        replay_batches(spark, location, output, rescreen_amount_guessing)
        .read(AMOUNT_GUESSING_ALERTS)
        .drop("fraud_day")
    )


def get_current_holders(model: Snowflake) -> DataFrame:
    """Return each `card_num` with a `stored` struct of the account, client and passport for its current version."""
    holders = model.follow_holder(model.current_cards(), model.accounts, model.clients)
    return holders.select("card_num", struct(*HOLDER_CHECKS.values()).alias("stored"))


def check_holders(changes: Transaction, intake: Intake, holders: DataFrame) -> None:
    """Append the highest-priority finding for each row that does not match `holders` (see `get_current_holders`)."""
    mismatch_clauses = " ".join(
        f"WHEN {name} != stored.{name} THEN array('{finding}', {name}, stored.{name})"
        for finding, name in HOLDER_CHECKS.items()
    )
    finding_expr = expr(
        f"CASE WHEN stored IS NULL THEN array('unknown_card', NULL, NULL) {mismatch_clauses} END"
    )
    joined_df = salted_join(intake.rows, holders, intake.heavy_cards, "left")
    findings_df = joined_df.withColumn("verdict", finding_expr).where(
        "verdict IS NOT NULL"
    )
    changes.append(
        HOLDER_FINDINGS,
        findings_df.selectExpr(
            "*",
            "verdict[0] AS finding",
            "verdict[1] AS feed_value",
            "verdict[2] AS stored_value",
        ),
    )


def stream_holder_check(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Check live transactions against the warehouse for unknown cards and account, client or passport mismatches."""
    holders = spilled(get_current_holders(Snowflake.open(spark, location)))
    return replay_batches(
        spark, location, output, partial(check_holders, holders=holders)
    ).read(HOLDER_FINDINGS)
