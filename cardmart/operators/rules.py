"""Predicates for the four fraud rules, shared by the batch reports, backtests and streaming jobs.

The two sequence rules read the lag structs (`prev1`, `prev2`, ...) that a `Timeline` adds.
"""

from collections.abc import Mapping
from datetime import timedelta
from functools import reduce
from itertools import pairwise
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, when

from cardmart.domain import (
    AMOUNT_GUESSING,
    CITY_HOP,
    EXPIRED_CONTRACT,
    EXPIRED_PASSPORT,
)
from cardmart.functions.banking import declined, is_successful
from cardmart.functions.clock import day_of, is_within_interval
from cardmart.functions.labels import all_matching_labels
from cardmart.operators.grouping import last_row_per_group
from cardmart.operators.timeline import Timeline
from cardmart.schema import TIME_ORDER

HOP_SPAN = timedelta(hours=1)
GUESS_SPAN = timedelta(minutes=20)
GUESS_ATTEMPTS = 4

# How far daily screening must look back into the previous day.
LOOKBACK = max(HOP_SPAN, GUESS_SPAN)

# Columns that each sequence rule reads from previous transactions, in addition to the timestamp.
HOP_COLUMNS = ("terminal_city",)
GUESS_COLUMNS = ("amt", "oper_result")
SEQUENCE_COLUMNS = (*HOP_COLUMNS, *GUESS_COLUMNS)


def is_expired(expiry_col: str) -> Column:
    """Check whether a document had expired by the transaction date. The expiry date itself counts as expired."""
    return col(expiry_col) <= day_of("trans_date")


def has_nearby_transaction(span: timedelta) -> Column:
    """Check whether the card's previous or next transaction is less than `span` away. Never returns null."""
    is_nearby = is_within_interval(
        "prev1.trans_date", "trans_date", span
    ) | is_within_interval("trans_date", "next1.trans_date", span)
    return is_nearby.eqNullSafe(True)


def is_city_hop(span: timedelta = HOP_SPAN) -> Column:
    """Check whether the card's previous transaction was in another city, less than `span` earlier."""
    return is_within_interval("prev1.trans_date", "trans_date", span) & (
        col("prev1.terminal_city") != col("terminal_city")
    )


def is_amount_guess(
    span: timedelta = GUESS_SPAN, attempts: int = GUESS_ATTEMPTS
) -> Column:
    """Check whether a success follows `attempts - 1` declines within `span`, with strictly decreasing amounts."""
    if attempts < 2:
        raise ValueError("amount guessing takes at least two attempts")
    lag_prefixes = [f"prev{offset}." for offset in range(attempts - 1, 0, -1)]
    conditions = [
        is_successful(),
        *(declined(f"{prefix}oper_result") for prefix in lag_prefixes),
        *(
            col(f"{previous}amt") > col(f"{current}amt")
            for previous, current in pairwise([*lag_prefixes, ""])
        ),
        is_within_interval(f"{lag_prefixes[0]}trans_date", "trans_date", span),
    ]
    return reduce(and_, conditions)


def expiry_rules() -> dict[str, Column]:
    """Return the rules that evaluate a single transaction, keyed by fraud code."""
    return {
        EXPIRED_PASSPORT: is_expired("passport_valid_to"),
        EXPIRED_CONTRACT: is_expired("valid_to"),
    }


def sequence_rules() -> dict[str, Column]:
    """Return the rules that depend on a card's previous transactions, keyed by fraud code."""
    return {CITY_HOP: is_city_hop(), AMOUNT_GUESSING: is_amount_guess()}


def with_rule_context(timeline: Timeline, attempts: int = GUESS_ATTEMPTS) -> DataFrame:
    """Return a card timeline's rows with the lag structs required by both sequence rules."""
    return timeline.with_previous(
        ["trans_date", *SEQUENCE_COLUMNS], attempts - 1
    ).rows()


def city_hops(timeline: Timeline, span: timedelta = HOP_SPAN) -> DataFrame:
    """Return the transactions that match the city hop rule. `prev1` holds the previous city and time."""
    return (
        timeline.with_previous(["trans_date", *HOP_COLUMNS])
        .where(is_city_hop(span))
        .rows()
    )


def amount_guesses(
    timeline: Timeline, span: timedelta = GUESS_SPAN, attempts: int = GUESS_ATTEMPTS
) -> DataFrame:
    """Return the successful transactions that complete an amount guessing sequence."""
    lagged = timeline.with_previous(["trans_date", *GUESS_COLUMNS], attempts - 1)
    return lagged.where(is_amount_guess(span, attempts)).rows()


def flag_violations(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Return one row per input row and violated rule, with the rule's code in `fraud_code`."""
    # Violations are rare, so filtering first is cheaper than exploding empty arrays.
    flagged = df.where(reduce(or_, rules.values())).withColumn(
        "fraud_code", explode(all_matching_labels(rules))
    )
    return flagged.drop(*(name for name in df.columns if name.startswith("prev")))


def keep_last_hops(alerts: DataFrame, card_col: str) -> DataFrame:
    """Deduplicate city hop alerts to the latest per card and day, keeping all alerts from other rules."""
    dedup_key = when(
        col("fraud_code") == CITY_HOP, day_of("trans_date").cast("string")
    ).otherwise(col("trans_id"))
    return last_row_per_group(
        alerts.withColumn("_scope", dedup_key),
        [card_col, "fraud_code", "_scope"],
        TIME_ORDER,
    ).drop("_scope")
