"""Point-in-time transaction features, computed only from the transaction itself and earlier data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from cardmart.domain import DECLINE, DEPOSIT, OPERATION_RESULTS, SUCCESS, WITHDRAWAL
from cardmart.functions.banking import declined
from cardmart.functions.clock import seconds_between, is_within_interval
from cardmart.operators import rules
from cardmart.operators.skew import find_skewed_keys, salted_join
from cardmart.operators.snowflake import Snowflake
from cardmart.operators.timeline import position, running_min, running_sum
from cardmart.schema import CARDS, OPERATION_FIELDS, TIME_ORDER

TEST_DAYS = 7
NIGHT_ENDS_AT = 6

LOG_AMOUNT = "IF(amt > 0, ln(amt), NULL)"
AT_NIGHT = f"hour(trans_date) < {NIGHT_ENDS_AT}"

# Features over the output of `with_card_context` that do not use `oper_result`. Nulls are filled with 0.
BEHAVIOUR_FEATURES = {
    "log_amt": "log_amt",
    "log_amt_squared": "log_amt * log_amt",
    "amt_missing": "log_amt IS NULL",
    "above_usual": "log_amt - try_divide(log_amt_so_far, amounts_so_far)",
    "withdrawal": f"oper_type = '{WITHDRAWAL}'",
    "deposit": f"oper_type = '{DEPOSIT}'",
    "at_atm": "terminal_type = 'ATM'",
    "at_night": AT_NIGHT,
    "quietness": "quietness",
    "new_city": "IF(terminal_city != prev1.terminal_city, quietness, 0)",
    "city_hop": "IF(is_hop, quietness, 0)",
    "retry": "IF(close1, quietness, 0)",
    "lower_retry": "IF(close1 AND amt < prev1.amt, quietness, 0)",
    "second_retry": "IF(close2, quietness, 0)",
    "second_lower_retry": "IF(close2 AND amt < prev1.amt AND prev1.amt < prev2.amt, quietness, 0)",
    "third_retry": "IF(close3, quietness, 0)",
}

# Features that also use the `oper_result` of the current and preceding transactions.
RESULT_FEATURES = {
    "was_declined": f"oper_result = '{DECLINE}'",
    "after_decline": f"IF(close1 AND prev1.oper_result = '{DECLINE}', quietness, 0)",
    "got_through": f"IF(close1 AND prev1.oper_result = '{DECLINE}' AND oper_result = '{SUCCESS}', quietness, 0)",
    "amount_guess": "is_guess",
}


def first_test_day(warehouse: Snowflake) -> date | None:
    """Return the first day of the latest week, which is held out from training as the test set."""
    return warehouse.business_day and warehouse.business_day - timedelta(TEST_DAYS - 1)


def with_card_context(warehouse: Snowflake, cards: DataFrame) -> DataFrame:
    """Enrich each transaction with terminal attributes and card history.

    `cards` maps `card_key` to `card_dir_key` and carries any extra columns the caller needs. Transactions with no
    matching card version are grouped by `card_key` instead. `quietness` decays from 1 towards 0 as a card's hourly
    transaction rate grows, because a quick retry is a weak signal on a high-volume card.
    """
    enriched = warehouse.with_terminal(
        warehouse.look_up(warehouse.fact, CARDS, cards, "left"), "left"
    )
    transactions = enriched.selectExpr(
        "coalesce(string(card_dir_key), concat('version ', card_key)) AS card",
        *TIME_ORDER,
        "trans_day",
        *cards.columns,
        *OPERATION_FIELDS,
        "terminal_id",
        "terminal_type",
        "terminal_city",
        f"{LOG_AMOUNT} AS log_amt",
    )
    timeline = warehouse.by_card(transactions, key="card").with_running(
        uses_so_far=position(),
        first_use=running_min(col("trans_date")),
        log_amt_so_far=running_sum(col("log_amt")),
        amounts_so_far=running_sum(expr("int(log_amt IS NOT NULL)")),
    )
    hourly_rate = col("uses_so_far") / (
        seconds_between("first_use", "trans_date") / 3600 + 24
    )
    return rules.with_rule_context(timeline).withColumns(
        {
            "quietness": 1 / (1 + hourly_rate),
            "is_hop": rules.is_city_hop(),
            "is_guess": rules.is_amount_guess(),
            **{
                f"close{lag}": is_within_interval(
                    f"prev{lag}.trans_date", "trans_date", rules.GUESS_SPAN
                )
                for lag in (1, 2, 3)
            },
        }
    )


def feature_columns(features: dict[str, str]) -> list[str]:
    """Return SQL expressions that cast each feature to double and fill nulls with 0."""
    return [f"coalesce(double({sql}), 0) AS {name}" for name, sql in features.items()]


def with_past_declines(
    df: DataFrame,
    history: DataFrame,
    key: str,
    cutoff_day: date | None,
    output_col: str,
) -> DataFrame:
    """Add the smoothed decline log odds per `key`, using `history` before both the row's day and `cutoff_day`."""
    is_eligible = col("oper_result").isin(*OPERATION_RESULTS) & (
        col("trans_day") < lit(cutoff_day)
    )
    daily_counts = history.groupBy(key, "trans_day").agg(
        count_if(is_eligible).alias("tries"),
        count_if(is_eligible & declined()).alias("fails"),
    )
    # Window partitions are bounded: each key has one row per day.
    prior_days_window = (
        Window.partitionBy(key)
        .orderBy("trans_day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_counts = daily_counts.withColumns(
        {name: F.sum(name).over(prior_days_window) for name in ("tries", "fails")}
    )
    log_odds = expr("ln((coalesce(fails, 0) + 2) / (coalesce(tries - fails, 0) + 25))")
    prior_counts = prior_counts.withColumnRenamed("trans_day", "past_of")
    is_same_day = expr("trans_day = past_of")
    joined = salted_join(
        df, prior_counts, find_skewed_keys(history, key), "left", also=is_same_day
    )
    return joined.withColumn(output_col, log_odds).drop("past_of", "tries", "fails")
