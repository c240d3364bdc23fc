"""Streaming jobs that incrementally maintain event-time aggregates.

Each batch is aggregated separately and merged with the stored results for days that can still change. Rows from
earlier batches are never reread.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when, window

from cardmart.functions.banking import declined, sum_columns, volume_measures
from cardmart.functions.clock import time_bucket, is_within_interval
from cardmart.plans.loading.intake import Intake
from cardmart.schema import AMOUNT, TIMESTAMP, TOTAL, Partition, Table
from cardmart.sources.store import Transaction
from cardmart.streaming.lateness import (
    earliest_affected_day,
    is_timely,
    quarantine_untimely_rows,
)
from cardmart.streaming.runner import replay_batches

WINDOW_LENGTH = timedelta(hours=1)
WINDOW_SLIDE = timedelta(minutes=20)
SESSION_GAP = timedelta(minutes=20)

CITY_WINDOWS = Table(
    "city_windows",
    {
        "terminal_city": "string",
        "window_start": TIMESTAMP,
        "transactions": "bigint",
        "declines": "bigint",
        "turnover": TOTAL,
    },
    (Partition("day", "date", "CAST(window_start AS date)"),),
)
CARD_SESSIONS = Table(
    "card_sessions",
    {
        "card_num": "string",
        "start_dt": TIMESTAMP,
        "end_dt": TIMESTAMP,
        "attempts": "bigint",
        "declines": "bigint",
        "max_amt": AMOUNT,
    },
    (Partition("day", "date", "CAST(end_dt AS date)"),),
)


def update_city_windows(changes: Transaction, intake: Intake) -> None:
    """Aggregate timely rows by city and sliding window, and merge them into the stored windows."""
    quarantine_untimely_rows(changes, intake)
    sliding_window = window(
        "trans_date",
        f"{WINDOW_LENGTH.seconds} seconds",
        f"{WINDOW_SLIDE.seconds} seconds",
    )
    incoming_df = (
        intake.rows.where(is_timely())
        .groupBy("terminal_city", sliding_window)
        .agg(*volume_measures())
    )
    first_day = earliest_affected_day(intake, WINDOW_LENGTH)
    existing_df = changes.read(CITY_WINDOWS).where(col("day") >= first_day).drop("day")
    merged_df = (
        existing_df.unionByName(
            incoming_df.withColumn("window_start", col("window.start")).drop("window")
        )
        .groupBy("terminal_city", "window_start")
        .agg(*sum_columns("transactions", "declines", "turnover"))
    )
    changes.replace_days(CITY_WINDOWS, merged_df, first_day)


def stream_city_windows(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Monitor volume and declines per city in one-hour windows that slide by 20 minutes."""
    return (
        replay_batches(spark, location, output, update_city_windows)
        .read(CITY_WINDOWS)
        .drop("day")
    )


def build_partial_sessions(df: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Build one partial session per card and `gap`-sized time bucket, whose rows are always less than `gap` apart."""
    grouped = df.groupBy("card_num", time_bucket("trans_date", gap).alias("slot"))
    return grouped.agg(
        F.min("trans_date").alias("start_dt"),
        F.max("trans_date").alias("end_dt"),
        count("*").alias("attempts"),
        count_if(declined()).alias("declines"),
        F.max("amt").alias("max_amt"),
    ).drop("slot")


def merge_sessions(sessions_df: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Merge each card's sessions that overlap or are less than `gap` apart.

    Even a high-volume card has at most two partial sessions per time bucket, which bounds the window partition size.
    """
    card_window = Window.partitionBy("card_num").orderBy("start_dt")
    with_prev_end_df = sessions_df.withColumn(
        "reached",
        F.max("end_dt").over(card_window.rowsBetween(Window.unboundedPreceding, -1)),
    )
    is_session_start = ~is_within_interval("reached", "start_dt", gap).eqNullSafe(True)
    sessionized_df = with_prev_end_df.withColumn(
        "start_dt", F.max(when(is_session_start, col("start_dt"))).over(card_window)
    )
    return sessionized_df.groupBy("card_num", "start_dt").agg(
        F.max("end_dt").alias("end_dt"),
        *sum_columns("attempts", "declines"),
        F.max("max_amt").alias("max_amt"),
    )


def update_card_sessions(changes: Transaction, intake: Intake) -> None:
    """Merge timely rows into the stored sessions they may affect."""
    quarantine_untimely_rows(changes, intake)
    incoming_df = build_partial_sessions(intake.rows.where(is_timely()))
    first_day = earliest_affected_day(intake, SESSION_GAP)
    card_filter = intake.sieve("card_num")
    existing_df = changes.read(CARD_SESSIONS).where(col("day") >= first_day).drop("day")
    merged_df = merge_sessions(card_filter.caught(existing_df).unionByName(incoming_df))
    changes.replace_days(
        CARD_SESSIONS, card_filter.passed(existing_df).unionByName(merged_df), first_day
    )


def stream_card_sessions(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Sessionize live card activity with a 20-minute inactivity gap, merging sessions connected by late rows."""
    return (
        replay_batches(spark, location, output, update_card_sessions)
        .read(CARD_SESSIONS)
        .drop("day")
    )
