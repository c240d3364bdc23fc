"""Backtest the sequence rules over the whole month to tune them and correct past reports."""

from collections.abc import Sequence
from datetime import timedelta
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    avg,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
)

from cardmart.domain import AMOUNT_GUESSING, CITY_HOP
from cardmart.functions.clock import day_of, interval, seconds_between
from cardmart.functions.labels import all_matching_labels
from cardmart.operators import rules
from cardmart.operators.grouping import join_summary
from cardmart.operators.snowflake import Snowflake
from cardmart.operators.timeline import Timeline
from cardmart.operators.triage import unseen_transactions
from cardmart.schema import CARDS, STAGED, TIME_ORDER
from cardmart.sources.frames import literal_frame, union_all
from cardmart.sources.scratch import pinned

# Threshold combinations to evaluate: (rule code, attempts, span in minutes).
THRESHOLD_GRID = (
    *product([CITY_HOP], [2], [15, 30, 60, 120, 240]),
    *product([AMOUNT_GUESSING], [3, 4, 5], [10, 20, 40]),
)


def rule_threshold_sweep(
    spark: SparkSession,
    location: str,
    sweep: Sequence[tuple[str, int, int]] = THRESHOLD_GRID,
) -> DataFrame:
    """Backtest the sequence rules at several thresholds in one pass, counting hits, cards and investigation outcomes."""

    def matches_rule(code: str, attempts: int, minutes: int) -> Column:
        span = timedelta(minutes=minutes)
        return (
            rules.is_city_hop(span)
            if code == CITY_HOP
            else rules.is_amount_guess(span, attempts)
        )

    model = Snowflake.open(spark, location)
    df = rules.with_rule_context(
        model.card_timeline(*rules.SEQUENCE_COLUMNS), max(trial[1] for trial in sweep)
    )
    # A hit within a shorter span is also a hit within the longest, so prefilter before evaluating every threshold.
    max_spans = {(code, attempts): minutes for code, attempts, minutes in sorted(sweep)}
    candidates = df.where(
        reduce(
            or_, (matches_rule(*rule, minutes) for rule, minutes in max_spans.items())
        )
    )
    hits = candidates.withColumn(
        "trial",
        explode(
            all_matching_labels({str(trial): matches_rule(*trial) for trial in sweep})
        ),
    )
    labeled_hits = hits.join(model.labels, "trans_id", "left")
    counts = labeled_hits.groupBy("trial").agg(
        count("*").alias("hits"),
        count_distinct("card_dir_key").alias("cards"),
        count_if(col("is_fraud") == 1).alias("confirmed"),
        count_if(col("is_fraud") == 0).alias("cleared"),
    )
    grid_schema = {
        "trial": "string",
        "fraud_code": "string",
        "attempts": "int",
        "span_minutes": "int",
    }
    grid = literal_frame(spark, [(str(trial), *trial) for trial in sweep], grid_schema)
    return grid.join(counts, "trial", "left").fillna(0).drop("trial")


def city_hop_routes(spark: SparkSession, location: str) -> DataFrame:
    """Count hops per city pair to distinguish suspicious routes from recurring false positives."""
    hops = rules.city_hops(
        Snowflake.open(spark, location).card_timeline(*rules.HOP_COLUMNS)
    )
    gap_seconds = seconds_between("prev1.trans_date", "trans_date")
    return hops.groupBy(
        col("prev1.terminal_city").alias("from_city"),
        col("terminal_city").alias("to_city"),
    ).agg(
        count("*").alias("hops"),
        count_distinct("card_dir_key").alias("cards"),
        F.min(gap_seconds).alias("min_gap_seconds"),
        avg(gap_seconds).alias("mean_gap_seconds"),
        F.max("trans_date").alias("last_dt"),
    )


def late_row_rescreen(spark: SparkSession, location: str) -> DataFrame:
    """Find the sequence alerts that late-arriving transactions raise or withdraw on days already reported.

    A late row can only affect alerts for its own card, on the same day or just after the next midnight. Only those
    card-days are screened, with and without the late rows.
    """
    model = Snowflake.open(spark, location)
    columns = ["card_num", *TIME_ORDER, *rules.SEQUENCE_COLUMNS]
    first_day, last_day = model.day_range
    staged = unseen_transactions(model.tables.read(STAGED), model.fact)
    in_stored_range = day_of("trans_date").between(lit(first_day), lit(last_day))
    late_rows = pinned(
        staged.where(in_stored_range).selectExpr(*columns, "true AS late")
    )

    affected_days = array(
        day_of("trans_date"),
        (col("trans_date") + interval(rules.LOOKBACK)).cast("date"),
    )
    card_days = late_rows.select("card_num", explode(affected_days).alias("day"))
    # The size of each card's set is bounded by the number of calendar days.
    affected_cards = card_days.groupBy("card_num").agg(collect_set("day").alias("days"))
    facts = model.look_up(
        model.fact,
        CARDS,
        join_summary(model.card_numbers(), affected_cards, "card_num"),
    )
    affected_facts = facts.where(arrays_overlap("days", affected_days))
    stored = model.with_terminal(affected_facts, "left").selectExpr(
        *columns, "false AS late"
    )
    timeline = Timeline.of(
        pinned(stored.unionByName(late_rows)), "card_num", TIME_ORDER
    )

    def find_alerts(card_timeline: Timeline, change_type: str) -> DataFrame:
        flagged = rules.flag_violations(
            rules.with_rule_context(card_timeline), rules.sequence_rules()
        )
        alerts = rules.keep_last_hops(
            flagged.select("card_num", *TIME_ORDER, "fraud_code"), "card_num"
        )
        return alerts.withColumn("change", lit(change_type))

    all_alerts = union_all(
        [
            find_alerts(timeline.where(~col("late")), "withdrawn"),
            find_alerts(timeline, "raised"),
        ]
    )
    grouped = all_alerts.groupBy(
        "trans_id", "fraud_code", "card_num", col("trans_date").alias("fraud_dt")
    )
    return (
        grouped.agg(F.max("change").alias("change"), count("*").alias("times"))
        .where("times = 1")
        .drop("times")
    )
