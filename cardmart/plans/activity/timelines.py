"""Sequence metrics over each card's transactions, ordered by time and id across all versions of the card."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    inline,
    lit,
    max_by,
    struct,
    when,
)

from cardmart.functions.banking import declined
from cardmart.functions.clock import interval, seconds_between, is_within_interval
from cardmart.operators.rules import (
    GUESS_ATTEMPTS,
    GUESS_SPAN,
    HOP_SPAN,
    has_nearby_transaction,
)
from cardmart.operators.skew import find_skewed_keys
from cardmart.operators.snowflake import Snowflake
from cardmart.operators.timeline import (
    Timeline,
    key_row_count,
    position,
    running_max,
    running_min,
    running_sum,
)
from cardmart.schema import TIME_ORDER, TOTAL
from cardmart.sources.scratch import pinned


def card_transaction_gaps(spark: SparkSession, location: str) -> DataFrame:
    """Number each card's transactions and compute the gap in seconds to the previous, next and first one."""
    timeline = (
        Snowflake.open(spark, location)
        .card_timeline()
        .with_previous(["trans_date"])
        .with_next(["trans_date"])
        .with_running(
            seq_no=position(),
            card_total=key_row_count(),
            first_dt=running_min(col("trans_date")),
        )
    )
    return timeline.rows().select(
        "trans_id",
        "card_dir_key",
        "seq_no",
        "card_total",
        seconds_between("prev1.trans_date", "trans_date").alias("gap_before"),
        seconds_between("trans_date", "next1.trans_date").alias("gap_after"),
        seconds_between("first_dt", "trans_date").alias("elapsed"),
        has_nearby_transaction(HOP_SPAN).alias("near_neighbour"),
    )


def with_run_start(timeline: Timeline, continues_run: Column) -> Timeline:
    """Group consecutive rows into runs, adding a `run` struct with the time and id of the run's first row.

    A row starts a new run unless `continues_run` is true for it.
    """
    return timeline.with_running(
        run=running_max(when(~continues_run.eqNullSafe(True), struct(*TIME_ORDER)))
    )


def card_burst_attempts(spark: SparkSession, location: str) -> DataFrame:
    """Sessionize card activity into bursts and rank attempts in long bursts, to review amount-guessing near misses.

    A burst continues while gaps stay under 20 minutes, so a high-volume card's whole month can be a single burst.
    """
    timeline = Snowflake.open(spark, location).card_timeline("amt", "oper_result")
    continues_burst = is_within_interval("prev1.trans_date", "trans_date", GUESS_SPAN)
    timeline = (
        timeline.with_previous(["trans_date"])
        .with_next(["trans_date"])
        .where(has_nearby_transaction(GUESS_SPAN))
    )
    attempts = pinned(
        with_run_start(timeline, continues_burst)
        .rows()
        .select(
            *TIME_ORDER,
            "card_dir_key",
            col("run.trans_id").alias("burst_id"),
            seconds_between("run.trans_date", "trans_date").alias("elapsed_seconds"),
            expr("-amt AS highest_first"),
            expr("struct(oper_result IS NULL, oper_result) AS nulls_last"),
        )
    )

    skewed_keys = find_skewed_keys(attempts, "burst_id")
    by_time = Timeline.of(attempts, "burst_id", TIME_ORDER, skewed_keys).with_running(
        attempts=key_row_count()
    )
    ranked = (
        by_time.with_dense_rank("time_rank")
        .where(col("attempts") >= GUESS_ATTEMPTS)
        .rows()
    )
    for rank_col, sort_col in {
        "amt_rank": "highest_first",
        "result_rank": "nulls_last",
    }.items():
        ranked = (
            Timeline.of(ranked, "burst_id", [sort_col, "trans_id"], skewed_keys)
            .with_dense_rank(rank_col)
            .rows()
        )
    return ranked.selectExpr(
        "trans_id",
        "card_dir_key",
        "burst_id",
        "attempts",
        "elapsed_seconds",
        "time_rank",
        "amt_rank",
        "result_rank",
    )


def card_velocity(spark: SparkSession, location: str) -> DataFrame:
    """Compute the card's trailing 20-minute and one-hour counts and amounts for each transaction.

    A sliding window would re-aggregate its whole frame for every row, which is quadratic on a high-volume card.
    Instead, each transaction emits a positive delta at its timestamp and a negative one when it leaves the window,
    and a running sum accumulates them. The query event, the only one with an id, sorts after same-timestamp deltas.
    """
    model = Snowflake.open(spark, location)
    measures = ("count_20m", "declines_20m", "count_1h", "amt_1h")
    one = lit(1)
    decline_flag = declined().cast("int")
    amount = col("amt")
    trans_ts = col("trans_date")

    def build_event(event_ts: Column, **values: Column) -> Column:
        fields = [
            values.get(name, lit(None)).alias(name) for name in ("trans_id", *measures)
        ]
        return struct(event_ts.alias("at"), *fields)

    event_structs = (
        build_event(
            trans_ts,
            count_20m=one,
            declines_20m=decline_flag,
            count_1h=one,
            amt_1h=amount,
        ),
        build_event(trans_ts, trans_id=col("trans_id")),
        build_event(
            trans_ts + interval(GUESS_SPAN), count_20m=-one, declines_20m=-decline_flag
        ),
        build_event(trans_ts + interval(HOP_SPAN), count_1h=-one, amt_1h=-amount),
    )
    events = model.with_card(model.fact).select(
        "card_dir_key", "card_key", inline(array(*event_structs))
    )
    timeline = model.by_card(events, order=["at", "trans_id"])
    running_totals = timeline.with_running(
        **{name: running_sum(col(name)) for name in measures}
    ).rows()
    return running_totals.where("trans_id IS NOT NULL").selectExpr(
        "trans_id",
        "card_dir_key",
        "count_20m",
        "coalesce(declines_20m, 0) AS declines_20m",
        "count_1h",
        f"CAST(coalesce(amt_1h, 0) AS {TOTAL}) AS amt_1h",
    )


def decline_streaks(
    spark: SparkSession, location: str, min_declines: int = 3
) -> DataFrame:
    """Find runs of consecutive declines per card, with a decreasing-amount flag and the transaction after each run."""
    timeline = Snowflake.open(spark, location).card_timeline("amt", "oper_result")
    timeline = timeline.with_previous(["amt", "oper_result"]).with_next(
        ["trans_id", "oper_result", "amt"]
    )
    declines = with_run_start(
        timeline.where(declined()), declined("prev1.oper_result")
    ).rows()
    streaks = declines.groupBy("card_dir_key", "run").agg(
        F.max("trans_date").alias("end_dt"),
        count("*").alias("declines"),
        expr(
            "bool_and(trans_id = run.trans_id OR (amt < prev1.amt) <=> true) AND count(amt) = count(*) AS falling"
        ),
        max_by("next1", struct(*TIME_ORDER)).alias("ending"),
    )
    return streaks.where(col("declines") >= min_declines).selectExpr(
        "run.trans_id AS first_trans_id",
        "card_dir_key",
        "run.trans_date AS start_dt",
        "end_dt",
        "declines",
        "falling",
        "ending.trans_id AS next_trans_id",
        "ending.oper_result AS next_result",
        "ending.amt AS next_amt",
    )
