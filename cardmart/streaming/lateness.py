"""Late data handling for event-time streams. The allowed lateness bounds how far back a batch can change results."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from cardmart.functions.clock import day_of, interval, start_of_day
from cardmart.operators.skew import find_skewed_keys, salted_join
from cardmart.operators.timeline import Timeline
from cardmart.plans.loading.intake import Intake
from cardmart.schema import BY_BATCH, STAGED, TIME_ORDER, TIMESTAMP, Table, feed_types
from cardmart.sources.frames import broadcast_if_small
from cardmart.sources.store import Transaction, conform_to_schema

ALLOWED_LATENESS = timedelta(hours=72)

UNTIMELY_ROWS = Table("set_aside", {**STAGED.columns, "reason": "string"})


def is_future_dated() -> Column:
    """Return whether a row's event time is after its load time, which indicates a clock error."""
    return col("trans_date") > col("load_ts")


def is_timely() -> Column:
    """Return whether a row is not future-dated and is within the allowed lateness when its batch is applied."""
    return ~is_future_dated() & (
        col("trans_date") >= col("applied_ts") - interval(ALLOWED_LATENESS)
    )


def earliest_affected_day(intake: Intake, lookback: timedelta = timedelta(0)) -> date:
    """Return the earliest day the intake can affect, given that a row affects results up to `lookback` before it."""
    return (intake.applied(min(intake.sizes)) - ALLOWED_LATENESS - lookback).date()


def quarantine_untimely_rows(changes: Transaction, intake: Intake) -> None:
    """Quarantine rows that are future-dated or exceed the allowed lateness, recording the reason."""
    reason = when(is_future_dated(), "future").otherwise("too_late")
    changes.append(
        UNTIMELY_ROWS, intake.rows.where(~is_timely()).withColumn("reason", reason)
    )


@dataclass(frozen=True)
class Rescreening:
    """The scope to recompute for an intake: each of its cards, from the day of its earliest timely row (`since`)."""

    changes: Transaction
    intake: Intake

    @cached_property
    def cards(self) -> DataFrame:
        cards_df = (
            self.intake.rows.where(is_timely())
            .groupBy("card_num")
            .agg(F.min(day_of("trans_date")).alias("since"))
        )
        return broadcast_if_small(cards_df, self.intake.size)

    def timeline(self, columns: Sequence[str], lookback: timedelta) -> Timeline:
        """Build a timeline of the affected cards' new and stored timely rows, starting `lookback` before `since`.

        The intake's rows are persisted for later batches. A timely row never postdates its batch, so old batches can be evicted.
        """
        state_table = Table(
            "timely_rows", feed_types("card_num", *TIME_ORDER, *columns), (BY_BATCH,)
        )
        self.changes.forget_batches(
            state_table,
            up_to=start_of_day(earliest_affected_day(self.intake)) - lookback,
        )
        incoming_df = self.intake.rows.where(is_timely()).selectExpr(
            *state_table.stored_columns
        )
        events_df = self.changes.read(state_table).unionByName(incoming_df)
        self.changes.append(state_table, incoming_df)
        self.changes.notes["rows_seen"] = (
            self.changes.notes.get("rows_seen", 0) + self.intake.size
        )

        skewed_keys = find_skewed_keys(
            events_df, "card_num", at_most=self.changes.notes["rows_seen"]
        )
        within_lookback = col("trans_date") + interval(lookback) > col("since").cast(
            TIMESTAMP
        )
        return Timeline.of(
            salted_join(events_df, self.cards, skewed_keys, also=within_lookback),
            "card_num",
            TIME_ORDER,
            skewed_keys,
        )

    def replace(self, table: Table, alerts_df: DataFrame) -> None:
        """Replace the stored alerts for the affected cards and days with `alerts_df`."""
        first_day = earliest_affected_day(self.intake)
        recent_df = self.changes.read(table).where(col("fraud_day") >= first_day)
        affected_cards_df = self.cards.withColumnRenamed("card_num", "card")
        unaffected_df = recent_df.join(
            affected_cards_df,
            expr("card_num = card AND fraud_day >= since"),
            "left_anti",
        )
        self.changes.replace_days(
            table,
            unaffected_df.unionByName(conform_to_schema(alerts_df, table)),
            first_day,
        )


def is_reopened() -> Column:
    """Return whether a `Rescreening` timeline row falls on a day being recomputed rather than in the lookback."""
    return day_of("trans_date") >= col("since")
