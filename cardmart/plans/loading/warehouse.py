"""Incremental batch loading for the warehouse, which holds seventeen tables per monthly period.

Each period is a table store under `<root>/periods`. A batch whose latest transaction falls on the first of a month
opens a new, empty period, which becomes visible when that batch commits. Earlier periods remain readable.

The validated rows of every load are retained under `<root>/journal` for replay if an earlier batch is withdrawn.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from cardmart.functions.clock import day_of, timestamp
from cardmart.operators import triage
from cardmart.operators.periods import EXPIRY_COLUMNS, Period, expiry_bounds
from cardmart.plans.loading import steps
from cardmart.plans.loading.intake import (
    SURROGATE_KEYS,
    PendingLoad,
    Delivery,
    Intake,
    Step,
    attach_source_tables,
    iter_pending_loads,
    get_completed_batches,
    summarize_deliveries,
    last_applied,
    mark_completed,
    get_pending_deliveries,
)
from cardmart.plans.loading.seen_ids import add_to_buckets, read_stored_ids, stored_ids
from cardmart.schema import (
    DIMENSIONS,
    FACT,
    HISTORY_MODEL,
    HIGH_CARDINALITY_COLUMNS,
    TIMESTAMP,
    WAREHOUSE_TABLES,
    Table,
)
from cardmart.session import run_concurrently
from cardmart.sources.frames import empty_frame, literal_frame, union_all
from cardmart.sources.periods import WarehouseFolder
from cardmart.sources.scratch import spilled
from cardmart.sources.store import Transaction
from cardmart.sources.tables import Tables

JOURNAL = "journal"
JOURNAL_FILE_ROWS = 50_000

OUTCOME_COLUMNS = {
    "load_ts": TIMESTAMP,
    "period_start": "date",
    "opened": "boolean",
    "out_of_period": "bigint",
    "resent": "bigint",
    "loaded": "bigint",
    "period_rows": "bigint",
}

# One row per load, numbered in completion order.
LOAD_LOG = Table(
    "load_log", {**OUTCOME_COLUMNS, "applied_ts": TIMESTAMP, "load_no": "bigint"}
)

# Commit metadata that a new period inherits from the previous one.
_CARRYOVER_METADATA_KEYS = ("deliveries", "applied_ts", "last_load")


class LoadOutcome(NamedTuple):
    """Load metrics for a batch's valid, non-conflicting rows."""

    load_ts: datetime
    period_start: date | None
    opened: bool
    out_of_period: int
    resent: int
    loaded: int
    period_rows: int


class Load(NamedTuple):
    """Metadata needed to replay a completed batch or correction load."""

    number: int
    load_ts: datetime
    applied_ts: datetime
    delivery: Delivery
    journal: str
    is_correction: bool


def get_completed_loads(metadata: Mapping[str, Any]) -> list[Load]:
    """Return the completed loads of one period, in order."""
    return [
        Load(
            load_no,
            datetime.fromisoformat(load_ts),
            datetime.fromisoformat(applied_ts),
            Delivery(*delivery),
            *rest,
        )
        for load_no, load_ts, applied_ts, delivery, *rest in metadata.get("loads", [])
    ]


class BatchRejectedError(ValueError):
    """Raised in strict mode when a batch contains a row that would otherwise be quarantined."""


@dataclass
class PeriodRun:
    """Consecutive batches that load into the same period.

    If the first batch opens the period, `opens` is that period and `triggers` lists the dates that can no
    longer trigger a rollover.
    """

    opens: Period | None = None
    triggers: list[date] = field(default_factory=list)
    batches: list[datetime] = field(default_factory=list)

    @property
    def opened_by(self) -> datetime | None:
        return self.batches[0] if self.opens else None


def get_batch_date_ranges(df: DataFrame) -> dict[datetime, Row]:
    """Return the transaction and expiry date ranges of each batch with usable rows, ordered by `load_ts`."""
    day = day_of("trans_date")
    agg_exprs = [
        F.min(day).alias("first_day"),
        F.max(day).alias("last_day"),
        *map(expiry_bounds, EXPIRY_COLUMNS),
    ]
    date_ranges = df.where("NOT conflict").groupBy("load_ts").agg(*agg_exprs).collect()
    return {row.load_ts: row for row in sorted(date_ranges)}


def split_by_period(
    batches: Sequence[datetime],
    date_ranges: Mapping[datetime, Row],
    used_dates: set[date],
) -> list[PeriodRun]:
    """Split a sequence of batches at each period rollover.

    `used_dates` holds the first period's start date and the dates that opened a period, so it is empty until a
    period exists. The first usable batch opens one. After that, a rollover requires a batch that ends on the first
    of a month not already in `used_dates`.
    """
    used_dates, runs = set(used_dates), [PeriodRun()]
    for batch_ts in batches:
        bounds = date_ranges.get(batch_ts)
        if bounds and (
            not used_dates
            or (bounds.last_day.day == 1 and bounds.last_day not in used_dates)
        ):
            trigger_dates = (
                [bounds.last_day] if used_dates else [bounds.first_day, bounds.last_day]
            )
            runs.append(
                PeriodRun(Period.opening(bounds.first_day, bounds), trigger_dates)
            )
            used_dates.update(trigger_dates)
        runs[-1].batches.append(batch_ts)
    return [run for run in runs if run.batches]


@dataclass(frozen=True)
class Warehouse(WarehouseFolder):
    """A warehouse stored at `root`.

    `step` is the load step applied to accepted rows, and `fact_tables` hold the ids to deduplicate against. In
    `strict` mode, a load fails instead of quarantining rows.
    """

    step: Step = steps.load_everything
    fact_tables: tuple[Table, ...] = (FACT,)
    strict: bool = False

    def completed(self) -> list[datetime]:
        """Return the completed batches across all periods, in the order they were first loaded."""
        return list(get_completed_batches(self.current().snapshot().notes))

    def last_applied(self) -> datetime | None:
        """Return the effective timestamp of the latest load."""
        return last_applied(self.current().snapshot().notes)

    def withdrawn(self) -> dict[datetime, list[Delivery]]:
        """Return the rolled-back deliveries, which are skipped if redelivered."""
        return get_completed_batches(self.withdrawals().snapshot().notes)

    def pending(self, staged_df: DataFrame) -> dict[datetime, Delivery]:
        """Return the deliveries in `staged_df` that are neither completed nor withdrawn."""
        return self._not_withdrawn(
            get_pending_deliveries(staged_df, self.current().snapshot().notes)
        )

    def create(self, period: Period, trigger_dates: Sequence[date] = ()) -> None:
        """Open a period with empty tables. `trigger_dates` are extra month starts that must not trigger a rollover."""
        with self._opening(period, [period.start, *trigger_dates]) as txn:
            for table in WAREHOUSE_TABLES:
                txn.replace(table, empty_frame(self.spark, table.stored_columns))

    def adopt(
        self,
        source: Tables,
        tables: Sequence[Table] = HISTORY_MODEL,
        also: Mapping[Table, list[str]] | None = None,
    ) -> None:
        """Attach external tables as the first period without copying them. No-op if a period already exists.

        `also` maps additional tables to their paths. These do not affect surrogate keys or dates.
        """
        if self.periods():
            return
        with self._opening(None, []) as txn:
            attach_source_tables(txn, source, tables)
            for table, paths in (also or {}).items():
                txn.attach(table, *paths)
            if period := Period.from_notes(txn.notes):
                txn.notes["spent_days"] = [period.start.isoformat()]

    def load_batch(
        self, df: DataFrame, load_ts: datetime, applied_ts: datetime | None = None
    ) -> LoadOutcome | None:
        """Atomically load one batch, regardless of its age.

        The load takes effect at `applied_ts`, but never before its own `load_ts` or an earlier load. If the same rows
        were already delivered under this `load_ts`, return None and only log zero counters (nothing if withdrawn).
        """
        df = df.withColumn("load_ts", timestamp(load_ts))
        delivery = summarize_deliveries(df).get(load_ts, Delivery())
        if delivery not in get_completed_batches(self.current().snapshot().notes).get(
            load_ts, ()
        ):
            return next(
                iter(self.load_deliveries(df, {load_ts: delivery}, applied_ts)), None
            )
        effective_ts = max(filter(None, [load_ts, applied_ts, self.last_applied()]))
        with self.current().transaction() as txn:
            for dimension in DIMENSIONS:
                steps.log_counters(txn, dimension, [(0, 0, effective_ts, load_ts)])
        return None

    def load_pending(
        self, staged_df: DataFrame, applied_ts: datetime | None = None
    ) -> list[LoadOutcome]:
        """Load all pending staged batches, backfilling any missed nightly runs.

        Equivalent to loading the batches one by one, but batches in the same period share one pass and one commit.
        """
        return self.load_deliveries(staged_df, self.pending(staged_df), applied_ts)

    def load_deliveries(
        self,
        staged_df: DataFrame,
        deliveries: Mapping[datetime, Delivery],
        applied_ts: datetime | None = None,
    ) -> list[LoadOutcome]:
        """Load `deliveries`, a subset of `summarize_deliveries(staged_df)`. Previously delivered rows count as resent.

        If publishing the previous load was interrupted, it is completed first.
        """
        self.refresh_names()
        pending_loads = iter_pending_loads(
            staged_df, self._not_withdrawn(deliveries), self.current().snapshot().notes
        )
        return [
            outcome
            for pending in pending_loads
            for outcome in self._load(pending, applied_ts)
        ]

    def write_journal(self, df: DataFrame) -> tuple[str, DataFrame]:
        """Write a load's input to the journal, and return the entry name and the rows read back from it."""
        entry_name = uuid4().hex[:16]
        return entry_name, spilled(
            df,
            f"{self.root}/{JOURNAL}/{entry_name}",
            JOURNAL_FILE_ROWS,
            plain=HIGH_CARDINALITY_COLUMNS,
        )

    def read_journal(self, load: Load) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{JOURNAL}/{load.journal}").where(
            triage.in_batches([load.load_ts])
        )

    def apply(
        self,
        txn: Transaction,
        intake: Intake,
        deliveries: Mapping[datetime, Delivery],
        journal_entry: str,
        is_correction: bool = False,
    ) -> list[LoadOutcome]:
        """Record the loads in `intake`, run the load step on its rows and log the outcomes."""
        mark_completed(txn, intake, deliveries)
        txn.notes.setdefault("loads", []).extend(
            (
                load_no,
                ts.isoformat(),
                intake.applied(ts).isoformat(),
                deliveries[ts],
                journal_entry,
                is_correction,
            )
            for ts, load_no in intake.load_numbers.items()
        )
        add_to_buckets(txn, intake.rows, intake.size)
        return run_concurrently(
            self.spark, lambda: self._log(txn, intake), lambda: self.step(txn, intake)
        )[0]

    def _load(
        self, pending: PendingLoad, applied_ts: datetime | None
    ) -> list[LoadOutcome]:
        with self._loaded_ids(pending) as loaded_ids_df:
            validated_df, reject_candidates_df = (
                triage.check_staged_rows_with_candidates(
                    pending.staged, loaded_ids_df, pending.sizes
                )
            )
            journal_entry, validated_df = self.write_journal(validated_df)
        used_dates = {
            date.fromisoformat(day)
            for day in self.current().snapshot().notes.get("spent_days", [])
        }
        # A late-arriving delivery for an older batch cannot trigger a rollover.
        can_open_period = not used_dates or pending.continues in (
            None,
            max(self.completed(), default=None),
        )
        outcomes = []
        for run in split_by_period(
            list(pending.sizes),
            get_batch_date_ranges(validated_df) if can_open_period else {},
            used_dates,
        ):
            with (
                self._opening(run.opens, run.triggers)
                if run.opens
                else self.current().transaction()
            ) as txn:
                batch_filter = triage.in_batches(run.batches)
                classified_df = triage.with_status(
                    validated_df.where(batch_filter),
                    Period.from_notes(txn.notes),
                    run.opened_by,
                )
                sizes = {batch_ts: pending.sizes[batch_ts] for batch_ts in run.batches}
                intake = Intake.following(
                    txn.notes,
                    pending.staged.where(batch_filter),
                    classified_df,
                    sizes,
                    applied_ts,
                )
                intake = replace(
                    intake, set_aside=reject_candidates_df.where(batch_filter)
                )
                self._quarantine(txn, intake)
                outcomes += self.apply(txn, intake, pending.deliveries, journal_entry)
        return outcomes

    def _loaded_ids(self, pending: PendingLoad) -> AbstractContextManager[DataFrame]:
        """Return a context manager that yields the transaction ids to deduplicate a pending load against.

        By default these are the current period's ids. A follow-up delivery uses every period since its batch was first
        loaded, and an exact redelivery uses all of its own ids, so a rollover never causes a batch to load twice.
        """
        if batch_ts := pending.continues:
            snapshots = [period.snapshot() for period in self.periods()]
            batch_snapshots = [
                snapshot
                for snapshot in snapshots
                if batch_ts in get_completed_batches(snapshot.notes)
            ]
            if (
                pending.deliveries[batch_ts]
                in get_completed_batches(batch_snapshots[-1].notes)[batch_ts]
            ):
                return nullcontext(
                    pending.staged.select("trans_id").dropna().distinct()
                )
            if len(batch_snapshots) > 1:
                return nullcontext(
                    union_all(
                        read_stored_ids(snapshot, self.fact_tables)
                        for snapshot in batch_snapshots
                    )
                )
        return stored_ids(self.current(), self.fact_tables, pending.size)

    def _not_withdrawn(
        self, deliveries: Mapping[datetime, Delivery]
    ) -> dict[datetime, Delivery]:
        withdrawn = self.withdrawn()
        return {
            ts: delivery
            for ts, delivery in deliveries.items()
            if delivery not in withdrawn.get(ts, ())
        }

    @contextmanager
    def _opening(
        self, period: Period | None, trigger_dates: Sequence[date]
    ) -> Iterator[Transaction]:
        """Yield the first transaction of the next period. Only load-tracking metadata carries over."""
        previous_store = self.current()
        previous_metadata = previous_store.snapshot().notes
        with self.period(
            int(previous_store.root.rpartition("/")[2]) + 1
        ).transaction() as txn:
            for table in WAREHOUSE_TABLES:
                txn.create(table)
            txn.notes.update(
                period.to_notes() if period else {},
                **{
                    key: previous_metadata[key]
                    for key in _CARRYOVER_METADATA_KEYS
                    if key in previous_metadata
                },
                spent_days=previous_metadata.get("spent_days", [])
                + [day.isoformat() for day in trigger_dates],
                last_keys=dict.fromkeys(SURROGATE_KEYS, 0),
                facts=0,
            )
            yield txn

    def _quarantine(self, txn: Transaction, intake: Intake) -> None:
        if self.strict and (
            rejected := triage.get_rejected_rows(
                intake.suspects, intake.triaged, intake.size
            ).first()
        ):
            raise BatchRejectedError(
                f"batch {rejected.load_ts}: transaction {rejected.trans_id}: {rejected.violations}"
            )
        steps.quarantine_rejected_rows(txn, intake)

    def _log(self, txn: Transaction, intake: Intake) -> list[LoadOutcome]:
        status_rows = intake.triaged.groupBy("load_ts", "status").count().collect()
        counts = Counter(
            {
                (batch_ts, status): row_count
                for batch_ts, status, row_count in status_rows
            }
        )
        period = Period.from_notes(txn.notes)
        is_new_period = period is not None and txn.version == 0
        outcomes = []
        for batch_ts in intake.sizes:
            txn.notes["facts"] = (
                txn.notes.get("facts", 0) + counts[batch_ts, triage.NEW]
            )
            outcome = LoadOutcome(
                load_ts=batch_ts,
                period_start=period and period.start,
                opened=is_new_period and batch_ts == min(intake.sizes),
                out_of_period=counts[batch_ts, triage.OUT_OF_PERIOD],
                resent=counts[batch_ts, triage.STORED]
                + counts[batch_ts, triage.RESENT],
                loaded=counts[batch_ts, triage.NEW],
                period_rows=txn.notes["facts"],
            )
            outcomes.append(outcome)
        log_rows = [
            (*row, intake.applied(row.load_ts), intake.load_numbers[row.load_ts])
            for row in outcomes
        ]
        txn.append(
            LOAD_LOG, literal_frame(self.spark, log_rows, LOAD_LOG.columns).coalesce(1)
        )
        return outcomes
