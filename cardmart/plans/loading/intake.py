"""Exactly-once ingestion of staged batches.

A load step is a function of a transaction and an `Intake`. The full warehouse load, the single-table jobs and the
streaming jobs share the same steps.

A batch may arrive in several deliveries. An exact duplicate of an earlier delivery is skipped. Any other is triaged
like a new batch: ids that are already loaded are ignored, and every other row is loaded or quarantined.

Batches may arrive out of order, so each row has two timestamps. `load_ts` is the immutable batch identifier, stored on
facts, quarantined rows and logs. `applied_ts` is the effective time, used for versions and updates. It equals
`load_ts` unless a later batch was applied first, so effective times never decrease.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import datetime
from functools import cached_property, partial
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from cardmart.functions.clock import clamp_timestamp
from cardmart.operators.periods import EXPIRY_COLUMNS, Period, expiry_bounds
from cardmart.operators.scd2 import drop_unchanged_rows
from cardmart.operators.sieve import Sieve
from cardmart.operators.skew import (
    SkewedKeys,
    find_skewed_keys,
    find_skewed_keys_by_column,
    slice_rows,
)
from cardmart.operators.triage import (
    CONFLICT,
    NEW,
    check_staged_rows,
    has_status,
    in_batches,
    with_status,
)
from cardmart.plans.loading.seen_ids import add_to_buckets, stored_ids
from cardmart.schema import (
    DIMENSIONS,
    FACT,
    FEED_COLUMNS,
    HIGH_CARDINALITY_COLUMNS,
    STAGED,
    Dimension,
    Table,
)
from cardmart.session import run_concurrently
from cardmart.sources.compaction import compact_small_files
from cardmart.sources.frames import union_all
from cardmart.sources.scratch import pinned, spilled
from cardmart.sources.store import Snapshot, TableStore, Transaction
from cardmart.sources.tables import Tables, open_tables, open_output_store

SURROGATE_KEYS = (
    "terminal_key",
    "client_key",
    "account_key",
    "card_key",
    "card_dir_key",
)

# Alias the feed's identifier columns to their warehouse names.
WAREHOUSE_NAMES = ("client AS client_id", "terminal AS terminal_id")

# Transaction ids that a job has ingested, until a large batch migrates them to the bucketed table.
SEEN_IDS = Table("seen_ids", {"trans_id": "string"})

# These limits keep the commits of a long-running job small. Tracking completed batches is only an optimization: a
# pruned batch that is redelivered is triaged again, and no row is loaded or quarantined twice.
REMEMBERED_BATCHES = 1_000
COMMITS_PER_COMPACTION = 50


class Delivery(NamedTuple):
    """Row count and order-independent checksum of one delivery of a batch."""

    rows: int = 0
    checksum: int = 0


class CondensedIntake(NamedTuple):
    """The rows of a large intake that can change a dimension, with skew and size hints for its merges."""

    rows: DataFrame
    is_even: bool
    outnumbers_stored: bool


@dataclass(frozen=True)
class Intake:
    """A group of batches loaded together.

    `staged` holds their rows as delivered, and `triaged` holds one materialized row per batch and id with its status.
    `sizes` maps each batch to its staged row count, in arrival order. If triage has isolated the suspect rows in
    `set_aside`, the checks for rejected and duplicate rows read only those.

    No batch is applied earlier than `not_before`. Load numbers are assigned to the batches from `first_load_no`.

    A `legacy` intake uses the old dimension merge semantics: resent rows are included, and each row is compared with
    every historical version of its entity instead of only the current one.
    """

    staged: DataFrame
    triaged: DataFrame
    sizes: Mapping[datetime, int]
    not_before: datetime | None = None
    first_load_no: int = 1
    legacy: bool = False
    set_aside: DataFrame | None = None
    _condensed: dict[Dimension, CondensedIntake] = field(
        default_factory=dict, init=False, repr=False, compare=False
    )

    @classmethod
    def following(
        cls,
        metadata: Mapping[str, Any],
        staged: DataFrame,
        triaged: DataFrame,
        sizes: Mapping[datetime, int],
        applied_ts: datetime | None = None,
    ) -> "Intake":
        """Create the next intake from a store's `metadata`, effective no earlier than its last load or `applied_ts`."""
        lower_bounds = (applied_ts, last_applied(metadata))
        return cls(
            staged,
            triaged,
            sizes,
            max(filter(None, lower_bounds), default=None),
            metadata.get("last_load", 0) + 1,
        )

    def applied(self, batch: datetime) -> datetime:
        """Return the effective time of a batch."""
        return max(batch, self.not_before or batch)

    @property
    def applied_ts(self) -> datetime:
        """The effective time of the latest batch."""
        return self.applied(max(self.sizes))

    @property
    def delayed_until(self) -> datetime | None:
        """`not_before` if any batch is at or before it (a late arrival or a redelivery), otherwise None."""
        return (
            self.not_before
            if self.not_before and min(self.sizes) <= self.not_before
            else None
        )

    @property
    def load_numbers(self) -> dict[datetime, int]:
        return {
            batch: load_no
            for load_no, batch in enumerate(self.sizes, self.first_load_no)
        }

    @property
    def suspects(self) -> DataFrame:
        """A superset of the staged rows that are invalid or have a duplicate id."""
        return self.staged if self.set_aside is None else self.set_aside

    @cached_property
    def rows(self) -> DataFrame:
        """The transactions to load, with both `load_ts` and `applied_ts`."""
        should_load = ~has_status(CONFLICT) if self.legacy else has_status(NEW)
        applied_ts = clamp_timestamp("load_ts", self.delayed_until).alias("applied_ts")
        return (
            self.triaged.where(should_load)
            .select("*", *map(expr, WAREHOUSE_NAMES), applied_ts)
            .drop("status")
        )

    @cached_property
    def heavy(self) -> dict[str, SkewedKeys]:
        """The skewed values of each dimension's natural key, detected from one shared sample."""
        keys = [dimension.natural_key for dimension in DIMENSIONS]
        return (
            find_skewed_keys_by_column(self.rows, keys)
            if self.is_large
            else {key: SkewedKeys(key) for key in keys}
        )

    @property
    def heavy_cards(self) -> SkewedKeys:
        return self.heavy["card_num"]

    def condense(self, stored_row_counts: Mapping[Dimension, int]) -> None:
        """Prefilter a large intake with `drop_unchanged_rows` once per dimension, for both the SCD1 and SCD2 merges.

        `stored_row_counts` estimates the size of each dimension and affects only performance.
        """

        def prefilter(dimension: Dimension) -> tuple[Dimension, CondensedIntake]:
            key = dimension.natural_key
            candidates = spilled(
                drop_unchanged_rows(self.rows, dimension, skewed_keys[key]),
                plain=HIGH_CARDINALITY_COLUMNS,
            )
            is_balanced = not (
                skewed_keys[key].values and find_skewed_keys(candidates, key).values
            )
            return dimension, CondensedIntake(
                candidates, is_balanced, self.size >= stored_row_counts[dimension]
            )

        if self.is_large:
            skewed_keys = self.heavy
            self._condensed.update(
                run_concurrently(
                    self.rows.sparkSession,
                    *(partial(prefilter, dimension) for dimension in DIMENSIONS),
                )
            )

    def rows_for(self, dimension: Dimension) -> DataFrame:
        """Return `rows`, or after `condense` only those that can change the dimension."""
        return (
            self._condensed[dimension].rows
            if dimension in self._condensed
            else self.rows
        )

    def is_even(self, dimension: Dimension) -> bool:
        """Return whether `rows_for(dimension)` is known to have no skewed keys."""
        return dimension in self._condensed and self._condensed[dimension].is_even

    def outnumbers(self, dimension: Dimension) -> bool:
        """Return whether the intake is known to be large and to have at least as many rows as the stored dimension."""
        return (
            dimension in self._condensed
            and self._condensed[dimension].outnumbers_stored
        )

    def sieve(self, key: str) -> Sieve:
        """Build a filter for the stored rows whose `key` matches a row to load."""
        rows_by_key = {
            dimension.natural_key: self.rows_for(dimension)
            for dimension in self._condensed
        }
        return Sieve.of(rows_by_key.get(key, self.rows), key, self.size)

    @property
    def size(self) -> int:
        return sum(self.sizes.values())

    @property
    def is_large(self) -> bool:
        """Whether there are more rows than one task should handle."""
        return self.size > slice_rows(self.staged.sparkSession)


Step = Callable[[Transaction, Intake], Any]


def with_full_history(step: Step) -> Step:
    """Wrap an SCD2 merge step to run in legacy mode, which compares rows against the full history."""
    return lambda txn, intake: step(txn, replace(intake, legacy=True))


@dataclass(frozen=True)
class PendingLoad:
    """Staged rows to ingest in one commit: new batches, or an additional delivery of the completed batch `continues`."""

    staged: DataFrame
    deliveries: Mapping[datetime, Delivery]
    continues: datetime | None = None

    @property
    def sizes(self) -> dict[datetime, int]:
        return {
            batch: delivery.rows for batch, delivery in sorted(self.deliveries.items())
        }

    @property
    def size(self) -> int:
        return sum(self.sizes.values())


def summarize_deliveries(staged: DataFrame) -> dict[datetime, Delivery]:
    """Return the row count and checksum of each batch in `staged`, ordered by `load_ts`."""
    checksum_expr = expr(
        f"sum(CAST(xxhash64({', '.join(FEED_COLUMNS)}) AS decimal(20)))"
    )
    batch_stats = staged.groupBy("load_ts").agg(count("*"), checksum_expr).collect()
    return {
        batch: Delivery(row_count, int(checksum))
        for batch, row_count, checksum in sorted(batch_stats)
    }


def get_completed_batches(
    metadata: Mapping[str, Any],
) -> dict[datetime, list[Delivery]]:
    """Return the batches that a store has ingested, with their deliveries."""
    return {
        datetime.fromisoformat(batch): [Delivery(*delivery) for delivery in deliveries]
        for batch, deliveries in metadata.get("deliveries", {}).items()
    }


def last_applied(metadata: Mapping[str, Any]) -> datetime | None:
    """Return the effective time of a store's last load, if any."""
    return (
        datetime.fromisoformat(metadata["applied_ts"])
        if "applied_ts" in metadata
        else None
    )


def mark_completed(
    txn: Transaction, intake: Intake, deliveries: Mapping[datetime, Delivery]
) -> None:
    """Record an intake's deliveries as completed, in the same commit as their rows."""
    for batch in intake.sizes:
        txn.notes.setdefault("deliveries", {}).setdefault(batch.isoformat(), []).append(
            deliveries[batch]
        )
    txn.notes.update(
        applied_ts=intake.applied_ts.isoformat(),
        last_load=max(intake.load_numbers.values()),
    )


def get_pending_deliveries(
    staged: DataFrame, metadata: Mapping[str, Any]
) -> dict[datetime, Delivery]:
    """Return the deliveries in `staged` that are not duplicates of a completed delivery."""
    completed = get_completed_batches(metadata)
    return {
        batch: delivery
        for batch, delivery in summarize_deliveries(staged).items()
        if delivery not in completed.get(batch, ())
    }


def iter_pending_loads(
    staged: DataFrame,
    deliveries: Mapping[datetime, Delivery],
    metadata: Mapping[str, Any],
) -> Iterator[PendingLoad]:
    """Yield one load per additional delivery of a completed batch, then one for all new batches regardless of age."""
    completed = get_completed_batches(metadata)
    for batch in sorted(deliveries.keys() & completed.keys()):
        yield PendingLoad(
            staged.where(in_batches([batch])),
            {batch: deliveries[batch]},
            continues=batch,
        )
    if new_batches := {
        batch: delivery
        for batch, delivery in deliveries.items()
        if batch not in completed
    }:
        yield PendingLoad(staged.where(in_batches(new_batches)), new_batches)


def attach_source_tables(
    txn: Transaction, source: Tables, tables: Sequence[Table]
) -> None:
    """Attach external tables as the store's initial state, without copying their data.

    New surrogate keys start above the maximum found in any of the tables, so an orphaned foreign key never resolves
    to a new version. The period starts on the date of the earliest fact.
    """
    for table in tables:
        txn.attach(table, *source.paths(table.name))
    summary_columns = (*SURROGATE_KEYS, *EXPIRY_COLUMNS, "trans_day")
    combined = union_all(
        txn.read(table).selectExpr(
            f"1 AS {table.name}",
            *(name for name in summary_columns if name in table.stored_columns),
        )
        for table in tables
    )
    keys = [name for name in SURROGATE_KEYS if name in combined.columns]
    agg_exprs = [F.max(name).alias(name) for name in keys] + [
        count(table.name).alias(table.name) for table in tables
    ]
    agg_exprs += [
        expiry_bounds(name) for name in EXPIRY_COLUMNS if name in combined.columns
    ]
    if FACT in tables:
        agg_exprs += [
            F.min("trans_day").alias("first_day"),
            F.max("trans_day").alias("last_day"),
        ]
    summary = combined.agg(*agg_exprs).first().asDict()
    txn.notes.update(
        last_keys={name: summary[name] or 0 for name in keys},
        adopted_rows={table.name: summary[table.name] for table in tables},
        facts=summary.get(FACT.name, 0),
    )
    if summary.get("first_day"):
        txn.notes.update(Period.opening(summary["first_day"], summary).to_notes())
        txn.notes["adopted_days"] = {
            FACT.name: [summary[day].isoformat() for day in ("first_day", "last_day")]
        }


@dataclass(frozen=True)
class FeedJob:
    """A load step with its own store, applied exactly once to each transaction in the feed."""

    store: TableStore
    step: Step

    def apply(self, staged: DataFrame) -> None:
        """Ingest the new deliveries in `staged`, committing each pending load atomically."""
        metadata = self.store.snapshot().notes
        for load in iter_pending_loads(
            staged, get_pending_deliveries(staged, metadata), metadata
        ):
            with stored_ids(self.store, [SEEN_IDS], load.size) as seen_ids:
                triaged = pinned(
                    with_status(check_staged_rows(load.staged, seen_ids, load.sizes))
                )
            with self.store.transaction() as txn:
                _prune_and_compact(txn)
                intake = Intake.following(txn.notes, load.staged, triaged, load.sizes)
                if not add_to_buckets(txn, intake.rows, intake.size):
                    txn.append(SEEN_IDS, intake.rows)
                self.step(txn, intake)
                mark_completed(txn, intake, load.deliveries)


def _prune_and_compact(txn: Transaction) -> None:
    """Prune the oldest batches from the commit metadata and periodically compact small files."""
    for batch in sorted(txn.notes.get("deliveries", {}))[:-REMEMBERED_BATCHES]:
        del txn.notes["deliveries"][batch]
    if txn.version and txn.version % COMMITS_PER_COMPACTION == 0:
        compact_small_files(txn, own_only=True)


def start_job(
    spark: SparkSession, source: Tables, output: str | None, step: Step, *stored: Table
) -> FeedJob:
    """Create a job that resumes from the store at `output`, or initializes it from the `stored` tables of `source`."""
    store = open_output_store(spark, output, "load")
    if stored and not store.exists():
        with store.transaction() as txn:
            attach_source_tables(txn, source, stored)
            txn.attach(SEEN_IDS, *txn.paths(FACT.name))
    return FeedJob(store, step)


def run_job(
    spark: SparkSession, location: str, output: str | None, step: Step, *stored: Table
) -> Snapshot:
    """Apply one step to the staged batches at `location`, starting from its `stored` tables."""
    source = open_tables(spark, location)
    job = start_job(spark, source, output, step, *stored)
    job.apply(source.read(STAGED))
    return job.store.snapshot()
