"""Deduplicate and classify staged rows so that each transaction is loaded exactly once."""

from collections.abc import Collection, Mapping
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    exists,
    expr,
    length,
    lit,
    nullif,
    xxhash64,
)

from cardmart.functions.clock import timestamp
from cardmart.functions.labels import first_matching_label
from cardmart.functions.validation import is_valid, violations
from cardmart.operators.periods import Period
from cardmart.operators.sieve import MAX_CELLS, Sieve, bloom_filter_size
from cardmart.operators.skew import find_skewed_keys, slice_rows
from cardmart.schema import FEED_FIELDS, LINE_POSITION, STAGED
from cardmart.sources.frames import can_broadcast
from cardmart.sources.scratch import spilled

CONFLICT = "conflict"
OUT_OF_PERIOD = "out_of_period"
STORED = "stored"
RESENT = "resent"
NEW = "new"

# Report statuses for rows that violate a constraint and for new rows written to the warehouse.
INVALID, LOADED = "invalid", "loaded"

DELIVERY = ["load_ts", "trans_id"]
ID_LIMIT = next(field.limit for field in FEED_FIELDS if field.name == "trans_id")


def batch_sizes(staged: DataFrame) -> dict[datetime, int]:
    """Return the row count of each batch, ordered by load timestamp."""
    return dict(sorted(map(tuple, staged.groupBy("load_ts").count().collect())))


def in_batches(batches: Collection[datetime]) -> Column:
    return col("load_ts").isin([timestamp(batch) for batch in batches])


def has_status(status: str) -> Column:
    return col("status") == status


def collapse_repeats(staged: DataFrame, one_batch: bool = False) -> DataFrame:
    """Deduplicate valid rows by batch and id, setting `conflict` when rows with the same id differ.

    An id's rows are identical if and only if their min and max are equal. Both use map-side aggregation, so
    each task shuffles one row per id regardless of the number of duplicates or variants. Setting `one_batch`
    leaves the result partitioned by id, which avoids a shuffle in `with_prior_occurrences`.
    """
    keys = ["trans_id"] if one_batch else ["trans_id", "load_ts"]
    record = f"struct({', '.join(name for name in STAGED.columns if name not in keys)})"
    min_max_exprs = expr(f"min({record}) AS least"), expr(f"max({record}) AS greatest")
    aggregated = staged.where(is_valid()).groupBy(*keys).agg(*min_max_exprs)
    return aggregated.selectExpr(*keys, "least.*", "least != greatest AS conflict")


def with_prior_occurrences(
    deduplicated: DataFrame, stored: DataFrame, one_batch: bool = False
) -> DataFrame:
    """Add each id's prior occurrences to rows that are unique by batch and id.

    The `stored` column flags ids that exist in the given table. Unless `one_batch` is set, the `earlier` column
    lists the id's non-conflicting rows from earlier batches.
    """
    if not one_batch:
        # An id has at most one row per batch here, which bounds the size of the window and the list.
        prior_batches = (
            Window.partitionBy("trans_id")
            .orderBy("load_ts")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        occurrence = expr("IF(conflict, NULL, struct(load_ts, trans_date))")
        deduplicated = deduplicated.withColumn(
            "earlier", collect_list(occurrence).over(prior_batches)
        )
    return deduplicated.withColumn(
        "stored", col("trans_id").isin(stored.select("trans_id"))
    )


def with_status(
    checked: DataFrame,
    period: Period | None = None,
    opening_batch: datetime | None = None,
) -> DataFrame:
    """Derive `status` from the output of `with_prior_occurrences` without a shuffle. Only `new` rows should be loaded.

    An id rejected in one batch can still be new in a later one. If `opening_batch` started the `period` from an
    empty state, anything stored or delivered before that batch is ignored.
    """

    def was_loaded(occurrence: Column) -> Column:
        return period.holds(occurrence.trans_date) & (
            occurrence.load_ts >= timestamp(opening_batch or datetime.min)
        )

    conditions = {
        CONFLICT: col("conflict"),
        OUT_OF_PERIOD: ~period.holds(col("trans_date")) if period else lit(False),
        STORED: lit(False) if opening_batch else col("stored"),
    }
    if "earlier" in checked.columns:
        conditions[RESENT] = (
            exists("earlier", was_loaded) if period else F.size("earlier") > 0
        )
    return checked.withColumn("status", first_matching_label(conditions, NEW)).drop(
        "conflict", "stored", "earlier"
    )


def check_staged_rows(
    staged: DataFrame, stored: DataFrame, batch_counts: Mapping[datetime, int]
) -> DataFrame:
    """Return one row per batch and valid id, with its prior occurrences. All triage shuffles happen here.

    `batch_counts` is the output of `batch_sizes`. A single batch is shuffled only once. Stored ids are prefiltered
    by the staged ids, so little more than the resent ids is shuffled. When the input is larger than one slice, rows
    whose id occurs nowhere else need no comparison and skip the shuffle.
    """
    return check_staged_rows_with_candidates(staged, stored, batch_counts)[0]


def check_staged_rows_with_candidates(
    staged: DataFrame, stored: DataFrame, batch_counts: Mapping[datetime, int]
) -> tuple[DataFrame, DataFrame]:
    """Return the `check_staged_rows` result and the candidate rows it checked in full, with any `LINE_POSITION`.

    All other staged rows are valid and have a unique id, so downstream checks can skip them.
    """
    one_batch = len(batch_counts) == 1
    size = sum(batch_counts.values())
    staged_ids = _candidate_ids(staged)
    stored = Sieve.of(staged_ids, "trans_id", size).caught(stored)

    def check_duplicates(df: DataFrame) -> DataFrame:
        return with_prior_occurrences(
            collapse_repeats(df, one_batch), stored, one_batch
        )

    if size <= slice_rows(staged.sparkSession):
        return check_duplicates(staged), staged

    # Ids with colliding hashes still go through the full comparison, so collisions do not affect the result.
    id_hash = xxhash64("trans_id").alias("_id_hash")
    duplicate_hashes = (
        staged_ids.select(id_hash)
        .groupBy("_id_hash")
        .count()
        .where("count > 1")
        .drop("count")
    )
    if bloom_filter_size(size) < MAX_CELLS:
        # Materialize the few matching ids to avoid a second full scan. A saturated filter matches too many to copy.
        stored = spilled(stored.select("trans_id"))
    duplicate_filter = Sieve.bloom(
        duplicate_hashes.union(stored.select(id_hash)),
        "_id_hash",
        bloom_filter_size(size),
    )
    duplicate_filter = replace(duplicate_filter, table=spilled(duplicate_filter.table))
    hashed = staged.select(
        *STAGED.columns,
        *(name for name in LINE_POSITION if name in staged.columns),
        id_hash,
    )
    flagged = duplicate_filter.marked(hashed, "_recurs")
    candidates = spilled(
        flagged.where(col("_recurs") | ~is_valid()).drop("_id_hash", "_recurs")
    )
    checked = check_duplicates(candidates)
    default_cols = {"conflict": lit(False), "earlier": array(), "stored": lit(False)}
    unique_rows = duplicate_filter.passed(hashed.where(is_valid())).withColumns(
        default_cols
    )
    return checked.union(unique_rows.select(*checked.columns)), candidates


def unseen_transactions(staged: DataFrame, stored: DataFrame) -> DataFrame:
    """Return valid, non-conflicting staged rows whose id is neither in `stored` nor loaded from an earlier batch."""
    return (
        with_status(check_staged_rows(staged, stored, batch_sizes(staged)))
        .where(has_status(NEW))
        .drop("status")
    )


def invalid_rows(staged: DataFrame) -> DataFrame:
    """Return the full rows that violate a constraint, with all their `violations`."""
    return staged.where(~is_valid()).withColumn("violations", violations())


def get_rejected_rows(staged: DataFrame, classified: DataFrame, size: int) -> DataFrame:
    """Return the invalid, conflicting and out-of-period rows among `size` staged rows, with reasons in `violations`.

    If the conflicting ids can be broadcast, this takes one scan and no shuffle. Otherwise rows are prefiltered by those
    ids before the shuffle. Rows with a skewed id may be exact duplicates, which salting would not distribute, so they
    skip the shuffle and are broadcast-joined to the conflicts for those few ids.
    """
    conflicts = classified.where(has_status(CONFLICT)).select(*DELIVERY)
    out_of_period = classified.where(has_status(OUT_OF_PERIOD)).withColumnRenamed(
        "status", "violations"
    )
    max_conflicts = (
        size if can_broadcast(staged.sparkSession, size) else conflicts.count()
    )
    if can_broadcast(staged.sparkSession, max_conflicts):
        flagged = staged.join(
            broadcast(conflicts.withColumn("_conflict", lit(True))), DELIVERY, "left"
        )
        reasons = coalesce(nullif(violations(), lit("")), lit(CONFLICT))
        rejected = flagged.where(col("_conflict") | ~is_valid()).select(
            *staged.columns, reasons.alias("violations")
        )
        return rejected.unionByName(out_of_period, allowMissingColumns=True)

    valid = staged.where(is_valid())
    skewed_keys = find_skewed_keys(_candidate_ids(staged), "trans_id", at_most=size)
    candidates = Sieve.of(conflicts, "trans_id", max_conflicts).caught(
        valid.where(~skewed_keys.selects())
    )
    conflicting_rows = candidates.join(conflicts, DELIVERY, "left_semi")
    if skewed_keys.values:
        skewed_conflicts = broadcast(conflicts.where(skewed_keys.selects()))
        conflicting_rows = conflicting_rows.unionByName(
            valid.join(skewed_conflicts, DELIVERY, "left_semi")
        )
    return (
        invalid_rows(staged)
        .unionByName(conflicting_rows.withColumn("violations", lit(CONFLICT)))
        .unionByName(out_of_period, allowMissingColumns=True)
    )


def _candidate_ids(staged: DataFrame) -> DataFrame:
    """Return the id of every potentially valid row, without reading any other column."""
    return staged.select("trans_id").where(length("trans_id") <= ID_LIMIT)
