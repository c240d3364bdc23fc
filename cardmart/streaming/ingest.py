"""Streaming jobs that incrementally load the staging, fact and dimension tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, struct
from pyspark.sql.streaming import StreamingQuery

from cardmart.functions.banking import time_range_measures, total
from cardmart.functions.validation import is_valid
from cardmart.operators.triage import invalid_rows
from cardmart.plans.feed.staging import (
    MALFORMED_LINES,
    STAGING,
    malformed,
    repair_dates,
    well_formed,
)
from cardmart.plans.loading import steps
from cardmart.plans.loading.dimensions import read_numbered_history
from cardmart.plans.loading.facts import appended_natural_facts
from cardmart.plans.loading.intake import Intake
from cardmart.schema import (
    FACT,
    FEED_LINES,
    LINE_POSITION,
    PERSONAL_FIELDS,
    QUARANTINE,
    TERMINALS,
    TIMESTAMP,
    Table,
    feed_types,
)
from cardmart.sources.csv_feed import parse_text
from cardmart.sources.frames import union_all
from cardmart.sources.landing import deliver_files, text_stream
from cardmart.sources.scratch import pinned
from cardmart.sources.store import TableStore, Transaction
from cardmart.sources.tables import open_tables, open_output_store
from cardmart.streaming.lateness import is_future_dated
from cardmart.streaming.runner import replay_batches, start_stream

INVALID_LINES = Table("invalid_lines", {**LINE_POSITION, **QUARANTINE.columns})
LIVE_CLIENTS = Table(
    "live_clients",
    {
        "client_id": "string",
        **feed_types(*PERSONAL_FIELDS),
        "last_trans_date": TIMESTAMP,
        "last_trans_id": "string",
        "create_dt": TIMESTAMP,
        "transactions": "bigint",
    },
    shard_key="client_id",
)


def ingest_lines(store: TableStore, text: DataFrame, micro_batch: int) -> None:
    """Route new lines to the staging, invalid or malformed table, skipping micro-batches already committed."""
    if micro_batch <= store.snapshot().notes.get("micro_batch", -1):
        return
    parsed_df = parse_text(text)
    repaired_df = repair_dates(well_formed(parsed_df))
    with store.transaction() as changes:
        changes.append(STAGING, repaired_df.where(is_valid()))
        changes.append(INVALID_LINES, invalid_rows(repaired_df))
        changes.append(MALFORMED_LINES, malformed(parsed_df))
        changes.notes["micro_batch"] = micro_batch


def start_csv_ingest(
    store: TableStore, landing_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start a stream that parses, repairs and validates each CSV file in `landing_path` exactly once."""
    return start_stream(
        text_stream(store.spark, landing_path),
        store,
        partial(ingest_lines, store),
        trigger_interval,
    )


def stream_csv_ingest(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Replay the archived CSV files through a landing folder and return ingestion statistics per file."""
    store = open_output_store(spark, output, "ingest")
    landing_path = f"{store.root}/landing"
    for _ in deliver_files(open_tables(spark, location).read(FEED_LINES), landing_path):
        start_csv_ingest(store, landing_path).awaitTermination()

    snapshot = store.snapshot()
    lines_df = union_all(
        [
            snapshot.read(MALFORMED_LINES).selectExpr("file_name", "1 AS malformed"),
            snapshot.read(INVALID_LINES).selectExpr("file_name", "1 AS invalid"),
            snapshot.read(STAGING).selectExpr(
                "file_name", "1 AS accepted", "amt", "trans_date"
            ),
        ]
    )
    counts = [count(name).alias(name) for name in ("malformed", "invalid", "accepted")]
    return lines_df.groupBy("file_name").agg(
        *counts, total().alias("total_amt"), *time_range_measures()
    )


def append_facts(changes: Transaction, intake: Intake) -> None:
    """Append new transactions and quarantine rejected rows."""
    steps.append_natural_facts(changes, intake)
    steps.quarantine_rejected_rows(changes, intake)


def stream_fact_append(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Stream the feed into the fact table, appending each transaction exactly once despite resends and restarts."""
    return appended_natural_facts(
        replay_batches(spark, location, output, append_facts, FACT)
    )


def upsert_live_clients(changes: Transaction, intake: Intake) -> None:
    """Upsert each client's attributes from their latest transaction by event time, regardless of arrival order."""
    incoming_df = intake.rows.where(~is_future_dated()).selectExpr(
        "client_id",
        *PERSONAL_FIELDS,
        "trans_date AS last_trans_date",
        "trans_id AS last_trans_id",
        "applied_ts AS create_dt",
        "1L AS transactions",
        "true AS is_new",
    )
    existing_df = intake.sieve("client_id").caught(changes.read(LIVE_CLIENTS))
    clients_df = (
        union_all([existing_df, incoming_df])
        .groupBy("client_id")
        .agg(
            F.max(struct("last_trans_date", "last_trans_id", *PERSONAL_FIELDS)).alias(
                "last"
            ),
            F.min("create_dt").alias("create_dt"),
            F.sum("transactions").alias("transactions"),
            F.max("is_new").alias("is_changed"),
        )
    )
    changed_df = pinned(
        clients_df.where("is_changed").selectExpr("*", "last.*").drop("last")
    )
    steps.overwrite_rows(changes, LIVE_CLIENTS, changed_df, intake.size)


def stream_scd1_clients(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 1 client table in which late rows never overwrite newer attributes."""
    return (
        replay_batches(spark, location, output, upsert_live_clients)
        .read(LIVE_CLIENTS)
        .drop("last_trans_id")
    )


def stream_scd2_terminals(
    spark: SparkSession, location: str, output: str | None = None
) -> DataFrame:
    """Maintain SCD Type 2 terminal history from the feed, closing and opening versions as batches arrive."""
    return read_numbered_history(
        replay_batches(spark, location, output, steps.merge_terminals), TERMINALS
    ).drop(TERMINALS.key)
