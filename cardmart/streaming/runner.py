"""Helpers for starting streaming queries and replaying stored batches through them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardmart.plans.loading.intake import FeedJob, Step, start_job
from cardmart.schema import STAGED, Table
from cardmart.sources.landing import deliver_staged, staged_stream
from cardmart.sources.store import Snapshot, TableStore
from cardmart.sources.tables import open_tables


def start_stream(
    df: DataFrame,
    store: TableStore,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` on each micro-batch and checkpoints under the store's root.

    With a `trigger_interval` such as "1 minute", it keeps running. Otherwise it processes the available data and stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{store.root}/_stream").start()


def start_job_stream(
    job: FeedJob, landing_path: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Run a job on the typed batches that arrive in `landing_path`.

    Spark retries interrupted micro-batches. The job skips data it has already committed, so output is written
    exactly once, even when one batch's files are split across several micro-batches.
    """
    return start_stream(
        staged_stream(job.store.spark, landing_path),
        job.store,
        lambda df, _: job.apply(df),
        trigger_interval,
    )


def replay_batches(
    spark: SparkSession,
    location: str,
    output: str | None,
    step: Step,
    *existing_tables: Table,
) -> Snapshot:
    """Replay a location's staged batches one at a time, restarting the stream from its checkpoint for each."""
    source = open_tables(spark, location)
    job = start_job(spark, source, output, step, *existing_tables)
    landing_path = f"{job.store.root}/landing"
    for _ in deliver_staged(source.read(STAGED), landing_path):
        start_job_stream(job, landing_path).awaitTermination()
    return job.store.snapshot()
