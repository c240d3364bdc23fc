"""Tests for duplicate, split and late-arriving batches. All rows, including malformed lines, are synthetic."""

from datetime import date
from decimal import Decimal

import pytest
from cardmart.plans.loading import intake, steps
from cardmart.plans.loading.intake import SEEN_IDS, FeedJob
from cardmart.schema import FACT, NATURAL_FACT, QUARANTINE, STAGED, TERMINALS
from cardmart.sources.store import TableStore
from cardmart.streaming.ingest import append_facts
from cardmart.streaming.runner import start_job_stream
from tests.small_bank import day, fact, staged
from tests.support import to_csv_line, make_table_df, values

ZERO_AMOUNT = {"amt": Decimal(0)}


def as_line(row):
    return row if isinstance(row, str) else to_csv_line(row)


def test_batch_split_across_two_triggers_loses_no_rows(spark, tmp_path):
    job = FeedJob(TableStore(spark, str(tmp_path / "store")), append_facts)
    landing_path = str(tmp_path / "landing")
    for micro_batch in (
        [staged("1", "20"), staged("bad", "20", **ZERO_AMOUNT)],
        [staged("2", "20"), staged("worse", None)],
    ):
        make_table_df(spark, STAGED, micro_batch).write.mode("append").parquet(
            landing_path
        )
        start_job_stream(job, landing_path).awaitTermination()
    assert values(job.store.read(NATURAL_FACT), "trans_id") == [("1",), ("2",)]
    assert values(job.store.read(QUARANTINE), "trans_id") == [("bad",), ("worse",)]


def test_long_running_job_bounds_commit_size_and_deduplicates_old_ids(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(intake, "REMEMBERED_BATCHES", 1)
    monkeypatch.setattr(intake, "COMMITS_PER_COMPACTION", 3)
    job = FeedJob(TableStore(spark, str(tmp_path)), steps.append_natural_facts)
    for load_day in (21, 22, 23, 21):
        job.apply(make_table_df(spark, STAGED, [staged(str(load_day), "20", load_day)]))
    snapshot = job.store.snapshot()
    assert values(snapshot.read(NATURAL_FACT), "trans_id") == [
        ("21",),
        ("22",),
        ("23",),
    ]
    assert (
        len(snapshot.notes["deliveries"])
        == len(snapshot.folders_of(SEEN_IDS.name))
        == 2
    )
