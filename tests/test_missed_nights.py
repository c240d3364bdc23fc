"""Tests for batches that arrive out of order. All test data, including the malformed record, is synthetic."""

from decimal import Decimal

import pytest
from cardmart.plans.loading import intake, steps
from cardmart.plans.loading.change_feed import changed_rows
from cardmart.plans.loading.intake import FeedJob, summarize_deliveries
from cardmart.plans.loading.missed_nights import get_delivery_order
from cardmart.plans.loading.warehouse import Warehouse
from cardmart.schema import (
    CORRECTIONS,
    FACT,
    NATURAL_FACT,
    QUARANTINE,
    STAGED,
    TERMINALS,
)
from cardmart.sources.store import TableStore
from cardmart.streaming import monitors
from cardmart.streaming.lateness import UNTIMELY_ROWS
from cardmart.streaming.runner import start_job_stream
from tests.small_bank import (
    load_staged_rows,
    facts_and_terminals,
    march_timestamp,
    make_minimal_warehouse,
    staged,
)
from tests.support import make_feed_row, make_table_df, values

ZERO_AMOUNT = {"amt": Decimal(0)}


def test_missed_batch_is_reordered_only_if_next_batch_exists():
    assert get_delivery_order(range(1, 7), (1, 4)) == [2, 1, 3, 5, 4, 6]
    assert get_delivery_order(range(1, 5), (1, 4)) == [2, 1, 3, 4]
    assert get_delivery_order([1], (1, 4)) == [1]


@pytest.mark.parametrize("remembered", [1, 1000])
def test_stream_loads_out_of_order_batches_exactly_once(
    spark, tmp_path, monkeypatch, remembered
):
    def load_batch(txn, batch):
        facts_and_terminals(txn, batch)
        steps.quarantine_rejected_rows(txn, batch)

    monkeypatch.setattr(intake, "REMEMBERED_BATCHES", remembered)
    job = FeedJob(TableStore(spark, str(tmp_path / "store")), load_batch)
    landing_dir = str(tmp_path / "landing")
    for load_days in ([22], [21, 23], [24], [21]):
        rows = [
            staged(str(day), "20", day, terminal_city=str(day)) for day in load_days
        ]
        make_table_df(
            spark, STAGED, rows + [row | ZERO_AMOUNT for row in rows]
        ).write.mode("append").parquet(landing_dir)
        start_job_stream(job, landing_dir).awaitTermination()

    load_ts_by_day = {day: march_timestamp(f"{day} 02:00") for day in (21, 22, 23, 24)}
    for table in (NATURAL_FACT, QUARANTINE):
        assert values(job.store.read(table), "trans_id", "load_ts") == [
            (str(n), ts) for n, ts in load_ts_by_day.items()
        ]
    versions = values(
        job.store.read(TERMINALS.history), "terminal_key", "terminal_city", "start_dt"
    )
    assert [version[1:] for version in versions] == [
        (str(n), load_ts_by_day[max(n, 22)]) for n in (22, 21, 23, 24)
    ]


def test_batch_redelivered_after_rollover_adds_only_unseen_rows(spark, tmp_path):
    warehouse = Warehouse(
        spark, str(tmp_path), steps.append_natural_facts, (NATURAL_FACT,)
    )
    old_rows = [
        staged("1", "01"),
        staged("2", "20"),
        make_feed_row("ahead", "2025-04-02"),
    ]
    load_staged_rows(
        warehouse,
        *old_rows,
        make_feed_row("3", "2025-03-15", "2025-04-02"),
        make_feed_row("4", "2025-04-01", "2025-04-02"),
    )
    redelivered_df = make_table_df(spark, STAGED, old_rows)
    assert [
        outcome.loaded
        for outcome in warehouse.load_deliveries(
            redelivered_df, summarize_deliveries(redelivered_df)
        )
    ] == [0]
    load_staged_rows(warehouse, old_rows[1], staged("5", "20"))
    assert values(warehouse.current().read(NATURAL_FACT), "trans_id") == [
        ("3",),
        ("4",),
        ("5",),
    ]


def test_late_first_of_month_batch_opens_new_period(spark, tmp_path):
    warehouse = make_minimal_warehouse(spark, tmp_path)
    load_staged_rows(warehouse, make_feed_row("1", "2025-03-30", "2025-04-03"))
    (outcome,) = load_staged_rows(
        warehouse, make_feed_row("2", "2025-04-01", "2025-04-02")
    )
    assert outcome.opened
    assert values(warehouse.current().read(TERMINALS.history), "start_dt") == [
        (warehouse.completed()[0],)
    ]


def test_event_time_lateness_is_measured_from_when_batch_is_applied(spark, tmp_path):
    job = FeedJob(TableStore(spark, str(tmp_path)), monitors.update_card_sessions)
    job.apply(make_table_df(spark, STAGED, [staged("1", "21 10:00", 24)]))
    job.apply(
        make_table_df(
            spark,
            STAGED,
            [
                staged("2", "21 10:10", 22),
                staged("old", "20", 22),
                staged("ahead", "23", 22),
            ],
        )
    )
    assert values(job.store.read(monitors.CARD_SESSIONS), "attempts") == [(2,)]
    assert values(job.store.read(UNTIMELY_ROWS), "trans_id", "reason") == [
        ("ahead", "future"),
        ("old", "too_late"),
    ]
