from datetime import date
from decimal import Decimal

import pytest

from cardmart.operators.periods import Period, month_after
from cardmart.plans.loading import steps
from cardmart.plans.loading.warehouse import (
    LOAD_LOG,
    BatchRejectedError,
    LoadOutcome,
    Warehouse,
)
from cardmart.schema import (
    ACCOUNTS,
    CARD_DIRECTORY,
    CARDS,
    DIMENSIONS,
    FACT,
    NATURAL_FACT,
    QUARANTINE,
    STAGED,
    TERMINALS,
)
from tests.support import at, make_feed_row, make_table_df, values

FIRST = "2025-03-21 02:00"
SECOND = "2025-03-22 02:00"
THIRD = "2025-03-23 02:00"
OTHER_HOLDER = {
    "card_num": "card-2",
    "account_num": "account-2",
    "client": "c2",
    "valid_to": date(2025, 3, 25),
}

BATCHES = {
    FIRST: [
        make_feed_row("1", "2025-03-20 10:00", FIRST),
        make_feed_row("1", "2025-03-20 10:00", FIRST),
        make_feed_row("2", "2025-03-20 11:00", FIRST, **OTHER_HOLDER),
        make_feed_row("3", "2025-03-20 12:00", FIRST, amt=Decimal(1)),
        make_feed_row("3", "2025-03-20 12:00", FIRST, amt=Decimal(2)),
    ],
    SECOND: [
        make_feed_row("1", "2025-03-20 10:00", SECOND, amt=Decimal(999)),
        make_feed_row("3", "2025-03-20 12:00", SECOND, phone="+79"),
        make_feed_row("4", "2025-03-21 10:00", SECOND, amt=Decimal(0)),
        make_feed_row("5", "2025-11-17 10:00", SECOND),
    ],
    THIRD: [
        make_feed_row("6", "2025-03-22 10:00", THIRD, card_num="card-2", phone="+79")
    ],
}


def make_facts_only_warehouse(spark, root, **options):
    return Warehouse(
        spark, str(root), steps.append_natural_facts, (NATURAL_FACT,), **options
    )


def load(warehouse, load_ts, *rows):
    return warehouse.load_batch(
        make_table_df(warehouse.spark, STAGED, rows), at(load_ts)
    )


def test_duplicate_batch_only_logs_zero_counters(spark, tmp_path):
    warehouse = make_facts_only_warehouse(spark, tmp_path)
    assert load(warehouse, FIRST, *BATCHES[FIRST]) == LoadOutcome(
        at(FIRST), date(2025, 3, 20), True, 0, 0, 2, 2
    )
    assert load(warehouse, FIRST, *BATCHES[FIRST]) is None
    assert warehouse.current().read(NATURAL_FACT).count() == 2
    for dimension in DIMENSIONS:
        assert values(warehouse.current().read(dimension.counters), "*") == [
            (0, 0, at(FIRST), at(FIRST))
        ]


def test_month_rollover_opens_one_period_and_retains_previous(spark, tmp_path):
    warehouse = make_facts_only_warehouse(spark, tmp_path)
    warehouse.create(Period(date(2025, 3, 1)))
    outcomes = [
        load(warehouse, "2025-03-02", make_feed_row("1", "2025-03-01")),
        load(
            warehouse,
            "2025-04-02",
            make_feed_row("2", "2025-03-31"),
            make_feed_row("1", "2025-04-01"),
        ),
        load(
            warehouse,
            "2025-04-03",
            make_feed_row("3", "2025-03-30"),
            make_feed_row("1", "2025-04-01"),
        ),
        load(warehouse, "2025-04-04"),
    ]
    assert [outcome[1:] for outcome in outcomes] == [
        (date(2025, 3, 1), False, 0, 0, 1, 1),
        (date(2025, 3, 31), True, 0, 0, 2, 2),
        (date(2025, 3, 31), False, 1, 1, 0, 2),
        (date(2025, 3, 31), False, 0, 0, 0, 2),
    ]
    assert [period.read(NATURAL_FACT).count() for period in warehouse.periods()] == [
        1,
        2,
    ]


def test_no_period_opens_until_batch_has_valid_rows(spark, tmp_path):
    warehouse = make_facts_only_warehouse(spark, tmp_path)
    assert (
        load(warehouse, FIRST, make_feed_row(None, "2025-03-01")).period_start is None
    )
    assert load(
        warehouse, SECOND, make_feed_row("1", "2025-03-21")
    ).period_start == date(2025, 3, 21)
    assert warehouse.read_all_periods(QUARANTINE).count() == 1


def test_applied_ts_is_monotonic_and_never_precedes_load_ts(spark, tmp_path):
    warehouse = make_facts_only_warehouse(spark, tmp_path)
    for load_ts, applied_ts in ((SECOND, FIRST), (FIRST, FIRST), (THIRD, "2025-03-25")):
        warehouse.load_batch(
            make_table_df(spark, STAGED, [make_feed_row(load_ts[8:10], "2025-03-20")]),
            at(load_ts),
            at(applied_ts),
        )
    assert values(
        warehouse.current().read(LOAD_LOG), "load_no", "load_ts", "applied_ts", "loaded"
    ) == [
        (1, at(SECOND), at(SECOND), 1),
        (2, at(FIRST), at(SECOND), 1),
        (3, at(THIRD), at("2025-03-25"), 1),
    ]


def test_strict_mode_rejects_entire_batch_on_conflict(spark, tmp_path):
    warehouse = make_facts_only_warehouse(spark, tmp_path, strict=True)
    with pytest.raises(BatchRejectedError, match="conflict"):
        load(warehouse, FIRST, *BATCHES[FIRST])
    assert warehouse.periods() == []
    assert load(warehouse, THIRD, *BATCHES[THIRD]).loaded == 1


def test_month_after_adds_one_calendar_month():
    start_dates = [
        date(2025, 1, 31),
        date(2024, 1, 30),
        date(2025, 12, 15),
        date(2025, 11, 30),
    ]
    assert list(map(month_after, start_dates)) == [
        date(2025, 2, 28),
        date(2024, 2, 29),
        date(2026, 1, 15),
        date(2025, 12, 30),
    ]
