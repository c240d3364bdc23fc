"""Tests that large nightly loads avoid redundant work. All test data, including any corruption, is synthetic."""

from datetime import date
from functools import partial
from unittest.mock import patch

import pytest
from cardmart.operators.scd1 import changed_states
from cardmart.operators.sieve import Sieve
from cardmart.operators.skew import SLICE_ROWS_SETTING
from cardmart.plans.loading import steps
from cardmart.schema import CLIENTS, DIMENSION_TABLES, STAGED
from cardmart.sources.store import TableStore
from tests.small_bank import client, day, fact, march_timestamp, staged
from tests.support import make_table_df, settings, values
from tests.test_load_costs import make_intake


@pytest.fixture
def operators_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out.split("\n\n")

    return explain


def test_upsert_without_skew_uses_one_shuffle(spark, operators_of):
    phones = ["+71", None, "+72", "+71", None, None, "+72"]
    feed = [
        staged(
            f"{n:02d}",
            f"1{n % 2}",
            21 + n // 15,
            client=f"c{n % 5}",
            phone=phones[n % 7],
        )
        for n in range(45)
    ]
    staged_df = make_table_df(spark, STAGED, feed).withColumnRenamed(
        "client", "client_id"
    )
    stored_df = make_table_df(
        spark,
        CLIENTS.latest,
        [
            client(n, phone=phones[n], create_dt=march_timestamp("01"))
            for n in range(2, 7)
        ],
    )
    upsert = partial(changed_states, stored_df, staged_df, CLIENTS)
    assert (
        sum(
            ") Exchange\n" in operator
            for operator in operators_of(upsert(is_even=True))
        )
        == 1
    )
    assert values(upsert(is_even=True), "*") == values(upsert(), "*")


def test_large_batch_prefilters_dimension_only_if_dimension_is_larger(
    spark, as_if_large, tmp_path
):
    def make_batch(load_day, entity_ids, **overrides):
        key_columns = ("card_num", "account_num", "client", "terminal")
        return [
            staged(
                f"{load_day}-{n}",
                "20",
                load_day,
                **dict.fromkeys(key_columns, str(n)),
                **overrides,
            )
            for n in entity_ids
        ]

    def load_uses_prefilter(store, feed) -> bool:
        with patch.object(
            Sieve, "caught", autospec=True, side_effect=Sieve.caught
        ) as prefilter_spy:
            with store.transaction() as txn:
                steps.load_dimensions(txn, make_intake(spark, feed))
        return prefilter_spy.called

    batches = [
        make_batch(21, range(30)),
        make_batch(22, range(20, 70), phone=None),
        make_batch(23, range(45)),
    ]
    large_load_store, small_load_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("large", "small")
    )
    assert [load_uses_prefilter(large_load_store, feed) for feed in batches][1:] == [
        False,
        True,
    ]
    with settings(spark, {SLICE_ROWS_SETTING: 1_000}):
        assert all(load_uses_prefilter(small_load_store, feed) for feed in batches)
    for table in DIMENSION_TABLES:
        assert values(large_load_store.read(table), "*") == values(
            small_load_store.read(table), "*"
        )
