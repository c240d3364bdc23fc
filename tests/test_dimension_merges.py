"""Compare the set-based SCD merges with row-by-row reference implementations."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from cardmart.operators.scd1 import changed_states, overwritten
from cardmart.operators.scd2 import Changes, merge_history, unseen_states
from cardmart.schema import CLIENTS, STAGED
from tests.support import make_feed_row, make_table_df, values

START = datetime(2025, 3, 1)

# Each observation is a (batch number, client ID, phone) tuple describing one staged row.
OBSERVATIONS = st.lists(
    st.tuples(
        st.integers(1, 3), st.sampled_from("ab"), st.sampled_from([None, "+71", "+72"])
    ),
    max_size=14,
)
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def batch_load_ts(batch: int) -> datetime:
    return START + timedelta(days=batch)


def staged(spark, sightings):
    rows = [
        make_feed_row(f"{i:02d}", "2025-03-01", client=client, phone=phone)
        | {"load_ts": batch_load_ts(batch)}
        for i, (batch, client, phone) in enumerate(sightings)
    ]
    return make_table_df(spark, STAGED, rows).withColumnRenamed("client", "client_id")


def history(spark, *versions):
    rows = [
        make_feed_row(
            "",
            None,
            client_key=key,
            client_id=client,
            phone=phone,
            start_dt=START,
            end_dt=end,
        )
        for key, client, phone, end in versions
    ]
    return make_table_df(spark, CLIENTS.history, rows)


def sort_by_batch(sightings):
    return sorted(sightings, key=lambda observation: observation[0])


@few_examples
@given(sightings=OBSERVATIONS)
def test_scd2_merge_matches_row_by_row_reference(spark, sightings):
    expected_versions = {"a": [["+72", START, None], ["+71", START, None]], "b": []}
    for batch, client, phone in sort_by_batch(sightings):
        if not expected_versions[client] or expected_versions[client][-1][0] != phone:
            for version in expected_versions[client]:
                version[2] = version[2] or batch_load_ts(batch)
            expected_versions[client].append([phone, batch_load_ts(batch), None])

    history_df = history(spark, (1, "a", "+72", None), (5, "a", "+71", None))
    merge = merge_history(history_df, staged(spark, sightings), CLIENTS, last_key=5)
    merged_rows = values(
        merge.history(), "client_id", "client_key", "phone", "start_dt", "end_dt"
    )

    assert [(client, *rest) for client, _, *rest in merged_rows] == [
        (c, *version) for c in "ab" for version in expected_versions[c]
    ]
    assert sorted(row[1] for row in merged_rows) == [1, *range(5, merge.last_key + 1)]


@few_examples
@given(sightings=OBSERVATIONS)
def test_scd1_upsert_matches_batch_by_batch_reference(spark, sightings):
    expected = {}
    for (batch, client), phone in {
        observation[:2]: observation[2] for observation in sort_by_batch(sightings)
    }.items():
        if client not in expected:
            expected[client] = (phone, batch_load_ts(batch), None)
        elif expected[client][0] != phone:
            expected[client] = (phone, expected[client][1], batch_load_ts(batch))

    staged_df = staged(spark, sightings)
    merged_df = make_table_df(spark, CLIENTS.latest, [])
    for batch_filter in ("day(load_ts) = 2", "day(load_ts) > 2"):
        changed_df = changed_states(
            merged_df, staged_df.where(batch_filter), CLIENTS
        ).where("is_last")
        merged_df = overwritten(merged_df, changed_df, "client_id", len(expected))
    assert values(merged_df, "client_id", "phone", "create_dt", "update_dt") == [
        (c, *expected[c]) for c in sorted(expected)
    ]


def test_entity_without_open_version_counts_as_insert(spark):
    history_df = history(spark, (1, "a", "+71", START), (2, "b", "+71", None))
    merge = merge_history(
        history_df,
        staged(spark, [(1, "a", "+71"), (1, "b", "+72"), (2, "a", None)]),
        CLIENTS,
        2,
    )
    assert merge.changes == {
        batch_load_ts(1): Changes(inserts=1, updates=1),
        batch_load_ts(2): Changes(inserts=0, updates=1),
    }


def test_full_history_comparison_misses_reverted_values(spark):
    staged_df = staged(spark, [(1, "a", "+71"), (2, "a", None), (3, "a", "+71")])
    assert values(
        unseen_states(history(spark, (1, "a", None, None)), staged_df, CLIENTS),
        "load_ts",
        "phone",
    ) == [(batch_load_ts(1), "+71")]


def test_rows_link_to_latest_version_as_of_their_batch(spark):
    staged_df = staged(
        spark, [(1, "a", "+71"), (2, "a", "+72"), (2, "a", None), (3, "a", None)]
    )
    merge = merge_history(history(spark, (1, "a", "+71", None)), staged_df, CLIENTS, 1)
    assert values(merge.link(staged_df), "trans_id", "client_key") == [
        ("00", 1),
        ("01", 3),
        ("02", 3),
        ("03", 3),
    ]
    with pytest.raises(PySparkException, match="no current version for client_id b"):
        merge.link(staged(spark, [(1, "b", None)])).collect()
