from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from cardmart.operators.keys import assign_surrogate_keys
from cardmart.operators.skew import DEFAULT_SLICE_ROWS, SkewedKeys, find_skewed_keys
from cardmart.operators.timeline import (
    Timeline,
    key_row_count,
    position,
    running_max,
    running_min,
    running_sum,
)
from cardmart.sources.frames import literal_frame
from tests.support import values

EVENTS = st.lists(
    st.tuples(
        st.sampled_from(["a", "a", "b", "c", None]), st.none() | st.integers(-5, 5)
    ),
    max_size=30,
)


def reference_scan(rows: list[tuple]) -> dict[int, tuple]:
    expected = {}
    for key in {row[0] for row in rows}:
        key_rows = [(step, value) for row_key, step, value in rows if row_key == key]
        for index, (step, _) in enumerate(key_rows):
            window_values = [
                value for _, value in key_rows[: index + 1] if value is not None
            ]
            neighbours = [
                (
                    key_rows[index + offset]
                    if 0 <= index + offset < len(key_rows)
                    else None
                )
                for offset in (-1, -2, -3, 1)
            ]
            running_aggs = [
                agg_func(window_values) if window_values else None
                for agg_func in (sum, min, max)
            ]
            expected[step] = (*neighbours, index + 1, len(key_rows), *running_aggs)
    return expected


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(events=EVENTS, slices=st.integers(1, 20))
def test_window_results_match_reference_for_any_slice_count(spark, events, slices):
    rows = [(key, step, value) for step, (key, value) in enumerate(events)]
    skewed_keys = SkewedKeys("key", ["a", "b"], slices * DEFAULT_SLICE_ROWS)
    value = col("value")
    events_df = literal_frame(
        spark, rows, {"key": "string", "step": "int", "value": "int"}
    )
    timeline = (
        Timeline.of(events_df, "key", ["step"], skewed_keys)
        .with_previous(["step", "value"], depth=3)
        .with_next(["step", "value"])
        .with_running(
            place=position(),
            size=key_row_count(),
            sum=running_sum(value),
            low=running_min(value),
            high=running_max(value),
        )
    )
    result_columns = (
        "prev1",
        "prev2",
        "prev3",
        "next1",
        "place",
        "size",
        "sum",
        "low",
        "high",
    )
    actual = {
        row.step: tuple(row[name] for name in result_columns)
        for row in timeline.rows().collect()
    }
    assert actual == reference_scan(rows)


def test_skewed_key_with_tied_timestamps_is_split_across_slices(spark):
    events_df = spark.range(1_500_000).selectExpr(
        "IF(id < 500000, 0, id) AS key", "0 AS moment", "id"
    )
    timeline = Timeline.of(events_df, "key", ["moment", "id"])

    slice_sizes = [
        row["count"] for row in timeline.sliced.groupBy("_slice").count().collect()
    ]
    assert sum(slice_sizes) == 500_000
    assert max(slice_sizes) < 2 * DEFAULT_SLICE_ROWS
    assert (
        timeline.with_running(place=position())
        .rows()
        .where("place != IF(key = 0, id + 1, 1)")
        .isEmpty()
    )


def test_skewed_keys_are_detected_through_lookup_table(spark, as_if_large):
    facts_df = spark.range(90).selectExpr("id DIV 30 AS version")
    cards_df = literal_frame(
        spark,
        [(0, "busy"), (1, "busy"), (2, "quiet")],
        {"version": "bigint", "card": "string"},
    )
    assert find_skewed_keys(facts_df, "card", through=cards_df) == SkewedKeys(
        "card", ["busy"], pytest.approx(60, rel=0.2)
    )
    assert not find_skewed_keys(facts_df, "version").values


def test_dense_ranks_continue_across_slices(spark, as_if_large):
    events_df = spark.range(200).selectExpr(
        "'a' AS key", "nullif(id DIV 70, 0) AS level", "id"
    )
    ranked_df = (
        Timeline.of(events_df, "key", ["level", "id"]).with_dense_rank("rank").rows()
    )
    assert values(ranked_df.select("level", "rank").distinct(), "level", "rank") == [
        (None, 1),
        (1, 2),
        (2, 3),
    ]


def test_surrogate_keys_are_contiguous_and_independent_of_partitioning(
    spark, as_if_large
):
    early_ts = datetime(2025, 3, 1)
    late_ts = datetime(2025, 3, 2)
    rows = [
        (early_ts if index >= 130 else late_ts, f"{index:03d}") for index in range(150)
    ]
    cards_df = literal_frame(
        spark, rows, {"load_ts": "timestamp_ntz", "card": "string"}
    )
    expected = [
        (2**40 + row_number, card)
        for row_number, (_, card) in enumerate(sorted(rows), 1)
    ]
    for num_partitions in (1, 7):
        keyed_df = assign_surrogate_keys(
            cards_df.repartition(num_partitions),
            "key",
            ["card"],
            2**40,
            {late_ts: 130, early_ts: 20},
        )
        assert values(keyed_df, "key", "card") == expected
