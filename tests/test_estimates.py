"""Compare the results of approximate jobs with exact values."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pytest

from cardmart.plans.maintenance.metadata import column_statistics
from cardmart.plans.marts.sketches import (
    QUANTILES,
    approx_active_cards,
    approx_amount_quantiles,
)
from cardmart.plans.marts.sql import EXACT_ACTIVE_CARDS, SORTED_AMOUNTS
from cardmart.schema import HISTORY_MODEL
from tests.awkward_bank import generate_edge_case_tables
from tests.support import collect_dicts, run_sql, values, write_tables


@pytest.fixture(params=["sample", "awkward"])
def location(request, data_root, awkward_bank):
    return awkward_bank if request.param == "awkward" else str(data_root / "sf0.1")


def index_by(rows, *keys):
    return {tuple(row[key] for key in keys): row for row in rows}


def test_active_card_estimates_are_within_five_percent(spark, location):
    estimates = index_by(
        collect_dicts(approx_active_cards(spark, location)),
        "terminal_city",
        "trans_day",
    )
    exact = index_by(
        run_sql(location, EXACT_ACTIVE_CARDS), "terminal_city", "trans_day"
    )
    assert estimates.keys() == exact.keys()
    for key, row in exact.items():
        assert estimates[key]["transactions"] == row["transactions"]
        for name in ("cards_day", "cards_week", "cards_to_date"):
            assert estimates[key][name] == pytest.approx(row[name], rel=0.05, abs=3)


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, location):
    estimates = index_by(
        collect_dicts(approx_amount_quantiles(spark, location)),
        "terminal_city",
        "oper_type",
    )
    exact = index_by(run_sql(location, SORTED_AMOUNTS), "terminal_city", "oper_type")
    assert estimates.keys() == exact.keys()
    for key, row in estimates.items():
        amounts = exact[key]["amounts"]
        assert (row["amounts"], row["min_amt"], row["max_amt"]) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        rank_tolerance = 0.002 * len(amounts) + 1
        for name, quantile in QUANTILES.items():
            min_rank = bisect_left(amounts, row[name]) + 1
            max_rank = bisect_right(amounts, row[name])
            assert min_rank <= max_rank
            assert (
                min_rank - rank_tolerance
                <= quantile * len(amounts)
                <= max_rank + rank_tolerance
            )


def test_quantiles_preserve_decimal_precision_of_max_amount(spark, tmp_path):
    tables = generate_edge_case_tables(seed=7)
    max_amount = Decimal("9999999999999999.99")
    tables["fact_transactions"] = [
        fact | {"amt": max_amount} for fact in tables["fact_transactions"]
    ]
    estimates_df = approx_amount_quantiles(spark, write_tables(tmp_path, **tables))
    assert set(values(estimates_df, *QUANTILES)) == {(max_amount,) * 3}


def test_column_statistics_describe_every_column(spark, location):
    statistics = index_by(
        collect_dicts(column_statistics(spark, location)), "table_name", "column_name"
    )
    for table in HISTORY_MODEL:
        rows = run_sql(location, f"FROM {table.name}")
        for column in rows[0]:
            actual = statistics.pop((table.name, column))
            non_nulls = [row[column] for row in rows if row[column] is not None]
            assert (actual["row_count"], actual["null_count"]) == (
                len(rows),
                len(rows) - len(non_nulls),
            )
            assert actual["max_length"] == max(
                (len(value) for value in non_nulls if isinstance(value, str)),
                default=None,
            )
            assert actual["distinct_estimate"] == pytest.approx(
                len(set(non_nulls)), rel=0.05
            )
    assert not statistics


def test_empty_tables_have_zero_statistics(spark, empty_bank):
    statistics_df = column_statistics(spark, empty_bank).select(
        "row_count", "null_count", "max_length", "distinct_estimate"
    )
    assert set(map(tuple, statistics_df.collect())) == {(0, 0, None, 0)}
