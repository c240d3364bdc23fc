"""Test jobs against hand-computed results, using small synthetic datasets that cover boundary values and ties."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from cardmart.domain import (
    AMOUNT_GUESSING,
    CITY_HOP,
    DECLINE,
    EXPIRED_PASSPORT,
    FRAUD_TYPES,
    PAYMENT,
)
from cardmart.plans.activity import timelines
from cardmart.plans.feed import quality
from cardmart.plans.fraud import backtests, literal_rules
from cardmart.plans.history import audits, repair, views
from cardmart.plans.loading import dimensions
from cardmart.plans.maintenance import layouts
from cardmart.plans.marts import expiry, sketches, turnover
from cardmart.plans.networks import links
from cardmart.streaming import alerts, ingest, monitors
from tests.small_bank import (
    account,
    make_bank_tables,
    card,
    client,
    day,
    fact,
    march_timestamp,
    staged,
    terminal,
)
from tests.support import values, write_tables

EXAMPLES = {}


def example(job, tables, columns, *expected, where="true"):
    EXAMPLES[job.__name__] = (job, tables, columns.split(), where, list(expected))


def make_amount_guessing_attempts(
    success_ts="20 10:19:59.999999", id_prefix="g", **overrides
):
    """Build three declined transactions with decreasing amounts starting at 10:00, followed by a successful one."""
    declines = [
        fact(f"{id_prefix}{n}", f"20 10:0{n}", amt=900 - n, result=DECLINE, **overrides)
        for n in range(3)
    ]
    return [*declines, fact(f"{id_prefix}3", success_ts, **overrides)]


# Card timelines.

example(
    timelines.card_velocity,
    make_bank_tables(
        fact("a", "20 10:00", result=DECLINE),
        fact("b", "20 10:19:59.999999", amt=None),
        fact("c", "20 10:20", amt=1),
        fact("d", "20 11:00", amt=2),
        fact("e", "20 11:00", amt=4),
        fact("lost", "20 10:00", card=9),
    ),
    "trans_id count_20m declines_20m count_1h amt_1h",
    ("a", 1, 1, 1, 100),
    ("b", 2, 1, 2, 100),
    ("c", 2, 0, 3, 101),
    ("d", 2, 0, 4, 7),
    ("e", 2, 0, 4, 7),
)
example(
    timelines.card_burst_attempts,
    make_bank_tables(
        fact("b", "20 23:50", amt=None, result=None),
        fact("a", "20 23:50", result=DECLINE),
        fact("c", "21 00:09:59.9", amt=500),
        fact("d", "21 00:10"),
        fact("apart", "21 00:30"),
        *(fact(name, "20 10:00", card=2) for name in "xyz"),
    ),
    "trans_id burst_id attempts elapsed_seconds time_rank amt_rank result_rank",
    ("a", "a", 4, 0, 1, 3, 1),
    ("b", "a", 4, 0, 1, 1, 3),
    ("c", "a", 4, 1199, 2, 2, 2),
    ("d", "a", 4, 1200, 3, 3, 2),
)
example(
    timelines.card_transaction_gaps,
    make_bank_tables(
        fact("a", "20 09:00"),
        fact("b", "20 10:00"),
        fact("d", "20 10:59:59.9"),
        fact("c", "20 10:59:59.9"),
    ),
    "trans_id seq_no card_total gap_before gap_after elapsed near_neighbour",
    ("a", 1, 4, None, 3600, 0, False),
    ("b", 2, 4, 3600, 3599, 3600, True),
    ("c", 3, 4, 3599, 0, 7199, True),
    ("d", 4, 4, 0, None, 7199, True),
)
example(
    timelines.decline_streaks,
    make_bank_tables(
        *(fact(f"a{n}", f"1{n}", amt=9 - n, result=DECLINE) for n in range(3)),
        fact("b", "13", result=None),
        *(fact(f"c{n}", "14", result=DECLINE) for n in range(2)),
        fact("d", "15"),
        *(fact(f"e{n}", "16", result=DECLINE) for n in range(3)),
    ),
    "first_trans_id declines falling next_trans_id",
    ("a0", 3, True, "b"),
    ("e0", 3, False, None),
)

# Fraud detection.

example(
    backtests.late_row_rescreen,
    make_bank_tables(
        fact("a", "19 23:40"),
        fact("c", "20 00:10", terminal=2),
        fact("x", "20 10:00", card=2),
        *make_amount_guessing_attempts(card=3),
        stg_data=[
            staged("b", "19 23:50", terminal_city="B"),
            staged("y", "20 11:00", card_num="card-2", terminal_city="B"),
            staged(
                "between",
                "20 10:10",
                card_num="card-3",
                terminal_city="A",
                amt=Decimal(5000),
            ),
            staged("next", "21 00:00", terminal_city="C"),
            staged("next2", "21 00:01", terminal_city="A"),
        ],
    ),
    "trans_id fraud_code change",
    ("b", CITY_HOP, "raised"),
    ("c", CITY_HOP, "withdrawn"),
    ("g3", AMOUNT_GUESSING, "withdrawn"),
)
example(
    backtests.rule_threshold_sweep,
    make_bank_tables(
        *make_amount_guessing_attempts("20 10:20"),
        fact("x", "20 10:00", card=2),
        fact("y", "20 12:00", card=2, terminal=2),
        frauds=["g3"],
    ),
    "fraud_code attempts span_minutes hits confirmed",
    (AMOUNT_GUESSING, 3, 20, 1, 1),
    (AMOUNT_GUESSING, 3, 40, 1, 1),
    (AMOUNT_GUESSING, 4, 40, 1, 1),
    (CITY_HOP, 2, 240, 1, 0),
    where="hits > 0",
)
example(
    backtests.city_hop_routes,
    make_bank_tables(
        fact("b", "20 10:00", terminal=2),
        fact("a", "20 10:00"),
        fact("c", "20 11:00"),
        fact("d", "20 11:59:59.9", terminal=2),
        fact("e", "20 12:00", terminal=9),
        fact("f", "20 12:01", terminal=3),
    ),
    "from_city to_city hops cards min_gap_seconds mean_gap_seconds",
    ("A", "B", 2, 1, 0, 1799.5),
)

# Card 1 is used in cities A, A, B. Card 2 is used twice in A and, hours later, twice in B.
# Card 3 matches the amount-guessing rule and its holder's passport has expired.
RULE_CHANGE = make_bank_tables(
    fact("a", "20 10:00"),
    fact("b", "20 10:01"),
    fact("c", "20 10:02", terminal=2),
    *(
        fact(f"x{n}{m}", f"20 {n}0:0{m}", card=2, terminal=n)
        for n in (1, 2)
        for m in (1, 2)
    ),
    *make_amount_guessing_attempts(card=3),
    clients=[client(1), client(2), client(3, passport_valid_to=day(20))],
)
example(
    literal_rules.fraud_rule_migration,
    RULE_CHANGE,
    "card_dir_key fraud_type flagged_by",
    (1, FRAUD_TYPES[CITY_HOP], "current_only"),
    (2, FRAUD_TYPES[CITY_HOP], "legacy_only"),
    (3, FRAUD_TYPES[AMOUNT_GUESSING], "both"),
)
example(
    literal_rules.fraud_report_literal,
    RULE_CHANGE,
    "fraud_type fraud_dt",
    (FRAUD_TYPES[AMOUNT_GUESSING], march_timestamp("20 10:19:59.999999")),
    (FRAUD_TYPES[CITY_HOP], march_timestamp("20 20:02")),
    *(
        (FRAUD_TYPES[EXPIRED_PASSPORT], row["trans_date"])
        for row in make_amount_guessing_attempts()
    ),
)
example(
    links.common_compromise_points,
    make_bank_tables(
        *(fact(f"fraud{n}", "20 10:00", card=n, terminal=3) for n in (1, 2)),
        *(fact(f"week{n}", "13 10:00", card=n) for n in (1, 2, 3)),
        *(fact(f"before{n}", "13 09:59:59.9", card=n, terminal=2) for n in (1, 2)),
        frauds=["fraud1", "fraud2"],
    ),
    "terminal_id cards victims",
    ("T1", 3, 2),
)

# Feed quality and loading.

example(
    quality.trans_id_triage,
    make_bank_tables(
        fact("old", "19"),
        stg_data=[
            staged("a", "20"),
            staged("a", "20", phone=None),
            *[staged("a", "20", 22)] * 2,
            staged("a", "20", 23),
            staged("old", "20"),
            staged("old", "20", amt=Decimal(0)),
        ],
    ),
    "trans_id load_ts copies variants status",
    ("a", march_timestamp("21 02:00"), 2, 2, "conflict"),
    ("a", march_timestamp("22 02:00"), 2, 1, "new"),
    ("a", march_timestamp("23 02:00"), 1, 1, "resent"),
    ("old", march_timestamp("21 02:00"), 1, 1, "stored"),
)
example(
    quality.resend_reconciliation,
    make_bank_tables(
        fact("a", "20", amt=None),
        fact("b", "20", card=9),
        stg_data=[
            *[staged("a", "20", amt=None)] * 2,
            staged("b", "20 00:00:00.1", amt=Decimal(-1)),
            staged("c", "20"),
        ],
    ),
    "trans_id differences amt_change",
    ("a", "", None),
    ("b", "amt,card_num,trans_date", -101),
)
example(
    quality.late_arrival_profile,
    make_bank_tables(
        stg_data=[
            *[staged("a", "20 23:59:59.9")] * 2,
            staged(None, "21", amt=None),
            staged("b", None),
        ]
    ),
    "days_late row_count trans_ids total_amt batch_share",
    (None, 1, 1, 100, 0.25),
    (-1, 1, 0, 0, 0.25),
    (0, 2, 1, 200, 0.5),
)

# A client with two open versions. The first staged row has a stale contract expiry date; the second has a new one.
STALE_ROWS = make_bank_tables(
    clients=[client(1, "c1"), client(2, "c1", phone=None)],
    accounts=[
        account(1, 2, "account-1", end="02", valid_to=day(5)),
        account(2, 2, "account-1", start="02"),
    ],
    cards=[card(1, 2)],
    stg_data=[
        staged("a", "20", valid_to=day(5)),
        staged("b", "21", 22, valid_to=day(6)),
    ],
)
example(
    dimensions.scd2_accounts_history,
    STALE_ROWS,
    "version_no valid_to client_key end_dt",
    (1, day(5), 2, march_timestamp("02")),
    (2, date(2030, 1, 1), 2, march_timestamp("22 02:00")),
    (3, day(6), 2, None),
)
example(
    dimensions.scd2_cards_history,
    STALE_ROWS,
    "version_no account_version_no end_dt",
    (1, 2, march_timestamp("22 02:00")),
    (2, 3, None),
)
example(
    layouts.expiry_band_layout,
    make_bank_tables(
        fact("a", "01"),
        accounts=[
            account(1, 1, valid_to=day(10)),
            account(2, 1, valid_to=date(2025, 4, 1)),
            account(3, 1, start="02", end="03", valid_to=day(31)),
            account(4, 1, start="02", valid_to=day(9)),
            account(5, 1, start="02", valid_to=date(2025, 4, 2)),
        ],
    ),
    "band versions open_versions min_expiry",
    ("due", 2, 1, day(10)),
    ("later", 1, 1, date(2025, 4, 1)),
    ("other", 2, 2, day(9)),
    where="dimension = 'accounts'",
)

# Data marts.

example(
    expiry.expiry_watchlist,
    make_bank_tables(
        fact("a", "01 10:00", result=DECLINE),
        clients=[
            client(1, end="01"),
            client(4, "c1", passport_valid_to=day(1)),
            client(2, passport_valid_to=day(31)),
        ],
        accounts=[
            account(1, 1, valid_to=date(2025, 4, 1)),
            account(2, 2, valid_to=day(1)),
            account(3, 2, "account-2"),
        ],
    ),
    "kind entity days_left expired transactions",
    ("passport", "c1", 0, True, 1),
    ("passport", "c2", 30, False, 0),
)
example(
    expiry.expired_document_exposure,
    make_bank_tables(
        fact("a", "09 23:59:59.9"),
        fact("b", "10", amt=None),
        fact("c", "11"),
        fact("d", "20", result=DECLINE),
        clients=[
            client(1, passport_valid_to=day(10)),
            client(2, "c1", passport_valid_to=day(20)),
        ],
        accounts=[account(1, 1, valid_to=day(11))],
    ),
    "client_id transactions passport_transactions contract_transactions total_amt passport_valid_now",
    ("c1", 2, 2, 1, 100, False),
)
example(
    sketches.approx_hot_keys,
    make_bank_tables(
        *(fact(str(n), "20", card=max(n, 4), terminal=n // 2) for n in range(1000))
    ),
    "column_name key_value total_rows",
    ("card_key", 4, 1000),
)
example(
    turnover.turnover_rollup,
    make_bank_tables(
        fact("a", "20", result=DECLINE), fact("b", "20", terminal=9, kind=None)
    ),
    "level terminal_city oper_type transactions turnover decline_rate",
    (0, None, None, 1, 100, 0.0),
    (0, "A", PAYMENT, 1, 0, 1.0),
    (1, None, None, 1, 100, 0.0),
    (1, "A", None, 1, 0, 1.0),
    (2, None, None, 2, 100, 0.5),
    (3, None, None, 2, 100, 0.5),
)
example(
    turnover.card_city_activity,
    make_bank_tables(
        fact("a", "19"),
        fact("b", "20", terminal=2),
        fact("c", "20", terminal=3),
        fact("d", "20", terminal=9),
        fact("x", "01", card=2, terminal=2),
        fact("y", "01", card=2, terminal=2),
        fact("z", "20", card=2),
    ),
    "card_dir_key terminal_city share",
    (1, "B", 1 / 3),
    (2, "B", 2 / 3),
    where="is_home",
)
example(
    turnover.terminal_decline_hotspots,
    make_bank_tables(
        *(
            fact(f"d{index}", "20", terminal=key, result=DECLINE)
            for index, key in enumerate([1, 2, 3, 4, 5, 6, 6])
        ),
        fact("busier", "20", result=None),
        fact("never", "20", terminal=7),
        terminals=[terminal(key, "A") for key in range(1, 8)],
    ),
    "position terminal_id city_decline_rate",
    *(
        (rank, terminal_id, 7 / 9)
        for rank, terminal_id in enumerate(["T6", "T2", "T3", "T4", "T5"], 1)
    ),
)

# Dimension history.

BROKEN_CHAINS = make_bank_tables(
    terminals=[
        terminal(key, "A", "T1", start=start, end=end)
        for key, (start, end) in enumerate(
            [("01", None), ("02", "02"), ("03", "05"), ("04", "06"), ("06", "05")], 1
        )
    ],
    clients=[client(1, "c1"), client(2, "c1", start="02")],
    accounts=[account(1, 1), account(2, 9)],
    cards=[card(1, 1), card(2, 2)],
)
example(
    audits.history_integrity_audit,
    BROKEN_CHAINS,
    "version_key issue",
    (1, "unclosed"),
    (2, "gap"),
    (2, "zero_length"),
    (3, "overlap"),
    (5, "no_current"),
    (5, "reversed"),
    where="dimension = 'terminals'",
)
example(
    repair.history_repair,
    BROKEN_CHAINS,
    "dimension version_key action parent_version_no end_dt",
    ("accounts", 1, "redated", 1, march_timestamp("07")),
    ("accounts", 3, "added", 2, None),
    ("cards", 1, "redated", 1, march_timestamp("07")),
    ("cards", 3, "added", 2, None),
    ("clients", 1, "redated", None, march_timestamp("02")),
    *(
        ("terminals", key, "redated", None, march_timestamp(f"0{key + 1}"))
        for key in (1, 2, 3)
    ),
    where="action != 'kept'",
)
example(
    audits.link_integrity_audit,
    make_bank_tables(
        fact("a", "20"),
        *(fact(name, "20", card=9) for name in "bc"),
        cards=[card(1, 1, end="02"), card(2, 1)],
    ),
    "link child_rows parent_rows orphan_rows closed_parent_rows unused_parents max_children",
    ("account_client", 3, 3, 0, 0, 0, 1),
    ("card_account", 2, 3, 0, 0, 2, 2),
    ("card_directory", 2, 3, 0, 0, 1, 1),
    ("fact_card", 3, 2, 2, 1, 1, 1),
    ("fact_terminal", 3, 3, 0, 0, 2, 3),
)
example(
    views.current_card_holders,
    make_bank_tables(
        clients=[client(1, "c1", end="02"), client(2, "c1", phone=None)],
        accounts=[
            account(1, 9, "account-1"),
            account(2, 1, "account-1"),
            account(3, 2),
        ],
        cards=[card(1, 1), card(2, 9), card(3, 3, end="02"), card(4, 9), card(5, 3)],
        directory={1: "stale", 2: "lost", 3: "closed", 4: "twice", 5: "twice"},
    ),
    "card_num account_num client_id phone up_to_date",
    ("lost", None, None, None, False),
    ("stale", "account-1", "c1", None, False),
    ("twice", "account-3", "c1", None, True),
)
example(
    views.holders_as_of,
    make_bank_tables(
        cards=[
            card(1, 1, end="13"),
            card(2, 1),
            card(4, 2, entry=2, start="13"),
            card(5, 3, entry=2, start="13", end="13"),
            card(6, 9, end="13 00:00:00.1"),
            card(7, 1, start="20 23:00"),
        ]
    ),
    "card_key card_num client_id as_of",
    (4, "card-2", "c2", march_timestamp("13")),
    (6, None, None, march_timestamp("13")),
)
example(
    views.event_time_terminals,
    make_bank_tables(
        fact("early", "01"),
        fact("same", "09 23:59:59.9"),
        fact("on time", "10"),
        fact("back", "05", terminal=3),
        fact("tied", "11", terminal=2),
        terminals=[
            terminal(1, "A", start="02"),
            terminal(2, "B", "T1", start="10"),
            terminal(3, "A", "T1", start="10", end="10"),
        ],
    ),
    "trans_id linked_key known_key city_differs",
    ("back", 3, 1, False),
    ("on time", 1, 3, False),
    ("tied", 2, 3, True),
)
example(
    views.client_change_log,
    make_bank_tables(
        clients=[
            client(1, start="09"),
            client(2, "c1"),
            client(3, "c1", phone=None, date_of_birth=day(1)),
        ]
    ),
    "client_key field old_value new_value",
    (3, "date_of_birth", "1980-05-17", "2025-03-01"),
    (3, "phone", "+70000000001", None),
)
example(
    views.version_cascade_causes,
    make_bank_tables(
        clients=[client(1), client(2), client(3, "c2")],
        accounts=[
            account(1, 2),
            account(2, 1, "a"),
            account(3, 2, "a", valid_to=day(1)),
            account(4, 3, "a"),
            account(5, 2, "a"),
        ],
        cards=[
            card(key, account_key, entry=1)
            for key, account_key in enumerate([1, 2, 3, 4, 5, 5, 9], 1)
        ],
    ),
    "card_key cause",
    *enumerate(
        [
            "card_moved",
            "owner_changed",
            "contract_changed",
            "client_changed",
            "other",
            "unknown",
        ],
        2,
    ),
)

# Streaming.

example(
    alerts.stream_holder_check,
    make_bank_tables(
        cards=[card(1, 2), card(4, 1, entry=1), card(2, 9), card(3, 3, end="02")],
        stg_data=[
            staged("fine", "01"),
            staged("a", "20", account_num="x", client="x"),
            staged("b", "20", client="C1", passport_num="x"),
            staged("c", "20", passport_num="x"),
            staged("d", "20", card_num="card-2"),
            staged("e", "20", card_num="card-3"),
        ],
    ),
    "trans_id finding feed_value stored_value",
    ("a", "other_account", "x", "account-1"),
    ("b", "other_client", "C1", "c1"),
    ("c", "other_passport", "x", "0000000001"),
    ("d", "unknown_card", None, None),
    ("e", "unknown_card", None, None),
)
example(
    alerts.stream_expiry_alerts,
    make_bank_tables(
        stg_data=[
            staged(
                "a",
                "01",
                valid_to=day(1),
                passport_valid_to=day(1),
                oper_result=DECLINE,
            ),
            staged("b", "01 23:59:59.9", valid_to=day(2)),
            staged("b", "02", 22, valid_to=day(2)),
        ]
    ),
    "trans_id fraud_code",
    ("a", "expired_contract"),
    ("a", "expired_passport"),
)
example(
    ingest.stream_scd1_clients,
    make_bank_tables(
        stg_data=[
            staged("b", "21 02:00", phone=None),
            staged("ahead", "21 02:00:00.1"),
            staged("a", "21 02:00", 22),
            staged("old", "01", 22),
            staged("other", "20", client="c2", phone="+72"),
        ]
    ),
    "client_id phone create_dt transactions",
    ("c1", None, march_timestamp("21 02:00"), 3),
    ("c2", "+72", march_timestamp("21 02:00"), 1),
)
example(
    monitors.stream_city_windows,
    make_bank_tables(
        stg_data=[
            staged("a", "19 02:40", oper_result=DECLINE),
            staged("b", "19 02:00", 22),
            staged("late", "19 01:59:59.9", 22),
        ]
    ),
    "window_start transactions declines turnover",
    (march_timestamp("19 01:20"), 1, 0, 100),
    (march_timestamp("19 01:40"), 1, 0, 100),
    (march_timestamp("19 02:00"), 2, 1, 100),
    (march_timestamp("19 02:20"), 1, 1, 0),
    (march_timestamp("19 02:40"), 1, 1, 0),
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Map each selected example to a future of its result rows. Small jobs leave cores idle, so four run concurrently."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        job, tables, columns, where, _ = EXAMPLES[name]
        return values(
            job(spark, write_tables(base_dir / name, **tables)).where(where), *columns
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_example, name) for name in selected_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(results, name):
    assert results[name].result() == EXAMPLES[name][-1]
