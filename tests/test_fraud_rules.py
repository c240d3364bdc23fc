"""Boundary tests for the fraud rules. Each case is one synthetic card; negative minutes fall on the previous day."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from cardmart.domain import DECLINE, SUCCESS
from cardmart.plans.fraud import daily_rules, literal_rules
from tests.support import make_feed_row, values, write_tables

MIDNIGHT = datetime(2025, 3, 20)
RESULT_CODES = {"d": DECLINE, "s": SUCCESS, "?": None}

# Each case: visits as city@minute, the minute flagged by the current rule, the minute flagged by the legacy rule.
HOP_CASES = [
    ("A@600 B@630", 630, 630),
    ("A@600 B@660", None, None),
    ("A@600 B@600", 600, 600),
    ("A@-20 B@10", 10, 10),
    ("A@-30 B@-20", None, -20),
    ("A@600 A@610 B@620", 620, None),
    ("A@540 A@550 B@1080 B@1090", None, 1090),
    ("A@600 B@610 A@620", 620, None),
    ("A@600 ?@610 B@620", None, 620),
]

# Each case: attempts as <amount><result code>@minute, then the minutes flagged by the current and legacy rules.
GUESS_CASES = [
    ("900d@720 800d@725 700d@730 600s@735", 735, 735),
    ("900d@720 800d@725 700d@730 600s@740", None, None),
    ("50s@360 900d@720 800d@725 700d@730 600s@735", 735, None),
    ("900d@720 800d@725 700s@730", None, None),
    ("900d@720 800d@725 800d@730 600s@735", None, None),
    ("900d@-10 800d@-5 700d@0 600s@5", 5, 5),
    ("900d@720 800d@725 800d@725 700d@730", None, 730),
    ("d@720 800d@725 700d@730 600s@735", None, 735),
    ("900d@720 800d@725 700d@730 s@735", None, None),
    ("900d@720 800?@725 700d@730 600s@735", None, None),
    ("900s@720 800s@725 700s@730 600?@735", None, 735),
    ("900s@720 800s@725 700s@730 600d@735", None, None),
    ("900d@720 800d@725 700d@730 600d@735", None, None),
]


def write_bank_tables(folder, facts_by_card: list[list[dict]], expiry_dates=()) -> str:
    """Write tables where card n belongs to account n and client n, whose passport number is also n."""
    expiry_by_key = dict(enumerate(expiry_dates))
    cardholders = [
        make_feed_row(
            "", None, passport_num=str(n), client_id=str(n), start_dt=MIDNIGHT
        )
        | dict.fromkeys(("card_key", "card_dir_key", "account_key", "client_key"), n)
        | dict.fromkeys(
            ("valid_to", "passport_valid_to"), expiry_by_key.get(n, date.max)
        )
        for n in range(len(facts_by_card))
    ]
    terminals = [
        make_feed_row(
            "",
            None,
            terminal_key=ord(city),
            terminal_id=city,
            terminal_city=city,
            start_dt=MIDNIGHT,
        )
        for city in "AB"
    ]
    facts = [
        {"trans_id": f"{n}-{i}", "card_key": n, "terminal_key": ord("A")} | fact
        for n, card_facts in enumerate(facts_by_card)
        for i, fact in enumerate(card_facts)
    ]
    history_tables = dict.fromkeys(
        ("dim_cards_hist", "dim_accounts_hist", "dim_clients_hist"), cardholders
    )
    return write_tables(
        folder, fact_transactions=facts, dim_terminals_hist=terminals, **history_tables
    )


def parse_events(script: str):
    return [
        (payload, MIDNIGHT + timedelta(minutes=int(minute)))
        for payload, minute in (token.split("@") for token in script.split())
    ]


def visits(script: str) -> list[dict]:
    return [
        {"trans_date": event_time, "terminal_key": ord(city)}
        for city, event_time in parse_events(script)
    ]


def attempts(script: str) -> list[dict]:
    return [
        {
            "trans_date": event_time,
            "amt": Decimal(payload[:-1]) if payload[:-1] else None,
            "oper_result": RESULT_CODES[payload[-1]],
        }
        for payload, event_time in parse_events(script)
    ]


@pytest.mark.parametrize(
    ("rule", "cases", "parse", "column"),
    [
        (daily_rules.fraud_city_hop, HOP_CASES, visits, 1),
        (literal_rules.fraud_city_hop_literal, HOP_CASES, visits, 2),
        (daily_rules.fraud_amount_guessing, GUESS_CASES, attempts, 1),
        (literal_rules.fraud_amount_guessing_literal, GUESS_CASES, attempts, 2),
    ],
)
def test_sequence_rule_boundary_conditions(spark, tmp_path, rule, cases, parse, column):
    alerts = rule(
        spark, write_bank_tables(tmp_path, [parse(case[0]) for case in cases])
    ).collect()
    actual = [
        (
            cases[int(alert.passport)][0],
            (alert.fraud_dt - MIDNIGHT) / timedelta(minutes=1),
        )
        for alert in alerts
    ]
    assert sorted(actual) == sorted(
        (case[0], case[column]) for case in cases if case[column] is not None
    )


@pytest.mark.parametrize(
    "rule", [daily_rules.fraud_expired_passport, daily_rules.fraud_expired_contract]
)
def test_expiry_rules_flag_transactions_on_expiry_date_including_declines(
    spark, tmp_path, rule
):
    today = MIDNIGHT.date()
    location = write_bank_tables(
        tmp_path, [attempts("5s@-1 5d@0 5s@1439")] * 2, [today, today + timedelta(1)]
    )
    assert values(rule(spark, location), "trans_id") == [("0-1",), ("0-2",)]
