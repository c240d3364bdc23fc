"""Row builders for test cases with hand-computed results. All names and numbers are synthetic.

By default, the bank has three clients with one account and one card each, and terminals 1, 2 and 3
in cities A, B and C. Timestamps are given as a day of March 2025 and an optional time of day.
"""

from datetime import date, datetime
from decimal import Decimal

from cardmart.domain import PAYMENT, SUCCESS
from cardmart.plans.loading import steps
from cardmart.plans.loading.warehouse import Warehouse
from cardmart.schema import NATURAL_FACT, STAGED
from tests.support import at, make_feed_row, make_table_df


def march_timestamp(day_time: str) -> datetime:
    return at(f"2025-03-{day_time}")


def day(day_of_month: int) -> date:
    return date(2025, 3, day_of_month)


def fact(
    trans_id, event_time, card=1, terminal=1, amt=100, result=SUCCESS, kind=PAYMENT
) -> dict:
    operation = {"amt": amt and Decimal(amt), "oper_result": result, "oper_type": kind}
    return {
        "trans_id": trans_id,
        "trans_date": march_timestamp(event_time),
        "card_key": card,
        "terminal_key": terminal,
    } | operation


def staged(trans_id, event_time, load_day=21, **changes) -> dict:
    return make_feed_row(
        trans_id,
        event_time and f"2025-03-{event_time}",
        f"2025-03-{load_day} 02:00",
        **changes,
    )


def version(start="01", end=None, **values) -> dict:
    return make_feed_row(
        "",
        None,
        start_dt=march_timestamp(start),
        end_dt=end and march_timestamp(end),
        **values,
    )


def terminal(key, city, name=None, **values) -> dict:
    return version(
        terminal_key=key, terminal_id=name or f"T{key}", terminal_city=city, **values
    )


def client(key, name=None, **values) -> dict:
    return version(client_key=key, client_id=name or f"c{key}", **values)


def account(key, owner, name=None, **values) -> dict:
    return version(
        account_key=key,
        account_num=name or f"account-{key}",
        client_key=owner,
        **values,
    )


def card(key, account_key, entry=None, **values) -> dict:
    return version(
        card_key=key, card_dir_key=entry or key, account_key=account_key, **values
    )


def make_bank_tables(
    *facts,
    terminals=None,
    clients=None,
    accounts=None,
    cards=None,
    directory=None,
    frauds=(),
    **others,
) -> dict:
    """Return the rows for a test case, keyed by table name."""
    keys = (1, 2, 3)
    card_numbers = directory or {key: f"card-{key}" for key in keys}
    return others | {
        "fact_transactions": facts,
        "dim_terminals_hist": terminals or list(map(terminal, keys, "ABC")),
        "dim_clients_hist": clients or list(map(client, keys)),
        "dim_accounts_hist": accounts or list(map(account, keys, keys)),
        "dim_cards_hist": cards or list(map(card, keys, keys)),
        "dim_cards_directory": [
            {"card_dir_key": key, "card_num": card_num}
            for key, card_num in card_numbers.items()
        ],
        "fraud_labels": [{"trans_id": trans_id, "is_fraud": 1} for trans_id in frauds],
    }


def facts_and_terminals(changes, intake) -> None:
    """Load only the natural-key fact table and the terminal history, to keep tests fast."""
    steps.append_natural_facts(changes, intake)
    steps.merge_terminals(changes, intake)


def make_minimal_warehouse(spark, root, **options) -> Warehouse:
    return Warehouse(spark, str(root), facts_and_terminals, (NATURAL_FACT,), **options)


def load_staged_rows(warehouse: Warehouse, *rows: dict) -> list:
    return warehouse.load_pending(make_table_df(warehouse.spark, STAGED, rows))
