"""Generate a small bank dataset of edge cases. All data, including the corrupted lines, is synthetic.

Covers orphaned foreign keys, broken SCD2 histories, keys over 32 bits, timestamps that tie or miss a threshold by a
microsecond, skew (one card has over a third of the rows), and dates spanning a daylight saving time transition.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from cardmart.domain import DECLINE, OPERATION_TYPES, SUCCESS
from cardmart.schema import PERSONAL_FIELDS, TERMINAL_FIELDS
from tests.support import HEADER, to_csv_line, make_feed_row

FIRST_DAY = datetime(2025, 3, 5)
LAST_DAY = datetime(2025, 3, 28)
ENTITY_COUNT = 24
BIG_KEY = 2**33
TICK = timedelta(microseconds=1)

CITIES = ["Альфа", "Альфа", "АЛЬФА", "Альфа ", "Бета", "Gamma 🏦"]
EXPIRIES = [
    date(2024, 1, 1),
    date(2025, 3, 9),
    date(2025, 3, 28),
    date(2025, 3, 29),
    date(2025, 4, 27),
    date(2099, 12, 31),
]
GAPS = [timedelta(minutes=minutes) for minutes in (0, 0, 1, 3, 5, 20, 45, 60)]
GAPS += [
    TICK,
    timedelta(minutes=20) - TICK,
    timedelta(hours=1) - TICK,
    timedelta(seconds=1.5),
]

INVALID_OVERRIDES = [
    {"trans_id": None},
    {"trans_date": None, "card_num": None},
    {"client": "12345678"},
    {"last_name": "я" * 5000},
    {"amt": Decimal("0.00")},
    {"amt": Decimal("-5.00"), "phone": "80000000000"},
    {"oper_type": "оплата"},
    {"oper_result": "Отказ "},
    {"phone": ""},
    {"terminal_type": "КАССА"},
]
EDGE_CASE_OVERRIDES = [
    {"patronymic": ""},
    {"phone": None},
    {"last_name": "🏦" * 30},
    {"terminal_address": ' a\\b, "c" '},
]
CORRUPTIONS = [
    lambda line: "",
    lambda line: HEADER,
    lambda line: line[: len(line) // 2],
    lambda line: line + ",",
    lambda line: '"' + line,
    lambda line: line.replace("card-", 'ca"rd-'),
    lambda line: line.replace(",card-", ',"x"card-'),
    lambda line: line.replace("1980-05-17", "1980-02-30"),
    lambda line: line.replace("1980-05-17", "1980-5-17"),
    lambda line: line.replace(".00,", ".001,"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    return _BankDataGenerator(random.Random(seed)).tables()


class _BankDataGenerator:
    def __init__(self, rng: random.Random):
        self.rng = rng
        self.ids = iter(f"{number:06d}" for number in rng.sample(range(10**6), 20_000))
        self.terminals = self._history(
            "terminal_key", "terminal_id", "T{}".format, self._place
        )
        self.clients = self._history(
            "client_key", "client_id", "c{}".format, self._person
        )
        self.accounts = self._history(
            "account_key", "account_num", "account-{}".format, self._contract
        )
        self.cards = self._history("card_key", "card_dir_key", int, self._card)

    def tables(self) -> dict[str, list[dict]]:
        facts = self._facts()
        april_first = datetime(2025, 4, 1)
        tables = {
            "dim_terminals_hist": self.terminals,
            "dim_clients_hist": self.clients,
            "dim_accounts_hist": self.accounts,
            "dim_cards_hist": self.cards,
            "dim_cards_directory": [
                {"card_dir_key": n, "card_num": f"card-{n}"}
                for n in range(ENTITY_COUNT - 1)
                if n != 5
            ],
            "fact_transactions": facts,
            "fraud_labels": [
                {
                    "trans_id": fact["trans_id"],
                    "is_fraud": self.rng.choice([1, None, 2, 0, 0, 0, 0, 0]),
                }
                for fact in self.rng.sample(facts, 120)
            ],
            "stg_data": self._staged(
                [april_first + timedelta(n) for n in (-2, -1, 0)],
                [f["trans_id"] for f in facts],
            ),
            "feed_lines": self._lines([april_first + timedelta(n) for n in (0, 1)]),
            "table_operations": [self._operation() for _ in range(60)],
            "overwrite_transactions": self._drifted(
                facts, card_num="card-0", terminal="T0"
            ),
            "overwrite_terminals": self._drifted(self.terminals[-30:]),
            "overwrite_clients": self._drifted(self.clients[-30:]),
            "overwrite_accounts": self._drifted(self.accounts[-30:], client_id="c0"),
            "overwrite_cards": self._drifted(
                [
                    {"card_num": f"card-{n}", "account_num": f"account-{n}"}
                    for n in range(30)
                ]
            ),
        }
        return tables | {"stg_corrections": self._corrections(tables["stg_data"])}

    def _corrections(self, staged_rows: list[dict]) -> list[dict]:
        """Generate two batches of corrections for valid and rejected staged rows, with some duplicate IDs."""
        source_rows = [
            row
            for row in staged_rows
            if any(override.items() <= row.items() for override in INVALID_OVERRIDES)
        ] + staged_rows[:5]
        corrected_rows = [
            row | {"trans_id": f"fix-{self.rng.randrange(25)}"}
            for row in self.rng.sample(staged_rows, 30)
        ]
        return [
            self.rng.choice(corrected_rows + staged_rows[-3:] + source_rows[:3])
            | {
                "correction_id": BIG_KEY - index,
                "load_ts": datetime(2025, 4, self.rng.choice([3, 4])),
            }
            | {
                "source_load_ts": source["load_ts"],
                "source_trans_id": source["trans_id"],
            }
            for index, source in enumerate(self.rng.choices(source_rows, k=70))
        ]

    def _drifted(self, rows: list[dict], **foreign_keys: str) -> list[dict]:
        """Build an overwrite-model (SCD1) table from `rows`, randomly dropping or duplicating some of them."""
        return [
            row
            | foreign_keys
            | {
                "create_dt": FIRST_DAY + copy_index * TICK,
                "update_dt": self.rng.choice([None, LAST_DAY]),
            }
            for row in rows
            for copy_index in range(self.rng.choice([0, 1, 1, 1, 1, 2]))
        ]

    def _history(
        self, surrogate_key: str, business_key: str, format_id, make_attributes
    ) -> list[dict]:
        entity_ids = [
            *range(ENTITY_COUNT),
            *self.rng.choices(range(ENTITY_COUNT), k=15),
            *[0] * 50,
        ]
        self.rng.shuffle(entity_ids)
        versions, latest = [], {}
        for index, entity_id in enumerate(entity_ids):
            start = FIRST_DAY + timedelta(
                days=index // 4 - self.rng.choice([0, 0, 0, 2])
            )
            version = {
                surrogate_key: BIG_KEY + 3 * index,
                business_key: format_id(entity_id),
                **make_attributes(entity_id),
                "start_dt": start,
            }
            version["end_dt"] = start if self.rng.random() < 0.1 else None
            if entity_id in latest:
                latest[entity_id]["end_dt"] = self.rng.choice(
                    [start, start, start, None, start - TICK, start + TICK]
                )
            latest[entity_id] = version
            versions.append(version)
        return versions

    def _link(self, versions: list[dict], entity_id) -> int:
        """Return the surrogate key of a random version of the entity, or occasionally an orphaned key (max + 1)."""
        keys = [next(iter(version.values())) for version in versions]
        if self.rng.random() < 0.06:
            return max(keys) + 1
        return self.rng.choice(
            [
                key
                for key, version in zip(keys, versions)
                if list(version.values())[1] == entity_id
            ]
        )

    def _place(self, entity_id: int) -> dict:
        return {
            "terminal_type": self.rng.choice(["ATM", "POS"]),
            "terminal_city": self.rng.choice(CITIES),
            "terminal_address": self.rng.choice(
                [
                    f'д. {entity_id}, ТЦ "Тест"',
                    " spaced ",
                    "",
                    "two\nlines",
                    "a\r\nb",
                    "\\",
                ]
            ),
        }

    def _person(self, entity_id: int) -> dict:
        return {name: make_feed_row("", None)[name] for name in PERSONAL_FIELDS} | {
            "patronymic": self.rng.choice(["", "Тестович"]),
            "passport_num": f"+7{entity_id + self.rng.choice([0, 0, 1])}",
            "passport_valid_to": self.rng.choice(EXPIRIES),
            "phone": self.rng.choice([None, f"+7{entity_id}", f"+7{entity_id + 1}"]),
        }

    def _contract(self, entity_id: int) -> dict:
        client_id = self.rng.choice([entity_id] * 5 + [(entity_id + 1) % ENTITY_COUNT])
        return {
            "valid_to": self.rng.choice(EXPIRIES),
            "client_key": self._link(self.clients, f"c{client_id}"),
        }

    def _card(self, entity_id: int) -> dict:
        account_id = self.rng.choice([entity_id] * 5 + [(entity_id + 1) % ENTITY_COUNT])
        return {"account_key": self._link(self.accounts, f"account-{account_id}")}

    def _episode(self, day: datetime) -> list[dict]:
        """Generate a short burst of transactions. Half of the bursts match or nearly match amount guessing."""
        event_time = day + timedelta(
            minutes=self.rng.choice([-60, -20, -5, 0, 115, 150, 600, 900])
        )
        is_amount_guessing = self.rng.random() < 0.5
        length = self.rng.randint(3, 6)
        rows = []
        for step in range(length):
            follows_pattern = is_amount_guessing and self.rng.random() < 0.9
            result = SUCCESS if step == length - 1 else DECLINE
            amount = (
                900 - 100 * step
                if follows_pattern
                else self.rng.choice([None, 100, 700, 700, 5000])
            )
            rows.append(
                {
                    "trans_id": next(self.ids),
                    "trans_date": event_time,
                    "oper_type": self.rng.choice([*OPERATION_TYPES, None]),
                    "amt": amount and Decimal(f"{amount}.00"),
                    "oper_result": (
                        result
                        if follows_pattern
                        else self.rng.choice([SUCCESS, SUCCESS, DECLINE, None])
                    ),
                }
            )
            event_time += (
                timedelta(minutes=self.rng.choice([1, 5, 5, 10]))
                if follows_pattern
                else self.rng.choice(GAPS)
            )
        return rows

    def _someone(self) -> int:
        return 0 if self.rng.random() < 0.4 else self.rng.randrange(ENTITY_COUNT)

    def _facts(self) -> list[dict]:
        days = [
            FIRST_DAY + timedelta(self.rng.choice([1, 4, 4, 10, 11, 17, 22]))
            for _ in range(110)
        ] + [LAST_DAY] * 70
        facts = []
        for day in days:
            card_key = self._link(self.cards, self._someone())
            for row in self._episode(day):
                facts.append(
                    row
                    | {
                        "card_key": card_key,
                        "terminal_key": self._link(
                            self.terminals, f"T{self._someone()}"
                        ),
                    }
                )
        return facts

    def _context(self, card_id: int) -> dict:
        """Return cardholder and random terminal fields: usually the latest version, otherwise changed or unknown."""
        account_id, client_id, terminal_id = (
            self.rng.choice([n] * 9 + [n + 3])
            for n in (card_id, card_id, self._someone())
        )
        client = next(
            (v for v in reversed(self.clients) if v["client_id"] == f"c{client_id}"),
            None,
        )
        terminal = next(
            (
                v
                for v in reversed(self.terminals)
                if v["terminal_id"] == f"T{terminal_id}"
            ),
            None,
        )
        client = (
            client if client and self.rng.random() < 0.9 else self._person(client_id)
        )
        terminal = (
            terminal
            if terminal and self.rng.random() < 0.8
            else self._place(terminal_id)
        )
        return {
            **{
                "card_num": f"card-{card_id}",
                "account_num": f"account-{account_id}",
                "client": f"c{client_id}",
            },
            **{
                "terminal": f"T{terminal_id}",
                "valid_to": EXPIRIES[account_id % len(EXPIRIES)],
            },
            **{name: client[name] for name in PERSONAL_FIELDS},
            **{name: terminal[name] for name in TERMINAL_FIELDS},
        }

    def _staged(self, days: list[datetime], existing_ids: list[str]) -> list[dict]:
        staged_rows = []
        for day in days:
            load_ts = day + timedelta(hours=26, seconds=0.5)
            rows = []
            for _ in range(45):
                card_id = self.rng.choice(
                    [self._someone()] * 9 + [ENTITY_COUNT + self.rng.randrange(60)]
                )
                transactions = self._episode(
                    day - timedelta(self.rng.choice([0, 0, 0, 0, 1, 1, 2, 3]))
                )
                rows += [
                    row | self._context(card_id) | {"load_ts": load_ts}
                    for row in transactions
                ]
            rows[0]["trans_date"] = load_ts - timedelta(hours=72)
            rows[1]["trans_date"] = load_ts - timedelta(hours=72) - TICK
            if day.day == 30:
                rows[2]["trans_date"], rows[3]["trans_date"] = datetime(
                    2000, 1, 2
                ), datetime(2025, 11, 17)
                rows[4]["trans_date"], rows[5]["trans_date"] = load_ts, datetime(
                    2025, 3, 9, 2, 31
                )
            duplicate_ids = (
                existing_ids[:20]
                + [row["trans_id"] for row in staged_rows[-40:]]
                + ["reused"]
            )
            for row in self.rng.sample(rows, 15):
                row["trans_id"] = self.rng.choice(duplicate_ids)
            for row, override in zip(
                self.rng.sample(rows, len(INVALID_OVERRIDES + EDGE_CASE_OVERRIDES)),
                INVALID_OVERRIDES + EDGE_CASE_OVERRIDES,
            ):
                row.update(override)
            duplicate_overrides = [
                {},
                {},
                {"amt": Decimal("1.00")},
                {"phone": None},
                {"amt": Decimal("0.00")},
            ]
            staged_rows += rows + [
                row | self.rng.choice(duplicate_overrides)
                for row in self.rng.sample(rows, 20)
            ]
        return staged_rows

    def _lines(self, days: list[datetime]) -> list[dict]:
        files: dict[tuple[datetime, str], list[str]] = {}
        for row in self._staged(days, []):
            line = to_csv_line(row).replace("\r", " ").replace("\n", " ")
            name = (
                self.rng.choice(["clean", "broken 100% + more=less"])
                if len(line) < 400
                else "overlong"
            )
            corrupt = (
                self.rng.choice(CORRUPTIONS)
                if name.startswith("broken") and self.rng.random() < 0.2
                else str
            )
            files.setdefault((row["load_ts"], name), []).append(corrupt(line))
            files.setdefault((row["load_ts"], "header only"), [])
            files.setdefault(
                (row["load_ts"], "one line"),
                [to_csv_line(make_feed_row("single", "2025-04-01 12:00:00"))],
            )
        return [
            {
                "file_name": f"{load_ts.date()} {name}.csv",
                "line_no": line_no,
                "line": line,
                "load_ts": load_ts,
            }
            for (load_ts, name), lines in files.items()
            for line_no, line in enumerate([HEADER, *lines], 1)
            if line_no != 9
        ]

    def _operation(self) -> dict:
        return {
            "objid": self.rng.randrange(3),
            "schemaname": self.rng.choice(["dwh", "dwh", "sandbox"]),
            "objname": self.rng.choice(
                ["fact_transactions", "dim_cards_hist", "dim_clients_hist", "notes"]
            ),
            "usename": self.rng.choice([None, "etl", "admin"]),
            "actionname": self.rng.choice(["ANALYZE", "VACUUM"]),
            "subtype": self.rng.choice([None, "FULL"]),
            "statime": FIRST_DAY + timedelta(self.rng.randrange(2)),
        }
