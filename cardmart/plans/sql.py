"""DuckDB common table expressions (CTEs) and SQL fragments shared by the `sql` modules.

The reference queries favour simplicity over scalability and share no constants with the Spark code, so they
validate it independently.
"""

PERSONAL_COLUMNS = "last_name, first_name, patronymic, date_of_birth, passport_num, passport_valid_to, phone"
RECORD_COLUMNS = (
    f"trans_id, trans_date, card_num, account_num, valid_to, client, {PERSONAL_COLUMNS}, "
    "oper_type, amt, oper_result, terminal, terminal_type, terminal_city, terminal_address"
)
CARDHOLDER_PROJECTION = "passport_num AS passport, last_name || ' ' || first_name || ' ' || patronymic AS fio, phone"

NULLABLE_COLUMNS = ("phone", "oper_type", "amt", "oper_result")
LENGTH_LIMITS = {
    3: ["terminal_type"],
    7: ["client"],
    8: ["terminal"],
    9: ["trans_id"],
    10: ["passport_num"],
    15: ["phone"],
    20: ["card_num", "account_num", "oper_type", "oper_result"],
    30: ["last_name", "first_name", "patronymic", "terminal_city"],
    60: ["terminal_address"],
}
_CHECKS = [
    *(
        f"if({name} IS NULL, 'null:{name}', NULL)"
        for name in RECORD_COLUMNS.split(", ")
        if name not in NULLABLE_COLUMNS
    ),
    *(
        f"if(length({name}) > {limit}, 'length:{name}', NULL)"
        for limit, names in LENGTH_LIMITS.items()
        for name in names
    ),
    "if(oper_type NOT IN ('Пополнение', 'Снятие', 'Оплата'), 'domain:oper_type', NULL)",
    "if(oper_result NOT IN ('Успешно', 'Отказ'), 'domain:oper_result', NULL)",
    "if(NOT amt > 0, 'domain:amt', NULL)",
    "if(phone NOT LIKE '+7%', 'domain:phone', NULL)",
]
VIOLATIONS = f"coalesce(list_aggregate(list_sort([{', '.join(_CHECKS)}]), 'string_agg', ','), '')"

# Each card version joined to its account and client versions.
CARDHOLDERS_CTE = """
holders AS (
    SELECT c.card_key, c.card_dir_key, c.account_key, a.account_num, a.valid_to,
           p.* EXCLUDE (start_dt, end_dt)
    FROM dim_cards_hist c
    LEFT JOIN dim_accounts_hist a ON a.account_key = c.account_key
    LEFT JOIN dim_clients_hist p ON p.client_key = a.client_key
)"""

# `linked`: fact rows left-joined to all dimensions. `carded`: the subset with a matching card version.
ENRICHED_FACTS_CTES = f"""{CARDHOLDERS_CTE},
linked AS (
    SELECT f.*, f.trans_date::date AS trans_day, h.* EXCLUDE (card_key), t.* EXCLUDE (terminal_key, start_dt, end_dt)
    FROM fact_transactions f
    LEFT JOIN holders h ON h.card_key = f.card_key
    LEFT JOIN dim_terminals_hist t ON t.terminal_key = f.terminal_key
),
carded AS (SELECT * FROM linked WHERE card_dir_key IS NOT NULL)"""

LATEST_DAY = "(SELECT max(trans_date)::date FROM fact_transactions)"
EARLIEST_DAY = "(SELECT min(trans_date)::date FROM fact_transactions)"


def money_sql(aggregate: str) -> str:
    return f"coalesce({aggregate}, 0)::decimal(28,2)"


def seconds(start_ts: str, end_ts: str) -> str:
    return f"((epoch_us({end_ts}) - epoch_us({start_ts})) // 1000000)"


def current(history_table: str, business_key: str, surrogate_key: str) -> str:
    """Build a subquery that selects each entity's open SCD2 version with the highest surrogate key."""
    return f"(SELECT * FROM {history_table} WHERE end_dt IS NULL QUALIFY {surrogate_key} = max({surrogate_key}) OVER (PARTITION BY {business_key}))"


def valid_rows_sql(staging_table: str = "stg_data") -> str:
    """Build CTEs that validate and deduplicate staged rows.

    `usable` holds the distinct valid rows with no `trans_id` conflict within their batch. `first_seen` keeps only
    the row from the earliest batch for each `trans_id`.
    """
    return f"""
checked AS (SELECT {RECORD_COLUMNS}, load_ts, {VIOLATIONS} AS violations FROM {staging_table}),
usable AS (
    SELECT *, client AS client_id, terminal AS terminal_id
    FROM (SELECT DISTINCT * EXCLUDE (violations) FROM checked WHERE violations = '')
    QUALIFY count(*) OVER (PARTITION BY load_ts, trans_id) = 1
),
first_seen AS (SELECT * FROM usable QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY load_ts) = 1)"""


VALID_ROWS_CTES = valid_rows_sql()

# `unseen`: rows not yet in the fact table, which an incremental load appends.
NEW_ROWS_CTES = f"""{VALID_ROWS_CTES},
unseen AS (SELECT * FROM first_seen WHERE trans_id NOT IN (SELECT trans_id FROM fact_transactions))"""


def sequence_flags_sql(relation: str, card_col: str) -> str:
    """Build a query that adds the `hop`, `last_hop` (the card's last hop of the day) and `guess` flags to `relation`."""
    return f"""
    SELECT *, hop AND row_number() OVER (
        PARTITION BY {card_col}, trans_date::date, hop ORDER BY trans_date DESC, trans_id DESC) = 1 AS last_hop
    FROM (
        SELECT *,
            lag(terminal_city) OVER w AS from_city,
            lag(trans_date) OVER w AS previous_dt,
            lag(trans_date, 3) OVER w AS first_dt,
            lag(amt, 3) OVER w AS first_amt,
            coalesce(from_city <> terminal_city AND trans_date < previous_dt + INTERVAL 1 HOUR, false) AS hop,
            coalesce(
                oper_result = 'Успешно' AND lag(oper_result, 1) OVER w = 'Отказ'
                AND lag(oper_result, 2) OVER w = 'Отказ' AND lag(oper_result, 3) OVER w = 'Отказ'
                AND first_amt > lag(amt, 2) OVER w AND lag(amt, 2) OVER w > lag(amt, 1) OVER w
                AND lag(amt, 1) OVER w > amt AND trans_date < first_dt + INTERVAL 20 MINUTE, false) AS guess
        FROM {relation}
        WINDOW w AS (PARTITION BY {card_col} ORDER BY trans_date, trans_id)
    )"""


def alerts_sql(relation: str, card_col: str) -> str:
    """Build the `alerts` CTE: one row per rule triggered by each transaction in `relation` that has a client."""
    return f"""
flags AS ({sequence_flags_sql(relation, card_col)}),
alerts AS (
    SELECT * FROM (
        SELECT *, 'expired_passport' AS fraud_code FROM flags WHERE passport_valid_to <= trans_date::date
        UNION ALL SELECT *, 'expired_contract' FROM flags WHERE valid_to <= trans_date::date
        UNION ALL SELECT *, 'city_hop' FROM flags WHERE last_hop
        UNION ALL SELECT *, 'amount_guessing' FROM flags WHERE guess
    ) WHERE client_id IS NOT NULL
)"""
