"""DuckDB SQL equivalents of the history views and audits."""

from cardmart.plans.sql import CARDHOLDERS_CTE, PERSONAL_COLUMNS, current

CURRENT_CARD_HOLDERS = f"""
SELECT card_num, linked_account.account_num, account.valid_to, linked_client.client_id,
    client.last_name || ' ' || client.first_name || ' ' || client.patronymic AS fio,
    client.passport_num, client.passport_valid_to, client.phone,
    coalesce(card.account_key = account.account_key AND account.client_key = client.client_key, false) AS up_to_date
FROM {current("dim_cards_hist JOIN dim_cards_directory USING (card_dir_key)", "card_num", "card_key")} card
LEFT JOIN dim_accounts_hist linked_account ON linked_account.account_key = card.account_key
LEFT JOIN {current("dim_accounts_hist", "account_num", "account_key")} account
    ON account.account_num = linked_account.account_num
LEFT JOIN dim_clients_hist linked_client ON linked_client.client_key = account.client_key
LEFT JOIN {current("dim_clients_hist", "client_id", "client_key")} client ON client.client_id = linked_client.client_id
"""

HOLDERS_AS_OF = f"""
WITH {CARDHOLDERS_CTE},
in_force AS (
    SELECT max(card_key) AS card_key, as_of
    FROM (SELECT *, (max(start_dt) OVER ()::date - 7)::timestamp AS as_of FROM dim_cards_hist)
    WHERE start_dt <= as_of AND (end_dt IS NULL OR end_dt > as_of) GROUP BY card_dir_key, as_of
)
SELECT card_dir_key, as_of, card_key, card_num, account_num, valid_to, client_id, passport_num, phone
FROM in_force JOIN holders USING (card_key) LEFT JOIN dim_cards_directory USING (card_dir_key)
"""

EVENT_TIME_TERMINALS = """
SELECT trans_id, trans_date, linked.terminal_id, linked.terminal_key AS linked_key, known.terminal_key AS known_key,
    linked.terminal_city AS linked_city, known.terminal_city AS known_city, linked_city <> known_city AS city_differs
FROM fact_transactions f
JOIN dim_terminals_hist linked ON linked.terminal_key = f.terminal_key
JOIN dim_terminals_hist known ON known.terminal_id = linked.terminal_id AND known.start_dt <= trans_date
QUALIFY row_number() OVER (PARTITION BY trans_id ORDER BY known.start_dt DESC, known.terminal_key DESC) = 1
    AND linked_key <> known_key
"""

CLIENT_CHANGE_LOG = " UNION ALL ".join(f"""(
SELECT client_key, '{name}' AS field, client_id, start_dt AS changed_dt,
    lag({name}::varchar) OVER w AS old_value, {name}::varchar AS new_value
FROM dim_clients_hist WINDOW w AS (PARTITION BY client_id ORDER BY client_key)
QUALIFY row_number() OVER w > 1 AND old_value IS DISTINCT FROM new_value
)""" for name in PERSONAL_COLUMNS.split(", "))

VERSION_CASCADE_CAUSES = f"""
WITH {CARDHOLDERS_CTE},
pairs AS (
    SELECT *, lag(card_key) OVER (PARTITION BY card_dir_key ORDER BY card_key) AS previous_card_key FROM dim_cards_hist
)
SELECT pairs.card_key, pairs.card_dir_key, previous_card_key, start_dt,
    CASE WHEN a.client_id IS NULL OR b.client_id IS NULL THEN 'unknown'
        WHEN a.account_num <> b.account_num THEN 'card_moved' WHEN a.client_id <> b.client_id THEN 'owner_changed'
        WHEN a.valid_to <> b.valid_to THEN 'contract_changed' WHEN a.client_key <> b.client_key THEN 'client_changed'
        ELSE 'other' END AS cause
FROM pairs JOIN holders a ON a.card_key = previous_card_key JOIN holders b ON b.card_key = pairs.card_key
"""

HISTORY_INTEGRITY_AUDIT = """
WITH versions AS (
    SELECT *, lead(start_dt) OVER (PARTITION BY dimension, entity ORDER BY version_key) AS expected_end_dt
    FROM (
        SELECT 'terminals' AS dimension, terminal_key AS version_key, terminal_id AS entity, start_dt, end_dt
        FROM dim_terminals_hist
        UNION ALL SELECT 'clients', client_key, client_id, start_dt, end_dt FROM dim_clients_hist
        UNION ALL SELECT 'accounts', account_key, account_num, start_dt, end_dt FROM dim_accounts_hist
        UNION ALL SELECT 'cards', card_key, card_dir_key::varchar, start_dt, end_dt FROM dim_cards_hist
    )
)
SELECT dimension, version_key, issue, entity, start_dt, end_dt, expected_end_dt FROM (
    SELECT *, 'unclosed' AS issue FROM versions WHERE expected_end_dt IS NOT NULL AND end_dt IS NULL
    UNION ALL SELECT *, 'gap' FROM versions WHERE end_dt < expected_end_dt
    UNION ALL SELECT *, 'overlap' FROM versions WHERE end_dt > expected_end_dt
    UNION ALL SELECT *, 'no_current' FROM versions WHERE expected_end_dt IS NULL AND end_dt IS NOT NULL
    UNION ALL SELECT *, 'reversed' FROM versions WHERE end_dt < start_dt
    UNION ALL SELECT *, 'zero_length' FROM versions WHERE end_dt = start_dt
)
"""

LINK_INTEGRITY_AUDIT = " UNION ALL ".join(
    f"""
SELECT '{link}' AS link, (SELECT count(*) FROM {child}) AS child_rows, (SELECT count(*) FROM {parent}) AS parent_rows,
    (SELECT count(*) FROM {child} ANTI JOIN {parent} USING ({join_key})) AS orphan_rows,
    (SELECT count(*) FROM {child} JOIN {parent} p USING ({join_key}) WHERE {is_closed_sql}) AS closed_parent_rows,
    (SELECT count(*) FROM {parent} ANTI JOIN {child} USING ({join_key})) AS unused_parents,
    (SELECT coalesce(max(n), 0) FROM (SELECT count(*) AS n FROM {child} JOIN {parent} USING ({join_key}) GROUP BY {join_key}))
        AS max_children
"""
    for link, child, join_key, parent, is_closed_sql in [
        (
            "fact_card",
            "fact_transactions",
            "card_key",
            "dim_cards_hist",
            "p.end_dt IS NOT NULL",
        ),
        (
            "fact_terminal",
            "fact_transactions",
            "terminal_key",
            "dim_terminals_hist",
            "p.end_dt IS NOT NULL",
        ),
        (
            "card_directory",
            "dim_cards_hist",
            "card_dir_key",
            "dim_cards_directory",
            "false",
        ),
        (
            "card_account",
            "dim_cards_hist",
            "account_key",
            "dim_accounts_hist",
            "p.end_dt IS NOT NULL",
        ),
        (
            "account_client",
            "dim_accounts_hist",
            "client_key",
            "dim_clients_hist",
            "p.end_dt IS NOT NULL",
        ),
    ]
)

_SUBJECTS = {
    "transactions": (
        "trans_id",
        "trans_date, card_num, oper_type, amt, oper_result, terminal",
    ),
    "cards": ("card_num", "account_num"),
    "accounts": ("account_num", "valid_to, client_id"),
    "clients": ("client_id", PERSONAL_COLUMNS),
    "terminals": ("terminal_id", "terminal_type, terminal_city, terminal_address"),
}

_EXPECTED = f"""
numbered AS (FROM dim_cards_hist JOIN dim_cards_directory USING (card_dir_key)),
transactions AS (
    SELECT *, terminal_id AS terminal
    FROM fact_transactions LEFT JOIN numbered USING (card_key) LEFT JOIN dim_terminals_hist USING (terminal_key)
),
cards AS (FROM {current("numbered", "card_num", "card_key")} LEFT JOIN dim_accounts_hist USING (account_key)),
accounts AS (
    FROM {current("dim_accounts_hist", "account_num", "account_key")} LEFT JOIN dim_clients_hist USING (client_key)
),
clients AS {current("dim_clients_hist", "client_id", "client_key")},
terminals AS {current("dim_terminals_hist", "terminal_id", "terminal_key")}"""


def _reconciliation_sql(subject: str) -> str:
    key, fields = _SUBJECTS[subject]
    mismatch_exprs = (
        f"if(bool_or(h.{f} IS DISTINCT FROM o.{f}), '{f}', NULL)"
        for f in sorted(fields.split(", "))
    )
    return f"""
SELECT '{subject}' AS subject, business_key,
    CASE WHEN overwrite_rows = 0 THEN 'missing' WHEN NOT known THEN 'extra' WHEN overwrite_rows > 1 THEN 'repeated'
        WHEN departed <> '' THEN 'different' END AS issue,
    overwrite_rows, if(known AND overwrite_rows > 0, departed, '') AS differences
FROM (
    SELECT coalesce(h.{key}, o.{key}) AS business_key, count(h.{key}) > 0 AS known, count(o.{key}) AS overwrite_rows,
        concat_ws(',', {", ".join(mismatch_exprs)}) AS departed
    FROM {subject} h FULL JOIN overwrite_{subject} o ON h.{key} = o.{key} GROUP BY 1
) WHERE issue IS NOT NULL"""


def _backfill_sql(subject: str) -> str:
    key, fields = _SUBJECTS[subject]
    existing_rows_sql = f"FROM overwrite_{subject} o WHERE o.{key} = h.{key}"
    history_table = "numbered" if subject == "cards" else f"dim_{subject}_hist"
    audit_columns_sql = f"""
    coalesce((SELECT min(create_dt) {existing_rows_sql}), (SELECT min(v.start_dt) FROM {history_table} v WHERE v.{key} = h.{key}))
        AS create_dt,
    if(differences <> '', {_NEXT_DAY}, (SELECT max(update_dt) {existing_rows_sql})) AS update_dt"""
    return f"""
SELECT '{subject}' AS subject, {key} AS business_key,
    CASE WHEN issue = 'missing' THEN 'inserted' WHEN differences <> '' THEN 'updated' ELSE 'kept' END AS action,
    {fields}, {"" if subject == "transactions" else audit_columns_sql}
FROM {subject} h LEFT JOIN ({_reconciliation_sql(subject)}) r ON r.business_key = h.{key}"""


_VERSIONS = """(
    SELECT 'terminals' AS dimension, terminal_id AS entity, terminal_key AS version_key, NULL::bigint AS parent_key,
        start_dt, end_dt FROM dim_terminals_hist
    UNION ALL SELECT 'clients', client_id, client_key, NULL, start_dt, end_dt FROM dim_clients_hist
    UNION ALL SELECT 'accounts', account_num, account_key, client_key, start_dt, end_dt FROM dim_accounts_hist
    UNION ALL SELECT 'cards', card_dir_key::varchar, card_key, account_key, start_dt, end_dt FROM dim_cards_hist
)"""
_NEXT_DAY = f"(SELECT max(start_dt) + INTERVAL 1 DAY FROM {_VERSIONS})"

OVERWRITE_MODEL_RECONCILIATION = (
    f"WITH {_EXPECTED} {' UNION ALL '.join(map(_reconciliation_sql, _SUBJECTS))}"
)
OVERWRITE_MODEL_BACKFILL = (
    f"WITH {_EXPECTED} {' UNION ALL BY NAME '.join(map(_backfill_sql, _SUBJECTS))}"
)


def _relink_sql(
    versions: str, child: str, parent: str, max_referenced_key_sql: str
) -> str:
    """Build CTEs ending in `<child>_done`: all `versions`, with open `child` versions relinked to open parents."""
    return f"""
{child}_moves AS (
    SELECT v.*, current.version_key AS current_key
    FROM {versions} v
    LEFT JOIN {versions} linked ON v.dimension = '{child}' AND v.end_dt IS NULL
        AND linked.dimension = '{parent}' AND linked.version_key = v.parent_key AND linked.end_dt IS NOT NULL
    LEFT JOIN (FROM {versions} WHERE dimension = '{parent}' AND end_dt IS NULL) current
        ON current.entity = linked.entity
),
{child}_done AS (
    SELECT dimension, entity, version_key, parent_key, start_dt, if(current_key IS NULL, end_dt, {_NEXT_DAY}) AS end_dt
    FROM {child}_moves
    UNION ALL
    SELECT dimension, entity, row_number() OVER (ORDER BY {"entity::bigint" if child == "cards" else "entity"})
        + greatest((SELECT max(version_key) FROM {versions} WHERE dimension = '{child}'), ({max_referenced_key_sql})),
        current_key, {_NEXT_DAY}, NULL
    FROM {child}_moves WHERE current_key IS NOT NULL
)"""


HISTORY_REPAIR = f"""
WITH chained AS (
    SELECT * REPLACE (
        coalesce(lead(start_dt) OVER (PARTITION BY dimension, entity ORDER BY version_key), end_dt) AS end_dt)
    FROM {_VERSIONS}
),
{_relink_sql("chained", "accounts", "clients", "SELECT max(account_key) FROM dim_cards_hist")},
{_relink_sql("accounts_done", "cards", "accounts", "SELECT max(card_key) FROM fact_transactions")},
numbered AS (SELECT *, row_number() OVER (PARTITION BY dimension, entity ORDER BY version_key) AS n FROM cards_done)
SELECT v.dimension, v.entity, v.n AS version_no, v.version_key,
    CASE WHEN old.entity IS NULL THEN 'added' WHEN old.end_dt IS DISTINCT FROM v.end_dt THEN 'redated' ELSE 'kept' END
        AS action,
    parent.n AS parent_version_no, v.start_dt, v.end_dt
FROM numbered v
LEFT JOIN {_VERSIONS} old ON old.dimension = v.dimension AND old.version_key = v.version_key
LEFT JOIN numbered parent
    ON parent.dimension = if(v.dimension = 'cards', 'accounts', 'clients') AND parent.version_key = v.parent_key
"""
