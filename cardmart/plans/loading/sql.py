"""DuckDB SQL equivalents of the load jobs."""

from cardmart.plans.feed.sql import PARSED
from cardmart.plans.sql import (
    EARLIEST_DAY,
    CARDHOLDER_PROJECTION,
    PERSONAL_COLUMNS,
    RECORD_COLUMNS,
    NEW_ROWS_CTES,
    VALID_ROWS_CTES,
    VIOLATIONS,
    alerts_sql,
    current,
    money_sql,
    valid_rows_sql,
)

_TERMINAL_ATTRIBUTES = "terminal_type, terminal_city, terminal_address"

# Dimension name -> (surrogate key, entity key, tracked columns).
_DIMENSIONS = {
    "terminals": ("terminal_key", "terminal_id", _TERMINAL_ATTRIBUTES),
    "clients": ("client_key", "client_id", PERSONAL_COLUMNS),
    "accounts": ("account_key", "account_num", "valid_to, client_key"),
    "cards": ("card_key", "card_dir_key", "account_key"),
}


def _max_key_sql(key: str, *tables: str) -> str:
    keys_sql = " UNION ALL ".join(
        ["SELECT 0 AS mentioned", *(f"SELECT {key} FROM {table}" for table in tables)]
    )
    return f"if(period = 0, (SELECT max(mentioned) FROM ({keys_sql})), 0)"


def _scd2_merge_sql(
    name: str, source: str, *referencing_tables: str, legacy: bool = False
) -> str:
    """Build the CTEs for an SCD2 merge of `source` into a dimension.

    `<name>_new` holds the new versions, `<name>_all` all versions, and `<name>_rows` the source rows with their
    surrogate keys. `source` must have a `period` column. The stored history belongs to period 0.
    """
    key, entity_key, tracked_cols = _DIMENSIONS[name]
    history_table = f"dim_{name}_hist"
    entity_match = f"n.period = r.period AND n.{entity_key} = r.{entity_key}"
    state_struct = f"struct_pack({entity_key}, {tracked_cols})"
    unseen_states_sql = (
        f"(FROM {source} ANTI JOIN (SELECT {state_struct} AS known FROM {history_table}) ON known IS NOT DISTINCT FROM {state_struct} "
        f"QUALIFY row_number() OVER (PARTITION BY {state_struct} ORDER BY load_ts, trans_date, trans_id) = 1)"
    )
    return f"""
{name}_old AS (SELECT 0 AS period, * FROM {history_table}),
{name}_new AS MATERIALIZED (
    SELECT period, {entity_key}, {tracked_cols}, load_ts AS start_dt, step = 1 AS inserted,
        {_max_key_sql(key, history_table, *referencing_tables)}
            + row_number() OVER (PARTITION BY period ORDER BY load_ts, {entity_key}, trans_date, trans_id) AS {key}
    FROM (
        SELECT *, row_number() OVER w AS step, lag(struct_pack({tracked_cols})) OVER w AS before
        FROM (
            SELECT period, {entity_key}, {tracked_cols}, load_ts, trans_date, trans_id FROM {unseen_states_sql if legacy else source}
            UNION ALL BY NAME SELECT period, {entity_key}, {tracked_cols} FROM {current(f"{name}_old", entity_key, key)}
        )
        WINDOW w AS (PARTITION BY period, {entity_key} ORDER BY load_ts NULLS FIRST, trans_date, trans_id)
    )
    WHERE load_ts IS NOT NULL AND struct_pack({tracked_cols}) IS DISTINCT FROM before
),
{name}_all AS MATERIALIZED (
    SELECT * REPLACE (
            coalesce(end_dt, (SELECT min(n.start_dt) FROM {name}_new n WHERE {entity_match} AND n.{key} > r.{key})) AS end_dt),
        row_number() OVER (PARTITION BY period, {entity_key} ORDER BY {key}) AS version_no
    FROM (FROM {name}_old UNION ALL BY NAME SELECT * EXCLUDE (inserted) FROM {name}_new) r
),
{name}_rows AS MATERIALIZED (
    SELECT * FROM (
        SELECT *, coalesce(
            (SELECT max(n.{key}) FROM {name}_new n WHERE {entity_match} AND n.start_dt <= r.load_ts),
            (SELECT max(n.{key}) FROM {name}_old n WHERE {entity_match} AND n.end_dt IS NULL)) AS {key}
        FROM {"loaded" if name == "accounts" else source} r
    ) WHERE {key} IS NOT NULL
)"""


def _card_directory_sql(*referencing_tables: str) -> str:
    return f"""
directory AS (
    SELECT 0 AS period, card_num, card_dir_key, NULL::timestamp AS added_ts FROM dim_cards_directory
    UNION ALL
    SELECT period, card_num, {_max_key_sql("card_dir_key", "dim_cards_directory", *referencing_tables)}
        + row_number() OVER (PARTITION BY period ORDER BY added_ts, card_num), added_ts
    FROM (SELECT period, card_num, min(load_ts) AS added_ts FROM loaded GROUP BY ALL)
    WHERE period > 0 OR card_num NOT IN (SELECT card_num FROM dim_cards_directory)
)"""


def _merge_through_accounts_sql(*referencing_tables: str, legacy: bool = False) -> str:
    clients_sql = _scd2_merge_sql(
        "clients", "loaded", "dim_accounts_hist", legacy=legacy
    )
    return f"{clients_sql}, {_scd2_merge_sql('accounts', 'clients_rows', *referencing_tables, legacy=legacy)}"


def _merge_through_cards_sql(*referencing_tables: str, legacy: bool = False) -> str:
    source = "(SELECT r.*, card_dir_key FROM accounts_rows r JOIN directory USING (period, card_num))"
    cards_sql = _scd2_merge_sql("cards", source, *referencing_tables, legacy=legacy)
    return f"{_merge_through_accounts_sql('dim_cards_hist', legacy=legacy)}, {_card_directory_sql('dim_cards_hist')}, {cards_sql}"


def _history(name: str) -> str:
    key, entity_key, tracked_cols = _DIMENSIONS[name]
    return f"SELECT {entity_key}, version_no, {key}, {tracked_cols}, start_dt, end_dt FROM {name}_all"


def _scd1_upsert_sql(key: str, attributes: str) -> str:
    return f"""
WITH {VALID_ROWS_CTES},
last_rows AS (
    SELECT * FROM first_seen
    QUALIFY row_number() OVER (PARTITION BY {key}, load_ts ORDER BY trans_date DESC, trans_id DESC) = 1
),
steps AS (
    SELECT *, row_number() OVER w > 1
        AND struct_pack({attributes}) IS DISTINCT FROM lag(struct_pack({attributes})) OVER w AS changed
    FROM last_rows WINDOW w AS (PARTITION BY {key} ORDER BY load_ts)
)
SELECT {key}, {attributes}, min(load_ts) OVER w AS create_dt, max(load_ts) FILTER (changed) OVER w AS update_dt
FROM steps WINDOW w AS (PARTITION BY {key}) QUALIFY load_ts = max(load_ts) OVER w"""


def _period_routing_sql(
    batch_source: str, stored_facts: str, loaded: str = "loaded"
) -> str:
    """Build the CTEs that route batches and their rows to periods.

    `batches` holds each batch's period, `routed` each usable row's outcome, and `loaded` the rows that get loaded.
    """
    return f"""
origin AS (SELECT min(trans_date)::date AS day, count(*) AS facts FROM {stored_facts}),
spans AS (
    SELECT load_ts, min(trans_date)::date AS first_day, max(trans_date)::date AS last_day
    FROM (SELECT DISTINCT load_ts FROM {batch_source}) LEFT JOIN usable USING (load_ts) GROUP BY load_ts
),
openings AS (
    SELECT s.*, o.day AS origin_day, coalesce(
        (o.day IS NULL AND load_ts = (SELECT min(load_ts) FROM usable))
        OR (day(last_day) = 1 AND last_day <> coalesce(o.day, (SELECT arg_min(first_day, load_ts) FROM spans))
            AND load_ts = min(load_ts) OVER (PARTITION BY last_day)), false) AS opened
    FROM spans s, origin o
),
batches AS MATERIALIZED (
    SELECT load_ts, opened, count(*) FILTER (opened) OVER w AS period,
        coalesce(last_value(if(opened, first_day, NULL) IGNORE NULLS) OVER w, origin_day) AS period_start
    FROM openings WINDOW w AS (ORDER BY load_ts)
),
routed AS MATERIALIZED (
    SELECT *, CASE WHEN NOT inside THEN 'out_of_period'
        WHEN period = 0 AND trans_id IN (SELECT trans_id FROM {stored_facts}) THEN 'resent'
        WHEN row_number() OVER (PARTITION BY period, trans_id, inside ORDER BY load_ts) > 1 THEN 'resent'
        ELSE 'loaded' END AS outcome
    FROM (
        SELECT *, trans_date >= period_start AND trans_date < period_start + INTERVAL 1 MONTH AS inside
        FROM usable JOIN batches USING (load_ts)
    )
),
{loaded} AS (SELECT * FROM routed WHERE outcome = 'loaded')"""


_LOADED = f"{NEW_ROWS_CTES}, loaded AS (SELECT 0 AS period, * FROM unseen)"
_LOADED_WITH_RESENDS = (
    f"{VALID_ROWS_CTES}, loaded AS (SELECT 0 AS period, * FROM usable)"
)
_ALL_MERGES = f"{_merge_through_cards_sql('fact_transactions')}, {_scd2_merge_sql('terminals', 'cards_rows', 'fact_transactions')}"
_STORED_PERIODS = (
    f"{VALID_ROWS_CTES}, {_period_routing_sql('stg_data', 'fact_transactions')}"
)

# CTEs that apply the staged batches to the stored warehouse, defining `batches` and dimension versions by `period`.
WHOLE_LOAD = f"{_STORED_PERIODS}, {_ALL_MERGES}"

# `period_facts`: stored and newly loaded facts joined to their dimensions. Stored facts have a null load_ts.
PERIOD_FACTS = f"""
period_facts AS MATERIALIZED (
    SELECT f.*, c.card_dir_key, d.card_num, c.version_no AS card_version_no, c.start_dt AS card_start_dt,
        t.version_no AS terminal_version_no, t.terminal_city, a.valid_to, p.client_id, {PERSONAL_COLUMNS}
    FROM (
        SELECT 0 AS period, * FROM fact_transactions
        UNION ALL BY NAME
        SELECT period, load_ts, trans_id, trans_date, card_key, amt, oper_result, terminal_key FROM terminals_rows
    ) f
    LEFT JOIN terminals_all t ON t.period = f.period AND t.terminal_key = f.terminal_key
    LEFT JOIN cards_all c ON c.period = f.period AND c.card_key = f.card_key
    LEFT JOIN directory d ON d.period = f.period AND d.card_dir_key = c.card_dir_key
    LEFT JOIN accounts_all a ON a.period = f.period AND a.account_key = c.account_key
    LEFT JOIN clients_all p ON p.period = f.period AND p.client_key = a.client_key
)"""

# `seen`: a snapshot of the current period's facts per batch (`night`). `screenings`: each snapshot's latest-day alerts.
SCREENINGS = f"""
seen AS MATERIALIZED (
    SELECT b.load_ts AS night, f.*, max(f.trans_date::date) OVER (PARTITION BY b.load_ts) AS latest_day
    FROM batches b JOIN period_facts f ON f.period = b.period AND coalesce(f.load_ts <= b.load_ts, true)
), {alerts_sql("(FROM seen WHERE card_dir_key IS NOT NULL)", "night, card_dir_key")},
screenings AS MATERIALIZED (SELECT * FROM alerts WHERE trans_date::date = latest_day)"""

_ACCOUNT_VERSIONS = """
SELECT account_num, a.version_no, account_key, valid_to, client_key, client_id, c.version_no AS client_version_no,
    a.start_dt, a.end_dt
FROM accounts_all a LEFT JOIN clients_all c USING (client_key)"""

_CARD_VERSIONS = """
SELECT card_num, c.version_no, card_key, card_dir_key, account_key, account_num, a.version_no AS account_version_no,
    c.start_dt, c.end_dt
FROM cards_all c JOIN directory USING (card_dir_key) LEFT JOIN accounts_all a USING (account_key)"""

SCD2_TERMINALS_MERGE = f"WITH {_LOADED}, {_scd2_merge_sql('terminals', 'loaded', 'fact_transactions')} {_history('terminals')}"
SCD2_CLIENTS_MERGE = (
    f"WITH {_LOADED}, {_scd2_merge_sql('clients', 'loaded')} {_history('clients')}"
)
SCD2_ACCOUNTS_MERGE = (
    f"WITH {_LOADED}, {_merge_through_accounts_sql()} {_ACCOUNT_VERSIONS}"
)
SCD2_CARDS_MERGE = (
    f"WITH {_LOADED}, {_merge_through_cards_sql('fact_transactions')} {_CARD_VERSIONS}"
)

SCD2_TERMINALS_HISTORY = f"WITH {_LOADED_WITH_RESENDS}, {_scd2_merge_sql('terminals', 'loaded', legacy=True)} {_history('terminals')}"
SCD2_CLIENTS_HISTORY = f"WITH {_LOADED_WITH_RESENDS}, {_scd2_merge_sql('clients', 'loaded', legacy=True)} {_history('clients')}"
SCD2_ACCOUNTS_HISTORY = f"WITH {_LOADED_WITH_RESENDS}, {_merge_through_accounts_sql(legacy=True)} {_ACCOUNT_VERSIONS}"
SCD2_CARDS_HISTORY = f"WITH {_LOADED_WITH_RESENDS}, {_merge_through_cards_sql(legacy=True)} {_CARD_VERSIONS}"

CARD_DIRECTORY_APPEND = f"WITH {_LOADED}, {_card_directory_sql()} SELECT card_num, card_dir_key, added_ts FROM directory"

SCD1_TERMINALS_UPSERT = _scd1_upsert_sql("terminal_id", _TERMINAL_ATTRIBUTES)
SCD1_CLIENTS_UPSERT = _scd1_upsert_sql("client_id", PERSONAL_COLUMNS)
SCD1_ACCOUNTS_UPSERT = _scd1_upsert_sql("account_num", "valid_to, client_id")
SCD1_CARDS_UPSERT = _scd1_upsert_sql("card_num", "account_num")

FACT_NATURAL_APPEND = f"""
WITH {NEW_ROWS_CTES} SELECT trans_id, load_ts, trans_date, card_num, oper_type, amt, oper_result, terminal FROM unseen
"""

FACT_VERSIONED_APPEND = f"""
WITH {_LOADED}, {_ALL_MERGES}
SELECT trans_id, load_ts, trans_date, oper_type, amt, oper_result, card_key, terminal_key, card_num,
    c.version_no AS card_version_no, t.terminal_id, t.version_no AS terminal_version_no, t.terminal_city
FROM terminals_rows JOIN cards_all c USING (card_key) JOIN terminals_all t USING (terminal_key)
"""

FACT_DAILY_PARTITIONS = f"""
WITH {NEW_ROWS_CTES},
days AS (SELECT unnest(range({EARLIEST_DAY}, {EARLIEST_DAY} + INTERVAL 1 MONTH, INTERVAL 1 DAY))::date AS trans_day),
facts AS (
    SELECT trans_date, amt, false AS appended FROM fact_transactions UNION ALL SELECT trans_date, amt, true FROM unseen
)
SELECT trans_day, count(*) FILTER (NOT appended) AS stored_rows, count(*) FILTER (appended) AS appended_rows,
    {money_sql("sum(amt)")} AS total_amt, min(trans_date) AS first_dt, max(trans_date) AS last_dt
FROM days LEFT JOIN facts ON trans_date::date = trans_day GROUP BY trans_day
"""

WAREHOUSE_CREATE = f"""
WITH {VALID_ROWS_CTES},
opening AS (
    SELECT min(trans_date)::date AS first_day, (first_day + INTERVAL 1 MONTH)::date AS end_day,
        min(valid_to) AS contract_low, max(valid_to) AS contract_high,
        min(passport_valid_to) AS passport_low, max(passport_valid_to) AS passport_high
    FROM usable GROUP BY load_ts HAVING day(max(trans_date)) = 1 ORDER BY load_ts LIMIT 1
)
SELECT unnest(names) AS table_name, range_start, range_split, range_end, 0::bigint AS row_count FROM (
    SELECT ['fact_transactions', 'fact_transactions_for_scd1', 'report'] AS names,
        first_day AS range_start, NULL::date AS range_split, end_day AS range_end FROM opening
    UNION ALL SELECT ['dim_accounts', 'dim_accounts_hist'], contract_low, end_day, contract_high FROM opening
    UNION ALL SELECT ['dim_clients', 'dim_clients_hist'], passport_low, end_day, passport_high FROM opening
    UNION ALL SELECT ['dim_terminals', 'dim_terminals_hist', 'dim_cards', 'dim_cards_hist', 'dim_cards_directory',
        'meta_table', 'meta_terminals', 'meta_cards', 'meta_accounts', 'meta_clients'], NULL, NULL, NULL FROM opening
)
"""

MONTH_ROLLOVER = f"""
WITH {_STORED_PERIODS}
SELECT load_ts, period_start, opened, out_of_period, resent, loaded,
    (if(period = 0, (SELECT facts FROM origin), 0)
        + sum(loaded) OVER (PARTITION BY period ORDER BY load_ts))::bigint AS period_rows
FROM (
    SELECT b.*, count(*) FILTER (outcome = 'out_of_period') AS out_of_period,
        count(*) FILTER (outcome = 'resent') AS resent, count(*) FILTER (outcome = 'loaded') AS loaded
    FROM batches b LEFT JOIN routed USING (load_ts) GROUP BY ALL
)
"""

_NEW_VERSIONS = " UNION ALL ".join(
    f"SELECT '{name}' AS dimension, start_dt, inserted FROM {name}_new"
    for name in _DIMENSIONS
)

WAREHOUSE_LOAD = f"""
WITH {_STORED_PERIODS}, {_ALL_MERGES}
SELECT load_ts, b.dimension, period_start, count(*) FILTER (inserted) AS quality_insert,
    count(*) FILTER (NOT inserted) AS quality_update,
    (SELECT count(*) FROM loaded WHERE loaded.load_ts = b.load_ts) AS facts_added
FROM (SELECT *, unnest({list(_DIMENSIONS)}) AS dimension FROM batches) b
LEFT JOIN ({_NEW_VERSIONS}) v ON v.dimension = b.dimension AND v.start_dt = b.load_ts
GROUP BY load_ts, b.dimension, period_start
"""


def _visible_history_sql(name: str) -> str:
    """Build a query counting the total and open rows visible in a history table at each of the `stages`."""
    entity_key = _DIMENSIONS[name][1]
    new_versions = (
        f"FROM {name}_new n WHERE n.period = s.period AND n.start_dt <= s.load_ts"
    )
    stored_versions = f"FROM {name}_old o WHERE o.period = s.period"
    return f"""
SELECT stage, 'dim_{name}_hist', (SELECT count(*) {stored_versions}) + (SELECT count(*) {new_versions}),
    (SELECT count(*) {stored_versions} AND end_dt IS NULL AND o.{entity_key} NOT IN (SELECT n.{entity_key} {new_versions}))
        + (SELECT count(DISTINCT {entity_key}) {new_versions})
FROM stages s"""


WAREHOUSE_LOAD_RESTART = f"""
WITH {_STORED_PERIODS}, {_ALL_MERGES},
stages AS (
    SELECT unnest(['first', 'stopped']) AS stage, min(load_ts) AS load_ts, coalesce(min(period), 0) AS period
    FROM batches
    UNION ALL SELECT unnest(['finished', 'replayed']), max(load_ts), coalesce(max(period), 0) FROM batches
)
SELECT stage, 'fact_transactions' AS table_name,
    if(period = 0, (SELECT facts FROM origin), 0)
        + (SELECT count(*) FROM loaded l WHERE l.period = s.period AND l.load_ts <= s.load_ts) AS row_count,
    NULL::bigint AS open_rows
FROM stages s
UNION ALL
SELECT stage, 'dim_cards_directory',
    (SELECT count(*) FROM directory d WHERE d.period = s.period AND (added_ts IS NULL OR added_ts <= s.load_ts)), NULL
FROM stages s
UNION ALL {" UNION ALL ".join(map(_visible_history_sql, _DIMENSIONS))}
"""

_NIGHTLY_LOADS = f"""
{PARSED}, {valid_rows_sql("(FROM repaired WHERE sound)")},
{_period_routing_sql("feed_lines", "(FROM fact_transactions WHERE false)")}, {_ALL_MERGES},
nights AS (
    SELECT b.load_ts, f.trans_id, f.trans_date, f.amt, f.oper_result, c.card_dir_key, t.terminal_city, a.valid_to,
        p.* EXCLUDE (period), max(f.trans_date::date) OVER (PARTITION BY b.load_ts) AS latest_day
    FROM batches b
    JOIN terminals_rows f ON f.period = b.period AND f.load_ts <= b.load_ts
    JOIN terminals_all t ON t.period = f.period AND t.terminal_key = f.terminal_key
    JOIN cards_all c ON c.period = f.period AND c.card_key = f.card_key
    JOIN accounts_all a ON a.period = c.period AND a.account_key = c.account_key
    JOIN clients_all p ON p.period = a.period AND p.client_key = a.client_key
), {alerts_sql("nights", "load_ts, card_dir_key")}"""

CSV_TO_FRAUD_REPORT = f"""
WITH {_NIGHTLY_LOADS}
SELECT load_ts, trans_id, fraud_code, trans_date AS fraud_dt, {CARDHOLDER_PROJECTION} FROM alerts WHERE trans_date::date = latest_day
"""

# A second delivery is modeled as a separate batch, one microsecond after the first.
LATE_FILE_LOAD = f"""
WITH delivered AS (
    SELECT * REPLACE (load_ts + to_microseconds(delivery - 1) AS load_ts), load_ts AS night
    FROM (SELECT *, if(file_name = min(file_name) OVER (PARTITION BY load_ts), 1, 2) AS delivery FROM feed_lines)
), {_NIGHTLY_LOADS.replace("feed_lines", "delivered")},
lines AS (
    SELECT load_ts, file_name, CASE WHEN NOT sound THEN 'malformed' WHEN flawed THEN 'invalid'
        WHEN outcome IS NULL THEN 'conflicting'
        WHEN row_number() OVER (PARTITION BY load_ts, trans_id, sound, flawed ORDER BY file_name, line_no) > 1
            THEN 'repeated'
        ELSE outcome END AS fate
    FROM (SELECT *, {VIOLATIONS} <> '' AS flawed FROM repaired)
    LEFT JOIN (SELECT load_ts, trans_id, outcome FROM routed) USING (load_ts, trans_id)
),
states AS (
    SELECT load_ts, period_start,
        (SELECT count(*) FROM loaded l WHERE l.period = b.period AND l.load_ts <= b.load_ts) AS period_rows,
        (SELECT count(*) FROM alerts a WHERE a.load_ts = b.load_ts AND trans_date::date = latest_day) AS day_alerts
    FROM batches b
)
SELECT night AS load_ts, file_name, delivery, count(*) FILTER (fate = 'malformed') AS malformed,
    count(*) FILTER (fate = 'invalid') AS invalid, count(*) FILTER (fate = 'conflicting') AS conflicting,
    count(*) FILTER (fate = 'repeated') AS repeated, count(*) FILTER (fate = 'out_of_period') AS out_of_period,
    count(*) FILTER (fate = 'resent') AS resent, count(*) FILTER (fate = 'loaded') AS loaded,
    period_start, period_rows, day_alerts
FROM (SELECT DISTINCT night, load_ts, file_name, delivery FROM delivered)
JOIN states USING (load_ts) LEFT JOIN lines USING (load_ts, file_name)
GROUP BY night, file_name, delivery, period_start, period_rows, day_alerts
"""

QUARANTINE_RELOAD = f"""
WITH {VALID_ROWS_CTES}, {_period_routing_sql("stg_data", "fact_transactions", loaded="fed")},
latest AS (
    SELECT coalesce(max(period), 0) AS period, coalesce(arg_max(period_start, load_ts), {EARLIEST_DAY}) AS first_day
    FROM batches
),
quarantined AS (
    SELECT load_ts, trans_id FROM checked WHERE violations <> ''
    UNION SELECT load_ts, trans_id FROM checked ANTI JOIN (FROM routed WHERE inside) USING (load_ts, trans_id)
),
sent AS (
    SELECT *, {VIOLATIONS} AS flaws, EXISTS (
        FROM quarantined q WHERE q.load_ts = c.source_load_ts AND q.trans_id IS NOT DISTINCT FROM c.source_trans_id
    ) AS matched
    FROM stg_corrections c, latest
),
screened AS (
    SELECT *, CASE WHEN NOT matched THEN 'unmatched' WHEN flaws <> '' THEN 'invalid'
        WHEN count(DISTINCT struct_pack({RECORD_COLUMNS})) OVER copies > 1 THEN 'conflict'
        WHEN correction_id > min(correction_id) OVER copies THEN 'repeated'
        WHEN (trans_date >= first_day AND trans_date < first_day + INTERVAL 1 MONTH) IS NOT TRUE THEN 'out_of_period'
        WHEN period = 0 AND trans_id IN (SELECT trans_id FROM fact_transactions)
            OR trans_id IN (SELECT trans_id FROM fed JOIN latest USING (period)) THEN 'resent' END AS refusal
    FROM sent WINDOW copies AS (PARTITION BY load_ts, trans_id, matched, flaws)
),
judged AS MATERIALIZED (
    SELECT *, coalesce(refusal, if(load_ts > min(load_ts) OVER (PARTITION BY trans_id, refusal), 'resent', 'loaded'))
        AS status
    FROM screened
),
loaded AS (
    SELECT period, {RECORD_COLUMNS}, load_ts, client_id, terminal_id, NULL::bigint AS correction_id FROM fed
    UNION ALL SELECT period, {RECORD_COLUMNS}, load_ts, client, terminal, correction_id FROM judged WHERE status = 'loaded'
), {_ALL_MERGES}
SELECT correction_id, j.load_ts, j.trans_id, status, if(status = 'invalid', flaws, NULL) AS violations,
    c.version_no AS card_version_no, t.version_no AS terminal_version_no
FROM judged j LEFT JOIN terminals_rows f USING (correction_id)
LEFT JOIN cards_all c ON c.period = f.period AND c.card_key = f.card_key
LEFT JOIN terminals_all t ON t.period = f.period AND t.terminal_key = f.terminal_key
"""

# Each batch takes the load_ts of its position in delivery order; the final SELECT restores its original load_ts.
MISSED_NIGHT_LOAD = f"""
WITH nights AS (
    SELECT load_ts AS own_ts, coalesce(
        CASE WHEN row_number() OVER w IN (1, 4) THEN lead(load_ts) OVER w
            WHEN row_number() OVER w IN (2, 5) THEN lag(load_ts) OVER w END, load_ts) AS place
    FROM (SELECT DISTINCT load_ts FROM stg_data) WINDOW w AS (ORDER BY load_ts)
),
clocks AS (SELECT *, max(own_ts) OVER (ORDER BY place) AS applied_ts FROM nights),
delivered AS (SELECT s.* REPLACE (place AS load_ts) FROM stg_data s JOIN nights ON load_ts = own_ts),
{valid_rows_sql("delivered")}, {_period_routing_sql("delivered", "fact_transactions")}, {_ALL_MERGES}, {PERIOD_FACTS},
ids AS (SELECT load_ts, trans_id, bool_or(violations = '') AS has_valid_row FROM checked GROUP BY ALL)
SELECT k.own_ts AS load_ts, i.trans_id, k.applied_ts, b.period_start,
    if(has_valid_row, coalesce(r.outcome, 'conflict'), 'invalid') AS status, card_version_no, terminal_version_no,
    coalesce(opening.applied_ts, card_start_dt) AS card_start_dt
FROM ids i
JOIN clocks k ON k.place = i.load_ts
JOIN batches b ON b.load_ts = i.load_ts
LEFT JOIN routed r ON r.load_ts = i.load_ts AND r.trans_id = i.trans_id
LEFT JOIN period_facts f ON f.load_ts = i.load_ts AND f.trans_id = i.trans_id
LEFT JOIN cards_new n ON n.period = f.period AND n.card_key = f.card_key
LEFT JOIN clocks opening ON opening.place = n.start_dt
"""


def _nth_batch_sql(n: int) -> str:
    return f"(SELECT DISTINCT load_ts FROM stg_data ORDER BY load_ts LIMIT 1 OFFSET {n - 1})"


BATCH_WITHDRAWAL = f"""
WITH at_first AS MATERIALIZED (
    WITH {_STORED_PERIODS} SELECT load_ts, trans_id, true AS was_there FROM loaded WHERE load_ts <= {_nth_batch_sql(3)}
),
at_last AS MATERIALIZED (
    WITH rightful AS (FROM stg_data WHERE {_nth_batch_sql(3)} IS NULL OR load_ts <> {_nth_batch_sql(2)}),
    {valid_rows_sql("rightful")}, {_period_routing_sql("rightful", "fact_transactions")}, {_ALL_MERGES}, {PERIOD_FACTS}, {SCREENINGS},
    report AS (FROM screenings WHERE night IN (SELECT max(night) FROM seen GROUP BY period, latest_day))
    SELECT f.load_ts, trans_id, period_start, amt, card_version_no, terminal_version_no,
        (SELECT count(*) FROM report r WHERE r.period = f.period AND r.trans_id = f.trans_id) AS alerts
    FROM period_facts f JOIN batches USING (load_ts)
)
SELECT load_ts, trans_id,
    CASE WHEN alerts IS NULL THEN 'removed' WHEN was_there IS NULL AND load_ts <= {_nth_batch_sql(3)} THEN 'admitted'
        ELSE 'kept' END AS status,
    period_start, amt, alerts, card_version_no, terminal_version_no
FROM at_first FULL JOIN at_last USING (load_ts, trans_id)
"""


def _version_changes_sql(
    name: str, entity_expr: str, attributes: str, parent: str | None = None
) -> str:
    """Build the SCD2 change feed query: one row per inserted version and per open version closed by a later batch."""
    key = _DIMENSIONS[name][0]
    projection = "".join(f"v.{column}, " for column in attributes.split(", ") if column)
    joins = (
        "JOIN directory d ON d.period = v.period AND d.card_dir_key = v.card_dir_key"
        if name == "cards"
        else ""
    )
    if parent:
        parent_key, parent_entity_key, _ = _DIMENSIONS[parent]
        projection += (
            f"p.{parent_entity_key} AS parent, p.version_no AS parent_version_no, "
        )
        joins += f" LEFT JOIN {parent}_all p ON p.period = v.period AND p.{parent_key} = v.{parent_key}"
    return f"""
    SELECT v.load_ts, 'dim_{name}_hist' AS table_name, {entity_expr} AS entity, v.version_no, v.change, {projection}
        v.start_dt, if(v.end_dt = v.load_ts, v.end_dt, NULL) AS end_dt
    FROM (
        SELECT *, start_dt AS load_ts, 'inserted' AS change FROM {name}_all SEMI JOIN {name}_new USING (period, {key})
        UNION ALL
        SELECT *, end_dt, 'closed' FROM {name}_all SEMI JOIN {name}_new USING (period, {key}) WHERE end_dt > start_dt
        UNION ALL
        SELECT *, end_dt, 'closed'
        FROM {name}_all SEMI JOIN (FROM {name}_old WHERE end_dt IS NULL) USING (period, {key}) WHERE end_dt IS NOT NULL
    ) v {joins}"""


def _overwrite_changes_sql(
    name: str, key: str, attributes: str, projection: str | None = None
) -> str:
    """Build the SCD1 change feed query: each entity's state after every batch that inserted or updated it."""
    return f"""
    SELECT load_ts, 'dim_{name}' AS table_name, {key} AS entity, 0 AS version_no, {projection or attributes},
        if(row_number() OVER w = 1, 'inserted', 'updated') AS change, min(load_ts) OVER w AS create_dt,
        if(row_number() OVER w = 1, NULL, load_ts) AS update_dt
    FROM (
        FROM loaded QUALIFY row_number() OVER (PARTITION BY {key}, load_ts ORDER BY trans_date DESC, trans_id DESC) = 1
    )
    WINDOW w AS (PARTITION BY period, {key} ORDER BY load_ts)
    QUALIFY struct_pack({attributes}) IS DISTINCT FROM lag(struct_pack({attributes})) OVER w"""


_CHANGES = [
    _version_changes_sql("terminals", "v.terminal_id", _TERMINAL_ATTRIBUTES),
    _version_changes_sql("clients", "v.client_id", PERSONAL_COLUMNS),
    _version_changes_sql("accounts", "v.account_num", "valid_to", "clients"),
    _version_changes_sql("cards", "d.card_num", "", "accounts"),
    _overwrite_changes_sql("terminals", "terminal_id", _TERMINAL_ATTRIBUTES),
    _overwrite_changes_sql("clients", "client_id", PERSONAL_COLUMNS),
    _overwrite_changes_sql(
        "accounts",
        "account_num",
        "valid_to, client_id",
        "valid_to, client_id AS parent",
    ),
    _overwrite_changes_sql("cards", "card_num", "account_num", "account_num AS parent"),
    """
    SELECT added_ts AS load_ts, 'dim_cards_directory' AS table_name, card_num AS entity, 0 AS version_no,
        'inserted' AS change
    FROM directory WHERE added_ts IS NOT NULL""",
]

DIMENSION_CHANGE_FEED = f"""
WITH {WHOLE_LOAD}
SELECT c.*, period_start
FROM ({" UNION ALL BY NAME ".join(f"({query})" for query in _CHANGES)}) c JOIN batches USING (load_ts)
"""
