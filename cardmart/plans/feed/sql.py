"""DuckDB reference queries for the feed jobs."""

from cardmart.plans.sql import RECORD_COLUMNS, VALID_ROWS_CTES, VIOLATIONS, money_sql

_COLUMN_NAMES = RECORD_COLUMNS.split(", ")
_FIELD_PATTERN = '("(?:[^"]|"")*"|[^",]*)'
_LINE_PATTERN = ",".join([_FIELD_PATTERN] * len(_COLUMN_NAMES))
_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPED_COLUMNS = {
    "trans_date": (
        "timestamp",
        _DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?",
    ),
    "valid_to": ("date", _DATE_PATTERN),
    "date_of_birth": ("date", _DATE_PATTERN),
    "passport_valid_to": ("date", _DATE_PATTERN),
    "amt": ("decimal(18,2)", "-?[0-9]{1,16}([.][0-9]{1,2})?"),
}
_UNQUOTED_FIELDS = ", ".join(
    f"""if(raw.{name} LIKE '"%', replace(raw.{name}[2:-2], '""', '"'), nullif(raw.{name}, '')) AS {name}"""
    for name in _COLUMN_NAMES
)
_IS_PARSEABLE = " AND ".join(
    f"({name} IS NULL OR (regexp_full_match({name}, '{pattern}') AND {name} NOT LIKE '0000-%' "
    f"AND try_cast({name} AS {type_}) IS NOT NULL))"
    for name, (type_, pattern) in _TYPED_COLUMNS.items()
)
_CASTS = ", ".join(
    f"try_cast({name} AS {type_}) AS {name}"
    for name, (type_, _) in _TYPED_COLUMNS.items()
)

# `parsed` casts every data line and flags well-formed ones as `sound`. `repaired` swaps the day and month.
PARSED = f"""
texts AS (
    SELECT file_name, line_no, load_ts, regexp_full_match(line, '{_LINE_PATTERN}') AS complete, {_UNQUOTED_FIELDS}
    FROM (SELECT *, regexp_extract(line, '^{_LINE_PATTERN}$', {_COLUMN_NAMES}) AS raw FROM feed_lines WHERE line_no <> 1)
),
parsed AS (SELECT * REPLACE ({_CASTS}) FROM (SELECT *, complete AND {_IS_PARSEABLE} AS sound FROM texts)),
repaired AS (
    SELECT * REPLACE (try_strptime(strftime(trans_date, '%Y-%m-%d %H:%M:%S'), '%Y-%d-%m %H:%M:%S') AS trans_date),
           parsed.trans_date AS written_date
    FROM parsed
)"""

FEED_CSV_STAGING = f"WITH {PARSED} SELECT file_name, line_no, load_ts, {RECORD_COLUMNS} FROM parsed WHERE sound"

FEED_DATE_REPAIR = f"""
WITH {PARSED}
SELECT file_name, line_no, trans_id, written_date, trans_date,
    CASE WHEN written_date IS NULL THEN 'missing' WHEN trans_date IS NULL THEN 'impossible'
         WHEN day(written_date) = month(written_date) THEN 'unchanged' ELSE 'swapped' END AS outcome
FROM repaired WHERE sound
"""

FEED_FILE_STATUS = f"""
WITH {PARSED},
judged AS (SELECT file_name, line_no, sound, sound AND {VIOLATIONS} LIKE '%length:%' AS overlong FROM parsed)
SELECT file_name, count(line_no) AS data_lines, count(*) FILTER (NOT sound) AS malformed_lines,
    count(*) FILTER (overlong) AS overlong_lines, min(line_no) FILTER (overlong OR NOT sound) AS first_bad_line,
    if(first_bad_line IS NULL, 'loaded', 'failed') AS status, if(first_bad_line IS NULL, data_lines, 0) AS staged_rows
FROM (SELECT DISTINCT file_name FROM feed_lines) LEFT JOIN judged USING (file_name)
GROUP BY file_name
"""

FEED_QUARANTINE = f"""
WITH {VALID_ROWS_CTES} SELECT load_ts, trans_id, trans_date, card_num, violations FROM checked WHERE violations <> ''
"""

BATCH_ADMISSION = f"""
WITH {VALID_ROWS_CTES}
SELECT load_ts, count(*) AS total_rows,
    count(*) FILTER (violations LIKE '%null:%') AS null_rows,
    count(*) FILTER (violations LIKE '%length:%') AS length_rows,
    count(*) FILTER (violations LIKE '%domain:%') AS domain_rows,
    count(*) FILTER (violations <> '') AS invalid_rows,
    count(DISTINCT trans_id) FILTER (violations = '' AND usable.card_num IS NULL) AS conflicting_ids,
    invalid_rows + conflicting_ids = 0 AS admitted
FROM checked LEFT JOIN usable USING (load_ts, trans_id)
GROUP BY load_ts
"""

TRANS_ID_TRIAGE = f"""
WITH {VALID_ROWS_CTES},
ids AS (
    SELECT load_ts, trans_id, count(*) AS copies, count(DISTINCT struct_pack({RECORD_COLUMNS})) AS variants
    FROM checked WHERE violations = '' GROUP BY ALL
)
SELECT *, CASE WHEN variants > 1 THEN 'conflict'
    WHEN trans_id IN (SELECT trans_id FROM fact_transactions) THEN 'stored'
    WHEN EXISTS (FROM usable u WHERE u.trans_id = ids.trans_id AND u.load_ts < ids.load_ts) THEN 'resent'
    ELSE 'new' END AS status
FROM ids
"""

RESEND_RECONCILIATION = """
SELECT s.load_ts, s.trans_id,
    concat_ws(',',
        if(s.amt IS DISTINCT FROM f.amt, 'amt', NULL),
        if(s.card_num IS DISTINCT FROM d.card_num, 'card_num', NULL),
        if(s.oper_result IS DISTINCT FROM f.oper_result, 'oper_result', NULL),
        if(s.oper_type IS DISTINCT FROM f.oper_type, 'oper_type', NULL),
        if(s.terminal IS DISTINCT FROM t.terminal_id, 'terminal', NULL),
        if(s.trans_date IS DISTINCT FROM f.trans_date, 'trans_date', NULL)) AS differences,
    s.amt AS staged_amt, f.amt AS stored_amt, (s.amt::decimal(27,2) - f.amt)::decimal(28,2) AS amt_change
FROM (SELECT DISTINCT load_ts, trans_id, amt, card_num, oper_result, oper_type, terminal, trans_date FROM stg_data) s
JOIN fact_transactions f ON f.trans_id = s.trans_id
LEFT JOIN dim_cards_hist c ON c.card_key = f.card_key
LEFT JOIN dim_cards_directory d ON d.card_dir_key = c.card_dir_key
LEFT JOIN dim_terminals_hist t ON t.terminal_key = f.terminal_key
"""

LATE_ARRIVAL_PROFILE = f"""
SELECT load_ts, trans_day, (load_ts::date - trans_day - 1)::int AS days_late, count(*) AS row_count,
    count(DISTINCT trans_id) AS trans_ids, {money_sql("sum(amt)")} AS total_amt,
    count(*) / sum(count(*)) OVER (PARTITION BY load_ts) AS batch_share
FROM (SELECT *, trans_date::date AS trans_day FROM stg_data)
GROUP BY load_ts, trans_day
"""
