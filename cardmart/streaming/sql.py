"""DuckDB SQL equivalents of the streaming queries' final results."""

from cardmart.plans.feed.sql import PARSED
from cardmart.plans.sql import (
    CARDHOLDER_PROJECTION,
    CARDHOLDERS_CTE,
    PERSONAL_COLUMNS,
    VALID_ROWS_CTES,
    VIOLATIONS,
    current,
    money_sql,
    sequence_flags_sql,
)

_TIMELY_CTES = f"""{VALID_ROWS_CTES},
timely AS (SELECT * FROM first_seen WHERE trans_date BETWEEN load_ts - INTERVAL 72 HOUR AND load_ts)"""

STREAM_CSV_INGEST = f"""
WITH {PARSED},
judged AS (SELECT *, sound AND {VIOLATIONS} = '' AS valid FROM repaired)
SELECT file_name, count(*) FILTER (NOT sound) AS malformed, count(*) FILTER (sound AND NOT valid) AS invalid,
    count(*) FILTER (valid) AS accepted, {money_sql("sum(amt) FILTER (valid)")} AS total_amt,
    min(trans_date) FILTER (valid) AS first_dt, max(trans_date) FILTER (valid) AS last_dt
FROM judged GROUP BY file_name
"""

STREAM_SCD1_CLIENTS = f"""
WITH {VALID_ROWS_CTES}
SELECT client_id, {PERSONAL_COLUMNS}, trans_date AS last_trans_date, min(load_ts) OVER w AS create_dt,
    count(*) OVER w AS transactions
FROM first_seen WHERE trans_date <= load_ts
WINDOW w AS (PARTITION BY client_id) QUALIFY row_number() OVER (w ORDER BY trans_date DESC, trans_id DESC) = 1
"""

STREAM_SCD2_TERMINALS = f"""
WITH {VALID_ROWS_CTES},
changes AS (
    SELECT *, [terminal_type, terminal_city, terminal_address] AS place FROM first_seen
    QUALIFY place IS DISTINCT FROM lag(place) OVER (PARTITION BY terminal_id ORDER BY load_ts, trans_date, trans_id)
)
SELECT terminal_id, row_number() OVER w AS version_no, terminal_type, terminal_city, terminal_address,
    load_ts AS start_dt, lead(load_ts) OVER w AS end_dt
FROM changes WINDOW w AS (PARTITION BY terminal_id ORDER BY load_ts, trans_date, trans_id)
"""

STREAM_EXPIRY_ALERTS = f"""
WITH {VALID_ROWS_CTES}
SELECT trans_id, fraud_code, load_ts, trans_date AS fraud_dt, {CARDHOLDER_PROJECTION} FROM (
    SELECT *, 'expired_passport' AS fraud_code FROM first_seen WHERE passport_valid_to <= trans_date::date
    UNION ALL SELECT *, 'expired_contract' FROM first_seen WHERE valid_to <= trans_date::date
)
"""

STREAM_CITY_HOP = f"""
WITH {_TIMELY_CTES}
SELECT card_num, trans_date::date AS fraud_day, count(*) OVER (PARTITION BY card_num, trans_date::date) AS hops,
    trans_id, trans_date AS fraud_dt, from_city, terminal_city AS to_city, passport_num AS passport
FROM ({sequence_flags_sql("timely", "card_num")}) WHERE hop QUALIFY last_hop
"""

STREAM_AMOUNT_GUESSING = f"""
WITH {_TIMELY_CTES}
SELECT trans_id, card_num, first_dt, first_amt, amt, trans_date AS fraud_dt, {CARDHOLDER_PROJECTION}
FROM ({sequence_flags_sql("timely", "card_num")}) WHERE guess
"""

STREAM_HOLDER_CHECK = f"""
WITH {VALID_ROWS_CTES}, {CARDHOLDERS_CTE},
known AS (
    SELECT card_num, holders.* FROM {current("dim_cards_hist", "card_dir_key", "card_key")} card
    JOIN dim_cards_directory USING (card_dir_key) JOIN holders USING (card_key)
),
verdicts AS (
    SELECT trans_id, trans_date, card_num,
        CASE WHEN k.client_id IS NULL THEN ['unknown_card']
            WHEN f.account_num <> k.account_num THEN ['other_account', f.account_num, k.account_num]
            WHEN f.client_id <> k.client_id THEN ['other_client', f.client_id, k.client_id]
            WHEN f.passport_num <> k.passport_num THEN ['other_passport', f.passport_num, k.passport_num] END AS verdict
    FROM first_seen f LEFT JOIN known k USING (card_num)
)
SELECT trans_id, trans_date, card_num, verdict[1] AS finding, verdict[2] AS feed_value, verdict[3] AS stored_value
FROM verdicts WHERE verdict IS NOT NULL
"""

STREAM_CITY_WINDOWS = f"""
WITH {_TIMELY_CTES}
SELECT terminal_city, window_start, count(*) AS transactions, count(*) FILTER (oper_result = 'Отказ') AS declines,
    {money_sql("sum(amt) FILTER (oper_result = 'Успешно')")} AS turnover
FROM (
    SELECT *, time_bucket(INTERVAL 20 MINUTE, trans_date) - to_minutes(unnest([0, 20, 40])) AS window_start FROM timely
)
GROUP BY ALL
"""

STREAM_CARD_SESSIONS = f"""
WITH {_TIMELY_CTES},
starts AS (
    SELECT *, coalesce(trans_date >= lag(trans_date) OVER w + INTERVAL 20 MINUTE, true) AS opens
    FROM timely WINDOW w AS (PARTITION BY card_num ORDER BY trans_date)
)
SELECT card_num, min(trans_date) AS start_dt, max(trans_date) AS end_dt, count(*) AS attempts,
    count(*) FILTER (oper_result = 'Отказ') AS declines, max(amt) AS max_amt
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY card_num ORDER BY trans_date) AS number FROM starts)
GROUP BY card_num, number
"""
