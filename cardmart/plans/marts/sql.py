"""DuckDB reference queries for the data marts."""

from cardmart.plans.sql import LATEST_DAY, ENRICHED_FACTS_CTES, current, money_sql

TURNOVER_ROLLUP = f"""
WITH {ENRICHED_FACTS_CTES}
SELECT (grouping(trans_day) + grouping(terminal_city) + grouping(oper_type))::int AS level,
    trans_day, terminal_city, oper_type, count(*) AS transactions, count(*) FILTER (oper_result = 'Отказ') AS declines,
    {money_sql("sum(amt) FILTER (oper_result = 'Успешно')")} AS turnover, declines / transactions AS decline_rate
FROM linked GROUP BY ROLLUP (trans_day, terminal_city, oper_type) HAVING count(*) > 0
"""

ACCOUNT_DAILY_FLOW = f"""
WITH {ENRICHED_FACTS_CTES},
days AS (
    SELECT account_num, trans_day, {money_sql("sum(amt) FILTER (oper_type = 'Пополнение')")} AS deposits,
        {money_sql("sum(amt) FILTER (oper_type = 'Снятие')")} AS withdrawals,
        {money_sql("sum(amt) FILTER (oper_type = 'Оплата')")} AS payments,
        {money_sql("sum(if(oper_type = 'Пополнение', amt, -amt))")} AS net_flow
    FROM linked
    WHERE account_num IS NOT NULL AND oper_result = 'Успешно' AND amt IS NOT NULL
        AND oper_type IN ('Пополнение', 'Снятие', 'Оплата')
    GROUP BY ALL
)
SELECT *, {money_sql("sum(net_flow) OVER (PARTITION BY account_num ORDER BY trans_day)")} AS running_net FROM days
"""

CARD_CITY_ACTIVITY = f"""
WITH {ENRICHED_FACTS_CTES},
cities AS (
    SELECT card_dir_key, terminal_city, count(*) AS transactions,
        min(trans_date) AS first_dt, max(trans_date) AS last_dt
    FROM carded WHERE terminal_city IS NOT NULL GROUP BY ALL
)
SELECT *, transactions / sum(transactions) OVER (PARTITION BY card_dir_key) AS share,
    row_number() OVER (PARTITION BY card_dir_key ORDER BY transactions DESC, last_dt DESC, terminal_city) = 1 AS is_home
FROM cities
"""

TERMINAL_DECLINE_HOTSPOTS = f"""
WITH {ENRICHED_FACTS_CTES},
terminals AS (
    SELECT terminal_city, terminal_id, count(*) AS transactions, count(*) FILTER (oper_result = 'Отказ') AS declines
    FROM linked WHERE terminal_id IS NOT NULL GROUP BY ALL
)
SELECT terminal_city, (row_number() OVER (city ORDER BY declines DESC, transactions, terminal_id))::int AS position,
    terminal_id, transactions, declines, declines / transactions AS decline_rate,
    sum(declines) OVER city / sum(transactions) OVER city AS city_decline_rate
FROM terminals WINDOW city AS (PARTITION BY terminal_city) QUALIFY position <= 5 AND declines > 0
"""

EXPIRY_WATCHLIST = f"""
WITH {ENRICHED_FACTS_CTES},
documents AS (
    SELECT 'passport' AS kind, client_id AS entity, passport_valid_to AS expiry
    FROM {current("dim_clients_hist", "client_id", "client_key")}
    UNION ALL SELECT 'contract', account_num, valid_to FROM {current("dim_accounts_hist", "account_num", "account_key")}
),
uses AS (
    SELECT 'passport' AS kind, client_id AS entity, trans_date FROM linked
    UNION ALL SELECT 'contract', account_num, trans_date FROM linked
)
SELECT kind, entity, expiry, days_left, days_left <= 0 AS expired, count(trans_date) AS transactions,
    max(trans_date) AS last_dt
FROM (SELECT *, (expiry - {LATEST_DAY})::int AS days_left FROM documents) LEFT JOIN uses USING (kind, entity)
WHERE days_left <= 30 GROUP BY ALL
"""

EXPIRED_DOCUMENT_EXPOSURE = f"""
WITH {ENRICHED_FACTS_CTES}
SELECT client_id, count(*) AS transactions, count(*) FILTER (passport_valid_to <= trans_day) AS passport_transactions,
    count(*) FILTER (valid_to <= trans_day) AS contract_transactions, {money_sql("sum(amt)")} AS total_amt,
    min(trans_date) AS first_dt, max(trans_date) AS last_dt,
    (SELECT arg_max(p.passport_valid_to, p.client_key) FROM dim_clients_hist p WHERE p.client_id = linked.client_id)
        > {LATEST_DAY} AS passport_valid_now
FROM linked
WHERE client_id IS NOT NULL AND oper_result = 'Успешно' AND least(passport_valid_to, valid_to) <= trans_day
GROUP BY client_id
"""

# Exact baselines for the jobs that use approximate aggregations.
EXACT_ACTIVE_CARDS = f"""
WITH {ENRICHED_FACTS_CTES},
visits AS (SELECT DISTINCT terminal_city, trans_day, card_dir_key FROM carded)
SELECT terminal_city, d.trans_day, transactions,
    count(DISTINCT card_dir_key) FILTER (v.trans_day = d.trans_day) AS cards_day,
    count(DISTINCT card_dir_key) FILTER (v.trans_day > d.trans_day - 7) AS cards_week,
    count(DISTINCT card_dir_key) AS cards_to_date
FROM (SELECT terminal_city, trans_day, count(*) AS transactions FROM carded GROUP BY ALL) d
JOIN visits v USING (terminal_city) WHERE v.trans_day <= d.trans_day GROUP BY ALL
"""

SORTED_AMOUNTS = f"""
WITH {ENRICHED_FACTS_CTES}
SELECT terminal_city, oper_type, list(amt ORDER BY amt) AS amounts
FROM linked WHERE amt IS NOT NULL AND terminal_city IS NOT NULL GROUP BY ALL
"""

HOT_KEYS = """
SELECT column_name, key_value, count(*) AS estimated_rows, (SELECT count(*) FROM fact_transactions) AS total_rows
FROM (
    SELECT 'card_key' AS column_name, card_key AS key_value FROM fact_transactions
    UNION ALL SELECT 'terminal_key', terminal_key FROM fact_transactions
)
GROUP BY column_name, key_value HAVING count(*) * 200 >= (SELECT count(*) FROM fact_transactions)
"""
