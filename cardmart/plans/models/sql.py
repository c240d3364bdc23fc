"""DuckDB reference queries for the model outputs that can be computed exactly."""

from cardmart.plans.sql import LATEST_DAY, ENRICHED_FACTS_CTES, money_sql

CARD_FEATURES = f"""
WITH {ENRICHED_FACTS_CTES}
SELECT card_dir_key, ln(count(*)) AS log_count, coalesce(avg(ln(if(amt > 0, amt, NULL))), 0) AS mean_log_amt,
    count(*) FILTER (oper_type IN ('Снятие', 'Пополнение')) / count(*) AS cash_share,
    count(*) FILTER (hour(trans_date) < 6) / count(*) AS night_share
FROM carded GROUP BY card_dir_key
"""

LATEST_WEEK_OUTCOMES = f"""
SELECT trans_id, trans_date, is_fraud, CASE oper_result WHEN 'Отказ' THEN true WHEN 'Успешно' THEN false END AS declined
FROM fact_transactions LEFT JOIN fraud_labels USING (trans_id) WHERE trans_date::date > {LATEST_DAY} - 7
"""

# Daily demand per city for the latest week, alongside the demand seven days earlier.
CASH_DEMAND = f"""
WITH {ENRICHED_FACTS_CTES},
cash AS (SELECT * FROM linked WHERE oper_type = 'Снятие' AND oper_result = 'Успешно' AND terminal_city IS NOT NULL),
week AS (
    SELECT terminal_city, {LATEST_DAY} - unnest(range(7))::int AS trans_day
    FROM (SELECT DISTINCT terminal_city FROM cash WHERE trans_day <= {LATEST_DAY} - 7)
)
SELECT terminal_city, week.trans_day, {money_sql("sum(amt) FILTER (cash.trans_day = week.trans_day)")} AS actual,
    {money_sql("sum(amt) FILTER (cash.trans_day = week.trans_day - 7)")} AS week_before
FROM week JOIN cash USING (terminal_city) GROUP BY ALL
"""
