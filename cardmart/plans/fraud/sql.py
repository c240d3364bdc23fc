"""DuckDB SQL equivalents of the fraud jobs."""

from cardmart.plans.loading.sql import PERIOD_FACTS, WHOLE_LOAD
from cardmart.plans.sql import (
    EARLIEST_DAY,
    CARDHOLDER_PROJECTION,
    LATEST_DAY,
    ENRICHED_FACTS_CTES,
    NEW_ROWS_CTES,
    alerts_sql,
    money_sql,
    seconds,
    sequence_flags_sql,
)

# Report label for each fraud code.
_LABELS = {
    "expired_passport": "Совершение операции при просроченном паспорте",
    "expired_contract": "Совершение операции при недействующем договоре",
    "city_hop": "Совершение операции в разных городах в течение 1 часа",
    "amount_guessing": "Попытка подбора сумм",
}
_ALERTS = f"{ENRICHED_FACTS_CTES}, {alerts_sql('carded', 'card_dir_key')}"
_ALERT = f"trans_date AS fraud_dt, {CARDHOLDER_PROJECTION}, (MAP {_LABELS})[fraud_code] AS fraud_type"


def _latest_day_alerts_sql(id_columns: str, *fraud_codes: str) -> str:
    return f"""
WITH {_ALERTS} SELECT {id_columns}, {_ALERT} FROM alerts WHERE trans_day = {LATEST_DAY} AND fraud_code IN {list(fraud_codes)}
"""


FRAUD_EXPIRED_PASSPORT = _latest_day_alerts_sql("trans_id", "expired_passport")
FRAUD_EXPIRED_CONTRACT = _latest_day_alerts_sql("trans_id", "expired_contract")
FRAUD_CITY_HOP = _latest_day_alerts_sql("card_dir_key, trans_id", "city_hop")
FRAUD_AMOUNT_GUESSING = _latest_day_alerts_sql(
    "trans_id, card_dir_key", "amount_guessing"
)

# The daily report, excluding report_dt because it is the run timestamp.
DAILY_ALERTS = _latest_day_alerts_sql("trans_id, fraud_code", *_LABELS)

FRAUD_CITY_HOP_LITERAL = f"""
WITH {ENRICHED_FACTS_CTES},
recent AS (SELECT * FROM linked WHERE trans_date > {LATEST_DAY} - INTERVAL 1 HOUR),
cities AS (
    SELECT card_key, terminal_city, count(*) AS visits, max(trans_date) AS trans_date
    FROM (
        SELECT * FROM recent QUALIFY count(*) OVER (PARTITION BY card_key ORDER BY epoch_us(trans_date)
            RANGE BETWEEN 3599999999 PRECEDING AND 3599999999 FOLLOWING) > 1
    )
    WHERE terminal_city IS NOT NULL GROUP BY ALL
),
hits AS (
    SELECT card_key, max(trans_date) AS trans_date, 'city_hop' AS fraud_code FROM cities a
    WHERE EXISTS (
        FROM cities b WHERE b.card_key = a.card_key AND b.visits = a.visits AND b.terminal_city <> a.terminal_city
    )
    GROUP BY card_key
)
SELECT card_key, {_ALERT} FROM hits JOIN holders USING (card_key) WHERE client_id IS NOT NULL
"""

FRAUD_AMOUNT_GUESSING_LITERAL = f"""
WITH {ENRICHED_FACTS_CTES},
spaced AS (
    SELECT *, epoch_us(lead(trans_date) OVER w) - epoch_us(trans_date) AS ahead,
        epoch_us(trans_date) - epoch_us(lag(trans_date) OVER w) AS behind
    FROM fact_transactions WHERE trans_date > {LATEST_DAY} - INTERVAL 20 MINUTE
    WINDOW w AS (PARTITION BY card_key ORDER BY trans_date, trans_id)
),
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY card_key) AS n,
        sum(ahead) OVER (PARTITION BY card_key ORDER BY trans_date) AS elapsed,
        dense_rank() OVER (PARTITION BY card_key ORDER BY trans_date) AS time_rank,
        dense_rank() OVER (PARTITION BY card_key ORDER BY amt DESC NULLS FIRST) AS amt_rank,
        dense_rank() OVER (PARTITION BY card_key ORDER BY oper_result NULLS LAST) AS result_rank
    FROM spaced
),
hits AS (
    SELECT card_key, max(trans_date) AS trans_date, 'amount_guessing' AS fraud_code FROM ranked
    GROUP BY card_key
    HAVING count(*) > 3 AND count(*) = count(*) FILTER (least(ahead, behind) < 1200000000 AND time_rank = amt_rank
        AND if(time_rank = n, result_rank = 2, result_rank = 1 AND elapsed < 1200000000))
)
SELECT card_key, {_ALERT} FROM hits JOIN holders USING (card_key) WHERE client_id IS NOT NULL
"""

_LEGACY_SEQUENCES = (
    f"({FRAUD_CITY_HOP_LITERAL}) UNION ALL BY NAME ({FRAUD_AMOUNT_GUESSING_LITERAL})"
)

FRAUD_REPORT_LITERAL = f"""
SELECT fraud_dt, passport, fio, phone, fraud_type
FROM (({FRAUD_EXPIRED_PASSPORT}) UNION ALL BY NAME ({FRAUD_EXPIRED_CONTRACT}) UNION ALL BY NAME {_LEGACY_SEQUENCES})
WHERE fraud_dt::date = {LATEST_DAY}
"""

FRAUD_RULE_MIGRATION = f"""
SELECT fraud_type, card_dir_key, legacy_dt, current_dt,
    CASE WHEN current_dt IS NULL THEN 'legacy_only' WHEN legacy_dt IS NULL THEN 'current_only' ELSE 'both' END
        AS flagged_by
FROM (
    SELECT fraud_type, card_dir_key, max(fraud_dt) AS legacy_dt
    FROM ({_LEGACY_SEQUENCES}) JOIN dim_cards_hist USING (card_key) GROUP BY ALL
) FULL JOIN (
    SELECT fraud_type, card_dir_key, max(fraud_dt) AS current_dt
    FROM ({_latest_day_alerts_sql("card_dir_key", "city_hop", "amount_guessing")}) GROUP BY ALL
) USING (fraud_type, card_dir_key)
"""

FRAUD_REPORT_BACKFILL = f"""
WITH {_ALERTS}
SELECT trans_day AS fraud_day, fraud_code, count(*) AS alerts, count(DISTINCT card_dir_key) AS cards,
    count(DISTINCT client_id) AS holders, {money_sql("sum(amt)")} AS total_amt
FROM alerts GROUP BY ALL
"""

REPEAT_OFFENDERS = f"""
WITH {_ALERTS}
SELECT client_id, count(*) AS alerts, count(DISTINCT trans_day) AS alert_days,
    string_agg(DISTINCT fraud_code, ',' ORDER BY fraud_code) AS fraud_codes,
    min(trans_date) AS first_dt, max(trans_date) AS last_dt
FROM alerts GROUP BY client_id HAVING alert_days >= 2
"""

CITY_HOP_ROUTES = f"""
WITH {_ALERTS}
SELECT from_city, terminal_city AS to_city, count(*) AS hops, count(DISTINCT card_dir_key) AS cards,
    min({seconds("previous_dt", "trans_date")}) AS min_gap_seconds,
    avg({seconds("previous_dt", "trans_date")}) AS mean_gap_seconds, max(trans_date) AS last_dt
FROM flags WHERE hop GROUP BY ALL
"""

RULE_THRESHOLD_SWEEP = f"""
WITH {ENRICHED_FACTS_CTES},
trials AS (
    SELECT 'city_hop' AS fraud_code, 2 AS attempts, unnest([15, 30, 60, 120, 240]) AS span_minutes
    UNION ALL SELECT 'amount_guessing', attempts, unnest([10, 20, 40]) FROM (SELECT unnest([3, 4, 5]) AS attempts)
),
runs AS (
    SELECT trans_id, card_dir_key, trans_date, oper_result, terminal_city,
        list(trans_date) OVER w AS times, list(amt) OVER w AS amounts, list(oper_result) OVER w AS results,
        list(terminal_city) OVER w AS cities
    FROM carded WINDOW w AS (PARTITION BY card_dir_key ORDER BY trans_date, trans_id ROWS 4 PRECEDING)
),
hits AS (
    SELECT trials.*, trans_id, card_dir_key FROM trials, runs
    WHERE trans_date < times[-attempts] + to_minutes(span_minutes) AND if(fraud_code = 'city_hop',
        cities[-2] <> terminal_city,
        oper_result = 'Успешно' AND attempts - 1 = len(
            [n FOR n IN range(2, attempts + 1) IF results[-n] = 'Отказ' AND amounts[-n] > amounts[1 - n]]))
)
SELECT fraud_code, attempts, span_minutes, count(trans_id) AS hits, count(DISTINCT card_dir_key) AS cards,
    count(*) FILTER (is_fraud = 1) AS confirmed, count(*) FILTER (is_fraud = 0) AS cleared
FROM trials LEFT JOIN hits USING (fraud_code, attempts, span_minutes) LEFT JOIN fraud_labels USING (trans_id)
GROUP BY ALL
"""


def _screening_sql(relation: str) -> str:
    return f"""
    SELECT * FROM (
        SELECT trans_id, unnest([if(last_hop, 'city_hop', NULL), if(guess, 'amount_guessing', NULL)]) AS fraud_code,
            card_num, trans_date AS fraud_dt
        FROM ({sequence_flags_sql(relation, "card_num")})
    ) WHERE fraud_code IS NOT NULL"""


LATE_ROW_RESCREEN = f"""
WITH {ENRICHED_FACTS_CTES}, {NEW_ROWS_CTES},
stored AS (
    SELECT trans_id, trans_date, card_num, terminal_city, amt, oper_result
    FROM carded JOIN dim_cards_directory USING (card_dir_key)
),
completed AS (
    FROM stored UNION ALL SELECT trans_id, trans_date, card_num, terminal_city, amt, oper_result
    FROM unseen WHERE trans_date::date BETWEEN {EARLIEST_DAY} AND {LATEST_DAY}
),
without_late AS ({_screening_sql("stored")}),
with_late AS ({_screening_sql("completed")})
SELECT *, 'raised' AS change FROM (FROM with_late EXCEPT FROM without_late)
UNION ALL SELECT *, 'withdrawn' FROM (FROM without_late EXCEPT FROM with_late)
"""

CROSS_PERIOD_FRAUD_REPORT = f"""
WITH {WHOLE_LOAD}, {PERIOD_FACTS},
counted AS (FROM period_facts QUALIFY period = min(period) OVER (PARTITION BY trans_id)),
together AS (WITH {alerts_sql("(FROM counted WHERE card_num IS NOT NULL)", "card_num")} FROM alerts),
alone AS (WITH {alerts_sql("(FROM period_facts WHERE card_num IS NOT NULL)", "period, card_num")} FROM alerts),
starts AS (SELECT period, period_start FROM batches UNION SELECT 0, day FROM origin)
SELECT trans_id, fraud_code, period_start, card_num, trans_date AS fraud_dt, {CARDHOLDER_PROJECTION}, NOT EXISTS (
    FROM alone a WHERE a.period = t.period AND a.trans_id = t.trans_id AND a.fraud_code = t.fraud_code) AS hidden
FROM together t JOIN starts USING (period)
"""
