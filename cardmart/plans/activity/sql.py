"""DuckDB reference queries for the card timeline jobs."""

from cardmart.plans.sql import ENRICHED_FACTS_CTES, money_sql, seconds

_CARD_WINDOW = "WINDOW w AS (PARTITION BY card_dir_key ORDER BY trans_date, trans_id)"

CARD_TRANSACTION_GAPS = f"""
WITH {ENRICHED_FACTS_CTES}
SELECT trans_id, card_dir_key, row_number() OVER w AS seq_no, count(*) OVER (PARTITION BY card_dir_key) AS card_total,
    {seconds("lag(trans_date) OVER w", "trans_date")} AS gap_before,
    {seconds("trans_date", "lead(trans_date) OVER w")} AS gap_after,
    {seconds("min(trans_date) OVER w", "trans_date")} AS elapsed,
    coalesce(least(gap_before, gap_after) < 3600, false) AS near_neighbour
FROM carded {_CARD_WINDOW}
"""

CARD_BURST_ATTEMPTS = f"""
WITH {ENRICHED_FACTS_CTES},
starts AS (
    SELECT *, coalesce(trans_date >= lag(trans_date) OVER w + INTERVAL 20 MINUTE, true) AS opens FROM carded {_CARD_WINDOW}
),
bursts AS (SELECT *, count(*) FILTER (opens) OVER w AS burst FROM starts {_CARD_WINDOW})
SELECT trans_id, card_dir_key, first_value(trans_id) OVER (b ORDER BY trans_date, trans_id) AS burst_id,
    count(*) OVER b AS attempts, {seconds("min(trans_date) OVER b", "trans_date")} AS elapsed_seconds,
    dense_rank() OVER (b ORDER BY trans_date) AS time_rank,
    dense_rank() OVER (b ORDER BY amt DESC NULLS FIRST) AS amt_rank,
    dense_rank() OVER (b ORDER BY oper_result NULLS LAST) AS result_rank
FROM bursts WINDOW b AS (PARTITION BY card_dir_key, burst) QUALIFY attempts > 3
"""

CARD_VELOCITY = f"""
WITH {ENRICHED_FACTS_CTES}
SELECT trans_id, card_dir_key, count(*) OVER short AS count_20m,
    count(*) FILTER (oper_result = 'Отказ') OVER short AS declines_20m,
    count(*) OVER long AS count_1h, {money_sql("sum(amt) OVER long")} AS amt_1h
FROM carded
WINDOW short AS (PARTITION BY card_dir_key ORDER BY epoch_us(trans_date) RANGE 1199999999 PRECEDING),
    long AS (PARTITION BY card_dir_key ORDER BY epoch_us(trans_date) RANGE 3599999999 PRECEDING)
"""

DECLINE_STREAKS = f"""
WITH {ENRICHED_FACTS_CTES},
marked AS (
    SELECT *, count(*) FILTER (oper_result IS DISTINCT FROM 'Отказ') OVER w AS streak, row_number() OVER w AS place
    FROM carded {_CARD_WINDOW}
),
streaks AS (
    SELECT card_dir_key, arg_min(trans_id, place) AS first_trans_id, min(trans_date) AS start_dt,
        max(trans_date) AS end_dt, count(*) AS declines, max(place) + 1 AS place,
        count(DISTINCT amt) = count(*) AND list(amt ORDER BY place) = list(amt ORDER BY amt DESC) AS falling
    FROM marked WHERE oper_result = 'Отказ' GROUP BY card_dir_key, streak HAVING count(*) >= 3
)
SELECT first_trans_id, card_dir_key, start_dt, end_dt, declines, falling,
    trans_id AS next_trans_id, oper_result AS next_result, amt AS next_amt
FROM streaks LEFT JOIN marked USING (card_dir_key, place)
"""
