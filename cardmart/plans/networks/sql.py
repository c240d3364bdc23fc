"""DuckDB reference queries for the network jobs."""

from cardmart.plans.sql import ENRICHED_FACTS_CTES

_DOCUMENTS = """
    SELECT client_id, 'passport' AS kind, passport_num AS value FROM dim_clients_hist
    UNION SELECT client_id, 'phone', phone FROM dim_clients_hist WHERE phone IS NOT NULL"""
_PAIRS = """
pairs AS (SELECT DISTINCT a.client_id AS here, b.client_id AS there FROM held a JOIN held b USING (kind, value))"""
_IS_CONFIRMED_FRAUD = (
    "trans_id IN (SELECT trans_id FROM fraud_labels WHERE is_fraud = 1)"
)

IDENTITY_RINGS = f"""
WITH RECURSIVE held AS ({_DOCUMENTS}), {_PAIRS},
reach AS (
    SELECT here AS client_id, there FROM pairs
    UNION SELECT client_id, pairs.there FROM reach JOIN pairs ON pairs.here = reach.there
),
rings AS (SELECT client_id, min(there) AS ring_id, count(*) AS ring_size FROM reach GROUP BY client_id),
sizes AS (
    SELECT ring_id, count(DISTINCT value) FILTER (kind = 'passport') AS passports,
        count(DISTINCT value) FILTER (kind = 'phone') AS phones
    FROM rings JOIN held USING (client_id) GROUP BY ring_id
)
SELECT client_id, ring_id, ring_size, passports, phones FROM rings JOIN sizes USING (ring_id)
"""

FRAUD_LINK_DISTANCE = f"""
WITH RECURSIVE {ENRICHED_FACTS_CTES},
held AS MATERIALIZED (
    SELECT * FROM ({_DOCUMENTS}
        UNION SELECT client_id, 'account', account_num FROM dim_accounts_hist JOIN dim_clients_hist USING (client_key)
        UNION SELECT client_id, 'card', card_dir_key::varchar FROM holders WHERE client_id IS NOT NULL)
), {_PAIRS},
reached(client_id, distance, nearest_source) USING KEY (client_id) AS (
    SELECT DISTINCT client_id, 0, client_id FROM linked WHERE client_id IS NOT NULL AND {_IS_CONFIRMED_FRAUD}
    UNION ALL
    SELECT there, min(distance) + 1, min(nearest_source) FROM reached JOIN pairs ON here = client_id
    WHERE there NOT IN (SELECT client_id FROM recurring.reached) GROUP BY there
)
SELECT * FROM reached
"""

_PROPAGATION_STEPS = ",".join(f"""
step{step} AS MATERIALIZED (
    SELECT kind, node, 0.85::double * coalesce(received, 0) + 0.15::double * score AS score
    FROM step0 LEFT JOIN (
        SELECT to_kind AS kind, to_node AS node, sum(score * share) AS received
        FROM arcs JOIN step{step - 1} USING (kind, node) GROUP BY to_kind, to_node
    ) USING (kind, node)
)""" for step in range(1, 11))

TERMINAL_RISK_SPREAD = f"""
WITH {ENRICHED_FACTS_CTES},
uses AS (SELECT card_dir_key::varchar AS card, terminal_id, trans_id FROM carded WHERE terminal_id IS NOT NULL),
arcs AS MATERIALIZED (
    SELECT *, 1 / count(*) OVER (PARTITION BY kind, node) AS share FROM (
        SELECT 'card' AS kind, card AS node, 'terminal' AS to_kind, terminal_id AS to_node FROM uses
        UNION ALL SELECT 'terminal', terminal_id, 'card', card FROM uses
    )
),
suspects AS (SELECT DISTINCT card FROM uses WHERE {_IS_CONFIRMED_FRAUD}),
step0 AS MATERIALIZED (
    SELECT DISTINCT kind, node,
        if(kind = 'card' AND node IN (FROM suspects), 1 / (SELECT count(*) FROM suspects), 0) AS score
    FROM arcs
), {_PROPAGATION_STEPS}
SELECT * FROM step10
"""

COMMON_COMPROMISE_POINTS = f"""
WITH {ENRICHED_FACTS_CTES},
frauds AS (SELECT card_dir_key, min(trans_date) AS struck FROM carded WHERE {_IS_CONFIRMED_FRAUD} GROUP BY ALL)
SELECT terminal_id, count(DISTINCT card_dir_key) AS cards,
    count(DISTINCT card_dir_key) FILTER (trans_date < struck AND struck <= trans_date + INTERVAL 168 HOUR) AS victims,
    victims / cards AS victim_share
FROM carded LEFT JOIN frauds USING (card_dir_key)
WHERE terminal_id IS NOT NULL GROUP BY terminal_id HAVING victims >= 2
"""
