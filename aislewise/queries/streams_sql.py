"""Reference SQL for the exact queries in :mod:`aislewise.queries.streams` after all input is processed."""

from aislewise.queries.common_sql import (
    LOG_EVENTS,
    SEEN,
    similar_products_sql,
    valid_events_sql,
)
from aislewise.queries.ingestion_sql import VIEWS_AFTER_UPSERT
from aislewise.queries.lookups_sql import reco_answers_sql
from aislewise.queries.similarity_sql import REBUILDS

STORED_AND_LOGGED = f"""{SEEN}, {LOG_EVENTS},
logged AS (
    SELECT DISTINCT user_id, product FROM ({valid_events_sql("log_events")}) WHERE event_type = 'view'),
fresh AS (SELECT * FROM logged ANTI JOIN seen USING (user_id, product)),
everything AS (
    SELECT user_id, product, false AS is_new FROM seen UNION ALL SELECT *, true FROM fresh)"""

TABLES_FROM_LOG = f"""
WITH {LOG_EVENTS}
SELECT event_type, row_key, u_id, p_id, c_id, delivered_at AS loaded_at FROM log_events
QUALIFY row_number() OVER (
    PARTITION BY event_type, row_key ORDER BY delivered_at DESC, line_id DESC) = 1"""

CURRENT_VIEWS = f"SELECT * EXCLUDE (action) FROM ({VIEWS_AFTER_UPSERT})"

NEW_INTERACTIONS = f"WITH {STORED_AND_LOGGED} SELECT * FROM fresh"

CURRENT_USER_COUNTS = f"""
WITH {STORED_AND_LOGGED}
SELECT user_id, count(*) AS n_products, count(*) FILTER (is_new) AS n_new
FROM everything GROUP BY ALL"""

CURRENT_SIMILAR_PRODUCTS = f"""
WITH {STORED_AND_LOGGED}
SELECT product, rank, sim, n_users FROM ({similar_products_sql("everything", 0.0001)}) WHERE rank <= 3"""

RECO_ANSWERS_AS_OF_CALL = f"""
SELECT * EXCLUDE (n_products)
FROM ({reco_answers_sql("first_loaded_at IS NULL OR first_loaded_at > requested_at")})"""

SIMILAR_ANSWERS_BY_VERSION = f"""
WITH {REBUILDS},
assigned AS (
    SELECT DISTINCT s.request_id, s.product, (
        SELECT last(c.request_id ORDER BY c.requested_at, c.request_id) FROM calls c
        WHERE c.requested_at <= s.requested_at) AS rebuild_id
    FROM similar_requests s),
known AS (SELECT DISTINCT request_id, product FROM states)
SELECT a.request_id, rebuild_id,
       CASE WHEN rebuild_id IS NULL THEN 'no_model' WHEN k.product IS NULL THEN 'unknown_product'
            ELSE 'ok' END AS status,
       coalesce(sims, '') AS sims
FROM assigned a
LEFT JOIN known k ON k.request_id = rebuild_id AND k.product = a.product
LEFT JOIN versions v ON v.request_id = rebuild_id AND v.product = a.product"""
