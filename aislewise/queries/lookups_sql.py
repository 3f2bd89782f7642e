"""Reference SQL for the expected results of :mod:`aislewise.queries.lookups`."""

from aislewise.queries.common_sql import (
    DICTIONARY,
    POPULARITY,
    SCORES,
    SEEN,
    similar_products_sql,
)
from aislewise.queries.similarity_sql import lists

_REQUESTS = """
calls AS (SELECT DISTINCT * FROM reco_requests),
entries AS (
    SELECT request_id, generate_subscripts(current_items, 1)::INTEGER AS item_no,
           unnest(current_items) AS product
    FROM calls)"""

_N_SEEN = "(SELECT count(*) FROM seen WHERE seen.user_id = calls.user_id)"


def reco_answers_sql(predicate: str) -> str:
    """Return SQL for the stored model's responses, given a predicate on ``place``, ``n_seen`` and the timestamps."""
    return f"""
    WITH {SEEN}, {SCORES}, {_REQUESTS},
    ranking AS (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product) AS place
        FROM scores LEFT JOIN seen USING (user_id, product)
        WHERE user_id IN (SELECT user_id FROM calls)),
    chosen AS (
        SELECT request_id, product, place
        FROM (SELECT *, {_N_SEEN} AS n_seen FROM calls) JOIN ranking USING (user_id)
        ANTI JOIN entries USING (request_id, product)
        WHERE {predicate}
        QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY place) <= n_wanted)
    SELECT request_id,
           CASE WHEN user_id IN (SELECT user_id FROM user_vectors) THEN 'ok'
                ELSE 'unknown_user' END AS status,
           coalesce(string_agg(product, ',' ORDER BY place), '') AS products,
           count(product) AS n_products
    FROM calls LEFT JOIN chosen USING (request_id) GROUP BY request_id, user_id"""


RANKING_DEPTHS = f"""
WITH {SEEN}, {_REQUESTS}
SELECT request_id, {_N_SEEN} AS n_seen,
       {_N_SEEN} + greatest(coalesce(n_wanted, 0), 0)
           + coalesce(len(current_items), 0) AS n_candidates
FROM calls"""

ENCODED_ITEMS = f"""
WITH {SEEN}, {DICTIONARY}, {_REQUESTS}
SELECT request_id, item_no, product, product_id FROM entries LEFT JOIN dictionary USING (product)"""

RECO_ANSWERS = reco_answers_sql("first_loaded_at IS NULL")

POSITIONAL_RECO_ANSWERS = (
    f"SELECT * EXCLUDE (status) FROM ({reco_answers_sql('place > n_seen')})"
)

COLD_START_ANSWERS = f"""
WITH {SEEN}, {POPULARITY}, {_REQUESTS},
cold AS (SELECT * FROM calls ANTI JOIN user_vectors USING (user_id)),
affinities AS (
    SELECT request_id, sim AS product, sum(n_users) AS affinity
    FROM (SELECT DISTINCT request_id, product FROM entries)
    JOIN ({similar_products_sql("seen", 0.0001)}) USING (product) GROUP BY request_id, sim),
chosen AS (
    SELECT request_id, product, affinity, row_number() OVER (
        PARTITION BY request_id ORDER BY affinity DESC NULLS LAST, users DESC, product) AS place
    FROM (SELECT * FROM cold, popularity)
    ANTI JOIN entries USING (request_id, product) ANTI JOIN seen USING (user_id, product)
    LEFT JOIN affinities USING (request_id, product)
    QUALIFY place <= n_wanted)
SELECT request_id, coalesce(string_agg(product, ',' ORDER BY place), '') AS products,
       count(affinity) AS n_similar
FROM cold LEFT JOIN chosen USING (request_id) GROUP BY request_id"""

SIMILAR_ANSWERS = f"""
WITH {SEEN}
SELECT DISTINCT request_id,
       CASE WHEN product IN (SELECT product FROM seen) THEN 'ok'
            ELSE 'unknown_product' END AS status,
       coalesce(sims, '') AS sims
FROM similar_requests LEFT JOIN ({lists("seen", 0.0001)}) USING (product)"""
