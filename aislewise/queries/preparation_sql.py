"""Reference SQL for the expected results of the exact queries in :mod:`aislewise.queries.preparation`."""

from aislewise.queries.common_sql import (
    CARTED,
    DICTIONARY,
    SEEN,
    STORED_EVENTS,
    valid_events_sql,
)

COUNTED_INTERACTIONS = f"""
SELECT user_id, product, count(*) AS n_views FROM ({valid_events_sql("product_views")}) GROUP BY ALL"""

REJECTED_EVENT_ROWS = f"""
WITH {STORED_EVENTS}
SELECT * FROM (
    SELECT event_type, row_key,
           CASE WHEN coalesce(p_id, '') = '' THEN 'no_product'
                WHEN coalesce(u_id, '') = '' THEN 'no_user'
                WHEN NOT regexp_full_match(u_id, '[+-]?[0-9]+') THEN 'user_not_integer'
                WHEN try_cast(u_id AS INTEGER) IS NULL THEN 'user_out_of_range' END AS reason,
           u_id, p_id
    FROM stored_events)
WHERE reason IS NOT NULL"""

DICTIONARY_BY_CODE = f"WITH {SEEN}, {DICTIONARY} SELECT * FROM dictionary"

DICTIONARY_BY_FIRST_LOAD = f"""
WITH {SEEN}
SELECT product, (row_number() OVER (ORDER BY first_loaded_at, product) - 1)::INTEGER AS product_id,
       first_loaded_at
FROM (SELECT product, min(first_loaded_at) AS first_loaded_at FROM seen GROUP BY ALL)"""

RATINGS = f"""
WITH {SEEN}, {DICTIONARY}
SELECT user_id, product_id, 1::DOUBLE AS rating FROM seen JOIN dictionary USING (product)"""

RATING_SUMMARY = f"""
WITH {SEEN}
SELECT (SELECT count(*) FROM product_views) AS n_rows,
       (SELECT count(*) FROM product_views)
           - (SELECT count(*) FROM ({valid_events_sql("product_views")})) AS n_skipped,
       count(*) AS n_ratings, count(DISTINCT user_id) AS n_users,
       count(DISTINCT product) AS n_products, floor(0.07 * count(*))::BIGINT AS pair_threshold,
       ceil(0.4 * count(DISTINCT user_id))::BIGINT AS itemset_min_users
FROM seen"""

LOAD_HISTORY = f"""
WITH {SEEN},
dated AS (
    SELECT *, min(first_loaded_at) OVER (PARTITION BY user_id) AS user_since,
           min(first_loaded_at) OVER (PARTITION BY product) AS product_since
    FROM seen),
loads AS (
    SELECT loaded_at, count(*) AS n_rows, count(*) - count(user_id) AS n_skipped
    FROM product_views LEFT JOIN ({valid_events_sql("product_views")}) USING (row_key, loaded_at) GROUP BY ALL)
SELECT loaded_at, n_rows, n_skipped, count(product) AS n_new_interactions,
       count(DISTINCT user_id) FILTER (user_since = loaded_at) AS n_new_users,
       count(DISTINCT product) FILTER (product_since = loaded_at) AS n_new_products
FROM loads LEFT JOIN dated ON first_loaded_at = loaded_at GROUP BY ALL"""

PRODUCTS_PER_USER = (
    f"WITH {SEEN} SELECT user_id, count(*) AS n_products FROM seen GROUP BY ALL"
)

VIEWERS_AND_CARTERS = f"""
WITH {SEEN}, {CARTED}
SELECT product, count(seen.first_loaded_at) AS n_viewers, count(carted.first_loaded_at) AS n_carters,
       count(seen.first_loaded_at - carted.first_loaded_at) AS n_both
FROM seen FULL JOIN carted USING (user_id, product) GROUP BY ALL"""

TRANSACTIONS = f"""
WITH {SEEN}
SELECT user_id, string_agg(product, ',' ORDER BY product) AS products, count(*) AS n_products
FROM seen GROUP BY ALL"""
