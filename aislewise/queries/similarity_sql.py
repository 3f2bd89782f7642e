"""Reference SQL for the expected results of the exact queries in :mod:`aislewise.queries.similarity`."""

from aislewise.queries.common_sql import CARTED, POPULARITY, SEEN, similar_products_sql

_A_WEEK_AGO = "(SELECT max(loaded_at) - INTERVAL 7 DAY FROM product_views)"


def _pairs(interactions_table: str) -> str:
    return f"""
    SELECT product AS product_a, sim AS product_b, n_users FROM ({similar_products_sql(interactions_table, 0.0001)})
    WHERE product < sim"""


def lists(interactions_table: str, support: float) -> str:
    """Build SQL that returns ``(product, sims, n_sims)`` with each product's top three similar products."""
    return f"""
    SELECT product, string_agg(sim, ',' ORDER BY rank) AS sims, count(*)::INTEGER AS n_sims
    FROM ({similar_products_sql(interactions_table, support)}) WHERE rank <= 3 GROUP BY ALL"""


PAIR_COUNTS = f"WITH {SEEN} {_pairs('seen')}"

PAIR_COUNTS_WITHOUT_HEAVY_USERS = f"""
WITH {SEEN}, ordinary AS (SELECT * FROM seen QUALIFY count(*) OVER (PARTITION BY user_id) <= 100)
{_pairs("ordinary")}"""

SUPPORT_SWEEP = f"""
WITH {SEEN}, partners AS ({similar_products_sql("seen", 0)}),
supports AS (
    SELECT support_ppm, support_ppm * (SELECT count(*) FROM seen) // 1000000 AS threshold
    FROM (VALUES (70000), (10000), (1000), (100), (10)) AS candidates(support_ppm))
SELECT support_ppm, threshold, count(*) FILTER (product < sim) AS n_pairs,
       count(DISTINCT product) AS n_products
FROM supports LEFT JOIN partners ON n_users > threshold GROUP BY ALL"""

PAIRS_GROWN_IN_LAST_WEEK = f"""
WITH {SEEN}, aged AS (SELECT *, first_loaded_at <= {_A_WEEK_AGO} AS is_old FROM seen)
SELECT a.product AS product_a, b.product AS product_b,
       count(*) FILTER (a.is_old AND b.is_old) AS n_before, count(*) AS n_after
FROM aged a JOIN aged b ON a.user_id = b.user_id AND a.product < b.product
GROUP BY ALL HAVING n_after > n_before"""

SIMILAR_PRODUCTS = f"""
WITH {SEEN} SELECT product, rank, sim, n_users FROM ({similar_products_sql("seen", 0.0001)}) WHERE rank <= 3"""

SIMILAR_LISTS = f"WITH {SEEN} {lists('seen', 0.07)}"

PAIR_EXPORT_LINES = f"""
WITH {SEEN} SELECT product || ',' || sim AS line FROM ({similar_products_sql("seen", 0.07)}) WHERE product < sim"""

CHANGED_LISTS = f"""
WITH {SEEN}, earlier AS (SELECT * FROM seen WHERE first_loaded_at <= {_A_WEEK_AGO})
SELECT product,
       CASE WHEN was.sims IS NULL THEN 'added' WHEN now.sims IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       was.sims AS old_sims, now.sims AS new_sims
FROM ({lists("earlier", 0.0001)}) was FULL JOIN ({lists("seen", 0.0001)}) now USING (product)
WHERE was.sims IS DISTINCT FROM now.sims"""

REBUILDS = f"""{SEEN},
calls AS (
    SELECT * FROM (
        SELECT request_id, requested_at, coalesce(max_sims, 3) AS max_sims,
               coalesce(pair_support, 0.07) AS pair_support
        FROM rebuild_requests)
    WHERE max_sims >= 1 AND pair_support BETWEEN 0 AND 1),
states AS (
    SELECT *, floor(pair_support * count(*) OVER (PARTITION BY request_id))::BIGINT AS threshold
    FROM calls JOIN seen ON first_loaded_at <= requested_at),
versions AS (
    SELECT request_id, product, threshold, string_agg(sim, ',' ORDER BY n DESC, sim) AS sims
    FROM (
        SELECT a.request_id, a.product, a.threshold, a.max_sims, b.product AS sim, count(*) AS n
        FROM states a JOIN states b
          ON a.request_id = b.request_id AND a.user_id = b.user_id AND a.product <> b.product
        GROUP BY a.request_id, a.product, a.threshold, a.max_sims, b.product
        HAVING count(*) > a.threshold
        QUALIFY row_number() OVER (
            PARTITION BY a.request_id, a.product ORDER BY count(*) DESC, b.product) <= a.max_sims)
    GROUP BY ALL)"""

LISTS_PER_REBUILD = f"WITH {REBUILDS} SELECT * FROM versions"

COSINE_SIMILAR_PRODUCTS = f"""
WITH {SEEN}, {POPULARITY},
cosines AS (
    SELECT s.product, sim, n_users, n_users / sqrt(a.users * b.users) AS cosine
    FROM ({similar_products_sql("seen", 0.0001)}) s
    JOIN popularity a ON a.product = s.product JOIN popularity b ON b.product = s.sim)
SELECT product,
       row_number() OVER (PARTITION BY product ORDER BY round(cosine, 9) DESC, sim)::INTEGER AS rank,
       sim, n_users, cosine
FROM cosines QUALIFY rank <= 3"""

CARTED_BY_VIEWERS = f"""
WITH {SEEN}, {CARTED}, {POPULARITY},
pairs AS (
    SELECT seen.product AS viewed_product, carted.product AS carted_product, count(*) AS n_users
    FROM seen JOIN carted ON seen.user_id = carted.user_id AND seen.product <> carted.product
    GROUP BY ALL HAVING count(*) > 0.0001 * (SELECT count(*) FROM carted))
SELECT viewed_product,
       row_number() OVER (
           PARTITION BY viewed_product ORDER BY n_users DESC, carted_product)::INTEGER AS rank,
       carted_product, n_users, n_users / users AS share
FROM pairs JOIN popularity ON product = viewed_product QUALIFY rank <= 3"""

RECOMMENDATIONS_FROM_SIMILAR_LISTS = f"""
WITH {SEEN},
candidates AS (
    SELECT user_id, sim AS product, sum(n_users)::BIGINT AS score
    FROM seen JOIN ({similar_products_sql("seen", 0.0001)}) s USING (product)
    WHERE rank <= 3 GROUP BY user_id, sim)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product)::INTEGER AS rank,
       product, score
FROM candidates ANTI JOIN seen USING (user_id, product) QUALIFY rank <= 3"""

PRODUCT_GROUPS = f"""
WITH RECURSIVE {SEEN}, {POPULARITY},
links AS MATERIALIZED (
    SELECT s.product, sim FROM ({similar_products_sql("seen", 0.0001)}) s
    JOIN popularity a ON a.product = s.product JOIN popularity b ON b.product = s.sim
    WHERE 16 * n_users * n_users >= a.users * b.users),
reached(origin, product) AS (
    SELECT product, product FROM links GROUP BY product HAVING product < min(sim)
    UNION SELECT origin, sim FROM reached JOIN links USING (product))
SELECT product, min(origin) AS group_code, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached GROUP BY product"""
