"""DuckDB SQL fragments shared by the reference queries. They deliberately favor simplicity over speed."""


def valid_events_sql(table: str) -> str:
    """Return SQL for the valid rows of an event table, with ``user_id`` and ``product`` added."""
    return f"""
    SELECT *, try_cast(u_id AS INTEGER)::BIGINT AS user_id, p_id AS product FROM {table}
    WHERE p_id <> '' AND regexp_full_match(u_id, '[+-]?[0-9]+')
      AND try_cast(u_id AS INTEGER) IS NOT NULL"""


def interactions(table: str) -> str:
    """Return SQL for an event table's distinct interactions as ``(user_id, product, first_loaded_at)``."""
    return f"""
    SELECT user_id, product, min(loaded_at) AS first_loaded_at FROM ({valid_events_sql(table)}) GROUP BY ALL"""


def similar_products_sql(table: str, support: float) -> str:
    """Return SQL for ``(product, sim, n_users, rank)`` in both directions of every pair above ``support``."""
    return f"""
    SELECT *, row_number() OVER (PARTITION BY product ORDER BY n_users DESC, sim)::INTEGER AS rank
    FROM (
        SELECT a.product, b.product AS sim, count(*) AS n_users
        FROM {table} a JOIN {table} b ON a.user_id = b.user_id AND a.product <> b.product
        GROUP BY ALL HAVING count(*) > {support} * (SELECT count(*) FROM {table}))"""


SEEN = f"seen AS ({interactions('product_views')})"

CARTED = f"carted AS ({interactions('cart_adds')})"

POPULARITY = "popularity AS (SELECT product, count(*) AS users FROM seen GROUP BY ALL)"

DICTIONARY = """
dictionary AS (
    SELECT product, (row_number() OVER (ORDER BY product) - 1)::INTEGER AS product_id
    FROM (SELECT DISTINCT product FROM seen))"""

LOG_EVENTS = """
log_events AS (
    SELECT line_id, file_name, delivered_at, event_type,
           f[3] AS event_time, f[5] AS u_id, f[9] AS p_id, f[15] AS c_id,
           f[3] || '_' || f[5] || '_' || f[9] || '_' || f[15] AS row_key
    FROM (SELECT *, string_split(line, ',') AS f FROM event_log)
    JOIN (VALUES ('view', 'ProductDetailPageViewEvent'), ('addtocart', 'AddToCartEvent'))
        AS names(event_type, event_name) ON contains(line, event_name)
    WHERE len(f) >= 15)"""

STORED_EVENTS = """
stored_events AS (
    SELECT 'view' AS event_type, * FROM product_views
    UNION ALL SELECT 'addtocart', * FROM cart_adds)"""

SCORES = """
scores AS (
    SELECT user_id, product, list_dot_product(u.features::DOUBLE[], p.features::DOUBLE[]) AS score
    FROM user_vectors u, product_vectors p)"""
