"""Reference SQL for the expected results of :mod:`aislewise.queries.ingestion`."""

from aislewise.queries.common_sql import LOG_EVENTS, STORED_EVENTS

_LOAD_LINES = """
load_lines AS (
    SELECT f[1] AS row_key, f[2] AS u_id, f[3] AS p_id, f[4] AS c_id,
           delivered_at AS loaded_at, line_id, len(f) AS n_fields
    FROM (SELECT *, string_split(line, ',') AS f FROM view_load_lines))"""

_LATEST_LOAD_LINES = f"""{_LOAD_LINES},
winners AS (
    SELECT * FROM load_lines WHERE n_fields = 4 AND row_key <> ''
    QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY loaded_at DESC, line_id DESC) = 1)"""

EXTRACTED_EVENTS = f"""
WITH {LOG_EVENTS}
SELECT line_id, event_type, row_key, u_id, p_id, c_id FROM log_events"""

UNUSABLE_LOG_LINES = """
SELECT * FROM (
    SELECT line_id, file_name,
           CASE WHEN len(f) < 15 THEN 'too_few_fields'
                WHEN f[9] = '' THEN 'no_product'
                WHEN NOT regexp_full_match(f[5], '[+-]?[0-9]+')
                  OR try_cast(f[5] AS INTEGER) IS NULL THEN 'bad_user' END AS reason,
           len(f)::INTEGER AS n_fields, line
    FROM (SELECT *, string_split(line, ',') AS f FROM event_log)
    WHERE contains(line, 'ProductDetailPageViewEvent') OR contains(line, 'AddToCartEvent'))
WHERE reason IS NOT NULL"""

DISTINCT_EVENTS = f"""
WITH {LOG_EVENTS}
SELECT event_type, event_time, u_id, p_id, c_id, count(*) AS n_copies,
       first(line_id ORDER BY delivered_at, line_id) AS first_line_id,
       count(*) OVER (PARTITION BY event_type, row_key) > 1 AS key_collides
FROM log_events GROUP BY event_type, event_time, u_id, p_id, c_id, row_key"""

TABLES_AFTER_INGEST = f"""
WITH {LOG_EVENTS}, {STORED_EVENTS}
SELECT * EXCLUDE (line_id) FROM (
    SELECT event_type, row_key, u_id, p_id, c_id, loaded_at, NULL::BIGINT AS line_id
    FROM stored_events
    UNION ALL SELECT event_type, row_key, u_id, p_id, c_id, delivered_at, line_id FROM log_events)
QUALIFY row_number() OVER (
    PARTITION BY event_type, row_key ORDER BY loaded_at DESC, line_id DESC NULLS LAST) = 1"""

FILE_LEDGER = f"""
WITH {LOG_EVENTS}, {STORED_EVENTS},
firsts AS (
    SELECT file_name FROM log_events ANTI JOIN stored_events USING (event_type, row_key)
    QUALIFY row_number() OVER (PARTITION BY event_type, row_key ORDER BY delivered_at, line_id) = 1),
lines AS (
    SELECT file_name, len(string_split(line, ',')) >= 15 AS complete,
           contains(line, 'ProductDetailPageViewEvent') AS is_view,
           contains(line, 'AddToCartEvent') AS is_cart
    FROM event_log)
SELECT file_name, count(*) AS n_lines,
       count(*) FILTER (complete AND is_view) AS n_views,
       count(*) FILTER (complete AND is_cart) AS n_carts,
       count(*) FILTER (NOT complete AND (is_view OR is_cart)) AS n_short,
       count(*) FILTER (NOT (is_view OR is_cart)) AS n_ignored,
       (SELECT count(*) FROM firsts WHERE firsts.file_name = lines.file_name) AS n_new
FROM lines GROUP BY file_name"""

LOAD_LINE_VERDICTS = f"""
WITH {_LATEST_LOAD_LINES}
SELECT l.line_id,
       CASE WHEN l.n_fields < 4 THEN 'too_few_fields'
            WHEN l.n_fields > 4 THEN 'too_many_fields'
            WHEN l.row_key = '' THEN 'no_key'
            WHEN l.line_id NOT IN (SELECT line_id FROM winners) THEN 'superseded'
            WHEN v.row_key IS NULL THEN 'insert'
            WHEN v.loaded_at > l.loaded_at THEN 'stale'
            WHEN v.u_id = l.u_id AND v.p_id = l.p_id AND v.c_id = l.c_id THEN 'unchanged'
            ELSE 'update' END AS verdict
FROM load_lines l LEFT JOIN product_views v ON l.row_key = v.row_key"""

VIEWS_AFTER_RELOAD = f"""
WITH {_LATEST_LOAD_LINES}
SELECT row_key, u_id, p_id, c_id, loaded_at FROM winners"""

VIEWS_AFTER_UPSERT = f"""
WITH {_LATEST_LOAD_LINES},
written AS (
    SELECT w.row_key, w.u_id, w.p_id, w.c_id, w.loaded_at,
           CASE WHEN v.row_key IS NULL THEN 'inserted' ELSE 'replaced' END AS action
    FROM winners w LEFT JOIN product_views v ON w.row_key = v.row_key
    WHERE v.row_key IS NULL OR w.loaded_at >= v.loaded_at)
SELECT * FROM written
UNION ALL
SELECT row_key, u_id, p_id, c_id, loaded_at, 'kept'
FROM product_views ANTI JOIN written USING (row_key)"""

VIEWS_AFTER_CELL_MERGE = f"""
WITH {_LOAD_LINES}
SELECT row_key,
       last(u_id ORDER BY loaded_at, line_id NULLS FIRST) FILTER (u_id IS NOT NULL) AS u_id,
       last(p_id ORDER BY loaded_at, line_id NULLS FIRST) FILTER (p_id IS NOT NULL) AS p_id,
       last(c_id ORDER BY loaded_at, line_id NULLS FIRST) FILTER (c_id IS NOT NULL) AS c_id,
       max(loaded_at) AS loaded_at
FROM (
    SELECT row_key, u_id, p_id, c_id, loaded_at, NULL::BIGINT AS line_id FROM product_views
    UNION ALL
    SELECT * EXCLUDE (n_fields) FROM load_lines WHERE n_fields BETWEEN 2 AND 4 AND row_key <> '')
GROUP BY row_key"""
