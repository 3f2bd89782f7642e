"""Reference SQL for the expected results of the exact queries in :mod:`aislewise.queries.scoring`."""

from aislewise.queries.common_sql import CARTED, SCORES, SEEN

_RANK = "row_number() OVER (PARTITION BY user_id ORDER BY score DESC, product)::INTEGER AS rank"

TOP_PRODUCTS = f"""
WITH {SCORES} SELECT user_id, {_RANK}, product, score FROM scores QUALIFY rank <= 3"""

TOP_UNSEEN_PRODUCTS = f"""
WITH {SEEN}, {SCORES}
SELECT user_id, {_RANK}, product, score FROM scores ANTI JOIN seen USING (user_id, product)
WHERE user_id IN (SELECT user_id FROM seen) QUALIFY rank <= 3"""

POSITIONAL_LINES = f"""
WITH {SEEN}, {SCORES},
active AS (
    SELECT user_id, count(*) AS n_seen FROM seen SEMI JOIN user_vectors USING (user_id) GROUP BY ALL),
ranking AS (SELECT user_id, product, {_RANK} FROM scores)
SELECT a.user_id, n_seen,
       a.user_id || ',' || coalesce(string_agg(r.product, ',' ORDER BY rank), '') AS line,
       count(seen.product)::INTEGER AS n_leaked
FROM active a
LEFT JOIN ranking r ON r.user_id = a.user_id AND rank - n_seen BETWEEN 1 AND 3
LEFT JOIN seen ON seen.user_id = r.user_id AND seen.product = r.product
GROUP BY a.user_id, n_seen"""

PRODUCT_AUDIENCES = f"""
WITH {SEEN}, {SCORES}
SELECT product,
       row_number() OVER (PARTITION BY product ORDER BY score DESC, user_id)::INTEGER AS rank,
       user_id, score
FROM scores ANTI JOIN seen USING (user_id, product) QUALIFY rank <= 10"""

NEAREST_PRODUCTS = """
WITH directed AS (
    SELECT *, sqrt(list_dot_product(v, v)) AS length
    FROM (SELECT product, features::DOUBLE[] AS v FROM product_vectors)
    WHERE list_dot_product(v, v) > 0),
cosines AS (
    SELECT a.product, b.product AS sim, list_dot_product(a.v, b.v) / a.length / b.length AS cosine
    FROM directed a JOIN directed b ON a.product <> b.product)
SELECT product,
       row_number() OVER (PARTITION BY product ORDER BY round(cosine, 9) DESC, sim)::INTEGER AS rank,
       sim, cosine
FROM cosines QUALIFY rank <= 3"""

CART_HITS = f"""
WITH {CARTED}
SELECT p.product, count(r.user_id) AS n_recommended, count(carted.user_id) AS n_carted,
       count(carted.user_id) / nullif(count(r.user_id), 0) AS hit_rate
FROM product_vectors p
LEFT JOIN ({TOP_UNSEEN_PRODUCTS}) r ON r.product = p.product
LEFT JOIN carted ON carted.user_id = r.user_id AND carted.product = r.product
GROUP BY p.product"""

LOSS_PER_USER = f"""
WITH {SEEN}, {SCORES},
losses AS (
    SELECT user_id, count(first_loaded_at) AS n_known,
           sum(CASE WHEN first_loaded_at IS NULL THEN pow(score, 2)
                    ELSE 2 * pow(1 - score, 2) END) AS loss
    FROM scores LEFT JOIN seen USING (user_id, product) GROUP BY user_id)
SELECT u.user_id, coalesce(l.n_known, 0) AS n_known,
       (SELECT count(*) FROM seen WHERE seen.user_id = u.user_id)
           - coalesce(l.n_known, 0) AS n_unknown,
       coalesce(l.loss, 0) AS loss
FROM user_vectors u LEFT JOIN losses l ON l.user_id = u.user_id"""
