"""Reference SQL for the expected results of :mod:`aislewise.queries.patterns`."""

from aislewise.queries.common_sql import CARTED, SEEN


def mining_ctes(interactions_table: str, support: float, min_users: int = 1) -> str:
    """Build the recursive CTEs for ``sets (items, users, freq)`` and ``rules``, with a minimum confidence of 0.7."""
    n_users = f"(SELECT count(DISTINCT user_id) FROM {interactions_table})"
    min_count = f"greatest({min_users}, {support} * {n_users})"
    return f"""
    singles AS MATERIALIZED (
        SELECT product, list(user_id) AS users FROM {interactions_table} GROUP BY ALL HAVING count(*) >= {min_count}),
    grown(items, users) AS (
        SELECT [product], users FROM singles
        UNION ALL
        SELECT list_append(items, product), list(user_id)
        FROM (SELECT items, unnest(users) AS user_id FROM grown) JOIN {interactions_table} USING (user_id)
        WHERE product > items[-1] AND product IN (SELECT product FROM singles)
        GROUP BY items, product HAVING count(*) >= {min_count}),
    sets AS MATERIALIZED (SELECT items, users, len(users) AS freq FROM grown),
    rules AS (
        SELECT a.items AS antecedent, consequent, whole.freq, whole.freq / a.freq AS confidence,
               whole.freq / a.freq / (len(c.users) / {n_users}) AS lift, a.users AS holders
        FROM (SELECT items, freq, unnest(items) AS consequent FROM sets) whole
        JOIN sets a ON a.items = list_filter(whole.items, lambda item: item <> consequent)
        JOIN singles c ON c.product = consequent
        WHERE 10 * whole.freq >= 7 * a.freq)"""


ITEMSET_TEXT = "'[' || array_to_string(items, ',') || ']'"

RULE_TEXT = "'[' || array_to_string(antecedent, ',') || '] => [' || consequent || ']'"

_DEFAULT_MINING_CTES = f"WITH RECURSIVE {SEEN}, {mining_ctes('seen', 0.4)}"

_LONG_TAIL_MINING_CTES = f"WITH RECURSIVE {SEEN}, {mining_ctes('seen', 0.002, 5)}"

ITEMSET_LINES = f"""{_DEFAULT_MINING_CTES}
SELECT {ITEMSET_TEXT} || ' :: ' || freq AS line, len(items)::INTEGER AS n_items FROM sets"""

RULE_LINES = f"{_DEFAULT_MINING_CTES} SELECT {RULE_TEXT} AS rule, confidence FROM rules"

FREQUENT_ITEMSETS = f"""{_LONG_TAIL_MINING_CTES}
SELECT array_to_string(items, ',') AS itemset, len(items)::INTEGER AS n_items, freq FROM sets"""

CLOSED_ITEMSETS = f"""{_LONG_TAIL_MINING_CTES}
SELECT array_to_string(s.items, ',') AS itemset, s.freq, count(larger.freq) = 0 AS is_maximal
FROM sets s LEFT JOIN sets larger
  ON len(larger.items) > len(s.items) AND list_has_all(larger.items, s.items)
GROUP BY s.items, s.freq HAVING coalesce(max(larger.freq), 0) < s.freq"""

ASSOCIATION_RULES = f"""{_LONG_TAIL_MINING_CTES}
SELECT array_to_string(antecedent, ',') AS antecedent, consequent, freq, confidence, lift
FROM rules"""

CART_RULES = f"""
WITH RECURSIVE {SEEN}, {CARTED}, {mining_ctes("carted", 0.002, 5)},
baskets AS (SELECT user_id, list(product) AS basket FROM seen GROUP BY ALL)
SELECT array_to_string(r.antecedent, ',') AS antecedent, consequent, freq, confidence,
       avg(list_contains(basket, consequent)::INTEGER) AS view_confidence
FROM rules r LEFT JOIN baskets ON list_has_all(basket, r.antecedent)
GROUP BY r.antecedent, consequent, freq, confidence"""

RECOMMENDATIONS_FROM_RULES = f"""{_LONG_TAIL_MINING_CTES},
firing AS (
    SELECT user_id, product, max(confidence) AS confidence, count(*) AS n_rules
    FROM (SELECT unnest(holders) AS user_id, consequent AS product, confidence FROM rules)
    ANTI JOIN seen USING (user_id, product) GROUP BY ALL)
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY confidence DESC, product)::INTEGER AS rank,
       product, confidence, n_rules
FROM firing QUALIFY rank <= 3"""
