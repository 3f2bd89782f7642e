"""Reference SQL for the output of :mod:`aislewise.queries.jobs`, excluding which products the model recommends."""

from aislewise.queries.common_sql import interactions, similar_products_sql
from aislewise.queries.ingestion_sql import TABLES_AFTER_INGEST, VIEWS_AFTER_RELOAD
from aislewise.queries.patterns_sql import RULE_TEXT, ITEMSET_TEXT, mining_ctes


def _result_metrics_sql(views: str) -> str:
    return f"""
    WITH RECURSIVE seen AS ({interactions(views)}), {mining_ctes("seen", 0.4)}
    SELECT 'reco' AS result_set, user_id::VARCHAR AS subject,
           least(3, (SELECT count(DISTINCT product) FROM seen) - count(*))::DOUBLE AS figure
    FROM seen GROUP BY user_id
    UNION ALL
    SELECT 'pair', product || ',' || sim, n_users FROM ({similar_products_sql("seen", 0.07)}) WHERE product < sim
    UNION ALL SELECT 'itemset', {ITEMSET_TEXT}, freq FROM sets
    UNION ALL SELECT 'rule', {RULE_TEXT}, confidence FROM rules"""


FIGURES_OF_STORED_VIEWS = _result_metrics_sql("product_views")

FIGURES_AFTER_RELOAD = _result_metrics_sql(f"({VIEWS_AFTER_RELOAD})")

FIGURES_AFTER_INGEST = _result_metrics_sql(
    f"(FROM ({TABLES_AFTER_INGEST}) WHERE event_type = 'view')"
)
