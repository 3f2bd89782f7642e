"""Check that queries with a full reference SQL implementation return the same columns, types and rows."""

import pytest

from aislewise.queries import (
    ingestion,
    ingestion_sql,
    lookups,
    lookups_sql,
    patterns,
    patterns_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
    similarity,
    similarity_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, rows

REFERENCE_SQL_BY_QUERY = {
    ingestion.extract_event_fields: ingestion_sql.EXTRACTED_EVENTS,
    ingestion.log_rejects: ingestion_sql.UNUSABLE_LOG_LINES,
    ingestion.dedupe_events: ingestion_sql.DISTINCT_EVENTS,
    ingestion.ingest_event_log: ingestion_sql.TABLES_AFTER_INGEST,
    ingestion.load_and_archive_log_files: ingestion_sql.FILE_LEDGER,
    ingestion.validate_load_lines: ingestion_sql.LOAD_LINE_VERDICTS,
    ingestion.reload_view_table: ingestion_sql.VIEWS_AFTER_RELOAD,
    ingestion.upsert_view_table: ingestion_sql.VIEWS_AFTER_UPSERT,
    ingestion.merge_partial_rows: ingestion_sql.VIEWS_AFTER_CELL_MERGE,
    preparation.interactions: preparation_sql.COUNTED_INTERACTIONS,
    preparation.interaction_rejects: preparation_sql.REJECTED_EVENT_ROWS,
    preparation.product_dictionary: preparation_sql.DICTIONARY_BY_CODE,
    preparation.extend_dictionary: preparation_sql.DICTIONARY_BY_FIRST_LOAD,
    preparation.ratings: preparation_sql.RATINGS,
    preparation.rating_summary: preparation_sql.RATING_SUMMARY,
    preparation.load_history: preparation_sql.LOAD_HISTORY,
    preparation.user_product_counts: preparation_sql.PRODUCTS_PER_USER,
    preparation.product_user_counts: preparation_sql.VIEWERS_AND_CARTERS,
    preparation.user_transactions: preparation_sql.TRANSACTIONS,
    similarity.pair_counts: similarity_sql.PAIR_COUNTS,
    similarity.pair_counts_without_heavy_users: similarity_sql.PAIR_COUNTS_WITHOUT_HEAVY_USERS,
    similarity.pair_support_sweep: similarity_sql.SUPPORT_SWEEP,
    similarity.pair_counts_incremental: similarity_sql.PAIRS_GROWN_IN_LAST_WEEK,
    similarity.similar_products: similarity_sql.SIMILAR_PRODUCTS,
    similarity.similar_lists: similarity_sql.SIMILAR_LISTS,
    similarity.similar_pairs_export: similarity_sql.PAIR_EXPORT_LINES,
    similarity.similar_list_changes: similarity_sql.CHANGED_LISTS,
    similarity.rebuild_on_request: similarity_sql.LISTS_PER_REBUILD,
    similarity.cosine_similar_products: similarity_sql.COSINE_SIMILAR_PRODUCTS,
    similarity.viewed_and_carted: similarity_sql.CARTED_BY_VIEWERS,
    similarity.cooccurrence_recommendations: similarity_sql.RECOMMENDATIONS_FROM_SIMILAR_LISTS,
    similarity.similar_product_groups: similarity_sql.PRODUCT_GROUPS,
    patterns.itemsets_export: patterns_sql.ITEMSET_LINES,
    patterns.rules_export: patterns_sql.RULE_LINES,
    patterns.frequent_itemsets: patterns_sql.FREQUENT_ITEMSETS,
    patterns.closed_itemsets: patterns_sql.CLOSED_ITEMSETS,
    patterns.association_rules: patterns_sql.ASSOCIATION_RULES,
    patterns.cart_rules: patterns_sql.CART_RULES,
    patterns.rule_recommendations: patterns_sql.RECOMMENDATIONS_FROM_RULES,
    scoring.score_top_products: scoring_sql.TOP_PRODUCTS,
    scoring.reco_exclude_seen: scoring_sql.TOP_UNSEEN_PRODUCTS,
    scoring.reco_positional: scoring_sql.POSITIONAL_LINES,
    scoring.product_audiences: scoring_sql.PRODUCT_AUDIENCES,
    scoring.factor_similar_products: scoring_sql.NEAREST_PRODUCTS,
    scoring.reco_cart_hits: scoring_sql.CART_HITS,
    scoring.stored_model_loss: scoring_sql.LOSS_PER_USER,
    lookups.user_count_lookup: lookups_sql.RANKING_DEPTHS,
    lookups.encode_request_items: lookups_sql.ENCODED_ITEMS,
    lookups.answer_reco_requests: lookups_sql.RECO_ANSWERS,
    lookups.answer_reco_requests_positional: lookups_sql.POSITIONAL_RECO_ANSWERS,
    lookups.answer_cold_start_requests: lookups_sql.COLD_START_ANSWERS,
    lookups.answer_similar_requests: lookups_sql.SIMILAR_ANSWERS,
    streams.stream_ingest: streams_sql.TABLES_FROM_LOG,
    streams.stream_upsert_views: streams_sql.CURRENT_VIEWS,
    streams.stream_new_interactions: streams_sql.NEW_INTERACTIONS,
    streams.stream_user_product_counts: streams_sql.CURRENT_USER_COUNTS,
    streams.stream_similar_products: streams_sql.CURRENT_SIMILAR_PRODUCTS,
    streams.stream_reco_requests: streams_sql.RECO_ANSWERS_AS_OF_CALL,
    streams.stream_similar_requests: streams_sql.SIMILAR_ANSWERS_BY_VERSION,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_result_matches_reference_sql(query, result, shop):
    expected = shop.sql(REFERENCE_SQL_BY_QUERY[query])
    assert (result.schema.names, result.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(result, rows(expected))
