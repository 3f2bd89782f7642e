"""End-to-end job tests. Results are checked exactly, except for which unseen products the trained model picks."""

import numpy as np
import pytest

from aislewise.queries import ingestion_sql, jobs, jobs_sql
from aislewise.sources.models import ReleaseStore
from tests import brute_force
from tests.support import assert_same_rows, rows, collect_model_vectors

VIEWS_AND_METRICS_SQL_BY_JOB = {
    jobs.batch_retrain_job: ("FROM product_views", jobs_sql.FIGURES_OF_STORED_VIEWS),
    jobs.reload_and_retrain_job: (
        ingestion_sql.VIEWS_AFTER_RELOAD,
        jobs_sql.FIGURES_AFTER_RELOAD,
    ),
    jobs.nightly_log_job: (
        f"FROM ({ingestion_sql.TABLES_AFTER_INGEST}) WHERE event_type = 'view'",
        jobs_sql.FIGURES_AFTER_INGEST,
    ),
}


@pytest.mark.parametrize("query", VIEWS_AND_METRICS_SQL_BY_JOB)
def test_all_result_lines_are_written(query, result, shop):
    views_sql, metrics_sql = VIEWS_AND_METRICS_SQL_BY_JOB[query]
    assert_same_rows(result.drop_columns("recommended"), rows(shop.sql(metrics_sql)))

    baskets = brute_force.build_baskets(shop.sql(views_sql).to_pylist())
    catalogue = set(brute_force.count_product_users(baskets))
    for result_set, subject, metric, recommended in rows(result):
        if result_set == "reco":
            products = recommended.split(",") if recommended else []
            assert (
                len(products)
                == len(set(products) & catalogue - baskets[int(subject)])
                == metric
            )
        else:
            assert recommended is None


@pytest.mark.parametrize("query", [jobs.reload_and_serve_job])
def test_all_requests_are_served_from_reloaded_views(
    spark, query, result, shop, output
):
    user_vectors, product_vectors = collect_model_vectors(
        ReleaseStore(spark, output).load()
    )
    product_index = brute_force.BruteForceIndex(product_vectors)
    baskets = brute_force.build_baskets(
        shop.sql(ingestion_sql.VIEWS_AFTER_RELOAD).to_pylist()
    )
    catalogue = set(brute_force.count_product_users(baskets))
    *_, max_sims, support = max(
        brute_force.get_valid_rebuilds(shop.table("rebuild_requests")),
        default=(3, 0.07),
    )
    similar_lists = brute_force.similar_lists(baskets, support, max_sims)
    reco_requests = shop.calls("reco_requests")
    similar_requests = shop.calls("similar_requests")

    expected_keys = [("reco", req_id) for req_id in reco_requests] + [
        ("similar", req_id) for req_id in similar_requests
    ]
    assert_same_rows(result.select(["call_type", "request_id"]), expected_keys)
    for call_type, request_id, status, n_products, sims, recommended in rows(result):
        if call_type == "similar":
            product = similar_requests[request_id]["product"]
            expected = similar_lists.get(product, {})
            assert status == ("ok" if product in catalogue else "unknown")
            assert (n_products, sims, recommended) == (
                len(expected),
                ",".join(expected),
                None,
            )
        else:
            request = reco_requests[request_id]
            products = recommended.split(",") if recommended else []
            assert status == ("ok" if request["user_id"] in baskets else "unknown")
            assert (n_products, sims) == (len(products), None)
            assert brute_force.is_complete_answer(products, request, baskets, catalogue)
            assert product_index.is_best_answer(
                products, request, baskets, user_vectors
            )


@pytest.mark.parametrize("query", [jobs.model_refresh_job])
def test_fold_in_and_refit_recommendations_match_exact_solutions(query, result, shop):
    folded_in = (
        brute_force.solve(shop.baskets, shop.product_vectors) | shop.user_vectors,
        shop.product_vectors,
    )
    refitted = {}, {
        code: shop.product_vectors.get(code, [0.0] * 30)
        for code in brute_force.count_product_users(shop.baskets)
    }
    for _ in range(20):
        refitted = brute_force.iterate(shop.baskets, refitted[1])
    models = {"folded": folded_in, "refitted": refitted}
    expected = []
    for version, (user_vectors, product_vectors) in models.items():
        product_index = brute_force.BruteForceIndex(product_vectors)
        for user in user_vectors.keys() & shop.baskets.keys():
            top_scores = product_index.best(user_vectors[user], 3, shop.baskets[user])
            expected += [
                (version, user, rank, score)
                for rank, score in enumerate(top_scores.values(), 1)
            ]
    assert_same_rows(result.drop_columns("product"), expected, tolerance=5e-7)
    assert len(
        {(version, user, product) for version, user, _, product, _ in rows(result)}
    ) == len(result)
    for version, user, _, product, score in rows(result):
        user_vectors, product_vectors = models[version]
        assert (
            product not in shop.baskets[user]
            and abs(score - np.dot(user_vectors[user], product_vectors[product])) < 5e-7
        )
