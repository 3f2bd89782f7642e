"""Test model-fitting queries against independent NumPy reference implementations."""

import functools
import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from aislewise.functions.evidence import random_unit_vectors
from aislewise.queries import scoring, training
from aislewise.settings import FactorSettings
from aislewise.sources.models import ModelStore
from tests import brute_force
from tests.brute_force import BruteForceIndex
from tests.support import assert_same_rows, rows

TRAINING_TABLES_BY_QUERY = {
    training.recommend_all_users: ("product_views",),
    training.recommend_from_views_and_carts: ("product_views", "cart_adds"),
}


@functools.cache
def baskets_in(shop, tables):
    return brute_force.build_baskets(
        event for table in tables for event in shop.table(table)
    )


@functools.cache
def independent_fit(shop, tables):
    return brute_force.fit(baskets_in(shop, tables))


@functools.cache
def independent_hit_rate(shop, n_factors):
    """Return the reference hit rate, using the library's initial vectors because hit rates vary with initialisation."""
    train_baskets, holdout = brute_force.split_leave_last_out(
        shop.table("product_views")
    )
    initial_vectors = random_unit_vectors(
        np.array(list(train_baskets)), n_factors, FactorSettings.seed
    )
    return pytest.approx(
        brute_force.hit_rate(train_baskets, holdout, initial_vectors), abs=0.002
    )


def collect_validated_recommendations(result):
    """Return product scores by user, after validating ranks, sort order and uniqueness."""
    recommendations = defaultdict(dict)
    for user, rank, product, score in sorted(rows(result)):
        recommendations[user][product] = score
        assert len(recommendations[user]) == rank
    assert all(
        list(scores) == brute_force.first(scores, len(scores))
        for scores in recommendations.values()
    )
    return recommendations


@pytest.mark.parametrize("query", [training.train_factor_model])
def test_trained_model_is_complete_and_loss_is_close_to_reference(query, result, shop):
    expected = [
        ("user", str(user), len(basket)) for user, basket in shop.baskets.items()
    ]
    expected += [
        ("product", *entry)
        for entry in brute_force.count_product_users(shop.baskets).items()
    ]
    assert_same_rows(result.drop_columns("features"), expected)

    assert all(len(features) == 30 for *_, features in rows(result))
    user_vectors = {
        int(key): features for side, key, _, features in rows(result) if side == "user"
    }
    product_vectors = {
        key: features for side, key, _, features in rows(result) if side == "product"
    }
    reference_loss = brute_force.loss(
        shop.baskets, *independent_fit(shop, ("product_views",))
    )
    assert (
        brute_force.loss(shop.baskets, user_vectors, product_vectors)
        <= 1.03 * reference_loss
    )


@pytest.mark.parametrize("query", TRAINING_TABLES_BY_QUERY)
def test_every_user_gets_three_unseen_products_when_available(query, result, shop):
    baskets = baskets_in(shop, TRAINING_TABLES_BY_QUERY[query])
    recommendations = collect_validated_recommendations(result)
    catalogue = set(brute_force.count_product_users(baskets))
    assert set(recommendations) <= set(baskets)
    for user, basket in baskets.items():
        assert len(recommendations[user]) == min(3, len(catalogue) - len(basket))
        assert catalogue.issuperset(recommendations[user]) and basket.isdisjoint(
            recommendations[user]
        )


@pytest.mark.statistical
@pytest.mark.parametrize("query", TRAINING_TABLES_BY_QUERY)
def test_recommendations_agree_with_reference_model(query, result, shop):
    user_vectors, product_vectors = independent_fit(
        shop, TRAINING_TABLES_BY_QUERY[query]
    )
    baskets = baskets_in(shop, TRAINING_TABLES_BY_QUERY[query])
    product_index = BruteForceIndex(product_vectors)
    top_products = {
        user: product_index.best(vector, 30, baskets[user])
        for user, vector in user_vectors.items()
    }
    assert (
        np.mean([product in top_products[user] for user, _, product, _ in rows(result)])
        >= 0.8
    )


@pytest.mark.parametrize("query", [training.fold_in_users])
def test_folded_in_vectors_match_exact_solution(query, result, shop):
    new_user_baskets = {
        user: basket
        for user, basket in shop.baskets.items()
        if user not in shop.user_vectors
    }
    exact_vectors = brute_force.solve(new_user_baskets, shop.product_vectors)
    expected = [
        (user, factor, weight)
        for user, vector in exact_vectors.items()
        for factor, weight in enumerate(vector, 1)
    ]
    assert_same_rows(result, expected, tolerance=1e-11)


@pytest.mark.parametrize("query", [training.warm_start_refit])
def test_warm_start_reports_exact_loss_per_iteration(query, result, shop):
    product_vectors = {
        code: shop.product_vectors.get(code, [0.0] * 30)
        for code in brute_force.count_product_users(shop.baskets)
    }
    expected = []
    for iteration in range(1, 21):
        user_vectors, product_vectors = brute_force.iterate(
            shop.baskets, product_vectors
        )
        expected.append(
            (iteration, brute_force.loss(shop.baskets, user_vectors, product_vectors))
        )
    assert_same_rows(result, expected)


@pytest.mark.parametrize("query", [training.holdout_evaluation])
def test_latest_product_is_held_out_and_hits_are_flagged(query, result, shop):
    train_baskets, holdout = brute_force.split_leave_last_out(
        shop.table("product_views")
    )
    catalogue = set(brute_force.count_product_users(train_baskets))
    assert_same_rows(result.select(["user_id", "held_out"]), holdout.items())
    for user, held_out, recommended, hit in rows(result):
        products = recommended.split(",") if recommended else []
        request = {"user_id": user, "n_wanted": 3, "current_items": None}
        assert brute_force.is_complete_answer(
            products, request, train_baskets, catalogue
        )
        assert hit == (held_out in products)


@pytest.mark.statistical
@pytest.mark.parametrize("query", [training.holdout_evaluation])
def test_holdout_hit_rate_matches_reference_and_beats_random_baseline(
    query, result, shop
):
    hit_rate = np.mean(result["hit"].to_pylist())
    assert hit_rate == independent_hit_rate(shop, 30)
    assert hit_rate > 10 * 3 / len(brute_force.count_product_users(shop.baskets))


@pytest.mark.parametrize("query", [training.tune_factor_model])
def test_tuning_selects_and_saves_model_with_highest_hit_rate(
    spark, query, result, shop, output
):
    train_baskets, holdout = brute_force.split_leave_last_out(
        shop.table("product_views")
    )
    [best_n_factors] = brute_force.first(
        dict(rows(result.select(["n_factors", "hit_rate"]))), 1
    )
    expected = [
        (
            n,
            brute_force.count_product_users(train_baskets).total(),
            len(holdout),
            n == best_n_factors,
        )
        for n in (10, 20, 30)
    ]
    assert_same_rows(result.drop_columns("hit_rate"), expected)
    assert (
        ModelStore(spark, f"{output}/model").newest_facts()["settings"]["n_factors"]
        == best_n_factors
    )


@pytest.mark.statistical
@pytest.mark.parametrize("query", [training.tune_factor_model])
def test_tuning_hit_rates_match_reference(query, result, shop):
    for n_factors, hit_rate in rows(result.select(["n_factors", "hit_rate"])):
        assert hit_rate == independent_hit_rate(shop, n_factors)


@pytest.mark.parametrize("query", [training.compare_recommenders])
def test_recommenders_are_compared_on_same_holdout_set(query, result, shop):
    train_baskets, holdout = brute_force.split_leave_last_out(
        shop.table("product_views")
    )
    popularity = brute_force.count_product_users(train_baskets)
    similar_lists = brute_force.similar_lists(train_baskets, 0.0001, 3)
    itemsets = brute_force.find_frequent_itemsets(
        train_baskets, max(5, math.ceil(0.002 * len(train_baskets)))
    )
    candidate_rules = [
        (tuple(p for p in items if p != rhs), rhs, n)
        for items, n in itemsets.items()
        for rhs in items
    ]
    rules = sorted(
        (n / itemsets[lhs], lhs, rhs)
        for lhs, rhs, n in candidate_rules
        if lhs and n / itemsets[lhs] >= 0.7
    )
    scorers = {
        "popularity": lambda basket: popularity,
        "similar_lists": lambda basket: sum(
            (Counter(similar_lists.get(product)) for product in basket), Counter()
        ),
        "rules": lambda basket: {
            rhs: confidence for confidence, lhs, rhs in rules if basket.issuperset(lhs)
        },
    }
    metrics_by_method = {method: metrics for method, *metrics in rows(result)}
    for method, scorer in scorers.items():
        recommendations = {
            user: brute_force.first(scorer(train_baskets[user]), 3, train_baskets[user])
            for user in holdout
        }
        n_hits = sum(
            holdout[user] in products for user, products in recommendations.items()
        )
        n_served = sum(map(bool, recommendations.values()))
        n_products = len(set().union(*recommendations.values()))
        assert metrics_by_method[method] == [
            len(holdout),
            n_served,
            n_hits,
            n_hits / max(1, len(holdout)),
            n_products,
        ]
    assert metrics_by_method["factors"][:2] == metrics_by_method["popularity"][:2]


@pytest.mark.statistical
@pytest.mark.parametrize("query", [training.compare_recommenders])
def test_factor_model_hit_rate_in_comparison_matches_reference(query, result, shop):
    hit_rates = dict(rows(result.select(["method", "hit_rate"])))
    assert hit_rates["factors"] == independent_hit_rate(shop, 30)


@pytest.mark.parametrize("query", [scoring.approx_top_products])
def test_approximate_top_products_have_exact_scores_and_high_recall(
    query, result, shop
):
    recommendations = collect_validated_recommendations(result)
    product_index = BruteForceIndex(shop.product_vectors)
    n_in_top_k = 0
    assert set(recommendations) <= set(shop.user_vectors)
    for user, vector in shop.user_vectors.items():
        seen = shop.baskets.get(user, set())
        exact_top_k = product_index.best(vector, 10, seen)
        assert len(recommendations[user]) == len(exact_top_k) and seen.isdisjoint(
            recommendations[user]
        )
        for product, score in recommendations[user].items():
            assert abs(score - np.dot(vector, shop.product_vectors[product])) < 1e-9
            n_in_top_k += score >= min(exact_top_k.values()) - 1e-9
    assert n_in_top_k >= 0.9 * len(result)


@pytest.mark.parametrize("query", [scoring.user_segments])
def test_segmentation_cost_is_close_to_reference_kmeans(query, result, shop):
    assert sorted(result["user_id"].to_pylist()) == sorted(shop.user_vectors)
    vectors_by_segment = defaultdict(list)
    segment_by_vector = {}
    for user, segment, _ in rows(result):
        vectors_by_segment[segment].append(shop.user_vectors[user])
        assert 0 <= segment < 12
        assert (
            segment_by_vector.setdefault(tuple(shop.user_vectors[user]), segment)
            == segment
        )
    centroids = {
        segment: np.mean(vectors, axis=0)
        for segment, vectors in vectors_by_segment.items()
    }
    for user, segment, distance in rows(result):
        assert distance == pytest.approx(
            np.linalg.norm(shop.user_vectors[user] - centroids[segment]), abs=1e-9
        )
    if shop.user_vectors:
        reference_cost = brute_force.kmeans_cost(
            np.array(list(shop.user_vectors.values())), 12
        )
        assert np.square(result["distance"]).sum() <= 1.1 * reference_cost
