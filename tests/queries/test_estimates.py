"""Tests comparing approximate queries with exact counts."""

import math
from datetime import timedelta

import pytest

from aislewise.queries import preparation, similarity
from tests import brute_force
from tests.support import day_to_datetime, rows


def collect_estimates_by_key(result):
    estimates = {tuple(key): value for *key, value in rows(result)}
    assert len(estimates) == len(result)
    return estimates


def meets_pass_rate(min_rate, checks):
    checks = list(checks)
    return sum(checks) >= min_rate * len(checks)


def close(estimates, exact, rel_tol, abs_tol):
    return (
        abs(value - exact[key]) <= max(rel_tol * exact[key], abs_tol)
        for key, value in estimates.items()
    )


@pytest.mark.parametrize("query", [preparation.approx_user_product_counts])
def test_products_per_user(query, result, shop):
    estimates = collect_estimates_by_key(result)
    exact = {(user,): len(basket) for user, basket in shop.baskets.items()}
    assert estimates.keys() == exact.keys()
    assert all(close(estimates, exact, 0.003, 1))


@pytest.mark.parametrize("query", [preparation.approx_product_reach])
def test_reach_per_period(query, result, shop):
    views, exact = shop.table("product_views"), {}
    last_day = max(
        (view["loaded_at"] for view in views), default=day_to_datetime(0)
    ).date()
    for n_days in (7, 28, 365):
        recent_baskets = brute_force.build_baskets(
            v for v in views if v["loaded_at"].date() > last_day - timedelta(n_days)
        )
        exact |= {
            (product, n_days): n
            for product, n in brute_force.count_product_users(recent_baskets).items()
        }
    estimates = collect_estimates_by_key(result)
    assert estimates.keys() == exact.keys()
    assert all(close(estimates, exact, 0.05, 2))


@pytest.mark.parametrize("query", [similarity.approx_frequent_pairs])
def test_frequent_pairs(query, result, shop):
    estimates = collect_estimates_by_key(result)
    exact = brute_force.pair_counts(shop.baskets)
    threshold = 0.0005 * brute_force.count_product_users(shop.baskets).total()
    assert estimates.keys() <= exact.keys()
    assert meets_pass_rate(
        0.95, (pair in estimates for pair, n in exact.items() if n > 1.5 * threshold)
    )
    assert meets_pass_rate(0.95, (exact[pair] >= 0.5 * threshold for pair in estimates))
    assert meets_pass_rate(0.95, close(estimates, exact, 0.25, 2))


@pytest.mark.parametrize("query", [similarity.approx_cosine_pairs])
def test_cosine_pairs(query, result, shop):
    n_users = brute_force.count_product_users(shop.baskets)
    filtered_baskets = {
        user: {product for product in basket if n_users[product] >= 5}
        for user, basket in shop.baskets.items()
    }
    exact = {
        (a, b): n / math.sqrt(n_users[a] * n_users[b])
        for (a, b), n in brute_force.pair_counts(filtered_baskets).items()
    }
    estimates = collect_estimates_by_key(result)
    assert estimates.keys() <= exact.keys()
    assert meets_pass_rate(
        0.9, (pair in estimates for pair, cosine in exact.items() if cosine >= 0.3)
    )
    assert meets_pass_rate(0.95, (exact[pair] >= 0.15 for pair in estimates))
    assert meets_pass_rate(0.95, close(estimates, exact, 0, 0.1))
