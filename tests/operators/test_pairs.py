"""Pair counts, itemsets and connected components are exact for every basket processing strategy."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from aislewise.operators.components import connected_components
from aislewise.operators.estimates import estimate_frequent_pairs
from aislewise.operators.pairs import (
    Baskets,
    PairLimits,
    find_cosine_pairs,
    count_cross_pairs,
    count_pairs,
    join_in_tiles,
)
from aislewise.operators.patterns import mine_itemsets
from aislewise.operators.similarity import count_top_n_candidate_pairs, similar_lists
from tests import brute_force
from tests.support import assert_same_rows, make_interactions_df, rows

PAIR_COUNT_COLUMNS = ["product_a", "product_b", "n_users"]


def make_mixed_size_baskets(seed):
    """Build small baskets of common products, 70 large ones that add rare products, and one with every product."""
    rng = random.Random(seed)
    common, rare = (
        [f"{prefix}{i}" for i in range(size)]
        for prefix, size in (("common", 12), ("rare", 60))
    )
    small_baskets = {
        user: set(rng.sample(common, rng.randint(1, 4))) for user in range(-50, 400)
    }
    large_baskets = {
        user: set(rng.sample(common + rare, rng.randint(5, 25)))
        for user in range(1000, 1070)
    }
    return small_baskets | large_baskets | {2**31 - 1: {*common, *rare}}


@pytest.mark.parametrize(
    ("threshold", "limits"),
    [
        pytest.param(3, PairLimits(), id="all baskets are small"),
        pytest.param(20, PairLimits(basket=11), id="marked users only add to pairs"),
        pytest.param(3, PairLimits(basket=4), id="pairs pass on marked users alone"),
        pytest.param(0, PairLimits(basket=4), id="every pair passes"),
        pytest.param(5, PairLimits(basket=4, marks=3), id="marks run out"),
        pytest.param(
            1, PairLimits(basket=4, marks=64), id="marks run out and suffice alone"
        ),
    ],
)
def test_pair_counts_are_exact(spark, threshold, limits):
    baskets = make_mixed_size_baskets(seed=1)
    user_counts = brute_force.count_product_users(baskets)
    expected = [
        (a, b, n, user_counts[a], user_counts[b])
        for (a, b), n in brute_force.pair_counts(baskets).items()
    ]
    counts_df = count_pairs(make_interactions_df(spark, baskets), threshold, limits)
    assert_same_rows(counts_df, [row for row in expected if row[2] > threshold])


def test_cross_pair_counts_are_exact(spark):
    views = make_mixed_size_baskets(seed=1)
    carts = make_mixed_size_baskets(seed=2)
    expected = Counter(
        (a, b) for user in views for a in views[user] for b in carts[user]
    )
    counts_df = count_cross_pairs(
        make_interactions_df(spark, views),
        make_interactions_df(spark, carts),
        4,
        PairLimits(8, 20),
    )
    assert_same_rows(
        counts_df.select(PAIR_COUNT_COLUMNS),
        [(*pair, n) for pair, n in expected.items() if n > 4],
    )


def test_crawler_basket_is_not_expanded_into_pairs(spark):
    listings_df = spark.range(100_000).select(
        (F.col("id") / 2).cast("bigint").alias("user_id"), F.hex("id")
    )
    shoppers_df = listings_df.toDF("user_id", "product")
    crawler_df = shoppers_df.withColumn("user_id", F.lit(-1))
    # Expanding the crawler's basket into pairs would produce five billion rows.
    pairs_df = count_pairs(shoppers_df.union(crawler_df), threshold=1)
    assert_same_rows(pairs_df.groupBy("n_users").count(), [(2, 50_000)])


@pytest.mark.parametrize("n", [1, 3])
def test_top_n_candidates_prune_most_crawler_pairs_at_zero_threshold(spark, n):
    baskets = make_mixed_size_baskets(seed=1) | {
        -99: {"rare1", *(f"listing{i}" for i in range(500))}
    }
    pairs_df = count_top_n_candidate_pairs(
        make_interactions_df(spark, baskets), threshold=0, n=n
    )
    expected = brute_force.similar_lists(baskets, support=0, n=n)
    assert_same_rows(
        similar_lists(pairs_df, n),
        [(product, list(similar)) for product, similar in expected.items()],
    )
    assert pairs_df.count() < len(brute_force.pair_counts(baskets)) / 20


def test_tiled_join_distributes_one_user_across_partitions(spark):
    basket_df = make_interactions_df(spark, {1: map(str, range(600))})
    joined_df = join_in_tiles(
        basket_df.toDF("user_id", "a"), basket_df.toDF("user_id", "b"), tile_side=20
    )
    partition_sizes = [
        size for _, size in rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 600**2
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


@pytest.mark.parametrize(
    "max_tree_products", [pytest.param(18, id="tree"), pytest.param(0, id="levels")]
)
def test_itemsets_are_exact(spark, max_tree_products):
    rng = random.Random(3)
    baskets = {
        user: set(rng.sample("abcdefghi", rng.randint(1, 7))) | {f"own{user}"}
        for user in range(120)
    }
    expected = brute_force.find_frequent_itemsets(baskets, min_users=6)
    assert max(map(len, expected)) >= 5
    itemsets = mine_itemsets(
        make_interactions_df(spark, baskets), 0.05, max_tree_products=max_tree_products
    )
    assert_same_rows(
        itemsets.sets.select("items", "freq"),
        [(list(items), n) for items, n in expected.items()],
    )


def test_connected_components_handle_long_chains_and_large_stars(spark):
    chain = random.Random(4).sample(range(100, 140), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 900)),
        (1, 2),
        (2, 1),
        (1, 2),
    ]
    expected = (
        [(node, 100) for node in chain]
        + [(node, 500) for node in (*range(500, 900), 999)]
        + [(1, 1), (2, 1)]
    )
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a INT, b INT")), expected
    )


@pytest.fixture(scope="module")
def crowd():
    """Return baskets with enough interactions that the total count has to be estimated."""
    rng = random.Random(5)
    return {
        user: {
            f"{user % 3}-{rank}" for rank in range(8) if rng.random() < 0.9 - rank / 10
        }
        | {"hit"}
        for user in range(15_000)
    }


def test_estimated_frequent_pairs_have_approximate_threshold_and_exact_counts(
    spark, crowd
):
    events_df = make_interactions_df(spark, crowd).selectExpr(
        "string(user_id) AS u_id", "product AS p_id"
    )
    estimates = {
        (a, b): n for a, b, n in rows(estimate_frequent_pairs(events_df, support=0.02))
    }
    exact = brute_force.pair_counts(crowd)
    threshold = 0.02 * brute_force.count_product_users(crowd).total()
    assert {
        pair for pair, n in exact.items() if n > 1.05 * threshold
    } <= estimates.keys()
    assert all(0.95 * threshold < n == exact[pair] for pair, n in estimates.items())


@pytest.mark.parametrize(
    "limits", [PairLimits(), PairLimits(basket=4), PairLimits(basket=4, marks=3)]
)
def test_cosine_pairs_are_exact(spark, limits):
    baskets = make_mixed_size_baskets(seed=1)
    n_users = brute_force.count_product_users(baskets)
    pair_counts = brute_force.pair_counts(baskets)
    exact = [
        (a, b, n / math.sqrt(n_users[a] * n_users[b]))
        for (a, b), n in pair_counts.items()
        if min(n_users[a], n_users[b]) >= 9
    ]
    pairs_df = find_cosine_pairs(
        make_interactions_df(spark, baskets), 0.3, 9, limits
    ).select("product_a", "product_b", "cosine")
    assert_same_rows(pairs_df, [pair for pair in exact if pair[2] >= 0.3])


def test_overlapping_crawlers_do_not_generate_quadratic_candidates(spark, monkeypatch):
    listings = [str(i) for i in range(3_000)]
    baskets = {user: listings[user // 5 * 2 :][:2] for user in range(7_500)} | {
        -1: listings,
        -2: listings,
    }
    original_pairs_reaching = Baskets.pairs_reaching
    candidate_dfs = []
    monkeypatch.setattr(
        Baskets,
        "pairs_reaching",
        lambda *args: candidate_dfs.append(original_pairs_reaching(*args))
        or candidate_dfs[0],
    )
    assert (
        find_cosine_pairs(make_interactions_df(spark, baskets), 0.3, 5).count()
        == candidate_dfs[0].count()
        == 1_500
    )
