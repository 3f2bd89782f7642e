"""Ranking and least squares return the same results regardless of how the work is partitioned."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aislewise.functions import evidence
from aislewise.functions.evidence import Evidence, with_ones_column
from aislewise.functions.kernels import rank_tile
from aislewise.operators import matching
from aislewise.operators.factorization import TrainingSet, run_als, fit
from aislewise.operators.least_squares import BlockLimits
from aislewise.operators.matching import TileLimits, exact_top_k
from aislewise.settings import FactorSettings
from tests import brute_force
from tests.brute_force import BruteForceIndex
from tests.support import (
    assert_same_rows,
    make_interactions_df,
    collect_model_vectors,
    make_vectors_df,
)

# Use a narrow range of small integers so that ties are common and exact.
COARSE_VECTORS = st.lists(
    st.lists(st.integers(-2, 2).map(float), min_size=2, max_size=2),
    min_size=1,
    max_size=80,
)


def brute_force_matches(queries, items, get_depth, excluded):
    index = BruteForceIndex(items)
    for query, vector in queries.items():
        top_matches = index.best(
            vector, get_depth(query), {item for q, item in excluded if q == query}
        )
        yield from (
            (query, rank, item, score)
            for rank, (item, score) in enumerate(top_matches.items(), 1)
        )


def make_skewed_baskets():
    """Build baskets with a best-seller shared by all users and a crawler that has every product."""
    rng = np.random.default_rng(2)
    codes = [f"p{i}" for i in range(70)]
    baskets = {
        user: {"hit", *rng.choice(codes[user % 3 :: 3], 1 + user % 7).tolist()}
        for user in range(90)
    }
    return baskets | {-1: {"hit", *codes}}


@settings(deadline=None, database=None, derandomize=True)
@given(COARSE_VECTORS, COARSE_VECTORS, st.integers(1, 100), st.integers(1, 5))
def test_rank_tile_matches_full_sort(queries, items, depth, stride):
    queries, items = dict(enumerate(queries)), dict(enumerate(items))
    excluded = {
        (query, item)
        for query in queries
        for item in items
        if (query + item) % stride == 0
    }
    tile = [
        {"query": q, "item": None, "features": v, "depth": depth + q, "floor": -np.inf}
        for q, v in queries.items()
    ]
    tile += [
        {"item": item, "features": vector} for item, vector in reversed(items.items())
    ]
    tile += [{"query": query, "item": item} for query, item in excluded]
    ranked = pa.Table.from_batches(
        rank_tile(pa.Table.from_pylist(tile), None)
    ).drop_columns("depth")
    assert_same_rows(
        ranked,
        brute_force_matches(queries, items, lambda query: depth + query, excluded),
    )


@pytest.mark.parametrize(
    ("tile", "spread"),
    [
        pytest.param(TileLimits(), 1, id="one tile"),
        pytest.param(TileLimits(queries=16, items=100), 0, id="blocks and shards"),
        pytest.param(TileLimits(queries=16, items=6), 2, id="tiers of length"),
    ],
)
def test_exact_top_k_matches_brute_force(spark, tile, spread):
    rng = np.random.default_rng(1)
    queries = dict(enumerate(rng.normal(size=(50, 4)))) | {50: np.zeros(4)}
    items = {
        f"i{i}": rng.normal(size=4) * rng.lognormal(sigma=spread) for i in range(400)
    }
    items |= {f"copy{i}": items[f"i{i % 20}"] for i in range(60)} | {
        "zero": np.zeros(4),
        "é": np.zeros(4),
    }
    excluded = {
        (query, item) for query in queries for item in items if rng.random() < 0.2
    }
    excluded |= {(7, item) for item in items} | {(8, "unknown"), (99, "i1")}
    matches_df = exact_top_k(
        make_vectors_df(spark, "query", queries).withColumn(
            "depth", F.expr("if(query = 3, 1000, query % 6)")
        ),
        make_vectors_df(spark, "item", items),
        spark.createDataFrame(list(excluded), "query BIGINT, item STRING"),
        tile=tile,
    )
    assert_same_rows(
        matches_df,
        brute_force_matches(
            queries, items, lambda q: 1000 if q == 3 else q % 6, excluded
        ),
    )


def test_long_tail_search_prunes_and_deduplicates_queries(spark, monkeypatch):
    rng = np.random.default_rng(5)
    queries = {user: [*rng.normal(size=2), 0.0, 0.0] for user in range(300)} | {
        -1: [0.0, 0.0, 0.01, 0.0]
    }
    queries |= dict.fromkeys(range(300, 500), [0.0] * 4)
    items = {f"product{i}": [*rng.normal(size=2), 0.0, 0.0] for i in range(30)}
    items |= {
        f"listing{i}": [0.0, 0.0, 100.0, 7.0] + rng.normal(size=4) / 1000
        for i in range(1000)
    }
    excluded = [(300, "listing0"), (301, "product0"), (5, "listing1")]
    original_match_tiles = matching._match_tiles
    pass_sizes = []
    monkeypatch.setattr(
        matching,
        "_match_tiles",
        lambda *args: pass_sizes.extend(args[3]) or original_match_tiles(*args),
    )
    matches_df = exact_top_k(
        make_vectors_df(spark, "query", queries).withColumn("depth", F.lit(3)),
        make_vectors_df(spark, "item", items),
        spark.createDataFrame(excluded, "query BIGINT, item STRING"),
        tile=TileLimits(queries=100, items=100),
    )
    assert_same_rows(
        matches_df, brute_force_matches(queries, items, lambda query: 3, excluded)
    )
    # Only the crawler, user 300 and one of the other zero vectors are scored against the listings.
    assert pass_sizes == [(501, 30), (3, 1000)]


def test_partial_aggregation_of_stats_does_not_change_solutions(monkeypatch):
    monkeypatch.setattr(evidence, "_BYTES_BEFORE_CONDENSING", 100)
    vectors = np.random.default_rng(3).normal(size=(300, 5))
    targets = np.minimum(np.arange(300) // 2, 4)
    vector_indices = np.arange(300)
    partial_stats = (
        Evidence.of_links(
            targets[offset::7], vector_indices[offset::7], with_ones_column(vectors)
        ).condensed()
        for offset in range(7)
    )
    # Include the grouping column, as in the batches that a real task receives.
    batches = (
        batch.append_column("block", pa.repeat(3, len(batch)))
        for batch in partial_stats
    )
    actual = Evidence.of_batches(batches, 5).solve(
        vectors.T @ vectors, brute_force.REGULARIZATION
    )
    expected = brute_force.solve(
        {target: vector_indices[targets == target] for target in range(5)},
        dict(enumerate(vectors)),
    )
    np.testing.assert_allclose(actual, list(expected.values()))


def test_merged_stats_list_sender_blocks_per_product():
    def make_block_stats(block, products):
        targets = np.array([*products, evidence.GLOBAL_STATS_ID])
        stats = Evidence.of_links(
            targets, np.zeros_like(targets), np.ones((1, 3))
        ).condensed()
        return evidence.with_sender_block(pa.table(stats), block).to_batches()[0]

    merged, senders = evidence.merge_stats_with_senders(
        [
            make_block_stats(4, [7, 0]),
            make_block_stats(0, [9]),
            make_block_stats(2, [9, 7]),
        ],
        2,
    )
    assert dict(zip(merged.ids, senders.to_pylist())) == {
        evidence.GLOBAL_STATS_ID: [],
        0: [4],
        7: [4, 2],
        9: [0, 2],
    }


def test_als_iterations_are_exact_with_split_users_and_two_level_merge(
    spark, monkeypatch
):
    # Simulate large inputs: tasks receive many small batches and aggregate after each one.
    monkeypatch.setattr(evidence, "_BYTES_BEFORE_CONDENSING", 100)
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "5")
    baskets = make_skewed_baskets()
    rng = np.random.default_rng(4)
    products = {code: rng.normal(size=4) for code in sorted(baskets[-1])}
    training_set = TrainingSet(make_interactions_df(spark, baskets))
    losses = []
    model = run_als(
        training_set,
        training_set.start_from(make_vectors_df(spark, "product", products), 4),
        FactorSettings(n_factors=4, n_iterations=2),
        after_iteration=lambda vectors, loss: losses.append(loss),
        limits=BlockLimits(links=56, fan_in=2),
    )
    assert len(losses) == 2
    for loss in losses:
        users, products = brute_force.iterate(baskets, products)
        assert loss == pytest.approx(
            brute_force.loss(baskets, users, products), rel=1e-10
        )
    for actual, expected in zip(collect_model_vectors(model), (users, products)):
        assert actual.keys() == expected.keys()
        np.testing.assert_allclose(
            [actual[key] for key in expected], list(expected.values()), atol=1e-10
        )


def test_recommendations_are_independent_of_block_size_and_loss_matches_reference_fit(
    spark,
):
    baskets = make_skewed_baskets()
    factor_settings = FactorSettings(n_factors=4, n_iterations=6)
    training_set = TrainingSet(make_interactions_df(spark, baskets))
    baseline_vectors, split_vectors = (
        collect_model_vectors(fit(training_set, factor_settings, limits))
        for limits in (BlockLimits(), BlockLimits(56, fan_in=2))
    )

    def recommend(users, products):
        return {
            user: list(BruteForceIndex(products).best(vector, 3, baskets[user]))
            for user, vector in users.items()
        }

    assert recommend(*baseline_vectors) == recommend(*split_vectors)
    reference_loss = brute_force.loss(
        baskets, *brute_force.fit(baskets, n_factors=4, n_iterations=6)
    )
    assert brute_force.loss(baskets, *baseline_vectors) <= 1.03 * reference_loss


def test_initial_vectors_have_unit_norm_and_are_isotropic():
    initial_vectors = evidence.random_unit_vectors(
        np.arange(-10_000, 10_000), 5, seed=42
    )
    np.testing.assert_allclose(np.linalg.norm(initial_vectors, axis=1), 1)
    np.testing.assert_allclose(
        initial_vectors.T @ initial_vectors / len(initial_vectors),
        np.eye(5) / 5,
        atol=0.01,
    )
    np.testing.assert_allclose(initial_vectors.mean(axis=0), 0, atol=0.01)
