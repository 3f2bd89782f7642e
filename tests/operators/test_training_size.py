"""Tests for the memory usage and shuffle volume of training and ranking as the input grows."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from aislewise.functions import evidence
from aislewise.functions.vectors import l2_norm_in_basis
from aislewise.operators import factorization
from aislewise.operators.factorization import TrainingSet, run_als, fit
from aislewise.operators.least_squares import BlockLimits, ProductSide, UserBlocks
from aislewise.runtime.scratch import materialize
from aislewise.settings import FactorSettings
from tests import brute_force
from tests.support import (
    assert_same_rows,
    make_interactions_df,
    collect_model_vectors,
    make_vectors_df,
)


def make_skewed_interactions(spark, n_users, n_products=200):
    """Generate five interactions per user, including one with a best-seller shared by all users."""
    product_expr = f"if(id % 5 = 0, 0, 1 + id % {n_products - 1}) AS product_id"
    return spark.range(5 * n_users).selectExpr("id div 5 AS user_id", product_expr)


def make_product_side(spark, n_products, n_factors):
    vectors = np.random.default_rng(1).normal(size=(n_products, n_factors))
    return ProductSide.of(make_vectors_df(spark, "id", dict(enumerate(vectors))))


def assert_iteration_matches_brute_force(spark, baskets, limits):
    rng = np.random.default_rng(2)
    initial_vectors = {
        code: rng.normal(size=4) for code in sorted(set().union(*baskets.values()))
    }
    training_set = TrainingSet(make_interactions_df(spark, baskets))
    factor_settings = FactorSettings(n_factors=4, n_iterations=1)
    model = run_als(
        training_set,
        training_set.start_from(make_vectors_df(spark, "product", initial_vectors), 4),
        factor_settings,
        limits=limits,
    )
    assert model.users.count() == len(baskets)
    for actual, expected in zip(
        collect_model_vectors(model), brute_force.iterate(baskets, initial_vectors)
    ):
        assert actual.keys() == expected.keys()
        np.testing.assert_allclose(
            [actual[key] for key in expected], list(expected.values()), atol=1e-10
        )


def test_als_iteration_never_holds_all_user_vectors_of_a_block_in_memory(
    spark, monkeypatch
):
    n_users, n_factors = 200_000, 30
    monkeypatch.setattr(
        UserBlocks, "_per_block", lambda self, baskets, products, task, schema: task
    )
    products = make_product_side(spark, 200, n_factors)
    task = UserBlocks(
        make_skewed_interactions(spark, 1), 5, n_factors, 0.01
    )._product_evidence(products)
    product_ids = (
        make_skewed_interactions(spark, n_users)
        .toArrow()["product_id"]
        .combine_chunks()
    )
    baskets = pa.table(
        {
            "id": np.arange(n_users),
            "whole_size": pa.nulls(n_users, pa.int64()),
            "products": pa.ListArray.from_arrays(
                np.arange(0, len(product_ids) + 1, 5), product_ids
            ),
            "block": pa.repeat(0, n_users),
        }
    )
    vectors = products.vectors.toArrow()
    tracemalloc.start()
    try:
        product_stats = task(baskets, vectors)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert sorted(product_stats["id"].to_pylist()) == [
        evidence.GLOBAL_STATS_ID,
        *range(200),
    ]
    assert peak_bytes < 0.6 * n_users * n_factors * 8


def test_als_iteration_is_exact_when_block_is_solved_in_chunks(spark, monkeypatch):
    monkeypatch.setattr(evidence, "_LINKS_PER_PORTION", 7)
    baskets = {
        user: {"hit", f"common{user % 4}", f"rare{user // 2}"} for user in range(40)
    }
    assert_iteration_matches_brute_force(
        spark, baskets | {-1: set().union(*baskets.values())}, BlockLimits(links=100)
    )


def test_als_iteration_handles_empty_product_block(spark):
    assert_iteration_matches_brute_force(
        spark, dict.fromkeys(range(24), {"only"}), BlockLimits(links=8)
    )


def test_filtering_by_norm_uses_one_python_worker_per_task(spark, capsys):
    vectors_df = materialize(
        make_vectors_df(spark, "id", {1: [3.0, 4.0], 2: [0.0, 1.0]})
    )
    high_norm_df = vectors_df.select(
        "id", l2_norm_in_basis(np.eye(2), "features").alias("length")
    ).filter("length > 2")
    high_norm_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    assert_same_rows(high_norm_df, [(1, 5.0)])


def test_task_returns_user_vectors_in_bounded_batches(spark, monkeypatch):
    original_per_block = UserBlocks._per_block
    limits = BlockLimits(links=4_000)

    def per_block_with_size_as_id(self, baskets, products, task, schema):
        def solve_and_record_size(baskets, vectors):
            user_vectors = task(baskets, vectors)
            return user_vectors.set_column(
                0, "id", pa.repeat(len(user_vectors), len(user_vectors))
            )

        return original_per_block(
            self, baskets, products, solve_and_record_size, schema
        )

    monkeypatch.setattr(UserBlocks, "_per_block", per_block_with_size_as_id)
    interactions_df = spark.range(3_600).selectExpr(
        "id AS user_id", "id % 7 AS product_id"
    )
    batch_sizes = (
        UserBlocks(interactions_df, 3_600, 2, 0.01, limits)
        .solve_users(make_product_side(spark, 7, 2))
        .toArrow()["id"]
        .to_numpy()
    )
    assert len(batch_sizes) == 3_600
    assert batch_sizes.max() < 600


@pytest.mark.parametrize(("n_products", "n_blocks"), [(20, 1), (4_000, 4)])
def test_sender_block_count_is_reduced_only_when_stats_stay_small(
    spark, n_products, n_blocks
):
    limits = BlockLimits(
        links=1_000, core_share=1 / spark.sparkContext.defaultParallelism
    )
    products = UserBlocks(
        make_skewed_interactions(spark, 800, n_products), 4_000, 2, 0.01, limits
    ).first_products(seed=1)
    assert products.vectors.agg(F.max(F.size("senders"))).first()[0] == n_blocks


@pytest.mark.parametrize("n_users", [200, 800])
def test_block_size_stays_bounded_with_long_tail_products(spark, n_users):
    n_interactions, n_factors = 5 * n_users, 30
    blocks = UserBlocks(
        make_skewed_interactions(spark, n_users, n_interactions),
        n_interactions,
        n_factors,
        0.01,
        BlockLimits(links=1_000),
    )
    products_df = blocks.first_products(seed=1).vectors
    block_sizes_df = (
        products_df.select(F.explode("senders").alias("block")).groupBy("block").count()
    )
    assert products_df.count() == 4 * n_users + 1
    assert block_sizes_df.agg(F.max("count")).first()[0] < 350


def test_splitting_blocks_for_long_tail_does_not_change_model(spark):
    baskets = {user: {"hit", f"rare{user // 2}", f"own{user}"} for user in range(40)}
    training_set = TrainingSet(make_interactions_df(spark, baskets))
    factor_settings = FactorSettings(n_iterations=2)
    baseline_vectors, split_vectors = (
        collect_model_vectors(fit(training_set, factor_settings, limits))
        for limits in (BlockLimits(), BlockLimits(links=120))
    )
    for actual, expected in zip(split_vectors, baseline_vectors):
        assert actual.keys() == expected.keys()
        np.testing.assert_allclose(
            [actual[key] for key in expected], list(expected.values()), atol=1e-6
        )


def test_user_vectors_are_written_without_a_join_and_in_single_precision(
    spark, monkeypatch, capsys
):
    materialized_dfs = []
    monkeypatch.setattr(
        factorization,
        "materialize",
        lambda df: materialized_dfs.append(df) or materialize(df),
    )
    fit(
        TrainingSet(make_interactions_df(spark, {1: "ab", 2: "a"})),
        FactorSettings(n_factors=2, n_iterations=1),
    )
    (users_df,) = (
        df for df in materialized_dfs if {"user_id", "features"} <= set(df.columns)
    )
    users_df.explain()
    assert "Join" not in capsys.readouterr().out
    assert users_df.dtypes == [
        ("user_id", "bigint"),
        ("n_interactions", "bigint"),
        ("features", "array<float>"),
    ]


def test_user_split_across_blocks_keeps_full_interaction_count(spark):
    training_set = TrainingSet(
        make_interactions_df(spark, {1: "abcdefg", 2: "a", 3: "bc"})
    )
    model = fit(
        training_set, FactorSettings(n_factors=2, n_iterations=1), BlockLimits(links=24)
    )
    assert_same_rows(model.users.drop("features"), [(1, 7), (2, 1), (3, 2)])
