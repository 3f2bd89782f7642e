"""Tests for the memory usage of ranking tasks when users have long histories."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from aislewise.functions import kernels
from aislewise.operators import matching
from aislewise.operators.evaluation import Holdout
from aislewise.operators.factorization import FactorModel
from aislewise.operators.interactions import distinct_interactions
from aislewise.operators.recommendations import rank_products
from aislewise.plans import retraining
from aislewise.settings import FactorSettings, RetrainSettings
from aislewise.sources.exports import ResultFiles
from tests.brute_force import BruteForceIndex
from tests.support import (
    assert_same_rows,
    day_to_datetime,
    deliver,
    make_log_line,
    rows,
    make_vectors_df,
)

N_USERS, N_PRODUCTS, N_TASTES = 250, 4_000, 10
FAST_RETRAIN_SETTINGS = RetrainSettings(FactorSettings(n_factors=2, n_iterations=1))


@pytest.fixture
def small_workers(monkeypatch):
    """Fail any task that loads nearly all 100,000 interactions from :func:`make_long_user_histories` at once."""
    original_rank_tile = matching.rank_tile

    def rank_tile_with_row_limit(tile, decimals):
        if len(tile) > 85_000:
            raise MemoryError(f"{len(tile)} rows at once")
        return original_rank_tile(tile, decimals)

    monkeypatch.setattr(matching, "rank_tile", rank_tile_with_row_limit)


def make_long_user_histories(spark):
    """Generate synthetic events in which each user views every tenth product, in ascending order."""
    pairs_df = spark.range(N_USERS * N_PRODUCTS).selectExpr(
        f"id div {N_PRODUCTS} AS u", f"id % {N_PRODUCTS} AS p"
    )
    return pairs_df.filter(f"u % {N_TASTES} = p % {N_TASTES}").selectExpr(
        "concat(u, '_', p) AS row_key",
        "string(u) AS u_id",
        "string(p) AS p_id",
        "'ctx' AS c_id",
        "timestamp_seconds(p) AS loaded_at",
    )


def assert_three_unseen_per_user(spark, output_dir):
    lines = rows(
        retraining.result_lines(spark, output_dir)
        .filter("result_set = 'reco'")
        .select("subject", "recommended")
    )
    assert sorted(int(user) for user, _ in lines) == list(range(N_USERS))
    for user, recommended in lines:
        assert (
            len(
                {
                    code
                    for code in recommended.split(",")
                    if (int(code) - int(user)) % N_TASTES
                }
            )
            == 3
        )


@pytest.mark.parametrize(("key", "batch_size"), [(int, 1), (int, 50), (str, 7)])
def test_chunked_ranking_is_exact_across_batch_boundaries(
    spark, monkeypatch, key, batch_size
):
    monkeypatch.setattr(kernels, "_ROWS_PER_PORTION", 10)
    spark = spark.newSession()
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    rng = np.random.default_rng(1)
    queries = {key(i): rng.normal(size=3) for i in range(20, -20, -1)}
    items = {f"i{i}": rng.normal(size=3) for i in range(30)}
    seen_fractions = dict(zip(queries, [0, 0.1, 0.5, 0.95, 1] * 8))
    seen = {
        query: {item for item in items if rng.random() < seen_fractions[query]}
        for query in queries
    }
    matches_df = matching.exact_top_k(
        make_vectors_df(spark, "query", queries).withColumn("depth", F.lit(3)),
        make_vectors_df(spark, "item", items),
        spark.createDataFrame(
            [(query, item) for query in seen for item in seen[query]], ["query", "item"]
        ),
        tile=matching.TileLimits(queries=16, items=100),
    )
    expected = {
        query: BruteForceIndex(items).best(vector, 3, seen[query]).items()
        for query, vector in queries.items()
    }
    assert_same_rows(
        matches_df,
        [
            (query, rank, *match)
            for query in expected
            for rank, match in enumerate(expected[query], 1)
        ],
    )


def test_retraining_ranks_users_in_chunks(spark, small_workers, tmp_path):
    retraining.retrain(
        make_long_user_histories(spark), str(tmp_path), FAST_RETRAIN_SETTINGS
    )
    assert_three_unseen_per_user(spark, str(tmp_path))


def make_id_scored_model(spark):
    """Build a model in which each product's score equals its numeric ID."""
    return FactorModel(
        spark.range(N_USERS).selectExpr("id AS user_id", "array(1D) AS features"),
        spark.range(N_PRODUCTS).selectExpr(
            "string(id) AS product", "array(double(id)) AS features"
        ),
    )


def test_holdout_ranks_users_in_chunks(spark, small_workers):
    holdout = Holdout(make_long_user_histories(spark))
    outcomes_df = holdout.outcomes(holdout.recommend(make_id_scored_model(spark), 3))
    top_products = [str(N_PRODUCTS - rank) for rank in (1, 2, 3)]
    latest_by_user = {
        user: str(N_PRODUCTS - N_TASTES + user % N_TASTES) for user in range(N_USERS)
    }
    assert_same_rows(
        outcomes_df,
        [
            (user, code, top_products, code in top_products)
            for user, code in latest_by_user.items()
        ],
    )


def expected_top_unseen(user):
    return [
        product
        for product in reversed(range(N_PRODUCTS))
        if (product - user) % N_TASTES
    ][:3]


def test_viewed_and_carted_products_are_excluded_in_chunks(spark, small_workers):
    views_df, carts_df = (
        make_long_user_histories(spark).filter(f"int(p_id) % 3 != {remainder}")
        for remainder in (0, 1)
    )
    ranking_df = rank_products(
        make_id_scored_model(spark),
        3,
        distinct_interactions(views_df.unionByName(carts_df)),
    )
    expected_ranks = (
        (user, *entry)
        for user in range(N_USERS)
        for entry in enumerate(expected_top_unseen(user), 1)
    )
    assert_same_rows(
        ranking_df,
        [
            (user, rank, str(product), float(product))
            for user, rank, product in expected_ranks
        ],
    )


def test_write_recommendations_ranks_users_in_chunks(spark, small_workers, tmp_path):
    files = ResultFiles(spark, str(tmp_path))
    retraining.write_recommendations(
        make_id_scored_model(spark),
        distinct_interactions(make_long_user_histories(spark)),
        files,
    )
    written_df = files.read_recommendations().select("user_id", "products")
    assert_same_rows(
        written_df,
        [(user, list(map(str, expected_top_unseen(user)))) for user in range(N_USERS)],
    )


def test_nightly_run_ranks_users_in_chunks(spark, small_workers, tmp_path):
    lines = (
        make_log_line(user, product)
        for user, product in rows(
            make_long_user_histories(spark).select("u_id", "p_id")
        )
    )
    deliver(tmp_path / "log" / "events.tsv", lines, day_to_datetime(1))
    log_dir, tables_dir, output_dir, archive_dir = (
        str(tmp_path / name) for name in ("log", "tables", "output", "archive")
    )
    retraining.nightly(
        spark, log_dir, tables_dir, output_dir, archive_dir, FAST_RETRAIN_SETTINGS
    )
    assert_three_unseen_per_user(spark, output_dir)
