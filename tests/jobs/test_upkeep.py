"""Tests that incrementally maintained results match a full recomputation."""

import random

import numpy as np
import pytest

from aislewise.operators.least_squares import UserBlocks
from aislewise.plans.rebuilds import SimilarListVersions
from aislewise.plans.refitting import refit
from aislewise.plans.upkeep import (
    FrequentPairState,
    AppendOnlyDictionary,
    PairCountStore,
    DailyViewerSketches,
)
from aislewise.runtime.filesystem import FileSystem
from aislewise.settings import FactorSettings
from aislewise.sources import tables
from aislewise.sources.models import ModelStore
from aislewise.sources.shop import REBUILD_REQUESTS_SCHEMA
from aislewise.sources.tables import read_output_table
from tests import brute_force
from tests.support import (
    Stop,
    assert_same_rows,
    day_to_datetime,
    make_interactions_df,
    rows,
    make_vectors_df,
)


def make_views(spark, *views):
    records = [
        (str(user), product, day_to_datetime(day)) for user, product, day in views
    ]
    return spark.createDataFrame(
        records, "u_id STRING, p_id STRING, loaded_at TIMESTAMP_NTZ"
    )


def test_assigned_dictionary_ids_are_stable(spark, tmp_path):
    dictionary = AppendOnlyDictionary(spark, str(tmp_path))
    dictionary.extend(make_views(spark, (1, "z", 0), (1, "m", 1)))
    for _ in range(2):
        dictionary.extend(
            make_views(spark, (2, "z", 2), (2, "a", 2), ("nobody", "b", 2))
        )
    assert_same_rows(
        dictionary.read(),
        [
            ("z", 0, day_to_datetime(0)),
            ("m", 1, day_to_datetime(1)),
            ("a", 2, day_to_datetime(2)),
        ],
    )


def test_reach_counts_distinct_users_across_days_and_replays(spark, tmp_path):
    views_df = spark.range(90_000).selectExpr(
        "string(id % 40000) AS u_id",
        "'hit' AS p_id",
        "timestamp_ntz'2025-03-01' + make_dt_interval(int(id / 30000)) AS loaded_at",
    )
    sketches = DailyViewerSketches(spark, str(tmp_path))
    for _ in range(2):
        sketches.add(views_df)
    reach = dict(
        rows(sketches.reach(day_to_datetime(2).date(), (1, 3)).drop("product"))
    )
    assert reach == pytest.approx({1: 30_000, 3: 40_000}, rel=0.03)
    assert max(len(sketch) for *_, sketch in rows(sketches.read())) < 20_000


def make_incremental_batches():
    """Yield three batches, each with the cumulative baskets before and after it. The third replays the second."""
    rng, baskets = random.Random(1), {}
    first, second = (
        {u: set(rng.sample("abcdefghijkl", rng.randint(1, 8))) for u in range(n)}
        for n in (20, 30)
    )
    first[-1], second[-1] = ({"a", *map(str, range(n))} for n in (400, 600))
    for batch in (first, second, second):
        previous_baskets, baskets = baskets, baskets | {
            user: products | baskets.get(user, set())
            for user, products in batch.items()
        }
        yield batch, previous_baskets, baskets


def test_incremental_pair_counts_match_full_recount_including_crawler(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_COMMITS", 2)
    store = PairCountStore(spark, str(tmp_path))
    for batch, *basket_snapshots in make_incremental_batches():
        before, after = map(brute_force.pair_counts, basket_snapshots)
        store.add(make_interactions_df(spark, batch))
        assert set(rows(store.last_growth())) == {
            (*pair, before[pair], after[pair]) for pair in after - before
        }
        raw_counts_df = spark.read.parquet(
            *(f"{commit.path}/counts" for commit in store.live_commits())
        )
        assert {
            (a, b): n
            for a, b, n in rows(raw_counts_df.groupBy("product_a", "product_b").sum())
        } == after


def test_frequent_pairs_for_batch_products_match_full_recount(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_COMMITS", 2)
    state = FrequentPairState(spark, str(tmp_path), support=0.006, max_basket=6)
    for batch, _, baskets in make_incremental_batches():
        threshold = 0.006 * brute_force.count_product_users(baskets).total()
        expected = [
            (*pair, n)
            for pair, n in brute_force.pair_counts(baskets).items()
            if n > threshold
        ]
        assert_same_rows(state.add(make_interactions_df(spark, batch)), expected)
    with pytest.raises(ValueError, match="higher support"):
        FrequentPairState(spark, str(tmp_path), support=0).add(
            make_interactions_df(spark, {1: "a"})
        )


def test_interrupted_rebuild_does_not_expose_partial_version(
    spark, tmp_path, monkeypatch
):
    views_df = make_views(
        spark,
        (1, "a", 0),
        (1, "b", 0),
        (2, "a", 2),
        (2, "c", 2),
        (3, "a", 2),
        (3, "c", 2),
    )
    requests = [
        (1, day_to_datetime(1), None, None),
        (2, day_to_datetime(2), 1, 0.0),
        (3, day_to_datetime(2), 0, None),
        (4, day_to_datetime(2), 3, 1.5),
    ]
    requests_df = spark.createDataFrame(requests, REBUILD_REQUESTS_SCHEMA)
    versions = SimilarListVersions(spark, str(tmp_path))
    original_write_text = FileSystem.write_text

    def fail_before_second_commit(fs, path, text):
        if '"request_id": 2' in text:
            raise Stop
        original_write_text(fs, path, text)

    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(FileSystem, "write_text", fail_before_second_commit)
        versions.rebuild(requests_df, views_df)
    first_version_rows = [(1, "a", 0, ["b"]), (1, "b", 0, ["a"])]
    assert_same_rows(versions.read("lists"), first_version_rows)

    versions.rebuild(requests_df, views_df)
    assert [
        (request.request_id, version.number)
        for request, version in versions.finished().items()
    ] == [(1, 1), (2, 2)]
    assert_same_rows(
        versions.read("lists"),
        [
            *first_version_rows,
            (2, "a", 0, ["c"]),
            (2, "b", 0, ["a"]),
            (2, "c", 0, ["a"]),
        ],
    )
    rejected_df = read_output_table(spark, f"{tmp_path}/rejected_calls").select(
        "request_id", "reason"
    )
    assert_same_rows(
        rejected_df, [(3, "max_sims_below_1"), (4, "pair_support_outside_0_1")]
    )


def test_interrupted_refit_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    baskets = {1: set("ab"), 2: set("abc"), 3: set("a"), 4: set("bd"), 5: set("ac")}
    initial_vectors = {"a": [0.5, 0.1], "b": [-0.2, 0.4], "c": [0.3, 0.3]}
    inputs = make_interactions_df(spark, baskets), make_vectors_df(
        spark, "product", initial_vectors
    )
    original_iterate = UserBlocks.iterate
    attempts = []

    def fail_on_third_iteration(blocks, products):
        attempts.append(products)
        if len(attempts) == 3:
            raise Stop
        return original_iterate(blocks, products)

    monkeypatch.setattr(UserBlocks, "iterate", fail_on_third_iteration)
    settings = FactorSettings(n_factors=2, n_iterations=3)
    with pytest.raises(Stop):
        refit(*inputs, str(tmp_path), settings, save_every=2)
    losses = refit(*inputs, str(tmp_path), settings, save_every=2)
    assert (len(attempts), len(losses)) == (4, 3)

    product_vectors = initial_vectors | {"d": [0.0, 0.0]}
    for loss in losses:
        user_vectors, product_vectors = brute_force.iterate(baskets, product_vectors)
        assert loss == pytest.approx(
            brute_force.loss(baskets, user_vectors, product_vectors), rel=1e-10
        )
    saved_vectors = dict(
        rows(
            ModelStore(spark, f"{tmp_path}/model")
            .load()
            .users.select("user_id", "features")
        )
    )
    np.testing.assert_allclose(
        [saved_vectors[user] for user in user_vectors],
        list(user_vectors.values()),
        rtol=1e-6,
    )
