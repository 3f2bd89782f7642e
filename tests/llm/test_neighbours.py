"""Test k-means tree nearest-neighbour search against a brute-force reference."""

import math

import numpy as np
import pytest

from aislewise.llm import neighbours, queries
from aislewise.llm.kmeans_tree import build_tree
from aislewise.llm.neighbours import (
    SearchSettings,
    build_index,
    calibrate,
    nearest_neighbours,
    search,
)
from tests.llm.corpora import with_conflicting_columns
from tests.support import get_recorded_data_dir

VECTOR_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def brute_force_neighbours(rows, query_ids, k):
    ids = np.array([row[0] for row in rows])
    vectors = np.array([row[1] for row in rows], np.float32).astype(float)
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[ids == query_id], axis=1)[:, -1]
        ranked_indices = [
            idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id
        ]
        yield from (
            (query_id, rank, ids[idx], scores[idx])
            for rank, idx in enumerate(ranked_indices[:k], 1)
        )


def recall(actual, expected):
    ground_truth = {
        (query_id, vec_id, score) for query_id, _, vec_id, score in expected
    }
    return len(
        ground_truth
        & {(query_id, vec_id, score) for query_id, _, vec_id, score in actual}
    ) / len(ground_truth)


def make_clustered_vectors(n, seed=0):
    rng = np.random.default_rng(seed)
    points = (
        rng.normal(size=(40, 16))[rng.integers(40, size=n)]
        + rng.normal(size=(n, 16)) / 4
    )
    return list(
        enumerate((points * rng.uniform(0.5, 2, (n, 1))).astype(np.float32).tolist())
    )


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_recall_on_recorded_embeddings(spark, scale):
    rows = queries.read_corpus_table(
        spark, get_recorded_data_dir(scale), "embeddings"
    ).collect()
    actual = sorted(
        queries.nearest_embeddings(spark, get_recorded_data_dir(scale)).collect()
    )
    expected = sorted(
        brute_force_neighbours(
            rows, [row.vec_id for row in rows if row.vec_id % 20 == 0], 20
        )
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    assert recall(actual, expected) >= 0.95


def test_calibration_generalises_to_held_out_queries_and_skips_most_leaves(spark):
    rows = make_clustered_vectors(6000)
    settings = SearchSettings(sample_size=2000, branching=8, n_probes=100)
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    index = build_index(vectors_df, settings)
    queries_df = vectors_df.filter("vec_id % 10 = 0")
    assert index.leaf_sizes.sum() == 6000
    n_visits = calibrate(index, vectors_df.filter("vec_id % 10 = 1"), 10, settings)
    assert n_visits < index.tree.n_leaves / 5
    assert (
        recall(
            search(index, queries_df, 10, n_visits).collect(),
            brute_force_neighbours(rows, range(0, 6000, 10), 10),
        )
        >= 0.9
    )


def test_exhaustive_search_matches_brute_force_with_sharded_duplicate_vectors(spark):
    rows = [
        (vec_id, [3.1] * 16 if vec_id % 3 == 0 else vector)
        for vec_id, vector in make_clustered_vectors(600)
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    settings = SearchSettings(rows_per_shard=40, queries_per_task=25)
    index = build_index(vectors_df, settings)
    pruned_index = neighbours.prune_duplicate_vectors(index, 5)
    assert pruned_index.leaf_sizes.sum() == 400 + 6
    for search_index in (index, pruned_index):
        result_df = search(
            search_index,
            vectors_df.filter("vec_id < 60"),
            5,
            index.tree.n_leaves,
            settings,
        )
        assert sorted(map(tuple, result_df.collect())) == list(
            brute_force_neighbours(rows, range(60), 5)
        )


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [-1.0, 0.0]),
        (3, [0.0, 2.0]),
        (4, [0.0, 2.0]),
        (-5, [3e38, 1e-38]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (3, [9.0, 9.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(rows, VECTOR_SCHEMA), "leaf", "score", "query_id"
    )
    result_df = nearest_neighbours(vectors_df, vectors_df, 20)
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_neighbours(valid_rows, [1, 2, 3, 4, -5], 20)
    )


@pytest.mark.parametrize(
    ("rows", "asked"),
    [([], "true"), ([(1, [1.0])], "true"), (make_clustered_vectors(5), "false")],
)
def test_returns_empty_result_without_neighbours_or_queries(spark, rows, asked):
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA)
    result_df = nearest_neighbours(vectors_df, vectors_df.filter(asked), 3)
    assert result_df.collect() == []
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]


def test_best_bins_first_visits_each_leaf_of_deep_tree_once():
    points = np.array([vector for _, vector in make_clustered_vectors(500)])
    tree = build_tree(points, branching=3, leaf_size=5)
    assert not any(isinstance(child, int) for child in tree.children)
    assert sorted(tree.best_bins_first(points[0])) == list(range(tree.n_leaves))
