"""Approximate top-k search: each query is scored only against its cluster's shortlist of candidates.

Queries are clustered with spherical k-means. A cluster's shortlist holds the items whose dot product with
its centroid meets a cutoff. The cutoff is calibrated by running an exact search on a sample of queries
and choosing the value that achieves the target recall. Queries that get too few results from their
shortlist fall back to exact search.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.hashing import hash_uniform
from aislewise.functions.kernels import to_lists, to_matrix
from aislewise.operators.matching import exact_top_k, top_k_within_groups
from aislewise.runtime.scratch import materialize, materialize_measured
from aislewise.runtime.session import run_concurrently

_KMEANS_ITERATIONS = 3


def approximate_top_k(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame,
    depth: int,
    recall: float = 0.95,
    sample_fraction: float = 0.03,
) -> DataFrame:
    """Return ``(query, rank, item, score)`` with exact scores, covering about ``recall`` of the true top k.

    An exact search on ``sample_fraction`` of the queries is used to calibrate the cutoff.
    """
    spark = queries.sparkSession
    queries = queries.select("query", "features", F.lit(depth).alias("depth"))
    n_queries, n_items = run_concurrently(spark, [queries.count, items.count])
    nonzero_queries = queries.filter(F.exists("features", lambda x: x != 0))
    # Every query is scored against all centroids, so there must be far fewer centroids than items.
    initial_centroids = (
        nonzero_queries.orderBy(F.xxhash64("query"))
        .limit(math.isqrt(min(n_queries, 4 * n_items)))
        .toArrow()
    )
    if not len(initial_centroids):
        return exact_top_k(queries, items, excluded)

    def cluster_queries() -> tuple[np.ndarray, DataFrame]:
        centroids = _fit_spherical_kmeans(
            nonzero_queries, to_matrix(initial_centroids["features"])
        )
        return centroids, materialize(
            queries.withColumn("group", _nearest_centre(centroids))
        )

    def compute_ground_truth() -> tuple[DataFrame, dict[str, int]]:
        sample = nonzero_queries.filter(hash_uniform("query") < sample_fraction)
        return materialize_measured(
            exact_top_k(sample, items, excluded), n=F.count_if(F.col("rank") == 1)
        )

    (centroids, clustered), (ground_truth, sample_metrics) = run_concurrently(
        spark, [cluster_queries, compute_ground_truth]
    )
    true_matches = ground_truth.join(clustered.select("query", "group"), "query").join(
        items, "item"
    )
    cutoff = _estimate_affinity_cutoff(
        true_matches, sample_metrics["n"], centroids, recall
    )
    shortlists = materialize(
        items.withColumn("group", F.explode(_candidate_clusters(centroids, cutoff)))
    )

    cluster_counts = run_concurrently(
        spark, [df.groupBy("group").count().collect for df in (clustered, shortlists)]
    )
    query_counts, item_counts = map(dict, cluster_counts)
    sizes = [
        (query_counts.get(cluster, 0), item_counts.get(cluster, 0))
        for cluster in range(len(centroids))
    ]
    is_last_rank = F.col("rank") == depth
    matches = top_k_within_groups(clustered, shortlists, excluded, sizes, depth)
    results, result_metrics = materialize_measured(matches, n=F.count_if(is_last_rank))
    if result_metrics["n"] == n_queries:
        return results
    fallback_queries = materialize(
        queries.join(results.filter(is_last_rank), "query", "left_anti")
    )
    return results.join(fallback_queries, "query", "left_anti").unionByName(
        exact_top_k(fallback_queries, items, excluded)
    )


def _fit_spherical_kmeans(queries: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Fit spherical k-means on the query vectors, which must be nonzero. Each task emits one sum per centroid."""
    centroids = centroids / np.linalg.norm(centroids, axis=1, keepdims=True)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(centroids)
        for batch in batches:
            vectors = to_matrix(batch["features"])
            unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
            np.add.at(sums, (unit_vectors @ centroids.T).argmax(axis=1), unit_vectors)
        yield pa.record_batch({"sums": to_lists(sums[None])})

    for _ in range(_KMEANS_ITERATIONS):
        partial_sums = queries.select("features").mapInArrow(
            compute_partial_sums, "sums ARRAY<DOUBLE>"
        )
        flat_totals = (
            partial_sums.select(F.posexplode("sums"))
            .groupBy("pos")
            .sum("col")
            .toArrow()
            .sort_by("pos")
        )
        totals = flat_totals.column(1).to_numpy().reshape(centroids.shape)
        norms = np.linalg.norm(totals, axis=1, keepdims=True)
        centroids = np.divide(totals, norms, out=centroids.copy(), where=norms > 0)
    return centroids


def _estimate_affinity_cutoff(
    true_matches: DataFrame, n_samples: int, centroids: np.ndarray, recall: float
) -> float:
    """Estimate the item-centroid affinity cutoff that retains ``recall`` of true matches, plus one standard error."""

    @F.arrow_udf("double")
    def affinity_udf(features: pa.Array, cluster_ids: pa.Array) -> pa.Array:
        return pa.array(
            (to_matrix(features) * centroids[cluster_ids.to_numpy()]).sum(axis=1)
        )

    max_miss_rate = (
        1 - recall - math.sqrt(recall * (1 - recall) / n_samples) if n_samples else 0
    )
    if max_miss_rate <= 0:
        return -math.inf
    return (
        true_matches.agg(
            F.percentile_approx(affinity_udf("features", "group"), max_miss_rate)
        ).first()[0]
        - 1e-9
    )


def _candidate_clusters(centroids: np.ndarray, cutoff: float) -> Column:
    @F.arrow_udf("array<int>")
    def candidate_clusters_udf(features: pa.Array) -> pa.Array:
        row_indices, cluster_ids = np.nonzero(
            to_matrix(features) @ centroids.T >= cutoff
        )
        offsets = np.searchsorted(row_indices, np.arange(len(features) + 1))
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), cluster_ids.astype(np.int32)
        )

    return candidate_clusters_udf("features")


def _nearest_centre(centroids: np.ndarray) -> Column:
    @F.arrow_udf("int")
    def nearest_centroid_udf(features: pa.Array) -> pa.Array:
        return pa.array((to_matrix(features) @ centroids.T).argmax(axis=1), pa.int32())

    return nearest_centroid_udf("features")
