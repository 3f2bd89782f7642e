"""Approximate maximum inner product search using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. Each query visits leaves in
priority queue order. The number of visits is calibrated by increasing it on a sample of the queries until
they reach the target recall.

Rows are laid out in leaf order and divided into equal-sized *shards*, which splits oversized leaves. Each query
is routed once to every shard containing one of its leaves, and a shard with many queries gets multiple tasks.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.hashing import hash_bucket
from aislewise.functions.kernels import to_matrix
from aislewise.llm.buffers import sizes_to_offsets, concat_ranges
from aislewise.llm.documents import sample_by_hash
from aislewise.llm.kmeans_tree import (
    Branch,
    TopKAccumulator,
    top_k_candidates,
    build_tree,
)
from aislewise.operators.joins import skew_join
from aislewise.operators.ranking import top_n_per_group
from aislewise.runtime.scratch import materialize

log = logging.getLogger(__name__)

# A leaf is oversized if its row count exceeds this multiple of the mean.
_OVERSIZED_LEAF_THRESHOLD = 8

_QUERIES_PER_BATCH = 256
_MATCHES = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class SearchSettings:
    """Tree parameters, target recall and per-task size limits.

    The tree is fitted on at most ``sample_size`` rows, with up to roughly ``leaf_size`` sampled rows per leaf.
    Calibration runs a brute-force search for at most ``n_probes`` queries. ``rows_per_shard`` and
    ``queries_per_task`` do not affect the results.
    """

    recall: float = 0.95
    sample_size: int = 32_768
    branching: int = 64
    leaf_size: int = 24
    n_probes: int = 256
    rows_per_shard: int = 65_536
    queries_per_task: int = 4096


@dataclass(frozen=True)
class VectorIndex:
    """A k-means tree, its row count per leaf, and the indexed ``(vec_id, embedding, leaf)`` rows."""

    tree: Branch
    leaf_sizes: np.ndarray
    rows: DataFrame

    @property
    def dimension(self) -> int:
        return self.tree.centres.shape[1]


def select_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``(vec_id, embedding)`` for rows with a non-null id and a finite, non-zero vector.

    Deduplicates by id, keeping the smallest vector. Vectors are only shuffled if there are duplicate ids.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    vectors = df.filter(is_valid).select(F.col("vec_id").cast("long"), "embedding")
    if (
        df.select("vec_id")
        .dropna()
        .groupBy("vec_id")
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        return vectors
    return materialize(
        vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def build_index(
    corpus: DataFrame, settings: SearchSettings = SearchSettings()
) -> VectorIndex | None:
    """Index the valid vectors of the most common dimension, or return ``None`` if there are none.

    See :func:`select_valid_vectors` for the validation rules.
    """
    vectors = select_valid_vectors(corpus)
    dimension_counts = vectors.groupBy(F.size("embedding").alias("dimension")).count()
    most_common = dimension_counts.orderBy(F.desc("count"), "dimension").first()
    if most_common is None:
        return None
    vectors = vectors.filter(F.size("embedding") == most_common["dimension"])
    sample = sample_by_hash(vectors, "vec_id", settings.sample_size).toArrow()
    tree = build_tree(
        to_matrix(sample["embedding"]), settings.branching, settings.leaf_size
    )

    @F.arrow_udf("int")
    def assign_leaf(embeddings: pa.Array) -> pa.Array:
        return pa.array(tree.leaves_of(to_matrix(embeddings)))

    return _make_index(
        tree, materialize(vectors.withColumn("leaf", assign_leaf("embedding")))
    )


def _make_index(tree: Branch, indexed_rows: DataFrame) -> VectorIndex:
    counts = indexed_rows.groupBy("leaf").count().toArrow()
    leaf_sizes = np.zeros(tree.n_leaves, np.int64)
    leaf_sizes[counts["leaf"].to_numpy()] = counts["count"].to_numpy()
    return VectorIndex(tree, leaf_sizes, indexed_rows)


def prune_duplicate_vectors(index: VectorIndex, k: int) -> VectorIndex:
    """Keep only the ``k + 1`` smallest ids among identical vectors, which preserves every query's top ``k``.

    Only oversized leaves are pruned. A heavily duplicated vector would otherwise fill many shards, and every
    nearby query would have to search all of them.
    """
    oversized_leaves = np.flatnonzero(
        index.leaf_sizes > _OVERSIZED_LEAF_THRESHOLD * index.leaf_sizes.mean()
    ).tolist()
    if not oversized_leaves:
        return index
    is_oversized = F.col("leaf").isin(oversized_leaves)
    pruned = materialize(
        top_n_per_group(
            index.rows.filter(is_oversized), "embedding", ["vec_id"], k + 1
        ).drop("rank")
    )
    return _make_index(index.tree, index.rows.filter(~is_oversized).unionByName(pruned))


def _leaves_to_visit(
    root: Branch, query: np.ndarray, leaf_sizes: list[int], n_visits: int, k: int
) -> list[int]:
    """Return a query's top ``n_visits`` leaves, adding more until they contain ``k`` rows besides a self-match."""
    leaves, n_rows = [], 0
    for leaf in root.best_bins_first(query):
        if len(leaves) >= n_visits and n_rows > k:
            break
        leaves.append(leaf)
        n_rows += leaf_sizes[leaf]
    return leaves


def _routes(
    index: VectorIndex, queries: DataFrame, k: int, n_visits: int, shard_size: int
) -> DataFrame:
    """Return ``(query_id, query, shard, leaves)``, listing the leaves each query visits in each shard."""
    tree = index.tree
    leaf_sizes = index.leaf_sizes.tolist()
    offsets = sizes_to_offsets(index.leaf_sizes)
    first_shards = offsets[:-1] // shard_size
    n_shards = np.where(
        index.leaf_sizes > 0, (offsets[1:] - 1) // shard_size - first_shards + 1, 0
    )

    def route(batch: pa.RecordBatch) -> pa.RecordBatch:
        vectors = to_matrix(batch["query"])
        query_leaves = [
            sorted(_leaves_to_visit(tree, query, leaf_sizes, n_visits, k))
            for query in vectors
        ]
        leaves = np.concatenate(query_leaves)
        query_rows = np.repeat(
            np.repeat(np.arange(len(batch)), list(map(len, query_leaves))),
            n_shards[leaves],
        )
        shards = concat_ranges(first_shards[leaves], n_shards[leaves])
        starts = np.flatnonzero(
            np.diff(query_rows, prepend=-1) | np.diff(shards, prepend=-1)
        )
        leaf_ids = np.repeat(leaves, n_shards[leaves]).astype(np.int32)
        leaf_lists = pa.ListArray.from_arrays(
            np.append(starts, len(shards)).astype(np.int32), leaf_ids
        )
        routed = batch.take(query_rows[starts]).append_column(
            "shard", pa.array(shards[starts])
        )
        return routed.append_column("leaves", leaf_lists)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from (
                route(batch.slice(i, _QUERIES_PER_BATCH))
                for i in range(0, len(batch), _QUERIES_PER_BATCH)
            )

    renamed = queries.select(
        F.col("vec_id").alias("query_id"), F.col("embedding").alias("query")
    )
    return renamed.mapInArrow(
        route_batches, f"{renamed.schema.toDDL()}, shard BIGINT, leaves ARRAY<INT>"
    )


def _assign_shards(index: VectorIndex, shard_size: int) -> DataFrame:
    """Add a ``shard`` column to the indexed rows. The broadcast leaf table is bounded by the sample size."""
    sizes = index.leaf_sizes
    leaves = pa.table(
        {
            "leaf": np.arange(len(sizes), dtype=np.int32),
            "start": sizes_to_offsets(sizes)[:-1],
            "size": sizes,
        }
    )
    rows = index.rows.join(
        F.broadcast(index.rows.sparkSession.createDataFrame(leaves)), "leaf"
    )
    position = F.col("start") + F.pmod(F.xxhash64("vec_id"), F.col("size"))
    return rows.select(
        "vec_id", "embedding", "leaf", F.floor(position / shard_size).alias("shard")
    )


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_visits: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's top ``k`` in its first ``n_visits`` leaves.

    Queries must be valid vectors of the index's dimension, with unique ids. Visiting all leaves is equivalent
    to a brute-force search.
    """

    def search_tile(requests: pa.Table, shard: pa.Table) -> pa.Table:
        if not (len(requests) and len(shard)):
            return _MATCHES.empty_table()
        query_ids = requests["query_id"].to_numpy()
        vec_ids = shard["vec_id"].to_numpy()
        vectors = to_matrix(shard["embedding"])
        candidates = top_k_candidates(vec_ids, vectors, k)
        top_k = TopKAccumulator(
            query_ids,
            to_matrix(requests["query"]),
            vec_ids[candidates],
            vectors[candidates],
            k,
        )
        visits = (
            pc.list_parent_indices(requests["leaves"]).to_numpy(),
            pc.list_flatten(requests["leaves"]).to_numpy(),
        )
        top_k.search_leaves(*visits, shard["leaf"].to_numpy()[candidates])
        query_rows, candidate_rows, scores = top_k.settle()
        return pa.table(
            [query_ids[query_rows], vec_ids[candidates[candidate_rows]], scores],
            _MATCHES,
        )

    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    shard_size = min(
        settings.rows_per_shard, math.ceil(index.leaf_sizes.sum() / parallelism)
    )
    routes = materialize(_routes(index, queries, k, n_visits, shard_size))
    loads = materialize(
        routes.groupBy("shard").agg(
            F.ceil(F.count("*") / settings.queries_per_task).alias("n_tasks")
        )
    )
    requests = skew_join(routes, loads, ["shard"]).withColumn(
        "task", hash_bucket(F.col("n_tasks"), "query_id")
    )
    task_ids = F.explode(F.sequence(F.lit(0), F.col("n_tasks").cast("int") - 1))
    shards = skew_join(_assign_shards(index, shard_size), loads, ["shard"]).withColumn(
        "task", task_ids
    )
    tiles = (
        requests.drop("n_tasks")
        .groupBy("shard", "task")
        .cogroup(shards.drop("n_tasks").groupBy("shard", "task"))
    )
    matches = tiles.applyInArrow(
        search_tile, "query_id BIGINT, vec_id BIGINT, score DOUBLE"
    )
    top_matches = top_n_per_group(matches, "query_id", [F.desc("score"), "vec_id"], k)
    return top_matches.select("query_id", "rank", "vec_id", "score")


def calibrate(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> int:
    """Return the fewest leaf visits at which mean sample recall, minus two standard errors, meets the target."""
    root = index.tree
    sample_queries = materialize(sample_by_hash(queries, "vec_id", settings.n_probes))
    ground_truth = search(index, sample_queries, k, root.n_leaves, settings).select(
        "query_id", "vec_id"
    )
    match_leaves = (
        index.rows.join(F.broadcast(ground_truth), "vec_id")
        .groupBy("query_id", "vec_id")
        .agg(F.min("leaf"))
    )
    true_leaves = dict(
        match_leaves.groupBy("query_id").agg(F.collect_list("min(leaf)")).collect()
    )

    recalls = []
    for query_id, query in sample_queries.collect():
        if leaves := true_leaves.get(query_id):
            recall_gains = np.bincount(leaves, minlength=root.n_leaves) / len(leaves)
            recalls.append(
                np.cumsum(recall_gains[list(root.best_bins_first(np.array(query)))])
            )
    if len(recalls) < 2:
        return root.n_leaves
    lower_bounds = np.mean(recalls, axis=0) - 2 * np.std(
        recalls, axis=0, ddof=1
    ) / math.sqrt(len(recalls))
    n_visits = next(
        (n for n, recall in enumerate(lower_bounds, 1) if recall >= settings.recall),
        root.n_leaves,
    )
    log.info(
        "%d of %d leaves recall %.3f",
        n_visits,
        root.n_leaves,
        np.mean(recalls, axis=0)[n_visits - 1],
    )
    return n_visits


def nearest_neighbours(
    corpus: DataFrame,
    queries: DataFrame,
    k: int,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, score)`` for each query's ``k`` approximate nearest neighbours.

    Both inputs need ``(vec_id, embedding)``; other columns are ignored. A query never matches its own id. The
    score is the double-precision inner product, with ties broken by the smaller id. Only valid vectors (see
    :func:`select_valid_vectors`) of the corpus's most common dimension are used. If there are none, the result
    is empty.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    index = build_index(corpus, settings)
    if index is None:
        return corpus.sparkSession.createDataFrame(
            [], "query_id BIGINT, rank INT, vec_id BIGINT, score DOUBLE"
        )
    index = prune_duplicate_vectors(index, k)
    queries = materialize(
        select_valid_vectors(queries).filter(F.size("embedding") == index.dimension)
    )
    return search(index, queries, k, calibrate(index, queries, k, settings), settings)
