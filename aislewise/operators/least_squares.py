"""Least-squares steps that support what MLlib's ALS does not: warm starts and heavily skewed keys.

Users are hash-partitioned into blocks of bounded size. Each iteration is one Spark plan with two grouped steps:

1. A user block receives the vectors of its products, solves for its users in batches, and aggregates their vectors
   into bounded-size sufficient statistics per product. User vectors, by far the larger side, are never shuffled.
2. A product block merges the statistics from all user blocks and solves for its products. It records which blocks
   contributed to each product, so the new vector is routed back to only those blocks, without a join.

An iteration shuffles only product vectors and statistics, never the interactions (``links``).
A popular product costs one small matrix per user block, and with very many blocks those matrices are
merged in a two-level aggregation. The products of a heavy user, such as a crawler, are split across blocks;
these split users are solved first, from their aggregated partial statistics.
"""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.evidence import (
    GLOBAL_STATS_ID,
    STATS_COLUMNS,
    STATS_SCHEMA,
    STATS_WITH_SENDERS_COLUMNS,
    Evidence,
    compute_product_stats,
    compute_user_stats,
    merge_stats_with_senders,
    iter_basket_batches,
    random_unit_vectors,
    max_unaggregated_rows,
    with_sender_block,
)
from aislewise.functions.hashing import hash_bucket
from aislewise.functions.kernels import release_freed_memory, to_lists, to_matrix
from aislewise.operators.placement import repartition_and_group, repartition_evenly
from aislewise.runtime.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)

# Small inputs use smaller blocks, down to this size, to keep all cores busy.
_MIN_LINKS_PER_BLOCK = 25_000

# A block whose statistics stay small may hold up to this multiple of the target number of links.
_MAX_BLOCK_GROWTH = 4

# Statistics budget for a user block, in doubles per link of the target block size: 64 MB by default.
_STATS_VALUES_PER_LINK = 8

_VECTOR_SCHEMA = "id BIGINT, features ARRAY<DOUBLE>"
_USER_SCHEMA = f"{_VECTOR_SCHEMA}, n_links BIGINT"


@dataclass(frozen=True)
class BlockLimits:
    """Target ``links`` per block and maximum ``fan_in`` when merging blocks. These affect performance only.

    ``core_share`` is the fraction of cores the blocks should use, so that concurrent fits can share the cluster.
    """

    links: int = 1_000_000
    fan_in: int = 256
    core_share: float = 1.0

    @property
    def vectors(self) -> int:
        """Maximum number of vectors or statistics rows per task; each needs far more memory than a link."""
        return max(1, self.links // 8)

    def user_block_rows(self, n_factors: int) -> int:
        """Return how many statistics rows a user block may emit before it must shrink below the target size."""
        return max(1, _STATS_VALUES_PER_LINK * self.links // (n_factors + 1))


def gram_matrix(vectors: DataFrame) -> np.ndarray:
    """Sum each ``features`` vector's outer product with itself. Empty input gives an empty matrix."""

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch["features"])
            yield pa.record_batch({"sums": to_lists((matrix.T @ matrix)[None])})

    partial_grams = vectors.select("features").mapInArrow(
        compute_partial_grams, "sums ARRAY<DOUBLE>"
    )
    entries = sorted(
        partial_grams.select(F.posexplode("sums"))
        .groupBy("pos")
        .agg(F.sum("col"))
        .collect()
    )
    n_factors = math.isqrt(len(entries))
    return np.array([value for _, value in entries]).reshape(n_factors, n_factors)


@dataclass(frozen=True)
class ProductSide:
    """Materialized product vectors ``(id, features)`` and their Gram matrix.

    When ``solved_for`` is set, the ``senders`` column lists which of those user blocks need each vector.
    """

    vectors: DataFrame
    gram: np.ndarray
    solved_for: "UserBlocks | None" = None

    @classmethod
    def of(cls, vectors: DataFrame) -> "ProductSide":
        materialized = materialize(vectors)
        return cls(materialized, gram_matrix(materialized))


def _min_user_blocks(
    links: DataFrame,
    n_links: int,
    default_blocks: int,
    cores: int,
    n_factors: int,
    limits: BlockLimits,
) -> int:
    """Return the smallest user block count within the limits, as each block shuffles a matrix per popular product.

    That cost recurs every iteration. A link to a rare product costs its block a vector and a statistics row,
    so long-tailed data needs more than ``default_blocks``.
    """
    max_rows = limits.user_block_rows(n_factors)
    max_blocks = max(default_blocks, math.ceil(n_links / max_rows))
    core_aligned_counts = {
        cores * math.ceil(default_blocks / growth / cores)
        for growth in range(2, _MAX_BLOCK_GROWTH + 1)
    }
    row_limits = {
        n_blocks: min(max_rows, limits.vectors)
        for n_blocks in sorted(core_aligned_counts)
        if n_blocks < default_blocks
    }
    row_limits |= dict.fromkeys(
        range(default_blocks, max_blocks, default_blocks), max_rows
    )
    if not row_limits:
        return max_blocks
    estimate_exprs = (
        F.sum(
            F.least(F.col("count") / n_blocks, F.lit(max_unaggregated_rows(n_factors)))
        )
        for n_blocks in row_limits
    )
    row_estimates = links.groupBy("product_id").count().agg(*estimate_exprs).first()
    return next(
        (
            n_blocks
            for n_blocks, n_rows in zip(row_limits, row_estimates)
            if n_rows <= row_limits[n_blocks]
        ),
        max_blocks,
    )


class UserBlocks:
    """``n_links`` rows of ``(user_id, product_id)``, partitioned into blocks once and reused across iterations."""

    def __init__(
        self,
        links: DataFrame,
        n_links: int,
        n_factors: int,
        regularization: float,
        limits: BlockLimits = BlockLimits(),
    ):
        cores = math.ceil(
            links.sparkSession.sparkContext.defaultParallelism * limits.core_share
        )

        def get_block_count(n_rows: int, max_rows: int) -> int:
            return max(
                1,
                math.ceil(n_rows / max_rows),
                min(cores, n_rows // _MIN_LINKS_PER_BLOCK),
            )

        self._n_factors = n_factors
        self._regularization = regularization
        self._fan_in = limits.fan_in
        default_blocks = get_block_count(n_links, limits.links)
        self._n_user_blocks = _min_user_blocks(
            links, n_links, default_blocks, cores, n_factors, limits
        )

        split_size = limits.vectors
        basket_sizes = links.groupBy("user_id").agg(F.count("*").alias("whole_size"))
        self._split_users, self._n_split_users = materialize_counted(
            basket_sizes.filter(F.col("whole_size") > split_size)
        )
        salt = hash_bucket(F.ceil(F.col("whole_size") / split_size), "product_id")
        baskets, n_baskets = materialize_counted(
            links.join(self._split_users, "user_id", "left")
            .groupBy(F.col("user_id").alias("id"), "whole_size", salt.alias("part"))
            .agg(F.collect_list("product_id").alias("products"))
            .withColumn("block", hash_bucket(self._n_user_blocks, "id", "part"))
            .drop("part")
        )
        self._baskets = repartition_evenly(
            baskets, "block", self._n_user_blocks
        ).sortWithinPartitions("block")
        self._n_passes = max(
            1, math.ceil(n_baskets / self._n_user_blocks / limits.vectors)
        )
        routes = (
            baskets.select("block", F.explode("products").alias("id"))
            .groupBy("block", "id")
            .count()
        )
        stats_row_count = F.sum(
            F.least("count", F.lit(max_unaggregated_rows(n_factors)))
        )
        self._routes, metrics = materialize_measured(
            routes, evidence_rows=stats_row_count
        )
        self._n_product_blocks = get_block_count(
            metrics["evidence_rows"] or 0, limits.vectors
        )

    @contextmanager
    def held_in_place(self) -> Iterator[None]:
        """Cache each block on the executor that solves it. Lost blocks are recomputed from the materialized table."""
        self._baskets.persist()
        try:
            yield
        finally:
            self._baskets.unpersist()

    def solve_users(self, products: ProductSide) -> DataFrame:
        """Solve for every user's vector with the product vectors fixed, returning ``(id, features, n_links)``."""
        gram = products.gram
        regularization = self._regularization

        def solve(baskets: pa.Table, vectors: pa.Table) -> pa.Table:
            schema = pa.schema(
                {
                    "id": pa.int64(),
                    "features": pa.list_(pa.float64()),
                    "n_links": pa.int64(),
                }
            )
            batches = (
                pa.record_batch(
                    [
                        stats.ids,
                        to_lists(stats.solve(gram, regularization)),
                        stats.sizes,
                    ],
                    schema=schema,
                )
                for _, stats in compute_user_stats(baskets, vectors)
            )
            return pa.Table.from_batches(batches, schema)

        # A task returns all its vectors at once, so a block with many users is solved in several passes.
        unsplit = self._baskets.filter("whole_size IS NULL")
        pass_id = hash_bucket(self._n_passes, "block", "id")
        passes = (unsplit.filter(pass_id == i) for i in range(self._n_passes))
        solved = reduce(
            DataFrame.unionByName,
            (self._per_block(df, products, solve, _USER_SCHEMA) for df in passes),
        )
        if not self._n_split_users:
            return solved
        return solved.unionByName(
            self._solve_split_users(products).join(
                self._split_users.toDF("id", "n_links"), "id"
            )
        )

    def iterate(self, products: ProductSide) -> tuple[ProductSide, float]:
        """Solve for the users and then the products; return the new product vectors and the model's loss."""
        return self._solve_products(self._product_evidence(products))

    def first_products(self, seed: int) -> ProductSide:
        """Solve for the initial product vectors from random unit user vectors."""
        n_factors = self._n_factors

        def compute_initial_stats(baskets: pa.Table) -> pa.Table:
            user_batches = (
                (batch, random_unit_vectors(batch["id"].to_numpy(), n_factors, seed))
                for batch in iter_basket_batches(baskets)
            )
            return with_sender_block(
                compute_product_stats(baskets, user_batches, n_factors),
                baskets["block"][0].as_py(),
            )

        blocks = self._baskets.groupBy("block")
        return self._solve_products(
            blocks.applyInArrow(compute_initial_stats, STATS_WITH_SENDERS_COLUMNS)
        )[0]

    def _solve_products(self, evidence_rows: DataFrame) -> tuple[ProductSide, float]:
        n_factors = self._n_factors
        regularization = self._regularization
        n_blocks = self._n_product_blocks

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            merged, senders = merge_stats_with_senders(batches, n_factors)
            user_gram, stats = merged.split_off_first()
            if not len(stats.ids):
                return
            vectors = stats.solve(user_gram, regularization)
            # Store the block's loss and Gram matrix in its first row only.
            null_padding = [None] * (len(vectors) - 1)
            yield pa.record_batch(
                {
                    "id": stats.ids,
                    "features": to_lists(vectors),
                    "senders": senders[1:],
                    "loss": [stats.loss(vectors, regularization), *null_padding],
                    "gram": [(vectors.T @ vectors).ravel(), *null_padding],
                }
            )

        all_blocks = F.sequence(F.lit(0), F.lit(n_blocks - 1))
        product_block = F.array(hash_bucket(n_blocks, "id"))
        target_block = F.explode(
            F.when(F.col("id") == GLOBAL_STATS_ID, all_blocks).otherwise(product_block)
        )
        routed = self._premerged(evidence_rows).withColumn("block", target_block)
        schema = (
            f"{_VECTOR_SCHEMA}, senders ARRAY<INT>, loss DOUBLE, gram ARRAY<DOUBLE>"
        )
        solved = repartition_and_group(routed, "block", n_blocks).applyInArrow(
            solve, schema
        )
        # With few blocks, collect their Gram matrices as metrics during the write to save a job per iteration.
        if n_blocks <= self._fan_in:
            vectors, metrics = materialize_measured(
                solved, loss=F.sum("loss"), grams=F.collect_list("gram")
            )
            gram = np.reshape(metrics["grams"], (-1, n_factors, n_factors)).sum(axis=0)
        else:
            vectors, metrics = materialize_measured(solved, loss=F.sum("loss"))
            gram = gram_matrix(vectors)
        return ProductSide(vectors, gram, solved_for=self), metrics["loss"] or 0.0

    def _product_evidence(self, products: ProductSide) -> DataFrame:
        """Solve for each block's users and aggregate their vectors into per-product sufficient statistics."""
        gram = products.gram
        regularization = self._regularization

        def solve(
            baskets: pa.Table, vectors: pa.Table
        ) -> Iterator[tuple[pa.Table, np.ndarray]]:
            for batch, stats in compute_user_stats(baskets, vectors):
                user_vectors = stats.solve(gram, regularization)
                is_split = batch["whole_size"].is_valid().to_numpy()
                if is_split.any():
                    user_vectors[is_split] = to_matrix(batch["features"].drop_null())
                yield batch, user_vectors

        def solve_and_aggregate(baskets: pa.Table, vectors: pa.Table) -> pa.Table:
            return with_sender_block(
                compute_product_stats(baskets, solve(baskets, vectors), len(gram)),
                baskets["block"][0].as_py(),
            )

        baskets = self._baskets
        if self._n_split_users:
            baskets = baskets.join(self._solve_split_users(products), "id", "left")
        return self._per_block(
            baskets, products, solve_and_aggregate, STATS_WITH_SENDERS_COLUMNS
        )

    def _premerged(self, evidence: DataFrame) -> DataFrame:
        """Pre-aggregate each product's n matrices down to about sqrt(n) when the fan-in limit is exceeded."""
        if self._n_user_blocks <= self._fan_in:
            return evidence
        n_factors = self._n_factors
        n_salts = math.isqrt(self._n_user_blocks)
        n_blocks = max(self._n_product_blocks, n_salts)

        def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            merged, senders = merge_stats_with_senders(batches, n_factors)
            yield merged.condensed().append_column("senders", senders)

        # Each partition holds a fixed set of user blocks, so the salt is deterministic across task retries.
        salted = evidence.withColumn("team", F.spark_partition_id() % n_salts)
        routed = salted.withColumn("block", hash_bucket(n_blocks, "id", "team"))
        return repartition_and_group(routed, "block", n_blocks).applyInArrow(
            merge, STATS_WITH_SENDERS_COLUMNS
        )

    def _solve_split_users(self, products: ProductSide) -> DataFrame:
        gram = products.gram
        regularization = self._regularization

        def compute_partial_stats(baskets: pa.Table, vectors: pa.Table) -> pa.Table:
            batches = (
                stats.condensed() for _, stats in compute_user_stats(baskets, vectors)
            )
            return pa.Table.from_batches(batches, STATS_SCHEMA)

        def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            stats = Evidence.of_batches(batches, len(gram))
            yield pa.record_batch(
                {
                    "id": stats.ids,
                    "features": to_lists(stats.solve(gram, regularization)),
                }
            )

        partial_stats = self._per_block(
            self._baskets.filter("whole_size IS NOT NULL"),
            products,
            compute_partial_stats,
            STATS_COLUMNS,
        )
        return materialize(
            partial_stats.groupBy("id").applyInArrow(solve, _VECTOR_SCHEMA)
        )

    def _per_block(
        self,
        baskets: DataFrame,
        products: ProductSide,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``func`` to each block's baskets, cogrouped with the vectors of that block's products."""

        def process_block(baskets: pa.Table, vectors: pa.Table) -> pa.Table:
            result = func(baskets, vectors)
            release_freed_memory()
            return result

        if products.solved_for is self:
            routed = products.vectors.withColumn("block", F.explode("senders"))
        else:
            routed = self._routes.join(products.vectors, "id")
        vectors_by_block = repartition_and_group(
            routed.select("block", "id", "features"), "block", self._n_user_blocks
        )
        return (
            baskets.groupBy("block")
            .cogroup(vectors_by_block)
            .applyInArrow(process_block, schema)
        )
