"""Exact top-k maximum inner product search: products for each user, or users for each product.

Only (query, item) pairs in a tile's top k become rows. Queries are partitioned into blocks and items into
shards, both of bounded size; a task multiplies one block by one shard (a tile) and keeps each query's top k.
Exclusions are routed directly to their tile, so no user's history is gathered in one place, and no vector
is collected or broadcast. A task reads its queries and their exclusions in chunks, so its memory usage
does not grow with history length.

A large item set is searched in tiers of decreasing vector norm. A dot product cannot exceed the product of
the norms, so a query terminates early once no remaining item could enter its top k. Norms are computed in
the basis that whitens the queries, where an item has a small norm if few queries score it highly. In a trained
model that covers the whole long tail, crawled or not, so most users skip it. The remaining users are often
alike, such as those who viewed only the best-seller; queries with identical vectors are deduplicated per tier.

Schemas: queries are ``(query, features, depth)``, items ``(item, features)``, exclusions ``(query, item)``.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.hashing import hash_bucket
from aislewise.functions.kernels import rank_tile, release_freed_memory, split_tile
from aislewise.functions.vectors import l2_norm_in_basis
from aislewise.operators.least_squares import gram_matrix
from aislewise.operators.placement import repartition_evenly, repartition_for_fanout
from aislewise.operators.ranking import top_n_per_group
from aislewise.runtime.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)
from aislewise.runtime.session import run_concurrently

# Vector norms are bucketed into log-scale bands. Zero vectors get the lowest band.
_BANDS_PER_DOUBLING = 4
_MIN_BAND = -800

# A tier only justifies a separate pass if the remaining items outnumber it by this factor.
_TIER_GROWTH = 6

_MIN_BLOCK = 256


@dataclass(frozen=True)
class TileLimits:
    """Maximum number of queries and items per tile. Approximate, since hash bucket sizes vary."""

    queries: int = 32_768
    items: int = 8_192


@dataclass(frozen=True)
class _Tier:
    top_band: int
    bottom_band: int
    n_items: int

    @property
    def longest(self) -> float:
        return 2.0 ** (self.top_band / _BANDS_PER_DOUBLING) * (1 + 1e-6)

    def of(self, items: DataFrame) -> DataFrame:
        return items.filter(F.col("band").between(self.bottom_band, self.top_band))


def exact_top_k(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None = None,
    decimals: int | None = None,
    tile: TileLimits = TileLimits(),
) -> DataFrame:
    """Return each query's exact top ``depth`` non-excluded items as ``(query, rank, item, score)``.

    Ties are broken by ascending item. If ``decimals`` is set, scores are compared at that precision.
    """
    write_queries = partial(
        materialize_measured,
        queries.filter("depth > 0"),
        n=F.count("*"),
        deepest=F.max("depth"),
    )
    (queries, query_stats), n_items = run_concurrently(
        queries.sparkSession, [write_queries, items.count]
    )
    n_queries = query_stats["n"]
    max_depth = query_stats["deepest"] or 0
    if n_items <= tile.items or n_queries * n_items <= tile.queries * tile.items:
        return top_k_within_groups(
            queries, items, excluded, [(n_queries, n_items)], max_depth, decimals, tile
        )

    query_basis, item_basis = _compute_whitening_matrices(queries)
    band = F.ceil(
        _BANDS_PER_DOUBLING * F.log2(l2_norm_in_basis(item_basis, "features"))
    )
    items = materialize(items.withColumn("band", F.greatest(band, F.lit(_MIN_BAND))))
    first_tier, *later_tiers = _build_norm_tiers(
        items.groupBy("band").count().collect(), first_size=tile.items // 2
    )
    matches = _match_tiles(
        queries,
        first_tier.of(items),
        excluded,
        [(n_queries, first_tier.n_items)],
        decimals,
        tile,
    )
    top_k = materialize(
        _merge_top_k(matches, max_depth, decimals)
        if first_tier.n_items > tile.items
        else matches
    )

    # Most queries finish after one tier, so check their norms without shuffling their vectors.
    active_queries = queries.select(
        "query", l2_norm_in_basis(query_basis, "features").alias("length")
    )
    for tier in later_tiers:
        active_queries, n_active = materialize_counted(
            _filter_active_queries(active_queries, top_k, tier, decimals)
        )
        if not n_active:
            break
        tier_items = tier.of(items)
        with_floor = queries.drop("floor").join(active_queries.drop("length"), "query")
        queries = materialize(_with_equivalence_key(with_floor, tier_items, excluded))
        representatives, n_representatives = materialize_counted(
            _select_representative_queries(queries)
        )
        matches = _match_tiles(
            representatives,
            tier_items,
            excluded,
            [(n_representatives, tier.n_items)],
            decimals,
            tile,
        )
        new_matches, n_new_matches = materialize_counted(
            _merge_top_k(matches, max_depth, decimals)
        )
        if n_new_matches:
            top_k = materialize(
                _merge_top_k(
                    top_k.unionByName(
                        _propagate_matches(new_matches, representatives, queries)
                    ),
                    max_depth,
                    decimals,
                )
            )
    return top_k.select("query", "rank", "item", "score")


def top_k_within_groups(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None,
    sizes: Sequence[tuple[int, int]],
    deepest: int,
    decimals: int | None = None,
    tile: TileLimits = TileLimits(),
) -> DataFrame:
    """Single-pass variant of :func:`exact_top_k` that scores each query only against the items in its ``group``.

    ``sizes[g]`` is ``(n_queries, n_items)`` for group ``g``; ``deepest`` is an upper bound on ``depth``.
    Rows without a ``group`` column default to group 0.
    """
    matches = _match_tiles(queries, items, excluded, sizes, decimals, tile)
    if any(n_items > tile.items for _, n_items in sizes):
        matches = _merge_top_k(matches, deepest, decimals)
    return matches.select("query", "rank", "item", "score")


def _compute_whitening_matrices(queries: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return query and item transforms that whiten the queries while preserving all dot products."""
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix(queries))
    scales = np.sqrt(np.maximum(eigenvalues, 1e-12 * eigenvalues.max() or 1.0))
    return eigenvectors / scales, eigenvectors * scales


def _build_norm_tiers(
    band_sizes: Sequence[tuple[int, int]], first_size: int
) -> list[_Tier]:
    """Split the items by descending norm into tiers of geometrically increasing size.

    A tier ends before the band that would exceed its capacity, to avoid pulling in many low-norm vectors.
    """
    (first_band, size), *other_bands = sorted(band_sizes, reverse=True)
    tiers = [_Tier(first_band, first_band, size)]
    capacity = first_size
    n_remaining = sum(size for _, size in other_bands)
    for band, size in other_bands:
        last_tier = tiers[-1]
        if (
            last_tier.n_items + size > capacity
            and n_remaining >= last_tier.n_items * _TIER_GROWTH
        ):
            tiers.append(_Tier(band, band, size))
            capacity = max(capacity, last_tier.n_items) * _TIER_GROWTH
        else:
            tiers[-1] = _Tier(last_tier.top_band, band, last_tier.n_items + size)
        n_remaining -= size
    return tiers


def _filter_active_queries(
    queries: DataFrame, top_k: DataFrame, tier: _Tier, decimals: int | None
) -> DataFrame:
    """Return the queries whose top k the tier could still change, with the minimum required score as ``floor``."""
    tolerance = 0.0 if decimals is None else 10.0**-decimals
    kth_matches = top_k.filter(F.col("rank") == F.col("depth"))
    score_floors = kth_matches.select(
        "query", (F.col("score") - tolerance).alias("floor")
    )
    with_floor = (
        queries.drop("floor")
        .join(score_floors, "query", "left")
        .fillna(-math.inf, ["floor"])
    )
    return with_floor.filter(F.col("length") * tier.longest >= F.col("floor"))


def _with_equivalence_key(
    queries: DataFrame, items: DataFrame, excluded: DataFrame | None
) -> DataFrame:
    """Add a ``kind`` key shared by equivalent queries. A query with exclusions in ``items`` gets a unique key."""
    if excluded is None:
        return queries.withColumn("kind", F.struct("features", "depth"))
    with_exclusions = (
        excluded.join(items, "item", "left_semi")
        .selectExpr("query", "query AS loner")
        .distinct()
    )
    flagged = queries.join(with_exclusions, "query", "left")
    return flagged.withColumn("kind", F.struct("features", "depth", "loner")).drop(
        "loner"
    )


def _select_representative_queries(queries: DataFrame) -> DataFrame:
    representatives = queries.groupBy("kind").agg(
        F.min("query").alias("query"), F.min("floor").alias("floor")
    )
    return representatives.select("*", "kind.features", "kind.depth")


def _propagate_matches(
    matches: DataFrame, representatives: DataFrame, queries: DataFrame
) -> DataFrame:
    """Copy each representative's matches to all ``queries`` with the same ``kind``."""
    matches_by_kind = matches.join(
        representatives.select("query", "kind"), "query"
    ).drop("query")
    return queries.select("query", "kind").join(matches_by_kind, "kind").drop("kind")


def _merge_top_k(matches: DataFrame, deepest: int, decimals: int | None) -> DataFrame:
    score = (
        F.col("score") if decimals is None else F.rint(F.col("score") * 10.0**decimals)
    )
    ranked = top_n_per_group(
        matches.drop("rank"), "query", [score.desc(), "item"], deepest
    )
    return ranked.filter(F.col("rank") <= F.col("depth"))


def _with_default_column(rows: DataFrame, name: str, default: float) -> DataFrame:
    return rows if name in rows.columns else rows.withColumn(name, F.lit(default))


def _match_tiles(
    queries: DataFrame,
    items: DataFrame,
    excluded: DataFrame | None,
    sizes: Sequence[tuple[int, int]],
    decimals: int | None,
    tile: TileLimits,
) -> DataFrame:
    """Return each query's top items per shard of its group as ``(query, rank, item, score, depth)``."""
    queries = _with_default_column(
        _with_default_column(queries, "group", 0), "floor", -math.inf
    )
    items = _with_default_column(items, "group", 0)

    # Shrink blocks below their size limit so that every core gets the same number of tiles.
    shard_counts = [max(1, math.ceil(n_items / tile.items)) for _, n_items in sizes]
    n_query_copies = sum(
        n_queries * n_shards for (n_queries, _), n_shards in zip(sizes, shard_counts)
    )
    queries_per_core = max(
        _MIN_BLOCK,
        n_query_copies / queries.sparkSession.sparkContext.defaultParallelism,
    )
    block_size = math.ceil(
        queries_per_core / math.ceil(queries_per_core / tile.queries)
    )
    block_counts = [max(1, math.ceil(n_queries / block_size)) for n_queries, _ in sizes]
    tile_offsets = list(
        accumulate((b * s for b, s in zip(block_counts, shard_counts)), initial=0)
    )
    n_tasks = max(1, math.ceil(n_query_copies / block_size), *shard_counts)

    n_blocks, n_shards, tile_offset = (
        F.expr(f"array({', '.join(map(str, values))})")[F.col("group")]
        for values in (block_counts, shard_counts, tile_offsets)
    )
    block_offset = tile_offset + hash_bucket(n_blocks, "query") * n_shards
    shard = hash_bucket(n_shards, "item")
    query_tile_ids = F.sequence(block_offset, block_offset + n_shards - 1)
    item_tile_ids = F.sequence(
        tile_offset + shard, tile_offset + n_blocks * n_shards - 1, n_shards
    )

    total_queries, total_items = map(sum, zip(*sizes))
    n_item_copies = sum(
        n_items * count for (_, n_items), count in zip(sizes, block_counts)
    )
    query_rows = repartition_for_fanout(
        queries, ["query"], total_queries, n_query_copies
    ).select(
        F.explode(query_tile_ids).alias("tile"),
        "query",
        "features",
        F.col("depth").cast("bigint"),
        "floor",
    )
    item_rows = repartition_for_fanout(
        items, ["item"], total_items, n_item_copies
    ).select(F.explode(item_tile_ids).alias("tile"), "item", "features")
    tile_rows = query_rows.unionByName(item_rows, allowMissingColumns=True)
    if excluded is not None:
        exclusions = excluded.join(queries.select("query", "group"), "query")
        exclusions = exclusions.join(items, ["group", "item"], "left_semi")
        # Use an empty array instead of null: long runs of null lists are very slow to convert to Arrow.
        empty_features = F.array().alias("features")
        exclusion_rows = exclusions.select(
            (block_offset + shard).alias("tile"), "query", "item", empty_features
        )
        tile_rows = tile_rows.unionByName(exclusion_rows, allowMissingColumns=True)

    def rank_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_tile(batches):
            yield from rank_tile(chunk, decimals)
        release_freed_memory()

    dtypes = dict(tile_rows.dtypes)
    schema = f"query {dtypes['query']}, rank INT, item {dtypes['item']}, score DOUBLE, depth BIGINT"
    sorted_rows = repartition_evenly(tile_rows, "tile", n_tasks).sortWithinPartitions(
        "tile", F.asc_nulls_first("query")
    )
    return sorted_rows.groupBy("tile").applyInArrow(rank_batches, schema)
