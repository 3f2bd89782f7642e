"""Document self-join on the Jaccard similarity of word shingles, with Bayesian pruning.

Implements BayesLSH-Lite (Satuluri and Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast
Similarity Search", 2012). MinHash banding generates candidate pairs. Their signatures are then compared
incrementally, and a pair is pruned once its posterior probability of reaching the threshold falls below a
tolerance. The remaining pairs are verified against their full shingle sets.

Pairs are never materialized as DataFrame rows:

1. Documents with identical shingle sets are collapsed into one *node*, weighted by document count.
2. Nodes are grouped by the smallest node id they share an LSH bucket with (the ``home`` column), so a cluster
   of near-duplicates maps to roughly one *group*. Large groups are split into *blocks* of bounded size.
3. Two nodes that share a bucket are compared in exactly one *tile*, identified by their pair of blocks.
4. Each tile is pruned using signatures only. Texts are re-read just for the remaining nodes, and exact
   verification returns one row per node: its link count and the smallest node id it is connected to.

Counting the links in a large group of distinct near-duplicates requires all of its tiles. If only the clusters
are needed, each block is first compared with the group's first block, and nodes connected in that pass are not
compared with each other again.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.buffers import flatten_bytes, slice_by_bytes
from aislewise.llm.documents import ROW_KEY, doc_id_sort_key, apply_keep_flags, row_key
from aislewise.llm.minhash import (
    N_HASHES,
    min_matches_per_step,
    band_width,
    candidate_pairs,
    jaccard_similarities,
    component_roots,
    prune_pairs,
    shingle_sets,
    signature_of,
)
from aislewise.operators.components import connected_components
from aislewise.operators.joins import split_by_bloom_filter, skew_join
from aislewise.operators.placement import get_shuffle_partitions
from aislewise.runtime.scratch import (
    delete_materialized,
    materialize,
    materialize_measured,
)

_BATCH_BYTES = 1 << 20
_TILE_KEY = ["host_block", "guest_block"]

# Groups with at least this many blocks justify a preliminary pass, which avoids most of their tiles.
_HOT_BUCKET_BLOCKS = 8

_MIN_BLOCK_SIZE = 64


@dataclass(frozen=True)
class JoinSettings:
    """Similarity parameters and per-task size limits.

    ``tolerance`` bounds the false negative rate of banding for a pair exactly at ``threshold``; the rate is far
    lower for more similar pairs. It is also the posterior probability below which a pair is pruned.
    Block sizes do not affect the results.
    """

    n_words: int = 5
    threshold: float = 0.8
    tolerance: float = 1e-5
    nodes_per_block: int = 512
    shingles_per_block: int = 1 << 19

    def __post_init__(self) -> None:
        if not (
            self.n_words >= 1 and 0 < self.threshold <= 1 and 0 < self.tolerance < 1
        ):
            raise ValueError(
                "a shingle needs a word, and threshold and tolerance must lie between 0 and 1"
            )


def join_similar(docs: DataFrame, settings: JoinSettings = JoinSettings()) -> DataFrame:
    """Cluster similar documents and return ``(doc_id, class_id, n_links)`` for every input row.

    ``n_links`` counts the other rows whose similarity meets the threshold, including exact duplicates.
    ``class_id`` is the smallest id in the row's connected component, nulls last. Texts with no words, including
    nulls, count as duplicates of each other, as do repeated rows. Other columns are ignored.
    """
    return _assign_clusters(docs, settings, every_link=True).select(
        "doc_id", "class_id", "n_links"
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep the row with the smallest id per :func:`join_similar` cluster, unchanged, and only once if duplicated."""
    duplicates = _assign_clusters(docs, settings, every_link=False).filter(
        F.col("n_links") > 0
    )
    return apply_keep_flags(docs, duplicates.select(*ROW_KEY, "kept"))


def _assign_clusters(
    docs: DataFrame, settings: JoinSettings, every_link: bool
) -> DataFrame:
    """Assign each row to a cluster. If ``every_link`` is false, ``n_links`` only indicates whether links exist."""
    texts = docs.select("doc_id", *row_key(), "text")
    sketches = materialize(_sketch(texts, settings.n_words))
    nodes = materialize(_distinct_sets(sketches))
    links = _find_links(texts, nodes, settings, every_link)

    roots = connected_components(links.select("node", "lowest"))
    link_counts = (
        links.groupBy("node")
        .agg(F.sum("n_outward").alias("n_outward"))
        .join(roots, "node")
    )
    duplicates = nodes.join(link_counts, "node", "left").filter(
        (F.col("weight") > 1) | F.isnotnull("root")
    )
    duplicates = materialize(
        duplicates.select(
            "digest",
            F.coalesce("root", "node").alias("root"),
            doc_id_sort_key("text_hash").alias("first"),
            (F.col("weight") - 1 + F.zeroifnull("n_outward")).alias("n_links"),
        )
    )
    clusters = skew_join(
        duplicates,
        duplicates.groupBy("root").agg(F.min("first").alias("head")),
        ["root"],
    )
    representative = F.coalesce("head", doc_id_sort_key("text_hash"))
    return skew_join(sketches, clusters, ["digest"], "left").select(
        "doc_id",
        *ROW_KEY,
        representative["doc_id"].alias("class_id"),
        F.zeroifnull("n_links").alias("n_links"),
        (representative == doc_id_sort_key("text_hash")).alias("kept"),
    )


def _iter_shingle_batches(
    batches: Iterator[pa.RecordBatch], n_words: int
) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Yield rows without their ``text`` column, along with their shingle sets, for about 1 MB of text at a time."""
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], _BATCH_BYTES):
            yield batch[row_slice].drop_columns("text"), list(
                shingle_sets(batch["text"][row_slice], n_words)
            )


def _sketch(texts: DataFrame, n_words: int) -> DataFrame:
    """Replace each text with the 128-bit ``digest``, size and MinHash ``signature`` of its shingle set."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _iter_shingle_batches(batches, n_words):
            batch = batch.append_column(
                "digest",
                pa.array([xxhash.xxh3_128_digest(s) for s in sets], pa.binary()),
            )
            batch = batch.append_column(
                "n_shingles", pa.array(map(len, sets), pa.int64())
            )
            yield batch.append_column(
                "signature", pa.array(map(signature_of, sets), pa.binary())
            )

    schema = (
        texts.drop("text")
        .schema.add("digest", "binary")
        .add("n_shingles", "long")
        .add("signature", "binary")
    )
    return texts.mapInArrow(sketch_batches, schema)


def _distinct_sets(sketches: DataFrame) -> DataFrame:
    """Keep the first document's sketch per shingle set, adding a ``node`` id and a ``weight`` (document count)."""
    first = F.min(doc_id_sort_key("text_hash", "id_hash", "n_shingles", "signature"))
    sets = sketches.groupBy("digest").agg(
        first.alias("first"), F.count("*").alias("weight")
    )
    return sets.select(
        "digest", "first.*", "weight", F.monotonically_increasing_id().alias("node")
    ).drop("without_id")


def _shared_buckets(nodes: DataFrame, width: int) -> DataFrame:
    """Return ``(bucket, node, leader)`` for LSH buckets with multiple nodes; ``leader`` is the smallest node id."""
    starts = range(1, N_HASHES - width + 2, width)
    buckets = F.array(
        *(
            F.xxhash64(F.lit(start), F.substring("signature", start, width))
            for start in starts
        )
    )
    banded = nodes.filter(F.col("n_shingles") > 0).select(
        "node", F.explode(buckets).alias("bucket")
    )
    sizes = banded.groupBy("bucket").agg(
        F.min("node").alias("leader"), F.count("*").alias("size")
    )
    return skew_join(
        banded,
        sizes.filter(F.col("size") > 1).drop("size").hint("shuffle_hash"),
        ["bucket"],
    )


def _find_links(
    texts: DataFrame, nodes: DataFrame, settings: JoinSettings, every_link: bool
) -> DataFrame:
    """Run :func:`_verify_candidates` on all tiles if ``every_link``, otherwise on enough to connect each cluster."""

    def prune_and_verify(meetings: DataFrame) -> DataFrame:
        candidates = materialize(_prune(_visits(meetings), nodes, settings))
        links = materialize(_verify_candidates(texts, candidates, settings))
        delete_materialized(candidates)
        return links

    buckets = materialize(
        _shared_buckets(nodes, band_width(settings.threshold, settings.tolerance))
    )
    groups = _with_block_counts(
        buckets.groupBy("node").agg(F.min("leader").alias("home")), nodes, settings
    )
    hot_groups = groups.filter(F.col("n_blocks") >= _HOT_BUCKET_BLOCKS)
    if every_link or hot_groups.isEmpty():
        return prune_and_verify(_candidate_group_pairs(buckets, groups))

    n_other_blocks = F.when(_block_index() == 0, F.col("n_blocks")).otherwise(1)
    initial_links = prune_and_verify(
        hot_groups.withColumns({"other_home": F.col("home"), "n_other": n_other_blocks})
    )
    # Move each component found so far to its own group. A negative id marks it as needing no self-comparison.
    with_roots = groups.join(
        connected_components(initial_links.select("node", "lowest")), "node", "left"
    )
    groups = _with_block_counts(
        with_roots.select("node", F.coalesce(-1 - F.col("root"), "home").alias("home")),
        nodes,
        settings,
    )
    return initial_links.unionByName(
        prune_and_verify(
            _candidate_group_pairs(buckets, groups).filter(
                "home >= 0 OR home <> other_home"
            )
        )
    )


def _with_block_counts(
    groups: DataFrame, nodes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return ``(node, home, n_blocks)``, where ``n_blocks`` is the number of blocks in the node's group.

    The block size is reduced below its limit if a full tile would exceed one task's share of all comparisons.
    """
    groups = materialize(groups.join(nodes.select("node", "n_shingles"), "node"))
    sizes = groups.groupBy("home").agg(
        F.count("*").alias("size"), F.sum("n_shingles").alias("n_shingles")
    )
    sizes, metrics = materialize_measured(
        sizes, n_pairs=F.zeroifnull(F.sum(F.pow("size", 2) / 2))
    )
    target_block_size = max(
        _MIN_BLOCK_SIZE, math.sqrt(metrics["n_pairs"] / get_shuffle_partitions(groups))
    )
    blocks_by_node_count = F.col("size") / min(
        target_block_size, settings.nodes_per_block
    )
    required_blocks = F.greatest(
        blocks_by_node_count, F.col("n_shingles") / settings.shingles_per_block
    )
    block_counts = sizes.select("home", F.ceil(required_blocks).alias("n_blocks"))
    return materialize(skew_join(groups.drop("n_shingles"), block_counts, ["home"]))


def _block_index() -> Column:
    """Return the node's block index within its group."""
    return F.pmod(F.xxhash64("node"), F.col("n_blocks"))


def _candidate_group_pairs(buckets: DataFrame, groups: DataFrame) -> DataFrame:
    """Pair each row of ``groups`` with ``(other_home, n_other)`` for every group its node shares a bucket with."""
    members = buckets.select("bucket", "node").join(groups, "node")
    neighbours = members.select(
        "bucket", F.col("home").alias("other_home"), F.col("n_blocks").alias("n_other")
    )
    return (
        skew_join(members, neighbours.distinct(), ["bucket"]).drop("bucket").distinct()
    )


def _visits(meetings: DataFrame) -> DataFrame:
    """Return ``(node, _TILE_KEY, is_guest)``, pairing each node with the other group's first ``n_other`` blocks."""
    meetings = meetings.withColumn(
        "other_part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_other") - 1))
    )
    block = F.xxhash64("home", _block_index())
    other_block = F.xxhash64("other_home", "other_part")
    tile = F.least(block, other_block).alias("host_block"), F.greatest(
        block, other_block
    ).alias("guest_block")
    return meetings.select("node", *tile, (block > other_block).alias("is_guest"))


class _Pruner:
    """Finds the row pairs in a tile that share an LSH bucket and pass Bayesian pruning."""

    def __init__(self, settings: JoinSettings):
        self.width = band_width(settings.threshold, settings.tolerance)
        self.needed = min_matches_per_step(settings.threshold, settings.tolerance)

    def hopeful_pairs(self, tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        is_right_block = tile["is_guest"].to_numpy()
        if tile["host_block"][0] != tile["guest_block"][0] and not is_right_block.any():
            return np.empty(0, np.int64), np.empty(0, np.int64)
        signatures = np.frombuffer(
            b"".join(tile["signature"].to_pylist()), np.uint8
        ).reshape(-1, N_HASHES)
        return prune_pairs(
            signatures,
            *candidate_pairs(signatures, is_right_block, self.width),
            self.needed,
        )


def _prune(
    tile_assignments: DataFrame, nodes: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Keep the tile assignments whose node still has a candidate pair in that tile after pruning."""
    pruner = _Pruner(settings)

    def prune_tile(tile: pa.Table) -> pa.Table:
        return tile.take(
            np.flatnonzero(np.bincount(np.concatenate(pruner.hopeful_pairs(tile))))
        )

    tile_nodes = skew_join(
        tile_assignments,
        nodes.select("node", *ROW_KEY, "weight", "signature"),
        ["node"],
    )
    return tile_nodes.groupBy(*_TILE_KEY).applyInArrow(prune_tile, tile_nodes.schema)


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Verify candidates by exact Jaccard similarity, returning ``(node, n_outward, lowest)`` per tile and linked node.

    ``n_outward`` counts the linked documents of other nodes in the tile; ``lowest`` is the smallest connected node id.
    """
    pruner = _Pruner(settings)

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, sets in _iter_shingle_batches(batches, settings.n_words):
            yield batch.append_column(
                "shingles", pa.array([s.tobytes() for s in sets], pa.binary())
            )

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("node")
        left, right = pruner.hopeful_pairs(tile)
        data, offsets = flatten_bytes(tile["shingles"].combine_chunks())
        similar = (
            jaccard_similarities(
                data.view(np.uint64), np.diff(offsets) // 8, left, right
            )
            >= settings.threshold
        )
        left, right = left[similar], right[similar]
        nodes = tile["node"].to_numpy()
        weights = tile["weight"].to_numpy()
        n_outward = np.bincount(left, weights[right], len(tile)) + np.bincount(
            right, weights[left], len(tile)
        )
        roots = nodes[component_roots(len(tile), left, right)]
        linked = n_outward > 0
        return pa.table(
            {
                "node": nodes[linked],
                "n_outward": n_outward[linked].astype(int),
                "lowest": roots[linked],
            }
        )

    candidate_texts, _ = split_by_bloom_filter(
        texts.select(*ROW_KEY, "text"), candidates, ROW_KEY
    )
    shingled = candidate_texts.distinct().mapInArrow(
        shingle_batches, candidate_texts.drop("text").schema.add("shingles", "binary")
    )
    tiles = skew_join(candidates, shingled, ROW_KEY).drop(*ROW_KEY).groupBy(*_TILE_KEY)
    return tiles.applyInArrow(
        verify_tile, "node BIGINT, n_outward BIGINT, lowest BIGINT"
    )
