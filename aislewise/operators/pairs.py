"""Exact co-occurrence counts: the number of users that two products share.

Pair generation is quadratic in a user's basket size, so each task only pairs a bounded number of any one
user's products. None of these optimizations changes the result:

1. A product whose user count does not exceed the threshold cannot be in a pair that does, so it is pruned
   first. Fewer than ``1 / support`` products remain, regardless of data size.
2. Heavy users who still have a large basket, such as crawlers, are *marked*: they skip pair generation and get
   one bit each in a per-product bitmask. A pair's count increases by the number of bits set in both masks.
3. A pair can exceed the threshold on marked users alone. It then has more than ``threshold`` of them, so at
   least one remains after dropping each product's ``threshold`` heaviest. Only that remainder is searched for
   such pairs (prefix filtering), and at typical thresholds it is empty.
4. The remainder, and large baskets that do not fit in the bitmask, are split into tiles across all tasks.

Internally, products are identified by ``item`` keys and pairs have the schema ``(a, b, n)``.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.hashing import hash_bucket
from aislewise.operators.placement import get_shuffle_partitions, repartition_for_fanout
from aislewise.runtime.scratch import (
    materialize,
    materialize_counted,
    materialize_measured,
)


@dataclass(frozen=True)
class PairLimits:
    """Maximum ``basket`` size paired in one task, and maximum users per bitmask. These only affect performance."""

    basket: int = 256
    marks: int = 1024


def pair_threshold(support: float, n_interactions: int) -> int:
    """Return the number of shared users that a pair must exceed."""
    return math.floor(support * n_interactions)


def frequent_pairs(interactions: DataFrame, support: float) -> DataFrame:
    """Run :func:`count_pairs` with the threshold given as a fraction of all interactions."""
    return count_pairs(interactions, pair_threshold(support, interactions.count()))


def count_pairs(
    interactions: DataFrame, threshold: int, limits: PairLimits = PairLimits()
) -> DataFrame:
    """Find all product pairs with more than ``threshold`` shared users, with the smaller product code first.

    Returns ``(product_a, product_b, n_users, users_a, users_b)``; the last two columns are the user
    counts of the individual products.
    """
    members = interactions.select("user_id", "product", F.lit(0).alias("side"))
    pairs = _count_member_pairs(members, threshold, is_canonical_pair(), limits)
    return _flatten_pairs(
        pairs, F.least("first", "second"), F.greatest("first", "second")
    )


def count_cross_pairs(
    left: DataFrame, right: DataFrame, threshold: int, limits: PairLimits = PairLimits()
) -> DataFrame:
    """Like :func:`count_pairs`, but count users with ``product_a`` in ``left`` and ``product_b`` in ``right``."""
    members = left.select("user_id", "product", F.lit(0).alias("side")).unionByName(
        right.select("user_id", "product", F.lit(1).alias("side"))
    )
    is_cross_pair = (F.col("a").bitwiseAND(1) == 0) & (F.col("b").bitwiseAND(1) == 1)
    pairs = _count_member_pairs(members, threshold, is_cross_pair, limits)
    return _flatten_pairs(pairs, F.col("first"), F.col("second"))


def find_cosine_pairs(
    interactions: DataFrame,
    min_cosine: float,
    min_users: int,
    limits: PairLimits = PairLimits(),
) -> DataFrame:
    """Find pairs with cosine similarity of at least ``min_cosine`` among products with at least ``min_users`` users.

    Returns the columns of :func:`count_pairs` plus ``cosine``. Thresholds are per product, so a pair shared
    only by crawlers becomes a candidate only if its products are rare enough for that overlap to suffice.
    """
    user_counts = (
        interactions.groupBy("product")
        .agg(F.count("*").alias("users"))
        .filter(F.col("users") >= min_users)
    )
    items, n_items = materialize_counted(
        user_counts.withColumn("item", F.monotonically_increasing_id())
    )
    n_users = F.col("users")
    relaxed_min_cosine = min_cosine * (1 - 1e-9)

    def compute_min_overlap(n_other_users: Column) -> Column:
        return F.greatest(
            F.ceil(relaxed_min_cosine * F.sqrt(n_users * n_other_users.cast("double"))),
            F.lit(1),
        )

    min_other_users = F.greatest(min_cosine**2 * n_users, F.lit(min_users))
    min_overlaps = items.select(
        "item", compute_min_overlap(n_users), compute_min_overlap(min_other_users)
    )
    baskets = Baskets(
        interactions.join(items, "product").select("user_id", "item"),
        is_canonical_pair(),
        limits,
        n_items,
    )
    pairs = _join_pair_items(
        baskets.pairs_reaching(min_overlaps.toDF("item", "as_rarer", "as_commoner")),
        items,
    )
    cosine = F.col("n_users") / F.sqrt(
        F.col("users_a").cast("double") * F.col("users_b")
    )
    scored = _flatten_pairs(
        pairs, F.least("first", "second"), F.greatest("first", "second")
    ).withColumn("cosine", cosine)
    return scored.filter(F.col("cosine") >= min_cosine)


def is_canonical_pair() -> Column:
    """Return a predicate that selects each unordered pair once."""
    return F.col("a") < F.col("b")


class Baskets:
    """Counts the item pairs that satisfy ``pair_filter`` in distinct ``(user_id, item)`` rows.

    ``n_items`` is an upper bound on the item count; if it is small enough, the scan for heavy users is skipped.
    """

    def __init__(
        self,
        rows: DataFrame,
        pair_filter: Column,
        limits: PairLimits = PairLimits(),
        n_items: float = math.inf,
    ):
        heavy_users = _find_heavy_users(rows, limits) if n_items > limits.basket else []
        is_marked = F.col("user_id").isin(heavy_users)
        self._wanted = pair_filter
        self._limits = limits
        self._n_marked = len(heavy_users)
        self._words = range(math.ceil(len(heavy_users) / 64))
        self._unmarked = rows.filter(~is_marked)
        self._marks = (
            self._marks_per_item(rows.filter(is_marked), heavy_users)
            if heavy_users
            else None
        )

    def pairs_above(self, threshold: int, *extra_counts: DataFrame) -> DataFrame:
        """Return ``(a, b, n)`` for all pairs with more than ``threshold`` users after adding ``extra_counts``."""
        partial_counts = [self._pairs_of_unmarked(), *extra_counts]
        if self._n_marked > threshold:
            remaining_marks = F.explode(F.slice("marks", threshold + 1, self._n_marked))
            remainder = self._marks.select(remaining_marks.alias("user_id"), "item")
            partial_counts.append(
                generate_pairs(remainder, self._wanted, self._limits.basket).withColumn(
                    "n", F.lit(0)
                )
            )
        candidates = sum_pair_counts(*partial_counts).filter(
            F.col("n") > threshold - self._n_marked
        )
        return self._add_marked(candidates).filter(F.col("n") > threshold)

    def pairs_reaching(self, min_overlaps: DataFrame) -> DataFrame:
        """Return exact ``(a, b, n)`` counts for a superset of the pairs that meet both items' minimum overlap.

        ``min_overlaps`` is ``(item, as_rarer, as_commoner)``: the minimum number of shared users an item
        requires as the less frequent or the more frequent item of a pair.
        """
        partial_counts = [self._pairs_of_unmarked()]
        if self._marks is not None:
            marks = self._marks.join(min_overlaps, "item")

            def get_remainder(overlap_col: str, item_col: str) -> DataFrame:
                start = F.least(overlap_col, F.lit(self._n_marked + 1)).cast("int")
                return marks.select(
                    F.explode(F.slice("marks", start, self._n_marked)), "item"
                ).toDF("user_id", item_col)

            pairs = join_in_tiles(
                get_remainder("as_rarer", "a"),
                get_remainder("as_commoner", "b"),
                self._limits.basket,
            )
            partial_counts.append(
                pairs.selectExpr("least(a, b) a", "greatest(a, b) b", "0L AS n").filter(
                    self._wanted
                )
            )
        return self._add_marked(sum_pair_counts(*partial_counts))

    def _pairs_of_unmarked(self) -> DataFrame:
        all_baskets_small = self._n_marked < self._limits.marks
        return generate_pairs(
            self._unmarked,
            self._wanted,
            None if all_baskets_small else self._limits.basket,
        )

    def _marks_per_item(self, rows: DataFrame, heavy_users: list[int]) -> DataFrame:
        """Return ``(item, marks, mask)``: the ``heavy_users`` indices of each item's users, as an array and a bitmask."""
        marked = rows.withColumn(
            "mark",
            F.array_position(F.lit(heavy_users), F.col("user_id")).cast("int") - 1,
        )
        mask_words = (
            F.expr(f"bit_or(if(mark div 64 = {word}, shiftleft(1L, mark % 64), 0L))")
            for word in self._words
        )
        agg_exprs = F.sort_array(F.collect_list("mark")).alias("marks"), F.array(
            *mask_words
        ).alias("mask")
        return materialize(marked.groupBy("item").agg(*agg_exprs))

    def _add_marked(self, counts: DataFrame) -> DataFrame:
        if self._marks is None:
            return counts
        masks = self._marks.select("item", "mask")
        with_masks = counts.join(masks.toDF("a", "mask_a"), "a", "left").join(
            masks.toDF("b", "mask_b"), "b", "left"
        )
        overlap_expr = " + ".join(
            f"bit_count(mask_a[{word}] & mask_b[{word}])" for word in self._words
        )
        return with_masks.selectExpr("a", "b", f"n + coalesce({overlap_expr}, 0) AS n")


def generate_pairs(
    baskets: DataFrame, pair_filter: Column, tile_side: int | None = None
) -> DataFrame:
    """``(a, b, 1)`` for each user's wanted pairs. Unless all baskets are small, ``tile_side`` must be given."""
    left = baskets.withColumnRenamed("item", "a")
    right = baskets.withColumnRenamed("item", "b")
    if tile_side is None:
        # A sort-merge join reuses one shuffle for both sides and keeps a small input from being paired in one task.
        pairs = left.join(right.hint("merge"), "user_id")
    else:
        pairs = join_in_tiles(left, right, tile_side)
    return pairs.filter(pair_filter).selectExpr("a", "b", "1L AS n")


def sum_pair_counts(*partial_counts: DataFrame) -> DataFrame:
    """Sum ``(a, b, n)`` rows into one row per pair, with partial aggregation before the shuffle."""
    return (
        reduce(DataFrame.unionByName, partial_counts)
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n"))
    )


def join_in_tiles(
    left: DataFrame, right: DataFrame, tile_side: int = PairLimits.basket
) -> DataFrame:
    """Join on ``user_id``, salting the key to split each user's output into tiles of about ``tile_side ** 2`` rows.

    Tiles are partitioned independently, so even the heaviest user's output is spread evenly across tasks.
    ``left`` is salted by a hash of its column ``a`` and ``right`` by a hash of ``b``.
    """
    sides = left.select("user_id", F.lit(True).alias("is_left")).unionByName(
        right.select("user_id", F.lit(False).alias("is_left"))
    )
    grids = sides.groupBy("user_id").agg(
        F.ceil(F.count_if("is_left") / tile_side).alias("tile_rows"),
        F.ceil(F.count_if(~F.col("is_left")) / tile_side).alias("tile_columns"),
    )
    n_tiles = F.col("tile_rows") * F.col("tile_columns")
    grids, totals = materialize_measured(
        grids.filter(n_tiles > 1),
        tile=F.sum(n_tiles),
        tile_row=F.sum("tile_rows"),
        tile_column=F.sum("tile_columns"),
    )
    join_keys = ["user_id", "tile_row", "tile_column"]
    # Set the partition count explicitly: Spark would size partitions by input, which greatly understates the work.
    n_partitions = get_shuffle_partitions(left)

    def salt_and_replicate(
        rows: DataFrame, item_col: str, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        n_salts, n_replicas = (
            F.coalesce(f"{axis}s", F.lit(1)).cast("int")
            for axis in (salt_axis, replica_axis)
        )
        n_input_rows, n_output_rows = (
            tile_side * (totals[name] or 0) for name in (salt_axis, "tile")
        )
        return (
            repartition_for_fanout(
                rows.join(grids, "user_id", "left"),
                ["user_id", item_col],
                n_input_rows,
                n_output_rows,
            )
            .withColumn(salt_axis, hash_bucket(n_salts, item_col))
            .withColumn(replica_axis, F.explode(F.sequence(F.lit(0), n_replicas - 1)))
            .drop("tile_rows", "tile_columns")
            .repartition(n_partitions, *join_keys)
        )

    salted_left = salt_and_replicate(left, "a", "tile_row", "tile_column")
    salted_right = salt_and_replicate(right, "b", "tile_column", "tile_row")
    return salted_left.join(salted_right.hint("merge"), join_keys).drop(
        "tile_row", "tile_column"
    )


def _find_heavy_users(baskets: DataFrame, limits: PairLimits) -> list[int]:
    """Return up to ``limits.marks`` users whose basket size exceeds ``limits.basket``, largest first."""
    heavy_users = (
        baskets.groupBy("user_id").count().filter(F.col("count") > limits.basket)
    )
    return [
        row["user_id"]
        for row in heavy_users.orderBy(F.desc("count"), "user_id").take(limits.marks)
    ]


def _count_member_pairs(
    members: DataFrame, threshold: int, pair_filter: Column, limits: PairLimits
) -> DataFrame:
    """Count pairs in ``(user_id, product, side)`` rows as ``(first, second, n)``, with ``(product, users)`` structs."""
    # Count pairs on integer surrogate keys, which are stable once materialized. The lowest bit encodes the side.
    items, n_items = materialize_counted(
        members.groupBy("product", "side")
        .agg(F.count("*").alias("users"))
        .filter(F.col("users") > threshold)
        .withColumn("item", 2 * F.monotonically_increasing_id() + F.col("side"))
    )
    user_items = members.join(items, ["product", "side"]).select("user_id", "item")
    return _join_pair_items(
        Baskets(user_items, pair_filter, limits, n_items).pairs_above(threshold), items
    )


def _join_pair_items(counts: DataFrame, items: DataFrame) -> DataFrame:
    item_lookup = items.select("item", F.struct("product", "users"))
    return counts.join(item_lookup.toDF("a", "first"), "a").join(
        item_lookup.toDF("b", "second"), "b"
    )


def _flatten_pairs(pairs: DataFrame, item_a: Column, item_b: Column) -> DataFrame:
    return pairs.select(
        item_a["product"].alias("product_a"),
        item_b["product"].alias("product_b"),
        F.col("n").alias("n_users"),
        item_a["users"].alias("users_a"),
        item_b["users"].alias("users_b"),
    )
