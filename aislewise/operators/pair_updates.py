"""Incremental updates to stored pair counts from a batch of interactions. Only the batch's users are processed."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.interactions import INTERACTION_KEY
from aislewise.operators.joins import bloom_semi_join, skew_join
from aislewise.operators.pairs import (
    is_canonical_pair,
    join_in_tiles,
    generate_pairs,
    sum_pair_counts,
)
from aislewise.runtime.scratch import materialize


@dataclass(frozen=True)
class PairUpdate:
    """A batch's new ``interactions``, signed deltas to the pair ``counts``, and new ``heavy`` user rows.

    ``touched`` lists the products of the batch's users; pairs involving any other product are unchanged.
    """

    interactions: DataFrame
    counts: DataFrame
    heavy: DataFrame
    touched: DataFrame


def compute_pair_update(
    existing: DataFrame, batch: DataFrame, max_basket_size: int
) -> PairUpdate:
    """Compute how ``batch`` changes the pair counts of the ``existing`` interactions.

    The counts cover users with at most ``max_basket_size`` products. Once a user exceeds the limit,
    their pairs are subtracted from the counts and their products are tracked in ``heavy`` instead.
    """
    all_baskets = _get_batch_user_baskets(existing, batch)
    baskets = _filter_changed_baskets(all_baskets)
    is_new = F.col("is_new")
    was_light = F.col("size_before") <= max_basket_size
    is_light = F.col("size_after") <= max_basket_size

    new_items, basket_items = _build_pair_join_sides(baskets.filter(is_light))
    increments = _deduplicate_new_pairs(
        new_items.join(basket_items.hint("merge"), "user_id")
    )
    retracted_items = baskets.filter(was_light & ~is_light & ~is_new).select(
        "user_id", F.col("product").alias("item")
    )
    decrements = generate_pairs(retracted_items, is_canonical_pair()).withColumn(
        "n", -F.col("n")
    )
    return PairUpdate(
        interactions=baskets.filter(is_new).select(*INTERACTION_KEY),
        counts=sum_pair_counts(increments, decrements).toDF(
            "product_a", "product_b", "n_users"
        ),
        heavy=baskets.filter(~is_light & (is_new | was_light)).select(*INTERACTION_KEY),
        touched=all_baskets.select("product").distinct(),
    )


def compute_pair_increments(
    existing: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the batch's new interactions and the resulting user count increment per pair as ``(a, b, n)``.

    All users are counted. Pairs from large baskets, such as a crawler's, are generated in tiles across all tasks.
    """
    baskets = _get_batch_user_baskets(existing, batch)
    increments = sum_pair_counts(
        _deduplicate_new_pairs(join_in_tiles(*_build_pair_join_sides(baskets)))
    )
    return baskets.filter("is_new").select(*INTERACTION_KEY), increments


def _build_pair_join_sides(baskets: DataFrame) -> tuple[DataFrame, DataFrame]:
    new_items = baskets.filter("is_new").select("user_id", F.col("product").alias("a"))
    return new_items, baskets.select("user_id", F.col("product").alias("b"), "is_new")


def _deduplicate_new_pairs(pairs: DataFrame) -> DataFrame:
    """Keep each pair once per user; the join emits a pair twice when both products are new."""
    return pairs.filter(~F.col("is_new") | is_canonical_pair()).selectExpr(
        "least(a, b) a", "greatest(a, b) b", "1L AS n"
    )


def _get_batch_user_baskets(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Return all interactions of the batch's users, with an ``is_new`` flag."""
    history = bloom_semi_join(existing, batch, ["user_id"]).select(
        *INTERACTION_KEY, F.lit(False).alias("is_new")
    )
    combined = history.unionByName(
        batch.select(*INTERACTION_KEY, F.lit(True).alias("is_new"))
    )
    return materialize(
        combined.groupBy(*INTERACTION_KEY).agg(F.bool_and("is_new").alias("is_new"))
    )


def _filter_changed_baskets(baskets: DataFrame) -> DataFrame:
    """Keep baskets with at least one new product, adding ``size_before`` and ``size_after``."""
    basket_sizes = baskets.groupBy("user_id").agg(
        F.count_if(~F.col("is_new")).alias("size_before"),
        F.count("*").alias("size_after"),
    )
    changed_users = basket_sizes.filter(F.col("size_after") > F.col("size_before"))
    return materialize(skew_join(baskets, changed_users, ["user_id"]))
