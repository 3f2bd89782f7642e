"""Item-to-item similarity based on co-views. Built on :mod:`aislewise.operators.pairs`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.lists import or_empty, ordered_list
from aislewise.operators.components import connected_components
from aislewise.operators.interactions import INTERACTION_KEY
from aislewise.operators.joins import skew_join
from aislewise.operators.pairs import (
    count_cross_pairs,
    count_pairs,
    join_in_tiles,
    pair_threshold,
)
from aislewise.operators.ranking import top_n_per_group

# Cosine similarities are sorted at this precision so that floating-point noise does not break ties.
COSINE_DECIMALS = 9


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Emit each pair in both directions, replacing ``product_a`` and ``product_b`` with ``product`` and ``sim``."""
    forward = F.struct(
        F.col("product_a").alias("product"), F.col("product_b").alias("sim")
    )
    backward = F.struct(
        F.col("product_b").alias("product"), F.col("product_a").alias("sim")
    )
    return pairs.select(F.inline(F.array(forward, backward)), "*").drop(
        "product_a", "product_b"
    )


def count_top_n_candidate_pairs(
    interactions: DataFrame, threshold: int, n: int
) -> DataFrame:
    """Return ``(product_a, product_b, n_users)`` covering all pairs above ``threshold`` needed for top-``n`` lists.

    A threshold of 0 would admit every pair of products that a crawler viewed. Single-user pairs all tie, and
    only the user's ``n + 1`` smallest product codes can win the tie-break, so only their pairs are generated.
    """
    if threshold > 0:
        return count_pairs(interactions, threshold).drop("users_a", "users_b")
    smallest_codes = top_n_per_group(
        interactions, "user_id", ["product"], n + 1
    ).selectExpr("user_id", "product AS a")
    cooccurrences = join_in_tiles(
        smallest_codes, interactions.selectExpr("user_id", "product AS b")
    ).filter("a <> b")
    tie_candidates = cooccurrences.selectExpr(
        "least(a, b) AS product_a", "greatest(a, b) AS product_b", "1L AS n_users"
    )
    combined = count_top_n_candidate_pairs(interactions, 1, n).unionByName(
        tie_candidates
    )
    return combined.groupBy("product_a", "product_b").agg(
        F.max("n_users").alias("n_users")
    )


def top_similar(pairs: DataFrame, n: int) -> DataFrame:
    """Return ``(product, rank, sim, n_users)``: each product's top ``n`` neighbours by shared-user count."""
    neighbours = symmetrize_pairs(pairs).select("product", "sim", "n_users")
    ranked = top_n_per_group(neighbours, "product", [F.desc("n_users"), "sim"], n)
    return ranked.select("product", "rank", "sim", "n_users")


def top_by_cosine(pairs: DataFrame, n: int) -> DataFrame:
    """Like :func:`top_similar`, but ranked by the ``cosine`` similarity of the products' user sets."""
    cosine = F.col("n_users") / F.sqrt(
        F.col("users_a").cast("double") * F.col("users_b")
    )
    neighbours = symmetrize_pairs(pairs).select(
        "product", "sim", "n_users", cosine.alias("cosine")
    )
    ranked = top_n_per_group(
        neighbours, "product", [F.round("cosine", COSINE_DECIMALS).desc(), "sim"], n
    )
    return ranked.select("product", "rank", "sim", "n_users", "cosine")


def similar_lists(pairs: DataFrame, n: int) -> DataFrame:
    """Return ``(product, sims)``: :func:`top_similar` aggregated into one list per product, sorted by rank."""
    return (
        top_similar(pairs, n).groupBy("product").agg(ordered_list("sim").alias("sims"))
    )


def fill_missing_lists(lists: DataFrame, interactions: DataFrame) -> DataFrame:
    """Add an empty list for known products without one, so lookups can distinguish them from unknown codes."""
    products = interactions.select("product").distinct()
    return products.join(lists, "product", "left").select(
        "product", or_empty("sims").alias("sims")
    )


def diff_similar_lists(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``(product, change_type, old_sims, new_sims)`` for lists that were added, removed or changed."""
    before = old.withColumnRenamed("sims", "old_sims")
    after = new.withColumnRenamed("sims", "new_sims")
    change_type = (
        F.when(F.col("old_sims").isNull(), "added")
        .when(F.col("new_sims").isNull(), "removed")
        .otherwise("changed")
    )
    changes = before.join(after, "product", "full").filter(
        ~F.equal_null("old_sims", "new_sims")
    )
    return changes.select(
        "product", change_type.alias("change_type"), "old_sims", "new_sims"
    )


def support_sweep(interactions: DataFrame, supports_ppm: Sequence[int]) -> DataFrame:
    """Return ``(support_ppm, threshold, n_pairs, n_products)`` per support, counting pairs once at the lowest."""
    n_interactions = interactions.count()
    thresholds = {ppm: ppm * n_interactions // 1_000_000 for ppm in supports_ppm}
    pairs = count_pairs(interactions, min(thresholds.values()))
    neighbour_counts = (
        symmetrize_pairs(pairs)
        .groupBy("product")
        .agg(
            *(
                F.count_if(F.col("n_users") > threshold).alias(f"at_{ppm}")
                for ppm, threshold in thresholds.items()
            )
        )
    )
    summaries = [
        F.struct(
            F.lit(ppm).alias("support_ppm"),
            F.lit(threshold).cast("bigint").alias("threshold"),
            F.expr(f"coalesce(sum(at_{ppm}), 0) div 2").alias("n_pairs"),
            F.count_if(F.col(f"at_{ppm}") > 0).alias("n_products"),
        )
        for ppm, threshold in thresholds.items()
    ]
    return neighbour_counts.agg(F.array(*summaries).alias("lines")).select(
        F.inline("lines")
    )


def top_carted_by_viewers(
    views: DataFrame, carts: DataFrame, support: float, n: int
) -> DataFrame:
    """Return the top ``n`` other products carted by each product's viewers, with the ``share`` of viewers who did.

    ``support`` is a fraction of the cart interactions.
    """
    pairs = count_cross_pairs(views, carts, pair_threshold(support, carts.count()))
    candidates = pairs.filter(F.col("product_a") != F.col("product_b")).select(
        F.col("product_a").alias("viewed_product"),
        F.col("product_b").alias("carted_product"),
        "n_users",
        (F.col("n_users") / F.col("users_a")).alias("share"),
    )
    ranked = top_n_per_group(
        candidates, "viewed_product", [F.desc("n_users"), "carted_product"], n
    )
    return ranked.select("viewed_product", "rank", "carted_product", "n_users", "share")


def recommend_from_similar(
    interactions: DataFrame, similar: DataFrame, n: int
) -> DataFrame:
    """Return ``(user_id, rank, product, score)``: unseen :func:`top_similar` neighbours of each user's products.

    A candidate's score is the sum of its shared-user counts across those products.
    """
    candidates = interactions.join(similar, "product")
    scored = candidates.groupBy("user_id", F.col("sim").alias("product")).agg(
        F.sum("n_users").alias("score")
    )
    unseen = scored.join(interactions, list(INTERACTION_KEY), "left_anti")
    ranked = top_n_per_group(unseen, "user_id", [F.desc("score"), "product"], n)
    return ranked.select("user_id", "rank", "product", "score")


def find_product_groups(pairs: DataFrame, min_cosine: float) -> DataFrame:
    """Return ``(product, group_code, group_size)``: connected components of pairs with cosine >= ``min_cosine``."""
    shared_users = F.col("n_users").cast("double")
    users_a = F.col("users_a").cast("double")
    edges = pairs.filter(
        shared_users * shared_users >= min_cosine**2 * users_a * F.col("users_b")
    )
    members = connected_components(edges.select("product_a", "product_b")).toDF(
        "product", "group_code"
    )
    sizes = members.groupBy("group_code").agg(F.count("*").alias("group_size"))
    return skew_join(members, sizes, ["group_code"]).select(
        "product", "group_code", "group_size"
    )
