"""Frequent itemset and association rule mining.

Baskets are restricted to frequent products. There are at most ``mean basket size / support`` of those,
so a crawler's basket stays bounded regardless of its history length or the size of the data.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.interactions import users_per_product
from aislewise.operators.joins import semi_join
from aislewise.operators.pairs import count_pairs
from aislewise.operators.ranking import top_n_per_group
from aislewise.runtime.scratch import materialize, materialize_counted

# FP-growth keeps a prefix tree in each task and serializes it recursively. With n products the tree has up
# to 2 ** n nodes, so it is only safe for small n. Above this limit, use level-wise Apriori joins instead.
MAX_FP_GROWTH_PRODUCTS = 18


@dataclass(frozen=True)
class Itemsets:
    """Frequent ``sets`` with schema ``(items, rarest, freq)``, mined from the baskets of ``n_users`` users.

    ``items`` is sorted by product code. ``rarest`` is the item with the fewest users, used as the join key to baskets.
    """

    sets: DataFrame
    n_users: int


def mine_itemsets(
    interactions: DataFrame,
    support: float,
    min_users: int = 1,
    max_tree_products: int = MAX_FP_GROWTH_PRODUCTS,
) -> Itemsets:
    """Mine all itemsets shared by at least a ``support`` fraction of users and by at least ``min_users`` users."""
    n_users = interactions.select("user_id").distinct().count()
    min_count = max(1, min_users, math.ceil(support * n_users))
    frequent_products, n_products = materialize_counted(
        users_per_product(interactions).filter(F.col("n_users") >= min_count)
    )
    if 0 < n_products <= max_tree_products:
        itemsets = _mine_with_fp_growth(interactions, frequent_products, min_count)
    else:
        itemsets = _mine_with_apriori(interactions, frequent_products, min_count)
    itemsets = itemsets.select(
        F.sort_array("items").alias("items"), F.col("items")[0].alias("rarest"), "freq"
    )
    return Itemsets(materialize(itemsets), n_users)


def derive_rules(itemsets: Itemsets, min_confidence: float) -> DataFrame:
    """Derive single-consequent association rules as ``(antecedent, rarest, consequent, freq, confidence, lift)``."""
    frequent_sets = itemsets.sets
    antecedents = frequent_sets.toDF("antecedent", "rarest", "antecedent_freq")
    consequents = (
        frequent_sets.filter(F.size("items") == 1)
        .select("rarest", "freq")
        .toDF("consequent", "own_freq")
    )
    return (
        _explode_leave_one_out(frequent_sets, removed="consequent", rest="antecedent")
        .join(antecedents, "antecedent")
        .withColumn("confidence", F.col("freq") / F.col("antecedent_freq"))
        .filter(F.col("confidence") >= min_confidence)
        .join(consequents, "consequent")
        .withColumn(
            "lift", F.col("confidence") / (F.col("own_freq") / itemsets.n_users)
        )
        .select("antecedent", "rarest", "consequent", "freq", "confidence", "lift")
    )


def find_closed_itemsets(itemsets: Itemsets) -> DataFrame:
    """Return ``(items, freq, is_maximal)`` for the itemsets that have no superset with the same frequency."""
    subsets = _explode_leave_one_out(itemsets.sets, removed="added", rest="items")
    max_superset_freqs = subsets.groupBy("items").agg(
        F.max("freq").alias("superset_freq")
    )
    return (
        itemsets.sets.join(max_superset_freqs, "items", "left")
        .filter(~F.equal_null("freq", "superset_freq"))
        .select("items", "freq", F.col("superset_freq").isNull().alias("is_maximal"))
    )


def with_rule_confidence(
    rules: DataFrame, interactions: DataFrame, name: str
) -> DataFrame:
    """Add each rule's confidence on ``interactions`` as column ``name``; null if no user matches the antecedent."""
    matches_by_rule = _apply_rules(rules, interactions).groupBy(
        "antecedent", "consequent"
    )
    confidences = matches_by_rule.agg(
        (F.count_if("has_consequent") / F.count("*")).alias(name)
    )
    return rules.join(confidences, ["antecedent", "consequent"], "left")


def recommend_from_rules(
    rules: DataFrame, interactions: DataFrame, n: int
) -> DataFrame:
    """Recommend unseen consequents of each user's matching rules as ``(user_id, rank, product, confidence, n_rules)``."""
    unseen_matches = _apply_rules(rules, interactions).filter(~F.col("has_consequent"))
    candidates = unseen_matches.groupBy(
        "user_id", F.col("consequent").alias("product")
    ).agg(F.max("confidence").alias("confidence"), F.count("*").alias("n_rules"))
    ranked = top_n_per_group(
        candidates, "user_id", [F.desc("confidence"), "product"], n
    )
    return ranked.select("user_id", "rank", "product", "confidence", "n_rules")


def _baskets(interactions: DataFrame, frequent_products: DataFrame) -> DataFrame:
    """Build ``(user_id, basket)`` rows restricted to ``frequent_products``."""
    filtered = semi_join(interactions, frequent_products, ["product"])
    return filtered.groupBy("user_id").agg(
        F.sort_array(F.collect_list("product")).alias("basket")
    )


def _join_contained_itemsets(
    baskets: DataFrame, itemsets: DataFrame, items_col: str, max_size: int
) -> DataFrame:
    """Join baskets to the itemsets they fully contain, using each itemset's ``rarest`` item as the join key."""
    joined = baskets.withColumn("rarest", F.explode("basket")).join(itemsets, "rarest")
    # Unroll the check per item: this supports codegen, whereas a higher-order array function does not.
    predicates = (
        f"array_contains(basket, get({items_col}, {index})) IS NOT FALSE"
        for index in range(max_size)
    )
    return joined.filter(" AND ".join(predicates))


def _apply_rules(rules: DataFrame, interactions: DataFrame) -> DataFrame:
    """Return one row per rule and user whose basket contains the antecedent, with a ``has_consequent`` flag."""
    products = rules.select(
        F.explode(F.array_append("antecedent", F.col("consequent"))).alias("product")
    )
    max_antecedent_size = rules.agg(F.max(F.size("antecedent"))).first()[0] or 1
    matches = _join_contained_itemsets(
        _baskets(interactions, products), rules, "antecedent", max_antecedent_size
    )
    return matches.withColumn(
        "has_consequent", F.array_contains("basket", F.col("consequent"))
    )


def _explode_leave_one_out(itemsets: DataFrame, removed: str, rest: str) -> DataFrame:
    exploded = itemsets.filter(F.size("items") > 1).withColumn(
        removed, F.explode("items")
    )
    return exploded.select(
        F.array_remove("items", F.col(removed)).alias(rest), removed, "freq"
    )


def _mine_with_fp_growth(
    interactions: DataFrame, products: DataFrame, min_count: int
) -> DataFrame:
    baskets, n_baskets = materialize_counted(
        _baskets(interactions, products).select("basket")
    )
    # FP-growth converts minSupport back to a count by rounding up; subtracting 0.5 makes that exactly min_count.
    fp_growth = FPGrowth(
        itemsCol="basket",
        minSupport=(min_count - 0.5) / n_baskets,
        numPartitions=MAX_FP_GROWTH_PRODUCTS,
    )
    return fp_growth.fit(baskets).freqItemsets


def _mine_with_apriori(
    interactions: DataFrame, products: DataFrame, min_count: int
) -> DataFrame:
    """Mine frequent itemsets level by level, with each itemset's items in ascending order of frequency."""
    is_a_first = F.col("users_a") <= F.col("users_b")
    pair_items = F.when(is_a_first, F.array("product_a", "product_b")).otherwise(
        F.array("product_b", "product_a")
    )
    pairs, n_itemsets = materialize_counted(
        count_pairs(interactions, min_count - 1).select(
            pair_items.alias("items"), F.col("n_users").alias("freq")
        )
    )
    levels = [
        products.select(
            F.array("product").alias("items"), F.col("n_users").alias("freq")
        ),
        pairs,
    ]
    baskets = None
    # A frequent itemset of size k + 1 requires k + 1 frequent subsets of size k.
    while n_itemsets > len(levels):
        # Materialize the candidates so that Spark knows how small they are and can avoid shuffling the baskets.
        candidates, n_candidates = materialize_counted(
            _generate_candidates(levels[-1], len(levels), pairs)
        )
        if not n_candidates:
            break
        if baskets is None:
            user_baskets = _baskets(
                interactions, pairs.select(F.explode("items").alias("product"))
            )
            baskets = materialize(
                user_baskets.filter(F.size("basket") > 2).groupBy("basket").count()
            )
        matches = _join_contained_itemsets(
            baskets.filter(F.size("basket") > len(levels)),
            candidates,
            "items",
            len(levels) + 1,
        )
        support_counts = matches.groupBy("items").agg(F.sum("count").alias("freq"))
        level, n_itemsets = materialize_counted(
            support_counts.filter(F.col("freq") >= min_count)
        )
        levels.append(level)
    return reduce(DataFrame.unionByName, levels)


def _generate_candidates(itemsets: DataFrame, size: int, pairs: DataFrame) -> DataFrame:
    """Generate candidates of ``size + 1`` items whose prefix, suffix and (first, last) pair are all frequent."""
    items = F.col("items")
    prefixes = itemsets.select(
        items[0].alias("rarest"), F.slice(items, 2, size - 1).alias("middle")
    )
    suffixes = itemsets.select(
        F.slice(items, 1, size - 1).alias("middle"), items[size - 1].alias("last")
    )
    endpoint_pairs = pairs.select(items[0].alias("rarest"), items[1].alias("last"))
    joined = prefixes.join(suffixes, "middle").join(
        endpoint_pairs, ["rarest", "last"], "left_semi"
    )
    return joined.select(
        "rarest", F.concat(F.array("rarest"), "middle", F.array("last")).alias("items")
    )
