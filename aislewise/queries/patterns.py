"""Frequent itemsets and association rules."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.lists import comma_join
from aislewise.functions.parsing import count_fields
from aislewise.operators import patterns
from aislewise.queries.common import (
    mine_long_tail_itemsets,
    derive_long_tail_rules,
    read_interactions,
)
from aislewise.runtime.scratch import materialize, scratch_folder
from aislewise.settings import DEFAULTS
from aislewise.sources.exports import ResultFiles


def itemsets_export(
    spark: SparkSession,
    data_dir: str,
    support: float = DEFAULTS.itemset_support,
    output: str | None = None,
) -> DataFrame:
    """Write the frequent-itemset file at the given support, and return its lines."""
    files = ResultFiles(spark, output or scratch_folder(spark))
    files.write_itemsets(
        patterns.mine_itemsets(read_interactions(spark, data_dir), support).sets
    )
    return files.read_itemsets().select("line", count_fields("line").alias("n_items"))


def rules_export(
    spark: SparkSession,
    data_dir: str,
    support: float = DEFAULTS.itemset_support,
    output: str | None = None,
) -> DataFrame:
    """Write the association rule file at the given support and default confidence, and return its rules."""
    itemsets = patterns.mine_itemsets(read_interactions(spark, data_dir), support)
    files = ResultFiles(spark, output or scratch_folder(spark))
    files.write_rules(patterns.derive_rules(itemsets, DEFAULTS.min_confidence))
    return files.read_rules().select(
        F.col("subject").alias("rule"), F.col("figure").alias("confidence")
    )


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine all itemsets, of any size, co-viewed by at least 0.2% of users."""
    itemsets = mine_long_tail_itemsets(read_interactions(spark, data_dir)).sets
    return itemsets.select(
        comma_join("items").alias("itemset"), F.size("items").alias("n_items"), "freq"
    )


def closed_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closed long-tail itemsets: those with no proper superset of equal support."""
    closed = patterns.find_closed_itemsets(
        mine_long_tail_itemsets(read_interactions(spark, data_dir))
    )
    return closed.select(comma_join("items").alias("itemset"), "freq", "is_maximal")


def association_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive long-tail association rules from product views, with confidence and lift."""
    rules = derive_long_tail_rules(read_interactions(spark, data_dir))
    return rules.select(
        comma_join("antecedent").alias("antecedent"),
        "consequent",
        "freq",
        "confidence",
        "lift",
    )


def cart_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine cross-selling rules from cart events, and compute each rule's confidence on product views."""
    rules = materialize(
        derive_long_tail_rules(read_interactions(spark, data_dir, "cart_adds"))
    )
    scored_rules = patterns.with_rule_confidence(
        rules, read_interactions(spark, data_dir), "view_confidence"
    )
    return scored_rules.select(
        comma_join("antecedent").alias("antecedent"),
        "consequent",
        "freq",
        "confidence",
        "view_confidence",
    )


def rule_recommendations(
    spark: SparkSession, data_dir: str, n: int = DEFAULTS.n_recommendations
) -> DataFrame:
    """Apply the long-tail rules to each user's views and recommend the consequents they have not viewed."""
    interactions = read_interactions(spark, data_dir)
    return patterns.recommend_from_rules(
        materialize(derive_long_tail_rules(interactions)), interactions, n
    )
