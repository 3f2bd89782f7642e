"""Approximate counts for when exact ones are too expensive. Sketches cover all rows and are sized by target error."""

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.operators.interactions import INTERACTION_KEY, valid_events
from aislewise.operators.pairs import count_pairs
from aislewise.runtime.scratch import materialize


def _sketch(value_col: str, rsd: float) -> Column:
    """Build a HyperLogLog sketch with relative standard error ``rsd``. It stays small at low cardinality."""
    return F.hll_sketch_agg(value_col, math.ceil(2 * math.log2(1.04 / rsd)))


def estimate_products_per_user(events: DataFrame, rsd: float = 0.001) -> DataFrame:
    """Return ``(user_id, approx_products)`` in a single aggregation, without deduplicating events first."""
    estimate = F.hll_sketch_estimate(_sketch("product", rsd))
    return (
        valid_events(events).groupBy("user_id").agg(estimate.alias("approx_products"))
    )


def daily_reach_sketches(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Return ``(product, day, users)`` with a bounded-size sketch of distinct viewers per product and load date."""
    by_day = valid_events(events).groupBy(
        "product", F.to_date("loaded_at").alias("day")
    )
    return by_day.agg(_sketch("user_id", rsd).alias("users"))


def estimate_reach(
    sketches: DataFrame, end_date: date | None, lookback_days: Sequence[int]
) -> DataFrame:
    """Return ``(product, n_days, approx_users)`` for each lookback window ending on ``end_date``, inclusive."""
    age_days = F.datediff(F.lit(end_date).cast("date"), "day")
    exploded = sketches.withColumn("n_days", F.explode(F.lit(list(lookback_days))))
    return (
        exploded.filter(age_days.between(0, F.col("n_days") - 1))
        .groupBy("product", "n_days")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))
    )


def estimate_frequent_pairs(
    events: DataFrame, support: float, rsd: float = 0.01
) -> DataFrame:
    """Return ``(product_a, product_b, approx_users)`` for pairs exceeding roughly ``support`` of the interactions.

    Avoids the exact count's largest shuffle, which deduplicates all interactions. A sketch with relative
    standard error ``rsd`` estimates the distinct interaction count to derive the threshold, and only events
    for products whose row count exceeds it are shuffled. Their pairs are counted exactly.
    """
    df = valid_events(events).select(*INTERACTION_KEY)
    threshold = math.floor(
        support
        * df.agg(F.approx_count_distinct(F.xxhash64(*INTERACTION_KEY), rsd)).first()[0]
    )
    frequent_products = materialize(
        df.groupBy("product").count().filter(F.col("count") > threshold)
    )
    pairs = count_pairs(
        materialize(df.join(frequent_products, "product", "left_semi").distinct()),
        threshold,
    )
    return pairs.select(
        "product_a", "product_b", F.col("n_users").alias("approx_users")
    )
