"""Extract and summarize interactions, the distinct ``(user_id, product)`` pairs used as input to every model.

An event row is valid if its product is populated and its user id is a 32-bit integer. Product codes are
compared byte by byte.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.functions.lists import comma_join, ordered_list
from aislewise.functions.parsing import is_filled, is_integer, parse_user_id
from aislewise.operators.joins import bloom_semi_join
from aislewise.runtime.scratch import materialize
from aislewise.settings import DEFAULTS, RetrainSettings

INTERACTION_KEY = ("user_id", "product")


def _is_valid_event() -> Column:
    return is_filled(F.col("p_id")) & parse_user_id(F.col("u_id")).isNotNull()


def valid_events(events: DataFrame) -> DataFrame:
    """Return the valid event rows with ``user_id`` and ``product`` columns added."""
    key_columns = {"user_id": parse_user_id(F.col("u_id")), "product": F.col("p_id")}
    return events.filter(_is_valid_event()).withColumns(key_columns)


def rejected_events(events: DataFrame) -> DataFrame:
    """Return ``(row_key, reason, u_id, p_id)`` for each invalid event row."""
    raw_user_id = F.col("u_id")
    reason = (
        F.when(~is_filled(F.col("p_id")), "no_product")
        .when(~is_filled(raw_user_id), "no_user")
        .when(~is_integer(raw_user_id), "user_not_integer")
        .otherwise("user_out_of_range")
    )
    return events.filter(~_is_valid_event()).select(
        "row_key", reason.alias("reason"), "u_id", "p_id"
    )


def distinct_interactions(events: DataFrame) -> DataFrame:
    """Return distinct ``(user_id, product)`` pairs. Materialize the result if it will be read repeatedly."""
    return valid_events(events).select(*INTERACTION_KEY).distinct()


def events_for_users(events: DataFrame, users: DataFrame) -> DataFrame:
    """Return the valid events for ``users``, using a Bloom filter to avoid shuffling the whole table."""
    return bloom_semi_join(valid_events(events), users, ["user_id"])


def interactions_with_counts(events: DataFrame) -> DataFrame:
    """Return each interaction with its event count, ``n_events``."""
    return (
        valid_events(events)
        .groupBy(*INTERACTION_KEY)
        .agg(F.count("*").alias("n_events"))
    )


def interactions_with_first_load(events: DataFrame) -> DataFrame:
    """Return each interaction with ``first_loaded_at``, which allows point-in-time reconstruction."""
    return (
        valid_events(events)
        .groupBy(*INTERACTION_KEY)
        .agg(F.min("loaded_at").alias("first_loaded_at"))
    )


def latest_load_time(events: DataFrame) -> datetime | None:
    """Return the latest ``loaded_at``, including invalid rows, or None if the table is empty."""
    return events.agg(F.max("loaded_at")).first()[0]


def products_per_user(interactions: DataFrame) -> DataFrame:
    """Count each user's products, returning ``(user_id, n_products)``."""
    return interactions.groupBy("user_id").agg(F.count("*").alias("n_products"))


def users_per_product(interactions: DataFrame) -> DataFrame:
    """Count each product's users, returning ``(product, n_users)``."""
    return interactions.groupBy("product").agg(F.count("*").alias("n_users"))


def without_heavy_users(interactions: DataFrame, max_products: int) -> DataFrame:
    """Drop all interactions of users with more than ``max_products`` products, such as crawlers."""
    heavy_users = materialize(
        products_per_user(interactions).filter(F.col("n_products") > max_products)
    )
    return interactions.join(heavy_users, "user_id", "left_anti")


def summarize(events: DataFrame, settings: RetrainSettings = DEFAULTS) -> DataFrame:
    """Compute a one-row summary of a run's input counts and absolute support thresholds in a single scan."""
    is_valid = _is_valid_event()
    event_counts = events.groupBy(
        F.when(is_valid, parse_user_id(F.col("u_id"))).alias("user_id"),
        F.when(is_valid, F.col("p_id")).alias("product"),
    ).agg(F.count("*").alias("n"))
    totals = event_counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_rows"),
        F.coalesce(
            F.sum(F.when(F.col("user_id").isNull(), F.col("n"))), F.lit(0)
        ).alias("n_skipped"),
        F.count("user_id").alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("product").alias("n_products"),
    )
    return totals.withColumns(
        {
            "pair_threshold": F.floor(F.col("n_ratings") * settings.pair_support),
            "itemset_min_users": F.ceil(F.col("n_users") * settings.itemset_support),
        }
    )


def summarize_loads(events: DataFrame) -> DataFrame:
    """Count total rows, skipped rows, and first-seen interactions, users and products per ``loaded_at``."""
    first_seen = materialize(
        interactions_with_first_load(events).withColumnRenamed(
            "first_loaded_at", "loaded_at"
        )
    )
    first_load = F.min("loaded_at").alias("loaded_at")
    first_seen_by_metric = {
        "n_new_interactions": first_seen,
        "n_new_users": first_seen.groupBy("user_id").agg(first_load),
        "n_new_products": first_seen.groupBy("product").agg(first_load),
    }
    loads = events.groupBy("loaded_at").agg(
        F.count("*").alias("n_rows"), F.count_if(~_is_valid_event()).alias("n_skipped")
    )
    for metric, df in first_seen_by_metric.items():
        loads = loads.join(
            df.groupBy("loaded_at").agg(F.count("*").alias(metric)), "loaded_at", "left"
        )
    return loads.fillna(0, list(first_seen_by_metric))


def viewers_and_carters(views: DataFrame, carts: DataFrame) -> DataFrame:
    """For each product, count the users who viewed it, added it to their cart, and did both."""
    events = (
        valid_events(views)
        .select(*INTERACTION_KEY, F.lit(True).alias("is_view"))
        .unionByName(
            valid_events(carts).select(*INTERACTION_KEY, F.lit(False).alias("is_view"))
        )
    )
    interaction_flags = events.groupBy(*INTERACTION_KEY).agg(
        F.bool_or("is_view").alias("viewed"),
        F.bool_or(~F.col("is_view")).alias("carted"),
    )
    return interaction_flags.groupBy("product").agg(
        F.count_if("viewed").alias("n_viewers"),
        F.count_if("carted").alias("n_carters"),
        F.count_if(F.col("viewed") & F.col("carted")).alias("n_both"),
    )


def transaction_pieces(interactions: DataFrame) -> DataFrame:
    """Return each user's products, sorted by code, as comma-separated chunks ``(user_id, piece_no, ...)``.

    Chunks follow a range partitioning on user and product. Nearly every user has a single chunk, while a
    crawler's large history is sorted and concatenated across multiple tasks.
    """
    partitioned = interactions.repartitionByRange(*INTERACTION_KEY).withColumn(
        "piece_no", F.spark_partition_id()
    )
    return partitioned.groupBy("user_id", "piece_no").agg(
        comma_join(F.sort_array(F.collect_list("product"))).alias("products"),
        F.count("*").alias("n_products"),
    )


def transactions(interactions: DataFrame) -> DataFrame:
    """Return ``(user_id, products, n_products)`` with each user's chunks concatenated into one string."""
    return (
        transaction_pieces(interactions)
        .groupBy("user_id")
        .agg(
            comma_join(ordered_list("products", "piece_no")).alias("products"),
            F.sum("n_products").alias("n_products"),
        )
    )
