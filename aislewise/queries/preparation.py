"""Data preparation queries that derive interactions, ratings and counts from stored events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.times import time_literal
from aislewise.operators import interactions as cleaning
from aislewise.operators.dictionary import build_dictionary, encode_ratings
from aislewise.operators.estimates import estimate_products_per_user
from aislewise.plans.upkeep import AppendOnlyDictionary, DailyViewerSketches
from aislewise.queries.common import EVENT_TABLES, read_interactions
from aislewise.runtime.scratch import scratch_folder
from aislewise.sources.shop import read_table
from aislewise.sources.tables import write_table


def interactions(
    spark: SparkSession, data_dir: str, table: str = "product_views"
) -> DataFrame:
    """Clean and deduplicate an event table into user-product pairs, with the event count for each."""
    return cleaning.interactions_with_counts(
        read_table(spark, data_dir, table)
    ).withColumnRenamed("n_events", "n_views")


def interaction_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid view and cart rows with their rejection reason."""
    rejected_views_df, rejected_carts_df = (
        cleaning.rejected_events(read_table(spark, data_dir, table)).select(
            F.lit(event_type).alias("event_type"), "*"
        )
        for event_type, table in EVENT_TABLES.items()
    )
    return write_table(
        rejected_views_df.unionByName(rejected_carts_df), scratch_folder(spark)
    )


def product_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dictionary that maps viewed products to zero-based IDs in product code order."""
    valid_df = cleaning.valid_events(read_table(spark, data_dir, "product_views"))
    return write_table(build_dictionary(valid_df), scratch_folder(spark))


def extend_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the dictionary for all earlier loads, then append the new products from the latest load."""
    views_df = read_table(spark, data_dir, "product_views")
    in_latest_load = F.col("loaded_at") == time_literal(
        cleaning.latest_load_time(views_df)
    )
    dictionary = AppendOnlyDictionary(spark, scratch_folder(spark))
    dictionary.extend(views_df.filter(~in_latest_load))
    dictionary.extend(views_df.filter(in_latest_load))
    return dictionary.read()


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode interactions as integer-keyed ratings for training the factor model."""
    interactions_df = read_interactions(spark, data_dir)
    return encode_ratings(interactions_df, build_dictionary(interactions_df))


def rating_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, rating, user and product counts, plus the count thresholds for the default supports."""
    return cleaning.summarize(read_table(spark, data_dir, "product_views"))


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize what each load added to the view table, to detect bad loads and decide when to rebuild."""
    return cleaning.summarize_loads(read_table(spark, data_dir, "product_views"))


def user_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each user's number of distinct viewed products as the view ``user_product_counts``."""
    interactions_df = cleaning.distinct_interactions(
        read_table(spark, data_dir, "product_views")
    )
    return write_table(
        cleaning.products_per_user(interactions_df),
        scratch_folder(spark),
        view="user_product_counts",
    )


def product_user_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct users who viewed each product, added it to their cart, and did both."""
    return cleaning.viewers_and_carters(
        *(read_table(spark, data_dir, table) for table in EVENT_TABLES.values())
    )


def user_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each user's viewed products, sorted by product code."""
    return cleaning.transactions(read_interactions(spark, data_dir))


def approx_user_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct product count per user directly from view events, with about 0.1% error."""
    return estimate_products_per_user(read_table(spark, data_dir, "product_views"))


def approx_product_reach(
    spark: SparkSession, data_dir: str, periods: tuple[int, ...] = (7, 28, 365)
) -> DataFrame:
    """Write daily sketches per product and use them to estimate distinct viewers for each lookback period."""
    views_df = read_table(spark, data_dir, "product_views")
    sketches = DailyViewerSketches(spark, scratch_folder(spark))
    sketches.add(views_df)
    latest_loaded_at = cleaning.latest_load_time(views_df)
    return sketches.reach(latest_loaded_at and latest_loaded_at.date(), periods)
