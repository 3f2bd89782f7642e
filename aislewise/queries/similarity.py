"""Product co-occurrence queries: pair counts, similar-product lists and results derived from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.lists import comma_join
from aislewise.operators import estimates, similarity
from aislewise.operators.interactions import (
    interactions_with_first_load,
    valid_events,
    without_heavy_users,
)
from aislewise.operators.pairs import find_cosine_pairs, frequent_pairs
from aislewise.plans.rebuilds import SimilarListVersions
from aislewise.plans.upkeep import PairCountStore
from aislewise.queries.common import (
    LONG_TAIL_PAIR_SUPPORT,
    read_interactions,
    week_before_last_load,
)
from aislewise.runtime.scratch import materialize, scratch_folder
from aislewise.runtime.session import run_concurrently
from aislewise.settings import DEFAULTS
from aislewise.sources.exports import ResultFiles
from aislewise.sources.shop import read_table
from aislewise.sources.tables import write_table

_PAIR_COLUMNS = ["product_a", "product_b"]


def pair_counts(
    spark: SparkSession, data_dir: str, support: float = LONG_TAIL_PAIR_SUPPORT
) -> DataFrame:
    """Count the users who co-viewed each product pair above the support threshold."""
    return frequent_pairs(read_interactions(spark, data_dir), support).select(
        *_PAIR_COLUMNS, "n_users"
    )


def pair_counts_without_heavy_users(
    spark: SparkSession,
    data_dir: str,
    max_products: int = 100,
    support: float = LONG_TAIL_PAIR_SUPPORT,
) -> DataFrame:
    """Count pairs after excluding users who viewed more than ``max_products`` products, such as crawlers."""
    filtered_df = materialize(
        without_heavy_users(read_interactions(spark, data_dir), max_products)
    )
    return frequent_pairs(filtered_df, support).select(*_PAIR_COLUMNS, "n_users")


def pair_support_sweep(
    spark: SparkSession,
    data_dir: str,
    supports_ppm: tuple[int, ...] = (70_000, 10_000, 1_000, 100, 10),
) -> DataFrame:
    """Count the pairs and products above each candidate support threshold, given in parts per million."""
    return similarity.support_sweep(read_interactions(spark, data_dir), supports_ppm)


def pair_counts_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store pair counts as of a week before the latest load, merge later loads, and return the increased counts."""
    views_df = read_table(spark, data_dir, "product_views")
    in_baseline = F.col("loaded_at") <= week_before_last_load(views_df)
    store = PairCountStore(spark, scratch_folder(spark))
    store.add(valid_events(views_df.filter(in_baseline)))
    store.add(valid_events(views_df.filter(~in_baseline)))
    return store.last_growth()


def similar_products(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULTS.max_sims,
    support: float = LONG_TAIL_PAIR_SUPPORT,
) -> DataFrame:
    """Rank each product's most co-viewed products, with a default support low enough to cover the long tail."""
    return similarity.top_similar(
        frequent_pairs(read_interactions(spark, data_dir), support), n
    )


def similar_lists(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULTS.max_sims,
    support: float = DEFAULTS.pair_support,
    output: str | None = None,
) -> DataFrame:
    """Publish each product's list of most co-viewed products as the view ``similar_lists``."""
    lists_df = similarity.similar_lists(
        frequent_pairs(read_interactions(spark, data_dir), support), n
    )
    published_df = write_table(
        lists_df, output or scratch_folder(spark), view="similar_lists"
    )
    return published_df.select(
        "product", comma_join("sims").alias("sims"), F.size("sims").alias("n_sims")
    )


def similar_pairs_export(
    spark: SparkSession,
    data_dir: str,
    support: float = DEFAULTS.pair_support,
    output: str | None = None,
) -> DataFrame:
    """Write all similar pairs to a timestamped export for the shop, and return its lines."""
    files = ResultFiles(spark, output or scratch_folder(spark))
    files.write_pairs(frequent_pairs(read_interactions(spark, data_dir), support))
    return files.read_pairs()


def similar_list_changes(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULTS.max_sims,
    support: float = LONG_TAIL_PAIR_SUPPORT,
) -> DataFrame:
    """Diff the similar-product lists against those from a week earlier, so the shop can import only the changes."""
    views_df = read_table(spark, data_dir, "product_views")
    current_df = materialize(interactions_with_first_load(views_df))
    previous_df = current_df.filter(
        F.col("first_loaded_at") <= week_before_last_load(views_df)
    )

    def build_lists(interactions_df: DataFrame) -> DataFrame:
        lists_df = similarity.similar_lists(frequent_pairs(interactions_df, support), n)
        return lists_df.withColumn("sims", comma_join("sims"))

    return similarity.diff_similar_lists(
        *run_concurrently(
            spark, [lambda: build_lists(previous_df), lambda: build_lists(current_df)]
        )
    )


def rebuild_on_request(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one version of the similar-product lists per valid rebuild request, and return all versions."""
    versions = SimilarListVersions(spark, output or scratch_folder(spark))
    versions.rebuild(
        *(
            read_table(spark, data_dir, table)
            for table in ("rebuild_requests", "product_views")
        )
    )
    lists_df = (
        versions.read("lists")
        .filter(F.size("sims") > 0)
        .withColumn("sims", comma_join("sims"))
    )
    return lists_df.withColumnRenamed("rebuild_id", "request_id")


def cosine_similar_products(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULTS.max_sims,
    support: float = LONG_TAIL_PAIR_SUPPORT,
) -> DataFrame:
    """Rank similar products by cosine similarity to reduce popularity bias."""
    return similarity.top_by_cosine(
        frequent_pairs(read_interactions(spark, data_dir), support), n
    )


def viewed_and_carted(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULTS.max_sims,
    support: float = LONG_TAIL_PAIR_SUPPORT,
) -> DataFrame:
    """For each viewed product, rank the other products that its viewers added to their carts."""
    views_df = read_interactions(spark, data_dir)
    carts_df = read_interactions(spark, data_dir, "cart_adds")
    return similarity.top_carted_by_viewers(views_df, carts_df, support, n)


def cooccurrence_recommendations(
    spark: SparkSession,
    data_dir: str,
    n: int = DEFAULTS.n_recommendations,
    support: float = LONG_TAIL_PAIR_SUPPORT,
) -> DataFrame:
    """Recommend products similar to those each user viewed, using co-occurrence instead of a factor model."""
    interactions_df = read_interactions(spark, data_dir)
    similar_df = similarity.top_similar(
        frequent_pairs(interactions_df, support), DEFAULTS.max_sims
    )
    return similarity.recommend_from_similar(
        interactions_df, materialize(similar_df), n
    )


def similar_product_groups(
    spark: SparkSession,
    data_dir: str,
    min_cosine: float = 0.25,
    support: float = LONG_TAIL_PAIR_SUPPORT,
) -> DataFrame:
    """Group products for merchandising by finding connected components in the co-view similarity graph."""
    return similarity.find_product_groups(
        frequent_pairs(read_interactions(spark, data_dir), support), min_cosine
    )


def approx_frequent_pairs(
    spark: SparkSession, data_dir: str, support: float = 0.0005, accuracy: float = 0.01
) -> DataFrame:
    """Find frequently co-viewed pairs using an estimated threshold, without deduplicating the long tail."""
    return estimates.estimate_frequent_pairs(
        read_table(spark, data_dir, "product_views"), support, accuracy
    )


def approx_cosine_pairs(
    spark: SparkSession, data_dir: str, cosine: float = 0.3, min_users: int = 5
) -> DataFrame:
    """Find pairs with a cosine similarity of at least ``cosine`` across the full catalogue, using lossless pruning."""
    pairs_df = find_cosine_pairs(read_interactions(spark, data_dir), cosine, min_users)
    return pairs_df.select(*_PAIR_COLUMNS, F.col("cosine").alias("approx_cosine"))
