"""Scoring queries on the stored model: the user and product vectors supplied with the shop's tables."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators import recommendations
from aislewise.operators.evaluation import cart_hits
from aislewise.operators.factorization import loss_per_user
from aislewise.operators.interactions import distinct_interactions, products_per_user
from aislewise.operators.segments import segment_users
from aislewise.plans.retraining import write_recommendations
from aislewise.queries.common import read_interactions
from aislewise.runtime.scratch import scratch_folder
from aislewise.settings import DEFAULTS
from aislewise.sources.exports import ResultFiles, recommendation_line
from aislewise.sources.models import read_stored_model
from aislewise.sources.shop import read_table
from aislewise.sources.tables import write_table


def score_top_products(
    spark: SparkSession, data_dir: str, n: int = DEFAULTS.n_recommendations
) -> DataFrame:
    """Return each user's top ``n`` products by score, including those already viewed."""
    return recommendations.rank_products(read_stored_model(spark, data_dir), n)


def reco_exclude_seen(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the recommendation file with each active user's top three unseen products."""
    files = ResultFiles(spark, output or scratch_folder(spark))
    return write_recommendations(
        read_stored_model(spark, data_dir), read_interactions(spark, data_dir), files
    )


def reco_positional(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the recommendation file in positional mode and count the already-viewed products recommended per user."""
    interactions_df = read_interactions(spark, data_dir)
    files = ResultFiles(spark, output or scratch_folder(spark))
    ranking_df = write_recommendations(
        read_stored_model(spark, data_dir),
        interactions_df,
        files,
        replace(DEFAULTS, positional=True),
    )
    lines_df = files.read_recommendations().join(
        products_per_user(interactions_df), "user_id"
    )
    return lines_df.join(
        recommendations.count_leaks(ranking_df, interactions_df), "user_id", "left"
    ).select(
        "user_id",
        F.col("n_products").alias("n_seen"),
        recommendation_line().alias("line"),
        F.coalesce("n_leaked", F.lit(0)).alias("n_leaked"),
    )


def approx_top_products(
    spark: SparkSession,
    data_dir: str,
    n: int = 10,
    recall: float = 0.95,
    probe_share: float = 0.03,
) -> DataFrame:
    """Approximate each user's top ``n`` unseen products by scoring only their cluster's candidate set.

    Candidate sets are sized to reach ``recall``, measured against exact rankings for ``probe_share`` of the users.
    """
    model = read_stored_model(spark, data_dir)
    interactions_df = read_interactions(spark, data_dir)
    return recommendations.rank_approximately(
        model, n, interactions_df, recall, probe_share
    )


def product_audiences(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """Build a marketing audience for each product from the top ``n`` users who have not viewed it yet."""
    return recommendations.rank_audiences(
        read_stored_model(spark, data_dir), n, read_interactions(spark, data_dir)
    )


def factor_similar_products(
    spark: SparkSession, data_dir: str, n: int = DEFAULTS.max_sims
) -> DataFrame:
    """Find each product's nearest neighbours in factor space, which works even when co-views are sparse."""
    return recommendations.find_nearest_products(
        read_table(spark, data_dir, "product_vectors"), n
    )


def reco_cart_hits(
    spark: SparkSession, data_dir: str, n: int = DEFAULTS.n_recommendations
) -> DataFrame:
    """Count the users each product is recommended to, and how many of them added it to their cart."""
    model = read_stored_model(spark, data_dir)
    interactions_df = read_interactions(spark, data_dir)
    ranking_df = recommendations.rank_products(
        model, recommendations.build_top_n_requests(interactions_df, n), interactions_df
    )
    return cart_hits(
        ranking_df,
        distinct_interactions(read_table(spark, data_dir, "cart_adds")),
        model.products,
    )


def stored_model_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored model's per-user loss on the current views, to decide when to retrain."""
    interactions_df = distinct_interactions(
        read_table(spark, data_dir, "product_views")
    )
    return loss_per_user(read_stored_model(spark, data_dir), interactions_df)


def user_segments(
    spark: SparkSession, data_dir: str, n_segments: int = 12, output: str | None = None
) -> DataFrame:
    """Cluster users into marketing segments by their factor vectors, and write each segment's centroid and size."""
    segments = segment_users(read_table(spark, data_dir, "user_vectors"), n_segments)
    write_table(
        segments.centres, output or scratch_folder(spark), view="segment_centres"
    )
    return segments.members
