"""Training, refitting and evaluation of the factor model."""

from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.lists import comma_join
from aislewise.operators.evaluation import Holdout, tune_factor_count
from aislewise.operators.factorization import FactorModel, FoldIn, TrainingSet, fit
from aislewise.operators.interactions import distinct_interactions, users_per_product
from aislewise.operators.pairs import frequent_pairs
from aislewise.operators.patterns import recommend_from_rules
from aislewise.operators.recommendations import build_popularity_model, rank_products
from aislewise.operators.similarity import recommend_from_similar, top_similar
from aislewise.plans.refitting import refit
from aislewise.plans.retraining import quarantine_rows, write_recommendations
from aislewise.queries.common import (
    LONG_TAIL_PAIR_SUPPORT,
    derive_long_tail_rules,
    read_interactions,
)
from aislewise.runtime.scratch import materialize, scratch_folder
from aislewise.runtime.session import run_concurrently
from aislewise.settings import DEFAULTS
from aislewise.sources.exports import ResultFiles
from aislewise.sources.models import ModelStore, read_stored_model
from aislewise.sources.shop import read_table
from aislewise.sources.tables import Table


def _train_and_save(interactions: DataFrame, output: str) -> FactorModel:
    store = ModelStore(interactions.sparkSession, f"{output}/model")
    return store.load(
        store.save(fit(TrainingSet(interactions)), settings=asdict(DEFAULTS.factors))
    )


def train_factor_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit the factor model, save it with its product dictionary, and return the saved vectors."""
    output = output or scratch_folder(spark)
    quarantine_rows(read_table(spark, data_dir, "product_views"), output)
    model = _train_and_save(read_interactions(spark, data_dir), output)
    users, products = (
        vectors.select(
            F.lit(side).alias("side"),
            F.col(key).cast("string").alias("id"),
            "n_interactions",
            "features",
        )
        for side, key, vectors in (
            ("user", "user_id", model.users),
            ("product", "product", model.products),
        )
    )
    return users.unionByName(products)


def recommend_all_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Fit and save the factor model, and export three unseen products as recommendations for each user."""
    interactions = read_interactions(spark, data_dir)
    output = output or scratch_folder(spark)
    return write_recommendations(
        _train_and_save(interactions, output), interactions, ResultFiles(spark, output)
    )


def recommend_from_views_and_carts(
    spark: SparkSession, data_dir: str, n: int = DEFAULTS.n_recommendations
) -> DataFrame:
    """Train on view and cart events, and recommend products each user has neither viewed nor added to a cart."""
    events = read_table(spark, data_dir, "product_views").unionByName(
        read_table(spark, data_dir, "cart_adds")
    )
    interactions = materialize(distinct_interactions(events))
    return rank_products(fit(TrainingSet(interactions)), n, interactions)


def fold_in_users(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute vectors for new users from their views, and append them to a copy of the stored user vectors."""
    model = read_stored_model(spark, data_dir)
    interactions = distinct_interactions(read_table(spark, data_dir, "product_views"))
    new_vectors = FoldIn(model.products).user_vectors(
        interactions.join(model.users, "user_id", "left_anti")
    )
    user_vectors = Table(
        spark, output or scratch_folder(spark), "user_id BIGINT, features ARRAY<FLOAT>"
    )
    user_vectors.replace(model.users)
    user_vectors.append(new_vectors)
    weights = new_vectors.select(
        "user_id", F.posexplode("features").alias("place", "weight")
    )
    return weights.select("user_id", (F.col("place") + 1).alias("factor_no"), "weight")


def warm_start_refit(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Retrain from the stored product vectors, and report the loss after each of the 20 iterations."""
    initial_vectors = read_table(spark, data_dir, "product_vectors")
    losses = refit(
        read_interactions(spark, data_dir),
        initial_vectors,
        output or scratch_folder(spark),
    )
    return spark.createDataFrame(
        list(enumerate(losses, 1)), "round_no INT, loss DOUBLE"
    )


def holdout_evaluation(
    spark: SparkSession, data_dir: str, n: int = DEFAULTS.n_recommendations
) -> DataFrame:
    """Hold out each user's latest product from training, and report whether it is among their recommendations."""
    holdout = Holdout(read_table(spark, data_dir, "product_views"))
    outcomes = holdout.outcomes(
        holdout.recommend(fit(TrainingSet(holdout.training)), n)
    )
    return outcomes.select(
        "user_id", "held_out", comma_join("products").alias("recommended"), "hit"
    )


def tune_factor_model(
    spark: SparkSession,
    data_dir: str,
    factor_counts: tuple[int, ...] = (10, 20, 30),
    output: str | None = None,
) -> DataFrame:
    """Compare factor counts by holdout hit rate, and save the best model."""
    holdout = Holdout(read_table(spark, data_dir, "product_views"))
    trials = tune_factor_count(holdout, factor_counts, DEFAULTS.n_recommendations)
    best = trials[0]
    store = ModelStore(spark, f"{output or scratch_folder(spark)}/model")
    store.save(best.model, settings=asdict(best.settings), hit_rate=best.hit_rate)
    return spark.createDataFrame(
        [
            (
                t.settings.n_factors,
                holdout.n_training,
                holdout.n_tested,
                t.hit_rate,
                t is best,
            )
            for t in trials
        ],
        "n_factors INT, n_train BIGINT, n_tested BIGINT, hit_rate DOUBLE, is_best BOOLEAN",
    )


def compare_recommenders(
    spark: SparkSession, data_dir: str, n: int = DEFAULTS.n_recommendations
) -> DataFrame:
    """Evaluate item similarity, association rules and the factor model against a popularity baseline."""
    holdout = Holdout(read_table(spark, data_dir, "product_views"))
    train_df = holdout.training

    def recommend_by_similarity() -> DataFrame:
        similar = top_similar(
            frequent_pairs(train_df, LONG_TAIL_PAIR_SUPPORT), DEFAULTS.max_sims
        )
        return recommend_from_similar(train_df, materialize(similar), n)

    recommenders = {
        "popularity": lambda: holdout.recommend(
            build_popularity_model(holdout.tested, users_per_product(train_df)), n
        ),
        "similar_lists": recommend_by_similarity,
        "rules": lambda: recommend_from_rules(
            materialize(derive_long_tail_rules(train_df)), train_df, n
        ),
        "factors": lambda: holdout.recommend(fit(TrainingSet(train_df)), n),
    }
    rankings = zip(recommenders, run_concurrently(spark, recommenders.values()))
    reports = (
        holdout.report(ranking).select(F.lit(name).alias("method"), "*")
        for name, ranking in rankings
    )
    return reduce(DataFrame.unionByName, reports)
