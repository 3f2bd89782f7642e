"""Evaluate recommendations against users' subsequent view and add-to-cart events."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.factorization import FactorModel, TrainingSet, fit
from aislewise.operators.interactions import INTERACTION_KEY, valid_events
from aislewise.operators.least_squares import BlockLimits
from aislewise.operators.recommendations import (
    collect_recommendation_lists,
    build_top_n_requests,
    rank_products,
)
from aislewise.runtime.scratch import materialize, materialize_counted
from aislewise.runtime.session import MAX_CONCURRENT_JOBS, run_concurrently
from aislewise.settings import FactorSettings


class Holdout:
    """A leave-one-out split of events into ``training`` interactions and ``tested`` rows of ``(user_id, held_out)``.

    For each user with two or more products, the one whose first event was loaded last is held out.
    """

    def __init__(self, events: DataFrame):
        first_event = F.min(F.struct("loaded_at", "row_key")).alias("first_event")
        interactions = materialize(
            valid_events(events).groupBy(*INTERACTION_KEY).agg(first_event)
        )
        latest_per_user = interactions.groupBy("user_id").agg(
            F.max_by("product", "first_event").alias("held_out"),
            F.count("*").alias("n"),
        )
        self.tested, self.n_tested = materialize_counted(
            latest_per_user.filter(F.col("n") > 1).drop("n")
        )
        held_out = self.tested.toDF(*INTERACTION_KEY)
        self.training, self.n_training = materialize_counted(
            interactions.select(*INTERACTION_KEY).join(
                held_out, list(INTERACTION_KEY), "left_anti"
            )
        )

    def recommend(self, model: FactorModel, n: int) -> DataFrame:
        """Return the model's top ``n`` products for each test user, excluding their training interactions."""
        return rank_products(model, build_top_n_requests(self.tested, n), self.training)

    def outcomes(self, ranking: DataFrame) -> DataFrame:
        """Return ``(user_id, held_out, products, hit)`` for every test user."""
        recommendations = collect_recommendation_lists(ranking, self.tested)
        return recommendations.withColumn(
            "hit", F.array_contains("products", F.col("held_out"))
        )

    def hit_rate(self, ranking: DataFrame) -> float:
        """Return the fraction of test users whose held-out product is in the ranking; 0 if the test set is empty."""
        hits = self.tested.toDF(*INTERACTION_KEY).join(
            ranking, list(INTERACTION_KEY), "left_semi"
        )
        return hits.count() / max(1, self.n_tested)

    def report(self, ranking: DataFrame) -> DataFrame:
        """Return a one-row summary of test users, users served, hits, hit rate and distinct products recommended."""
        is_hit = F.col("product") == F.col("held_out")
        return ranking.join(self.tested, "user_id").agg(
            F.lit(self.n_tested).cast("bigint").alias("n_tested"),
            F.count_if(F.col("rank") == 1).alias("n_served"),
            F.count_if(is_hit).alias("n_hits"),
            (F.count_if(is_hit) / max(1, self.n_tested)).alias("hit_rate"),
            F.count_distinct("product").alias("n_products"),
        )


@dataclass(frozen=True)
class Trial:
    """The settings, fitted model and hit rate of one hyperparameter trial."""

    settings: FactorSettings
    model: FactorModel
    hit_rate: float


def tune_factor_count(
    holdout: Holdout,
    factor_counts: Sequence[int],
    n: int,
    settings: FactorSettings = FactorSettings(),
) -> list[Trial]:
    """Fit and evaluate one model per factor count. Trials are sorted by highest hit rate, then fewest factors."""
    training = TrainingSet(holdout.training)

    def run_trial(n_factors: int) -> Trial:
        trial_settings = replace(settings, n_factors=n_factors)
        model = fit(
            training,
            trial_settings,
            BlockLimits(core_share=1 / min(len(factor_counts), MAX_CONCURRENT_JOBS)),
        )
        return Trial(
            trial_settings, model, holdout.hit_rate(holdout.recommend(model, n))
        )

    trials = run_concurrently(
        training.spark, [partial(run_trial, n_factors) for n_factors in factor_counts]
    )
    return sorted(trials, key=lambda trial: (-trial.hit_rate, trial.settings.n_factors))


def cart_hits(ranking: DataFrame, carts: DataFrame, products: DataFrame) -> DataFrame:
    """Return ``(product, n_recommended, n_carted, hit_rate)`` for all ``products``, even those never recommended."""
    outcomes = ranking.join(
        carts.withColumn("carted", F.lit(True)), list(INTERACTION_KEY), "left"
    )
    counts = outcomes.groupBy("product").agg(
        F.count("*").alias("n_recommended"), F.count("carted").alias("n_carted")
    )
    all_product_counts = (
        products.select("product").join(counts, "product", "left").fillna(0)
    )
    return all_product_counts.withColumn(
        "hit_rate", F.try_divide("n_carted", "n_recommended")
    )
