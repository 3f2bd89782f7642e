"""Implicit-feedback matrix factorization: the dot product of a user and a product vector predicts preference.

Training minimises, over all users and products, ``2 (1 - score)^2`` where there is an interaction and
``score^2`` where there is none, plus ``regularization`` times each vector's squared L2 norm times its
number of interactions (Hu, Koren and Volinsky, 2008).
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.kernels import to_matrix
from aislewise.functions.vectors import dot
from aislewise.operators.dictionary import assign_product_ids, encode_ratings
from aislewise.operators.interactions import products_per_user, users_per_product
from aislewise.operators.least_squares import (
    BlockLimits,
    ProductSide,
    UserBlocks,
    gram_matrix,
)
from aislewise.runtime.scratch import (
    delete_materialized,
    materialize,
    materialize_counted,
    materialize_measured,
)
from aislewise.runtime.session import run_concurrently
from aislewise.settings import FactorSettings

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FactorModel:
    """Latent factors, stored as ``users (user_id, features)`` and ``products (product, features)``.

    A model trained by this module also has ``n_interactions`` on both sides and the dictionary-encoded ``product_id``.
    """

    users: DataFrame
    products: DataFrame

    def in_single_precision(self) -> "FactorModel":
        """Cast the factors to float32 so that scores exactly match those of a saved and reloaded model."""
        features = F.col("features").cast("array<float>")
        return FactorModel(
            self.users.withColumn("features", features),
            self.products.withColumn("features", features),
        )


class TrainingSet:
    """Interactions encoded once for reuse across training runs."""

    def __init__(self, interactions: DataFrame):
        def index_users():
            counts = products_per_user(interactions).toDF("user_id", "n_interactions")
            metrics = {"n": F.count("*"), "total": F.sum("n_interactions")}
            return materialize_measured(counts, **metrics)

        def index_products():
            counts = users_per_product(interactions).toDF("product", "n_interactions")
            products = materialize(assign_product_ids(counts))
            return products, materialize(encode_ratings(interactions, products))

        self.spark = interactions.sparkSession
        (self.users, metrics), (self.products, self.ratings) = run_concurrently(
            self.spark, [index_users, index_products]
        )
        self.n_users = metrics["n"]
        self.n_ratings = metrics["total"] or 0

    def model(self, user_vectors: DataFrame, product_vectors: DataFrame) -> FactorModel:
        """Build a model from two ``(id, features)`` DataFrames, materializing both, which truncates their lineage.

        ``user_vectors`` must include ``n_links`` so that it can be written without a shuffle.
        """
        user_id = (
            F.col("id").cast(self.users.schema["user_id"].dataType).alias("user_id")
        )
        users = user_vectors.select(
            user_id, F.col("n_links").alias("n_interactions"), "features"
        )
        products = self.products.join(
            product_vectors.withColumnRenamed("id", "product_id"), "product_id"
        )
        return FactorModel(
            *run_concurrently(
                self.spark, [lambda: materialize(users), lambda: materialize(products)]
            )
        )

    def start_from(self, product_vectors: DataFrame, n_factors: int) -> DataFrame:
        """Return initial ``(id, features)`` for every product, using zeros where no vector is provided."""
        features = F.coalesce("features", F.array_repeat(F.lit(0.0), n_factors))
        joined = self.products.join(
            product_vectors.select("product", "features"), "product", "left"
        )
        return joined.select(
            F.col("product_id").alias("id"), features.alias("features")
        )


def run_als(
    training: TrainingSet,
    start: DataFrame,
    settings: FactorSettings = FactorSettings(),
    n_done: int = 0,
    after_iteration: Callable[[DataFrame, float], None] | None = None,
    limits: BlockLimits = BlockLimits(),
) -> FactorModel:
    """Run exact alternating least squares from the product vectors ``start``, resuming after iteration ``n_done``.

    ``after_iteration`` is called with the product vectors and the loss after each iteration.
    """
    links = training.ratings
    n_links = training.n_ratings
    blocks, products = run_concurrently(
        training.spark,
        [
            lambda: UserBlocks(
                links, n_links, settings.n_factors, settings.regularization, limits
            ),
            lambda: ProductSide.of(start),
        ],
    )
    with blocks.held_in_place():
        previous, products = _iterate(
            blocks,
            products,
            range(n_done + 1, settings.n_iterations + 1),
            after_iteration,
        )
        return training.model(
            blocks.solve_users(previous), products.vectors.select("id", "features")
        )


def fit(
    training: TrainingSet,
    settings: FactorSettings = FactorSettings(),
    limits: BlockLimits = BlockLimits(),
) -> FactorModel:
    """Train a model from random unit user vectors. Each iteration solves for the products, then the users.

    A user's initial vector depends only on their id and the seed, so neither the data size nor ``limits``
    affects the algorithm or its result.
    """
    _log.info(
        "training on %d interactions of %d users", training.n_ratings, training.n_users
    )
    if not training.n_ratings:
        empty_vectors = training.spark.createDataFrame(
            [], "id BIGINT, features ARRAY<FLOAT>"
        ).limit(0)
        return training.model(
            empty_vectors.withColumn("n_links", F.lit(0).cast("bigint")), empty_vectors
        )
    blocks = UserBlocks(
        training.ratings,
        training.n_ratings,
        settings.n_factors,
        settings.regularization,
        limits,
    )
    with blocks.held_in_place():
        _, products = _iterate(
            blocks,
            blocks.first_products(settings.seed),
            range(2, settings.n_iterations + 1),
        )
        users = blocks.solve_users(products).withColumn(
            "features", F.col("features").cast("array<float>")
        )
        model = training.model(users, products.vectors.select("id", "features"))
    return model.in_single_precision()


def _iterate(
    blocks: UserBlocks,
    products: ProductSide,
    iterations: range,
    after_iteration: Callable[[DataFrame, float], None] | None = None,
) -> tuple[ProductSide, ProductSide]:
    """Run the ALS iterations and return the product vectors from before and after the last one."""
    previous = products
    for iteration in iterations:
        if previous is not products:
            delete_materialized(previous.vectors)
        previous = products
        products, loss = blocks.iterate(previous)
        _log.info("iteration %d of %d: loss %.6g", iteration, iterations[-1], loss)
        if after_iteration:
            after_iteration(products.vectors, loss)
    return previous, products


class FoldIn:
    """Fits user vectors to their interactions while holding the product vectors fixed."""

    def __init__(
        self,
        product_vectors: DataFrame,
        regularization: float = FactorSettings.regularization,
    ):
        indexed = product_vectors.select(
            "product", "features", F.monotonically_increasing_id().alias("id")
        )
        self._products = ProductSide.of(indexed)
        self._regularization = regularization

    def user_vectors(self, interactions: DataFrame) -> DataFrame:
        """Return ``(user_id, features)`` for each user with at least one product that has a vector."""
        matched = interactions.join(self._products.vectors, "product")
        links, n_links = materialize_counted(
            matched.select("user_id", F.col("id").alias("product_id"))
        )
        blocks = UserBlocks(
            links, n_links, len(self._products.gram), self._regularization
        )
        return materialize(
            blocks.solve_users(self._products).select(
                F.col("id").alias("user_id"), "features"
            )
        )


def loss_per_user(model: FactorModel, interactions: DataFrame) -> DataFrame:
    """Return each user's unregularized loss as ``(user_id, n_known, n_unknown, loss)``.

    The sum of squared scores over all products is a quadratic form in the user's vector, so only observed
    interactions are scored individually. Products without a vector count as unknown and add no loss.
    """
    gram = gram_matrix(model.products)

    @F.arrow_udf("double")
    def sum_of_squared_scores(features: pa.Array) -> pa.Array:
        vectors = to_matrix(features)
        return pa.array(((vectors @ gram) * vectors).sum(axis=1))

    score = dot("features", "product_features")
    baseline_loss = sum_of_squared_scores("features") if len(gram) else F.lit(0.0)
    users = model.users.select("user_id", "features")
    products = model.products.select(
        "product", F.col("features").alias("product_features")
    )
    scored = interactions.join(users, "user_id").join(products, "product", "left")
    corrections = (
        scored.select("user_id", score.alias("score"))
        .groupBy("user_id")
        .agg(
            F.count("score").alias("n_known"),
            F.count_if(F.col("score").isNull()).alias("n_unknown"),
            F.sum(2 * (1 - F.col("score")) ** 2 - F.col("score") ** 2).alias(
                "correction"
            ),
        )
    )
    return (
        users.select("user_id", baseline_loss.alias("background"))
        .join(corrections, "user_id", "left")
        .fillna(0, ["n_known", "n_unknown", "correction"])
        .select(
            "user_id",
            "n_known",
            "n_unknown",
            (F.col("background") + F.col("correction")).alias("loss"),
        )
    )
