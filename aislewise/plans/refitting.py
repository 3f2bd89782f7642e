"""Warm-start retraining from existing product vectors, with checkpoints so that an interrupted run can resume."""

from functools import partial, reduce
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators.dictionary import assign_product_ids
from aislewise.operators.factorization import FactorModel, FoldIn, TrainingSet, run_als
from aislewise.plans.retraining import write_recommendations
from aislewise.runtime.scratch import scratch_scope
from aislewise.runtime.session import run_concurrently
from aislewise.settings import DEFAULTS, FactorSettings, RetrainSettings
from aislewise.sources.exports import ResultFiles
from aislewise.sources.models import ModelStore
from aislewise.sources.tables import Commit, TableStore


def refit(
    interactions: DataFrame,
    product_vectors: DataFrame,
    folder: str,
    settings: FactorSettings = FactorSettings(),
    save_every: int = 5,
    **facts: Any,
) -> list[float]:
    """Train from ``product_vectors``, save the model in ``folder/model``, and return each iteration's loss.

    Checkpoints use double precision, so a resumed run gives the same result as an uninterrupted one.
    A checkpoint is restored only if the inputs and settings are unchanged.
    """
    spark = interactions.sparkSession
    checkpoints = TableStore(
        spark, f"{folder}/progress", vectors="id BIGINT, features ARRAY<DOUBLE>"
    )
    cache_key = _compute_cache_key(
        settings, interactions, product_vectors.select("product", "features")
    )
    checkpoint_metadata = checkpoints.newest_facts()
    losses = (
        checkpoint_metadata["losses"]
        if checkpoint_metadata.get("run") == cache_key
        else []
    )

    def record_iteration(vectors: DataFrame, loss: float) -> None:
        losses.append(loss)
        if len(losses) % save_every == 0 and len(losses) < settings.n_iterations:
            checkpoints.replace({"vectors": vectors}, run=cache_key, losses=losses)

    with scratch_scope(spark):
        training_set = TrainingSet(interactions)
        initial_vectors = (
            checkpoints.read("vectors")
            if losses
            else training_set.start_from(product_vectors, settings.n_factors)
        )
        model = run_als(
            training_set,
            initial_vectors,
            settings,
            n_done=len(losses),
            after_iteration=record_iteration,
        )
        ModelStore(spark, f"{folder}/model").save(model, losses=losses, **facts)
    return losses


def refresh_model(
    interactions: DataFrame,
    base_model: FactorModel,
    folder: str,
    settings: RetrainSettings = DEFAULTS,
) -> DataFrame:
    """Save two refreshed model versions in ``folder/model`` and return their rankings with a leading ``version`` column.

    ``folded`` folds in users missing from the model, and is active while ``refitted`` is trained from the base
    model's product vectors. Each gets a recommendation file in ``folder/<version>``. A version already saved
    from the same inputs is reused, and an interrupted refit resumes from its last checkpoint.
    """
    spark = interactions.sparkSession
    store = ModelStore(spark, f"{folder}/model")
    users = base_model.users.select("user_id", "features")
    products = base_model.products.select("product", "features")
    cache_key = _compute_cache_key(settings.factors, interactions, users, products)

    def fold_in(**facts: Any) -> None:
        new_user_interactions = interactions.join(users, "user_id", "left_anti")
        all_users = users.unionByName(
            FoldIn(products, settings.factors.regularization).user_vectors(
                new_user_interactions
            )
        )
        factor_dfs = (
            df.withColumn("n_interactions", F.lit(None))
            for df in (all_users, assign_product_ids(products))
        )
        store.save(FactorModel(*factor_dfs), **facts)

    def find_commit(version: str) -> Commit | None:
        expected_metadata = {"version": version, "source": cache_key}.items()
        return next(
            (
                commit
                for commit in store.newest_first()
                if expected_metadata <= store.facts(commit).items()
            ),
            None,
        )

    builders = {
        "folded": fold_in,
        "refitted": partial(refit, interactions, products, folder, settings.factors),
    }
    rankings = []
    for version, build in builders.items():
        if not find_commit(version):
            build(version=version, source=cache_key)
        files = ResultFiles(spark, f"{folder}/{version}")
        ranking = write_recommendations(
            store.load(find_commit(version)), interactions, files, settings
        )
        rankings.append(ranking.select(F.lit(version).alias("version"), "*"))
    return reduce(DataFrame.unionByName, rankings)


def _compute_cache_key(settings: FactorSettings, *inputs: DataFrame) -> str:
    """Return a cache key that changes when the settings or any input row change."""
    fingerprints = run_concurrently(
        inputs[0].sparkSession, [partial(_fingerprint, df) for df in inputs]
    )
    return " ".join([*fingerprints, str(settings)])


def _fingerprint(rows: DataFrame) -> str:
    row_count, checksum = rows.agg(
        F.count("*"), F.bit_xor(F.xxhash64(*rows.columns))
    ).first()
    return f"{row_count}:{checksum}"
