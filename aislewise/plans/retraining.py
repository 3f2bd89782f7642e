"""Full retraining runs: from the view table to the four result files and one published release."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.lists import comma_join
from aislewise.operators import recommendations
from aislewise.operators.events import VIEW
from aislewise.operators.factorization import FactorModel, TrainingSet, fit
from aislewise.operators.interactions import distinct_interactions, rejected_events
from aislewise.operators.pairs import frequent_pairs
from aislewise.operators.patterns import derive_rules, mine_itemsets
from aislewise.operators.similarity import similar_lists
from aislewise.plans.loading import ingest_log, reload_from_lines
from aislewise.runtime.scratch import materialize, scratch_scope
from aislewise.runtime.session import run_concurrently
from aislewise.settings import DEFAULTS, RetrainSettings
from aislewise.sources.exports import ResultFiles, unique_attempt_name
from aislewise.sources.inbox import Inbox
from aislewise.sources.models import ReleaseStore, model_to_tables
from aislewise.sources.tables import TableStore, write_table
from aislewise.sources.warehouse import Warehouse

_log = logging.getLogger(__name__)


def retrain(
    views: DataFrame, output: str, settings: RetrainSettings = DEFAULTS
) -> None:
    """Write the result files and publish a release from a single snapshot of the view table."""
    with _resumable_run_timestamp(views.sparkSession, output) as stamp:
        _retrain(views, output, settings, stamp)


def reload_and_retrain(
    spark: SparkSession,
    load_folder: str,
    tables: str,
    output: str,
    settings: RetrainSettings = DEFAULTS,
    stamped: bool = False,
) -> None:
    """Overwrite the view table from the bulk load files, then :func:`retrain`."""
    warehouse = Warehouse(spark, tables)
    reload_from_lines(Inbox(spark, load_folder, stamped).waiting().lines, warehouse)
    retrain(warehouse.events(VIEW).read(), output, settings)


def nightly(
    spark: SparkSession,
    log_folder: str,
    tables: str,
    output: str,
    archive: str,
    settings: RetrainSettings = DEFAULTS,
    stamped: bool = False,
) -> None:
    """Ingest pending log files, retrain on the full view table, and only then archive the files."""
    inbox = Inbox(spark, log_folder, stamped)
    warehouse = Warehouse(spark, tables)
    with _resumable_run_timestamp(spark, output) as stamp:
        batch = ingest_log(inbox, warehouse, keep_ledger=True)
        views = warehouse.events(VIEW)
        views.compact()
        _retrain(views.read(), output, settings, stamp)
        inbox.archive(batch, archive, stamp)


def quarantine_rows(views: DataFrame, output: str) -> DataFrame:
    """Overwrite the quarantine table with the rows that yield no interaction and their rejection reasons."""
    return write_table(rejected_events(views), f"{output}/rejected_rows")


def write_recommendations(
    model: FactorModel,
    interactions: DataFrame,
    files: ResultFiles,
    settings: RetrainSettings = DEFAULTS,
) -> DataFrame:
    """Write recommendations for each user with a factor vector and an interaction, and return the ranking."""
    active_users = model.users.select("user_id").join(
        interactions.select("user_id").distinct(), "user_id"
    )
    user_depths = materialize(
        active_users.withColumn("depth", F.lit(settings.n_recommendations))
    )
    rank_fn = (
        recommendations.rank_positionally
        if settings.positional
        else recommendations.rank_products
    )
    ranking = materialize(rank_fn(model, user_depths, interactions))
    files.write_recommendations(
        recommendations.collect_recommendation_lists(ranking, user_depths)
    )
    return ranking


def _result_columns(
    name: str, subject: Column, metric: Column, products: Column | None = None
) -> list[Column]:
    return [
        F.lit(name).alias("result_set"),
        subject.cast("string").alias("subject"),
        metric.cast("double").alias("figure"),
        F.lit(products).cast("string").alias("recommended"),
    ]


def build_pair_lines(pairs: DataFrame, *kept: str) -> DataFrame:
    """Return the ``kept`` columns plus ``(result_set, subject, figure, recommended)`` for each exported pair."""
    return pairs.select(
        *kept,
        *_result_columns(
            "pair", F.concat_ws(",", "product_a", "product_b"), F.col("n_users")
        ),
    )


def build_overwritten_lines(files: ResultFiles) -> DataFrame:
    """Return ``(result_set, subject, figure, recommended)`` for each line of the three files every run overwrites."""
    reco_columns = _result_columns(
        "reco", F.col("user_id"), F.size("products"), comma_join("products")
    )
    result_sets = [
        files.read_recommendations().select(reco_columns),
        files.read_itemsets().select(
            _result_columns("itemset", F.col("subject"), F.col("figure"))
        ),
        files.read_rules().select(
            _result_columns("rule", F.col("subject"), F.col("figure"))
        ),
    ]
    return reduce(DataFrame.unionByName, result_sets)


def result_lines(spark: SparkSession, output: str) -> DataFrame:
    """Return ``(result_set, subject, figure, recommended)`` for each line written by the latest run."""
    releases = ReleaseStore(spark, output)
    return build_overwritten_lines(releases.files).unionByName(
        build_pair_lines(releases.read("similar_pairs"))
    )


@contextmanager
def _resumable_run_timestamp(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield the run timestamp. A restart reuses the interrupted run's timestamp to avoid exporting pairs twice."""
    run_log = TableStore(spark, f"{output}/runs")
    stamp = run_log.newest_facts().get("started")
    if stamp is None:
        stamp = ResultFiles(spark, output).unused_stamp()
        run_log.append({}, started=stamp)
    yield stamp
    run_log.append({}, finished=stamp)


def draft_release(
    interactions: DataFrame,
    releases: ReleaseStore,
    settings: RetrainSettings,
    stamp: str,
) -> tuple[dict[str, DataFrame], dict[str, Any]]:
    """Stage the four result files in a hidden draft and return the tables and metadata for its release."""
    draft_name = unique_attempt_name("release")
    files = releases.files.draft(draft_name)

    def train_and_recommend() -> FactorModel:
        model = fit(TrainingSet(interactions), settings.factors)
        write_recommendations(model, interactions, files, settings)
        return model

    def export_pairs() -> DataFrame:
        pairs = materialize(frequent_pairs(interactions, settings.pair_support))
        files.write_pairs(pairs, stamp)
        return pairs

    def export_itemsets_and_rules() -> None:
        itemsets = mine_itemsets(interactions, settings.itemset_support)
        files.write_itemsets(itemsets.sets)
        files.write_rules(derive_rules(itemsets, settings.min_confidence))

    model, pairs, _ = run_concurrently(
        releases.spark, [train_and_recommend, export_pairs, export_itemsets_and_rules]
    )
    tables = model_to_tables(model) | {
        "interactions": interactions,
        "user_product_counts": model.users.withColumnRenamed(
            "n_interactions", "n_products"
        ),
        "similar_pairs": pairs,
        "similar_lists": similar_lists(pairs, settings.max_sims),
    }
    return tables, {"draft": draft_name, "stamp": stamp, "settings": asdict(settings)}


def _retrain(
    views: DataFrame, output: str, settings: RetrainSettings, stamp: str
) -> None:
    """Build and publish a release. Readers see no changes until the release is committed."""
    releases = ReleaseStore(views.sparkSession, output)
    releases.publish(settings.database)
    with scratch_scope(releases.spark):
        tables, metadata = draft_release(
            materialize(distinct_interactions(views)), releases, settings, stamp
        )
        release = releases.replace(tables, **metadata)
    releases.publish(settings.database)
    quarantine_rows(views, output)
    _log.info("run %s published %s", stamp, release.path)
