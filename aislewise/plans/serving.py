"""Batch version of the lookup service: answer tables of logged requests from a single published release."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.operators.requests import answer_reco, answer_similar, find_unknown_items
from aislewise.operators.similarity import fill_missing_lists
from aislewise.plans.rebuilds import get_latest_valid_request
from aislewise.plans.retraining import reload_and_retrain
from aislewise.runtime.scratch import materialize, scratch_scope
from aislewise.settings import DEFAULTS, RetrainSettings
from aislewise.sources.models import ReleaseStore
from aislewise.sources.tables import write_table


def serve(
    reco_requests: DataFrame,
    similar_requests: DataFrame,
    output: str,
    positional: bool = False,
) -> DataFrame:
    """Answer both request types from the latest release in ``output``, and report unknown product codes.

    Returns the written table of ``(call_type, request_id, is_known, products)``.
    """
    spark = reco_requests.sparkSession
    releases = ReleaseStore(spark, output)
    release = releases.newest()
    model = releases.load(release)

    def union_with_call_type(
        reco_df: DataFrame, similar_df: DataFrame, *columns: str
    ) -> DataFrame:
        return reco_df.select(F.lit("reco").alias("call_type"), *columns).unionByName(
            similar_df.select(F.lit("similar").alias("call_type"), *columns)
        )

    with scratch_scope(spark):
        similar_lists = fill_missing_lists(
            releases.read("similar_lists", [release]), model.products
        )
        similar_df = materialize(
            answer_similar(similar_requests, similar_lists).withColumnRenamed(
                "sims", "products"
            )
        )
        reco_df = answer_reco(
            reco_requests, model, releases.read("interactions", [release]), positional
        )
        unknown_dfs = find_unknown_items(
            reco_requests, model.products
        ), similar_df.filter(~F.col("is_known"))
        write_table(
            union_with_call_type(*unknown_dfs, "request_id", "product"),
            f"{output}/unknown_products",
        )
        return write_table(
            union_with_call_type(
                reco_df, similar_df, "request_id", "is_known", "products"
            ),
            f"{output}/answers",
        )


def reload_and_serve(
    spark: SparkSession,
    load_folder: str,
    warehouse_path: str,
    output: str,
    rebuild_requests: DataFrame,
    reco_requests: DataFrame,
    similar_requests: DataFrame,
    settings: RetrainSettings = DEFAULTS,
    stamped: bool = False,
) -> DataFrame:
    """Reload the view table, retrain with the latest valid rebuild request's parameters, and :func:`serve`."""
    if request := get_latest_valid_request(rebuild_requests):
        settings = replace(
            settings, max_sims=request.max_sims, pair_support=request.pair_support
        )
    reload_and_retrain(spark, load_folder, warehouse_path, output, settings, stamped)
    return serve(reco_requests, similar_requests, output, settings.positional)
