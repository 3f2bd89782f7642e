"""End-to-end runs of the scheduled jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.lists import comma_join
from aislewise.operators.events import ADD_TO_CART, VIEW
from aislewise.plans import refitting, retraining, serving
from aislewise.queries.common import (
    prepare_inbox_and_warehouse,
    read_interactions,
    response_status,
)
from aislewise.runtime.scratch import scratch_folder
from aislewise.sources.models import read_stored_model
from aislewise.sources.shop import read_table


def batch_retrain_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Produce recommendations, similar pairs, itemsets and rules in one run; return one row per output line."""
    output = output or scratch_folder(spark)
    retraining.retrain(read_table(spark, data_dir, "product_views"), output)
    return retraining.result_lines(spark, output)


def reload_and_retrain_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload the view table from the bulk load files and retrain; return one row per output line."""
    inbox, warehouse = prepare_inbox_and_warehouse(
        spark, data_dir, "view_load_lines", VIEW
    )
    output = output or scratch_folder(spark)
    retraining.reload_and_retrain(
        spark, inbox.path, warehouse.path, output, stamped=True
    )
    return retraining.result_lines(spark, output)


def nightly_log_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Ingest the log into the event tables, retrain, and archive the log; return one row per output line."""
    inbox, warehouse = prepare_inbox_and_warehouse(
        spark, data_dir, "event_log", VIEW, ADD_TO_CART
    )
    output = output or scratch_folder(spark)
    retraining.nightly(
        spark,
        inbox.path,
        warehouse.path,
        output,
        archive=scratch_folder(spark),
        stamped=True,
    )
    return retraining.result_lines(spark, output)


def model_refresh_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Refresh the stored model with a quick fold-in and a full refit, and recommend from each saved version."""
    interactions = read_interactions(spark, data_dir)
    model = read_stored_model(spark, data_dir)
    return refitting.refresh_model(interactions, model, output or scratch_folder(spark))


def reload_and_serve_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reload the view table, rebuild the model and similar-product lists, and answer both logged request types."""
    inbox, warehouse = prepare_inbox_and_warehouse(
        spark, data_dir, "view_load_lines", VIEW
    )
    request_dfs = (
        read_table(spark, data_dir, name)
        for name in ("rebuild_requests", "reco_requests", "similar_requests")
    )
    output = output or scratch_folder(spark)
    responses = serving.reload_and_serve(
        spark, inbox.path, warehouse.path, output, *request_dfs, stamped=True
    )
    return responses.select(
        "call_type",
        "request_id",
        response_status("unknown"),
        F.size("products").cast("bigint").alias("n_products"),
        F.when(F.col("call_type") == "similar", comma_join("products")).alias("sims"),
        F.when(F.col("call_type") == "reco", comma_join("products")).alias(
            "recommended"
        ),
    )
