"""Streaming jobs run against replayed log lines and requests.

Recorded input is replayed in batches (waves). Each stream stops after a wave and resumes from its checkpoint
for the next. Each query returns the final state of its output table.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.lists import comma_join
from aislewise.operators.events import EVENT_KEY, VIEW
from aislewise.plans.rebuilds import ReleaseVersions, SimilarListVersions
from aislewise.queries.common import (
    LONG_TAIL_PAIR_SUPPORT,
    read_all_event_rows,
    response_status,
    read_view_rows,
    warehouse_copy,
)
from aislewise.runtime.scratch import scratch_folder
from aislewise.runtime.session import run_concurrently
from aislewise.sources.models import read_stored_model
from aislewise.sources.replay import RequestReplay, LineReplay, compute_time_boundaries
from aislewise.sources.shop import read_table
from aislewise.streaming import interactions, loading, serving


def _create_line_replay(spark: SparkSession, data_dir: str, table: str) -> LineReplay:
    return LineReplay(read_table(spark, data_dir, table), scratch_folder(spark))


def _create_request_replay(
    spark: SparkSession, data_dir: str, table: str
) -> RequestReplay:
    return RequestReplay(read_table(spark, data_dir, table), scratch_folder(spark))


def _replay_event_log(consumer: interactions.ViewStreamConsumer, data_dir: str) -> None:
    replay = _create_line_replay(consumer.spark, data_dir, "event_log")
    replay.feed(
        lambda: consumer.start(
            replay.inbox, read_table(consumer.spark, data_dir, "product_views")
        )
    )


def _versioned_status(unknown_status: str) -> Column:
    return (
        F.when(F.col("rebuild_id").isNull(), "no_model")
        .otherwise(response_status(unknown_status))
        .alias("status")
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest log files into initially empty view and cart tables as they arrive, and archive the files."""
    replay = _create_line_replay(spark, data_dir, "event_log")
    warehouse = warehouse_copy(spark, data_dir)
    checkpoint_dir = scratch_folder(spark)
    archive_dir = scratch_folder(spark)
    replay.feed(
        lambda: loading.start_log_ingest(
            replay.inbox, warehouse, checkpoint_dir, archive_dir
        )
    )
    return read_all_event_rows(warehouse)


def stream_upsert_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert bulk load files into the view table, handling out-of-order corrections."""
    replay = _create_line_replay(spark, data_dir, "view_load_lines")
    warehouse = warehouse_copy(spark, data_dir, VIEW)
    checkpoint_dir = scratch_folder(spark)
    replay.feed(
        lambda: loading.start_view_upserts(replay.inbox, warehouse, checkpoint_dir)
    )
    return read_view_rows(warehouse)


def stream_dedupe_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate events with two days of state retention, and count how many times each was emitted."""
    replay = _create_line_replay(spark, data_dir, "event_log")
    work_dir = scratch_folder(spark)
    replay.feed(lambda: loading.start_deduplication(replay.inbox, work_dir))
    return (
        loading.read_deduplicated_events(spark, work_dir)
        .groupBy(*EVENT_KEY)
        .agg(F.count("*").alias("n_emitted"))
    )


def stream_new_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each new user-product pair once, on its first occurrence in the event log."""
    consumer = interactions.InteractionFeed(spark, scratch_folder(spark))
    _replay_event_log(consumer, data_dir)
    return consumer.new_interactions()


def stream_user_product_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the count of distinct viewed products per user from the event stream."""
    consumer = interactions.LiveUserCounts(spark, scratch_folder(spark))
    _replay_event_log(consumer, data_dir)
    return consumer.counts()


def stream_similar_products(
    spark: SparkSession, data_dir: str, support: float = LONG_TAIL_PAIR_SUPPORT
) -> DataFrame:
    """Incrementally update pair counts and similar products from the event stream."""
    consumer = interactions.LiveSimilarProducts(spark, scratch_folder(spark), support)
    _replay_event_log(consumer, data_dir)
    return consumer.similar_products()


def stream_refresh_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a user's recommendations as their view events arrive, without retraining the product vectors."""
    product_vectors_df = read_table(spark, data_dir, "product_vectors")
    consumer = interactions.LiveRecommendations(
        spark, scratch_folder(spark), product_vectors_df
    )
    _replay_event_log(consumer, data_dir)
    return consumer.recommendations()


def stream_reco_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of recommendation requests using the views loaded as of each request's timestamp."""
    replay = _create_request_replay(spark, data_dir, "reco_requests")
    response_log = serving.AnswerLog(spark, scratch_folder(spark))
    model = read_stored_model(spark, data_dir)
    views_df = read_table(spark, data_dir, "product_views")
    replay.feed(
        lambda: serving.start_reco_answers(
            replay.path, model, lambda: views_df, response_log
        )
    )
    return response_log.read().select(
        "request_id",
        response_status("unknown_user"),
        comma_join("products").alias("products"),
    )


def stream_similar_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve a stream of similar-product requests using the latest rebuild as of each request's timestamp."""
    rebuilds_df, requests_df, views_df = (
        read_table(spark, data_dir, table)
        for table in ("rebuild_requests", "similar_requests", "product_views")
    )
    work_dir = scratch_folder(spark)
    boundaries = compute_time_boundaries(requests_df, "requested_at", n_waves=2)
    rebuild_replay = RequestReplay(rebuilds_df, f"{work_dir}/rebuild_calls", boundaries)
    request_replay = RequestReplay(requests_df, f"{work_dir}/similar_calls", boundaries)
    list_versions = SimilarListVersions(spark, f"{work_dir}/lists")
    response_log = serving.AnswerLog(spark, f"{work_dir}/serving")

    def rebuild() -> None:
        serving.start_rebuilds(
            rebuild_replay.path, list_versions, views_df, f"{work_dir}/rebuilding"
        ).awaitTermination()

    def serve() -> None:
        serving.start_similar_answers(
            request_replay.path, rebuild_replay.path, list_versions, response_log
        ).awaitTermination()

    for _ in zip(rebuild_replay.waves(), request_replay.waves(), strict=True):
        run_concurrently(spark, [rebuild, serve])
    serve()
    return response_log.read().select(
        "request_id",
        "rebuild_id",
        _versioned_status("unknown_product"),
        comma_join("products").alias("sims"),
    )


def stream_rebuild_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run a full retrain for each incoming rebuild request, and return one row per line in the final output files."""
    replay = _create_request_replay(spark, data_dir, "rebuild_requests")
    views_df = read_table(spark, data_dir, "product_views")
    releases = ReleaseVersions(spark, output or scratch_folder(spark))
    checkpoint_dir = scratch_folder(spark)
    replay.feed(
        lambda: serving.start_rebuilds(replay.path, releases, views_df, checkpoint_dir)
    )
    return releases.result_lines().withColumnRenamed("rebuild_id", "request_id")


def stream_serve_while_retraining(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Serve recommendation requests while ingesting the event log and retraining on rebuild requests.

    The three streams communicate only through tables. Each wave of requests is served concurrently with
    ingestion and training for the next wave. ``rebuild_id`` identifies the model version used for each response.
    """
    lines_df, rebuilds_df, requests_df = (
        read_table(spark, data_dir, table)
        for table in ("event_log", "rebuild_requests", "reco_requests")
    )
    work_dir = scratch_folder(spark)
    boundaries = compute_time_boundaries(requests_df, "requested_at", n_waves=2)
    log_replay = LineReplay(lines_df, f"{work_dir}/log", boundaries)
    rebuild_replay = RequestReplay(rebuilds_df, f"{work_dir}/rebuild_calls", boundaries)
    request_replay = RequestReplay(requests_df, f"{work_dir}/reco_calls", boundaries)

    warehouse = warehouse_copy(spark, data_dir, VIEW)
    views_table = warehouse.events(VIEW)
    model_versions = serving.ModelVersions(spark, f"{output or work_dir}/models")
    response_log = serving.AnswerLog(spark, f"{work_dir}/serving")

    def load_and_train(wave: int) -> None:
        log_replay.deliver(wave)
        loading.start_log_ingest(
            log_replay.inbox, warehouse, f"{work_dir}/loading"
        ).awaitTermination()
        rebuild_replay.deliver(wave)
        serving.start_rebuilds(
            rebuild_replay.path, model_versions, views_table, f"{work_dir}/training"
        ).awaitTermination()

    def serve() -> None:
        serving.start_versioned_reco_answers(
            request_replay.path, model_versions, response_log
        ).awaitTermination()

    load_and_train(0)
    for wave in request_replay.waves():
        is_last = wave + 1 == request_replay.n_waves
        run_concurrently(
            spark, [serve] if is_last else [serve, partial(load_and_train, wave + 1)]
        )
    return response_log.read().select(
        "request_id",
        "rebuild_id",
        _versioned_status("unknown_user"),
        comma_join("products").alias("products"),
    )
