"""Streaming jobs that serve requests arriving as Parquet files, while retraining on rebuild requests.

Each request is answered as of its request time, not its arrival time. The answers table also
tracks which requests have been processed, so a duplicate request is answered only once.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.lists import or_empty
from aislewise.operators.factorization import FactorModel, TrainingSet, fit
from aislewise.operators.interactions import (
    interactions_with_first_load,
    events_for_users,
)
from aislewise.operators.joins import bloom_anti_join
from aislewise.operators.requests import answer_reco, answer_reco_as_of, answer_similar
from aislewise.plans.rebuilds import (
    VersionContent,
    RebuildCall,
    ReleaseVersions,
    SimilarListVersions,
    RebuildVersionStore,
    Views,
    effective_rebuild_id,
    calls_during,
)
from aislewise.runtime.scratch import (
    materialize_counted,
    materialize_measured,
    scratch_scope,
)
from aislewise.runtime.session import run_concurrently
from aislewise.settings import FactorSettings
from aislewise.sources.inbox import create_file_stream_reader
from aislewise.sources.models import INTERACTIONS_SCHEMA, ModelStore, model_to_tables
from aislewise.sources.shop import (
    REBUILD_REQUESTS_SCHEMA,
    RECO_REQUESTS_SCHEMA,
    SIMILAR_REQUESTS_SCHEMA,
)
from aislewise.sources.tables import Table
from aislewise.streaming.batches import for_each_batch


class AnswerLog(Table):
    """Table of served answers, ``(request_id, rebuild_id, is_known, products)``, stored under ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        schema = "request_id BIGINT, rebuild_id BIGINT, is_known BOOLEAN, products ARRAY<STRING>"
        super().__init__(spark, f"{folder}/answers", schema)
        self._folder = folder

    def start(
        self,
        inbox: str,
        schema: str,
        answer_fn: Callable[[DataFrame], DataFrame],
        interval: str | None,
        may_hold: bool = False,
    ) -> StreamingQuery:
        """Start a query that applies ``answer_fn`` to incoming unanswered requests and appends the results.

        With ``may_hold``, ``answer_fn`` may defer requests by omitting them; they are retried on every batch
        and at startup.
        """
        spark = self.store.spark
        deferred_table = Table(spark, f"{self._folder}/held", schema)

        def process_batch(requests_df: DataFrame) -> None:
            pending_df = requests_df.unionByName(deferred_table.read()).distinct()
            unanswered_df, n_unanswered = materialize_counted(
                bloom_anti_join(pending_df, self.read(), ["request_id"])
            )
            if n_unanswered:
                self.append(answer_fn(unanswered_df))
                if may_hold:
                    deferred_table.replace(
                        bloom_anti_join(unanswered_df, self.read(), ["request_id"])
                    )

        if deferred_table.exists() and not deferred_table.read().isEmpty():
            with scratch_scope(spark):
                process_batch(deferred_table.read())
        requests_df = create_file_stream_reader(spark).schema(schema).parquet(inbox)
        return for_each_batch(
            requests_df, f"{self._folder}/progress", interval, process_batch
        )


class ModelVersions(RebuildVersionStore, ModelStore):
    """Stores one model per rebuild request, together with the interactions it was trained on."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        settings: FactorSettings = FactorSettings(),
    ):
        super().__init__(spark, path, interactions=INTERACTIONS_SCHEMA)
        self._settings = settings

    def _build(self, call: RebuildCall, interactions: DataFrame) -> VersionContent:
        return (
            model_to_tables(fit(TrainingSet(interactions), self._settings))
            | {"interactions": interactions},
            {},
        )


def start_reco_answers(
    inbox: str,
    model: FactorModel,
    views: Callable[[], DataFrame],
    answer_log: AnswerLog,
    interval: str | None = None,
) -> StreamingQuery:
    """Serve recommendation requests from a fixed model. ``views`` returns the current snapshot of the view table."""

    def answer_requests(requests_df: DataFrame) -> DataFrame:
        history_df = interactions_with_first_load(
            events_for_users(views(), requests_df)
        )
        return answer_reco_as_of(requests_df, model, history_df).withColumn(
            "rebuild_id", F.lit(None)
        )

    return answer_log.start(inbox, RECO_REQUESTS_SCHEMA, answer_requests, interval)


def start_similar_answers(
    inbox: str,
    rebuild_inbox: str,
    lists: SimilarListVersions | ReleaseVersions,
    answer_log: AnswerLog,
    interval: str | None = None,
) -> StreamingQuery:
    """Serve similar-product requests from the list version in effect at request time, never an older one.

    The rebuild requests in ``rebuild_inbox`` determine the version. A request is deferred until its version is built.
    """

    def answer_requests(requests_df: DataFrame) -> DataFrame:
        rebuilds_df = lists.spark.read.schema(REBUILD_REQUESTS_SCHEMA).parquet(
            rebuild_inbox, recursiveFileLookup=True
        )
        assigned_df, rebuild_ids = _assign_versions(
            requests_df, partial(calls_during, rebuilds_df)
        )
        versions = {
            req.request_id: ver
            for req, ver in lists.finished().items()
            if req.request_id in rebuild_ids
        }
        ready_df = assigned_df.filter(
            F.isnull("rebuild_id") | F.col("rebuild_id").isin(list(versions))
        )
        return answer_similar(
            ready_df, lists.lists_of(list(versions.values()))
        ).withColumnRenamed("sims", "products")

    return answer_log.start(
        inbox, SIMILAR_REQUESTS_SCHEMA, answer_requests, interval, may_hold=True
    )


def start_versioned_reco_answers(
    inbox: str,
    models: ModelVersions | ReleaseVersions,
    answer_log: AnswerLog,
    interval: str | None = None,
) -> StreamingQuery:
    """Serve each recommendation request entirely from the latest completed model that was requested before it.

    Serving never blocks on training: a version that is still being built is not yet visible.
    """

    def answer_requests(requests_df: DataFrame) -> DataFrame:
        completed = models.finished()
        versions = {req.request_id: version for req, version in completed.items()}

        def get_completed_rebuilds(
            start_time: datetime, end_time: datetime
        ) -> list[RebuildCall]:
            prior_rebuilds = sorted(
                req for req in completed if req.requested_at <= start_time
            )
            return [
                *prior_rebuilds[-1:],
                *(
                    req
                    for req in completed
                    if start_time < req.requested_at <= end_time
                ),
            ]

        assigned_df, rebuild_ids = _assign_versions(requests_df, get_completed_rebuilds)

        def answer_from_version(rebuild_id: int) -> DataFrame:
            version = versions[rebuild_id]
            version_requests_df = assigned_df.filter(F.col("rebuild_id") == rebuild_id)
            answers_df = answer_reco(
                version_requests_df,
                models.load(version),
                models.read("interactions", [version]),
            )
            return answers_df.withColumn("rebuild_id", F.lit(rebuild_id))

        no_model_df = assigned_df.filter(F.col("rebuild_id").isNull()).select(
            "request_id",
            "rebuild_id",
            F.lit(False).alias("is_known"),
            or_empty(F.lit(None)).alias("products"),
        )
        answer_dfs = run_concurrently(
            models.spark, [partial(answer_from_version, rid) for rid in rebuild_ids]
        )
        return reduce(DataFrame.unionByName, answer_dfs, no_model_df)

    return answer_log.start(inbox, RECO_REQUESTS_SCHEMA, answer_requests, interval)


def start_rebuilds(
    inbox: str,
    version_store: RebuildVersionStore,
    views: Views,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Process incoming rebuild requests, each using the views loaded as of its request time."""
    requests_df = (
        create_file_stream_reader(version_store.spark)
        .schema(REBUILD_REQUESTS_SCHEMA)
        .parquet(inbox)
    )
    return for_each_batch(
        requests_df, checkpoint, interval, partial(version_store.rebuild, views=views)
    )


def _assign_versions(
    df: DataFrame, get_rebuilds: Callable[[datetime, datetime], list[RebuildCall]]
) -> tuple[DataFrame, list[int]]:
    """Return the requests with their effective ``rebuild_id``, and the distinct IDs assigned.

    Only rebuilds in effect during the batch's time range are considered.
    """
    id_expr = effective_rebuild_id(
        get_rebuilds(*df.agg(F.min("requested_at"), F.max("requested_at")).first())
    )
    assigned_df, metrics = materialize_measured(
        df.withColumn("rebuild_id", id_expr), ids=F.collect_set("rebuild_id")
    )
    return assigned_df, list(metrics["ids"])
