"""Process rebuild requests. Each valid request produces one version, effective from its request time."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import cache, partial, reduce
from itertools import batched
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.lists import or_empty
from aislewise.functions.times import time_literal
from aislewise.operators.interactions import (
    INTERACTION_KEY,
    interactions_with_first_load,
    distinct_interactions,
)
from aislewise.operators.pairs import pair_threshold
from aislewise.operators.similarity import (
    count_top_n_candidate_pairs,
    fill_missing_lists,
    similar_lists,
)
from aislewise.plans.retraining import (
    draft_release,
    build_pair_lines,
    build_overwritten_lines,
)
from aislewise.runtime.scratch import materialize, scratch_scope
from aislewise.runtime.session import MAX_CONCURRENT_JOBS, run_concurrently
from aislewise.settings import DEFAULTS, RetrainSettings
from aislewise.sources.exports import format_timestamp
from aislewise.sources.models import ReleaseStore
from aislewise.sources.shop import REBUILD_REQUESTS_SCHEMA
from aislewise.sources.tables import (
    ADDITION,
    OUTDATED,
    SNAPSHOT,
    Commit,
    KeyedTable,
    TableStore,
    Table,
)

_log = logging.getLogger(__name__)

Views = DataFrame | KeyedTable

# A version's tables and the metadata to commit with them.
VersionContent = tuple[dict[str, DataFrame], dict[str, Any]]


@dataclass(frozen=True, order=True)
class RebuildCall:
    """A valid rebuild request. Instances sort in the order in which they take effect."""

    requested_at: datetime
    request_id: int
    max_sims: int
    pair_support: float

    def as_facts(self) -> dict:
        return {**vars(self), "requested_at": self.requested_at.isoformat()}

    @classmethod
    def from_facts(cls, metadata: dict) -> "RebuildCall":
        return cls(
            **{
                **metadata,
                "requested_at": datetime.fromisoformat(metadata["requested_at"]),
            }
        )


def validate_rebuild_requests(requests: DataFrame) -> DataFrame:
    """Fill in default parameters and add a rejection ``reason``, which is null for valid requests."""
    with_defaults = requests.withColumns(
        {
            "max_sims": F.coalesce("max_sims", F.lit(DEFAULTS.max_sims)),
            "pair_support": F.coalesce("pair_support", F.lit(DEFAULTS.pair_support)),
        }
    )
    reason = F.when(F.col("max_sims") < 1, "max_sims_below_1").when(
        ~F.col("pair_support").between(0, 1), "pair_support_outside_0_1"
    )
    return with_defaults.withColumn("reason", reason)


def get_latest_valid_request(requests: DataFrame) -> RebuildCall | None:
    row = (
        _filter_valid_requests(requests)
        .orderBy(F.desc("requested_at"), F.desc("request_id"))
        .first()
    )
    return row and RebuildCall(**row.asDict())


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    return (
        validate_rebuild_requests(requests)
        .filter(F.col("reason").isNull())
        .drop("reason")
        .distinct()
    )


def calls_during(
    requests: DataFrame, first: datetime, last: datetime
) -> list[RebuildCall]:
    """Return the valid requests in effect at any time from ``first`` to ``last``."""
    is_earlier = F.col("requested_at") <= time_literal(first)
    in_range = _filter_valid_requests(
        requests.filter(~is_earlier & (F.col("requested_at") <= time_literal(last)))
    )
    effective_requests = [
        get_latest_valid_request(requests.filter(is_earlier)),
        *(RebuildCall(**row.asDict()) for row in in_range.collect()),
    ]
    return [request for request in effective_requests if request]


def effective_rebuild_id(requests: Sequence[RebuildCall]) -> Column:
    """Return the id of the latest of ``requests`` made at or before a row's ``requested_at``, or null."""
    newest_first = (
        F.when(
            F.col("requested_at") >= time_literal(request.requested_at),
            request.request_id,
        )
        for request in sorted(requests, reverse=True)
    )
    return F.coalesce(*newest_first, F.lit(None)).cast("bigint")


class RebuildVersionStore(TableStore, ABC):
    """A store with one version for each valid rebuild request."""

    def finished(self) -> dict[RebuildCall, Commit]:
        """Return the committed versions, keyed by the request that produced them."""
        request_commits = (
            (self.facts(commit).get("call"), commit) for commit in self.commits()
        )
        return {
            RebuildCall.from_facts(metadata): commit
            for metadata, commit in request_commits
            if metadata
        }

    def rebuild(self, requests: DataFrame, views: Views) -> None:
        """Quarantine invalid requests and build a version for each valid request that does not have one yet.

        Each version uses the interactions loaded as of its request time. Versions are built concurrently,
        with commit numbers assigned in request order.
        """
        rejected = Table(
            self.spark,
            f"{self.path}/rejected_calls",
            f"{REBUILD_REQUESTS_SCHEMA}, reason STRING",
        )
        rejected.append_missing(
            validate_rebuild_requests(requests).filter(F.col("reason").isNotNull()),
            ["request_id"],
        )

        finished = self.finished()
        sorted_rows = (
            _filter_valid_requests(requests)
            .orderBy("requested_at", "request_id")
            .toLocalIterator()
        )
        pending_requests = (
            request
            for row in sorted_rows
            if (request := RebuildCall(**row.asDict())) not in finished
        )
        get_reader = cache(partial(_build_as_of_reader, views))

        def build_version(
            read_as_of: Callable[[Column], DataFrame],
            commit_number: int,
            request: RebuildCall,
        ) -> None:
            tables, metadata = self._build(
                request, read_as_of(time_literal(request.requested_at))
            )
            kind = self._kind(is_overtaken=request < max(finished, default=request))
            self.commit(
                commit_number, kind, tables, {**metadata, "call": request.as_facts()}
            )
            _log.info(
                "rebuild call %d has its version in %s", request.request_id, self.path
            )

        with scratch_scope(self.spark):
            for batch in batched(
                enumerate(pending_requests, self.next_number()), MAX_CONCURRENT_JOBS
            ):
                run_concurrently(
                    self.spark,
                    [
                        partial(build_version, get_reader(), commit_number, request)
                        for commit_number, request in batch
                    ],
                )

    @abstractmethod
    def _build(self, request: RebuildCall, interactions: DataFrame) -> VersionContent:
        """Build the tables and metadata to commit for a request."""

    def _kind(self, is_overtaken: bool) -> str:
        """Return the commit kind: a version becomes the current snapshot unless a later request already finished."""
        return OUTDATED if is_overtaken else SNAPSHOT


def _build_as_of_reader(views: Views) -> Callable[[Column], DataFrame]:
    """Return a point-in-time reader for interactions. Redelivered rows resolve to their version at that time."""
    if isinstance(views, KeyedTable):
        return lambda as_of: materialize(
            distinct_interactions(views.read(F.col("loaded_at") <= as_of))
        )
    interactions = materialize(interactions_with_first_load(views))
    return lambda as_of: interactions.filter(F.col("first_loaded_at") <= as_of).select(
        *INTERACTION_KEY
    )


class SimilarListVersions(RebuildVersionStore):
    """Similar-product lists, versioned by rebuild request. Known products without neighbours get an empty list."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            lists="rebuild_id BIGINT, product STRING, threshold BIGINT, sims ARRAY<STRING>",
        )

    def lists_of(self, versions: Sequence[Commit]) -> DataFrame:
        """Return ``(rebuild_id, product, sims)`` for every known product in each of ``versions``."""
        return self.read("lists", versions)

    def _kind(self, is_overtaken: bool) -> str:
        return ADDITION

    def _build(self, request: RebuildCall, interactions: DataFrame) -> VersionContent:
        threshold = pair_threshold(request.pair_support, interactions.count())
        lists = similar_lists(
            count_top_n_candidate_pairs(interactions, threshold, request.max_sims),
            request.max_sims,
        )
        versioned_lists = fill_missing_lists(lists, interactions).withColumns(
            {"rebuild_id": F.lit(request.request_id), "threshold": F.lit(threshold)}
        )
        return {"lists": versioned_lists}, {}


class ReleaseVersions(RebuildVersionStore, ReleaseStore):
    """A store with one fully retrained release (model, counts, lists and result files) per rebuild request.

    Each request keeps its own pair export; the other three files reflect the latest request.
    """

    def __init__(
        self, spark: SparkSession, output: str, settings: RetrainSettings = DEFAULTS
    ):
        super().__init__(spark, output)
        self._settings = settings

    def rebuild(self, requests: DataFrame, views: Views) -> None:
        try:
            super().rebuild(requests, views)
        finally:
            self.publish(self._settings.database)

    def lists_of(self, versions: Sequence[Commit]) -> DataFrame:
        """Return ``(rebuild_id, product, sims)`` for every known product in each of ``versions``."""
        products, lists = (
            self._of_each(table_name, versions)
            for table_name in ("dictionary", "similar_lists")
        )
        return products.join(lists, ["rebuild_id", "product"], "left").withColumn(
            "sims", or_empty("sims")
        )

    def result_lines(self) -> DataFrame:
        """Return ``(rebuild_id, result_set, subject, figure, recommended)`` for every line in the output directory."""
        finished = self.finished()
        pairs = build_pair_lines(
            self._of_each("similar_pairs", list(finished.values())), "rebuild_id"
        )
        if not finished:
            return pairs
        return pairs.unionByName(
            build_overwritten_lines(self.files).withColumn(
                "rebuild_id", F.lit(max(finished).request_id)
            )
        )

    def _of_each(self, table_name: str, versions: Sequence[Commit]) -> DataFrame:
        def read_with_rebuild_id(
            commits: list[Commit], rebuild_id: int | None
        ) -> DataFrame:
            return self.read(table_name, commits).withColumn(
                "rebuild_id", F.lit(rebuild_id).cast("bigint")
            )

        dfs = (
            read_with_rebuild_id([version], self.facts(version)["call"]["request_id"])
            for version in versions
        )
        return reduce(DataFrame.unionByName, dfs, read_with_rebuild_id([], None))

    def _build(self, request: RebuildCall, interactions: DataFrame) -> VersionContent:
        settings = replace(
            self._settings, max_sims=request.max_sims, pair_support=request.pair_support
        )
        return draft_release(
            interactions,
            self,
            settings,
            f"{format_timestamp(request.requested_at)}-{request.request_id}",
        )
