"""Streaming ingestion of log files and bulk load files into the warehouse."""

from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.operators.events import EVENT_KEY, extract_events, parse_log
from aislewise.operators.joins import bloom_anti_join
from aislewise.plans.loading import store_log_events, upsert_load_lines
from aislewise.sources.exports import format_timestamp
from aislewise.sources.inbox import Delivery, Inbox
from aislewise.sources.tables import Commit, TableStore
from aislewise.sources.warehouse import Warehouse
from aislewise.streaming.batches import for_each_batch, for_each_batch_with_id

_DEDUPLICATED_EVENTS_SCHEMA = ", ".join(
    [*(f"{name} STRING" for name in EVENT_KEY), "delivered_at TIMESTAMP_NTZ"]
)


def start_log_ingest(
    inbox: Inbox,
    warehouse: Warehouse,
    checkpoint: str,
    archive: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert events from incoming log files into the view and cart tables, and optionally archive the files."""
    handler = partial(_store_and_archive, store_log_events, inbox, warehouse, archive)
    return for_each_batch(parse_log(inbox.stream()), checkpoint, interval, handler)


def start_view_upserts(
    inbox: Inbox,
    warehouse: Warehouse,
    checkpoint: str,
    archive: str | None = None,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert incoming bulk load files into the view table. An older record never overwrites a newer one."""
    handler = partial(_store_and_archive, upsert_load_lines, inbox, warehouse, archive)
    return for_each_batch(inbox.stream(), checkpoint, interval, handler)


def _store_and_archive(
    store: Callable[[DataFrame, Warehouse], None],
    inbox: Inbox,
    warehouse: Warehouse,
    archive: str | None,
    batch: DataFrame,
) -> None:
    """Write a batch to the warehouse, then archive its source files if ``archive`` is set.

    Spark's built-in archiving would not move the files until the next batch arrives.
    A batch replayed after a restart omits the archived files, whose data has already been written.
    """
    store(batch, warehouse)
    if archive:
        inbox.archive(Delivery.of_batch(batch), archive, format_timestamp())


class DeduplicatedEventStore(TableStore):
    """Stores deduplicated events, one commit per batch. Recent commits also serve as the deduplication state.

    The clock is the latest delivery time seen so far. A batch expires from the state once the clock has advanced
    by more than ``retention`` since its commit, so the state does not grow with history. Unlike a watermark, the
    clock never drops late data: new events in a file that arrives days late are written and get the full retention.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        retention: timedelta = timedelta(hours=48),
    ):
        super().__init__(spark, f"{folder}/events", events=_DEDUPLICATED_EVENTS_SCHEMA)
        self._memory = retention

    def remembered(self) -> DataFrame:
        now = self._clock(next(self.newest_first(), None))
        recent_commits = takewhile(
            lambda commit: now - self._clock(commit) <= self._memory,
            self.newest_first(),
        )
        return self.read("events", list(recent_commits))

    def pass_on(self, events_df: DataFrame, batch_id: int) -> None:
        """Append the first occurrence of each event not in the deduplication state. Skip a replayed batch."""
        if self.newest_facts().get("batch_id") == batch_id:
            return
        max_delivered_at = (
            events_df.agg(F.max("delivered_at")).first()[0] or datetime.min
        )
        clock = max(max_delivered_at, self._clock(next(self.newest_first(), None)))
        deduplicated_df = events_df.groupBy(*EVENT_KEY).agg(
            F.min("delivered_at").alias("delivered_at")
        )
        new_events_df = bloom_anti_join(deduplicated_df, self.remembered(), EVENT_KEY)
        self.append(
            {"events": new_events_df}, batch_id=batch_id, clock=clock.isoformat()
        )

    def _clock(self, commit: Commit | None) -> datetime:
        return (
            datetime.fromisoformat(self.facts(commit)["clock"])
            if commit
            else datetime.min
        )


def start_deduplication(
    inbox: Inbox,
    folder: str,
    retention: timedelta = timedelta(hours=48),
    interval: str | None = None,
) -> StreamingQuery:
    """Append each log event to a table at least once, dropping duplicates delivered within ``retention``."""
    events_df = extract_events(parse_log(inbox.stream())).select(
        *EVENT_KEY, "delivered_at"
    )
    event_store = DeduplicatedEventStore(inbox.spark, folder, retention)
    return for_each_batch_with_id(
        events_df, f"{folder}/progress", interval, event_store.pass_on
    )


def read_deduplicated_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the events written so far by :func:`start_deduplication`."""
    return DeduplicatedEventStore(spark, folder).read("events")
