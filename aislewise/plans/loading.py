"""Ingest log files and bulk load files into the warehouse.

Every step is atomic and idempotent. To recover from a failure at any point,
rerun the same job.
"""

import logging
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.operators import events, loads
from aislewise.operators.events import EVENT_NAMES, VIEW
from aislewise.operators.joins import skew_join
from aislewise.runtime.scratch import materialize, scratch_scope
from aislewise.runtime.session import run_concurrently
from aislewise.sources.exports import format_timestamp
from aislewise.sources.inbox import Delivery, Inbox
from aislewise.sources.warehouse import LEDGER_COUNT_COLUMNS, Warehouse

_log = logging.getLogger(__name__)

_FILE_KEY = ("source", "file_name")


def store_log_events(parsed: DataFrame, warehouse: Warehouse) -> None:
    """Upsert events from parsed log lines into their tables, and quarantine the short lines."""

    def upsert(event_type: str) -> None:
        warehouse.events(event_type).upsert(
            loads.to_table_rows(events.extract_events(parsed, [event_type]))
        )

    tasks = [partial(upsert, event_type) for event_type in EVENT_NAMES]
    run_concurrently(
        warehouse.spark,
        [*tasks, partial(warehouse.set_aside, events.short_lines(parsed))],
    )


def ingest_log(
    inbox: Inbox, warehouse: Warehouse, keep_ledger: bool = False
) -> Delivery:
    """Load pending log files without moving them, and return the batch of files loaded."""
    batch = inbox.waiting()
    _log.info("loading %d log files from %s", len(batch.files), inbox.path)
    if batch.files:
        with scratch_scope(warehouse.spark):
            parsed = materialize(events.parse_log(batch.lines))
            if keep_ledger:
                _record_in_ledger(parsed, warehouse)
            store_log_events(parsed, warehouse)
    return batch


def load_and_archive(inbox: Inbox, warehouse: Warehouse, archive: str) -> None:
    """Record pending log files in the ledger, store their events, and only then move them to ``archive``."""
    inbox.archive(
        ingest_log(inbox, warehouse, keep_ledger=True), archive, format_timestamp()
    )


def build_ledger_report(warehouse: Warehouse) -> DataFrame:
    """Sum the ledger counts by file name."""
    return (
        warehouse.ledger.read()
        .groupBy("file_name")
        .agg(*(F.sum(name).alias(name) for name in LEDGER_COUNT_COLUMNS))
    )


def _record_in_ledger(parsed: DataFrame, warehouse: Warehouse) -> None:
    """Append counts for files not yet in the ledger. Must run before the upsert in order to detect new keys.

    Keys are attributed first to files recorded by an interrupted run, so no key is counted twice.
    """
    recorded_files = (
        warehouse.ledger.read()
        .select("source", F.lit(False).alias("is_unentered"))
        .distinct()
    )
    flagged_events = skew_join(
        events.extract_events(parsed), recorded_files, ["source"], "left"
    ).fillna(True, ["is_unentered"])
    stored_keys = [
        warehouse.events(event_type)
        .all_versions()
        .select(F.lit(event_type).alias("event_type"), "row_key")
        for event_type in EVENT_NAMES
    ]
    sort_keys = "is_unentered", "delivered_at", *loads.TIE_BREAKS
    new_key_counts = events.count_new_keys(
        flagged_events, reduce(DataFrame.unionByName, stored_keys), _FILE_KEY, sort_keys
    )
    entries = (
        events.count_lines(parsed, _FILE_KEY)
        .join(new_key_counts, list(_FILE_KEY), "left")
        .fillna(0, ["n_new"])
    )
    warehouse.ledger.append(entries.join(recorded_files, "source", "left_anti"))


def append_extracts(events_df: DataFrame, output_dir: str) -> None:
    """Append events to bulk load files as ``row_key,u_id,p_id,c_id`` lines, partitioned by event type."""
    lines = events_df.select(F.concat_ws(",", *loads.LOAD_FIELDS), "event_type")
    lines.write.mode("append").partitionBy("event_type").text(output_dir)


def upsert_load_lines(
    lines: DataFrame, warehouse: Warehouse, event_type: str = VIEW
) -> None:
    """Upsert bulk load lines into an event table, inserting new keys and replacing superseded rows."""
    _store_load_lines(
        loads.parse_load_lines(lines), warehouse, warehouse.events(event_type).upsert
    )


def reload_from_lines(
    lines: DataFrame, warehouse: Warehouse, event_type: str = VIEW
) -> None:
    """Atomically overwrite an event table with bulk load lines. Readers never see it empty during the reload."""
    _store_load_lines(
        loads.parse_load_lines(lines), warehouse, warehouse.events(event_type).reload
    )


def merge_load_cells(
    lines: DataFrame, warehouse: Warehouse, event_type: str = VIEW
) -> None:
    """Merge bulk load lines as partial updates: fields missing from a line keep their existing values."""
    table = warehouse.events(event_type)
    parsed = loads.parse_load_lines(lines, min_fields=2)
    _store_load_lines(
        parsed,
        warehouse,
        lambda updates: table.replace(loads.merge_cells(table.read(), updates)),
    )


def _store_load_lines(
    parsed: DataFrame, warehouse: Warehouse, write_fn: Callable[[DataFrame], None]
) -> None:
    """Write valid lines as table rows using ``write_fn``, and quarantine invalid lines."""
    tasks = [
        partial(write_fn, loads.valid_rows(parsed)),
        partial(warehouse.set_aside, loads.invalid_lines(parsed)),
    ]
    run_concurrently(warehouse.spark, tasks)
