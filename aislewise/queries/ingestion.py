"""Validation and ingestion of the tracking log and bulk load files."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators import events, loads
from aislewise.operators.events import ADD_TO_CART, VIEW
from aislewise.plans import loading
from aislewise.queries.common import (
    read_all_event_rows,
    delivered,
    prepare_inbox_and_warehouse,
    read_view_rows,
)
from aislewise.runtime.scratch import materialize, scratch_folder
from aislewise.sources.shop import read_table
from aislewise.sources.tables import write_table


def extract_event_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse user, product and context from the log's event lines, and append them to one extract per event type."""
    lines = delivered(spark, data_dir, "event_log").waiting().lines
    parsed_events = events.extract_events(events.parse_log(lines))
    extracted = materialize(
        parsed_events.select("line_id", "event_type", *loads.LOAD_FIELDS)
    )
    loading.append_extracts(extracted, scratch_folder(spark))
    return extracted


def log_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the log's event lines that cannot yield an interaction, with their rejection reasons."""
    rejected = events.rejected_log_lines(read_table(spark, data_dir, "event_log"))
    return write_table(
        rejected.select("line_id", "file_name", "reason", "n_fields", "line"),
        scratch_folder(spark),
    )


def dedupe_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered log events, and flag row key collisions between distinct events."""
    return events.deduplicate_events(
        events.extract_events(
            events.parse_log(read_table(spark, data_dir, "event_log"))
        )
    )


def ingest_event_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's views and cart events into their tables, and return both tables."""
    inbox, warehouse = prepare_inbox_and_warehouse(
        spark, data_dir, "event_log", VIEW, ADD_TO_CART
    )
    loading.ingest_log(inbox, warehouse)
    return read_all_event_rows(warehouse)


def load_and_archive_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and archive pending log files, and return the audit ledger that accounts for every line."""
    inbox, warehouse = prepare_inbox_and_warehouse(
        spark, data_dir, "event_log", VIEW, ADD_TO_CART
    )
    loading.load_and_archive(inbox, warehouse, archive=scratch_folder(spark))
    return loading.build_ledger_report(warehouse)


def validate_load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each bulk load line as malformed or by the effect it would have on the view table."""
    lines, existing_views = (
        read_table(spark, data_dir, name)
        for name in ("view_load_lines", "product_views")
    )
    return loads.classify_load_lines(lines, existing_views)


def reload_view_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the view table from the bulk load files, and return it."""
    inbox, warehouse = prepare_inbox_and_warehouse(
        spark, data_dir, "view_load_lines", VIEW
    )
    loading.reload_from_lines(inbox.waiting().lines, warehouse)
    return read_view_rows(warehouse)


def upsert_view_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the bulk load files into the view table by row key, and return it with each row's merge action."""
    inbox, warehouse = prepare_inbox_and_warehouse(
        spark, data_dir, "view_load_lines", VIEW
    )
    lines = inbox.waiting().lines
    existing_views = warehouse.events(VIEW).read()
    loading.upsert_load_lines(lines, warehouse)
    actions = materialize(loads.upsert_actions(lines, existing_views))
    return (
        read_view_rows(warehouse)
        .join(actions, "row_key", "left")
        .fillna("kept", ["action"])
    )


def merge_partial_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bulk load files column by column, so partial rows are applied too, and return the view table."""
    inbox, warehouse = prepare_inbox_and_warehouse(
        spark, data_dir, "view_load_lines", VIEW
    )
    loading.merge_load_cells(inbox.waiting().lines, warehouse)
    return read_view_rows(warehouse)
