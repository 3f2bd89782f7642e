"""Warehouse for ingested data: one keyed table per event type, a quarantine table and a file ledger."""

from pyspark.sql import DataFrame, SparkSession

from aislewise.operators.joins import skew_join
from aislewise.operators.loads import TIE_BREAKS, VERSION_ORDER, with_tie_breaks
from aislewise.sources.shop import EVENTS_SCHEMA
from aislewise.sources.tables import KeyedTable, Table

LEDGER_COUNT_COLUMNS = (
    "n_lines",
    "n_views",
    "n_carts",
    "n_short",
    "n_ignored",
    "n_new",
)


class Warehouse:
    """Tables under ``path``. ``quarantine`` stores rejected lines and ``ledger`` stores counts per log file."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.quarantine = Table(
            spark,
            f"{path}/quarantine",
            "source BIGINT, file_name STRING, line_id BIGINT, reason STRING, line STRING",
        )
        count_fields = ", ".join(f"{name} BIGINT" for name in LEDGER_COUNT_COLUMNS)
        self.ledger = Table(
            spark, f"{path}/ledger", f"source BIGINT, file_name STRING, {count_fields}"
        )

    def events(self, event_type: str) -> KeyedTable:
        """Return the table for an event type. Rows keep their source file and line to break ties with later loads."""
        schema = ", ".join([EVENTS_SCHEMA, *map(" ".join, TIE_BREAKS.items())])
        return KeyedTable(
            self.spark, f"{self.path}/{event_type}", schema, "row_key", VERSION_ORDER
        )

    def import_events(self, event_type: str, events_df: DataFrame) -> None:
        """Overwrite an event table with events from another store. The input must have one row per key."""
        self.events(event_type).replace(with_tie_breaks(events_df))

    def set_aside(self, rejected_df: DataFrame) -> None:
        """Quarantine rejected lines with their ``reason``, skipping source files already in the quarantine table."""
        quarantined_sources_df = self.quarantine.read().select("source").distinct()
        self.quarantine.append(
            skew_join(rejected_df, quarantined_sources_df, ["source"], "left_anti")
        )
