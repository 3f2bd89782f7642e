"""Inputs and parameters shared across queries."""

from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aislewise.functions.times import time_literal
from aislewise.operators.events import ADD_TO_CART, VIEW
from aislewise.operators.interactions import distinct_interactions, latest_load_time
from aislewise.operators.loads import TIE_BREAKS
from aislewise.operators.patterns import Itemsets, derive_rules, mine_itemsets
from aislewise.runtime.scratch import materialize, scratch_folder
from aislewise.runtime.session import run_concurrently
from aislewise.settings import DEFAULTS
from aislewise.sources.inbox import Inbox
from aislewise.sources.replay import write_lines_to_inbox
from aislewise.sources.shop import read_table
from aislewise.sources.warehouse import Warehouse

EVENT_TABLES = {VIEW: "product_views", ADD_TO_CART: "cart_adds"}

# Thresholds low enough to include the long tail; only a few campaign products meet the defaults.
LONG_TAIL_PAIR_SUPPORT = 0.0001
LONG_TAIL_ITEMSET_SUPPORT = 0.002
LONG_TAIL_MIN_USERS = 5


def read_interactions(
    spark: SparkSession, data_dir: str, table: str = "product_views"
) -> DataFrame:
    """Read an event table and materialize its distinct interactions."""
    return materialize(distinct_interactions(read_table(spark, data_dir, table)))


def mine_long_tail_itemsets(interactions: DataFrame) -> Itemsets:
    return mine_itemsets(interactions, LONG_TAIL_ITEMSET_SUPPORT, LONG_TAIL_MIN_USERS)


def derive_long_tail_rules(interactions: DataFrame) -> DataFrame:
    return derive_rules(mine_long_tail_itemsets(interactions), DEFAULTS.min_confidence)


def delivered(spark: SparkSession, data_dir: str, table: str) -> Inbox:
    """Create a scratch inbox containing a table's recorded lines as text files."""
    return write_lines_to_inbox(
        read_table(spark, data_dir, table), scratch_folder(spark)
    )


def warehouse_copy(spark: SparkSession, data_dir: str, *event_types: str) -> Warehouse:
    """Create a scratch warehouse seeded with copies of the stored tables for the given event types."""
    warehouse = Warehouse(spark, scratch_folder(spark))
    tables = {
        event_type: read_table(spark, data_dir, EVENT_TABLES[event_type])
        for event_type in event_types
    }
    run_concurrently(
        spark,
        [
            partial(warehouse.import_events, event_type, df)
            for event_type, df in tables.items()
        ],
    )
    return warehouse


def prepare_inbox_and_warehouse(
    spark: SparkSession, data_dir: str, table: str, *event_types: str
) -> tuple[Inbox, Warehouse]:
    """Set up a load by running :func:`delivered` and :func:`warehouse_copy` concurrently."""
    inbox, warehouse = run_concurrently(
        spark,
        [
            partial(delivered, spark, data_dir, table),
            partial(warehouse_copy, spark, data_dir, *event_types),
        ],
    )
    return inbox, warehouse


def read_view_rows(warehouse: Warehouse) -> DataFrame:
    return warehouse.events(VIEW).read().drop(*TIE_BREAKS)


def read_all_event_rows(warehouse: Warehouse) -> DataFrame:
    """Return the union of both event tables, with ``event_type`` as the first column."""
    views, carts = (
        warehouse.events(event_type)
        .read()
        .select(F.lit(event_type).alias("event_type"), "*")
        for event_type in EVENT_TABLES
    )
    return views.unionByName(carts).drop(*TIE_BREAKS)


def week_before_last_load(views: DataFrame) -> Column:
    last_loaded_at = latest_load_time(views)
    return time_literal(last_loaded_at and last_loaded_at - timedelta(days=7))


def response_status(unknown_status: str) -> Column:
    """Build the response ``status`` column: 'ok' if ``is_known`` is true, otherwise ``unknown_status``."""
    return F.when(F.col("is_known"), "ok").otherwise(unknown_status).alias("status")
