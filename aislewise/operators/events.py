"""Parse raw tracking-log lines into view and add-to-cart events.

The input schema is ``(file_name, delivered_at, line_id, line)``; extra columns are passed through. Jobs that
derive several outputs from the log materialize :func:`parse_log` first, so the text is scanned only once.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.parsing import count_fields, field, is_filled, parse_user_id
from aislewise.operators.joins import split_by_bloom_filter

VIEW = "view"
ADD_TO_CART = "addtocart"

# Tracking log format: the name that identifies each event type anywhere in a line, and the
# 1-based positions of the comma-separated event fields.
EVENT_NAMES = {VIEW: "ProductDetailPageViewEvent", ADD_TO_CART: "AddToCartEvent"}
EVENT_FIELDS = {"event_time": 3, "u_id": 5, "p_id": 9, "c_id": 15}
MIN_FIELDS = max(EVENT_FIELDS.values())

# Deduplication key: events that match on these columns are duplicates.
EVENT_KEY = ("event_type", *EVENT_FIELDS)


def _has_event_type(event_type: str) -> Column:
    return F.col(f"names_{event_type}")


def _has_any_event_type() -> Column:
    return _has_event_type(VIEW) | _has_event_type(ADD_TO_CART)


def _is_complete() -> Column:
    return F.col("n_fields") >= MIN_FIELDS


def _with_parsed_fields(lines: DataFrame) -> DataFrame:
    type_flags = {
        f"names_{kind}": F.col("line").contains(name)
        for kind, name in EVENT_NAMES.items()
    }
    is_event = _has_any_event_type() & _is_complete()
    fields = {
        name: F.when(is_event, field("line", position))
        for name, position in EVENT_FIELDS.items()
    }
    return lines.withColumns(
        {**type_flags, "n_fields": count_fields("line")}
    ).withColumns(fields)


def parse_log(lines: DataFrame) -> DataFrame:
    """Parse each line into event type flags and fields. The raw text is kept only for incomplete event lines."""
    return _with_parsed_fields(lines).withColumn(
        "line", F.when(_has_any_event_type() & ~_is_complete(), F.col("line"))
    )


def extract_events(
    parsed: DataFrame, event_types: Sequence[str] = tuple(EVENT_NAMES)
) -> DataFrame:
    """Return one row per complete line and matching ``event_type``, with the event fields and ``row_key``."""
    matched_types = F.array(
        *(F.when(_is_complete() & _has_event_type(kind), kind) for kind in event_types)
    )
    return (
        parsed.filter(reduce(or_, map(_has_event_type, event_types)))
        .withColumn("event_type", F.explode(matched_types))
        .filter(F.col("event_type").isNotNull())
        .withColumn("row_key", F.concat_ws("_", *EVENT_FIELDS))
    )


def short_lines(parsed: DataFrame) -> DataFrame:
    """Return the event lines that have too few fields to load, with a rejection ``reason``."""
    return parsed.filter(_has_any_event_type() & ~_is_complete()).withColumn(
        "reason", F.lit("too_few_fields")
    )


def rejected_log_lines(lines: DataFrame) -> DataFrame:
    """Return the raw event lines that cannot produce a valid interaction, with ``reason`` and ``n_fields``."""
    reason = (
        F.when(~_is_complete(), "too_few_fields")
        .when(~is_filled(field("line", EVENT_FIELDS["p_id"])), "no_product")
        .when(parse_user_id(field("line", EVENT_FIELDS["u_id"])).isNull(), "bad_user")
    )
    checked = (
        _with_parsed_fields(lines)
        .filter(_has_any_event_type())
        .withColumn("reason", reason)
    )
    return checked.filter(F.col("reason").isNotNull()).select(
        *lines.columns, "reason", "n_fields"
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return one row per distinct event, with ``n_copies``, ``first_line_id`` and ``key_collides``.

    Underscores inside fields can give different events the same row key, so one would overwrite the
    other in a keyed table. Collisions per key are bounded by the number of ways to split it into fields.
    """
    deduplicated = events.groupBy(*EVENT_KEY).agg(
        F.count("*").alias("n_copies"),
        F.min(F.struct("delivered_at", "line_id"))["line_id"].alias("first_line_id"),
    )
    row_key_window = Window.partitionBy("event_type", F.concat_ws("_", *EVENT_FIELDS))
    return deduplicated.withColumn(
        "key_collides", F.count("*").over(row_key_window) > 1
    )


def count_lines(parsed: DataFrame, file_cols: Sequence[str]) -> DataFrame:
    """Count total lines, events by type, incomplete event lines and non-event lines per file."""
    return parsed.groupBy(*file_cols).agg(
        F.count("*").alias("n_lines"),
        F.count_if(_is_complete() & _has_event_type(VIEW)).alias("n_views"),
        F.count_if(_is_complete() & _has_event_type(ADD_TO_CART)).alias("n_carts"),
        F.count_if(~_is_complete() & _has_any_event_type()).alias("n_short"),
        F.count_if(~_has_any_event_type()).alias("n_ignored"),
    )


def count_new_keys(
    events: DataFrame,
    stored_keys: DataFrame,
    file_cols: Sequence[str],
    sort_cols: Sequence[str],
) -> DataFrame:
    """Count unstored ``(event_type, row_key)`` keys as ``n_new``, attributing each to its first file by ``sort_cols``."""
    key_cols = ["event_type", "row_key"]
    first_seen = events.groupBy(*key_cols).agg(
        F.min_by(F.struct(*file_cols), F.struct(*sort_cols)).alias("first")
    )
    candidate_keys, _ = split_by_bloom_filter(stored_keys, events, key_cols)
    new_key_files = first_seen.join(candidate_keys, key_cols, "left_anti").select(
        "first.*"
    )
    return new_key_files.groupBy(*file_cols).agg(F.count("*").alias("n_new"))
