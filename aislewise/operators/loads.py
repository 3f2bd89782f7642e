"""Parse bulk load lines, ``row_key,u_id,p_id,c_id``, and compute their upserts into a keyed event table.

Versions of a key are ordered by ``loaded_at``, then ``line_id``, and the highest takes precedence. Line ids from
plain files are only comparable within a file, so the file name, ``plain_file``, is compared before them. On a tie,
any incoming line supersedes a row stored without a line id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.functions.parsing import count_fields, field
from aislewise.operators.joins import split_by_bloom_filter
from aislewise.operators.ranking import get_latest_per_key

CELLS = ("u_id", "p_id", "c_id")
LOAD_FIELDS = ("row_key", *CELLS)
TIE_BREAKS = {"plain_file": "STRING", "line_id": "BIGINT"}
VERSION_ORDER = ("loaded_at", *TIE_BREAKS)


def parse_load_lines(lines: DataFrame, min_fields: int = len(LOAD_FIELDS)) -> DataFrame:
    """Parse each line into the four load fields, null where missing, and add a rejection ``reason`` if invalid."""
    n_fields = F.col("n_fields")
    reason = (
        F.when(n_fields < min_fields, "too_few_fields")
        .when(n_fields > len(LOAD_FIELDS), "too_many_fields")
        .when(F.col("line").startswith(","), "no_key")
    )
    field_columns = {
        name: F.when(n_fields >= position, field("line", position))
        for position, name in enumerate(LOAD_FIELDS, 1)
    }
    return lines.withColumn("n_fields", count_fields("line")).withColumns(
        {**field_columns, "reason": reason}
    )


def with_tie_breaks(df: DataFrame) -> DataFrame:
    """Add any missing ``TIE_BREAKS`` columns as nulls."""
    missing_columns = {
        name: F.lit(None).cast(dtype)
        for name, dtype in TIE_BREAKS.items()
        if name not in df.columns
    }
    return df.withColumns(missing_columns)


def to_table_rows(parsed: DataFrame) -> DataFrame:
    """Convert parsed load lines or log events to the keyed table schema, using ``delivered_at`` as ``loaded_at``."""
    return with_tie_breaks(parsed).select(
        *LOAD_FIELDS, F.col("delivered_at").alias("loaded_at"), *TIE_BREAKS
    )


def valid_rows(parsed: DataFrame) -> DataFrame:
    return to_table_rows(parsed.filter(F.col("reason").isNull()))


def invalid_lines(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull())


def classify_load_lines(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Return ``(line_id, verdict)`` with each line's rejection reason or the effect an upsert would have.

    Only the latest line per key is joined to the target table, and its result is joined back on line id,
    so a frequently repeated key does not cause skew.
    """
    parsed = parse_load_lines(lines)
    effects = _upsert_effects(parsed, target).select("line_id", "effect")
    verdict = F.coalesce("reason", "effect", F.lit("superseded"))
    return parsed.join(effects, "line_id", "left").select(
        "line_id", verdict.alias("verdict")
    )


def upsert_actions(lines: DataFrame, target: DataFrame) -> DataFrame:
    """Return ``(row_key, action)`` for each key that would be 'inserted' or 'replaced' by upserting the lines."""
    upserts = _upsert_effects(parse_load_lines(lines), target).filter(
        F.col("effect") != "stale"
    )
    action = F.when(F.col("effect") == "insert", "inserted").otherwise("replaced")
    return upserts.select("row_key", action.alias("action"))


def merge_cells(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge ``updates`` into ``target``, returning one row per key with each column's latest non-null value."""
    version = F.struct(*VERSION_ORDER)
    latest_values = [
        F.max_by(column, F.when(F.col(column).isNotNull(), version)).alias(column)
        for column in CELLS
    ]
    candidates, unmatched = split_by_bloom_filter(target, updates, ["row_key"])
    merged = (
        candidates.unionByName(updates)
        .groupBy("row_key")
        .agg(*latest_values, F.max(version).alias("newest"))
    )
    return merged.select(*LOAD_FIELDS, "newest.*").unionByName(unmatched)


def _upsert_effects(parsed: DataFrame, target: DataFrame) -> DataFrame:
    """Return ``(row_key, line_id, effect)`` describing how the latest valid line per key affects the target table."""
    updates = valid_rows(parsed)
    target = with_tie_breaks(target)
    version = F.struct(*VERSION_ORDER)
    values = F.struct(*CELLS)
    candidates, _ = split_by_bloom_filter(target, updates, ["row_key"])
    existing = candidates.select(
        "row_key", version.alias("held_version"), values.alias("held_cells")
    )
    effect = (
        F.when(F.col("held_version").isNull(), "insert")
        .when(F.col("held_version") > version, "stale")
        .when(F.col("held_cells") == values, "unchanged")
        .otherwise("update")
    )
    latest_updates = get_latest_per_key(updates, ["row_key"], VERSION_ORDER)
    return latest_updates.join(existing, "row_key", "left").select(
        "row_key", "line_id", effect.alias("effect")
    )
