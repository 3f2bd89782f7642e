"""Exact deduplication by 128-bit content hash, verified byte by byte. Uses only DataFrame functions.

Grouping uses only hashes and ids. Texts are shuffled once, to check for hash collisions. That shuffle includes
only texts with a duplicate hash, and each distinct text at most once per task, regardless of its duplicate count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aislewise.llm.documents import ROW_KEY, doc_id_sort_key, apply_keep_flags, row_key
from aislewise.llm.expressions import text_or_empty
from aislewise.operators.joins import semi_join, split_by_bloom_filter, skew_join
from aislewise.runtime.scratch import materialize, materialize_counted

# Matches any run of ASCII whitespace except a single space, which needs no replacement.
_IRREGULAR_WHITESPACE = r"[\x20\x09-\x0D](?:[\x20\x09-\x0D]++|(?<!\x20))"

ContentHash = Callable[[Column], Column]


def squeeze_spaces(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to one space, without trimming. Null becomes an empty string."""
    return F.regexp_replace(text_or_empty(text), _IRREGULAR_WHITESPACE, " ")


def md5_bytes(content: Column) -> Column:
    return F.unhex(F.md5(content))


def mark_exact_duplicates(
    docs: DataFrame, content_hash: ContentHash = md5_bytes
) -> DataFrame:
    """Group rows by identical text and replace ``text`` with ``keep_id``, ``group_size`` and ``kept``.

    Exactly one row per group is marked as kept: the one with the smallest ``doc_id``, nulls last, with ties broken
    arbitrarily. Null text is treated as empty. Other columns are preserved unless they share a name with one of
    the three new columns. Hash collisions do not merge different texts. Empty input gives empty output.
    """
    content = text_or_empty("text").cast("binary")
    passthrough_cols = F.struct("*").dropFields("text", "keep_id", "group_size", "kept")
    rows = docs.select(
        "doc_id", passthrough_cols.alias("row"), content.alias("content")
    )
    return _group_rows(rows, content_hash).select(
        "row.*", "keep_id", "group_size", "kept"
    )


def drop_exact_duplicates(
    docs: DataFrame, normalise: Callable[[str], Column] = squeeze_spaces
) -> DataFrame:
    """Deduplicate on normalised text, returning the rows that :func:`mark_exact_duplicates` would keep, unchanged."""
    rows = docs.select(
        "doc_id",
        *row_key(),
        text_or_empty(normalise("text")).cast("binary").alias("content")
    )
    duplicates = _group_rows(rows, md5_bytes).filter(F.col("group_size") > 1)
    return apply_keep_flags(docs, duplicates.select(*ROW_KEY, "kept"))


def _group_rows(df: DataFrame, content_hash: ContentHash) -> DataFrame:
    """Group ``(doc_id, content, ...)`` rows by content, replacing ``content`` with group details and a keep flag."""
    hashed = df.withColumn("group", content_hash(F.col("content")))
    fingerprints = _fingerprints(hashed)
    collisions, n_collisions = materialize_counted(
        _colliding_groups(hashed, fingerprints)
    )
    if n_collisions:
        flagged = skew_join(
            hashed, collisions.withColumn("collides", F.lit(True)), ["group"], "left"
        )
        resolved_key = F.when(
            F.col("collides"), F.concat("group", "content")
        ).otherwise(F.col("group"))
        fingerprints = _fingerprints(
            flagged.withColumn("group", resolved_key).drop("collides")
        )

    groups = fingerprints.groupBy("group").agg(
        F.min(doc_id_sort_key("row_no")).alias("first"),
        F.count("*").alias("group_size"),
    )
    keep_flag_cols = {
        "keep_id": F.col("first.doc_id"),
        "kept": F.col("row_no") == F.col("first.row_no"),
    }
    return skew_join(fingerprints, groups, ["group"]).withColumns(keep_flag_cols)


def _fingerprints(hashed: DataFrame) -> DataFrame:
    return materialize(
        hashed.drop("content").withColumn("row_no", F.monotonically_increasing_id())
    )


def _colliding_groups(hashed: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Find hash collisions: groups with more than one distinct content value."""
    duplicate_ids = semi_join(
        fingerprints.select("doc_id", "group"),
        _duplicate_groups(fingerprints),
        ["group"],
    )
    candidates, _ = split_by_bloom_filter(hashed, duplicate_ids, ["doc_id"])
    return _duplicate_groups(candidates.select("group", "content").distinct())


def _duplicate_groups(df: DataFrame) -> DataFrame:
    return df.groupBy("group").count().filter(F.col("count") > 1).select("group")
