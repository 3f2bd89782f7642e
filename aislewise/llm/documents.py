"""Shared helpers for operators on document DataFrames.

A document is a row with a ``doc_id`` and a ``text``. Both are nullable, and ids or entire rows may be duplicated.
Extra columns may have any name, so operators nest the input columns in a ``row`` struct to avoid collisions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.functions.hashing import hash_uniform
from aislewise.operators.joins import split_by_bloom_filter
from aislewise.runtime.scratch import materialize

# Composite key of two non-null hashes for joining results back to documents, as doc_id may be null or duplicated.
ROW_KEY = ["id_hash", "text_hash"]


def row_key() -> list[Column]:
    """Build the ``ROW_KEY`` columns. Rows with the same id and text get the same key."""
    return [
        F.xxhash64("doc_id").alias("id_hash"),
        F.xxhash64("text").alias("text_hash"),
    ]


def with_row_struct(docs: DataFrame) -> DataFrame:
    """Return the ``ROW_KEY`` columns and a ``row`` struct containing all input columns."""
    return docs.select(*row_key(), F.struct("*").alias("row"))


def doc_id_sort_key(*tie_breakers: Column | str) -> Column:
    """Build a struct that sorts by ``doc_id`` ascending, nulls last, and then by ``tie_breakers``."""
    return F.struct(F.isnull("doc_id").alias("without_id"), "doc_id", *tie_breakers)


def sample_by_hash(df: DataFrame, key: str, n: int) -> DataFrame:
    """Sample the ``n`` rows with the lowest hash of the unique ``key``. A pre-filter keeps each task's output small."""
    fraction = (2 * n + 100) / max(df.count(), 1)
    return (
        df.filter(hash_uniform(key) < fraction).orderBy(hash_uniform(key), key).limit(n)
    )


def apply_keep_flags(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Filter by ``(ROW_KEY, kept)`` flags: keep one row per listed key if any of its flags is true, otherwise none.

    Rows without a flag are all kept. They avoid the shuffle whenever :func:`split_by_bloom_filter` rules out a match.
    """
    keep_flags = materialize(
        keep_flags.groupBy(*ROW_KEY).agg(F.bool_or("kept").alias("kept"))
    )
    candidates, unmatched = split_by_bloom_filter(
        with_row_struct(docs), keep_flags, ROW_KEY
    )
    # Spark also applies this window limit before the shuffle, so heavily duplicated rows do not cause skew.
    row_number = F.row_number().over(Window.partitionBy(*ROW_KEY).orderBy(*ROW_KEY))
    deduplicated = candidates.withColumn("repeat", row_number).filter(
        F.col("repeat") == 1
    )
    retained = deduplicated.join(
        keep_flags.filter(~F.col("kept")), ROW_KEY, "left_anti"
    )
    return unmatched.select("row.*").union(retained.select("row.*"))
