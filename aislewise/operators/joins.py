"""Joins for skewed keys and for inputs of very different sizes.

Only the Bloom filter, whose size is bounded, is broadcast explicitly. Any other broadcast is left to Spark,
based on the measured size of the input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum Bloom filter size, in rows of two longs. The false positive rate stays low for up to 15 million keys.
BLOOM_FILTER_WORDS = 1 << 21

# The low 24 bits of a key's hash select four bits within a word; the remaining bits select the word.
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(key_hash, {start}) & 63))"
    for start in (0, 6, 12, 18)
)


def _key_hash(keys: Sequence[str], reference_df: DataFrame) -> Column:
    return F.xxhash64(
        *(F.col(key).try_cast(reference_df.schema[key].dataType) for key in keys)
    )


def skew_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``left``, which may have skewed keys, to ``right``, which is already aggregated by the join keys.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle, but
    Spark would reuse the aggregate's partitioning. Adding a hash of the keys to the join keys forces a
    separate shuffle on each side.
    """
    key_hash = _key_hash(keys, left)
    hashed_right = right.withColumn("key_hash", key_hash)
    return (
        left.withColumn("key_hash", key_hash)
        .join(hashed_right, [*keys, "key_hash"], how)
        .drop("key_hash")
    )


def semi_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose keys occur in ``right``. Either side may be skewed."""
    return skew_join(left, right.select(*keys).distinct(), keys, "left_semi")


def split_by_bloom_filter(
    table: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    n_words: int = BLOOM_FILTER_WORDS,
) -> tuple[DataFrame, DataFrame]:
    """Split a large ``table`` into rows whose keys may occur in ``batch`` and rows whose keys definitely do not.

    The table is scanned against a broadcast Bloom filter of the batch's keys, without a shuffle. Exceeding
    the filter's capacity only adds false positives to the first DataFrame.
    """
    key_hash = _key_hash(keys, table)
    bit_mask = F.expr(_BLOOM_MASK_SQL)
    word_index = F.shiftrightunsigned("key_hash", 24) % n_words
    keys_by_word = batch.withColumn("key_hash", key_hash).groupBy(
        word_index.alias("sieve_word")
    )
    bloom_filter = F.broadcast(keys_by_word.agg(F.bit_or(bit_mask).alias("sieve_bits")))
    might_contain = (word_index == F.col("sieve_word")) & (
        bit_mask.bitwiseAND(F.bitwise_not("sieve_bits")) == 0
    )
    hashed = table.withColumn("key_hash", key_hash)
    candidates, unmatched = (
        hashed.join(bloom_filter, might_contain, how).drop("key_hash")
        for how in ("left_semi", "left_anti")
    )
    return candidates, unmatched


def bloom_semi_join(
    table: DataFrame, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of a large ``table`` whose keys occur in ``batch``, pruning most others before the shuffle."""
    candidates, _ = split_by_bloom_filter(table, batch, keys)
    return semi_join(candidates, batch, keys)


def bloom_anti_join(
    batch: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``batch`` whose keys do not occur in the much larger ``table``."""
    candidates, _ = split_by_bloom_filter(table.select(*keys), batch, keys)
    return skew_join(batch, candidates.distinct(), keys, "left_anti")
