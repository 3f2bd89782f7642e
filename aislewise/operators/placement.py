"""Repartitioning for stages whose cost Spark cannot estimate because it depends on task output rather than input."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData

# Skip repartitioning if a fan-out stays within either limit: copies per input row, or total output rows.
_COPIES_PER_ROW = 8
_COPIES_PER_TASK = 250_000


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions, before any coalescing."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def repartition_evenly(df: DataFrame, group_col: str, n_tasks: int) -> DataFrame:
    """Distribute groups evenly over at most ``n_tasks`` partitions. ``group_col`` must hold consecutive integers."""
    return df.repartitionById(min(n_tasks, _get_max_partitions(df)), group_col)


def repartition_and_group(df: DataFrame, group_col: str, n_tasks: int) -> GroupedData:
    """Apply :func:`repartition_evenly`, then group by ``group_col``."""
    return repartition_evenly(df, group_col, n_tasks).groupBy(group_col)


def repartition_for_fanout(
    df: DataFrame, keys: Sequence[str], n_input_rows: int, n_output_rows: int
) -> DataFrame:
    """Repartition by ``keys`` before a large fan-out, so that a few tasks do not generate all the output rows."""
    if n_output_rows <= max(_COPIES_PER_TASK, _COPIES_PER_ROW * n_input_rows):
        return df
    return df.repartition(
        min(math.ceil(n_output_rows / _COPIES_PER_TASK), _get_max_partitions(df)), *keys
    )


def _get_max_partitions(df: DataFrame) -> int:
    """Return the maximum partition count; more would only produce needlessly small shuffle blocks."""
    return max(
        get_shuffle_partitions(df), 4 * df.sparkSession.sparkContext.defaultParallelism
    )
