"""Top-n selection, deduplication and row numbering without shuffling a whole group or table to one task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aislewise.runtime.scratch import materialize


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with a 1-based ``rank``.

    Spark also applies the limit on the map side, so a hot key shuffles only ``n`` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(F.col("rank") <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_by`` values per key, using partial aggregation. Nulls sort lowest."""
    other_cols = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("newest")
    )
    return latest.select(*keys, "newest.*").select(*df.columns)


def add_row_index(
    df: DataFrame, order_by: Sequence[Column | str]
) -> tuple[DataFrame, int]:
    """Add each row's 0-based ``position`` in a total order, and return the result with the row count.

    Rows are range-partitioned and numbered within each partition. Only one summary row per
    partition is collected, to compute the offsets that convert local counters to global positions.
    """
    numbered = materialize(
        df.orderBy(*order_by).withColumns(
            {
                "range_no": F.spark_partition_id(),
                "counter": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        numbered.groupBy("range_no").agg(F.min("counter"), F.count("*")).collect()
    )
    starts = list(accumulate((size for _, _, size in partition_stats), initial=0))
    offsets = pa.table(
        {
            "range_no": pa.array(
                [partition_id for partition_id, _, _ in partition_stats], pa.int32()
            ),
            "shift": pa.array(
                [
                    start - min_id
                    for start, (_, min_id, _) in zip(starts, partition_stats)
                ],
                pa.int64(),
            ),
        }
    )
    with_offsets = numbered.join(df.sparkSession.createDataFrame(offsets), "range_no")
    position = F.col("counter") + F.col("shift")
    return with_offsets.select(*df.columns, position.alias("position")), starts[-1]
