"""Helpers for processing a stream with ``foreachBatch``.

On restart, Spark replays the unfinished micro-batch. Every handler in this package is idempotent,
which also makes the results independent of arrival order and batch boundaries.
"""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from aislewise.runtime.scratch import materialize, scratch_scope
from aislewise.sources.inbox import with_line_ids

_log = logging.getLogger(__name__)


def create_checkpointed_writer(
    stream_df: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Create a checkpointed writer that triggers every ``interval``, or uses ``availableNow`` if none is given."""
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return stream_df.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def for_each_batch(
    stream_df: DataFrame,
    checkpoint: str,
    interval: str | None,
    handler: Callable[[DataFrame], None],
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``handler``, materialized so the source is read only once."""
    return for_each_batch_with_id(
        stream_df, checkpoint, interval, lambda batch_df, _: handler(batch_df)
    )


def for_each_batch_with_id(
    stream_df: DataFrame,
    checkpoint: str,
    interval: str | None,
    handler: Callable[[DataFrame, int], None],
) -> StreamingQuery:
    """Like :func:`for_each_batch`, but also pass the batch ID so the handler can detect replays."""
    spark = stream_df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        numbered_df = (
            with_line_ids(batch_df) if "line_id" in batch_df.columns else batch_df
        )
        with scratch_scope(spark):
            handler(materialize(numbered_df, spark), batch_id)
        _log.info("finished batch %d of %s", batch_id, checkpoint)

    return (
        create_checkpointed_writer(stream_df, checkpoint, interval)
        .foreachBatch(process_batch)
        .start()
    )
