"""Replay of recorded lines and requests as incoming files, for backfills and dry runs.

Rows are delivered exactly as recorded. Each recorded file becomes a folder of part files, split by
size, so that a file containing most of the lines is not processed by a single task.
"""

from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from aislewise.functions.times import time_literal
from aislewise.runtime.filesystem import FileSystem
from aislewise.sources.inbox import Inbox, stamped_line


def _as_text(lines: DataFrame, *extra_columns: str) -> DataFrame:
    partition = F.substring(
        F.replace(F.url_encode("file_name"), F.lit("%"), F.lit("_")), -80, 80
    )
    return lines.select(
        stamped_line().alias("value"), partition.alias("file"), *extra_columns
    ).hint("rebalance", "file")


def write_lines_to_inbox(lines: DataFrame, path: str) -> Inbox:
    """Write recorded lines to a new inbox of stamped text files in a single batch."""
    _as_text(lines).write.partitionBy("file").text(path)
    return Inbox(lines.sparkSession, path, stamped=True)


def compute_time_boundaries(rows: DataFrame, time: str, n_waves: int) -> list[datetime]:
    """Return the timestamps that split the recorded time range into ``n_waves`` equal intervals."""
    min_time, max_time = rows.agg(F.min(time), F.max(time)).first()
    if min_time is None:
        return []
    return [
        min_time + (max_time - min_time) * index / n_waves
        for index in range(1, n_waves)
    ]


class Replay:
    """Recorded rows, staged in time-based batches ("waves") that are moved into ``path`` one at a time."""

    def __init__(
        self,
        rows: DataFrame,
        path: str,
        time: str,
        boundaries: Sequence[datetime] | None,
    ):
        boundaries = (
            compute_time_boundaries(rows, time, n_waves=2)
            if boundaries is None
            else boundaries
        )
        after_boundary_flags = (
            (F.col(time) > time_literal(boundary)).cast("int")
            for boundary in boundaries
        )
        self.path = path
        self._rows = rows.withColumn("wave", sum(after_boundary_flags, F.lit(0)))
        self.n_waves = len(boundaries) + 1
        self._held = f"{path}-held"
        self._files = FileSystem(rows.sparkSession, path)
        self._files.make_folder(path)

    def deliver(self, batch_index: int) -> None:
        if self._files.exists(f"{self._held}/wave={batch_index}"):
            self._files.move(
                f"{self._held}/wave={batch_index}", f"{self.path}/wave-{batch_index}"
            )

    def waves(self) -> Iterator[int]:
        """Deliver the batches in time order, yielding the batch index after each."""
        for batch_index in range(self.n_waves):
            self.deliver(batch_index)
            yield batch_index

    def feed(self, start_query: Callable[[], StreamingQuery]) -> None:
        """After delivering each batch, start the streaming query from its checkpoint and wait for it to finish."""
        for _ in self.waves():
            start_query().awaitTermination()


class LineReplay(Replay):
    """Replays recorded lines into ``inbox`` as stamped text files."""

    def __init__(
        self, lines: DataFrame, path: str, boundaries: Sequence[datetime] | None = None
    ):
        super().__init__(lines, path, "delivered_at", boundaries)
        _as_text(self._rows, "wave").write.partitionBy("wave", "file").text(self._held)
        self.inbox = Inbox(lines.sparkSession, path, stamped=True)


class RequestReplay(Replay):
    """Replays recorded requests into ``path`` as Parquet files."""

    def __init__(
        self,
        requests: DataFrame,
        path: str,
        boundaries: Sequence[datetime] | None = None,
    ):
        super().__init__(requests, path, "requested_at", boundaries)
        self._rows.write.partitionBy("wave").parquet(self._held)
