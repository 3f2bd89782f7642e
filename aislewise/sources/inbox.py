"""Batch and streaming ingestion of text files from inbox folders.

Lines are returned as ``(source, file_name, plain_file, delivered_at, line_id, line)``; ``source`` identifies
the physical file. Two file formats are supported:

* plain files, written by the storefront: the name is the path relative to the inbox, the delivery time
  is the modification time, and line ids are assigned on read. These ids are comparable only within a
  file, so the file name is also exposed as ``plain_file``;
* stamped files, written by a log collector or :mod:`aislewise.sources.replay`: each line is
  prefixed with its id, delivery time and URL-encoded file name, separated by tabs. This allows one
  delivery to span many physical files.
"""

import logging
import posixpath
from dataclasses import dataclass
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from aislewise.functions.times import from_instant
from aislewise.runtime.filesystem import FileSystem
from aislewise.runtime.session import run_concurrently

_log = logging.getLogger(__name__)

# By default, Spark silently ignores files more than a week older than the newest one.
_MAX_FILE_AGE = "36500d"

# Session option that limits micro-batch size. A larger backlog is split across batches, oldest files first.
BATCH_BYTES_OPTION = "spark.aislewise.maxBytesPerBatch"
_DEFAULT_BATCH_BYTES = str(64 << 30)


def stamped_line() -> Column:
    """Serialize ``(line_id, delivered_at, file_name, line)`` as a line of a stamped file."""
    return F.concat_ws(
        "\t", "line_id", "delivered_at", F.url_encode("file_name"), "line"
    )


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Assign line ids for plain files. Apply directly after the scan so that ids increase within each file."""
    return lines.withColumn(
        "line_id", F.coalesce("line_id", F.monotonically_increasing_id())
    )


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that recursively discovers uniquely named files, regardless of their age."""
    max_bytes = spark.conf.get(BATCH_BYTES_OPTION, _DEFAULT_BATCH_BYTES)
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE, maxBytesPerTrigger=max_bytes
    )


@dataclass(frozen=True)
class Delivery:
    """A snapshot of pending files and their lines. Files that arrive later are excluded."""

    files: list[str]
    lines: DataFrame

    @classmethod
    def of_batch(cls, lines: DataFrame) -> "Delivery":
        """Build a delivery from the source files of one :meth:`Inbox.stream` micro-batch."""
        return cls(
            sorted(unquote(uri) for (uri,) in lines.select("uri").distinct().collect()),
            lines,
        )


class Inbox:
    """A landing folder for text files, scanned recursively."""

    def __init__(self, spark: SparkSession, path: str, stamped: bool = False):
        self.spark = spark
        self.path = path
        self._stamped = stamped
        self._files = FileSystem(spark, path)
        self._root = self._files.absolute(path).rstrip("/") + "/"

    def waiting(self) -> Delivery:
        raw_df = self.spark.read.text(self.path, recursiveFileLookup=True)
        files = sorted(unquote(uri) for uri in raw_df.inputFiles())
        lines = self._lines(raw_df)
        return Delivery(files, lines if self._stamped else with_line_ids(lines))

    def stream(self) -> DataFrame:
        """Stream lines with their source file's ``uri``. Use :func:`with_line_ids` to assign ids for plain files."""
        return self._lines(create_file_stream_reader(self.spark).text(self.path), "uri")

    def archive(self, delivery: Delivery, folder: str, timestamp: str) -> None:
        """Move consumed files to ``folder``: ``a/events.tsv`` becomes ``a/events.<timestamp>.tsv``."""
        moves = [
            partial(self._archive_file, file, folder, timestamp)
            for file in delivery.files
        ]
        run_concurrently(self.spark, moves)
        _log.info("moved %d files to %s", len(moves), folder)

    def _archive_file(self, file: str, folder: str, timestamp: str) -> None:
        stem, extension = posixpath.splitext(
            self._files.absolute(file).removeprefix(self._root)
        )
        target = f"{folder}/{stem}.{timestamp}{extension}"
        copy_number = 1
        while self._files.exists(target):
            copy_number += 1
            target = f"{folder}/{stem}.{timestamp}-{copy_number}{extension}"
        self._files.move(file, target)

    def _lines(self, raw_df: DataFrame, *extra_columns: str) -> DataFrame:
        df = raw_df.selectExpr(
            "value",
            "_metadata.file_path AS uri",
            "_metadata.file_modification_time AS modified",
        )
        if self._stamped:
            df = df.withColumn("parts", F.split("value", "\t", 4))
            parts = F.col("parts")
            line_id, delivered_at, encoded_name, line = (
                parts[index] for index in range(4)
            )
        else:
            relative_path = F.substr(
                "uri", F.lit(len(self._files.uri(self.path).rstrip("/")) + 2)
            )
            encoded_name = F.replace(relative_path, F.lit("+"), F.lit("%2B"))
            line_id = F.lit(None)
            delivered_at = from_instant(F.col("modified"))
            line = F.col("value")
        return df.select(
            F.xxhash64("uri", "modified").alias("source"),
            F.url_decode(encoded_name).alias("file_name"),
            F.when(F.lit(not self._stamped), F.url_decode(encoded_name)).alias(
                "plain_file"
            ),
            delivered_at.cast("timestamp_ntz").alias("delivered_at"),
            line_id.cast("bigint").alias("line_id"),
            line.alias("line"),
            *extra_columns,
        )
