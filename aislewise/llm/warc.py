"""Read web archives (WARC, ISO 28500): split files into raw records and parse the records into columns."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_CRLF = "\r\n"
_BLANK_LINE = _CRLF * 2
_GZIP_MAGIC = b"\x1f\x8b"
_CONTENT_LENGTH = re.compile(
    rb"\r\ncontent-length:[ \t]*([0-9]{1,10})[ \t]*\r\n", re.IGNORECASE
)
_BYTES_PER_BATCH = 8 << 20


def split_records(stream: BinaryIO) -> Iterator[bytes]:
    """Yield each record of an archive as its header followed by up to ``Content-Length`` bytes.

    Data between records is skipped. A header without ``Content-Length`` yields a record with no content block.
    """
    for line in stream:
        if line.startswith(b"WARC/"):
            lines = [line]
            while lines[-1].strip():
                lines.append(stream.readline())
            header = b"".join(lines)
            length_match = _CONTENT_LENGTH.search(header)
            yield b"".join(
                [
                    header,
                    *_read_up_to(stream, int(length_match[1]) if length_match else 0),
                ]
            )


def _read_up_to(stream: BinaryIO, n_bytes: int) -> Iterator[bytes]:
    """Read up to ``n_bytes`` in chunks, since a single read would allocate the full length even if it is corrupt."""
    while chunk := stream.read(min(n_bytes, _BYTES_PER_BATCH)):
        n_bytes -= len(chunk)
        yield chunk


def iter_file_records(content: pa.Buffer) -> Iterator[bytes | None]:
    """Yield the records of a plain or gzipped file without copying it, ending with ``None`` if decompression fails."""
    stream = io.BufferedReader(pa.BufferReader(content))
    try:
        yield from split_records(
            gzip.GzipFile(fileobj=stream)
            if stream.peek().startswith(_GZIP_MAGIC)
            else stream
        )
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the plain or gzipped archives at ``path``, which may be a glob, into ``(file, record)`` rows.

    A task holds one file in memory, which must be under 2 GB, and extracts it a few megabytes at a time. If the
    compressed data is corrupt, a single null record replaces the rest of the file.
    """

    def extract_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build_batch(file: str, records: list[bytes | None]) -> pa.RecordBatch:
            return pa.record_batch(
                {
                    "file": pa.repeat(file, len(records)),
                    "record": pa.array(records, pa.binary()),
                }
            )

        for file, content in (
            row
            for batch in batches
            for row in zip(batch["path"].to_pylist(), batch["content"])
        ):
            records, n_bytes = [], 0
            for record in iter_file_records(content.as_buffer()):
                records.append(record)
                n_bytes += len(record or b"")
                if n_bytes >= _BYTES_PER_BATCH:
                    yield build_batch(file, records)
                    records, n_bytes = [], 0
            yield build_batch(file, records)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(extract_records, "file STRING, record BINARY")


def header_value(headers: Column | str, name: str) -> Column:
    """Return the first value of a header, matching its name case-insensitively; null if missing or empty."""
    values = F.regexp_extract_all(
        headers, F.lit(rf"\r\n(?i:\Q{name}\E):[ \t]*+([^\r\n]*[^\s])")
    )
    return F.get(values, 0)


def _header_block(message_col: str) -> Column:
    """Return the bytes before the first blank line, or the whole message if there is none."""
    return F.substring_index(F.col(message_col).cast("string"), _BLANK_LINE, 1).cast(
        "binary"
    )


def _message_body(message_col: str, header_col: str, *length: Column) -> Column:
    return F.substr(
        message_col, F.octet_length(header_col) + len(_BLANK_LINE) + 1, *length
    )


def _decode_headers(header_col: str) -> Column:
    """Decode header bytes to valid UTF-8 and unfold continuation lines."""
    return F.regexp_replace(
        F.make_valid_utf8(F.col(header_col).cast("string")), r"\r\n[ \t]++", " "
    )


def parse_records(raw_records: DataFrame) -> DataFrame:
    """Parse the binary ``record`` column; other columns are ignored.

    Returns ``(record_id, type, url, date, profile, refers_to, complete, http_status, http_head, payload)``.
    Missing or malformed fields are null, so a null or empty record produces a row of nulls. A record is
    ``complete`` if it has all ``Content-Length`` bytes and is not marked as truncated or segmented.
    ``payload`` is the raw HTTP message body, or the whole content block if that is not an HTTP response.
    """

    def warc_field(name: str) -> Column:
        return header_value("warc_head", name)

    df = raw_records.select("record", _header_block("record").alias("warc_bytes"))
    df = df.withColumn(
        "warc_head",
        F.when(F.startswith("record", F.lit(b"WARC/")), _decode_headers("warc_bytes")),
    )
    df = df.withColumn("announced", warc_field("Content-Length").try_cast("int"))
    df = df.withColumn(
        "block", _message_body("record", "warc_bytes", F.col("announced"))
    )
    df = df.withColumn(
        "http_bytes",
        F.when(F.startswith("block", F.lit(b"HTTP/")), _header_block("block")),
    )
    df = df.withColumn(
        "http_head", F.rtrim(_decode_headers("http_bytes"), F.lit(_CRLF))
    )
    is_partial = F.col("warc_head").rlike(
        r"\r\n(?i:WARC-Truncated|WARC-Segment-Number):"
    )
    parsed = F.struct(
        warc_field("WARC-Record-ID").alias("record_id"),
        F.lower(warc_field("WARC-Type")).alias("type"),
        F.btrim(warc_field("WARC-Target-URI"), F.lit("<>")).alias("url"),
        warc_field("WARC-Date").try_cast("timestamp").alias("date"),
        F.btrim(warc_field("WARC-Profile"), F.lit("<>")).alias("profile"),
        warc_field("WARC-Refers-To").alias("refers_to"),
        ((F.octet_length("block") == F.col("announced")) & ~is_partial).alias(
            "complete"
        ),
        F.regexp_extract("http_head", r"^HTTP/\S+ +([0-9]{3})\b", 1)
        .try_cast("int")
        .alias("http_status"),
        "http_head",
        F.coalesce(_message_body("block", "http_bytes"), "block").alias("payload"),
    )
    # The generator blocks predicate pushdown, which would re-parse the record for every filter condition.
    return df.select(F.inline(F.array(parsed)))
