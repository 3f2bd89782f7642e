"""Test memory usage when reading WARC files. All records, including the malformed ones, are synthetic."""

import gzip
import tracemalloc

import pyarrow as pa
import pytest

from aislewise.llm.warc import iter_file_records

PARAMETRIZE_COMPRESSION = pytest.mark.parametrize(
    "pack", [bytes, gzip.compress], ids=["plain", "gzipped"]
)


def make_warc_record(block, content_length):
    return b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s" % (content_length, block)


def measure_record_sizes_and_peak_memory(content):
    tracemalloc.start()
    try:
        return (
            list(map(len, iter_file_records(pa.py_buffer(content)))),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()


@PARAMETRIZE_COMPRESSION
def test_streams_records_without_copying_file(pack):
    record = make_warc_record(b"x" * 50_000, 50_000)
    sizes, peak_bytes = measure_record_sizes_and_peak_memory(
        pack((record + b"\r\n\r\n") * 400)
    )
    assert sizes == [len(record)] * 400 and peak_bytes < 2 << 20


@PARAMETRIZE_COMPRESSION
def test_invalid_content_length_does_not_overallocate(pack):
    malformed_record = make_warc_record(b"short", 9_999_999_999)
    sizes, peak_bytes = measure_record_sizes_and_peak_memory(pack(malformed_record))
    assert sizes == [len(malformed_record)] and peak_bytes < 32 << 20


@PARAMETRIZE_COMPRESSION
@pytest.mark.parametrize(
    "block_sizes", [(), (0, 20_000_000, 1)], ids=["no records", "a huge record"]
)
def test_records_round_trip(pack, block_sizes):
    records = [make_warc_record(b"y" * size, size) for size in block_sizes]
    assert (
        list(iter_file_records(pa.py_buffer(pack(b"\r\n\r\n".join(records)))))
        == records
    )
