"""Test WARC reading and revisit record resolution. All archives, including the corrupt ones, are synthetic."""

import gzip
import random

from pyspark.sql import functions as F

from aislewise.llm.revisits import canonical_url, resolve_revisits
from aislewise.llm.warc import parse_records, read_archives
from tests.llm.corpora import to_multiset, with_conflicting_columns

PROFILE_URI_PREFIX = "http://netpreserve.org/warc/1.1/revisit/"
URL = "http://site.example/"


def make_warc_record(record_type, record_id, url, timestamp, block, *fields):
    warc_date = (
        f"2025-03-01T00:{timestamp // 60:02}:{timestamp % 60:02}Z"
        if isinstance(timestamp, int)
        else timestamp
    )
    header_lines = [
        f"WARC-Type: {record_type}",
        f"WARC-Record-ID: {record_id}",
        f"WARC-Target-URI: {url}",
        f"warc-date:{warc_date}",
        *fields,
    ]
    return (
        "\r\n".join(
            ["WARC/1.1", *header_lines, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
    )


def make_http_response(status, headers, body=b""):
    return (
        "\r\n".join([f"HTTP/1.1 {status}", *headers, "", ""]).encode("latin-1") + body
    )


def make_response_record(
    record_id, timestamp, *headers, url=URL, status=200, body=None, fields=()
):
    http_response = make_http_response(
        status, headers, record_id.encode() if body is None else body
    )
    return make_warc_record(
        "response", record_id, url, timestamp, http_response, *fields
    )


def make_revisit_record(
    record_id, timestamp, *headers, url=URL, profile="server-not-modified", fields=()
):
    return make_warc_record(
        "revisit",
        record_id,
        url,
        timestamp,
        make_http_response(304, headers),
        f"WARC-Profile: {PROFILE_URI_PREFIX}{profile}",
        *fields,
    )


def parse_and_resolve_revisits(spark, records):
    raw_df = with_conflicting_columns(
        spark.createDataFrame([(record,) for record in records], "record BINARY"),
        "block",
    )
    return resolve_revisits(
        with_conflicting_columns(parse_records(raw_df), "status", "latest")
    )


def test_cache_validators_and_refers_to_determine_revisit_status(spark):
    strong_etag = 'ETag: "a"'
    weak_etag = 'ETag: W/"a"'
    other_etag = 'etag: "b"'
    modified_monday = "Last-Modified: Monday"
    modified_friday = "Last-Modified: Friday"
    cases = [
        ([strong_etag], [strong_etag], [], "resolved"),
        ([strong_etag], [weak_etag], [], "resolved"),
        ([weak_etag], [weak_etag], [], "resolved"),
        ([weak_etag], [strong_etag], [], "mismatch"),
        ([strong_etag, modified_monday], [other_etag, modified_monday], [], "mismatch"),
        (
            [strong_etag, modified_monday],
            [strong_etag, modified_friday],
            [],
            "resolved",
        ),
        ([strong_etag, modified_monday], [modified_monday], [], "resolved"),
        ([modified_monday], [strong_etag, modified_friday], [], "mismatch"),
        ([strong_etag], [modified_monday], [], "unverified"),
        (["ETag:"], ["ETag: "], [], "unverified"),
        ([], [], ["WARC-Refers-To: full"], "resolved"),
        ([], [], ["WARC-Refers-To: elsewhere"], "mismatch"),
    ]
    records = []
    for n, (response_headers, revisit_headers, fields, _) in enumerate(cases):
        records += [
            make_response_record(
                "full", 1, *response_headers, url=f"{URL}{n}", body=b"%d" % n
            )
        ]
        records += [
            make_revisit_record(
                str(n), 2, *revisit_headers, url=f"{URL}{n}", fields=fields
            )
        ]
    expected = [
        (str(n), case[-1], b"%d" % n if case[-1] == "resolved" else None)
        for n, case in enumerate(cases)
    ]
    assert to_multiset(
        parse_and_resolve_revisits(spark, records).select(
            "record_id", "status", "payload"
        )
    ) == to_multiset(expected)


def test_only_permitted_headers_are_merged(spark):
    body = b"\xff\x00\r\n\r\n" * 400_000
    response_headers = [
        'ETag: "a"',
        "Content-Length: 9",
        "Vary: Accept",
        "vary: Cookie",
        "Server: caf\xe9,\r\n  folded",
    ]
    revisit_headers = [
        'ETag: "a"',
        "Content-Length: 0",
        "VARY: Origin",
        "Connection: close",
        "Expires: never",
    ]
    row = parse_and_resolve_revisits(
        spark,
        [
            make_response_record("full", 1, *response_headers, body=body),
            make_revisit_record("again", 2, *revisit_headers),
        ],
    ).first()
    expected_headers = [
        "Content-Length: 9",
        "Server: caf\ufffd, folded",
        'ETag: "a"',
        "VARY: Origin",
        "Expires: never",
    ]
    assert row.http_head.split("\r\n") == ["HTTP/1.1 200", *expected_headers]
    assert row.payload == body


def test_handles_edge_case_records(spark):
    etag = 'ETag: "a"'
    records = [
        *[
            make_response_record(
                "full", 10, etag, url="<HTTP://Site.example:80>", body=b""
            )
        ]
        * 2,
        make_response_record("error", 11, etag, status=404),
        make_response_record("truncated", 12, etag, fields=["WARC-Truncated: length"]),
        make_response_record("cut", 13, etag)[:-1],
        make_response_record("undated", "soon", etag),
        make_response_record("nowhere", 1, etag, url=""),
        *[make_revisit_record("twice", 20, etag)] * 2,
        make_revisit_record("simultaneous", 10, etag),
        make_revisit_record("other zone", "2025-03-01T01:00:05+01:00", etag),
        make_revisit_record("no date", "soon", etag),
        make_revisit_record("no url", 20, etag, url=""),
        make_revisit_record(
            "other profile", 20, etag, profile="identical-payload-digest"
        ),
        make_warc_record(
            "revisit",
            "bare",
            URL,
            20,
            b"",
            f"WARC-Profile: {PROFILE_URI_PREFIX}server-not-modified",
            "WARC-Refers-To: full",
        ),
        make_warc_record("request", "request", URL, 20, b"GET / HTTP/1.1\r\n\r\n"),
        None,
        b"",
        b"\xff\xfe not a record",
    ]
    assert to_multiset(
        parse_and_resolve_revisits(spark, records).select(
            "record_id", "status", "response_id", "payload"
        )
    ) == to_multiset(
        [
            *[("twice", "resolved", "full", b"")] * 2,
            ("bare", "resolved", "full", b""),
            ("simultaneous", "no_response", None, None),
            ("other zone", "no_response", None, None),
            ("no date", "malformed", None, None),
            ("no url", "malformed", None, None),
        ]
    )


def test_skewed_url_across_partitions_matches_linear_search(spark):
    rng = random.Random(8)
    urls = [f"{URL}hot"] * 30 + [f"{URL}{path}" for path in "abcdefgxyz"]
    responses = [(rng.choice(urls), rng.randrange(100), f"full{n}") for n in range(12)]
    responses.append((*responses[0][:2], "tied"))
    revisits = [(rng.choice(urls), rng.randrange(100), f"again{n}") for n in range(900)]
    records = [
        make_response_record(record_id, timestamp, "ETag: x", url=url)
        for url, timestamp, record_id in responses
    ]
    records += [
        make_revisit_record(record_id, timestamp, "ETag: x", url=url)
        for url, timestamp, record_id in revisits
    ]

    def get_expected_payload(url, timestamp):
        earlier_responses = [
            response
            for response in responses
            if response[0] == url and response[1] < timestamp
        ]
        return max(earlier_responses)[2].encode() if earlier_responses else None

    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "24")
    result_df = parse_and_resolve_revisits(session, records).select(
        "record_id", "payload"
    )
    assert to_multiset(result_df) == to_multiset(
        (record_id, get_expected_payload(url, timestamp))
        for url, timestamp, record_id in revisits
    )


def test_handles_empty_input(spark):
    assert parse_and_resolve_revisits(spark, []).collect() == []


def test_canonical_urls(spark):
    cases = {
        "HTTPS://Site.Example:443?b=2&utm_source=x&a=1&#top": "https://site.example/?a=1&b=2",
        "http://site.example:443/A/./b/../c/..": "http://site.example:443/A/",
        "http://User@site.example/../.hidden?gclid=1": "http://User@site.example/.hidden",
        "http://site.example/?why?": "http://site.example/?why?",
        "site.example/": None,
        "": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url STRING")
    assert dict(urls_df.select("url", canonical_url("url")).collect()) == cases


def test_reads_plain_gzipped_and_truncated_archives(spark, tmp_path):
    records = [
        make_response_record("full", 1, body=b"\r\nWARC/1.1\r\n\r\n\xff" * 600_000),
        make_revisit_record("again", 2),
    ]
    gzip_members = [gzip.compress(record + b"\r\n\r\n") for record in records]
    (tmp_path / "plain.warc").write_bytes(b"\r\n\r\nstray bytes\r\n".join(records))
    (tmp_path / "packed.warc.gz").write_bytes(b"".join(gzip_members))
    (tmp_path / "cut.warc.gz").write_bytes(gzip_members[0] + gzip_members[1][:12])
    (tmp_path / "other.txt").write_text("no archive")
    result_df = read_archives(spark, str(tmp_path)).select(
        F.substring_index("file", "/", -1), "record"
    )
    intact_rows = [
        (file_name, record)
        for file_name in ("plain.warc", "packed.warc.gz")
        for record in records
    ]
    assert to_multiset(result_df) == to_multiset(
        [*intact_rows, ("cut.warc.gz", records[0]), ("cut.warc.gz", None)]
    )
