"""Resolve WARC "server not modified" revisit records to their original responses.

Each revisit is as-of joined, by canonical URL and date, to the latest earlier full response. If their
validators match, the revisit gets that response's payload and headers, updated according to the HTTP
caching rules (RFC 9111, section 4.3.4). Uses only DataFrame functions.

The as-of join sorts headers, never payloads, and partitions by range rather than by URL, so a heavily
skewed URL is spread over many tasks. Payloads are shuffled once, or twice if there are duplicate responses.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from aislewise.llm.expressions import let
from aislewise.llm.warc import header_value
from aislewise.operators.joins import skew_join
from aislewise.runtime.scratch import materialize

# Headers that a 304 response may update (RFC 9110, section 15.4.5), plus Age, which must stay consistent with Date.
PERMITTED_HEADERS = (
    "age",
    "cache-control",
    "content-location",
    "date",
    "etag",
    "expires",
    "last-modified",
    "vary",
)

# Query parameters used only for ad attribution.
_TRACKING_PARAMETER = "^(?i:utm_[a-z]+|gclid|fbclid)(=|$)"

_URL = (
    r"(?s)^([A-Za-z][A-Za-z0-9+.-]*+)://([^/?#]*@)?([^/?#]*+)([^?#]*+)(?:\?([^#]*+))?"
)
_RESPONSE_KEY = ["id_hash", "head_hash"]


def canonical_url(url: Column | str) -> Column:
    """Return the canonical form of a URL, or null if the input is not an absolute URL.

    Lowercases the scheme and host and replaces an empty path with ``/``. Removes the default port, dot
    segments, tracking parameters and the fragment, and sorts the remaining parameters.
    """

    def url_part(group: int) -> Column:
        return F.regexp_extract(F.trim(url), _URL, group)

    origin = F.concat(
        F.lower(F.nullif(url_part(1), F.lit(""))),
        F.lit("://"),
        url_part(2),
        F.lower(url_part(3)),
    )
    origin = F.regexp_replace(origin, r"^(?:(http://.*):80|(https://.*):443)$", "$1$2")
    parameters = F.filter(
        F.split(url_part(5), "&"),
        lambda pair: (pair != "") & ~pair.rlike(_TRACKING_PARAMETER),
    )
    query = F.regexp_replace(
        F.array_join(F.sort_array(parameters), "&"), "(?s)^.", "?$0"
    )
    return F.concat(origin, let(url_part(4), _without_dot_segments), query)


def _without_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        parent = F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(1)))
        return (
            F.when(segment == "..", parent)
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.array(segment)))
        )

    segments = F.split(F.regexp_replace(path, r"/\.\.?$", "$0/"), "/")
    resolved = F.array_join(
        F.aggregate(segments, F.array().cast("ARRAY<STRING>"), apply_segment), "/"
    )
    return F.when(path.contains("/."), resolved).when(path == "", "/").otherwise(path)


def validators_agree(stored_head: Column, new_head: Column) -> Column:
    """Check whether the cache validators of two header blocks match; null if they have no validator in common.

    ETags take precedence if both have one, and a strong new ETag does not match a weak stored one. Otherwise
    the ``Last-Modified`` values are compared.
    """

    def etags_match(stored: Column, new: Column) -> Column:
        return (new == stored) | (new == F.concat(F.lit("W/"), stored))

    etags = F.array(header_value(stored_head, "ETag"), header_value(new_head, "ETag"))
    etag_match = let(etags, lambda pair: etags_match(pair[0], pair[1]))
    return F.coalesce(
        etag_match,
        header_value(stored_head, "Last-Modified")
        == header_value(new_head, "Last-Modified"),
    )


def merge_headers(
    stored_head: Column, new_head: Column, permitted: Sequence[str] = PERMITTED_HEADERS
) -> Column:
    """Update the stored headers with the ``permitted`` fields of ``new_head``, keeping the stored status line."""

    def get_name(line: Column) -> Column:
        return F.lower(F.substring_index(line, ":", 1))

    def merge(updates: Column) -> Column:
        def drop_headers(updated_names: Column) -> Column:
            return F.filter(
                F.split(stored_head, "\r\n"),
                lambda line: ~F.array_contains(updated_names, get_name(line)),
            )

        return F.array_join(
            F.concat(let(F.transform(updates, get_name), drop_headers), updates), "\r\n"
        )

    names = [field.lower() for field in permitted]
    return let(
        F.filter(
            F.split(F.coalesce(new_head, F.lit("")), "\r\n"),
            lambda line: get_name(line).isin(names),
        ),
        merge,
    )


def _with_latest_response(timeline: DataFrame) -> DataFrame:
    """Return the revisits in ``(canonical_url, date, is_response, ...)``, each with its ``latest`` earlier response.

    The timeline is range-partitioned. A window finds the latest response within each partition, and only one
    row per partition is carried forward to later partitions.
    """
    sort_cols = ["canonical_url", "date", "is_response", "record_id", "head_hash"]
    ranged = timeline.repartitionByRange(*sort_cols, "row_no").withColumn(
        "stretch", F.spark_partition_id()
    )
    ranged = materialize(ranged)
    response = F.when(
        F.col("is_response"), F.struct(*sort_cols, "id_hash", "http_head")
    )

    def last_preceding(value: Column | str, window: WindowSpec) -> Column:
        return F.last(value, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    last_responses = ranged.groupBy("stretch").agg(F.max(response).alias("closing"))
    carry_in = last_responses.select(
        "stretch",
        last_preceding("closing", Window.orderBy("stretch")).alias("inherited"),
    )
    local = last_preceding(
        response, Window.partitionBy("stretch", "canonical_url").orderBy(*sort_cols[1:])
    )
    revisits = (
        ranged.withColumn("inside", local)
        .filter(~F.col("is_response"))
        .join(F.broadcast(carry_in), "stretch")
    )
    fallback = F.when(
        F.col("inherited.canonical_url") == F.col("canonical_url"), F.col("inherited")
    )
    return revisits.withColumn("latest", F.coalesce("inside", fallback))


def resolve_revisits(
    records: DataFrame, permitted_headers: Sequence[str] = PERMITTED_HEADERS
) -> DataFrame:
    """Resolve the not-modified revisits in the output of :func:`aislewise.llm.warc.parse_records`, one row each.

    Returns ``(record_id, url, canonical_url, date, status, response_id, response_date, http_head, payload)``.
    A full response is a complete one with HTTP status 200. It must be strictly earlier than the revisit; ties
    on date are broken by the greatest record id. The status is one of:

    - ``resolved``: the validators match, or there are none and the revisit refers to this response by id;
    - ``mismatch``: the validators differ, or there are none and the revisit refers to another response;
    - ``unverified``: there are no validators or record ids to compare;
    - ``no_response``: the archive has no earlier full response;
    - ``malformed``: the revisit has no valid URL or date.

    Only resolved revisits have headers and a payload. Duplicate revisits are preserved, responses are
    deduplicated, and other records and columns are ignored.
    """
    is_response = (
        (F.col("type") == "response")
        & (F.col("http_status") == 200)
        & F.col("complete")
    )
    is_revisit = (F.col("type") == "revisit") & F.col("profile").endswith(
        "/server-not-modified"
    )
    join_key = F.xxhash64("record_id", "url").alias("id_hash"), F.xxhash64(
        "date", "http_head"
    ).alias("head_hash")
    timeline = records.filter(is_revisit | is_response & F.isnotnull("date")).select(
        *join_key,
        *("record_id", "url", "date", "refers_to", "http_head"),
        canonical_url("url").alias("canonical_url"),
        (F.col("type") == "response").alias("is_response"),
        F.monotonically_increasing_id().alias("row_no"),
    )
    timeline = materialize(timeline)
    revisits = _with_resolution_status(
        _with_latest_response(timeline), permitted_headers
    )

    payloads = records.filter(is_response).select(*join_key, "payload")
    if (
        not timeline.filter("is_response")
        .groupBy(*_RESPONSE_KEY)
        .count()
        .filter(F.col("count") > 1)
        .isEmpty()
    ):
        payloads = payloads.groupBy(*_RESPONSE_KEY).agg(
            F.max("payload").alias("payload")
        )
    return skew_join(revisits, payloads, _RESPONSE_KEY, "left").drop(*_RESPONSE_KEY)


def _with_resolution_status(
    revisits: DataFrame, permitted_headers: Sequence[str]
) -> DataFrame:
    """Build each revisit's result with a join key in place of the payload. Unresolved rows get a unique dummy key."""
    stored_head = F.col("latest.http_head")
    new_head = F.col("http_head")
    is_match = F.coalesce(
        validators_agree(stored_head, new_head),
        F.col("refers_to") == F.col("latest.record_id"),
    )
    match_status = let(
        is_match,
        lambda m: F.when(m, "resolved").when(~m, "mismatch").otherwise("unverified"),
    )
    is_malformed = F.isnull("canonical_url") | F.isnull("date")
    status = (
        F.when(is_malformed, "malformed")
        .when(F.isnull("latest"), "no_response")
        .otherwise(match_status)
    )
    is_resolved = F.col("status") == "resolved"
    return revisits.withColumns(
        {"status": status, "latest": F.when(~is_malformed, F.col("latest"))}
    ).select(
        *("record_id", "url", "canonical_url", "date", "status"),
        F.col("latest.record_id").alias("response_id"),
        F.col("latest.date").alias("response_date"),
        F.when(
            is_resolved, merge_headers(stored_head, new_head, permitted_headers)
        ).alias("http_head"),
        *(
            F.when(is_resolved, F.col("latest")[name])
            .otherwise(F.col("row_no"))
            .alias(name)
            for name in _RESPONSE_KEY
        ),
    )
