"""Test PII detection against a pure Python reference, and PII redaction. All addresses and numbers here are synthetic."""

import random
import re
from hashlib import sha256
from itertools import accumulate

from pyspark.sql import functions as F

from aislewise.llm import queries
from aislewise.llm.expressions import exclusive_prefix_sums
from aislewise.llm.pii import detect_pii, redact_pii
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    with_conflicting_columns,
    preserves_conflicting_columns,
    make_documents,
    get_executed_plan,
)
from tests.support import get_recorded_data_dir


def extract_digits(match):
    return [int(character) for character in match if character.isdigit()]


def is_card(match):
    luhn_terms = (
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(reversed(extract_digits(match)))
    )
    return 12 <= len(extract_digits(match)) <= 19 and sum(luhn_terms) % 10 == 0


BASE_DETECTORS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda match: all(int(octet) <= 255 for octet in match.split(".")),
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def build_base_report(doc_id, text):
    spans = sorted(
        (match.start(), detector_idx, kind, match.end())
        for detector_idx, (kind, (pattern, is_valid)) in enumerate(
            BASE_DETECTORS.items()
        )
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    )
    formatted_spans = ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in spans)
    return (
        doc_id,
        *(sum(span[2] == kind for span in spans) for kind in BASE_DETECTORS),
        sha256(formatted_spans.encode()).hexdigest(),
    )


def assert_base_spans_match(spark, data_dir):
    docs = (
        queries.read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    report = queries.personal_data_report(spark, data_dir).collect()
    assert to_multiset(row[:-1] for row in report) == to_multiset(
        build_base_report(*doc) for doc in docs
    )
    for row in report:
        base_spans = ",".join(
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in BASE_DETECTORS
        )
        assert sha256(base_spans.encode()).hexdigest() == row.base_sha256


def detect_pii_spans(spark, texts):
    rows = sorted(detect_pii(make_documents(spark, texts)).collect())
    return [
        [(span.kind, row.text[span.start : span.end], span.score) for span in row.spans]
        for row in rows
    ]


def test_matches_reference_on_recorded_documents(spark):
    assert_base_spans_match(spark, get_recorded_data_dir())


def test_matches_reference_on_random_fragments_and_edge_cases(spark, tmp_path):
    fragments = [
        "a@b.c",
        "_d@e.f",
        "@",
        "x",
        ".",
        " ",
        "-",
        "+",
        "1",
        "0",
        "256",
        "1.2.3.4",
        "007",
        "😀",
        "é",
        "\n",
    ]
    fragments += [
        "4111 1111 1111 1111",
        "+1 (555) 010-9999",
        "000000000000",
        "(",
        "y" * 600,
    ]
    rng = random.Random(3)
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(600)]
    rows = [*enumerate(texts + EDGE_CASE_TEXTS), (None, "a@b.c"), (None, "a@b.c")]
    with_conflicting_columns(
        spark.createDataFrame(rows, DOCUMENTS_SCHEMA), "spans"
    ).write.parquet(f"{tmp_path}/documents.parquet")
    assert_base_spans_match(spark, str(tmp_path))


def test_validates_checksums_and_adjusts_scores_by_context(spark):
    cases = {
        "pay DE89370400440532013000 now": [("iban", "DE89370400440532013000", 0.6)],
        "IBAN: GB82 WEST 1234 5698 7654 32 EUR": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.9)
        ],
        "IBAN: DE89370400440532013001": [],
        "serial DE89370400440532013000": [],
        "4111-1111-1111-1111 is my Visa": [("card", "4111-1111-1111-1111", 1.0)],
        "card 4111-1111-1111-1112": [],
        "4111 1111 1111 1111 12/27": [("embedded_card", "4111 1111 1111 1111", 0.5)],
        "order 4111 1111 1111 1111 12": [],
        "+1 (555) 010-9999 4111111111111111": [
            ("embedded_phone", "+1 (555) 010-9999", 0.5),
            ("embedded_card", "4111111111111111", 0.5),
        ],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.6)],
        "SSN 666-45-6789": [],
        "part 123-45-6789": [],
        "SSN" + " " * 50 + "123-45-6789": [],
        "call (555) 010-9999 or 555.010.9998": [
            ("local_phone", "(555) 010-9999", 0.6),
            ("local_phone", "555.010.9998", 0.6),
        ],
        "call +1 (555) 010-9999": [("phone", "+1 (555) 010-9999", 1.0)],
        "recall 555-010-9999": [],
    }
    assert dict(zip(cases, detect_pii_spans(spark, cases))) == cases


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    cases = {
        "😀 a@b.example, 10.0.0.1\n": "😀 <EMAIL>, <IP>\n",
        "to x10.0.0.1y@10.0.0.2.example!": "to <EMAIL>!",
        "é" * 510 + " a@b.example " + "ü" * 1500: "é" * 510 + " <EMAIL> " + "ü" * 1500,
        **{text: text for text in EDGE_CASE_TEXTS},
    }
    redacted_df = redact_pii(with_conflicting_columns(make_documents(spark, cases)))
    assert [row.text for row in sorted(redacted_df.collect())] == list(cases.values())
    assert preserves_conflicting_columns(redacted_df)
    assert not re.search("Exchange|Python|Arrow", get_executed_plan(redacted_df))


def test_redacts_long_texts_without_stack_overflow_or_hanging(spark):
    texts = [
        "7" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + " @",
        "a@" + "b." * 100_000 + "c",
    ]
    texts.append("a@b.c 1.2.3.4, " * 10_000)
    redacted_texts = [
        row.text for row in sorted(redact_pii(make_documents(spark, texts)).collect())
    ]
    assert redacted_texts == [*texts[:3], "<EMAIL>", "<EMAIL> <IP>, " * 10_000]


def test_handles_empty_input(spark):
    assert detect_pii_spans(spark, []) == []


def test_exclusive_prefix_sums(spark):
    arrays = [list(range(3, 3 + n)) for n in range(40)]
    sums_df = spark.createDataFrame(
        [(values,) for values in arrays], "x ARRAY<INT>"
    ).select(exclusive_prefix_sums(F.col("x")))
    assert [row[0] for row in sums_df.collect()] == [
        list(accumulate(values, initial=0))[:-1] for values in arrays
    ]
