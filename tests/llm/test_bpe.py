"""Tests that BPE encoding matches tiktoken on unsegmented text and that decoding round-trips exactly."""

import base64
import random
from hashlib import sha256
from pathlib import Path

import numpy as np
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from aislewise.llm import queries
from aislewise.llm.bpe import SPLIT_PATTERN, Codec, decode_ids, encode_texts
from aislewise.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    with_conflicting_columns,
    preserves_conflicting_columns,
    make_documents,
    get_executed_plan,
    generate_text,
)
from tests.support import get_recorded_data_dir

PATH = vocabulary_path(queries.RANK_FILE)
RANK_FILE = Path(PATH.removeprefix("file://")).read_text()
RANKS = {
    base64.b64decode(token): int(rank)
    for token, rank in map(str.split, RANK_FILE.splitlines())
}
REFERENCE_ENCODING = tiktoken.Encoding(
    "whole", pat_str=SPLIT_PATTERN, mergeable_ranks=RANKS, special_tokens={}
)
CODEC = Codec(RANK_FILE)


def encode_with_reference(text):
    return np.array(REFERENCE_ENCODING.encode_ordinary(text or ""), "<u4").tobytes()


@settings(max_examples=500, deadline=None)
@given(
    st.text("aZs't1._,  \n\n\t\x1cé\u00a0\u2003語。😀", max_size=40) | st.text(),
    st.integers(1, 5),
)
def test_splitting_at_safe_boundaries_preserves_token_ids(text, segment_chars):
    assert CODEC.encode(text, segment_chars) == encode_with_reference(text)


def test_encodes_long_runs_without_split_boundaries():
    for text in (
        "ab" * 60_000 + " end",
        "start" + " " * 100_000 + "x",
        "語" * 70_000,
        "a1" * 50_000,
    ):
        assert CODEC.encode(text) == encode_with_reference(text)
    text_over_tiktoken_limit = " " * 1_200_000 + "x"
    assert (
        CODEC.decode(CODEC.encode(text_over_tiktoken_limit))
        == text_over_tiktoken_limit.encode()
    )


def test_round_trips_recorded_documents(spark):
    docs = (
        queries.read_corpus_table(spark, get_recorded_data_dir(), "documents")
        .select("doc_id", "text")
        .collect()
    )
    expected = (
        (
            doc_id,
            len(encode_with_reference(text)) // 4,
            sha256(encode_with_reference(text)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text in docs
    )
    assert to_multiset(
        queries.token_round_trip(spark, get_recorded_data_dir())
    ) == to_multiset(expected)


def test_round_trips_edge_case_documents(spark):
    docs = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(random.Random(2), 400_000)]),
        (None, "twice"),
        (None, "twice"),
    ]
    docs_df = with_conflicting_columns(
        spark.createDataFrame(docs, DOCUMENTS_SCHEMA), "token_ids", "decoded"
    )
    decoded_df = decode_ids(encode_texts(docs_df, PATH), PATH)
    expected = (
        (doc_id, encode_with_reference(text), (text or "").encode())
        for doc_id, text in docs
    )
    assert to_multiset(
        decoded_df.select("doc_id", "token_ids", "decoded")
    ) == to_multiset(expected)
    assert preserves_conflicting_columns(decoded_df)
    assert "Exchange" not in get_executed_plan(decoded_df)


def test_decode_returns_raw_bytes_or_null(spark):
    values = [
        encode_with_reference("😀")[:4],
        None,
        b"\x01\x00",
        (99_999).to_bytes(4, "little"),
    ]
    encoded_df = spark.createDataFrame(
        list(enumerate(values)), "n INT, token_ids BINARY"
    )
    assert [
        row.decoded for row in decode_ids(encoded_df, PATH).sort("n").collect()
    ] == ["😀".encode()[:3], b"", None, None]


def test_handles_empty_input(spark):
    assert decode_ids(encode_texts(make_documents(spark, []), PATH), PATH).count() == 0
