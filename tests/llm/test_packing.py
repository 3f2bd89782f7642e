"""Test document splitting and sequence packing against the tokenizer and a list-based best-fit reference."""

import json
import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from aislewise.llm import queries
from aislewise.llm.packing import (
    OpenBins,
    assemble_sequences,
    pack_documents,
    pack_pieces,
)
from aislewise.llm.pieces import WordEncoder, split_into_pieces
from aislewise.llm.vocabularies import vocabulary_path
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    to_multiset,
    with_conflicting_columns,
    preserves_conflicting_columns,
    make_documents,
    generate_text,
)
from tests.support import get_recorded_data_dir

PATH = vocabulary_path(queries.TOKENIZER_FILE)
TOKENIZER = Tokenizer.from_file(PATH.removeprefix("file://"))
TOKENIZER.encode_special_tokens = True
WORD_ENCODER = WordEncoder(TOKENIZER, cache_bytes=500)

TRICKY_TEXTS = st.text("aZs't1.,  \n\n\t\r\x1cé\u00a0\u2003\u0085語😀", max_size=20)


def encode_text(text, tokenizer=TOKENIZER):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def expected_pieces(docs, capacity):
    for doc_id, text in docs:
        token_ids = [*encode_text(text), 2]
        end_offsets = range(
            len(token_ids) % capacity or capacity, len(token_ids) + 1, capacity
        )
        for piece_idx, end in enumerate(end_offsets):
            start = max(0, end - capacity)
            yield doc_id, piece_idx, start, end - start, zlib.crc32(
                np.array(token_ids[start:end], "<u4")
            )


def assert_valid_packing(packed_df, docs, capacity):
    """Assert that the pieces are correct, contiguous and within capacity; return the sequence fill ratio."""
    rows = packed_df.collect()
    actual = (
        (row.doc_id, row.piece, row.start, row.length, row.ids_crc32) for row in rows
    )
    assert to_multiset(actual) == to_multiset(expected_pieces(docs, capacity))
    sequence_lengths = defaultdict(int)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert max(sequence_lengths.values()) <= capacity
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


@given(st.lists(st.integers(1, 12), max_size=80), st.integers(1, 4))
def test_bitset_best_fit_matches_list_based_reference(lengths, max_open_bins):
    bins = OpenBins(12, max_open_bins)
    fill_levels = []
    for length in lengths:
        fill_level = max(
            (fill_level for fill_level in fill_levels if fill_level + length <= 12),
            default=0,
        )
        if fill_level:
            fill_levels.remove(fill_level)
        elif len(fill_levels) == max_open_bins and length < 12:
            fill_levels.remove(max(fill_levels))
        if fill_level + length < 12:
            fill_levels.append(fill_level + length)
        assert bins.place(length)[1] == fill_level
        assert bins.n_open == len(fill_levels) <= max_open_bins
        assert bins.free_spaces == sum(
            {1 << (12 - fill_level) for fill_level in fill_levels}
        )


@settings(max_examples=400, deadline=None)
@given(st.lists(st.none() | TRICKY_TEXTS | st.text(), min_size=1))
def test_word_encoder_matches_tokenizer(texts):
    encoded = WORD_ENCODER(pa.array(["skipped", *texts], pa.string())[1:])
    assert [token_ids.tolist() for token_ids in encoded] == [
        encode_text(text) for text in texts
    ]


def test_token_ids_are_independent_of_adjacent_texts():
    short_texts = [
        "".join(characters)
        for size in range(5)
        for characters in product("s'1 \n\u00a0語", repeat=size)
    ]
    texts = [
        text
        for short_text in short_texts
        for neighbour in ("a", ".", " ", "\n", "語", "")
        for text in (short_text, neighbour)
    ]
    assert [token_ids.tolist() for token_ids in WORD_ENCODER(pa.array(texts))] == [
        encode_text(text) for text in texts
    ]


def test_packing_efficiency_on_recorded_documents(spark):
    docs = (
        queries.read_corpus_table(spark, get_recorded_data_dir(), "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert (
        assert_valid_packing(
            queries.packed_pieces(spark, get_recorded_data_dir()), docs, 1024
        )
        > 0.97
    )


def test_packs_edge_case_documents(spark):
    boundary_texts = ["a" + " a" * n for n in (13, 14, 15, 30)]
    docs = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *boundary_texts, generate_text(random.Random(1), 40_000)]
        )
    )
    docs += [(None, "no id"), (None, None), (5, "the same id"), docs[6]]
    packed_df = pack_documents(
        with_conflicting_columns(
            spark.createDataFrame(docs, DOCUMENTS_SCHEMA), "piece", "offset"
        ),
        PATH,
        2,
        16,
        3,
    )
    assert_valid_packing(packed_df, docs, 16)


def test_handles_empty_input(spark):
    assert pack_documents(make_documents(spark, []), PATH, 2).count() == 0


def test_packing_is_independent_of_input_partitioning(spark):
    pieces_df = spark.createDataFrame(
        [(n, 0, n * 7 % 16 + 1) for n in range(300)],
        "doc_id INT, piece INT, length INT",
    )
    packed_df = pack_pieces(with_conflicting_columns(pieces_df, "offset"), 5, 16, 4)
    assert preserves_conflicting_columns(packed_df)
    assert to_multiset(packed_df) == to_multiset(
        pack_pieces(with_conflicting_columns(pieces_df.repartition(3)), 5, 16, 4)
    )


def test_packing_balances_pieces_across_requested_partitions(spark):
    pieces_df = spark.range(8000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), F.lit(5).alias("length")
    )
    partition_sizes = [
        size
        for _, size in pack_pieces(pieces_df, 8, 16, 4)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < 1200


def test_assembled_sequences_contain_pieces_at_their_offsets(spark):
    packed_df = pack_documents(make_documents(spark, EDGE_CASE_TEXTS), PATH, 2, 32)
    sequences_by_id = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for piece in packed_df.collect():
        sequence = sequences_by_id[piece.sequence_id]
        assert (
            sequence.token_ids[4 * piece.offset : 4 * (piece.offset + piece.length)]
            == piece.token_ids
        )
        assert (piece.doc_id, piece.offset) in zip(sequence.doc_ids, sequence.offsets)


def test_falls_back_to_full_text_encoding_for_tokenizer_with_normalizer(
    spark, tmp_path
):
    path = tmp_path / "lower.json"
    path.write_text(
        json.dumps(
            json.loads(TOKENIZER.to_str()) | {"normalizer": {"type": "Lowercase"}}
        )
    )
    (piece,) = split_into_pieces(
        make_documents(spark, ["Mixed CASE"]), str(path), 64, 2
    ).collect()
    assert np.frombuffer(piece.token_ids, "<u4").tolist() == [
        *encode_text("mixed case"),
        2,
    ]
