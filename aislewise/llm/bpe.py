"""Byte-level BPE with tiktoken and a local rank file: encode text to token ids, and decode ids to raw bytes.

Both are narrow transformations with no shuffle. Only the rank file is broadcast.
"""

import base64
import re
from collections.abc import Callable, Iterator
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.buffers import slice_by_bytes
from aislewise.llm.vocabularies import ID_TYPE, read_vocabulary

# The GPT-2 pre-tokenization pattern. BPE merges never cross the boundary between two matches.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Positions that no SPLIT_PATTERN match or lookahead crosses: where whitespace begins, and where punctuation
# follows a letter or digit.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[^\W_])(?=[!-/:-@\[-`{-~、。，])"
)

SEGMENT_CHARS = 16_384
_BATCH_BYTES = 2 << 20


def split_at_safe_boundaries(text: str, n_chars: int) -> Iterator[str]:
    """Split text at the first safe boundary after every ``n_chars``, leaving its tokenization unchanged."""
    start = 0
    while boundary := _SAFE_BOUNDARY.search(text, start + n_chars):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class Codec:
    """Encodes and decodes single values using a rank file's contents: one base64 token and its id per line."""

    def __init__(self, rank_file: str):
        entries = (line.split() for line in rank_file.splitlines() if line)
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._splitting = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _unsplit(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def encode(self, text: str | None, segment_chars: int = SEGMENT_CHARS) -> bytes:
        segments = split_at_safe_boundaries(text or "", segment_chars)
        return b"".join(
            np.array(self._ids(segment), ID_TYPE).tobytes() for segment in segments
        )

    def _ids(self, segment: str) -> list[int]:
        if len(segment) <= 4 * SEGMENT_CHARS:
            return self._splitting.encode_ordinary(segment)
        # tiktoken's regex engine overflows its stack on very long text without any boundary.
        return [
            i
            for match in regex.findall(SPLIT_PATTERN, segment)
            for i in self._unsplit.encode_ordinary(match)
        ]

    def decode(self, token_ids: bytes | None) -> bytes | None:
        try:
            return self._splitting.decode_bytes(
                np.frombuffer(token_ids or b"", ID_TYPE).tolist()
            )
        except (KeyError, ValueError):
            return None


def encode_texts(
    docs: DataFrame, rank_path: str, segment_chars: int = SEGMENT_CHARS
) -> DataFrame:
    """Replace each row's ``text`` with its ``token_ids``, overwriting any existing column of that name.

    Null or empty text yields no ids, and strings like ``<|endoftext|>`` are treated as ordinary text. Text longer
    than ``segment_chars`` is encoded in segments, which does not affect the ids. Duplicate rows are preserved.
    """
    encode = partial(Codec.encode, segment_chars=segment_chars)
    return _apply_codec(
        docs,
        docs.drop("text", "token_ids").columns,
        "text",
        "token_ids",
        rank_path,
        encode,
    )


def decode_ids(df: DataFrame, rank_path: str) -> DataFrame:
    """Decode each row's ``token_ids`` to raw bytes, adding or replacing the ``decoded`` column.

    The bytes are not decoded as UTF-8, since a token sequence may be split in the middle of a character. Null ids
    yield empty bytes; malformed or out-of-vocabulary ids yield null.
    """
    return _apply_codec(
        df, df.drop("decoded").columns, "token_ids", "decoded", rank_path, Codec.decode
    )


def _apply_codec(
    df: DataFrame,
    keep_cols: list[str],
    source: str,
    target: str,
    rank_path: str,
    convert: Callable[..., bytes | None],
) -> DataFrame:
    """Apply ``convert(codec, value)`` to column ``source`` and return ``keep_cols`` plus the result as ``target``."""
    rank_file = df.sparkSession.sparkContext.broadcast(
        read_vocabulary(df.sparkSession, rank_path)
    )

    def convert_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(rank_file.value)
        for batch in batches:
            for chunk in slice_by_bytes(batch["value"], _BATCH_BYTES):
                results = pa.array(
                    [
                        convert(codec, value)
                        for value in batch["value"][chunk].to_pylist()
                    ],
                    pa.binary(),
                )
                yield batch[chunk].drop_columns("value").append_column(
                    "result", results
                )

    # Alias pass-through columns by position so that their names cannot cause conflicts.
    aliased_cols = [
        F.struct("*")[name].alias(str(position))
        for position, name in enumerate(keep_cols)
    ]
    input_df = df.select(*aliased_cols, F.col(source).alias("value"))
    schema = input_df.drop("value").schema.add("result", "binary")
    return input_df.mapInArrow(convert_batches, schema).toDF(*keep_cols, target)
