"""Pack document pieces into training sequences using bounded-space online best-fit bin packing.

Each piece goes into the open bin with the tightest fit. If no bin has room and the open-bin limit is reached, the
fullest bin is closed permanently (Csirik and Johnson, "Bounded Space On-Line Bin Packing: Best Is Better than
First", 2001). Pieces are hash-partitioned into buckets (*lanes*) that are packed independently in hash order, so
the result is deterministic regardless of input partitioning or task retries.
"""

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.pieces import split_into_pieces
from aislewise.operators.placement import repartition_evenly

SEQUENCE_TOKENS = 1024
OPEN_BINS = 1024

# Each lane ends with some partially filled bins; at this lane size they amount to a few per thousand.
DOCUMENTS_PER_LANE = 16_384

# A sequence id is the lane id followed by a counter of this many bits.
_BITS_PER_LANE = 36


class OpenBins:
    """Tracks one lane's open bins. Bit ``n`` of ``free_spaces`` is set if a bin has room for exactly ``n`` tokens."""

    def __init__(self, capacity: int, limit: int, first_id: int = 0):
        self.capacity = capacity
        self.limit = limit
        self.next_id = first_id
        self.free_spaces = 0
        self.n_open = 0
        self._bins_by_space: defaultdict[int, list[int]] = defaultdict(list)

    def place(self, length: int) -> tuple[int, int]:
        """Assign a piece to a bin and return the bin id and the piece's offset within it."""
        if not 0 < length <= self.capacity:
            raise ValueError(
                f"a piece must have 1 to {self.capacity} tokens, not {length}"
            )
        if self.free_spaces >> length:
            bin_id, space = self._take_fullest(length)
        else:
            if self.n_open == self.limit and length < self.capacity:
                self._take_fullest(0)
            bin_id, space = self.next_id, self.capacity
            self.next_id += 1
        if space > length:
            self._bins_by_space[space - length].append(bin_id)
            self.free_spaces |= 1 << (space - length)
            self.n_open += 1
        return bin_id, self.capacity - space

    def _take_fullest(self, min_space: int) -> tuple[int, int]:
        eligible_mask = self.free_spaces >> min_space
        space = min_space + (eligible_mask & -eligible_mask).bit_length() - 1
        bins = self._bins_by_space[space]
        if len(bins) == 1:
            self.free_spaces ^= 1 << space
        self.n_open -= 1
        return bins.pop(), space


def count_lanes(docs: DataFrame, documents_per_lane: int = DOCUMENTS_PER_LANE) -> int:
    return max(1, math.ceil(docs.count() / documents_per_lane))


def pack_pieces(
    pieces: DataFrame,
    n_lanes: int,
    capacity: int = SEQUENCE_TOKENS,
    max_open_bins: int = OPEN_BINS,
) -> DataFrame:
    """Add or replace the ``sequence_id`` and ``offset`` columns on ``(doc_id, piece, length, ...)`` rows.

    Every row is packed exactly once and keeps its columns, including duplicates and rows with a null id. Offsets
    within a sequence are contiguous from 0. Pieces are hashed individually, so a huge document causes no skew.
    """
    if max_open_bins < 1:
        raise ValueError("at least one bin must be open")
    pieces = pieces.drop("sequence_id", "offset")
    piece_hash = F.xxhash64("doc_id", "piece", "length")
    lane = F.pmod(piece_hash, n_lanes).cast("int")
    bucketed = pieces.select(
        F.struct("*").alias("row"),
        lane.alias("lane"),
        piece_hash.alias("arrival"),
        "length",
    )
    partitioned = repartition_evenly(bucketed, "lane", n_lanes).sortWithinPartitions(
        "lane", "arrival", "row"
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current_lane, bins = None, None
        for batch in batches:
            sequence_ids, offsets = [], []
            for lane_id, length in zip(
                batch["lane"].to_pylist(), batch["length"].to_pylist()
            ):
                if lane_id != current_lane:
                    current_lane = lane_id
                    bins = OpenBins(capacity, max_open_bins, lane_id << _BITS_PER_LANE)
                sequence_id, offset = bins.place(length)
                sequence_ids.append(sequence_id)
                offsets.append(offset)
            columns = [
                batch["row"],
                pa.array(sequence_ids, pa.int64()),
                pa.array(offsets, pa.int64()),
            ]
            yield pa.record_batch(columns, names=["row", "sequence_id", "offset"])

    schema = (
        partitioned.select("row")
        .schema.add("sequence_id", "long")
        .add("offset", "long")
    )
    return partitioned.mapInArrow(pack_batches, schema).select(
        "row.*", "sequence_id", "offset"
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_TOKENS,
    max_open_bins: int = OPEN_BINS,
    with_tokens: bool = True,
) -> DataFrame:
    """Split documents with :func:`split_into_pieces` and pack the pieces. Empty input produces no rows.

    Returns ``(doc_id, piece, start, length, token_ids, ids_crc32, sequence_id, offset)``. With ``with_tokens=False``,
    ``token_ids`` is dropped, leaving a compact manifest for a loader that tokenises the text and verifies the CRC.
    """
    pieces = split_into_pieces(docs, tokenizer_path, capacity, eos_id).withColumn(
        "ids_crc32", F.crc32("token_ids")
    )
    return pack_pieces(
        pieces if with_tokens else pieces.drop("token_ids"),
        count_lanes(docs),
        capacity,
        max_open_bins,
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return ``(sequence_id, token_ids, doc_ids, offsets)`` with each sequence's tokens and document start offsets."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    return (
        packed.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .select(
            "sequence_id",
            F.aggregate(
                "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
