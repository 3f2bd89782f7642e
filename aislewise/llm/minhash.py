"""Word shingling, MinHash signatures, and the pairwise comparisons run within one bounded tile of the Jaccard join."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from aislewise.llm.buffers import sizes_to_offsets

N_HASHES = 240
HASHES_PER_STEP = 24

# Signatures store only one byte per minimum, so two different minima collide with this probability.
_COLLISION_PROBABILITY = 1 / 256

_ODD_64 = np.uint64(0x9E3779B97F4A7C15)
_ODD_32 = np.uint32(0x9E3779B1)
_PERMUTATIONS = np.array(
    [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(N_HASHES)], np.uint32
)
_SHINGLES_PER_CHUNK = 512
_WORDS_PER_CHUNK = 1 << 20


def _mix(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(31))) * _ODD_64


def shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct 64-bit hashes of each text's shingles of ``n_words`` words.

    Texts are split on whitespace and lowercased. A shorter text yields one shingle, or none if it has no words.
    """
    word_lists = pc.utf8_split_whitespace(texts.fill_null(""))
    words = word_lists.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    words = words.dictionary_encode()
    vocabulary = (
        pc.utf8_lower(words.dictionary)
        .cast(pa.large_binary())
        .to_numpy(zero_copy_only=False)
    )
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()[is_word]
    ]
    for start, end in pairwise(
        sizes_to_offsets(is_word)[word_lists.offsets.to_numpy()].tolist()
    ):
        width = min(n_words, end - start)
        shingles = np.zeros(end - start - width + 1 if width else 0, np.uint64)
        for offset in range(start, start + width):
            shingles = _mix(shingles + hashes[offset : offset + len(shingles)])
        shingles.sort()
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )


def signature_of(shingles: np.ndarray) -> bytes:
    """Compute a b-bit MinHash signature (Li and König), with one byte for each of ``N_HASHES`` permutations."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    minima = np.full(N_HASHES, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(values), _SHINGLES_PER_CHUNK):
        np.minimum(
            minima,
            (values[start : start + _SHINGLES_PER_CHUNK, None] * _PERMUTATIONS).min(
                axis=0
            ),
            out=minima,
        )
    return (minima * _ODD_32 >> np.uint32(24)).astype(np.uint8).tobytes()


def band_width(threshold: float, tolerance: float) -> int:
    """Return the largest LSH band width whose false negative rate at ``threshold`` is below ``tolerance``."""
    widths = [
        width
        for width in range(1, 9)
        if (1 - threshold**width) ** (N_HASHES // width) < tolerance
    ]
    if not widths:
        raise ValueError(
            f"{N_HASHES} hashes cannot find a similarity as low as {threshold}"
        )
    return max(widths)


def similarity_posterior(threshold: float, n_compared: int) -> np.ndarray:
    """Return the posterior probability that similarity is at least ``threshold``, for 0 to ``n_compared`` matches.

    Assumes a uniform prior, and that each hash matches with probability equal to the similarity, plus collisions.
    """
    n_bins = 4000
    similarities = (np.arange(n_bins) + 0.5) / n_bins
    match_prob = similarities + (1 - similarities) * _COLLISION_PROBABILITY
    n_matches = np.arange(n_compared + 1)[:, None]
    log_likelihood = n_matches * np.log(match_prob) + (
        n_compared - n_matches
    ) * np.log1p(-match_prob)
    posterior = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
    return posterior[:, min(math.floor(threshold * n_bins), n_bins - 1) :].sum(
        axis=1
    ) / posterior.sum(axis=1)


def min_matches_per_step(threshold: float, tolerance: float) -> list[int]:
    """Return the minimum match count a pair needs to avoid pruning after each step of ``HASHES_PER_STEP`` hashes."""
    steps = range(HASHES_PER_STEP, N_HASHES + 1, HASHES_PER_STEP)
    return [
        int(np.argmax(similarity_posterior(threshold, n_compared) >= tolerance))
        for n_compared in steps
    ]


def candidate_pairs(
    signatures: np.ndarray, is_right: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left/right row pairs that share an LSH band. With no right-side rows, self-join the left side."""
    n_bands = N_HASHES // width
    padded = np.zeros((len(signatures), n_bands, 8), np.uint8)
    padded[:, :, :width] = signatures[:, : n_bands * width].reshape(-1, n_bands, width)
    left_rows = np.flatnonzero(~is_right)
    right_rows = np.flatnonzero(is_right)
    other_rows = right_rows if len(right_rows) else left_rows
    bands = padded.view(np.uint64)[:, :, 0]
    has_band_match = (bands[left_rows, None] == bands[None, other_rows]).any(axis=2)
    left, right = np.nonzero(
        has_band_match if len(right_rows) else np.triu(has_band_match, 1)
    )
    return left_rows[left], other_rows[right]


def prune_pairs(
    signatures: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
    match_thresholds: list[int],
) -> tuple[np.ndarray, np.ndarray]:
    """Compare signatures incrementally, dropping pairs whose match count is below the threshold at each step."""
    n_matches = np.zeros(len(left), np.int64)
    for step, min_matches in enumerate(match_thresholds):
        hashes = signatures[:, step * HASHES_PER_STEP : (step + 1) * HASHES_PER_STEP]
        n_matches += (hashes[left] == hashes[right]).sum(axis=1)
        is_candidate = n_matches >= min_matches
        left = left[is_candidate]
        right = right[is_candidate]
        n_matches = n_matches[is_candidate]
    return left, right


def jaccard_similarities(
    shingles: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the Jaccard similarity for pairs of sets stored consecutively in ``shingles``.

    Each set is encoded as a bitset, with one bit per shingle that occurs in more than one set.
    """
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    is_shared = counts[shingle_ids] > 1
    columns = (np.cumsum(counts > 1) - 1)[shingle_ids[is_shared]]
    bits = np.zeros((len(sizes), columns.max(initial=0) // 64 + 1), np.uint64)
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[is_shared]
    np.add.at(
        bits.ravel(),
        set_ids * bits.shape[1] + columns // 64,
        np.uint64(1) << (columns % 64).astype(np.uint64),
    )

    n_shared = np.zeros(len(left), np.int64)
    chunk_size = max(1, _WORDS_PER_CHUNK // bits.shape[1])
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(left), chunk_size)
    ):
        n_shared[chunk] = np.bitwise_count(bits[left[chunk]] & bits[right[chunk]]).sum(
            axis=1
        )
    return n_shared / (sizes[left] + sizes[right] - n_shared)


def component_roots(n_rows: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest row index in each row's connected component, treating the pairs as edges."""
    roots = np.arange(n_rows)
    while (unmerged := roots[left] != roots[right]).any():
        edge_roots = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
