"""Vector conversions between Arrow and NumPy, and top-k ranking of a bounded-size tile inside a task."""

import ctypes
import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORES_PER_CHUNK = 1 << 19
_ROWS_PER_PORTION = 1 << 16

# Up to this k, repeated argmax is cheaper than sorting.
_SMALL_K_THRESHOLD = 64


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length lists to a matrix of doubles, one row per list."""
    return (
        pc.list_flatten(vectors).to_numpy().astype(np.float64).reshape(len(vectors), -1)
    )


def to_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array, flattening any extra axes. Inverse of :func:`to_matrix`."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * np.prod(
        matrix.shape[1:], dtype=np.int32
    )
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def release_freed_memory() -> None:
    """Return freed memory to the OS. Python workers are reused and would otherwise retain their peak allocation."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def _top_k_indices(
    scores: np.ndarray, k_per_row: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top-k finite scores, breaking ties by lowest column."""
    selected = []
    for row in np.flatnonzero(k_per_row > _SMALL_K_THRESHOLD):
        columns = np.argsort(-scores[row], kind="stable")[: k_per_row[row]]
        columns = columns[np.isfinite(scores[row, columns])]
        selected.append((np.full(len(columns), row), columns))
    rows, small_k = np.arange(len(scores)), np.where(
        k_per_row > _SMALL_K_THRESHOLD, 0, k_per_row
    )
    for rank in range(small_k.max()):
        is_active = small_k[rows] > rank
        if not is_active.all():
            rows, scores = rows[is_active], scores[is_active]
        best_idx = np.arange(len(rows)), scores.argmax(axis=1)
        is_finite = np.isfinite(scores[best_idx])
        selected.append((rows[is_finite], best_idx[1][is_finite]))
        scores[best_idx] = -np.inf
    return np.concatenate([rows for rows, _ in selected]), np.concatenate(
        [cols for _, cols in selected]
    )


def split_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Split a tile sorted by query, with item rows first, into smaller tiles that each contain all the items.

    A query is never separated from its exclusions (at most one per item). Sub-tiles are materialized one at a time.
    """
    items, buffered = [], []
    for batch in batches:
        if n_items := batch["query"].null_count:
            items.append(batch[:n_items])
        buffered.append(batch[n_items:])
        if sum(map(len, buffered)) >= _ROWS_PER_PORTION:
            rows = pa.Table.from_batches(buffered)
            # The rows of the last query may continue in the next batch.
            if last_query_start := pc.index(rows["query"], rows["query"][-1]).as_py():
                yield pa.Table.from_batches(
                    items + rows[:last_query_start].to_batches()
                )
                buffered = rows[last_query_start:].to_batches()
    yield pa.Table.from_batches(items + buffered)


def rank_tile(tile: pa.Table, decimals: int | None) -> Iterator[pa.RecordBatch]:
    """Yield ``(query, rank, item, score, depth)`` for the top-scoring items of each query in a tile.

    The tile mixes query rows (null item), item rows (null query) and exclusions (both set). Items with identical
    vectors get exactly equal scores regardless of their tile, so that their ties are broken by id.
    """
    queries = tile.filter(tile["item"].is_null()).combine_chunks()
    items = tile.filter(tile["query"].is_null()).sort_by("item").combine_chunks()
    if not (len(queries) and len(items)):
        return
    query_ids = queries["query"].chunk(0)
    item_ids = items["item"].chunk(0)
    query_vectors = to_matrix(queries["features"])
    item_vectors = to_matrix(items["features"])
    k_per_query = queries["depth"].to_numpy()
    min_scores = queries["floor"].to_numpy()

    exclusions = tile.select(["query", "item"]).drop_null()
    excluded_idx = np.sort(
        pc.index_in(exclusions["query"], query_ids).to_numpy().astype(np.int64)
        * len(items)
        + pc.index_in(exclusions["item"], item_ids).to_numpy()
    )
    vector_bytes = item_vectors.view(f"V{item_vectors.strides[0]}").ravel()
    _, first_idx, inverse_idx = np.unique(
        vector_bytes, return_index=True, return_inverse=True
    )
    duplicate_idx = np.flatnonzero(first_idx[inverse_idx] != np.arange(len(items)))

    def sort_key(scores: np.ndarray) -> np.ndarray:
        return scores if decimals is None else np.rint(scores * 10.0**decimals)

    step = max(1, _SCORES_PER_CHUNK // len(items))
    for start in range(0, len(queries), step):
        keys = sort_key(query_vectors[start : start + step] @ item_vectors.T)
        keys[:, duplicate_idx] = keys[:, first_idx[inverse_idx[duplicate_idx]]]
        low, high = np.searchsorted(
            excluded_idx, [start * len(items), (start + step) * len(items)]
        )
        keys.ravel()[excluded_idx[low:high] - start * len(items)] = -np.inf
        rows, columns = _top_k_indices(keys, k_per_query[start : start + step])
        rows += start
        scores = (query_vectors[rows] * item_vectors[columns]).sum(axis=1) + 0.0
        order = np.lexsort((columns, -sort_key(scores), rows))
        order = order[scores[order] >= min_scores[rows[order]]]
        rows, columns, scores = rows[order], columns[order], scores[order]
        ranks = (np.arange(len(rows)) - np.searchsorted(rows, rows) + 1).astype(
            np.int32
        )
        yield pa.record_batch(
            [
                query_ids.take(rows),
                ranks,
                item_ids.take(columns),
                scores,
                k_per_query[rows],
            ],
            names=["query", "rank", "item", "score", "depth"],
        )
