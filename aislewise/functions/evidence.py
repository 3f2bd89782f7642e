"""Sufficient statistics and least-squares solvers for the ALS update of a block of users or products.

A *target* is the user or product being solved for. Its statistics (:class:`Evidence`) have one row
``[vector, 1]`` per interaction, holding the factor vector of the fixed side. The solution depends only on the
sum of the rows' outer products, so any number of rows can be aggregated into the upper triangle of that
symmetric matrix. This lets a task discard user vectors once processed, and pre-aggregate the statistics of
popular products before the shuffle.
"""

import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from aislewise.functions.kernels import to_matrix

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

STATS_COLUMNS = "id BIGINT, evidence ARRAY<DOUBLE>, sums ARRAY<DOUBLE>"
STATS_WITH_SENDERS_COLUMNS = f"{STATS_COLUMNS}, senders ARRAY<INT>"
STATS_SCHEMA = pa.schema(
    {
        "id": pa.int64(),
        "evidence": pa.list_(pa.float64()),
        "sums": pa.list_(pa.float64()),
    }
)

# Sentinel product id that sorts before all real ids and is linked to every user.
# Its statistics give the Gram matrix of all users.
GLOBAL_STATS_ID = -1

_ROWS_PER_CHUNK = 1 << 13
_LINKS_PER_PORTION = 1 << 16
_BYTES_BEFORE_CONDENSING = 1 << 22


def with_ones_column(vectors: np.ndarray) -> np.ndarray:
    """Append a column of ones, giving the ``[vector, 1]`` rows used by :class:`Evidence`."""
    return np.pad(vectors, ((0, 0), (0, 1)), constant_values=1.0)


def random_unit_vectors(ids: np.ndarray, n_factors: int, seed: int) -> np.ndarray:
    """Return a uniformly random unit vector per id, determined only by that id and the seed."""

    def splitmix64(state: np.ndarray) -> np.ndarray:
        # The increment, shifts and multipliers of the SplitMix64 generator.
        state = state + np.uint64(0x9E3779B97F4A7C15)
        for shift, multiplier in (
            (30, 0xBF58476D1CE4E5B9),
            (27, 0x94D049BB133111EB),
            (31, 1),
        ):
            state = (state ^ (state >> np.uint64(shift))) * np.uint64(multiplier)
        return state

    id_seeds = splitmix64(splitmix64(ids.astype(np.uint64)) + np.uint64(seed % 2**64))
    radii, angles = (
        (
            splitmix64(
                id_seeds[:, None] + np.arange(offset, 2 * n_factors, 2, dtype=np.uint64)
            )
            + 0.5
        )
        / 2.0**64
        for offset in (0, 1)
    )
    normal = np.sqrt(-np.log(radii)) * np.cos(2 * np.pi * angles)
    return normal / np.linalg.norm(normal, axis=1, keepdims=True)


def max_unaggregated_rows(n_factors: int) -> int:
    """Return the largest number of rows that take no more space than the sum of their outer products."""
    return n_factors // 2 + 1


def _zero_sums(n_targets: int, width: int) -> np.ndarray:
    return np.zeros((n_targets, width * (width + 1) // 2))


def _to_ragged_array(values: np.ndarray, sizes: np.ndarray) -> pa.ListArray:
    """Build a list array whose entry ``i`` holds the next ``sizes[i]`` rows of ``values``, flattened."""
    offsets = np.append(0, np.cumsum(sizes)) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values.ravel())


@dataclass(frozen=True)
class Evidence:
    """Per-target sufficient statistics, stored as raw rows or as aggregated sums.

    Target ``ids[t]`` maps to the next ``sizes[t]`` entries of ``picks``, which are indices into ``rows``.
    A target of size 0 maps to the next entry of ``sums`` instead: the upper triangle of its summed outer products.
    """

    ids: np.ndarray
    sizes: np.ndarray
    picks: np.ndarray
    rows: np.ndarray
    sums: np.ndarray

    @classmethod
    def of_links(
        cls, targets: np.ndarray, row_idx: np.ndarray, rows: np.ndarray
    ) -> "Evidence":
        """Build statistics that assign ``rows[row_idx[i]]`` to ``targets[i]``."""
        ids, sizes = np.unique(targets, return_counts=True)
        return cls(
            ids,
            sizes,
            row_idx[np.argsort(targets, kind="stable")],
            rows,
            _zero_sums(0, rows.shape[1]),
        )

    @classmethod
    def of_batches(
        cls, batches: Iterable[pa.RecordBatch], n_factors: int
    ) -> "Evidence":
        """Merge batches from :meth:`condensed`, re-aggregating periodically to bound memory use."""
        buffered = []
        remaining_bytes = _BYTES_BEFORE_CONDENSING
        for batch in batches:
            if remaining_bytes < 0:
                buffered = [cls._merged(buffered, n_factors).condensed()]
                remaining_bytes = max(_BYTES_BEFORE_CONDENSING, buffered[0].nbytes // 2)
            buffered.append(batch)
            remaining_bytes -= batch.nbytes
        return cls._merged(buffered, n_factors)

    @classmethod
    def _merged(cls, batches: list[pa.RecordBatch], n_factors: int) -> "Evidence":
        table = pa.Table.from_batches(
            batch.select(STATS_SCHEMA.names).cast(STATS_SCHEMA) for batch in batches
        )
        ids, target_idx = np.unique(table["id"].to_numpy(), return_inverse=True)
        rows = pc.list_flatten(table["evidence"]).to_numpy().reshape(-1, n_factors + 1)
        row_targets = np.repeat(
            target_idx,
            pc.list_value_length(table["evidence"]).to_numpy() // (n_factors + 1),
        )
        is_summed = np.bincount(
            row_targets, minlength=len(ids)
        ) > max_unaggregated_rows(n_factors)
        is_summed[target_idx[pc.list_value_length(table["sums"]).to_numpy() > 0]] = True

        acc = _StatsAccumulator(ids, is_summed, n_factors)
        acc.add_rows(row_targets, np.arange(len(rows)), rows)
        for batch in batches:
            summed_ids = batch["id"].to_numpy()[
                pc.list_value_length(batch["sums"]).to_numpy() > 0
            ]
            acc.add_sums(
                np.searchsorted(ids, summed_ids),
                pc.list_flatten(batch["sums"]).to_numpy(),
            )
        return acc.evidence()

    def condensed(self) -> pa.RecordBatch:
        """Serialize to ``(id, evidence, sums)``: each target's flattened rows, or their aggregate if smaller."""
        n_factors = self.rows.shape[1] - 1
        has_sum = self.sizes == 0
        exceeds_limit = self.sizes > max_unaggregated_rows(n_factors)
        if exceeds_limit.any():
            acc = _StatsAccumulator(self.ids, has_sum | exceeds_limit, n_factors)
            acc.add_rows(
                np.repeat(np.arange(len(self.ids)), self.sizes), self.picks, self.rows
            )
            acc.add_sums(np.flatnonzero(has_sum), self.sums)
            return acc.evidence().condensed()
        columns = [
            self.ids,
            _to_ragged_array(self.rows[self.picks], self.sizes),
            _to_ragged_array(self.sums, has_sum),
        ]
        return pa.record_batch(columns, schema=STATS_SCHEMA)

    def split_off_first(self) -> tuple[np.ndarray, "Evidence"]:
        """Return the Gram matrix of the first target's vectors and the statistics of the remaining targets."""
        size = self.sizes[0]
        n_sums = int(self.sizes[0] == 0)
        rows = self.rows[self.picks[:size]]
        augmented_gram = self._unfolded(self.sums[0]) if n_sums else rows.T @ rows
        remaining = Evidence(
            self.ids[1:],
            self.sizes[1:],
            self.picks[size:],
            self.rows,
            self.sums[n_sums:],
        )
        return augmented_gram[:-1, :-1], remaining

    def solve(self, gram: np.ndarray, regularization: float) -> np.ndarray:
        """Solve for each target's factor vector. ``gram`` is the Gram matrix of all vectors on the fixed side."""
        identity = np.eye(len(gram))

        def solve_normal_equations(sums: np.ndarray) -> np.ndarray:
            systems = (
                sums[:, :-1, :-1] + gram + regularization * sums[:, -1:, -1:] * identity
            )
            return np.linalg.solve(systems, 2 * sums[:, :-1, -1:])

        vectors = np.empty((len(self.ids), len(gram), 1))
        for targets, stacked in self.slabs():
            size = stacked.shape[1]
            factors = stacked[:, :, :-1]
            labels = stacked[:, :, -1:]
            if size < len(gram):
                # Most users have few products; the Woodbury identity shrinks their system to that size.
                projected = np.tensordot(
                    factors, np.linalg.inv(gram + regularization * size * identity), 1
                )
                vectors[targets] = projected.mT @ np.linalg.solve(
                    projected @ factors.mT + np.eye(size), 2 * labels
                )
            else:
                vectors[targets] = solve_normal_equations(stacked.mT @ stacked)
        for targets, sums in self._summed_slabs():
            vectors[targets] = solve_normal_equations(sums)
        return vectors[:, :, 0]

    def loss(self, solution: np.ndarray, regularization: float) -> float:
        """Return these targets' contribution to the model loss, given the vectors from :meth:`solve`."""
        total = 0.0
        for targets, stacked in self.slabs():
            factors = stacked[:, :, :-1]
            labels = stacked[:, :, -1:]
            scores = factors @ solution[targets, :, None]
            total += (
                2 * (labels * (labels - scores)).sum()
                + regularization * np.square(factors).sum()
            )
        for targets, sums in self._summed_slabs():
            scores = (sums[:, -1, :-1] * solution[targets]).sum(axis=1)
            total += 2 * (sums[:, -1, -1] - scores).sum() + regularization * np.einsum(
                "tii->", sums[:, :-1, :-1]
            )
        return total

    def slabs(self, least_room: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of targets with the same row count, as target indices and stacked row matrices.

        When sizing chunks, each target counts as at least ``least_room`` rows, to allow for arrays derived from it.
        """
        starts = np.cumsum(self.sizes) - self.sizes
        for size in np.unique(self.sizes[self.sizes > 0]):
            size_group = np.flatnonzero(self.sizes == size)
            step = max(1, _ROWS_PER_CHUNK // max(size, least_room))
            for targets in np.split(size_group, range(step, len(size_group), step)):
                yield targets, self.rows[
                    self.picks[starts[targets, None] + np.arange(size)]
                ]

    def _summed_slabs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield chunks of aggregated targets, as target indices and their sums as stacked square matrices."""
        targets = np.flatnonzero(self.sizes == 0)
        step = max(1, _ROWS_PER_CHUNK // self.rows.shape[1])
        for start in range(0, len(targets), step):
            yield targets[start : start + step], self._unfolded(
                self.sums[start : start + step]
            )

    def _unfolded(self, triangles: np.ndarray) -> np.ndarray:
        width = self.rows.shape[1]
        packed_idx = np.zeros((width, width), np.intp)
        packed_idx[np.triu_indices(width)] = np.arange(triangles.shape[-1])
        return triangles.take(np.maximum(packed_idx, packed_idx.T), axis=-1)


class _StatsAccumulator:
    """Accumulates statistics per target, addressed by index into ``ids``. Aggregated targets keep no raw rows."""

    def __init__(self, ids: np.ndarray, is_summed: np.ndarray, n_factors: int):
        width = n_factors + 1
        self._ids = ids
        self._is_summed = is_summed
        self._slots = np.cumsum(is_summed) - 1
        self._triangle = np.ravel_multi_index(np.triu_indices(width), (width, width))
        self._sums = _zero_sums(is_summed.sum(), width)
        self._owners, self._rows = [], []

    def add_rows(
        self, target_idx: np.ndarray, row_idx: np.ndarray, rows: np.ndarray
    ) -> None:
        """Add ``rows[row_idx[i]]`` to the target at ``target_idx[i]``."""
        is_summed = self._is_summed[target_idx]
        self._owners.append(target_idx[~is_summed])
        self._rows.append(rows[row_idx[~is_summed]])
        to_aggregate = Evidence.of_links(
            self._slots[target_idx[is_summed]], row_idx[is_summed], rows
        )
        for targets, stacked in to_aggregate.slabs(least_room=rows.shape[1]):
            gram_matrices = (stacked.mT @ stacked).reshape(len(targets), -1)
            self._sums[to_aggregate.ids[targets]] += gram_matrices.take(
                self._triangle, axis=1
            )

    def add_sums(self, target_idx: np.ndarray, sums: np.ndarray) -> None:
        """Add one entry of ``sums`` to each aggregated target in ``target_idx``, which may contain duplicates."""
        for slot, triangle in zip(
            self._slots[target_idx], sums.reshape(-1, self._sums.shape[1]), strict=True
        ):
            self._sums[slot] += triangle

    def evidence(self) -> Evidence:
        self._rows = [np.concatenate(self._rows)]
        row_targets = np.concatenate(self._owners)
        sizes = np.bincount(row_targets, minlength=len(self._ids))
        return Evidence(
            self._ids,
            sizes,
            np.argsort(row_targets, kind="stable"),
            self._rows[0],
            self._sums,
        )


def iter_basket_batches(baskets: pa.Table) -> Iterator[pa.Table]:
    """Yield basket batches with a bounded number of ``products``, so user vectors are held one batch at a time."""
    ends = np.cumsum(pc.list_value_length(baskets["products"]).to_numpy())
    start = 0
    while start < len(baskets):
        stop = np.searchsorted(ends, ends[start] + _LINKS_PER_PORTION)
        yield baskets[start:stop]
        start = stop


def compute_user_stats(
    baskets: pa.Table, products: pa.Table
) -> Iterator[tuple[pa.Table, Evidence]]:
    """Yield each batch of ``(id, products)`` with its user statistics, given the products' ``(id, features)``."""
    product_ids = products["id"].combine_chunks()
    rows = with_ones_column(to_matrix(products["features"]))
    for batch in iter_basket_batches(baskets):
        row_idx = pc.index_in(
            pc.list_flatten(batch["products"]), product_ids
        ).to_numpy()
        sizes = pc.list_value_length(batch["products"]).to_numpy()
        yield batch, Evidence(
            batch["id"].to_numpy(), sizes, row_idx, rows, _zero_sums(0, rows.shape[1])
        )


def compute_product_stats(
    baskets: pa.Table, solved: Iterable[tuple[pa.Table, np.ndarray]], n_factors: int
) -> pa.Table:
    """Compute statistics for each product and for ``GLOBAL_STATS_ID`` from baskets ``(products, whole_size)``.

    ``solved`` yields the baskets in batches, each with its user vectors.
    """
    product_counts = pc.value_counts(pc.list_flatten(baskets["products"])).sort(
        by="values"
    )
    ids = np.append(GLOBAL_STATS_ID, product_counts.field("values").to_numpy())
    acc = _StatsAccumulator(
        ids,
        np.append(
            True,
            product_counts.field("counts").to_numpy()
            > max_unaggregated_rows(n_factors),
        ),
        n_factors,
    )
    for batch, user_vectors in solved:
        sizes = pc.list_value_length(batch["products"]).to_numpy()
        rows = with_ones_column(user_vectors)
        user_idx = np.arange(len(batch))
        target_idx = np.searchsorted(ids, pc.list_flatten(batch["products"]).to_numpy())
        acc.add_rows(target_idx, np.repeat(user_idx, sizes), rows)
        # Weight the parts of a split basket so that its user counts once. Only split baskets have a whole_size.
        weights = sizes / np.maximum(batch["whole_size"].fill_null(0).to_numpy(), sizes)
        acc.add_rows(
            np.zeros_like(user_idx), user_idx, rows * np.sqrt(weights)[:, None]
        )
    return pa.table(acc.evidence().condensed())


def with_sender_block(evidence: pa.Table, block: int) -> pa.Table:
    """Add ``senders``: the user block that produced these statistics and needs each product's updated vector."""
    offsets = np.append(0, np.cumsum(evidence["id"].to_numpy() != GLOBAL_STATS_ID))
    senders = pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.full(offsets[-1], block, np.int32)
    )
    return evidence.append_column("senders", senders)


def merge_stats_with_senders(
    batches: Iterable[pa.RecordBatch], n_factors: int
) -> tuple[Evidence, pa.ListArray]:
    """Merge statistics from :func:`with_sender_block` and collect the sender blocks of each target."""
    targets, senders = [], []

    def record_senders(batch: pa.RecordBatch) -> pa.RecordBatch:
        targets.append(
            batch["id"].take(pc.list_parent_indices(batch["senders"])).to_numpy()
        )
        # Copy, because a view would keep the whole batch in memory.
        senders.append(pc.list_flatten(batch["senders"]).to_numpy().copy())
        return batch

    stats = Evidence.of_batches(map(record_senders, batches), n_factors)
    target_ids = np.concatenate(targets)
    order = np.argsort(target_ids, kind="stable")
    offsets = np.append(np.searchsorted(target_ids[order], stats.ids), len(order))
    return stats, pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), np.concatenate(senders)[order]
    )
