"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance.

Each hash quantises a Gaussian (2-stable) projection into slots (Datar et al., SoCG 2004). A nearby
vector is most likely to fall across the slot boundaries closest to the query, so buckets are probed
in order of the sum of squared distances to the boundaries crossed (Lv et al., VLDB 2007).
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np

MAX_HASHES = 24
MAX_PROBES = 128
# Slot width, as a multiple of the 90th percentile distance to a true neighbour.
SLOT_WIDTH = 3.0


@lru_cache(maxsize=MAX_HASHES)
def perturbations(hashes: int) -> np.ndarray:
    """Return the lowest-cost perturbation sets for a typical query, as 0/1 masks over boundaries.

    Boundaries are numbered from nearest to farthest, so the two boundaries of a hash have mirrored
    indices and cannot both be crossed. The first set is empty.
    """
    last_boundary = 2 * hashes - 1
    expected_costs = (np.arange(1, last_boundary + 2) / (last_boundary + 2)) ** 2
    valid_sets = [()]
    heap = [(expected_costs[0], (0,))]
    while heap and len(valid_sets) < 2 * MAX_PROBES:
        _, perturbation = heapq.heappop(heap)
        if not any(
            last_boundary - boundary in perturbation for boundary in perturbation
        ):
            valid_sets.append(perturbation)
        if perturbation[-1] < last_boundary:
            for successor in (
                (*perturbation[:-1], perturbation[-1] + 1),
                (*perturbation, perturbation[-1] + 1),
            ):
                heapq.heappush(heap, (expected_costs[list(successor)].sum(), successor))
    return np.array(
        [
            np.isin(range(last_boundary + 1), perturbation)
            for perturbation in valid_sets
        ],
        int,
    )


@dataclass(frozen=True)
class HashTables:
    """LSH tables, with a projection direction, offset and bucket id multiplier for each hash."""

    directions: np.ndarray
    offsets: np.ndarray
    mixers: np.ndarray
    probes: int = MAX_PROBES

    @classmethod
    def drawn(
        cls, num_tables: int, hashes: int, dimensions: int, slot_width: float
    ) -> HashTables:
        """Generate random tables, seeded for reproducibility."""
        rng = np.random.default_rng(hashes)
        return cls(
            rng.normal(size=(dimensions, num_tables, hashes)) / slot_width,
            rng.random((num_tables, hashes)),
            rng.integers(1 << 62, size=(num_tables, hashes)),
        )

    def _slots(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        projections = np.tensordot(vectors, self.directions, 1) + self.offsets
        slots, fractions = np.divmod(np.nan_to_num(projections).clip(-1e18, 1e18), 1)
        return ((slots.astype(np.int64) + (1 << 20) + 1) * self.mixers).sum(
            axis=-1
        ), fractions

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in each table. Tables do not share bucket ids."""
        return self._slots(vectors)[0]

    def probe_sequences(self, vectors: np.ndarray) -> np.ndarray:
        """Return the buckets to probe for each vector and table, most promising first."""
        base_buckets, fractions = self._slots(vectors)
        boundary_distances = np.concatenate([fractions, 1 - fractions], axis=-1)
        bucket_deltas = np.broadcast_to(
            np.concatenate([-self.mixers, self.mixers], axis=-1),
            boundary_distances.shape,
        )
        boundary_order = boundary_distances.argsort(axis=-1)
        masks = perturbations(fractions.shape[-1]).T
        costs = np.take_along_axis(boundary_distances, boundary_order, -1) ** 2 @ masks
        buckets = (
            base_buckets[..., None]
            + np.take_along_axis(bucket_deltas, boundary_order, -1) @ masks
        )
        return np.take_along_axis(
            buckets, costs.argsort(axis=-1)[..., : self.probes], -1
        )


def fit_tables(
    queries: np.ndarray, neighbours: np.ndarray, num_tables: int, target_recall: float
) -> HashTables:
    """Return tables with the most hashes, then the fewest probes, that reach ``target_recall``.

    Each row of ``neighbours`` is a true neighbour of the corresponding row of ``queries``.
    """
    distances = np.linalg.norm(queries - neighbours, axis=1)
    slot_width = SLOT_WIDTH * (
        np.quantile(distances[distances > 0], 0.9) if distances.any() else 1.0
    )
    unique_queries, inverse_indices = np.unique(queries, axis=0, return_inverse=True)
    for num_hashes in range(MAX_HASHES, 0, -1):
        candidate = HashTables.drawn(
            num_tables, num_hashes, queries.shape[1], slot_width
        )
        probed_buckets = candidate.probe_sequences(unique_queries)[inverse_indices]
        hits = (probed_buckets == candidate.buckets(neighbours)[..., None]).any(axis=1)
        meets_recall = np.maximum.accumulate(hits, axis=1).sum(
            axis=0
        ) >= target_recall * len(hits)
        if meets_recall.any():
            return replace(candidate, probes=int(meets_recall.argmax()) + 1)
    return candidate
