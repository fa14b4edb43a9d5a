"""LSH with quantised Gaussian projections (Datar et al., 2004) and multi-probe querying (Lv et al., 2007)."""

import heapq
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class PStableLSH:
    """P-stable LSH with ``tables`` hash tables, each keyed by ``hashes`` projections quantised into slots of ``width``.

    Reduces inner product search to nearest neighbour search: rows are divided by the maximum norm (``longest``) and
    mapped onto the unit sphere with an extra component, and queries are normalised. With zero hashes, each table
    has a single bucket.
    """

    dimension: int
    longest: float
    width: float
    hashes: int
    tables: int
    probes: int
    seed: int = 0

    def buckets(self, rows: np.ndarray, table: int) -> np.ndarray:
        """Return the bucket of each row."""
        scaled = rows / self.longest
        extra_component = np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))
        return (
            np.floor(self._slots(scaled, extra_component, table)).astype(np.int64)
            @ self._multipliers()
        )

    def probed_buckets(self, queries: np.ndarray, table: int) -> np.ndarray:
        """Return each query's own bucket, then perturbed buckets by descending probability of holding a neighbour.

        The probability decreases with the squared distance to the slot boundaries that a perturbation crosses.
        """
        slots = self._slots(
            queries / np.linalg.norm(queries, axis=1, keepdims=True),
            np.zeros(len(queries)),
            table,
        )
        base_slots = np.floor(slots)
        multipliers = self._multipliers()
        boundary_distances = np.hstack([slots - base_slots, 1 - (slots - base_slots)])
        nearest_first = np.argsort(boundary_distances, axis=1)
        perturbation_masks = perturbations(self.hashes, 2 * self.probes).T
        cost = (
            np.take_along_axis(boundary_distances, nearest_first, axis=1) ** 2
            @ perturbation_masks
        )
        shifts = (
            np.append(-multipliers, multipliers)[nearest_first] @ perturbation_masks
        )
        top_probes = np.argsort(cost, axis=1, kind="stable")[:, : self.probes]
        return (base_slots.astype(np.int64) @ multipliers)[
            :, None
        ] + np.take_along_axis(shifts, top_probes, axis=1)

    def _slots(
        self, points: np.ndarray, extra_component: np.ndarray, table: int
    ) -> np.ndarray:
        directions = np.random.default_rng([self.seed, table, 1]).standard_normal(
            (self.hashes, self.dimension + 1)
        )
        offsets = np.random.default_rng([self.seed, table, 2]).random(self.hashes)
        return (
            np.column_stack([points, extra_component]) @ directions.T / self.width
            + offsets
        )

    def _multipliers(self) -> np.ndarray:
        return np.random.default_rng(self.seed).integers(-(2**63), 2**63, self.hashes)


def perturbations(hashes: int, count: int) -> np.ndarray:
    """Return the ``count`` perturbation sets of lowest expected cost, as 0/1 rows over boundaries, nearest first."""
    num_boundaries = 2 * hashes
    expected_costs = ((np.arange(num_boundaries) + 1) / (num_boundaries + 1)) ** 2
    selected = [()]
    heap = [(expected_costs[0], (0,))] if hashes else []
    while heap and len(selected) < count:
        _, candidate = heapq.heappop(heap)
        # The i-th nearest and i-th farthest boundaries belong to the same slot, so only one of them can be crossed.
        if not any(
            num_boundaries - 1 - boundary in candidate for boundary in candidate
        ):
            selected.append(candidate)
        if (next_boundary := candidate[-1] + 1) < num_boundaries:
            for successor in (
                (*candidate[:-1], next_boundary),
                (*candidate, next_boundary),
            ):
                heapq.heappush(heap, (expected_costs[list(successor)].sum(), successor))
    return np.array(
        [
            [boundary in candidate for boundary in range(num_boundaries)]
            for candidate in selected
        ],
        np.int64,
    )
