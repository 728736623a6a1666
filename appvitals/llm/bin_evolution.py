"""Grouping genetic algorithm for bin packing (after Falkenauer, 1996), as run on a single island.

A packing maps each item to a bin index, numbered consecutively from 0. Items are sorted by descending length.
Genes are whole bins, so that offspring inherit well-filled bins intact.
"""

from bisect import bisect_left, insort
from dataclasses import dataclass

import numpy as np

_UNASSIGNED_BIN = -1
_CROSSOVER_BINS = 12
_MUTATION_BINS = 6


@dataclass(frozen=True)
class Island:
    """Solver that packs items of the given ``lengths``, sorted descending, into bins of ``capacity``."""

    lengths: np.ndarray
    capacity: int
    random: np.random.Generator

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count plus a fractional penalty that decreases as free space concentrates in fewer bins."""
        fill_ratios = np.bincount(packing, self.lengths) / self.capacity
        return len(fill_ratios) + 1 - float(np.mean(fill_ratios**2))

    def founders(self, count: int) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing, plus random packings of mostly full bins.

        Including best-fit decreasing guarantees that the result is never worse than that baseline.
        """
        return [
            self.best_fit(np.full(len(self.lengths), _UNASSIGNED_BIN)),
            *(self._fill_exactly() for _ in range(count - 1)),
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, births: int
    ) -> list[np.ndarray]:
        """Generate up to ``births`` offspring and return the ``size`` fittest packings, best first.

        Stops early once the bin count reaches its lower bound.
        """
        min_bins = -(-int(self.lengths.sum()) // self.capacity)
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(births):
            by_cost = {cost: by_cost[cost] for cost in sorted(by_cost)[:size]}
            ranked = list(by_cost.values())
            if ranked[0].max() + 1 == min_bins:
                break
            *tournament, donor_idx = self.random.integers(len(ranked), size=3)
            child = self.crossover(ranked[min(tournament)], ranked[donor_idx])
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins, remove the receiver bins that held their items, and repair with best-fit.

        Donor bins are preferred when they are much fuller than the receiver's bins for the same items. As a mutation,
        the receiver's least-filled bins are also removed.
        """
        receiver_loads = np.bincount(receiver, self.lengths)
        donor_loads = np.bincount(donor, self.lengths)
        gains = (donor_loads[donor] - receiver_loads[receiver] + 1) * (
            donor_loads[donor] >= np.median(donor_loads)
        )
        selected_items = np.argsort(-gains * self.random.random(len(gains)))[
            : self.random.integers(_CROSSOVER_BINS) + 1
        ]
        is_injected = np.isin(donor, donor[selected_items])
        removed_bins = np.append(
            receiver[is_injected],
            np.argsort(receiver_loads)[: self.random.integers(_MUTATION_BINS + 1)],
        )
        child = np.where(np.isin(receiver, removed_bins), _UNASSIGNED_BIN, receiver)
        child[is_injected] = donor[is_injected] + len(receiver_loads)
        return self.best_fit(child)

    def best_fit(self, partial_packing: np.ndarray) -> np.ndarray:
        """Assign each unassigned item to the fullest bin it fits in, opening a new bin if needed."""
        packing = partial_packing.astype(np.int32)
        is_assigned = partial_packing != _UNASSIGNED_BIN
        packing[is_assigned] = (
            np.cumsum(np.bincount(partial_packing[is_assigned]) > 0) - 1
        )[partial_packing[is_assigned]]
        residuals = self.capacity - np.bincount(
            packing[is_assigned], self.lengths[is_assigned]
        ).astype(int)
        open_bins = sorted(
            zip(residuals[residuals > 0].tolist(), np.flatnonzero(residuals).tolist())
        )
        num_bins = len(residuals)
        for item, length in zip(
            np.flatnonzero(~is_assigned).tolist(), self.lengths[~is_assigned].tolist()
        ):
            best_fit_idx = bisect_left(open_bins, (length, 0))
            residual, bin_id = (
                open_bins.pop(best_fit_idx)
                if best_fit_idx < len(open_bins)
                else (self.capacity, num_bins)
            )
            packing[item], num_bins = bin_id, max(num_bins, bin_id + 1)
            if residual > length:
                insort(open_bins, (residual - length, bin_id))
        return packing

    def _fill_exactly(self) -> np.ndarray:
        """Start each bin with the longest remaining item and, if possible, fill it exactly with one or two more."""
        remaining_counts = np.bincount(self.lengths, minlength=self.capacity + 1)
        offset_by_length = len(self.lengths) - np.cumsum(remaining_counts)
        available = remaining_counts > 0
        packing = np.empty(len(self.lengths), np.int32)
        bin_id, residual = 0, self.capacity
        for random_value in self.random.random(len(self.lengths)).tolist():
            if not available[: residual + 1].any():
                bin_id, residual = bin_id + 1, self.capacity
            length = residual - int(available[residual::-1].argmax())
            if length < residual < self.capacity:
                half = (residual + 1) // 2
                (shorter_lengths,) = (
                    available[:half] & available[residual : residual - half : -1]
                ).nonzero()
                # Prefer pairs of similar length, reserving short items for the gaps that only they can fill.
                length = (
                    residual
                    - int(
                        shorter_lengths[
                            -1 - int(random_value**3 * len(shorter_lengths))
                        ]
                    )
                    if len(shorter_lengths)
                    else length
                )
            remaining_counts[length] -= 1
            available[length] = remaining_counts[length] > 0
            packing[offset_by_length[length] + remaining_counts[length]] = bin_id
            residual -= length
        return packing
