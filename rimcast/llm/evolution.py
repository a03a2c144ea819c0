"""One island of a grouping genetic algorithm for bin packing (Falkenauer, J. Heuristics 2, 1996).

A packing maps each item to a bin, with bins numbered consecutively from 0. Each gene is a whole
bin rather than a single item.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

UNPLACED = -1

# Maximum number of bins injected per crossover and removed per mutation.
_MAX_CROSSOVER_BINS = 32
_MAX_MUTATED_BINS = 12

# Items are placed by decreasing size, perturbed by up to this fraction to diversify offspring.
_MAX_ORDER_NOISE = 0.4


def bin_count_lower_bound(sizes: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins (Martello and Toth, 1990).

    Each item larger than half the capacity needs its own bin. For any size cutoff, the remaining
    items at or above the cutoff must go into those bins that have room for one, or into extra bins.
    """
    counts = np.bincount(sizes, minlength=capacity + 1)
    size_range = np.arange(capacity + 1)
    half_capacity = capacity // 2
    free_space = np.where(size_range > half_capacity, counts, 0)[::-1] * size_range
    excess = (counts * size_range - free_space)[half_capacity::-1].cumsum().max()
    return int(counts[half_capacity + 1 :].sum() + -(-max(excess, 0) // capacity))


@dataclass(frozen=True)
class Island:
    """Evolves packings for the given item ``sizes``, using its own random generator ``chance``."""

    sizes: np.ndarray
    capacity: int
    chance: np.random.Generator

    def loads(self, packing: np.ndarray) -> np.ndarray:
        """Return the total item size in each bin."""
        is_placed = packing != UNPLACED
        return np.bincount(packing[is_placed], self.sizes[is_placed]).astype(np.int64)

    def merit(self, packing: np.ndarray) -> tuple[int, int]:
        """Return the fitness of a packing (lower is better).

        Ranks by bin count, then favours uneven loads, which bring a bin closer to being emptied.
        """
        loads = self.loads(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign unplaced items by best-fit decreasing, with ``noise`` perturbing their order."""
        loads = self.loads(packing)
        unplaced = np.flatnonzero(packing == UNPLACED)
        noisy_sizes = self.sizes[unplaced] * (
            1 + noise * self.chance.uniform(-1, 1, len(unplaced))
        )
        unplaced = unplaced[np.argsort(-noisy_sizes, kind="stable")]
        open_bins = np.flatnonzero((loads > 0) & (loads < self.capacity))
        free_list = sorted(
            zip(
                (self.capacity - loads[open_bins]).tolist(),
                open_bins.tolist(),
                strict=True,
            )
        )
        num_bins, assignments = len(loads), []
        for size in self.sizes[unplaced].tolist():
            if (best_idx := bisect_left(free_list, (size,))) < len(free_list):
                free_space, bin_id = free_list.pop(best_idx)
            else:
                free_space = self.capacity
                bin_id = num_bins
                num_bins = num_bins + 1
            if free_space > size:
                insort(free_list, (free_space - size, bin_id))
            assignments.append(bin_id)
        completed = packing.copy()
        completed[unplaced] = assignments
        return (np.cumsum(np.bincount(completed) > 0, dtype=np.int32) - 1)[completed]

    def founders(self, population_size: int, target_bins: int = 0) -> list[np.ndarray]:
        """Build the initial population from best-fit decreasing and increasingly noisy variants.

        Including the noise-free baseline guarantees that the final result is no worse than it. If
        the baseline uses at most ``target_bins`` bins, it is returned alone.
        """
        empty_packing = np.full(len(self.sizes), UNPLACED)
        baseline = self.best_fit(empty_packing)
        noise_levels = np.linspace(0, _MAX_ORDER_NOISE, population_size)[1:]
        if baseline.max() < target_bins:
            return [baseline]
        return [
            baseline,
            *(self.best_fit(empty_packing, noise) for noise in noise_levels),
        ]

    def crossed(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some of the donor's fuller bins and drop the bins they overlap.

        Items of equal size are interchangeable, so they are taken from the recipient's emptiest
        bins.
        """
        recipient_loads = self.loads(recipient)
        donor_loads = self.loads(donor)
        fuller_bins = self.chance.permutation(
            np.flatnonzero(donor_loads >= np.median(donor_loads))
        )
        is_donated = np.isin(
            donor, fuller_bins[: self.chance.integers(1, _MAX_CROSSOVER_BINS + 1)]
        )
        item_mapping = np.empty(len(recipient), np.int64)
        item_mapping[np.argsort(2 * self.sizes - is_donated, kind="stable")] = (
            np.argsort(
                self.sizes * (self.capacity + 1) + recipient_loads[recipient],
                kind="stable",
            )
        )
        injected = item_mapping[is_donated]
        child = np.where(np.isin(recipient, recipient[injected]), UNPLACED, recipient)
        child[injected] = len(recipient_loads) + donor[is_donated]
        return child

    def mutated(self, packing: np.ndarray) -> np.ndarray:
        """Return the packing with a few random bins removed, favouring emptier bins."""
        loads = self.loads(packing)
        priorities = (
            (loads > 0)
            * (self.capacity + 1 - loads)
            / self.chance.exponential(size=len(loads))
        )
        removed_bins = np.argsort(-priorities)[
            : self.chance.integers(_MAX_MUTATED_BINS + 1)
        ]
        return np.where(np.isin(packing, removed_bins), UNPLACED, packing)

    def exchanged(self, packing: np.ndarray) -> np.ndarray:
        """Swap unplaced items with smaller placed ones wherever that fills a bin exactly.

        This consolidates free space that is fragmented across many bins.
        """
        packing, free_space = packing.copy(), self.capacity - self.loads(packing)
        placed = self.chance.permutation(np.flatnonzero(packing != UNPLACED))
        swappable = placed[free_space[packing[placed]] > 0]
        items_by_swap_size = defaultdict(list)
        filled_bins = set()
        for item, size in zip(
            swappable.tolist(),
            (self.sizes[swappable] + free_space[packing[swappable]]).tolist(),
        ):
            items_by_swap_size[size].append(item)
        for item in np.flatnonzero(packing == UNPLACED).tolist():
            while candidates := items_by_swap_size[self.sizes[item]]:
                if (bin_id := packing[evicted := candidates.pop()]) not in filled_bins:
                    filled_bins.add(bin_id)
                    packing[item], packing[evicted], item = bin_id, UNPLACED, evicted
        return packing

    def evolved(
        self, packings: Sequence[np.ndarray], population_size: int, max_iterations: int
    ) -> list[np.ndarray]:
        """Evolve the packings and return the best ``population_size`` of them.

        Each iteration produces one offspring. Stops early once a packing is provably optimal.
        """
        population = {self.merit(packing): packing for packing in packings}
        lower_bound = bin_count_lower_bound(self.sizes, self.capacity)
        for _ in range(max_iterations):
            ranked = sorted(population)[:population_size]
            if ranked[0][0] <= lower_bound:
                break
            population = {fitness: population[fitness] for fitness in ranked}
            *tournament, donor_rank = self.chance.integers(len(ranked), size=3)
            child = self.mutated(
                self.crossed(
                    population[ranked[min(tournament)]], population[ranked[donor_rank]]
                )
            )
            child = self.best_fit(
                self.exchanged(child), _MAX_ORDER_NOISE * self.chance.random() ** 2
            )
            population.setdefault(self.merit(child), child)
        return [population[fitness] for fitness in sorted(population)[:population_size]]
