"""A single island of a grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A *packing* is an array that maps each item to its bin, with bins numbered consecutively from 0. Genes are whole bins
rather than items, so that offspring inherit their parents' well-filled bins.
"""

from bisect import bisect_left, insort

import numpy as np

_UNPLACED = -1
_MAX_INJECTED_BINS = 12
_MUTATION_BINS = 3
# Maximum relative noise applied to item lengths when sorting them, for every initial packing except the first.
_ORDER_NOISE = 0.15


class Island:
    """Evolves a population of packings for items with the given ``lengths``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self.lengths = lengths.astype(np.int64)
        self.capacity = capacity
        self.random = rng

    def found(self, size: int) -> list[np.ndarray]:
        """Create the initial population from best-fit decreasing and best fit on randomly perturbed sort orders."""
        n_items = len(self.lengths)
        noises = [
            0.0,
            *(
                self.random.uniform(-_ORDER_NOISE, _ORDER_NOISE, n_items)
                for _ in range(size - 1)
            ),
        ]
        orders = (
            np.argsort(-self.lengths * (1 + noise), kind="stable") for noise in noises
        )
        return [self._best_fit(np.full(n_items, _UNPLACED), order) for order in orders]

    def evolve(
        self, population: list[np.ndarray], size: int, generations: int
    ) -> list[np.ndarray]:
        """Evolve and return the ``size`` fittest packings, best first. Stop early at the lower bound on bin count."""
        lower_bound = min_bins_lower_bound(self.lengths, self.capacity)
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(generations):
            best_costs = sorted(by_cost)[:size]
            if best_costs[0][0] == lower_bound:
                break
            by_cost = {cost: by_cost[cost] for cost in best_costs}
            rank_a, rank_b, donor_rank = self.random.integers(len(best_costs), size=3)
            child = self.cross(
                by_cost[best_costs[min(rank_a, rank_b)]],
                by_cost[best_costs[donor_rank]],
            )
            # A child replaces any packing of equal cost, which preserves diversity and allows neutral drift.
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a cost that favours fewer bins, then uneven loads, since emptier bins are easier to eliminate."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def cross(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: inject some of the donor's well-filled bins into the receiver and reinsert displaced items.

        Receiver bins that contain an injected item are removed. A few of the emptier bins are also removed as mutation.
        """
        loads = self._loads(donor)
        well_filled = np.flatnonzero(loads >= np.median(loads))
        injected_bins = self.random.choice(
            well_filled, self.random.integers(1, _MAX_INJECTED_BINS + 1)
        )
        is_injected = np.isin(donor, injected_bins)
        free_space = self.capacity - self._loads(receiver)
        mutated_bins = np.argsort(-free_space * self.random.random(len(free_space)))[
            :_MUTATION_BINS
        ]
        child = np.where(
            np.isin(receiver, np.append(receiver[is_injected], mutated_bins)),
            _UNPLACED,
            receiver,
        )
        child[is_injected] = len(free_space) + donor[is_injected]
        is_placed = child != _UNPLACED
        child[is_placed] = (np.cumsum(np.bincount(child[is_placed]) > 0) - 1)[
            child[is_placed]
        ]
        self._trade_up(child)
        return self._best_fit(child, self._displaced(child))

    def _trade_up(self, packing: np.ndarray) -> None:
        """Swap unplaced items with shorter placed ones, which fills bins and leaves items that are easier to fit."""
        free_space = self.capacity - self._loads(packing)
        movable = np.flatnonzero((packing != _UNPLACED) & (free_space[packing] > 0))
        bins = packing[movable]
        lengths = self.lengths[movable]
        for item in self._displaced(packing) if len(movable) else ():
            gain = self.lengths[item] - lengths
            gain[gain > free_space[bins]] = 0
            if gain[best := gain.argmax()] > 0:
                packing[item], packing[movable[best]] = bins[best], _UNPLACED
                movable[best], lengths[best] = item, self.lengths[item]
                free_space[bins[best]] -= gain[best]

    def _best_fit(self, packing: np.ndarray, items: np.ndarray) -> np.ndarray:
        """Assign each item in order to the fullest bin that fits it, opening a new bin if none does."""
        free_space = self.capacity - self._loads(packing)
        n_bins, assignments = len(free_space), []
        open_bins = sorted(
            zip(
                free_space[free_space > 0].tolist(), np.flatnonzero(free_space).tolist()
            )
        )
        for length in self.lengths[items].tolist():
            index = bisect_left(open_bins, (length, 0))
            remaining, bin_id = (
                open_bins.pop(index)
                if index < len(open_bins)
                else (self.capacity, n_bins)
            )
            n_bins += bin_id == n_bins
            assignments.append(bin_id)
            if remaining > length:
                insort(open_bins, (remaining - length, bin_id))
        packing[items] = assignments
        return packing

    def _displaced(self, packing: np.ndarray) -> np.ndarray:
        items = np.flatnonzero(packing == _UNPLACED)
        return items[np.argsort(-self.lengths[items], kind="stable")]

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing - _UNPLACED, self.lengths)[1:].astype(np.int64)


def min_bins_lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Compute the Martello-Toth L2 lower bound on the number of bins.

    For each cutoff up to half the capacity, shorter items are ignored, and items that leave less free space than the
    cutoff count as full bins.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    cum_volume = np.cumsum(counts * np.arange(capacity + 1))
    cum_count = np.cumsum(counts)
    cutoffs = np.arange(1, capacity // 2 + 1)
    medium_volume = cum_volume[capacity - cutoffs] - cum_volume[cutoffs - 1]
    bounds = (
        cum_count[-1] - cum_count[capacity - cutoffs] - (-medium_volume // capacity)
    )
    return int(bounds.max(initial=cum_count[-1] - cum_count[capacity // 2]))
