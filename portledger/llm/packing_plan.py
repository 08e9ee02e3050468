"""Plan sequence packing from a histogram of chunk lengths.

The plan works with lengths and repeat counts rather than individual chunks. Each step consumes most
chunks of some length, so the plan's size and cost depend on the capacity, not the corpus size.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class SequenceLayout(NamedTuple):
    """An ordered layout of (length, copies) runs shared by `n_sequences` sequences."""

    runs: tuple[tuple[int, int], ...]
    n_sequences: int


def plan_layouts(counts: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Return layouts covering every chunk, starting with those that fill a sequence exactly.

    Each sequence is seeded with the longest remaining chunk, and the space left is looked up among
    the sums of one, two or three available lengths. A combination is repeated as often as its
    scarcest length allows. Chunks with no exact fit are packed by best-fit decreasing.
    """
    inventory = _ChunkInventory(counts, capacity)
    layouts, residuals = [], {}
    while seed_length := inventory.longest():
        if runs := inventory.exact_fill(seed_length):
            repeats = min(
                int(inventory.counts[length]) // copies for length, copies in runs
            )
            layouts.append(SequenceLayout(runs, repeats))
            for length, copies in runs:
                inventory.consume(length, copies * repeats)
        else:
            residuals[seed_length] = int(inventory.counts[seed_length])
            inventory.consume(seed_length, residuals[seed_length])
    return layouts + best_fit(residuals, capacity)


def best_fit(counts: Mapping[int, int], capacity: int) -> list[SequenceLayout]:
    """Pack by best-fit decreasing: put each chunk, longest first, in the fullest sequence it fits."""
    layouts_by_space: list[tuple[int, SequenceLayout]] = []
    for length, n_remaining in sorted(counts.items(), reverse=True):
        while n_remaining:
            index = bisect_left(layouts_by_space, (length,))
            free_space, layout = (
                layouts_by_space.pop(index)
                if index < len(layouts_by_space)
                else (capacity, SequenceLayout((), n_remaining))
            )
            copies = min(free_space // length, n_remaining)
            n_extended = min(layout.n_sequences, n_remaining // copies)
            n_remaining -= n_extended * copies
            extended_layout = SequenceLayout(
                (*layout.runs, (length, copies)), n_extended
            )
            insort(layouts_by_space, (free_space - copies * length, extended_layout))
            if layout.runs and n_extended < layout.n_sequences:
                insort(
                    layouts_by_space,
                    (
                        free_space,
                        SequenceLayout(layout.runs, layout.n_sequences - n_extended),
                    ),
                )
    return [layout for _, layout in layouts_by_space]


class _ChunkInventory:
    """Remaining chunk counts, plus the number of ways to form each sum from 1, 2 or 3 lengths."""

    def __init__(self, counts: Mapping[int, int], capacity: int):
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(counts)] = list(counts.values())
        self._singles = np.sign(self.counts)
        self._pairs = np.convolve(self._singles, self._singles)[: capacity + 1]
        self._triples = np.convolve(self._pairs, self._singles)[: capacity + 1]

    def longest(self) -> int:
        """Return the longest remaining chunk length, or 0 if no chunks remain."""
        return _max_remaining_length(self.counts)

    def consume(self, length: int, count: int) -> None:
        """Remove `count` chunks of `length`, updating the sum tables once none are left."""
        self.counts[length] -= count
        if self.counts[length]:
            return
        unit_count = np.ones(1, np.int64)
        self._singles[length] = 0
        _subtract_shifted(self._pairs, length, 2 * self._singles)
        _subtract_shifted(self._pairs, 2 * length, unit_count)
        _subtract_shifted(self._triples, length, 3 * self._pairs)
        _subtract_shifted(self._triples, 2 * length, 3 * self._singles)
        _subtract_shifted(self._triples, 3 * length, unit_count)

    def exact_fill(self, seed_length: int) -> tuple[tuple[int, int], ...]:
        """Return runs that start with `seed_length` and sum to the capacity, or () if not found."""
        available = self.counts.copy()
        selected = Counter()
        free_space, length = self._capacity, seed_length
        while length:
            # Greedily add the longest chunks that fit until a combination fills the space left.
            copies = min(max(free_space // length - 2, 1), int(available[length]))
            selected[length] += copies
            available[length] -= copies
            free_space -= copies * length
            if (complement := self._complement(free_space, available)) is not None:
                return tuple(
                    sorted((selected + Counter(complement)).items(), reverse=True)
                )
            length = _max_remaining_length(available[:free_space])
        return ()

    def _complement(self, target: int, available: np.ndarray) -> tuple[int, ...] | None:
        """Find up to three lengths summing to `target`, preferring similar ones to save short chunks."""
        if not target:
            return ()
        if available[target]:
            return (target,)
        if pair := self._pair(target, available):
            return pair
        if self._triples[target]:
            third_lengths = np.flatnonzero(
                (available[:target] > 0) & (self._pairs[target:0:-1] > 0)
            )
            for length in third_lengths[
                np.argsort(abs(3 * third_lengths - target), kind="stable")
            ].tolist():
                available[length] -= 1
                pair = self._pair(target - length, available)
                available[length] += 1
                if pair:
                    return (length, *pair)
        return None

    def _pair(self, target: int, available: np.ndarray) -> tuple[int, int] | None:
        if not self._pairs[target]:
            return None
        half = target // 2
        pair_counts = np.minimum(
            available[: half + 1], available[target - half : target + 1][::-1]
        )
        if 2 * half == target:
            pair_counts[half] //= 2
        shorter = _max_remaining_length(pair_counts)
        return (shorter, target - shorter) if shorter else None


def _max_remaining_length(counts: np.ndarray) -> int:
    lengths = np.flatnonzero(counts > 0)
    return int(lengths[-1]) if len(lengths) else 0


def _subtract_shifted(
    sum_counts: np.ndarray, shift: int, decrements: np.ndarray
) -> None:
    target = sum_counts[shift : shift + len(decrements)]
    target -= decrements[: len(target)]
