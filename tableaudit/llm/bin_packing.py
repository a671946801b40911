"""Bin packing from a histogram of item lengths.

Items of equal length are interchangeable, so each step fills as many identical bins as the counts allow. Running time
and plan size therefore depend only on the bin capacity, and planning a whole corpus costs no more than planning a
sample. ``counts[n]`` is the number of items of length ``n``, and the last index of ``counts`` is the bin capacity.
"""

from bisect import bisect_left, insort
from collections import Counter
from itertools import accumulate
from typing import NamedTuple

import numpy as np


class BinGroup(NamedTuple):
    """A group of ``copies`` identical bins, whose ``contents`` are (item length, item count) pairs."""

    contents: tuple[tuple[int, int], ...]
    copies: int


class PackingPlan(NamedTuple):
    """An assignment of items, indexed by ascending length, to bins and offsets.

    A *run* is a range of consecutive items of equal length that fill the same positions in identical bins.

    Attributes:
        first_of_length: The index of the first item of each length. The other arrays have one value per run.
    """

    first_of_length: np.ndarray
    first_item: np.ndarray
    first_bin: np.ndarray
    per_bin: np.ndarray
    offset: np.ndarray

    def locate(
        self, lengths: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each item's bin and offset, given its length and zero-based rank among items of that length."""
        items = self.first_of_length[lengths] + ranks
        run_idx = self.first_item.searchsorted(items, "right") - 1
        bins_before, items_before = np.divmod(
            items - self.first_item[run_idx], self.per_bin[run_idx]
        )
        return (
            self.first_bin[run_idx] + bins_before,
            self.offset[run_idx] + items_before * lengths,
        )


def plan_packing(counts: np.ndarray) -> PackingPlan:
    """Build a packing plan by applying dominance reduction, then best-fit decreasing to the remaining items."""
    fixed_bins, remaining_counts = reduce_by_dominance(counts)
    runs, first_bin = [], 0
    for contents, copies in fixed_bins + best_fit_decreasing(remaining_counts):
        offsets = accumulate(
            (length * count for length, count in contents[:-1]), initial=0
        )
        for (length, count), offset in zip(contents, offsets, strict=True):
            runs.append((length, first_bin, count, offset, count * copies))
        first_bin += copies
    _, first_bins, per_bin, offsets, sizes = (
        np.array(sorted(runs), np.int64).reshape(-1, 5).T
    )
    return PackingPlan(
        counts.cumsum() - counts, sizes.cumsum() - sizes, first_bins, per_bin, offsets
    )


def reduce_by_dominance(counts: np.ndarray) -> tuple[list[BinGroup], np.ndarray]:
    """Return bins guaranteed to be in some optimal packing, and the remaining counts (Martello and Toth, 1990).

    Item set A *dominates* B if B can be partitioned into subsets that are each no longer than a distinct item of A.
    A set that dominates every other way of filling its longest item's bin can be fixed permanently. Removing items
    creates no new alternatives, so the set remains dominant while there are enough items to form it.
    """
    fixed_bins, counts = [], counts.copy()
    for length in np.flatnonzero(counts)[::-1].tolist():
        while (
            counts[length]
            and (other_lengths := _find_dominant_set(length, counts)) is not None
        ):
            contents = Counter([length, *map(int, other_lengths)])
            copies = min(
                int(counts[item_length]) // count
                for item_length, count in contents.items()
            )
            for item_length, count in contents.items():
                counts[item_length] -= count * copies
            fixed_bins.append(BinGroup(tuple(contents.items()), copies))
    return fixed_bins, counts


def _find_dominant_set(length: int, counts: np.ndarray) -> list[int] | None:
    """Return up to two item lengths that form a dominant set with an item of ``length``, or None if none is proven."""
    free_space = len(counts) - 1 - length
    other_counts = counts[: free_space + 1] - (np.arange(free_space + 1) == length)
    candidates = np.repeat(np.arange(free_space + 1), np.minimum(other_counts, 3))
    if (
        len(candidates) < 2
        or candidates[-1] == free_space
        or candidates[:2].sum() > free_space
    ):
        return list(candidates[-1:])
    if len(candidates) > 2 and candidates[:3].sum() <= free_space:
        return None
    # Two more items fit, but not three. Pair each candidate with the longest preceding one that still fits.
    pair_idx = (
        np.minimum(
            candidates.searchsorted(free_space - candidates, "right"),
            np.arange(len(candidates)),
        )
        - 1
    )
    longer = candidates[pair_idx >= 0]
    shorter = candidates[pair_idx[pair_idx >= 0]]
    if (longer + shorter).max() <= candidates[-1]:
        return [candidates[-1]]
    if pair_idx[-1] >= 0 and shorter[-1] == shorter.max():
        return [longer[-1], shorter[-1]]
    return None


def best_fit_decreasing(counts: np.ndarray) -> list[BinGroup]:
    """Pack items in order of decreasing length, placing each in the fullest bin that can fit it."""
    capacity = len(counts) - 1
    by_free_space: list[tuple[int, BinGroup]] = [
        (capacity, BinGroup((), int(counts.sum())))
    ]
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            free_space, bins = by_free_space.pop(bisect_left(by_free_space, (length,)))
            # Adding an item makes the best-fit bin even fuller, so add as many as fit before moving to the next bin.
            count = min(free_space // length, remaining)
            n_filled = min(bins.copies, remaining // count)
            insort(
                by_free_space,
                (
                    free_space - count * length,
                    BinGroup((*bins.contents, (length, count)), n_filled),
                ),
            )
            if n_filled < bins.copies:
                insort(
                    by_free_space,
                    (free_space, BinGroup(bins.contents, bins.copies - n_filled)),
                )
            remaining -= count * n_filled
    return [bins for _, bins in by_free_space if bins.contents]
